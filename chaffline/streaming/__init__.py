"""Structured Streaming jobs. Each takes streaming DataFrames and an output folder.

None of them uses a watermark, since that would drop late rows. Per-message state is kept in
date-partitioned tables; the state store holds only one row per group.
"""
