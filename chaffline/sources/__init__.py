"""Readers and writers for schema-defined tables, text files, models and restartable sinks."""
