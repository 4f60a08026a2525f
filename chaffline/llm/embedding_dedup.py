"""Near-duplicate embedding detection using one small-world graph per shard.

Exact duplicates are merged first. Each label's distinct vectors are then hash-partitioned into
shards of bounded size, and each shard's graph is built once. Every shard queries every shard with
the same label, one task per pair, so task size does not grow with a label or a near-duplicate
group. The task count is quadratic in the shards per label; labels such as coarse cluster ids keep
it low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaffline.llm.components import with_component_id
from chaffline.llm.shard_links import (
    GRAPH_SCHEMA,
    EDGES_SCHEMA,
    GraphSearchConfig,
    find_shard_edges,
    build_shard_graph,
)
from chaffline.llm.vectors import is_finite
from chaffline.operators.joins import lookup_join, skew_aware_join
from chaffline.workspace import checkpoint, task_count


def group_similar_embeddings(
    vectors: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return the match count and duplicate group for each ``vec_id, embedding, label`` row.

    Two vectors match if they have the same label and dimension, and their double-precision cosine
    similarity is at least ``min_cosine``. ``n_links`` counts a row's matches, ``component_id`` is
    the minimum id in its connected component, and ``kept`` is true if that is the row's own id.
    ``beam`` and ``audit_recall`` are search diagnostics.

    A row with a null id or label, or whose vector is null, all zeros, or has null or non-finite
    elements, matches nothing and is kept. Fully identical rows match each other like any other
    duplicates and get the same ``kept`` value. Other columns are ignored, and empty input produces
    empty output.
    """
    input_df = vectors.select("vec_id", "embedding", "label")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    nodes = checkpoint(
        input_df.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = checkpoint(
        _query_all_shards(checkpoint(_build_shard_graphs(nodes, config)), config)
    )
    node_stats = edges.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("audit_recall").alias("audit_recall"),
    )
    components = with_component_id(nodes.select("node", "first_id"), edges).drop(
        "first_id"
    )
    node_results = checkpoint(
        nodes.select("node", "copies", _embedding_digest())
        .join(node_stats, "node")
        .join(components, "node")
    )

    valid_df = skew_aware_join(
        input_df.where(is_valid).select("vec_id", _embedding_digest()),
        node_results,
        "digest",
    )
    valid_df = valid_df.withColumn("n_links", F.col("n_links") + F.col("copies") - 1)
    invalid_df = input_df.where(~is_valid).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "vec_id", "n_links", "component_id", is_canonical, "beam", "audit_recall"
    )


def _embedding_digest() -> Column:
    """Hash the label and vector into a 128-bit join key, to avoid shuffling the vector itself."""
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.struct(*hashes).alias("digest")


def _build_shard_graphs(nodes: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Assign each distinct vector to a shard and add its edges in that shard's graph."""
    pool_key = F.concat_ws(":", F.size("embedding"), F.to_json(F.struct("label")))
    keyed_df = nodes.select(
        "node",
        "copies",
        "embedding",
        pool_key.alias("pool"),
        F.xxhash64("embedding").alias("draw"),
    )
    n_shards = F.ceil(F.count("*") / config.shard_vectors).alias("n_shards")
    with_shard_counts = lookup_join(
        keyed_df, checkpoint(keyed_df.groupBy("pool").agg(n_shards)), "pool"
    )
    sharded_df = with_shard_counts.withColumn("shard", F.pmod("draw", "n_shards"))
    return (
        sharded_df.repartition(task_count(nodes.sparkSession), "pool", "shard")
        .groupBy("pool", "shard")
        .applyInArrow(
            lambda table: build_shard_graph(config, table),
            f"{sharded_df.schema.toDDL()}, {GRAPH_SCHEMA}",
        )
    )


def _query_all_shards(graphs: DataFrame, config: GraphSearchConfig) -> DataFrame:
    pair_cols = {
        "low": F.least("shard", "partner"),
        "high": F.greatest("shard", "partner"),
    }
    return (
        graphs.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
        )
        .withColumns(pair_cols)
        .repartition(task_count(graphs.sparkSession), "pool", *pair_cols)
        .groupBy("pool", *pair_cols)
        .applyInArrow(lambda table: find_shard_edges(config, table), EDGES_SCHEMA)
    )
