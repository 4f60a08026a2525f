"""Tests for near-duplicate embedding grouping, checked against all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chaffline.llm import queries
from chaffline.llm.embedding_dedup import group_similar_embeddings
from chaffline.llm.hnsw import HnswGraph
from chaffline.llm.shard_links import GraphSearchConfig, VectorShard
from chaffline.llm.tables import SCHEMAS
from chaffline.operators.joins import HOT_KEY_ROWS_SETTING
from chaffline.sources.tables import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.brute_force import connected_components
from tests.llm.made_up import with_conflicting_columns, write_tables

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(rng: np.random.Generator) -> np.ndarray:
    """Generate singletons, near-threshold pairs, a chain, and near- and exact-duplicate clusters."""
    singletons = units(rng.normal(size=(900, 32)))
    pairs = singletons[:300] + rng.normal(size=(300, 32)) * 0.036
    angles = np.arange(15)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    cluster = singletons[400] + rng.normal(size=(700, 32)) * 0.025
    return np.vstack(
        [singletons, 3 * pairs, chain, cluster, [cluster[0]] * 200]
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("shard_vectors", "hot_rows"), [(400, 10**6), (10_000, 10**6), (400, 100)]
)
def test_links_and_components_match_brute_force(
    spark, configure, shard_vectors, hot_rows
):
    configure(HOT_KEY_ROWS_SETTING, hot_rows)
    rng = np.random.default_rng(1)
    vectors = rng.permutation(make_clustered_vectors(rng))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    df = create_local_df(spark, rows, SCHEMAS["embeddings"])

    normalized = units(vectors.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]
    result = group_similar_embeddings(
        df, GraphSearchConfig(shard_vectors=shard_vectors)
    )
    assert_rows_equal(result.select(COLUMNS), expected)


def test_hnsw_graph_finds_nearest_neighbours():
    rng = np.random.default_rng(2)
    vectors = units(rng.normal(size=(3000, 24)))
    query_vectors = units(rng.normal(size=(200, 24)))
    graph = HnswGraph.build(vectors, degree=32, beam=32, bunch_cosine=0.95)
    assert [len(layer) for layer in graph.layers] == [3000, 188, 12]
    nearest = (query_vectors @ vectors.T).argmax(axis=1)
    assert (graph.search(query_vectors, 32) == nearest[:, None]).any(
        axis=1
    ).mean() > 0.95


def test_beam_widens_until_low_quality_graph_meets_min_recall():
    rng = np.random.default_rng(3)
    config = GraphSearchConfig(first_beam=2, min_recall=0.95)
    vectors = units(rng.normal(size=(1500, 48)))
    graph = HnswGraph.build(
        vectors, degree=12, beam=8, bunch_cosine=config.cosine_of(2)
    )
    shard = VectorShard(np.arange(1500), np.ones(1500), vectors, graph)
    query_vectors = units(vectors[-500:] + rng.normal(size=(500, 48)) * 0.02)
    beam, recall = shard.audited_beam(query_vectors, config)
    assert 2 < beam < 1500 and recall >= 0.95
    match_rates = [
        shard.linked(query_vectors, width, config).any(axis=1).mean()
        for width in (2, beam)
    ]
    assert match_rates[0] < 0.9 <= match_rates[1]


def test_edge_case_rows_are_isolated_or_linked_to_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, -0.0], 1),
        (32, [1e-40, 0.0], 1),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["embeddings"]), "kept", "node", "pool"
    )
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert_rows_equal(
        group_similar_embeddings(df).select(COLUMNS),
        expected_isolated + expected_linked,
    )


def test_empty_input_returns_no_groups(spark, tmp_path):
    result = queries.embedding_near_dedup(
        spark, write_tables(spark, tmp_path, embeddings=[])
    )
    assert result.dtypes[:4] == [
        *zip(COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    ]
    assert result.collect() == []
