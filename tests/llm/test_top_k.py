"""Tests for exact top-k search, checked against brute-force all-pairs scores."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest

from chaffline.llm import queries
from chaffline.llm.top_k import BlockSizes, segment_statistics, find_top_k_matches
from chaffline.sources.tables import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal, get_sample_dir
from tests.llm.made_up import with_conflicting_columns, write_tables

SCHEMA = "vec_id bigint, vector array<bigint>"


def test_job_matches_reference_sql(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.0, 0.0],
    ]
    rows = [
        (step * n, vector, None)
        for n, vector in enumerate(vectors, 1)
        for step in (1, 20)
    ]
    for data_dir in (
        get_sample_dir("sf0.1"),
        write_tables(spark, tmp_path, embeddings=rows),
    ):
        result = queries.exact_top_matches(spark, data_dir)
        assert_matches_sql(result, data_dir, queries.EXACT_TOP_MATCHES_SQL)


@pytest.mark.parametrize("largest", [2, 50, 10**8])
def test_blocked_search_with_ties_matches_brute_force(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest, (600, 13))
    vectors[rng.random(600) < 1 / 3] = largest
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA).repartition(3)
    expected = []
    for query_id in range(0, 600, 7):
        scores = enumerate(vectors @ vectors[query_id])
        ranked = sorted((-score, n) for n, score in scores if n != query_id)
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:5], 1)
        ]
    assert_rows_equal(
        find_top_k_matches(df.where("vec_id % 7 = 0"), df, 5, BlockSizes(30, 250)),
        expected,
    )


def test_finer_segments_give_tighter_dot_product_bounds():
    smooth_vectors = np.random.default_rng(1).integers(-3, 4, (300, 64)).cumsum(axis=1)
    dot_products = smooth_vectors @ smooth_vectors.T
    upper_bounds = [level @ level.T for level in segment_statistics(smooth_vectors)]
    assert all(
        (finer <= coarser + 1e-6).all()
        for coarser, finer in pairwise([*upper_bounds, dot_products])
    )
    candidate_fractions = [
        (bound >= np.sort(dot_products)[:, -5, None]).mean() for bound in upper_bounds
    ]
    assert candidate_fractions[-1] < candidate_fractions[0] < 0.1


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, 0]),
        (None, [9, 9]),
        (3, None),
        (4, [5]),
        (5, []),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [*rows, (6, [])], SCHEMA), "score", "row", "key"
    )
    expected = [(1, 1, 2, 3), (2, 1, 1, 3), (2, 2, 1, 3), (5, 1, 6, 0), (6, 1, 5, 0)]
    assert_rows_equal(find_top_k_matches(df, df, 20), expected)
    assert find_top_k_matches(df, df.limit(0), 20).collect() == []
    assert find_top_k_matches(df.limit(0), df, 20).collect() == []
