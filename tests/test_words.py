"""Test token sketches against exact counts and word neighbours against brute-force search."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from chaffline.functions.text import tokenize
from chaffline.functions.times import truncate_to_day
from chaffline.operators import neighbours, sketches
from chaffline.plans import words
from chaffline.sources.tables import SCHEMAS, read_table, create_local_df
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_dir,
)
from tests.made_up import write_tables


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.01")


def read_dated_texts(spark, data_dir):
    inbox_df = read_table(spark, data_dir, "sms_inbox").where("text IS NOT NULL")
    return inbox_df.select(truncate_to_day("received_at").alias("day"), "text")


def test_vocabulary_growth_approximates_exact_counts(spark, data_dir):
    tokens_by_day = defaultdict(set)
    cumulative_tokens = set()
    for day, tokens in (
        read_dated_texts(spark, data_dir).select("day", tokenize("text")).collect()
    ):
        tokens_by_day[day].update(tokens)
    estimates = collect_sorted_rows(words.approx_vocabulary_growth(spark, data_dir))
    assert [day for day, _, _ in estimates] == sorted(tokens_by_day)
    for day, *counts in estimates:
        cumulative_tokens |= tokens_by_day[day]
        assert counts == pytest.approx(
            [len(tokens_by_day[day]), len(cumulative_tokens)], rel=0.03
        )


def test_vocabulary_growth_ignores_duplicates_and_row_order(spark):
    texts_df = read_dated_texts(spark, get_sample_dir("sf0.01"))
    actual_df = sketches.vocabulary_growth(
        texts_df.union(texts_df).repartition(5, "text")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        sketches.vocabulary_growth(texts_df)
    )


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_finds_all_frequent_tokens_within_error_bounds(spark, data_dir, share):
    token_rows = read_dated_texts(spark, data_dir).select(tokenize("text")).collect()
    counts = Counter(token for (tokens,) in token_rows for token in tokens)
    threshold = share * counts.total()
    rows = words.approx_frequent_tokens(spark, data_dir, share).collect()
    frequent_tokens = {token for token, count in counts.items() if count >= threshold}
    assert frequent_tokens and frequent_tokens <= {row.token for row in rows}
    for token, estimate, total in rows:
        assert total == counts.total()
        assert (
            counts[token] >= threshold / 2
            and abs(estimate - counts[token]) <= threshold / 8
        )


def test_approximate_jobs_return_no_rows_for_empty_input(spark, empty_dir):
    assert words.approx_frequent_tokens(spark, empty_dir).count() == 0
    assert words.approx_vocabulary_growth(spark, empty_dir).count() == 0
    assert words.approx_nearest_word_neighbours(spark, empty_dir).count() == 0


@pytest.fixture
def lumpy_dir(spark, tmp_path, monkeypatch):
    """Write skewed word vectors: tight clusters, random points, and one third identical vectors."""
    monkeypatch.setattr(neighbours, "TILE_WORDS", 70)
    rng = np.random.default_rng(5)
    clustered = rng.normal(size=(10, 50)).repeat(25, axis=0) + 0.1 * rng.normal(
        size=(250, 50)
    )
    vectors = np.vstack([clustered, rng.normal(size=(150, 50)), np.ones((200, 50))])
    rows = [(f"w{i}", vector) for i, vector in enumerate(vectors.tolist())]
    return write_tables(spark, tmp_path, token_vectors=rows)


def test_exact_neighbours_match_sql_across_tiles(spark, lumpy_dir):
    actual_df = words.nearest_word_neighbours(spark, lumpy_dir)
    assert_matches_sql(actual_df, lumpy_dir, words.WORD_NEIGHBOURS_SQL)


def test_small_vocabulary_returns_fewer_than_k_neighbours(spark):
    rows = [("a", [1.0, 0.0]), ("b", [-2.0, 0.0]), ("zero", [0.0, 0.0])]
    vectors_df = create_local_df(spark, rows, SCHEMAS["token_vectors"])
    assert_rows_equal(
        neighbours.nearest_words(vectors_df, 5),
        [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)],
    )


@pytest.mark.parametrize("source", ["lumpy", "sample"])
def test_approximate_neighbours_have_high_recall(spark, request, source):
    data_dir = (
        request.getfixturevalue("lumpy_dir")
        if source == "lumpy"
        else get_sample_dir("sf0.01")
    )
    vector_rows = read_table(spark, data_dir, "token_vectors").collect()
    unit_vectors = {
        word: np.array(v) / np.linalg.norm(v) for word, v in vector_rows if any(v)
    }
    matrix = np.array([*unit_vectors.values()])
    fifth_best_cosine = {
        word: np.sort(matrix @ vector)[-6] for word, vector in unit_vectors.items()
    }

    results = words.approx_nearest_word_neighbours(spark, data_dir).collect()
    assert len({(row.word, row.neighbour) for row in results}) == len(results)
    for word, rank, neighbour, cosine in results:
        assert word != neighbour and 1 <= rank <= 5
        assert abs(cosine - unit_vectors[word] @ unit_vectors[neighbour]) < 1e-12
    assert sum(
        row.cosine >= fifth_best_cosine[row.word] - 1e-9 for row in results
    ) >= 0.93 * 5 * len(unit_vectors)


def test_candidate_pair_fraction_decreases_with_vocabulary_size(spark, monkeypatch):
    rng = np.random.default_rng(6)
    original_matches = neighbours._matches
    pair_fractions = {}

    def record_pair_fraction(probes_df, probe_blocks, members_df, *args):
        cell_sizes = dict(members_df.groupBy("cell").count().collect())
        n_pairs = sum(
            n * cell_sizes.get(cell, 0)
            for cell, n in probes_df.groupBy("cell").count().collect()
        )
        pair_fractions[sum(cell_sizes.values())] = (
            n_pairs / sum(cell_sizes.values()) ** 2
        )
        return original_matches(probes_df, probe_blocks, members_df, *args)

    monkeypatch.setattr(neighbours, "_matches", record_pair_fraction)
    for n_words in (1000, 4000, 16_000):
        unit_vectors = rng.normal(size=(n_words, 8))
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        rows = [(str(i), vector) for i, vector in enumerate(unit_vectors.tolist())]
        vectors_df = create_local_df(spark, rows, SCHEMAS["token_vectors"])
        results = (
            neighbours.approx_nearest_words(vectors_df, 5, 0.95)
            .where("word < 300")
            .collect()
        )
        fifth_best_cosine = np.sort(unit_vectors[:300] @ unit_vectors.T)[:, -6]
        assert (
            sum(
                row.cosine >= fifth_best_cosine[int(row.word)] - 1e-6 for row in results
            )
            >= 0.9 * 1500
        )
    assert (
        pair_fractions[16_000] < 0.7 * pair_fractions[4000] < 0.5 * pair_fractions[1000]
    )
