"""Tests for sum-of-squares bin packing: the placement rule and exactly-once token coverage."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from chaffline.llm import packing, queries
from chaffline.llm.batches import BATCH_BYTES_SETTING
from chaffline.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from chaffline.llm.tables import read_table
from chaffline.llm.tokenizing import resolve_tokenizer_path
from tests.compare import collect_sorted_rows, get_sample_dir
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def validate_and_group_sequences(pieces, rows, tokenizer_file, capacity) -> dict:
    """Group pieces by sequence, asserting that they match the reference and are contiguous."""
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_file, [row[1] for row in rows], 0)
    ):
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            expected[
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                zlib.crc32(packed(piece_ids)),
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    rng, packer, gaps = random.Random(1), SumOfSquaresPacker(20), [20]
    for size in [rng.randint(1, 20) for _ in range(300)]:
        candidate_bins = [n for n, gap in enumerate(gaps) if gap >= size]
        min_cost = min(
            sum_of_squares([*gaps[:n], gaps[n] - size, *gaps[n + 1 :]])
            for n in candidate_bins
        )
        bin_id, offset = packer.place(size)
        assert bin_id in candidate_bins and offset == 20 - gaps[bin_id]
        gaps[bin_id] -= size
        gaps += [20] * (gaps[-1] < 20)
        assert sum_of_squares(gaps) == min_cost
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(21)


def test_opens_bin_beyond_target_count_only_when_item_does_not_fit():
    rng = random.Random(3)
    packer = SumOfSquaresPacker(100)
    gaps = {}
    for size in [rng.randint(1, 100) for _ in range(300)]:
        must_reuse_bin = len(gaps) >= 50 and max(gaps.values()) >= size
        bin_id, offset = packer.place(size, enough_bins=50)
        assert offset == 100 - gaps.get(bin_id, 100) <= 100 - size
        assert bin_id in gaps or not must_reuse_bin
        gaps[bin_id] = 100 - offset - size


def test_packing_is_near_optimal_on_sample_documents(spark, tokenizer_file):
    data_dir = get_sample_dir("sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    pieces = queries.sequence_packing(spark, data_dir).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert (
        len(validate_and_group_sequences(pieces, rows, tokenizer_file, 2048))
        <= 1.01 * min_sequences
    )


def test_packs_edge_case_rows_regardless_of_partitioning_and_batch_size(
    spark, tokenizer_file, configure
):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(rng, 30_000)),
        (None, "no id"),
        *[(21, "same")] * 5,
    ]
    rows += [(100 + i, prose(rng, rng.randrange(40))) for i in range(200)]
    rows += [(22, "a " * 63), (23, "a " * 64)]
    docs = with_conflicting_columns(
        make_texts_df(spark, rows), "shard", "length", "offset", "ids"
    )
    result = pack_documents(docs, tokenizer_file, 0, 64, shard_documents=60)
    sequences = validate_and_group_sequences(result.collect(), rows, tokenizer_file, 64)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure(BATCH_BYTES_SETTING, 2000)
    repartitioned_result = pack_documents(
        docs.repartition(2, "text"), tokenizer_file, 0, 64, shard_documents=60
    )
    assembled = assemble_sequences(repartitioned_result).collect()
    assert {row.sequence_id: (row.doc_ids, row.ids) for row in assembled} == {
        sequence_id: (
            [piece.doc_id for piece in pieces],
            b"".join(piece.ids for piece in pieces),
        )
        for sequence_id, pieces in sequences.items()
    }


def test_packing_is_unchanged_when_shards_share_a_task(
    spark, tokenizer_file, configure, monkeypatch
):
    rng = random.Random(4)
    docs = make_texts_df(
        spark, [(doc_id, prose(rng, rng.randrange(60))) for doc_id in range(240)]
    )
    expected = collect_sorted_rows(
        pack_documents(docs, tokenizer_file, 0, 64, shard_documents=20)
    )

    monkeypatch.setattr(packing, "TASKS_IN_ANY_SESSION", 1)
    monkeypatch.setattr(packing, "task_count", lambda _: 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    configure(BATCH_BYTES_SETTING, 16_000)
    result = pack_documents(docs, tokenizer_file, 0, 64, shard_documents=20)
    assert result.rdd.getNumPartitions() == 2
    assert collect_sorted_rows(result) == expected


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert pack_documents(make_texts_df(spark, []), tokenizer_file, 0).collect() == []
