"""Tests for fragment-based tokenization, the Simple-8b codec, and the token files that use both."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from chaffline.llm import queries, simple8b, token_files
from chaffline.llm.tables import read_table
from chaffline.llm.token_files import read_token_files, write_token_files
from chaffline.llm.token_shard import ShardReader, ShardWriter
from chaffline.llm.tokenizing import broadcast_text_encoder, resolve_tokenizer_path
from tests.compare import assert_rows_equal, get_sample_dir
from tests.llm.brute_force import reference_token_ids, packed
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = "aAbst é×É.,!'1 \n\t\r  ́\x1cİΣ汉😀"


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_tokenizer_path(queries.STORAGE_TOKENIZER)


@pytest.mark.parametrize("name", [queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(spark, name):
    encoder = broadcast_text_encoder(spark, resolve_tokenizer_path(name))()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10), max_size=5
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_incompatible_pre_tokenizer_falls_back_to_full_texts(
    spark, tokenizer_file, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    ids, _ = broadcast_text_encoder(spark, path)().encode(
        pa.array(EDGE_CASE_TEXTS), end_id=7
    )
    assert ids.tolist() == sum(reference_token_ids(path, EDGE_CASE_TEXTS, 7), [])


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8),
    st.integers(0, 99),
)
def test_codec_round_trips_ids_of_any_bit_width(runs, seed):
    rng = np.random.default_rng(seed)
    ids = np.concatenate(
        [[], *(rng.integers(2**bits, size=n) for bits, n in runs)]
    ).astype("u4")
    blocks = simple8b.encode(ids)
    assert simple8b.decode(blocks.words, blocks.escapes).tolist() == ids.tolist()
    assert blocks.sizes.sum(axis=0).tolist() == [len(blocks.words), len(blocks.escapes)]


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    slots = int(simple8b.SLOTS_PER_SELECTOR[selector])
    width = int(simple8b.SLOT_WIDTHS[selector])
    value = min(2**width, 2**32) - 1
    words, _ = simple8b.pack(np.full(slots, value, np.uint32), np.array([0, slots]))
    assert words.tolist() == [
        selector << 60 | sum(value << width * n for n in range(slots))
    ]


def test_large_id_is_escaped_instead_of_widening_slots():
    ids = np.array([5] * 10 + [2**32 - 1] + [5] * 9)
    blocks = simple8b.encode(ids)
    assert blocks.sizes.tolist() == [[1, 1]]
    assert simple8b.decode(blocks.words, blocks.escapes).tolist() == ids.tolist()
    with pytest.raises(ValueError, match="escaped"):
        simple8b.decode(blocks.words, blocks.escapes[:0])


def test_sample_documents_round_trip_through_token_files(spark, tokenizer_file):
    data_dir = get_sample_dir("sf0.001")
    docs = sorted(read_table(spark, data_dir, "documents").collect())
    token_ids = reference_token_ids(tokenizer_file, [doc.text for doc in docs], 2)
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for doc, start, ids in zip(docs, starts, token_ids)
    ]
    assert_rows_equal(queries.token_id_files(spark, data_dir), expected)


def test_edge_case_rows_are_stored_in_order_across_shards(
    spark, tokenizer_file, tmp_path
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "with space%")
    rows = [
        (-5, prose(rng, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [(2**40 + i, prose(rng, 300)) for i in range(40)] + [(None, "no id")]
    docs = with_conflicting_columns(make_texts_df(spark, rows), "tie", "start", "ids")
    manifest = sorted(
        write_token_files(docs, output_dir, tokenizer_file, 50256, 1500).collect()
    )
    assert len(manifest) > 10

    token_ids = reference_token_ids(tokenizer_file, [text for _, text in rows], 50256)
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], s, len(ids), packed(ids))
        for row, s, ids in zip(rows, starts, token_ids)
    ]
    assert_rows_equal(read_token_files(spark, output_dir), expected)

    with pa.OSFile(f"{output_dir}/shards/{manifest[0].file}") as source:
        assert (
            ShardReader(source).ids(70_000, 73_001).tolist()
            == token_ids[0][70_000:73_001]
        )
        assert source.size() < 2.3 * manifest[0].n_tokens
    with pytest.raises(ValueError, match="not a whole"):
        ShardReader(pa.BufferReader(b"half a shard"))
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file, 50256)


def test_ignores_files_from_failed_task_attempts(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    class FailOnceShardWriter(ShardWriter):
        def finish(self) -> None:
            super().finish()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    monkeypatch.setattr(token_files, "ShardWriter", FailOnceShardWriter)
    docs = make_texts_df(spark, [(doc_id, "two words") for doc_id in range(20)])
    manifest = write_token_files(docs, str(tmp_path), tokenizer_file, 2)
    assert len(list(tmp_path.glob("shards/*.s8b"))) == 2 * manifest.count()
    result = read_token_files(spark, str(tmp_path)).drop("ids")
    assert_rows_equal(result, [(doc_id, 3 * doc_id, 3) for doc_id in range(20)])


def test_empty_corpus_round_trips(spark, tokenizer_file, tmp_path):
    assert (
        write_token_files(
            make_texts_df(spark, []), str(tmp_path), tokenizer_file, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
