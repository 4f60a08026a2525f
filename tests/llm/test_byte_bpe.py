"""Test the BPE transducer against tiktoken, and streaming decoding against ``bytes.decode``."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chaffline.llm import byte_bpe, queries
from chaffline.llm.tables import read_table
from chaffline.llm.tokenizing import resolve_tokenizer_path
from chaffline.llm.transducer import BpeTransducer
from chaffline.llm.utf8 import Utf8StreamDecoder
from chaffline.sources.tables import create_local_df
from tests.compare import assert_rows_equal, get_sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_file):
    return byte_bpe.read_ranks(ranks_file)


def make_reference_encoder(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encoder_matches_tiktoken(ranks):
    encoder = byte_bpe.text_encoder(ranks)
    reference_encode = make_reference_encoder(ranks)

    @settings(deadline=None, max_examples=1000)
    @given(st.text("aeinst é.,!'1 \n\t  \x1c\x85汉字Пр😀", max_size=40) | st.text())
    def check(text):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)

    check()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=5),
    st.sampled_from([3, 1000]),
)
def test_transducer_respects_arbitrary_ranks_with_state_eviction(
    merges, texts, max_arcs
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = BpeTransducer(ranks, max_arcs)
    reference_encode = make_reference_encoder(ranks, ".+")
    assert [transducer.encode(text.encode()) for text in texts] == list(
        map(reference_encode, texts)
    )


def test_transducer_emits_tokens_with_bounded_buffering(ranks):
    id_to_bytes = {rank: token for token, rank in ranks.items()}
    max_token_len = max(map(len, ranks))
    transducer = BpeTransducer(ranks)
    state = BpeTransducer.START
    buffered_bytes = 0
    for byte in (prose(random.Random(1), 2000).replace(" ", "") + "a" * 3000).encode():
        state, emitted = transducer.step(state, byte)
        buffered_bytes += 1 - sum(len(id_to_bytes[token_id]) for token_id in emitted)
        assert buffered_bytes <= 2 * max_token_len


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_stream_decoder_matches_builtin_decode(chunks):
    decoder = Utf8StreamDecoder()
    all_bytes = b"".join(map(bytes, chunks))
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == all_bytes.decode(errors="replace")


def test_detokenizer_emits_multibyte_character_on_last_token(ranks):
    ids = [[ranks[bytes([byte])]] for byte in "é😀".encode()]
    assert list(byte_bpe.Detokenizer(ranks).stream(ids)) == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "",
    ]


def test_sample_documents_round_trip(spark, ranks):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = get_sample_dir("sf0.001")
    reference_encode = make_reference_encoder(ranks)
    encoded_docs = [
        (doc, reference_encode(doc.text))
        for doc in read_table(spark, data_dir, "documents").collect()
    ]
    assert_rows_equal(
        queries.byte_bpe_round_trip(spark, data_dir),
        [
            (
                d.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(d.text),
            )
            for d, ids in encoded_docs
        ],
    )


def test_edge_case_rows_round_trip(spark, ranks, ranks_file):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, prose(random.Random(2), 300_000)),
    ]
    docs_df = with_conflicting_columns(
        make_texts_df(spark, rows), "ids", "decoded", "other"
    )
    decoded_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(docs_df, ranks_file), ranks_file, 101
    )
    reference_encode = make_reference_encoder(ranks)
    assert_rows_equal(
        decoded_df,
        [(i, t, reference_encode(t or ""), t or "", "the caller's") for i, t in rows],
    )
    assert byte_bpe.encode_texts(make_texts_df(spark, []), ranks_file).collect() == []


def test_invalid_ids_decode_to_replacement_character(spark, ranks, ranks_file):
    a_id, lead_byte_id = ranks[b"a"], ranks[b"\xe2"]
    id_lists = [
        None,
        [],
        [a_id, None, -1, 10**6, a_id],
        [lead_byte_id, a_id, lead_byte_id],
    ]
    encoded_df = create_local_df(
        spark, enumerate(id_lists), "doc_id bigint, ids array<int>"
    )
    decoded_df = byte_bpe.decode_ids(encoded_df, ranks_file).drop("ids")
    assert_rows_equal(decoded_df, [*enumerate(["", "", "a���a", "�a�"])])
