"""Byte-level BPE encoding and decoding of text columns, using a merge ranks file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from chaffline.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    with_arrow_columns,
)
from chaffline.llm.tokenizing import TextEncoder
from chaffline.llm.transducer import BpeTransducer
from chaffline.llm.utf8 import Utf8StreamDecoder

# Standard byte-level BPE pre-tokenization: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_CHUNK_SIZE = 4096


class Detokenizer:
    """Incrementally decodes token ids to text. Null or unknown ids decode to U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._unknown = max(ranks.values()) + 1
        id_to_token = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            id_to_token[rank] = token
        self._spellings = pa.array(id_to_token, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the complete characters for each chunk of ids, then flush any incomplete bytes."""
        decoder = Utf8StreamDecoder()
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            lookup_ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            yield decoder.feed(
                to_bytes_and_offsets(self._spellings.take(lookup_ids))[0].tobytes()
            )
        yield decoder.finish()


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    fields = Path(ranks_file).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """Build an encoder that applies the BPE transducer to each match of ``pattern``."""
    transduce = BpeTransducer(ranks).encode
    find_matches = regex.compile(pattern).finditer

    def encode(fragment: str) -> list[int]:
        return [
            token
            for match in find_matches(fragment)
            for token in transduce(match[0].encode())
        ]

    return TextEncoder(encode, cut=pattern == SPLIT_PATTERN)


def encode_texts(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, without special tokens.

    Null or empty text produces an empty list. The ranks file is only needed on the driver.
    """
    encode = _make_column_encoder(docs.sparkSession, read_ranks(ranks_file), pattern)
    return with_arrow_columns(
        docs, ["text"], "ids array<int>", lambda texts: [encode(texts)]
    )


def decode_ids(
    encoded_df: DataFrame, ranks_file: str, chunk_size: int = DECODE_CHUNK_SIZE
) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``. A null list decodes to an empty string.

    Unknown ids and invalid UTF-8 sequences decode to U+FFFD.
    """
    decode = _make_column_decoder(
        encoded_df.sparkSession, read_ranks(ranks_file), chunk_size
    )
    return with_arrow_columns(
        encoded_df, ["ids"], "decoded string", lambda id_lists: [decode(id_lists)]
    )


def encode_and_decode(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode_texts` then :func:`decode_ids` in one Python worker instead of two."""
    ranks = read_ranks(ranks_file)
    encode = _make_column_encoder(docs.sparkSession, ranks, pattern)
    decode = _make_column_decoder(docs.sparkSession, ranks, DECODE_CHUNK_SIZE)

    def round_trip(texts: pa.Array) -> list:
        ids = encode(texts)
        return [ids, decode(ids)]

    return with_arrow_columns(
        docs, ["text"], "ids array<int>, decoded string", round_trip
    )


def _make_column_encoder(
    spark: SparkSession, ranks: dict[bytes, int], pattern: str
) -> Callable:
    get_encoder = broadcast_with_worker_cache(
        spark, partial(text_encoder, pattern=pattern), ranks
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return encode


def _make_column_decoder(
    spark: SparkSession, ranks: dict[bytes, int], chunk_size: int
) -> Callable:
    get_detokenizer = broadcast_with_worker_cache(spark, Detokenizer, ranks)

    def decode_row(ids: np.ndarray) -> str:
        chunks = (
            ids[start : start + chunk_size] for start in range(0, len(ids), chunk_size)
        )
        return "".join(get_detokenizer().stream(chunks))

    def decode(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return [decode_row(ids[start:stop]) for start, stop in pairwise(offsets)]

    return decode
