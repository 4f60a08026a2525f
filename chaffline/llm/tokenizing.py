"""Batch tokenisation that encodes each distinct word only once.

A BPE tokenizer pre-tokenises text with a pattern and never merges across the resulting boundaries.
Texts can therefore be split, using vectorised operations, wherever the pattern guarantees a
boundary. Most fragments are single words that recur, so a bounded cache serves nearly all of them.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chaffline.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    configure_arrow_batch_size,
)
from chaffline.llm.memo import MemoCache
from chaffline.llm.words import WHITE_SPACE, byte_membership_mask

ID_TYPE = np.dtype("<u4")
TOKENIZE_BYTES = 1 << 20

# Bytes that can start a whitespace character: control bytes, space and four UTF-8 lead bytes.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
CLAUSE_PUNCTUATION = b".,;:!?"
ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
ACCENTED_LEAD = ACCENTED_LETTERS.encode()[0]
ACCENTED_TAILS = ACCENTED_LETTERS.encode()[1::2]
LETTERS = string.ascii_letters + ACCENTED_LETTERS

# Covers every kind of split point, to check that splitting does not change a tokenizer's output.
PROBE_TEXT = "One, two:three.\nIt's  4 o'clock!\n\n\tÉté,  \n x?y;z... of the end.\r\n(No) 12 345 "


class TextEncoder:
    """Encodes text columns using a cached per-fragment encoding function."""

    def __init__(
        self, encode_fragment: Callable[[str], list[int]], cut: bool = True
    ) -> None:
        # The cache must not reference self: a cycle would keep it alive on the worker after the job.
        self._memo = MemoCache(partial(_encode_fragments, encode_fragment))
        self._cut = cut

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        If given, ``end_id`` is appended to each text. Null texts are treated as empty.
        """
        data, offsets = to_bytes_and_offsets(texts)
        split_points = (
            _find_safe_split_points(data, offsets) if self._cut else np.unique(offsets)
        )
        fragments = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._memo.look_up(fragments.dictionary)
        token_bytes, fragment_offsets = to_bytes_and_offsets(
            encoded.take(fragments.indices)
        )
        token_ids = token_bytes.view(ID_TYPE)
        token_offsets = (
            fragment_offsets[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return token_ids, token_offsets
        return np.insert(
            token_ids, token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_text_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a ``tokenizers`` file and return a function that tasks call to get its encoder.

    The file only needs to exist on the driver. No special tokens are added, and special-token
    strings in the input are encoded as ordinary text. A tokenizer that is incompatible with the
    split points falls back to encoding whole texts, which is correct but several times slower.
    """
    configure_arrow_batch_size(spark)
    return broadcast_with_worker_cache(
        spark, _build_encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _build_encoder(definition: str) -> TextEncoder:
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def preprocess(text: str) -> str:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer:
            text = "".join(
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    # Normalisation and pre-tokenisation cost three times as much as merging. On a plain word they
    # only map individual letters, so precompute that mapping and call the model directly.
    char_map = {ord(letter): preprocess(letter) for letter in LETTERS}
    char_map[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
    is_plain_word = re.compile(f" ?[{LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode_fragment(text: str) -> list[int]:
        if is_plain_word(text):
            return [token.id for token in tokenize(text.translate(char_map))]
        return encode(text)

    fragment_encoder = TextEncoder(encode_fragment)
    all_added_are_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if all_added_are_special and fragment_encoder.encode(pa.array([PROBE_TEXT]))[
        0
    ].tolist() == encode(PROBE_TEXT):
        return fragment_encoder
    return TextEncoder(encode, cut=False)


def _encode_fragments(
    encode_fragment: Callable[[str], list[int]], fragments: pa.Array
) -> pa.Array:
    raw_fragments = fragments.to_numpy(zero_copy_only=False)
    id_lists = [
        encode_fragment(fragment.decode(errors="replace")) for fragment in raw_fragments
    ]
    token_ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return to_binary_array(token_ids, lengths_to_offsets(list(map(len, id_lists))))


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which splitting does not affect tokenisation.

    These fall at text boundaries, before the last character of a whitespace run, and between a
    letter and clause punctuation.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = byte_membership_mask(
        data[:-1], WHITE_SPACE
    ) & ~byte_membership_mask(data[1:], WHITESPACE_LEAD_BYTES)
    # Skip each text's last byte, since its lookahead byte belongs to the next text.
    is_split[offsets - 1] = False
    punct_idx = 2 + np.flatnonzero(byte_membership_mask(data[2:], CLAUSE_PUNCTUATION))
    follows_accented = (data[punct_idx - 2] == ACCENTED_LEAD) & byte_membership_mask(
        data[punct_idx - 1], ACCENTED_TAILS
    )
    is_split[
        punct_idx[
            follows_accented
            | byte_membership_mask(data[punct_idx - 1], string.ascii_letters.encode())
        ]
    ] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)
