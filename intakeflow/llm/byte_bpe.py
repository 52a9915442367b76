"""Byte-level BPE: texts to token ids and back.

Encoding is a reduction over a binary tree.  A long text is cut in halves that
are encoded on their own, and neighbours are joined by encoding a window around
the cut again.  No piece that the tokenizer splits off holds a visible character
followed by white space, so the tokens on either side of such a place never
depend on each other: the window grows until it is bounded by two such places,
and all tokens outside it are final.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts are split before byte pairs are merged; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 14
LEAF_TOKENS = 1 << 14
_FINAL_PLACE = re.compile(r"\S(?=[ \n])")


@lru_cache(maxsize=4)
def _tokenizer(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _encode_leaf(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_ordinary(text), np.uint32)


def encode_text(tokenizer: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """The token ids of one text, the same as encoding it in one go."""
    if len(text) <= leaf_chars:
        return _encode_leaf(tokenizer, text)
    middle = len(text) // 2
    left = encode_text(tokenizer, text[:middle], leaf_chars)
    right = encode_text(tokenizer, text[middle:], leaf_chars)
    return _join(tokenizer, text, middle, left, right)


def _join(tokenizer: tiktoken.Encoding, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    reach, start, stop = 64, None, None
    while start is None or stop is None:
        low, high = max(0, middle - reach), min(len(text), middle + reach)
        if start is None:
            places = [m.end() for m in _FINAL_PLACE.finditer(text, low, middle)]
            start = places[-1] if places else 0 if low == 0 else None
        if stop is None:
            place = _FINAL_PLACE.search(text, middle, high)
            stop = place.end() if place else len(text) if high == len(text) else None
        reach *= 2
    kept = len(left) - len(_encode_leaf(tokenizer, text[start:middle])) if start else 0
    dropped = len(_encode_leaf(tokenizer, text[middle:stop])) if stop < len(text) else len(right)
    return np.concatenate([left[:kept], _encode_leaf(tokenizer, text[start:stop]), right[dropped:]])


def decode_tokens(tokenizer: tiktoken.Encoding, tokens: np.ndarray) -> bytes:
    """The bytes of a run of token ids: those of its halves, one after the other."""
    if len(tokens) <= LEAF_TOKENS:
        return tokenizer.decode_bytes(tokens.tolist())
    middle = len(tokens) // 2
    return decode_tokens(tokenizer, tokens[:middle]) + decode_tokens(tokenizer, tokens[middle:])


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A file of byte-pair ranks; the folder is that of the environment variable TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bpe_encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each whole text as an array of int; null and empty texts have none.

    Strings that look like special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(ranks, pattern)
        ids = [encode_text(tokenizer, t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values)

    # Not deterministic in Spark's sense: columns that read the ids must not encode the text again.
    return encode.asNondeterministic()(text)


def bpe_decode(tokens: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that each array of token ids stands for; null for a null array."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(ranks, pattern)
        return pa.array([None if not x.is_valid else decode_tokens(tokenizer, x.values.to_numpy(zero_copy_only=False)) for x in ids], pa.binary())

    return decode(tokens)


def token_bytes(tokens: Column) -> Column:
    """Each array of token ids as little-endian unsigned 32-bit integers, for storage or a digest."""

    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        return pa.array([x.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if x.is_valid else None for x in ids], pa.binary())

    return pack(tokens)
