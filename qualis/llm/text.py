"""Helpers for the text columns that operators read in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The characters of Unicode's White_Space property.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A word with the white space before it, or the white space at the end. A
#: tokenizer that splits text at white space never joins two such pieces.
pieces = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

#: Upper-case A-Z to lower case; every other ASCII character that is no letter or digit to a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def blocks(column: pa.Array, limit: int = 4 << 20) -> Iterator[pa.Array]:
    """Slices of a text column that hold about ``limit`` bytes of text each
    (one text at least), so that working memory doesn't grow with the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def strings(column: pa.Array) -> list[str]:
    """Texts, NULL as an empty one."""
    return [text or "" for text in column.to_pylist()]


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of texts, NULL as an empty one."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def look_up(texts: list[list[str]], ids: Callable[[list[str]], list[bytes]]) -> pa.ListArray:
    """The token ids of each text, given in parts. ``ids`` is asked once for
    all distinct parts and gives their ids as little-endian 32-bit integers."""
    parts = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
    if not len(parts):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    found = pa.array(ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, texts)])] // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(data, "<i4", ends[-1])))


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def shingle_hashes(text: bytes, width: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included.

    Words are split at ASCII white space after lower-casing A-Z. A text of
    fewer words gives the hash of all of them, one without words gives none."""
    words = text.lower().split()
    if len(words) <= width:
        runs = [b" ".join(words)] if words else []
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64)
