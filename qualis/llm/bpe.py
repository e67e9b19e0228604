"""Byte-level BPE encoding and decoding with a given vocabulary.

Many words are merged at once: their symbols lie in one flat array, every
adjacent pair is looked up by binary search among the sorted pairs of the
vocabulary, and each round merges the lowest-ranked pair of every word. Words
seen before come from a cache of bounded size in each Python worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from qualis.llm.text import blocks, look_up, pieces, strings

#: How byte-level BPE splits text before merging (contractions, words, numbers, other signs, white space).
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes of cached words and ids per Python worker.
CACHE_BYTES = 96 << 20
UNRANKED = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is printable Latin-1, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class BytePairs:
    """The vocabulary of a byte-level BPE tokenizer, from its JSON definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: name for name, i in {**vocabulary, **self.special}.items()}
        self.size = max(names) + 1
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.text = pa.array([bytes(byte_of[c] for c in names.get(i, "")) for i in range(self.size)], pa.large_binary())
        self.first = np.array([vocabulary[c] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[self.ranks]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, bytes] = {}
        self.held, self.most = 0, CACHE_BYTES

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has."""
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ended = [(word[:0], symbols[:0])]
        while len(symbols):
            same_word = word[1:] == word[:-1]
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            rank = np.full(len(symbols), UNRANKED)
            found = np.flatnonzero(same_word & (self.pairs[at] == pairs))
            rank[found] = self.ranks[at[found]]
            starts = np.flatnonzero(np.concatenate(([True], ~same_word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            done = lowest == UNRANKED
            ended.append((word[done], symbols[done]))
            left = np.flatnonzero((rank == lowest) & ~done)
            # Of overlapping equal pairs (as in "aaa"), the first, third and so on merge.
            order = np.arange(len(left))
            run = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) != 1, order, 0))
            left = left[(order - run) % 2 == 0]
            symbols[left] = self.merged[at[left]]
            stay = ~done
            stay[left + 1] = False
            word, symbols = word[stay], symbols[stay]
        word, symbols = (np.concatenate(parts) for parts in zip(*ended, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def learn(self, new: list[str]) -> None:
        """Encode pieces of text and keep their ids as little-endian 32-bit integers."""
        words = list(map(PRE_TOKENS.findall, new))
        distinct = list(set(chain.from_iterable(words)))
        ids, counts = self.merge(list(map(str.encode, distinct)))
        data, ends = ids.astype("<i4").tobytes(), (np.cumsum(counts) * 4).tolist()
        of_word = dict(zip(distinct, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True)).__getitem__
        encoded = [b"".join(map(of_word, parts)) for parts in words]
        self.known.update(zip(new, encoded, strict=True))
        self.held += sum(map(len, encoded)) + sum(map(len, new)) + 150 * len(new)

    def ids(self, parts: list[str]) -> list[bytes]:
        """Ids of special tokens and pieces of text, as little-endian 32-bit integers."""
        if self.held > self.most or not self.known:
            self.known = {name: np.array([i], "<i4").tobytes() for name, i in self.special.items()}
            self.held = 0
        found = list(map(self.known.get, parts))
        self.learn([part for part, ids in zip(parts, found, strict=True) if ids is None])
        return [self.known[part] if ids is None else ids for part, ids in zip(parts, found, strict=True)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        return look_up(list(map(self.split, texts)), self.ids)

    def split(self, text: str) -> list[str]:
        if not any(name in text for name in self.special):
            return pieces(text)
        parts = self.split_special(text)
        return [p for part in parts for p in ([part] if part in self.special else pieces(part))]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Text of each list of ids; None for a missing list."""
        tokens = self.text.take(ids.flatten())
        _, offsets, data = tokens.buffers()
        stops = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        ends = np.frombuffer(offsets, np.int64)[stops].tolist() if len(tokens) else [0] * len(ids)
        text = data.to_pybytes() if len(tokens) else b""
        present = ids.is_valid().to_pylist()
        return [text[a:b].decode("utf-8", "replace") if there else None for a, b, there in zip([0, *ends], ends, present, strict=False)]


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode(text: Column | str, definition: str, cache_bytes: int = CACHE_BYTES) -> Column:
    """Token ids (``array<int>``) of a text column, as the tokenizer with this
    JSON ``definition`` gives them without adding special tokens; special
    tokens that a text spells out become their ids.

    NULL and empty texts give an empty array. Texts may have any length. Each
    Python worker keeps about ``cache_bytes`` of words that it has seen."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        vocabulary(definition).most = cache_bytes
        encoded = [vocabulary(definition).encode(strings(block)) for block in blocks(column)]
        pa.default_memory_pool().release_unused()  # the worker outlives this job
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    return ids(text)


def decode(ids: Column | str, definition: str) -> Column:
    """The text that token ids stand for, special tokens included. Bytes that
    are no valid UTF-8 become U+FFFD; NULL gives NULL; an id outside the
    vocabulary raises an error."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        tokens = vocabulary(definition)
        return pa.array([text for i in range(0, len(column), 64) for text in tokens.decode(column.slice(i, 64))], pa.string())

    return text(ids)
