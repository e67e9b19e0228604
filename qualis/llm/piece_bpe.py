"""Encoding and decoding with sentencepiece models of the merge (BPE) type.

Every word is merged with an agenda: a queue of its adjacent pairs of symbols
that stand in the vocabulary, best score first and leftmost first among equals.
Merging a pair puts the two new pairs beside it on the agenda. Words of usual
length take their merges side by side, one each at a time, in numpy arrays; long
ones have a heap each, so that their time grows hardly faster than their length.
Words that an Arrow batch brings for the first time are also encoded by the
sentencepiece library, and a difference raises an error. Words seen before come
from a cache of bounded size.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import compress
from operator import add, not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from qualis.llm.text import blocks, look_up, strings

#: The sign that stands for a space in these vocabularies.
SPACE = "▁"
#: Ways to cut text where no piece of the vocabulary can stand on both sides:
#: between letters and other signs and before spaces, or only before spaces.
CUTS = (re.compile(r" *(?:[^\W\d_]+|(?:[\d_]|[^\w ])+)| +"), re.compile(r" *[^ ]+| +"))
#: Words that stand for a text's begin and end ids. No cut leaves a space behind a sign.
BEGIN, END = "< ", "> "
#: Words of more characters have their agenda in a heap.
LONG = 48
#: Words that are merged side by side.
TOGETHER = 2048
#: The place in the order of merges of pairs that are no piece.
NEVER = 1 << 30
#: Stands beside a word's first and last character: one more than the last code point.
NOTHING = 0x110000
#: Bytes of cached words and ids per Python worker.
CACHE_BYTES = 96 << 20


class Pieces:
    """The vocabulary of a merge-type model with byte pieces for unknown characters."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        numbers = list(range(self.library.get_piece_size()))
        names = self.library.id_to_piece(numbers)
        is_byte, is_control, is_unknown = (np.array(kind(numbers)) for kind in (self.library.is_byte, self.library.is_control, self.library.is_unknown))
        self.bytes = {int(names[i][3:5], 16): i for i in np.flatnonzero(is_byte).tolist()}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces")
        ordinary = np.flatnonzero(~(is_byte | is_control | is_unknown)).tolist()
        self.piece = {names[i].replace(SPACE, " "): i for i in ordinary}
        # Equal scores share a place in the order of merges.
        places = np.unique(-np.array(self.library.get_score(ordinary)), return_inverse=True)[1].tolist()
        self.order = dict(zip(self.piece, places, strict=True))
        # Symbols have their piece's id, single characters without a piece a number behind all ids.
        self.size = len(numbers)
        self.single = np.arange(self.size, self.size + NOTHING + 1)
        for piece, i in self.piece.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])
        text = {i: piece.encode() for piece, i in self.piece.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = pa.array([text.get(i, b"") for i in numbers], pa.large_binary())
        cuts = [cut.findall for cut in CUTS if all(map(cut.fullmatch, self.piece))]
        if not cuts:
            raise ValueError("the model has pieces with a space after another character")
        self.words = cuts[0]
        self.known: dict[str, bytes] = {}
        self.held = 0

    def symbol(self, text: str) -> int | None:
        """The number of a piece or single character; None for other text."""
        return self.piece.get(text, int(self.single[ord(text)]) if len(text) == 1 else None)

    @cached_property
    def pairs(self) -> np.ndarray:
        """Every pair of symbols that makes a piece, in order; its piece and place in the order of merges."""
        found = [
            (left << 32 | right, self.piece[piece], place)
            for piece, place in self.order.items()
            for cut in range(1, len(piece))
            if (left := self.symbol(piece[:cut])) is not None and (right := self.symbol(piece[cut:])) is not None
        ]
        return np.array([*sorted(found), (np.iinfo(np.int64).max, 0, NEVER)], np.int64).T.copy()

    def look_up_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes and its place in the order of merges."""
        pairs, joined, places = self.pairs
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        return joined[at], np.where(pairs[at] == wanted, places[at], NEVER)

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Ids of words of similar length, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A row per word, with nothing before its first and after its last character.
        width = int(lengths.max()) + 2
        columns = np.arange(width)
        filled = ((columns > 0) & (columns <= lengths[:, None])).ravel()
        symbols = np.full(len(filled), self.single[NOTHING])
        symbols[filled] = self.single[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        following, previous = np.arange(1, len(filled) + 1), np.arange(-1, len(filled) - 1)
        joined, places = self.look_up_pairs(symbols, np.append(symbols[1:], symbols[0]))
        rows = np.arange(len(words))
        while len(rows):
            best = rows * width + places.reshape(-1, width)[rows].argmin(axis=1)
            going_on = places[best] < NEVER
            rows, best = rows[going_on], best[going_on]
            gone = following[best]
            after = following[best] = following[gone]
            previous[after] = best
            symbols[best] = joined[best]
            filled[gone], places[gone] = False, NEVER
            changed = np.concatenate([previous[best], best])
            joined[changed], places[changed] = self.look_up_pairs(symbols[changed], symbols[following[changed]])
        ids, counts = symbols[filled], np.zeros(len(filled), np.int64)
        counts[filled] = 1
        unknown = ids >= self.size
        if unknown.any():
            characters = list(map(chr, (ids[unknown] - self.size).tolist()))
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(c.encode()) for c in characters]
            counts[filled] = sizes
            ids = np.repeat(ids, sizes)
            ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer("".join(characters).encode(), np.uint8)]
        data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts.reshape(-1, width).sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merged(self, words: list[str]) -> list[bytes]:
        """Ids of words of any length, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order, ids = np.argsort(lengths, kind="stable").tolist(), [b""] * len(words)
        usual = int((lengths <= LONG).sum())
        for start in range(0, usual, TOGETHER):
            some = order[start : min(start + TOGETHER, usual)]
            for i, encoded in zip(some, self.merge_together([words[i] for i in some]), strict=True):
                ids[i] = encoded
        for i in order[usual:]:
            ids[i] = self.word_ids(words[i])
        return ids

    def merge(self, word: str) -> list[str]:
        """The symbols that a word consists of after all merges, in time that grows hardly faster than the word."""
        order, size, symbols = self.order.get, len(word), list(word)
        # Per symbol, by its first character: the place of its pair with the next
        # symbol, and where the symbols beside it start.
        pairs = [*(order(pair, NEVER) for pair in map(add, symbols, word[1:])), NEVER]
        following, previous = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(place, i) for i, place in enumerate(pairs) if place < NEVER]
        heapify(agenda)
        while agenda:
            place, left = heappop(agenda)
            if pairs[left] != place or place == NEVER:
                continue  # one of the two has been merged since
            middle = following[left]
            right = following[left] = following[middle]
            merged = symbols[left] = symbols[left] + symbols[middle]
            symbols[middle], pairs[middle], pairs[left], previous[right] = "", NEVER, NEVER, left
            if right < size:
                pairs[left] = order(merged + symbols[right], NEVER)
                heappush(agenda, (pairs[left], left))
            if left:
                before = previous[left]
                pairs[before] = order(symbols[before] + merged, NEVER)
                heappush(agenda, (pairs[before], before))
        return list(filter(None, symbols))

    def word_ids(self, word: str) -> bytes:
        """A word's ids as little-endian 32-bit integers; unknown characters give those of their bytes."""
        symbols = self.merge(word)
        try:
            return array("i", map(self.piece.__getitem__, symbols)).tobytes()
        except KeyError:
            return array("i", [i for s in symbols for i in ([self.piece[s]] if s in self.piece else map(self.bytes.__getitem__, s.encode()))]).tobytes()

    def check(self, words: list[str], ids: list[bytes]) -> None:
        """Compare words' ids with those that the library gives for all of them
        in one text. Words without a space before them follow a sign that no
        piece joins with them; those of spaces alone have a text each."""
        sign, letter = self.merged([" -", " a"])
        # Most words have a space before them only, and can follow each other as they are.
        usual = [word[0] == " " != word[-1] for word in words]
        texts, ours = ["-" + "".join(compress(words, usual))], [sign + b"".join(compress(ids, usual))]
        for word, encoded in compress(zip(words, ids, strict=True), map(not_, usual)):
            if word.isspace() and word[0] == " ":
                texts.append("-" + word)
                ours.append(sign + encoded)
            else:
                texts[0] += (" -" if word[0].isalpha() else " a") + word
                ours[0] += (sign if word[0].isalpha() else letter) + encoded
        for text, encoded, theirs in zip(texts, ours, self.library.encode(texts, num_threads=1), strict=True):
            if array("i", theirs).tobytes() != encoded:
                raise ValueError(f"the sentencepiece library gives other ids for a word of {text!r}")

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of words, as little-endian 32-bit integers."""
        if self.held > CACHE_BYTES or not self.known:
            self.known = {BEGIN: array("i", [self.library.bos_id()]).tobytes(), END: array("i", [self.library.eos_id()]).tobytes()}
            self.held = 0
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found, strict=True) if ids is None]
        encoded = self.merged(new)
        for i in range(0, len(new), 1000):
            self.check(new[i : i + 1000], encoded[i : i + 1000])
        self.known.update(zip(new, encoded, strict=True))
        self.held += sum(map(len, new)) + sum(map(len, encoded)) + 150 * len(new)
        return [self.known[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def encode(self, texts: list[str], begin: bool, end: bool) -> pa.ListArray:
        first, last = [BEGIN] * begin, [END] * end
        return look_up([first + (self.words(" " + text.replace(SPACE, " ")) if text else []) + last for text in texts], self.ids)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Text of each list of ids; None for a missing list."""
        pieces = self.text.take(ids.flatten())
        _, offsets, data = pieces.buffers()
        stops = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        ends = np.frombuffer(offsets, np.int64)[stops].tolist() if len(pieces) else [0] * len(ids)
        text = data.to_pybytes() if len(pieces) else b""
        parts = [text[a:b].removeprefix(b" ") for a, b in zip([0, *ends], ends, strict=False)]
        return [part.decode("utf-8", "replace") if there else None for part, there in zip(parts, ids.is_valid().to_pylist(), strict=True)]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Pieces:
    return Pieces(model)


def encode(text: Column | str, model: bytes, begin: bool = True, end: bool = True) -> Column:
    """Token ids (``array<int>``) of a text column, as the sentencepiece library
    gives them with this merge-type ``model`` (a model file's bytes), with the
    begin and end ids if wanted.

    NULL and empty texts give only these two. Texts may have any length. Models
    that change text before encoding (other than spaces) are refused by the
    comparison with the library."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        encoded = [vocabulary(model).encode(strings(block), begin, end) for block in blocks(column)]
        pa.default_memory_pool().release_unused()  # the worker outlives this job
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    return ids(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text that token ids stand for, begin and end ids left out. Bytes that
    are no valid UTF-8 become U+FFFD; NULL gives NULL."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        pieces = vocabulary(model)
        return pa.array([text for i in range(0, len(column), 64) for text in pieces.decode(column.slice(i, 64))], pa.string())

    return text(ids)


def packed(ids: pa.Array) -> pa.Array:
    return pa.array([None if x is None or x.values is None else x.values.to_numpy().astype("<i4").tobytes() for x in ids], pa.binary())


@F.arrow_udf(BinaryType())
def as_bytes(ids: pa.Array) -> pa.Array:
    """Token ids as little-endian 32-bit integers, one after the other."""
    return packed(ids)


def round_trip(text: Column | str, model: bytes, begin: bool = True, end: bool = True) -> Column:
    """What ``as_bytes`` and ``decode`` give for the ids of ``encode``: a struct
    of ``ids`` and ``text``. Each text is encoded once, however many expressions
    use the struct; Spark would encode it anew for each use of its ids."""

    @F.arrow_udf("ids binary, text string")
    def encoded_and_decoded(column: pa.Array) -> pa.Array:
        pieces, found = vocabulary(model), [pa.array([], pa.struct({"ids": pa.binary(), "text": pa.string()}))]
        for block in blocks(column):
            ids = pieces.encode(strings(block), begin, end)
            texts = [text for i in range(0, len(ids), 64) for text in pieces.decode(ids.slice(i, 64))]
            found.append(pa.StructArray.from_arrays([packed(ids), pa.array(texts, pa.string())], ["ids", "text"]))
        pa.default_memory_pool().release_unused()  # the worker outlives this job
        return pa.concat_arrays(found)

    return encoded_and_decoded(text)
