"""Test passages in training documents, found with a positional inverted index.

The index consists of segments: rows that hold, for a few megabytes of
documents each, every word's sorted positions. It is a DataFrame that can be
written once and searched often. A search sends the test items to all segments
in blocks of bounded size. For each window of an item it starts from the
positions of the window's rarest word in the segment, moved back by the word's
offset, and keeps those where the next rarest words follow suit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.llm.text import blocks, letter_words, utf8
from qualis.session import checkpointed

#: Words of a window, and how far a word of a proximity match may lie from its place.
WINDOW, SLOP = 10, 2
#: Text bytes of the items that are searched at once, which bounds what every task gets.
BLOCK_BYTES = 16 << 20
#: Empty positions between two documents, so that no match spans both.
GAP = 64
SEGMENT = "segment string, ids array<string>, starts array<int>, lengths array<int>, words binary, counts binary, positions binary"


def terms(text: bytes) -> np.ndarray:
    """64-bit hashes that stand for a text's words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, letter_words(text)), np.uint64)


def segment(ids: list, texts: list[bytes]) -> dict:
    """The positional index of some documents."""
    words = [terms(text) for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths
    flat = np.concatenate(words)
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(flat))
    order = np.argsort(flat, kind="stable")
    distinct, counts = np.unique(flat[order], return_counts=True)
    return {
        "ids": ids, "starts": starts.tolist(), "lengths": lengths.tolist(), "words": distinct.tobytes(),
        "counts": counts.astype(np.int32).tobytes(), "positions": positions[order].astype(np.int32).tobytes(),
    }


def index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index segments of all documents. ``ids`` holds their ids as text; NULL
    and empty texts have no words but are listed; repeated rows are listed each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("segment", pa.string()), ("ids", pa.list_(pa.string())), ("starts", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
        number = 0
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                ids = batch.column(0).slice(done, len(block)).to_pylist()
                done += len(block)
                name = {"segment": f"{TaskContext.get().partitionId()}-{number}"}
                number += 1
                yield pa.RecordBatch.from_pylist([name | segment(ids, utf8(block))], schema)

    return docs.select(F.col(id).cast("string"), text).mapInArrow(build, SEGMENT)


class Windows:
    """The distinct windows of some items: runs of ``width`` consecutive words,
    or all words of an item that has fewer."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.items, windows, sizes, owners = [i for i, _ in items], [], [], []
        for number, (_, text) in enumerate(items):
            words = terms(text)
            size = min(width, len(words))
            if size:
                runs = np.lib.stride_tricks.sliding_window_view(words, size)
                windows.append(np.pad(runs, ((0, 0), (0, width - size))))
                sizes.append(np.full(len(runs), size))
                owners.append(np.full(len(runs), number))
        self.words = np.concatenate(windows) if windows else np.zeros((0, width), np.uint64)
        self.sizes = np.concatenate(sizes) if windows else np.zeros(0, np.int64)
        self.owners = np.concatenate(owners) if windows else np.zeros(0, np.int64)

    def find(self, words: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows, their start positions in the segment, and whether each match
        is exact: the words of the others are up to ``slop`` from their places."""
        at = np.minimum(np.searchsorted(words, self.words), max(len(words) - 1, 0))
        used = np.arange(self.words.shape[1]) < self.sizes[:, None]
        if not len(words) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        present = words[at] == self.words
        possible = np.flatnonzero((present | ~used).all(axis=1))
        at, used = at[possible], used[possible]
        frequency = np.where(used, counts[at], np.iinfo(np.int64).max)
        rarest = np.argsort(frequency, axis=1, kind="stable")
        first = np.cumsum(counts) - counts
        # Word number and position in one sorted key, for binary search.
        keys = np.repeat(np.arange(len(words)), counts) << 32 | positions

        pick = np.take_along_axis(at, rarest[:, :1], 1)[:, 0]
        n = counts[pick]
        window = np.repeat(np.arange(len(possible)), n)
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[pick], n)
        start = positions[entry] - rarest[window, 0]
        exact = np.ones(len(window), bool)
        for rank in range(1, self.words.shape[1]):
            offset = rarest[window, rank]
            needed = used[window, offset]
            word = at[window, offset].astype(np.int64)
            place = start + offset
            least = np.searchsorted(keys, word << 32 | np.maximum(place - slop, 0))
            near = keys[np.minimum(least, len(keys) - 1)]
            close = (least < len(keys)) & (near <= (word << 32 | place + slop))
            there = keys[np.minimum(np.searchsorted(keys, word << 32 | np.maximum(place, 0)), len(keys) - 1)] == (word << 32 | np.maximum(place, 0))
            exact &= ~needed | there
            stay = ~needed | close
            window, start, exact = window[stay], start[stay], exact[stay]
        return possible[window], start, exact


def _runs(item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where a new run of overlapping or adjoining matches of an item begins."""
    return np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (start[1:] > stop[:-1]))))


def _search(segments: DataFrame, items: DataFrame, width: int, slop: int) -> DataFrame:
    windows = segments.sparkSession.sparkContext.broadcast(Windows([(r[0], (r[1] or "").encode()) for r in items.collect()], width))
    match = pa.struct([("item_id", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("exact", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = windows.value
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            starts, lengths = np.array(row["starts"]), np.array(row["lengths"])
            words, counts, positions = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int32).astype(np.int64), np.frombuffer(row["positions"], np.int32).astype(np.int64)
            found: list[list[dict]] = [[] for _ in lengths]
            window, start, exact = query.find(words, counts, positions, slop)
            for kind in (True, False):
                item, begin, end = query.owners[window[exact == kind]], start[exact == kind], start[exact == kind] + query.sizes[window[exact == kind]]
                order = np.lexsort((begin, item))
                item, begin, end = item[order], begin[order], end[order]
                if len(item):
                    new = _runs(item, begin, end)
                    for i, a, b in zip(item[new].tolist(), begin[new].tolist(), np.maximum.reduceat(end, new).tolist(), strict=True):
                        doc = int(np.searchsorted(starts, a + GAP // 2, side="right")) - 1
                        found[doc].append({"item_id": query.items[i], "first": a - int(starts[doc]), "last": b - 1 - int(starts[doc]), "exact": kind})
            rows = [f"{row['segment']}-{i}" for i in range(len(lengths))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string()), pa.array(row["ids"], pa.string()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(match))], ["row", "id", "n_words", "matches"])

    return segments.mapInArrow(search, "row string, id string, n_words long, matches array<struct<item_id:string,first:int,last:int,exact:boolean>>")


def search(segments: DataFrame, items: DataFrame, id: str = "item_id", text: str = "text", width: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Per indexed document its ``id`` (text), ``n_words`` and ``matches`` with
    the items' windows of ``width`` words: ``item_id``, ``first`` and ``last``
    word and whether the match is ``exact``. Matches of one item that overlap or
    adjoin are one. In a proximity match (not ``exact``), every word lies up to
    ``slop`` words from its place.

    Items without words match nothing; NULL ids are allowed. Documents without
    words have no matches. If the items exceed ``BLOCK_BYTES``, the index is
    written to the shared checkpoint folder and searched once per block."""
    items = items.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    if n == 1:
        return _search(segments, items, width, slop).drop("row")
    numbered = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(2 * n)))
    stored = checkpointed(segments)
    parts = [_search(stored, numbered.where(F.col("block") == i).select("id", "text"), width, slop) for i in range(2 * n)]
    found = reduce(DataFrame.unionAll, parts)
    merged = found.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return merged.drop("row")


def words_hit(matches: Column | str) -> Column:
    """How many words of a document lie in at least one exact match."""
    spans = F.array_sort(F.transform(F.filter(matches, lambda m: m["exact"]), lambda m: F.struct(m["first"].cast("long").alias("first"), m["last"].cast("long").alias("last"))))
    start = F.struct(F.lit(-1).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans, start,
        lambda seen, m: F.struct(F.greatest(seen["end"], m["last"]).alias("end"), (seen["n"] + F.greatest(F.lit(0).cast("long"), m["last"] - F.greatest(seen["end"], m["first"] - 1))).alias("n")),
        lambda seen: seen["n"],
    )
