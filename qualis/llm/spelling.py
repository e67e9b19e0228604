"""Groups of words that differ by a single letter, such as misspellings.

Two words with one letter between them are equal in the first or in the second
half of the longer one, up to the place of the edit. Words are therefore dealt
by either half and compared only with those that share it: blocks of words are
laid out as matrices of code points, padded to equal width, and each pair of
blocks gives the lengths of all common prefixes and suffixes at once. If these
reach the longer word's length less one, a single edit separates the two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.session import checkpointed

#: Latin letters, and what runs of them are lower-cased by.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, FEWEST = 5, 3
#: Halves shared by more words than this are divided further, down to single letters.
CROWDED = 4096
#: Words of a block.
BLOCK = 256
NEAR = "word string, near long, form struct<rank:bigint,word:string>"


def words(text: Column | str) -> Column:
    """All runs of Latin letters of a text, A-Z lower-cased, as an array. NULL gives NULL."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def _keys(parts: str) -> str:
    """Keys of ``word``: for it as the longer and as the shorter of a pair, its
    letters before and after each part of the longer one that may hold the edit.
    ``parts``: an SQL array of structs (first, last) over the length ``size``."""
    key = "named_struct('size', size, 'first', part.first, 'last', part.last, 'before', left(word, part.first), 'after', right(word, size - part.last))"
    return f"explode(flatten(transform(array(length(word), length(word) + 1), size -> transform({parts}, part -> {key})))) AS key"


HALVES = _keys("array(named_struct('first', 0, 'last', size div 2), named_struct('first', size div 2, 'last', size))")
#: The same for single letters, within the halves that are crowded.
SINGLE = (
    "explode(transform(sequence(key.first, key.last - 1), at -> named_struct('size', key.size, 'first', at, 'last', at + 1, "
    "'before', left(word, at), 'after', right(word, key.size - at - 1)))) AS key"
)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` has in common with each of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint16)
    for i in range(a.shape[1]):
        same &= a[:, i, None] == b[:, i]
        if not same.any():
            break
        length += same
    return length


class Tile:
    """Words as code points, padded with zeros on the right and on the left."""

    def __init__(self, words: list[str]):
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(self.size.max())
        self.right = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        # From the last letter backwards; the padding of shorter words comes last here too.
        self.left = np.array([word[::-1] for word in words], f"U{width}").view(np.uint32).reshape(len(words), width)

    def near(self, other: Tile, group: np.ndarray, others: np.ndarray, size: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of the same group that are a single edit apart, within the part
        of the longer word that the group stands for."""
        width = min(self.right.shape[1], other.right.shape[1])
        longer = np.maximum(self.size[:, None], other.size)
        prefix = np.minimum(common(self.right[:, :width], other.right[:, :width]), np.minimum(self.size[:, None], other.size))
        possible = (group[:, None] == others) & (longer == size[:, None]) & (np.minimum(self.size[:, None], other.size) >= longer - 1)
        # An edit that could have several places counts at the last one.
        possible &= (prefix >= first[:, None]) & (prefix < last[:, None])
        suffix = np.minimum(common(self.left[:, :width], other.left[:, :width]), np.minimum(self.size[:, None], other.size))
        return np.nonzero(possible & (prefix + suffix >= longer - 1))


def compare(rows: pa.Table) -> pa.RecordBatch:
    """Per word and key, how many words are near and the most frequent of them.
    ``rows`` are sorted by key and hold whole groups."""
    names, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    key = {name: rows["key"].combine_chunks().field(name) for name in ("size", "first", "last", "before", "after")}
    codes = [part.dictionary_encode().indices.to_numpy() if pa.types.is_string(part.type) else part.to_numpy() for part in key.values()]
    new = np.concatenate(([True], np.any([c[1:] != c[:-1] for c in codes], axis=0)))
    group = np.cumsum(new)
    size, first, last = codes[:3]
    tiles = [(i, Tile(names[i : i + BLOCK])) for i in range(0, len(names), BLOCK)]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for number, (i, a) in enumerate(tiles):
        mine = slice(i, i + BLOCK)
        for j, b in tiles[number:]:
            theirs = slice(j, j + BLOCK)
            if group[theirs][0] > group[mine][-1]:
                break
            x, y = a.near(b, group[mine], group[theirs], size[mine], first[mine], last[mine])
            left.append(x + i)
            right.append(y + j)
            if i != j:
                left.append(y + j)
                right.append(x + i)
    a, b = np.concatenate(left), np.concatenate(right)
    place = np.argsort(np.argsort(np.array(names)))
    order = np.lexsort((place[b], -counts[b], a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    best = b[starts].tolist()
    near = np.diff(np.append(starts, len(a)))
    forms = pa.StructArray.from_arrays([pa.array(-counts[best], pa.int64()), pa.array([names[i] for i in best], pa.string())], ["rank", "word"])
    return pa.RecordBatch.from_arrays([pa.array([names[i] for i in a[starts].tolist()], pa.string()), pa.array(near, pa.int64()), forms], ["word", "near", "form"])


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a sorted partition's words, holding back the last group of each
    batch until it is whole. Groups are bounded by ``CROWDED``."""
    held: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        final, whole = rows["key"][-1], len(rows)
        while whole and rows["key"][whole - 1] == final:
            whole -= 1
        if whole:
            yield compare(rows.slice(0, whole))
        held = rows.slice(whole)
    if held:
        yield compare(held)


def near_words(counts: DataFrame) -> DataFrame:
    """Per word of ``counts`` (distinct ``word``, ``n``): ``near``, the number of
    words a single edit away, and ``form``, the most frequent of them (of equals
    the smallest), as its negative count (``rank``) and ``word``."""
    keyed = counts.select("word", "n", F.expr(HALVES))
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    marked = keyed.join(crowded, "key", "left")
    split = marked.where("crowded").select("word", "n", F.expr(SINGLE))
    dealt = marked.where("crowded IS NULL").select("word", "n", "key").union(split)
    found = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compared, NEAR)
    alone = counts.select("word", F.lit(0).cast("long").alias("near"), F.lit(None).cast("struct<rank:bigint,word:string>").alias("form"))
    return found.union(alone).groupBy("word").agg(F.sum("near").alias("near"), F.min("form").alias("form"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``; no
    cycles): the last word on the way from form to form. Each step doubles the
    distance covered, so few are needed."""
    paths = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        paths = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return paths


def variants(occurrences: DataFrame, word: str = "word", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Spelling variants among the words that occur, one row each in ``occurrences``.

    Returns every distinct word of at least ``shortest`` characters and
    ``fewest`` occurrences: ``word``; ``form``, the most frequent word a single
    inserted, deleted or replaced character away, if that occurs at least twice
    as often, else NULL; ``root``, where following the forms ends (the word
    itself if it has none); ``n``, its occurrences; ``n_near``, the number of
    words a single edit away; and ``form_n``, the form's occurrences.

    NULL words are ignored; words are compared exactly, case included."""
    counts = occurrences.where(F.char_length(word) >= shortest).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= fewest)
    counts = checkpointed(counts)
    found = near_words(counts).join(counts, "word")
    better = -F.col("form.rank") >= 2 * F.col("n")
    found = checkpointed(found.select("word", F.when(better, F.col("form.word")).alias("form"), "n", F.col("near").alias("n_near"), F.when(better, -F.col("form.rank")).alias("form_n")))
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
