"""Near-duplicate groups of documents by SimHash.

Two fingerprints within the allowed distance have a point halfway between them.
The anchors are the words of a covering code: every point has one within the
code's covering radius. So a fingerprint goes to every anchor of the points
within half the distance of it, and two linked fingerprints meet at one of
them, where they are compared. Anchors that gather very many fingerprints are
replaced by the points themselves, where all that meet are linked and nothing
has to be compared.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.llm.components import connected
from qualis.llm.text import blocks, shingle_hashes, utf8
from qualis.session import checkpointed

WIDTH, DISTANCE = 3, 2
#: Anchors with more fingerprints than this are split into points.
CROWDED = 256
#: First bit, length, generator polynomial and covering radius of the perfect
#: codes (binary Golay twice, Hamming) that together cover bits 0 to 60.
CODES = ((0, 23, 0b110001110101, 3), (23, 23, 0b110001110101, 3), (46, 15, 0b10011, 1))


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, width: int = WIDTH) -> Column:
    """64-bit SimHash (``bigint``) over shingles of ``width`` words, repeats
    included. Texts without words, NULL included, have fingerprint 0."""

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([majority(shingle_hashes(data, width)) for block in blocks(column) for data in utf8(block)], pa.int64())

    return simhash(text)


def _remainders(values: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainder of each value, as a polynomial over GF(2), by the generator."""
    degree = generator.bit_length() - 1
    values = values.copy()
    for bit in range(length - 1, degree - 1, -1):
        values ^= ((values >> bit) & 1) * (generator << (bit - degree))
    return values


@cache
def _corrections() -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per code: its first bit, the remainder of each value of its bits' lower
    and upper halves, and the nearest codeword's difference by remainder."""
    tables = []
    for start, length, generator, radius in CODES:
        errors = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(length), n)])
        nearest = np.zeros(1 << (generator.bit_length() - 1), np.int64)
        nearest[_remainders(errors, length, generator)] = errors
        tables.append((start, _remainders(np.arange(1 << length >> length // 2) << length // 2, length, generator), _remainders(np.arange(1 << length // 2), length, generator), nearest))
    return tables


def nearest_anchor(points: np.ndarray) -> np.ndarray:
    """The anchor of each point: the nearest codeword in each code's bits."""
    anchors = np.zeros_like(points)
    for (start, upper, lower, nearest), (_, length, _, _) in zip(_corrections(), CODES, strict=True):
        bits = (points >> start) & ((1 << length) - 1)
        remainder = upper[bits >> length // 2] ^ lower[bits & ((1 << length // 2) - 1)]
        anchors |= (bits ^ nearest[remainder]) << start
    return anchors


def neighbours(distance: int) -> np.ndarray:
    """Differences to all points within half the distance, rounded up."""
    flips = [sum(1 << b for b in bits) for n in range((distance + 1) // 2 + 1) for bits in combinations(range(64), n)]
    return np.array(flips, np.uint64).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """Each row's distinct values."""
    values = np.sort(values, axis=1)
    new = np.concatenate([np.ones((len(values), 1), bool), values[:, 1:] != values[:, :-1]], axis=1)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *new.sum(axis=1)]), pa.int32()), pa.array(values[new]))


def links(points: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``: two ``node``) that connect all fingerprints within
    ``distance`` bits, directly or through others. ``points`` has distinct
    ``fingerprint`` values and a ``node`` for each."""

    @F.arrow_udf("array<bigint>")
    def anchors(column: pa.Array) -> pa.Array:
        return _lists(nearest_anchor(column.to_numpy()[:, None] ^ neighbours(distance)))

    @F.arrow_udf("array<bigint>")
    def halfway(column: pa.Array, anchor: pa.Array) -> pa.Array:
        near = column.to_numpy()[:, None] ^ neighbours(distance)
        ours = nearest_anchor(near) == anchor.to_numpy()[:, None]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *ours.sum(axis=1)]), pa.int32()), pa.array(near[ours]))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compared(fingerprints: pa.Array, nodes: pa.Array) -> pa.Array:
        found = []
        for prints, names in zip(fingerprints, nodes, strict=True):
            prints, names = (np.array(x.as_py(), np.int64) for x in (prints, names))
            prints = prints.view(np.uint64)  # of signed numbers, bitwise_count counts the absolute value's bits
            i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= distance, 1))
            found.append([{"a": a, "b": b} for a, b in zip(names[i].tolist(), names[j].tolist(), strict=True)])
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    placed = points.select("fingerprint", "node", F.explode(anchors("fingerprint")).alias("anchor"))
    met = placed.groupBy("anchor").count().where("count > 1")
    # The new exchange lets Spark split a crowded anchor's rows in the join.
    shared = checkpointed(placed.join(met, "anchor").repartition("anchor", "fingerprint"))
    few = shared.where(F.col("count") <= CROWDED).groupBy("anchor").agg(F.collect_list(F.struct("fingerprint", "node")).alias("met"))
    direct = few.select(F.explode(compared("met.fingerprint", "met.node")).alias("link")).select("link.*")
    crowd = shared.where(F.col("count") > CROWDED).select("fingerprint", "node", F.explode(halfway("fingerprint", "anchor")).alias("point"))
    hubs = crowd.groupBy("point").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return direct.union(crowd.join(hubs, "point").where("node != hub").select("node", "hub")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH, distance: int = DISTANCE) -> DataFrame:
    """Each document's ``fingerprint`` (``bigint``) and ``component_id``: the
    smallest id among the documents that it reaches through links of at most
    ``distance`` differing bits, itself included. ``distance`` must be even.

    One row per input row, under the id column's name. Texts without words all
    have fingerprint 0 and so belong together. Repeated ids and rows stay as
    they are; rows without an id get their group's smallest id, if it has one."""
    if distance % 2:
        raise ValueError("distance must be even")
    prints = checkpointed(docs.select(F.col(id).cast("bigint").alias("node"), fingerprint(text, width).alias("fingerprint")))
    points = prints.groupBy("fingerprint").agg(F.min("node").alias("node"))
    groups = connected(links(points.where("node IS NOT NULL"), distance))
    labels = points.join(groups, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(F.col("node").alias(id), "fingerprint", "component_id")
