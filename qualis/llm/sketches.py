"""Document fingerprints that tell how much of one text is in another.

A fingerprint keeps the hashes of all word shingles that fall below a fixed
fraction of the hash range, so its size follows the text's and a short text can
be found within a very long one. The smallest hashes are kept as well, so short
texts have some. Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from qualis.llm.text import blocks, shingle_hashes, utf8

#: One hash in so many is kept, and at least this many of a text's smallest ones.
SCALE, LEAST = 16, 64
WIDTH = 5


def keep(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes that a fingerprint retains."""
    hashes = np.unique(hashes)
    return hashes[: max(LEAST, int(np.searchsorted(hashes, np.uint64(2**64 // SCALE))))]


def to_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def covered(hashes: np.ndarray) -> int:
    """The hash up to which a fingerprint is complete."""
    if len(hashes) < LEAST:
        return 2**64 - 1
    return max(int(hashes[-1]), 2**64 // SCALE)


def share(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the first text's distinct shingles that the second has."""
    if not len(part):
        return float(not len(whole))
    limit = np.uint64(min(covered(part), covered(whole)))
    part = part[: np.searchsorted(part, limit, side="right")]
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 0.0


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each text: 16 hex digits for each retained hash, ascending.

    Equal texts have equal fingerprints. NULL, empty and blank texts have an
    empty one; a text of fewer than five words has one shingle."""

    # Copies and neighbouring columns repeat texts within a batch.
    return pa.array([_known(data) for block in blocks(text) for data in utf8(block)], pa.string())


def _known(data: bytes) -> str:
    key = xxhash.xxh3_128_digest(data)
    if key not in _recent:
        if len(_recent) >= 20_000:
            _recent.clear()
        _recent[key] = to_text(keep(shingle_hashes(data, WIDTH)))
    return _recent[key]


_recent: dict[bytes, str] = {}


@F.arrow_udf(DoubleType())
def containment(part: pa.Array, whole: pa.Array) -> pa.Array:
    """Estimated share (0 to 1) of the shingles of the first fingerprint's text
    that occur in the second's. 1 for two empty fingerprints, 0 if one is
    empty; NULL if either is NULL."""
    return pa.array(
        [None if a is None or b is None else share(from_text(a), from_text(b)) for a, b in zip(part.to_pylist(), whole.to_pylist(), strict=True)],
        pa.float64(),
    )


@F.arrow_udf(StringType())
def merge(first: pa.Array, second: pa.Array) -> pa.Array:
    """Fingerprint of two texts taken together, without the shingles across
    their border. NULL counts as an empty fingerprint."""
    return pa.array(
        [to_text(keep(np.concatenate([from_text(a or ""), from_text(b or "")]))) for a, b in zip(first.to_pylist(), second.to_pylist(), strict=True)],
        pa.string(),
    )
