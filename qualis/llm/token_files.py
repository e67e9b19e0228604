"""Token ids of documents in ORC files, for training jobs that read by range.

Documents lie in ascending id order, one row each, with their tokens as an
integer array that ORC run-length encodes. Row indexes and a Bloom filter on
the document id let readers skip stripes and row groups without the wanted
documents, and stripes can be read in parallel.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from qualis.llm.bpe import byte_characters
from qualis.llm.text import WHITE_SPACE, blocks, look_up, strings
from qualis.session import checkpointed

#: Bytes of cached words and ids per Python worker.
CACHE_BYTES = 80 << 20
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


class WordIds:
    """Ids of words by a tokenizer that drops white space, kept in a cache."""

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        # The tokenizer's normalisation only lower-cases words of Latin letters and
        # ASCII signs, so its model can take their parts directly.
        special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.is_plain = re.compile(rf"(?!.*(?:{special or '$.'}))[!-~\xc0-\u024f]+").fullmatch
        self.split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.characters = byte_characters()
        self.tokenize = self.tokenizer.model.tokenize
        self.end = np.array([end], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.held = 0

    def plain(self, word: str) -> bytes:
        """Ids of a plain word."""
        parts = self.split(word.lower())
        if not word.isascii():
            parts = [part.encode().decode("latin-1").translate(self.characters) for part in parts]
        return array("I", [token.id for part in parts for token in self.tokenize(part)]).tobytes()

    def learn(self, new: list[str]) -> None:
        plain = list(filter(self.is_plain, new))
        rest = list(set(new).difference(plain))
        ids = list(map(self.plain, plain))
        ids += [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self.known.update(zip(plain + rest, ids, strict=True))
        self.held += sum(map(len, new)) + sum(map(len, ids)) + 150 * len(new)

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of words, as little-endian 32-bit integers. The empty word ends a text."""
        if self.held > CACHE_BYTES or not self.known:
            self.known, self.held = {"": self.end}, 0
        found = list(map(self.known.get, words))
        self.learn([word for word, ids in zip(words, found, strict=True) if ids is None])
        return [self.known[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        return look_up([[*words(text), ""] for text in texts], self.ids)


_words = re.compile(f"[^{WHITE_SPACE}]+").findall


def words(text: str) -> list[str]:
    """Words between white space; ``split`` also splits at four control characters that are none."""
    return _words(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


@lru_cache(maxsize=2)
def word_ids(definition: str, end: int) -> WordIds:
    return WordIds(definition, end)


def encode(text: Column | str, definition: str, end: int) -> Column:
    """Token ids (``array<int>``) of a text column followed by the id ``end``,
    by a tokenizer with this JSON ``definition`` that lower-cases text and drops
    white space. No special tokens are added but ``end``. NULL and empty texts
    give ``end`` alone."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        encoded = [word_ids(definition, end).encode(strings(block)) for block in blocks(column)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    return ids(text)


def write(docs: DataFrame, path: str, definition: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Write ``doc_id`` and ``tokens`` of all documents to new ORC files under
    ``path``, in ascending id order across and within files. NULL ids come
    first; documents that share an id are ordered by text."""
    ordered = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("body")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "body")
    ordered.select("doc_id", encode("body", definition, end).alias("tokens")).write.options(**ORC_OPTIONS).orc(path)


@F.arrow_udf(LongType())
def checksum(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return pa.array([crc32(x.values.to_numpy().astype("<i4").tobytes()) for x in tokens], pa.int64())


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of written files. Filters on ``doc_id`` skip
    files' stripes and row groups by their statistics and Bloom filters."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document its ``doc_id``, ``start`` (number of ids in all documents
    before it), ``n_tokens`` and ``ids_crc32``, all from the files."""
    rows = checkpointed(read(spark, path).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), checksum("tokens").alias("ids_crc32"), F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row")))
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # Files are named in the order of their contents; there is one row for each.
    before = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("within", within).join(before, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
