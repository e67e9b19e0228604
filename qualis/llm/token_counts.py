"""Token counts of texts, looked up word by word.

Words repeat, so few of them need the tokenizer. Every task first names the
most frequent words of its own texts; the overall most frequent ones and their
token counts go to all tasks as one table of bounded size. Other words are
encoded once per Python worker and kept in its cache. No word is shuffled but
those short lists.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualis.llm.text import blocks, pieces, strings

#: Words in the table that all tasks get, words that each task names for it, and their longest length.
FREQUENT, NAMED_PER_TASK, LONGEST = 65_536, 8_192, 32
#: Words that a task counts, or a worker caches, before it forgets the rare or all ones.
HELD = 1_000_000


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Tokenizer.from_str(definition)


def frequent_words(texts: DataFrame) -> list[str]:
    """The most frequent words of a one-column DataFrame of texts, each with
    the white space before it. Counts are summed over what each task named."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for block in blocks(batch.column(0)):
                for text in strings(block):
                    seen.update(pieces(text))
                if len(seen) > HELD:
                    seen = Counter(dict(seen.most_common(HELD // 2)))
        top = [(w, n) for w, n in seen.most_common(NAMED_PER_TASK) if len(w) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    named = texts.mapInArrow(name, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in named.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


class WorkerCache(dict):
    """Token counts of words; unknown ones are encoded when asked for."""

    def __init__(self, definition: str):
        self.encode = tokenizer(definition).encode

    def __missing__(self, word: str) -> int:
        if len(self) >= HELD:
            self.clear()
        n = len(self.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST:
            self[word] = n
        return n


@lru_cache(maxsize=2)
def worker_cache(definition: str) -> WorkerCache:
    return WorkerCache(definition)


class Lengths(dict):
    """The frequent words' token counts, backed by the worker's cache."""

    def __missing__(self, word: str) -> int:
        return self.rest[word]


def count_tokens(docs: DataFrame, definition: str, text: str = "text") -> Column:
    """An expression for the token count (``bigint``) of the ``text`` column of
    ``docs``, by the tokenizer with this JSON ``definition``, which must split
    text at white space and keep it (as byte-level BPE does). No special tokens
    are added; one that a text spells out counts as one token.

    NULL and empty texts count 0 tokens. Runs one job to find frequent words."""
    words = frequent_words(docs.select(text))
    encoded = tokenizer(definition).encode_batch(words, add_special_tokens=False)
    table = docs.sparkSession.sparkContext.broadcast({w: len(e.ids) for w, e in zip(words, encoded, strict=True)})
    special = [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]

    @F.arrow_udf("bigint")
    def n_tokens(column: pa.Array) -> pa.Array:
        lengths = Lengths(table.value)
        lengths.rest = worker_cache(definition)
        whole = tokenizer(definition)

        def count(words: str) -> int:
            if any(name in words for name in special):
                return len(whole.encode(words, add_special_tokens=False).ids)
            return sum(map(lengths.__getitem__, pieces(words)))

        return pa.array([count(words) for block in blocks(column) for words in strings(block)], pa.int64())

    return n_tokens(text)
