"""Formats of text values, to write validity rules from and to spot stray ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.values import col

# Runs of characters of any script and the one character that stands for each.
RUNS = ((r"[\p{Lu}\p{Lt}]+", "A"), (r"[\p{L}&&[^\p{Lu}\p{Lt}]]+", "a"), (r"\p{Nd}+", "9"))


def pattern(value: Column | str) -> Column:
    """The format of a text: ``A`` for each run of upper-case letters, ``a`` for
    other letters and ``9`` for digits; all other characters stay."""
    for run, sign in RUNS:
        value = F.regexp_replace(value, run, sign)
    return value


def value_patterns(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column among ``columns`` and format: rows, and the fewest and
    most characters of their values. NULL has no format."""
    types = {f.name.lower(): f.dataType for f in dataset.schema.fields}
    texts = [c for c in columns if isinstance(types.get(c.lower()), T.StringType)]
    if not texts:
        return dataset.sparkSession.createDataFrame([], "column string, pattern string, count bigint, min_length int, max_length int")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), col(c).alias("value")) for c in texts])
    values = dataset.select(F.inline(pairs)).where("value IS NOT NULL")
    length = F.char_length("value")
    return values.groupBy("column", pattern("value").alias("pattern")).agg(
        F.count("*").alias("count"), F.min(length).alias("min_length"), F.max(length).alias("max_length")
    )
