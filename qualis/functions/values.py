"""Column expressions for values: missing tests, canonical text, numeric views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that count as a missing value in landed CSV files, compared
# exactly (case included), whether the field was quoted or not.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quotes a column name so spaces, dots and keywords resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The top-level column ``name``, whatever characters it holds."""
    return F.col(quote(name))


def sql_type(dtype: T.DataType) -> str:
    """The type as SQL text, with the names of struct fields quoted."""
    if isinstance(dtype, T.StructType):
        return f"struct<{','.join(f'{quote(f.name)}:{sql_type(f.dataType)}' for f in dtype.fields)}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{sql_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"map<{sql_type(dtype.keyType)},{sql_type(dtype.valueType)}>"
    return dtype.simpleString()


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def has_range(dtype: T.DataType) -> bool:
    """Types that get a numeric min and max: numbers and booleans."""
    return isinstance(dtype, NUMERIC_TYPES) or isinstance(dtype, T.BooleanType)


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    """NaN becomes NULL for float columns; other columns pass through."""
    if is_float(dtype):
        return F.when(~F.isnan(c), c)
    return c


def missing(c: Column, dtype: T.DataType) -> Column:
    """TRUE where a profiled value is missing: NULL, or NaN in a float column."""
    if is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def groupable(c: Column, dtype: T.DataType) -> Column:
    """A grouping key that compares whole values; maps become sorted entry lists."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def as_double(c: Column, dtype: T.DataType) -> Column:
    """The value as a double for min/max: booleans as 0 and 1."""
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def value_text(c: Column, dtype: T.DataType) -> Column:
    """The engine's standard text of a value, with -0.0 written as 0.0."""
    if is_float(dtype):
        c = F.when(c == F.lit(0.0), F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def cell(c: Column) -> Column:
    """A landed CSV cell: missing-value tokens become NULL, other text is kept."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def value_text_sql(name: str, dtype: T.DataType) -> str:
    """SQL form of ``value_text`` for a column reference ``name``."""
    if is_float(dtype):
        return f"CAST(IF({name} = 0, CAST(0.0 AS {dtype.simpleString()}), {name}) AS STRING)"
    if isinstance(dtype, T.StringType):
        return name
    return f"CAST({name} AS STRING)"
