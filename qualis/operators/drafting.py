"""Validity rules drafted from the values that a table holds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.rules import RuleRow
from qualis.functions.values import NUMERIC_TYPES, col, is_float, quote
from qualis.operators.tally import slot_stats, tally

#: The most different texts of a closed list, and how many rows there must be for each.
MOST_TEXTS, ROWS_PER_TEXT = 20, 10
DRAFT_SCHEMA = "table_name string, columnName string, kind string, checkUniqueness string, validityRule string"
DESCRIPTIONS = {"complete": "Always filled", "not_negative": "Never negative", "one_of": "One of the usual values"}


@dataclass(frozen=True)
class Draft:
    """One drafted rule, or a column that keeps none (``kind`` None)."""

    column: str
    kind: str | None
    unique: bool
    rule: str | None


def literal(text: str) -> str:
    """A SQL string literal on one line."""
    for sign, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r")):
        text = text.replace(sign, escaped)
    return f"'{text}'"


def draft_rules(df: DataFrame) -> list[Draft]:
    """The rules that every row of ``df`` keeps, per column in schema order:

    * ``complete``: no value is NULL;
    * ``not_negative``: no number is below 0 or NaN;
    * ``one_of``: a text column has at most 20 different texts, each for ten rows or more on average.

    Columns that keep none, or are empty, come once without a rule. ``unique``:
    the column has values and none occurs twice. Values are counted in one scan
    and a second one reads the texts of the columns with few of them."""
    fields = df.schema.fields
    if not fields:
        return []
    first = slot_stats(tally(df, [col(f.name) for f in fields])).first()
    stats = (first["m"] or {}) if first else {}
    few = [
        f.name
        for i, f in enumerate(fields)
        if isinstance(f.dataType, T.StringType) and i in stats and 0 < stats[i]["n_distinct"] <= MOST_TEXTS and stats[i]["n_present"] >= ROWS_PER_TEXT * stats[i]["n_distinct"]
    ]
    texts = dict(zip(few, df.agg(*[F.sort_array(F.collect_set(col(c))) for c in few]).first(), strict=True)) if few else {}
    drafts = []
    for i, f in enumerate(fields):
        name, s = quote(f.name), stats.get(i)
        rules = {}
        if s and s["n_present"]:
            if not s["n_missing"]:
                rules["complete"] = f"{name} IS NOT NULL"
            # NaN counts as greater than all numbers.
            if isinstance(f.dataType, NUMERIC_TYPES) and s["lo"] >= 0 and s["hi"] == s["hi"]:
                rules["not_negative"] = f"{name} IS NULL OR ({name} >= 0{f' AND NOT isnan({name})' if is_float(f.dataType) else ''})"
            if f.name in texts:
                rules["one_of"] = f"{name} IS NULL OR {name} IN ({', '.join(map(literal, texts[f.name]))})"
        unique = bool(s and s["n_present"] and s["n_once"] == s["n_distinct"])
        drafts += [Draft(f.name, kind, unique, rule) for kind, rule in (rules or {None: None}).items()]
    return drafts


def rule_rows(drafts: list[Draft]) -> list[RuleRow]:
    """The drafts as rows of a rules config."""
    return [RuleRow(str(i), d.column, str(int(d.unique)), d.rule or "", DESCRIPTIONS.get(d.kind, "")) for i, d in enumerate(drafts, start=1)]
