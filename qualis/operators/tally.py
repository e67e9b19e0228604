"""Value tallies: one scan counts the values of many columns and rule outcomes.

``tally`` emits, for each input row, one entry per measured column (plus one
for the vector of all rule outcomes) and counts rows per (column, value).
Columns keep their native types, so equality is the engine's own: text
compares exactly, 0.0 equals -0.0, NaN equals NaN, and arrays and structs
compare as whole values. Map-side partial aggregation collapses hot values
before the shuffle, so a value that holds a third of the rows costs one row
per task.

The default layout gives each entry one field per distinct value *type* (not
per column), so the shuffled rows stay narrow however many columns are
measured. The ``groupingSets`` layout (one grouping set per column, batched
because a grouping id is a 64-bit mask) is kept as an alternative.

``slot_stats`` folds a tally into per-column statistics - rows, present
and missing counts, distinct values, values seen once, numeric range and
rule outcome counts - in two small aggregates whose size depends on the
number of columns, not on the data.

Expressions are generated as SQL text: one parsed expression per output
column keeps plan construction cheap however many columns are measured.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.values import groupable, has_range, sql_type, value_text_sql

OUTCOMES = "o"
COUNT = "n"
SLOT = "slot"
OWN_BATCH, FIRST_BATCH, BATCH_SUM = "own_batch", "first_batch", "batch_sum"


def value_col(i: int) -> str:
    return f"v{i}"


def sql_case(key: str, mapping: dict, otherwise: str = "NULL") -> str:
    """``CASE key WHEN k THEN v ... END`` over literal SQL fragments."""
    if not mapping:
        return otherwise
    arms = " ".join(f"WHEN {k} THEN {v}" for k, v in mapping.items())
    return f"CASE {key} {arms} ELSE {otherwise} END"


def sql_str(text: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Tally:
    """Counts per (by..., slot, value). A row of slot ``i`` holds its value in
    column ``fields[i]``; the outcome slot (``outcome_slot``, if rules were
    given) holds ``o``. The other value columns of a row are NULL."""

    df: DataFrame
    by: list[str]
    dtypes: list[T.DataType]
    n_rules: int
    #: The column of ``df`` that holds the values of each slot.
    fields: list[str]

    @property
    def n_values(self) -> int:
        return len(self.dtypes)

    @property
    def outcome_slot(self) -> int | None:
        return self.n_values if self.n_rules else None

    @property
    def count_slot(self) -> int:
        """A slot in which every input row is counted exactly once."""
        return self.outcome_slot if self.outcome_slot is not None else 0


def tally(
    df: DataFrame,
    values: list[Column],
    by: list[Column] | None = None,
    rules: list[Column] | None = None,
    batch: int = 32,
    layout: str = "typed",
    arrivals: bool = False,
) -> Tally:
    """Counts rows per value of each expression in ``values`` (and per vector
    of ``rules`` outcomes), within groups of the ``by`` expressions.

    ``layout="typed"`` (default) emits one row per measured column with one
    field per distinct value type, so shuffled rows are as wide as the number
    of types, not of columns, and no column limit applies;
    ``layout="sets"`` uses ``groupingSets`` in batches of ``batch`` columns.

    With ``arrivals``, ``by`` is the number of the batch that brought a row.
    Values are counted over all batches, along with their first batch number
    and the sum of these numbers over their rows."""
    by = list(by or [])
    rules = list(rules or [])
    by_names = [f"b{j}" for j in range(len(by))]
    if not values and not rules:
        raise ValueError("nothing to tally: no columns and no rules")
    if layout == "sets" and len(by) + min(batch, max(len(values), 1)) + 1 > 64:
        raise ValueError("too many grouping columns for one pass; lower the batch size")

    base = df.select(
        *[b.alias(n) for b, n in zip(by, by_names)],
        *[v.alias(value_col(i)) for i, v in enumerate(values)],
        *([F.array(*rules).alias(OUTCOMES)] if rules else []),
    )
    fields = {f.name: f.dataType for f in base.schema.fields}
    dtypes = [fields[value_col(i)] for i in range(len(values))]
    if any(isinstance(d, T.MapType) for d in dtypes):
        base = base.select(
            *by_names,
            *[groupable(F.col(value_col(i)), dtypes[i]).alias(value_col(i)) for i in range(len(values))],
            *([OUTCOMES] if rules else []),
        )
        fields = {f.name: f.dataType for f in base.schema.fields}
    n_values = len(values)
    outcome_slot = n_values if rules else None
    if layout == "typed":
        return _typed_tally(base, by_names, [fields[value_col(i)] for i in range(n_values)], fields.get(OUTCOMES), len(rules), arrivals)

    chunks = [list(range(s, min(s + batch, n_values))) for s in range(0, n_values, batch)] or [[]]
    parts = []
    for k, chunk in enumerate(chunks):
        slots = list(chunk) + ([outcome_slot] if rules and k == 0 else [])
        if not slots:
            continue
        keys = by_names + [OUTCOMES if s == outcome_slot else value_col(s) for s in slots]
        sets = [by_names + [key] for key in keys[len(by_names):]]
        width = len(keys)
        gid_of_slot = {}
        for s, key in zip(slots, keys[len(by_names):]):
            p = keys.index(key)
            gid_of_slot[s] = sum(1 << (width - 1 - q) for q in range(len(by_names), width) if q != p)
        counted = (
            base.select(*keys)
            .groupingSets(sets, *keys)
            .agg(F.count(F.lit(1)).alias(COUNT), F.grouping_id().alias("_gid"))
        )
        slot = sql_case("_gid", {g: s for s, g in gid_of_slot.items()})
        exprs = list(by_names) + [f"CAST({slot} AS INT) AS {SLOT}"]
        for i in range(n_values):
            exprs.append(value_col(i) if i in chunk else f"CAST(NULL AS {sql_type(fields[value_col(i)])}) AS {value_col(i)}")
        if rules:
            exprs.append(OUTCOMES if k == 0 else f"CAST(NULL AS {sql_type(fields[OUTCOMES])}) AS {OUTCOMES}")
        exprs.append(COUNT)
        parts.append(counted.selectExpr(*exprs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Tally(out, by_names, [fields[value_col(i)] for i in range(n_values)], len(rules), [value_col(i) for i in range(n_values)])


def _typed_tally(base: DataFrame, by_names: list[str], dtypes: list[T.DataType], outcome_type, n_rules: int, arrivals: bool = False) -> Tally:
    """Tally with one value field per distinct type: each row is unpivoted to
    one row ``(slot, k0..km)`` per column (only its type's field set) plus one
    for the outcome vector, and equal ones are counted. Unpivoting, unlike an
    exploded array of structs, makes no objects per value."""
    kinds = list(dict.fromkeys(map(sql_type, dtypes)))
    field_of = {k: f"k{j}" for j, k in enumerate(kinds)}
    fields = [field_of[sql_type(d)] for d in dtypes]
    typed = {field_of[k]: k for k in kinds} | ({OUTCOMES: sql_type(outcome_type)} if n_rules else {})
    sources = [(value_col(i), f) for i, f in enumerate(fields)] + ([("outcomes", OUTCOMES)] if n_rules else [])

    named = base.withColumnRenamed(OUTCOMES, "outcomes") if n_rules else base
    empty = [f"CAST(NULL AS {kind}) AS no_{name}" for name, kind in typed.items()] if len(typed) > 1 else []
    entries = ", ".join(
        f"({', '.join(source if name == field else f'no_{name}' for name in typed)}) AS `{slot}`"
        for slot, (source, field) in enumerate(sources)
    )
    query = f"SELECT * FROM {{rows}} UNPIVOT INCLUDE NULLS (({', '.join(typed)}) FOR {SLOT} IN ({entries}))"
    unpivoted = base.sparkSession.sql(query, rows=named.selectExpr("*", *empty))
    if arrivals:
        (number,), by_names = by_names, []
        # Outcomes and missing values are few: counted per batch, their counts can simply be added up.
        own = F.expr(f"IF({present_sql(fields)}, NULL, {number})")
        counted = unpivoted.groupBy(SLOT, *typed, own.alias(OWN_BATCH)).agg(
            F.count(F.lit(1)).alias(COUNT), F.min(number).alias(FIRST_BATCH), F.sum(number).alias(BATCH_SUM)
        )
    else:
        counted = unpivoted.groupBy(*by_names, SLOT, *typed).agg(F.count(F.lit(1)).alias(COUNT))
    return Tally(counted.withColumn(SLOT, F.col(SLOT).cast("int")), by_names, list(dtypes), n_rules, fields)


def _as_double_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return f"CAST(CAST({name} AS INT) AS DOUBLE)"
    return f"CAST({name} AS DOUBLE)"


def present_sql(fields: list[str]) -> str:
    """SQL: TRUE where one of the value columns ``fields`` holds a value."""
    checks = [f"{v} IS NOT NULL" for v in dict.fromkeys(fields)]
    return checks[0] if len(checks) == 1 else f"greatest({', '.join(checks)})"


def number_sql(t: Tally, range_slots: list[int] | None = None) -> str:
    """SQL for the value of a tally row as a double, NULL outside ``range_slots``
    (by default all slots that have a numeric range)."""
    if range_slots is None:
        range_slots = [i for i, d in enumerate(t.dtypes) if has_range(d)]
    numeric = list(dict.fromkeys(_as_double_sql(t.fields[i], t.dtypes[i]) for i in range_slots))
    if not numeric:
        return "CAST(NULL AS DOUBLE)"
    return numeric[0] if len(numeric) == 1 else f"coalesce({', '.join(numeric)})"


def slot_stats(t: Tally, range_slots: list[int] | None = None) -> DataFrame:
    """One row per ``by`` group with ``m``: a map slot -> statistics struct.

    Statistics: ``n_rows`` (input rows), ``n_present`` / ``n_missing`` (rows
    with and without a value), ``n_distinct`` (distinct present values),
    ``n_once`` (present values seen in exactly one row), ``lo`` / ``hi`` (numeric range of
    the slots in ``range_slots``) and, for the outcome slot, ``valid`` and
    ``failed``: per rule, rows where it is TRUE and FALSE.
    """
    present = present_sql(t.fields + ([OUTCOMES] if t.n_rules else []))
    as_num = number_sql(t, range_slots)

    aggs = [
        f"sum({COUNT}) AS n_rows",
        f"sum(IF({present}, {COUNT}, 0)) AS n_present",
        f"sum(IF({present}, 0, {COUNT})) AS n_missing",
        f"count_if({present}) AS n_distinct",
        f"count_if({present} AND {COUNT} = 1) AS n_once",
        f"min({as_num}) AS lo",
        f"max({as_num}) AS hi",
    ]
    if t.n_rules:
        valid = ", ".join(f"sum(IF({OUTCOMES}[{r}], {COUNT}, 0))" for r in range(t.n_rules))
        failed = ", ".join(f"sum(IF(NOT {OUTCOMES}[{r}], {COUNT}, 0))" for r in range(t.n_rules))
        aggs += [f"array({valid}) AS valid", f"array({failed}) AS failed"]
    per_slot = t.df.groupBy(*t.by, SLOT).agg(*[F.expr(a) for a in aggs])
    stats = "struct(" + ", ".join(c for c in per_slot.columns if c not in (*t.by, SLOT)) + ")"
    grouped = per_slot.groupBy(*t.by) if t.by else per_slot.groupBy()
    return grouped.agg(F.expr(f"map_from_entries(collect_list(struct({SLOT}, {stats}))) AS m"))


def with_spec(stats: DataFrame, spec: list[dict], schema: str, keep: list[str] | None = None) -> DataFrame:
    """Joins each stats row with every entry of a small literal spec (one output
    row per entry), e.g. one entry per configured column or rule."""
    keep = ["m"] if keep is None else list(keep)
    rows = F.from_json(F.lit(json.dumps(spec)), f"array<struct<{schema}>>")
    return stats.select(*keep, F.inline(rows))


def slot_text_sql(t: Tally) -> str:
    """SQL for the value of each tally row's own slot, as text (-0.0 as 0.0)."""
    return sql_case(SLOT, {i: value_text_sql(t.fields[i], d) for i, d in enumerate(t.dtypes)}, "CAST(NULL AS STRING)")
