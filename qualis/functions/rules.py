"""The resolved configuration of one use case: what to measure and which rules apply.

A use case pairs one sources-config row (the statement that yields the
measured dataset, the table and scope for the invalid-value scan) with its
rule-config rows. The rows are small by nature and are collected once; every
measurement is then a DataFrame expression built from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _blank(text: str | None) -> bool:
    return text is None or text.strip(" ") == ""


def _id_order(text: str | None):
    t = (text or "").strip()
    return (0, int(t), "") if t.isdecimal() else (1, 0, t)


@dataclass(frozen=True)
class RuleRow:
    """One rule-config row, every field as text."""

    id: str | None
    column_name: str | None
    check_uniqueness: str | None
    validity_rule: str | None
    description: str | None

    @property
    def has_rule(self) -> bool:
        return not _blank(self.validity_rule)

    @property
    def flags_uniqueness(self) -> bool:
        return self.check_uniqueness is not None and self.check_uniqueness.strip(" ") == "1"


@dataclass(frozen=True)
class Rule:
    """A distinct (column, rule text) pair; ``index`` numbers it within the use case."""

    index: int
    column: str
    expression: str
    description: str | None


@dataclass(frozen=True)
class SummaryRow:
    """One scorecard row: a configured column without rule, or one of its rules."""

    column: str
    rule: Rule | None
    description: str | None
    flagged: bool


@dataclass(frozen=True)
class UseCase:
    name: str
    sql_statement: str
    table_name: str
    database_name: str
    where_clause: str | None
    rows: tuple[RuleRow, ...] = field(default_factory=tuple)

    @property
    def scope(self) -> str | None:
        """The scope predicate of the invalid-value scan; None means all rows."""
        return None if _blank(self.where_clause) else self.where_clause

    @property
    def table(self) -> str:
        return f"`{self.database_name}`.`{self.table_name}`"

    def _ordered(self) -> list[RuleRow]:
        return sorted(self.rows, key=lambda r: _id_order(r.id))

    @property
    def columns(self) -> list[str]:
        """Distinct non-null column names, exact text, in config order."""
        seen: dict[str, None] = {}
        for r in self._ordered():
            if not _blank(r.column_name):
                seen.setdefault(r.column_name, None)
        return list(seen)

    @property
    def unique_columns(self) -> list[str]:
        flagged = {r.column_name for r in self.rows if not _blank(r.column_name) and r.flags_uniqueness}
        return [c for c in self.columns if c in flagged]

    @property
    def rules(self) -> list[Rule]:
        """Distinct (column, rule) pairs with a non-blank rule on a named column."""
        descriptions: dict[tuple[str, str], list[str]] = {}
        for r in self._ordered():
            if _blank(r.column_name) or not r.has_rule:
                continue
            key = (r.column_name, r.validity_rule)
            descriptions.setdefault(key, [])
            if r.description is not None:
                descriptions[key].append(r.description)
        return [
            Rule(i, column, expression, min(descs) if descs else None)
            for i, ((column, expression), descs) in enumerate(descriptions.items())
        ]

    @property
    def summary_rows(self) -> list[SummaryRow]:
        """Each configured column once if it has no rule, else once per rule."""
        rules = self.rules
        flagged = set(self.unique_columns)
        out: list[SummaryRow] = []
        for c in self.columns:
            own = [r for r in rules if r.column == c]
            if own:
                out.extend(SummaryRow(c, r, r.description, c in flagged) for r in own)
            else:
                descs = [
                    r.description
                    for r in self.rows
                    if r.column_name == c and not r.has_rule and r.description is not None
                ]
                out.append(SummaryRow(c, None, min(descs) if descs else None, c in flagged))
        return out
