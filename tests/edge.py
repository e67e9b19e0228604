"""The eight-row edge table and its rules, built in the tests (made-up rows)."""

from qualis.functions.rules import RuleRow, UseCase

EDGE_ROWS = [
    (1, "a@x.org", 34, "UK", None),
    (2, "a@x.org", -1, "UK", None),
    (3, None, 51, "FR", None),
    (4, "bad", None, "fr", None),
    (5, "bad", 200, None, None),
    (6, "", 34, "XX", None),
    (7, "c@y.org", -1, "XX", None),
    (8, None, 28, None, None),
]
EDGE_SCHEMA = "id int, email string, age int, country string, note string"

EDGE_RULES = (
    RuleRow("1", "id", "1", "", ""),
    RuleRow("2", "email", "1", "email LIKE '%_@_%'", "Has an at sign"),
    RuleRow("3", "age", "0", "age BETWEEN 0 AND 120", "Plausible age"),
    RuleRow("4", "country", "0", "country IS NULL OR country IN ('UK', 'FR')", "Known or absent"),
    RuleRow("5", "note", "1", "", ""),
)


def edge_use_case(rows=EDGE_RULES, scope=None) -> UseCase:
    return UseCase("EDGE", "SELECT * FROM edge", "edge", "test", scope, tuple(rows))
