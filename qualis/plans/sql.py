"""Expected-result SQL of the queries whose result plain SQL states, by query name.

Each statement runs in DuckDB over the tables registered as views under their
table names; the tests compare every job with its statement.
"""

from __future__ import annotations

from qualis.operators.integrity import ORPHAN_CLAIMS_SQL
from qualis.operators.outliers import NUMERIC_OUTLIERS_SQL
from qualis.operators.profile import NULL_COUNT_SQL, NUMERIC_RANGE_SQL
from qualis.plans.jobs import COMPLETENESS_BY_MONTH_SQL
from qualis.sources.config import (
    ACTIVE_RULES_SQL,
    CHECKED_COLUMNS_SQL,
    RULE_CONFIG_SQL,
    SOURCE_CONFIG_SQL,
    UNIQUENESS_COLUMNS_SQL,
)
from qualis.sources.landing import HEADER_GROUPS_SQL


def oracle_queries() -> dict[str, str]:
    return {
        "source_config": SOURCE_CONFIG_SQL,
        "rule_config": RULE_CONFIG_SQL,
        "checked_columns": CHECKED_COLUMNS_SQL,
        "uniqueness_columns": UNIQUENESS_COLUMNS_SQL,
        "active_rules": ACTIVE_RULES_SQL,
        "header_groups": HEADER_GROUPS_SQL,
        "null_count": NULL_COUNT_SQL,
        "numeric_range": NUMERIC_RANGE_SQL,
        "numeric_outliers": NUMERIC_OUTLIERS_SQL,
        "orphan_claims": ORPHAN_CLAIMS_SQL,
        "completeness_by_month": COMPLETENESS_BY_MONTH_SQL,
    }
