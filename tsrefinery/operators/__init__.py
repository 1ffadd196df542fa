"""Generic relational operators: every one takes and returns DataFrames."""
from tsrefinery.operators.ranking import dedupe_by_key, latest_per_key, top_per_group
from tsrefinery.operators.quality import (
    expect_or_drop,
    expect_or_drop_observed,
    expect_warn,
    observe_rules,
    rule_failures,
)

__all__ = [
    "dedupe_by_key",
    "expect_or_drop",
    "expect_or_drop_observed",
    "expect_warn",
    "latest_per_key",
    "observe_rules",
    "rule_failures",
    "top_per_group",
]
