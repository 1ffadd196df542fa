"""Named data-quality rules: warn (count, keep every row) or drop (filter, report).

A rule is a SQL predicate.  A row passes only when the predicate is true, so a NULL
outcome counts as a failure and the counts always agree with the filter.  All rules
are counted in a single aggregate pass with ``count_if``; partial aggregation keeps
the shuffle to one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _passes(rule: str):
    return F.coalesce(F.expr(rule), F.lit(False))


def rule_failures(df: DataFrame, rules: Mapping[str, str], group_by: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*group_by, rule, passed, failed)`` for every named rule."""
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.count_if(_passes(rule)).alias(f"p__{name}"))
        aggs.append(F.count_if(~_passes(rule)).alias(f"f__{name}"))
    wide = df.groupBy(*group_by).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"p__{name}").alias("passed"),
                    F.col(f"f__{name}").alias("failed"),
                )
                for name in rules
            ]
        )
    ).alias("r")
    return wide.select(*group_by, stacked).select(*group_by, "r.rule", "r.passed", "r.failed")


def expect_warn(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Report passed and failed counts per rule without dropping anything."""
    return rule_failures(df, rules)


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every rule, and the per-rule report over the input."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & _passes(rule)
    return df.filter(cond), rule_failures(df, rules)


def observe_rules(df: DataFrame, rules: Mapping[str, str], name: str = "rules") -> tuple[DataFrame, Observation]:
    """Attach per-rule pass/fail counters that fill in during the next action on the result.

    Returns ``(df, observation)``; after writing or otherwise consuming ``df``,
    ``observation.get`` maps ``rows`` and ``failed_<rule>`` to counts.  Unlike
    :func:`rule_failures` this costs no separate pass over the data.
    """
    ob = Observation(name)
    counters = [F.count(F.lit(1)).alias("rows")]
    counters += [F.count_if(~_passes(rule)).alias(f"failed_{rule_name}") for rule_name, rule in rules.items()]
    return df.observe(ob, *counters), ob


def expect_or_drop_observed(df: DataFrame, rules: Mapping[str, str], name: str = "rules") -> tuple[DataFrame, Observation]:
    """Rows passing every rule, with the per-rule failure counts observed on the way."""
    observed, ob = observe_rules(df, rules, name)
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & _passes(rule)
    return observed.filter(cond), ob
