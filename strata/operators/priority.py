"""Priorities and wording of document differences.

A priority rule ``(scope, path, priority)`` applies to a difference when its
scope equals the difference's endpoint and its path, with one leading ``.``
removed, equals the difference's path exactly. Differences without a rule
get the default. Users can replace the rule table with their own function of
Columns (a ``pandas_udf`` works as well) and the wording with their own
formatter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import format_difference
from strata.operators.diff import difference_detail
from strata.operators.skew import broadcast_if_small

DEFAULT_PRIORITY = "P3"
# Rule tables are configuration; beyond this many rows they join unbroadcast.
MAX_BROADCAST_RULES = 100_000

PriorityRule = Callable[[Column, Column, Column], Column]
Reporter = Callable[[Column, Column, Column], Column]


def normalized_rules(rules: DataFrame) -> DataFrame:
    """Rules keyed by ``(scope, path)`` with one leading dot dropped from the path.

    Two rules that only differ by that dot would both apply; the higher
    priority (``P1`` before ``P2``) is kept so each difference gets one.
    """
    path = F.regexp_replace(F.col("path"), r"^\.", "")
    return (rules.select(F.col("scope").alias("_scope"), path.alias("_path"), "priority")
            .groupBy("_scope", "_path").agg(F.min("priority").alias("_rule_priority")))


def assign_priority(diffs: DataFrame, rules: DataFrame, scope_col: str = "endpoint",
                    path_col: str = "path", default: str = DEFAULT_PRIORITY) -> DataFrame:
    """``diffs`` with a ``priority`` column from the rule table."""
    r = broadcast_if_small(normalized_rules(rules), MAX_BROADCAST_RULES)
    joined = diffs.join(r, (diffs[scope_col] == r["_scope"]) & (diffs[path_col] == r["_path"]), "left")
    return joined.withColumn("priority", F.coalesce(F.col("_rule_priority"), F.lit(default))).drop(
        "_scope", "_path", "_rule_priority")


def assign_priority_with(diffs: DataFrame, rule: PriorityRule, scope_col: str = "endpoint",
                         path_col: str = "path", kind_col: str = "kind",
                         default: str = DEFAULT_PRIORITY) -> DataFrame:
    """``diffs`` with a ``priority`` from ``rule(endpoint, path, kind)``; NULL becomes the default."""
    value = rule(F.col(scope_col), F.col(path_col), F.col(kind_col))
    return diffs.withColumn("priority", F.coalesce(value, F.lit(default)))


def standard_reporter(priority: Column, detail: Column, path: Column) -> Column:
    return format_difference(priority, detail, path)


def word_differences(diffs: DataFrame, reporter: Reporter = standard_reporter) -> DataFrame:
    """``diffs`` (with ``kind, leaf, expected, actual, priority, path``) plus ``message``."""
    detail = difference_detail(F.col("kind"), F.col("leaf"), F.col("expected"), F.col("actual"))
    return diffs.withColumn("message", reporter(F.col("priority"), detail, F.col("path")))
