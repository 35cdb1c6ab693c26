"""Version lists of system-versioned entities.

An entity's versions are its current row and its past rows in the history
twin, matched on the business key. Past versions carry the *current*
attributes when listed for display (only their period differs); the as-of
readers in :mod:`strata.operators.temporal` give past attributes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import row_numbers

CURRENT_TAG = "current"
_LATEST = 2 ** 62
HISTORICAL_TAG = "historical"


def current_versions(entities: DataFrame) -> DataFrame:
    """Each current row tagged ``current`` with two NULL period bounds in front."""
    return entities.select(F.lit(CURRENT_TAG).alias("version_type"),
                           F.lit(None).cast("timestamp").alias("start_period"),
                           F.lit(None).cast("timestamp").alias("end_period"),
                           *entities.columns)


def previous_versions(entities: DataFrame, history: DataFrame, key: str = "uwi") -> DataFrame:
    """One ``historical`` row per matching history row, with the current attributes.

    An inner equi-join on the business key; repeated history rows repeat and
    history of entities no longer current gives nothing.
    """
    periods = history.select(F.col(key).alias("_k"), F.col("sys_from").alias("start_period"),
                             F.col("sys_to").alias("end_period"))
    joined = periods.join(entities, periods["_k"] == entities[key], "inner")
    return joined.select(F.lit(HISTORICAL_TAG).alias("version_type"), "start_period", "end_period",
                         *[entities[c] for c in entities.columns])


def all_versions(entities: DataFrame, history: DataFrame, key: str = "uwi") -> DataFrame:
    """Current and past versions in one frame, repeats kept."""
    return current_versions(entities).unionByName(previous_versions(entities, history, key))


def display_order(versions: DataFrame, key: str = "uwi") -> DataFrame:
    """Position of each version as a page lists it: current first, then past
    versions by end descending (open end last), then start descending.

    Each key has one current row (position 1); past rows are numbered with
    :func:`strata.operators.skew.row_numbers`, so a key with very many past
    versions is numbered across many tasks.
    """
    is_cur = F.col("version_type") == F.lit(CURRENT_TAG)
    current = versions.where(is_cur).withColumn("display_pos", F.lit(1))
    past = row_numbers(versions.where(~is_cur), [key],
                       [F.desc_nulls_last("end_period"), F.desc("start_period")],
                       F.coalesce(-F.unix_micros("end_period"), F.lit(_LATEST)), out="display_pos")
    past = past.withColumn("display_pos", (F.col("display_pos") + 1).cast("int"))
    return current.withColumn("display_pos", F.col("display_pos").cast("int")).unionByName(past)


def numbered_versions(entities: DataFrame, history: DataFrame, key: str = "uwi",
                      id_col: str = "id") -> DataFrame:
    """Distinct versions of every current entity, numbered oldest first.

    Past versions (distinct history rows whose key is current) are ordered by
    end ascending with an open end first, then by start; they get 1..N-1 and
    the current row gets N. Returns ``key, id, is_current, sys_from, sys_to,
    version_no``.
    """
    past = (history.distinct().select(key, "sys_from", "sys_to")
            .join(entities.select(key, id_col), key, "inner")
            .withColumn("is_current", F.lit(False)))
    cur = entities.select(key, "sys_from", F.lit(None).cast("timestamp").alias("sys_to"), id_col,
                          F.lit(True).alias("is_current"))
    # Past versions are numbered by end (open end first), then start; the
    # numbering spreads an entity with very many versions over many tasks.
    numbered = row_numbers(past, [key], [F.asc_nulls_first("sys_to"), F.asc("sys_from")],
                           F.coalesce(F.unix_micros("sys_to"), F.lit(-_LATEST)), out="version_no")
    counts = past.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    current = (cur.join(counts, key, "left")
               .withColumn("version_no", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int")).drop("_n"))
    return numbered.unionByName(current.select(*numbered.columns))
