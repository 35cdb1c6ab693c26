"""Keeping a stored version timeline current.

The store holds the timeline rows, bucketed by well key, a digest of each
well's rows in the four tables, and the high-water mark: the latest system time
seen when it was last refreshed. A refresh finds the wells *touched* since then
- their digest is another one, so rows count that arrive late with an earlier
time, too - recomputes only their timelines and replaces their rows (versions
that no longer exist disappear with them). The first refresh, or one with
``full=True``, rebuilds everything. Rows are written before digests and mark,
so a refresh interrupted in between is simply redone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.wells import timeline_of
from strata.streaming.store import exists, read_live, replace_buckets

MARK_FILE = "_high_water_mark"
DIGESTS = "well_digests"


def _mark_path(store: str) -> str:
    return os.path.join(store, MARK_FILE)


def read_mark(spark: SparkSession, store: str):
    path = _mark_path(store)
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).first()["mark"]


def _latest_time(*frames: DataFrame):
    parts = [f.select(F.greatest(F.col("sys_from"), F.coalesce(F.col("sys_to"), F.col("sys_from"))).alias("t"))
             if "sys_to" in f.columns else f.select(F.col("sys_from").alias("t")) for f in frames]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.max("t")).first()[0]


def well_digests(wells: DataFrame, wells_history: DataFrame, production: DataFrame, production_history: DataFrame) -> DataFrame:
    """``uwi`` and a digest of all its rows, whatever their order; production rows count for live wells.

    Rows are hashed and summed where they are read, so only a few numbers for
    each well are shuffled.
    """
    def summed(rows: DataFrame, key: str, table: int) -> DataFrame:
        number = F.xxhash64(F.lit(table), *rows.columns).cast("decimal(20,0)")
        return rows.groupBy(key).agg(F.sum(number).alias("digest"), F.count(F.lit(1)).alias("rows"))

    own = summed(wells, "uwi", 1).unionByName(summed(wells_history, "uwi", 2))
    facts = summed(production, "well_id", 3).unionByName(summed(production_history, "well_id", 4))
    facts = facts.join(wells.select("uwi", F.col("id").alias("well_id")), "well_id").drop("well_id")
    return own.unionByName(facts).groupBy("uwi").agg(F.sum("digest").alias("digest"), F.sum("rows").alias("rows"))


def touched_wells(digests: DataFrame, known: DataFrame) -> DataFrame:
    """Keys of wells whose digest is new, another one or gone."""
    pairs = digests.alias("new").join(known.alias("old"), "uwi", "full")
    same = F.col("new.digest").eqNullSafe(F.col("old.digest")) & F.col("new.rows").eqNullSafe(F.col("old.rows"))
    return pairs.where(~same).select("uwi")


def refresh(spark: SparkSession, store: str, wells: DataFrame, wells_history: DataFrame,
            production: DataFrame, production_history: DataFrame, full: bool = False) -> DataFrame:
    """Bring the stored timeline up to date with the given tables; returns the touched keys."""
    mark = None if full else read_mark(spark, store)
    new_mark = _latest_time(wells, wells_history, production, production_history)
    digests = well_digests(wells, wells_history, production, production_history).checkpoint(eager=True)
    digests_path = os.path.join(store, DIGESTS)
    if mark is None or not exists(spark, digests_path):
        touched = wells.select("uwi").unionByName(wells_history.select("uwi")).distinct()
    else:
        touched = touched_wells(digests, spark.read.schema(digests.schema).parquet(digests_path))
    touched = touched.checkpoint(eager=True)
    live = wells.join(touched, "uwi", "left_semi")
    ids = live.select(F.col("id").alias("well_id"))
    rows = timeline_of(live, wells_history.join(touched, "uwi", "left_semi"),
                       production.join(ids, "well_id", "left_semi"),
                       production_history.join(ids, "well_id", "left_semi"))

    def merge(combined: DataFrame) -> DataFrame:
        kept = combined.join(touched, "uwi", "left_anti")
        return kept.unionByName(rows)

    empty = rows.limit(0)
    replace_buckets(spark, os.path.join(store, "rows"), empty, ["uwi"], merge, touched=touched)
    digests.write.mode("overwrite").parquet(digests_path)
    if new_mark is not None:
        spark.createDataFrame([(new_mark,)], "mark timestamp").write.mode("overwrite").parquet(_mark_path(store))
    return touched


def read_timeline(spark: SparkSession, store: str) -> DataFrame:
    return read_live(spark, os.path.join(store, "rows")).select(
        "uwi", "version_no", "version_name", "date_range", "first_production_date", "last_production_date")
