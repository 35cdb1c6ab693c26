"""A stored table kept current by replacing whole buckets, safe to stop at any moment.

Rows live in a parquet dataset partitioned by ``bucket`` (a hash of the
table's key) and by ``side``: each bucket has two sides, of which one is
current. An update reads the current sides of the buckets its rows fall in,
merges, and writes the other sides. Only then a one-row table, the pointer,
names the new sides as current. The pointer has two copies written in turn, so
that a whole one exists even while the other is being replaced. An update that
stops halfway leaves the table as it was, and because merges are idempotent,
repeating it gives the same table.

A bucket left without rows keeps one placeholder row with ``_live`` false, so
emptying a bucket also replaces it; readers see only live rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BUCKET = "bucket"
SIDE = "side"
LIVE = "_live"
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet dataset is stored at ``path`` (on any file system Spark reads)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _pointer(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The number of finished updates and the current side of each bucket."""
    found = [(0, {})]
    for copy in ("pointer-0", "pointer-1"):
        if exists(spark, os.path.join(path, copy)):
            found += [(r.updates, r.sides) for r in spark.read.parquet(os.path.join(path, copy)).collect()]
    return max(found, key=lambda f: f[0])


def _write_pointer(spark: SparkSession, path: str, updates: int, sides: dict[int, int]) -> None:
    entries = F.map_from_arrays(F.array(*[F.lit(b) for b in sides]), F.array(*[F.lit(s) for s in sides.values()]))
    (spark.range(0, 1, 1, 1).select(F.lit(updates).alias("updates"), entries.alias("sides"))
     .write.mode("overwrite").parquet(os.path.join(path, f"pointer-{updates % 2}")))


def _current(spark: SparkSession, path: str, sides: dict[int, int]) -> DataFrame:
    """Live rows of the given buckets' current sides; other partitions are not read."""
    on = [[b for b, side in sides.items() if side == s] for s in (0, 1)]
    chosen = ((F.col(SIDE) == 0) & F.col(BUCKET).isin(on[0])) | ((F.col(SIDE) == 1) & F.col(BUCKET).isin(on[1]))
    return spark.read.parquet(os.path.join(path, "rows")).where(chosen & F.col(LIVE))


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a stored table, without the bookkeeping columns."""
    return _current(spark, path, _pointer(spark, path)[1]).drop(LIVE, BUCKET, SIDE)


def replace_buckets(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                    merge: Callable[[DataFrame], DataFrame], buckets: int = DEFAULT_BUCKETS,
                    touched: DataFrame | None = None) -> None:
    """Merge ``updates`` into the table at ``path``.

    ``merge`` receives the old live rows of the affected buckets plus the
    updates (same columns) and returns the new rows of those buckets.
    ``touched`` (key columns) names keys whose buckets must be rewritten even
    without an update row, e.g. keys being removed.
    """
    updates = updates.withColumn(BUCKET, bucket_of(keys, buckets))
    affected = updates.select(BUCKET)
    if touched is not None:
        affected = affected.unionByName(touched.select(bucket_of(keys, buckets).alias(BUCKET)))
    # At most ``buckets`` values: a bounded list.
    ids = sorted(r[0] for r in affected.distinct().collect())
    if not ids:
        return
    cols = [c for c in updates.columns if c != BUCKET]
    done, sides = _pointer(spark, path)
    combined = updates
    if stored := {b: sides[b] for b in ids if b in sides}:
        combined = _current(spark, path, stored).select(*cols, BUCKET).unionByName(updates)
    merged = merge(combined.drop(BUCKET)).withColumn(BUCKET, bucket_of(keys, buckets))
    merged = merged.select(*cols, BUCKET, F.lit(True).alias(LIVE))
    schema_row = {c: None for c in cols}
    placeholders = spark.createDataFrame([(b,) for b in ids], f"{BUCKET} int").select(
        *[F.lit(schema_row[c]).cast(updates.schema[c].dataType).alias(c) for c in cols],
        F.col(BUCKET), F.lit(False).alias(LIVE))
    new = {b: 1 - sides.get(b, 1) for b in ids}
    side = F.when(F.col(BUCKET).isin([b for b in ids if new[b]]), 1).otherwise(0)
    (merged.unionByName(placeholders).withColumn(SIDE, side)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SIDE, BUCKET).parquet(os.path.join(path, "rows")))
    _write_pointer(spark, path, done + 1, sides | new)
