"""Rebuilding the current production table from a feed of revisions.

Every revision is a change for its record, effective at ``sys_from``. The
target keeps, per record, the winning change (greatest ``sys_from``; ties:
a current-table row, then the greatest ``sys_to``) including deletions, so
that an older change arriving later can never bring a record back. A
winner that is a closed history row is a deletion and is hidden from
readers. The merge is a ``max``: replaying a batch or applying changes in
another order gives the same target.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.temporal import CURRENT, HISTORY, latest_per_key, revision_rank
from strata.streaming.sources import run_available, table_stream
from strata.streaming.store import read_live, replace_buckets

VALUES = ["well_id", "date", "liquid", "water", "gas", "sys_from", "sys_to"]


def _merge(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["record_id"], revision_rank(), keep=VALUES + ["source"])


def apply_changes(spark: SparkSession, target: str, changes: DataFrame) -> None:
    """Merge a batch of changes (production rows tagged with ``source``) into ``target``."""
    replace_buckets(spark, target, _merge(changes.select("record_id", *VALUES, "source")), ["record_id"],
                    _merge)


def run(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> None:
    """Stream both production tables' files from ``source_dir`` into ``target``."""
    cur = (table_stream(spark, source_dir, "well_production_records", max_files_per_trigger,
                        "well_production_records{,[!_]*,_[!h]*}.parquet")
           .withColumn("source", F.lit(CURRENT)))
    hist = (table_stream(spark, source_dir, "well_production_records_history", max_files_per_trigger,
                         "well_production_records_history*.parquet")
            .withColumn("source", F.lit(HISTORY)))
    changes = cur.unionByName(hist)
    writer = changes.writeStream.foreachBatch(lambda df, epoch: apply_changes(spark, target, df))
    run_available(writer, os.path.join(checkpoint))


def read_target(spark: SparkSession, target: str) -> DataFrame:
    live = read_live(spark, target)
    deleted = (F.col("source") == F.lit(HISTORY)) & F.col("sys_to").isNotNull()
    return live.where(~deleted).select("record_id", "well_id", "date", "liquid", "water", "gas", "sys_from")
