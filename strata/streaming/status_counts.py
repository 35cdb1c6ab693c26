"""Per-run status totals kept current while check results stream in.

State is the chosen execution of every ``(run_id, check_id)``, merged with a
``max`` over ``(start, stop, severity, status)``. The merge is idempotent and
order-free, so copies arriving in different batches count once and a retry
arriving later replaces its check's result. After each batch the totals of
the runs it touched are recomputed and their partitions replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.results import SEVERITY, STATUSES, executions
from strata.streaming.sources import run_available, table_stream
from strata.streaming.store import read_live, replace_buckets

_NO_STOP = -(2 ** 62)


def _severity(c):
    expr = F.lit(0)
    for name, rank in SEVERITY.items():
        expr = F.when(c == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def _chosen(execs: DataFrame) -> DataFrame:
    key = F.struct(F.col("start_ms").alias("s"), F.coalesce(F.col("stop_ms"), F.lit(_NO_STOP)).alias("e"),
                   _severity(F.col("status")).alias("v"), F.col("status").alias("status"))
    return execs.groupBy("run_id", "check_id").agg(F.max(key).alias("result"))


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "check_id").agg(F.max("result").alias("result"))


def totals(results: DataFrame) -> DataFrame:
    """Five rows per run: checks per status of the chosen results."""
    per_run = results.groupBy("run_id").agg(
        *[F.count(F.when(F.col("result.status") == s, 1)).alias(s) for s in STATUSES])
    return per_run.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("checks")) for s in STATUSES])))


def process_batch(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    state_path = os.path.join(out_dir, "state")
    summary_path = os.path.join(out_dir, "summary")
    chosen = _chosen(executions(batch))
    replace_buckets(spark, state_path, chosen, ["run_id"], _merge)
    runs = chosen.select("run_id").distinct()
    state = read_live(spark, state_path).join(runs, "run_id", "left_semi")
    (totals(state).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(summary_path))


def run(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
        max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Consume the check result files available in ``source_dir``."""
    stream = table_stream(spark, source_dir, "check_results", max_files_per_trigger, pattern)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_batch(spark, df, out_dir))
    run_available(writer, checkpoint)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(out_dir, "summary"))
    return df.select("run_id", "status", "checks")
