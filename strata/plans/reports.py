"""Reports over check results: totals per run, timing, trends and flakiness."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.results import (STATUSES, count_by_status, executions, run_results,
                                      run_starts)
from strata.operators.skew import row_numbers
from strata.session import scratch_path
from strata.sources.tables import SCHEMAS, Tables


def _execs(spark, root) -> DataFrame:
    return executions(Tables(spark, root).check_results)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how many checks ended in each status; five rows per run."""
    res = run_results(_execs(spark, root), keep=())
    per_run = res.groupBy("run_id").agg(*count_by_status())
    return per_run.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("checks")) for s in STATUSES])))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: status totals, retries and timing, as a report front page shows."""
    execs = _execs(spark, root)
    res = run_results(execs)
    per_run = res.groupBy("run_id").agg(
        *count_by_status(), F.count(F.lit(1)).alias("total"), F.sum("executions").alias("_execs"),
        F.min("duration_ms").alias("min_ms"), F.max("duration_ms").alias("max_ms"),
        F.sum("duration_ms").alias("sum_ms"))
    wall = execs.groupBy("run_id").agg((F.max("stop_ms") - F.min("start_ms")).alias("wall_ms"))
    return per_run.join(wall, "run_id").select(
        "run_id", *[F.col(s).cast("long").alias(s) for s in STATUSES],
        F.col("total").cast("long").alias("total"), (F.col("_execs") - F.col("total")).alias("retries"),
        "min_ms", "max_ms", "sum_ms", "wall_ms")


def write_run_summary(summary: DataFrame, path: str) -> None:
    """Store a run summary partitioned by run, replacing only the runs it holds."""
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Execution time statistics per feature and story across all runs."""
    ex = _execs(spark, root).where(F.col("stop_ms").isNotNull())
    return ex.groupBy("feature", "story").agg(
        F.count(F.lit(1)).alias("executions"), F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"), F.sum("duration_ms").alias("sum_ms"),
        (F.sum("duration_ms") / F.count(F.lit(1))).alias("mean_ms"))


def result_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Results by epic, feature and story with subtotals and a grand total."""
    res = run_results(_execs(spark, root))
    rolled = res.rollup("epic", "feature", "story").agg(
        F.grouping_id().alias("_g"), *count_by_status(), F.count(F.lit(1)).alias("total"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1)
             .when(F.col("_g") == 3, 2).otherwise(3)).cast("int")
    return rolled.select(level.alias("level"), "epic", "feature", "story",
                         *[F.col(s).cast("long").alias(s) for s in
                           ["passed", "failed", "broken", "skipped", "unknown"]],
                         F.col("total").cast("long").alias("total"))


def failure_categories(spark: SparkSession, root: str) -> DataFrame:
    """Failed and broken results grouped by defect category and first message line."""
    res = run_results(_execs(spark, root)).where(F.col("status").isin("failed", "broken"))
    category = F.when(F.col("status") == "failed", "Product defects").otherwise("Test defects")
    first_line = F.regexp_replace(F.regexp_extract(F.col("message"), r"^([^\r\n]*)", 1),
                                  r"^\s+|\s+$", "")
    msg = F.when(F.col("message").isNotNull(), first_line)
    return (res.select(category.alias("category"), msg.alias("message"), "check_id", "run_id")
            .groupBy("category", "message")
            .agg(F.count(F.lit(1)).alias("results"), F.countDistinct("check_id").alias("checks"),
                 F.countDistinct("run_id").alias("runs")))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per check: its result history across runs, retried runs and latest status."""
    execs = _execs(spark, root)
    res = run_results(execs, keep=()).join(run_starts(execs), "run_id")
    return res.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s)
          for s in ["passed", "failed", "broken", "skipped", "unknown"]],
        F.count(F.when(F.col("executions") > 1, 1)).alias("retried_runs"),
        F.max(F.struct("run_start", "run_id", "status"))["status"].alias("last_status"))


def run_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each run newly broke or fixed: results that differ from the same check's previous one.

    Skipped and unknown results say nothing, so the last real result before
    them carries on. Runs are in the order of their first start, then id. A
    check has one result in a run, so its window is as long as there are runs.
    """
    execs = _execs(spark, root)
    told = run_results(execs, keep=()).where(F.col("status").isin("passed", "failed", "broken"))
    earlier = Window.partitionBy("check_id").orderBy("run_start", "run_id")
    return (told.join(run_starts(execs), "run_id")
            .select("run_id", "check_id", "status", F.lag("status").over(earlier).alias("previous_status"),
                    F.lag("run_id").over(earlier).alias("previous_run_id"))
            .where("status <> previous_status"))


def flaky_checks(spark: SparkSession, root: str) -> DataFrame:
    """Checks that both failed and passed within the same run."""
    ex = _execs(spark, root)
    per_run = ex.groupBy("check_id", "run_id").agg(
        F.max(F.col("status").isin("failed", "broken").cast("int")).alias("_bad"),
        F.max((F.col("status") == "passed").cast("int")).alias("_ok"))
    out = per_run.groupBy("check_id").agg(
        F.count(F.when((F.col("_bad") == 1) & (F.col("_ok") == 1), 1)).alias("flaky_runs"),
        F.count(F.lit(1)).alias("runs"))
    return (out.where(F.col("flaky_runs") > 0)
            .withColumn("flaky_share", F.col("flaky_runs") / F.col("runs")))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current run of consecutive failing runs per check.

    Runs of a check are numbered in order (by run start, then run id), once
    over all its runs and once within its failing runs; consecutive failing
    runs share the difference of the two numbers, which names their streak.
    Both numberings are skew-safe (:func:`strata.operators.skew.row_numbers`).
    """
    execs = _execs(spark, root)
    res = (run_results(execs, keep=()).join(run_starts(execs), "run_id")
           .withColumn("_bad", F.col("status").isin("failed", "broken").cast("int")))
    order = [F.asc("run_start"), F.asc("run_id")]
    numbered = row_numbers(res, ["check_id"], order, F.col("run_start"), out="_pos")
    failing = row_numbers(numbered.where(F.col("_bad") == 1), ["check_id"], order, F.col("run_start"),
                          out="_fpos")
    streaks = (failing.groupBy("check_id", (F.col("_pos") - F.col("_fpos")).alias("_streak"))
               .agg(F.count(F.lit(1)).alias("_len"), F.max("_pos").alias("_end")))
    last = numbered.groupBy("check_id").agg(F.max("_pos").alias("_last"))
    per_check = streaks.join(last, "check_id").groupBy("check_id").agg(
        F.max("_len").alias("longest_streak"),
        F.max(F.when(F.col("_end") == F.col("_last"), F.col("_len"))).alias("current_streak"))
    return per_check.select("check_id", F.col("longest_streak").cast("int"),
                            F.coalesce(F.col("current_streak"), F.lit(0)).cast("int").alias("current_streak"))


def _utc_day(ms_col):
    return F.to_date(F.to_utc_timestamp(F.timestamp_millis(ms_col), F.current_timezone()))


def daily_check_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day: runs, results, failures, passes and retries, for the history chart."""
    execs = _execs(spark, root)
    res = run_results(execs, keep=())
    per_run = res.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(F.col("status").isin("failed", "broken"), 1)).alias("failed"),
        F.count(F.when(F.col("status") == "passed", 1)).alias("passed"),
        F.sum(F.col("executions") - 1).alias("retries"))
    days = run_starts(execs).select("run_id", _utc_day(F.col("run_start")).alias("day"))
    return (per_run.join(days, "run_id").groupBy("day")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("results").alias("results"),
                 F.sum("failed").alias("failed"), F.sum("passed").alias("passed"),
                 F.sum("retries").alias("retries")))


# Rank error of percentile_approx is at most n / accuracy; 10 000 keeps it
# well inside one percent of the rows.
PERCENTILE_ACCURACY = 10_000


def check_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of execution time per check."""
    ex = _execs(spark, root).where(F.col("stop_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return ex.groupBy("check_id").agg(F.count(F.lit(1)).alias("executions"), q.alias("_q")).select(
        "check_id", "executions", F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p95_ms"))


def distinct_failing_checks_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct failing checks per day (HyperLogLog++, 1% error)."""
    ex = _execs(spark, root).where(F.col("status").isin("failed", "broken"))
    return (ex.groupBy(_utc_day(F.col("start_ms")).alias("day"))
            .agg(F.approx_count_distinct("check_id", 0.01).alias("failing_checks")))


def store_check_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store check results partitioned by run and read the stored table back.

    Each run's partition is replaced as a whole (dynamic partition overwrite,
    committed when the job commits), so ingesting the same run again, or
    after an interrupted attempt, never leaves its rows twice. A run's rows
    are brought together first, so that it gets one file and not one from
    every task; only a run too large for one task is split.
    """
    path = out_dir or scratch_path(spark, f"check_results_store-{sha256(root.encode()).hexdigest()[:16]}")
    results = Tables(spark, root).check_results
    execs = results.distinct().withColumn("duration_ms", F.col("stop_ms") - F.col("start_ms"))
    (execs.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))
    # The store may hold runs that have left the input since.
    return read_stored_results(spark, path).join(results.select("run_id").distinct(), "run_id", "left_semi")


def read_stored_results(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["check_results"].fields + [T.StructField("duration_ms", T.LongType())])
    cols = schema.fieldNames()
    return spark.read.schema(schema).parquet(path).select(*cols)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "T")]
