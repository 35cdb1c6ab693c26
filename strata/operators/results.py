"""Check results: executions, per-run results and their summaries.

An *execution* is a distinct row of the results table (rows ingested twice
count once). Its status is the stored text trimmed and lower-cased; anything
but ``passed``, ``failed``, ``broken`` or ``skipped`` is ``unknown``. A
check's *result* in a run is one chosen execution: the latest start, then the
latest stop (NULL lowest), then the worst status in the order failed, broken,
unknown, skipped, passed. Choosing is a ``max`` over a struct, a partial
aggregate, so a run or check with very many executions is reduced on every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import trim_ws

STATUSES = ["failed", "broken", "passed", "skipped", "unknown"]
# Severity used to break ties between executions that started and stopped
# together: a higher number wins.
SEVERITY = {"failed": 5, "broken": 4, "unknown": 3, "skipped": 2, "passed": 1}
_NO_STOP = -(2 ** 62)


def normalized_status(c="status") -> Column:
    s = F.lower(trim_ws(F.col(c) if isinstance(c, str) else c))
    return F.when(s.isin("passed", "failed", "broken", "skipped"), s).otherwise(F.lit("unknown"))


def executions(results: DataFrame) -> DataFrame:
    """Distinct result rows with ``status`` normalised and ``duration_ms`` added."""
    return (results.distinct()
            .withColumn("status", normalized_status("status"))
            .withColumn("duration_ms", F.col("stop_ms") - F.col("start_ms")))


def _severity(c: Column) -> Column:
    expr = F.lit(0)
    for name, rank in SEVERITY.items():
        expr = F.when(c == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def run_results(execs: DataFrame, keep=("epic", "feature", "story", "message", "duration_ms",
                                        "stop_ms")) -> DataFrame:
    """One row per ``(run_id, check_id)``: the chosen execution and the
    number of executions of the check in the run."""
    chosen = F.max(F.struct(F.col("start_ms").alias("_s"),
                            F.coalesce(F.col("stop_ms"), F.lit(_NO_STOP)).alias("_e"),
                            _severity(F.col("status")).alias("_v"),
                            F.col("status"), *[F.col(c) for c in keep]))
    agg = execs.groupBy("run_id", "check_id").agg(chosen.alias("_c"),
                                                  F.count(F.lit(1)).alias("executions"))
    return agg.select("run_id", "check_id", F.col("_c._s").alias("start_ms"),
                      F.col("_c.status").alias("status"), *[F.col(f"_c.{c}").alias(c) for c in keep],
                      "executions")


def count_by_status(status: Column | None = None) -> list[Column]:
    """One count per status, zeros included."""
    status = F.col("status") if status is None else status
    return [F.count(F.when(status == F.lit(s), 1)).alias(s) for s in STATUSES]


def run_starts(execs: DataFrame) -> DataFrame:
    """Start of each run: the smallest ``start_ms`` over all its rows."""
    return execs.groupBy("run_id").agg(F.min("start_ms").alias("run_start"))
