"""A whole verification run: every page and API check, stored as one run, with a verdict for each suite."""

from __future__ import annotations

import json
from hashlib import sha256
from uuid import uuid4

import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import api, pages
from strata.plans import wells as W
from strata.session import ensure_checkpoint_dir, scratch_path
from strata.sources.results_store import append_check_results
from strata.sources.tables import Tables

SUITES = ["version_list", "page_fields", "version_fields", "page_link", "api_response"]
STATUSES = ["passed", "failed", "broken", "skipped"]


class VerificationFailed(AssertionError):
    """At least one suite of a verification run failed."""


def _results(suite: str, rows: DataFrame, keys: list[str], message: Column | None = None, name: str | None = None) -> DataFrame:
    """Rows of a check as results of ``suite``, named by the values of ``keys``."""
    message = F.lit(None).cast("string") if message is None else F.when(F.col("status") == "failed", message)
    check_id = F.concat_ws("-", F.lit(name or suite), *[F.col(key).cast("string") for key in keys])
    return rows.select(check_id.alias("check_id"), F.lit(name or suite).alias("check_name"), F.lit("Verification").alias("epic"),
                       F.lit(suite).alias("feature"), F.lit(name or suite).alias("story"), "status", message.alias("message"))


def all_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every check of every suite. Wells are put together once for the suites that compare pages with them."""
    tb = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    tables = pages.shown_wells(tb)
    timeline, header = W.timeline_of(*tables).checkpoint(), W.header_of(tables[0], tables[2]).checkpoint()
    differ = F.format_string("expected %s, got %s", "expected", "actual")
    found = [
        _results("version_list", pages.reconcile_version_lists(tb.page_snapshots, tables[0], timeline), ["snapshot_id"],
                 F.format_string("lists differ at position %d", "first_difference")),
        _results("page_fields", pages.reconcile_header_fields(tb.page_snapshots, header, timeline), ["snapshot_id", "field"], differ, "header"),
        _results("page_fields", pages.milestone_date_check(spark, root), ["snapshot_id", "field"], differ, "milestone"),
        _results("version_fields", pages.reconcile_version_fields(tb, header, timeline), ["snapshot_id", "version_no", "field"], differ),
        _results("page_link", pages.check_page_link(spark, root), ["snapshot_id"], F.lit("the page does not link to its well")),
        _results("api_response", api.api_response_validation(spark, root), ["request_id"], F.format_string("%d differences", "differences")),
    ]
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out


def verification_run(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None,
                     environment: dict | None = None, fail: bool = False) -> DataFrame:
    """Runs all checks, stores them as one run and gives a verdict for each suite.

    One write commits the results of all suites together with the details of
    the ``environment``. A run that stopped before it has stored nothing, and
    repeating it under the same ``run_id`` replaces what it had; other runs in
    ``out_dir`` stay. With ``fail``, a failed suite raises
    :class:`VerificationFailed` after everything is stored.
    """
    path = out_dir or scratch_path(spark, f"verification-{sha256(root.encode()).hexdigest()[:16]}")
    run_id = run_id or f"run-{uuid4().hex}"
    details = {"spark": pyspark.__version__, "tables": root} | (environment or {})
    append_check_results(all_checks(spark, root), path, run_id, {"environment": json.dumps(details, sort_keys=True)})
    stored = spark.read.schema("feature string, status string, run_id string").parquet(path).where(F.col("run_id") == run_id)
    counts = stored.groupBy(F.col("feature").alias("suite")).agg(
        *[F.count(F.when(F.col("status") == status, 1)).alias(status) for status in STATUSES])
    suites = spark.createDataFrame([(suite,) for suite in SUITES], "suite string")
    filled = suites.join(F.broadcast(counts), "suite", "left").na.fill(0)  # at most one row for each suite
    verdict = F.when(F.col("failed") > 0, "failed").when(F.col("broken") > 0, "broken").otherwise("passed")
    out = filled.select("suite", *STATUSES, sum((F.col(status) for status in STATUSES), F.lit(0)).cast("bigint").alias("total"), verdict.alias("verdict"))
    if fail:
        failed = [r.suite for r in out.where("verdict = 'failed'").collect()]
        if failed:
            raise VerificationFailed(f"run {run_id}: {', '.join(failed)} failed")
    return out
