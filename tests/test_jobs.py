"""Jobs that store results: what they write, and that rerunning them leaves
the same tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import api, pages, production, reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_production_tables_writes_clean_and_quarantine(spark, odd_root):
    out = tempfile.mkdtemp(prefix="strata-load-")
    counts = {(r.table_name, r.outcome): r.rows for r in
              production.load_production_tables(spark, odd_root, out).collect()}
    for name in ("well_production_records", "well_production_records_history"):
        total = spark.read.parquet(os.path.join(odd_root, f"{name}.parquet")).count()
        assert sum(v for (t, _), v in counts.items() if t == name) == total
        clean = spark.read.parquet(os.path.join(out, "clean", name))
        assert clean.count() == counts.get((name, "kept"), 0)
        assert clean.distinct().count() == clean.count()
        quarantine = spark.read.parquet(os.path.join(out, "quarantine", name))
        assert quarantine.count() == counts.get((name, "quarantined"), 0)
        assert quarantine.where(F.col("reason").isNull()).count() == 0
    first = _rows(spark.read.parquet(os.path.join(out, "clean", "well_production_records_history")))
    production.load_production_tables(spark, odd_root, out).collect()
    assert _rows(spark.read.parquet(os.path.join(out, "clean", "well_production_records_history"))) == first


def test_parse_response_bodies_quarantine(spark, odd_root):
    out = os.path.join(tempfile.mkdtemp(prefix="strata-q-"), "bodies")
    parsed = api.parse_response_bodies(spark, odd_root, out)
    bad = parsed.where(F.col("outcome") != "valid").select("response_id", "outcome")
    assert _rows(spark.read.parquet(out).select("response_id", "outcome")) == _rows(bad)


def test_store_check_results_rerun_replaces_runs(spark, odd_root):
    out = tempfile.mkdtemp(prefix="strata-store-")
    first = _rows(reports.store_check_results(spark, odd_root, out))
    second = _rows(reports.store_check_results(spark, odd_root, out))
    assert first == second
    assert len(first) == spark.read.parquet(os.path.join(odd_root, "check_results.parquet")).distinct().count()


def test_store_check_results_writes_one_file_per_run(spark):
    root = tempfile.mkdtemp(prefix="strata-many-runs-")
    out = tempfile.mkdtemp(prefix="strata-store-")
    # Made-up results: every run's rows are spread over all input files.
    (spark.range(0, 2000, 1, 4).select(
        F.format_string("run-%02d", F.col("id") % 20).alias("run_id"), F.format_string("check-%04d", "id").alias("check_id"),
        *[F.lit("x").alias(c) for c in ("check_name", "epic", "feature", "story")], F.lit("passed").alias("status"),
        F.lit(None).cast("string").alias("message"), F.col("id").alias("start_ms"), (F.col("id") + 5).alias("stop_ms"))
     .write.parquet(os.path.join(root, "check_results.parquet")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = reports.store_check_results(spark, root, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stored.count() == stored.distinct().count() == 2000
    runs = [d for d in os.listdir(out) if d.startswith("run_id=")]
    assert len(runs) == 20
    assert all(len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) == 1 for d in runs)


def test_run_summary_partitions_by_run(spark, odd_root):
    out = tempfile.mkdtemp(prefix="strata-summary-")
    summary = reports.run_summary(spark, odd_root)
    reports.write_run_summary(summary, out)
    reports.write_run_summary(summary, out)
    stored = spark.read.parquet(out).select(*summary.columns)
    assert _rows(stored) == _rows(summary)
    assert all(d.startswith("run_id=") for d in os.listdir(out) if not d.startswith(("_", ".")))


def test_validate_api_responses_writes_and_fails_on_p1(spark, mid_root):
    out = tempfile.mkdtemp(prefix="strata-api-")
    with pytest.raises(api.QualityGateFailed):
        api.validate_api_responses(spark, mid_root, out, run_id="api-run-1")
    diffs = spark.read.parquet(os.path.join(out, "differences"))
    assert diffs.count() == api.response_differences(spark, mid_root).count()
    stored = spark.read.parquet(os.path.join(out, "check_results")).count()
    assert stored == spark.read.parquet(os.path.join(mid_root, "api_requests.parquet")).count()
    api.validate_api_responses(spark, mid_root, out, run_id="api-run-1", fail_on_p1=False)
    assert spark.read.parquet(os.path.join(out, "check_results")).count() == stored


def test_verify_wells_stores_every_check_row(spark, mid_root):
    out = tempfile.mkdtemp(prefix="strata-pages-")
    summary = pages.verify_wells(spark, mid_root, out, run_id="pages-run-1")
    assert _rows(summary) == _rows(pages.well_verification_summary(spark, mid_root))
    stored = spark.read.parquet(os.path.join(out, "check_results"))
    snaps = spark.read.parquet(os.path.join(mid_root, "page_snapshots.parquet")).count()
    assert stored.count() == snaps * (1 + len(pages.HEADER_FIELDS))


def test_quality_gate_enforcement_passes_without_differences(spark):
    empty = spark.createDataFrame([], "message string, priority string")
    api.enforce_quality_gate(empty)
