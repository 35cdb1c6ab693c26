"""Plan shapes: filters reach the scans, interval joins are equi-joins with a
residual, and no Python runs inside the JVM jobs."""

import pytest

from strata.plans import api, pages, production, reports, wells
from strata.sources.tables import Tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filters_reach_the_scan(spark, small_root):
    plan = _plan(wells.production_snapshot_as_of(spark, small_root))
    assert "PushedFilters: [IsNotNull(sys_from), LessThanOrEqual(sys_from" in plan
    assert "GreaterThanOrEqual(sys_to" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(wells.activity_span(spark, small_root))
    scan = [line for line in plan.splitlines() if "well_production_records.parquet" in line
            or "ReadSchema" in line]
    assert any("ReadSchema: struct<well_id:bigint,date:date>" in line for line in scan), scan


@pytest.mark.parametrize("job", [wells.version_timeline, production.version_visible_facts])
def test_interval_joins_are_keyed(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [wells.version_timeline, api.json_diff, api.check_json_schema,
                                 pages.header_field_reconciliation, reports.status_counts,
                                 production.production_restatements])
def test_no_python_in_jvm_jobs(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_json_diff_walk_adds_no_shuffle(spark, small_root):
    base = _plan(api._with_final(Tables(spark, small_root), keep=("body",)))
    walked = _plan(api.json_diff(spark, small_root))
    assert walked.count("Exchange") == base.count("Exchange")
