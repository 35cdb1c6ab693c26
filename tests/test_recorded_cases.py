"""A well with three versions, its header, and a two-check run, all made up for
the test, with known answers."""

import datetime as dt
import os
import tempfile

import pandas as pd

from strata.plans import reports
from strata.plans.wells import header_of, timeline_of
from strata.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 3, 4, 0, 25, 31, 120450, tzinfo=UTC)
T2 = dt.datetime(2025, 3, 9, 6, 5, 44, 7, tzinfo=UTC)
T3 = dt.datetime(2025, 4, 1, 12, 50, tzinfo=UTC)


def _frames(spark):
    well = (7, "0599123457", "HERON CREEK UNIT", "4H", "LARKMOOR ENERGY", "DIRECTIONAL", "PRODUCING",
            dt.date(2019, 2, 5), dt.date(2019, 4, 11), dt.date(2019, 6, 17), dt.date(2019, 9, 30))
    wells = spark.createDataFrame([well + (T3,)], SCHEMAS["wells"])
    history = spark.createDataFrame([well + (T1, T2), well + (T2, T3)], SCHEMAS["wells_history"])
    cur = spark.createDataFrame([(1, 7, dt.date(2020, 2, 1), 1.0, 1.0, 1.0, T1, None),
                                 (2, 7, dt.date(2025, 1, 1), 1.0, 1.0, 1.0, T1, None),
                                 (3, 7, dt.date(2025, 2, 1), 1.0, 1.0, 1.0, T3, None)],
                                SCHEMAS["well_production_records"])
    hist = spark.createDataFrame([(4, 7, dt.date(2019, 11, 1), 1.0, 1.0, 1.0, T1, T3)],
                                 SCHEMAS["well_production_records_history"])
    return wells, history, cur, hist


def test_three_version_timeline(spark):
    wells, history, cur, hist = _frames(spark)
    got = sorted(tuple(r) for r in timeline_of(wells, history, cur, hist).collect())
    assert got == [
        ("0599123457", 1, "Version 1", "03/04/2025 12:25 AM - 03/09/2025 06:05 AM", "11/01/2019", "01/01/2025"),
        ("0599123457", 2, "Version 2", "03/09/2025 06:05 AM - 04/01/2025 12:50 PM", "11/01/2019", "01/01/2025"),
        ("0599123457", 3, "Version 3 Current", "04/01/2025 12:50 PM", "02/01/2020", "02/01/2025"),
    ]


def test_header(spark):
    wells, _, cur, _ = _frames(spark)
    row = header_of(wells, cur).collect()[0]
    assert tuple(row) == ("0599123457", "HERON CREEK UNIT #4H", "LARKMOOR ENERGY", "DIRECTIONAL",
                          "Producing", "02/05/2019", "04/11/2019", "06/17/2019", "09/30/2019", "02/01/2020",
                          "02/01/2025")


def test_two_check_run_totals(spark):
    folder = tempfile.mkdtemp(prefix="strata-run-")
    rows = pd.DataFrame({
        "run_id": ["run-1", "run-1"], "check_id": ["versions", "header"], "check_name": ["Versions", "Header"],
        "epic": ["Wells", "Wells"], "feature": ["Header", "Header"], "story": ["List", "Fields"],
        "status": ["passed", "failed"],
        "message": [None, "AssertionError: Mismatch in first_production_date\nTraceback ..."],
        "start_ms": [1743500000000, 1743500012346], "stop_ms": [1743500012345, 1743500014346]})
    rows.to_parquet(os.path.join(folder, "check_results.parquet"))
    s = reports.run_summary(spark, folder).collect()[0]
    assert (s.passed, s.failed, s.total, s.retries) == (1, 1, 2, 0)
    assert (s.min_ms, s.max_ms, s.sum_ms, s.wall_ms) == (2000, 12345, 14345, 14346)
    cats = [tuple(r) for r in reports.failure_categories(spark, folder).collect()]
    assert cats == [("Product defects", "AssertionError: Mismatch in first_production_date", 1, 1, 1)]
