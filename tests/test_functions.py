"""Column helpers on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F
from strata.functions.text import display_name, empty_placeholder, period_label, title_case


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_case_runs(spark):
    rows = [("SHUT-IN",), (" PRODUCING ",), ("plugged & abandoned",), ("ÑANDU 2nd",), ("",), (None,)]
    got = _one(spark, "s string", rows, title_case(F.col("s")))
    assert got == ["Shut-In", " Producing ", "Plugged & Abandoned", "Ñandu 2nd", "", None]


def test_display_name_and_placeholder(spark):
    rows = [("A", "1"), (None, "2"), ("B", None), ("", " ")]
    got = _one(spark, "a string, b string", rows, display_name("a", "b"))
    assert got == ["A #1", None, None, " # "]
    got = _one(spark, "a string, b string", rows, empty_placeholder("a"))
    assert got == ["A", "–", "B", "–"]


def test_period_label(spark):
    rows = [(dt.datetime(2024, 12, 6, 0, 10, 57), dt.datetime(2024, 12, 8, 7, 42, 28), False),
            (dt.datetime(2024, 12, 13, 12, 36), None, True), (dt.datetime(2024, 1, 1, 13, 0), None, False)]
    got = _one(spark, "s timestamp, e timestamp, c boolean", rows, period_label("s", "e", "c"))
    assert got == ["12/06/2024 12:10 AM - 12/08/2024 07:42 AM", "12/13/2024 12:36 PM", "01/01/2024 01:00 PM - –"]
