"""Generic operators on small rows built here, odd ones included."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from strata.functions import html as H
from strata.functions import json as J
from strata.functions.text import empty_placeholder
from strata.operators.priority import assign_priority_with
from strata.operators.reconcile import date_aware_status, reconcile_fields, reconcile_lists
from strata.operators.temporal import key_filter, period_bounds

UTC = dt.timezone.utc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_key_filter(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    assert _rows(key_filter(df, "k")) == _rows(df)
    assert _rows(key_filter(df, "k", ["a", "c"])) == [("a", 1), ("c", 3)]
    keys = spark.createDataFrame([("b",), ("b",)], "x string")
    assert _rows(key_filter(df, "k", keys)) == [("b", 2)]


def test_period_bounds(spark):
    rows = [('["2024-12-06 00:10:57.634736+00","2024-12-08 07:42:28.497023+00")',),
            ('["2024-12-13 12:36:00+00",)',), ("[2024-01-01 00:00:00+00,infinity)",), ("not a range",)]
    got = [tuple(r[0]) for r in spark.createDataFrame(rows, "t string").select(period_bounds("t")).collect()]
    assert got == [(dt.datetime(2024, 12, 6, 0, 10, 57, 634736), dt.datetime(2024, 12, 8, 7, 42, 28, 497023)),
                   (dt.datetime(2024, 12, 13, 12, 36), None), (dt.datetime(2024, 1, 1), None), (None, None)]


def test_date_aware_status(spark):
    rows = [("8/1/2021", "05/01/2021"), ("8/1/2021", "08/01/2021"), ("–", "–"), (None, "01/01/2020"),
            ("x", None)]
    df = spark.createDataFrame(rows, "a string, e string")
    got = [r[0] for r in df.select(date_aware_status("first_date", F.col("e"), F.col("a"))).collect()]
    assert got == ["failed", "passed", "failed", "failed", "broken"]
    got = [r[0] for r in df.select(date_aware_status("updated_by", F.col("e"), F.col("a"), date_fields=[]))
           .collect()]
    assert got == ["failed", "failed", "passed", "failed", "broken"]


def test_reconcile_fields_and_lists(spark):
    exp = spark.createDataFrame([(1, "A", "08/01/2021"), (2, "B", "01/02/2020"), (3, "C", None)],
                                "k int, name string, spud_date string")
    act = spark.createDataFrame([(1, "A", "8/1/2021"), (2, "b", "1/2/2020"), (4, "D", "x")],
                                "k int, name string, spud_date string")
    got = _rows(reconcile_fields(exp, act, ["k"], ["name", "spud_date"]))
    assert got == [(1, "name", "passed", "A", "A"), (1, "spud_date", "passed", "08/01/2021", "8/1/2021"),
                   (2, "name", "failed", "B", "b"), (2, "spud_date", "passed", "01/02/2020", "1/2/2020"),
                   (3, "name", "broken", "C", None), (3, "spud_date", "broken", None, None),
                   (4, "name", "broken", None, "D"), (4, "spud_date", "broken", None, "x")]
    schema = "k int, items array<struct<n:string, r:string>>"
    e = spark.createDataFrame([(1, [("V2", "x"), ("V1", None)]), (2, [("V1", "y")]), (3, [])], schema)
    a = spark.createDataFrame([(1, [("V2", "x"), ("V1", None)]), (2, [("V1", "y"), ("V0", "z")]), (3, [])],
                              schema)
    got = _rows(reconcile_lists(e, a, ["k"], "items"))
    assert got == [(1, "passed", 2, 2, None), (2, "failed", 1, 2, 1), (3, "passed", 0, 0, None)]


def test_empty_placeholder_by_kind(spark):
    df = spark.createDataFrame([(0, False, [], ""), (2, True, [1], " "), (None, None, None, None)],
                               "n int, b boolean, a array<int>, s string")
    got = [tuple(r) for r in df.select(empty_placeholder("n", "number"), empty_placeholder("b", "boolean"),
                                       empty_placeholder("a", "array"), empty_placeholder("s")).collect()]
    assert got == [("–", "–", "–", "–"), ("2", "true", "[1]", " "), ("–", "–", "–", "–")]


def test_priority_rule_can_be_a_pandas_udf(spark):
    @F.pandas_udf("string")
    def by_depth(path: pd.Series) -> pd.Series:
        return path.map(lambda p: "P1" if "." not in p and "[" not in p else None)

    diffs = spark.createDataFrame([("e", "status", "value_mismatch"), ("e", "meta.tags[0]", "missing_index")],
                                  "endpoint string, path string, kind string")
    got = _rows(assign_priority_with(diffs, lambda e, p, k: by_depth(p)).select("path", "priority"))
    assert got == [("meta.tags[0]", "P3"), ("status", "P1")]


def test_column_functions_work_on_streams(spark, tmp_path):
    # Made-up bodies and page text for the test.
    pd.DataFrame({"body": ['{"a":1}', '{"a":1} x', None], "html": ["<dt>A</dt><dd>1</dd>", "", "<dt>B</dt>"]}) \
        .to_parquet(tmp_path / "part-0.parquet")
    stream = spark.readStream.schema("body string, html string").parquet(str(tmp_path))
    out = stream.select(J.body_outcome("body").alias("o"), F.size(H.label_values("html")).alias("n"))
    q = out.writeStream.format("memory").queryName("strata_stream_fn").outputMode("append").start()
    q.processAllAvailable()
    q.stop()
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM strata_stream_fn").collect()) == \
        [("malformed", 0), ("missing", 1), ("valid", 1)]


def test_page_field_lookup(spark):
    # Made-up page markup for the test.
    html = "<dl><dt>Well Name</dt> <dd> A &amp; B </dd><dt>Spud Date</dt><dt>Well Name</dt><dd>later</dd></dl>"
    df = spark.createDataFrame([(html,)], "h string").select(H.label_values("h").alias("p"))
    got = df.select(H.field_value("p", "Well Name"), H.has_field("p", "Spud Date"), H.field_value("p", "Spud Date"),
                    H.has_field("p", "Completion Date")).collect()[0]
    assert tuple(got) == ("A & B", True, None, False)
