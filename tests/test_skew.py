"""Salting hot keys changes where rows go, never which rows come out."""

from pyspark.sql import functions as F

from strata.operators.skew import hot_keys, salted_join, salted_left_join
from strata.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_hot_keys_finds_the_heavy_well(spark, mid_root):
    facts = Tables(spark, mid_root).well_production_records_history
    hot = {r.well_id for r in hot_keys(facts, ["well_id"], hot_fraction=0.05, min_rows=10, sample=0.5).collect()}
    assert 1 in hot


def test_salted_join_equals_plain_join(spark, mid_root):
    tb = Tables(spark, mid_root)
    facts = tb.well_production_records_history.select(F.col("well_id").alias("id"), "record_id", "sys_from")
    probes = tb.wells.select("id", F.col("sys_from").alias("t"))
    cond = lambda f, p: f["sys_from"] <= p["t"]
    salted = salted_join(facts, probes, ["id"], cond, hot_fraction=0.05, min_rows=10, buckets=7, )
    plain = facts.join(probes, (facts["id"] == probes["id"]) & (facts["sys_from"] <= probes["t"])).select(
        facts["id"], "record_id", "sys_from", "t")
    assert _rows(salted.select("id", "record_id", "sys_from", "t")) == _rows(plain)


def test_salted_left_join_keeps_unmatched(spark, mid_root):
    tb = Tables(spark, mid_root)
    prod = tb.well_production_records.select(F.col("well_id").alias("id"), "record_id")
    left = salted_left_join(tb.wells.select("id", "uwi"), prod, ["id"], hot_fraction=0.05, min_rows=10, buckets=5)
    plain = tb.wells.select("id", "uwi").join(prod, "id", "left")
    assert _rows(left.select("id", "uwi", "record_id")) == _rows(plain.select("id", "uwi", "record_id"))


def test_row_numbers_split_hot_keys(spark):
    import datetime as dt
    from strata.operators.skew import row_numbers
    # One hot key with many rows (some sharing a value), two small keys.
    rows = [("hot", i // 3, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    rows += [("a", 5, dt.datetime(2024, 1, 1)), ("a", 1, dt.datetime(2024, 1, 2)), ("b", None, None)]
    df = spark.createDataFrame(rows, "k string, v int, t timestamp")
    order = [F.asc_nulls_first("v"), F.asc("t")]
    got = row_numbers(df, ["k"], order, F.coalesce(F.col("v"), F.lit(-1)), buckets=8, hot_fraction=0.5,
                      min_rows=10, sample=1.0)
    from pyspark.sql import Window
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("int"))
    assert _rows(got.select("k", "v", "t", "pos")) == _rows(want.select("k", "v", "t", "pos"))


def test_numbers_hold_whatever_a_sample_shows(spark):
    """A well with a third of all versions and others near the limit, in an order that changes with each read."""
    from strata.operators.skew import row_numbers
    versions = spark.range(9000).selectExpr("if(id % 3 = 0, 0, 1 + id % 41) as well", "id as started").repartition(6)
    numbered = row_numbers(versions, ["well"], [F.asc("started")], F.col("started"), buckets=8, hot_fraction=0.016,
                           min_rows=10, sample=0.3)
    counts = {r.well: r["count"] for r in versions.groupBy("well").count().collect()}
    for _ in range(3):
        found = {}
        for row in numbered.orderBy("well", "started").collect():
            found.setdefault(row.well, []).append(row.pos)
        assert found == {well: list(range(1, n + 1)) for well, n in counts.items()}
