"""Sources: typed reads, the SQL catalog, JDBC and the HTTP fetch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import wells
from strata.sources.http import fetch_responses
from strata.sources.jdbc import read_jdbc
from strata.sources.tables import SchemaMismatch, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_strict_read_rejects_other_columns(spark, small_root):
    folder = tempfile.mkdtemp(prefix="strata-src-")
    read_table(spark, small_root, "wells").drop("status").write.parquet(os.path.join(folder, "wells.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "wells", strict=True)
    assert read_table(spark, small_root, "wells", strict=True).count() > 0


def test_jdbc_partitioned_read(spark, small_root):
    url = f"jdbc:derby:memory:strata{os.getpid()};create=true"
    src = read_table(spark, small_root, "wells").select(F.col("id").alias("ID"), F.col("uwi").alias("UWI"),
                                                        F.col("status").alias("STATUS"))
    src.write.jdbc(url, "WELLS", mode="overwrite", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = read_jdbc(spark, url, "WELLS", partition_column="ID", num_partitions=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    got = sorted((r.ID, r.UWI, r.STATUS) for r in df.collect())
    assert got == sorted((r.ID, r.UWI, r.STATUS) for r in src.collect())


class _Flaky:
    """Made-up transport for the test: fails, then answers 503, then 200."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request, timeout):
        n = self.calls.get(request["request_id"], 0) + 1
        self.calls[request["request_id"]] = n
        if request["request_id"] == 2:
            return 404, '{"error":"not found"}'
        if n == 1:
            raise TimeoutError("read timed out")
        if n == 2:
            return 503, "{}"
        return 200, '{"ok":true}'


def test_fetch_retries_and_logs_every_attempt(spark):
    reqs = spark.createDataFrame([(1, "GET", "http://api.test/a"), (2, "GET", "http://api.test/b"),
                                  (3, "POST", "http://api.test/c")], "request_id long, method string, url string")
    out = fetch_responses(reqs, factory=_Flaky, sleep=lambda s: None)
    rows = sorted((r.request_id, r.attempt, r.status_code, r.error is not None) for r in out.collect())
    assert rows == [(1, 1, None, True), (1, 2, 503, False), (1, 3, 200, False), (2, 1, 404, False),
                    (3, 1, None, True)]
    assert out.select("response_id").distinct().count() == 5
