"""An update of the bucketed store that stops halfway loses nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.streaming import store


def _greatest_per_key(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def _update(spark, path, rows, **options):
    store.replace_buckets(spark, path, spark.createDataFrame(rows, "k int, v int"), ["k"], _greatest_per_key,
                          buckets=4, **options)


def _live(spark, path):
    return sorted(tuple(r) for r in store.read_live(spark, path).select("k", "v").collect())


def test_stopped_update_leaves_the_table_and_can_be_repeated(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-store-"), "table")
    _update(spark, path, [(k, 1) for k in range(12)])
    _update(spark, path, [(3, 2)])
    before = _live(spark, path)
    assert before == [(k, 2 if k == 3 else 1) for k in range(12)]

    def stop(*_):
        raise RuntimeError("stopped before the pointer was written")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_write_pointer", stop)
        with pytest.raises(RuntimeError):
            _update(spark, path, [(k, 5) for k in range(6)])
    assert _live(spark, path) == before
    _update(spark, path, [(k, 5) for k in range(6)])
    assert _live(spark, path) == [(k, 5 if k < 6 else 1) for k in range(12)]


def test_half_written_pointer_is_ignored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-store-"), "table")
    _update(spark, path, [(1, 1), (2, 1)])
    # An update stopped while it replaced the other copy leaves a folder without files.
    os.makedirs(os.path.join(path, "pointer-0", "_temporary"))
    assert _live(spark, path) == [(1, 1), (2, 1)]
    _update(spark, path, [(1, 7)])
    assert _live(spark, path) == [(1, 7), (2, 1)]


def test_buckets_can_become_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-store-"), "table")
    _update(spark, path, [(1, 1)])
    gone = spark.createDataFrame([(1,)], "k int")
    store.replace_buckets(spark, path, spark.createDataFrame([], "k int, v int"), ["k"],
                          lambda rows: rows.join(gone, "k", "left_anti"), buckets=4, touched=gone)
    assert _live(spark, path) == []
