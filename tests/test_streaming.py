"""Streams and refreshes give the batch answer however input is split,
repeated, reordered or interrupted."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import production, reports, wells
from strata.plans.pages import header_field_reconciliation
from strata.sources.tables import Tables
from strata.streaming import change_feed, responses, status_counts, timeline_refresh
from strata.plans.wells import timeline_of


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_files(src_root, table, folder, parts, repeat_tail=0, prefix=None):
    """Write ``table`` into ``parts`` files in reversed row order; the last
    ``repeat_tail`` rows of each part are written again into the next one."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    n = t.num_rows
    order = list(range(n - 1, -1, -1))
    size = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        idx = order[i * size:(i + 1) * size]
        if i > 0 and repeat_tail:
            idx = order[max(0, i * size - repeat_tail):i * size] + idx
        path = os.path.join(folder, f"{prefix or table}-{i:03d}.parquet")
        pq.write_table(t.take(pa.array(idx, type=pa.int64())), path)
        paths.append(path)
    return paths


def _stage(paths, folder):
    """Move prepared files into the watched folder (a rename is atomic)."""
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


def test_status_counts_stream_with_restart(spark, mid_root):
    work = tempfile.mkdtemp(prefix="strata-stream-")
    prep, watched = os.path.join(work, "prep"), os.path.join(work, "in")
    os.makedirs(prep)
    os.makedirs(watched)
    files = _split_files(mid_root, "check_results", prep, 5, repeat_tail=25)
    _stage(files[:2], watched)
    status_counts.run(spark, watched, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    _stage(files[2:], watched)
    status_counts.run(spark, watched, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=2)
    assert _rows(status_counts.read_summary(spark, f"{work}/out")) == _rows(reports.status_counts(spark, mid_root))


def test_change_feed_order_free(spark, mid_root):
    work = tempfile.mkdtemp(prefix="strata-stream-")
    watched = os.path.join(work, "in")
    os.makedirs(watched)
    # History first, in reversed pieces, then the current table: the order
    # of arrival must not matter.
    _split_files(mid_root, "well_production_records_history", watched, 3, repeat_tail=50)
    change_feed.run(spark, watched, f"{work}/target", f"{work}/ckpt", max_files_per_trigger=1)
    t = pq.read_table(os.path.join(mid_root, "well_production_records.parquet"))
    pq.write_table(t, os.path.join(watched, "well_production_records.parquet"))
    change_feed.run(spark, watched, f"{work}/target", f"{work}/ckpt", max_files_per_trigger=1)
    assert _rows(change_feed.read_target(spark, f"{work}/target")) == _rows(
        production.apply_production_changes(spark, mid_root))


def _as_of(tb, t):
    """The four tables as they were recorded at system time ``t``."""
    from pyspark.sql import functions as F
    lit = F.lit(t)
    w = tb.wells.where(F.col("sys_from") <= lit).unionByName(
        tb.wells_history.where((F.col("sys_from") <= lit) & (F.col("sys_to") > lit)).drop("sys_to"))
    wh = tb.wells_history.where(F.col("sys_to") <= lit)
    p = tb.well_production_records.where(F.col("sys_from") <= lit).unionByName(
        tb.well_production_records_history.where((F.col("sys_from") <= lit) & (F.col("sys_to") > lit))
        .withColumn("sys_to", F.lit(None).cast("timestamp")))
    ph = tb.well_production_records_history.where(F.col("sys_to") <= lit)
    return w, wh, p, ph


@pytest.mark.parametrize("scale", ["mid", "odd"])
def test_timeline_refresh_over_growing_tables(spark, mid_root, odd_root, scale):
    import datetime as dt
    root = mid_root if scale == "mid" else odd_root
    tb = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="strata-timeline-")
    for year in (2024, 2025, 2026):
        t = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
        timeline_refresh.refresh(spark, store, *_as_of(tb, t))
        assert _rows(timeline_refresh.read_timeline(spark, store)) == _rows(timeline_of(*_as_of(tb, t)))
    timeline_refresh.refresh(spark, store, tb.wells, tb.wells_history, tb.well_production_records,
                             tb.well_production_records_history)
    assert _rows(timeline_refresh.read_timeline(spark, store)) == _rows(wells.version_timeline(spark, root))


def test_timeline_refresh_sees_rows_that_arrive_late(spark, small_root):
    """Rows with times long past, a repeated one and a deleted well change only their own wells."""
    from pyspark.sql import functions as F
    tb = Tables(spark, small_root)
    store = tempfile.mkdtemp(prefix="strata-timeline-")
    production, history = tb.well_production_records, tb.well_production_records_history
    late = F.expr("record_id % 7 = 3")
    gone = tb.wells.orderBy("uwi").first().uwi
    timeline_refresh.refresh(spark, store, tb.wells, tb.wells_history, production.where(~late), history)
    late_wells = {r.uwi for r in tb.wells.join(production.where(late), F.col("id") == F.col("well_id")).select("uwi").distinct().collect()}
    tables = (tb.wells.where(F.col("uwi") != gone), tb.wells_history, production, history)
    touched = {r.uwi for r in timeline_refresh.refresh(spark, store, *tables).collect()}
    assert touched == late_wells | {gone} and len(touched) < tb.wells.count()
    assert _rows(timeline_refresh.read_timeline(spark, store)) == _rows(timeline_of(*tables))
    assert timeline_refresh.refresh(spark, store, *tables).count() == 0
