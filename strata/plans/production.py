"""Jobs over the versioned production tables.

``well_production_records`` holds the current revision of each record and
``well_production_records_history`` its superseded revisions. Well ``id``
values can be very unevenly loaded (one well may hold a large share of all
records), so joins from wells to production rows go through
:func:`strata.operators.skew.salted_join` and per-record results use partial
aggregates rather than windows.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import trim_ws, utc_date
from strata.operators.skew import broadcast_if_small, row_numbers, salted_left_join
from strata.operators.temporal import (CURRENT, HISTORY, as_instant, as_of_join, earliest_per_key,
                                       latest_per_key, revision_rank, revisions, snapshot_as_of)
from strata.sources.tables import SCHEMAS, Tables, read_table

VALUE_COLUMNS = ["well_id", "date", "liquid", "water", "gas"]
_EPOCH = _dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)


def _facts(tb: Tables) -> DataFrame:
    return revisions(tb.well_production_records, tb.well_production_records_history)


def version_visible_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each past version of each live well paired with the production rows
    visible at the version's start; a version with none keeps one empty row."""
    tb = Tables(spark, root)
    versions = (tb.wells_history.distinct()
                .select("uwi", F.col("sys_from").alias("version_start"),
                        F.col("sys_to").alias("version_end"))
                .join(tb.wells.select("uwi", "id"), "uwi", "inner"))
    paired = as_of_join(versions, tb.well_production_records.select("record_id", "well_id", "date", "sys_from"),
                        tb.well_production_records_history.select("record_id", "well_id", "date", "sys_from",
                                                                  "sys_to"),
                        on="id", fact_key="well_id", at="version_start")
    return paired.select("uwi", "version_start", "version_end", "source", "record_id", "date")


def wells_with_production(spark: SparkSession, root: str) -> DataFrame:
    """Every live well with its current production rows, wells without any kept."""
    tb = Tables(spark, root)
    prod = tb.well_production_records.select(F.col("well_id").alias("id"), "record_id", "date",
                                              "liquid")
    return salted_left_join(tb.wells.select("id", "uwi"), prod, ["id"]).select(
        "id", "uwi", "record_id", "date", "liquid")


def production_for_requested_wells(spark: SparkSession, root: str) -> DataFrame:
    """Current production rows of the wells that stored pages ask about."""
    tb = Tables(spark, root)
    asked = tb.page_snapshots.select(trim_ws("uwi").alias("uwi")).distinct()
    ids = tb.wells.join(asked, "uwi", "left_semi").select(F.col("id").alias("well_id"))
    return tb.well_production_records.join(ids, "well_id", "left_semi").select(
        "record_id", "well_id", "date", "liquid", "water", "gas", "sys_from")


def production_volume_series(spark: SparkSession, root: str, uwi: str | None = None,
                             well_id: int = 1) -> DataFrame:
    """One well's volume series from the history table, every revision kept.

    The well is the single wells row with ``uwi`` (or, without one, with id
    ``well_id``); none gives no rows and several is an error (a scalar
    subquery). ``seq`` ranks rows by date, NULL dates last, ties sharing a
    rank. It is computed from per-date counts and a running sum over the
    distinct dates, so a long series is never sorted in one task.
    """
    tb = Tables(spark, root)
    wells = tb.wells
    target = wells.where(F.col("uwi") == F.lit(uwi)) if uwi is not None else \
        wells.where(F.col("id") == F.lit(well_id))
    wid = target.select("id").scalar()
    rows = tb.well_production_records_history.where(F.col("well_id") == wid).select(
        "date", "liquid", "water", "gas")
    per_date = rows.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.asc_nulls_last("date")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per distinct calendar date of one well: bounded by the date range.
    seqs = per_date.select(F.col("date").alias("_d"),
                           (F.lit(1) + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                           .cast("long").alias("seq"))
    return (rows.join(F.broadcast(seqs), rows["date"].eqNullSafe(seqs["_d"]), "inner")
            .select("seq", "date", "liquid", "water", "gas"))


def duplicate_production_dates(spark: SparkSession, root: str) -> DataFrame:
    """Business dates a well reports more than once in the current table."""
    p = Tables(spark, root).well_production_records.where(F.col("date").isNotNull())
    return (p.groupBy("well_id", "date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.array_sort(F.collect_list("record_id")).alias("record_ids"),
                 F.sum("liquid").alias("total_liquid"))
            .where(F.col("records") > 1))


def late_production_records(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Records first recorded more than ``days`` days after their business date."""
    revs = _facts(Tables(spark, root))
    first = earliest_per_key(revs, ["record_id"],
                             [F.col("sys_from"), (F.col("source") != F.lit(CURRENT)).cast("int")],
                             keep=["well_id", "date", "sys_from"])
    out = first.select("record_id", "well_id", "date", F.col("sys_from").alias("first_recorded"),
                       F.datediff(utc_date("sys_from"), F.col("date")).cast("int").alias("days_late"))
    return out.where(F.col("date").isNotNull() & (F.col("days_late") > F.lit(days)))


def monthly_volumes_as_of(spark: SparkSession, root: str, t: str = "2025-06-30 00:00:00") -> DataFrame:
    """Monthly volumes per well as recorded at ``t``, one revision per record."""
    tb = Tables(spark, root)
    snap = snapshot_as_of(tb.well_production_records, tb.well_production_records_history, t)
    latest = latest_per_key(snap, ["record_id"], revision_rank(), keep=VALUE_COLUMNS)
    return (latest.where(F.col("date").isNotNull())
            .groupBy("well_id", F.trunc("date", "month").alias("month"))
            .agg(F.sum("liquid").alias("liquid"), F.sum("water").alias("water"),
                 F.sum("gas").alias("gas"), F.count(F.lit(1)).alias("records")))


def _visible(at) -> Column:
    at = as_instant(at)
    return (F.col("sys_from") <= at) & ((F.col("source") == F.lit(CURRENT))
                                        | (F.col("sys_to").isNotNull() & (F.col("sys_to") >= at)))


def production_changes_between(spark: SparkSession, root: str, t1: str = "2024-01-01 00:00:00",
                               t2: str = "2025-01-01 00:00:00") -> DataFrame:
    """Records added, removed or revised between system times ``t1`` and ``t2``.

    Both states come out of one aggregation over all revisions (each a
    partial ``max`` of the visible rows), so no join of the two snapshots is
    needed.
    """
    revs = _facts(Tables(spark, root))
    rank = revision_rank()

    def state(at):
        packed = F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(rank)],
                          *[F.col(c) for c in VALUE_COLUMNS])
        return F.max(F.when(_visible(at), packed))

    s = revs.groupBy("record_id").agg(state(t1).alias("a"), state(t2).alias("b"))
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col("a")[c].eqNullSafe(F.col("b")[c])
    change = (F.when(F.col("a").isNull() & F.col("b").isNotNull(), "added")
              .when(F.col("a").isNotNull() & F.col("b").isNull(), "removed")
              .when(F.col("a").isNotNull() & F.col("b").isNotNull() & ~same, "revised"))
    return (s.select("record_id", F.coalesce(F.col("b.well_id"), F.col("a.well_id")).alias("well_id"),
                     change.alias("change"))
            .where(F.col("change").isNotNull()))


def _neg_micros(c: str) -> Column:
    """Sort key putting a later time first and NULL after every time."""
    return F.coalesce(-F.unix_micros(F.col(c)), F.lit(2 ** 62).cast("long"))


def production_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Records revised or deleted after first recording, with first and latest values."""
    tb = Tables(spark, root)
    revs = revisions(tb.well_production_records, tb.well_production_records_history.distinct())
    is_cur = (F.col("source") == F.lit(CURRENT)).cast("int")
    first = F.min(F.struct(F.col("sys_from"), (1 - is_cur).alias("c"), _neg_micros("sys_to").alias("e"),
                           F.col("liquid")))
    latest = F.max(F.struct(F.col("sys_from"), is_cur.alias("c"),
                            F.coalesce(F.col("sys_to"), F.lit(_EPOCH)).alias("e"),
                            F.col("liquid"), F.col("well_id"), F.col("date")))
    agg = revs.groupBy("record_id").agg(
        F.sum(1 - is_cur).alias("_hist"), F.count(F.lit(1)).alias("revisions"),
        F.min("sys_from").alias("first_recorded"), F.max("sys_from").alias("last_recorded"),
        first.alias("_first"), latest.alias("_latest"), F.max(is_cur).alias("_has_cur"))
    return agg.where(F.col("_hist") > 0).select(
        "record_id", F.col("_latest.well_id").alias("well_id"), F.col("_latest.date").alias("date"),
        "revisions", "first_recorded", "last_recorded",
        F.col("_first.liquid").alias("first_liquid"), F.col("_latest.liquid").alias("latest_liquid"),
        (F.col("_has_cur") == 0).alias("deleted"))


def _period_audit(history: DataFrame, current: DataFrame, key: str, table_name: str) -> DataFrame:
    grouped = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n"))
    row_issues = grouped.agg(
        F.sum(F.col("_n") - 1).alias("duplicate"),
        F.sum(F.when(F.col("sys_to").isNull(), F.col("_n"))).alias("open_end"),
        F.sum(F.when(F.col("sys_to") == F.col("sys_from"), F.col("_n"))).alias("zero_length"),
        F.sum(F.when(F.col("sys_to") < F.col("sys_from"), F.col("_n"))).alias("inverted"))
    periods = (grouped.where(F.col("sys_to").isNotNull() & (F.col("sys_to") >= F.col("sys_from")))
               .select(key, "sys_from", "sys_to", F.lit(0).alias("_cur"))
               .unionByName(current.select(key, "sys_from", F.lit(None).cast("timestamp").alias("sys_to"),
                                           F.lit(1).alias("_cur"))))
    numbered = row_numbers(periods, [key], [F.asc("sys_from"), F.asc("_cur"), F.asc_nulls_last("sys_to")],
                           F.unix_micros("sys_from"), out="_pos")
    prev = numbered.select(key, (F.col("_pos") + 1).alias("_pos"), F.col("sys_to").alias("a_to"))
    steps = numbered.join(prev, [key, "_pos"]).select("a_to", F.col("sys_from").alias("b_from"))
    pair_issues = steps.agg(
        F.count(F.when(F.col("b_from") > F.col("a_to"), 1)).alias("gap"),
        F.count(F.when(F.col("b_from") < F.col("a_to"), 1)).alias("overlap"))
    issues = ["duplicate", "open_end", "zero_length", "inverted"]
    first = row_issues.select(F.lit(table_name).alias("table_name"),
                              F.inline(F.array(*[F.struct(F.lit(i).alias("issue"),
                                                          F.coalesce(F.col(i), F.lit(0)).cast("long")
                                                          .alias("rows")) for i in issues])))
    second = pair_issues.select(F.lit(table_name).alias("table_name"),
                                F.inline(F.array(*[F.struct(F.lit(i).alias("issue"),
                                                            F.col(i).cast("long").alias("rows"))
                                                   for i in ["gap", "overlap"]])))
    return first.unionByName(second)


def history_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of period anomalies in the two history tables."""
    tb = Tables(spark, root)
    out = _period_audit(tb.wells_history, tb.wells, "uwi", "wells_history").unionByName(
        _period_audit(tb.well_production_records_history, tb.well_production_records, "record_id",
                      "well_production_records_history"))
    return out.where(F.col("rows") > 0)


def latest_changes(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per record, the winning change of a change feed made of both tables.

    The greatest ``sys_from`` wins (ties: the current-table row, then the
    greatest ``sys_to`` with NULL lowest). ``deleted`` marks a winning history
    row with an end. Because the winner is a ``max``, applying the same
    changes again or in another order gives the same result.
    """
    revs = revisions(current, history)
    win = latest_per_key(revs, ["record_id"], revision_rank(),
                         keep=VALUE_COLUMNS + ["sys_from", "sys_to", "source"])
    return win.withColumn("deleted", (F.col("source") == F.lit(HISTORY)) & F.col("sys_to").isNotNull())


def apply_production_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current production table rebuilt from all recorded revisions."""
    tb = Tables(spark, root)
    win = latest_changes(tb.well_production_records, tb.well_production_records_history)
    return win.where(~F.col("deleted")).select("record_id", *VALUE_COLUMNS, "sys_from")


_LOAD_TABLES = {"well_production_records": CURRENT, "well_production_records_history": HISTORY}


def _load_outcomes(df: DataFrame, role: str) -> DataFrame:
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    reason = (F.when(F.col("record_id").isNull(), "record_id is NULL")
              .when(F.col("well_id").isNull(), "well_id is NULL")
              .when(F.col("sys_from").isNull(), "sys_from is NULL")
              .when(F.col("date").isNull(), "date is NULL")
              .when(F.col("sys_to") < F.col("sys_from"), "sys_to before sys_from"))
    if role == CURRENT:
        reason = reason.when(F.col("sys_to").isNotNull(), "current row with sys_to")
    else:
        reason = reason.when(F.col("sys_to").isNull(), "history row without sys_to")
    return grouped.withColumn("reason", reason)


def load_production_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load both production tables with declared types and sort every row into
    ``kept``, ``duplicate`` (all copies of a row but one) or ``quarantined``.

    A file whose columns differ from the declared ones raises
    :class:`strata.sources.tables.SchemaMismatch`. With ``out_dir``, kept rows
    are written unchanged to ``out_dir/clean/<table>`` and quarantined rows
    with their reason to ``out_dir/quarantine``; rerunning overwrites both
    with the same rows. Returns row counts per table and outcome.
    """
    counts = []
    for name, role in _LOAD_TABLES.items():
        df = read_table(spark, root, name, strict=True)
        sorted_rows = _load_outcomes(df, role)
        cols = SCHEMAS[name].fieldNames()
        if out_dir is not None:
            (sorted_rows.where(F.col("reason").isNull()).select(*cols)
             .write.mode("overwrite").parquet(os.path.join(out_dir, "clean", name)))
            (sorted_rows.where(F.col("reason").isNotNull())
             .select(F.lit(name).alias("table_name"), "reason", *cols)
             .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", name)))
        counts.append(sorted_rows.agg(
            F.sum(F.col("_n") - 1).alias("duplicate"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"))
            .select(F.lit(name).alias("table_name"),
                    F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"),
                                                F.coalesce(F.col(o), F.lit(0)).cast("long").alias("rows"))
                                       for o in ["duplicate", "quarantined", "kept"]]))))
    out = counts[0].unionByName(counts[1])
    return out.where(F.col("rows") > 0)


# History rows of a record whose chain is followed within one row of the plan.
MOST_ROWS_AT_ONCE = 10_000


def revision_chain_check(spark: SparkSession, root: str) -> DataFrame:
    """Follow each record's revision chain back from its latest revision.

    The chain starts at the current row, or without one at the history row
    with the greatest non-NULL ``sys_to`` (ties: greatest ``sys_from``). A
    history row joins when its ``sys_to`` equals the ``sys_from`` of a row
    already in the chain. Returns per record the chain length, the revisions
    outside it (orphans) and the chain's earliest ``sys_from``.

    A record's periods are gathered once and followed from the latest to the
    earliest. Records for which that does not do are followed by joins: those
    with more than ``MOST_ROWS_AT_ONCE`` history rows, and those with a row
    that ends before it starts, so that a chain may lead forward in time.
    """
    from strata.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    tb = Tables(spark, root)
    cur = tb.well_production_records.select("record_id", "sys_from")
    hist = tb.well_production_records_history
    by_joins = (hist.groupBy("record_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col("sys_to") < F.col("sys_from")).alias("_backward"))
                .where((F.col("_rows") > MOST_ROWS_AT_ONCE) | F.col("_backward") | F.col("record_id").isNull())
                .select(F.col("record_id").alias("_id")).checkpoint())
    if by_joins.isEmpty():
        return _chains_at_once(cur, hist)
    by_joins = broadcast_if_small(by_joins)
    listed = F.col("record_id").eqNullSafe(F.col("_id"))
    return _chains_at_once(*[df.join(by_joins, listed, "left_anti") for df in (cur, hist)]).unionByName(
        _chains_by_joins(*[df.join(by_joins, listed, "left_semi") for df in (cur, hist)]))


def _chains_at_once(cur: DataFrame, hist: DataFrame) -> DataFrame:
    """The chains of records whose history rows all end at or after their start."""
    past = hist.distinct().select("record_id", "sys_from", "sys_to", F.lit(False).alias("is_current"))
    revs = past.unionByName(cur.select("record_id", "sys_from", F.lit(None).cast("timestamp").alias("sys_to"),
                                       F.lit(True).alias("is_current")))
    period = F.when(F.col("sys_to").isNotNull() & ~F.col("is_current"), F.struct("sys_to", "sys_from"))
    # Dealt out as rows: lists made before the shuffle would be larger than the rows in them.
    records = revs.repartition("record_id").groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_revisions"), F.count_if("is_current").alias("_current"),
        F.collect_set(F.when(F.col("is_current"), F.col("sys_from"))).alias("_starts"),
        F.max(period).alias("_last"), F.sort_array(F.collect_list(period), asc=False).alias("_periods"))
    start = F.when(F.col("_current") > 0, F.col("_starts")).otherwise(F.array("_last.sys_from"))
    # Latest end first, so whatever leads to a row has been met before it.
    reached = F.aggregate("_periods", start, lambda seen, row: F.when(
        F.array_contains(seen, row["sys_to"]), F.array_prepend(seen, row["sys_from"])).otherwise(seen))
    joined = F.size(F.filter("_periods", lambda row: F.array_contains("_reached", row["sys_to"])))
    # A history row that starts the chain belongs to it though nothing leads there.
    first = F.when((F.col("_current") == 0) & F.col("_last").isNotNull()
                   & ~F.coalesce(F.array_contains("_reached", F.col("_last.sys_to")), F.lit(False)), 1).otherwise(0)
    return (records.withColumn("_reached", reached)
            .withColumn("chain_length", F.col("_current") + joined + first)
            .select("record_id", "chain_length", (F.col("_revisions") - F.col("chain_length")).alias("orphans"),
                    F.array_min("_reached").alias("start_recorded")))


def _chains_by_joins(cur: DataFrame, hist: DataFrame) -> DataFrame:
    """The chains of any records, found by a frontier walk.

    Each round joins the newly reached start times to the history rows ending
    there, until a round reaches nothing new. Rounds are as many as the
    longest chain, and each works only on the records still growing; the
    reached set is checkpointed every round so the plan never grows.
    """
    hist = hist.distinct().checkpoint()
    row_cols = hist.columns
    cur_start = cur.select("record_id", F.col("sys_from").alias("ts"), F.lit(True).alias("from_current"))
    hist_start = (hist.where(F.col("sys_to").isNotNull())
                  .groupBy("record_id").agg(F.max(F.struct("sys_to", "sys_from", *[
                      c for c in row_cols if c not in ("record_id", "sys_to", "sys_from")])).alias("_s"))
                  .join(cur_start.select("record_id"), "record_id", "left_anti"))
    start = cur_start.unionByName(hist_start.select("record_id", F.col("_s.sys_from").alias("ts"),
                                                    F.lit(False).alias("from_current")))
    edges = (hist.where(F.col("sys_to").isNotNull())
             .select("record_id", F.col("sys_to").alias("ts"), F.col("sys_from").alias("next_ts"))
             .distinct().checkpoint())
    reached = start.select("record_id", "ts").distinct().checkpoint()
    frontier = reached
    while True:
        step = (edges.join(frontier, ["record_id", "ts"])
                .select("record_id", F.col("next_ts").alias("ts")).distinct()
                .join(reached, ["record_id", "ts"], "left_anti")
                .checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step

    start_row = hist_start.select("record_id", "_s")
    members = (hist.join(reached.withColumnRenamed("ts", "sys_to").withColumn("_hit", F.lit(True)),
                         ["record_id", "sys_to"], "left")
               .join(start_row, "record_id", "left")
               .withColumn("_is_start", F.coalesce(
                   F.struct("sys_to", "sys_from", *[c for c in row_cols
                                                     if c not in ("record_id", "sys_to", "sys_from")])
                   == F.col("_s"), F.lit(False)))
               .select("record_id", "sys_from",
                       (F.coalesce(F.col("_hit"), F.lit(False)) | F.col("_is_start")).alias("in_chain")))
    cur_rows = cur.select("record_id", "sys_from", F.lit(True).alias("in_chain"))
    revs = members.unionByName(cur_rows)
    return revs.groupBy("record_id").agg(
        F.count(F.when(F.col("in_chain"), 1)).alias("chain_length"),
        F.count(F.when(~F.col("in_chain"), 1)).alias("orphans"),
        F.min(F.when(F.col("in_chain"), F.col("sys_from"))).alias("start_recorded"))


def hot_wells(spark: SparkSession, root: str, hot_fraction: float = 0.01) -> DataFrame:
    """Wells holding at least ``hot_fraction`` of all production rows (current
    and history together): the keys joins on well id must spread out.

    ``uwi`` is NULL for a deleted well. At most ``1 / hot_fraction`` wells
    qualify.
    """
    tb = Tables(spark, root)
    ids = tb.well_production_records.select("well_id").unionByName(
        tb.well_production_records_history.select("well_id"))
    counts = ids.groupBy("well_id").agg(F.count(F.lit(1)).alias("rows"))
    total = ids.select(F.count(F.lit(1))).scalar()
    hot = counts.where(F.col("rows") >= total * F.lit(hot_fraction)).withColumn("share", F.col("rows") / total)
    wells = tb.wells.select(F.col("id").alias("well_id"), "uwi")
    return hot.join(wells, "well_id", "left").select("well_id", "uwi", "rows", "share")
