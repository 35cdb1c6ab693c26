"""Jobs over the versioned well tables: versions, headers and as-of views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_MARK, display_name, format_date, null_placeholder
from strata.functions.text import empty_placeholder as empty_mark
from strata.functions.text import period_label, title_case, trim_ws
from strata.operators import versions as V
from strata.operators.skew import row_numbers
from strata.operators.spans import activity_span as _activity_span
from strata.operators.spans import spans_at
from strata.operators.temporal import key_filter, latest_per_key, revision_rank, snapshot_as_of
from strata.sources.tables import Tables

WELL_ATTRIBUTES = ["lease_name", "well_number", "current_operator", "hole_direction", "status",
                   "permit_date", "spud_date", "rig_release_date", "completion_date"]


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every live well tagged ``current`` with empty period bounds."""
    return V.current_versions(Tables(spark, root).wells)


def previous_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per past period of each live well, carrying its current attributes."""
    t = Tables(spark, root)
    return V.previous_versions(t.wells, t.wells_history)


def all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current and past versions of every live well in one table."""
    t = Tables(spark, root)
    return V.all_versions(t.wells, t.wells_history)


def version_display_order(spark: SparkSession, root: str) -> DataFrame:
    """Versions in the order the well page lists them, numbered per well."""
    ordered = V.display_order(all_versions(spark, root))
    return ordered.select("uwi", "display_pos", "version_type", "start_period", "end_period")


def activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last production date and record count of every live well."""
    t = Tables(spark, root)
    return (_activity_span(t.wells.select("id", "uwi"), t.well_production_records)
            .select("id", "uwi", "first_date", "last_date", "records"))


def production_snapshot_as_of(spark: SparkSession, root: str,
                              t: str = "2025-01-01 00:00:00") -> DataFrame:
    """The production table as it was recorded at ``t`` (UTC)."""
    tb = Tables(spark, root)
    return snapshot_as_of(tb.well_production_records, tb.well_production_records_history, t)


def activity_span_as_of(spark: SparkSession, root: str, t: str = "2024-07-01 00:00:00") -> DataFrame:
    """First and last production date of each live well as recorded at ``t``."""
    tb = Tables(spark, root)
    snap = production_snapshot_as_of(spark, root, t)
    spans = snap.groupBy("well_id").agg(F.min("date").alias("first_date"),
                                        F.max("date").alias("last_date"))
    return spans.join(tb.wells.select(F.col("id").alias("well_id")), "well_id", "left_semi")


def wells_as_of(spark: SparkSession, root: str, t: str = "2024-06-30 00:00:00") -> DataFrame:
    """The well table as recorded at ``t``: each visible row with its own values."""
    tb = Tables(spark, root)
    return snapshot_as_of(tb.wells, tb.wells_history.distinct(), t)


def _format_header(df: DataFrame) -> DataFrame:
    return df.select(
        "uwi",
        display_name("lease_name", "well_number").alias("well_name"),
        "current_operator", "hole_direction",
        title_case("status").alias("well_status"),
        format_date("permit_date").alias("permit_date"),
        format_date("spud_date").alias("spud_date"),
        null_placeholder(format_date("rig_release_date")).alias("rig_release_date"),
        format_date("completion_date").alias("completion_date"),
        format_date("first_date").alias("first_production_date"),
        format_date("last_date").alias("last_production_date"),
    )


def well_header(spark: SparkSession, root: str) -> DataFrame:
    """Display header of every live well, with its production span."""
    t = Tables(spark, root)
    return header_of(t.wells, t.well_production_records)


def header_of(wells: DataFrame, production: DataFrame) -> DataFrame:
    """:func:`well_header` over given frames of the two tables."""
    return _format_header(_activity_span(wells, production))


def well_header_as_of(spark: SparkSession, root: str, t: str = "2024-06-30 00:00:00") -> DataFrame:
    """The header as the tables would have shown it at ``t``: past attributes and span."""
    visible = wells_as_of(spark, root, t)
    latest = latest_per_key(visible, ["uwi"], revision_rank(),
                            keep=["id"] + WELL_ATTRIBUTES)
    snap = production_snapshot_as_of(spark, root, t)
    spans = snap.groupBy(F.col("well_id").alias("id")).agg(F.min("date").alias("first_date"),
                                                           F.max("date").alias("last_date"))
    return _format_header(latest.join(spans, "id", "left"))


def _dash_date(c):
    return F.coalesce(format_date(c), F.lit(MISSING_MARK))


def version_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every live well, numbered oldest first, with its period
    label and its first and last production date as recorded at its start.

    The current version's span uses all current production rows; a past
    version's span uses the production snapshot at the version's start.
    """
    tb = Tables(spark, root)
    return timeline_of(tb.wells, tb.wells_history, tb.well_production_records,
                       tb.well_production_records_history)


def timeline_of(wells: DataFrame, wells_history: DataFrame, production: DataFrame,
                production_history: DataFrame) -> DataFrame:
    """:func:`version_timeline` over given frames of the four tables."""
    numbered = V.numbered_versions(wells, wells_history)
    past = numbered.where(~F.col("is_current"))
    past_spans = (spans_at(past.select("id", F.col("sys_from").alias("t")), production, production_history)
                  .select(F.col("id").alias("_id"), F.col("t").alias("_t"), "first_date", "last_date"))
    current_spans = (production.groupBy(F.col("well_id").alias("id"))
                     .agg(F.min("date").alias("cur_first"), F.max("date").alias("cur_last")))
    out = (numbered
           .join(past_spans, (F.col("id") == F.col("_id")) & (F.col("sys_from") == F.col("_t"))
                 & ~F.col("is_current"), "left")
           .join(current_spans, "id", "left"))
    first = F.when(F.col("is_current"), F.col("cur_first")).otherwise(F.col("first_date"))
    last = F.when(F.col("is_current"), F.col("cur_last")).otherwise(F.col("last_date"))
    return _timeline_select(out, first, last)


def expected_version_headers(spark: SparkSession, root: str, uwis: list[str] | None = None) -> DataFrame:
    """The full header that a page should show for each version of the chosen wells.

    Chosen keys, and the ids they stand for, become ``IN`` filters that reach
    the scans of all four tables, so only these wells' rows are read. A key
    without a well gives one row with nothing else filled. By default the 20
    smallest keys and one that no well has.
    """
    tb = Tables(spark, root)
    if uwis is None:
        uwis = [r.uwi for r in tb.wells.select("uwi").orderBy("uwi").limit(20).collect()] + ["0000000000"]
    chosen = sorted(set(uwis))
    wells = key_filter(tb.wells, "uwi", chosen)
    ids = [r.id for r in wells.select("id").collect()]
    tables = (wells, key_filter(tb.wells_history, "uwi", chosen), key_filter(tb.well_production_records, "well_id", ids),
              key_filter(tb.well_production_records_history, "well_id", ids))
    header = header_of(tables[0], tables[2]).drop("first_production_date", "last_production_date")
    asked = spark.createDataFrame([(uwi,) for uwi in chosen], "uwi string")
    return asked.join(timeline_of(*tables).join(header, "uwi"), "uwi", "left").select(
        "uwi", "version_no", "version_name", "date_range", *header.columns[1:], "first_production_date", "last_production_date")


def _timeline_select(out: DataFrame, first, last) -> DataFrame:
    return out.select(
        "uwi", "version_no",
        F.when(F.col("is_current"), F.format_string("Version %d Current", F.col("version_no")))
         .otherwise(F.format_string("Version %d", F.col("version_no"))).alias("version_name"),
        period_label("sys_from", "sys_to", "is_current").alias("date_range"),
        _dash_date(first).alias("first_production_date"),
        _dash_date(last).alias("last_production_date"),
    )


def well_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log: which attribute changed between consecutive versions, from what to what."""
    tb = Tables(spark, root)
    cols = ["uwi", "sys_from", "sys_to"] + WELL_ATTRIBUTES
    hist = tb.wells_history.select(*cols).distinct().withColumn("_cur", F.lit(1))
    cur = (tb.wells.select("uwi", "sys_from", F.lit(None).cast("timestamp").alias("sys_to"),
                           *WELL_ATTRIBUTES).withColumn("_cur", F.lit(2)))
    versions = hist.unionByName(cur)
    # Versions tied on both bounds are put in a fixed order by their values.
    order = [F.asc("sys_from"), F.asc("_cur"), F.asc_nulls_last("sys_to"),
             *[F.asc_nulls_first(c) for c in WELL_ATTRIBUTES]]
    numbered = row_numbers(versions, ["uwi"], order, F.unix_micros("sys_from"), out="_pos")

    def as_text(c):
        return F.date_format(F.col(c), "yyyy-MM-dd") if c.endswith("_date") else F.col(c)

    # Each version meets its predecessor through an equi-join on (uwi, position).
    prev = numbered.select("uwi", (F.col("_pos") + 1).alias("_pos"),
                           *[F.col(c).alias("_old_" + c) for c in WELL_ATTRIBUTES])
    pairs = numbered.join(prev, ["uwi", "_pos"]).select(
        "uwi", F.col("sys_from").alias("changed_at"),
        F.array(*[F.struct(F.lit(c).alias("attribute"),
                           (F.date_format(F.col("_old_" + c), "yyyy-MM-dd") if c.endswith("_date")
                            else F.col("_old_" + c)).alias("old_value"),
                           as_text(c).alias("new_value"),
                           (~F.col("_old_" + c).eqNullSafe(F.col(c))).alias("changed"))
                  for c in WELL_ATTRIBUTES]).alias("_a"))
    return (pairs.select("uwi", "changed_at", F.inline("_a"))
            .where("changed")
            .select("uwi", "changed_at", "attribute", "old_value", "new_value"))


def empty_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """Well text attributes with the display mark for missing or empty values."""
    w = Tables(spark, root).wells
    return w.select("id", *[empty_mark(c).alias(c) for c in
                            ["lease_name", "well_number", "current_operator", "hole_direction",
                             "status"]])



def requested_keys(snapshots: DataFrame) -> DataFrame:
    """Well keys that stored pages ask about, trimmed of surrounding white space."""
    return snapshots.select(trim_ws("uwi").alias("uwi"))


def missing_wells(spark: SparkSession, root: str) -> DataFrame:
    """Wells that stored pages ask about but the well table does not hold."""
    tb = Tables(spark, root)
    asked = requested_keys(tb.page_snapshots).groupBy("uwi").agg(F.count(F.lit(1)).alias("snapshots"))
    return asked.join(tb.wells.select("uwi"), "uwi", "left_anti")



__all__ = [n for n in dir() if not n.startswith("_")]
