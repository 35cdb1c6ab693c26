"""Jobs over stored well pages: extraction, parsing and reconciliation with
the well tables.

Each page is read once into its label/value pairs, picker items and
selected version (all JVM-side column expressions, no shuffle); only the
reconciliations join pages to the tables, on the trimmed well key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import html as H
from strata.functions.dates import parse_page_date
from strata.functions.dates import parse_period_end as period_end_of
from strata.functions.urls import normalize_url as _normalize_url
from strata.functions.urls import url_path_part
from strata.operators.temporal import latest_per_key
from strata.plans import wells as W
from strata.session import ensure_checkpoint_dir
from strata.sources.results_store import append_check_results
from strata.sources.tables import Tables

# Header fields compared for the selected version: (field, page label).
HEADER_FIELDS = [
    ("first_production_date", "First Production Date"),
    ("last_production_date", "Last Production Date"),
    ("well_name", "Well Name"),
    ("current_operator", "Current Operator"),
    ("well_status", "Well Status"),
    ("hole_direction", "Hole Direction"),
]
# Milestone dates compared with the current header: (field, page label).
MILESTONE_FIELDS = [
    ("permit_date", "Permit Date"),
    ("spud_date", "Spud Date"),
    ("rig_release_date", "Rig Release Date"),
    ("completion_date", "Completion Date"),
]
DATE_FIELDS = {"first_production_date", "last_production_date", "permit_date", "spud_date",
               "rig_release_date", "completion_date"}


def read_pages(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the trimmed key and the parsed parts of their markup."""
    markup = H.visible_markup("html")
    return snapshots.select(
        "snapshot_id", H.strip_ws("uwi").alias("uwi"), "requested_version", "url",
        markup.alias("_m")).select(
        "snapshot_id", "uwi", "requested_version", "url",
        H.label_values("_m").alias("fields"),
        H.version_list_items("_m").alias("options"),
        H.selected_version("_m").alias("shown"),
        H.link_targets("_m").alias("links"),
        H.page_title("_m").alias("title"))


def _pages(spark, root) -> DataFrame:
    return read_pages(Tables(spark, root).page_snapshots)


def shown_wells(tb: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four well tables, reduced to the wells that stored pages show."""
    return wells_of_pages(tb.page_snapshots, tb.wells, tb.wells_history, tb.well_production_records,
                          tb.well_production_records_history)


def wells_of_pages(snapshots: DataFrame, wells: DataFrame, wells_history: DataFrame, production: DataFrame,
                   production_history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The given well tables without the wells that no page of ``snapshots`` shows."""
    shown = snapshots.select(H.strip_ws("uwi").alias("uwi")).distinct()
    wells = wells.join(shown, "uwi", "left_semi")
    ids = wells.select(F.col("id").alias("well_id"))
    return (wells, wells_history.join(shown, "uwi", "left_semi"), production.join(ids, "well_id", "left_semi"),
            production_history.join(ids, "well_id", "left_semi"))


def extract_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every label and value pair in the header list of each page."""
    p = _pages(spark, root)
    return p.select("snapshot_id", F.inline("fields")).select("snapshot_id", "label", "value")


def extract_page_options(spark: SparkSession, root: str) -> DataFrame:
    """The version picker items of each page, in page order."""
    p = _pages(spark, root)
    return p.select("snapshot_id", F.posexplode("options").alias("pos", "text")).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), "text")


def version_labels(options: Column) -> Column:
    """Picker items split into ``(name, range)``, range-only items dropped."""
    split = F.transform(options, H.split_version_label)
    return F.filter(split, lambda x: (x["name"] != F.lit("")) & ~x["name"].startswith("("))


def parse_version_labels(spark: SparkSession, root: str) -> DataFrame:
    """Picker items as version name and period text, renumbered in page order."""
    p = _pages(spark, root)
    return p.select("snapshot_id", F.posexplode(version_labels(F.col("options"))).alias("pos", "v")).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), F.col("v.name").alias("version_name"),
        F.col("v.range").alias("date_range"))


def parse_period_end(spark: SparkSession, root: str) -> DataFrame:
    """End time of each listed version's period; NULL (earliest) when open or current."""
    labels = parse_version_labels(spark, root)
    return labels.select("snapshot_id", "pos", period_end_of(F.col("date_range")).alias("period_end"))


def parse_page_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates shown on pages (labels ending in ``Date``) parsed to dates."""
    f = extract_page_fields(spark, root).where(F.col("label").endswith("Date"))
    return f.select("snapshot_id", "label", "value", parse_page_date(F.col("value")).alias("parsed"))


def check_page_link(spark: SparkSession, root: str) -> DataFrame:
    """Does each page link to the well it should show?"""
    p = _pages(spark, root)
    target = F.concat(F.lit("/wells/"), F.col("uwi"))
    status = F.when(F.array_contains("links", target), "passed").otherwise("failed")
    links = F.size(F.filter("links", lambda h: h.startswith("/wells/"))).cast("int")
    return p.select("snapshot_id", "uwi", status.alias("status"), links.alias("links"))


def normalize_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Normalised page URLs and whether they point at the requested well."""
    s = Tables(spark, root).page_snapshots
    uwi = H.strip_ws("uwi")
    points = url_path_part("url").endswith(F.concat(F.lit("/wells/"), uwi))
    return s.select("snapshot_id", _normalize_url("url").alias("normalized"),
                    F.coalesce(points, F.lit(False)).alias("points_to_uwi"))


def select_version(spark: SparkSession, root: str) -> DataFrame:
    """Match each page's requested version to the well's timeline by number."""
    p = _pages(spark, root).select("snapshot_id", "uwi", H.version_number("requested_version").alias("version_no"),
                                   "shown")
    tl = W.timeline_of(*shown_wells(Tables(spark, root))).select("uwi", "version_no", "version_name")
    out = p.join(tl, ["uwi", "version_no"], "left")
    shown_no = H.version_number("shown")
    return out.select("snapshot_id", "version_no", F.col("version_name").isNotNull().alias("found"),
                      "version_name", "shown",
                      F.coalesce(shown_no == F.col("version_no"), F.lit(False)).alias("shown_matches"))


def _checks(pages: DataFrame, fields, expected_of, keys=("snapshot_id",), skipped: Column | None = None) -> DataFrame:
    """One row per page and field: ``keys, field, status, expected, actual``.

    Fields become rows first, so one status expression serves them all.
    ``skipped`` marks pages that have nothing to check.
    """
    skipped = F.lit(False) if skipped is None else skipped
    specs = []
    for field, label in fields:
        expected, missing = expected_of(field)
        specs.append(F.struct(F.lit(field).alias("field"), F.lit(label).alias("label"),
                              expected.alias("expected"), missing.alias("missing"),
                              F.lit(field in DATE_FIELDS).alias("is_date")))
    rows = pages.select(*keys, "fields", skipped.alias("skipped"), F.inline(F.array(*specs)))
    hit = F.filter("fields", lambda x: x["label"] == F.col("label"))
    present = F.size(hit) > 0
    actual = F.when(present, hit[0]["value"])
    staged = rows.select(*keys, "skipped", "field", "expected", "is_date", actual.alias("actual"),
                         (F.col("missing") | ~present | F.col("expected").isNull()).alias("broken"))
    same = F.when(F.col("is_date"), parse_page_date(F.col("actual")) == parse_page_date(F.col("expected"))) \
        .otherwise(F.col("actual") == F.col("expected"))
    status = (F.when(F.col("skipped"), F.lit("skipped")).when(F.col("broken"), F.lit("broken"))
              .when(F.coalesce(same, F.lit(False)), F.lit("passed")).otherwise(F.lit("failed")))
    return staged.select(*keys, "field", status.alias("status"), "expected", "actual")


def header_field_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Six header fields of each page's selected version against the tables."""
    tb = Tables(spark, root)
    tables = shown_wells(tb)
    return reconcile_header_fields(tb.page_snapshots, W.header_of(tables[0], tables[2]), W.timeline_of(*tables))


def reconcile_header_fields(snapshots: DataFrame, header: DataFrame, timeline: DataFrame) -> DataFrame:
    """:func:`header_field_reconciliation` for given snapshots, header and timeline."""
    pages = read_pages(snapshots).withColumn("_n", H.version_number("shown"))
    header = header.select("uwi", *[F.col(f).alias("h_" + f) for f, _ in HEADER_FIELDS
                                    if f not in DATE_FIELDS])
    tl = timeline.select(
        "uwi", F.col("version_no").alias("_n"), F.col("first_production_date").alias("t_first_production_date"),
        F.col("last_production_date").alias("t_last_production_date"), F.lit(True).alias("_in_tl"))
    x = (pages.join(header.withColumn("_known", F.lit(True)), "uwi", "left")
         .join(tl, ["uwi", "_n"], "left"))
    missing = F.col("_known").isNull() | F.col("_n").isNull() | F.col("_in_tl").isNull()

    def expected_of(field):
        col = ("t_" if field in DATE_FIELDS else "h_") + field
        return F.col(col), missing

    return _checks(x, HEADER_FIELDS, expected_of)


def milestone_date_check(spark: SparkSession, root: str) -> DataFrame:
    """The four milestone dates on each page against the current header."""
    pages = _pages(spark, root)
    header = W.well_header(spark, root).select("uwi", *[F.col(f).alias("h_" + f) for f, _ in MILESTONE_FIELDS])
    x = pages.join(header.withColumn("_known", F.lit(True)), "uwi", "left")

    def expected_of(field):
        return F.col("h_" + field), F.col("_known").isNull()

    return _checks(x, MILESTONE_FIELDS, expected_of)


def _panel_versions(tb: Tables) -> DataFrame:
    """The panels of stored pages with the number of the version each was shown for."""
    panels = tb.version_panels.select("*", H.version_number("version_label").alias("version_no"))
    return panels.where("version_no is not null")


def version_field_reconciliation_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ten header fields of every version that a page lists against the tables.

    A version's panel is the one shown last. Versions that were listed but
    never selected have none and are skipped.
    """
    tb = Tables(spark, root)
    tables = shown_wells(tb)
    return reconcile_version_fields(tb, W.header_of(tables[0], tables[2]), W.timeline_of(*tables))


def reconcile_version_fields(tb: Tables, header: DataFrame, timeline: DataFrame) -> DataFrame:
    """:func:`version_field_reconciliation_all_versions` for a given header and timeline."""
    names = F.transform(version_labels(F.col("options")), lambda label: H.version_number(label["name"]))
    listed = read_pages(tb.page_snapshots).select("snapshot_id", "uwi", F.explode(F.array_distinct(names)).alias("version_no"))
    panels = latest_per_key(_panel_versions(tb), ["snapshot_id", "version_no"], [F.col("captured_at"), F.col("panel_id")], keep=["html"])
    shown = panels.select("snapshot_id", "version_no", H.label_values(H.visible_markup("html")).alias("fields"), F.lit(True).alias("_panel"))
    fields = HEADER_FIELDS + MILESTONE_FIELDS
    spans = {"first_production_date", "last_production_date"}
    header = header.select("uwi", *[F.col(f).alias("_" + f) for f, _ in fields if f not in spans])
    timeline = timeline.select("uwi", "version_no", *[F.col(f).alias("_" + f) for f in sorted(spans)], F.lit(True).alias("_known"))
    x = (listed.where("version_no is not null").join(shown, ["snapshot_id", "version_no"], "left")
         .join(timeline, ["uwi", "version_no"], "left").join(header, "uwi", "left"))
    return _checks(x, fields, lambda field: (F.when(F.col("_known"), F.col("_" + field)), F.col("_known").isNull()),
                   keys=("snapshot_id", "version_no"), skipped=F.col("_panel").isNull())


def version_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many pages have shown each recorded version of the wells that pages ask about, and when last."""
    tb = Tables(spark, root)
    captured = tb.page_snapshots.select("snapshot_id", H.strip_ws("uwi").alias("uwi"), "captured_at")
    selected = read_pages(tb.page_snapshots).select("snapshot_id", H.version_number("shown").alias("version_no"))
    shown = selected.where("version_no is not null").union(_panel_versions(tb).select("snapshot_id", "version_no")).distinct()
    counted = shown.join(captured, "snapshot_id").groupBy("uwi", "version_no").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("captured_at").alias("last_shown"))
    timeline = W.timeline_of(*shown_wells(tb)).select("uwi", "version_no", "version_name")
    return timeline.join(counted, ["uwi", "version_no"], "left").select(
        "uwi", "version_no", "version_name", F.coalesce("snapshots", F.lit(0)).alias("snapshots"), "last_shown")


def field_mismatch_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each displayed header field disagrees with the tables."""
    rows = header_field_reconciliation(spark, root).unionByName(milestone_date_check(spark, root))
    g = rows.groupBy("field").agg(F.count(F.lit(1)).alias("checks"),
                                  F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
                                  F.count(F.when(F.col("status") == "broken", 1)).alias("broken"))
    denom = F.col("checks") - F.col("broken")
    return g.withColumn("fail_share", F.when(denom > 0, F.col("failed") / denom))


def _expected_lists(timeline: DataFrame) -> DataFrame:
    """Per well: its timeline as ``(version_name, date_range)`` by version number descending.

    A well has one entry per recorded version, so each list is as long as
    that well's own history.
    """
    lists = timeline.groupBy("uwi").agg(F.sort_array(F.collect_list(F.struct(
        "version_no", "version_name", "date_range")), asc=False).alias("_l"))
    return lists.select("uwi", F.transform("_l", lambda x: F.struct(
        x["version_name"].alias("name"), x["date_range"].alias("range"))).alias("expected"))


def version_list_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Does each page list exactly the expected versions, labels and ranges in order?"""
    tb = Tables(spark, root)
    return reconcile_version_lists(tb.page_snapshots, tb.wells, W.timeline_of(*shown_wells(tb)))


def reconcile_version_lists(snapshots: DataFrame, wells: DataFrame, timeline: DataFrame) -> DataFrame:
    """:func:`version_list_reconciliation` for given snapshots, wells and timeline."""
    pages = read_pages(snapshots).select("snapshot_id", "uwi", version_labels(F.col("options")).alias("actual"))
    known = wells.select("uwi", F.lit(True).alias("_known"))
    x = pages.join(known, "uwi", "left").join(_expected_lists(timeline), "uwi", "left")
    exp = F.coalesce(F.col("expected"), F.filter(F.col("actual"), lambda _: F.lit(False)))
    act = F.col("actual")
    n = F.greatest(F.size(exp), F.size(act))
    same_at = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(
        (i < F.size(exp)) & (i < F.size(act)),
        exp[i]["name"].eqNullSafe(act[i]["name"]) & exp[i]["range"].eqNullSafe(act[i]["range"]))
        .otherwise(F.lit(False)))
    first_bad = F.when(n > 0, F.array_position(same_at, F.lit(False)) - 1)
    broken = F.col("_known").isNull() | act.isNull()
    failed = ~broken & (first_bad >= 0)
    status = F.when(broken, "broken").when(failed, "failed").otherwise("passed")
    return x.select("snapshot_id", "uwi", status.alias("status"),
                    F.when(~broken, F.size(exp)).cast("int").alias("expected_count"),
                    F.when(~broken, F.size(act)).cast("int").alias("actual_count"),
                    F.when(failed, first_bad).cast("int").alias("first_difference"))


def well_verification_summary(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per requested well over its version lists and header fields.

    Both checks use the same timeline, which is computed once.
    """
    tb = Tables(spark, root)
    tables = shown_wells(tb)
    ensure_checkpoint_dir(spark)
    timeline = W.timeline_of(*tables).checkpoint()
    lists = reconcile_version_lists(tb.page_snapshots, tables[0], timeline)
    fields = reconcile_header_fields(tb.page_snapshots, W.header_of(tables[0], tables[2]), timeline)
    snaps = tb.page_snapshots.select("snapshot_id", H.strip_ws("uwi").alias("uwi"))
    per_list = lists.groupBy("uwi").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("list_failed"),
        F.count(F.when(F.col("status") == "broken", 1)).alias("_lb"))
    per_field = (fields.join(snaps, "snapshot_id").groupBy("uwi").agg(
        F.count(F.when(F.col("status") == "failed", 1)).alias("field_failed"),
        F.count(F.when(F.col("status") == "broken", 1)).alias("_fb")))
    x = per_list.join(per_field, "uwi", "left")
    broken = (F.col("_lb") + F.coalesce(F.col("_fb"), F.lit(0))).cast("long")
    field_failed = F.coalesce(F.col("field_failed"), F.lit(0)).cast("long")
    failed = F.col("list_failed") + field_failed
    verdict = F.when(failed > 0, "failed").when(broken > 0, "broken").otherwise("passed")
    return x.select("uwi", "snapshots", "list_failed", field_failed.alias("field_failed"),
                    broken.alias("broken"), verdict.alias("verdict"))


def verify_wells(spark: SparkSession, root: str, out_dir: str, run_id: str) -> DataFrame:
    """The page verification job: store every check row as results of run
    ``run_id`` and write the per-well summary; returns the stored summary."""
    lists = version_list_reconciliation(spark, root).select(
        F.concat(F.lit("version_list-"), F.col("snapshot_id").cast("string")).alias("check_id"),
        F.lit("version list").alias("check_name"), "status",
        F.when(F.col("status") == "failed", F.format_string("lists differ at position %d",
                                                             F.col("first_difference"))).alias("message"))
    fields = header_field_reconciliation(spark, root).select(
        F.concat(F.lit("header-"), F.col("snapshot_id").cast("string"), F.lit("-"), F.col("field")).alias("check_id"),
        F.col("field").alias("check_name"), "status",
        F.when(F.col("status") == "failed", F.format_string("expected %s, got %s", F.col("expected"),
                                                             F.col("actual"))).alias("message"))
    checks = lists.unionByName(fields).select("*", F.lit("Well pages").alias("epic"),
                                              F.lit("Header").alias("feature"), F.col("check_name").alias("story"))
    append_check_results(checks, os.path.join(out_dir, "check_results"), run_id)
    summary_path = os.path.join(out_dir, "well_verification_summary")
    well_verification_summary(spark, root).write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)
