"""Page checks read only the wells that pages show, and give what all wells would give."""

from strata.operators.diff import max_depth
from strata.plans import pages, wells
from strata.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_checks_equal_those_against_every_timeline(spark, odd_root):
    tb = Tables(spark, odd_root)
    timeline = wells.version_timeline(spark, odd_root).checkpoint()
    lists = pages.reconcile_version_lists(tb.page_snapshots, tb.wells, timeline)
    fields = pages.reconcile_header_fields(tb.page_snapshots, wells.well_header(spark, odd_root), timeline)
    assert _rows(pages.version_list_reconciliation(spark, odd_root)) == _rows(lists)
    assert _rows(pages.header_field_reconciliation(spark, odd_root)) == _rows(fields)


def test_summary_counts_the_failed_checks(spark, small_root):
    summary = pages.well_verification_summary(spark, small_root).collect()
    lists = pages.version_list_reconciliation(spark, small_root).collect()
    fields = pages.header_field_reconciliation(spark, small_root).collect()
    assert sum(r.snapshots for r in summary) == len(lists) > 0
    assert sum(r.list_failed for r in summary) == sum(r.status == "failed" for r in lists)
    assert sum(r.field_failed for r in summary) == sum(r.status == "failed" for r in fields)


def test_malformed_text_adds_no_levels(spark):
    # The second text is made up: brackets that never close.
    docs = spark.createDataFrame([('{"a": [1]}',), ("[" * 3000,), (None,)], "body string")
    assert max_depth(docs, "body") == max_depth(docs.limit(1), "body") < 5
