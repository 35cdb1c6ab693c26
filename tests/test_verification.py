"""A verification run stores every check once and leaves other runs alone."""

import json
from collections import Counter

import pytest

from strata.plans import api, pages, verification


def test_verification_run(spark, small_root, tmp_path):
    out = str(tmp_path / "store")
    first = verification.verification_run(spark, small_root, out, "first", {"build": "7"}).collect()
    expected = {suite: Counter() for suite in verification.SUITES}
    for suite, job in [("version_list", pages.version_list_reconciliation), ("page_fields", pages.header_field_reconciliation),
                       ("page_fields", pages.milestone_date_check), ("version_fields", pages.version_field_reconciliation_all_versions),
                       ("page_link", pages.check_page_link), ("api_response", api.api_response_validation)]:
        expected[suite].update({r.status: r["count"] for r in job(spark, small_root).groupBy("status").count().collect()})
    assert {r.suite: (r.passed, r.failed, r.broken, r.skipped, r.total) for r in first} == {
        suite: (*(n[status] for status in verification.STATUSES), n.total()) for suite, n in expected.items()}
    assert all(r.verdict == ("failed" if r.failed else "broken" if r.broken else "passed") for r in first)

    total = sum(r.total for r in first)
    with pytest.raises(verification.VerificationFailed, match="second"):
        verification.verification_run(spark, small_root, out, "second", fail=True)
    verification.verification_run(spark, small_root, out, "first", {"build": "8"})
    stored = spark.read.parquet(out)
    assert {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()} == {"first": total, "second": total}
    assert stored.select("run_id", "check_id").distinct().count() == 2 * total
    assert {json.loads(r.environment).get("build") for r in stored.where("run_id = 'first'").select("environment").distinct().collect()} == {"8"}


def test_suites_without_checks_have_rows(spark, small_root, tmp_path, monkeypatch):
    monkeypatch.setattr(verification, "all_checks", lambda spark, root: all_checks(spark, root).where("feature = 'page_link'"))
    rows = verification.verification_run(spark, small_root, str(tmp_path / "store")).collect()
    assert {r.suite for r in rows if r.total == 0 and r.verdict == "passed"} == set(verification.SUITES) - {"page_link"}


all_checks = verification.all_checks
