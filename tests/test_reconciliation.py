"""Reconciliation rules, with pages read by the stdlib parser and the
expected header and timeline taken from their reference SQL."""

import datetime as dt
import re

import pytest

from strata.plans import pages, wells
from strata.plans.registry import reference_sql
from tests import page_reference as P
from tests.frames import duck_query
from tests.json_reference import load


@pytest.fixture(scope="module", params=["mid", "odd"])
def root(request, mid_root, odd_root):
    return mid_root if request.param == "mid" else odd_root


@pytest.fixture(scope="module")
def world(root):
    header = {r["uwi"]: r for r in duck_query(root, reference_sql("well_header")).to_dict("records")}
    timeline = duck_query(root, reference_sql("version_timeline")).to_dict("records")
    snaps = [(r, P.parse(r["html"])) for r in load(root, "page_snapshots")]
    return header, timeline, snaps


def _date(text):
    if text is None:
        return None
    s = re.sub(r"\s+", " ", text).strip()
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?: (\d{1,2}):(\d{2}) (AM|PM)| (\d{1,2}):(\d{2}))?", s)
    m2 = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", s)
    if m:
        mo, d, y = int(m.group(1)), int(m.group(2)), m.group(3)
        if m.group(6) and not 1 <= int(m.group(4)) <= 12:
            return None
        if m.group(7) and not 0 <= int(m.group(7)) <= 23:
            return None
        mins = m.group(5) or m.group(8)
        if mins and int(mins) > 59:
            return None
        year = int(y) if len(y) == 4 else (1900 + int(y) if int(y) >= 69 else 2000 + int(y))
    elif m2:
        mo, d, year = int(m2.group(1)), int(m2.group(2)), int(m2.group(3))
    else:
        return None
    try:
        return dt.date(year, mo, d)
    except ValueError:
        return None


def _status(field, expected, actual, broken, dates):
    if broken:
        return "broken"
    if field in dates:
        a, e = _date(actual), _date(expected)
        return "passed" if a is not None and a == e else "failed"
    return "passed" if actual is not None and actual == expected else "failed"


def _num(text):
    m = re.search(r"Version\s+([0-9]+)", text or "")
    return int(m.group(1)) if m else None


def test_header_field_reconciliation(spark, root, world):
    header, timeline, snaps = world
    tl = {(r["uwi"], r["version_no"]): r for r in timeline}
    want = []
    for row, tree in snaps:
        uwi = P.strip(row["uwi"])
        n = _num(P.selected(tree))
        fields = dict(P.fields(tree))
        t = tl.get((uwi, n))
        for field, label in pages.HEADER_FIELDS:
            if field in pages.DATE_FIELDS:
                expected = t[field] if t else None
            else:
                expected = header[uwi][field] if uwi in header else None
            actual = fields.get(label)
            broken = uwi not in header or n is None or t is None or label not in fields or expected is None
            want.append((row["snapshot_id"], field, _status(field, expected, actual, broken, pages.DATE_FIELDS),
                         expected, actual))
    got = [tuple(r) for r in pages.header_field_reconciliation(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_milestone_date_check(spark, root, world):
    header, _, snaps = world
    want = []
    for row, tree in snaps:
        uwi = P.strip(row["uwi"])
        fields = dict(P.fields(tree))
        for field, label in pages.MILESTONE_FIELDS:
            expected = header[uwi][field] if uwi in header else None
            actual = fields.get(label)
            broken = uwi not in header or label not in fields or expected is None
            want.append((row["snapshot_id"], field, _status(field, expected, actual, broken, pages.DATE_FIELDS),
                         expected, actual))
    got = [tuple(r) for r in pages.milestone_date_check(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_version_list_reconciliation(spark, root, world):
    header, timeline, snaps = world
    want = []
    for row, tree in snaps:
        uwi = P.strip(row["uwi"])
        opts = P.options(tree)
        exp = [(r["version_name"], r["date_range"])
               for r in sorted((r for r in timeline if r["uwi"] == uwi), key=lambda r: -r["version_no"])]
        if uwi not in header or opts is None:
            want.append((row["snapshot_id"], uwi, "broken", None, None, None))
            continue
        act = []
        for text in opts:
            name, rng = (text.split(" (", 1) + [None])[:2] if " (" in text else (text, None)
            if rng is not None and rng.endswith(")"):
                rng = rng[:-1]
            if name and not name.startswith("("):
                act.append((name, rng))
        first = next((i for i in range(max(len(exp), len(act)))
                      if i >= len(exp) or i >= len(act) or exp[i] != act[i]), None)
        want.append((row["snapshot_id"], uwi, "passed" if first is None else "failed", len(exp), len(act), first))
    got = [tuple(r) for r in pages.version_list_reconciliation(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_select_version(spark, root, world):
    _, timeline, snaps = world
    names = {(r["uwi"], r["version_no"]): r["version_name"] for r in timeline}
    want = []
    for row, tree in snaps:
        uwi = P.strip(row["uwi"])
        n = _num(row["requested_version"])
        shown = P.selected(tree)
        name = names.get((uwi, n))
        want.append((row["snapshot_id"], n, name is not None, name, shown,
                     n is not None and _num(shown) == n))
    got = [tuple(r) for r in pages.select_version(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_normalize_page_urls(spark, root, world):
    _, _, snaps = world
    want = []
    for row, _ in snaps:
        url = row["url"]
        if url is None:
            want.append((row["snapshot_id"], None, False))
            continue
        cut = min([i for i in (url.find("?"), url.find("#")) if i >= 0], default=len(url))
        head = url[:cut].rstrip("/")
        want.append((row["snapshot_id"], head + url[cut:], head.endswith("/wells/" + P.strip(row["uwi"]))))
    got = [tuple(r) for r in pages.normalize_page_urls(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_parse_page_dates_and_period_ends(spark, root, world):
    _, _, snaps = world
    want = []
    for row, tree in snaps:
        for label, value in P.fields(tree):
            if label.endswith("Date"):
                want.append((row["snapshot_id"], label, value, _date(value)))
    got = [tuple(r) for r in pages.parse_page_dates(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    ends = {(r.snapshot_id, r.pos): r.period_end for r in pages.parse_period_end(spark, root).collect()}
    for r in pages.parse_version_labels(spark, root).collect():
        text = r.date_range
        end = text.split(" - ", 1)[1] if text and " - " in text else None
        parsed = _date(end)
        got_end = ends[(r.snapshot_id, r.pos)]
        assert (got_end.date() if got_end else None) == parsed


def test_summaries_add_up(spark, root):
    fields = [tuple(r) for r in pages.header_field_reconciliation(spark, root).collect()]
    fields += [tuple(r) for r in pages.milestone_date_check(spark, root).collect()]
    rates = {r.field: r for r in pages.field_mismatch_rates(spark, root).collect()}
    assert len(rates) == 10
    for field, r in rates.items():
        rows = [f for f in fields if f[1] == field]
        failed = sum(1 for f in rows if f[2] == "failed")
        broken = sum(1 for f in rows if f[2] == "broken")
        assert (r.checks, r.failed, r.broken) == (len(rows), failed, broken)
        assert r.fail_share == (failed / (len(rows) - broken) if len(rows) > broken else None)
    lists = {r.snapshot_id: r for r in pages.version_list_reconciliation(spark, root).collect()}
    summary = {r.uwi: r for r in pages.well_verification_summary(spark, root).collect()}
    assert sum(r.snapshots for r in summary.values()) == len(lists)
    for uwi, r in summary.items():
        snap_ids = {s for s, row in lists.items() if row.uwi == uwi}
        lf = sum(1 for s in snap_ids if lists[s].status == "failed")
        ff = sum(1 for f in fields[:len(fields)] if f[0] in snap_ids and f[2] == "failed"
                 and f[1] in {x for x, _ in pages.HEADER_FIELDS})
        assert (r.list_failed, r.field_failed) == (lf, ff)
        assert r.verdict == ("failed" if lf + ff else ("broken" if r.broken else "passed"))


def _listed_numbers(tree):
    names = [text.split(" (", 1)[0] for text in P.options(tree) or []]
    return {_num(name) for name in names if name and not name.startswith("(")} - {None}


def _value(value):
    return None if value is None or value != value else value


def test_version_field_reconciliation_all_versions(spark, root, world):
    header, timeline, snaps = world
    versions = {(r["uwi"], r["version_no"]): r for r in timeline}
    panels = {}
    for row in sorted(load(root, "version_panels"), key=lambda r: (r["captured_at"], r["panel_id"])):
        panels[row["snapshot_id"], _num(row["version_label"])] = P.parse(row["html"])
    spans = {"first_production_date", "last_production_date"}
    expected = []
    for row, tree in snaps:
        uwi = P.strip(row["uwi"])
        for n in _listed_numbers(tree):
            version, panel = versions.get((uwi, n)), panels.get((row["snapshot_id"], n))
            for field, label in pages.HEADER_FIELDS + pages.MILESTONE_FIELDS:
                want = _value((version if field in spans else header[uwi])[field]) if version else None
                shown = [value for name, value in P.fields(panel) if name == label] if panel else []
                actual = shown[0] if shown else None
                status = "skipped" if panel is None else _status(field, want, actual, not shown or want is None, pages.DATE_FIELDS)
                expected.append((row["snapshot_id"], n, field, status, want, actual))
    got = [tuple(r) for r in pages.version_field_reconciliation_all_versions(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r[3] for r in got} == {"passed", "failed", "broken", "skipped"}


def test_version_page_coverage(spark, root, world):
    _, timeline, snaps = world
    shown, asked = {}, {P.strip(row["uwi"]) for row, _ in snaps}
    panels = {}
    for row in load(root, "version_panels"):
        panels.setdefault(row["snapshot_id"], set()).add(_num(row["version_label"]))
    for row, tree in snaps:
        for n in {_num(P.selected(tree))} | panels.get(row["snapshot_id"], set()):
            shown.setdefault((P.strip(row["uwi"]), n), []).append(row["captured_at"].replace(tzinfo=None))
    expected = {}
    for version in timeline:
        times = shown.get((version["uwi"], version["version_no"]), [])
        if version["uwi"] in asked:
            expected[version["uwi"], version["version_no"]] = (version["version_name"], len(times), max(times, default=None))
    rows = pages.version_page_coverage(spark, root).selectExpr("uwi", "version_no", "version_name", "snapshots", "cast(to_utc_timestamp(last_shown, current_timezone()) as timestamp_ntz) as t").collect()
    assert {(r.uwi, r.version_no): (r.version_name, r.snapshots, r.t) for r in rows} == expected and len(rows) == len(expected)


def test_expected_version_headers(spark, root, world):
    header, timeline, _ = world
    unchanging = ["well_name", "current_operator", "hole_direction", "well_status", "permit_date", "spud_date", "rig_release_date", "completion_date"]

    def rows(uwis):
        return {(v["uwi"], v["version_no"], v["version_name"], v["date_range"], *[_value(header[v["uwi"]][c]) for c in unchanging],
                 v["first_production_date"], v["last_production_date"]) for v in timeline if v["uwi"] in uwis}

    smallest = sorted(header)[:20]
    found = [tuple(r) for r in wells.expected_version_headers(spark, root).collect()]
    assert set(found) == rows(smallest) | {("0000000000", *[None] * 13)} and len(found) == len(set(found))
    few = wells.expected_version_headers(spark, root, [smallest[3], smallest[1], smallest[3]])
    assert {tuple(r) for r in few.collect()} == rows([smallest[1], smallest[3]])
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert all("PushedFilters: [" in line and "In(" in line for line in plan.splitlines() if "FileScan parquet" in line or "PushedFilters" in line and "wells" in line)


def test_unknown_wells_have_no_header(spark, root):
    assert [tuple(r) for r in wells.expected_version_headers(spark, root, ["x"]).collect()] == [("x", *[None] * 13)]
