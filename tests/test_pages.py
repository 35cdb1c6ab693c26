"""Page extraction against a stdlib HTML parser, and the page checks' rules."""

import pytest

from strata.plans import pages
from tests import page_reference as P
from tests.json_reference import load


@pytest.fixture(scope="module", params=["mid", "odd"])
def root(request, mid_root, odd_root):
    return mid_root if request.param == "mid" else odd_root


@pytest.fixture(scope="module")
def parsed(root):
    return {r["snapshot_id"]: (r, P.parse(r["html"])) for r in load(root, "page_snapshots")}


def test_extract_page_fields(spark, root, parsed):
    got = sorted((r.snapshot_id, r.label, r.value) for r in pages.extract_page_fields(spark, root).collect())
    want = sorted((sid, label, value) for sid, (_, tree) in parsed.items() for label, value in P.fields(tree))
    assert got == want


def test_extract_page_options(spark, root, parsed):
    got = sorted((r.snapshot_id, r.pos, r.text) for r in pages.extract_page_options(spark, root).collect())
    want = sorted((sid, i, t) for sid, (_, tree) in parsed.items() for i, t in enumerate(P.options(tree) or []))
    assert got == want


def test_check_page_link(spark, root, parsed):
    got = {r.snapshot_id: (r.uwi, r.status, r.links) for r in pages.check_page_link(spark, root).collect()}
    want = {}
    for sid, (row, tree) in parsed.items():
        uwi = P.strip(row["uwi"])
        hrefs = P.links(tree)
        want[sid] = (uwi, "passed" if f"/wells/{uwi}" in hrefs else "failed",
                     sum(1 for h in hrefs if h.startswith("/wells/")))
    assert got == want


def test_select_version_shown(spark, root, parsed):
    got = {r.snapshot_id: r.shown for r in pages.select_version(spark, root).collect()}
    want = {sid: P.selected(tree) for sid, (_, tree) in parsed.items()}
    assert got == want


def test_parse_version_labels_rules(spark, root, parsed):
    got = sorted(tuple(r) for r in pages.parse_version_labels(spark, root).collect())
    want = []
    for sid, (_, tree) in parsed.items():
        kept = []
        for text in P.options(tree) or []:
            if " (" in text:
                name, rng = text.split(" (", 1)
                rng = rng[:-1] if rng.endswith(")") else rng
            else:
                name, rng = text, None
            if name and not name.startswith("("):
                kept.append((name, rng))
        want.extend((sid, i, n, r) for i, (n, r) in enumerate(kept))
    assert got == sorted(want)
