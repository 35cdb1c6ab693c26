"""API jobs against plain-Python statements of the same checks."""

import pytest

from strata.plans import api
from tests import json_reference as R


@pytest.fixture(scope="module", params=["mid", "odd"])
def root(request, mid_root, odd_root):
    return mid_root if request.param == "mid" else odd_root


def _sorted(rows):
    return sorted(rows, key=repr)


def test_parse_response_bodies(spark, root):
    got = {r.response_id: (r.outcome, r.root_kind, r.top_keys)
           for r in api.parse_response_bodies(spark, root).collect()}
    want = {}
    for r in R.load(root, "api_responses"):
        o = R.outcome(r["body"])
        ok, v = R.strict_loads(r["body"])
        want[r["response_id"]] = (o, R.kind(v) if ok else None,
                                  len(v) if ok and isinstance(v, dict) else None)
    assert got == want


def test_json_diff(spark, root):
    got = _sorted(tuple(r) for r in api.json_diff(spark, root).collect())
    want = _sorted((rid, p, k, e, a) for rid, _, p, k, e, a, _ in R.request_diffs(root))
    assert got == want


def test_response_differences_wording(spark, root):
    rules = R.priority_rules(root)
    want = []
    for rid, endpoint, p, k, e, a, leaf in R.request_diffs(root):
        prio = rules.get((endpoint, p), "P3")
        want.append((rid, endpoint, p, k, prio, f"{prio}: {R.detail(k, leaf, e, a)} at '{p}'"))
    got = [tuple(r) for r in api.response_differences(spark, root).collect()]
    assert _sorted(got) == _sorted(want)


def test_quality_gate(spark, root):
    rules = R.priority_rules(root)
    prios = [rules.get((endpoint, p), "P3") for _, endpoint, p, *_ in R.request_diffs(root)]
    row = api.quality_gate(spark, root).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.differences, r.p1, r.p2, r.p3) == (len(prios), prios.count("P1"), prios.count("P2"),
                                                  prios.count("P3"))
    assert r.verdict == ("failed" if prios else "passed")


def test_check_field_status(spark, root):
    best, _ = R.final_responses(root)
    want = {}
    for req in R.load(root, "api_requests"):
        ok, e = R.strict_loads(req["expected_body"])
        if not (ok and isinstance(e, dict) and "status" in e):
            continue
        resp = best.get(req["request_id"])
        aok, a = R.strict_loads(resp["body"]) if resp else (False, None)
        if resp is None or not (aok and isinstance(a, dict)):
            want[req["request_id"]] = "broken"
        elif "status" not in a:
            want[req["request_id"]] = "failed"
        else:
            want[req["request_id"]] = "passed" if R.deep_equal(e["status"], a["status"]) else "failed"
    got = {r.request_id: r.status for r in api.check_field(spark, root).collect()}
    assert got == want


def test_check_message(spark, root):
    best, _ = R.final_responses(root)

    def msg(doc):
        if "message" not in doc:
            return ""
        v = doc["message"]
        return None if v is None else R.render(v)

    want = {}
    for req in R.load(root, "api_requests"):
        ok, e = R.strict_loads(req["expected_body"])
        if not (ok and isinstance(e, dict)):
            continue
        resp = best.get(req["request_id"])
        aok, a = R.strict_loads(resp["body"]) if resp else (False, None)
        expected = msg(e)
        if resp is None or not (aok and isinstance(a, dict)):
            want[req["request_id"]] = ("broken", expected, None if resp is None else None)
            continue
        actual = msg(a)
        status = "passed" if actual is not None and actual == expected else "failed"
        want[req["request_id"]] = (status, expected, actual)
    got = {r.request_id: (r.status, r.expected, r.actual) for r in api.check_message(spark, root).collect()}
    assert got == want


def test_check_json_schema_status(spark, root):
    import json
    schemas = {r["schema_name"]: json.loads(r["schema_json"]) for r in R.load(root, "json_schemas")}
    best, _ = R.final_responses(root)
    want = {}
    for req in R.load(root, "api_requests"):
        name = req["schema_name"]
        if name is None:
            continue
        resp = best.get(req["request_id"])
        ok, v = R.strict_loads(resp["body"]) if resp else (False, None)
        if name not in schemas or resp is None or not ok:
            want[req["request_id"]] = ("broken", 0)
        else:
            errs = R.schema_errors(schemas[name], v)
            want[req["request_id"]] = ("failed" if errs else "passed", len(errs))
    got = {r.request_id: (r.status, len(r.errors or [])) for r in api.check_json_schema(spark, root).collect()}
    assert got == want


def test_check_required_keys(spark, root):
    import json
    schemas = {r["schema_name"]: json.loads(r["schema_json"]) for r in R.load(root, "json_schemas")}
    best, _ = R.final_responses(root)
    want = {}
    for req in R.load(root, "api_requests"):
        schema = schemas.get(req["schema_name"])
        if not schema or "required" not in schema:
            continue
        resp = best.get(req["request_id"])
        ok, v = R.strict_loads(resp["body"]) if resp else (False, None)
        if resp is None or not (ok and isinstance(v, dict)):
            want[req["request_id"]] = ("broken", None)
        else:
            missing = [k for k in schema["required"] if k not in v]
            want[req["request_id"]] = ("failed" if missing else "passed", missing)
    got = {r.request_id: (r.status, r.missing) for r in api.check_required_keys(spark, root).collect()}
    assert got == want


def test_json_attribute(spark, root):
    want = {}
    for r in R.load(root, "api_responses"):
        ok, v = R.strict_loads(r["body"])
        if not ok:
            continue
        cur, present = v, True
        for key in ["original", "amount"]:
            if isinstance(cur, dict) and key in cur:
                cur = cur[key]
            else:
                present = False
                break
        want[r["response_id"]] = (present, present and cur is None,
                                  R.render(cur) if present and cur is not None else None)
    got = {r.response_id: (r.present, r.is_null, r.value) for r in api.json_attribute(spark, root).collect()}
    assert got == want


def test_json_pluck(spark, root):
    want = {}
    for r in R.load(root, "api_responses"):
        ok, v = R.strict_loads(r["body"])
        if not (ok and isinstance(v, dict) and isinstance(v.get("beneficiaries"), list)):
            continue
        want[r["response_id"]] = [None if x["name"] is None else R.render(x["name"])
                                  for x in v["beneficiaries"] if isinstance(x, dict) and "name" in x]
    got = {r.response_id: list(r["values"]) for r in api.json_pluck(spark, root).collect()}
    assert got == want
