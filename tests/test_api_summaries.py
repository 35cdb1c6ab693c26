"""Summaries of API checks against plain-Python statements of the same rules."""

import json
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from strata.plans import api
from tests import json_reference as R


@pytest.fixture(scope="module", params=["mid", "odd"])
def root(request, mid_root, odd_root):
    return mid_root if request.param == "mid" else odd_root


def _final_bodies(root):
    """(request, final response or None, valid, body) for every request."""
    best, _ = R.final_responses(root)
    for request in R.load(root, "api_requests"):
        response = best.get(request["request_id"])
        yield request, response, *(R.strict_loads(response["body"]) if response else (False, None))


def _schemas(root):
    return {r["schema_name"]: json.loads(r["schema_json"]) for r in R.load(root, "json_schemas")}


def _priorities(root):
    """(request, endpoint, path, kind, priority, leaf, expected, actual) of every difference."""
    rules = R.priority_rules(root)
    return [(rid, endpoint, path, kind, rules.get((endpoint, path), "P3"), leaf, e, a)
            for rid, endpoint, path, kind, e, a, leaf in R.request_diffs(root)]


def test_response_schema_drift(spark, root):
    schemas, bodies, keywords = _schemas(root), defaultdict(list), defaultdict(Counter)
    for request, response, valid, body in _final_bodies(root):
        if valid and request["schema_name"] in schemas:
            received = response["received_at"]
            day = (received.astimezone(timezone.utc) if received.tzinfo else received).date()
            broken = {"additionalProperties" if e == "additional" else e for e in R.schema_errors(schemas[request["schema_name"]], body)}
            bodies[request["endpoint"], day].append(bool(broken))
            keywords[request["endpoint"], day].update(broken)
    expected = {key: (len(all_), sum(all_), sum(all_) / len(all_), [k for k, _ in sorted(keywords[key].items(), key=lambda x: (-x[1], x[0]))])
                for key, all_ in bodies.items()}
    found = api.response_schema_drift(spark, root).collect()
    assert {(r.endpoint, r.day): (r.bodies, r.failed, r.fail_share, r.failing_keywords) for r in found} == expected
    assert len(found) == len(expected)


def _fields(value, path=""):
    yield path, R.kind(value)
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from _fields(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for inner in value:
            yield from _fields(inner, path + "[]")


def test_endpoint_field_profile(spark, root):
    seen, kinds, documented, total = Counter(), defaultdict(set), set(), Counter()
    for request, _, valid, body in _final_bodies(root):
        endpoint = request["endpoint"]
        known, document = R.strict_loads(request["expected_body"])
        documented |= {(endpoint, path) for path, _ in _fields(document)} if known else set()
        if valid:
            total[endpoint] += 1
            for path, kind in _fields(body):
                kinds[endpoint, path].add(kind)
            seen.update({(endpoint, path) for path, _ in _fields(body)})
    expected = {key: (seen[key], seen[key] / total[key[0]] if total[key[0]] else None, sorted(kinds[key]), key in documented)
                for key in documented | set(seen)}
    found = api.endpoint_field_profile(spark, root).collect()
    assert {(r.endpoint, r.path): (r.bodies, r.share, r.kinds, r.expected) for r in found} == expected
    assert len(found) == len(expected)


def test_api_response_validation(spark, root):
    schemas = _schemas(root)
    differences, urgent = Counter(), Counter()
    for rid, *_, priority, _, _, _ in _priorities(root):
        differences[rid] += 1
        urgent[rid] += priority == "P1"
    expected = {}
    for request, response, valid, body in _final_bodies(root):
        rid, schema = request["request_id"], schemas.get(request["schema_name"])
        status_ok = bool(response) and response["status_code"] is not None and response["status_code"] == request["expected_status"]
        schema_ok = not R.schema_errors(schema, body) if valid and schema is not None else None
        found = (differences[rid], urgent[rid]) if valid else (None, None)
        passed = status_ok and valid and schema_ok is not False and not found[0]
        expected[rid] = ("broken" if not response else "passed" if passed else "failed", status_ok, valid, schema_ok, *found)
    got = {r.request_id: (r.status, r.status_ok, r.body_valid, r.schema_valid, r.differences, r.p1_differences)
           for r in api.api_response_validation(spark, root).collect()}
    assert got == expected


def test_difference_hotspots(spark, root):
    requests = Counter(r["endpoint"] for r in R.load(root, "api_requests"))
    rows = defaultdict(list)
    for rid, endpoint, path, kind, priority, *_ in _priorities(root):
        rows[endpoint, path, kind, priority].append(rid)
    expected = {key: (len(ids), len(set(ids)), len(set(ids)) / requests[key[0]]) for key, ids in rows.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in api.difference_hotspots(spark, root).collect()}
    assert got == expected


def test_custom_priority_and_reporter(spark, root):
    expected, worded = [], []
    for rid, endpoint, path, kind, priority, leaf, e, a in _priorities(root):
        name = path.split(".")[-1]
        name = name[name.rfind("[") + 1 : -1] if name.endswith("]") else name
        urgent = kind in ("missing_document", "malformed") or name.lower() in ("status", "amount", "transactionid")
        expected.append((rid, endpoint, path, kind, "P1" if urgent else "P2" if kind == "missing_key" else "P3"))
        worded.append((rid, path, f"[{priority}] {path or '(document)'}: {R.detail(kind, leaf, e, a)}"))
    assert sorted(map(tuple, api.custom_priority(spark, root).collect())) == sorted(expected)
    assert sorted((r.request_id, r.path, r.message) for r in api.custom_reporter(spark, root).collect()) == sorted(worded)


def test_unchecked_schema_keywords(spark, root):
    named = Counter(r["schema_name"] for r in R.load(root, "api_requests"))
    got = {r.schema_name: (r.usable, r.unchecked, r.requests) for r in api.unchecked_schema_keywords(spark, root).collect()}
    assert got == {name: (True, [], named[name]) for name in _schemas(root)}
