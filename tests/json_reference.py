"""Plain-Python statements of the JSON checks, used to test the Spark jobs
row by row on small tables."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq


class _Dup(ValueError):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(items)


def _reject_constant(_):
    raise ValueError("not JSON")


def strict_loads(text):
    """(ok, value): exactly one RFC 8259 value, no repeated key."""
    if text is None or text.strip() == "":
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal,
                                parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def outcome(text):
    if text is None:
        return "missing"
    if re.fullmatch(r"\s*", text):
        return "empty"
    return "valid" if strict_loads(text)[0] else "malformed"


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _num_text(v):
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        if "e" in str(v).lower():
            return repr(float(v))
        t = format(v, "f")
        if "." in t:
            t = t.rstrip("0").rstrip(".")
        return "0" if t in ("-0", "") else t
    return repr(v)


def compact(v):
    """Compact JSON with sorted keys, numbers as a Variant prints them."""
    k = kind(v)
    if k == "object":
        return "{" + ",".join(json.dumps(key, ensure_ascii=False) + ":" + compact(v[key])
                              for key in sorted(v)) + "}"
    if k == "array":
        return "[" + ",".join(compact(x) for x in v) + "]"
    if k == "string":
        return json.dumps(v, ensure_ascii=False)
    if k == "boolean":
        return "true" if v else "false"
    if k == "null":
        return "null"
    return _num_text(v)


def render(v, missing=False):
    if missing:
        return None
    return v if isinstance(v, str) else compact(v)


def scalar_equal(a, b):
    ka, kb = kind(a), kind(b)
    if ka != kb:
        return False
    if ka == "number":
        return Decimal(str(a)) == Decimal(str(b))
    return a == b if ka in ("string", "boolean", "null") else compact(a) == compact(b)


def nodes(value, steps=()):
    """Every value in a document with the keys and indexes that lead to it, outer ones first."""
    yield steps, value
    inside = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for step, child in inside:
        yield from nodes(child, (*steps, step))


def diff(expected, actual):
    """Rows (path, kind, expected, actual, leaf): both documents laid out flat, then looked up place by place."""
    there, rows, settled = dict(nodes(actual)), [], None
    for steps, value in nodes(expected):
        if settled is not None and steps[: len(settled)] == settled:
            continue
        path = "".join(f"[{s}]" if isinstance(s, int) else f".{s}" for s in steps)
        path, leaf = path.removeprefix(".") if steps and isinstance(steps[0], str) else path, str(steps[-1]) if steps else None
        if steps not in there:
            rows.append((path, "missing_index" if isinstance(steps[-1], int) else "missing_key", render(value), None, leaf))
        elif {kind(value), kind(there[steps])} in ({"object"}, {"array"}):
            continue
        elif not scalar_equal(value, there[steps]):
            rows.append((path, "value_mismatch", render(value), render(there[steps]), leaf))
        settled = steps
    return rows


def deep_equal(a, b):
    return not diff(a, b) and not diff(b, a)


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def final_responses(root):
    best = {}
    seen = set()
    attempts = {}
    for r in load(root, "api_responses"):
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key in seen:
            continue
        seen.add(key)
        attempts.setdefault(r["request_id"], set()).add(r["attempt"])
        cur = best.get(r["request_id"])
        if cur is None or (r["attempt"], r["response_id"]) > (cur["attempt"], cur["response_id"]):
            best[r["request_id"]] = r
    return best, attempts


def detail(kind_, leaf, expected, actual):
    if kind_ == "missing_key":
        return f"Key '{leaf}' is missing in actual data"
    if kind_ == "missing_index":
        return f"Index {leaf} is missing in actual data"
    if kind_ == "value_mismatch":
        return f"expected {'null' if expected is None else expected}, got {'null' if actual is None else actual}"
    return "Document is missing" if kind_ == "missing_document" else "Document is malformed"


def request_diffs(root):
    """Rows (request_id, endpoint, path, kind, expected, actual, leaf) for every request."""
    best, _ = final_responses(root)
    rows = []
    for req in load(root, "api_requests"):
        rid = req["request_id"]
        resp = best.get(rid)
        eok, ev = strict_loads(req["expected_body"])
        if resp is None:
            rows.append((rid, req["endpoint"], "", "missing_document", render(ev) if eok else None, None, None))
            continue
        aok, av = strict_loads(resp["body"])
        if not (eok and aok):
            rows.append((rid, req["endpoint"], "", "malformed", render(ev) if eok else None,
                         render(av) if aok else None, None))
            continue
        for p, k, e, a, leaf in diff(ev, av):
            rows.append((rid, req["endpoint"], p, k, e, a, leaf))
    return rows


def priority_rules(root):
    rules = {}
    for r in load(root, "priority_rules"):
        path = r["path"][1:] if r["path"].startswith(".") else r["path"]
        key = (r["scope"], path)
        rules[key] = min(rules.get(key, r["priority"]), r["priority"])
    return rules


# JSON Schema subset, written out plainly.
def schema_errors(schema, v):
    errs = []
    k = kind(v)
    if "type" in schema:
        types = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        ok = any((t == "integer" and k == "number" and _is_int(v)) or k == t for t in types)
        if not ok:
            errs.append("type")
    if "enum" in schema and not any(_lit_eq(v, x) for x in schema["enum"]):
        errs.append("enum")
    if k == "string":
        if "minLength" in schema and len(v) < schema["minLength"]:
            errs.append("minLength")
        if "maxLength" in schema and len(v) > schema["maxLength"]:
            errs.append("maxLength")
        if "pattern" in schema and not re.search(schema["pattern"], v):
            errs.append("pattern")
    if k == "number" and "minimum" in schema and Decimal(str(v)) < Decimal(str(schema["minimum"])):
        errs.append("minimum")
    if k == "array":
        if "minItems" in schema and len(v) < schema["minItems"]:
            errs.append("minItems")
        if "items" in schema:
            for x in v:
                errs.extend(schema_errors(schema["items"], x))
    if k == "object":
        for key in schema.get("required", []):
            if key not in v:
                errs.append("required")
        props = schema.get("properties", {})
        for key, sub in props.items():
            if key in v:
                errs.extend(schema_errors(sub, v[key]))
        if schema.get("additionalProperties") is False:
            errs.extend("additional" for key in v if key not in props)
    return errs


def _is_int(v):
    return not isinstance(v, bool) and isinstance(v, (int, Decimal, float)) and \
        math.isfinite(float(v)) and Decimal(str(v)) == Decimal(str(v)).to_integral_value()


def _lit_eq(v, lit):
    return kind(v) == kind(lit) and (scalar_equal(v, lit) if kind(v) not in ("object", "array")
                                     else compact(v) == compact(lit))
