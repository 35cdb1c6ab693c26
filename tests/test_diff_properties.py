"""Properties of the JSON diff on generated documents."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.diff import json_diff

_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.text(alphabet="abcXYZ 1é", max_size=5))
_docs = st.recursive(_scalars, lambda kids: st.one_of(
    st.lists(kids, max_size=4), st.dictionaries(st.text(alphabet="abk'\".]", min_size=1, max_size=3), kids, max_size=4)),
    max_leaves=12)


def _diff(spark, pairs):
    rows = [(i, json.dumps(e), json.dumps(a)) for i, (e, a) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, e string, a string")
    return [tuple(r) for r in json_diff(df, ["id"], "e", "a").collect()]


def _with_extra(doc):
    if isinstance(doc, dict):
        return {**{k: _with_extra(v) for k, v in doc.items()}, "zz_extra": [1, {"q": None}]}
    if isinstance(doc, list):
        return [_with_extra(x) for x in doc] + ["tail"]
    return doc


_settings = settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))


@_settings
@given(st.lists(_docs, min_size=20, max_size=20))
def test_documents_never_differ_from_themselves_or_from_extensions(spark, docs):
    pairs = [(d, d) for d in docs] + [(d, _with_extra(d)) for d in docs]
    assert _diff(spark, pairs) == []


@_settings
@given(st.lists(st.dictionaries(st.text(alphabet="abcd", min_size=1, max_size=3), _scalars, min_size=1,
                                max_size=5), min_size=20, max_size=20))
def test_changing_one_leaf_gives_one_difference(spark, docs):
    pairs = []
    for d in docs:
        key = sorted(d)[0]
        changed = dict(d)
        changed[key] = ["changed"]
        pairs.append((d, changed))
    rows = _diff(spark, pairs)
    assert len(rows) == len(docs)
    assert {r[2] for r in rows} == {"value_mismatch"}
