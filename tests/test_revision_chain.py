"""Revision chains against a walk in plain Python, on made-up revisions."""

import datetime as dt
import os
import random
import tempfile

from strata.plans import production
from strata.sources.tables import SCHEMAS

DAY0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def _store(spark, current, history):
    """Tables from ``(record_id, sys_from)`` and ``(record_id, sys_from, sys_to, liquid)``, times as day numbers."""
    root = tempfile.mkdtemp(prefix="strata-chains-")
    rows = {"well_production_records": [(r, 1, None, None, None, None, _day(a), None) for r, a in current],
            "well_production_records_history": [(r, 1, None, float(v), None, None, _day(a), _day(b))
                                                for r, a, b, v in history]}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _walk(current, history):
    out = {}
    for record in {r[0] for r in current} | {r[0] for r in history}:
        now = [a for r, a in current if r == record]
        past = {h[1:] for h in history if h[0] == record}
        ended = [h for h in past if h[1] is not None]
        chain, reached = set(), set(now)
        if not now and ended:
            chain = {max(ended, key=lambda h: (h[1], h[0], h[2]))}
            reached = {h[0] for h in chain}
        while more := {h for h in ended if h[1] in reached} - chain:
            chain |= more
            reached |= {h[0] for h in more}
        out[record] = (len(now) + len(chain), len(past) - len(chain), _day(min(reached, default=None)))
    return out


def _got(df):
    return {r.record_id: (r.chain_length, r.orphans, r.start_recorded and r.start_recorded.astimezone(dt.timezone.utc))
            for r in df.collect()}


def _revisions(backward):
    """Few different days, so that rows tie, branch, overlap, repeat and leave gaps."""
    rnd = random.Random(5)
    current = [(r, rnd.randint(4, 9)) for r in range(300) if r % 3]
    history = []
    for record in range(300):
        for _ in range(rnd.randint(0, 7)):
            a, b = rnd.randint(0, 8), rnd.choice([None, *range(10)])
            if b is not None and b < a and not (backward and record % 5 == 0):
                a, b = b, a
            history.append((record, a, b, rnd.randint(0, 1)))
    return current, history


def test_chains_equal_a_plain_walk(spark):
    for backward in (False, True):
        current, history = _revisions(backward)
        root = _store(spark, current, history)
        assert _got(production.revision_chain_check(spark, root)) == _walk(current, history)


def test_long_histories_are_followed_whole(spark, monkeypatch):
    monkeypatch.setattr(production, "MOST_ROWS_AT_ONCE", 4)
    current, history = _revisions(False)
    assert max(sum(h[0] == r for h in history) for r in range(300)) > 4
    root = _store(spark, current, history)
    assert _got(production.revision_chain_check(spark, root)) == _walk(current, history)


def test_longer_chains_take_no_more_passes(spark):
    jobs = {}
    for length in (2, 12):
        root = _store(spark, [(1, length)], [(1, n, n + 1, 0) for n in range(length)])
        spark.sparkContext.setJobGroup(f"chain-{length}", "follow a chain")
        try:
            assert _got(production.revision_chain_check(spark, root)) == {1: (length + 1, 0, DAY0)}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs[length] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{length}"))
    assert 0 < jobs[12] == jobs[2]
