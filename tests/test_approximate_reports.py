"""The approximate reports stay inside their stated error bounds."""

import math

from strata.plans import reports
from tests.frames import duck_query

EXEC_SQL = """
SELECT DISTINCT * , stop_ms - start_ms AS dur,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS st
FROM check_results
"""


def _within_rank(values, v, q):
    """True when ``v`` sits within 1% of the rows (at least one) of the exact rank."""
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - slack <= exact <= hi + slack


def test_duration_percentiles_ranks(spark, mid_root):
    got = {r.check_id: r for r in reports.check_duration_percentiles(spark, mid_root).collect()}
    execs = duck_query(mid_root, f"SELECT check_id, dur FROM ({EXEC_SQL}) WHERE stop_ms IS NOT NULL")
    groups = execs.groupby("check_id")["dur"].apply(list).to_dict()
    assert set(got) == set(groups)
    for check, durs in groups.items():
        row = got[check]
        assert row.executions == len(durs)
        assert _within_rank(durs, row.p50_ms, 0.5)
        assert _within_rank(durs, row.p95_ms, 0.95)


def test_distinct_failing_checks_within_five_percent(spark, mid_root):
    got = {r.day: r.failing_checks for r in reports.distinct_failing_checks_approx(spark, mid_root).collect()}
    exact = duck_query(mid_root, f"""
        SELECT CAST(make_timestamp(start_ms * 1000) AS DATE) AS day, count(DISTINCT check_id) AS n
        FROM ({EXEC_SQL}) WHERE st IN ('failed', 'broken') GROUP BY 1""")
    want = {d.date(): n for d, n in zip(exact["day"], exact["n"])}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_latency_percentiles_ranks(spark, mid_root):
    from strata.plans import api
    got = {r.endpoint: r for r in api.response_latency_percentiles(spark, mid_root).collect()}
    finals = duck_query(mid_root, """
        WITH f AS (SELECT * FROM (SELECT DISTINCT * FROM api_responses)
                   QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1)
        SELECT r.endpoint, f.elapsed_ms FROM f JOIN api_requests r USING (request_id)""")
    groups = finals.groupby("endpoint")["elapsed_ms"].apply(list).to_dict()
    assert set(got) == set(groups)
    for endpoint, values in groups.items():
        row = got[endpoint]
        assert row.responses == len(values)
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            assert _within_rank(values, v, q)
