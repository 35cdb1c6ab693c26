"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from strata.plans.registry import JOBS, jobs_with_sql, reference_sql
from tests.frames import assert_same, duck_query

NAMES = jobs_with_sql()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_mid(spark, mid_root, name):
    assert_same(JOBS[name](spark, mid_root), duck_query(mid_root, reference_sql(name)), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_root, name):
    assert_same(JOBS[name](spark, odd_root), duck_query(odd_root, reference_sql(name)), name)
