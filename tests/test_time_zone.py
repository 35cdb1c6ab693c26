"""Results do not depend on the session time zone: times print and days
count in UTC whatever the session is set to."""

import pytest
from pyspark.sql import functions as F

from strata.plans import pages, production, reports, wells


def _rows(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [wells.version_timeline, wells.well_header_as_of, production.late_production_records,
                                 reports.daily_check_trend, pages.parse_period_end,
                                 wells.production_snapshot_as_of])
def test_same_answer_in_another_session_zone(spark, small_root, job):
    utc = _rows(job(spark, small_root))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        other = _rows(job(spark, small_root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
