"""Looking ahead to repairs: right at the edges of the window, and without widening the job log."""

from __future__ import annotations

import datetime as dt

from gridpulse.operators import maintenance

ASSETS = "asset_id string"
JOBS = "log_id string, asset_id string, date date, maintenance_type string"


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_repairs_are_followed_up_within_the_window(spark):
    days = [0, 0, 30, 61, None]  # the second follows the first two, the third comes a day too late
    jobs = spark.createDataFrame([(str(i), "A", None if d is None else day(d), "Emergency") for i, d in enumerate(days)], JOBS)
    result = maintenance.repair_effectiveness(jobs, spark.createDataFrame([("A",)], ASSETS))
    assert [tuple(r) for r in result.collect()] == [("Emergency", 5, 2, 40.0)]
    assert "Generate" not in plan_of(result)
