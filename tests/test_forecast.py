"""The tote forecast against the days that followed, and on made-up weeks with a clear rhythm."""

import datetime as dt

import pytest

from totewise.operators.forecast import daily_totes, forecast_store_totes
from totewise.plans import jobs
from totewise.sources.tables import read_table

AS_OF = dt.date(2025, 10, 1)
WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_week_before(spark, data_root, size):
    folder = f"{data_root}/{size}"
    true = {(r.store_id, r.day): r.totes for r in daily_totes(read_table(spark, folder, "pick_history")).collect()}
    got = {(r.store_id, r.forecast_date): r.totes_forecast for r in jobs.forecast_store_totes(spark, folder, AS_OF).collect()}
    stores = {store for store, day in true if day <= AS_OF}
    assert set(got) == {(s, AS_OF + dt.timedelta(days=i)) for s in stores for i in range(1, 8)}
    assert min(got.values()) > 0
    error = sum((true.get(k, 0) - v) ** 2 for k, v in got.items())
    assert error < sum((true.get((s, d), 0) - true.get((s, d - WEEK), 0)) ** 2 for s, d in got)
    weekly = sum(n for (_, day), n in true.items() if AS_OF - 4 * WEEK < day <= AS_OF) / 4
    assert sum(got.values()) == pytest.approx(weekly, rel=0.3)


def test_rhythm_and_size_of_stores_are_learnt_and_later_days_ignored(spark):
    totes = {"big": 40, "small": 4}
    rows = [(f"{s}{day}-{i}", (AS_OF - dt.timedelta(days=day)).strftime("%d/%m/%Y"), s)
            for s, n in totes.items() for day in range(-3, 42) for i in range(n if (AS_OF - dt.timedelta(days=day)).weekday() < 5 else 0)]
    rows += [("x", None, "big"), ("x", "31/02/2025", "big"), (None, "01/10/2025", "big"), ("x", "01/10/2025", None)]
    made = spark.createDataFrame(rows, "tote_id string, work_date string, store_id string")
    got = {(r.store_id, r.forecast_date.weekday()): r.totes_forecast for r in forecast_store_totes(made, AS_OF).collect()}
    assert all(got[s, d] == pytest.approx(n, rel=0.15) for s, n in totes.items() for d in range(5))
    assert all(got[s, d] < 0.1 * n for s, n in totes.items() for d in (5, 6))
    assert forecast_store_totes(made.limit(0), AS_OF).count() == 0
