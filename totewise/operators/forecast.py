"""Forecast of totes per store and day from the pick archive.

A store's daily totes are few and noisy, while the week's rhythm is common to all stores. So the forecast of a store
for a weekday is its own level times that weekday's share over all stores, where the level mixes the store's average with
the average of all stores. How much a store's own days count against the common average (``prior`` days) is chosen on held-out
days: each candidate forecasts the last week before the forecast day, and the one with the smallest squared error is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from totewise.functions import parse_dmy_date, rtrim_blanks
from totewise.session import stored

HORIZON_DAYS = 7
HISTORY_DAYS = 56
# Days of the common average that are added to a store's own days.
PRIOR_DAYS = [0.5, 2.0, 7.0, 28.0, 112.0]
# The same for a weekday's share, so that a weekday without archived totes still gets some.
WEEKDAY_PRIOR_TOTES = 7.0


def daily_totes(history: DataFrame) -> DataFrame:
    """(store_id, day, totes): distinct archived totes. Rows without a tote id, store or valid date are left out."""
    totes = (history.select("tote_id", rtrim_blanks("store_id").alias("store_id"), parse_dmy_date("work_date").alias("day"))
             .dropna().distinct())
    return totes.groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("totes"))


def store_levels(daily: DataFrame, upto: Column) -> DataFrame:
    """Per store known by ``upto``: its totes and the days they cover, and the common average per store and day."""
    known = daily.filter(F.col("day") <= upto)
    recent = F.col("day") > F.date_sub(upto, HISTORY_DAYS)
    span = known.agg(F.least(F.lit(HISTORY_DAYS), F.datediff(upto, F.min("day")) + 1).alias("days"))
    stores = known.groupBy("store_id").agg(F.coalesce(F.sum(F.when(recent, F.col("totes"))), F.lit(0)).alias("own_totes"))
    common = stores.agg(F.avg("own_totes").alias("mean_totes"))
    return (stores.join(F.broadcast(span)).join(F.broadcast(common))  # one row each
            .withColumn("common", F.greatest(F.col("mean_totes") / F.col("days"), F.lit(0.001))))


def weekday_shares(daily: DataFrame, upto: Column) -> DataFrame:
    """Per weekday: its totes against the average day, over all stores and whole weeks up to ``upto``."""
    weeks = daily.filter((F.col("day") <= upto) & (F.col("day") > F.date_sub(upto, HISTORY_DAYS)))
    start = weeks.agg(F.floor((F.datediff(upto, F.min("day")) + 1) / 7).alias("weeks"))
    totals = (weeks.join(F.broadcast(start))  # one row
              .filter((F.col("weeks") == 0) | (F.datediff(upto, "day") < F.col("weeks") * 7))
              .groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("totes").alias("totes")))
    every = daily.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    padded = every.join(totals, "weekday", "left").withColumn("totes", F.coalesce("totes", F.lit(0)) + F.lit(WEEKDAY_PRIOR_TOTES))
    mean = padded.agg(F.avg("totes").alias("mean"))
    return padded.join(F.broadcast(mean)).select("weekday", (F.col("totes") / F.col("mean")).alias("share"))  # one row


def expected_totes(daily: DataFrame, as_of: _dt.date, priors: DataFrame) -> DataFrame:
    """(store_id, forecast_date, prior, totes_forecast) for each store, each of the days after ``as_of`` and each prior."""
    upto = F.lit(as_of)
    days = (daily.sparkSession.range(1, HORIZON_DAYS + 1).select(F.date_add(upto, F.col("id").cast("int")).alias("forecast_date"))
            .join(F.broadcast(priors)))  # a few rows each
    level = (F.col("own_totes") + F.col("prior") * F.col("common")) / (F.col("days") + F.col("prior"))
    plan = days.withColumn("weekday", F.dayofweek("forecast_date")).join(F.broadcast(weekday_shares(daily, upto)), "weekday")
    return (store_levels(daily, upto).join(F.broadcast(plan))  # seven days for every store
            .select("store_id", "forecast_date", "prior", (level * F.col("share")).alias("totes_forecast")))


def best_prior(daily: DataFrame, as_of: _dt.date) -> DataFrame:
    """One row: the ``prior`` that forecasts the last week up to ``as_of`` best from the days before it."""
    priors = daily.sparkSession.createDataFrame([(p,) for p in PRIOR_DAYS], "prior double")
    held_out = expected_totes(daily, as_of - _dt.timedelta(days=HORIZON_DAYS), priors)
    true = daily.select("store_id", F.col("day").alias("forecast_date"), "totes")
    error = F.coalesce("totes", F.lit(0)) - F.col("totes_forecast")
    errors = (held_out.join(true, ["store_id", "forecast_date"], "left").groupBy("prior").agg(F.avg(error * error).alias("error")))
    # Without earlier days there is nothing to judge by, and a week's weight is used.
    return errors.agg(F.coalesce(F.min_by("prior", "error"), F.lit(float(HORIZON_DAYS))).alias("prior"))


def forecast_store_totes(history: DataFrame, as_of: _dt.date) -> DataFrame:
    """Expected totes of each store on each of the seven days after ``as_of``; later archive rows have no influence."""
    daily = stored(daily_totes(history).filter(F.col("day") <= F.lit(as_of)), "daily-totes")
    return expected_totes(daily, as_of, best_prior(daily, as_of)).select("store_id", "forecast_date", "totes_forecast")
