"""Tote manifest and delivery report over the pick archive.

Plan: a pruned scan of the archive with the date filter, one shuffle by tote
key (deduplication and tote sums share it), a join of the per-tote rows to the
per-store route lookup, then a small aggregate for the delivery summary.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from totewise import config
from totewise.operators import reports

MANIFEST_COLUMNS = ["work_date", "route", "tote_id", "tote_label", "store", "store_name", "qty",
                    "weight", "volume", "tote_type", "delivery_mode"]


def classified_totes(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Tote totals with delivery mode, gross weight and tote type (no date filter)."""
    totes = reports.tote_totals(history)
    with_mode = reports.attach_delivery_mode(totes, routes)
    return reports.classify_tote(reports.gross_weight(with_mode))


def manifest_totes(history: DataFrame, routes: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Classified totes of the trailing days, before formatting."""
    recent = reports.filter_trailing_days(history, as_of, days).drop("work_day")
    return classified_totes(recent, routes)


def tote_manifest(history: DataFrame, routes: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    """The formatted tote report, newest day first, then route, then tote id."""
    totes = manifest_totes(history, routes, as_of, days) \
        .withColumn("_sort_day", F.try_to_date("work_date", "dd/MM/yyyy"))
    return reports.order_manifest(reports.format_manifest(totes)).select(*MANIFEST_COLUMNS)


def delivery_crosstab(history: DataFrame, routes: DataFrame,
                      as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    return reports.delivery_crosstab(manifest_totes(history, routes, as_of))


def delivery_report(history: DataFrame, routes: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF,
                    blank_zero: bool = True) -> DataFrame:
    """The dashboard table: counts by mode and tote type with margins, as display text."""
    return reports.format_summary(reports.add_margins(delivery_crosstab(history, routes, as_of)),
                                  blank_zero)


def daily_weight_by_mode(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Totes, units and gross weight per day and delivery mode over the whole archive."""
    totes = classified_totes(history, routes).filter(F.col("tote_id").isNotNull())
    return (totes.withColumn("work_day", F.try_to_date("work_date", "dd/MM/yyyy"))
            .filter(F.col("work_day").isNotNull())
            .groupBy(F.col("work_day").alias("work_date"), "delivery_mode")
            .agg(F.count(F.lit(1)).alias("totes"),
                 F.sum("qty").cast("bigint").alias("units"),
                 F.sum("gross_kg").cast("decimal(38,4)").alias("gross_kg")))


def tote_weight_quantiles(history: DataFrame, routes: DataFrame,
                          as_of: _dt.date = config.DEFAULT_AS_OF, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile gross tote weight per delivery mode.

    ``percentile_approx`` keeps a bounded-size quantile sketch per mode; with
    accuracy 10,000 the rank error is at most 0.01% of the mode's totes.
    """
    totes = manifest_totes(history, routes, as_of).filter(F.col("gross_kg").isNotNull())
    q = F.percentile_approx(F.col("gross_kg").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (totes.groupBy("delivery_mode")
            .agg(F.count(F.lit(1)).alias("totes"), q.alias("_q"))
            .select("delivery_mode", "totes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
