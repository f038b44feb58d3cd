"""Tote manifest and delivery summary over the pick archive.

The archive has one row per line placed in a tote; some rows were archived
twice. Rows equal in ``line_id`` are copies, so deduplication needs only the
line id. Totes are aggregated first and the small per-store route lookup is
joined afterwards, so the join sees one row per tote instead of one per line.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from totewise import config
from totewise.functions import format_grouped, parse_dmy_date, right_chars, rtrim_blanks

TOTE_KEYS = ["tote_id", "work_date", "store_id", "store_name", "route_no", "tote_label"]
COUNT_COLUMNS = ["small", "large", "full_case", "outside"]


def filter_trailing_days(history: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF,
                         days: int = 7) -> DataFrame:
    """Rows whose dd/MM/yyyy work date is later than ``as_of - days`` (future dates included).

    Adds ``work_day`` (the parsed date); rows whose text is not a date are dropped.
    """
    cutoff = as_of - _dt.timedelta(days=days)
    return (history.withColumn("work_day", parse_dmy_date("work_date"))
            .filter(F.col("work_day") > F.lit(cutoff)))


def dedupe_pick_history(history: DataFrame) -> DataFrame:
    """One row per line id with ``copies``: how often the row was archived."""
    others = [c for c in history.columns if c != "line_id"]
    return (history.groupBy("line_id")
            .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")))


def tote_totals(history: DataFrame) -> DataFrame:
    """Quantity, weight and volume per archived tote, counting repeated rows once.

    The rows are hash-partitioned by the tote key once; deduplication by line
    id then happens inside those partitions (copies share the tote key), and
    the tote sums need no further shuffle.
    """
    line_weight = F.col("unit_weight_kg") * F.col("pick_qty")
    line_volume = F.col("unit_volume") * F.col("pick_qty")
    clustered = history.select(*TOTE_KEYS, "line_id", "pick_qty", "unit_weight_kg", "unit_volume",
                               ).repartition(*TOTE_KEYS)
    lines = (clustered.groupBy(*TOTE_KEYS, "line_id")
             .agg(F.any_value("pick_qty").alias("pick_qty"),
                  F.any_value("unit_weight_kg").alias("unit_weight_kg"),
                  F.any_value("unit_volume").alias("unit_volume")))
    return (lines.groupBy(*TOTE_KEYS)
            .agg(F.sum("pick_qty").cast("bigint").alias("qty"),
                 F.sum(line_weight).cast(DecimalType(38, 4)).alias("weight_kg"),
                 F.sum(line_volume).cast(DecimalType(38, 7)).alias("volume")))


def whole_totes(totals: DataFrame) -> DataFrame:
    """Tote totals with one row per tote, day and store.

    Archived lines of a tote may differ in store name, route or label (some are NULL) and then stand in
    several rows of ``tote_totals``; here their sums are added up, and the largest value of each stands for all.
    """
    return (totals.filter(F.col("tote_id").isNotNull())
            .groupBy("tote_id", "work_date", rtrim_blanks("store_id").alias("store_id"))
            .agg(*[F.max(c).alias(c) for c in ("store_name", "route_no", "tote_label")],
                 F.sum("qty").alias("qty"), F.sum("weight_kg").cast(DecimalType(38, 4)).alias("weight_kg"),
                 F.sum("volume").cast(DecimalType(38, 7)).alias("volume")))


def store_modes(routes: DataFrame) -> DataFrame:
    """Per store (trailing blanks removed): smallest non-NULL delivery mode and route rows."""
    return (routes.groupBy(rtrim_blanks("store_id").alias("_store"))
            .agg(F.min("delivery_mode").alias("delivery_mode"),
                 F.count(F.lit(1)).alias("n_routes")))


def attach_delivery_mode(df: DataFrame, routes: DataFrame, store_col: str = "store_id") -> DataFrame:
    """Add the store's single delivery mode (``delivery_mode``, NULL without a route) and ``n_routes``."""
    modes = store_modes(routes)
    joined = df.join(modes, rtrim_blanks(df[store_col]) == modes["_store"], "left")
    return (joined.withColumn("n_routes", F.coalesce(F.col("n_routes"), F.lit(0)).cast("bigint"))
            .drop("_store"))


def archived_store_modes(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct archived store ids with their delivery mode and route-row count."""
    stores = (history.select(rtrim_blanks("store_id").alias("store_id"))
              .filter(F.col("store_id").isNotNull()).distinct())
    return attach_delivery_mode(stores, routes).select("store_id", "delivery_mode", "n_routes")


def is_outside() -> Column:
    """Goods shipped outside totes: the tote id ends with '1' (categories 1, 11 and 21)."""
    return F.coalesce(F.col("tote_id").endswith("1"), F.lit(False))


def gross_weight(totes: DataFrame, tare_kg: str | Decimal = config.TARE_KG) -> DataFrame:
    """Add ``gross_kg``: net weight plus tare, except for goods shipped outside totes."""
    tare = F.lit(Decimal(str(tare_kg)))
    gross = F.when(is_outside(), F.col("weight_kg")).otherwise(F.col("weight_kg") + tare)
    return totes.withColumn("gross_kg", gross.cast(DecimalType(38, 4)))


def classify_tote(totes: DataFrame, small_volume: str | Decimal = config.SMALL_TOTE_VOLUME,
                  route_range_rule: bool = False) -> DataFrame:
    """Add ``tote_type``: outside, large or small, first matching rule wins.

    Rules: id ends in 1 is outside; modes CDC KK and CDC NR are large; routes
    starting 7, 9 or 17 are large; (optionally routes 4000-4999 are large);
    volume at most the small tote's is small; anything else is large.
    """
    mode = F.upper(F.rtrim(F.col("delivery_mode")))
    route = F.col("route_no")
    route_large = F.lit(False)
    for prefix in config.LARGE_TOTE_ROUTE_PREFIXES:
        route_large = route_large | F.coalesce(route.startswith(prefix), F.lit(False))
    kind = (F.when(is_outside(), F.lit("outside"))
            .when(F.coalesce(mode.isin(*config.LARGE_TOTE_MODES), F.lit(False)), F.lit("large"))
            .when(route_large, F.lit("large")))
    if route_range_rule:
        kind = kind.when(F.coalesce(route.try_cast("int").between(4000, 4999), F.lit(False)), F.lit("large"))
    kind = (kind.when(F.coalesce(F.col("volume") <= F.lit(Decimal(str(small_volume))), F.lit(False)),
                      F.lit("small"))
            .otherwise(F.lit("large")))
    return totes.withColumn("tote_type", kind)


def format_manifest(totes: DataFrame) -> DataFrame:
    """Printed manifest text: ISO date, 4-digit route, 5-digit store, grouped weight and volume."""
    return totes.select(
        "tote_id", "tote_label", "store_name",
        F.date_format(parse_dmy_date("work_date"), "yyyy-MM-dd").alias("work_date"),
        right_chars("route_no", "0000", 4).alias("route"),
        right_chars("store_id", "0000", 5).alias("store"),
        format_grouped("gross_kg", 2).alias("weight"),
        format_grouped("volume", 3).alias("volume"),
        *[c for c in ("qty", "tote_type", "delivery_mode", "route_no", "_sort_day") if c in totes.columns])


def delivery_crosstab(manifest: DataFrame, full_case: Column | None = None) -> DataFrame:
    """Tote counts by delivery mode into small, large, full-case and outside; zero is NULL.

    No rule in the tote data marks a full case, so ``full_case`` is NULL unless
    the caller passes a predicate over manifest rows; matching rows then count
    as full case instead of their tote type.
    """
    kind = F.col("tote_type") if full_case is None else \
        F.when(F.coalesce(full_case, F.lit(False)), F.lit("full_case")).otherwise(F.col("tote_type"))
    counts = (manifest.withColumn("_kind", kind).groupBy("delivery_mode")
              .pivot("_kind", ["small", "large", "full_case", "outside"]).count())
    return counts.select("delivery_mode", *[F.col(c).cast("bigint").alias(c)
                                            for c in ("small", "large", "full_case", "outside")])


def order_manifest(manifest: DataFrame, day_col: str = "_sort_day") -> DataFrame:
    """Newest work day first, then route number as stored, then tote id."""
    return manifest.orderBy(F.col(day_col).desc(), F.col("route_no").asc(), F.col("tote_id").asc())


def add_margins(summary: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Add a row total and a 'Grand Total' row (NULL counts as 0); empty input gives only the total."""
    measures = measures or COUNT_COLUMNS
    zero = F.lit(0).cast("bigint")
    row_total = sum((F.coalesce(F.col(m), zero) for m in measures), zero)
    rows = summary.withColumn("total", row_total.cast("bigint"))
    grand = summary.agg(*[F.coalesce(F.sum(m), zero).cast("bigint").alias(m) for m in measures])
    grand = (grand.withColumn("total", sum((F.col(m) for m in measures), zero).cast("bigint"))
             .withColumn("delivery_mode", F.lit("Grand Total")))
    return rows.unionByName(grand.select(*rows.columns))


def format_summary(summary: DataFrame, blank_zero: bool = True,
                   measures: list[str] | None = None) -> DataFrame:
    """Counts as display text with thousands separators; NULL (and zero, if asked) is blank."""
    measures = (measures or COUNT_COLUMNS) + ["total"]

    def show(c: str) -> Column:
        text = F.format_number(F.col(c), 0)
        empty = F.col(c).isNull() | (F.col(c) == 0) if blank_zero else F.col(c).isNull()
        return F.when(empty, F.lit("")).otherwise(text).alias(c)

    return summary.select(F.coalesce(F.col("delivery_mode"), F.lit("")).alias("delivery_mode"),
                          *[show(c) for c in measures])


def store_tote_trend(totes: DataFrame, days: int = 7) -> DataFrame:
    """Totes and units per store and day, with the store's trailing average of totes per day.

    ``totes`` are whole totes; those without a readable date are left
    out. The average is over the calendar days ``work_date - days + 1`` to
    ``work_date`` (days without totes count as zero), one window per store.
    """
    daily = (totes
             .withColumn("work_day", parse_dmy_date("work_date"))
             .filter(F.col("work_day").isNotNull())
             .groupBy("store_id", F.col("work_day").alias("work_date"))
             .agg(F.count(F.lit(1)).alias("totes"), F.sum("qty").cast("bigint").alias("units")))
    span = (Window.partitionBy("store_id").orderBy(F.unix_date("work_date"))
            .rangeBetween(-(days - 1), 0))
    return daily.withColumn("avg_totes_7d", F.sum("totes").over(span).cast("double") / F.lit(float(days)))


def filter_trailing_dates(archive: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, days: int = 7,
                          date_col: str = "work_date") -> DataFrame:
    """Trailing-days filter for an archive stored by real dates (for example partitioned by day).

    The predicate is on the date column itself, so on a day-partitioned
    archive Spark reads only the partitions of the window.
    """
    return archive.filter(F.col(date_col) > F.lit(as_of - _dt.timedelta(days=days)))


def filter_trailing_dates(archive: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, days: int = 7,
                          date_col: str = "work_date") -> DataFrame:
    """Trailing-days filter for an archive stored by real dates (for example partitioned by day).

    The predicate is on the date column itself, so on a day-partitioned
    archive Spark reads only the partitions of the window.
    """
    return archive.filter(F.col(date_col) > F.lit(as_of - _dt.timedelta(days=days)))


def tote_weight_outliers(totes: DataFrame, factor: float = 2.0) -> DataFrame:
    """Totes whose gross weight is over ``factor`` times, or under 1 / ``factor`` of, the average
    gross weight of totes of the same store and tote type.

    ``totes`` are whole totes, classified, with ``gross_kg``; totes without a
    weight are left out. The per-(store, type) averages are one row per
    store and type, a small table joined back to the totes.
    """
    weighed = (totes.filter(F.col("tote_id").isNotNull() & F.col("gross_kg").isNotNull())
               .withColumn("store_key", rtrim_blanks("store_id")))
    typical = (weighed.groupBy("store_key", "tote_type")
               .agg(F.avg(F.col("gross_kg").cast("double")).alias("typical_kg")))
    ratio = F.col("gross_kg").cast("double") / F.col("typical_kg")
    return (weighed.join(typical, ["store_key", "tote_type"])
            .withColumn("ratio", ratio)
            .filter((F.col("ratio") > F.lit(factor)) | (F.col("ratio") < F.lit(1.0 / factor)))
            .select("tote_id", "work_date", F.col("store_key").alias("store_id"), "tote_type",
                    "gross_kg", "typical_kg", "ratio"))
