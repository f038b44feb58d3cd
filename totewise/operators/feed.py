"""Cleaning of the raw pick feed: headers, dates, types and eligibility.

Everything here is a narrow transformation of feed rows plus one join with the
(small, fixed) set of on-shelf stores, so a feed of any size streams through
one stage without a shuffle of its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from totewise import config
from totewise.functions import buddhist_work_date, lenient_decimal, rtrim_blanks

HEADER_WORD = "DELIVERY_DATE"

# Typed names of the positional feed columns.
FEED_NAMES = {
    "col1": "shift_no",
    "col2": "shift_name",
    "col3": "route_no",
    "col4": "store_id",
    "col5": "store_name",
    "col6": "delivery_date",
    "col7": "line_no",
    "col8": "slot",
    "col9": "product_code",
    "col10": "product_name",
    "col11": "product_size",
    "col12": "size_note",
}


def is_data_row() -> Column:
    """True for feed rows with a delivery-date text that is not the header word."""
    col6 = F.col("col6")
    return col6.isNotNull() & ~F.upper(col6).contains(HEADER_WORD)


def drop_header_rows(feed: DataFrame) -> DataFrame:
    """Drop header rows and rows without a delivery-date text (column 6)."""
    return feed.filter(is_data_row())


def parse_work_date(feed: DataFrame) -> DataFrame:
    """Add ``work_date`` read positionally from column 6 (Buddhist-era years included)."""
    return feed.withColumn("work_date", buddhist_work_date("col6"))


def typed_columns() -> list[Column]:
    """Named and typed feed columns: lenient numbers, trimmed keys, the 18-code flag."""
    code = rtrim_blanks("col9")
    return [
        F.col("line_id"),
        buddhist_work_date("col6").alias("work_date"),
        F.col("col1").alias("shift_no"),
        F.col("col2").alias("shift_name"),
        F.col("col3").alias("route_no"),
        rtrim_blanks("col4").alias("store_id"),
        F.col("col5").alias("store_name"),
        F.col("col6").alias("delivery_date"),
        F.col("col7").alias("line_no"),
        F.col("col7").alias("bin_loc"),
        F.col("col8").alias("slot"),
        code.alias("product_code"),
        F.col("col10").alias("product_name"),
        F.col("col11").alias("product_size"),
        F.trim(F.col("col12")).alias("size_note"),
        lenient_decimal("col13", 18, 3).alias("feed_weight_g"),
        lenient_decimal("col14", 18, 2).alias("width"),
        lenient_decimal("col15", 18, 2).alias("length"),
        lenient_decimal("col16", 18, 2).alias("height"),
        lenient_decimal("col17", 18, 2).alias("pick_qty"),
        code.startswith("18").alias("is_18"),
    ]


def type_pick_lines(feed: DataFrame, keep: tuple[str, ...] = ("source_file", "landed_at")) -> DataFrame:
    """Name and type the data rows of the feed.

    Numbers are read leniently (bad text is NULL), store id and product code
    lose trailing blanks, the size note is trimmed, and ``is_18`` flags product
    codes starting with 18. Column 7 is both the line number and the bin.
    """
    return drop_header_rows(feed).select(*typed_columns(), *[F.col(c) for c in keep])


def on_shelf_stores(routes: DataFrame) -> DataFrame:
    """Distinct store ids (trailing blanks removed) with any route of type ON SHELF."""
    return (routes
            .filter(F.upper(F.rtrim("store_type")) == F.lit(config.ON_SHELF_TYPE))
            .select(rtrim_blanks("store_id").alias("_shelf_store"))
            .distinct())


def flag_on_shelf(lines: DataFrame, routes: DataFrame, store_col: str = "store_id",
                  shelf: DataFrame | None = None) -> DataFrame:
    """Add ``on_shelf``: the line's store has any on-shelf route; false for a NULL store.

    The store set comes from the fixed routes master, deduplicated before the
    join so several matching routes still give one row per line. ``shelf`` may
    pass a prebuilt ``on_shelf_stores`` result.
    """
    shelf = shelf if shelf is not None else on_shelf_stores(routes)
    return (lines
            .join(shelf, lines[store_col] == shelf["_shelf_store"], "left")
            .withColumn("on_shelf", F.col("_shelf_store").isNotNull())
            .drop("_shelf_store"))


def eligible_condition() -> Column:
    """Line keeps: positive quantity, a work date, and no 18-code product for an on-shelf store."""
    return ((F.col("pick_qty") > 0) & F.col("work_date").isNotNull()
            & ~(F.coalesce(F.col("is_18"), F.lit(False)) & F.col("on_shelf")))


def filter_eligible_lines(lines: DataFrame) -> DataFrame:
    """Keep typed lines (with ``on_shelf``) that are eligible for packing."""
    return lines.filter(eligible_condition())


def annotate_feed(feed: DataFrame, routes: DataFrame, shelf: DataFrame | None = None) -> DataFrame:
    """Every raw feed row with its typed values, ``is_data``, ``on_shelf`` and ``eligible``.

    One pass over the feed serves the row-level audits (rejections, per-file
    counts) and the cleaned lines alike.
    """
    typed = feed.select(
        is_data_row().alias("is_data"), *typed_columns(), "source_file", "landed_at")
    flagged = flag_on_shelf(typed, routes, shelf=shelf)
    return flagged.withColumn("eligible", F.col("is_data") & F.coalesce(eligible_condition(), F.lit(False)))


def clean_feed(feed: DataFrame, routes: DataFrame) -> DataFrame:
    """Typed, eligible feed lines with ``on_shelf``: the input of packing."""
    return filter_eligible_lines(flag_on_shelf(type_pick_lines(feed), routes))


def resolve_run_date(lines: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One row: the earliest work date of the cleaned lines, or ``as_of`` when there is none."""
    return lines.agg(F.coalesce(F.min("work_date"), F.lit(as_of)).alias("run_date"))


def store_directory(lines: DataFrame) -> DataFrame:
    """One row per store with a name: the smallest name, and how many distinct names it has."""
    return (lines
            .filter(F.col("store_id").isNotNull() & F.col("store_name").isNotNull())
            .groupBy("store_id")
            .agg(F.min("store_name").alias("store_name"),
                 F.countDistinct("store_name").alias("n_names")))


def late_feed_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines that landed on or after their own work date, with days late."""
    landed_day = F.to_date("landed_at")
    return (lines
            .filter(F.col("work_date") <= landed_day)
            .select("line_id", "work_date", "source_file", "landed_at",
                    F.datediff(landed_day, F.col("work_date")).alias("days_late")))


def feed_file_audit(annotated: DataFrame) -> DataFrame:
    """Per landed file: rows, header rows, eligible lines, units, landing times and id range."""
    return (annotated
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("is_data")).alias("header_rows"),
                 F.count_if(F.col("eligible")).alias("eligible_lines"),
                 F.coalesce(F.sum(F.when(F.col("eligible"), F.col("pick_qty"))),
                            F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("units"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 F.min("line_id").alias("min_line_id"),
                 F.max("line_id").alias("max_line_id")))
