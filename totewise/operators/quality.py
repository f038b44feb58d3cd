"""Data-quality checks: repeated keys that a run requiring unique keys would abort on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from totewise.functions import key_text, rtrim_blanks


def find_key_conflicts(df: DataFrame, keys: list, check: str) -> DataFrame:
    """Key values seen more than once in ``df``, as (check, key_value, n)."""
    return (df.groupBy(key_text(*keys).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(check).alias("check"), "key_value", "n"))


def feed_key_conflicts(lines: DataFrame, routes: DataFrame, pick_locations: DataFrame) -> DataFrame:
    """All checks: duplicate feed lines, several locations or routes, stores with two names."""
    feed = find_key_conflicts(
        lines, [F.date_format("work_date", "yyyy-MM-dd"), F.col("store_id"), F.col("product_code"),
                rtrim_blanks("line_no"), F.col("pick_qty").cast("decimal(18,2)")], "feed_lines")
    locs = find_key_conflicts(pick_locations, [rtrim_blanks("product_code")], "pick_locations")
    route = find_key_conflicts(routes, [rtrim_blanks("store_id")], "routes")
    names = (lines.groupBy(key_text(F.col("store_id")).alias("key_value"))
             .agg(F.countDistinct("store_name").alias("n"))
             .filter(F.col("n") > 1)
             .select(F.lit("store_names").alias("check"), "key_value", "n"))
    return feed.unionByName(locs).unionByName(route).unionByName(names)
