"""Orders followed to the packed tote, and suppliers scored by what arrived.

Receipts are reported more than once. Both reports count only the latest one of a key, in which NULL is a value like any
other: the one that arrived last, then with the higher payload id, then the later position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from totewise.functions import integer_text, parse_dmy_date, right_chars, rtrim_blanks

TRACE_KEY = ["work_date", "store_id", "product_code"]
UNITS = DecimalType(28, 2)
ARRIVAL = ["received_at", "payload_id", "position"]


def latest_receipts(receipts: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """``key`` and ``values`` of the latest receipt of each key; partially aggregated, so a much repeated key is no burden."""
    newest = receipts.groupBy(*key).agg(F.max(F.struct(*ARRIVAL, *values)).alias("_last"))
    return newest.select(*key, *[F.col(f"_last.{v}").alias(v) for v in values])


def trace_order_fulfilment(ordered: DataFrame, receipts: DataFrame, history: DataFrame) -> DataFrame:
    """Units ordered, received and packed per work date, store and product, and where units were lost.

    ``ordered`` are eligible feed lines, ``receipts`` normalised receipts (dated by the payload's own date) and ``history`` the pick
    archive (rows with a tote id; exact repeats once). Rows lacking a valid date, a store or a product are left out. The three sources
    are summed on their own and then meet in one aggregation, so a key may come from any of them.
    """
    received = (latest_receipts(
        receipts.select(F.try_to_date("payload_date", "yyyy-MM-dd").alias("work_date"), rtrim_blanks("store_id").alias("store_id"),
                        rtrim_blanks("product_code").alias("product_code"), "batch_no", "received_qty", *ARRIVAL).dropna(subset=TRACE_KEY),
        [*TRACE_KEY, "batch_no"], ["received_qty"]))
    packed = (history.filter(F.col("tote_id").isNotNull())
              .select(parse_dmy_date("work_date").alias("work_date"), rtrim_blanks("store_id").alias("store_id"),
                      rtrim_blanks("product_code").alias("product_code"), "line_id", "tote_id", "pick_qty").distinct())
    lines = ordered.select("work_date", rtrim_blanks("store_id").alias("store_id"), rtrim_blanks("product_code").alias("product_code"),
                           "pick_qty")
    sources = {"ordered_units": (lines, "pick_qty"), "received_units": (received, "received_qty"), "packed_units": (packed, "pick_qty")}
    parts = [rows.dropna(subset=TRACE_KEY).groupBy(*TRACE_KEY)
             .agg(*[(F.sum(qty) if name == own else F.lit(None)).cast(UNITS).alias(name) for name in sources])
             for own, (rows, qty) in sources.items()]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*TRACE_KEY).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(UNITS).alias(name) for name in sources])
    short = F.col("ordered_units") - F.col("packed_units")
    lost_at = F.when(short > 0, F.when(F.col("received_units") < F.col("ordered_units"), F.lit("receipt")).otherwise(F.lit("packing")))
    return merged.select(*TRACE_KEY, "ordered_units", F.col("received_units").cast("bigint"), F.col("packed_units").cast("bigint"),
                         short.cast(UNITS).alias("short_units"), lost_at.alias("lost_at"))


CAUSES = ["sup_not_ship", "not_pick", "not_receive", "wh_not_ship"]


def whole_number(name: str) -> Column:
    """The number of whole-number text, else NULL."""
    return F.when(integer_text(name), F.trim(F.col(name)).try_cast("bigint"))


def supplier_scorecard(shredded: DataFrame) -> DataFrame:
    """Per supplier and week: receipts, units ordered, received and missing by cause, and the fill rate.

    ``shredded`` are receipts as text. A receipt whose ordered or received quantity is no whole number is counted as unreadable,
    and its units are not summed. Deliveries without a valid date form a week of their own (NULL).
    """
    key = ["delivery_date", "supplier_code", "product_code", "store_id", "batch_no"]
    trimmed = shredded.withColumns({c: rtrim_blanks(c) for c in ("supplier_code", "product_code", "store_id")}
                                   | {"batch_no": right_chars("batch_no", "00", 2)})
    latest = latest_receipts(trimmed, key, ["supplier_name", "order_qty", "receive_qty", *CAUSES])
    week = F.date_trunc("week", F.try_to_date("delivery_date", "yyyy-MM-dd")).cast("date")
    readable = F.col("_ordered").isNotNull() & F.col("_received").isNotNull()
    typed = latest.withColumns({"week_start": week, "_ordered": whole_number("order_qty"), "_received": whole_number("receive_qty")})

    def units(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(readable, amount)), F.lit(0)).cast("bigint")

    scored = typed.groupBy("supplier_code", "week_start").agg(
        F.min("supplier_name").alias("supplier_name"), F.count(F.lit(1)).alias("receipts"), F.count_if(~readable).alias("unreadable"),
        units(F.col("_ordered")).alias("ordered_units"), units(F.col("_received")).alias("received_units"),
        *[units(whole_number(c)).alias(c) for c in CAUSES])
    return scored.withColumn("fill_rate", F.when(
        F.col("ordered_units") != 0, F.col("received_units").cast("double") / F.col("ordered_units")))
