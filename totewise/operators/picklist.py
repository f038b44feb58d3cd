"""Labelling of packed totes and the pick list built from them.

Allocations arrive one row per (line, tote) carrying their line's attributes,
so the pick list needs no join back to the lines. All per-tote and per-group
windows share one hash partitioning on (month-day, store, category). The
printed tote code starts with the month-day and holds the store and category,
and the work date fixes the month-day, so adding these determined columns to
each window's keys changes no result while one shuffle satisfies the group
window, the tote window and the numbering in the tote. The month-day also
spreads one busy store over many tasks.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from totewise import config
from totewise.functions import rtrim_blanks
from totewise.operators.packing import GROUP

TOTE = GROUP + ["tote_no"]
CLUSTER = ["_mmdd", "store_no", "category"]

# One volume unit of the integer loads, as an exact decimal.
E7 = Decimal("0.0000001")


def cluster_by_store_category(allocations: DataFrame) -> DataFrame:
    """Hash-partition allocations once for all tote and group windows (see the module notes)."""
    return (allocations.withColumn("_mmdd", F.date_format("work_date", "MMdd"))
            .repartition(*CLUSTER))


def _keys(keys: list[str], df: DataFrame) -> list[str]:
    """Window keys plus the month-day when the rows carry it (it is determined by the work date)."""
    return (["_mmdd"] + keys) if "_mmdd" in df.columns else keys


def running_tote_volume(allocations: DataFrame) -> DataFrame:
    """Add ``volume`` (units x unit volume, exact) and its running sum per tote in line-id order."""
    volume = (F.col("volume_e7") * F.col("units")).cast(DecimalType(25, 0)) * F.lit(E7)
    w = (Window.partitionBy(*_keys(TOTE, allocations)).orderBy("line_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (allocations
            .withColumn("volume", volume.cast(DecimalType(18, 7)))
            .withColumn("running_volume", F.sum("volume").over(w).cast(DecimalType(18, 7))))


def label_totes(allocations: DataFrame) -> DataFrame:
    """Add ``tote_count`` (highest tote number of the group) and ``tote_label`` 'n/N'."""
    w = Window.partitionBy(*_keys(GROUP, allocations))
    return (allocations
            .withColumn("tote_count", F.max("tote_no").over(w))
            .withColumn("tote_label", F.concat(F.col("tote_no").cast("string"), F.lit("/"),
                                               F.col("tote_count").cast("string"))))


def tote_code() -> Column:
    """MMdd of the work date, store (5 digits), tote (2 digits) and category; overflow fails."""
    store_max = 10 ** config.STORE_DIGITS - 1
    tote_max = 10 ** config.TOTE_DIGITS - 1
    code = F.concat(F.date_format("work_date", "MMdd"),
                    F.format_string(f"%0{config.STORE_DIGITS}d", F.col("store_no")),
                    F.format_string(f"%0{config.TOTE_DIGITS}d", F.col("tote_no")),
                    F.col("category"))
    overflow = (F.col("store_no") > store_max) | (F.col("tote_no") > tote_max)
    message = F.concat(F.lit("tote code field overflow: store "), F.col("store_no").cast("string"),
                       F.lit(" tote "), F.col("tote_no").cast("string"))
    return F.when(overflow, F.raise_error(message)).otherwise(code)


def build_tote_code(allocations: DataFrame) -> DataFrame:
    """Add ``tote_code`` to allocations holding units."""
    return allocations.filter(F.col("units") > 0).withColumn("tote_code", tote_code())


def prefix_tote_id(col: str | Column = "tote_code") -> Column:
    """Printed tote id: months 10-12 become DA, DB, DC; other codes get a leading D."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 2)
    rest = F.substring(c, 3, 1 << 20)
    return (F.when(head == "10", F.concat(F.lit("DA"), rest))
            .when(head == "11", F.concat(F.lit("DB"), rest))
            .when(head == "12", F.concat(F.lit("DC"), rest))
            .otherwise(F.concat(F.lit("D"), c)))


def number_lines_in_tote(pick_list: DataFrame) -> DataFrame:
    """Add ``no_in_tote``: 1..n per tote by product code, quantity, then line id.

    A tote is a tote number of one work date, store and category. Its printed code carries no year, so totes of
    different years may share a code; each is numbered on its own.
    """
    w = Window.partitionBy(*_keys(TOTE, pick_list)).orderBy("product_code", "pick_qty", "line_id")
    return pick_list.withColumn("no_in_tote", F.row_number().over(w))


def build_pick_list(coded: DataFrame) -> DataFrame:
    """One pick-list row per (line, tote): the line's values, the units in this tote, codes."""
    return coded.select(
        "line_id", "tote_no", "work_date", "store_no", "store_id", "store_name", "route_no",
        "product_code", "product_name", "barcode", "category", "tote_code",
        F.right(F.col("tote_code"), F.lit(7)).alias("short_no"),
        F.col("units").alias("pick_qty"),
        F.when(F.col("product_name").isNotNull(), F.lit(0)).alias("status"),
        (F.col("unit_weight_g").cast(DecimalType(19, 0)) / F.lit(1000)).cast(DecimalType(19, 4))
        .alias("unit_weight_kg"),
        (F.col("volume_e7").cast(DecimalType(18, 0)) * F.lit(E7)).cast(DecimalType(18, 7))
        .alias("unit_volume"),
        F.col("feed_width").alias("width"), F.col("feed_length").alias("length"),
        F.col("feed_height").alias("height"),
        # carried for backfilling and the archive
        "bin_loc", "matched", "master_bin", "master_name", "weight_g",
        F.col("width").alias("master_width"), F.col("length").alias("master_length"),
        F.col("height").alias("master_height"),
        "shift_no", "shift_name", "delivery_date", "product_size", "size_note",
        *[c for c in ("tote_label", "tote_count", "volume", "running_volume", "_mmdd") if c in coded.columns])


def merge_look_alike_rows(pick_list: DataFrame) -> DataFrame:
    """Collapse pick-list rows that are equal in every column but the line id.

    Off by default: merging drops units when two lines share every printed
    value. Offered for callers that must reproduce a pick list built with a
    plain DISTINCT over the printed columns.
    """
    printed = [c for c in pick_list.columns if c != "line_id"]
    return pick_list.groupBy(*printed).agg(F.min("line_id").alias("line_id")).select(*pick_list.columns)


def backfill_pick_list(pick_list: DataFrame, stores: DataFrame) -> DataFrame:
    """Fill NULL pick-list values from the product master and the store directory.

    Only NULLs change. Product values fill only for lines with a master row;
    the store name fills from the directory for every line.
    """
    m = F.col("matched")

    def fill(name: str, master: Column) -> Column:
        return F.when(m & F.col(name).isNull(), master).otherwise(F.col(name))

    directory = stores.select(F.col("store_id").alias("_sid"), F.col("store_name").alias("_sname"))
    joined = pick_list.join(directory, rtrim_blanks(pick_list["store_id"]) == directory["_sid"], "left")
    return joined.withColumns({
        "unit_weight_kg": fill("unit_weight_kg", (F.col("weight_g") / F.lit(1000)).cast(DecimalType(19, 4))),
        "width": fill("width", F.col("master_width")), "length": fill("length", F.col("master_length")),
        "height": fill("height", F.col("master_height")), "bin_loc": fill("bin_loc", F.col("master_bin")),
        "product_name": fill("product_name", F.col("master_name")),
        "store_name": F.coalesce(F.col("store_name"), F.col("_sname"))}).drop("_sid", "_sname")


STAGES = ["cleaned", "packable", "packed", "labelled", "pick_list"]
UNITS = DecimalType(38, 2)


def control_totals(lines: DataFrame, packed: DataFrame, labelled: DataFrame, listed: DataFrame) -> DataFrame:
    """Units at each stage of tote splitting; an empty stage gives 0.

    ``lines`` are eligible lines with ``status``. Every stage is summed from its
    own rows, so a loss between two stages shows as a difference.
    """
    def sums(rows: DataFrame, **units: Column) -> DataFrame:
        """One row per stage, from one pass over ``rows``."""
        total = {stage: F.coalesce(F.sum(qty).cast(UNITS), F.lit(0).cast(UNITS)) for stage, qty in units.items()}
        stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("qty")) for stage in units])
        return rows.agg(*[qty.alias(stage) for stage, qty in total.items()]).select(F.inline(stages))

    parts = [sums(lines, cleaned=F.col("pick_qty"), packable=F.when(F.col("status") == "packable", F.col("qty"))),
             sums(packed, packed=F.col("units")),
             sums(labelled, labelled=F.when(F.col("tote_code").isNotNull(), F.col("units"))),
             sums(listed, pick_list=F.col("pick_qty"))]
    return reduce(DataFrame.unionByName, parts)


class StageUnits:
    """Control totals taken while the rows of each stage are written.

    Observe the outermost rows of a write: their task results count once, also when executors are lost. Rows before a
    shuffle could be counted again when their tasks are repeated.
    """

    def __init__(self) -> None:
        self._observed: list[Observation] = []

    def observe(self, rows: DataFrame, **units: Column) -> DataFrame:
        """``rows``, with the units of the named stages summed when they are written."""
        self._observed.append(Observation())
        return rows.observe(self._observed[-1], *[F.sum(qty).cast(UNITS).alias(stage) for stage, qty in units.items()])

    def totals(self, spark: SparkSession) -> DataFrame:
        """The same rows as ``control_totals``; every observed table must have been written."""
        found = {stage: qty for one in self._observed for stage, qty in one.get.items()}
        return spark.createDataFrame([(stage, found[stage] or Decimal(0)) for stage in STAGES], f"stage string, qty {UNITS.simpleString()}")


def daily_tote_needs(allocations: DataFrame) -> DataFrame:
    """Per work date and store: totes holding units, units, and net weight in kg."""
    per_tote = (allocations.filter(F.col("units") > 0)
                .groupBy("work_date", "store_no", "category", "tote_no")
                .agg(F.sum("units").alias("units"),
                     F.sum(F.col("units") * F.col("unit_weight_g")).alias("grams")))
    return (per_tote.groupBy("work_date", "store_no")
            .agg(F.count(F.lit(1)).alias("totes"),
                 F.sum("units").cast("bigint").alias("units"),
                 (F.sum("grams").cast(DecimalType(38, 0)) / F.lit(1000)).cast(DecimalType(38, 3))
                 .alias("weight_kg")))


def tote_fill_rates(allocations: DataFrame, profile_cap_e7: int, weight_cap_g: int = config.WEIGHT_CAP_G
                    ) -> DataFrame:
    """Per tote: units, weight, volume and how full it is by weight and by volume."""
    agg = (allocations.filter(F.col("units") > 0)
           .groupBy(*TOTE)
           .agg(F.sum("units").cast("bigint").alias("units"),
                F.when(F.count_if(F.col("unit_weight_g").isNull()) == 0,
                       F.sum(F.col("units") * F.col("unit_weight_g"))).cast("bigint").alias("weight_g"),
                F.sum(F.col("units") * F.col("volume_e7")).cast("bigint").alias("volume_e7")))
    return (agg
            .withColumn("weight_fill", F.col("weight_g").cast("double") / F.lit(float(weight_cap_g)))
            .withColumn("volume_fill", F.col("volume_e7").cast("double") / F.lit(float(profile_cap_e7))))


def fill_trend(fill_rates: DataFrame) -> DataFrame:
    """Average fill per store, category and week; each tote counts once, and totes without a known weight only by volume."""
    return (fill_rates.groupBy("store_no", "category", F.date_trunc("week", "work_date").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("totes"), F.count("weight_fill").alias("weighed_totes"),
                 F.avg("weight_fill").alias("avg_weight_fill"), F.avg("volume_fill").alias("avg_volume_fill")))


def stage_totals_by_day(lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Units per work date after cleaning, after the packable check, and packed.

    ``lines`` are the checked, eligible lines with ``status``; a day whose
    packed units fall short of its packable units lost units in packing.
    """
    dec = "decimal(38,2)"
    early = (lines.groupBy("work_date")
             .agg(F.sum("pick_qty").cast(dec).alias("cleaned"),
                  F.coalesce(F.sum(F.when(F.col("status") == "packable", F.col("qty"))), F.lit(0))
                  .cast(dec).alias("packable")))
    packed = allocations.groupBy("work_date").agg(F.sum("units").cast(dec).alias("packed"))
    return (early.join(packed, "work_date", "left")
            .withColumn("packed", F.coalesce(F.col("packed"), F.lit(0).cast(dec))))


def empty_first_totes(allocations: DataFrame) -> DataFrame:
    """Packing groups whose tote 1 stayed empty because the first unit did not fit an empty tote."""
    return (allocations.groupBy(*GROUP)
            .agg(F.min("tote_no").alias("first_tote"), F.max("tote_no").alias("tote_count"),
                 F.sum("units").cast("bigint").alias("units"))
            .filter(F.col("first_tote") > 1))


def pick_walk_length(allocations: DataFrame) -> DataFrame:
    """Per packed tote: lines, distinct walk locations and zones the picker visits."""
    return (allocations.filter(F.col("units") > 0)
            .groupBy(*TOTE)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("loc").alias("locations"),
                 F.countDistinct("zone").alias("zones")))


def oversize_by_product(oversize_lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per product and week: lines packed alone (oversize or no weight), their units and totes.

    ``oversize_lines`` are ``oversize_units`` rows with ``product_code`` and
    ``work_date``; totes are the distinct totes their units went into.
    """
    week = F.date_trunc("week", F.col("work_date")).cast("date")
    lines = oversize_lines.select("line_id", "product_code", week.alias("week"), "qty")
    totes = (allocations.join(lines.select("line_id", "product_code", "week"), "line_id")
             .groupBy("product_code", "week")
             .agg(F.countDistinct("work_date", "store_no", "category", "tote_no").alias("totes")))
    per = (lines.groupBy("product_code", "week")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units")))
    return (per.join(totes, ["product_code", "week"], "left")
            .withColumn("totes", F.coalesce(F.col("totes"), F.lit(0)).cast("bigint")))
