"""Tote splitting: raw pick feed to packed, labelled totes and a pick list.

Physical plan, in order:

1. one scan of the feed, typed row by row, joined to the on-shelf store set and
   to one stored lookup per product code (broadcast by adaptive execution from
   its measured size, else a join whose hot products are split);
2. one hash shuffle by packing group (work date, store, category), a sort into
   packing order and the streaming packer;
3. one hash shuffle by (month-day, store, category) for labels, running
   volume and the numbering inside each tote.

Master-data maintenance (new products, slot products) and audits read the
same typed feed. ``run_split_totes`` writes every output of the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from totewise.config import ToteProfile, tote_profile
from totewise.operators import feed as feed_ops
from totewise.operators import master, packing, picklist
from totewise.session import stored
from totewise.sources import writers
from totewise.sources.tables import read_pick_feed, read_table, table_path

# Line attributes the tote-splitting result needs beyond the packing inputs.
SPLIT_CARRY = ["product_code"]

SPLIT_COLUMNS = ["line_id", "work_date", "store_no", "category", "product_code", "tote_no", "qty",
                 "tote_code", "tote_id", "tote_label", "no_in_tote"]


@dataclass
class FulfilmentInputs:
    """The raw feed and the master tables of one run."""

    feed: DataFrame
    routes: DataFrame
    products: DataFrame
    slots: DataFrame
    pick_locations: DataFrame

    @cached_property
    def items(self) -> DataFrame:
        """Master values and walk position per product code, built once per run."""
        return master.item_lookup(self.products, self.pick_locations)


def load_inputs(spark: SparkSession, data_dir: str, validate_feed: bool = True, ledger: str | None = None) -> FulfilmentInputs:
    """Read the feed (schema-checked) and the master tables from one folder.

    Feed files that passed the check are remembered in ``ledger``, by default below the shared checkpoint folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    ledger = ledger or (f"{shared.rstrip('/')}/checked-feed-files" if shared else None)
    return FulfilmentInputs(
        feed=read_pick_feed(spark, table_path(data_dir, "pick_feed"), validate=validate_feed, ledger=ledger),
        routes=read_table(spark, data_dir, "routes"),
        products=read_table(spark, data_dir, "products"),
        slots=read_table(spark, data_dir, "slots"),
        pick_locations=read_table(spark, data_dir, "pick_locations"),
    )


def cleaned_lines(inp: FulfilmentInputs) -> DataFrame:
    """Typed, eligible feed lines with ``on_shelf``."""
    return feed_ops.clean_feed(inp.feed, inp.routes)


def enrich(lines: DataFrame, inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    """Master values, walk position, unit loads and the packable status of each line."""
    loaded = master.derive_unit_load(master.attach_item(lines, inp.items), profile)
    return master.split_packable_lines(loaded)


def enriched_lines(inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    return enrich(cleaned_lines(inp), inp, profile)


def packable_lines(inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    return enriched_lines(inp, profile).filter(F.col("status") == "packable")


# Columns the packer itself reads.
PACKING_INPUT = ["line_id", "work_date", "store_no", "category", "loc", "zone", "unit_weight_g",
                 "volume_e7", "qty"]


def allocations(inp: FulfilmentInputs, profile: str | ToteProfile = "1",
                carry: list[str] | None = None) -> DataFrame:
    """One row per (line, tote) with ``tote_no``, ``units`` and the line's attributes.

    The packing function is opaque to the optimizer, so every column it is
    given crosses into the Arrow worker and back. ``carry`` names the line
    attributes to keep besides the packing inputs; None keeps them all.
    """
    lines = packable_lines(inp, profile)
    if carry is not None:
        lines = lines.select(*PACKING_INPUT, *[c for c in carry if c not in PACKING_INPUT])
    return packing.pack_totes(lines, profile)


def labelled(allocs: DataFrame) -> DataFrame:
    """Allocations clustered by (store, category) with tote code, label and running volume."""
    clustered = picklist.cluster_by_store_category(allocs)
    coded = picklist.build_tote_code(clustered)
    return picklist.running_tote_volume(picklist.label_totes(coded))


def pick_rows(allocs: DataFrame) -> DataFrame:
    """Pick-list rows of allocations: codes, label, number in tote and printed tote id."""
    listed = picklist.build_pick_list(labelled(allocs))
    return (picklist.number_lines_in_tote(listed)
            .withColumn("tote_id", picklist.prefix_tote_id("tote_code"))
            .drop("_mmdd"))


def split_rows(listed: DataFrame) -> DataFrame:
    """The result columns of tote splitting from pick-list rows."""
    return listed.select(*[F.col("pick_qty").alias("qty") if c == "qty" else c for c in SPLIT_COLUMNS])


def split_result(allocs: DataFrame) -> DataFrame:
    """Tote-splitting rows straight from allocations that carry only ``product_code``.

    Same values as ``split_rows(pick_rows(...))`` without the pick list's
    other columns, so packing ships fewer columns through its worker.
    """
    coded = labelled(allocs)
    rows = coded.select("line_id", "work_date", "store_no", "category", "product_code", "tote_no",
                        F.col("units").alias("pick_qty"), "tote_code", "tote_label", "_mmdd")
    numbered = picklist.number_lines_in_tote(rows)
    return split_rows(numbered.withColumn("tote_id", picklist.prefix_tote_id("tote_code")))


def split_totes(inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    """The job's main result: one row per (line, tote) holding units."""
    return split_result(allocations(inp, profile, carry=SPLIT_CARRY))


def reasons_of(checked: DataFrame) -> DataFrame:
    """Annotated, checked feed rows that never reach a tote, with the first reason each fails.

    Reasons in order: header, bad_date, no_quantity, on_shelf_18, then the
    packing checks (no_volume, no_category, bad_store, no_product,
    negative_weight; no_quantity also covers fractions below one unit).
    """
    reason = (F.when(~F.col("is_data"), F.lit("header"))
              .when(F.col("work_date").isNull(), F.lit("bad_date"))
              .when(~F.coalesce(F.col("pick_qty") > 0, F.lit(False)), F.lit("no_quantity"))
              .when(F.coalesce(F.col("is_18"), F.lit(False)) & F.col("on_shelf"), F.lit("on_shelf_18"))
              .when(F.col("status") != "packable", F.col("status")))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .withColumn("work_date", F.when(~F.col("reason").isin("header", "bad_date"), F.col("work_date"))))


def rejected_lines(inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    """Every feed row that never reaches a tote, with its reason (see ``reasons_of``)."""
    return reasons_of(enrich(feed_ops.annotate_feed(inp.feed, inp.routes), inp, profile))


def rejected_lines_by_reason(rejected: DataFrame) -> DataFrame:
    """Rejected feed rows counted by work date and reason, with their units."""
    return (rejected.groupBy("work_date", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("pick_qty").cast("decimal(28,2)").alias("units")))


def stage_totals(inp: FulfilmentInputs, profile: str | ToteProfile = "1") -> DataFrame:
    """Units after cleaning, after the packable check, packed, labelled and listed, each summed from its own rows.

    Allocations are packed and stored once, with only the columns that the sums need.
    """
    packed = stored(allocations(inp, profile, carry=[]).select(*picklist.TOTE, "units"), "allocations")
    coded = picklist.build_tote_code(packed)
    listed = coded.withColumnRenamed("units", "pick_qty")
    return picklist.control_totals(enriched_lines(inp, profile), packed, coded, listed)


@dataclass
class SplitOutputs:
    """Folders written by ``run_split_totes``."""

    pick_list: str
    rejected: str
    products: str
    slots: str
    control_totals: str
    oversize: str


def run_split_totes(spark: SparkSession, inp: FulfilmentInputs, out: SplitOutputs,
                    profile: str | ToteProfile = "1") -> DataFrame:
    """Run tote splitting and write all of its outputs; returns the pick list as written.

    The feed is typed and joined to the masters once; that table and the packed
    allocations are stored, and every output is derived from them. The control totals are
    observed while each stage is written, so they read nothing again. Of the pick
    list only the days it covers are replaced. Products that the master and
    ``out.products`` both lack are added there. A rerun gives the same folders.
    """
    p = tote_profile(profile)
    units = picklist.StageUnits()
    checked = enrich(feed_ops.annotate_feed(inp.feed, inp.routes), inp, p)
    is_packable = F.col("eligible") & (F.col("status") == "packable")
    checked = stored(units.observe(checked, cleaned=F.when(F.col("eligible"), F.col("pick_qty")),
                                   packable=F.when(is_packable, F.col("qty"))), "lines")
    eligible, packable = checked.filter("eligible"), checked.filter(is_packable)
    packed = stored(units.observe(packing.pack_totes(packable, p), packed=F.col("units")), "allocations")
    coded = pick_rows(packed)
    coded = stored(units.observe(coded, labelled=F.when(F.col("tote_code").isNotNull(), F.col("pick_qty"))), "coded")
    listed = picklist.backfill_pick_list(coded, feed_ops.store_directory(eligible))
    listed = stored(units.observe(listed, pick_list=F.col("pick_qty")), "pick-list")
    writers.replace_partitions(listed.drop("matched", "master_bin", "master_name", "weight_g",
                                           "master_width", "master_length", "master_height"),
                               out.pick_list, ["work_date"])
    writers.replace_table(reasons_of(checked), out.rejected)
    writers.append_new_rows(master.new_products(inp.products, eligible), out.products, "product_code")
    slots = stored(master.assign_slot_products(inp.slots, feed_ops.drop_header_rows(inp.feed)), "slots")
    writers.replace_table(slots, out.slots)
    writers.replace_table(units.totals(spark), out.control_totals)
    writers.replace_table(packing.oversize_units(packable, p), out.oversize)
    return listed
