"""Ready-to-run jobs over a folder of warehouse tables.

Each function takes a session and the folder holding the tables (one Parquet
file per table) and returns a DataFrame with the job's result columns. They
read whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from totewise import config, schemas
from totewise.operators import catalog as cat
from totewise.operators import feed as feed_ops
from totewise.operators import forecast, master, packing, picklist, quality, receipts as rc, reports, slotting, tracing
from totewise.operators.numbering import assign_line_ids as _assign_line_ids
from totewise.plans import fulfilment as ful
from totewise.plans import manifest as man
from totewise.plans import receipts as syn
from totewise.sources import writers
from totewise.sources.tables import read_table

FEED_RAW_COLUMNS = ["line_id", *schemas.FEED_TEXT_COLUMNS]


def _inputs(spark: SparkSession, data_dir: str) -> ful.FulfilmentInputs:
    return ful.load_inputs(spark, data_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pick_feed")


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


# ---------------------------------------------------------------- feed cleaning

def read_pick_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed as stored, after checking every file against the declared schema."""
    return _inputs(spark, data_dir).feed


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows without header rows and rows lacking a delivery-date text."""
    return feed_ops.drop_header_rows(_feed(spark, data_dir)).select(*FEED_RAW_COLUMNS)


def parse_work_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data row's delivery-date text and the work date read from it."""
    rows = feed_ops.parse_work_date(feed_ops.drop_header_rows(_feed(spark, data_dir)))
    return rows.select("line_id", F.col("col6").alias("delivery_date"), "work_date")


def type_pick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows with named, typed columns and the 18-code flag."""
    return feed_ops.type_pick_lines(_feed(spark, data_dir), keep=())


def flag_on_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data row's store and whether the store has an on-shelf route."""
    lines = feed_ops.type_pick_lines(_feed(spark, data_dir), keep=())
    return feed_ops.flag_on_shelf(lines, _routes(spark, data_dir)).select("line_id", "store_id", "on_shelf")


def filter_eligible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with a work date and a positive quantity, minus 18-coded products of on-shelf stores."""
    lines = feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir))
    return lines.select("line_id", "work_date", "store_id", "product_code", "line_no", "pick_qty",
                        "on_shelf")


def assign_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows numbered 1..N by landing time, file and staging id."""
    keys = _feed(spark, data_dir).select("line_id", "landed_at", "source_file")
    return _assign_line_ids(keys).select("line_id", "row_no")


def resolve_run_date(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The earliest work date of the eligible lines, or ``as_of``."""
    lines = feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir))
    return feed_ops.resolve_run_date(lines, as_of)


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per store of the eligible lines, with how many names it has."""
    return feed_ops.store_directory(feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir)))


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible lines that landed on or after their work date, with days late."""
    return feed_ops.late_feed_lines(feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir)))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, header rows, eligible lines, units, landing times, id range."""
    return feed_ops.feed_file_audit(feed_ops.annotate_feed(_feed(spark, data_dir), _routes(spark, data_dir)))


# ---------------------------------------------------------------- master data

def register_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master with one added row per unknown product code of the eligible lines."""
    inp = _inputs(spark, data_dir)
    return master.register_new_products(inp.products, ful.cleaned_lines(inp))


def assign_slot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots with the product of the latest feed row naming them."""
    inp = _inputs(spark, data_dir)
    return master.assign_slot_products(inp.slots, feed_ops.drop_header_rows(inp.feed))


def enrich_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible lines with the product master's weight, dimensions, barcode and category."""
    inp = _inputs(spark, data_dir)
    lines = master.enrich_from_master(ful.cleaned_lines(inp), inp.products)
    return lines.select("line_id", "product_code", "matched", "weight_g", "width", "length", "height",
                        "barcode", "category", "feed_width", "feed_length", "feed_height")


def attach_pick_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible lines with their product's walk location, zone and location count."""
    inp = _inputs(spark, data_dir)
    lines = master.attach_pick_location(ful.cleaned_lines(inp), inp.pick_locations)
    return lines.select("line_id", "loc", "zone", "n_locations")


def derive_unit_load(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Eligible lines' unit weight in grams and unit volume in 1e-7 units."""
    inp = _inputs(spark, data_dir)
    lines = master.derive_unit_load(master.enrich_from_master(ful.cleaned_lines(inp), inp.products), profile)
    return lines.select("line_id", F.col("unit_weight_g").alias("weight_g"), "volume_e7")


def split_packable_lines(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Eligible lines with whole-unit quantity, store number and packable status or reason."""
    lines = ful.enriched_lines(_inputs(spark, data_dir), profile)
    return lines.select("line_id", "status", "work_date", "store_no", "category", "qty")


def sequence_for_packing(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Packable lines numbered in packing order within their group."""
    seq = packing.sequence_for_packing(ful.packable_lines(_inputs(spark, data_dir), profile))
    return seq.select("line_id", "work_date", "store_no", "category", F.col("pack_seq").cast("int"))


def find_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated feed-line, location, route and store-name keys."""
    inp = _inputs(spark, data_dir)
    return quality.feed_key_conflicts(ful.cleaned_lines(inp), inp.routes, inp.pick_locations)


def products_missing_load_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that cannot pack normally, with the eligible lines they affect."""
    inp = _inputs(spark, data_dir)
    return master.products_missing_load_data(inp.products, ful.cleaned_lines(inp))


def unknown_products_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible lines and units per product code missing from the master."""
    inp = _inputs(spark, data_dir)
    return master.unknown_products_in_feed(ful.cleaned_lines(inp), inp.products)


# ---------------------------------------------------------------- packing and pick list

ALLOC_COLUMNS = ["line_id", "work_date", "store_no", "category", "tote_no", "units"]


def pack_totes(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Units of each packable line per tote, exact integer packing."""
    return ful.allocations(_inputs(spark, data_dir), profile, carry=[]).select(*ALLOC_COLUMNS)


def pack_totes_float(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Units of each packable line per tote, with double-precision running loads."""
    packable = ful.packable_lines(_inputs(spark, data_dir), profile).select(*ful.PACKING_INPUT)
    return packing.pack_totes_float(packable, profile).select(*ALLOC_COLUMNS)


def oversize_units(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Packable lines whose unit has no weight or breaks a cap."""
    return packing.oversize_units(ful.packable_lines(_inputs(spark, data_dir), profile), profile)


def running_tote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each allocation's volume and its tote's running volume by line id."""
    allocs = picklist.cluster_by_store_category(ful.allocations(_inputs(spark, data_dir), carry=[]))
    return picklist.running_tote_volume(allocs).select("line_id", "tote_no", "volume", "running_volume")


def label_totes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each allocation's tote label n/N."""
    allocs = picklist.cluster_by_store_category(ful.allocations(_inputs(spark, data_dir), carry=[]))
    return picklist.label_totes(allocs).select("line_id", "tote_no", "tote_count", "tote_label")


def build_tote_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each allocation's printed tote code."""
    allocs = ful.allocations(_inputs(spark, data_dir), carry=[])
    return picklist.build_tote_code(allocs).select("line_id", "tote_no", "tote_code")


PICK_LIST_COLUMNS = ["line_id", "tote_no", "work_date", "store_id", "store_name", "route_no",
                     "product_code", "product_name", "barcode", "category", "tote_code", "short_no",
                     "pick_qty", "status", "unit_weight_kg", "unit_volume", "width", "length", "height"]


def build_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pick-list row per line and tote."""
    allocs = ful.allocations(_inputs(spark, data_dir))
    return picklist.build_pick_list(picklist.build_tote_code(allocs)).select(*PICK_LIST_COLUMNS)


def backfill_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-list values filled from the product master and store directory where missing."""
    inp = _inputs(spark, data_dir)
    listed = picklist.build_pick_list(picklist.build_tote_code(ful.allocations(inp)))
    stores = feed_ops.store_directory(ful.cleaned_lines(inp))
    return picklist.backfill_pick_list(listed, stores).select(
        "line_id", "tote_no", "unit_weight_kg", "width", "length", "height", "barcode", "category",
        "bin_loc", "product_name", "store_name")


def number_lines_in_tote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-list rows numbered inside their tote."""
    allocs = picklist.cluster_by_store_category(ful.allocations(_inputs(spark, data_dir)))
    listed = picklist.build_pick_list(picklist.build_tote_code(allocs))
    return picklist.number_lines_in_tote(listed).select("line_id", "tote_no", "tote_code", "no_in_tote")


def prefix_tote_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tote codes with their printed tote ids."""
    coded = picklist.build_tote_code(ful.allocations(_inputs(spark, data_dir), carry=[]))
    return coded.select("line_id", "tote_no", "tote_code", picklist.prefix_tote_id("tote_code").alias("tote_id"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units at each stage of tote splitting."""
    return ful.stage_totals(_inputs(spark, data_dir))


def daily_tote_needs(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Totes, units and net weight per store and day."""
    return picklist.daily_tote_needs(ful.allocations(_inputs(spark, data_dir), profile, carry=[]))


def tote_fill_rates(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Weight and volume fill of every packed tote."""
    p = config.tote_profile(profile)
    return picklist.tote_fill_rates(ful.allocations(_inputs(spark, data_dir), p, carry=[]), p.volume_cap_e7)


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that never reach a tote, counted by day and reason."""
    return ful.rejected_lines_by_reason(ful.rejected_lines(_inputs(spark, data_dir)))


def split_totes(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Packed, labelled totes: one row per line and tote with code, id, label and number."""
    return ful.split_totes(_inputs(spark, data_dir), profile)


def approx_distinct_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and lines per store.

    The count is exact and still scales: lines are first reduced to distinct
    (store, product) pairs with map-side aggregation, then counted per store,
    so no store's product set is ever held in one place.
    """
    lines = feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir)) \
        .filter(F.col("product_code").isNotNull())
    pairs = lines.groupBy("store_id", "product_code").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_products"),
                 F.sum("_n").cast("bigint").alias("lines")))


# ---------------------------------------------------------------- receipts

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_payloads")


def _planned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "planned_picks")


SHRED_COLUMNS = ["payload_id", "position", *[n for _, n in schemas.RECEIPT_DETAIL_KEYS], "pick_qty"]


def shred_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per received item of every parsable payload."""
    return rc.shred_receipts(rc.parse_payloads(_payloads(spark, data_dir))).select(*SHRED_COLUMNS)


def normalize_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received items with padded batch, receipt date, trimmed keys and typed quantity."""
    return syn.normalized_receipts(_payloads(spark, data_dir)).select(
        "payload_id", "position", "receipt_date", "payload_date", "batch_no", "product_code",
        "store_id", "received_qty", "qty_ok")


def stamp_prior_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned lines with 'QtyOld n' written into blank notes of matched lines."""
    matched = syn.matched_planned(_planned(spark, data_dir), syn.normalized_receipts(_payloads(spark, data_dir)))
    return rc.stamp_prior_qty(matched).select("line_id", "pick_qty", "size_note")


def overwrite_received_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned lines with every matched line set to the received quantity."""
    matched = syn.matched_planned(_planned(spark, data_dir), syn.normalized_receipts(_payloads(spark, data_dir)))
    return rc.overwrite_received_qty(matched).select("line_id", F.col("pick_qty").cast("int"))


def reconcile_received_qty(spark: SparkSession, data_dir: str, zero_through: int | None = 3) -> DataFrame:
    """Planned lines after ranked reconciliation, with each matched line's rank."""
    ranked = rc.rank_planned(_planned(spark, data_dir))
    matched = syn.matched_planned(ranked, syn.normalized_receipts(_payloads(spark, data_dir)))
    return rc.reconcile_received_qty(matched, zero_through).select(
        "line_id", "pick_qty", F.col("match_rank").cast("int"))


def receipt_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned against received quantity per matched receipt key."""
    winners = rc.winning_receipts(syn.normalized_receipts(_payloads(spark, data_dir)))
    return rc.receipt_shortfall(_planned(spark, data_dir), winners)


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt keys without planned lines and planned keys without receipts."""
    return rc.unmatched_receipts(syn.normalized_receipts(_payloads(spark, data_dir)), _planned(spark, data_dir))


def unparsable_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received items whose quantity is not a whole number."""
    receipts = syn.normalized_receipts(_payloads(spark, data_dir))
    return rc.unparsable_receipts(receipts, rc.winning_receipts(receipts))


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt keys reported more than once."""
    return rc.duplicate_receipts(syn.normalized_receipts(_payloads(spark, data_dir)))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of payloads with byte-identical bodies."""
    return rc.resent_payloads(_payloads(spark, data_dir))


def sync_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned lines after the prior-quantity stamp and ranked reconciliation."""
    return syn.sync_receipts(_planned(spark, data_dir), syn.normalized_receipts(_payloads(spark, data_dir)))


# ---------------------------------------------------------------- archive reports

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pick_history")


def filter_trailing_days(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                         days: int = 7) -> DataFrame:
    """Archive rows of the trailing days up to ``as_of`` and any later date."""
    rows = reports.filter_trailing_days(_history(spark, data_dir), as_of, days)
    return rows.select("line_id", F.col("work_day").alias("work_date"), "tote_id", "store_id",
                       "product_code", "pick_qty")


def tote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, weight and volume per archived tote."""
    return reports.tote_totals(_history(spark, data_dir))


def attach_delivery_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived store's delivery mode and route count."""
    return reports.archived_store_modes(_history(spark, data_dir), _routes(spark, data_dir))


def gross_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived tote's gross weight."""
    totes = reports.gross_weight(reports.tote_totals(_history(spark, data_dir)))
    return totes.select(*reports.TOTE_KEYS, "gross_kg")


def classify_tote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived tote's delivery mode and type."""
    totes = man.classified_totes(_history(spark, data_dir), _routes(spark, data_dir))
    return totes.select(*reports.TOTE_KEYS, "delivery_mode", "tote_type")


def format_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived tote's printed manifest fields."""
    totes = man.classified_totes(_history(spark, data_dir), _routes(spark, data_dir))
    return reports.format_manifest(totes).select(
        "tote_id", "tote_label", "store_name", "work_date", "route", "store", "weight", "volume")


def tote_manifest(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The formatted tote report of the trailing week."""
    return man.tote_manifest(_history(spark, data_dir), _routes(spark, data_dir), as_of)


def delivery_crosstab(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Trailing-week tote counts by delivery mode and type."""
    return man.delivery_crosstab(_history(spark, data_dir), _routes(spark, data_dir), as_of)


def add_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery crosstab with row totals and a grand-total row."""
    return reports.add_margins(delivery_crosstab(spark, data_dir))


def format_summary(spark: SparkSession, data_dir: str, blank_zero: bool = True) -> DataFrame:
    """The delivery summary as display text."""
    return reports.format_summary(add_margins(spark, data_dir), blank_zero)


def delivery_report(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The delivery summary table as a dashboard shows it."""
    return man.delivery_report(_history(spark, data_dir), _routes(spark, data_dir), as_of)


def dedupe_pick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive row per line id with its copy count."""
    rows = reports.dedupe_pick_history(_history(spark, data_dir))
    return rows.select("line_id", "work_date", "tote_id", "store_id", "product_code", "pick_qty",
                       "modified_at", "copies")


def daily_weight_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totes, units and gross weight per day and delivery mode."""
    return man.daily_weight_by_mode(_history(spark, data_dir), _routes(spark, data_dir))


def approx_tote_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile gross tote weight per delivery mode."""
    return man.tote_weight_quantiles(_history(spark, data_dir), _routes(spark, data_dir))


def export_delivery_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the crosstab as JSON Lines (NULLs kept) to ``out_path`` and return the records read back."""
    writers.export_json(delivery_crosstab(spark, data_dir), out_path)
    schema = "delivery_mode string, small bigint, large bigint, full_case bigint, outside bigint"
    return spark.read.schema(schema).json(out_path)


# ---------------------------------------------------------------- archive writes

ARCHIVE_COLUMNS = ["line_id", "work_date", "tote_id", "product_code", "store_id", "pick_qty"]
DAY_TABLE_DDL = ("line_id bigint, tote_id string, store_id string, product_code string, pick_qty int, "
                 "work_date date")


def new_pick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's pick-list rows in archive form: printed tote id, trimmed keys, units in the tote."""
    coded = picklist.build_tote_code(ful.allocations(_inputs(spark, data_dir)))
    return picklist.build_pick_list(coded).select(
        "line_id", "work_date", picklist.prefix_tote_id("tote_code").alias("tote_id"),
        F.rtrim("product_code").alias("product_code"), F.rtrim("store_id").alias("store_id"),
        "pick_qty")


def archive_pick_history(spark: SparkSession, data_dir: str, archive_path: str) -> DataFrame:
    """Append the run's pick list to the archive at ``archive_path`` (see ``writers.lay_out_archive``), then read it back.

    Only rows with a tote id whose (work date, product, tote id) is not yet
    archived are added; existing files are never rewritten.
    """
    writers.append_history(spark, archive_path, new_pick_rows(spark, data_dir), schemas.ARCHIVE_ROWS)
    return writers.read_archive(spark, archive_path, schemas.ARCHIVE_ROWS).drop(writers.ARCHIVE_DAY)


def replace_day_partition(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the run's pick list into the day-partitioned table at ``table_path``.

    Only the work dates present in the new rows are replaced; every other day
    stays as it was. A rerun gives the same table.
    """
    writers.replace_partitions(new_pick_rows(spark, data_dir), table_path, ["work_date"])
    return spark.read.schema(DAY_TABLE_DDL).parquet(table_path).select(
        "line_id", "work_date", "tote_id", "store_id", "product_code", "pick_qty")


def archive_by_day(history: DataFrame) -> DataFrame:
    """Archive rows in the day-partitioned layout: work date as a date (NULL when not a date)."""
    return history.select("line_id", "tote_id", "store_id", "product_code", "pick_qty",
                          F.try_to_date("work_date", "dd/MM/yyyy").alias("work_date"))


# ---------------------------------------------------------------- catalog

def validate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog submission's status and typed price."""
    rows = cat.validate_catalog_rows(read_table(spark, data_dir, "catalog_submissions"))
    return rows.select("request_id", "status", "price_value")


def add_catalog_entries(spark: SparkSession, data_dir: str,
                        now: _dt.datetime = _dt.datetime(2025, 10, 6, 12, 0, 0),
                        default_image: str = config.DEFAULT_CATALOG_IMAGE) -> DataFrame:
    """The catalog after inserting the valid submissions."""
    return cat.append_catalog(read_table(spark, data_dir, "catalog_entries"),
                              read_table(spark, data_dir, "catalog_submissions"), now, default_image)


def list_catalog(spark: SparkSession, data_dir: str,
                 placeholder_image: str = config.PLACEHOLDER_CATALOG_IMAGE) -> DataFrame:
    """All catalog items as the listing shows them, newest first."""
    return cat.list_catalog(read_table(spark, data_dir, "catalog_entries"), placeholder_image)


# ---------------------------------------------------------------- further reports

def stage_totals_by_day(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Units per work date after cleaning, after the packable check, and packed."""
    inp = _inputs(spark, data_dir)
    lines = ful.enriched_lines(inp, profile)
    return picklist.stage_totals_by_day(lines, ful.allocations(inp, profile, carry=[]))


def store_tote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived totes and units per store and day with a trailing 7-day average of totes."""
    return reports.store_tote_trend(reports.whole_totes(reports.tote_totals(_history(spark, data_dir))))


def empty_first_totes(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Packing groups whose first tote stayed empty (their first unit did not fit an empty tote)."""
    return picklist.empty_first_totes(ful.allocations(_inputs(spark, data_dir), profile, carry=[]))


def pick_walk_length(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Lines, distinct walk locations and zones per packed tote, to compare pick effort."""
    return picklist.pick_walk_length(ful.allocations(_inputs(spark, data_dir), profile, carry=[]))


def oversize_by_product(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Lines, units and totes per product and week whose units are packed alone."""
    inp = _inputs(spark, data_dir)
    packable = ful.packable_lines(inp, profile)
    flagged = packing.oversize_units(packable, profile).join(
        packable.select("line_id", "product_code", "work_date"), "line_id")
    return picklist.oversize_by_product(flagged, ful.allocations(inp, profile, carry=[]))


def tote_weight_outliers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Archived totes far from the average gross weight of their store and tote type."""
    totes = reports.whole_totes(reports.tote_totals(_history(spark, data_dir)))
    typed = reports.classify_tote(reports.attach_delivery_mode(totes, _routes(spark, data_dir)))
    return reports.tote_weight_outliers(reports.gross_weight(typed), factor)


def trace_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered, received and packed per day, store and product, and where they were lost."""
    lines = feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir))
    return tracing.trace_order_fulfilment(lines, syn.normalized_receipts(_payloads(spark, data_dir)), _history(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's deliveries per week: units ordered, received and missing by cause, and the fill rate."""
    return tracing.supplier_scorecard(rc.shred_receipts(rc.parse_payloads(_payloads(spark, data_dir))))


def propose_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit weights, taken from the feed, for products whose master weight is missing or implausible."""
    lines = feed_ops.clean_feed(_feed(spark, data_dir), _routes(spark, data_dir))
    return master.propose_product_weights(read_table(spark, data_dir, "products"), lines)


def co_picked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each two products share a tote, against chance."""
    return slotting.co_picked_products(_history(spark, data_dir))


def forecast_store_totes(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_FORECAST_DAY) -> DataFrame:
    """Expected totes per store on each of the seven days after ``as_of``."""
    return forecast.forecast_store_totes(_history(spark, data_dir), as_of)


def store_category_fill_trend(spark: SparkSession, data_dir: str, profile: str = "1") -> DataFrame:
    """Average weight and volume fill of packed totes per store, category and week."""
    return picklist.fill_trend(tote_fill_rates(spark, data_dir, profile))
