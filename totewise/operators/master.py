"""Master-data maintenance and enrichment of cleaned lines.

The masters (products, slots, pick locations) are fixed-size tables keyed by
product or slot. Each is reduced to one row per trailing-blank-free key and
stored before it meets the lines, so joins never multiply lines, and adaptive
execution can broadcast a small lookup or split the lines of a much-picked
product over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from totewise import config
from totewise.config import ToteProfile, tote_profile
from totewise.functions import integer_text, rtrim_blanks
from totewise.session import stored

PRODUCT_FIELDS = ["weight_g", "width", "length", "height", "barcode", "category",
                  "qty_small", "qty_large", "default_bin", "product_name"]


def product_lookup(products: DataFrame) -> DataFrame:
    """One products row per code without trailing blanks (the smallest stored code wins)."""
    keyed = products.select(rtrim_blanks("product_code").alias("_code"),
                            F.struct("product_code", *PRODUCT_FIELDS).alias("_p"))
    return (keyed.groupBy("_code").agg(F.min("_p").alias("_p"))
            .select(F.col("_code").alias("_pcode"),
                    *[F.col(f"_p.{c}").alias(f"m_{c}") for c in PRODUCT_FIELDS]))


def register_new_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """The product master after adding codes the cleaned feed names but the master lacks.

    Existing rows are unchanged (``is_new`` false). Each new code takes its name
    and feed weight from its line with the smallest line id; ``po_group`` is 0
    and the packing fields are NULL, so its lines are later rejected for lack
    of a category. Rerunning on the same feed adds nothing.
    """
    known = products.select(rtrim_blanks("product_code").alias("_code")).distinct()
    first = (lines.filter(F.col("product_code").isNotNull())
             .groupBy("product_code")
             .agg(F.min(F.struct("line_id", "product_name", "feed_weight_g")).alias("_f")))
    new = (first.join(known, first["product_code"] == known["_code"], "left_anti")
           .select("product_code",
                   F.col("_f.product_name").alias("product_name"),
                   F.col("_f.feed_weight_g").alias("weight_g"),
                   F.lit(None).cast("string").alias("barcode"),
                   F.lit(None).cast("string").alias("category"),
                   F.lit(None).cast("int").alias("qty_small"),
                   F.lit(0).alias("po_group"),
                   F.lit(True).alias("is_new")))
    old = products.select("product_code", "product_name", "weight_g", "barcode", "category",
                          "qty_small", "po_group", F.lit(False).alias("is_new"))
    return old.unionByName(new)


def new_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Only the rows that ``register_new_products`` would insert, in master layout."""
    return (register_new_products(products, lines).filter("is_new")
            .select("product_code", "product_name", "weight_g",
                    F.lit(None).cast("decimal(18,2)").alias("width"),
                    F.lit(None).cast("decimal(18,2)").alias("length"),
                    F.lit(None).cast("decimal(18,2)").alias("height"),
                    "barcode", "qty_small", F.lit(None).cast("int").alias("qty_large"),
                    "category", F.lit(None).cast("string").alias("default_bin"), "po_group",
                    F.lit(None).cast("timestamp_ntz").alias("updated_at")))


def assign_slot_products(slots: DataFrame, data_rows: DataFrame) -> DataFrame:
    """Slots with their product taken from the feed rows naming them.

    A slot matches data rows whose column 8 equals it (both without trailing
    blanks) and takes column 9 of the matching row with the highest line id,
    even when that is NULL. Unmatched slots keep their product; none are added.
    """
    latest = (data_rows
              .select(rtrim_blanks("col8").alias("_slot"), "line_id",
                      rtrim_blanks("col9").alias("_code"))
              .filter(F.col("_slot").isNotNull())
              .groupBy("_slot").agg(F.max(F.struct("line_id", "_code")).alias("_last")))
    joined = slots.join(latest, rtrim_blanks(slots["slot"]) == latest["_slot"], "left")
    return joined.select(
        "slot",
        F.when(F.col("_slot").isNotNull(), F.col("_last._code")).otherwise(F.col("product_code"))
        .alias("product_code"),
        "aisle")


def enrich_from_master(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Overwrite weight, dimensions, barcode and category from the product master.

    Matched lines take the master's values even when NULL; unmatched lines keep
    the feed's weight and dimensions. The feed's own dimensions stay in
    ``feed_width``/``feed_length``/``feed_height`` and ``matched`` records the
    lookup, so later steps can backfill or report.
    """
    lookup = stored(product_lookup(products), "products")
    return with_master_values(lines.join(lookup, lines["product_code"] == lookup["_pcode"], "left"))


def with_master_values(joined: DataFrame) -> DataFrame:
    """The columns of ``enrich_from_master`` for lines already joined to ``product_lookup`` rows."""
    matched = F.col("_pcode").isNotNull()

    def pick(master: str, feed: Column | None) -> Column:
        fallback = feed if feed is not None else F.lit(None)
        return F.when(matched, F.col(f"m_{master}")).otherwise(fallback)

    # One step for all columns: every step analyses the whole plan again.
    out = joined.withColumns({
        "matched": matched,
        "feed_width": F.col("width"), "feed_length": F.col("length"), "feed_height": F.col("height"),
        "weight_g": pick("weight_g", F.col("feed_weight_g")).cast(DecimalType(18, 3)),
        "width": pick("width", F.col("width")), "length": pick("length", F.col("length")),
        "height": pick("height", F.col("height")),
        "barcode": pick("barcode", None).cast("string"), "category": pick("category", None).cast("string"),
        "qty_small": pick("qty_small", None).cast("int"), "qty_large": pick("qty_large", None).cast("int"),
        "master_bin": pick("default_bin", None).cast("string"), "master_name": pick("product_name", None).cast("string")})
    return out.drop(*[f"m_{c}" for c in PRODUCT_FIELDS], "_pcode")


def location_lookup(pick_locations: DataFrame) -> DataFrame:
    """Per product code: smallest location (NULL read as '1'), its smallest zone, row count."""
    loc = F.coalesce(rtrim_blanks("loc"), F.lit("1"))
    return (pick_locations
            .select(rtrim_blanks("product_code").alias("_lcode"), loc.alias("_loc"), "zone")
            .groupBy("_lcode")
            .agg(F.min(F.struct("_loc", F.col("zone").isNull().alias("_nz"), "zone")).alias("_best"),
                 F.count(F.lit(1)).alias("n_locations")))


def attach_pick_location(lines: DataFrame, pick_locations: DataFrame) -> DataFrame:
    """Add walk position ``loc`` and ``zone``; defaults '1' and 999 without a location."""
    lookup = stored(location_lookup(pick_locations), "locations")
    return with_walk_position(lines.join(lookup, lines["product_code"] == lookup["_lcode"], "left"))


def with_walk_position(joined: DataFrame) -> DataFrame:
    """The columns of ``attach_pick_location`` for lines already joined to ``location_lookup`` rows."""
    return joined.withColumns({
        "loc": F.coalesce(F.col("_best._loc"), F.lit("1")),
        "zone": F.coalesce(F.col("_best.zone"), F.lit(999)),
        "n_locations": F.coalesce(F.col("n_locations"), F.lit(0)).cast("bigint")}).drop("_lcode", "_best")


# Master rows (a few hundred bytes each) that every task may hold.
BROADCAST_ROWS = 50_000


def item_lookup(products: DataFrame, pick_locations: DataFrame) -> DataFrame:
    """One row per product code (``_item``) with its master values and its walk position.

    Up to ``BROADCAST_ROWS`` master rows, the lookup is broadcast. A larger one is stored: a chain of two joins on the product code
    would share one shuffle, which keeps adaptive execution from splitting a hot product; one join on a stored table does not.
    """
    master, location = product_lookup(products), location_lookup(pick_locations)
    both = (master.join(location, master["_pcode"] == location["_lcode"], "full")
            .withColumn("_item", F.coalesce("_pcode", "_lcode")).filter(F.col("_item").isNotNull()))
    rows = products.select(F.lit(1)).unionAll(pick_locations.select(F.lit(1))).limit(BROADCAST_ROWS + 1).count()
    return F.broadcast(both) if rows <= BROADCAST_ROWS else stored(both, "items")


def attach_item(lines: DataFrame, items: DataFrame) -> DataFrame:
    """``enrich_from_master`` and ``attach_pick_location`` in one join with ``item_lookup`` rows."""
    joined = lines.join(items, lines["product_code"] == items["_item"], "left").drop("_item")
    return with_walk_position(with_master_values(joined))


def derive_unit_load(lines: DataFrame, profile: str | ToteProfile = "1") -> DataFrame:
    """Add integer unit loads: ``weight_g`` in whole grams and ``volume_e7`` in 1e-7 units.

    Unit volume is the profile's volume cap over the units that fill a tote
    (NULL count is 1, zero count or no master row gives NULL), rounded half up
    to 7 places, so integer arithmetic in packing is exact.
    """
    p = tote_profile(profile)
    count = F.coalesce(F.col(p.units_column), F.lit(1))
    volume = F.round(F.lit(p.volume_cap_e7).cast("decimal(20,0)") / count, 0)
    return lines.withColumns({
        "unit_weight_g": F.round(F.col("weight_g"), 0).cast("bigint"),
        "volume_e7": F.when(F.col("matched") & (count != 0), volume.cast("bigint"))})


def packable_status() -> Column:
    """First failing check of a line, or 'packable'."""
    return (F.when(~(F.coalesce(F.col("qty"), F.lit(0)) > 0), F.lit("no_quantity"))
            .when(~(F.coalesce(F.col("volume_e7"), F.lit(0)) > 0), F.lit("no_volume"))
            .when(F.col("category").isNull(), F.lit("no_category"))
            .when(F.col("store_no").isNull(), F.lit("bad_store"))
            .when(F.col("product_code").isNull() | F.col("line_no").isNull(), F.lit("no_product"))
            .when(F.col("unit_weight_g") < 0, F.lit("negative_weight"))
            .otherwise(F.lit("packable")))


def split_packable_lines(lines: DataFrame) -> DataFrame:
    """Add ``qty`` (whole units), ``store_no`` and ``status``: 'packable' or the rejection reason.

    Filter on ``status`` for the packable and the rejected side; the reasons are
    checked in a fixed order and the first failure wins.
    """
    store = F.col("store_id")
    typed = lines.withColumns({"qty": F.col("pick_qty").try_cast("int"),
                               "store_no": F.when(integer_text(store), F.trim(store).try_cast("int"))})
    return typed.withColumn("status", packable_status())


def products_missing_load_data(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products whose master data cannot pack normally, with the cleaned lines they affect."""
    flagged = products.select(
        "product_code",
        (F.col("weight_g").isNull() | (F.col("weight_g") < 0)).alias("bad_weight"),
        F.coalesce(F.col("weight_g") > 22000, F.lit(False)).alias("oversize"),
        F.coalesce(F.col("qty_small") == 0, F.lit(False)).alias("bad_qty_small"),
        F.col("category").isNull().alias("no_category"),
    ).filter("bad_weight or oversize or bad_qty_small or no_category")
    counts = lines.groupBy(F.col("product_code").alias("_code")).agg(F.count(F.lit(1)).alias("lines"))
    joined = flagged.join(counts, rtrim_blanks(flagged["product_code"]) == counts["_code"], "left")
    return joined.select("product_code", "bad_weight", "oversize", "bad_qty_small", "no_category",
                         F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))


def unknown_products_in_feed(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned lines and units per product code that the master does not know."""
    known = products.select(rtrim_blanks("product_code").alias("_code")).distinct()
    per_code = (lines.filter(F.col("product_code").isNotNull())
                .groupBy("product_code")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("pick_qty").cast("decimal(28,2)").alias("units"),
                     F.min("line_id").alias("first_line_id")))
    return per_code.join(known, per_code["product_code"] == known["_code"], "left_anti")


def propose_product_weights(products: DataFrame, lines: DataFrame, cap_g: int = config.WEIGHT_CAP_G) -> DataFrame:
    """A unit weight for each product whose master weight is missing, not positive or over a tote's cap.

    It is the weight that most of the product's cleaned lines carry, the smaller one on a tie, and NULL without lines that carry one.
    Lines are first counted per (product, weight), which spreads and shrinks a hot product before its weights are compared.
    """
    weight = F.col("weight_g")
    doubtful = products.filter(weight.isNull() | (weight <= 0) | (weight > cap_g)).select(
        "product_code", weight.alias("master_weight_g"), rtrim_blanks("product_code").alias("_code"))
    counts = (lines.filter(F.col("feed_weight_g") > 0).withColumn("_line_code", rtrim_blanks("product_code"))
              .groupBy("_line_code", "feed_weight_g").agg(F.count(F.lit(1)).alias("n")))
    commonest = F.max(F.struct("n", (-F.col("feed_weight_g")).alias("_less")))
    found = counts.groupBy("_line_code").agg(F.sum("n").alias("lines"), commonest.alias("_best"))
    return doubtful.join(found, F.col("_code") == F.col("_line_code"), "left").select(
        "product_code", "master_weight_g", (-F.col("_best._less")).cast(DecimalType(18, 3)).alias("proposed_weight_g"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), F.coalesce("_best.n", F.lit(0)).cast("bigint").alias("agreeing_lines"))
