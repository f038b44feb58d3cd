"""Which products go into totes together, to store them in neighbouring slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from totewise.functions import rtrim_blanks
from totewise.session import stored

ARCHIVED_TOTE = ["tote_id", "work_date", "store_id"]

# Products of one tote that meet in one place. A tote with more is cut into blocks, and each two blocks meet on their own.
PRODUCTS_PER_BLOCK = 500


def tote_products(history: DataFrame) -> DataFrame:
    """Distinct (tote, product code) of the archive. A tote has an id; its date and store may be NULL."""
    return (history.select(*ARCHIVED_TOTE, rtrim_blanks("product_code").alias("product"))
            .filter(F.col("tote_id").isNotNull() & F.col("product").isNotNull()).distinct())


def co_picked_products(history: DataFrame, block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Per pair of products that share a tote: totes with both and with each, and the lift over chance.

    Lines, units and repeated rows of a product in one tote count once. ``lift`` is 1 when two products meet as often as chance
    alone would have it.

    Pairs are built inside a tote, so a tote with very many products would keep one task busy. Its products are dealt into blocks of
    about ``block``; the join key holds a pair of blocks, so that the tote's pairs are built by many tasks and each once.
    """
    items = stored(tote_products(history), "tote-products")
    sizes = items.groupBy(*ARCHIVED_TOTE).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    named = sizes.select(*[F.col(c).alias(f"s_{c}") for c in ARCHIVED_TOTE], "blocks")
    dealt = (items.join(named, [F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in ARCHIVED_TOTE])
             .select(*ARCHIVED_TOTE, "product", "blocks",
                     F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int").alias("own")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select(*[F.col(c).alias(f"a_{c}") for c in ARCHIVED_TOTE], F.col("product").alias("product_a"),
                         F.col("own").alias("a_own"), every_block.alias("a_other"))
    second = dealt.select(*[F.col(c).alias(f"b_{c}") for c in ARCHIVED_TOTE], F.col("product").alias("product_b"),
                          F.col("own").alias("b_own"), every_block.alias("b_other"))
    together = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in ARCHIVED_TOTE]
    pairs = (first.join(second, together + [F.col("a_own") == F.col("b_other"), F.col("a_other") == F.col("b_own"),
                                            F.col("product_a") < F.col("product_b")])
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("totes_both")))
    per_product = items.groupBy("product").agg(F.count(F.lit(1)).alias("totes"))
    totes = sizes.agg(F.count(F.lit(1)).alias("n_totes"))
    chance = F.col("totes_a").cast("double") * F.col("totes_b")
    return (pairs.join(per_product.select(F.col("product").alias("product_a"), F.col("totes").alias("totes_a")), "product_a")
            .join(per_product.select(F.col("product").alias("product_b"), F.col("totes").alias("totes_b")), "product_b")
            .join(F.broadcast(totes))  # one row
            .select("product_a", "product_b", "totes_both", "totes_a", "totes_b",
                    (F.col("totes_both").cast("double") * F.col("n_totes") / chance).alias("lift")))
