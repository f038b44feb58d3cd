"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget. A budget of 1.4 times the source's size means one complete epoch
(each document once) and a weighted sample without replacement worth 0.4 sizes. The sample takes
documents in ascending order of an exponential key, ``-ln(u) / quality``, until their prefix sum
reaches the budget.

The prefix sums never put a whole source into one task: keys fall into logarithmic bins, sizes are
summed per (source, bin), and only the bin in which a budget ends is sorted row by row.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored, uniform

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BINS_PER_OCTAVE = 256
SOURCE = ["_no_source", "_source"]


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Words over words plus symbols, a document's sampling weight; at least 0.01, also without any words."""
    words = word_count(text)
    symbols = F.regexp_count(text, F.lit(SYMBOL))
    return F.greatest(F.lit(0.01), F.coalesce(F.try_divide(words, words + symbols), F.lit(0.0)))


def with_draw(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` plus its source key, ``_size`` in words, exponential key and key bin."""
    key = -F.log(uniform(id_col, text_col, seed=seed)) / F.col("_quality")
    return (
        docs.withColumns({
            "_no_source": F.col(source_col).isNull(),
            "_source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
            "_size": word_count(F.col(text_col)),
            "_quality": prose_quality(F.col(text_col))})
        .withColumn("_key", key)
        .withColumn("_bin", F.floor(F.log2("_key") * BINS_PER_OCTAVE)))


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Word budget per source: ``sizes`` (source key, ``source_size``) plus ``target``.

    Sources in order of their names (null last) take ``weights`` in turn, and share ``share`` times all
    words by weight. A budget stops at ``max_epochs`` sizes; what is left over goes to the others
    by weight, until none is above its limit. Sorted by limit over weight, the limited sources come first, so
    the common level of the others follows from running sums. Holds one row per source.
    """
    names = Window.orderBy(*SOURCE)
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), *SOURCE)
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    turn = (F.row_number().over(names) - 1) % len(weights)
    total = F.sum("source_size").over(everything) * share
    rest = total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rest_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = ((F.first("_total").over(everything)
              - F.sum(F.when(F.col("_limited"), F.col("_limit")).otherwise(0.0)).over(everything))
             / F.sum(F.when(F.col("_limited"), 0.0).otherwise(F.col("_weight"))).over(everything))
    return (
        sizes
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_total", total)
        .withColumn("_limited", F.col("_limit") * rest_weight <= rest * F.col("_weight"))
        .withColumn("target", F.when(F.col("_limited"), F.col("_limit")).otherwise(level * F.col("_weight")))
        .select(*SOURCE, "source_size", "target"))


def sample_ends(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: complete ``_epochs``, and the bin and key at which its sample ends."""
    budgets = (targets
               .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
               .withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size")))
    running = Window.partitionBy(*SOURCE).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    end_bins = (rows.groupBy(*SOURCE, "_bin").agg(F.sum("_size").alias("_bin_size"))
                .withColumn("_before", F.coalesce(F.sum("_bin_size").over(running), F.lit(0)))
                .join(budgets, SOURCE)
                .filter("_before <= _budget AND _before + _bin_size > _budget")
                .select(*SOURCE, F.col("_bin").alias("_end_bin"), "_before", "_budget"))
    inside = Window.partitionBy(*SOURCE).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    end_keys = (rows.join(end_bins, SOURCE).filter("_bin = _end_bin")
                .withColumn("_reached", F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0)))
                .groupBy(*SOURCE, "_end_bin")
                .agg(F.max(F.when(F.expr("_reached + _size / 2 <= _budget"), F.col("_key"))).alias("_end_key")))
    return budgets.join(end_keys, SOURCE, "left")


def times_taken() -> Column:
    """Complete epochs, plus one if the document's key lies before its source's end."""
    sampled = (F.col("_bin") < F.col("_end_bin")) | (
        (F.col("_bin") == F.col("_end_bin")) & (F.col("_key") <= F.col("_end_key")))
    return F.col("_epochs") + F.coalesce(sampled, F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: list[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sizes and draws of all documents, and the plan per source that decides how often each is taken.

    Join both on ``SOURCE`` and apply ``times_taken``. Null or empty texts have size 0. A null source is
    a source of its own. Rows that repeat id and text are taken alike. Equal input gives an equal mix.
    """
    narrow = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                         F.col(source_col).alias("_from"))
    rows = stored(with_draw(narrow, "_id", "_text", "_from", seed)
                  .select("_id", *SOURCE, "_size", "_key", "_bin"), "draws")
    sizes = rows.groupBy(*SOURCE).agg(F.sum("_size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_epochs), "targets")
    return rows, stored(sample_ends(rows, targets), "ends")


def repeat_to_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 17, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, in its own columns."""
    _, plan = mix_sources(docs, id_col, text_col, source_col, seed=seed, **options)
    own = docs.select(F.struct("*").alias("_doc"))
    drawn = with_draw(own.withColumns({"_id": F.col("_doc")[id_col], "_text": F.col("_doc")[text_col],
                                       "_from": F.col("_doc")[source_col]}), "_id", "_text", "_from", seed)
    return (drawn.join(plan, SOURCE)
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), times_taken())))
            .filter("_copy > 0").select("_doc.*"))
