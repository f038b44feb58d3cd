"""Quality selection by importance resampling with hashed n-gram models.

Words and word pairs are hashed into buckets. A generative model of target text and one of raw text give every document an
importance weight: its probability as target text over its probability as raw text. Gumbel top-k then draws
documents without replacement in proportion to their weights.

Raw text is a mixture of kinds (sound prose, junk, abuse, ...), so its model is a mixture too, with one bucket
distribution per group of the labelled rows, the target being one of them. Weights are thereby bounded: all documents of the
target's kind weigh about the same whatever their length, and others close to nothing. The number drawn
is the number of documents in the whole corpus that are more likely target text than not.

A group's probability of a bucket departs from the target's only where the numbers of documents that have it differ clearly;
elsewhere the two are tied, which keeps chance differences from adding up over long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .hashing import LOWER_CASED, Texts, in_parts, mixed, spans
from .storage import stored, uniform

BUCKETS = 1 << 20
# At most this many labelled rows train the models; their ids and groups are copied to every executor.
MAX_LABELLED = 200_000
CLEAR_DIFFERENCE = 6.0
# A group departs from the target only by a factor of at least three, so that many small differences cannot add up.
LEAST_LOG_RATIO = 1.1
# Rarer buckets tell little, and too many of them would catch other words with the same hash.
LEAST_DOCUMENT_SHARE = 0.03
FINEST = 1000.0
REPEATED = np.uint64(1)


@dataclass
class Models:
    """Per group other than the target: its share relative to the target's, and log ratios by bucket."""

    target_share: float
    log_share: np.ndarray
    log_ratio: np.ndarray

    def log_weights(self, sums: np.ndarray) -> np.ndarray:
        """Log importance weights from each text's summed log ratios (texts x groups)."""
        odds = np.logaddexp.reduce(np.concatenate(
            (np.zeros((len(sums), 1)), sums + self.log_share), axis=1), axis=1)
        return -odds - np.log(self.target_share)


def buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text it stands in. All pairs of equal words share one."""
    words = spans(texts, code=LOWER_CASED)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = text[1:] == text[:-1]
    following = mixed(words.hash[:-1] * np.uint64(3) + words.hash[1:])
    following = np.where(words.hash[:-1] == words.hash[1:], REPEATED, following)[inside]
    both = np.concatenate((words.hash, following)) & np.uint64(BUCKETS - 1)
    return both.astype(np.int64), np.concatenate((text, text[1:][inside]))


def count_buckets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(label_group, bucket, n, n_docs): n-grams and documents per group and bucket; bucket -1 holds a group's totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, texts in in_parts(batch):
                bucket, text = buckets(texts)
                group = rows["label_group"].to_numpy()
                for g in np.unique(group):
                    own = counts.setdefault(int(g), np.zeros((2, BUCKETS + 1), np.int64))
                    mine, of = bucket[group[text] == g], text[group[text] == g]
                    own[0, :BUCKETS] += np.bincount(mine, minlength=BUCKETS)
                    own[1, :BUCKETS] += np.bincount(np.unique(of * BUCKETS + mine) % BUCKETS, minlength=BUCKETS)
                    own[:, BUCKETS] += len(mine), np.sum(group == g)
        for g, own in counts.items():
            used = np.flatnonzero(own.any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), g, np.int32)), pa.array(np.where(used == BUCKETS, -1, used).astype(np.int32)),
                 pa.array(own[0, used]), pa.array(own[1, used])], ["label_group", "bucket", "n", "n_docs"])

    return (docs.join(F.broadcast(labelled), "_id").select("label_group", "text")
            .mapInArrow(run, "label_group int, bucket int, n long, n_docs long")
            .groupBy("label_group", "bucket").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def fit(counts: DataFrame, target: int) -> Models:
    """Models from stored bucket counts; without target documents, all documents weigh the same.

    Only buckets in which a group clearly differs from the target reach the session's own process.
    """
    totals = {r.label_group: r for r in counts.filter("bucket = -1").collect()}
    others = sorted(g for g in totals if g != target)
    if target not in totals or not others:
        return Models(1.0, np.zeros(0), np.zeros((BUCKETS, 0), np.float32))

    def of(group: int, column: str) -> Column:
        return F.sum(F.when(F.col("label_group") == group, F.col(column)).otherwise(0)).alias(f"{column}_{group}")

    def log_share(group: int) -> Column:
        return F.log((F.col(f"n_{group}") + 0.5) / F.lit(totals[group].n + 0.5 * BUCKETS))

    ratios = {}
    for g in others:
        share = totals[g].n_docs / (totals[g].n_docs + totals[target].n_docs)
        expected = (F.col(f"n_docs_{g}") + F.col(f"n_docs_{target}")) * share
        common = F.greatest(*[F.col(f"n_docs_{x}") / F.lit(totals[x].n_docs) for x in (g, target)])
        clear = (common >= LEAST_DOCUMENT_SHARE) & (
            F.abs(F.col(f"n_docs_{g}") - expected) > CLEAR_DIFFERENCE * F.sqrt(expected + 1))
        ratios[f"ratio_{g}"] = F.when(clear & (F.abs(log_share(g) - log_share(target)) > LEAST_LOG_RATIO),
                                      log_share(g) - log_share(target)).otherwise(0.0)
    telling = (counts.filter("bucket >= 0").groupBy("bucket")
               .agg(*[of(g, column) for g in totals for column in ("n", "n_docs")])
               .select("bucket", *[ratio.alias(name) for name, ratio in ratios.items()])
               .filter(" OR ".join(f"{name} != 0" for name in ratios)).toArrow())
    log_ratio = np.zeros((BUCKETS, len(others)), np.float32)
    for at, name in enumerate(ratios):
        log_ratio[telling["bucket"].to_numpy(), at] = telling[name].to_numpy()
    share = np.array([totals[g].n_docs / totals[target].n_docs for g in others])
    return Models(totals[target].n_docs / sum(t.n_docs for t in totals.values()), np.log(share), log_ratio)


def with_log_weight(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` (any columns, and ``text``) plus ``log_weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for rows, texts in in_parts(batch):
                bucket, text = buckets(texts)
                sums = np.stack([np.bincount(text, own.log_ratio[bucket, g], len(rows))
                                 for g in range(own.log_ratio.shape[1])] or [np.zeros(len(rows))], axis=1)
                weights = own.log_weights(sums[:, :own.log_ratio.shape[1]])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(weights)],
                                                 [*rows.schema.names, "log_weight"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("log_weight", DoubleType())]))


def drawing_key(seed: int) -> Column:
    """Log weight plus Gumbel noise that depends on the document alone."""
    return F.col("log_weight") - F.log(-F.log(uniform("_id", "_hash", seed=seed)))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, without sorting all rows in one place."""
    if k <= 0:
        return float("inf")
    bins = keys.withColumn("_bin", F.floor(F.greatest("key", F.lit(-1000.0)) * FINEST))
    above = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    last = (bins.groupBy("_bin").agg(F.count("*").alias("n"))
            .withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0)))
            .filter((F.col("above") < k) & (F.col("above") + F.col("n") >= k)).first())
    if last is None:
        return float("-inf")
    row = F.row_number().over(Window.orderBy(F.desc("key")))
    return (bins.filter(F.col("_bin") == last["_bin"]).select("key", row.alias("row"))
            .filter(F.col("row") == k - last["above"]).first())["key"]


def resample(docs: DataFrame, labels: DataFrame, group: Column | str, target: int, id_col: str = "doc_id",
             text_col: str = "text", seed: int = 23) -> DataFrame:
    """The documents drawn, in their own columns, plus ``log_weight`` and ``draw_key``.

    ``labels`` has ``id_col`` and whatever ``group`` (an integer expression) needs; ``target`` is the group to aim
    at. Rows without an id or group train nothing. Null and empty texts weigh as the target does. Rows that
    repeat id and text are drawn or left together. Columns of ``docs`` may have any names.
    """
    group = F.expr(group) if isinstance(group, str) else group
    labelled = (labels.select(F.col(id_col).alias("_id"), group.cast("int").alias("label_group")).dropna()
                .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id")).limit(MAX_LABELLED))
    named = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    counts = stored(count_buckets(named.select("_id", "text"), stored(labelled, "labelled")), "buckets")
    models = fit(counts, target)
    narrow = named.select("_id", F.xxhash64("text").alias("_hash"), "text")
    drawn = stored(with_log_weight(narrow, models).select("log_weight", drawing_key(seed).alias("key")), "weights")
    likely = drawn.filter(F.exp("log_weight") * models.target_share >= 0.5).count()
    least = kth_largest(drawn, likely)
    return (with_log_weight(named.withColumn("_hash", F.xxhash64("text")), models)
            .withColumn("draw_key", drawing_key(seed)).filter(F.col("draw_key") >= least)
            .select("_doc.*", F.col("log_weight"), F.col("draw_key")))
