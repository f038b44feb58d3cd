"""Scoring texts with a probabilistic suffix tree over words.

The root of the tree holds each word's smoothed share of the training text. A state below it stands for one to three
preceding words. It exists only if these words are frequent and are followed by some word clearly
more or less often than its parent state (the same words without the first) predicts. A state keeps the words that pass this
test; all others follow at the parent's probability, scaled so that the whole sums to one. A text's score adds
up the log probability of each word in the longest state that ends before it.

Word counts and the tree cover the whole training text and are stored tables that grow with it. Copies of the most frequent
words, and of the states that end in them, are held by the executors up to a fixed size. All others are looked up
by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import LOWER_CASED, Texts, in_parts, mixed, spans
from .storage import stored

END = np.uint64(0x5851F42D4C957F2D)
# So many words, and so many states and entries of the tree, are held by every executor; the rest is joined.
MOST_FREQUENT = 1_000_000
MOST_HELD = 4_000_000
MAX_DEPTH = 3
# Fewest occurrences of a state's words, and of them together with a following word.
LEAST_STATE, LEAST_ENTRY = 32, 8
MARKS = 1 << 27
# Sequences are first counted by a part of their hash: two such parts per token of the training text, up to this many.
MOST_COUNTERS = 1 << 29
KEYS_AT_ONCE = 4_000_000
DIVERGENCE = 20.0
PRIOR = 5.0


@dataclass
class Sorted:
    """Values by 64-bit key. The keys are hashes, so their leading bits tell almost exactly where each one stands."""

    keys: np.ndarray
    values: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Sorted:
        order = np.argsort(keys)
        keys, bits = keys[order], max(1, len(keys).bit_length() - 1)
        shift = np.uint64(64 - bits)
        first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << shift)
        return cls(keys, values[order], np.minimum(first, max(0, len(keys) - 1)).astype(np.int32), shift)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value (0 if not)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = self.first[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind := behind[at[behind] < len(self.keys) - 1]):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        there = self.keys[at] == keys
        return there, np.where(there, self.values[at], 0)


@dataclass
class Tree:
    """Stored tables: counts (word, n), states (context, last, scale) and entries (key, context, word, last, gain).

    ``last`` is the last word of a context, and ``key`` stands for context and word. Scale and gain are in log10 over the root.
    """

    counts: DataFrame
    total: int
    distinct: int
    states: DataFrame
    entries: DataFrame

    @property
    def floor(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


@dataclass
class Held:
    """The part of a tree that executors hold: words with at least ``least_word`` occurrences, and all states and entries whose
    context ends in a word with at least ``least_last``."""

    words: Sorted
    least_word: int
    least_last: int
    states: Sorted
    entries: Sorted
    floor: float

    def root(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / self.floor)

    def gain(self, tokens: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """By how much the longest state's log10 probability of each token exceeds the root's, and which tokens
        follow a word whose states are not held; these gain 0."""
        there, n = self.words.find(contexts[0])
        n = np.where(there, n, self.least_word - 1)
        elsewhere = (contexts[0] != 0) & (n >= LEAST_STATE) & ~(there & (n >= self.least_last))
        gain = np.zeros(len(tokens))
        for context in contexts:
            scale = self.states.find(context)[1]
            listed, value = self.entries.find(extended(context, tokens))
            gain = np.where(listed, value, gain + scale)
        return np.where(elsewhere, 0, gain), elsewhere


def extended(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(3) + token)


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All words, each text followed by one end token, and where each text's tokens start and end."""
    words = spans(texts, code=LOWER_CASED)
    return (np.insert(words.hash, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds)))


def contexts_of(tokens: np.ndarray, bounds: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each depth up to ``depth``, a key for the tokens before each token; 0 where the text has fewer."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = []
    for length in range(1, depth + 1):
        key = np.zeros(len(tokens), np.uint64)
        for back in range(length, 0, -1):
            before = np.roll(tokens, back)
            key = before if back == length else extended(key, before)
        keys.append(np.where(place >= length, key, np.uint64(0)))
    return keys


def count_words(training: DataFrame) -> DataFrame:
    """(word, n) over all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_parts(batch):
                word, n = np.unique(tokens_of(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return training.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def marks(keys: DataFrame) -> np.ndarray:
    """A bit for each of the hashes in the only column of ``keys``; other hashes may share it."""
    rows = (keys.toDF("key").selectExpr(f"key & {MARKS - 1} AS bit")
            .groupBy(F.expr("shiftright(bit, 6)").alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toArrow())
    bits = np.zeros(MARKS // 64, np.uint64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def marks_of_frequent(training: DataFrame, keys_of: Callable[[Texts], np.ndarray], counters: int) -> np.ndarray:
    """A bit for each key that occurs ``LEAST_ENTRY`` times or more; rarer keys may share it.

    Keys are counted by their last bits only, two bytes an occurrence: a count may be too high, but never too low.
    """
    def by_slot(keys: list[np.ndarray]) -> pa.RecordBatch:
        at = np.sort(np.concatenate(keys))
        enough = np.zeros(len(at), bool)
        enough[LEAST_ENTRY:] = at[LEAST_ENTRY:] == at[:-LEAST_ENTRY]
        at = at[~enough]
        slots, first = np.unique(at >> 16, return_index=True)
        ends = pa.array(2 * np.append(first, len(at)), pa.int32())
        parts = pa.Array.from_buffers(pa.binary(), len(slots), [
            None, ends.buffers()[1], pa.py_buffer((at & 0xFFFF).astype("<u2").tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), parts], ["slot", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []
        for batch in batches:
            for _, texts in in_parts(batch):
                keys.append((keys_of(texts) & np.uint64(counters - 1)).astype(np.uint32))
                if sum(map(len, keys)) > KEYS_AT_ONCE:
                    yield by_slot(keys)
                    keys = []
        if keys:
            yield by_slot(keys)

    def frequent(rows: pa.Table) -> pa.Table:
        n = np.bincount(np.frombuffer(b"".join(rows["parts"].to_pylist()), "<u2"), minlength=1 << 16)
        bits = np.packbits(n >= LEAST_ENTRY, bitorder="little").tobytes()
        return pa.table({"slot": rows["slot"][:1], "bits": pa.array([bits], pa.binary())})

    rows = (training.select("text").mapInArrow(run, "slot int, parts binary")
            .groupBy("slot").applyInArrow(frequent, "slot int, bits binary").toArrow())
    bits = np.zeros((counters >> 16, 1 << 10), np.uint64)
    for slot, own in zip(rows["slot"].to_pylist(), rows["bits"]):
        bits[slot] = np.frombuffer(own.as_buffer(), "<u8")
    return bits.reshape(-1)


def count_followers(training: DataFrame, depth: int, contexts: DataFrame, shorter: DataFrame, total: int) -> DataFrame:
    """(context, word, n) for contexts of ``depth`` words and the words that follow them often enough.

    ``shorter`` is the key of a follower without its first word. Marks of the given contexts and shorter keys, and then of
    frequent followers, spare shuffling most of what is rare; what passes them by chance has to be dropped by a join.
    ``total`` is the number of tokens.
    """
    context = training.sparkSession.sparkContext
    shared = context.broadcast((marks(contexts), marks(shorter)))

    def followers(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        wanted, followed = shared.value
        tokens, bounds = tokens_of(texts)
        before = contexts_of(tokens, bounds, depth)
        less = extended(before[-2], tokens) if depth > 1 else tokens
        use = np.flatnonzero((before[-1] != 0) & marked(wanted, before[-1]) & marked(followed, less))
        return before[-1][use], tokens[use], extended(before[-1][use], tokens[use])

    counters = min(MOST_COUNTERS, max(1 << 16, 1 << (2 * total).bit_length()))
    frequent = context.broadcast(marks_of_frequent(training, lambda texts: followers(texts)[2], counters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_parts(batch):
                before, tokens, keys = followers(texts)
                use = np.flatnonzero(marked(frequent.value, keys))
                _, first, n = np.unique(keys[use], return_index=True, return_counts=True)
                at = use[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(n)],
                    ["context", "word", "n"])

    return (training.select("text").mapInArrow(run, "context long, word long, n long")
            .groupBy("context", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_ENTRY))


def with_keys(followers: DataFrame) -> DataFrame:
    """Followers with ``key``, for context and word, and ``shorter``, the same without the context's first word.

    ``rest`` is the key of the context without its first word; it is null for contexts of one word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, rest = (batch[c].fill_null(0).to_numpy().view(np.uint64) for c in ("context", "word", "rest"))
            alone = batch["rest"].is_null().to_numpy(zero_copy_only=False)
            shorter = np.where(alone, word, extended(rest, word))
            yield (batch.drop_columns(["rest"]).append_column("key", pa.array(extended(context, word).view(np.int64)))
                   .append_column("shorter", pa.array(shorter.view(np.int64))))

    return followers.mapInArrow(run, followers.drop("rest").schema.add("key", "long").add("shorter", "long"))


def fit(training: DataFrame, max_depth: int = MAX_DEPTH) -> Tree:
    """The tree of all training texts.

    A follower's count is compared with what its parent state predicts, which the level above has for every follower,
    as a longer sequence is never more frequent than its end.
    """
    counts = stored(count_words(training), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = Tree(counts, total, distinct, None, None)
    end = int(END.view(np.int64))
    level = counts.filter(F.col("n") >= LEAST_ENTRY).select(
        F.col("word").alias("key"), "word", F.lit(None).cast("long").alias("shorter"), "n", F.log10((F.col("n") + 0.5) / F.lit(tree.floor)).alias("root"),
        F.lit(0.0).alias("gain"))
    for depth in range(1, max_depth + 1):
        contexts = level.filter((F.col("n") >= LEAST_STATE) & (F.col("word") != end)).select(
            F.col("key").alias("context"), F.col("word").alias("last"), F.col("shorter").alias("rest"), F.col("n").alias("size"))
        above = level.select(F.col("key").alias("shorter"), "root", F.col("gain").alias("above"))
        parent = F.pow(F.lit(10.0), F.col("root") + F.col("above"))
        expected = F.col("size") * F.col("parent")
        followers = stored(
            with_keys(count_followers(training, depth, contexts.select("context"), above.select("shorter"), total).join(contexts, "context"))
            .join(above, "shorter").withColumn("parent", parent)
            .withColumn("own", (F.col("n") + PRIOR * F.col("parent")) / (F.col("size") + PRIOR))
            .withColumn("departs", 2 * (F.col("n") * F.log(F.col("n") / expected) - F.col("n") + expected) > DIVERGENCE),
            "followers")
        rest = lambda share: 1 - F.least(F.sum(share), F.lit(1 - 1e-9))
        states = stored(followers.filter("departs").groupBy("context").agg(
            F.first("last").alias("last"), F.log10(rest("own") / rest("parent")).alias("scale")), "states")
        level = stored(followers.join(states.select("context", "scale"), "context", "left").select(
            "key", "context", "word", "last", "shorter", "n", "root", "departs",
            F.when(F.col("departs"), F.log10("own") - F.col("root"))
            .otherwise(F.col("above") + F.coalesce("scale", F.lit(0.0))).alias("gain")), "level")
        entries = level.filter("departs").select("key", "context", "word", "last", "gain")
        tree.states = tree.states.union(states) if tree.states else states
        tree.entries = tree.entries.union(entries) if tree.entries else entries
    return tree


def hold(tree: Tree) -> Held:
    """As much of the tree as may be held, most frequent words first: each limit is the lowest power of two that fits."""

    def least_of(sizes: DataFrame, most: int) -> int:
        least = 1
        while (sizes.filter(F.col("n") >= least).agg(F.sum("size")).first()[0] or 0) > most:
            least *= 2
        return least

    def of(rows: DataFrame) -> Sorted:
        table = rows.toDF("key", "value").toArrow()
        return Sorted.of(table["key"].to_numpy().view(np.uint64), table["value"].to_numpy().astype(np.float64))

    word = least_of(tree.counts.withColumn("size", F.lit(1)), MOST_FREQUENT)
    lasts = tree.states.select("last").union(tree.entries.select("last")).groupBy("last").agg(F.count("*").alias("size"))
    lasts = stored(lasts.join(tree.counts.withColumnRenamed("word", "last"), "last"), "last-words")
    last = least_of(lasts, MOST_HELD)
    near = lasts.filter(F.col("n") >= last).select("last")
    return Held(of(tree.counts.filter(F.col("n") >= word).select("word", "n")), word, last,
                of(tree.states.join(near, "last").select("context", "scale")),
                of(tree.entries.join(near, "last").select("key", "gain")), tree.floor)


def joined_gain(rows: DataFrame, tree: Tree) -> DataFrame:
    """(_row, _far_gain): the gain of the tokens in ``_far``, each with its contexts from short to long."""
    steps = (rows.select("_row", F.posexplode("_far").alias("at", "of"))
             .select("_row", "at", "of.word", F.posexplode(F.array("of.c1", "of.c2", "of.c3")).alias("depth", "context"))
             .join(tree.states.select("context", "scale"), "context")
             .join(tree.entries.select("context", "word", "gain"), ["context", "word"], "left")
             .groupBy("_row", "at").agg(F.sort_array(F.collect_list(F.struct("depth", "gain", "scale"))).alias("steps")))
    gain = F.aggregate("steps", F.lit(0.0), lambda so_far, s: F.coalesce(s["gain"], so_far + s["scale"]))
    return steps.groupBy("_row").agg(F.sum(gain).alias("_far_gain"))


def score(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` (any columns, and ``text``) without its text, plus n_tokens, n_known, base_score and score."""
    shared = docs.sparkSession.sparkContext.broadcast(hold(tree))
    others = [c for c in docs.columns if c != "text"]

    def lists(of: np.ndarray, n_rows: int, values: pa.Array) -> pa.ListArray:
        ends = np.cumsum(np.bincount(of, minlength=n_rows))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, texts in in_parts(batch):
                tokens, bounds = tokens_of(texts)
                text = np.repeat(np.arange(len(rows)), np.diff(bounds))
                there, n = own.words.find(tokens)
                contexts = contexts_of(tokens, bounds, MAX_DEPTH)
                gain, far = own.gain(tokens, contexts)
                lookups = pa.StructArray.from_arrays(
                    [pa.array(x[far].view(np.int64)) for x in (tokens, *contexts)], ["word", "c1", "c2", "c3"])
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), pa.array(row + np.arange(len(rows))), pa.array(np.diff(bounds)),
                     pa.array(np.bincount(text[there], minlength=len(rows))),
                     pa.array(np.bincount(text[there], own.root(n[there]), len(rows)).astype(float)),
                     pa.array(np.bincount(text, gain, len(rows)).astype(float)),
                     lists(text[~there], len(rows), pa.array(tokens[~there].view(np.int64))),
                     lists(text[far], len(rows), lookups)],
                    [*others, "_row", "n_tokens", "_known", "_base", "_gain", "_rare", "_far"])
                row += len(rows)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    rows = stored(docs.mapInArrow(run, ", ".join([
        *kept, "_row long, n_tokens long, _known long, _base double, _gain double, _rare array<long>",
        "_far array<struct<word:long,c1:long,c2:long,c3:long>>"])), "scored")
    rare = (rows.select("_row", F.explode("_rare").alias("word")).join(tree.counts, "word", "left")
            .groupBy("_row").agg(F.count("n").alias("_rare_known"), F.sum(
                F.log10((F.coalesce("n", F.lit(0)) + F.lit(0.5)) / F.lit(tree.floor))).alias("_rare_base")))
    base = F.col("_base") + F.coalesce("_rare_base", F.lit(0.0))
    gain = F.col("_gain") + F.coalesce("_far_gain", F.lit(0.0))
    return (rows.drop("_rare", "_far").join(rare, "_row", "left").join(joined_gain(rows, tree), "_row", "left")
            .select(*others, "n_tokens", (F.col("_known") + F.coalesce("_rare_known", F.lit(0))).alias("n_known"),
                    base.alias("base_score"), (base + gain).alias("score")))


def held_out(id_col: str, folds: int = 5, fold: int = 1) -> Column:
    """Whether the checksum of an id's text falls into the fold that is left for testing; null counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents that are not held out, and score all of them, row by row.

    Null and empty texts consist of the end token. Words are lower-cased (A-Z) and split at ASCII white space.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       held_out(id_col).alias("held_out"))
    tree = fit(rows.filter("NOT held_out"))
    return score(rows, tree).withColumn("train_tokens", F.lit(tree.total).cast("long"))
