"""Quality filtering by weak supervision.

Simple rules on a text's counts vote for good or bad, or abstain. Which rules to trust is learned without labels: an
expectation-maximisation over all documents' votes estimates how often each rule votes "good" on good and on bad documents, and
from that the probability that a document is good. Documents with the same votes have the same
probability, so only the number of documents per combination of votes leaves the executors: at most three to the power of
the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import NEWLINE, SPACE, UPPER, Texts, in_parts, mixed, spans, table_of
from .storage import stored

SYMBOLS = table_of(b"#*$%&|<>")
LOWER = table_of(bytes(range(97, 123)))
SENTENCE_ENDS = table_of(b".!?")
CONTINUATION = table_of(bytes(range(0x80, 0xC0)))
WINDOW = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_lower", "n_single", "n_sentence_ends"]


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(value: Column, good: tuple[float, float], bad: tuple[float, float]) -> Column:
    """1 inside ``good``, 0 outside ``bad``, else -1 (abstain)."""
    return (F.when(value.between(*good), 1).when(~value.between(*bad), 0).otherwise(-1))


# For each rule, the range that votes good, and the wider range outside of which it votes bad.
RULES = {
    "symbols": lambda: _vote(_share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
    "word_length": lambda: _vote(_share("word_chars", "n_words"), (3.5, 9), (3, 12)),
    "repeated_lines": lambda: _vote(_share("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.3)),
    "repeated_words": lambda: _vote(_share("n_repeat_words", "n_words"), (0, 0.1), (0, 0.3)),
    "capitals": lambda: _vote(F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1)),
                              (0, 0.15), (0, 0.3)),
    "single_characters": lambda: _vote(_share("n_single", "n_words"), (0, 0.15), (0, 0.25)),
    "sentences": lambda: _vote(_share("n_sentence_ends", "n_words"), (0.02, 0.35), (0.004, 0.6)),
}


def per_text_pairs(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (text, hash), and where a value equals the one before it in that order."""
    key = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    return order, np.concatenate(([False], key[order][1:] == key[order][:-1])) if len(key) else np.zeros(0, bool)


def repeated_lines(texts: Texts, word_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those among them equal to an earlier line."""
    lines = spans(texts, breaks=NEWLINE)
    text = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
    filled = np.searchsorted(word_start, lines.end) > np.searchsorted(word_start, lines.start)
    text, count = text[filled], len(lines.bounds) - 1
    order, again = per_text_pairs(text, lines.hash[filled])
    return np.bincount(text, minlength=count), np.bincount(text[order[again]], minlength=count)


def repeated_words(text: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
    """Per text: words inside windows of three words that occur at least twice in the text."""
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        whole = np.flatnonzero(text[WINDOW - 1:] == text[:1 - WINDOW])
        first = mixed(words[whole] * np.uint64(3) + words[whole + 1])
        order, again = per_text_pairs(text[whole], mixed(first * np.uint64(3) + words[whole + 2]))
        several = again | np.concatenate((again[1:], [False]))
        np.add.at(covered, whole[order[several]], 1)
        np.add.at(covered, whole[order[several]] + WINDOW, -1)
    return np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=count)


def text_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with its text replaced by the counts that the rules need; a null text has none of anything."""
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in in_parts(batch, text_col):
                words, data = spans(texts), texts.data
                count = len(rows)
                text = np.repeat(np.arange(count), np.diff(words.bounds))
                lines, dup_lines = repeated_lines(texts, words.start)
                ends = np.bincount(text[SENTENCE_ENDS[data[words.end - 1]]], minlength=count)
                found = [np.diff(words.bounds), texts.per_text(~SPACE[data] & ~CONTINUATION[data]),
                         texts.per_text(SYMBOLS[data]), dup_lines, repeated_words(text, words.hash, count), lines,
                         texts.per_text(UPPER[data]), texts.per_text(LOWER[data]),
                         np.bincount(text[words.end - words.start == 1], minlength=count), ends]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), *(pa.array(x.astype(np.int64)) for x in found)], [*others, *COUNTS])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col]
    return docs.mapInArrow(run, ", ".join([*kept, *(f"{c} long" for c in COUNTS)]))


def estimate(votes: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """Probability of being good for each combination of votes (1 good, 0 bad, -1 abstained).

    Starts from the votes' majority. Each turn re-estimates the share of good documents and, per rule, how
    often it votes good on good and on bad ones; then the probabilities follow from Bayes' rule.
    """
    said, good = votes >= 0, votes == 1
    belief = np.where(said.any(axis=1), (good.sum(axis=1) + 0.5) / (said.sum(axis=1) + 1), 0.5)
    for _ in range(turns):
        log_odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1))
        rates = [((w[:, None] * good).sum(axis=0) + 1) / ((w[:, None] * said).sum(axis=0) + 2)
                 for w in (counts * belief, counts * (1 - belief))]
        evidence = np.where(good, np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1])))
        after = 1 / (1 + np.exp(-(log_odds + np.where(said, evidence, 0).sum(axis=1))))
        if np.abs(after - belief).max() < 1e-9:
            break
        belief = after
    return belief


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_probability: float = 0.5, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Per row: its id, the counts, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    Texts of under ``min_words`` words, or with over ``max_repeated_percent`` repeated words, fail before the vote and
    take no part in it. Empty and null texts fail. Every row is judged by itself, repeated ones alike.
    """
    counts = text_counts(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), "text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rows = stored(counts.withColumn("base_failed", failed)
                  .withColumns({f"_{name}": rule().cast("byte") for name, rule in RULES.items()}), "votes")
    names = [f"_{name}" for name in RULES]
    seen = rows.filter("NOT base_failed").groupBy(*names).agg(F.count("*").alias("n")).toPandas()
    seen["quality"] = estimate(seen[names].to_numpy(), seen["n"].to_numpy(float)) if len(seen) else 0.0
    learned = docs.sparkSession.createDataFrame(
        [tuple(map(int, r[:-1])) + (float(r[-1]),) for r in seen[[*names, "quality"]].itertuples(index=False)],
        ", ".join([*(f"{n} byte" for n in names), "quality double"]))
    return (rows.join(F.broadcast(learned), names, "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= min_probability))
            .select(F.col("_id").alias(id_col), *COUNTS, "base_failed", "quality", "kept"))
