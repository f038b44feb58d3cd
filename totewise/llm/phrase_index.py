"""Benchmark decontamination with a positional inverted index.

Finds where training documents repeat passages of benchmark items. A passage is a window of consecutive
item words; its two rarest words (by their count in the whole corpus) are looked up in an index of the corpus:

1. count the benchmark's words over all documents, and pick the two rarest of each window;
2. store the postings of those words: document, position, and the words around it;
3. shift each posting by the word's place in the item. Postings that agree on the shifted position are the
   intersection of the windows' lists, and give candidate passages;
4. compare the words around a posting with the item, which confirms exact windows.

The same postings give proximity matches: several of an item's rare words close together, in any order.

Only words of the benchmark travel to the executors, only if they are few; the corpus is never shuffled, only
its postings for rare words are. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import broadcast_if_small, stored

# ASCII characters that end a word. Listed one by one, they are looked up in a table; ranges would be compared in turn.
NOT_IN_WORDS = "".join(f"\\x{c:02X}" for c in range(0x80) if not chr(c).isalnum())
WORD = f"[^{NOT_IN_WORDS}]++"
DOC = ["_id", "_hash"]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same for pure ASCII text, and is faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Letters, digits and all characters beyond ASCII make words, here as written; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def corpus(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents by id and text hash, with their words. Rows that repeat both count as one."""
    return docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"),
                       words(F.col(text_col)).alias("_words"))


def benchmark_items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Items with at least one word, each distinct (id, words) once, under a key ``_item``."""
    return (items.select(F.col(id_col).alias("item_id"),
                         F.transform(words(F.col(text_col)), lower_ascii).alias("item_words"))
            .filter(F.size("item_words") > 0).distinct()
            .withColumn("_item", F.xxhash64("item_id", "item_words")))


def rare_places(documents: DataFrame, items: DataFrame, window: int, per_window: int = 2) -> DataFrame:
    """The rarest words of each window: (_item, item_id, item_words, place, term)."""
    places = items.select("*", F.posexplode("item_words").alias("place", "term"))
    vocabulary = stored(places.select("term").distinct(), "vocabulary")
    counts = (documents.select(F.explode("_words").alias("word")).select(lower_ascii(F.col("word")).alias("term"))
              .join(broadcast_if_small(vocabulary), "term").groupBy("term").agg(F.count("*").alias("n")))
    last_start = F.greatest(F.lit(0), F.size("item_words") - window)
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1), F.least(F.col("place"), last_start))
    rank = F.row_number().over(Window.partitionBy("_item", "_start").orderBy("n", "place"))
    return (places.join(counts, "term", "left").fillna(0, ["n"])
            .withColumn("_start", F.explode(starts)).withColumn("_rank", rank)
            .filter(F.col("_rank") <= per_window)
            .select("_item", "item_id", "item_words", "place", "term").distinct())


def build_postings(documents: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Index of ``terms``: each occurrence with its document, position and surrounding words."""
    first = F.greatest(F.lit(0), F.col("pos") - window + 1)
    return (documents.select("*", F.posexplode("_words").alias("pos", "word"))
            .withColumn("term", lower_ascii(F.col("word")))
            .join(broadcast_if_small(terms), "term")
            .select("term", *DOC, "pos", first.alias("first"),
                    F.transform(F.slice("_words", first + 1, F.col("pos") - first + window), lower_ascii).alias("around")))


def phrase_matches(postings: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Exact windows found: (document, item_id, first word, one past the last word)."""
    candidates = (
        postings.join(places, "term")
        .groupBy(*DOC, "_item", (F.col("pos") - F.col("place")).alias("shift"))
        .agg(F.first("item_id").alias("item_id"), F.first("item_words").alias("item_words"),
             F.collect_set(F.struct("place", "first", "around")).alias("found"))
        .withColumn("length", F.least(F.lit(window), F.size("item_words")))
        .filter(F.size("found") >= F.least(F.lit(2), F.size("item_words"))))
    start = F.greatest(F.lit(0), F.col("at.place") - F.col("length") + 1)
    in_text = F.col("shift") + F.col("_start") - F.col("at.first")
    return (
        candidates.withColumn("at", F.explode("found"))
        .withColumn("_start", F.explode(F.sequence(
            start, F.least(F.col("at.place"), F.size("item_words") - F.col("length")))))
        .filter(in_text >= 0)
        .filter(F.slice("item_words", F.col("_start") + 1, F.col("length"))
                == F.slice("at.around", in_text + 1, F.col("length")))
        .select(*DOC, "item_id", (F.col("shift") + F.col("_start")).alias("begin"),
                (F.col("shift") + F.col("_start") + F.col("length")).alias("end"))
        .distinct())


def proximity_matches(postings: DataFrame, places: DataFrame, within: int, terms: int = 3) -> DataFrame:
    """Items of which ``terms`` different rare words (all, if it has fewer) lie within ``within`` words, in
    any order: (document, item_id)."""
    wanted = places.groupBy("_item").agg(F.least(F.lit(terms), F.count_distinct("term")).alias("wanted"))
    near = Window.partitionBy(*DOC, "_item").orderBy("pos").rangeBetween(0, within - 1)
    return (postings.select("term", *DOC, "pos")
            .join(places.select("term", "_item", "item_id").distinct(), "term").join(wanted, "_item")
            .withColumn("_near", F.size(F.collect_set("term").over(near)))
            .filter("_near >= wanted").select(*DOC, "item_id").distinct())


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                       words_per_hit: int = 20) -> DataFrame:
    """Per document: words, words inside any window of an item, the items found, and the verdict.

    ``contaminated`` needs a hit, and at least one hit word in ``words_per_hit``. ``near_items`` counts items
    whose rare words lie close together, whether or not a window matches. Items shorter than a window
    match whole; items and documents without words match nothing. Null ids are kept. Columns: the document's
    id and text hash, n_words, n_hit, items (sorted as strings), near_items, contaminated.
    """
    documents = corpus(docs, id_col, text_col)
    places = stored(rare_places(documents, benchmark_items(items, item_col, item_text_col), window), "places")
    terms = stored(places.select("term").distinct(), "terms")
    postings = stored(build_postings(documents, terms, window), "postings")
    matches = stored(phrase_matches(postings, places, window), "matches")
    before = Window.partitionBy(*DOC).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (matches.select(*DOC, "begin", "end").distinct()
            .withColumn("_new", F.greatest(F.lit(0), F.col("end") - new_from))
            .groupBy(*DOC).agg(F.sum("_new").alias("n_hit")))
    found = matches.groupBy(*DOC).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    near = proximity_matches(postings, places, 2 * window).groupBy(*DOC).agg(F.count("*").alias("near_items"))
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    result = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), n_words.alias("n_words"))
    for part in (hits, found, near):
        part = stored(part, "part")
        same = [result[c].eqNullSafe(part[c]) for c in DOC]
        result = result.join(part, same[0] & same[1], "left").drop(*[part[c] for c in DOC])
    return (result.fillna(0, ["n_hit", "near_items"])
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """``docs`` without the documents that ``find_contamination`` judges contaminated."""
    found = find_contamination(docs, items, id_col, text_col, **options).filter("contaminated").select(*DOC)
    found = stored(found.distinct(), "contaminated")
    return docs.join(found, docs[id_col].eqNullSafe(found["_id"])
                     & (F.xxhash64(docs[text_col]) == found["_hash"]), "left_anti")
