"""Each operator applied to the tables of a corpus folder, with production settings.

Every function takes the session and the folder that holds ``documents``, ``benchmark``, ``labels``,
``pages`` and ``embeddings``, and works on all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    link_trust, mixing, near_duplicates, personal_data, phrase_index, quality_votes, resampling, suffix_tree,
    token_store, warc_archive)
from .fill_in_middle import fill_in_middle, restored
from .hard_negatives import mine_hard_negatives
from .storage import shared_path
from .token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Labelled documents fall into four groups; sound and harmless text is what the corpus should consist of.
LABEL_GROUP = "quality * 2 + toxic"
SOUND_AND_HARMLESS = 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them repeat benchmark passages, and from which items."""
    found = phrase_index.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        F.col("_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")


def sound_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by importance resampling towards sound, harmless text."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "labels"),
                                LABEL_GROUP, SOUND_AND_HARMLESS)
    return drawn.select("doc_id", "log_weight", "draw_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"), shingle_words=2, percent=80)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    rows, plan = mixing.mix_sources(read(spark, folder, "documents"))
    return rows.join(plan, mixing.SOURCE).select(
        F.col("_id").alias("doc_id"), F.col("_size").alias("size"), "source_size", "target",
        (mixing.times_taken() * F.col("_size")).cast("long").alias("taken"))


def stored_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode all documents, write their token ids, and summarise what the files hold."""
    path = shared_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_tokens(read(spark, folder, "documents"), path, tokenizer, end_id=0)
    return token_store.token_summary(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, repeated payloads as revisits, and list what the archives hold."""
    path = shared_path(spark, "archives")
    warc_archive.write_archives(read(spark, folder, "pages"), path)
    return warc_archive.read_archives(spark, path)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in personal_data.KINDS),
                        F.sha2(personal_data.as_text("base"), 256).alias("base_sha256"),
                        personal_data.as_text("spans").alias("spans"))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts per document, and whether the rules' weighted votes keep it."""
    judged = quality_votes.judge_quality(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's standing in the link graph."""
    return link_trust.judge_urls(read(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document by word shares alone, and by the suffix tree."""
    return suffix_tree.score_documents(read(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts under the label after its own."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label=label)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as lengths and checksums."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether they fit into a context."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    return count_tokens(read(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
