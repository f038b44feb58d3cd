"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder with the other tables. All but
the last return documents in their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from totewise.llm import jobs, mixing, near_duplicates, phrase_index, resampling, token_store
from totewise.llm.storage import shared_path, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that importance resampling draws for sound, harmless text."""
    drawn = resampling.resample(docs, jobs.read(spark, folder, "labels"), jobs.LABEL_GROUP, jobs.SOUND_AND_HARMLESS)
    return drawn.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return phrase_index.without_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave documents so that every source reaches its share of words."""
    return mixing.repeat_to_mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids, and return each stored document's place, length and checksum."""
    path = shared_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    token_store.write_tokens(docs, path, tokenizer)
    return token_store.token_summary(spark, path)


STAGES = [
    ("quality classifier", quality_classifier),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
