"""Token counts of documents, without encoding the documents.

Texts repeat few different words, and a tokenizer that drops white space cuts each word in the same way wherever it stands. So each
distinct word is encoded once, and a document's count is the sum over its words of how often it holds them times their number
of tokens.

The words that occur most are held by every task, up to ``MOST_HELD``. The others, which are rare, are joined to the documents'
word frequencies by a shuffle. Words travel as 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import in_parts, spans
from .storage import stored

MOST_HELD = 1_000_000
WORDS_AT_ONCE = 200_000
BYTES_AT_ONCE = 32 << 20
ENCODE_AT_ONCE = 20_000


def distinct_words(docs: DataFrame) -> DataFrame:
    """(hash, word, n) for all words that white space separates, with their number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, bytes] = {}
        count: dict[int, int] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.fromiter(found, np.uint64, len(found)).view(np.int64)),
                 pa.array(list(found.values()), pa.binary()).cast(pa.string()),
                 pa.array(np.fromiter(count.values(), np.int64, len(count)))], ["hash", "word", "n"])

        for batch in batches:
            for _, texts in in_parts(batch):
                words, data = spans(texts), texts.data.tobytes()
                own, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                for word, start, end, times in zip(own.tolist(), words.start[first].tolist(), words.end[first].tolist(), n.tolist()):
                    if word in count:
                        count[word] += times
                    else:
                        found[word], count[word] = data[start:end], times
                        size += end - start
                if len(found) > WORDS_AT_ONCE or size > BYTES_AT_ONCE:
                    yield rows()
                    found, count, size = {}, {}, 0
        if found:
            yield rows()

    return (docs.mapInArrow(run, "hash long, word string, n long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n")))


def count_pieces(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """(hash, n, pieces): each distinct word's occurrences and number of tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = words.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for at in range(0, len(batch), ENCODE_AT_ONCE):
                part = batch.slice(at, ENCODE_AT_ONCE)
                encoded = tokenizer.encode_batch_fast(part["word"].to_pylist(), add_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [part["hash"], part["n"], pa.array(map(len, encoded), pa.int64())], ["hash", "n", "pieces"])

    return words.mapInArrow(run, "hash long, n long, pieces long")


def most_frequent(pieces: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Hashes in order and token counts of the commonest words, ``most`` at the most, and whether these are all."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = sorted((r for r in pieces.groupBy(level.alias("level")).count().collect()), reverse=True)
    upto = np.cumsum([r[1] for r in sizes]) <= most
    levels = [r[0] for r, fits in zip(sizes, upto) if fits]
    held = pieces.filter(level >= min(levels) if levels else F.lit(False)).select("hash", "pieces").toArrow()
    keys = held["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], held["pieces"].to_numpy()[order], len(levels) == len(sizes)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 most_held: int = MOST_HELD) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8) and n_tokens of the whole text, as the tokenizer gives them.

    The tokenizer must drop white space between words and add nothing at the start of a text. No begin, end or padding tokens are
    counted; its special strings count as one token where they stand in a text. Null and empty texts have no tokens. Rows that
    repeat an id are counted each.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(count_pieces(distinct_words(texts.select("text")), tokenizer_file), "pieces")
    keys, counts, complete = most_frequent(pieces, most_held)
    table = docs.sparkSession.sparkContext.broadcast((keys, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = table.value
        for batch in batches:
            for rows, own in in_parts(batch):
                words = spans(own)
                at = np.minimum(np.searchsorted(keys, words.hash), max(0, len(keys) - 1))
                known = keys[at] == words.hash if len(keys) else np.zeros(len(at), bool)
                total = np.concatenate(([0], np.cumsum(np.where(known, counts[at], 0) if len(keys) else known)))
                ends = np.concatenate(([0], np.cumsum(~known)))[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(own.bounds)), pa.array(np.diff(total[words.bounds])),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.hash[~known].view(np.int64)))],
                    ["doc_id", "n_bytes", "n_tokens", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = texts.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, rare array<long>")
    if complete:
        return counted.drop("rare")
    rows = stored(counted.withColumn("_row", F.monotonically_increasing_id()), "counted")
    frequencies = rows.select("_row", F.explode("rare").alias("hash")).groupBy("_row", "hash").agg(F.count("*").alias("times"))
    rest = (frequencies.join(pieces, "hash").groupBy("_row")
            .agg(F.sum(F.col("times") * F.col("pieces")).alias("_rest")))
    return (rows.join(rest, "_row", "left")
            .select("doc_id", "n_bytes", (F.col("n_tokens") + F.coalesce("_rest", F.lit(0))).alias("n_tokens")))
