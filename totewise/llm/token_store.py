"""Token ids as Parquet list columns.

Documents are encoded in ascending id order and written with one row per document: its id, its number of
tokens and the list of token ids. Token ids are dictionary-encoded (two bytes or less each),
ids and counts are delta-encoded, row groups and pages have chosen sizes, and Parquet's page index lets a reader
fetch the counts alone, or the tokens of a range of documents, without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hashing import SPACE, Texts, in_parts, span_hashes, table_of

# Last byte of each Unicode white-space character beyond ASCII, by the bytes before it.
WIDE_SPACES = {b"\xC2": b"\x85\xA0", b"\xE1\x9A": b"\x80", b"\xE2\x80": bytes(range(0x80, 0x8B)) + b"\xA8\xA9\xAF",
               b"\xE2\x81": b"\x9F", b"\xE3\x80": b"\x80"}
# The byte before the last one of a wide white-space character; few other characters have it.
BEFORE_LAST = table_of(bytes({lead[-1] for lead in WIDE_SPACES}))
ENCODE_AT_ONCE = 20_000
# So many pieces are encoded as one text, where their tokens are the same as alone.
JOINED = 200
# A task keeps the ids of this many pieces, or of this much text, and then starts anew.
PIECES_HELD = 500_000
BYTES_HELD = 32 << 20
TOKENS_PER_BATCH = 1_000_000


def piece_starts(texts: Texts) -> np.ndarray:
    """Where pieces start: each text, and each run of ASCII white space that follows something else.

    White space so belongs to the word after it, and byte-level pair encoding never merges across the start of a
    piece. Runs that follow wider white space start no piece, since they are encoded together with it.
    """
    data = texts.data
    space = SPACE[data]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    beyond_ascii = np.flatnonzero(starts[1:] & (data[:-1] > 0x7F)) + 1
    for lead, last in WIDE_SPACES.items():
        after = beyond_ascii[beyond_ascii > len(lead)]
        wide = table_of(last)[data[after - 1]]
        for back, byte in enumerate(reversed(lead), 2):
            wide &= data[after - back] == byte
        starts[after[wide]] = False
    starts[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(starts)


def token_bytes(tokenizer) -> np.ndarray:
    """How many bytes of text each token id stands for: one for each character of a byte-level token."""
    added = {token: len(x.content.encode()) for token, x in tokenizer.get_added_tokens_decoder().items()}
    sizes = {token: len(text) for text, token in tokenizer.get_vocab().items()} | added
    table = np.zeros(max(sizes, default=0) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


class PieceIds:
    """Token ids of the pieces met so far, end to end, to be found by the pieces' hashes."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.token_bytes = token_bytes(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hash, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.held = np.zeros(0, np.int32), 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and all their ids."""
        encoded = []
        for at in range(0, len(texts), ENCODE_AT_ONCE):
            encoded += [x.ids for x in self.tokenizer.encode_batch_fast(
                [x.decode() for x in texts[at:at + ENCODE_AT_ONCE]], add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return length, np.fromiter(chain.from_iterable(encoded), np.int32, int(length.sum()))

    def encode_joined(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for pieces that no token crosses when they stand one after the other.

        Many pieces are encoded as one text, and told apart by how many bytes each token stands for.
        """
        length, ids = self.encode([b"".join(pieces[at:at + JOINED]) for at in range(0, len(pieces), JOINED)])
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        token_ends = np.cumsum(self.token_bytes[ids])
        last = np.searchsorted(token_ends, ends)
        if len(ends) and (last[-1] != len(ids) - 1 or (token_ends[last] != ends).any()):
            return self.encode(pieces)
        return np.diff(last, prepend=-1), ids

    def learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        alone = ~SPACE[data[start]] | SPACE[data[end - 1]] | ((data[end - 1] > 0x7F) & BEFORE_LAST[data[end - 2]])
        order = np.argsort(alone, kind="stable")
        hashes, start, end = hashes[order], start[order], end[order]
        pieces = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
        together = len(pieces) - int(alone.sum())
        joined, joined_ids = self.encode_joined(pieces[:together])
        single, single_ids = self.encode(pieces[together:])
        length = np.concatenate((joined, single))
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate((self.ids, joined_ids, single_ids))
        self.held += sum(map(len, pieces))
        order = np.argsort(every := np.concatenate((self.hash, hashes)))
        self.hash = every[order]
        self.start, self.length = np.concatenate((self.start, start))[order], np.concatenate((self.length, length))[order]

    def places(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each piece stands in the lists; pieces not met before are encoded, each once."""
        hashes = span_hashes(texts.data, start, end)
        found = pa.array(hashes).dictionary_encode()
        own, back = found.dictionary.to_numpy(), found.indices.to_numpy()
        first = np.empty(len(own), np.int64)
        first[back[::-1]] = np.arange(len(back))[::-1]
        if len(self.hash) > PIECES_HELD or self.held > BYTES_HELD:
            self.forget()
        at = np.searchsorted(self.hash, own)
        new = np.ones(len(own), bool)
        inside = at < len(self.hash)
        new[inside] = self.hash[at[inside]] != own[inside]
        if new.any():
            self.learn(own[new], texts.data, start[first[new]], end[first[new]])
        return np.searchsorted(self.hash, own)[back]


def encode_texts(known: PieceIds, texts: Texts, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token ids of whole texts, each followed by ``end_id``: (number of texts, lengths, ids) in turn.

    The result equals encoding the texts whole.
    """
    start = piece_starts(texts)
    place = known.places(texts, start, np.append(start[1:], len(texts.data)))
    bounds = np.searchsorted(start, texts.bounds)
    before = np.concatenate(([0], np.cumsum(known.length[place])))[bounds] + np.arange(len(bounds))
    first = 0
    while first < len(bounds) - 1:
        upto = max(first + 1, int(np.searchsorted(before, before[first] + TOKENS_PER_BATCH, "right")) - 1)
        own = place[bounds[first]:bounds[upto]]
        size, lengths = known.length[own], np.diff(before[first:upto + 1])
        flat = np.full(before[upto] - before[first], end_id, np.int32)
        text_ends = np.cumsum(lengths) - 1
        inside = np.ones(len(flat), bool)
        inside[text_ends] = False
        flat[inside] = known.ids[np.repeat(known.start[own] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        yield upto - first, lengths, flat
        first = upto


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text and write the files in ascending id order.

    Null texts count as empty and hold the end id only. Null ids come first. Rows that repeat an id are kept,
    ordered by their text's hash, which also spreads a much repeated id over tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        known = PieceIds(Tokenizer.from_str(model.value))
        for batch in batches:
            for rows, texts in in_parts(batch):
                at = 0
                for count, lengths, ids in encode_texts(known, texts, end_id):
                    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].slice(at, count), pa.array(lengths, pa.int64()),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))],
                        ["doc_id", "n_tokens", "tokens"])
                    at += count

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .withColumn("_hash", F.xxhash64("text"))
               .repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash"))
    (ordered.select("doc_id", "text")
     .mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
     .write.option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.dictionary.page.size", 1 << 20)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows (doc_id, n_tokens, tokens) with their file and row number."""
    schema = "doc_id long, n_tokens long, tokens array<int>"
    return (spark.read.schema(schema).parquet(path)
            .select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers. Only counts per file are
    put in order in one place; running sums stay inside a file.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            ends = 4 * np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
            crc = pa.array([zlib.crc32(data[a:b]) for a, b in zip(starts, ends)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("doc_id", "n_tokens", "file", "row")] + [crc],
                ["doc_id", "n_tokens", "file", "row", "ids_crc32"])

    rows = read_tokens(spark, path).mapInArrow(
        checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    files = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (read_tokens(spark, path).groupBy("file")
               .agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("in_file"))
               .withColumn("offset", F.coalesce(F.sum("in_file").over(files), F.lit(0))))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(offsets.select("file", "offset"), "file")
            .select("doc_id", (F.col("offset") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32"))
