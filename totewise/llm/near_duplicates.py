"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its shingles. Two documents are linked if their sets have a Jaccard similarity of at
least the threshold. Signatures hold 64 MinHash values of 8 bits. At similarity 0.8 two signatures differ in 13 places on
average, and in over 23 for fewer than one pair in a thousand. Signatures are cut into 12 chunks: two signatures that differ in at
most 23 places have a chunk with at most one difference (pigeonhole). Each chunk therefore gives one key for every
place that may be wrong, made of its other places, and all such pairs share a key.

Documents with equal sets form a class and are compared once. Sharing keys makes candidates; full sets confirm them:

1. every class is compared with one other, picked from the keys they share;
2. every class that shares a key with one it is not connected to yet is compared with the closest of these;
3. classes that are still apart are compared pair by pair, unless their sketches show that they differ too much.

A sketch holds for each of 2,048 bits whether an odd number of shingles fall on it. Two sketches never differ in more bits than
the sets differ in shingles, so they can rule out a link without losing one. So a group of many near copies costs a few
comparisons each, even if many of them are just below the threshold, and no link that could join two groups is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import LOWER_CASED, in_parts, mixed, spans
from .storage import broadcast_if_small, stored

PLACES = 64
CHUNKS = 12
CHUNK_EDGES = np.linspace(0, PLACES, CHUNKS + 1).astype(int)
SHINGLES_AT_ONCE = 8192
SKETCH_BITS = 2048
# Chance bounds for texts so long that many shingles share a bit: fewer than one similar pair in a thousand million is beyond them.
SKETCH_MARGIN = 7 * np.sqrt(SKETCH_BITS) / 2
MOST_DIFFERENCES = 36
# A key with more members is compared in blocks of about so many, so that no task holds a whole large key.
BLOCK_MEMBERS = 8192
# So many ids of 8 bytes may be copied to every executor to pick the sets that a comparison needs.
PICKED_SETS = 2_000_000

_numbers = np.random.default_rng(11).integers(1, 1 << 63, (2, PLACES), np.uint64)
FACTOR, SHIFT = _numbers[0] | np.uint64(1), _numbers[1]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of fewer words, the whole sequence is one."""
    if len(words) == 0:
        return words
    shingles = words
    for _ in range(min(size, len(words)) - 1):
        shingles = mixed(shingles[:-1] * np.uint64(3) + words[len(words) - len(shingles) + 1:])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 8 bits of the smallest value that each hash function takes on the set."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[at:at + SHINGLES_AT_ONCE, None] * FACTOR + SHIFT
        least = np.minimum(least, part.min(axis=0))
    return (mixed(least) & np.uint64(0xFF)).astype(np.uint8)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles fall on it."""
    on_bit = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(on_bit & 1)


def most_bits_apart(sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many bits the sketches of two linked sets may differ, by the sum of their sizes."""
    shingles = sizes * (100 - percent) / (100 + percent)
    expected = SKETCH_BITS / 2 * (1 - np.exp(-2 * shingles / SKETCH_BITS))
    return np.minimum(shingles, expected + SKETCH_MARGIN)


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """64 keys per signature: for each chunk and each of its places, a hash of the chunk's other places."""
    keys = np.empty(signatures.shape, np.uint64)
    codes = signatures.astype(np.uint64) + np.uint64(1)
    for low, high in zip(CHUNK_EDGES[:-1], CHUNK_EDGES[1:]):
        for left_out in range(low, high):
            key = np.full(len(codes), left_out, np.uint64)
            for place in range(low, high):
                if place != left_out:
                    key = key * np.uint64(257) + codes[:, place]
            keys[:, left_out] = mixed(key)
    return keys


def first_shared_place(differs: np.ndarray) -> np.ndarray:
    """For each row of differing places, the place left out in the first key that such a pair shares; -1 if none."""
    wrong = np.add.reduceat(differs, CHUNK_EDGES[:-1], axis=1, dtype=np.int64)
    chunk = np.argmax(wrong <= 1, axis=1)
    low, high = CHUNK_EDGES[chunk], CHUNK_EDGES[chunk + 1]
    inside = differs & (np.arange(PLACES) >= low[:, None]) & (np.arange(PLACES) < high[:, None])
    place = np.where(inside.any(axis=1), np.argmax(inside, axis=1), low)
    return np.where((wrong <= 1).any(axis=1), place, -1)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, signature) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in in_parts(batch):
                found = spans(texts, code=LOWER_CASED)
                sets = [shingle_set(found.hash[a:b], shingle_words)
                        for a, b in zip(found.bounds[:-1], found.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(map(len, sets), pa.int64()),
                     pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in sets], pa.binary()),
                     pa.array([signature(x).view(np.int64) for x in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "signature"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature array<long>"))


def shared_keys(classes: DataFrame) -> DataFrame:
    """(key, place left out, member) for all keys that at least two classes share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = batch["signature"].flatten().to_numpy().view(np.uint8)
                keys = signature_keys(found.reshape(-1, PLACES))
                member = np.repeat(batch["member"].to_numpy(), PLACES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(member),
                     pa.array(np.tile(np.arange(PLACES, dtype=np.int8), len(found) // PLACES))],
                    ["key", "member", "place"])

    keys = classes.select("member", "signature").mapInArrow(run, "key long, member long, place byte")
    several = (keys.groupBy("key").agg(F.min("member").alias("first"), F.max("member").alias("last"))
               .filter("first < last").select("key"))
    return keys.join(stored(several, "several"), "key")


def apart_rows(keys: DataFrame, components: DataFrame) -> DataFrame:
    """Members of keys that more than one component shares, with the key's largest component (``main``), its number of
    ``members``, and one picked from them by hash (``pick``: its id and component)."""
    rows = stored(keys.select("key", "place", "member").join(components, "member"), "rows")
    own = F.struct("member", "component")
    counts = rows.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("member"), own.alias("own"))).alias("pick"))
    several = (counts.groupBy("key").agg(F.max_by("component", "n").alias("main"), F.min("pick").alias("pick"),
                                         F.count("*").alias("components"), F.sum("n").alias("members"))
               .filter("components > 1").select("key", "main", "members", F.col("pick.own").alias("pick")))
    return stored(rows.join(stored(several, "several"), "key"), "apart")


def one_try_each(apart: DataFrame) -> DataFrame:
    """For each member outside the picked components, the pick (a, b) with which it shares most keys."""
    most = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    return (apart.filter("component != pick.component")
            .groupBy(F.col("member").alias("a"), F.col("pick.member").alias("b")).agg(F.count("*").alias("n"))
            .withColumn("_rank", F.row_number().over(most)).filter("_rank = 1").select("a", "b"))


def all_tries(apart: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """All pairs (a, b) of different components that share a key and whose sketches do not rule out a link; with ``closest``,
    only the closest one of each member outside the key's largest component.

    A task holds the sketches of one key at a time, or of two blocks of a large key. A pair that shares several keys
    is looked at under the first of them only.
    """

    def pairs_of(rows: pa.Table) -> Iterator[np.ndarray]:
        member, component, size, block = (rows[c].to_numpy() for c in ("member", "component", "size", "block"))
        main, place, two_blocks = (rows[c][0].as_py() for c in ("main", "place", "two_blocks"))
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, PLACES)
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
        for at in np.flatnonzero(component != main):
            other = component != component[at]
            if not closest:
                other &= (component == main) | (component < component[at])
            if two_blocks:
                other &= block != block[at]
            others = np.flatnonzero(other)
            bits = np.bitwise_count(sketches[others] ^ sketches[at]).sum(axis=1, dtype=np.int64)
            near = bits <= most_bits_apart(size[others] + size[at], percent)
            others, bits = others[near], bits[near]
            differs = signatures[others] != signatures[at]
            first = (first_shared_place(differs) == place) & (np.count_nonzero(differs, axis=1) <= MOST_DIFFERENCES)
            others, bits = others[first], bits[first]
            if closest and len(others):
                others = others[[np.argmin(bits)]]
            yield np.stack((np.full(len(others), member[at]), member[others]), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            held += [batch] if batch is not None else []
            rows = pa.Table.from_batches(held) if held else None
            if rows is None or len(rows) == 0:
                continue
            group = rows["group"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), *([len(group)] if batch is None else [])]
            out = [x for a, b in zip(edges[:-1], edges[1:]) for x in pairs_of(rows.slice(a, b - a))]
            if out:
                pairs = np.unique(np.sort(np.concatenate(out), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["a", "b"])
            held = rows.slice(edges[-1]).to_batches()

    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    pair_of_blocks = [F.least("block", "with"), F.greatest("block", "with")]
    rows = (apart.select("key", "place", "member", "component", "main", blocks.alias("blocks"),
                         F.pmod(F.xxhash64("member"), blocks).alias("block"))
            .join(sets.select("member", "size", "signature", "sketch"), "member")
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("group", F.when(F.col("blocks") == 1, F.col("key")).otherwise(F.xxhash64("key", *pair_of_blocks)))
            .withColumn("two_blocks", F.col("block") != F.col("with"))
            .drop("key", "blocks", "with"))
    return (rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def confirmed(pairs_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of which ``100 * intersection >= percent * union`` holds on the full sets."""
    pairs_ = stored(pairs_, "pairs")
    picked = stored(pairs_.select(F.explode(F.array("a", "b")).alias("member")).distinct(), "picked")
    sets = sets.join(broadcast_if_small(picked, PICKED_SETS), "member", "left_semi")
    left = sets.select(F.col("member").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("member").alias("b"), F.col("shingles").alias("_b"))
    sizes = F.size("_a") + F.size("_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["_a"], batch["_b"]):
                x, y = one.values.to_numpy(), other.values.to_numpy()
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return (pairs_.join(left, "a").join(right, "b")
            .filter(100 * F.least(F.size("_a"), F.size("_b")) >= percent * F.greatest(F.size("_a"), F.size("_b")))
            .filter(sizes > 0).select("a", "b", "_a", "_b").mapInArrow(run, "a long, b long"))


def merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (member, component) with those joined that ``links`` (a, b) between members connect.

    In every turn each component takes the name of that one among itself and its neighbours whose hash is smallest, and
    links between equal names go. The hashes have nothing to do with the links, so that chains shrink as fast as stars do.
    """
    order = lambda name: F.struct(F.xxhash64(name).alias("at"), F.col(name).alias("name"))
    links = stored(renamed(links, components), "links")
    while not links.isEmpty():
        first = (links.union(links.select("b", "a")).groupBy("a").agg(F.min(order("b")).alias("first"))
                 .select(F.col("a").alias("member"), F.least("first", order("a"))["name"].alias("component")))
        first = stored(first, "names")
        new = first.select(F.col("member").alias("component"), F.col("component").alias("_new"))
        components = (components.join(new, "component", "left")
                      .select("member", F.coalesce("_new", "component").alias("component")))
        links = stored(renamed(links, first), "links")
    return stored(components, "components")


def renamed(links: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct links (a, b) between the components that ``names`` (member, component) gives their ends."""
    ends = (links.join(names.select(F.col("member").alias("a"), F.col("component").alias("_a")), "a")
            .join(names.select(F.col("member").alias("b"), F.col("component").alias("_b")), "b"))
    return (ends.filter("_a != _b").select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct())


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Texts are lower-cased (A-Z) and split at ASCII white space. Null texts and texts without words are linked with nothing.
    Repeated rows of a kept id are all kept. A row without an id joins its copies' component, and is kept
    if they have no id either.
    """
    documents = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(documents.filter("n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("member"), F.min("signature").alias("signature")), "classes")
    members = classes.filter("member IS NOT NULL").dropDuplicates(["member"])
    keys = stored(shared_keys(members), "keys")

    candidates = stored(keys.select("member").distinct(), "candidates")
    sets = stored(full_sets(docs.join(candidates, docs[id_col] == candidates["member"], "left_semi"),
                            id_col, text_col, shingle_words), "sets")
    # Keys that one component has to itself need no further look.
    components = candidates.select("member", F.col("member").alias("component"))
    apart = apart_rows(keys, components)
    components = merged(components, confirmed(one_try_each(apart), sets, percent))
    for closest in (True, False):
        apart = apart_rows(apart, components)
        components = merged(components, confirmed(all_tries(apart, sets, percent, closest), sets, percent))

    smallest = stored(components.groupBy("component").agg(F.min("member").alias("component_id")), "smallest")
    whole = (classes.select("digest", "member").join(components, "member", "left").join(smallest, "component", "left")
             .select("digest", F.coalesce("component_id", "member").alias("component_id")))
    whole = stored(whole, "components")
    linked = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("doc_id"))
    return (documents.select("doc_id", "n_shingles", "digest").join(whole, "digest", "left")
            .select("doc_id", "n_shingles", linked.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def full_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(member, shingles, their number ``size``, signature, sketch) of whole texts, one row per id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in in_parts(batch):
                found = spans(texts, code=LOWER_CASED)
                sets = [shingle_set(found.hash[a:b], shingle_words)
                        for a, b in zip(found.bounds[:-1], found.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["member"], pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                     pa.array(map(len, sets), pa.int64()), pa.array([signature(x).tobytes() for x in sets], pa.binary()),
                     pa.array([sketch(x).tobytes() for x in sets], pa.binary())],
                    ["member", "shingles", "size", "signature", "sketch"])

    return (docs.select(F.col(id_col).cast("long").alias("member"), F.col(text_col).alias("text"))
            .mapInArrow(run, "member long, shingles array<long>, size long, signature binary, sketch binary").dropDuplicates(["member"]))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    dropped = stored(find_near_duplicates(docs, id_col, text_col, **options).filter("NOT kept")
                     .select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped"]), "left_anti")
