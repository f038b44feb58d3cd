"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of vectors rounded to integers, so equal input gives equal ranks everywhere. Most rows are never
scored. Every row is stored with its angles to a few reference directions. For an anchor at angle a and a row at angle b to the same
direction, the triangle inequality puts their own angle between ``|a - b|`` and ``a + b``. The cosines of these, times both
norms, bound the score, with a margin for rounding. Rows are sorted by direction and angle and cut into tiles, and a
tile is scored for an anchor only if its bounds overlap the scores that the anchor looks for:

1. positives: the best rows of the anchor's own label, so a tile must be able to beat the worst of those found so far;
2. negatives: each positive opens a window of scores below its own, so a tile must reach into one of the windows.

Anchors go to the tasks in blocks of bounded size, and every task returns its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

REFERENCES = 8
REFERENCE_SAMPLE = 2048
ANCHORS_AT_ONCE = 20_000
SCORED_AT_ONCE = 4096
TILE_ROWS = 512
# Integer components stay below this, so that scores of up to 2,048 components fit into a long.
COMPONENT_LIMIT = 1 << 26
# Room for the rounding of angles (radians) and of scores.
ANGLE_MARGIN = 1e-5
SCORE_MARGIN = 1e-9
NO_SCORE = -(1 << 62)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(rows: DataFrame, id_col: str, label: Column, vector_col: str, scale: int) -> DataFrame:
    """(vec_id, label, vector) with integer components, one row per id; see ``mine_hard_negatives`` for what is left out."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < COMPONENT_LIMIT - 1, F.lit(False)))
    return (rows.filter(F.col(id_col).isNotNull() & label.isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("vec_id"), F.struct(label.alias("label"), F.transform(
                scaled, lambda x: x.cast("int")).alias("vector")).alias("own"))
            .groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def angles_to(directions: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction (unit vectors)."""
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors that lie far apart: each next one is the sample's vector farthest from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    unit = sample[norms > 0] / norms[norms > 0, None]
    if len(unit) == 0:
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(REFERENCES, len(unit)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Rows with ``norm`` and ``angles``, sorted by their nearest direction and the angle to it."""
    width = directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = as_matrix(batch["vector"], width)
                norms = np.linalg.norm(vectors, axis=1)
                angles = angles_to(directions, vectors, norms)
                nearest = np.argmin(angles, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in ("vec_id", "label", "vector")), pa.array(norms), pa.array(list(angles), pa.list_(pa.float64())),
                     pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(angles)), nearest])],
                    ["vec_id", "label", "vector", "norm", "angles", "nearest", "angle"])

    order = ["nearest", "angle", "vec_id"]
    label = rows.schema["label"].dataType.simpleString()
    return (rows.mapInArrow(run, f"vec_id long, label {label}, vector array<int>, norm double, angles array<double>, "
                                 "nearest int, angle double")
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("nearest", "angle"))


class Vectors:
    """Some stored rows as arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        rows = rows.combine_chunks().to_batches()[0] if isinstance(rows, pa.Table) else rows
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy(zero_copy_only=False)
        self.vectors = as_matrix(rows["vector"], width)
        self.norms = rows["norm"].to_numpy()
        self.angles = rows["angles"].flatten().to_numpy().reshape(len(rows), -1)
        self.largest = float(np.abs(self.vectors).max(initial=0))


def score_bounds(anchors: Vectors, tile: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of the tile."""
    near = tile.angles.min(axis=0) - ANGLE_MARGIN
    far = tile.angles.max(axis=0) + ANGLE_MARGIN
    gap = np.maximum(0, np.maximum(anchors.angles - far, near - anchors.angles))
    high = np.cos(gap.max(axis=1))
    sums = np.stack((anchors.angles + near, anchors.angles + far))
    low = np.where((sums[0] <= np.pi) & (sums[1] >= np.pi), -1, np.cos(sums).min(axis=0)).max(axis=1)
    norms = np.array([tile.norms.min(), tile.norms.max()])[:, None] * anchors.norms
    margin = 1 + norms[1] * SCORE_MARGIN
    return np.floor((low * norms).min(axis=0) - margin), np.ceil((high * norms).max(axis=0) + margin)


def scores(anchors: np.ndarray, rows: Vectors, largest: float) -> np.ndarray:
    """Exact inner products as integers: in floating point where every partial sum fits, else in long arithmetic."""
    if largest * rows.largest * anchors.shape[1] < 1 << 53:
        return (anchors @ rows.vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.vectors.T.astype(np.int64)


class Best:
    """The first few rows of each of several searches, by score and then id."""

    def __init__(self, searches: int, most: int):
        self.score = np.full((searches, most), NO_SCORE)
        self.id = np.zeros((searches, most), np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        touched, most = np.unique(search), self.score.shape[1]
        search = np.concatenate((np.repeat(touched, most), search))
        score = np.concatenate((self.score[touched].ravel(), score))
        vec_id = np.concatenate((self.id[touched].ravel(), vec_id))
        order = np.lexsort((vec_id, -score, search))
        place = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        order, place = order[place < most], place[place < most]
        self.score[search[order], place], self.id[search[order], place] = score[order], vec_id[order]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        search, place = np.nonzero(self.score > NO_SCORE)
        return search, self.score[search, place], self.id[search, place]


def tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Vectors]:
    for batch in batches:
        for at in range(0, len(batch), TILE_ROWS):
            yield Vectors(batch.slice(at, TILE_ROWS), width)


def parts_of(chosen: np.ndarray) -> Iterator[np.ndarray]:
    for at in range(0, len(chosen), SCORED_AT_ONCE):
        yield chosen[at:at + SCORED_AT_ONCE]


def best_positives(rows: DataFrame, anchors: pa.Table, width: int, most: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): each task's best rows of the anchors' own labels."""
    held = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vectors(held.value, width)
        best = Best(len(own.ids), most)
        for tile in tiles(batches, width):
            _, high = score_bounds(own, tile)
            for part in parts_of(np.flatnonzero((high >= best.score[:, -1]) & np.isin(own.labels, tile.labels))):
                found = scores(own.vectors[part], tile, own.largest)
                a, b = np.nonzero((found >= best.score[part, -1:]) & (own.labels[part, None] == tile.labels)
                                  & (own.ids[part, None] != tile.ids))
                best.add(part[a], found[a, b], tile.ids[b])
        anchor, score, vec_id = best.found()
        yield pa.RecordBatch.from_arrays([own.ids[anchor], vec_id, score], ["anchor_id", "positive_id", "positive_score"])

    return rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long")


def best_negatives(rows: DataFrame, anchors: pa.Table, width: int, most: int, low_percent: int,
                   high_percent: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, negative_id, negative_score): each task's best rows in each window.

    ``anchors`` has a row per anchor and positive.
    """
    held = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vectors(held.value, width)
        positives = held.value["positive_id"].to_numpy()
        against = held.value["positive_score"].to_numpy()
        lowest, highest = -(-low_percent * against // 100), high_percent * against // 100
        best = Best(len(own.ids), most)
        for tile in tiles(batches, width):
            low, high = score_bounds(own, tile)
            wanted = np.maximum(lowest, best.score[:, -1])
            for part in parts_of(np.flatnonzero((high >= wanted) & (low <= highest) & (wanted <= highest))):
                # Searches with different positives of one anchor share its scores.
                _, first, again = np.unique(own.ids[part], return_index=True, return_inverse=True)
                found = scores(own.vectors[part[first]], tile, own.largest)[again]
                a, b = np.nonzero((found >= wanted[part, None]) & (found <= highest[part, None])
                                  & (own.labels[part, None] != tile.labels))
                best.add(part[a], found[a, b], tile.ids[b])
        search, score, vec_id = best.found()
        yield pa.RecordBatch.from_arrays(
            [own.ids[search], positives[search], against[search], vec_id, score],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")


def first_ranked(found: DataFrame, search: list[str], kind: str, most: int) -> DataFrame:
    """The first ``most`` rows of each search over all tasks, with their ``rank``."""
    order = Window.partitionBy(*search).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: Column | None = None,
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        high_percent: int = 100, scale: int = 256) -> DataFrame:
    """Per anchor, positive and rank: the negatives whose score lies in the positive's window.

    ``is_anchor`` is a condition on ``vec_id``. An anchor's positives are the ``positives`` rows of its label with the highest scores;
    for each, the first ``negatives`` rows of other labels with ``low_percent`` to ``high_percent`` of its score
    are returned. Higher scores come first, then smaller ids. A positive with a negative score has an empty window.

    Components are scaled and rounded down. Rows without an id, label or vector, with a null or non-finite component, or with one
    that is out of range (2^26 after scaling) take no part. Of rows that share an id the one with the smallest label and
    vector counts. Missing components of shorter vectors count as 0. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.
    """
    usable = stored(usable_rows(rows, id_col, F.col("label") if label is None else label, vector_col, scale), "vectors")
    # Any directions give right bounds, so a few of the first rows do.
    sample = usable.select("vector").limit(REFERENCE_SAMPLE).toArrow()
    result = rows.sparkSession.createDataFrame([], RESULT)
    if len(sample) == 0:
        return result
    width = max(1, usable.agg(F.max(F.size("vector"))).first()[0])
    directions = reference_directions(as_matrix(pa.concat_arrays(sample["vector"].chunks), width))
    placed = stored(with_angles(usable, directions), "placed")
    anchors = placed.filter(is_anchor)
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        held = own.toArrow()
        if len(held) == 0:
            continue
        near = stored(first_ranked(best_positives(placed, held, width, positives), ["anchor_id"], "positive", positives)
                      .drop("rank"), "positives")
        searches = own.join(near, own["vec_id"] == near["anchor_id"]).drop("anchor_id").toArrow()
        if len(searches):
            found = best_negatives(placed, searches, width, negatives, low_percent, high_percent)
            found = stored(first_ranked(found, ["anchor_id", "positive_id"], "negative", negatives), "negatives")
            result = result.union(found.select(result.columns))
    return result
