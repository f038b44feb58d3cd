"""Hard negatives against a search over all pairs, on vectors made up for the test."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from totewise.llm import hard_negatives
from totewise.llm.hard_negatives import Vectors, angles_to, mine_hard_negatives, reference_directions, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, norm string, vector string"


def by_all_pairs(rows, every, scale=256):
    usable = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) and abs(x * scale) < 2 ** 26 - 1 for x in v):
            own = (label, [math.floor(x * scale) for x in v])
            usable[i] = min(usable.get(i, own), own)
    found = set()
    for i, (label, v) in usable.items():
        if i % every:
            continue
        score = {j: sum(a * b for a, b in zip(v, w)) for j, (_, w) in usable.items() if j != i}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if usable[j][0] == label][:5]:
            fits = [j for j in order if usable[j][0] != label and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(fits[:5], 1)}
    return found


def made_up(rng, rows, clusters):
    centres = rng.normal(size=(clusters, 12))
    vectors = centres[rng.integers(0, clusters, rows)] + rng.normal(size=(rows, 12)) * 0.3
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]


def odd_rows(rows):
    same = rows[3][1]
    return rows + [
        (2000, None, 1), (2010, [1.0] * 12, None), (None, [1.0] * 12, 1), (2020, [math.nan] + [1.0] * 11, 1), (2030, [], 2),
        (2040, [None] + [1.0] * 11, 1), (2050, [math.inf] * 12, 1), (2060, [0.0] * 12, 1), (2070, [1e6] * 12, 1), (2080, [2.0, -3.0], 1),
        *((3000 + i, same, i % 2) for i in range(40)), rows[5], (rows[6][0], same, 3), (2090, [1e5] * 12, 0), (2091, [1e5] * 12, 1),
        (2092, [9e4] * 12, 1), (2093, [9.5e4] * 12, 0)]


@pytest.mark.parametrize("clusters", [1, 20])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 30)
    rows = odd_rows(made_up(np.random.default_rng(clusters), 600, clusters))
    made = spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], SCHEMA)
    got = [tuple(r) for r in mine_hard_negatives(made, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(rows, 10)


def test_bounds_hold_every_score_and_leave_far_tiles_out():
    rng = np.random.default_rng(3)
    matrix = np.floor(np.array([v for _, v, _ in made_up(rng, 400, 5)]) * 256)
    directions = reference_directions(matrix)
    norms = np.linalg.norm(matrix, axis=1)
    angles = angles_to(directions, matrix, norms)
    order = np.lexsort((angles.min(axis=1), np.argmin(angles, axis=1)))
    rows = pa.table({"vec_id": order, "label": order, "vector": list(matrix[order].astype(np.int32)),
                     "norm": norms[order], "angles": list(angles[order])})
    anchors, excluded = Vectors(rows, 12), 0
    for at in range(0, 400, 16):
        tile = Vectors(rows.slice(at, 16), 12)
        low, high = score_bounds(anchors, tile)
        true = anchors.vectors @ tile.vectors.T
        assert (true.min(axis=1) >= low).all() and (true.max(axis=1) <= high).all()
        excluded += np.count_nonzero(high < 0.8 * anchors.norms ** 2)
    assert excluded > 400 * 25 / 3


def test_no_usable_rows_give_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "", ""), (1, [1.0], 2, "", "")], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
