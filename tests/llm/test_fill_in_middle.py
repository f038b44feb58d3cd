"""Rearranged texts against a plain version that cuts Python strings, and boundary sets against sorted lists."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from totewise.llm.fill_in_middle import Bitmap, BoundarySet, PositionList, Runs, fill_in_middle, restored


def rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_characters_and_can_be_restored(spark):
    texts = ["", None, " ", "a", "é", "plain ascii text\n" * 9, "ข้อความ ไทย 文字 🎉 mixed " * 30, "has <M> inside", "ends with <", "<S<P<",
             "x" * 200_000, "é" * 150_000 + "x" * 70_000, "\x00 nul"]
    rows = [(i, texts[i % len(texts)], "x", "y") for i in range(400)] + [(None, "no id", "x", "y"), (5, texts[5], "x", "y")]
    made = spark.createDataFrame(rows, "doc_id long, text string, form string, _h0 string")
    got = fill_in_middle(made).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    expected = [(i, *rearranged(i, text), text or "") for i, text, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(made.limit(0)).count() == 0


@pytest.mark.parametrize("share,kind", [(0.01, PositionList), (0.5, Bitmap), (1.0, Runs), (0.0, None)])
def test_boundary_set_selects_like_a_sorted_list(share, kind):
    marked = np.random.default_rng(1).random(300_000) < share
    found = BoundarySet(marked)
    positions = np.flatnonzero(marked)
    ranks = np.random.default_rng(2).permutation(len(positions))[:5000]
    assert (found.select(ranks) == positions[ranks]).all()
    assert kind is None or {type(x) for x in found.containers} == {kind}
