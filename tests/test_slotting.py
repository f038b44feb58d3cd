"""Products sharing totes, against plain counting over made-up totes, one of them very large."""

import random
from collections import Counter
from itertools import combinations

import pytest

from totewise.operators.slotting import co_picked_products

SCHEMA = "tote_id string, work_date string, store_id string, product_code string, pick_qty int"


def counted(rows):
    totes = {}
    for tote, day, store, product, _ in rows:
        if tote is not None and product is not None:
            totes.setdefault((tote, day, store), set()).add(product.rstrip(" "))
    each = Counter(p for found in totes.values() for p in found)
    both = Counter(pair for found in totes.values() for pair in combinations(sorted(found), 2))
    return {(a, b): (n, each[a], each[b], n * len(totes) / (each[a] * each[b])) for (a, b), n in both.items()}


def test_pairs_equal_plain_counting_with_one_huge_tote(spark):
    rng = random.Random(2)
    rows = [(f"T{rng.randrange(40)}", rng.choice(["01/10/2025", "02/10/2025", None]), rng.choice(["1", "2", None]),
             f"P{rng.randrange(30)}{rng.choice(['', ' '])}", 1) for _ in range(900)]
    rows += [("HUGE", None, "1", f"P{i}", 2) for i in range(300)]
    rows += [(None, "01/10/2025", "1", "P1", 1), ("T1", "01/10/2025", "1", None, 1), ("ALONE", None, None, "only", 1), *rows[:50]]
    made = spark.createDataFrame(rows, SCHEMA)
    expected = counted(rows)
    for block in (20, 500):
        got = co_picked_products(made, block).collect()
        assert len(got) == len(expected)
        for r in got:
            assert (r.totes_both, r.totes_a, r.totes_b, pytest.approx(r.lift)) == expected[r.product_a, r.product_b]
    assert co_picked_products(made.limit(0)).count() == 0
