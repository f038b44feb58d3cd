import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.packing_model import pack_units, pack_units_float
from totewise.operators.packing import oversize_units, pack_totes, pack_totes_float, sequence_for_packing

SCHEMA = ("line_id bigint, work_date date, store_no int, category string, loc string, zone int, "
          "unit_weight_g bigint, volume_e7 bigint, qty int")
DAY = dt.date(2025, 10, 5)


def _lines(spark, groups):
    """groups: {(date, store, category): [(weight, volume, qty), ...]} in packing order."""
    rows, line_id = [], 0
    for (day, store, cat), lines in groups.items():
        for seq, (w, v, q) in enumerate(lines):
            line_id += 1
            rows.append((line_id, day, store, cat, f"L{seq:04d}", 1, w, v, q))
    return spark.createDataFrame(rows, SCHEMA)


def _result(df):
    return {(r.line_id, r.tote_no): r.units for r in df.collect()}


GOLDEN = [
    ("weight binds", [(5000, 3500, 10)], {(1, 1): 4, (1, 2): 4, (1, 3): 2}),
    ("volume binds", [(100, 87500, 9)], {(1, 1): 4, (1, 2): 4, (1, 3): 1}),
    ("cap inclusive", [(11000, 3500, 2)], {(1, 1): 2}),
    ("load carries over", [(5000, 3500, 5), (1000, 3500, 20)],
     {(1, 1): 4, (1, 2): 1, (2, 2): 17, (2, 3): 3}),
    ("no going back", [(15000, 3500, 1), (10000, 3500, 1), (5000, 3500, 1)],
     {(1, 1): 1, (2, 2): 1, (3, 2): 1}),
    ("volume rounded up", [(100, 116667, 3)], {(1, 1): 2, (1, 2): 1}),
    ("oversize first", [(25000, 3500, 2), (1000, 3500, 1)], {(1, 2): 1, (1, 3): 1, (2, 4): 1}),
    ("weightless after oversize", [(25000, 3500, 1), (0, 3500, 3)], {(1, 2): 1, (2, 3): 3}),
    ("null weight", [(1000, 3500, 1), (None, 3500, 2), (1000, 3500, 1)],
     {(1, 1): 1, (2, 2): 1, (2, 3): 1, (3, 4): 1}),
]


@pytest.mark.parametrize("name,lines,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_cases(spark, name, lines, expected):
    df = _lines(spark, {(DAY, 123, "2"): lines})
    assert _result(pack_totes(df)) == expected


def test_float_drift_at_exact_fill(spark):
    # Twenty units of 0.00175 fill 0.035 exactly; doubles overshoot on the last unit.
    df = _lines(spark, {(DAY, 123, "2"): [(100, 17500, 20)]})
    assert _result(pack_totes(df)) == {(1, 1): 20}
    assert _result(pack_totes_float(df)) == {(1, 1): 19, (1, 2): 1}


def test_groups_restart_and_do_not_mix(spark):
    groups = {(DAY, 1, "2"): [(11000, 3500, 3)], (DAY, 1, "3"): [(11000, 3500, 3)],
              (DAY + dt.timedelta(days=1), 1, "2"): [(11000, 3500, 1)]}
    got = pack_totes(_lines(spark, groups)).collect()
    by_line = {}
    for r in got:
        by_line.setdefault(r.line_id, {})[r.tote_no] = r.units
    assert by_line == {1: {1: 2, 2: 1}, 2: {1: 2, 2: 1}, 3: {1: 1}}


def test_large_profile_uses_large_cap(spark):
    df = _lines(spark, {(DAY, 5, "1"): [(10, 200000, 4)]})
    assert _result(pack_totes(df, "2")) == {(1, 1): 3, (1, 2): 1}
    assert _result(pack_totes(df, "1")) == {(1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 1}


line_st = st.tuples(
    st.one_of(st.none(), st.integers(0, 30000), st.sampled_from([0, 1000, 5500, 11000, 22000])),
    st.one_of(st.integers(1, 400000), st.sampled_from([17500, 35000, 87500, 116667, 350000])),
    st.integers(1, 40),
)
groups_st = st.dictionaries(
    st.tuples(st.sampled_from([DAY, DAY + dt.timedelta(days=3)]), st.integers(1, 4), st.sampled_from(["1", "2", "11"])),
    st.lists(line_st, min_size=1, max_size=12), min_size=1, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=groups_st)
def test_matches_unit_model(spark, groups):
    df = _lines(spark, groups)
    expected, expected_float, line_id = {}, {}, 0
    for lines in groups.values():
        ids = list(range(line_id + 1, line_id + 1 + len(lines)))
        line_id += len(lines)
        keyed = [(i, w, v, q) for i, (w, v, q) in zip(ids, lines)]
        expected.update(pack_units(keyed))
        expected_float.update(pack_units_float(keyed))
    assert _result(pack_totes(df)) == expected
    assert _result(pack_totes_float(df)) == expected_float


def test_independent_of_input_order_and_partitions(spark):
    groups = {(DAY, s, c): [(700 * (i % 5), 9000 + 1000 * i, 3 + i % 7) for i in range(9)]
              for s in range(1, 6) for c in ("1", "2")}
    df = _lines(spark, groups)
    base = _result(pack_totes(df))
    shuffled = df.orderBy(F.rand(7)).repartition(13)
    assert _result(pack_totes(shuffled)) == base
    per_line = {}
    for (line, _), units in base.items():
        per_line[line] = per_line.get(line, 0) + units
    qty = {r.line_id: r.qty for r in df.collect()}
    assert per_line == qty


def test_sequence_orders_by_location_zone_weight_qty_line(spark):
    rows = [(1, DAY, 1, "2", "B", 1, 100, 10, 1), (2, DAY, 1, "2", "A", 2, 100, 10, 1),
            (3, DAY, 1, "2", "A", 1, None, 10, 1), (4, DAY, 1, "2", "A", 1, 500, 10, 1),
            (5, DAY, 1, "2", "A", 1, 500, 10, 3), (6, DAY, 1, "2", "A", 1, 500, 10, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    seq = {r.line_id: r.pack_seq for r in sequence_for_packing(df).collect()}
    assert seq == {5: 1, 6: 2, 4: 3, 3: 4, 2: 5, 1: 6}


def test_oversize_units_reports_reasons_and_caps(spark):
    rows = [(1, DAY, 1, "2", "A", 1, None, 10, 1), (2, DAY, 1, "2", "A", 1, 22001, 10, 1),
            (3, DAY, 1, "2", "A", 1, 10, 350001, 1), (4, DAY, 1, "2", "A", 1, 30000, 400000, 2),
            (5, DAY, 1, "2", "A", 1, 22000, 350000, 1)]
    got = {r.line_id: (r.reason, r.weight_cap_g, r.volume_cap_e7)
           for r in oversize_units(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("no_weight", 22000, 350000), 2: ("weight", 22000, 350000),
                   3: ("volume", 22000, 350000), 4: ("weight_and_volume", 22000, 350000)}
