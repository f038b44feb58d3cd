import datetime as dt

import pytest

from totewise.operators import picklist

ALLOC = "line_id long, work_date date, store_no int, category string, tote_no int, units int"


def test_tote_code_and_printed_id(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 10, 5), 123, "2", 1, 4), (2, dt.date(2025, 7, 12), 123, "2", 1, 4),
                                (3, dt.date(2025, 12, 31), 123, "2", 1, 1)], ALLOC)
    got = {r.line_id: (r.tote_code, r.tote_id) for r in picklist.build_tote_code(df)
           .withColumn("tote_id", picklist.prefix_tote_id("tote_code")).collect()}
    assert got == {1: ("100500123012", "DA0500123012"), 2: ("071200123012", "D071200123012"),
                   3: ("123100123012", "DC3100123012")}


@pytest.mark.parametrize("store,tote", [(100000, 1), (123, 100)])
def test_tote_code_overflow_fails(spark, store, tote):
    df = spark.createDataFrame([(1, dt.date(2025, 10, 5), store, "2", tote, 1)], ALLOC)
    with pytest.raises(Exception, match="overflow"):
        picklist.build_tote_code(df).collect()


def test_labels_volume_and_numbering(spark):
    rows = [(3, dt.date(2025, 10, 5), 1, "2", 2, 5, "B", 1000), (1, dt.date(2025, 10, 5), 1, "2", 2, 5, "A", 2000),
            (2, dt.date(2025, 10, 5), 1, "2", 3, 1, "A", 2000), (4, dt.date(2025, 10, 5), 1, "2", 2, 2, "A", 10)]
    df = spark.createDataFrame(rows, ALLOC + ", product_code string, volume_e7 long")
    coded = picklist.build_tote_code(picklist.cluster_by_store_category(df))
    done = picklist.running_tote_volume(picklist.label_totes(coded))
    done = picklist.number_lines_in_tote(done.withColumnRenamed("units", "pick_qty"))
    got = {r.line_id: (r.tote_label, str(r.running_volume), r.no_in_tote) for r in done.collect()}
    # Tote 1 of this group stayed empty, so labels start at 2.
    assert got == {1: ("2/3", "0.0010000", 2), 3: ("2/3", "0.0015000", 3), 4: ("2/3", "0.0015020", 1),
                   2: ("3/3", "0.0002000", 1)}


def test_totes_of_different_years_with_one_code_are_numbered_apart(spark):
    rows = [(1, dt.date(2020, 10, 5), 1, "2", 1, 5, "A"), (2, dt.date(2025, 10, 5), 1, "2", 1, 5, "A"),
            (3, dt.date(2025, 10, 5), 1, "2", 1, 6, "B")]
    coded = picklist.build_tote_code(spark.createDataFrame(rows, ALLOC + ", product_code string"))
    assert coded.select("tote_code").distinct().count() == 1
    for listed in (coded, picklist.cluster_by_store_category(coded)):
        numbered = picklist.number_lines_in_tote(listed.withColumnRenamed("units", "pick_qty")).collect()
        assert {r.line_id: r.no_in_tote for r in numbered} == {1: 1, 2: 1, 3: 2}


def test_control_totals_has_five_stages_even_when_empty(spark):
    lines = spark.createDataFrame([], "eligible boolean, status string, pick_qty decimal(18,2), qty int")
    packed = spark.createDataFrame([], "units int, tote_code string")
    listed = spark.createDataFrame([], "pick_qty int, tote_code string")
    got = {r.stage: str(r.qty) for r in picklist.control_totals(lines, packed, packed, listed).collect()}
    assert got == {s: "0.00" for s in ("cleaned", "packable", "packed", "labelled", "pick_list")}


def test_look_alike_rows_merge_only_when_asked(spark):
    df = spark.createDataFrame([(1, "T1", "P", 2), (2, "T1", "P", 2), (3, "T1", "Q", 2)],
                               "line_id long, tote_code string, product_code string, pick_qty int")
    merged = picklist.merge_look_alike_rows(df).collect()
    assert sorted((r.line_id, r.product_code) for r in merged) == [(1, "P"), (3, "Q")]
