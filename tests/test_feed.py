import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from totewise import schemas
from totewise.functions import buddhist_work_date, lenient_decimal
from totewise.operators import master
from totewise.operators import feed
from totewise.sources import tables
from totewise.sources.tables import SchemaMismatch, read_pick_feed


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize("text,expected", [
    ("12/07/68", dt.date(2025, 7, 12)), ("12-07-25", dt.date(2025, 7, 12)),
    ("01/01/42", dt.date(2042, 1, 1)), ("01/01/43", dt.date(2000, 1, 1)),
    ("12/07/2025", dt.date(2020, 7, 12)), ("31/02/68", None), ("1/2/68", None),
    ("29/02/67", dt.date(2024, 2, 29)), ("", None), (None, None), ("DELIVERY_DATE", None),
])
def test_buddhist_work_date(spark, text, expected):
    assert _one(spark, text, buddhist_work_date) == expected


@pytest.mark.parametrize("text,expected", [
    ("5.00", "5.00"), (" 7 ", "7.00"), ("-3", "-3.00"), ("2.5", "2.50"), ("1.005", "1.01"),
    ("x", None), ("", None), ("n/a", None), ("1e3", None), (None, None), (".5", None),
])
def test_lenient_decimal(spark, text, expected):
    got = _one(spark, text, lambda c: lenient_decimal(c, 18, 2))
    assert (None if got is None else str(got)) == expected


FEED_ROW = dict((f"col{i}", None) for i in range(1, 18))


def _feed(spark, rows):
    full = []
    for line_id, values in rows:
        row = dict(FEED_ROW, **values)
        full.append((line_id, *[row[f"col{i}"] for i in range(1, 18)], "f.txt", dt.datetime(2025, 10, 4, 18)))
    return spark.createDataFrame(full, schemas.PICK_FEED)


def test_cleaning_rules(spark):
    # Feed lines, stores and products are made up for the test.
    rows = [
        (1, {"col4": "STORE_ID", "col6": "DELIVERY_DATE", "col17": "PICK_QTY"}),
        (2, {"col4": "123 ", "col6": "05/10/68", "col7": "1", "col9": "0200001", "col17": "5"}),
        (3, {"col4": "123", "col6": "05/10/68", "col7": "2", "col9": "1800001", "col17": "2"}),
        (4, {"col4": "124", "col6": "05/10/68", "col7": "3", "col9": "1800001 ", "col17": "2"}),
        (5, {"col4": "123", "col6": "05/10/68", "col7": "4", "col9": "0200002", "col17": "x"}),
        (6, {"col4": "123", "col6": "31/02/68", "col7": "5", "col9": "0200002", "col17": "3"}),
        (7, {"col4": "123", "col6": None, "col7": "6", "col9": "0200002", "col17": "3"}),
        (8, {"col4": "123", "col6": "delivery_date x", "col17": "3"}),
        (9, {"col4": "123", "col6": "05/10/68", "col7": "7", "col9": None, "col17": "0.5"}),
    ]
    routes = spark.createDataFrame(
        [("123 ", "on shelf  ", "Direct AM", "501"), ("123", "Standard", "Direct AM", "501")], schemas.ROUTES)
    lines = feed.clean_feed(_feed(spark, rows), routes)
    got = {r.line_id: (r.store_id, r.product_code, r.on_shelf, str(r.pick_qty)) for r in lines.collect()}
    assert got == {2: ("123", "0200001", True, "5.00"), 4: ("124", "1800001", False, "2.00"),
                   9: ("123", None, True, "0.50")}
    data = feed.drop_header_rows(_feed(spark, rows)).select("line_id").collect()
    assert sorted(r.line_id for r in data) == [2, 3, 4, 5, 6, 9]


def test_feed_schema_is_checked_per_file(spark, tmp_path):
    good = {f.name: [None] for f in schemas.PICK_FEED.fields}
    good["line_id"] = [1]
    table = pa.table(good, schema=pa.schema(
        [(f.name, pa.int64() if f.name == "line_id" else pa.timestamp("us") if f.name == "landed_at"
          else pa.string()) for f in schemas.PICK_FEED.fields]))
    pq.write_table(table, tmp_path / "a.parquet")
    assert read_pick_feed(spark, str(tmp_path)).count() == 1
    pq.write_table(table.drop(["col17"]), tmp_path / "b.parquet")
    with pytest.raises(SchemaMismatch):
        read_pick_feed(spark, str(tmp_path))


def test_proposed_weights_take_the_commonest_and_the_smaller_on_a_tie(spark):
    products = spark.createDataFrame([("A ", None), ("B", 0), ("C", 25000), ("D", -1), ("E", 22000), ("F", None)],
                                     "product_code string, weight_g long")
    weights = {"A": [5, 5, 7, 7, 9], "B": [3] * 1000 + [2], "C": [25000], "E": [1], "F": [None, 0, -2]}
    lines = spark.createDataFrame([(p, w) for p, found in weights.items() for w in found], "product_code string, feed_weight_g long")
    got = {r.product_code: (r.proposed_weight_g and int(r.proposed_weight_g), r.lines, r.agreeing_lines)
           for r in master.propose_product_weights(products, lines).collect()}
    assert got == {"A ": (5, 5, 2), "B": (3, 1001, 1000), "C": (25000, 1, 1), "D": (None, 0, 0), "F": (None, 0, 0)}


def test_ledger_spares_known_files_and_a_bad_new_file_still_fails(spark, tmp_path, monkeypatch):
    feed, ledger = str(tmp_path / "feed"), str(tmp_path / "ledger")
    monkeypatch.setattr(tables, "FOOTERS_AT_ONCE", 4)
    looked_at = []
    difference = tables.schema_difference
    monkeypatch.setattr(tables, "schema_difference", lambda spark, file, schema: looked_at.append(file) or difference(spark, file, schema))
    rows = spark.range(40).repartition(20).selectExpr("id AS line_id", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                                                                    for f in schemas.PICK_FEED.fields[1:]])
    rows.write.parquet(feed)
    files = len(spark.read.parquet(feed).inputFiles())
    for expected in (files, 0):
        assert read_pick_feed(spark, feed, ledger=ledger).count() == 40
        assert len(looked_at) == expected
        looked_at.clear()
    rows.limit(1).coalesce(1).write.mode("append").parquet(feed)
    read_pick_feed(spark, feed, ledger=ledger)
    assert len(looked_at) == 1
    rows.limit(1).coalesce(1).drop("col3").write.mode("append").parquet(feed)
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="col3"):
            read_pick_feed(spark, feed, ledger=ledger)
