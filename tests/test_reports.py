import datetime as dt
from decimal import Decimal

from totewise.operators import reports

SUMMARY = "delivery_mode string, small bigint, large bigint, full_case bigint, outside bigint"


def test_margins_on_mock_counts(spark):
    rows = [("1", 411, 103, None, None), ("2", 321, 208, None, None), ("3", 230, 51, None, None),
            ("4", 424, None, None, 18), ("5", 950, 248, None, None), ("6", None, 451, None, 22),
            ("7", None, 372, None, 24), ("8", 1721, 275, None, None)]
    out = reports.add_margins(spark.createDataFrame(rows, SUMMARY))
    got = {r.delivery_mode: (r.small, r.large, r.outside, r.total) for r in out.collect()}
    assert got["Grand Total"] == (4057, 1708, 64, 5829)
    assert got["4"] == (424, None, 18, 442)
    shown = {r.delivery_mode: (r.small, r.outside, r.total) for r in reports.format_summary(out).collect()}
    assert shown["Grand Total"] == ("4,057", "64", "5,829")
    assert shown["6"] == ("", "22", "473")


def test_margins_of_nothing_is_one_zero_row(spark):
    out = reports.add_margins(spark.createDataFrame([], SUMMARY)).collect()
    assert [(r.delivery_mode, r.small, r.total) for r in out] == [("Grand Total", 0, 0)]
    zero = reports.format_summary(reports.add_margins(spark.createDataFrame([], SUMMARY)), blank_zero=False)
    assert zero.first().total == "0"


def test_classification_and_gross_weight(spark):
    schema = "tote_id string, delivery_mode string, route_no string, volume decimal(38,7), weight_kg decimal(38,4)"
    rows = [("D1005001230121", "CDC KK", "501", Decimal("0.01"), Decimal("10")),
            ("A", None, "701", Decimal("0.01"), Decimal("1")), ("B", None, "905", Decimal("0.01"), Decimal("1")),
            ("C", None, "1702", Decimal("0.01"), Decimal("1")), ("D", None, "501", Decimal("0.035"), Decimal("1")),
            ("E", None, "501", Decimal("0.0350001"), Decimal("1")), ("F", None, "501", None, None),
            ("G", "cdc nr  ", "501", Decimal("0.01"), Decimal("1"))]
    df = reports.classify_tote(reports.gross_weight(spark.createDataFrame(rows, schema)))
    got = {r.tote_id: (r.tote_type, None if r.gross_kg is None else str(r.gross_kg)) for r in df.collect()}
    assert got == {"D1005001230121": ("outside", "10.0000"), "A": ("large", "4.1000"), "B": ("large", "4.1000"),
                   "C": ("large", "4.1000"), "D": ("small", "4.1000"), "E": ("large", "4.1000"),
                   "F": ("large", None), "G": ("large", "4.1000")}


def test_trailing_days_window(spark):
    rows = [(i, d) for i, d in enumerate(["29/09/2025", "30/09/2025", "06/10/2025", "07/10/2025", "31/02/2025", "x"])]
    df = spark.createDataFrame(rows, "line_id long, work_date string")
    kept = sorted(r.work_day for r in reports.filter_trailing_days(df, dt.date(2025, 10, 6)).collect())
    assert kept == [dt.date(2025, 9, 30), dt.date(2025, 10, 6), dt.date(2025, 10, 7)]


def test_full_case_rule_is_optional(spark):
    from pyspark.sql import functions as F
    rows = [("m", "small", 1), ("m", "large", 2), ("m", "large", 30), (None, "outside", 1)]
    df = spark.createDataFrame(rows, "delivery_mode string, tote_type string, qty long")
    plain = {r.delivery_mode: tuple(r)[1:] for r in reports.delivery_crosstab(df).collect()}
    assert plain == {"m": (1, 2, None, None), None: (None, None, None, 1)}
    ruled = {r.delivery_mode: tuple(r)[1:] for r in reports.delivery_crosstab(df, F.col("qty") >= 30).collect()}
    assert ruled == {"m": (1, 1, 1, None), None: (None, None, None, 1)}


def test_a_tote_with_a_missing_store_name_counts_once(spark):
    totals = spark.createDataFrame(
        [("D100500123011", "05/10/2025", "123", "Shop", "0401", "1/1", 4, Decimal("2.0"), Decimal("0.01")),
         ("D100500123011", "05/10/2025", "123 ", None, "0401", "1/1", 6, Decimal("3.0"), Decimal("0.02"))],
        "tote_id string, work_date string, store_id string, store_name string, route_no string, tote_label string, "
        "qty long, weight_kg decimal(38,4), volume decimal(38,7)")
    row = reports.whole_totes(totals).collect()
    assert [(r.store_id, r.store_name, r.qty, r.weight_kg) for r in row] == [("123", "Shop", 10, Decimal("5.0"))]
    assert [r.totes for r in reports.store_tote_trend(reports.whole_totes(totals)).collect()] == [1]
