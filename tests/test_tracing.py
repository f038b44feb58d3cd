"""Orders traced to the tote and supplier scores, with expected values worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal

from totewise.operators.tracing import supplier_scorecard, trace_order_fulfilment

DAY = dt.date(2025, 10, 5)
EARLY, LATE = dt.datetime(2025, 10, 5, 8), dt.datetime(2025, 10, 5, 9)


def trace(spark, ordered=(), received=(), packed=()):
    lines = spark.createDataFrame([(DAY, "1 ", p, Decimal(q)) for p, q in ordered],
                                  "work_date date, store_id string, product_code string, pick_qty decimal(18,2)")
    receipts = spark.createDataFrame(
        [("2025-10-05", "1", p, batch, q, at, payload, place) for p, batch, q, at, payload, place in received],
        "payload_date string, store_id string, product_code string, batch_no string, received_qty int, received_at timestamp_ntz, "
        "payload_id long, position int")
    history = spark.createDataFrame([(line, "05/10/2025", tote, "1", p, q) for line, tote, p, q in packed],
                                    "line_id long, work_date string, tote_id string, store_id string, product_code string, pick_qty int")
    rows = trace_order_fulfilment(lines, receipts, history).collect()
    assert all((r.work_date, r.store_id) == (DAY, "1") for r in rows)
    return {r.product_code: (float(r.ordered_units), r.received_units, r.packed_units, float(r.short_units), r.lost_at) for r in rows}


def test_each_place_where_units_can_be_lost(spark):
    got = trace(spark, ordered=[("whole", 5), ("supplier", 5), ("packer", 5), ("packer ", 1), ("unknown", 2), ("half", "1.5")],
                received=[("whole", "01", 5, LATE, 1, 0), ("supplier", "01", 3, LATE, 1, 1), ("packer", "01", 6, LATE, 1, 2),
                          ("extra", "01", 4, LATE, 1, 3)],
                packed=[(1, "D1", "whole", 5), (2, "D1", "supplier", 3), (3, "D1", "packer", 4), (4, "D1", "surplus", 2)])
    assert got == {
        "whole": (5, 5, 5, 0, None), "supplier": (5, 3, 3, 2, "receipt"), "packer": (6, 6, 4, 2, "packing"),
        "unknown": (2, 0, 0, 2, "receipt"), "half": (1.5, 0, 0, 1.5, "receipt"), "extra": (0, 4, 0, 0, None),
        "surplus": (0, 0, 2, -2, None)}


def test_only_the_latest_receipt_of_a_batch_counts_and_repeated_archive_rows_count_once(spark):
    got = trace(spark,
                received=[("A", "01", 9, EARLY, 7, 0), ("A", "01", 1, LATE, 1, 0), ("A", "01", 2, LATE, 2, 0), ("A", "01", 3, LATE, 2, 1),
                          ("A", "02", 10, EARLY, 1, 5), ("A", None, 100, EARLY, 1, 6), ("A", None, 200, EARLY, 1, 7),
                          ("A", "03", 50, EARLY, 1, 8), ("A", "03", None, LATE, 1, 8)],
                packed=[(1, "D1", "A", 4), (1, "D1", "A", 4), (2, "D2", "A", 4), (3, None, "A", 4)])
    assert got == {"A": (0, 213, 8, -8, None)}


def test_rows_without_a_date_store_or_product_are_left_out(spark):
    lines = spark.createDataFrame([(None, "1", "A", 1), (DAY, None, "A", 1), (DAY, "1", None, 1)],
                                  "work_date date, store_id string, product_code string, pick_qty int")
    receipts = spark.createDataFrame([("05/10/2025", "1", "A", "01", 1, LATE, 1, 0)],
                                     "payload_date string, store_id string, product_code string, batch_no string, received_qty int, "
                                     "received_at timestamp_ntz, payload_id long, position int")
    history = spark.createDataFrame([(1, "2025-10-05", "D1", "1", "A", 1)],
                                    "line_id long, work_date string, tote_id string, store_id string, product_code string, pick_qty int")
    assert trace_order_fulfilment(lines, receipts, history).count() == 0


def test_unreadable_quantities_are_counted_and_not_summed(spark):
    fields = ("delivery_date supplier_code product_code store_id batch_no supplier_name order_qty receive_qty sup_not_ship not_pick "
              "not_receive wh_not_ship").split()
    rows = [("2025-10-05", "S ", "A", "1", "1", "Zeta", "10", "7", "3", "x", None, " 1 "),     # a Sunday
            ("2025-09-29", "S", "B", "1", "1", "Alfa", "10", " +10 ", "0", "0", "0", "0"),     # the Monday before
            ("2025-10-01", "S", "C", "1", "1", None, "5", "abc", "9", "9", "9", "9"),          # unreadable
            ("2025-10-01", "S", "D", "1", "1", None, None, "5", "9", "9", "9", "9"),           # unreadable
            ("2025-10-06", "S", "A", "1", "1", "Beta", "0", "2", None, None, None, None),      # the next week
            ("soon", "S", "A", "1", None, None, "4", "1", None, None, None, None),
            ("soon", "S", "A", "1", None, None, "4", "2", None, None, None, None),             # replaces the one before
            ("2025-10-05", "S", "A ", "1", "01", "Zeta", "10", "8", "2", "x", None, "1")]      # replaces the first
    made = spark.createDataFrame([(EARLY, i, 0, *r) for i, r in enumerate(rows)],
                                 "received_at timestamp_ntz, payload_id long, position int, " + ", ".join(f"{f} string" for f in fields))
    got = {r.week_start: tuple(r)[2:] for r in supplier_scorecard(made).collect()}
    assert got == {dt.date(2025, 9, 29): ("Alfa", 4, 2, 20, 18, 2, 0, 0, 1, 0.9),
                   dt.date(2025, 10, 6): ("Beta", 1, 0, 0, 2, 0, 0, 0, 0, None),
                   None: (None, 1, 0, 4, 2, 0, 0, 0, 0, 0.5)}
