"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from totewise.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("n", f"{v:.9g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} duckdb={sum(b.values())}\n only spark: {only_a}\n only duckdb: {only_b}"


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    s_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    d_rows = rel.fetchall()
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    ok = rows_of(s_rows) == rows_of(d_rows)
    return ok, "" if ok else diff(s_rows, d_rows)


# Job name and the reference query stating its result.
REFERENCE_QUERIES = {
    "trace_order_fulfilment": "ORDER_TRACE",
    "supplier_scorecard": "SUPPLIER_WEEKS",
    "propose_product_weights": "PROPOSED_WEIGHTS",
    "co_picked_products": "PRODUCTS_SHARING_TOTES",
    "store_category_fill_trend": "WEEKLY_FILL",
    "tote_weight_outliers": "TOTE_WEIGHT_OUTLIERS",
    "pick_walk_length": "TOTE_WALK_LENGTHS",
    "oversize_by_product": "OVERSIZE_IMPACT_BY_PRODUCT_WEEK",
    "format_manifest": "PRINTED_MANIFEST_FIELDS",
    "tote_manifest": "TRAILING_WEEK_MANIFEST",
    "format_summary": "DELIVERY_SUMMARY_TEXT",
    "delivery_report": "DELIVERY_SUMMARY_TEXT",
    "stage_totals_by_day": "UNITS_PER_STAGE_AND_DAY",
    "store_tote_trend": "STORE_DAILY_TOTES",
    "empty_first_totes": "GROUPS_WITH_EMPTY_FIRST_TOTE",
    "drop_header_rows": "FEED_DATA_ROWS",
    "parse_work_date": "FEED_WORK_DATES",
    "type_pick_lines": "TYPED_FEED_LINES",
    "flag_on_shelf": "ON_SHELF_FLAGS",
    "filter_eligible_lines": "ELIGIBLE_FEED_LINES",
    "assign_line_ids": "LANDING_ORDER_NUMBERS",
    "resolve_run_date": "EARLIEST_WORK_DATE",
    "store_directory": "STORE_NAMES",
    "late_feed_lines": "LINES_LANDED_AFTER_WORK_DATE",
    "feed_file_audit": "FEED_FILE_SUMMARY",
    "register_new_products": "PRODUCTS_WITH_NEW_CODES",
    "assign_slot_products": "SLOTS_WITH_FEED_PRODUCTS",
    "enrich_from_master": "LINES_WITH_MASTER_VALUES",
    "attach_pick_location": "LINES_WITH_WALK_POSITION",
    "derive_unit_load": "UNIT_LOADS",
    "split_packable_lines": "PACKABLE_STATUS",
    "sequence_for_packing": "PACKING_SEQUENCE",
    "find_key_conflicts": "KEY_CONFLICTS",
    "products_missing_load_data": "PRODUCTS_THAT_CANNOT_PACK",
    "unknown_products_in_feed": "UNKNOWN_FEED_PRODUCTS",
    "pack_totes": "TOTE_ALLOCATIONS",
    "oversize_units": "OVERSIZE_LINES",
    "label_totes": "TOTE_LABELS",
    "running_tote_volume": "RUNNING_TOTE_VOLUMES",
    "build_tote_code": "TOTE_CODES",
    "build_pick_list": "PICK_LIST_ROWS",
    "backfill_pick_list": "BACKFILLED_PICK_LIST",
    "number_lines_in_tote": "TOTE_LINE_NUMBERS",
    "prefix_tote_id": "PRINTED_TOTE_IDS",
    "split_totes": "SPLIT_TOTE_ROWS",
    "control_totals": "STAGE_UNIT_TOTALS",
    "daily_tote_needs": "STORE_DAY_TOTE_NEEDS",
    "tote_fill_rates": "TOTE_FILL",
    "rejected_lines_by_reason": "REJECTIONS_BY_REASON",
    "shred_receipts": "SHREDDED_RECEIPTS",
    "normalize_receipts": "NORMALIZED_RECEIPTS",
    "stamp_prior_qty": "STAMPED_NOTES",
    "overwrite_received_qty": "OVERWRITTEN_QUANTITIES",
    "reconcile_received_qty": "RECONCILED_QUANTITIES",
    "sync_receipts": "SYNCED_PLANNED_LINES",
    "receipt_shortfall": "RECEIPT_SHORTFALLS",
    "unmatched_receipts": "UNMATCHED_RECEIPT_KEYS",
    "unparsable_receipts": "UNPARSABLE_RECEIPT_ROWS",
    "duplicate_receipts": "REPEATED_RECEIPT_KEYS",
    "resent_payloads": "RESENT_BODIES",
    "filter_trailing_days": "TRAILING_WEEK_ROWS",
    "tote_totals": "ARCHIVED_TOTE_TOTALS",
    "attach_delivery_mode": "ARCHIVED_STORE_MODES",
    "gross_weight": "TOTE_GROSS_WEIGHTS",
    "classify_tote": "TOTE_TYPES",
    "delivery_crosstab": "DELIVERY_MODE_CROSSTAB",
    "add_margins": "CROSSTAB_WITH_MARGINS",
    "dedupe_pick_history": "ARCHIVED_LINES_ONCE",
    "daily_weight_by_mode": "DAILY_GROSS_BY_MODE",
    "approx_distinct_products_per_store": "STORE_PRODUCT_COUNTS",
    "validate_catalog_rows": "VALIDATED_SUBMISSIONS",
    "list_catalog": "CATALOG_LISTING",
}
