"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is a complete query over the warehouse tables registered as
views under their own names. They restate each job's rules in plain SQL,
independently of the Spark code, so tests can compare the two row for row.
Shared fragments are common table expressions, named for what they compute.
"""

from __future__ import annotations

# Integer text: optional sign and digits, blanks around.
_INT_RE = r"'\s*[+-]?[0-9]+\s*'"
# Plain decimal text: optional sign, digits, optional fraction, blanks around.
_NUM_RE = r"'\s*[+-]?[0-9]+(\.[0-9]+)?\s*'"


def _int_piece(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_INT_RE}) THEN TRY_CAST(trim({expr}) AS INTEGER) END"


def _num(expr: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_NUM_RE}) THEN TRY_CAST(trim({expr}) AS DECIMAL({p},{s})) END"


# Feed rows with their positional date pieces.
FEED_DATE_PIECES = f"""
feed_pieces AS (
  SELECT f.*,
    {_int_piece("substring(col6, 1, 2)")} AS d_day,
    {_int_piece("substring(col6, 4, 2)")} AS d_month,
    {_int_piece("substring(col6, 7, 2)")} AS d_yy
  FROM pick_feed f
)"""

# Every feed row typed, with is_data (not a header row) and the on-shelf flag.
TYPED_FEED = FEED_DATE_PIECES + f""",
feed_dates AS (
  SELECT *, 2000 + d_yy - CASE WHEN d_yy >= 43 THEN 43 ELSE 0 END AS d_year FROM feed_pieces
),
typed_feed AS (
  SELECT line_id, source_file, landed_at,
    (col6 IS NOT NULL AND strpos(upper(col6), 'DELIVERY_DATE') = 0) AS is_data,
    CASE WHEN d_day IS NOT NULL AND d_month IS NOT NULL AND d_yy IS NOT NULL AND d_year >= 0
         THEN CAST(try_strptime(printf('%04d-%02d-%02d', d_year, d_month, d_day), '%Y-%m-%d') AS DATE)
    END AS work_date,
    col1 AS shift_no, col2 AS shift_name, col3 AS route_no, rtrim(col4) AS store_id,
    col5 AS store_name, col6 AS delivery_date, col7 AS line_no, col7 AS bin_loc, col8 AS slot,
    rtrim(col9) AS product_code, col10 AS product_name, col11 AS product_size,
    trim(col12) AS size_note,
    {_num("col13", 18, 3)} AS feed_weight_g,
    {_num("col14", 18, 2)} AS width,
    {_num("col15", 18, 2)} AS length,
    {_num("col16", 18, 2)} AS height,
    {_num("col17", 18, 2)} AS pick_qty,
    starts_with(rtrim(col9), '18') AS is_18
  FROM feed_dates
),
shelf_stores AS (
  SELECT DISTINCT rtrim(store_id) AS s FROM routes WHERE upper(rtrim(store_type)) = 'ON SHELF'
),
flagged_feed AS (
  SELECT t.*, (s.s IS NOT NULL) AS on_shelf,
    (t.is_data AND coalesce(t.pick_qty > 0, false) AND t.work_date IS NOT NULL
     AND NOT (coalesce(t.is_18, false) AND s.s IS NOT NULL)) AS eligible
  FROM typed_feed t LEFT JOIN shelf_stores s ON t.store_id = s.s
),
eligible_lines AS (SELECT * FROM flagged_feed WHERE eligible)"""

# One product row per code without trailing blanks (smallest stored code).
PRODUCT_LOOKUP = """
product_lookup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, rtrim(product_code) AS pcode,
           row_number() OVER (PARTITION BY rtrim(product_code) ORDER BY product_code) AS rn
    FROM products p) WHERE rn = 1
)"""

# Per product code: smallest location (NULL read as '1'), its smallest zone, and the row count.
LOCATION_LOOKUP = """
loc_rows AS (
  SELECT rtrim(product_code) AS lcode, coalesce(rtrim(loc), '1') AS l, zone FROM pick_locations
),
loc_best AS (SELECT lcode, min(l) AS loc, count(*) AS n FROM loc_rows GROUP BY lcode),
location_lookup AS (
  SELECT b.lcode, b.loc, b.n, min(r.zone) AS zone
  FROM loc_best b LEFT JOIN loc_rows r ON r.lcode = b.lcode AND r.l = b.loc
  GROUP BY b.lcode, b.loc, b.n
)"""


def _enriched(source: str = "eligible_lines", cap_e7: int = 350000, units_col: str = "qty_small") -> str:
    """Lines of ``source`` with master values, location, unit load and packable status."""
    return f""",{PRODUCT_LOOKUP},{LOCATION_LOOKUP},
enriched AS (
  SELECT e.* EXCLUDE (width, length, height),
    p.pcode IS NOT NULL AS matched,
    CASE WHEN p.pcode IS NOT NULL THEN p.weight_g ELSE e.feed_weight_g END AS weight_g,
    CASE WHEN p.pcode IS NOT NULL THEN p.width ELSE e.width END AS width,
    CASE WHEN p.pcode IS NOT NULL THEN p.length ELSE e.length END AS length,
    CASE WHEN p.pcode IS NOT NULL THEN p.height ELSE e.height END AS height,
    e.width AS feed_width, e.length AS feed_length, e.height AS feed_height,
    p.barcode, p.category, p.default_bin AS master_bin, p.product_name AS master_name,
    coalesce(p.{units_col}, 1) AS units_per_tote,
    coalesce(l.loc, '1') AS loc, coalesce(l.zone, 999) AS zone, coalesce(l.n, 0) AS n_locations
  FROM {source} e
  LEFT JOIN product_lookup p ON e.product_code = p.pcode
  LEFT JOIN location_lookup l ON e.product_code = l.lcode
),
loaded AS (
  SELECT *,
    CAST(round(weight_g, 0) AS BIGINT) AS unit_weight_g,
    CASE WHEN matched AND units_per_tote > 0 THEN ({2 * cap_e7} + units_per_tote) // (2 * units_per_tote)
         WHEN matched AND units_per_tote < 0 THEN -(({2 * cap_e7} - units_per_tote) // (-2 * units_per_tote))
    END AS volume_e7,
    TRY_CAST(trunc(pick_qty) AS INTEGER) AS qty,
    CASE WHEN regexp_full_match(store_id, {_INT_RE}) THEN TRY_CAST(trim(store_id) AS INTEGER) END AS store_no
  FROM enriched
),
checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(qty > 0, false) THEN 'no_quantity'
         WHEN NOT coalesce(volume_e7 > 0, false) THEN 'no_volume'
         WHEN category IS NULL THEN 'no_category'
         WHEN store_no IS NULL THEN 'bad_store'
         WHEN product_code IS NULL OR line_no IS NULL THEN 'no_product'
         WHEN unit_weight_g < 0 THEN 'negative_weight'
         ELSE 'packable' END AS status
  FROM loaded
),
packable AS (
  SELECT *, row_number() OVER (PARTITION BY work_date, store_no, category
      ORDER BY loc, zone, unit_weight_g DESC NULLS LAST, qty DESC, line_id) AS pack_seq
  FROM checked WHERE status = 'packable'
)"""


def _packed(wcap: int = 22000, vcap: int = 350000) -> str:
    """Recursive next-fit packing: one step per line in pack_seq order, all groups at once."""
    step = f"""
    coalesce(n.unit_weight_g, {wcap + 1}) AS x_w, n.volume_e7 AS x_v, n.qty AS x_q,
    CASE WHEN s.load_w > {wcap} OR s.load_v > {vcap} THEN 0
         ELSE least(x_q, ({vcap} - s.load_v) // x_v,
                    CASE WHEN x_w > 0 THEN ({wcap} - s.load_w) // x_w ELSE x_q END) END AS x_k,
    greatest(1, least({vcap} // x_v, CASE WHEN x_w > 0 THEN {wcap} // x_w ELSE {vcap} // x_v END)) AS x_per,
    x_q - x_k AS x_rest,
    CASE WHEN x_rest = 0 THEN 0 ELSE (x_rest + x_per - 1) // x_per END AS x_fresh,
    x_rest - (x_fresh - 1) * x_per AS x_last,
    s.tote AS x_open,
    CASE WHEN x_rest = 0 THEN s.tote ELSE s.tote + x_fresh END AS x_tote,
    CASE WHEN x_rest = 0 THEN s.load_w + x_q * x_w ELSE x_last * x_w END AS x_load_w,
    CASE WHEN x_rest = 0 THEN s.load_v + x_q * x_v ELSE x_last * x_v END AS x_load_v"""
    return f""",
start_state AS (
  SELECT work_date, store_no, category, 0 AS pack_seq, CAST(1 AS BIGINT) AS tote,
         CAST(0 AS BIGINT) AS load_w, CAST(0 AS BIGINT) AS load_v
  FROM packable GROUP BY work_date, store_no, category
),
steps AS (
  SELECT * FROM (
    WITH RECURSIVE walk(work_date, store_no, category, pack_seq, line_id, open_tote, k, per, fresh,
                        last_units, tote, load_w, load_v) AS (
      SELECT s.work_date, s.store_no, s.category, s.pack_seq, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
             CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
             s.tote, s.load_w, s.load_v
      FROM start_state s
      UNION ALL
      SELECT x.work_date, x.store_no, x.category, x.pack_seq, x.line_id, x.x_open, x.x_k, x.x_per,
             x.x_fresh, x.x_last, x.x_tote, x.x_load_w, x.x_load_v
      FROM (SELECT n.work_date, n.store_no, n.category, n.pack_seq, n.line_id, {step}
            FROM walk s JOIN packable n
              ON n.work_date = s.work_date AND n.store_no = s.store_no AND n.category = s.category
             AND n.pack_seq = s.pack_seq + 1) x
    )
    SELECT * FROM walk WHERE line_id IS NOT NULL)
),
allocations AS (
  SELECT line_id, work_date, store_no, category, CAST(open_tote AS INTEGER) AS tote_no, CAST(k AS INTEGER) AS units
  FROM steps WHERE k > 0
  UNION ALL
  SELECT line_id, work_date, store_no, category, CAST(open_tote + j AS INTEGER) AS tote_no,
         CAST(CASE WHEN j < fresh THEN per ELSE last_units END AS INTEGER) AS units
  FROM steps, range(1, fresh + 1) AS r(j)
  WHERE fresh > 0
)"""


def _with(*parts: str) -> str:
    body = "".join(parts).lstrip().lstrip(",")
    return "WITH " + body.strip()


FEED_DATA_ROWS = """
SELECT line_id, col1, col2, col3, col4, col5, col6, col7, col8, col9, col10, col11, col12, col13,
       col14, col15, col16, col17
FROM pick_feed
WHERE col6 IS NOT NULL AND strpos(upper(col6), 'DELIVERY_DATE') = 0
"""

FEED_WORK_DATES = _with(TYPED_FEED) + """
SELECT line_id, delivery_date, work_date FROM typed_feed WHERE is_data
"""

TYPED_FEED_LINES = _with(TYPED_FEED) + """
SELECT line_id, work_date, shift_no, shift_name, route_no, store_id, store_name, delivery_date,
       line_no, bin_loc, slot, product_code, product_name, product_size, size_note, feed_weight_g,
       width, length, height, pick_qty, is_18
FROM typed_feed WHERE is_data
"""

ON_SHELF_FLAGS = _with(TYPED_FEED) + """
SELECT line_id, store_id, on_shelf FROM flagged_feed WHERE is_data
"""

ELIGIBLE_FEED_LINES = _with(TYPED_FEED) + """
SELECT line_id, work_date, store_id, product_code, line_no, pick_qty, on_shelf FROM eligible_lines
"""

LANDING_ORDER_NUMBERS = """
SELECT line_id, row_number() OVER (ORDER BY landed_at, source_file, line_id) AS row_no FROM pick_feed
"""

EARLIEST_WORK_DATE = _with(TYPED_FEED) + """
SELECT coalesce(min(work_date), DATE '2025-10-06') AS run_date FROM eligible_lines
"""

STORE_NAMES = _with(TYPED_FEED) + """
SELECT store_id, min(store_name) AS store_name, count(DISTINCT store_name) AS n_names
FROM eligible_lines WHERE store_id IS NOT NULL AND store_name IS NOT NULL GROUP BY store_id
"""

LINES_LANDED_AFTER_WORK_DATE = _with(TYPED_FEED) + """
SELECT line_id, work_date, source_file, landed_at,
       CAST(date_diff('day', work_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM eligible_lines WHERE work_date <= CAST(landed_at AS DATE)
"""

FEED_FILE_SUMMARY = _with(TYPED_FEED) + """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE NOT is_data) AS header_rows,
       count(*) FILTER (WHERE eligible) AS eligible_lines,
       CAST(coalesce(sum(pick_qty) FILTER (WHERE eligible), 0) AS DECIMAL(28,2)) AS units,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(line_id) AS min_line_id, max(line_id) AS max_line_id
FROM flagged_feed GROUP BY source_file
"""

PRODUCTS_WITH_NEW_CODES = _with(TYPED_FEED) + """,
first_line AS (
  SELECT product_code, arg_min_null(product_name, line_id) AS product_name,
         arg_min_null(feed_weight_g, line_id) AS weight_g
  FROM eligible_lines WHERE product_code IS NOT NULL GROUP BY product_code
)
SELECT product_code, product_name, weight_g, barcode, category, qty_small, po_group, false AS is_new
FROM products
UNION ALL
SELECT f.product_code, f.product_name, f.weight_g, NULL, NULL, NULL, 0, true
FROM first_line f WHERE f.product_code NOT IN (SELECT rtrim(product_code) FROM products)
"""

SLOTS_WITH_FEED_PRODUCTS = """
WITH named AS (
  SELECT rtrim(col8) AS s, arg_max_null(rtrim(col9), line_id) AS code
  FROM pick_feed
  WHERE col6 IS NOT NULL AND strpos(upper(col6), 'DELIVERY_DATE') = 0 AND col8 IS NOT NULL
  GROUP BY rtrim(col8)
)
SELECT sl.slot, CASE WHEN n.s IS NOT NULL THEN n.code ELSE sl.product_code END AS product_code, sl.aisle
FROM slots sl LEFT JOIN named n ON rtrim(sl.slot) = n.s
"""

LINES_WITH_MASTER_VALUES = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, product_code, matched, weight_g, width, length, height, barcode, category,
       feed_width, feed_length, feed_height
FROM enriched
"""

LINES_WITH_WALK_POSITION = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, loc, zone, n_locations FROM enriched
"""

UNIT_LOADS = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, unit_weight_g AS weight_g, volume_e7 FROM loaded
"""

PACKABLE_STATUS = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, status, work_date, store_no, category, qty FROM checked
"""

PACKING_SEQUENCE = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, work_date, store_no, category, CAST(pack_seq AS INTEGER) AS pack_seq FROM packable
"""

KEY_CONFLICTS = _with(TYPED_FEED) + """
SELECT 'feed_lines' AS "check",
       concat_ws('|', coalesce(strftime(work_date, '%Y-%m-%d'), ''), coalesce(store_id, ''),
                 coalesce(product_code, ''), coalesce(rtrim(line_no), ''),
                 coalesce(CAST(pick_qty AS VARCHAR), '')) AS key_value, count(*) AS n
FROM eligible_lines GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'pick_locations', coalesce(rtrim(product_code), ''), count(*) FROM pick_locations
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'routes', coalesce(rtrim(store_id), ''), count(*) FROM routes GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'store_names', coalesce(store_id, ''), count(DISTINCT store_name) FROM eligible_lines
GROUP BY ALL HAVING count(DISTINCT store_name) > 1
"""

PRODUCTS_THAT_CANNOT_PACK = _with(TYPED_FEED) + """,
flags AS (
  SELECT product_code,
         (weight_g IS NULL OR weight_g < 0) AS bad_weight,
         coalesce(weight_g > 22000, false) AS oversize,
         coalesce(qty_small = 0, false) AS bad_qty_small,
         category IS NULL AS no_category
  FROM products
)
SELECT f.*, (SELECT count(*) FROM eligible_lines e WHERE e.product_code = rtrim(f.product_code)) AS lines
FROM flags f WHERE bad_weight OR oversize OR bad_qty_small OR no_category
"""

UNKNOWN_FEED_PRODUCTS = _with(TYPED_FEED) + """
SELECT product_code, count(*) AS lines, CAST(sum(pick_qty) AS DECIMAL(28,2)) AS units,
       min(line_id) AS first_line_id
FROM eligible_lines
WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT rtrim(product_code) FROM products)
GROUP BY product_code
"""

TOTE_ALLOCATIONS = _with(TYPED_FEED, _enriched(), _packed()) + """
SELECT line_id, work_date, store_no, category, tote_no, units FROM allocations
"""

OVERSIZE_LINES = _with(TYPED_FEED, _enriched()) + """
SELECT line_id, unit_weight_g AS weight_g, volume_e7, qty, CAST(22000 AS BIGINT) AS weight_cap_g,
       CAST(350000 AS BIGINT) AS volume_cap_e7,
       CASE WHEN unit_weight_g IS NULL THEN 'no_weight'
            WHEN unit_weight_g > 22000 AND volume_e7 > 350000 THEN 'weight_and_volume'
            WHEN unit_weight_g > 22000 THEN 'weight' ELSE 'volume' END AS reason
FROM packable WHERE unit_weight_g IS NULL OR unit_weight_g > 22000 OR volume_e7 > 350000
"""

_CODED = """,
coded AS (
  SELECT a.*, p.volume_e7, p.unit_weight_g, p.store_id, p.store_name, p.route_no, p.product_code,
         p.product_name, p.barcode, p.category AS p_category, p.feed_width, p.feed_length,
         p.feed_height, p.bin_loc, p.matched, p.weight_g, p.width AS m_width, p.length AS m_length,
         p.height AS m_height, p.master_bin, p.master_name,
         strftime(a.work_date, '%m%d') || lpad(CAST(a.store_no AS VARCHAR), 5, '0')
           || lpad(CAST(a.tote_no AS VARCHAR), 2, '0') || a.category AS tote_code
  FROM allocations a JOIN packable p ON p.line_id = a.line_id
),
tote_rows AS (
  SELECT *, max(tote_no) OVER (PARTITION BY work_date, store_no, category) AS tote_count,
         row_number() OVER (PARTITION BY work_date, store_no, category, tote_no
                            ORDER BY product_code, units, line_id) AS no_in_tote,
         CASE WHEN tote_code LIKE '10%' THEN 'DA' || substring(tote_code, 3)
              WHEN tote_code LIKE '11%' THEN 'DB' || substring(tote_code, 3)
              WHEN tote_code LIKE '12%' THEN 'DC' || substring(tote_code, 3)
              ELSE 'D' || tote_code END AS tote_id
  FROM coded
)"""

TOTE_LABELS = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, CAST(tote_count AS INTEGER) AS tote_count,
       CAST(tote_no AS VARCHAR) || '/' || CAST(tote_count AS VARCHAR) AS tote_label
FROM tote_rows
"""

RUNNING_TOTE_VOLUMES = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, CAST(volume_e7 * units / 10000000.0 AS DECIMAL(18,7)) AS volume,
       CAST(sum(CAST(volume_e7 * units AS DECIMAL(38,0))) OVER (
         PARTITION BY work_date, store_no, category, tote_no ORDER BY line_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 10000000 AS DECIMAL(18,7)) AS running_volume
FROM tote_rows
"""

TOTE_CODES = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, tote_code FROM tote_rows
"""

PICK_LIST_ROWS = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, work_date, store_id, store_name, route_no, product_code, product_name,
       barcode, p_category AS category, tote_code, right(tote_code, 7) AS short_no, units AS pick_qty,
       CASE WHEN product_name IS NOT NULL THEN 0 END AS status,
       CAST(unit_weight_g / 1000 AS DECIMAL(19,4)) AS unit_weight_kg,
       CAST(volume_e7 / 10000000 AS DECIMAL(18,7)) AS unit_volume,
       feed_width AS width, feed_length AS length, feed_height AS height
FROM tote_rows
"""

BACKFILLED_PICK_LIST = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """,
directory AS (
  SELECT store_id AS sid, min(store_name) AS sname FROM eligible_lines
  WHERE store_id IS NOT NULL AND store_name IS NOT NULL GROUP BY store_id
)
SELECT line_id, tote_no,
  CASE WHEN unit_weight_g IS NULL AND matched THEN CAST(weight_g / 1000 AS DECIMAL(19,4))
       ELSE CAST(unit_weight_g / 1000 AS DECIMAL(19,4)) END AS unit_weight_kg,
  CASE WHEN feed_width IS NULL AND matched THEN m_width ELSE feed_width END AS width,
  CASE WHEN feed_length IS NULL AND matched THEN m_length ELSE feed_length END AS length,
  CASE WHEN feed_height IS NULL AND matched THEN m_height ELSE feed_height END AS height,
  barcode, p_category AS category,
  CASE WHEN bin_loc IS NULL AND matched THEN master_bin ELSE bin_loc END AS bin_loc,
  CASE WHEN product_name IS NULL AND matched THEN master_name ELSE product_name END AS product_name,
  coalesce(store_name, d.sname) AS store_name
FROM tote_rows LEFT JOIN directory d ON rtrim(store_id) = d.sid
"""

TOTE_LINE_NUMBERS = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, tote_code, CAST(no_in_tote AS INTEGER) AS no_in_tote FROM tote_rows
"""

PRINTED_TOTE_IDS = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, tote_no, tote_code, tote_id FROM tote_rows
"""

SPLIT_TOTE_ROWS = _with(TYPED_FEED, _enriched(), _packed(), _CODED) + """
SELECT line_id, work_date, store_no, category, product_code, tote_no, units AS qty, tote_code, tote_id,
       CAST(tote_no AS VARCHAR) || '/' || CAST(tote_count AS VARCHAR) AS tote_label,
       CAST(no_in_tote AS INTEGER) AS no_in_tote
FROM tote_rows
"""

STAGE_UNIT_TOTALS = _with(TYPED_FEED, _enriched(), _packed()) + """
SELECT 'cleaned' AS stage, CAST(coalesce((SELECT sum(pick_qty) FROM eligible_lines), 0) AS DECIMAL(38,2)) AS qty
UNION ALL SELECT 'packable', CAST(coalesce((SELECT sum(qty) FROM packable), 0) AS DECIMAL(38,2))
UNION ALL SELECT 'packed', CAST(coalesce((SELECT sum(units) FROM allocations), 0) AS DECIMAL(38,2))
UNION ALL SELECT 'labelled', CAST(coalesce((SELECT sum(units) FROM allocations), 0) AS DECIMAL(38,2))
UNION ALL SELECT 'pick_list', CAST(coalesce((SELECT sum(units) FROM allocations), 0) AS DECIMAL(38,2))
"""

STORE_DAY_TOTE_NEEDS = _with(TYPED_FEED, _enriched(), _packed()) + """,
weighed AS (SELECT a.*, p.unit_weight_g FROM allocations a JOIN packable p USING (line_id))
SELECT work_date, store_no, count(DISTINCT (category, tote_no)) AS totes, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(units * unit_weight_g) / 1000 AS DECIMAL(38,3)) AS weight_kg
FROM weighed GROUP BY work_date, store_no
"""

TOTE_FILL = _with(TYPED_FEED, _enriched(), _packed()) + """,
weighed AS (SELECT a.*, p.unit_weight_g, p.volume_e7 FROM allocations a JOIN packable p USING (line_id)),
totes AS (
  SELECT work_date, store_no, category, tote_no, CAST(sum(units) AS BIGINT) AS units,
         CASE WHEN count(*) FILTER (WHERE unit_weight_g IS NULL) = 0
              THEN CAST(sum(units * unit_weight_g) AS BIGINT) END AS weight_g,
         CAST(sum(units * volume_e7) AS BIGINT) AS volume_e7
  FROM weighed GROUP BY ALL
)
SELECT *, weight_g / 22000.0 AS weight_fill, volume_e7 / 350000.0 AS volume_fill FROM totes
"""

REJECTIONS_BY_REASON = _with(TYPED_FEED, _enriched("flagged_feed")) + """,
reasons AS (
  SELECT work_date, pick_qty,
    CASE WHEN NOT is_data THEN 'header'
         WHEN work_date IS NULL THEN 'bad_date'
         WHEN NOT coalesce(pick_qty > 0, false) THEN 'no_quantity'
         WHEN coalesce(is_18, false) AND on_shelf THEN 'on_shelf_18'
         WHEN status <> 'packable' THEN status END AS reason
  FROM checked
)
SELECT CASE WHEN reason IN ('header', 'bad_date') THEN NULL ELSE work_date END AS work_date, reason,
       count(*) AS lines, CAST(sum(pick_qty) AS DECIMAL(28,2)) AS units
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""

# ------------------------------------------------------------------ receipts

RECEIPT_ROWS = """
shredded AS (
  SELECT r.payload_id, r.received_at, CAST(e.key AS INTEGER) AS position, e.value AS el
  FROM (SELECT * FROM receipt_payloads WHERE json_valid(body)
        AND json_type(body, '$.detail') = 'ARRAY') r, json_each(r.body, '$.detail') e
),
receipt_text AS (
  SELECT payload_id, position, received_at,
    json_extract_string(el, '$.DeliveryDate') AS delivery_date,
    json_extract_string(el, '$.BatchNo') AS batch_no,
    json_extract_string(el, '$.POGroup') AS po_group,
    json_extract_string(el, '$.ProductCode') AS product_code,
    json_extract_string(el, '$.ProductName') AS product_name,
    json_extract_string(el, '$.SupplierCode') AS supplier_code,
    json_extract_string(el, '$.SupplierName') AS supplier_name,
    json_extract_string(el, '$.StoreID') AS store_id,
    json_extract_string(el, '$.StoreName') AS store_name,
    json_extract_string(el, '$.OrderQty') AS order_qty,
    json_extract_string(el, '$.ReceiveQTY') AS receive_qty,
    json_extract_string(el, '$.SupNotShip') AS sup_not_ship,
    json_extract_string(el, '$.NotPick') AS not_pick,
    json_extract_string(el, '$.NotReceive') AS not_receive,
    json_extract_string(el, '$.WhNotShip') AS wh_not_ship,
    json_extract_string(el, '$.WarehouseCode') AS warehouse_code
  FROM shredded
),
receipts AS (
  SELECT payload_id, position, received_at, CAST(received_at AS DATE) AS receipt_date,
    delivery_date AS payload_date, right('00' || batch_no, 2) AS batch_no,
    rtrim(product_code) AS product_code, rtrim(store_id) AS store_id, receive_qty,
    """ + _int_piece("receive_qty") + """ AS received_qty,
    (receive_qty IS NULL OR regexp_full_match(receive_qty, """ + _INT_RE + """)) AS qty_ok
  FROM receipt_text
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_date, product_code, batch_no, store_id
                                 ORDER BY received_at DESC, payload_id DESC, position DESC) AS w
    FROM receipts) WHERE w = 1
),
planned AS (
  SELECT p.*, rtrim(p.product_code) AS k_product, rtrim(p.batch_no) AS k_batch, rtrim(p.store_id) AS k_store
  FROM planned_picks p
),
matched AS (
  SELECT p.*, w.payload_id IS NOT NULL AS matched, w.received_qty AS win_qty, w.qty_ok AS win_ok
  FROM planned p LEFT JOIN winners w
    ON p.work_date = w.receipt_date AND p.k_product = w.product_code AND p.k_batch = w.batch_no
   AND p.k_store = w.store_id
),
ranked AS (
  SELECT *, CASE WHEN matched THEN row_number() OVER (
           PARTITION BY matched, work_date, k_product, k_batch, k_store ORDER BY line_id) END AS match_rank
  FROM matched
)"""

SHREDDED_RECEIPTS = _with(RECEIPT_ROWS) + """
SELECT payload_id, position, delivery_date, batch_no, po_group, product_code, product_name,
       supplier_code, supplier_name, store_id, store_name, order_qty, receive_qty, sup_not_ship,
       not_pick, not_receive, wh_not_ship, warehouse_code, receive_qty AS pick_qty
FROM receipt_text
"""

NORMALIZED_RECEIPTS = _with(RECEIPT_ROWS) + """
SELECT payload_id, position, receipt_date, payload_date, batch_no, product_code, store_id,
       received_qty, qty_ok
FROM receipts
"""

STAMPED_NOTES = _with(RECEIPT_ROWS) + """
SELECT line_id, pick_qty,
       CASE WHEN matched AND trim(size_note) = '' THEN 'QtyOld ' || CAST(pick_qty AS VARCHAR)
            ELSE size_note END AS size_note
FROM matched
"""

OVERWRITTEN_QUANTITIES = _with(RECEIPT_ROWS) + """
SELECT line_id, CASE WHEN matched AND win_ok THEN win_qty ELSE pick_qty END AS pick_qty FROM matched
"""

RECONCILED_QUANTITIES = _with(RECEIPT_ROWS) + """
SELECT line_id,
       CAST(CASE WHEN matched AND win_ok AND match_rank = 1 THEN win_qty
                 WHEN matched AND win_ok AND match_rank BETWEEN 2 AND 3 THEN 0
                 ELSE pick_qty END AS INTEGER) AS pick_qty,
       CAST(match_rank AS INTEGER) AS match_rank
FROM ranked
"""

SYNCED_PLANNED_LINES = _with(RECEIPT_ROWS) + """
SELECT line_id, work_date, product_code, batch_no, store_id,
       CAST(CASE WHEN matched AND win_ok AND match_rank = 1 THEN win_qty
                 WHEN matched AND win_ok AND match_rank BETWEEN 2 AND 3 THEN 0
                 ELSE pick_qty END AS INTEGER) AS pick_qty,
       CASE WHEN matched AND trim(size_note) = '' THEN 'QtyOld ' || CAST(pick_qty AS VARCHAR)
            ELSE size_note END AS size_note
FROM ranked
"""

RECEIPT_SHORTFALLS = _with(RECEIPT_ROWS) + """
SELECT work_date AS receipt_date, k_product AS product_code, k_batch AS batch_no, k_store AS store_id,
       count(*) AS planned_lines, CAST(sum(pick_qty) AS BIGINT) AS planned_qty,
       CAST(max(win_qty) AS BIGINT) AS received_qty,
       CAST(sum(pick_qty) AS BIGINT) - CAST(max(win_qty) AS BIGINT) AS shortfall
FROM matched WHERE matched AND win_ok AND win_qty IS NOT NULL
GROUP BY ALL
"""

UNMATCHED_RECEIPT_KEYS = _with(RECEIPT_ROWS) + """,
rk AS (SELECT receipt_date AS d, product_code AS p, batch_no AS b, store_id AS s, count(*) AS n
       FROM receipts GROUP BY ALL),
pk AS (SELECT work_date AS d, k_product AS p, k_batch AS b, k_store AS s, count(*) AS n
       FROM planned GROUP BY ALL)
SELECT 'receipt_only' AS side, d AS key_date, p AS product_code, b AS batch_no, s AS store_id, n
FROM rk WHERE NOT EXISTS (SELECT 1 FROM pk WHERE pk.d = rk.d AND pk.p = rk.p AND pk.b = rk.b AND pk.s = rk.s)
UNION ALL
SELECT 'planned_only', d, p, b, s, n
FROM pk WHERE NOT EXISTS (SELECT 1 FROM rk WHERE pk.d = rk.d AND pk.p = rk.p AND pk.b = rk.b AND pk.s = rk.s)
"""

UNPARSABLE_RECEIPT_ROWS = _with(RECEIPT_ROWS) + """
SELECT r.payload_id, r.position, r.receipt_date, r.product_code, r.batch_no, r.store_id, r.receive_qty,
       coalesce(w.payload_id = r.payload_id AND w.position = r.position, false) AS is_winner
FROM receipts r
LEFT JOIN winners w ON w.receipt_date = r.receipt_date AND w.product_code = r.product_code
 AND w.batch_no = r.batch_no AND w.store_id = r.store_id
WHERE NOT r.qty_ok
"""

REPEATED_RECEIPT_KEYS = _with(RECEIPT_ROWS) + """
SELECT receipt_date, product_code, batch_no, store_id, count(*) AS n,
       count(DISTINCT payload_id) AS payloads, count(DISTINCT received_qty) AS quantities
FROM receipts GROUP BY ALL HAVING count(*) > 1
"""

RESENT_BODIES = """
SELECT min(payload_id) AS first_payload_id, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM receipt_payloads GROUP BY body HAVING count(*) > 1
"""

# ------------------------------------------------------------------ archive reports

TOTE_TOTALS = """
tote_totals AS (
  SELECT tote_id, work_date, store_id, store_name, route_no, tote_label,
         CAST(sum(pick_qty) AS BIGINT) AS qty,
         CAST(sum(unit_weight_kg * pick_qty) AS DECIMAL(38,4)) AS weight_kg,
         CAST(sum(unit_volume * pick_qty) AS DECIMAL(38,7)) AS volume
  FROM (SELECT DISTINCT * FROM {source}) h
  GROUP BY tote_id, work_date, store_id, store_name, route_no, tote_label
),
store_modes AS (
  SELECT rtrim(store_id) AS s, min(delivery_mode) AS delivery_mode, count(*) AS n_routes
  FROM routes GROUP BY rtrim(store_id)
),
classified AS (
  SELECT t.*, m.delivery_mode,
    CAST(CASE WHEN coalesce(ends_with(t.tote_id, '1'), false) THEN t.weight_kg
              ELSE t.weight_kg + 3.1 END AS DECIMAL(38,4)) AS gross_kg,
    CASE WHEN coalesce(ends_with(t.tote_id, '1'), false) THEN 'outside'
         WHEN upper(rtrim(m.delivery_mode)) IN ('CDC KK', 'CDC NR') THEN 'large'
         WHEN starts_with(t.route_no, '7') OR starts_with(t.route_no, '9') OR starts_with(t.route_no, '17')
           THEN 'large'
         WHEN t.volume <= 0.035 THEN 'small'
         ELSE 'large' END AS tote_type,
    CASE WHEN regexp_full_match(t.work_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(t.work_date, '%d/%m/%Y') AS DATE) END AS work_day
  FROM tote_totals t LEFT JOIN store_modes m ON rtrim(t.store_id) = m.s
)"""

_DATED_HISTORY = """
dated_history AS (
  SELECT *, CASE WHEN regexp_full_match(work_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(work_date, '%d/%m/%Y') AS DATE) END AS work_day
  FROM pick_history
),
recent_history AS (
  SELECT * EXCLUDE (work_day) FROM dated_history WHERE work_day > DATE '2025-09-29'
)"""

TRAILING_WEEK_ROWS = _with(_DATED_HISTORY) + """
SELECT line_id, work_day AS work_date, tote_id, store_id, product_code, pick_qty
FROM dated_history WHERE work_day > DATE '2025-09-29'
"""

ARCHIVED_TOTE_TOTALS = _with(TOTE_TOTALS.format(source="pick_history")) + """
SELECT tote_id, work_date, store_id, store_name, route_no, tote_label, qty, weight_kg, volume FROM tote_totals
"""

ARCHIVED_STORE_MODES = _with(TOTE_TOTALS.format(source="pick_history")) + """
SELECT h.s AS store_id, m.delivery_mode, coalesce(m.n_routes, 0) AS n_routes
FROM (SELECT DISTINCT rtrim(store_id) AS s FROM pick_history WHERE store_id IS NOT NULL) h
LEFT JOIN store_modes m ON m.s = h.s
"""

TOTE_GROSS_WEIGHTS = _with(TOTE_TOTALS.format(source="pick_history")) + """
SELECT tote_id, work_date, store_id, store_name, route_no, tote_label, gross_kg FROM classified
"""

TOTE_TYPES = _with(TOTE_TOTALS.format(source="pick_history")) + """
SELECT tote_id, work_date, store_id, store_name, route_no, tote_label, delivery_mode, tote_type FROM classified
"""

_CROSSTAB = """,
crosstab AS (
  SELECT delivery_mode,
         CAST(nullif(count(*) FILTER (WHERE tote_type = 'small'), 0) AS BIGINT) AS small,
         CAST(nullif(count(*) FILTER (WHERE tote_type = 'large'), 0) AS BIGINT) AS large,
         CAST(NULL AS BIGINT) AS full_case,
         CAST(nullif(count(*) FILTER (WHERE tote_type = 'outside'), 0) AS BIGINT) AS outside
  FROM classified GROUP BY delivery_mode
)"""

DELIVERY_MODE_CROSSTAB = _with(_DATED_HISTORY, ",", TOTE_TOTALS.format(source="recent_history"), _CROSSTAB) + """
SELECT * FROM crosstab
"""

CROSSTAB_WITH_MARGINS = _with(_DATED_HISTORY, ",", TOTE_TOTALS.format(source="recent_history"), _CROSSTAB) + """
SELECT delivery_mode, small, large, full_case, outside,
       CAST(coalesce(small, 0) + coalesce(large, 0) + coalesce(full_case, 0) + coalesce(outside, 0) AS BIGINT) AS total
FROM crosstab
UNION ALL
SELECT 'Grand Total', CAST(coalesce(sum(small), 0) AS BIGINT), CAST(coalesce(sum(large), 0) AS BIGINT),
       CAST(coalesce(sum(full_case), 0) AS BIGINT), CAST(coalesce(sum(outside), 0) AS BIGINT),
       CAST(coalesce(sum(small), 0) + coalesce(sum(large), 0) + coalesce(sum(full_case), 0)
            + coalesce(sum(outside), 0) AS BIGINT)
FROM crosstab
"""

ARCHIVED_LINES_ONCE = """
SELECT line_id, any_value(work_date) AS work_date, any_value(tote_id) AS tote_id,
       any_value(store_id) AS store_id, any_value(product_code) AS product_code,
       any_value(pick_qty) AS pick_qty, any_value(modified_at) AS modified_at, count(*) AS copies
FROM pick_history GROUP BY line_id
"""

DAILY_GROSS_BY_MODE = _with(TOTE_TOTALS.format(source="pick_history")) + """
SELECT work_day AS work_date, delivery_mode, count(*) AS totes, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(gross_kg) AS DECIMAL(38,4)) AS gross_kg
FROM classified WHERE tote_id IS NOT NULL AND work_day IS NOT NULL GROUP BY ALL
"""

TOTES_PER_MODE = _with(_DATED_HISTORY, ",", TOTE_TOTALS.format(source="recent_history")) + """
SELECT delivery_mode, count(*) AS totes FROM classified WHERE gross_kg IS NOT NULL GROUP BY ALL
"""

STORE_PRODUCT_COUNTS = _with(TYPED_FEED) + """
SELECT store_id, CAST(count(DISTINCT product_code) AS DOUBLE) AS distinct_products, count(*) AS lines
FROM eligible_lines WHERE product_code IS NOT NULL GROUP BY store_id
"""

# ------------------------------------------------------------------ catalog

_LEADING_NUMBER = r"'^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)'"

CHECKED_SUBMISSIONS = f"""
WITH priced AS (
  SELECT *, CASE WHEN regexp_matches(price, {_LEADING_NUMBER})
                 THEN regexp_extract(price, {_LEADING_NUMBER}, 1) END AS num
  FROM catalog_submissions
),
valued AS (
  SELECT *, TRY_CAST(num AS DOUBLE) AS num_double,
         CASE WHEN regexp_matches(num, '[eE]') THEN TRY_CAST(TRY_CAST(num AS DOUBLE) AS DECIMAL(10,2))
              ELSE TRY_CAST(num AS DECIMAL(10,2)) END AS num_price
  FROM priced
),
checked AS (
  SELECT *,
    CASE WHEN name IS NULL OR name = '' THEN 'no_name'
         WHEN origin IS NULL OR origin = '' THEN 'no_origin'
         WHEN num IS NULL OR num_double = 0 THEN 'no_price'
         WHEN num_price IS NULL THEN 'bad_price'
         WHEN length(name) > 100 OR length(origin) > 100 OR coalesce(length(image_url) > 255, false) THEN 'too_long'
         ELSE 'valid' END AS status
  FROM valued
)"""

VALIDATED_SUBMISSIONS = CHECKED_SUBMISSIONS + """
SELECT request_id, status, CASE WHEN status = 'valid' THEN num_price END AS price_value FROM checked
"""

CATALOG_AFTER_INSERT = CHECKED_SUBMISSIONS + """
SELECT id, name, origin, price, image_url, created_at FROM catalog_entries
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM catalog_entries)
            + row_number() OVER (ORDER BY submitted_at, request_id) AS INTEGER),
       name, origin, num_price,
       CASE WHEN image_url IS NULL OR image_url = ''
            THEN 'https://images.unsplash.com/photo-1511920183353-3c9c13aaa489?auto=format&fit=crop&q=80&w=250'
            ELSE image_url END,
       TIMESTAMP '2025-10-06 12:00:00'
FROM checked WHERE status = 'valid'
"""

CATALOG_LISTING = """
SELECT id, name, origin, '$' || CAST(CAST(price AS DECIMAL(10,2)) AS VARCHAR) AS price_text,
       CASE WHEN image_url IS NULL OR image_url = ''
            THEN 'https://via.placeholder.com/300x180.png?text=Coffee' ELSE image_url END AS image
FROM catalog_entries ORDER BY id DESC
"""

UNITS_PER_STAGE_AND_DAY = _with(TYPED_FEED, _enriched(), _packed()) + """,
early AS (
  SELECT work_date, CAST(sum(pick_qty) AS DECIMAL(38,2)) AS cleaned,
         CAST(coalesce(sum(qty) FILTER (WHERE status = 'packable'), 0) AS DECIMAL(38,2)) AS packable
  FROM checked GROUP BY work_date
),
late AS (SELECT work_date, CAST(sum(units) AS DECIMAL(38,2)) AS packed FROM allocations GROUP BY work_date)
SELECT e.work_date, e.cleaned, e.packable, coalesce(l.packed, CAST(0 AS DECIMAL(38,2))) AS packed
FROM early e LEFT JOIN late l USING (work_date)
"""

# One row per tote, day and store, whatever names, routes and labels its lines carry.
WHOLE_TOTES = TOTE_TOTALS.format(source="pick_history").replace(
    "SELECT tote_id, work_date, store_id, store_name, route_no, tote_label,",
    "SELECT tote_id, work_date, rtrim(store_id) AS store_id, max(store_name) AS store_name, "
    "max(route_no) AS route_no, max(tote_label) AS tote_label,").replace(
    "GROUP BY tote_id, work_date, store_id, store_name, route_no, tote_label",
    "WHERE tote_id IS NOT NULL GROUP BY tote_id, work_date, rtrim(store_id)")

STORE_DAILY_TOTES = _with(WHOLE_TOTES) + """,
daily AS (
  SELECT rtrim(store_id) AS store_id, work_day AS work_date, count(*) AS totes, CAST(sum(qty) AS BIGINT) AS units
  FROM classified WHERE tote_id IS NOT NULL AND work_day IS NOT NULL GROUP BY ALL
)
SELECT d.*, (SELECT sum(x.totes) FROM daily x WHERE x.store_id IS NOT DISTINCT FROM d.store_id
             AND x.work_date BETWEEN d.work_date - 6 AND d.work_date) / 7.0 AS avg_totes_7d
FROM daily d
"""

GROUPS_WITH_EMPTY_FIRST_TOTE = _with(TYPED_FEED, _enriched(), _packed()) + """
SELECT work_date, store_no, category, min(tote_no) AS first_tote, max(tote_no) AS tote_count,
       CAST(sum(units) AS BIGINT) AS units
FROM allocations GROUP BY ALL HAVING min(tote_no) > 1
"""

_PRINTED = """,
printed AS (
  SELECT tote_id, tote_label, store_name, strftime(work_day, '%Y-%m-%d') AS work_date,
         right('0000' || route_no, 4) AS route, right('0000' || store_id, 5) AS store,
         CASE WHEN gross_kg IS NOT NULL THEN format('{:,.2f}', CAST(round(gross_kg, 2) AS DOUBLE)) END AS weight,
         CASE WHEN volume IS NOT NULL THEN format('{:,.3f}', CAST(round(volume, 3) AS DOUBLE)) END AS volume,
         qty, tote_type, delivery_mode, route_no, work_day
  FROM classified
)"""

PRINTED_MANIFEST_FIELDS = _with(TOTE_TOTALS.format(source="pick_history"), _PRINTED) + """
SELECT tote_id, tote_label, store_name, work_date, route, store, weight, volume FROM printed
"""

TRAILING_WEEK_MANIFEST = _with(_DATED_HISTORY, ",", TOTE_TOTALS.format(source="recent_history"), _PRINTED) + """
SELECT work_date, route, tote_id, tote_label, store, store_name, qty, weight, volume, tote_type, delivery_mode
FROM printed ORDER BY work_day DESC, route_no ASC NULLS FIRST, tote_id ASC NULLS FIRST
"""

_SHOWN = """
SELECT coalesce(delivery_mode, '') AS delivery_mode,
       CASE WHEN coalesce(small, 0) = 0 THEN '' ELSE format('{:,}', small) END AS small,
       CASE WHEN coalesce(large, 0) = 0 THEN '' ELSE format('{:,}', large) END AS large,
       CASE WHEN coalesce(full_case, 0) = 0 THEN '' ELSE format('{:,}', full_case) END AS full_case,
       CASE WHEN coalesce(outside, 0) = 0 THEN '' ELSE format('{:,}', outside) END AS outside,
       CASE WHEN coalesce(total, 0) = 0 THEN '' ELSE format('{:,}', total) END AS total
FROM margins
"""

DELIVERY_SUMMARY_TEXT = (_with(_DATED_HISTORY, ",", TOTE_TOTALS.format(source="recent_history"), _CROSSTAB)
                         + """,
margins AS (
  SELECT delivery_mode, small, large, full_case, outside,
         coalesce(small, 0) + coalesce(large, 0) + coalesce(full_case, 0) + coalesce(outside, 0) AS total
  FROM crosstab
  UNION ALL
  SELECT 'Grand Total', coalesce(sum(small), 0), coalesce(sum(large), 0), coalesce(sum(full_case), 0),
         coalesce(sum(outside), 0),
         coalesce(sum(small), 0) + coalesce(sum(large), 0) + coalesce(sum(full_case), 0) + coalesce(sum(outside), 0)
  FROM crosstab
)""" + _SHOWN)

TOTE_WALK_LENGTHS = _with(TYPED_FEED, _enriched(), _packed()) + """
SELECT a.work_date, a.store_no, a.category, a.tote_no, count(*) AS lines,
       count(DISTINCT p.loc) AS locations, count(DISTINCT p.zone) AS zones
FROM allocations a JOIN packable p USING (line_id)
GROUP BY ALL
"""

OVERSIZE_IMPACT_BY_PRODUCT_WEEK = _with(TYPED_FEED, _enriched(), _packed()) + """,
alone AS (
  SELECT line_id, product_code, CAST(date_trunc('week', work_date) AS DATE) AS week, qty
  FROM packable WHERE unit_weight_g IS NULL OR unit_weight_g > 22000 OR volume_e7 > 350000
),
tote_counts AS (
  SELECT l.product_code, l.week, count(DISTINCT (a.work_date, a.store_no, a.category, a.tote_no)) AS totes
  FROM allocations a JOIN alone l USING (line_id) GROUP BY ALL
)
SELECT l.product_code, l.week, count(*) AS lines, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(coalesce(max(t.totes), 0) AS BIGINT) AS totes
FROM alone l LEFT JOIN tote_counts t ON t.product_code IS NOT DISTINCT FROM l.product_code AND t.week = l.week
GROUP BY l.product_code, l.week
"""

TOTE_WEIGHT_OUTLIERS = _with(WHOLE_TOTES) + """,
weighed AS (
  SELECT *, rtrim(store_id) AS store_key FROM classified WHERE tote_id IS NOT NULL AND gross_kg IS NOT NULL
),
typical AS (
  SELECT store_key, tote_type, avg(CAST(gross_kg AS DOUBLE)) AS typical_kg FROM weighed GROUP BY ALL
)
SELECT w.tote_id, w.work_date, w.store_key AS store_id, w.tote_type, w.gross_kg, t.typical_kg,
       CAST(w.gross_kg AS DOUBLE) / t.typical_kg AS ratio
FROM weighed w JOIN typical t ON t.store_key = w.store_key AND t.tote_type = w.tote_type
WHERE CAST(w.gross_kg AS DOUBLE) / t.typical_kg > 2.0 OR CAST(w.gross_kg AS DOUBLE) / t.typical_kg < 0.5
"""

ORDER_TRACE = _with(TYPED_FEED, ",", RECEIPT_ROWS) + """,
latest AS (
  SELECT * FROM (
    SELECT CAST(try_strptime(payload_date, '%Y-%m-%d') AS DATE) AS work_date, *,
           row_number() OVER (PARTITION BY try_strptime(payload_date, '%Y-%m-%d'), store_id, product_code, batch_no
                              ORDER BY received_at DESC, payload_id DESC, position DESC) AS place
    FROM receipts) WHERE place = 1
),
moves AS (
  SELECT work_date, rtrim(store_id) AS store_id, rtrim(product_code) AS product_code, pick_qty AS ordered, NULL AS received,
         NULL AS packed FROM eligible_lines
  UNION ALL SELECT work_date, store_id, product_code, NULL, received_qty, NULL FROM latest
  UNION ALL SELECT CAST(try_strptime(work_date, '%d/%m/%Y') AS DATE), rtrim(store_id), rtrim(product_code), NULL, NULL, pick_qty
  FROM (SELECT DISTINCT * FROM pick_history WHERE tote_id IS NOT NULL)
),
sums AS (
  SELECT work_date, store_id, product_code, CAST(coalesce(sum(ordered), 0) AS DECIMAL(28,2)) AS ordered_units,
         CAST(coalesce(sum(received), 0) AS BIGINT) AS received_units, CAST(coalesce(sum(packed), 0) AS BIGINT) AS packed_units
  FROM moves WHERE work_date IS NOT NULL AND store_id IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(ordered_units - packed_units AS DECIMAL(28,2)) AS short_units,
       CASE WHEN ordered_units <= packed_units THEN NULL WHEN received_units < ordered_units THEN 'receipt' ELSE 'packing' END AS lost_at
FROM sums
"""

SUPPLIER_WEEKS = _with(RECEIPT_ROWS) + """,
last_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY delivery_date, rtrim(supplier_code), rtrim(product_code), rtrim(store_id), right('00' || batch_no, 2)
      ORDER BY received_at DESC, payload_id DESC, position DESC) AS place
    FROM receipt_text) WHERE place = 1
),
counted AS (
  SELECT rtrim(supplier_code) AS supplier_code, supplier_name,
    CAST(date_trunc('week', try_strptime(delivery_date, '%Y-%m-%d')) AS DATE) AS week_start,
    """ + _int_piece("order_qty") + """ AS o, """ + _int_piece("receive_qty") + """ AS r, """ + _int_piece("sup_not_ship") + """ AS s,
    """ + _int_piece("not_pick") + """ AS p, """ + _int_piece("not_receive") + """ AS n, """ + _int_piece("wh_not_ship") + """ AS w
  FROM last_delivery
),
weeks AS (
  SELECT supplier_code, week_start, min(supplier_name) AS supplier_name, count(*) AS receipts,
    count(*) FILTER (WHERE o IS NULL OR r IS NULL) AS unreadable,
    coalesce(sum(o) FILTER (WHERE r IS NOT NULL), 0) AS ordered_units,
    coalesce(sum(r) FILTER (WHERE o IS NOT NULL), 0) AS received_units,
    coalesce(sum(s) FILTER (WHERE o IS NOT NULL AND r IS NOT NULL), 0) AS sup_not_ship,
    coalesce(sum(p) FILTER (WHERE o IS NOT NULL AND r IS NOT NULL), 0) AS not_pick,
    coalesce(sum(n) FILTER (WHERE o IS NOT NULL AND r IS NOT NULL), 0) AS not_receive,
    coalesce(sum(w) FILTER (WHERE o IS NOT NULL AND r IS NOT NULL), 0) AS wh_not_ship
  FROM counted GROUP BY ALL
)
SELECT *, CASE WHEN ordered_units <> 0 THEN CAST(received_units AS DOUBLE) / ordered_units END AS fill_rate FROM weeks
"""

PROPOSED_WEIGHTS = _with(TYPED_FEED) + """,
carried AS (
  SELECT rtrim(product_code) AS code, feed_weight_g, count(*) AS n FROM eligible_lines WHERE feed_weight_g > 0 GROUP BY ALL
),
chosen AS (
  SELECT code, sum(n) AS lines, first(feed_weight_g ORDER BY n DESC, feed_weight_g) AS weight, max(n) AS agreeing
  FROM carried GROUP BY code
)
SELECT product_code, weight_g AS master_weight_g, weight AS proposed_weight_g, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       coalesce(agreeing, 0) AS agreeing_lines
FROM products LEFT JOIN chosen ON rtrim(product_code) = code
WHERE weight_g IS NULL OR weight_g <= 0 OR weight_g > 22000
"""

PRODUCTS_SHARING_TOTES = """
WITH items AS (
  SELECT DISTINCT tote_id, work_date, store_id, rtrim(product_code) AS product FROM pick_history
  WHERE tote_id IS NOT NULL AND product_code IS NOT NULL
),
each AS (SELECT product, count(*) AS totes FROM items GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS totes_both
  FROM items a JOIN items b ON a.tote_id = b.tote_id AND a.work_date IS NOT DISTINCT FROM b.work_date
    AND a.store_id IS NOT DISTINCT FROM b.store_id AND a.product < b.product
  GROUP BY ALL
)
SELECT product_a, product_b, totes_both, a.totes AS totes_a, b.totes AS totes_b,
       CAST(totes_both AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT tote_id, work_date, store_id FROM items))
         / (a.totes * b.totes) AS lift
FROM pairs JOIN each a ON a.product = product_a JOIN each b ON b.product = product_b
"""

WEEKLY_FILL = TOTE_FILL.replace("SELECT *, weight_g / 22000.0", """, fill AS (SELECT *, weight_g / 22000.0""") + """)
SELECT store_no, category, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS totes,
       count(weight_fill) AS weighed_totes, avg(weight_fill) AS avg_weight_fill, avg(volume_fill) AS avg_volume_fill
FROM fill GROUP BY ALL
"""
