"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each statement runs over views named after the raw tables, with the DuckDB session
time zone set to UTC. The statements are written directly from the definitions of
the jobs, independently of the Spark code: plain window functions over whole keys,
JSON path extraction and set operators.
"""

from __future__ import annotations

import re

# --- Shared layers ----------------------------------------------------------------

# Valid app-log events, one per distinct line at its lowest (partition, offset).
EVENTS_CTE = """
lines_first AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, line FROM (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY kafka_partition, kafka_offset) AS rn
    FROM log_lines WHERE line IS NOT NULL) WHERE rn = 1),
lines_json AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, CAST(line AS JSON) AS j
  FROM lines_first WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
events AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
    json_extract_string(j, '$.common.mid') AS mid,
    json_extract_string(j, '$.common.uid') AS uid,
    json_extract_string(j, '$.common.ar') AS ar,
    json_extract_string(j, '$.common.ba') AS ba,
    json_extract_string(j, '$.common.ch') AS ch,
    json_extract_string(j, '$.common.md') AS md,
    json_extract_string(j, '$.common.os') AS os,
    json_extract_string(j, '$.common.vc') AS vc,
    json_extract_string(j, '$.common.is_new') AS is_new,
    make_timestamp(CAST(json_extract(j, '$.ts') AS BIGINT) * 1000) AS ts,
    CASE WHEN json_type(j, '$.start') = 'OBJECT' THEN 'start' ELSE 'page' END AS kind,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.page.item') AS item,
    json_extract_string(j, '$.page.item_type') AS item_type,
    json_extract_string(j, '$.page.source_type') AS source_type,
    CASE WHEN json_type(j, '$.page.during_time') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END AS during_time,
    CASE WHEN json_type(j, '$.displays') = 'ARRAY'
         THEN json_array_length(j, '$.displays') ELSE 0 END AS display_count,
    json_type(j, '$.err') IS NOT NULL AND json_type(j, '$.err') <> 'NULL' AS has_err,
    json_extract(j, '$.displays') AS displays,
    json_extract_string(j, '$.start.entry') AS entry,
    TRY_CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT) AS loading_time
  FROM lines_json
  WHERE json_type(j, '$.common.mid') = 'VARCHAR'
    AND json_extract_string(j, '$.common.mid') <> ''
    AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')),
first_new AS (
  SELECT mid, min(CAST(ts AS DATE)) AS d0 FROM events WHERE is_new = '1' GROUP BY mid),
fixed AS (
  SELECT e.* REPLACE (CASE WHEN e.is_new = '1' AND CAST(e.ts AS DATE) <> f.d0 THEN '0'
                           ELSE e.is_new END AS is_new)
  FROM events e LEFT JOIN first_new f USING (mid)),
pages AS (SELECT * FROM fixed WHERE kind = 'page'),
entries AS (SELECT * FROM pages WHERE coalesce(last_page_id, '') = ''),
uv_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(ts AS DATE) AS dt, row_number() OVER (
      PARTITION BY mid, CAST(ts AS DATE) ORDER BY ts, kafka_partition, kafka_offset) AS rn
    FROM entries) WHERE rn = 1),
bounce_rows AS (
  SELECT * FROM (
    SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS nxt
    FROM pages)
  WHERE coalesce(last_page_id, '') = ''
    AND (nxt IS NULL OR epoch_us(nxt) - epoch_us(ts) >= 10000000))
"""

# Valid change messages, one per distinct text, with typed envelope fields.
CHANGES_CTE = """
msgs_first AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_partition, kafka_offset) AS rn
    FROM db_messages WHERE value IS NOT NULL) WHERE rn = 1),
msgs_json AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, CAST(value AS JSON) AS j
  FROM msgs_first WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
changes AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
    json_extract_string(j, '$.database') AS database,
    json_extract_string(j, '$.table') AS tbl,
    CASE WHEN lower(json_extract_string(j, '$.type')) = 'bootstrap-insert' THEN 'insert'
         ELSE lower(json_extract_string(j, '$.type')) END AS op,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
         THEN make_timestamp(CAST(json_extract(j, '$.ts') AS BIGINT) * 1000000) END AS ts,
    CASE WHEN json_type(j, '$.xid') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.xid') AS BIGINT) END AS xid,
    json_extract(j, '$.data') AS data,
    json_extract(j, '$.old') AS old
  FROM msgs_json
  WHERE coalesce(json_extract_string(j, '$.table'), '') <> ''
    AND json_type(j, '$.data') = 'OBJECT' AND len(json_keys(j, '$.data')) > 0),
"""


def _field(name: str, kind: str | None = None, src: str = "data") -> str:
    text = f"json_extract_string({src}, '$.{name}')"
    if kind == "id":
        return f"TRY_CAST({text} AS BIGINT) AS {name}"
    if kind == "money":
        return f"TRY_CAST({text} AS DECIMAL(18,2)) AS {name}"
    return f"{text} AS {name}"


def _inserts(table: str, fields: dict) -> str:
    cols = ", ".join(_field(n, k) for n, k in fields.items())
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, {cols},
      kafka_ts AS arrival,
      row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                         ORDER BY kafka_partition, kafka_offset) AS rn
    FROM changes WHERE tbl = '{table}' AND op = 'insert'
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL) WHERE rn = 1"""


ORDER_FIELDS = {"user_id": "id", "province_id": "id", "order_status": None, "total_amount": "money",
                "activity_reduce_amount": "money", "coupon_reduce_amount": "money",
                "original_total_amount": "money", "feight_fee": "money", "create_time": None,
                "expire_time": None, "operate_time": None}
LINE_FIELDS = {"order_id": "id", "sku_id": "id", "sku_name": None, "order_price": "money",
               "sku_num": "id", "create_time": None, "split_total_amount": "money",
               "split_activity_amount": "money", "split_coupon_amount": "money"}
PAYMENT_FIELDS = {"order_id": "id", "user_id": "id", "total_amount": "money",
                  "payment_type": None, "create_time": None}

FACTS_CTE = CHANGES_CTE + f"""
orders_raw AS ({_inserts('order_info', ORDER_FIELDS)}),
orders AS (
  SELECT *, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS create_ts,
         strftime(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS create_date,
         strftime(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), '%H') AS create_hour
  FROM orders_raw),
lines AS (
  SELECT *, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS line_ts
  FROM ({_inserts('order_detail', LINE_FIELDS)})),
payments AS (
  SELECT *, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS pay_ts
  FROM ({_inserts('payment_info', PAYMENT_FIELDS)})),
carts AS ({_inserts('cart_info', {'user_id': 'id', 'sku_id': 'id', 'create_time': None})}),
favors AS ({_inserts('favor_info', {'user_id': 'id', 'sku_id': 'id', 'create_time': None})}),
comments AS ({_inserts('comment_info', {'sku_id': 'id', 'order_id': 'id', 'appraise': None,
                                        'create_time': None})}),
refunds AS ({_inserts('order_refund_info', {'sku_id': 'id', 'order_id': 'id',
                                            'refund_amount': 'money', 'create_time': None})}),
user_changes AS (
  SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, * EXCLUDE (data), data
  FROM changes WHERE tbl = 'user_info'),
user_last AS (
  SELECT id,
    {", ".join(f"arg_max(struct_pack(v := json_extract_string(data, '$.{c}')), struct_pack(a := ts, b := xid, c := kafka_offset)) FILTER (WHERE json_exists(data, '$.{c}')) AS {c}" for c in ["login_name", "nick_name", "user_level", "birthday", "gender", "create_time", "operate_time"])},
    arg_max(op, struct_pack(a := ts, b := xid, c := kafka_offset)) AS last_op
  FROM user_changes WHERE id IS NOT NULL GROUP BY id),
users_current AS (
  SELECT coalesce(s.id, l.id) AS id,
    {", ".join(f"CASE WHEN l.{c} IS NOT NULL THEN l.{c}.v ELSE s.{c} END AS {c}" for c in ["login_name", "nick_name", "user_level", "birthday", "gender", "create_time", "operate_time"])},
    coalesce(l.last_op = 'delete', false) AS deleted
  FROM user_info s FULL OUTER JOIN user_last l ON s.id = l.id),
profiles AS (
  SELECT id AS user_id,
    CAST(trunc(date_diff('day', TRY_STRPTIME(birthday, '%Y-%m-%d')::DATE, DATE '2026-03-09') / 365) AS INTEGER) AS user_age,
    CASE WHEN gender = 'F' THEN 'female' ELSE 'male' END AS user_gender
  FROM users_current),
flat_sku AS (
  SELECT s.id, s.spu_id, s.price, s.sku_name, s.tm_id, s.category3_id, p.spu_name, t.tm_name,
         c.name AS category3_name
  FROM sku_info s LEFT JOIN spu_info p ON s.spu_id = p.id
  LEFT JOIN base_trademark t ON s.tm_id = t.id LEFT JOIN base_category3 c ON s.category3_id = c.id),
wide AS (
  SELECT l.id AS detail_id, l.order_id, o.user_id, o.province_id, l.sku_id,
    CASE WHEN f.id IS NOT NULL THEN f.sku_name ELSE l.sku_name END AS sku_name,
    l.order_price, l.sku_num, l.split_total_amount, l.split_activity_amount,
    l.split_coupon_amount, o.original_total_amount, o.total_amount, o.create_time,
    o.create_date, o.create_hour, bp.name AS province_name, bp.area_code AS province_area_code,
    pr.user_age, pr.user_gender, f.spu_id, f.spu_name, f.tm_id, f.tm_name, f.category3_id,
    f.category3_name, o.create_ts
  FROM lines l JOIN orders o ON l.order_id = o.id
    AND l.line_ts BETWEEN o.create_ts - INTERVAL 5 SECOND AND o.create_ts + INTERVAL 5 SECOND
  LEFT JOIN profiles pr ON o.user_id = pr.user_id
  LEFT JOIN base_province bp ON o.province_id = bp.id
  LEFT JOIN flat_sku f ON l.sku_id = f.id),
pay_wide AS (
  SELECT p.id AS payment_id, w.detail_id, w.order_id, p.user_id, p.total_amount, p.payment_type,
    p.create_time AS payment_create_time, w.create_time AS order_create_time, w.sku_id,
    w.split_total_amount, w.province_id, w.spu_id, w.tm_id, w.category3_id, p.pay_ts
  FROM payments p JOIN wide w ON p.order_id = w.order_id
    AND w.create_ts BETWEEN p.pay_ts - INTERVAL 1800 SECOND AND p.pay_ts)
"""


def _with(cte: str, body: str) -> str:
    """``WITH`` the shared layers, then ``body``: more layers and a final SELECT."""
    body = body.strip()
    sep = ",\n" if re.match(r"^\w+ AS \(", body) else "\n"
    return "WITH " + cte.strip().rstrip(",") + sep + body


def _win10(col: str) -> str:
    return f"time_bucket(INTERVAL 10 SECOND, {col}, TIMESTAMP '1970-01-01 00:00:00')"


def _stt(col: str) -> str:
    return (f"strftime({_win10(col)}, '%Y-%m-%d %H:%M:%S') AS stt, "
            f"strftime({_win10(col)} + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS edt")


# --- App-log jobs -----------------------------------------------------------------

PARSE_APP_LOG_SQL = _with(EVENTS_CTE, """
SELECT kafka_partition, kafka_offset, kafka_ts, mid, uid, ar, ba, ch, md, os, vc, is_new, ts, kind,
       page_id, last_page_id, item, item_type, source_type, during_time, display_count, has_err
FROM events""")

FIX_NEW_FLAG_SQL = _with(EVENTS_CTE, "SELECT kafka_partition, kafka_offset, mid, ts, is_new FROM fixed")

DAILY_UNIQUE_VISITS_SQL = _with(EVENTS_CTE, """
SELECT mid, dt, ts, uid, ar, ch, vc, is_new, page_id FROM uv_rows""")

BOUNCE_ENTRIES_SQL = _with(EVENTS_CTE, """
SELECT kafka_partition, kafka_offset, mid, ts, page_id, ar, ch, vc, is_new FROM bounce_rows""")

VISITOR_STATS_CTE = EVENTS_CTE + f""",
measures AS (
  SELECT ts, vc, ch, ar, is_new, 0 AS uv, 1 AS pv,
         CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END AS sv, 0 AS uj,
         coalesce(during_time, 0) AS dur FROM pages
  UNION ALL SELECT ts, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM uv_rows
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM bounce_rows),
visitor_stats AS (
  SELECT {_stt('ts')}, vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct,
         sum(sv)::BIGINT AS sv_ct, sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
  FROM measures GROUP BY ALL),
"""

VISITOR_STATS_SQL = _with(VISITOR_STATS_CTE, "SELECT * FROM visitor_stats")

DAILY_PV_UV_SQL = _with(VISITOR_STATS_CTE, """
SELECT coalesce(sum(pv_ct), 0)::BIGINT AS pv, coalesce(sum(uv_ct), 0)::BIGINT AS uv,
       count(*)::BIGINT AS rollup_rows
FROM visitor_stats WHERE substr(stt, 1, 10) = '2026-03-05'""")

VISITORS_BY_HOUR_SQL = _with(VISITOR_STATS_CTE, """
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM range(24) t(h))
SELECT hours.hr, coalesce(sum(uv_ct), 0)::BIGINT AS uv, coalesce(sum(pv_ct), 0)::BIGINT AS pv,
       coalesce(sum(uj_ct), 0)::BIGINT AS uj,
       coalesce(sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END), 0)::BIGINT AS new_uv
FROM hours LEFT JOIN visitor_stats v
  ON substr(v.stt, 1, 10) = '2026-03-05' AND substr(v.stt, 12, 2) = hours.hr
GROUP BY hours.hr""")

VISITORS_BY_NEW_FLAG_SQL = _with(VISITOR_STATS_CTE, """
SELECT is_new, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
       sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum
FROM visitor_stats WHERE substr(stt, 1, 10) = '2026-03-05' GROUP BY is_new""")

DAILY_ACTIVE_DEVICES_SQL = _with(EVENTS_CTE, """
SELECT mid, dt, strftime(ts, '%H') AS hour, ts, uid, ar, ch, vc, kind FROM (
  SELECT *, CAST(ts AS DATE) AS dt, row_number() OVER (
    PARTITION BY mid, CAST(ts AS DATE) ORDER BY ts, kafka_partition, kafka_offset) AS rn
  FROM events) WHERE rn = 1""")

FIRST_SEEN_DEVICES_SQL = _with(EVENTS_CTE, """
SELECT mid, ts AS first_ts, kind AS first_kind FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS rn
  FROM events) WHERE rn = 1""")

DAILY_DISTINCT_DEVICES_SQL = _with(EVENTS_CTE, """
SELECT CAST(ts AS DATE) AS dt, ch, count(DISTINCT mid)::BIGINT AS devices, count(*)::BIGINT AS events
FROM events GROUP BY ALL""")

SEGMENTED_UV_SQL = _with(EVENTS_CTE, """
SELECT CAST(ts AS DATE) AS dt, count(DISTINCT mid)::BIGINT AS uv,
       count(DISTINCT mid) FILTER (WHERE is_new = '1')::BIGINT AS new_uv,
       count(DISTINCT mid) FILTER (WHERE uid IS NOT NULL)::BIGINT AS login_uv
FROM fixed GROUP BY ALL""")

HOURLY_PV_UV_SQL = _with(EVENTS_CTE, """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*)::BIGINT AS pv, count(DISTINCT mid)::BIGINT AS uv
FROM events WHERE kind = 'page' GROUP BY ALL""")

SPLIT_DISPLAY_LOG_SQL = _with(EVENTS_CTE, """
SELECT kafka_partition, kafka_offset, CAST(i + 1 AS INTEGER) AS position, mid, ts, page_id,
  json_extract_string(displays, '$[' || i || '].display_type') AS display_type,
  json_extract_string(displays, '$[' || i || '].item') AS item,
  json_extract_string(displays, '$[' || i || '].item_type') AS item_type,
  TRY_CAST(json_extract_string(displays, '$[' || i || '].order') AS INTEGER) AS display_order,
  TRY_CAST(json_extract_string(displays, '$[' || i || '].pos_id') AS INTEGER) AS pos_id
FROM events, range(CAST(display_count AS BIGINT)) t(i)
WHERE kind = 'page' AND json_type(displays, '$[' || i || ']') = 'OBJECT'""")

SEARCH_WORD_COUNTS_SQL = _with(EVENTS_CTE, """
SELECT time_bucket(INTERVAL 5 SECOND, kafka_ts::TIMESTAMP, TIMESTAMP '1970-01-01 00:00:00') AS stt,
       word, count(*)::BIGINT AS ct
FROM (SELECT kafka_ts, unnest(string_split(item, ' ')) AS word FROM events
      WHERE kind = 'page' AND page_id = 'good_list' AND item IS NOT NULL)
WHERE word <> '' GROUP BY ALL""")

# --- Order jobs -------------------------------------------------------------------

ORDER_FACTS_SQL = _with(FACTS_CTE, """
SELECT id, user_id, province_id, order_status, total_amount, activity_reduce_amount,
       coupon_reduce_amount, original_total_amount, feight_fee, create_time, create_ts,
       create_date, create_hour, expire_time, operate_time FROM orders""")

ORDER_WIDE_SQL = _with(FACTS_CTE, "SELECT * EXCLUDE (create_ts) FROM wide")

PAYMENT_WIDE_SQL = _with(FACTS_CTE, "SELECT * EXCLUDE (pay_ts) FROM pay_wide")

FLATTEN_SKU_SQL = _with(FACTS_CTE, "SELECT * FROM flat_sku")

UPSERT_DIMENSIONS_SQL = _with(FACTS_CTE, "SELECT * FROM users_current")

ENRICH_ORDERS_SQL = _with(FACTS_CTE, """
SELECT o.id, o.user_id, o.province_id, bp.name AS province_name, bp.area_code, bp.iso_code,
  bp.iso_3166_2, pr.user_age,
  CASE WHEN pr.user_age IS NULL THEN NULL WHEN pr.user_age <= 20 THEN 'up to 20'
       WHEN pr.user_age <= 30 THEN '21 to 30' ELSE 'over 30' END AS age_band, pr.user_gender
FROM orders o JOIN base_province bp ON o.province_id = bp.id
JOIN profiles pr ON o.user_id = pr.user_id""")

ENRICH_ORDER_LINES_SQL = _with(FACTS_CTE, """
SELECT l.id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.split_total_amount,
  f.spu_id, f.spu_name, f.tm_id, f.tm_name, f.category3_id, f.category3_name
FROM lines l JOIN flat_sku f ON l.sku_id = f.id""")

FIRST_ORDERS_SQL = _with(FACTS_CTE, """
ranked AS (
  SELECT o.id, o.user_id, o.create_ts,
    s.user_id IS NULL AND o.user_id IS NOT NULL AS unknown,
    row_number() OVER (PARTITION BY o.user_id ORDER BY o.create_ts NULLS FIRST, o.id) AS rn
  FROM orders o LEFT JOIN user_status s ON o.user_id = s.user_id)
SELECT id, user_id, create_ts, unknown AND rn = 1 AS is_first_order FROM ranked""")

PROVINCE_STATS_CTE = FACTS_CTE.strip().rstrip(",") + f""",
province_stats AS (
SELECT {_stt('w.create_ts')}, w.province_id, any_value(bp.name) AS province_name,
  any_value(bp.area_code) AS area_code, any_value(bp.iso_code) AS iso_code,
  any_value(bp.iso_3166_2) AS iso_3166_2,
  sum(w.split_total_amount)::DECIMAL(18,2) AS order_amount, count(DISTINCT w.order_id)::BIGINT AS order_count
FROM wide w LEFT JOIN base_province bp ON w.province_id = bp.id
GROUP BY 1, 2, w.province_id),
"""

PROVINCE_STATS_SQL = _with(PROVINCE_STATS_CTE, "SELECT * FROM province_stats")

PROVINCE_REVENUE_SQL = _with(PROVINCE_STATS_CTE, """
SELECT province_id, any_value(province_name) AS province_name,
       sum(order_amount)::DECIMAL(18,2) AS order_amount, sum(order_count)::BIGINT AS order_count
FROM province_stats WHERE substr(stt, 1, 10) = '2026-03-05' GROUP BY province_id""")

PRODUCT_STATS_CTE = EVENTS_CTE + ",\n" + FACTS_CTE.strip().removeprefix(CHANGES_CTE.strip()).strip().lstrip(",") + f""",
display_rows AS (
  SELECT TRY_CAST(json_extract_string(displays, '$[' || i || '].item') AS BIGINT) AS sku_id, ts
  FROM events, range(CAST(display_count AS BIGINT)) t(i)
  WHERE kind = 'page' AND json_type(displays, '$[' || i || ']') = 'OBJECT'
    AND json_extract_string(displays, '$[' || i || '].item_type') = 'sku_id'),
feed AS (
  SELECT sku_id, ts AS t, 1 AS display_ct, 0 AS click_ct, 0 AS favor_ct, 0 AS cart_ct,
         0 AS order_sku_num, 0::DECIMAL(18,2) AS order_amount, NULL::BIGINT AS order_id,
         0::DECIMAL(18,2) AS payment_amount, NULL::BIGINT AS paid_order_id,
         0::DECIMAL(18,2) AS refund_amount, NULL::BIGINT AS refund_order_id,
         0 AS comment_ct, 0 AS good_comment_ct
  FROM display_rows WHERE sku_id IS NOT NULL
  UNION ALL SELECT TRY_CAST(item AS BIGINT), ts, 0, 1, 0, 0, 0, 0, NULL, 0, NULL, 0, NULL, 0, 0
  FROM events WHERE kind = 'page' AND page_id = 'good_detail' AND TRY_CAST(item AS BIGINT) IS NOT NULL
  UNION ALL SELECT sku_id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), 0, 0, 1, 0, 0, 0, NULL, 0, NULL, 0, NULL, 0, 0 FROM favors
  UNION ALL SELECT sku_id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), 0, 0, 0, 1, 0, 0, NULL, 0, NULL, 0, NULL, 0, 0 FROM carts
  UNION ALL SELECT sku_id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), 0, 0, 0, 0, 0, 0, NULL, 0, NULL, 0, NULL, 1,
                   CASE WHEN appraise = '1201' THEN 1 ELSE 0 END FROM comments
  UNION ALL SELECT sku_id, create_ts, 0, 0, 0, 0, sku_num, split_total_amount, order_id, 0, NULL, 0, NULL, 0, 0 FROM wide
  UNION ALL SELECT sku_id, pay_ts, 0, 0, 0, 0, 0, 0, NULL, split_total_amount, order_id, 0, NULL, 0, 0 FROM pay_wide
  UNION ALL SELECT sku_id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'), 0, 0, 0, 0, 0, 0, NULL, 0, NULL, refund_amount, order_id, 0, 0 FROM refunds),
product_stats AS (
  SELECT {_stt('t')}, f.sku_id, any_value(s.sku_name) AS sku_name,
    any_value(s.price)::DECIMAL(18,2) AS sku_price, any_value(s.spu_id) AS spu_id,
    any_value(s.spu_name) AS spu_name, any_value(s.tm_id) AS tm_id, any_value(s.tm_name) AS tm_name,
    any_value(s.category3_id) AS category3_id, any_value(s.category3_name) AS category3_name,
    sum(display_ct)::BIGINT AS display_ct, sum(click_ct)::BIGINT AS click_ct,
    sum(favor_ct)::BIGINT AS favor_ct, sum(cart_ct)::BIGINT AS cart_ct,
    sum(order_sku_num)::BIGINT AS order_sku_num, sum(order_amount)::DECIMAL(18,2) AS order_amount,
    count(DISTINCT order_id)::BIGINT AS order_ct,
    sum(payment_amount)::DECIMAL(18,2) AS payment_amount,
    count(DISTINCT paid_order_id)::BIGINT AS paid_order_ct,
    count(DISTINCT refund_order_id)::BIGINT AS refund_order_ct,
    sum(refund_amount)::DECIMAL(18,2) AS refund_amount,
    sum(comment_ct)::BIGINT AS comment_ct, sum(good_comment_ct)::BIGINT AS good_comment_ct
  FROM feed f LEFT JOIN flat_sku s ON f.sku_id = s.id
  GROUP BY 1, 2, f.sku_id),
"""

PRODUCT_STATS_SQL = "WITH " + CHANGES_CTE.strip() + "\n" + PRODUCT_STATS_CTE.strip().rstrip(",") + \
    "\nSELECT * FROM product_stats"


def _product_query(body: str) -> str:
    return _with(CHANGES_CTE.strip() + "\n" + PRODUCT_STATS_CTE, body)


GMV_OF_DAY_SQL = _product_query("""
SELECT coalesce(sum(order_amount), 0)::DECIMAL(18,2) AS gmv FROM product_stats
WHERE substr(stt, 1, 10) = '2026-03-05'""")


def _top_sql(key: str, name: str, limit: int, extra: str = "") -> str:
    return _product_query(f"""
SELECT * FROM (
  SELECT {key}, any_value({name}) AS {name}, sum(order_amount)::DECIMAL(18,2) AS order_amount{extra},
    CAST(row_number() OVER (ORDER BY sum(order_amount) DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank
  FROM product_stats WHERE substr(stt, 1, 10) = '2026-03-05'
  GROUP BY {key} HAVING sum(order_amount) > 0)
WHERE rank <= {limit}""")


TOP_SPU_SQL = _top_sql("spu_id", "spu_name", 10, ", sum(order_ct)::BIGINT AS order_ct")
TOP_CATEGORIES_SQL = _top_sql("category3_id", "category3_name", 4)
TOP_BRANDS_SQL = _top_sql("tm_id", "tm_name", 20)

DAILY_OVERVIEW_SQL = _product_query("""
parts AS (
  SELECT CAST(substr(stt, 1, 10) AS DATE) AS dt, order_amount AS gmv, payment_amount AS paid,
         NULL::BIGINT AS order_id, 0 AS uv, 0 AS pv FROM product_stats
  UNION ALL SELECT CAST(create_ts AS DATE), 0, 0, order_id, 0, 0 FROM wide
  UNION ALL SELECT dt, 0, 0, NULL, 1, 0 FROM uv_rows
  UNION ALL SELECT CAST(ts AS DATE), 0, 0, NULL, 0, 1 FROM pages)
SELECT dt, sum(gmv)::DECIMAL(18,2) AS gmv, sum(paid)::DECIMAL(18,2) AS paid,
       count(DISTINCT order_id)::BIGINT AS orders, sum(uv)::BIGINT AS uv, sum(pv)::BIGINT AS pv
FROM parts WHERE dt IS NOT NULL GROUP BY dt""")

ORDER_STATUS_TOTALS_SQL = _with(CHANGES_CTE, """
imgs AS (
  SELECT 1 AS sign, data AS image FROM changes WHERE tbl = 'order_info' AND op IN ('insert', 'update')
  UNION ALL SELECT -1, json_merge_patch(data, old) FROM changes
    WHERE tbl = 'order_info' AND op = 'update'
  UNION ALL SELECT -1, data FROM changes WHERE tbl = 'order_info' AND op = 'delete')
SELECT json_extract_string(image, '$.order_status') AS order_status, sum(sign)::BIGINT AS order_count,
  sum(sign * coalesce(TRY_CAST(json_extract_string(image, '$.total_amount') AS DECIMAL(18,2)), 0))::DECIMAL(18,2) AS total_amount
FROM imgs GROUP BY 1 HAVING sum(sign) > 0""")

SKUS_CARTED_AND_ORDERED_SQL = _with(FACTS_CTE, """
SELECT sku_id FROM carts WHERE sku_id IS NOT NULL
INTERSECT SELECT sku_id FROM lines WHERE sku_id IS NOT NULL""")

SKUS_CARTED_NEVER_ORDERED_SQL = _with(FACTS_CTE, """
SELECT sku_id FROM carts WHERE sku_id IS NOT NULL
EXCEPT SELECT sku_id FROM lines WHERE sku_id IS NOT NULL""")

CART_ORDER_PAIRS_ALL_SQL = _with(FACTS_CTE, """
lu AS (SELECT l.sku_id, o.user_id FROM lines l LEFT JOIN orders o ON l.order_id = o.id)
SELECT user_id, sku_id, count(*)::BIGINT AS copies FROM (
  SELECT user_id, sku_id FROM carts INTERSECT ALL SELECT user_id, sku_id FROM lu)
GROUP BY ALL""")

UNCARTED_ORDER_UNITS_SQL = _with(FACTS_CTE, """
lu AS (SELECT l.sku_id, o.user_id FROM lines l LEFT JOIN orders o ON l.order_id = o.id)
SELECT user_id, sku_id, count(*)::BIGINT AS copies FROM (
  SELECT user_id, sku_id FROM lu EXCEPT ALL SELECT user_id, sku_id FROM carts)
GROUP BY ALL""")

DISTINCT_PRICE_SUM_SQL = _with(FACTS_CTE, """
SELECT sku_id, sum(DISTINCT order_price)::DECIMAL(18,2) AS price_sum, count(*)::BIGINT AS lines
FROM lines GROUP BY sku_id""")

LARGEST_ORDERS_PAGE_SQL = _with(FACTS_CTE, """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, id) AS INTEGER) AS rank,
         id, user_id, total_amount FROM orders)
WHERE rank BETWEEN 21 AND 30""")

PROVINCE_USER_REVENUE_SQL = _with(FACTS_CTE, """
SELECT user_id, sum(total_amount)::DECIMAL(18,2) AS revenue, count(*)::BIGINT AS orders
FROM orders WHERE province_id = 1 GROUP BY user_id""")

ORDERS_BY_KNOWN_USERS_SQL = _with(FACTS_CTE, """
SELECT id, user_id, total_amount FROM orders
WHERE user_id IN (SELECT user_id FROM user_status)""")

UNSEEN_ORDER_USERS_SQL = _with(FACTS_CTE, """
SELECT id, user_id, create_ts FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM user_status s WHERE s.user_id = o.user_id)""")

BUFFERED_ORDER_JOIN_SQL = _with(FACTS_CTE, """
SELECT o.id AS order_id, l.id AS detail_id, o.arrival AS order_arrival, l.arrival AS line_arrival
FROM orders o JOIN lines l ON l.order_id = o.id
  AND abs(epoch_us(o.arrival) - epoch_us(l.arrival)) <= 600000000""")

SLIDING_WINDOW_ORDER_JOIN_SQL = _with(FACTS_CTE, """
SELECT o.id AS order_id, l.id AS detail_id, o.arrival AS order_arrival, l.arrival AS line_arrival
FROM orders o JOIN lines l ON l.order_id = o.id
  AND abs(floor(epoch(o.arrival) / 10) - floor(epoch(l.arrival) / 10)) <= 5""")

ALLOCATION_CTE = FACTS_CTE.strip().rstrip(",") + """,
pairs AS (
  SELECT l.id AS detail_id, o.id AS order_id, l.sku_id,
    CAST(l.order_price * l.sku_num AS DECIMAL(18,2)) AS line_amount,
    o.original_total_amount, o.total_amount, greatest(o.arrival, l.arrival) AS arrival
  FROM orders o JOIN lines l ON l.order_id = o.id
    AND abs(epoch_us(o.arrival) - epoch_us(l.arrival)) <= 600000000),
run AS (
  SELECT *,
    sum(line_amount) OVER (PARTITION BY order_id ORDER BY detail_id) AS running,
    row_number() OVER (PARTITION BY order_id ORDER BY detail_id) AS pos,
    CAST(line_amount * 100 AS HUGEINT) * CAST(total_amount * 100 AS HUGEINT) AS num,
    CAST(original_total_amount * 100 AS HUGEINT) AS den
  FROM pairs),
shares AS (
  SELECT *, CASE WHEN den IS NULL OR den = 0 THEN NULL
    ELSE CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(38,0)) / 100 END AS share,
    min(CASE WHEN running = original_total_amount THEN detail_id END)
      OVER (PARTITION BY order_id) AS hit
  FROM run),
allocated AS (
SELECT detail_id, order_id, sku_id, line_amount, original_total_amount, total_amount, arrival,
  CAST(CASE WHEN original_total_amount IS NULL OR original_total_amount = 0
            THEN CASE WHEN pos = 1 THEN total_amount ELSE 0 END
            WHEN detail_id = hit THEN total_amount - coalesce(sum(share) OVER (
              PARTITION BY order_id ORDER BY detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            ELSE share END AS DECIMAL(18,2)) AS final_detail_amount
FROM shares),
"""

ALLOCATE_PAYMENT_SQL = _with(ALLOCATION_CTE, "SELECT * EXCLUDE (arrival) FROM allocated")

BRAND_REVENUE_SQL = _with(ALLOCATION_CTE, """
SELECT time_bucket(INTERVAL 3 SECOND, a.arrival::TIMESTAMP, TIMESTAMP '1970-01-01 00:00:00') AS stt,
  time_bucket(INTERVAL 3 SECOND, a.arrival::TIMESTAMP, TIMESTAMP '1970-01-01 00:00:00') + INTERVAL 3 SECOND AS edt,
  f.tm_id, any_value(f.tm_name) AS tm_name, sum(a.final_detail_amount)::DECIMAL(18,2) AS amount
FROM allocated a LEFT JOIN flat_sku f ON a.sku_id = f.id GROUP BY 1, 2, f.tm_id""")

SPLIT_START_LOG_SQL = _with(EVENTS_CTE, """
SELECT kafka_partition, kafka_offset, mid, uid, ar, ch, vc, is_new, ts, entry, loading_time
FROM fixed WHERE kind = 'start'""")

SPLIT_PAGE_LOG_SQL = _with(EVENTS_CTE, """
SELECT kafka_partition, kafka_offset, mid, uid, ar, ch, vc, is_new, ts, page_id, last_page_id,
       item, item_type, during_time FROM pages""")

PAGES_WITH_DISPLAYS_OUTER_SQL = _with(EVENTS_CTE, """
d AS (
  SELECT kafka_partition, kafka_offset, page_id, CAST(i + 1 AS INTEGER) AS position,
    json_extract_string(displays, '$[' || i || '].item') AS item,
    json_extract_string(displays, '$[' || i || '].item_type') AS item_type
  FROM events, range(CAST(display_count AS BIGINT)) t(i)
  WHERE kind = 'page' AND json_type(displays, '$[' || i || ']') = 'OBJECT')
SELECT * FROM d
UNION ALL
SELECT kafka_partition, kafka_offset, page_id, NULL, NULL, NULL FROM events e
WHERE kind = 'page' AND NOT EXISTS (
  SELECT 1 FROM d WHERE d.kafka_partition = e.kafka_partition AND d.kafka_offset = e.kafka_offset)""")

VISITOR_RATIOS_SQL = _with(VISITOR_STATS_CTE, """
f AS (
  SELECT is_new, sum(uv_ct) AS uv, sum(pv_ct) AS pv, sum(sv_ct) AS sv, sum(uj_ct) AS uj,
         sum(dur_sum) AS dur
  FROM visitor_stats WHERE substr(stt, 1, 10) = '2026-03-05' GROUP BY is_new)
SELECT is_new,
  CAST(CASE WHEN sv = 0 OR uv = 0 THEN 0 ELSE ((uj * 10000 * 2 + sv) // (2 * sv)) END AS DECIMAL(20,2)) / 100 AS bounce_rate,
  CAST(CASE WHEN sv = 0 OR uv = 0 THEN 0 ELSE ((pv * 100 * 2 + sv) // (2 * sv)) END AS DECIMAL(20,2)) / 100 AS depth,
  CAST(CASE WHEN sv = 0 OR uv = 0 THEN 0
       ELSE (((dur * 2 + sv) // (2 * sv)) * 2 + 100) // 200 END AS DECIMAL(20,1)) / 10 AS avg_session_sec
FROM f""")

CURRENT_ORDERS_SQL = _with(CHANGES_CTE, f"""
oc AS (
  SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, *
  FROM changes WHERE tbl = 'order_info'),
last AS (
  SELECT id,
    {", ".join(f"arg_max(struct_pack(v := json_extract_string(data, '$.{c}')), struct_pack(a := ts, b := xid, c := kafka_offset)) FILTER (WHERE json_exists(data, '$.{c}')) AS {c}" for c in ["user_id", "province_id", "order_status", "total_amount", "create_time", "operate_time"])},
    arg_max(op, struct_pack(a := ts, b := xid, c := kafka_offset)) AS last_op
  FROM oc WHERE id IS NOT NULL GROUP BY id)
SELECT id, TRY_CAST(user_id.v AS BIGINT) AS user_id, TRY_CAST(province_id.v AS BIGINT) AS province_id,
  order_status.v AS order_status, TRY_CAST(total_amount.v AS DECIMAL(18,2)) AS total_amount,
  create_time.v AS create_time, operate_time.v AS operate_time
FROM last WHERE last_op <> 'delete'""")

CURRENT_SKU_DIMENSION_SQL = _with(CHANGES_CTE, f"""
sc AS (
  SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, *
  FROM changes WHERE tbl = 'sku_info'),
last AS (
  SELECT id,
    {", ".join(f"arg_max(struct_pack(v := json_extract_string(data, '$.{c}')), struct_pack(a := ts, b := xid, c := kafka_offset)) FILTER (WHERE json_exists(data, '$.{c}')) AS {c}" for c in ["spu_id", "price", "sku_name", "tm_id", "category3_id"])},
    arg_max(op, struct_pack(a := ts, b := xid, c := kafka_offset)) AS last_op
  FROM sc WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(s.id, l.id) AS id,
  CASE WHEN l.spu_id IS NOT NULL THEN TRY_CAST(l.spu_id.v AS BIGINT) ELSE s.spu_id END AS spu_id,
  CASE WHEN l.price IS NOT NULL THEN TRY_CAST(l.price.v AS DECIMAL(18,2)) ELSE s.price END AS price,
  CASE WHEN l.sku_name IS NOT NULL THEN l.sku_name.v ELSE s.sku_name END AS sku_name,
  CASE WHEN l.tm_id IS NOT NULL THEN TRY_CAST(l.tm_id.v AS BIGINT) ELSE s.tm_id END AS tm_id,
  CASE WHEN l.category3_id IS NOT NULL THEN TRY_CAST(l.category3_id.v AS BIGINT) ELSE s.category3_id END AS category3_id,
  coalesce(l.last_op = 'delete', false) AS deleted
FROM sku_info s FULL OUTER JOIN last l ON s.id = l.id""")

PAYMENT_RUNNING_CHANGELOG_SQL = _with(FACTS_CTE, """
p AS (
  SELECT user_id, total_amount,
    row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS FIRST, id) AS k,
    sum(total_amount) OVER (PARTITION BY user_id ORDER BY create_time NULLS FIRST, id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM payments)
SELECT user_id, 1 AS seq, '+I' AS row_kind, run::DECIMAL(18,2) AS total FROM p WHERE k = 1
UNION ALL SELECT user_id, CAST(2 * k - 2 AS INTEGER), '-U', (run - total_amount)::DECIMAL(18,2) FROM p WHERE k > 1
UNION ALL SELECT user_id, CAST(2 * k - 1 AS INTEGER), '+U', run::DECIMAL(18,2) FROM p WHERE k > 1""")

SKU_PRICE_AS_OF_SQL = _with(FACTS_CTE, """
versions AS (
  SELECT id AS sku, CAST(price AS DECIMAL(18,2)) AS price, NULL::TIMESTAMP AS vts, NULL::BIGINT AS xid,
         NULL::BIGINT AS off FROM sku_info
  UNION ALL
  SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT),
         TRY_CAST(json_extract_string(data, '$.price') AS DECIMAL(18,2)), ts, xid, kafka_offset
  FROM changes WHERE tbl = 'sku_info' AND op = 'update'
    AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL),
m AS (
  SELECT l.id AS detail_id, l.sku_id, l.line_ts, l.order_price, v.price AS price_at_time,
    v.vts AS version_ts,
    row_number() OVER (PARTITION BY l.id ORDER BY v.vts DESC NULLS LAST, v.xid DESC NULLS LAST,
                       v.off DESC NULLS LAST) AS rn
  FROM lines l JOIN versions v ON l.sku_id = v.sku AND (v.vts IS NULL OR v.vts <= l.line_ts))
SELECT detail_id, sku_id, line_ts, order_price, price_at_time, version_ts FROM m WHERE rn = 1""")

ORDERS_SOON_AFTER_SIGNUP_SQL = _with(FACTS_CTE, """
user_inserts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id,
      json_extract_string(data, '$.create_time') AS create_time,
      row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                         ORDER BY kafka_partition, kafka_offset) AS rn
    FROM changes WHERE tbl = 'user_info' AND op = 'insert'
      AND TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) IS NOT NULL) WHERE rn = 1),
regs AS (
  SELECT id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS registered_at FROM user_info
  UNION ALL
  SELECT id, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') FROM user_inserts
  WHERE id NOT IN (SELECT id FROM user_info))
SELECT o.user_id, o.id AS order_id, r.registered_at, o.create_ts AS order_ts, o.total_amount
FROM orders o JOIN regs r ON o.user_id = r.id
  AND o.create_ts BETWEEN r.registered_at AND r.registered_at + INTERVAL 5 MINUTE""")

LAKE_HOURLY_INGEST_SQL = _with(CHANGES_CTE, """
SELECT strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr, count(*)::BIGINT AS rows,
  date_trunc('hour', min(ts)) + INTERVAL 3660 SECOND
    <= (SELECT max(ts) FROM changes) - INTERVAL 10 SECOND AS closed
FROM changes GROUP BY 1, 2""")

COMPACT_PARTITIONS_SQL = _with(CHANGES_CTE, """
SELECT kafka_partition, kafka_offset, strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr
FROM changes""")

def _as_map(obj: str, keys: str | None = None) -> str:
    """DuckDB MAP of a JSON object's keys to their values as text."""
    keys = keys or f"json_keys({obj})"
    return (f"map_from_entries(list_transform({keys}, lambda k: struct_pack(key := k, "
            f"value := json_extract_string({obj}, '$.\"' || k || '\"'))))")


NORMALIZE_CHANGES_SQL = _with(CHANGES_CTE, f"""
SELECT kafka_partition, kafka_offset, kafka_ts, database, tbl AS "table", op, ts, xid,
  {_as_map('data')} AS data,
  CASE WHEN json_type(old) = 'OBJECT' THEN {_as_map('old')} ELSE MAP {{}} END AS old
FROM changes""")

ROUTE_BY_TABLE_SQL = _with(CHANGES_CTE, f"""
SELECT kafka_partition, kafka_offset, 'ods_' || tbl AS topic, op, ts, {_as_map('data')} AS data
FROM changes
WHERE tbl IN ('order_info', 'order_detail', 'user_info', 'base_province', 'base_category3',
              'base_trademark', 'spu_info', 'sku_info')
  AND op <> 'delete' AND (tbl <> 'order_info' OR op = 'insert')""")

ROUTE_CHANGES_SQL = _with(CHANGES_CTE, f"""
SELECT c.kafka_partition, c.kafka_offset, c.tbl AS "table", c.op, c.ts, r.sink_type, r.sink_table,
  r.sink_pk,
  {_as_map('c.data', "list_filter(json_keys(c.data), lambda k: coalesce(trim(r.sink_columns), '') = '' OR list_contains(list_transform(string_split(r.sink_columns, ','), lambda x: trim(x)), k))")} AS data
FROM changes c JOIN table_process r ON c.tbl = r.source_table AND c.op = r.operate_type""")

LOOKUP_CURRENT_USER_SQL = _with(FACTS_CTE, """
SELECT p.id AS payment_id, p.order_id, p.user_id, p.total_amount, p.create_time AS payment_create_time,
  u.login_name, u.user_level, u.gender, u.birthday
FROM payments p LEFT JOIN users_current u ON p.user_id = u.id""")

# --- Journeys, histories and daily product figures ---------------------------------

VISIT_SESSIONS_SQL = _with(EVENTS_CTE, """
numbered AS (
  SELECT *, count(*) FILTER (WHERE coalesce(last_page_id, '') = '') OVER (
    PARTITION BY mid ORDER BY ts, kafka_partition, kafka_offset) AS visit FROM pages),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY mid, visit ORDER BY ts, kafka_partition, kafka_offset) AS pos,
    count(*) OVER (PARTITION BY mid, visit) AS n FROM numbered)
SELECT max(kafka_partition) FILTER (WHERE pos = 1) AS kafka_partition,
  max(kafka_offset) FILTER (WHERE pos = 1) AS kafka_offset, mid, min(ts) AS start_ts, max(ts) AS end_ts,
  max(page_id) FILTER (WHERE pos = 1) AS entry_page, max(page_id) FILTER (WHERE pos = n) AS exit_page,
  count(*)::BIGINT AS page_ct, coalesce(sum(during_time), 0)::BIGINT AS duration_ms,
  count(*) FILTER (WHERE page_id = 'payment') > 0 AS reached_payment
FROM placed GROUP BY mid, visit""")

DEVICE_RETENTION_SQL = _with(EVENTS_CTE, """
cohort AS (SELECT DISTINCT mid, CAST(ts AS DATE) AS cohort_dt FROM fixed WHERE is_new = '1'),
sizes AS (SELECT cohort_dt, count(*) AS new_devices FROM cohort GROUP BY 1)
SELECT cohort_dt, CAST(CAST(f.ts AS DATE) - cohort_dt AS INTEGER) AS day_no, any_value(new_devices) AS new_devices,
  count(DISTINCT mid)::BIGINT AS returned_devices
FROM fixed f JOIN cohort USING (mid) JOIN sizes USING (cohort_dt)
WHERE CAST(f.ts AS DATE) >= cohort_dt GROUP BY 1, 2""")

PURCHASE_FUNNEL_SQL = _with(EVENTS_CTE + "," + FACTS_CTE, """
clicks AS (
  SELECT TRY_CAST(uid AS BIGINT) AS u, TRY_CAST(item AS BIGINT) AS s, min(ts) AS t1
  FROM pages WHERE page_id = 'good_detail' GROUP BY 1, 2),
cart AS (
  SELECT u, s, t1, (SELECT min(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S')) FROM carts
    WHERE user_id = u AND sku_id = s AND TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') >= t1) AS t2
  FROM clicks WHERE u IS NOT NULL AND s IS NOT NULL),
bought AS (
  SELECT *, (SELECT min(create_ts) FROM wide WHERE user_id = u AND sku_id = s AND create_ts >= t2) AS t3 FROM cart),
paid AS (
  SELECT *, (SELECT min(pay_ts) FROM pay_wide WHERE user_id = u AND sku_id = s AND pay_ts >= t3) AS t4 FROM bought)
SELECT CAST(t1 AS DATE) AS dt, category3_id, any_value(category3_name) AS category3_name,
  count(t1) AS viewed, count(t2) AS carted, count(t3) AS ordered, count(t4) AS paid
FROM paid LEFT JOIN flat_sku f ON s = f.id GROUP BY 1, 2""")

ORDER_LIFECYCLE_SQL = CURRENT_ORDERS_SQL.replace("SELECT id, TRY_CAST(user_id.v", """, current AS (
SELECT id, TRY_CAST(user_id.v""") + f"""),
refunds AS (
  SELECT order_id, sum(refund_amount) AS refund_amount
  FROM ({_inserts('order_refund_info', {'order_id': 'id', 'refund_amount': 'money'})}) GROUP BY 1),
stations AS (
  SELECT id, min(ts) FILTER (WHERE s = '1002') AS paid_ts, min(ts) FILTER (WHERE s = '1003') AS cancelled_ts,
    min(ts) FILTER (WHERE s = '1004') AS finished_ts, min(ts) FILTER (WHERE s = '1005') AS refund_ts,
    min(ts) FILTER (WHERE s = '1006') AS refunded_ts
  FROM (SELECT *, json_extract_string(data, '$.order_status') AS s FROM oc WHERE op IN ('insert', 'update'))
  GROUP BY id)
SELECT c.id, user_id, order_status, total_amount, TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS create_ts,
  paid_ts, cancelled_ts, finished_ts, refund_ts, refunded_ts,
  epoch(paid_ts)::BIGINT - epoch(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS seconds_to_pay,
  coalesce(refund_amount, 0)::DECIMAL(18,2) AS refund_amount
FROM current c LEFT JOIN stations s ON c.id = s.id LEFT JOIN refunds r ON c.id = r.order_id"""

ROUTED_DIMENSIONS_SQL = _with(CHANGES_CTE, """
routed AS (
  SELECT r.sink_table, json_extract_string(c.data, '$.' || coalesce(r.sink_pk, 'id')) AS pk, c.ts, c.xid,
    c.kafka_offset, c.data, unnest(json_keys(c.data)) AS k, r.sink_columns, coalesce(r.sink_pk, 'id') AS pk_name
  FROM changes c JOIN table_process r ON c.tbl = r.source_table AND c.op = r.operate_type
  WHERE r.sink_type = 'hbase'),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table, pk, k
    ORDER BY ts DESC NULLS LAST, xid DESC NULLS LAST, kafka_offset DESC) AS rn
  FROM (SELECT *, list_transform(string_split(sink_columns, ','), lambda x: trim(x)) AS names FROM routed)
  WHERE pk IS NOT NULL AND (coalesce(trim(sink_columns), '') = ''
    OR (list_contains(names, k) AND list_contains(names, pk_name))))
SELECT sink_table, pk, map_from_entries(list(struct_pack(key := k,
  value := json_extract_string(data, '$."' || k || '"')))) AS data
FROM kept WHERE rn = 1 GROUP BY 1, 2""")

_USER_COLUMNS = ["login_name", "nick_name", "user_level", "birthday", "gender", "create_time", "operate_time"]

# The state after each change, found by a search backwards for the last value of each column.
USER_HISTORY_SQL = _with(FACTS_CTE, f"""
steps AS (
  SELECT id, NULL::TIMESTAMP AS ts, false AS deleted, 0 AS pos,
    {", ".join(f"struct_pack(v := {c}) AS {c}" for c in _USER_COLUMNS)} FROM user_info
  UNION ALL
  SELECT id, ts, op = 'delete', row_number() OVER (PARTITION BY id ORDER BY ts, xid, kafka_offset),
    {", ".join(f"CASE WHEN json_exists(data, '$.{c}') THEN struct_pack(v := json_extract_string(data, '$.{c}')) END" for c in _USER_COLUMNS)}
  FROM user_changes WHERE id IS NOT NULL),
states AS (
  SELECT id, ts, deleted, pos,
    {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _USER_COLUMNS)}
  FROM steps WINDOW w AS (PARTITION BY id ORDER BY pos ROWS UNBOUNDED PRECEDING)),
last_at AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY pos DESC) = 1),
flat AS (SELECT id, ts, pos, deleted, {", ".join(f"{c}.v AS {c}" for c in _USER_COLUMNS)} FROM last_at),
opened AS (
  SELECT * FROM flat WINDOW w AS (PARTITION BY id ORDER BY pos)
  QUALIFY lag(pos) OVER w IS NULL
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in [*_USER_COLUMNS, "deleted"])})
SELECT id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY pos) AS valid_to,
  {", ".join(_USER_COLUMNS)}, deleted
FROM opened""")

BRAND_DAILY_REVENUE_SQL = _with(ALLOCATION_CTE, """
SELECT CAST(o.create_ts AS DATE) AS dt, f.tm_id, any_value(f.tm_name) AS tm_name,
  coalesce(sum(a.final_detail_amount), 0)::DECIMAL(18,2) AS amount
FROM allocated a JOIN orders o ON a.order_id = o.id LEFT JOIN flat_sku f ON a.sku_id = f.id GROUP BY 1, 2""")

SPU_DISTINCT_ORDERS_SQL = _with(FACTS_CTE, """
SELECT CAST(create_ts AS DATE) AS dt, spu_id, any_value(spu_name) AS spu_name,
  count(DISTINCT order_id)::BIGINT AS order_ct
FROM wide GROUP BY 1, 2""")

# --- Transaction jobs -------------------------------------------------------------

TXNS_CTE = """
txns AS (
  SELECT txn_id, any_value(account_id) AS account_id, any_value(amount) AS amount,
         any_value(transaction_time)::TIMESTAMP AS transaction_time
  FROM account_txns GROUP BY txn_id),
"""

SPEND_REPORT_SQL = _with(TXNS_CTE, """
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, sum(amount) AS amount
FROM txns GROUP BY ALL""")

HOURLY_TXN_AVERAGES_SQL = _with(TXNS_CTE, """
SELECT account_id, date_trunc('hour', transaction_time) AS window_start,
  date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end,
  date_trunc('hour', transaction_time) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS row_time,
  avg(amount) AS avg_amount, count(*)::BIGINT AS txns
FROM txns GROUP BY ALL""")

FRAUD_ALERTS_SQL = _with(TXNS_CTE, """
SELECT txn_id, account_id, prev_id AS small_txn_id, amount, transaction_time FROM (
  SELECT *, lag(txn_id) OVER w AS prev_id, lag(amount) OVER w AS prev_amount,
         lag(transaction_time) OVER w AS prev_time
  FROM txns WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time, txn_id))
WHERE amount > 500 AND prev_amount < 1
  AND epoch_us(transaction_time) - epoch_us(prev_time) <= 60000000""")

COUNT_WINDOW_AVERAGE_SQL = _with(TXNS_CTE, """
SELECT account_id, CAST(pair_no AS INTEGER) AS pair_no, max(txn_id) FILTER (WHERE rn % 2 = 0) AS last_txn_id,
       CAST(sum(CAST(round(amount * 100) AS BIGINT)) // 200 AS BIGINT) AS avg_amount
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_time, txn_id) AS rn,
             (row_number() OVER (PARTITION BY account_id ORDER BY transaction_time, txn_id) + 1) // 2 AS pair_no
      FROM txns)
GROUP BY account_id, pair_no HAVING count(*) = 2""")

RUNNING_ACCOUNT_STATS_SQL = _with(TXNS_CTE, """
SELECT txn_id, account_id, transaction_time, avg(amount) OVER w AS run_avg, max(amount) OVER w AS run_max,
       min(amount) OVER w AS run_min
FROM txns WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

RUNNING_DISTINCT_AVG_SQL = _with(TXNS_CTE, """
SELECT t.txn_id, t.account_id, avg(DISTINCT u.amount) AS run_distinct_avg
FROM txns t JOIN txns u ON t.account_id = u.account_id AND u.transaction_time <= t.transaction_time
GROUP BY t.txn_id, t.account_id""")

TRAILING_MINUTE_SPEND_SQL = _with(TXNS_CTE, """
SELECT txn_id, account_id, sum(amount) OVER w AS amount_1m, count(*) OVER w AS count_1m
FROM txns WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time
                       RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW)""")

TRAILING_TEN_TXNS_SQL = _with(TXNS_CTE, """
SELECT txn_id, account_id, sum(amount) OVER w AS sum_11, count(*) OVER w AS count_11
FROM txns WINDOW w AS (PARTITION BY account_id ORDER BY transaction_time, txn_id
                       ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)""")

ROW_FRAME_SUMS_SQL = _with(TXNS_CTE, """
SELECT txn_id, account_id,
  sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_time, txn_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sum,
  sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_time, txn_id
                    ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING) AS near_sum
FROM txns""")


def all_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "parse_app_log": PARSE_APP_LOG_SQL,
        "normalize_changes": NORMALIZE_CHANGES_SQL,
        "route_by_table": ROUTE_BY_TABLE_SQL,
        "route_changes": ROUTE_CHANGES_SQL,
        "lookup_current_user": LOOKUP_CURRENT_USER_SQL,
        "fix_new_flag": FIX_NEW_FLAG_SQL,
        "daily_unique_visits": DAILY_UNIQUE_VISITS_SQL,
        "bounce_entries": BOUNCE_ENTRIES_SQL,
        "visitor_stats": VISITOR_STATS_SQL,
        "daily_pv_uv": DAILY_PV_UV_SQL,
        "visitors_by_hour": VISITORS_BY_HOUR_SQL,
        "visitors_by_new_flag": VISITORS_BY_NEW_FLAG_SQL,
        "daily_active_devices": DAILY_ACTIVE_DEVICES_SQL,
        "first_seen_devices": FIRST_SEEN_DEVICES_SQL,
        "daily_distinct_devices": DAILY_DISTINCT_DEVICES_SQL,
        "segmented_uv": SEGMENTED_UV_SQL,
        "hourly_pv_uv_upsert": HOURLY_PV_UV_SQL,
        "split_display_log": SPLIT_DISPLAY_LOG_SQL,
        "search_word_counts": SEARCH_WORD_COUNTS_SQL,
        "order_facts": ORDER_FACTS_SQL,
        "order_wide": ORDER_WIDE_SQL,
        "payment_wide": PAYMENT_WIDE_SQL,
        "flatten_sku": FLATTEN_SKU_SQL,
        "upsert_dimensions": UPSERT_DIMENSIONS_SQL,
        "enrich_orders": ENRICH_ORDERS_SQL,
        "enrich_order_lines": ENRICH_ORDER_LINES_SQL,
        "first_orders": FIRST_ORDERS_SQL,
        "province_stats": PROVINCE_STATS_SQL,
        "province_revenue": PROVINCE_REVENUE_SQL,
        "brand_revenue": BRAND_REVENUE_SQL,
        "split_start_log": SPLIT_START_LOG_SQL,
        "split_page_log": SPLIT_PAGE_LOG_SQL,
        "pages_with_displays_outer": PAGES_WITH_DISPLAYS_OUTER_SQL,
        "visitor_ratios": VISITOR_RATIOS_SQL,
        "current_orders": CURRENT_ORDERS_SQL,
        "current_sku_dimension": CURRENT_SKU_DIMENSION_SQL,
        "payment_running_changelog": PAYMENT_RUNNING_CHANGELOG_SQL,
        "sku_price_as_of": SKU_PRICE_AS_OF_SQL,
        "orders_soon_after_signup": ORDERS_SOON_AFTER_SIGNUP_SQL,
        "lake_hourly_ingest": LAKE_HOURLY_INGEST_SQL,
        "compact_partitions": COMPACT_PARTITIONS_SQL,
        "product_stats": PRODUCT_STATS_SQL,
        "gmv_of_day": GMV_OF_DAY_SQL,
        "top_spu": TOP_SPU_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "top_brands": TOP_BRANDS_SQL,
        "daily_overview": DAILY_OVERVIEW_SQL,
        "order_status_totals": ORDER_STATUS_TOTALS_SQL,
        "skus_carted_and_ordered": SKUS_CARTED_AND_ORDERED_SQL,
        "skus_carted_never_ordered": SKUS_CARTED_NEVER_ORDERED_SQL,
        "cart_order_pairs_all": CART_ORDER_PAIRS_ALL_SQL,
        "uncarted_order_units": UNCARTED_ORDER_UNITS_SQL,
        "distinct_price_sum": DISTINCT_PRICE_SUM_SQL,
        "largest_orders_page": LARGEST_ORDERS_PAGE_SQL,
        "province_user_revenue": PROVINCE_USER_REVENUE_SQL,
        "orders_by_known_users": ORDERS_BY_KNOWN_USERS_SQL,
        "unseen_order_users": UNSEEN_ORDER_USERS_SQL,
        "buffered_order_join": BUFFERED_ORDER_JOIN_SQL,
        "sliding_window_order_join": SLIDING_WINDOW_ORDER_JOIN_SQL,
        "allocate_payment": ALLOCATE_PAYMENT_SQL,
        "visit_sessions": VISIT_SESSIONS_SQL,
        "device_retention": DEVICE_RETENTION_SQL,
        "purchase_funnel": PURCHASE_FUNNEL_SQL,
        "order_lifecycle": ORDER_LIFECYCLE_SQL,
        "routed_dimensions": ROUTED_DIMENSIONS_SQL,
        "user_history": USER_HISTORY_SQL,
        "brand_daily_revenue": BRAND_DAILY_REVENUE_SQL,
        "spu_distinct_orders": SPU_DISTINCT_ORDERS_SQL,
        "spend_report": SPEND_REPORT_SQL,
        "hourly_txn_averages": HOURLY_TXN_AVERAGES_SQL,
        "fraud_alerts": FRAUD_ALERTS_SQL,
        "count_window_average": COUNT_WINDOW_AVERAGE_SQL,
        "running_account_stats": RUNNING_ACCOUNT_STATS_SQL,
        "running_distinct_avg": RUNNING_DISTINCT_AVG_SQL,
        "trailing_minute_spend": TRAILING_MINUTE_SPEND_SQL,
        "trailing_ten_txns": TRAILING_TEN_TXNS_SQL,
        "row_frame_sums": ROW_FRAME_SUMS_SQL,
    }
