"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Tests run these over the same tables, registered as views under their table names,
and compare the results with the Spark queries. They are written independently of
the DataFrame code: plain SQL over the raw tables.
"""

from __future__ import annotations

_TEXT = ("event_id", "event_time", "region", "country", "item_type", "sales_channel",
         "order_priority", "order_date", "ship_date")
_MONEY = ("unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit")
_NUMBER = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"
_INTEGER = "('UBIGINT', 'BIGINT')"
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _typed_ok() -> str:
    checks = [f"coalesce(json_type(body, '$.{f}') = 'VARCHAR', false)" for f in _TEXT]
    checks += [f"coalesce(json_type(body, '$.{f}') IN {_NUMBER}, false)" for f in _MONEY]
    checks.append(f"coalesce(json_type(body, '$.order_id') IN {_INTEGER}, false)"
                  " AND try_cast(json_extract_string(body, '$.order_id') AS BIGINT) IS NOT NULL")
    checks.append(f"coalesce(json_type(body, '$.units_sold') IN {_INTEGER}, false)"
                  " AND try_cast(json_extract_string(body, '$.units_sold') AS INTEGER) IS NOT NULL")
    return "\n      AND ".join(checks)


def _fields() -> str:
    cols = [f"json_extract_string(body, '$.{f}') AS {f}" for f in _TEXT]
    cols.append("CAST(json_extract_string(body, '$.order_id') AS BIGINT) AS order_id")
    cols.append("CAST(json_extract_string(body, '$.units_sold') AS INTEGER) AS units_sold")
    cols += [f"CAST(json_extract_string(body, '$.{f}') AS DOUBLE) AS {f}" for f in _MONEY]
    return ",\n    ".join(cols)


# What makes a decoded order invalid, the first that holds.
_ORDER_RULES = """      WHEN units_sold < 0 THEN 'negative_value:units_sold'
      WHEN unit_price < 0 THEN 'negative_value:unit_price'
      WHEN total_revenue < 0 THEN 'negative_value:total_revenue'
      WHEN units_sold > 100000 OR unit_price > 10000 OR total_revenue > 100000000 THEN 'extreme_outlier_numeric'
      WHEN abs(total_revenue - units_sold * unit_price) > 0.01 * abs(units_sold * unit_price) + 0.01
        THEN 'revenue_quantity_mismatch'
      WHEN order_date > ship_date THEN 'invalid_date_order'
"""

# Order messages: frame check, JSON decode, typed fields and the first broken rule.
_CLASSIFIED = rf"""
framed AS (
  SELECT partition, "offset", "timestamp", value,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
         coalesce(value[1:5] = '\x00\x00\x00\x00\x07'::BLOB, false) AS header_ok,
         CASE WHEN coalesce(value[1:5] = '\x00\x00\x00\x00\x07'::BLOB, false)
              THEN try(decode(value[6:octet_length(value)])) END AS body
  FROM order_messages
),
checked AS (
  SELECT *,
    CASE WHEN header_ok AND coalesce(json_valid(body), false) THEN
      CASE WHEN json_type(body) = 'OBJECT' THEN
        CASE WHEN {_typed_ok()} THEN true ELSE false END
      ELSE false END
    ELSE false END AS well_formed
  FROM framed
),
decoded AS (
  SELECT partition, "offset", "timestamp", key, value, well_formed,
    {_fields()}
  FROM (SELECT * REPLACE (CASE WHEN well_formed THEN body END AS body) FROM checked) c0
),
classified AS (
  SELECT *,
    CASE
      WHEN NOT well_formed THEN 'malformed_bytes'
{_ORDER_RULES}      WHEN NOT regexp_matches(event_time, '{_ISO}')
        OR try_cast(event_time AS TIMESTAMPTZ) IS NULL THEN 'invalid_timestamp'
    END AS dlq_reason
  FROM decoded
),
valid AS (
  SELECT partition, "offset", "timestamp",
    event_id, event_time, order_id, region, country, item_type, sales_channel, order_priority,
    CAST(order_date AS DATE) AS order_date, CAST(ship_date AS DATE) AS ship_date,
    units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
    CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_ts,
    CAST(CAST(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM classified WHERE dlq_reason IS NULL
)"""

_BRONZE = ("event_id, event_time, order_id, region, country, item_type, sales_channel, order_priority, "
           "order_date, ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit, "
           "event_ts, event_date")

CLASSIFIED_ORDERS_SQL = f"""WITH {_CLASSIFIED}
SELECT partition, "offset", key,
  CASE WHEN dlq_reason = 'malformed_bytes' THEN NULL ELSE event_id END AS event_id,
  CASE WHEN dlq_reason = 'malformed_bytes' THEN NULL ELSE order_id END AS order_id,
  dlq_reason
FROM classified"""

REJECTION_SUMMARY_SQL = f"""WITH {_CLASSIFIED}
SELECT dlq_reason, CAST(count(*) AS BIGINT) AS messages FROM classified GROUP BY dlq_reason"""

VALID_ORDER_EVENTS_SQL = f"""WITH {_CLASSIFIED}
SELECT {_BRONZE} FROM valid"""

# Shipment messages: the first cause that drops a message, else 'valid'.
_SHIPMENTS = r"""
sframed AS (
  SELECT partition, "offset", "timestamp",
         coalesce(value[1:5] = '\x00\x00\x00\x00\x08'::BLOB, false) AS header_ok,
         CASE WHEN coalesce(value[1:5] = '\x00\x00\x00\x00\x08'::BLOB, false)
              THEN try(decode(value[6:octet_length(value)])) END AS body
  FROM shipment_messages
),
sdecoded AS (
  SELECT *,
    CASE WHEN header_ok AND coalesce(json_valid(body), false) THEN
      CASE WHEN json_type(body) = 'OBJECT' THEN
        CASE WHEN coalesce(json_type(body, '$.event_id') = 'VARCHAR', false)
             AND coalesce(json_type(body, '$.placed_event_id') = 'VARCHAR', false)
             AND coalesce(json_type(body, '$.shipped_at') = 'VARCHAR', false)
             AND coalesce(json_type(body, '$.order_id') IN ('UBIGINT', 'BIGINT'), false)
             AND try_cast(json_extract_string(body, '$.order_id') AS BIGINT) IS NOT NULL
        THEN true ELSE false END
      ELSE false END
    ELSE false END AS body_ok
  FROM sframed
),
sfields AS (
  SELECT partition, "offset", "timestamp", header_ok, body_ok,
    CASE WHEN body_ok THEN json_extract_string(body, '$.event_id') END AS event_id,
    CASE WHEN body_ok THEN json_extract_string(body, '$.placed_event_id') END AS placed_event_id,
    CASE WHEN body_ok THEN CAST(json_extract_string(body, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN body_ok THEN json_extract_string(body, '$.shipped_at') END AS shipped_at
  FROM sdecoded
),
scaused AS (
  SELECT *,
    CASE WHEN body_ok AND regexp_matches(shipped_at, '""" + _ISO + r"""')
         THEN try_cast(shipped_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS shipped_ts
  FROM sfields
),
shipments AS (
  SELECT *, CASE WHEN NOT header_ok THEN 'bad_header' WHEN NOT body_ok THEN 'bad_body'
                 WHEN shipped_ts IS NULL THEN 'bad_time' ELSE 'valid' END AS cause
  FROM scaused
)"""

VALID_SHIPMENTS_SQL = f"""WITH {_SHIPMENTS}
SELECT partition, "offset", event_id, placed_event_id, order_id, shipped_at, shipped_ts
FROM shipments WHERE cause = 'valid'"""

SHIPMENT_DROP_SUMMARY_SQL = f"""WITH {_SHIPMENTS}
SELECT cause, CAST(count(*) AS BIGINT) AS messages FROM shipments GROUP BY cause"""

_MATCHES = """
matches AS (
  SELECT o.partition AS o_partition, o."offset" AS o_offset, o.event_id AS order_event_id,
         s.event_id AS shipment_event_id, o.order_id, o.event_ts, s.shipped_ts, o.event_date,
         o.region, o.sales_channel,
         CAST(floor(epoch(s.shipped_ts)) - floor(epoch(o.event_ts)) AS BIGINT) AS fulfillment_seconds
  FROM valid o JOIN shipments s
    ON s.cause = 'valid' AND s.placed_event_id = o.event_id
   AND s.shipped_ts >= o.event_ts AND s.shipped_ts <= o.event_ts + INTERVAL 120 SECOND
)"""

SHIPMENT_MATCHES_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS}, {_MATCHES}
SELECT order_event_id, shipment_event_id, order_id, event_ts, shipped_ts, fulfillment_seconds FROM matches"""

INGEST_FULFILLMENT_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS}, {_MATCHES}
SELECT event_date, region, sales_channel, fulfillment_seconds FROM matches"""

SHIPMENT_MATCH_RATE_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS}, {_MATCHES},
matched AS (SELECT DISTINCT o_partition, o_offset FROM matches)
SELECT v.event_date, CAST(count(*) AS BIGINT) AS valid_orders,
       CAST(count(m.o_offset) AS BIGINT) AS matched_orders,
       100.0 * count(m.o_offset) / count(*) AS match_pct
FROM valid v LEFT JOIN matched m ON m.o_partition = v.partition AND m.o_offset = v."offset"
GROUP BY v.event_date"""

_CENTS = "CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE CAST({c} AS DECIMAL(18,2)) END"

MINUTE_ORDER_METRICS_SQL = f"""WITH {_CLASSIFIED}
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       region, sales_channel, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum({_CENTS.format(c='total_revenue')}) AS DECIMAL(15,2)) AS revenue
FROM valid GROUP BY 1, 2, 3, 4"""

INGEST_LIVE_METRICS_SQL = f"""WITH {_CLASSIFIED},
agg AS ({MINUTE_ORDER_METRICS_SQL.split('WITH ' + _CLASSIFIED, 1)[1]})
SELECT coalesce(a.window_start, m.window_start AT TIME ZONE 'UTC') AS window_start,
       coalesce(a.window_end, m.window_end AT TIME ZONE 'UTC') AS window_end,
       coalesce(a.region, m.region) AS region, coalesce(a.sales_channel, m.sales_channel) AS sales_channel,
       CASE WHEN a.window_start IS NOT NULL THEN a.order_count ELSE m.order_count END AS order_count,
       CASE WHEN a.window_start IS NOT NULL THEN a.revenue ELSE m.revenue END AS revenue
FROM agg a FULL JOIN (SELECT DISTINCT * FROM minute_metrics) m
  ON a.window_start = m.window_start AT TIME ZONE 'UTC' AND a.region = m.region AND a.sales_channel = m.sales_channel"""

REJECTIONS_BY_MINUTE_SQL = f"""WITH {_CLASSIFIED},
per AS (SELECT date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS window_start, dlq_reason, count(*) AS n
        FROM classified GROUP BY 1, 2)
SELECT window_start, dlq_reason, CAST(n AS BIGINT) AS rejected,
       CAST(sum(n) OVER (PARTITION BY window_start) AS BIGINT) AS messages
FROM per QUALIFY dlq_reason IS NOT NULL"""

LATE_ORDER_EVENTS_SQL = f"""WITH {_CLASSIFIED},
d AS (SELECT event_date, epoch_us("timestamp" AT TIME ZONE 'UTC') - epoch_us(event_ts) AS delay FROM valid)
SELECT event_date, CAST(count(*) AS BIGINT) AS valid_events,
       CAST(count(*) FILTER (WHERE delay > 60000000) AS BIGINT) AS late_events,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY event_date"""

TOPIC_THROUGHPUT_SQL = """
WITH m AS (SELECT 'orders' AS topic, "timestamp" FROM order_messages
           UNION ALL SELECT 'order_shipped', "timestamp" FROM shipment_messages)
SELECT topic, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS window_start,
       date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS messages, count(*) / 60.0 AS per_second
FROM m GROUP BY 1, 2, 3"""

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT 'orders' AS topic, partition, max("offset") + 1 AS log_end FROM order_messages GROUP BY partition
  UNION ALL
  SELECT 'order_shipped', partition, max("offset") + 1 FROM shipment_messages GROUP BY partition
),
groups AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
parts AS (
  SELECT g.group_id, g.topic, e.partition FROM groups g JOIN ends e ON e.topic = g.topic
  UNION
  SELECT DISTINCT group_id, topic, partition FROM consumer_offsets
),
pos AS (
  SELECT group_id, topic, partition, arg_max(next_offset, batch_id) AS position
  FROM consumer_offsets WHERE committed_at IS NOT NULL GROUP BY 1, 2, 3
),
lags AS (
  SELECT p.group_id, p.topic, p.partition, coalesce(e.log_end, 0) - coalesce(pos.position, 0) AS lag
  FROM parts p LEFT JOIN ends e ON e.topic = p.topic AND e.partition = p.partition
  LEFT JOIN pos ON pos.group_id = p.group_id AND pos.topic = p.topic AND pos.partition = p.partition
)
SELECT group_id, topic, CAST(sum(lag) AS BIGINT) AS lag,
       CAST(count(*) FILTER (WHERE lag > 0) AS BIGINT) AS partitions_behind
FROM lags GROUP BY 1, 2"""

BATCH_PROGRESS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets WHERE committed_at IS NOT NULL),
s AS (
  SELECT *, next_offset - coalesce(lag(next_offset) OVER (PARTITION BY group_id, topic, partition
                                                          ORDER BY batch_id), 0) AS step
  FROM c
)
SELECT group_id, topic, batch_id, CAST(sum(step) AS BIGINT) AS rows_read,
       max(committed_at) AT TIME ZONE 'UTC' AS committed_at, CAST(count(*) AS BIGINT) AS partitions
FROM s GROUP BY 1, 2, 3"""

_M = {c: _CENTS.format(c=c) for c in ("total_revenue", "total_cost", "total_profit")}

REGIONAL_SALES_SQL = f"""
SELECT event_date, region, country, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       CAST(sum({_M['total_revenue']}) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum({_M['total_profit']}) AS DECIMAL(18,2)) AS total_profit
FROM order_history GROUP BY 1, 2, 3"""

TOP_ITEMS_SQL = f"""
SELECT event_date, item_type, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       CAST(sum({_M['total_revenue']}) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum({_M['total_profit']}) AS DECIMAL(18,2)) AS total_profit
FROM order_history GROUP BY 1, 2"""

# Half-up (away from zero) division on whole cents, in integers.
_HALF_UP = ("CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE "
            "sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END")

PROFIT_MARGIN_SQL = f"""
WITH s AS (
  SELECT event_date, item_type, sales_channel,
         sum({_M['total_revenue']}) AS r, sum({_M['total_cost']}) AS c, sum({_M['total_profit']}) AS p
  FROM order_history GROUP BY 1, 2, 3
)
SELECT event_date, item_type, sales_channel, CAST(r AS DECIMAL(18,2)) AS total_revenue,
       CAST(c AS DECIMAL(18,2)) AS total_cost, CAST(p AS DECIMAL(18,2)) AS total_profit,
       CAST(CAST({_HALF_UP.format(n='CAST(p * 100 AS HUGEINT) * 100000', d='CAST(r * 100 AS HUGEINT)')}
            AS DECIMAL(38,0)) / 1000 AS DECIMAL(18,3)) AS profit_margin_pct
FROM s"""

CHANNEL_PERFORMANCE_SQL = f"""
WITH s AS (
  SELECT event_date, sales_channel, order_priority, count(*) AS n, sum({_M['total_revenue']}) AS r
  FROM order_history GROUP BY 1, 2, 3
)
SELECT event_date, sales_channel, order_priority, CAST(n AS BIGINT) AS order_count,
       CAST(r AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST({_HALF_UP.format(n='CAST(r * 100 AS HUGEINT)', d='CAST(n AS HUGEINT)')}
            AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_order_value
FROM s"""

FULFILLMENT_TIME_SQL = """
SELECT event_date, region, sales_channel, avg(fulfillment_seconds) AS avg_fulfillment_seconds,
       CAST(min(fulfillment_seconds) AS BIGINT) AS min_fulfillment_seconds,
       CAST(max(fulfillment_seconds) AS BIGINT) AS max_fulfillment_seconds,
       CAST(count(*) AS BIGINT) AS order_count
FROM fulfillment_history GROUP BY 1, 2, 3"""

FULFILLMENT_DAYS_SQL = """
SELECT event_date, region, sales_channel, avg(ship_date - order_date) AS avg_fulfillment_days,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_fulfillment_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_fulfillment_days,
       CAST(count(*) AS BIGINT) AS order_count
FROM order_history
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND ship_date >= order_date
GROUP BY 1, 2, 3"""

NEWEST_PARTITION = "(SELECT * FROM order_history WHERE event_date = (SELECT max(event_date) FROM order_history))"


def quality_report_sql(rows: str, keys: str = "") -> str:
    """The 13 gate checks over the rows of ``rows``, per ``keys`` when given."""
    k = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    regions = ", ".join(f"'{r}'" for r in (
        "Asia", "Australia and Oceania", "Central America and the Caribbean", "Europe",
        "Middle East and North Africa", "North America", "Sub-Saharan Africa"))
    checks = [
        ("row_count", "*", "count(*)", "CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END"),
        *[("not_null", c, "count(*)", f"count(*) FILTER (WHERE {c} IS NULL)")
          for c in ("order_id", "region", "units_sold", "unit_price", "total_revenue")],
        *[("between", c, f"count({c})", f"count(*) FILTER (WHERE {c} < 0)")
          for c in ("units_sold", "unit_price", "total_revenue")],
        ("in_set", "region", "count(region)", f"count(*) FILTER (WHERE region NOT IN ({regions}))"),
        ("in_set", "sales_channel", "count(sales_channel)",
         "count(*) FILTER (WHERE sales_channel NOT IN ('Offline', 'Online'))"),
        ("in_set", "order_priority", "count(order_priority)",
         "count(*) FILTER (WHERE order_priority NOT IN ('C', 'H', 'L', 'M'))"),
        ("pair_order", "ship_date", "count(*) FILTER (WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)",
         "count(*) FILTER (WHERE ship_date < order_date)"),
    ]
    parts = [f"SELECT {k}'{c}' AS \"check\", '{col}' AS \"column\", CAST({e} AS BIGINT) AS element_count, "
             f"CAST({u} AS BIGINT) AS unexpected_count FROM {rows} t {group}" for c, col, e, u in checks]
    return ("SELECT *, unexpected_count = 0 AS success FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) q")


LATEST_PARTITION_SQL = f"SELECT * FROM {NEWEST_PARTITION} t"
BRONZE_QUALITY_REPORT_SQL = quality_report_sql(NEWEST_PARTITION)
QUALITY_BY_PARTITION_SQL = quality_report_sql("order_history", "event_date")

_FRESHNESS = f"""
SELECT 'freshness' AS "check", 'event_ts' AS "column", CAST(count(*) AS BIGINT) AS element_count,
       CAST(CASE WHEN count(*) = 0 THEN 1
                 WHEN TIMESTAMPTZ '2024-05-10 00:30:00+00' - max(event_ts) > INTERVAL 6 HOUR THEN 1
                 ELSE 0 END AS BIGINT) AS unexpected_count
FROM {NEWEST_PARTITION} t"""

FRESHNESS_CHECK_SQL = f"SELECT *, unexpected_count = 0 AS success FROM ({_FRESHNESS}) f"
REFRESH_MARTS_SQL = f"{FRESHNESS_CHECK_SQL}\nUNION ALL\n{BRONZE_QUALITY_REPORT_SQL}"

_MART_KEYS = {
    "regional_sales": ("event_date", "region", "country"),
    "top_items": ("event_date", "item_type"),
    "profit_margin": ("event_date", "item_type", "sales_channel"),
    "channel_performance": ("event_date", "sales_channel", "order_priority"),
    "fulfillment_time": ("event_date", "region", "sales_channel"),
}
_MART_SQL = {
    "regional_sales": REGIONAL_SALES_SQL, "top_items": TOP_ITEMS_SQL, "profit_margin": PROFIT_MARGIN_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL, "fulfillment_time": FULFILLMENT_TIME_SQL,
}

MART_NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS mart, '{k}' AS \"column\", CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_rows, "
    f"count(*) FILTER (WHERE {k} IS NULL) = 0 AS passed FROM ({_MART_SQL[m]}) t"
    for m, keys in _MART_KEYS.items() for k in keys)

MART_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS mart, concat_ws('|', {', '.join(f'coalesce(CAST({k} AS VARCHAR), {chr(39)}{chr(39)})' for k in keys)}) "
    f"AS key_text, CAST(count(*) AS BIGINT) AS n FROM ({_MART_SQL[m]}) t GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for m, keys in _MART_KEYS.items())

MART_SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({REGIONAL_SALES_SQL}),
b AS ({REGIONAL_SALES_SQL.replace('FROM order_history', 'FROM (SELECT DISTINCT * FROM order_history) h')})
(SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b))
UNION ALL
(SELECT 'b' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))"""

DUPLICATE_EVENT_IDS_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM order_history GROUP BY ALL)
SELECT event_id, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS distinct_rows
FROM copies GROUP BY event_id HAVING sum(c) > 1"""

LIVE_VS_BRONZE_RECONCILIATION_SQL = """
WITH l AS (
  SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS event_date, region, sales_channel,
         sum(order_count) AS live_orders
  FROM minute_metrics WHERE region IS NOT NULL AND sales_channel IS NOT NULL GROUP BY 1, 2, 3
),
s AS (
  SELECT event_date, region, sales_channel, count(*) AS stored_orders
  FROM order_history WHERE region IS NOT NULL AND sales_channel IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(l.event_date, s.event_date) AS event_date, coalesce(l.region, s.region) AS region,
       coalesce(l.sales_channel, s.sales_channel) AS sales_channel,
       CAST(coalesce(live_orders, 0) AS BIGINT) AS live_orders,
       CAST(coalesce(stored_orders, 0) AS BIGINT) AS stored_orders,
       CAST(coalesce(stored_orders, 0) - coalesce(live_orders, 0) AS BIGINT) AS difference
FROM l FULL JOIN s ON l.event_date = s.event_date AND l.region = s.region AND l.sales_channel = s.sales_channel"""

LIVE_ORDER_TOTAL_SQL = "SELECT CAST(coalesce(sum(order_count), 0) AS BIGINT) AS total_orders FROM minute_metrics"

_RECENT = "(SELECT * FROM minute_metrics WHERE window_start >= TIMESTAMPTZ '2024-05-09 17:30:00+00')"

RECENT_WINDOWS_SQL = f"""
SELECT window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end,
       region, sales_channel, order_count, revenue
FROM {_RECENT} r ORDER BY window_start DESC"""

LIVE_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(order_count), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(count(DISTINCT window_start) AS BIGINT) AS windows
FROM {_RECENT} r"""

ORDERS_BY_CHANNEL_SQL = f"""
SELECT sales_channel, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders FROM {_RECENT} r GROUP BY 1"""

MART_LISTING_SQL = f"SELECT * FROM ({REGIONAL_SALES_SQL}) m ORDER BY event_date DESC"

REVENUE_BY_REGION_SQL = f"""
SELECT region, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM ({REGIONAL_SALES_SQL}) m WHERE region IS NOT NULL GROUP BY region ORDER BY 2 DESC, 1"""

TOP_ITEMS_BY_REVENUE_SQL = f"""
SELECT item_type, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM ({TOP_ITEMS_SQL}) m WHERE item_type IS NOT NULL GROUP BY item_type ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"""

MEAN_FULFILLMENT_BY_REGION_SQL = f"""
SELECT region, avg(avg_fulfillment_seconds) AS mean_avg_fulfillment_seconds
FROM ({FULFILLMENT_TIME_SQL}) m WHERE region IS NOT NULL GROUP BY region ORDER BY 2 DESC"""

MEAN_MARGIN_BY_ITEM_SQL = f"""
SELECT item_type, CAST(avg(profit_margin_pct) AS DOUBLE) AS mean_profit_margin_pct
FROM ({PROFIT_MARGIN_SQL}) m WHERE item_type IS NOT NULL GROUP BY item_type ORDER BY 2 DESC"""

REVENUE_BY_CHANNEL_SQL = f"""
SELECT sales_channel, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM ({CHANNEL_PERFORMANCE_SQL}) m WHERE sales_channel IS NOT NULL GROUP BY sales_channel ORDER BY 2 DESC"""

_SALES_CHECKS = {
    "region": None, "country": None, "item_type": None, "sales_channel": None, "order_priority": None,
    "order_date": "date", "order_id": "long", "ship_date": "date", "units_sold": "int",
    "unit_price": "money", "unit_cost": "money", "total_revenue": "money", "total_cost": "money",
    "total_profit": "money",
}


def _sales_bad(col: str, kind: str | None) -> str:
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    if kind is None:
        return f"coalesce(length({t}) = 0, true)"
    if kind == "long":
        return f"NOT coalesce(regexp_matches({t}, '^[+-]?[0-9]+$') AND try_cast({t} AS BIGINT) IS NOT NULL, false)"
    if kind == "int":
        return f"NOT coalesce(regexp_matches({t}, '^[+-]?[0-9]+$') AND try_cast({t} AS INTEGER) IS NOT NULL, false)"
    if kind == "money":
        return rf"NOT coalesce(regexp_matches({t}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false)"
    return (f"NOT coalesce(regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL, false)")


CONTRACT_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT order_id, list_filter([{', '.join(f"CASE WHEN {_sales_bad(c, k)} THEN '{c}' END" for c, k in _SALES_CHECKS.items())}],
                               lambda x: x IS NOT NULL) AS violations
  FROM sales_rows
)
SELECT order_id, violations FROM v WHERE len(violations) > 0"""

EXPORT_MART_SNAPSHOTS_SQL = f"""
SELECT strftime(event_date, '%Y-%m-%d') AS event_date, region, country, order_count, total_units_sold,
       total_revenue, total_profit
FROM ({REGIONAL_SALES_SQL}) m"""

REPLICATE_SERVING_SQL = f"""
SELECT 'live_order_metrics' AS table_name,
       CAST(count(*) AS BIGINT) AS rows FROM minute_metrics
       WHERE window_start >= TIMESTAMPTZ '2024-05-09 00:30:00+00'
UNION ALL SELECT 'regional_sales', CAST(count(*) AS BIGINT) FROM ({REGIONAL_SALES_SQL}) a
UNION ALL SELECT 'top_items', CAST(count(*) AS BIGINT) FROM ({TOP_ITEMS_SQL}) b
UNION ALL SELECT 'profit_margin', CAST(count(*) AS BIGINT) FROM ({PROFIT_MARGIN_SQL}) c
UNION ALL SELECT 'channel_performance', CAST(count(*) AS BIGINT) FROM ({CHANNEL_PERFORMANCE_SQL}) d
UNION ALL SELECT 'fulfillment_time', CAST(count(*) AS BIGINT) FROM ({FULFILLMENT_TIME_SQL}) e"""

INGEST_ORDERS_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS}, {_MATCHES}
SELECT 'bronze_orders' AS sink, CAST((SELECT count(*) FROM valid) AS BIGINT) AS rows
UNION ALL SELECT 'dead_letters', CAST((SELECT count(*) FROM classified WHERE dlq_reason IS NOT NULL) AS BIGINT)
UNION ALL SELECT 'live_metrics', CAST((SELECT count(*) FROM ({INGEST_LIVE_METRICS_SQL}) l) AS BIGINT)
UNION ALL SELECT 'bronze_fulfillment', CAST((SELECT count(*) FROM matches) AS BIGINT)"""

TOPIC_REGIONAL_SALES_SQL = (f"WITH {_CLASSIFIED}\n"
                            + REGIONAL_SALES_SQL.replace("FROM order_history", "FROM valid"))

_REGIONS = ("Asia", "Australia and Oceania", "Central America and the Caribbean", "Europe",
            "Middle East and North Africa", "North America", "Sub-Saharan Africa")

REVENUE_PIVOT_SQL = ("SELECT window_start AT TIME ZONE 'UTC' AS window_start, "
                     + ", ".join(f"CAST(coalesce(sum(revenue) FILTER (WHERE region = '{r}'), 0) AS DECIMAL(25,2)) "
                                 f"AS \"{r}\"" for r in _REGIONS)
                     + ", CAST(coalesce(sum(revenue) FILTER (WHERE region IS NULL OR region NOT IN ("
                     + ", ".join(f"'{r}'" for r in _REGIONS) + ")), 0) AS DECIMAL(25,2)) AS \"Other\""
                     + f" FROM {_RECENT} r GROUP BY window_start ORDER BY window_start")

COMPACT_ORDER_HISTORY_SQL = f"SELECT DISTINCT {_BRONZE} FROM order_history"

# Dead letters by their present and their second reason, now that schema id 3 is accepted too.
_OLDER_TOO = _CLASSIFIED.replace(r"= '\x00\x00\x00\x00\x07'::BLOB", r"IN ('\x00\x00\x00\x00\x07'::BLOB, '\x00\x00\x00\x00\x03'::BLOB)")
REPROCESS_DEAD_LETTERS_SQL = f"""
WITH old AS (WITH {_CLASSIFIED} SELECT partition, "offset", dlq_reason FROM classified WHERE dlq_reason IS NOT NULL),
new AS (WITH {_OLDER_TOO}
  SELECT c.partition, c."offset", c.dlq_reason, v.event_id, v.region, v.total_revenue, v.event_ts, v.event_date
  FROM classified c LEFT JOIN valid v ON v.partition = c.partition AND v."offset" = c."offset")
SELECT old.partition, old."offset", old.dlq_reason, new.dlq_reason, event_id, region, total_revenue, event_ts, event_date
FROM old JOIN new ON new.partition = old.partition AND new."offset" = old."offset"
"""

_DIGITS = r"try_cast(nullif(regexp_extract({c}, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT)"

ORDER_TRAIL_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS},
found AS (
  SELECT {_DIGITS.format(c='order_id')} AS order_id, 'file' AS place FROM sales_rows
  UNION ALL SELECT coalesce(order_id, {_DIGITS.format(c='key')}), CASE WHEN dlq_reason IS NULL THEN 'valid' ELSE 'rejected' END FROM classified
  UNION ALL SELECT order_id, 'stored' FROM order_history
  UNION ALL SELECT order_id, 'shipped' FROM shipments WHERE cause = 'valid'
),
counted AS (
  SELECT order_id, count(*) FILTER (WHERE place = 'file') AS f, count(*) FILTER (WHERE place = 'valid') AS v,
         count(*) FILTER (WHERE place = 'rejected') AS r, count(*) FILTER (WHERE place = 'stored') AS s,
         count(*) FILTER (WHERE place = 'shipped') AS d
  FROM found WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, f, v, r, s, d, CASE WHEN f = 0 THEN 'file_rows' WHEN v = 0 THEN 'valid_messages'
  WHEN s = 0 THEN 'stored_events' WHEN d = 0 THEN 'shipments' END AS first_gap
FROM counted"""

SALES_REPORT_SQL = f"""
WITH mart AS ({REGIONAL_SALES_SQL}),
lines AS (
  SELECT event_date, 'country' AS level, region, country, order_count, total_revenue FROM mart
  UNION ALL SELECT event_date, 'region', region, NULL, sum(order_count), sum(total_revenue) FROM mart GROUP BY event_date, region
  UNION ALL SELECT event_date, 'day', NULL, NULL, sum(order_count), sum(total_revenue) FROM mart GROUP BY event_date
)
SELECT l.event_date, l.level, l.region, l.country, CAST(l.order_count AS BIGINT), CAST(l.total_revenue AS DECIMAL(18,2)),
       CASE WHEN d.total_revenue <> 0 THEN 100 * CAST(l.total_revenue AS DOUBLE) / CAST(d.total_revenue AS DOUBLE) END,
       CAST(p.total_revenue AS DECIMAL(18,2))
FROM lines l JOIN lines d ON d.level = 'day' AND d.event_date = l.event_date
LEFT JOIN lines p ON p.event_date = l.event_date - 1 AND p.level = l.level
  AND p.region IS NOT DISTINCT FROM l.region AND p.country IS NOT DISTINCT FROM l.country"""


def _mart_days(name: str) -> str:
    over_topics = _MART_SQL[name].replace("FROM order_history", "FROM valid").replace("FROM fulfillment_history", "FROM loaded")
    count = "NULL" if name == "profit_margin" else "sum(order_count)"
    revenue = "NULL" if name == "fulfillment_time" else "sum(total_revenue)"
    gained = ("SELECT event_date FROM loaded WHERE arrived >= TIMESTAMP '2024-05-08'" if name == "fulfillment_time"
              else "SELECT event_date FROM valid WHERE timezone('UTC', \"timestamp\"::TIMESTAMPTZ) >= TIMESTAMP '2024-05-08'")
    return (f"SELECT '{name}' AS mart, event_date, event_date IN ({gained}) AS refreshed, count(*) AS mart_rows, "
            f"CAST({count} AS BIGINT) AS order_count, CAST({revenue} AS DECIMAL(18,2)) AS total_revenue FROM ({over_topics}) m GROUP BY event_date")


INCREMENTAL_MARTS_SQL = f"""WITH {_CLASSIFIED}, {_SHIPMENTS},
loaded AS (
  SELECT o.event_date, o.region, o.sales_channel,
         CAST(floor(epoch(s.shipped_ts)) - floor(epoch(o.event_ts)) AS BIGINT) AS fulfillment_seconds,
         timezone('UTC', greatest(o."timestamp", s."timestamp")::TIMESTAMPTZ) AS arrived
  FROM valid o JOIN shipments s ON s.cause = 'valid' AND s.placed_event_id = o.event_id
   AND s.shipped_ts >= o.event_ts AND s.shipped_ts <= o.event_ts + INTERVAL 120 SECOND
)
""" + "\nUNION ALL\n".join(map(_mart_days, _MART_SQL))


# Typed sales rows that the event contract accepts, and the first rule that each breaks.
_TRIMMED = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_SALES_TYPES = {None: "{t}", "long": "try_cast({t} AS BIGINT)", "int": "try_cast({t} AS INTEGER)", "money": "try_cast({t} AS DOUBLE)",
                "date": "CAST(try_strptime({t}, '%m/%d/%Y') AS DATE)"}
_SENT = f"""
accepted AS (
  SELECT {', '.join(f"{_SALES_TYPES[k].format(t=_TRIMMED.format(c=c))} AS {c}" for c, k in _SALES_CHECKS.items())}
  FROM sales_rows WHERE NOT ({' OR '.join(f'({_sales_bad(c, k)})' for c, k in _SALES_CHECKS.items())})
),
sent AS (SELECT *, CASE
{_ORDER_RULES}    END AS dlq_reason FROM accepted)"""

REPLAY_SALES_FILE_SQL = f"""WITH {_SENT}
SELECT event_time, order_id, count(*), count(*) FILTER (WHERE dlq_reason IS NULL), count(*), count(*) FILTER (WHERE dlq_reason IS NULL)
FROM sent, (VALUES (TIMESTAMP '2024-05-10 00:00:00'), (TIMESTAMP '2024-05-10 00:10:00')) t(event_time) GROUP BY event_time, order_id"""

BACKFILLED_MARTS_SQL = f"""WITH {_CLASSIFIED}, {_SENT},
both_sources AS (
  SELECT event_date, region, country, units_sold, total_revenue, total_profit FROM valid
  UNION ALL SELECT DATE '2024-05-10', region, country, units_sold, total_revenue, total_profit FROM sent WHERE dlq_reason IS NULL
)
{REGIONAL_SALES_SQL.replace('FROM order_history', 'FROM both_sources')}"""


def _reasons(tests: dict[str, str]) -> str:
    found = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests.items())
    return f"nullif(array_to_string(list_sort(list_filter([{found}], lambda x: x IS NOT NULL)), ','), '')"


_ORDER_TESTS = {
    **{f"not_null:{c}": f"{c} IS NULL" for c in ("order_id", "region", "units_sold", "unit_price", "total_revenue", "country",
                                                 "item_type", "sales_channel", "order_priority")},
    **{f"between:{c}": f"{c} < 0" for c in ("units_sold", "unit_price", "total_revenue")},
    "in_set:region": "region NOT IN (" + ", ".join(f"'{r}'" for r in _REGIONS) + ")",
    "in_set:sales_channel": "sales_channel NOT IN ('Offline', 'Online')",
    "in_set:order_priority": "order_priority NOT IN ('C', 'H', 'L', 'M')",
    "pair_order:ship_date": "ship_date < order_date",
}

QUARANTINE_HISTORY_SQL = f"""
SELECT 'order_history', event_date, {_reasons(_ORDER_TESTS)}, count(*) FROM order_history GROUP BY ALL
UNION ALL
SELECT 'fulfillment_history', event_date, {_reasons({f'not_null:{c}': f'{c} IS NULL' for c in ('region', 'sales_channel')})}, count(*)
FROM fulfillment_history GROUP BY ALL"""
