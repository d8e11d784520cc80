"""Record layouts, closed value sets and wire constants."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Wire framing: one magic byte 0x00, then the schema id as 4 big-endian bytes.
MAGIC_BYTE = 0
ORDER_SCHEMA_ID = 7
SHIPMENT_SCHEMA_ID = 8
HEADER_LENGTH = 5

ORDERS_TOPIC = "orders"
SHIPMENTS_TOPIC = "order_shipped"
DEAD_LETTER_TOPIC = "orders_dlq"

# Allowed values checked by the quality gate.
REGIONS = (
    "Asia",
    "Australia and Oceania",
    "Central America and the Caribbean",
    "Europe",
    "Middle East and North Africa",
    "North America",
    "Sub-Saharan Africa",
)
SALES_CHANNELS = ("Offline", "Online")
ORDER_PRIORITIES = ("C", "H", "L", "M")

# The 16 fields of an order event, in wire order.
ORDER_EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("event_time", T.StringType()),
    ("order_id", T.LongType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
    ("item_type", T.StringType()),
    ("sales_channel", T.StringType()),
    ("order_priority", T.StringType()),
    ("order_date", T.StringType()),
    ("ship_date", T.StringType()),
    ("units_sold", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("unit_cost", T.DoubleType()),
    ("total_revenue", T.DoubleType()),
    ("total_cost", T.DoubleType()),
    ("total_profit", T.DoubleType()),
]
ORDER_EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ORDER_EVENT_FIELDS])
ORDER_EVENT_COLUMNS = [n for n, _ in ORDER_EVENT_FIELDS]
MONEY_COLUMNS = ["unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"]

SHIPMENT_EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("placed_event_id", T.StringType()),
    ("order_id", T.LongType()),
    ("shipped_at", T.StringType()),
]
SHIPMENT_EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SHIPMENT_EVENT_FIELDS])

# Columns of a message log, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Stored order history: the event fields with typed dates, plus the instant and its UTC date.
BRONZE_ORDER_SCHEMA = T.StructType(
    [T.StructField(n, T.DateType() if n in ("order_date", "ship_date") else t) for n, t in ORDER_EVENT_FIELDS]
    + [T.StructField("event_ts", T.TimestampType()), T.StructField("event_date", T.DateType())])
BRONZE_ORDER_COLUMNS = BRONZE_ORDER_SCHEMA.names
BRONZE_FULFILLMENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("fulfillment_seconds", T.LongType()),
])
BRONZE_FULFILLMENT_COLUMNS = BRONZE_FULFILLMENT_SCHEMA.names

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("dlq_reason", T.StringType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.StringType()),
    T.StructField("failed_at", T.StringType()),
    T.StructField("raw_value_base64", T.StringType()),
])

# Columns of the raw sales file, in file order.
SALES_COLUMNS = [
    "region", "country", "item_type", "sales_channel", "order_priority", "order_date",
    "order_id", "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue",
    "total_cost", "total_profit",
]
# Header names of the sales file, in the same order.
SALES_CSV_HEADERS = [
    "Region", "Country", "Item Type", "Sales Channel", "Order Priority", "Order Date",
    "Order ID", "Ship Date", "Units Sold", "Unit Price", "Unit Cost", "Total Revenue",
    "Total Cost", "Total Profit",
]

def avro_record_schema(name: str, fields: list[tuple[str, T.DataType]]) -> str:
    """Avro schema JSON for a flat record whose fields are all required."""
    kinds = {T.StringType: "string", T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double"}
    return json.dumps({"type": "record", "name": name,
                       "fields": [{"name": n, "type": kinds[type(t)]} for n, t in fields]})


ORDER_EVENT_AVRO = avro_record_schema("OrderEvent", ORDER_EVENT_FIELDS)
SHIPMENT_EVENT_AVRO = avro_record_schema("OrderShippedEvent", SHIPMENT_EVENT_FIELDS)

LIVE_METRIC_KEYS = ["window_start", "region", "sales_channel"]
MONEY = T.DecimalType(18, 2)
LIVE_REVENUE = T.DecimalType(15, 2)
