"""From raw sales rows to typed order events and framed messages.

Sales rows hold text only. A row becomes an event when all 14 values are present
and well typed after trimming surrounding white space; otherwise it is refused with
the list of offending columns. Totals are copied as written, never recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.functions.framing import frame, frame_bytes
from orderlake.functions.text import as_calendar_date, as_int, as_long, as_money, present, trimmed
from orderlake.functions.times import utc_date
from orderlake.schemas import (MONEY_COLUMNS, ORDER_EVENT_AVRO, ORDER_EVENT_COLUMNS, ORDER_SCHEMA_ID,
                               SALES_COLUMNS, SHIPMENT_SCHEMA_ID)

TEXT_FIELDS = ("region", "country", "item_type", "sales_channel", "order_priority")


def _typed(name: str, text: Column) -> Column:
    if name == "order_id":
        return as_long(text)
    if name == "units_sold":
        return as_int(text)
    if name in MONEY_COLUMNS:
        return as_money(text)
    if name in ("order_date", "ship_date"):
        return as_calendar_date(text)
    return F.when(present(text), text)


def _typed_fields(raw: DataFrame) -> DataFrame:
    return raw.select(*[_typed(name, trimmed(F.col(name))).alias(name) for name in SALES_COLUMNS])


def contract_violations(raw: DataFrame) -> DataFrame:
    """Sales rows the event contract refuses, with every missing or mistyped column.

    ``violations`` lists column names in file order; ``order_id`` is the raw text.
    """
    typed = raw.select(F.col("order_id").alias("raw_order_id"),
                       *[_typed(n, trimmed(F.col(n))).alias(n) for n in SALES_COLUMNS])
    return (typed.select(F.col("raw_order_id").alias("order_id"), _violations().alias("violations"))
            .filter(F.size("violations") > 0))


def enforce_contract(raw: DataFrame) -> DataFrame:
    """Every sales row with ``violations``: the columns it breaks, empty when it is accepted."""
    typed = raw.select("*", *[_typed(n, trimmed(F.col(n))).alias(f"_typed_{n}") for n in SALES_COLUMNS])
    flags = F.array_compact(F.array(*[F.when(F.col(f"_typed_{n}").isNull(), F.lit(n)) for n in SALES_COLUMNS]))
    return typed.select(*raw.columns, flags.alias("violations"))


def _violations() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in SALES_COLUMNS]))


def normalize_orders(raw: DataFrame, event_time: dt.datetime | Column | None = None,
                     event_id: Column | None = None) -> DataFrame:
    """Accepted sales rows as typed order events.

    ``event_id`` defaults to a fresh UUID per row and ``event_time`` to the current
    time; pass fixed values to make a run reproducible. ``event_time`` becomes an
    instant ``event_ts`` with its UTC ``event_date``.
    """
    typed = _typed_fields(raw)
    accepted = typed.filter(F.size(_violations()) == 0)
    if event_time is None:
        ts = F.current_timestamp()
    elif isinstance(event_time, Column):
        ts = event_time
    else:
        ts = F.lit(event_time).cast("timestamp")
    ident = event_id if event_id is not None else F.expr("uuid()")
    return accepted.select(
        ident.alias("event_id"), ts.alias("event_ts"),
        "order_id", *TEXT_FIELDS, "order_date", "ship_date", "units_sold", *MONEY_COLUMNS,
    ).withColumn("event_date", utc_date(F.col("event_ts")))


def iso_text(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC, with 'Z'; the fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, ".SSSSSS")
    return F.concat(whole, F.when(F.unix_micros(ts) % 1_000_000 != 0, fraction).otherwise(F.lit("")), F.lit("Z"))


def order_event_body(events: DataFrame) -> Column:
    """JSON of the 16 event fields; dates as ISO text, ``event_time`` as ISO 8601."""
    values = json_ready_fields()
    return F.to_json(F.struct(*[values.get(n, F.col(n)).alias(n) for n in ORDER_EVENT_COLUMNS]))


def encode_order_messages(events: DataFrame, schema_id: int = ORDER_SCHEMA_ID, fmt: str = "json",
                          avro_schema: str = ORDER_EVENT_AVRO) -> DataFrame:
    """Keyed, framed order messages: key is the order id as UTF-8, value header plus a
    JSON body, or an Avro body with ``fmt="avro"`` (needs the spark-avro package)."""
    if fmt == "avro":
        from pyspark.sql.avro.functions import to_avro
        values = json_ready_fields()
        body = frame_bytes(to_avro(F.struct(*[values.get(n, F.col(n)).alias(n) for n in ORDER_EVENT_COLUMNS]),
                               avro_schema), schema_id)
    else:
        body = frame(order_event_body(events), schema_id)
    return events.select(F.encode(F.col("order_id").cast("string"), "UTF-8").alias("key"), body.alias("value"))


def json_ready_fields() -> dict[str, Column]:
    """Event fields that travel as text: the event time and the two business dates."""
    return {
        "event_time": iso_text(F.col("event_ts")),
        "order_date": F.date_format("order_date", "yyyy-MM-dd"),
        "ship_date": F.date_format("ship_date", "yyyy-MM-dd"),
    }


def shipment_events(orders: DataFrame, shipped_at: Column, event_id: Column | None = None) -> DataFrame:
    """One shipment per order event, pointing at it through ``placed_event_id``.

    ``shipped_at`` is an instant column computed by the caller.
    """
    return orders.select(
        (event_id if event_id is not None else F.expr("uuid()")).alias("event_id"),
        F.col("event_id").alias("placed_event_id"),
        "order_id",
        iso_text(shipped_at).alias("shipped_at"),
    )


def encode_shipment_messages(shipments: DataFrame, schema_id: int = SHIPMENT_SCHEMA_ID) -> DataFrame:
    """Keyed, framed shipment messages."""
    body = F.to_json(F.struct("event_id", "placed_event_id", "order_id", "shipped_at"))
    return shipments.select(F.encode(F.col("order_id").cast("string"), "UTF-8").alias("key"),
                            frame(body, schema_id).alias("value"))


def event_time_of(events: DataFrame) -> DataFrame:
    """Bronze form of typed events: ``event_time`` as ISO text beside ``event_ts``."""
    return events.withColumn("event_time", iso_text(F.col("event_ts")))
