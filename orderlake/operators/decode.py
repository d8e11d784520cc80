"""Split framed message values and decode their JSON bodies.

A value is trusted only when its 5-byte header names the expected schema; the body
is decoded only then. Decoding is permissive: a field that is missing, null or of
the wrong JSON type comes back null, and callers treat any null field as malformed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from orderlake.functions.framing import body_bytes, body_text, has_header
from orderlake.functions.times import iso_instant
from orderlake.schemas import (ORDER_EVENT_AVRO, ORDER_EVENT_COLUMNS, ORDER_EVENT_SCHEMA, ORDER_SCHEMA_ID,
                               SHIPMENT_EVENT_AVRO, SHIPMENT_EVENT_SCHEMA, SHIPMENT_SCHEMA_ID)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


# A whole JSON object without nested ones: its only brackets outside of strings are the outer two.
FLAT_OBJECT = r'^\s*+\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+$'


def _fields(schema: T.StructType, kind: type) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, kind)]


def _evaluated_once(value: Column, use) -> Column:
    """``use(value)`` without repeating the expression wherever ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def mistyped(schema: T.StructType) -> Column:
    """True if a text field of the JSON ``body`` holds something other than a string, or a
    money field a quoted value.

    Spark's JSON reader nulls every other wrong type itself, but keeps any value of a text
    field as its JSON text and takes the strings "NaN" and "Infinity" for numbers. In a flat
    object one pattern finds both: inside a string value quotes are escaped, so a field name
    can't be matched there. Objects with nested ones are read again with typed values, since
    names may recur below the top level.
    """
    text, money = _fields(schema, T.StringType), _fields(schema, T.DoubleType)
    # One alternation behind a shared opening quote, with possessive spacing, keeps the
    # scan to a single attempt per quote in the body.
    branches = [rf'(?:{"|".join(text)})"\s*+:\s*+[^"\s]'] + ([rf'(?:{"|".join(money)})"\s*+:\s*+"'] if money else [])
    pattern = '"(?:' + "|".join(branches) + ")"
    typed = F.try_parse_json(F.regexp_replace("body", r":\s*+[-+]?(?:NaN|Infinity|INF)", ":0"))

    def wrong(record: Column) -> Column:
        quoted = {name: F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant")) == "STRING" for name in text + money}
        return reduce(lambda a, b: a | b, [~quoted[name] for name in text] + [quoted[name] for name in money])

    body = F.col("body")
    return F.coalesce(F.when(body.rlike(FLAT_OBJECT), body.rlike(pattern)).otherwise(_evaluated_once(typed, wrong)), F.lit(True))


def single_object(schema: T.StructType) -> Column:
    """The JSON ``body`` as a struct if it is one object and nothing else.

    The reader ignores what follows a first value. The body is therefore read as an array's
    first element, before a mark made from the body: anything after the object, closing
    brackets included, breaks the array or shifts the mark.
    """
    body = F.col("body")
    mark = F.xxhash64(body).cast("string")
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_mark", T.StringType())]))
    is_object = F.when(body.rlike(r"^\s*+\{"), body)
    items = F.from_json(F.concat(F.lit("["), is_object, F.lit(',{"_mark":"'), mark, F.lit('"}]')), marked, _JSON_OPTIONS)
    return _evaluated_once(items, lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))["_mark"] == mark), F.get(found, F.lit(0)).dropFields("_mark")))


def all_present(columns: list[Column]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [c.isNotNull() for c in columns])


def decode_body(schema: T.StructType, fmt: str = "json", avro_schema: str | None = None) -> Column:
    """The body of a framed message (see ``split_frame``) as a struct: JSON text, or Avro
    binary (needs the spark-avro package).

    Both decoders are permissive: a body that does not parse gives a null struct or
    null fields instead of failing the query.
    """
    if fmt == "avro":
        from pyspark.sql.avro.functions import from_avro
        return F.when(F.col("header_ok"), from_avro(body_bytes(F.col("value")), avro_schema, {"mode": "PERMISSIVE"}))
    return single_object(schema)


def unpack(framed: DataFrame, record: Column, wrong_types: Column, keep: list[str]) -> DataFrame:
    """``keep`` plus the fields of the decoded ``record`` and ``mistyped``, one row per message.

    Both come out of a generator (``inline`` over a one-element array). Spark does not push
    filters on generated columns below the generator, so a later filter on validation results
    runs after the single decode instead of being rewritten into the scan with the decoder
    inlined at every field it reads.
    """
    decoded = F.struct(record.alias("_record"), wrong_types.alias("mistyped"))
    return framed.select(*keep, F.inline(F.array(decoded))).select(*keep, "_record.*", "mistyped")


def split_frame(messages: DataFrame, schema_id: int | tuple[int, ...]) -> DataFrame:
    """Message columns plus ``header_ok`` and the UTF-8 ``body`` behind a header with (one of) the schema ids.

    ``key`` becomes UTF-8 text (null when absent); the original ``value`` bytes stay.
    """
    accepted = schema_id if isinstance(schema_id, tuple) else (schema_id,)
    ok = reduce(lambda a, b: a | b, [has_header(F.col("value"), one) for one in accepted])
    return messages.select(
        F.col("key").cast("string").alias("key"),
        "value", "topic", "partition", "offset", "timestamp",
        ok.alias("header_ok"),
        F.when(ok, body_text(F.col("value"))).alias("body"),
    )


def decode_orders(messages: DataFrame, schema_id: int | tuple[int, ...] = ORDER_SCHEMA_ID, fmt: str = "json",
                  avro_schema: str = ORDER_EVENT_AVRO) -> DataFrame:
    """Order messages with the 16 event fields flattened and ``well_formed`` set.

    ``well_formed`` requires the header, a JSON object body and every field present
    with its type: order_id a 64-bit and units_sold a 32-bit integer, money a number
    (NaN included, but not the string "NaN"), the rest JSON strings.
    """
    framed = split_frame(messages, schema_id)
    decoded = unpack(framed, decode_body(ORDER_EVENT_SCHEMA, fmt, avro_schema),
                     mistyped(ORDER_EVENT_SCHEMA) if fmt == "json" else F.lit(False),
                     ["key", "value", "topic", "partition", "offset", "timestamp", "header_ok", "body"])
    well_formed = F.col("header_ok") & F.coalesce(all_present([F.col(n) for n in ORDER_EVENT_COLUMNS]), F.lit(False))
    well_formed = well_formed & ~F.col("mistyped")
    return decoded.select("key", "value", "topic", "partition", "offset", "timestamp",
                          well_formed.alias("well_formed"), *ORDER_EVENT_COLUMNS)


def decode_shipments(messages: DataFrame, schema_id: int = SHIPMENT_SCHEMA_ID, fmt: str = "json",
                     avro_schema: str = SHIPMENT_EVENT_AVRO) -> DataFrame:
    """Shipment messages with their fields, ``shipped_ts`` and the ``cause`` that keeps or drops them.

    ``cause`` is the first that applies: ``bad_header``, ``bad_body`` (no JSON object
    with the four fields non-null and typed), ``bad_time`` (``shipped_at`` is no ISO
    8601 date-time), else ``valid``.
    """
    framed = split_frame(messages, schema_id)
    decoded = unpack(framed, decode_body(SHIPMENT_EVENT_SCHEMA, fmt, avro_schema),
                     mistyped(SHIPMENT_EVENT_SCHEMA) if fmt == "json" else F.lit(False),
                     ["key", "value", "topic", "partition", "offset", "timestamp", "header_ok", "body"])
    body_ok = F.coalesce(all_present([F.col(f.name) for f in SHIPMENT_EVENT_SCHEMA.fields]), F.lit(False))
    body_ok = body_ok & ~F.col("mistyped")
    shipped_ts = iso_instant(F.col("shipped_at"))
    cause = (F.when(~F.col("header_ok"), F.lit("bad_header"))
             .when(~body_ok, F.lit("bad_body"))
             .when(shipped_ts.isNull(), F.lit("bad_time"))
             .otherwise(F.lit("valid")))
    return decoded.withColumn("shipped_ts", shipped_ts).withColumn("cause", cause).drop("mistyped")


def valid_shipments(messages: DataFrame, schema_id: int = SHIPMENT_SCHEMA_ID) -> DataFrame:
    """Decoded shipments, malformed ones dropped without trace; re-sent copies kept."""
    return (decode_shipments(messages, schema_id)
            .filter(F.col("cause") == "valid")
            .select("partition", "offset", "event_id", "placed_event_id", "order_id",
                    "shipped_at", "shipped_ts"))


def shipment_drop_summary(messages: DataFrame, schema_id: int = SHIPMENT_SCHEMA_ID) -> DataFrame:
    """Shipment messages per cause: the silent drops beside the valid ones."""
    return (decode_shipments(messages, schema_id)
            .groupBy("cause").agg(F.count(F.lit(1)).alias("messages")))
