"""Order validation: label each decoded order with the first rule it breaks.

Rules are data, checked in order; a row gets one label (``dlq_reason``) or null
when it is valid. Comparisons are strict, so a value exactly at a limit passes.
Spark orders NaN above every number, so a NaN amount is an outlier.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from orderlake.functions.framing import base64_text
from orderlake.functions.times import iso_instant, utc_date, utc_text
from orderlake.schemas import BRONZE_ORDER_COLUMNS, ORDERS_TOPIC

# Limits above which a value is an extreme outlier.
MAX_UNITS_SOLD = 100_000
MAX_UNIT_PRICE = 10_000
MAX_TOTAL_REVENUE = 100_000_000
# Revenue may differ from units x price by 1 % of that product plus one cent.
REVENUE_RELATIVE_TOLERANCE = 0.01
REVENUE_ABSOLUTE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Rule:
    label: str
    breaks: Callable[[], Column]


def _expected_revenue() -> Column:
    return F.col("units_sold") * F.col("unit_price")


ORDER_RULES: tuple[Rule, ...] = (
    Rule("malformed_bytes", lambda: ~F.col("well_formed")),
    Rule("negative_value:units_sold", lambda: F.col("units_sold") < 0),
    Rule("negative_value:unit_price", lambda: F.col("unit_price") < 0),
    Rule("negative_value:total_revenue", lambda: F.col("total_revenue") < 0),
    Rule("extreme_outlier_numeric", lambda: (F.col("units_sold") > MAX_UNITS_SOLD)
         | (F.col("unit_price") > MAX_UNIT_PRICE)
         | (F.col("total_revenue") > MAX_TOTAL_REVENUE)),
    Rule("revenue_quantity_mismatch", lambda: F.abs(F.col("total_revenue") - _expected_revenue())
         > REVENUE_RELATIVE_TOLERANCE * F.abs(_expected_revenue()) + REVENUE_ABSOLUTE_TOLERANCE),
    Rule("invalid_date_order", lambda: F.col("order_date") > F.col("ship_date")),
    Rule("invalid_timestamp", lambda: iso_instant(F.col("event_time")).isNull()),
)



def rejection_reason(rules: tuple[Rule, ...] = ORDER_RULES) -> Column:
    """One ``CASE WHEN`` over the rules in order; null when none applies."""
    chain = None
    for rule in rules:
        test = F.coalesce(rule.breaks(), F.lit(False))
        chain = F.when(test, F.lit(rule.label)) if chain is None else chain.when(test, F.lit(rule.label))
    return chain


def classify_orders(decoded: DataFrame, rules: tuple[Rule, ...] = ORDER_RULES) -> DataFrame:
    """Add ``dlq_reason`` to decoded orders (see ``decode_orders``)."""
    return decoded.withColumn("dlq_reason", rejection_reason(rules))


def classified_view(classified: DataFrame) -> DataFrame:
    """Message position, key, ids from the body (null when malformed) and the label."""
    malformed = F.col("dlq_reason") == "malformed_bytes"
    return classified.select(
        "partition", "offset", "key",
        F.when(~F.coalesce(malformed, F.lit(False)), F.col("event_id")).alias("event_id"),
        F.when(~F.coalesce(malformed, F.lit(False)), F.col("order_id")).alias("order_id"),
        "dlq_reason",
    )


def typed_event_columns() -> list[Column]:
    """Bronze columns from flat event fields: typed dates, ``event_ts`` and its UTC ``event_date``."""
    event_ts = iso_instant(F.col("event_time"))
    typed = {
        "order_date": F.col("order_date").try_cast("date"),
        "ship_date": F.col("ship_date").try_cast("date"),
        "event_ts": event_ts,
        "event_date": utc_date(event_ts),
    }
    return [typed.get(name, F.col(name)).alias(name) for name in BRONZE_ORDER_COLUMNS]


def valid_orders(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with no reason, as stored order history; ``keep`` adds message columns."""
    return (classified.filter(F.col("dlq_reason").isNull())
            .select(*typed_event_columns(), *keep))


def rejected_orders(classified: DataFrame) -> DataFrame:
    """The exact complement of ``valid_orders``."""
    return classified.filter(F.col("dlq_reason").isNotNull())


def dead_letters(rejected: DataFrame, source_topic: str = ORDERS_TOPIC,
                 failed_at: Column | None = None) -> DataFrame:
    """One dead letter per rejected message: reason, position, broker time and original bytes."""
    failed = failed_at if failed_at is not None else F.current_timestamp()
    return rejected.select(
        "key",
        "dlq_reason",
        F.lit(source_topic).alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        utc_text(F.col("timestamp")).alias("kafka_timestamp"),
        utc_text(failed).alias("failed_at"),
        base64_text(F.col("value")).alias("raw_value_base64"),
    )


def dead_letter_messages(letters: DataFrame) -> DataFrame:
    """Dead letters as keyed messages: the original key and a JSON value of the other fields."""
    fields = [c for c in letters.columns if c != "key"]
    return letters.select(F.col("key"), F.to_json(F.struct(*fields)).alias("value"))


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Messages per outcome; the null reason counts the valid ones."""
    return classified.groupBy("dlq_reason").agg(F.count(F.lit(1)).alias("messages"))
