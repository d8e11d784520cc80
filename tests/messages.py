"""Builders for hand-made order and shipment messages used by the tests.

All ids, amounts and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from orderlake.functions.framing import header_bytes
from orderlake.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 5, 6, 0, 0, 0, tzinfo=dt.timezone.utc)


def order_body(**changes) -> dict:
    body = {
        "event_id": "evt-1", "event_time": "2024-05-06T00:00:00+00:00", "order_id": 443368995,
        "region": "Sub-Saharan Africa", "country": "South Africa", "item_type": "Fruits",
        "sales_channel": "Offline", "order_priority": "M", "order_date": "2012-07-27",
        "ship_date": "2012-07-28", "units_sold": 1593, "unit_price": 9.33, "unit_cost": 6.92,
        "total_revenue": 14862.69, "total_cost": 11023.56, "total_profit": 3839.13,
    }
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return body


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def framed(body, schema_id: int = 7, raw: bytes | None = None) -> bytes:
    if raw is not None:
        return raw
    text = body if isinstance(body, str) else json.dumps(body)
    return header_bytes(schema_id) + text.encode("utf-8")


def message_rows(values, topic="orders", partition=0, start=None, step_seconds=1, key=b"443368995"):
    start = start or BASE
    return [(key, v, topic, partition, i, (start + dt.timedelta(seconds=i * step_seconds)).replace(tzinfo=None))
            for i, v in enumerate(values)]


def messages_df(spark, values, **kw):
    return spark.createDataFrame(message_rows(values, **kw), MESSAGE_SCHEMA)
