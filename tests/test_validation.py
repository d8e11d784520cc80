"""Rule boundaries, odd bodies and dead letters for order validation."""

import base64
import math

import pytest

from orderlake.operators import decode, validation
from tests.messages import DROP, framed, messages_df, order_body

CASES = [
    ("fixture row", order_body(), None),
    ("dates equal", order_body(ship_date="2012-07-27"), None),
    ("zero units and revenue", order_body(units_sold=0, total_revenue=0), None),
    ("all at their limits", order_body(units_sold=100000, unit_price=1000, total_revenue=100000000), None),
    ("price at limit", order_body(units_sold=1, unit_price=10000, total_revenue=10000), None),
    ("units over limit", order_body(units_sold=100001, unit_price=1, total_revenue=100001), "extreme_outlier_numeric"),
    ("revenue within tolerance", order_body(units_sold=100, unit_price=1, total_revenue=101.00), None),
    ("revenue past tolerance", order_body(units_sold=100, unit_price=1, total_revenue=101.02),
     "revenue_quantity_mismatch"),
    ("first rule wins", order_body(units_sold=-1593, order_date="2012-07-28", ship_date="2012-07-27"),
     "negative_value:units_sold"),
    ("negative price", order_body(unit_price=-9.33), "negative_value:unit_price"),
    ("negative revenue", order_body(total_revenue=-14862.69), "negative_value:total_revenue"),
    ("NaN price", order_body(unit_price=math.nan), "extreme_outlier_numeric"),
    ("revenue 1e12", order_body(total_revenue=1e12), "extreme_outlier_numeric"),
    ("five times revenue", order_body(total_revenue=74313.45), "revenue_quantity_mismatch"),
    ("swapped dates", order_body(order_date="2012-07-28", ship_date="2012-07-27"), "invalid_date_order"),
    ("event time not a time", order_body(event_time="not a time"), "invalid_timestamp"),
    ("date without time", order_body(event_time="2024-05-06"), "invalid_timestamp"),
    ("offset +02:00", order_body(event_time="2024-05-06T02:00:00+02:00"), None),
    ("zulu", order_body(event_time="2024-05-06T00:00:00Z"), None),
    ("missing field", order_body(total_revenue=DROP), "malformed_bytes"),
    ("null region", order_body(region=None), "malformed_bytes"),
    ("revenue as text", order_body(total_revenue="N/A"), "malformed_bytes"),
    ("units not integral", order_body(units_sold=15.5), "malformed_bytes"),
    ("units past 32 bits", order_body(units_sold=3_000_000_000), "malformed_bytes"),
    ("order id as text", order_body(order_id="443368995"), "malformed_bytes"),
    ("null event id", order_body(event_id=None), "malformed_bytes"),
    ("region as a number", order_body(region=5), "malformed_bytes"),
    ("date as a number", order_body(order_date=20120727), "malformed_bytes"),
    ("money as text NaN", order_body(unit_price="NaN"), "malformed_bytes"),
    ("field names reused in a nested object", order_body(extra={"region": 5, "unit_price": "NaN"}), None),
    ("region as a number beside a nested object", order_body(region=5, extra={}), "malformed_bytes"),
    ("region as a nested object", order_body(region={"name": "Asia"}), "malformed_bytes"),
    ("brackets in text", order_body(region='}{]["'), None),
    ("NaN beside a list", order_body(unit_cost=math.nan, extra=[[1]]), None),
]


def _classify(spark, values):
    return validation.classify_orders(decode.decode_orders(messages_df(spark, values)))


@pytest.mark.parametrize("label,body,expected", CASES, ids=[c[0] for c in CASES])
def test_rule_boundaries(spark, label, body, expected):
    row = _classify(spark, [framed(body)]).select("dlq_reason").first()
    assert row["dlq_reason"] == expected


def test_bad_frames_are_malformed(spark):
    good = framed(order_body())
    values = [
        b"\xff" + good[1:],                # wrong first byte
        framed(order_body(), schema_id=3),  # old schema id
        b"",                                # empty value
        good[:-20],                         # truncated JSON
        None,                               # no value at all
        framed("[1, 2, 3]"),                # not an object
        b"\x00\x00",                        # shorter than a header
        good + b" and more",                # text after the object
        good + good[5:],                    # two objects in a row
        good + b"," + good[5:],             # two objects as a list
        good + b"]",                        # a stray bracket
        good + b",[" + good[5:],            # a list that is never closed
        good + b"] x }",                    # text after a stray bracket
        framed(order_body(extra={})) + b"] x }",
        framed(order_body(extra=[1])) + b',{"_mark":"1"}',
        good.replace(b'"', b"'"),           # single quotes
    ]
    reasons = [r["dlq_reason"] for r in _classify(spark, values).orderBy("offset").collect()]
    assert reasons == ["malformed_bytes"] * len(values)
    view = validation.classified_view(_classify(spark, values)).collect()
    assert all(r["event_id"] is None and r["order_id"] is None for r in view)


def test_valid_and_rejected_split_every_message(spark):
    values = [framed(b) for _, b, _ in CASES] + [b"", None]
    classified = _classify(spark, values)
    valid = validation.valid_orders(classified).count()
    rejected = validation.rejected_orders(classified).count()
    assert valid + rejected == len(values)
    assert valid == sum(1 for _, _, e in CASES if e is None)


def test_valid_orders_type_times_and_dates(spark):
    body = order_body(event_time="2024-05-06T01:30:00.250000+02:00")
    row = validation.valid_orders(_classify(spark, [framed(body)])).first()
    assert str(row["event_ts"]) == "2024-05-05 23:30:00.250000"
    assert str(row["event_date"]) == "2024-05-05"
    assert str(row["order_date"]) == "2012-07-27" and row["event_time"] == body["event_time"]


def test_dead_letters_carry_the_original_bytes(spark):
    long_body = order_body(units_sold=-1, item_type="x" * 300)
    values = [framed(long_body), b"\xff\x00\x00\x00\x07{}"]
    letters = validation.dead_letters(validation.rejected_orders(_classify(spark, values))).orderBy("source_offset")
    rows = letters.collect()
    assert [r["dlq_reason"] for r in rows] == ["negative_value:units_sold", "malformed_bytes"]
    for r, v in zip(rows, values):
        assert "\n" not in r["raw_value_base64"] and "\r" not in r["raw_value_base64"]
        assert base64.b64decode(r["raw_value_base64"]) == v
        assert r["source_topic"] == "orders" and r["key"] == "443368995"
    assert rows[0]["kafka_timestamp"] == "2024-05-06 00:00:00"
    assert rows[1]["kafka_timestamp"] == "2024-05-06 00:00:01"


def test_rejection_summary_counts_every_message(spark):
    values = [framed(order_body())] * 3 + [b""] * 2
    got = {r["dlq_reason"]: r["messages"] for r in validation.rejection_summary(_classify(spark, values)).collect()}
    assert got == {None: 3, "malformed_bytes": 2}


SHIP = {"event_id": "s1", "placed_event_id": "evt-1", "order_id": 1, "shipped_at": "2024-05-06T00:00:10Z"}


@pytest.mark.parametrize("label,value,cause", [
    ("valid", framed(SHIP, schema_id=8), "valid"),
    ("order schema id", framed(SHIP, schema_id=7), "bad_header"),
    ("short value", b"\x00\x00", "bad_header"),
    ("truncated body", framed(SHIP, schema_id=8)[:-5], "bad_body"),
    ("placed id as a number", framed({**SHIP, "placed_event_id": 17}, schema_id=8), "bad_body"),
    ("order id as text", framed({**SHIP, "order_id": "1"}, schema_id=8), "bad_body"),
    ("text after the object", framed(SHIP, schema_id=8) + b" more", "bad_body"),
    ("text after a stray bracket", framed(SHIP, schema_id=8) + b"] x }", "bad_body"),
    ("a list never closed", framed(SHIP, schema_id=8) + b",[{}", "bad_body"),
    ("names reused in a nested object", framed({**SHIP, "extra": {"placed_event_id": 17}}, schema_id=8), "valid"),
    ("two objects", framed(SHIP, schema_id=8) + framed(SHIP, schema_id=8)[5:], "bad_body"),
    ("missing shipped_at", framed({k: v for k, v in SHIP.items() if k != "shipped_at"}, schema_id=8), "bad_body"),
    ("shipped_at not a time", framed({**SHIP, "shipped_at": "not a time"}, schema_id=8), "bad_time"),
], ids=lambda x: x if isinstance(x, str) else None)
def test_shipment_causes(spark, label, value, cause):
    got = decode.decode_shipments(messages_df(spark, [value], topic="order_shipped")).select("cause").first()[0]
    assert got == cause
