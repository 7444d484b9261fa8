"""Tests for message validation and field decoding."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderlake import topics
from orderlake.operators.decoding import (
    decode_events,
    decode_distinct_events,
    find_field_violations,
)
from tests import shop
from tests.compare import collect_by_key, values
from tests.shop import ABSENT

INVALID = object()

# (field name, raw JSON value, expected decoded value), each applied to an otherwise valid order.
FIELD_DECODING_CASES = [
    ("quantity", "3", 3),
    ("quantity", '"-3"', -3),
    ("quantity", '"007"', 7),
    ("quantity", "2147483647", 2147483647),
    ("quantity", "null", None),
    ("quantity", "2147483648", INVALID),
    ("quantity", "3.0", INVALID),
    ("quantity", "1e2", INVALID),
    ("quantity", '"+3"', INVALID),
    ("quantity", '" 3"', INVALID),
    ("quantity", r'"3\n"', INVALID),
    ("quantity", '"٣"', INVALID),
    ("quantity", '""', INVALID),
    ("quantity", "true", INVALID),
    ("quantity", "[3]", INVALID),
    ("final_amount", "1.005", Decimal("1.01")),
    ("final_amount", "-1.005", Decimal("-1.01")),
    ("final_amount", "1.00499999999999999999", Decimal("1.00")),
    ("final_amount", '"12.5"', Decimal("12.50")),
    ("final_amount", "1.5E2", Decimal("150.00")),
    ("final_amount", "12345678.905", Decimal("12345678.91")),
    ("final_amount", "99999999.994", Decimal("99999999.99")),
    ("final_amount", '"1e-999999999"', Decimal("0.00")),
    ("final_amount", '"0e99"', Decimal("0.00")),
    ("final_amount", '"9.9999999995e7"', INVALID),
    ("final_amount", "99999999.995", INVALID),
    ("final_amount", "1e400", INVALID),
    ("final_amount", '"NaN"', INVALID),
    ("final_amount", '".5"', INVALID),
    ("final_amount", '"1,5"', INVALID),
    ("discount_pct", "999.99", Decimal("999.99")),
    ("discount_pct", "1000", INVALID),
    ("is_returned", '"true"', True),
    ("is_returned", "null", None),
    ("is_returned", '"TRUE"', INVALID),
    ("is_returned", "1", INVALID),
    ("ordered_at", '"2026-04-05"', datetime(2026, 4, 5)),
    ("ordered_at", '"2026-04-05 01:02:03.4"', datetime(2026, 4, 5, 1, 2, 3, 400000)),
    (
        "ordered_at",
        '"2026-04-05T23:59:59.999999Z"',
        datetime(2026, 4, 5, 23, 59, 59, 999999),
    ),
    ("ordered_at", '"2026-04-05T01:00:00+05:30"', datetime(2026, 4, 5, 1)),
    ("ordered_at", '"2026-03-08T02:30:00"', datetime(2026, 3, 8, 2, 30)),
    ("ordered_at", '"2026-02-30"', INVALID),
    ("ordered_at", '"2026"', INVALID),
    ("ordered_at", '""', INVALID),
    ("ordered_at", '"2026-04-05Z"', INVALID),
    ("ordered_at", '"2026-04-05T01:02"', INVALID),
    ("ordered_at", '"2026-04-05T24:00:00"', INVALID),
    ("ordered_at", '"2026-04-05T23:59:60"', INVALID),
    ("ordered_at", '"2026-04-05T01:02:03.1234567"', INVALID),
    ("ordered_at", "1775000000", INVALID),
    ("order_status", r'" \u00e9\"\n"', ' é"\n'),
    ("order_status", '""', ""),
    ("order_status", '"a\\": 1.99999"', 'a": 1.99999'),
    ("order_status", f'"{"📦" * 30}"', "📦" * 30),
    ("order_status", f'"{"x" * 31}"', INVALID),
    ("order_uuid", '""', ""),
    ("order_uuid", f'"{"x" * 51}"', INVALID),
    ("order_uuid", "null", INVALID),
]

VALID_PAYLOAD = shop.encode_payload(shop.make_order_payload("o"))
# These payloads are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"[]",
    b"[" + VALID_PAYLOAD + b"]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:-1] + b",}",
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b"Oslo", b"Os\xfflo"),
    VALID_PAYLOAD.replace(b"Oslo", b"Os\nlo"),
    VALID_PAYLOAD.replace(b": 4,", b": NaN,"),
    VALID_PAYLOAD.replace(b": 4,", b": 04,"),
    b"\xef\xbb\xbf" + VALID_PAYLOAD,
    VALID_PAYLOAD.decode().encode("utf-16"),
]


def decode_payloads(spark, payloads) -> list:
    log = shop.Log()
    for payload in payloads:
        log.send(topics.ORDERS.name, payload)
    return decode_events(log.frame(spark), topics.ORDERS).orderBy("offset_no").collect()


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [
        shop.encode_payload(shop.make_order_payload("o", **{field: "@"})).replace(
            b'"@"', raw_json.encode()
        )
        for field, raw_json, _ in FIELD_DECODING_CASES
    ]
    return dict(zip(FIELD_DECODING_CASES, decode_payloads(spark, payloads)))


@pytest.mark.parametrize(
    "case", FIELD_DECODING_CASES, ids=lambda case: f"{case[0]}={case[1][:24]}"
)
def test_field_value_is_decoded_or_rejected(decoded, case):
    field, _, expected = case
    if expected is INVALID:
        assert decoded[case].reason == "bad_value"
    else:
        assert (decoded[case].reason, decoded[case][field]) == (None, expected)


def test_payload_is_malformed_unless_strict_utf8_json_object(spark):
    reasons = [row.reason for row in decode_payloads(spark, MALFORMED_PAYLOADS)]
    assert dict(zip(MALFORMED_PAYLOADS, reasons)) == dict.fromkeys(
        MALFORMED_PAYLOADS, "malformed"
    )


def test_required_keys_are_top_level_and_case_sensitive(spark):
    payloads = [
        shop.make_order_payload("o", is_returned=ABSENT),
        shop.make_order_payload("o", profit=ABSENT, Profit=4),
        shop.make_order_payload("o", profit=ABSENT, extra={"profit": 4}),
        shop.make_order_payload("o", profit=ABSENT, quantity="many"),
        {},
    ]
    assert {row.reason for row in decode_payloads(spark, payloads)} == {"missing_field"}


def test_allows_missing_optional_keys_and_unknown_keys(spark):
    payloads = [
        shop.make_order_payload(
            "o", region=ABSENT, city=ABSENT, country=ABSENT, ordered_at=ABSENT
        ),
        shop.make_order_payload(
            "o", notes="x" * 40_000, nested={"quantity": "many"}, _damage="none"
        ),
        VALID_PAYLOAD.replace(b'"profit"', rb'"\u0070rofit"'),
    ]
    rows = decode_payloads(spark, payloads)
    assert [row.reason for row in rows] == [None] * 3
    assert (rows[0].region, rows[0].ordered_at, rows[1].quantity) == (None, None, 1)


def test_distinct_events_exclude_redelivered_invalid_and_other_topic_messages(spark):
    log = shop.Log()
    first_offset = log.order("o1")
    log.repeat(first_offset)
    resent_offset = log.order("o1")
    log.order("o2", quantity="many")
    log.send("ecom.orders.old", shop.make_order_payload("o3"))
    events_df = decode_distinct_events(log.frame(spark), topics.ORDERS)
    assert collect_by_key(events_df, "offset_no", "order_uuid") == {
        first_offset: "o1",
        resent_offset: "o1",
    }


def test_reports_every_field_violation_in_message(spark):
    log = shop.Log()
    log.order(
        None,
        quantity="",
        profit=ABSENT,
        city="x" * 101,
        region=ABSENT,
        is_returned=None,
    )
    log.send(topics.ORDERS.name, b"{")
    assert values(
        find_field_violations(log.frame(spark), topics.ORDERS), "field_name", "problem"
    ) == [
        ("city", "too_long"),
        ("order_uuid", "null_uuid"),
        ("profit", "missing"),
        ("quantity", "bad_value"),
    ]
