"""Tests for message decoding against Python's JSON parser. The malformed messages are synthetic test data."""

import json
import math
import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.operators import decoding
from cinderwatch.sources.catalog import load
from tests.awkward_tables import (
    BROKEN_JSON,
    EDGE_CASE_NUMBERS,
    NON_MESSAGE_JSON,
    at,
    create_df,
)
from tests.compare import assert_same_rows, collect_rows

_NUMERIC = re.compile(
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)", re.IGNORECASE
)


def messages(spark, *payloads):
    return create_df(
        spark,
        "sensor_messages",
        [(n, at(0.75), payload) for n, payload in enumerate(payloads)],
    )


def collect_column_by_message_id(df, column_name):
    return [
        value for _, value in sorted(collect_rows(df.select("message_id", column_name)))
    ]


def decode_in_python(payload):
    try:
        record = json.loads(payload)
    except (TypeError, ValueError):
        return ("malformed_json",)
    if not isinstance(record, dict):
        return ("not_an_object",)
    values = [record.get(name, 0) for name in MEASUREMENTS]
    if not all(
        isinstance(v, int | float)
        or isinstance(v, str)
        and _NUMERIC.fullmatch(v.strip())
        for v in values
    ):
        return ("bad_number",)
    return (
        record.get("timestamp", ""),
        record.get("device_id", "unknown"),
        *map(float, values),
    )


numbers = st.floats(allow_nan=False, allow_infinity=False) | st.integers(
    -(10**25), 10**25
)
measurements = (
    numbers | numbers.map(str) | st.sampled_from(EDGE_CASE_NUMBERS).map(json.loads)
)
fields = {
    "timestamp": st.text(),
    "device_id": st.text(),
    **dict.fromkeys(MEASUREMENTS, measurements),
}
records = st.tuples(*fields.values()).map(lambda values: dict(zip(fields, values)))
texts = st.builds(
    json.dumps,
    records | st.fixed_dictionaries({}, optional=fields),
    ensure_ascii=st.booleans(),
)
corrupted_payloads = st.builds(
    lambda text, length, suffix: text[:length] + suffix,
    texts,
    st.integers(0, 300),
    st.text('{}[],"1 '),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(texts | corrupted_payloads, min_size=30, max_size=40))
def test_decoding_matches_python_reference(spark, payloads):
    payloads = payloads + BROKEN_JSON + NON_MESSAGE_JSON
    decoded_df = decoding.decode(messages(spark, *payloads)).select(
        "message_id", "error", *decoding.READING_FIELDS
    )
    assert_same_rows(
        [
            (n, error) if error else (n, *reading)
            for n, error, *reading in collect_rows(decoded_df)
        ],
        [(n, *decode_in_python(payload)) for n, payload in enumerate(payloads)],
    )


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    decoded_df = decoding.decode(
        messages(
            spark, "{}", '{"device_id": null, "timestamp": null}', '{"smoke": null}'
        )
    )
    assert_same_rows(
        decoded_df.select(
            "message_id", "timestamp_text", "device_id", "smoke", "error"
        ),
        [
            (0, "", "unknown", 0.0, None),
            (1, None, None, 0.0, None),
            (2, "", "unknown", None, "bad_number"),
        ],
    )


def test_non_strings_decode_as_json_text_and_duplicate_keys_use_last_value(spark):
    values = ["7", "7.0", "true", "[1]", '"a", "device_id": 2', '2, "device_id": "a"']
    decoded_df = decoding.decode(
        messages(spark, *(f'{{"device_id": {value}}}' for value in values))
    )
    assert collect_column_by_message_id(decoded_df, "device_id") == [
        "7",
        "7.0",
        "true",
        "[1]",
        "2",
        "a",
    ]


def test_large_payload_is_parsed_without_truncation(spark):
    payload = json.dumps({"note": "x" * 500_000, "smoke": "inf"})
    decoded_df = decoding.decode(messages(spark, payload, payload + "}"))
    assert collect_column_by_message_id(decoded_df, "error") == [None, "malformed_json"]
    assert collect_column_by_message_id(decoded_df, "smoke")[0] == math.inf


def test_validation_reports_first_rejection_reason(spark):
    expected_reasons = {
        '{"timestamp": "soon", "smoke": null, "device_id": null': "malformed_json",
        '[{"timestamp": "soon"}]': "not_an_object",
        '{"timestamp": "soon", "smoke": null, "device_id": null}': "bad_timestamp",
        '{"timestamp": "0000-01-01 00:00:00"}': "bad_timestamp",
        '{"timestamp": "2025-01-01 23:59:60"}': "bad_timestamp",
        '{"smoke": null, "device_id": null}': "bad_number",
        '{"device_id": null}': "null_device_id",
        json.dumps({"device_id": "x" * 20 + " "}): "long_device_id",
        json.dumps({"device_id": "\U0001f525" * 20}): None,
    }
    assert collect_column_by_message_id(
        decoding.validate(messages(spark, *expected_reasons)), "reason"
    ) == list(expected_reasons.values())


def test_missing_timestamp_defaults_to_arrival_time(spark):
    validated_df = decoding.validate(
        messages(spark, "{}", '{"timestamp": "2025-3-9 2:3:4"}')
    )
    assert collect_column_by_message_id(validated_df, "ts") == [
        at(0),
        datetime(2025, 3, 9, 2, 3, 4),
    ]


def test_quote_repair_is_conservative_and_idempotent(spark):
    repaired_df = decoding.repair_quotes(
        messages(spark, "{'a': 'b'}", "{'a': 1}", " {'a': 'b'}", ' "it\'s" ')
    )
    assert collect_column_by_message_id(repaired_df, "state") == [
        "repaired",
        "unreadable",
        "unreadable",
        "intact",
    ]
    json_texts = collect_column_by_message_id(repaired_df, "json_text")
    assert json_texts == ['{"a": "b"}', None, None, ' "it\'s" ']
    assert (
        collect_column_by_message_id(
            decoding.repair_quotes(messages(spark, *json_texts)), "json_text"
        )
        == json_texts
    )
