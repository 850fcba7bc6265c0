"""Decode raw message payloads into typed readings. Parsing needs no shuffle and runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock, json_values
from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.operators.rows import with_columns_evaluated_once, with_json

# Defaults for missing keys. They are never applied to an explicit null.
DEFAULT_DEVICE_ID = "unknown"
DEFAULT_TIMESTAMP = ""
DEFAULT_MEASUREMENT = 0.0

MAX_DEVICE_ID_LENGTH = 20
DEVICE_ID_FORMAT = "device_%03d"

MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"
NULL_DEVICE_ID = "null_device_id"
LONG_DEVICE_ID = "long_device_id"
DATABASE_REFUSED = "database_refused"

INTACT = "intact"
REPAIRED = "repaired"
UNREADABLE = "unreadable"

READING_FIELDS = ("timestamp_text", "device_id", *MEASUREMENTS)

# The fast path matches messages with exactly the expected keys, key order and types.
_FAST_PATH_SCHEMA = "timestamp string, device_id string, temperature double, humidity double, smoke double"
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,15}+)(?:\.[0-9]{1,20}+)?+"
_FAST_PATH_PATTERN = (
    rf'^\{{"timestamp": ?{_SIMPLE_STRING_PATTERN}, ?"device_id": ?{_SIMPLE_STRING_PATTERN}, ?"temperature": ?{_SIMPLE_NUMBER_PATTERN}, ?'
    rf'"humidity": ?{_SIMPLE_NUMBER_PATTERN}, ?"smoke": ?{_SIMPLE_NUMBER_PATTERN}\}}\z'
)


def json_object_error(document_col: str) -> Column:
    """Return an error code if the parsed document is not a JSON object, otherwise null."""
    return F.when(F.col(document_col).isNull(), MALFORMED_JSON).when(
        ~json_values.is_object(document_col), NOT_AN_OBJECT
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse `payload` and add the five reading fields, `has_timestamp` and `error`.

    `error` is null if the message decodes successfully. Non-numeric measurements become null.
    The timestamp is left as an unvalidated string.

    Most messages match the fast-path schema, which needs no defaults or coercion and which
    `from_json` parses several times faster. Only the rest are parsed as VARIANT.
    """
    payload = F.col("payload")
    fast_path = F.col("_usual")
    parsed_df = with_columns_evaluated_once(
        messages,
        _usual=F.when(
            payload.rlike(_FAST_PATH_PATTERN), F.from_json(payload, _FAST_PATH_SCHEMA)
        ),
    )

    def select_value(
        fast_path_value: Column | bool | None, fallback_value: Column
    ) -> Column:
        return F.when(fast_path.isNull(), fallback_value).otherwise(fast_path_value)

    def extract_text(key: str, default: str) -> Column:
        return select_value(
            fast_path[key], json_values.text_field("_document", payload, key, default)
        )

    def extract_number(key: str) -> Column:
        return select_value(
            fast_path[key],
            json_values.number_field("_document", key, DEFAULT_MEASUREMENT),
        )

    decoded_df = with_columns_evaluated_once(
        with_json(parsed_df, F.when(fast_path.isNull(), payload), "_document"),
        timestamp_text=extract_text("timestamp", DEFAULT_TIMESTAMP),
        device_id=extract_text("device_id", DEFAULT_DEVICE_ID),
        **{name: extract_number(name) for name in MEASUREMENTS},
        has_timestamp=select_value(
            True, json_values.field("_document", "timestamp").isNotNull()
        ),
        error=select_value(None, json_object_error("_document")),
    )
    number_error = F.when(
        F.isnull("temperature") | F.isnull("humidity") | F.isnull("smoke"), BAD_NUMBER
    )
    return decoded_df.withColumn("error", F.coalesce("error", number_error)).drop(
        "_usual", "_document"
    )


def with_event_time(decoded_df: DataFrame) -> DataFrame:
    """Add `ts`: the message timestamp, the arrival time if it is missing, or null if it cannot be parsed."""
    event_time = clock.parse_message_time("timestamp_text")
    arrival_time = clock.floor_to("received_at", 1)
    return with_columns_evaluated_once(
        decoded_df,
        ts=F.when(F.col("has_timestamp"), event_time).otherwise(arrival_time),
    )


def validate(messages: DataFrame) -> DataFrame:
    """Decode messages and add `ts` and `reason`, which is the first validation failure or null if valid."""
    reason = (
        F.when(F.col("error") != BAD_NUMBER, F.col("error"))
        .when(F.col("ts").isNull(), BAD_TIMESTAMP)
        .when(F.col("error") == BAD_NUMBER, BAD_NUMBER)
        .when(F.col("device_id").isNull(), NULL_DEVICE_ID)
        .when(F.length("device_id") > MAX_DEVICE_ID_LENGTH, LONG_DEVICE_ID)
    )
    return with_event_time(decode(messages)).withColumn("reason", reason)


def with_database_rejections(
    validated_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Set `reason` on otherwise valid messages whose `reading_id` was rejected by the database."""
    rejections = rejected_df.select(
        F.col("reading_id").alias("message_id"),
        F.lit(DATABASE_REFUSED).alias("refusal"),
    )
    joined_df = validated_df.join(rejections.distinct(), "message_id", "left")
    return joined_df.withColumn("reason", F.coalesce("reason", "refusal")).drop(
        "refusal"
    )


def filter_valid_messages(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNull())


def to_readings(validated_df: DataFrame) -> DataFrame:
    """Convert valid messages to the readings table schema, keyed by their position in the topic."""
    reading_id = F.col("message_id").alias("reading_id")
    return filter_valid_messages(validated_df).select(
        reading_id, "device_id", "ts", *MEASUREMENTS, "received_at"
    )


def to_quarantine(validated_df: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payload, for repair and replay."""
    rejected_df = validated_df.where(F.col("reason").isNotNull())
    return rejected_df.select("message_id", "received_at", "reason", "payload")


def select_storage_columns(validated_df: DataFrame) -> DataFrame:
    """Select the columns that `to_readings` and `to_quarantine` need, nulling `payload` for valid messages."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return validated_df.select(
        "message_id", "received_at", "device_id", "ts", *MEASUREMENTS, "reason", payload
    )


def repair_quotes(messages: DataFrame) -> DataFrame:
    """Add `json_text` and `state`: `intact`, `repaired`, or `unreadable` (with a null `json_text`).

    Some firmware writes objects with single quotes. Quotes are replaced only in payloads that start
    with `{'` and end with `'}`, because a more aggressive repair could fabricate data.
    """
    payload = F.col("payload")
    is_single_quoted = payload.startswith("{'") & payload.endswith("'}")
    candidate = F.when(is_single_quoted, F.translate(payload, "'", '"')).otherwise(
        payload
    )
    is_valid_json = F.col("_is_usual") | F.col("_document").isNotNull()
    state = (
        F.when(is_valid_json & is_single_quoted, REPAIRED)
        .when(is_valid_json, INTACT)
        .otherwise(UNREADABLE)
    )
    flagged_df = messages.withColumn("_is_usual", payload.rlike(_FAST_PATH_PATTERN))
    return (
        with_json(flagged_df, F.when(~F.col("_is_usual"), candidate), "_document")
        .withColumns({"state": state, "json_text": F.when(is_valid_json, candidate)})
        .drop("_is_usual", "_document")
    )


def enrich_uploads(uploads: DataFrame) -> DataFrame:
    """Build a sensor `message` from each upload's `body` by adding its timestamp and device id.

    Existing keys in the body take precedence, even when null. Also adds the message's `timestamp_text`,
    `device_id` and `key_count`, plus `reason`, which is set only if the body is not a JSON object.
    """
    defaults = {
        "timestamp": clock.format_message_time("taken_at"),
        "device_id": F.format_string(DEVICE_ID_FORMAT, "device_no"),
    }
    parsed_df = with_columns_evaluated_once(
        with_json(uploads, "body", "_document"),
        reason=json_object_error("_document"),
        timestamp_text=json_values.text_field(
            "_document", "body", "timestamp", defaults["timestamp"]
        ),
        device_id=json_values.text_field(
            "_document", "body", "device_id", defaults["device_id"]
        ),
        _keys=F.map_keys(json_values.object_members("_document")),
    )

    def format_if_missing(key: str, value_col: str) -> Column:
        return F.when(
            ~F.array_contains("_keys", key),
            F.concat(F.lit(f'"{key}": "'), value_col, F.lit('"')),
        )

    # Keep the original text to preserve number formatting; re-serialise only to remove duplicate keys.
    has_duplicate_keys = F.size(F.json_object_keys("body")) > F.size("_keys")
    body = F.when(has_duplicate_keys, F.to_json("_document")).otherwise(
        F.btrim("body", F.lit(" \t\r\n"))
    )
    existing_members = F.when(
        F.size("_keys") > 0, F.regexp_extract(body, r"(?s)^\{(.*)\}\z", 1)
    )
    members = F.concat_ws(
        ", ",
        format_if_missing("timestamp", "timestamp_text"),
        format_if_missing("device_id", "device_id"),
        existing_members,
    )
    return parsed_df.withColumns(
        {
            "key_count": F.size(F.array_union("_keys", F.lit(list(defaults)))),
            "message": F.when(
                F.col("reason").isNull(), F.concat(F.lit("{"), members, F.lit("}"))
            ),
        }
    ).drop("_document", "_keys")
