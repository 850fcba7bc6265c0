"""JSON wire format for results passed between jobs. Each result type serializes only its own keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock, json_values
from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.operators.rows import with_columns_evaluated_once

UNREADABLE_RESULT = "unreadable_result"

# Union of the fields of all result types. `model_prediction` is read as a string to preserve its JSON.
RESULT_SCHEMA = (
    "timestamp string, device_id string, temperature double, humidity double, smoke double, "
    "is_fire_risk boolean, is_abnormal boolean, alert_level string, model_failed boolean, "
    "model_prediction string, error string, original_data string"
)

# Maps JSON keys to column names for the fields that every result starts with.
_READING_FIELD_MAP = {
    "timestamp": "timestamp_text",
    "device_id": "device_id",
    **{name: name for name in MEASUREMENTS},
}


def _or_error_record(result_json: Column) -> Column:
    error_record = json_values.to_json_object(
        error="error", original_data="original_data"
    )
    return F.when(F.col("error").isNotNull(), error_record).otherwise(result_json)


def rule_result_text() -> Column:
    risk_fields = {"is_fire_risk": "is_fire_risk", "alert_level": "alert_level"}
    return _or_error_record(
        json_values.to_json_object(**_READING_FIELD_MAP, **risk_fields)
    )


def model_result_text() -> Column:
    common_fields = {
        **_READING_FIELD_MAP,
        "is_abnormal": F.lit(True),
        "alert_level": "alert_level",
    }
    fallback_json = json_values.to_json_object(
        **common_fields, model_failed="model_failed"
    )
    # The prediction is already serialized JSON, so concatenate it to avoid double encoding.
    success_json = F.concat(
        F.lit('{"model_prediction":'),
        F.col("model_prediction"),
        F.overlay(json_values.to_json_object(**common_fields), F.lit(","), 1),
    )
    return _or_error_record(
        F.when(F.col("model_failed"), fallback_json).otherwise(success_json)
    )


def to_messages(df: DataFrame, payload: Column) -> DataFrame:
    """Convert rows to topic messages, preserving the id of each source message."""
    return df.select("message_id", "received_at", payload.alias("payload"))


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Serialize stored readings for replay, as sensor messages that ingest parses back to the same readings."""
    fields = {name: name for name in ("device_id", *MEASUREMENTS)}
    payload = json_values.to_json_object(
        timestamp=clock.format_message_time("ts"), **fields
    )
    return to_messages(
        readings.withColumns(
            {"message_id": F.col("reading_id"), "received_at": F.col("ts")}
        ),
        payload,
    )


def parse_results(messages: DataFrame) -> DataFrame:
    """Add the columns of every result type, plus `reason`, which is null unless the payload is unreadable.

    A column is null when the published result type has no such key.
    """
    parsed_payload = F.from_json(
        "payload",
        f"{RESULT_SCHEMA}, _broken string",
        {"columnNameOfCorruptRecord": "_broken"},
    )
    has_known_type = (
        F.isnotnull("is_fire_risk") | F.isnotnull("is_abnormal") | F.isnotnull("error")
    )
    is_readable = F.isnull("_broken") & has_known_type
    return (
        with_columns_evaluated_once(messages, _result=parsed_payload)
        .select(*messages.columns, "_result.*")
        .withColumns(
            {
                "is_fire_risk": F.when(is_readable, F.col("is_fire_risk")),
                "model_failed": F.coalesce("model_failed", ~F.col("is_abnormal")),
                "reason": F.when(~is_readable, UNREADABLE_RESULT),
            }
        )
        .withColumnRenamed("timestamp", "timestamp_text")
        .drop("_broken")
    )
