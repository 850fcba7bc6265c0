"""Score decoded messages with the risk rule and with models. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import json_values
from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    HIGH,
    AbnormalReadingFilter,
    RiskRule,
)
from cinderwatch.models import HTTP_OK, Model
from cinderwatch.operators.decoding import READING_FIELDS
from cinderwatch.operators.rows import with_columns_evaluated_once, with_json

BAD_MODEL_REPLY = "bad_model_reply"

FLAGGED = "flagged"
CONFIRMED = "confirmed"


def _to_results(df: DataFrame, **verdict: Column) -> DataFrame:
    """Project to the result schema. Error records keep the error and raw payload, with null readings and scores."""
    has_error = F.col("error").isNotNull()
    result_cols = {name: F.col(name) for name in READING_FIELDS} | verdict
    return df.select(
        "message_id",
        "received_at",
        *(F.when(~has_error, value).alias(name) for name, value in result_cols.items()),
        "error",
        F.when(has_error, F.col("payload")).alias("original_data"),
    )


def _risk_level(reply_col: str) -> Column:
    return json_values.text_field(reply_col, "body", "risk_level", HIGH)


def score_by_rule(decoded: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Apply the risk rule, returning exactly one result or error record per message."""
    return _to_results(
        decoded, is_fire_risk=rule.holds(), alert_level=rule.alert_level()
    )


def drop_normal(
    decoded: DataFrame, abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER
) -> DataFrame:
    """Keep the abnormal messages and those that could not be decoded."""
    return decoded.where(F.col("error").isNotNull() | abnormal_filter.holds())


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """Parse a model's `status` and `body` into `alert_level`, `model_failed` and `model_prediction`.

    A model outage must not hide an abnormal reading, so a missing, non-OK or empty reply
    falls back to HIGH. `bad_reply` flags a body that is truthy JSON but not an object.
    """
    reply = F.col("_reply")
    parsed = with_columns_evaluated_once(
        with_json(replies, F.when(F.col("status") == HTTP_OK, F.col("body")), "_reply"),
        _says_something=json_values.is_truthy(reply),
        _is_object=json_values.is_object(reply),
    )
    is_valid = F.col("_says_something") & F.col("_is_object")
    return parsed.select(
        *replies.columns,
        F.when(is_valid, _risk_level("_reply")).otherwise(HIGH).alias("alert_level"),
        (~is_valid).alias("model_failed"),
        F.when(is_valid, F.get_json_object("body", "$")).alias("model_prediction"),
        (F.col("_says_something") & ~F.col("_is_object")).alias("bad_reply"),
    )


def score_by_model(
    decoded: DataFrame,
    model: Model,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> DataFrame:
    """Return one result per abnormal message and one error record per malformed message or model reply.

    Only the raw payloads of abnormal messages are sent to the model.
    """
    request = F.when(F.col("error").isNull(), F.col("payload"))
    scored = parse_model_replies(
        model.ask(drop_normal(decoded, abnormal_filter), request)
    )
    return _to_results(
        scored.withColumn(
            "error", F.coalesce("error", F.when(F.col("bad_reply"), BAD_MODEL_REPLY))
        ),
        **{
            name: F.col(name)
            for name in ("alert_level", "model_failed", "model_prediction")
        },
    )


def score_readings(
    readings: DataFrame,
    model: Model,
    abnormal_filter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> DataFrame:
    """Send each abnormal stored reading to `model` as JSON, and add `alert_level` and `model_failed`."""
    request = json_values.to_json_object(**{name: name for name in readings.columns})
    scored = parse_model_replies(
        model.ask(readings.where(abnormal_filter.holds()), request)
    )
    return scored.select(*readings.columns, "alert_level", "model_failed")


def select_risks(results: DataFrame) -> DataFrame:
    """Return the rule results flagged as fire risks. Error records have a null flag and are excluded."""
    return results.where(F.col("is_fire_risk"))


def confirm_risks(results: DataFrame, model: Model, request: Column) -> DataFrame:
    """Send each flagged result to a second model, and add `confirmed` and `risk_level`.

    Only the reply body is checked; the HTTP status is ignored. A failed call leaves the risk unconfirmed.
    """
    replies = with_json(model.ask(select_risks(results), request), "body", "_reply")
    is_confirmed = json_values.is_truthy(json_values.field("_reply", "confirmed_risk"))
    return with_columns_evaluated_once(replies, confirmed=is_confirmed).select(
        "message_id",
        "received_at",
        "device_id",
        "confirmed",
        F.when(F.col("confirmed"), _risk_level("_reply")).alias("risk_level"),
    )


def build_alert_log(confirmations: DataFrame) -> DataFrame:
    """Build the alert log: a `flagged` entry for every risk, plus a `confirmed` entry if the model confirmed it."""
    entry_kinds = F.when(F.col("confirmed"), F.lit([FLAGGED, CONFIRMED])).otherwise(
        F.lit([FLAGGED])
    )
    is_confirmation = F.col("kind") == CONFIRMED
    log_line = F.when(
        is_confirmation,
        F.format_string(
            "Fire risk confirmed on %s, level %s", "device_id", "risk_level"
        ),
    ).otherwise(F.format_string("Fire risk flagged on %s", "device_id"))
    return confirmations.withColumn("kind", F.explode(entry_kinds)).select(
        "message_id",
        "received_at",
        "kind",
        "device_id",
        F.when(is_confirmation, F.col("risk_level")).alias("risk_level"),
        # Replace line breaks to prevent log injection through a device id.
        F.translate(log_line, "\r\n", "  ").alias("line"),
    )
