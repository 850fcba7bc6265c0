"""Classify readings as fire or non-fire from temperature, humidity and smoke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions.risk import (
    DEFAULT_ABNORMAL_FILTER,
    DEFAULT_RULE,
    HIGH,
    AbnormalReadingFilter,
    RiskRule,
    is_plausible,
)
from cinderwatch.learning.logistic import LogisticModel
from cinderwatch.operators.rule_quality import with_verdict
from cinderwatch.workspace import truncate_lineage

LOW = "LOW"


def is_held_out() -> Column:
    """Check whether a labelled reading is in the 20% holdout set used for model evaluation."""
    return F.col("reading_id") % 5 == 0


def build_labelled_examples(readings: DataFrame, verdicts: DataFrame) -> DataFrame:
    return truncate_lineage(with_verdict(readings.where(is_plausible()), verdicts))


def quality_report(
    examples: DataFrame, model: LogisticModel, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row with the model's log loss, plus precision and recall for the model and the threshold rule."""
    is_fire = F.col("is_fire")
    probability = model.probability()
    metrics = [
        F.try_divide(
            F.count_if(prediction & is_fire), F.count_if(denominator_filter)
        ).alias(f"{source}_{metric}")
        for source, prediction in (
            ("model", probability >= model.cut_off),
            ("rule", rule.holds()),
        )
        for metric, denominator_filter in (
            ("precision", prediction),
            ("recall", is_fire),
        )
    ]
    log_loss = -F.log(F.when(is_fire, probability).otherwise(1 - probability))
    return examples.agg(
        F.count("*").alias("cases"), F.avg(log_loss).alias("model_log_loss"), *metrics
    )


def score_messages(
    messages: DataFrame,
    model: LogisticModel,
    prefilter: AbnormalReadingFilter = DEFAULT_ABNORMAL_FILTER,
) -> DataFrame:
    """Score abnormal decoded messages. Implausible values default to HIGH, as the model is not trained on them."""
    probability = F.when(is_plausible(), model.probability())
    return messages.where(F.col("error").isNull() & prefilter.holds()).select(
        "message_id",
        "device_id",
        (~is_plausible()).alias("model_failed"),
        probability.alias("fire_probability"),
        F.when(probability < model.cut_off, LOW).otherwise(HIGH).alias("alert_level"),
    )
