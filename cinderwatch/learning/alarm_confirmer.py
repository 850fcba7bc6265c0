"""Classify rule-based alarms as real or false using features from the preceding 30 minutes.

A fire builds up over time and reaches other devices at the site; steam, dust or a heater does not.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.functions.risk import (
    DEFAULT_RULE,
    MEASUREMENTS,
    RiskRule,
    is_plausible,
)
from cinderwatch.learning.logistic import LogisticModel
from cinderwatch.operators.history import with_location
from cinderwatch.operators.rule_quality import with_verdict
from cinderwatch.operators.timelines import with_trailing_sums
from cinderwatch.workspace import truncate_lineage

HISTORY_SECONDS = 30 * clock.MINUTE

FEATURES = (
    *MEASUREMENTS,
    *(f"recent_{name}" for name in MEASUREMENTS),
    "hot_smoke",
    "reporting_rate",
    "recent_risk_share",
    "site_risks",
    "site_risk_share",
)

_REG_PARAM = 1e-4


def build_alarm_features(
    readings: DataFrame,
    verdicts: DataFrame,
    devices: DataFrame,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute `FEATURES` for labelled risk readings, without leakage from later readings or verdicts."""
    risk = F.col("risk")

    def with_rolling_sums(df: DataFrame, key: str, **exprs: Column) -> DataFrame:
        return with_trailing_sums(
            df,
            [key],
            "reading_id",
            HISTORY_SECONDS,
            exprs,
            include_now=True,
            wanted=risk == 1,
        )

    valid_readings = readings.where(is_plausible()).withColumn(
        "risk", rule.holds().cast("int")
    )
    sum_exprs = {f"{name}_sum": F.col(name) for name in MEASUREMENTS}
    device_sums = with_rolling_sums(
        valid_readings, "device_id", own_readings=F.lit(1), own_risks=risk, **sum_exprs
    )

    # Treat a device without a location as its own site.
    site_key = F.coalesce(
        F.concat("location", F.lit(" site")), F.concat("device_id", F.lit(" device"))
    )
    site_readings = with_location(valid_readings, devices).select(
        "reading_id", "ts", "risk", site_key.alias("site")
    )
    site_sums = with_rolling_sums(
        site_readings, "site", all_readings=F.lit(1), all_risks=risk
    ).drop("ts", "risk")

    other_device_risks = F.col("all_risks") - F.col("own_risks")
    features = {
        **{
            f"recent_{name}": F.col(f"{name}_sum") / F.col("own_readings")
            for name in MEASUREMENTS
        },
        "hot_smoke": F.col("temperature") * F.col("smoke"),
        "reporting_rate": F.log("own_readings"),
        "recent_risk_share": F.col("own_risks") / F.col("own_readings"),
        "site_risks": F.log1p(other_device_risks),
        "site_risk_share": other_device_risks
        / (F.col("all_readings") - F.col("own_readings") + 1),
    }
    examples = with_verdict(device_sums, verdicts).join(site_sums, "reading_id")
    return truncate_lineage(
        examples.withColumns(features).select(
            "reading_id", "device_id", "is_fire", *FEATURES
        )
    )


def fit(examples: DataFrame, target_recall: float = 0.92) -> LogisticModel:
    """Fit the model and set its decision threshold to reach `target_recall` on the training examples."""
    model = LogisticModel.fit(examples, FEATURES, _REG_PARAM)
    threshold = (
        examples.where("is_fire")
        .agg(F.percentile_approx(model.probability(), 1 - target_recall))
        .first()[0]
    )
    # With no positive examples there is no basis for dismissing alarms, so confirm them all.
    return replace(model, cut_off=threshold or 0.0)


def confirm(alarms: DataFrame, model: LogisticModel) -> DataFrame:
    """Score the alarms, replacing the feature columns with `fire_score` and `confirmed`."""
    score = model.probability()
    return alarms.withColumns(
        {"fire_score": score, "confirmed": score >= model.cut_off}
    ).drop(*FEATURES)


def build_quality_report(scored_alarms: DataFrame) -> DataFrame:
    """Return one row counting fires, confirmed fires, false alarms and dismissed false alarms."""
    is_fire = F.col("is_fire")
    is_confirmed = F.col("confirmed")
    return scored_alarms.agg(
        F.count_if(is_fire).alias("fires"),
        F.count_if(is_fire & is_confirmed).alias("fires_kept"),
        F.count_if(~is_fire).alias("false_alarms"),
        F.count_if(~is_fire & ~is_confirmed).alias("false_alarms_removed"),
    )
