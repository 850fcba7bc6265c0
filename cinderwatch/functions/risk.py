"""Predicates over the `temperature`, `humidity` and `smoke` columns of a reading."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderwatch.functions.numbers import exceeds, is_finite

MEASUREMENTS = ("temperature", "humidity", "smoke")

# Inclusive ranges that a working sensor can report.
PLAUSIBLE_RANGES = {
    "temperature": (-40.0, 200.0),
    "humidity": (0.0, 100.0),
    "smoke": (0.0, 1.0),
}

HIGH = "HIGH"
NORMAL = "NORMAL"


@dataclass(frozen=True)
class RiskRule:
    """Flags a fire risk on high temperature with low humidity, or on high smoke. Thresholds are exclusive."""

    temperature: float = 35.0
    humidity: float = 40.0
    smoke: float = 0.7

    def dry_heat(self) -> Column:
        return exceeds("temperature", self.temperature) & (
            F.col("humidity") < self.humidity
        )

    def smoky(self) -> Column:
        return exceeds("smoke", self.smoke)

    def holds(self) -> Column:
        return self.dry_heat() | self.smoky()

    def alert_level(self) -> Column:
        return F.when(self.holds(), HIGH).otherwise(NORMAL)


@dataclass(frozen=True)
class AbnormalReadingFilter:
    """Selects readings with very high temperature or smoke for model scoring. Thresholds are exclusive."""

    temperature: float = 60.0
    smoke: float = 0.8

    def holds(self) -> Column:
        return exceeds("temperature", self.temperature) | exceeds("smoke", self.smoke)


DEFAULT_RULE = RiskRule()
DEFAULT_ABNORMAL_FILTER = AbnormalReadingFilter()


def all_finite() -> Column:
    return reduce(and_, map(is_finite, MEASUREMENTS))


def is_plausible(*measurements: str) -> Column:
    """Check that the given measurements (all three by default) are within their plausible ranges."""
    names = measurements or MEASUREMENTS
    return reduce(
        and_, (F.col(name).between(*PLAUSIBLE_RANGES[name]) for name in names)
    )
