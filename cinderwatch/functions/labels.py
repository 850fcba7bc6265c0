"""Column expressions for metric labels. Label order is ignored, and null or empty values count as missing."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderwatch.functions import ColumnOrName, to_column

# Maps each label key to a required value or a sequence of allowed values.
Matchers = Mapping[str, str | Sequence[str]]

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")


def label(key: str) -> Column:
    """Return a label's value, or an empty string if it is missing."""
    return F.coalesce(F.try_element_at("labels", F.lit(key)), F.lit(""))


def canonicalize_labels(entries: Column) -> Column:
    """Drop label map `entries` with null or empty values and sort by key, so samples of a series compare equal."""
    return F.sort_array(F.filter(entries, lambda entry: entry["value"] != ""))


def label_set() -> Column:
    """Return a canonical array of labels that is equal if and only if the label sets are equal."""
    return F.coalesce(canonicalize_labels(F.map_entries("labels")), F.array())


def label_text() -> Column:
    """Format the labels as comma-separated `key=value` pairs, sorted by key."""

    def format_pair(key: Column) -> Column:
        value = F.col("labels")[key]
        return F.when(value != "", F.concat(key, F.lit("="), value))

    return F.concat_ws(
        ",", F.transform(F.sort_array(F.map_keys("labels")), format_pair)
    )


def matches(metric: str, matchers: Matchers) -> Column:
    condition = F.col("metric") == metric
    for key, allowed in matchers.items():
        condition &= label(key).isin(
            [allowed] if isinstance(allowed, str) else list(allowed)
        )
    return condition


def legend(template: str) -> Column:
    """Render the template, replacing each `{{name}}` with that label's value verbatim."""
    parts = _PLACEHOLDER.split(template)
    return F.concat(
        *(label(part) if index % 2 else F.lit(part) for index, part in enumerate(parts))
    )


@dataclass(frozen=True)
class ThresholdBands:
    """Maps values to colours. `limits` holds each colour's inclusive lower bound; `base` applies below them all."""

    limits: Mapping[str, float]
    base: str = "green"

    def of(self, value: ColumnOrName) -> Column:
        band = F.lit(self.base)
        for name, threshold in sorted(self.limits.items(), key=lambda item: item[1]):
            band = F.when(to_column(value) >= threshold, name).otherwise(band)
        return band


RED_FROM_80 = ThresholdBands({"red": 80})
DETECTION_BANDS = ThresholdBands({"yellow": 10, "orange": 20, "red": 30})
