"""Convert a broker's raw JMX attributes to named, labelled metric samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators.rows import with_columns_evaluated_once


@dataclass(frozen=True)
class RelabelRule:
    """A regex matching the start of a raw name, with name and label templates where `$n` is capture group n."""

    pattern: str
    name: str
    labels: Mapping[str, str] = field(default_factory=dict)

    def apply(self) -> Column:
        """Return a struct of `metric` and `labels`, or null if the rule does not match."""
        full_pattern = f"(?d)^(?:{self.pattern})(?s:.*)"

        def render_template(template: str) -> Column:
            return F.regexp_replace("raw_name", full_pattern, template)

        metric = F.regexp_replace(F.lower(render_template(self.name)), "[-_]+", "_")
        labels = F.map_from_arrays(
            F.lit(["instance", *self.labels]),
            F.array("instance", *map(render_template, self.labels.values())),
        )
        sample = F.struct(metric.alias("metric"), labels.alias("labels"))
        return F.when(F.col("raw_name").rlike(full_pattern), sample)


# Raw name prefixes of the MBeans to export.
BROKER_ALLOW_LIST = (
    "kafka.server<",
    "kafka.controller<",
    "kafka.network<",
    "kafka.log<",
    "java.lang<type=OperatingSystem>",
    "java.lang<type=Runtime>",
    "java.lang<type=GarbageCollector, name=",
    "java.nio<type=BufferPool, name=",
)

# Relabelling rules for broker attributes; the first match wins.
BROKER_RULES = (
    RelabelRule(
        r"kafka\.(\w+)<type=(.+), name=(.+)><>([a-z-]+)",
        "kafka_$1_$4",
        {"type": "$2", "name": "$3"},
    ),
    RelabelRule(r"kafka\.(\w+)<type=(.+)><>([a-z-]+)", "kafka_$1_$3", {"type": "$2"}),
    RelabelRule(
        r"java\.lang<type=OperatingSystem><>(\w+)", "java_lang_operatingsystem_$1"
    ),
    RelabelRule(r"java\.lang<type=Runtime><>Uptime", "java_lang_runtime_uptime"),
)


def attributes_to_samples(
    attributes: DataFrame,
    allow_list: Sequence[str] = BROKER_ALLOW_LIST,
    rules: Sequence[RelabelRule] = BROKER_RULES,
) -> DataFrame:
    """Return one metric sample per numeric attribute that is on the allow list and matches a rule."""
    is_allowed = reduce(
        or_,
        (F.col("raw_name").startswith(prefix) for prefix in allow_list),
        F.lit(False),
    )
    exported = attributes.where(F.col("value").isNotNull() & is_allowed)
    relabelled = with_columns_evaluated_once(
        exported, sample=F.coalesce(*(rule.apply() for rule in rules))
    )
    return relabelled.where(F.col("sample").isNotNull()).select(
        "sample.*", "ts", "value"
    )
