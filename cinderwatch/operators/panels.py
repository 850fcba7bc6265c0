"""Evaluate declarative dashboard panels into a single DataFrame of data points."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import labels
from cinderwatch.operators import series
from cinderwatch.operators.rows import union_by_name, with_columns_evaluated_once

_KEYS = ("panel_no", "label_text", "legend")


class PanelMode(Enum):
    GRAPH = "each series' value at every step"
    STAT = "each series' value at its last step"
    RATE = "each counter's per-second rate at every step"
    COUNT = "the number of series per value of `count_by`, at that value's last step"


@dataclass(frozen=True)
class Panel:
    """A series selector and its display options. The labels are shown if no `legend` template is set."""

    name: str
    metric: str
    legend: str | None = None
    shows: PanelMode = PanelMode.GRAPH
    where: labels.Matchers = field(default_factory=dict)
    scale: float = 1.0
    bands: labels.ThresholdBands | None = None
    statuses: Mapping[float, str] = field(default_factory=dict)
    count_by: str | None = None

    def legend_text(self) -> Column:
        if self.shows is PanelMode.COUNT:
            return labels.label(self.count_by)
        return (
            F.col("label_text") if self.legend is None else labels.legend(self.legend)
        )

    def band(self) -> Column:
        return self.bands.of("value") if self.bands else F.lit(None).cast("string")

    def status(self) -> Column:
        names = (
            F.when(F.col("value") == value, name)
            for value, name in self.statuses.items()
        )
        return F.coalesce(*names, F.lit(None).cast("string"))


def _select_panel_samples(samples: DataFrame, panels: Mapping[int, Panel]) -> DataFrame:
    """Return one row per valid sample and matching panel, using a single scan."""
    matches = (
        F.when(
            labels.matches(panel.metric, panel.where),
            F.struct(
                F.lit(panel_no).alias("panel_no"), panel.legend_text().alias("legend")
            ),
        )
        for panel_no, panel in panels.items()
    )
    valid_samples = series.filter_valid_samples(
        samples, *sorted({panel.metric for panel in panels.values()})
    )
    return valid_samples.select(
        "label_text", "ts", "value", F.inline(F.array(*matches))
    ).dropna(subset="panel_no")


def _panel_lookup(
    panels: Mapping[int, Panel], getter: Callable[[Panel], Column | str | float]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("panel_no") == panel_no, getter(p))
            for panel_no, p in panels.items()
        )
    )


def _rates(
    samples: DataFrame, panels: Mapping[int, Panel], grid: series.TimeGrid
) -> DataFrame:
    return series.compute_rates(
        _select_panel_samples(samples, panels), grid, _KEYS
    ).withColumnRenamed("rate", "value")


def _counts(last_points: DataFrame, panels: Mapping[int, Panel]) -> DataFrame:
    # Last points are sufficient: a series is present at its group's last step only if it ends there.
    label_pair = F.concat(
        _panel_lookup(panels, lambda panel: f"{panel.count_by}="), "legend"
    )
    return (
        last_points.groupBy("panel_no", "legend", "step")
        .count()
        .groupBy("panel_no", "legend")
        .agg(
            F.max("step").alias("step"),
            F.max_by("count", "step").cast("double").alias("value"),
        )
        .withColumn(
            "label_text", F.when(F.col("legend") != "", label_pair).otherwise("")
        )
    )


def _levels_and_counts(
    samples: DataFrame, panels: Mapping[int, Panel], grid: series.TimeGrid
) -> DataFrame:
    def filter_panels(mode: PanelMode) -> dict[int, Panel]:
        return {
            panel_no: panel for panel_no, panel in panels.items() if panel.shows is mode
        }

    points = series.resample(_select_panel_samples(samples, panels), grid, _KEYS)
    points = points.where(
        F.col("is_last") | F.col("panel_no").isin([*filter_panels(PanelMode.GRAPH)])
    )
    if not (count_panels := filter_panels(PanelMode.COUNT)):
        return points
    # Block predicate pushdown on `counted` so that both branches reuse one scan and its shuffles.
    points = with_columns_evaluated_once(
        points, counted=F.col("panel_no").isin([*count_panels])
    )
    return union_by_name(
        points.where(~F.col("counted")), _counts(points.where("counted"), count_panels)
    )


def evaluate(
    samples: DataFrame, panels: Sequence[Panel], grid: series.TimeGrid
) -> DataFrame:
    """Return all panels' data points: panel, metric, label_text, step_ts, legend, value, band and status."""
    panels_by_no = dict(enumerate(panels))
    evaluators = (
        (_levels_and_counts, {PanelMode.GRAPH, PanelMode.STAT, PanelMode.COUNT}),
        (_rates, {PanelMode.RATE}),
    )
    results = [
        evaluator(samples, selected, grid).select(*_KEYS, "step", "value")
        for evaluator, modes in evaluators
        if (
            selected := {
                panel_no: panel
                for panel_no, panel in panels_by_no.items()
                if panel.shows in modes
            }
        )
    ]
    scaled = union_by_name(*results).withColumn(
        "value", F.col("value") * _panel_lookup(panels_by_no, lambda p: p.scale)
    )
    return scaled.select(
        _panel_lookup(panels_by_no, lambda panel: panel.name).alias("panel"),
        _panel_lookup(panels_by_no, lambda panel: panel.metric).alias("metric"),
        "label_text",
        grid.step_ts(),
        "legend",
        "value",
        _panel_lookup(panels_by_no, Panel.band).alias("band"),
        _panel_lookup(panels_by_no, Panel.status).alias("status"),
    )
