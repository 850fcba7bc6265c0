"""Jobs that write metric samples and tables derived from them. Each job returns the table it wrote."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.functions import clock
from cinderwatch.operators import history, panels, relabel, series
from cinderwatch.sources.published_table import PublishedTable


def refresh_dashboard(
    samples: DataFrame,
    dashboard: Sequence[panels.Panel],
    path: str,
    now: datetime | None = None,
    range_seconds: int = clock.HOUR,
    step_seconds: int = series.STEP_SECONDS,
) -> PublishedTable:
    """Overwrite `path` with panel data for the range ending at `now` (default: the latest sample timestamp)."""
    grid = series.TimeGrid.trailing(
        now or series.get_max_timestamp(samples), range_seconds, step_seconds
    )
    return PublishedTable(path).replace(panels.evaluate(samples, dashboard, grid))


def write_downsampled_metrics(
    samples: DataFrame, path: str, dates: Collection[date] = ()
) -> PublishedTable:
    """Write five-minute summaries partitioned by date. If `dates` is given, overwrite only those partitions."""
    if dates:
        start, end = (
            datetime.combine(day, time.min)
            for day in (min(dates), max(dates) + timedelta(days=1))
        )
        in_range = (F.col("ts") >= clock.timestamp_literal(start)) & (
            F.col("ts") < clock.timestamp_literal(end)
        )
        samples = samples.where(in_range & F.col("ts").cast("date").isin(*dates))
    summaries = series.downsample(series.filter_valid_samples(samples))
    return PublishedTable(path, "sample_date").replace(
        summaries.withColumn("sample_date", F.col("bucket_start").cast("date")),
        [day.isoformat() for day in dates] or None,
    )


def export_broker_metrics(
    attributes: DataFrame,
    path: str,
    allow_list: Sequence[str] = relabel.BROKER_ALLOW_LIST,
    rules: Sequence[relabel.RelabelRule] = relabel.BROKER_RULES,
) -> PublishedTable:
    """Write the brokers' raw attributes as metric samples."""
    return PublishedTable(path).replace(
        relabel.attributes_to_samples(attributes, allow_list, rules)
    )


def export_detection_counters(
    readings: DataFrame, devices: DataFrame, path: str, samples_path: str
) -> PublishedTable:
    """Write each device's running counters, and also export them as metric samples for dashboards."""
    counters = PublishedTable(path).replace(
        history.compute_running_counters(readings, devices)
    )
    PublishedTable(samples_path).replace(
        history.counters_to_samples(counters.read(readings.sparkSession))
    )
    return counters
