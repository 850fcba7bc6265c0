"""Service metrics: series operators, dashboards and health reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch import dashboards
from cinderwatch.batch import metrics as jobs
from cinderwatch.functions import clock, labels
from cinderwatch.operators import panels, relabel, series, service_health, sketches
from cinderwatch.operators.history import DETECTION_METRIC
from cinderwatch.operators.rows import spread
from cinderwatch.operators.series import SERIES_KEYS, TimeGrid
from cinderwatch.sources.catalog import load
from cinderwatch.workspace import new_unique_path


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")


def _prepare_series(samples: DataFrame) -> DataFrame:
    return series.filter_valid_samples(spread(samples, "metric", "ts"))


def _load_broker_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "broker_attributes"), "raw_name", "ts")


def _load_samples_with_full_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TimeGrid]:
    samples = _load_samples(spark, data_dir)
    return samples, TimeGrid(series.get_max_timestamp(samples))


def _evaluate_last_hour(
    spark: SparkSession, data_dir: str, *selected_panels: panels.Panel
) -> DataFrame:
    samples = _load_samples(spark, data_dir)
    return panels.evaluate(
        samples, selected_panels, TimeGrid.trailing(series.get_max_timestamp(samples))
    )


def _refresh_and_read_dashboard(
    spark: SparkSession, data_dir: str, dashboard: Sequence[panels.Panel]
) -> DataFrame:
    return jobs.refresh_dashboard(
        _load_samples(spark, data_dir), dashboard, new_unique_path(spark, "dashboard")
    ).read(spark)


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select failed-inference counter samples by metric name and label."""
    is_failed_inference = labels.matches(
        service_health.INFERENCE_REQUESTS, {"status": "error"}
    )
    return series.deduplicate_samples(
        series.filter_valid_samples(
            _load_samples(spark, data_dir).where(is_failed_inference)
        )
    )


def metric_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples from the last hour plus the lookback window."""
    samples = _load_samples(spark, data_dir)
    grid = TimeGrid.trailing(series.get_max_timestamp(samples))
    return series.deduplicate_samples(_prepare_series(samples.where(grid.may_use())))


def metric_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the full history of each series onto a common 15-second grid."""
    samples, grid = _load_samples_with_full_grid(spark, data_dir)
    points = series.resample(_prepare_series(samples), grid)
    return points.select(
        *SERIES_KEYS, grid.step_ts(), F.col("ts").alias("sample_ts"), "value"
    )


def metric_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series with its threshold band and staleness flag."""
    samples, grid = _load_samples_with_full_grid(spark, data_dir)
    is_stale = F.col("ts") <= clock.timestamp_literal(grid.end) - clock.duration(
        grid.lookback_seconds
    )
    latest_values = series.get_latest_values(series.filter_valid_samples(samples))
    return latest_values.withColumns(
        {"band": labels.RED_FROM_80.of("value"), "is_stale": is_stale}
    )


def metric_count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scrape targets per job at each time step."""
    samples, grid = _load_samples_with_full_grid(spark, data_dir)
    return series.count_series_by(
        series.filter_valid_samples(samples, service_health.UP), grid, "job"
    )


def detections_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fire-detection series per location and time step, and assign threshold bands."""
    samples, grid = _load_samples_with_full_grid(spark, data_dir)
    counts = series.count_series_by(
        series.filter_valid_samples(samples, DETECTION_METRIC), grid, "location"
    )
    return counts.withColumn("band", labels.DETECTION_BANDS.of("series_count"))


def metric_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commits and rollbacks per second over trailing five-minute windows."""
    samples, grid = _load_samples_with_full_grid(spark, data_dir)
    counters = series.filter_valid_samples(
        samples, service_health.COMMITS, service_health.ROLLBACKS
    )
    return series.compute_rates(counters, grid).select(
        *SERIES_KEYS, grid.step_ts(), "samples", "rate"
    )


def metric_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPU utilisation over the last hour as a percentage."""
    return _evaluate_last_hour(spark, data_dir, dashboards.GPU_PERCENT).select(
        "label_text", "step_ts", "value"
    )


def metric_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a threshold band to each queue size and database connection sample."""
    monitored_metrics = (
        service_health.INFERENCE_QUEUE,
        service_health.DATABASE_CONNECTIONS,
    )
    points = series.deduplicate_samples(
        series.filter_valid_samples(_load_samples(spark, data_dir), *monitored_metrics)
    )
    return points.withColumn("band", labels.RED_FROM_80.of("value"))


def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status within the last hour for each instance of the five services."""
    points = _evaluate_last_hour(spark, data_dir, dashboards.SERVICE_STATUS)
    return points.select(
        F.col("legend").alias("service"), "label_text", "step_ts", "band", "status"
    )


def metric_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the last hour's inserted, updated and deleted row counts into one chart."""
    points = _evaluate_last_hour(spark, data_dir, *dashboards.ROW_OPERATIONS)
    return points.select("legend", "label_text", "step_ts", "value")


def metric_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel raw broker attributes as named metric series."""
    samples = relabel.attributes_to_samples(_load_broker_attributes(spark, data_dir))
    return samples.select(
        "metric", labels.label_text().alias("label_text"), "ts", "value"
    )


def broker_metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw broker attributes to a metrics table and read it back."""
    path = new_unique_path(spark, "broker-metrics")
    exported_metrics = jobs.export_broker_metrics(
        _load_broker_attributes(spark, data_dir), path
    ).read(spark)
    type_label, name_label = (
        F.col("labels")[key].alias(f"{key}_label") for key in ("type", "name")
    )
    return exported_metrics.select(
        "labels.instance", "ts", "metric", type_label, name_label, "value"
    )


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all series to a table of five-minute aggregates and read it back."""
    samples = spread(_load_samples(spark, data_dir), "metric", "ts")
    summary_table = jobs.write_downsampled_metrics(
        samples, new_unique_path(spark, "metric-summaries")
    )
    return summary_table.read(spark).drop("sample_date")


def dashboard_system_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview dashboard: service status, throughput, inference requests, partitions and model loads."""
    return _refresh_and_read_dashboard(
        spark, data_dir, dashboards.SYSTEM_OVERVIEW
    ).drop("panel")


def dashboard_stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stream processor dashboard: records per second, CPU load and heap usage."""
    points = _refresh_and_read_dashboard(spark, data_dir, dashboards.STREAM_PROCESSOR)
    return points.select(*SERIES_KEYS, "step_ts", "panel", "legend", "value")


def dashboard_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the broker dashboard: topic traffic, controller and partition counts, CPU and memory."""
    return _refresh_and_read_dashboard(spark, data_dir, dashboards.BROKER).drop(
        "panel", "status"
    )


def dashboard_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the database dashboard: connections, row operations, transaction rates, size and detections by location."""
    return _refresh_and_read_dashboard(spark, data_dir, dashboards.DATABASE).drop(
        "panel", "legend", "status"
    )


def dashboard_model_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model server dashboard: requests, latency, loads, successes, errors, queue size and GPU usage."""
    return _refresh_and_read_dashboard(spark, data_dir, dashboards.MODEL_SERVER).drop(
        "metric", "status"
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary dashboard: job uptime, topic partitions, inference requests and model loads."""
    return _refresh_and_read_dashboard(spark, data_dir, dashboards.SUMMARY).drop(
        "panel", "band", "status"
    )


def metric_sustained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when queue size or database connections stayed at or above the red threshold."""
    return service_health.sustained_breaches(_load_samples(spark, data_dir))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted availability and outage statistics for each scrape target."""
    return service_health.availability(_load_samples(spark, data_dir))


def inference_error_and_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate and mean latency per model and five-minute bucket."""
    return service_health.inference_quality(_load_samples(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offset lag per consumer group and topic at one-minute intervals."""
    samples = _load_samples(spark, data_dir)
    return service_health.consumer_lag(
        samples, TimeGrid(series.get_max_timestamp(samples), step_seconds=clock.MINUTE)
    )


def job_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming job restarts with a rolling one-hour restart count."""
    return service_health.job_restarts(_load_samples(spark, data_dir))


def database_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each database's hourly growth and forecast its size 24 hours ahead."""
    return service_health.growth_forecast(_load_samples(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate series cardinality by metric and label."""
    return sketches.estimate_series_cardinality(_load_samples(spark, data_dir))
