"""Catalog of a deployment's tables, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinderwatch.sources import MESSAGE_SCHEMA
from cinderwatch.sources.keyed_log import KeyedLog
from cinderwatch.sources.parquet_log import ParquetLog
from cinderwatch.sources.published_table import PublishedTable

SCHEMAS = {
    "sensor_readings": (
        "reading_id bigint, device_id string, ts timestamp_ntz, "
        "temperature double, humidity double, smoke double"
    ),
    "sensor_messages": MESSAGE_SCHEMA,
    "device_uploads": "upload_id bigint, device_no bigint, taken_at timestamp_ntz, body string",
    "devices": "device_id string, location string, x_m double, y_m double, hardware string",
    "model_replies": (
        "reply_id bigint, message_id bigint, endpoint string, replied_at timestamp_ntz, "
        "status int, latency_ms int, body string"
    ),
    "reading_verdicts": "reading_id bigint, is_fire boolean",
    "incident_reports": (
        "incident_id bigint, location string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "kind string, remark string"
    ),
    "camera_frames": (
        "frame_id bigint, camera_id string, location string, captured_at timestamp_ntz, content binary"
    ),
    "detector_replies": "frame_id bigint, status int, body string",
    "detection_classes": "class_key string, class_name string",
    "metric_samples": "metric string, labels map<string,string>, ts timestamp_ntz, value double",
    "broker_attributes": "instance string, ts timestamp_ntz, raw_name string, value double",
}

# Ingestion also stores each reading's arrival time. The column is null for imported historical data.
STORED_READINGS_SCHEMA = f"{SCHEMAS['sensor_readings']}, received_at timestamp_ntz"


def table(data_dir: str, name: str) -> ParquetLog:
    """Return the named table with its declared schema, for batch or streaming reads."""
    return ParquetLog(f"{data_dir.rstrip('/')}/{name}.parquet", SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the current rows of the `PublishedTable`, `KeyedLog` or plain Parquet data at `path`."""
    for candidate in (PublishedTable(path), KeyedLog(path)):
        if candidate.exists(spark):
            return candidate.read(spark).select(
                StructType.fromDDL(schema).names if schema else "*"
            )
    return ParquetLog(path, schema).read(spark)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table(data_dir, name).path, SCHEMAS[name])
