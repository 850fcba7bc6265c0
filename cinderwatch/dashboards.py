"""Standard dashboard definitions, using the metric names exposed by each service's exporter."""

from __future__ import annotations

from cinderwatch.functions.labels import DETECTION_BANDS, RED_FROM_80, ThresholdBands
from cinderwatch.operators.history import DETECTION_METRIC
from cinderwatch.operators.panels import Panel, PanelMode
from cinderwatch.operators.service_health import (
    COMMITS,
    DATABASE_CONNECTIONS,
    DATABASE_SIZE,
    INFERENCE_LATENCY,
    INFERENCE_QUEUE,
    INFERENCE_REQUESTS,
    JOB_UPTIME,
    ROLLBACKS,
    UP,
)

RECORDS_PER_SECOND = "flink_taskmanager_job_task_numRecordsInPerSecond"
TOPIC_PARTITIONS = "kafka_topic_partitions"
MODEL_LOADS = "ts_model_load_count"

SERVICES = ("flink-jobmanager", "flink-taskmanager", "kafka", "torchserve", "postgres")
READINGS_DATABASE = {"datname": "sensordata"}


def _stat_panel(
    name: str,
    metric: str,
    legend: str | None = None,
    bands: ThresholdBands = RED_FROM_80,
    **kwargs,
) -> Panel:
    return Panel(name, metric, legend, PanelMode.STAT, bands=bands, **kwargs)


SERVICE_STATUS = _stat_panel(
    "services",
    UP,
    "{{job}}",
    ThresholdBands({"green": 1}, "red"),
    where={"job": SERVICES},
    statuses={1: "running"},
)

ROW_OPERATIONS = tuple(
    Panel(
        "rows", f"pg_stat_database_tup_{operation}", operation, where=READINGS_DATABASE
    )
    for operation in ("inserted", "updated", "deleted")
)

GPU_PERCENT = Panel("gpu", "ts_gpu_utilization", "GPU {{gpu_id}}", scale=100)

SYSTEM_OVERVIEW = (
    SERVICE_STATUS,
    Panel("throughput", RECORDS_PER_SECOND, "throughput"),
    Panel("requests", INFERENCE_REQUESTS, "model:{{model}}"),
    Panel("partitions", TOPIC_PARTITIONS, "{{topic}}"),
    _stat_panel("loads", MODEL_LOADS),
)

STREAM_PROCESSOR = (
    Panel("throughput", RECORDS_PER_SECOND, "{{job_name}}"),
    Panel("cpu", "flink_jobmanager_Status_JVM_CPU_Load", "load"),
    Panel("memory", "flink_jobmanager_Status_JVM_Memory_Heap_Used", "used"),
    Panel("memory", "flink_jobmanager_Status_JVM_Memory_Heap_Max", "max"),
)

BROKER = (
    Panel(
        "messages_in",
        "kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate",
        "{{topic}}",
    ),
    Panel(
        "bytes_out",
        "kafka_server_brokertopicmetrics_bytesoutpersec_oneminuterate",
        "{{topic}}",
    ),
    _stat_panel(
        "controllers",
        "kafka_controller_kafkacontroller_activecontrollercount_value",
        "controllers",
    ),
    _stat_panel(
        "partitions", "kafka_server_replicamanager_partitioncount_value", "partitions"
    ),
    _stat_panel(
        "replication",
        "kafka_server_replicamanager_underreplicatedpartitions_value",
        "under-replicated",
    ),
    Panel("cpu", "java_lang_operatingsystem_processcpuload", "cpu"),
    Panel("memory", "java_lang_operatingsystem_freephysicalmemorysize", "free"),
    Panel("memory", "java_lang_operatingsystem_totalphysicalmemorysize", "total"),
)

DATABASE = (
    _stat_panel(
        "connections", DATABASE_CONNECTIONS, "connections", where=READINGS_DATABASE
    ),
    *ROW_OPERATIONS,
    Panel(
        "detections",
        DETECTION_METRIC,
        shows=PanelMode.COUNT,
        count_by="location",
        bands=DETECTION_BANDS,
    ),
    Panel("transactions", COMMITS, "commits", PanelMode.RATE, READINGS_DATABASE),
    Panel("transactions", ROLLBACKS, "rollbacks", PanelMode.RATE, READINGS_DATABASE),
    Panel("size", DATABASE_SIZE, "size", where=READINGS_DATABASE),
)

MODEL_SERVER = (
    Panel("requests", INFERENCE_REQUESTS, "{{model}}"),
    Panel("latency_us", INFERENCE_LATENCY, "{{model}}"),
    _stat_panel("loads", MODEL_LOADS, "{{model}}"),
    _stat_panel(
        "successes", INFERENCE_REQUESTS, "{{model}}", where={"status": "success"}
    ),
    _stat_panel(
        "errors",
        INFERENCE_REQUESTS,
        "{{model}}",
        ThresholdBands({"red": 1}),
        where={"status": "error"},
    ),
    Panel("queue", INFERENCE_QUEUE, "{{model}}"),
    GPU_PERCENT,
)

SUMMARY = (
    Panel("uptime", JOB_UPTIME, "Job: {{job}}"),
    Panel("partitions", TOPIC_PARTITIONS, "Topic: {{topic}}"),
    Panel("requests", INFERENCE_REQUESTS, "Model: {{model_name}}"),
    Panel("loads", MODEL_LOADS, "Model: {{model_name}}"),
)

DASHBOARDS_BY_NAME = {
    "system_overview": SYSTEM_OVERVIEW,
    "stream_processor": STREAM_PROCESSOR,
    "broker": BROKER,
    "database": DATABASE,
    "model_server": MODEL_SERVER,
    "summary": SUMMARY,
}
