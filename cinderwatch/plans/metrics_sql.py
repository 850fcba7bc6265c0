"""DuckDB SQL equivalents of the queries in `metrics`."""

from cinderwatch.plans.common_sql import seconds

_LATEST_SAMPLE_TS = "(SELECT max(ts) FROM metric_samples)"


def _label(key: str) -> str:
    return f"coalesce(labels['{key}'], '')"


def _threshold_band(threshold: int) -> str:
    return f"if(value >= {threshold}, 'red', 'green')"


def _detection_band(count_expr: str) -> str:
    return f"['green', 'yellow', 'orange', 'red'][least({count_expr}::BIGINT // 10, 3) + 1]"


# Shared CTEs: `points` deduplicates by series and timestamp and adds the previous sample; `counting`
# expands each point to every step whose lookback window contains it; `levels` and `rates` aggregate
# per step; `graphs` holds the last hour of `levels`; `stats` keeps the latest `graphs` row per series.
_SERIES = f"""
texts AS (
    SELECT *, coalesce(array_to_string(list_transform(
        list_sort(list_filter(map_entries(labels), lambda e: e.value <> '')),
        lambda e: e.key || '=' || e.value), ','), '') AS label_text
    FROM metric_samples WHERE isfinite(value)),
points AS (
    SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value,
        if(value < previous_value, value, value - previous_value) AS increase
    FROM (SELECT metric, label_text, ts, max(value) AS value, any_value(labels) AS labels FROM texts GROUP BY ALL)
    WINDOW w AS (PARTITION BY metric, label_text ORDER BY ts)),
counting AS (
    FROM (SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + INTERVAL 15 SECOND * unnest(range(21)) AS step_ts
        FROM points)
    WHERE ts <= step_ts AND ts > step_ts - INTERVAL 5 MINUTE AND step_ts <= {_LATEST_SAMPLE_TS}),
levels AS (
    SELECT metric, label_text, step_ts, max(ts) AS sample_ts, arg_max(value, ts) AS value,
        any_value(labels) AS labels
    FROM counting GROUP BY ALL),
rates AS (
    SELECT metric, label_text, step_ts, count(*) AS samples, any_value(labels) AS labels,
        sum(increase) FILTER (previous_ts > step_ts - INTERVAL 5 MINUTE)
            / {seconds("min(ts)", "max(ts)")} AS rate
    FROM counting WHERE metric IN ('pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback')
    GROUP BY metric, label_text, step_ts),
graphs AS (FROM levels WHERE step_ts >= {_LATEST_SAMPLE_TS} - INTERVAL 1 HOUR),
stats AS (FROM graphs QUALIFY step_ts = max(step_ts) OVER (PARTITION BY metric, label_text))"""

_IS_MONITORED_METRIC = "metric IN ('ts_queue_size', 'pg_stat_database_numbackends')"

_IS_SERVICE = f"""metric = 'up'
    AND {_label("job")} IN ('flink-jobmanager', 'flink-taskmanager', 'kafka', 'torchserve', 'postgres')"""

METRIC_SELECT = f"""
WITH {_SERIES}
SELECT metric, label_text, ts, value FROM points
WHERE metric = 'ts_inference_requests_total' AND {_label("status")} = 'error'
"""

METRIC_TIME_RANGE = f"""
WITH {_SERIES} SELECT metric, label_text, ts, value FROM points WHERE ts > {_LATEST_SAMPLE_TS} - INTERVAL 65 MINUTE
"""

METRIC_RESAMPLE = f"WITH {_SERIES} SELECT * EXCLUDE (labels) FROM levels"

METRIC_LAST_VALUE = f"""
WITH {_SERIES}
SELECT metric, label_text, ts, value, {_threshold_band(80)} AS band, ts <= {_LATEST_SAMPLE_TS} - INTERVAL 5 MINUTE AS is_stale
FROM points QUALIFY ts = max(ts) OVER (PARTITION BY metric, label_text)
"""

METRIC_COUNT_BY = f"""
WITH {_SERIES}
SELECT {_label("job")} AS job, step_ts, count(*) AS series_count FROM levels WHERE metric = 'up' GROUP BY ALL
"""

DETECTIONS_BY_LOCATION = f"""
WITH {_SERIES}
SELECT {_label("location")} AS location, step_ts, count(*) AS series_count,
    {_detection_band("count(*)")} AS band
FROM levels WHERE metric = 'sensordata_fire_detection_count' GROUP BY location, step_ts
"""

METRIC_RATE = f"WITH {_SERIES} SELECT * EXCLUDE (labels) FROM rates"

METRIC_SCALE = f"""
WITH {_SERIES} SELECT label_text, step_ts, value * 100 AS value FROM graphs WHERE metric = 'ts_gpu_utilization'
"""

METRIC_BANDS = f"""
WITH {_SERIES} SELECT metric, label_text, ts, value, {_threshold_band(80)} AS band FROM points WHERE {_IS_MONITORED_METRIC}
"""

SERVICE_STATUS = f"""
WITH {_SERIES}
SELECT {_label("job")} AS service, label_text, step_ts, if(value >= 1, 'green', 'red') AS band,
    CASE WHEN value = 1 THEN 'running' END AS status
FROM stats WHERE {_IS_SERVICE}
"""

METRIC_OVERLAY = f"""
WITH {_SERIES}
SELECT regexp_extract(metric, '^pg_stat_database_tup_(inserted|updated|deleted)$', 1) AS legend,
    label_text, step_ts, value
FROM graphs WHERE legend <> '' AND {_label("datname")} = 'sensordata'
"""

BROKER_METRIC_EXPORT = r"""
WITH matched AS (
    SELECT *,
        regexp_extract(raw_name, '^kafka\.(server|controller|network|log)<type=(.+), name=(.+)><>([a-z-]+)',
            ['area', 'type', 'name', 'attribute']) AS named,
        regexp_extract(raw_name, '^kafka\.(server|controller|network|log)<type=(.+)><>([a-z-]+)',
            ['area', 'type', 'attribute']) AS typed,
        regexp_extract(raw_name, '^java\.lang<type=OperatingSystem><>(\w+)', 1) AS system
    FROM broker_attributes WHERE value IS NOT NULL)
SELECT instance, ts,
    regexp_replace(lower(CASE WHEN named.area <> '' THEN 'kafka_' || named.area || '_' || named.attribute
        WHEN typed.area <> '' THEN 'kafka_' || typed.area || '_' || typed.attribute
        WHEN system <> '' THEN 'java_lang_operatingsystem_' || system
        WHEN starts_with(raw_name, 'java.lang<type=Runtime><>Uptime') THEN 'java_lang_runtime_uptime' END),
        '[-_]+', '_', 'g') AS metric,
    coalesce(nullif(named.type, ''), nullif(typed.type, '')) AS type_label,
    nullif(named.name, '') AS name_label, value
FROM matched WHERE metric IS NOT NULL
"""

METRIC_RELABEL = f"""
SELECT metric,
    concat_ws(',', 'instance=' || nullif(instance, ''), 'name=' || name_label, 'type=' || type_label) AS label_text,
    ts, value
FROM ({BROKER_METRIC_EXPORT})
"""

METRIC_DOWNSAMPLE = f"""
WITH {_SERIES}
SELECT metric, label_text, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start, count(*) AS samples,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS end_value
FROM points GROUP BY ALL
"""

DASHBOARD_SYSTEM_OVERVIEW = f"""
WITH {_SERIES}
SELECT metric, label_text, step_ts,
    CASE metric WHEN 'flink_taskmanager_job_task_numRecordsInPerSecond' THEN 'throughput'
        WHEN 'ts_inference_requests_total' THEN 'model:' || {_label("model")}
        WHEN 'kafka_topic_partitions' THEN {_label("topic")} END AS legend,
    value, NULL AS band, NULL AS status
FROM graphs WHERE legend IS NOT NULL
UNION ALL
SELECT metric, label_text, step_ts, label_text, value, {_threshold_band(80)}, NULL
FROM stats WHERE metric = 'ts_model_load_count'
UNION ALL
SELECT metric, label_text, step_ts, {_label("job")}, value, if(value >= 1, 'green', 'red'),
    CASE WHEN value = 1 THEN 'running' END
FROM stats WHERE {_IS_SERVICE}
"""

DASHBOARD_STREAM_PROCESSOR = f"""
WITH {_SERIES}
SELECT metric, label_text, step_ts, panel, coalesce(fixed_legend, {_label("job_name")}) AS legend, value
FROM graphs JOIN (VALUES
    ('flink_taskmanager_job_task_numRecordsInPerSecond', 'throughput', NULL),
    ('flink_jobmanager_Status_JVM_CPU_Load', 'cpu', 'load'),
    ('flink_jobmanager_Status_JVM_Memory_Heap_Used', 'memory', 'used'),
    ('flink_jobmanager_Status_JVM_Memory_Heap_Max', 'memory', 'max')
) panels (metric, panel, fixed_legend) USING (metric)
"""

DASHBOARD_BROKER = f"""
WITH {_SERIES}
SELECT metric, label_text, step_ts,
    CASE metric WHEN 'kafka_server_brokertopicmetrics_messagesinpersec_oneminuterate' THEN {_label("topic")}
        WHEN 'kafka_server_brokertopicmetrics_bytesoutpersec_oneminuterate' THEN {_label("topic")}
        WHEN 'java_lang_operatingsystem_processcpuload' THEN 'cpu'
        WHEN 'java_lang_operatingsystem_freephysicalmemorysize' THEN 'free'
        WHEN 'java_lang_operatingsystem_totalphysicalmemorysize' THEN 'total' END AS legend,
    value, NULL AS band
FROM graphs WHERE legend IS NOT NULL
UNION ALL
SELECT metric, label_text, step_ts,
    CASE metric WHEN 'kafka_controller_kafkacontroller_activecontrollercount_value' THEN 'controllers'
        WHEN 'kafka_server_replicamanager_partitioncount_value' THEN 'partitions'
        WHEN 'kafka_server_replicamanager_underreplicatedpartitions_value' THEN 'under-replicated' END AS legend,
    value, {_threshold_band(80)}
FROM stats WHERE legend IS NOT NULL
"""

DASHBOARD_DATABASE = f"""
WITH {_SERIES},
locations AS (
    SELECT metric, coalesce('location=' || nullif({_label("location")}, ''), '') AS pair, step_ts, count(*) AS n
    FROM graphs WHERE metric = 'sensordata_fire_detection_count' GROUP BY ALL)
SELECT metric, label_text, step_ts, value, NULL AS band FROM graphs
WHERE {_label("datname")} = 'sensordata' AND metric IN ('pg_stat_database_tup_inserted',
    'pg_stat_database_tup_updated', 'pg_stat_database_tup_deleted', 'pg_database_size_bytes')
UNION ALL
SELECT metric, label_text, step_ts, rate, NULL FROM rates
WHERE {_label("datname")} = 'sensordata' AND step_ts >= {_LATEST_SAMPLE_TS} - INTERVAL 1 HOUR
UNION ALL
SELECT metric, label_text, step_ts, value, {_threshold_band(80)} FROM stats
WHERE {_label("datname")} = 'sensordata' AND metric = 'pg_stat_database_numbackends'
UNION ALL
SELECT metric, pair, step_ts, n, {_detection_band("n")} FROM locations
QUALIFY step_ts = max(step_ts) OVER (PARTITION BY pair)
"""

DASHBOARD_MODEL_SERVER = f"""
WITH {_SERIES}
SELECT CASE metric WHEN 'ts_inference_requests_total' THEN 'requests' WHEN 'ts_queue_size' THEN 'queue'
        WHEN 'ts_inference_latency_microseconds' THEN 'latency_us' END AS panel,
    label_text, step_ts, {_label("model")} AS legend, value, NULL AS band
FROM graphs WHERE panel IS NOT NULL
UNION ALL
SELECT 'gpu', label_text, step_ts, 'GPU ' || {_label("gpu_id")}, value * 100, NULL
FROM graphs WHERE metric = 'ts_gpu_utilization'
UNION ALL
SELECT CASE WHEN metric = 'ts_model_load_count' THEN 'loads' WHEN metric = 'ts_inference_requests_total'
        THEN CASE {_label("status")} WHEN 'success' THEN 'successes' WHEN 'error' THEN 'errors' END END AS panel,
    label_text, step_ts, {_label("model")}, value, if(panel = 'errors', {_threshold_band(1)}, {_threshold_band(80)})
FROM stats WHERE panel IS NOT NULL
"""

DASHBOARD_SUMMARY = f"""
WITH {_SERIES}
SELECT metric, label_text, step_ts,
    CASE WHEN metric = 'flink_jobmanager_job_uptime' THEN 'Job: ' || {_label("job")}
        WHEN metric = 'kafka_topic_partitions' THEN 'Topic: ' || {_label("topic")}
        WHEN metric IN ('ts_inference_requests_total', 'ts_model_load_count')
        THEN 'Model: ' || {_label("model_name")} END AS legend,
    value
FROM graphs WHERE legend IS NOT NULL
"""

METRIC_SUSTAINED_BREACHES = f"""
WITH {_SERIES},
breaching AS (
    SELECT *, max(ts) FILTER (coalesce(previous_value < 80 OR ts >= previous_ts + INTERVAL 5 MINUTE, true))
        OVER (PARTITION BY metric, label_text ORDER BY ts) AS started_at
    FROM points WHERE {_IS_MONITORED_METRIC} AND value >= 80)
SELECT metric, label_text, started_at, min(ts) FILTER (ts >= started_at + INTERVAL 60 SECOND) AS fired_at,
    max(ts) AS ended_at, count(*) AS samples, max(value) AS peak_value
FROM breaching GROUP BY metric, label_text, started_at HAVING fired_at IS NOT NULL
"""

SERVICE_AVAILABILITY = f"""
WITH {_SERIES},
covered AS (
    SELECT label_text, ts, value >= 1 AS up, count(*) FILTER (value >= 1) OVER w AS ups_so_far,
        least(coalesce({seconds("ts", "lead(ts) OVER w")}, 0), 300) AS length
    FROM points WHERE metric = 'up' WINDOW w AS (PARTITION BY label_text ORDER BY ts)),
runs AS (SELECT label_text, up, ups_so_far, sum(length) AS length, max(ts) AS ts FROM covered GROUP BY ALL)
SELECT label_text, sum(if(up, length, 0)) AS up_seconds, sum(if(up, 0, length)) AS down_seconds,
    up_seconds / nullif(sum(length), 0) AS availability, count(*) FILTER (NOT up) AS outages,
    max(if(up, 0, length)) AS longest_outage_seconds, arg_max(up, ts) AS is_up
FROM runs GROUP BY label_text
"""

INFERENCE_ERROR_AND_LATENCY = f"""
WITH {_SERIES}
SELECT {_label("model")} AS model, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket_start,
    sum(if(metric = 'ts_inference_requests_total', increase, 0)) AS requests,
    sum(if(metric = 'ts_inference_requests_total' AND {_label("status")} = 'error', increase, 0)) AS errors,
    sum(if(metric = 'ts_inference_latency_microseconds', increase, 0)) AS latency_us,
    errors / nullif(requests, 0) AS error_share, latency_us / nullif(requests, 0) / 1000 AS mean_latency_ms
FROM points
WHERE metric IN ('ts_inference_requests_total', 'ts_inference_latency_microseconds') AND increase IS NOT NULL
GROUP BY model, bucket_start
"""

CONSUMER_LAG = f"""
WITH {_SERIES},
offsets AS (
    SELECT metric, {_label("instance")} AS instance, {_label("topic")} AS topic, {_label("partition")} AS part,
        CASE metric WHEN 'kafka_consumergroup_current_offset' THEN {_label("consumergroup")}
            WHEN 'kafka_topic_partition_current_offset' THEN 'any' END AS consumer_group,
        step_ts, last(value ORDER BY ts, value) AS value
    FROM counting WHERE second(step_ts) = 0 AND '' NOT IN (instance, topic, part, consumer_group) GROUP BY ALL)
SELECT instance, g.consumer_group, topic, step_ts, count(*) AS partition_count,
    sum(greatest(t.value - g.value, 0)) AS total_lag, max(greatest(t.value - g.value, 0)) AS max_lag
FROM offsets g JOIN offsets t USING (instance, topic, part, step_ts)
WHERE g.metric = 'kafka_consumergroup_current_offset' AND t.metric = 'kafka_topic_partition_current_offset'
GROUP BY ALL
"""

JOB_RESTARTS = f"""
WITH {_SERIES}
SELECT label_text, ts AS seen_at, previous_ts AS previous_seen_at, previous_value AS uptime_before,
    count(*) OVER (PARTITION BY label_text ORDER BY epoch_us(ts)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS restarts_last_hour
FROM points WHERE metric = 'flink_jobmanager_job_uptime' AND value < previous_value
"""

DATABASE_GROWTH_FORECAST = f"""
WITH {_SERIES},
timed AS (
    SELECT *, {seconds("max(ts) OVER (PARTITION BY label_text)", "ts")} / 3600 AS hours
    FROM points WHERE metric = 'pg_database_size_bytes')
SELECT label_text, count(*) AS samples, max(ts) AS last_ts, arg_max(value, ts) AS last_bytes,
    regr_slope(value, hours) AS bytes_per_hour,
    regr_intercept(value, hours) + 24 * regr_slope(value, hours) AS projected_bytes
FROM timed GROUP BY label_text HAVING count(*) >= 2
"""
