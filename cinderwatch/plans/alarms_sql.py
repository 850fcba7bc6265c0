"""DuckDB SQL reference implementations of the `alarms` queries."""

from cinderwatch.plans.common_sql import (
    ABNORMAL_PREDICATE,
    FINITE_PREDICATE,
    PLAUSIBLE_PREDICATE,
    RISK_PREDICATE,
    seconds,
)

RISK_EPISODES = f"""
WITH numbered AS (
    SELECT *, {RISK_PREDICATE} AS risk, count(*) FILTER (NOT {RISK_PREDICATE}) OVER w AS calm_before, lead(ts) OVER w AS next_ts
    FROM sensor_readings WHERE {FINITE_PREDICATE} WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id))
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, device_id, min(ts) AS started_at,
    max(ts) AS last_risk_at, last(next_ts ORDER BY ts, reading_id) AS cleared_at, count(*) AS readings,
    max(temperature) AS peak_temperature, max(smoke) AS peak_smoke
FROM numbered WHERE risk GROUP BY device_id, calm_before
"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE risks AS MATERIALIZED (
    SELECT reading_id, device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS n,
        1 + count(*) OVER (PARTITION BY device_id ORDER BY epoch_us(ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 599999999 FOLLOWING) AS next_n
    FROM sensor_readings WHERE {RISK_PREDICATE}),
chain AS (
    SELECT * FROM risks WHERE n = 1
    UNION ALL
    SELECT r.* FROM chain c JOIN risks r ON r.device_id = c.device_id AND r.n = c.next_n)
SELECT reading_id, device_id, ts, next_n - n - 1 AS suppressed FROM chain
"""

TEMPERATURE_RATE_OF_RISE = f"""
WITH based AS (
    SELECT *, max({{'ts': ts, 'id': reading_id, 'degrees': temperature}}) OVER (PARTITION BY device_id
        ORDER BY ts RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 60 SECOND PRECEDING) AS base
    FROM sensor_readings WHERE {PLAUSIBLE_PREDICATE})
SELECT reading_id, device_id, ts, base.id AS base_reading_id,
    (temperature - base.degrees) / ({seconds("base.ts", "ts")} / 60) AS rise_per_minute, {RISK_PREDICATE} AS already_risk
FROM based WHERE rise_per_minute >= 8
"""

ROLLING_SMOKE_ANOMALIES = """
SELECT reading_id, device_id, ts, smoke, count(*) OVER w AS history_readings, avg(smoke) OVER w AS history_mean,
    (smoke - avg(smoke) OVER w) / greatest(0.01, stddev_pop(smoke) OVER w) AS z_score
FROM sensor_readings WHERE smoke BETWEEN 0 AND 1
WINDOW w AS (PARTITION BY device_id ORDER BY ts
    RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_readings >= 12 AND z_score > 4
"""

# Defines `placed` (positioned devices), `near` (neighbour pairs, including self-pairs) and `risks` (their at-risk readings).
_PROXIMITY_CTES = f"""
placed AS (FROM devices WHERE location IS NOT NULL AND isfinite(x_m) AND isfinite(y_m)),
near AS MATERIALIZED (
    SELECT a.device_id, b.device_id AS other FROM placed a JOIN placed b USING (location)
    WHERE sqrt((a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2) <= 25),
risks AS MATERIALIZED (
    SELECT reading_id, device_id, location, ts FROM sensor_readings JOIN placed USING (device_id) WHERE {RISK_PREDICATE})"""

NEIGHBOUR_CORROBORATION = f"""
WITH {_PROXIMITY_CTES}
SELECT r.reading_id, r.device_id, r.location, r.ts, count(*) - 1 AS neighbours,
    count(*) FILTER (o.ts >= r.ts - INTERVAL 300 SECOND) - 1 AS agreeing_neighbours
FROM (SELECT *, ts + INTERVAL 300 SECOND AS latest FROM risks JOIN near USING (device_id)) r
ASOF LEFT JOIN risks o ON r.other = o.device_id AND r.latest >= o.ts
GROUP BY r.reading_id, r.device_id, r.location, r.ts
"""

# Linking a reading to each nearby device's latest preceding reading is enough; the rest connect transitively.
FIRE_SPREAD_CLUSTERS = f"""
WITH RECURSIVE {_PROXIMITY_CTES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY ts, reading_id) AS n FROM risks),
back AS MATERIALIZED (
    SELECT r.reading_id AS a, o.reading_id AS b
    FROM (FROM numbered JOIN near USING (device_id)) r
    ASOF JOIN numbered o ON r.other = o.device_id AND r.n > o.n WHERE o.ts >= r.ts - INTERVAL 300 SECOND),
links AS MATERIALIZED (SELECT a, b FROM back UNION ALL SELECT b, a FROM back),
clusters (reading_id, cluster_id) USING KEY (reading_id) AS (
    SELECT reading_id, reading_id FROM risks
    UNION ALL
    SELECT l.b, min(c.cluster_id) FROM clusters c JOIN links l ON l.a = c.reading_id
    JOIN recurring.clusters known ON known.reading_id = l.b
    WHERE c.cluster_id < known.cluster_id GROUP BY l.b)
SELECT cluster_id, location, first(device_id ORDER BY ts, reading_id) AS origin_device, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS readings, count(DISTINCT device_id) AS device_count
FROM risks JOIN clusters USING (reading_id) GROUP BY cluster_id, location
"""

WARNING_ZONE_HOPS = f"""
WITH RECURSIVE {_PROXIMITY_CTES},
reached (hour_start, device_id, hops, nearest_source) USING KEY (hour_start, device_id) AS (
    SELECT DISTINCT date_trunc('hour', ts), device_id, 0, device_id FROM risks
    UNION ALL
    SELECT r.hour_start, n.other, min(r.hops) + 1, min(r.nearest_source)
    FROM reached r JOIN near n ON n.device_id = r.device_id
    ANTI JOIN recurring.reached known ON known.hour_start = r.hour_start AND known.device_id = n.other
    GROUP BY r.hour_start, n.other)
SELECT hour_start, device_id, location, hops, nearest_source FROM reached JOIN placed USING (device_id)
"""

RULE_GATE_OVERLAP = f"""
WITH judged AS (
    SELECT device_id, ts::DATE AS reading_date, {ABNORMAL_PREDICATE} AS is_abnormal,
        ['none', 'dry_heat', 'smoke', 'both'][1
            + (temperature > 35 AND NOT isnan(temperature) AND humidity < 40)::INT
            + 2 * (smoke > 0.7 AND NOT isnan(smoke))::INT] AS risk_cause
    FROM sensor_readings)
SELECT reading_date, risk_cause, is_abnormal, count(*) AS readings, count(DISTINCT device_id) AS device_count,
    count(*) / sum(count(*)) OVER (PARTITION BY reading_date) AS share_of_date
FROM judged GROUP BY reading_date, risk_cause, is_abnormal
"""

THRESHOLD_SWEEP = """
WITH limits AS (
    SELECT *, unnest([3, 4, 5, 6, 7, 8, 9]) AS smoke_tenths
    FROM (SELECT *, unnest([30, 35, 40, 45, 50]) AS humidity_limit
        FROM (SELECT unnest([30, 35, 40, 45, 50, 60]) AS temperature_limit))),
trials AS (
    SELECT limits.*, is_fire,
        (temperature > temperature_limit AND NOT isnan(temperature) AND humidity < humidity_limit)
            OR (smoke > smoke_tenths / 10 AND NOT isnan(smoke)) AS alarm
    FROM limits
    LEFT JOIN (FROM sensor_readings JOIN reading_verdicts USING (reading_id) WHERE is_fire IS NOT NULL) ON true)
SELECT temperature_limit, humidity_limit, smoke_tenths,
    count(*) FILTER (alarm AND is_fire) AS true_alarms, count(*) FILTER (alarm AND NOT is_fire) AS false_alarms,
    count(*) FILTER (NOT alarm AND is_fire) AS missed, count(*) FILTER (NOT alarm AND NOT is_fire) AS true_quiet,
    true_alarms / nullif(true_alarms + false_alarms, 0) AS alarm_precision,
    true_alarms / nullif(true_alarms + missed, 0) AS fire_recall
FROM trials GROUP BY temperature_limit, humidity_limit, smoke_tenths
"""

_INCIDENT_RISK_CTES = f"""
fires AS (
    SELECT *, started_at - INTERVAL 5 MINUTE AS span_start,
        if(ended_at >= started_at, ended_at, started_at + INTERVAL 1 HOUR) AS span_end
    FROM incident_reports WHERE kind = 'fire'),
risks AS (FROM sensor_readings JOIN devices USING (device_id) WHERE location IS NOT NULL AND {RISK_PREDICATE})"""

INCIDENT_DETECTION_DELAY = f"""
WITH {_INCIDENT_RISK_CTES}
SELECT incident_id, f.location, count(reading_id) AS risk_readings,
    count(DISTINCT device_id) AS alarming_devices, first(reading_id ORDER BY ts, reading_id) AS first_reading_id,
    {seconds("started_at", "min(ts)")} AS delay_seconds
FROM fires f LEFT JOIN risks r ON f.location = r.location AND ts BETWEEN span_start AND span_end
GROUP BY incident_id, f.location, started_at
"""

NOISIEST_DEVICES = f"""
WITH {_INCIDENT_RISK_CTES},
counted AS (
    SELECT location, device_id, count(*) AS alarms, count(*) FILTER (NOT EXISTS (
        SELECT 1 FROM fires f WHERE f.location = r.location AND ts BETWEEN span_start AND span_end)) AS false_alarms
    FROM risks r GROUP BY location, device_id)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY false_alarms DESC, device_id))::INT AS place,
    device_id, false_alarms, alarms
FROM counted WHERE false_alarms > 0 QUALIFY place <= 3
"""
