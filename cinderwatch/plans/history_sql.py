"""DuckDB SQL equivalents of the queries in `history`."""

from cinderwatch.plans.common_sql import (
    FINITE_PREDICATE,
    MESSAGE_CTES,
    PLAUSIBLE_PREDICATE,
    RISK_PREDICATE,
    seconds,
)

HISTORY_MERGE = f"""
WITH {MESSAGE_CTES},
both_sides AS (
    SELECT device_id, ts, temperature, humidity, smoke, false AS is_change, reading_id AS id
    FROM sensor_readings
    UNION ALL
    SELECT device_id, ts, temperature, humidity, smoke, true, message_id FROM validated WHERE reason IS NULL)
SELECT device_id, ts, temperature, humidity, smoke,
    CASE WHEN NOT is_change THEN 'kept'
        WHEN bool_and(is_change) OVER (PARTITION BY device_id, ts) THEN 'inserted' ELSE 'updated' END AS action
FROM both_sides QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY is_change DESC, id DESC) = 1
"""

HISTORY_COMPACTION = """
SELECT min(reading_id) AS reading_id, device_id, ts, temperature, humidity, smoke, count(*) AS copies,
    ts::DATE AS reading_date
FROM sensor_readings GROUP BY device_id, ts, temperature, humidity, smoke
"""

HISTORY_RESCORE = f"""
SELECT reading_id, device_id, ts, if({RISK_PREDICATE}, 'HIGH', 'NORMAL') AS old_level,
    if((temperature > 40 AND NOT isnan(temperature) AND humidity < 35) OR (smoke > 0.6 AND NOT isnan(smoke)),
        'HIGH', 'NORMAL') AS new_level
FROM sensor_readings WHERE old_level <> new_level
"""

HOURLY_DEVICE_ROLLUP = f"""
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
    count(*) FILTER ({RISK_PREDICATE}) AS risk_readings, count(*) FILTER (NOT {FINITE_PREDICATE}) AS faulty_readings,
    min(temperature) FILTER ({FINITE_PREDICATE}) AS min_temperature,
    max(temperature) FILTER ({FINITE_PREDICATE}) AS max_temperature,
    avg(temperature) FILTER ({FINITE_PREDICATE}) AS mean_temperature,
    avg(humidity) FILTER ({FINITE_PREDICATE}) AS mean_humidity, max(smoke) FILTER ({FINITE_PREDICATE}) AS max_smoke
FROM sensor_readings GROUP BY device_id, hour_start
"""

LOCATION_RISK_ROLLUP = f"""
SELECT ['location_date', 'location', NULL, 'total'][grouping(location, reading_date) + 1] AS grain,
    location, reading_date, count(*) AS readings, count(*) FILTER (risk) AS risk_readings,
    risk_readings / nullif(readings, 0) AS risk_share,
    count(DISTINCT device_id) FILTER (risk) AS devices_at_risk
FROM (SELECT *, ts::DATE AS reading_date, {RISK_PREDICATE} AS risk FROM sensor_readings)
LEFT JOIN devices USING (device_id)
GROUP BY ROLLUP (location, reading_date)
"""

READING_GAP_FILL = f"""
WITH kept AS (
    SELECT * FROM sensor_readings WHERE {FINITE_PREDICATE}
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY device_id, ts)),
grid AS (
    SELECT DISTINCT device_id,
        time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE * unnest(range(7)) AS grid_ts
    FROM kept),
framed AS (
    SELECT g.*, a, b, coalesce({seconds("a.ts", "grid_ts")} / nullif({seconds("a.ts", "b.ts")}, 0), 0) AS part
    FROM grid g
    ASOF JOIN kept a ON g.device_id = a.device_id AND grid_ts >= a.ts
    ASOF JOIN kept b ON g.device_id = b.device_id AND grid_ts <= b.ts
    WHERE b.ts <= a.ts + INTERVAL 1 HOUR)
SELECT device_id, grid_ts, a.temperature + (b.temperature - a.temperature) * part AS temperature,
    a.humidity + (b.humidity - a.humidity) * part AS humidity,
    a.smoke + (b.smoke - a.smoke) * part AS smoke, a.ts <> grid_ts AS is_interpolated
FROM framed
"""

DETECTION_COUNTER_EXPORT = f"""
WITH steps AS (
    SELECT device_id, time_bucket(INTERVAL 15 SECOND, ts) + INTERVAL 15 SECOND AS sample_ts, {RISK_PREDICATE} AS risk
    FROM sensor_readings)
SELECT DISTINCT device_id, sample_ts, location, count(*) OVER w AS processed_total,
    count(*) FILTER (risk) OVER w AS detection_total
FROM steps LEFT JOIN devices USING (device_id) WINDOW w AS (PARTITION BY device_id ORDER BY sample_ts)
"""

STUCK_SENSOR_RUNS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id)
        - row_number() OVER (PARTITION BY device_id, temperature, humidity, smoke ORDER BY ts, reading_id) AS run
    FROM sensor_readings)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, device_id, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS readings, temperature, humidity, smoke
FROM numbered GROUP BY device_id, temperature, humidity, smoke, run
HAVING count(DISTINCT ts) >= 5 AND max(ts) >= min(ts) + INTERVAL 1 HOUR
"""

PEER_TEMPERATURE_DRIFT = """
WITH levels AS (
    SELECT device_id, location, date_trunc('hour', ts) AS hour_start, median(temperature) AS level
    FROM sensor_readings JOIN devices USING (device_id)
    WHERE location IS NOT NULL AND temperature BETWEEN -40 AND 200 GROUP BY ALL),
sites AS (SELECT location, hour_start, median(level) AS site FROM levels GROUP BY ALL HAVING count(*) >= 3)
SELECT device_id, hour_start::DATE AS reading_date, location, count(*)::INT AS hours_compared,
    avg(level) AS device_level, avg(site) AS site_level, abs(avg(level) - avg(site)) > 2 AS is_drifting
FROM levels JOIN sites USING (location, hour_start) GROUP BY ALL
"""

MEASUREMENT_DISTRIBUTION_SHIFT = f"""
WITH measured AS (
    SELECT hardware, ts::DATE AS reading_date, unnest(['temperature', 'humidity', 'smoke']) AS measurement,
        unnest([temperature, humidity, smoke]) AS v
    FROM sensor_readings LEFT JOIN devices USING (device_id) WHERE {FINITE_PREDICATE}),
days AS (
    SELECT hardware, measurement, reading_date, count(*) AS readings,
        histogram(len(list_filter(range(1, 10), lambda k: v >= if(measurement = 'smoke', k / 10, k * 10)))) AS bins
    FROM measured GROUP BY hardware, measurement, reading_date),
shares AS (
    SELECT *, list_transform(range(10), lambda b: (coalesce(bins[b], 0) + 1) / (readings + 10)) AS s FROM days)
SELECT p.hardware, p.measurement, p.reading_date, p.readings, q.readings AS previous_readings,
    list_sum(list_transform(range(1, 11), lambda b: (p.s[b] - q.s[b]) * ln(p.s[b] / q.s[b]))) AS stability_index
FROM shares p JOIN shares q ON p.hardware IS NOT DISTINCT FROM q.hardware
    AND p.measurement = q.measurement AND p.reading_date = q.reading_date + 1
"""

HISTORY_RETENTION = """
WITH holds AS (
    SELECT reading_id, min(incident_id) AS held_by
    FROM sensor_readings JOIN devices USING (device_id) JOIN incident_reports USING (location)
    WHERE kind = 'fire' AND ts < TIMESTAMP '2025-03-05' AND ts >= started_at - INTERVAL 5 MINUTE
        AND ts <= CASE WHEN ended_at >= started_at THEN ended_at ELSE started_at + INTERVAL 1 HOUR END
    GROUP BY reading_id)
SELECT reading_id, device_id, ts, temperature, humidity, smoke,
    CASE WHEN ts < TIMESTAMP '2025-03-05' AND held_by IS NULL THEN 'archive' ELSE 'live' END AS kept_in, held_by
FROM sensor_readings LEFT JOIN holds USING (reading_id)
"""

DEVICE_REGISTER_AUDIT = f"""
WITH ids AS (
    SELECT device_id,
        translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose,
        device_id IN (SELECT device_id FROM devices) AS registered
    FROM (SELECT device_id FROM sensor_readings UNION SELECT device_id FROM devices))
SELECT device_id,
    CASE WHEN NOT registered THEN 'unregistered' WHEN count(ts) = 0 THEN 'never_reported' ELSE 'active' END AS status,
    location, count(ts) AS readings, count(ts) FILTER ({RISK_PREDICATE}) AS risk_readings,
    min(ts) AS first_seen_at, max(ts) AS last_seen_at,
    (SELECT CASE WHEN count(*) = 1 THEN min(other.device_id) END FROM ids other
        WHERE other.registered AND NOT ids.registered AND other.loose = ids.loose) AS likely_id
FROM ids LEFT JOIN devices USING (device_id) LEFT JOIN sensor_readings USING (device_id)
GROUP BY device_id, registered, loose, location
"""

SITE_COVERAGE_GAPS = f"""
WITH period AS (SELECT min(ts) + INTERVAL 1 HOUR AS opens, max(ts) AS closes FROM sensor_readings),
sites AS (SELECT location, count(*) AS registered FROM devices WHERE location IS NOT NULL GROUP BY location),
usable AS (SELECT location, device_id, ts FROM sensor_readings JOIN devices USING (device_id) WHERE {PLAUSIBLE_PREDICATE}),
moments AS (
    SELECT location, moment, lead(moment, 1, closes) OVER (PARTITION BY location ORDER BY moment) AS next_moment
    FROM (SELECT location, unnest([ts, ts + INTERVAL 1 HOUR]) AS moment FROM usable
        UNION SELECT location, opens FROM sites, period), period
    WHERE moment >= opens AND moment < closes),
counted AS (
    SELECT m.location, moment, next_moment, registered, count(DISTINCT device_id) AS watching
    FROM moments m JOIN sites USING (location)
    LEFT JOIN usable u ON u.location = m.location AND ts <= moment AND moment < ts + INTERVAL 1 HOUR
    GROUP BY ALL),
numbered AS (
    SELECT *, count_if(2 * watching > registered) OVER (PARTITION BY location ORDER BY moment) AS gap FROM counted)
SELECT location, min(moment) AS started_at, max(next_moment) AS ended_at, registered, min(watching) AS fewest_watching,
    sum(CASE WHEN watching = 0 THEN epoch(next_moment - moment) ELSE 0 END)::DOUBLE AS blind_seconds
FROM numbered WHERE 2 * watching <= registered GROUP BY location, registered, gap
"""
