"""DuckDB SQL equivalents of the queries in `learning` whose results are uniquely determined."""

from cinderwatch.plans.common_sql import PLAUSIBLE_PREDICATE, RISK_PREDICATE

# Invert the covariance matrix [[a, b, c], [b, d, e], [c, e, f]] using the cofactor method.
MULTIVARIATE_ANOMALY_SCORES = f"""
WITH usable AS (SELECT *, {RISK_PREDICATE} AS is_fire_risk FROM sensor_readings WHERE {PLAUSIBLE_PREDICATE}),
models AS (
    SELECT device_id, avg(temperature) AS mean_t, avg(humidity) AS mean_h, avg(smoke) AS mean_s,
        var_pop(temperature) + 1e-4 AS a, covar_pop(temperature, humidity) AS b,
        covar_pop(temperature, smoke) AS c, var_pop(humidity) + 1e-4 AS d,
        covar_pop(humidity, smoke) AS e, var_pop(smoke) + 1e-4 AS f
    FROM usable WHERE NOT is_fire_risk GROUP BY device_id HAVING count(*) >= 30),
centred AS (
    SELECT *, temperature - mean_t AS x, humidity - mean_h AS y, smoke - mean_s AS z
    FROM usable JOIN models USING (device_id))
SELECT reading_id, device_id, is_fire_risk,
    sqrt((x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
        + 2 * x * y * (c * e - b * f) + 2 * x * z * (b * e - c * d) + 2 * y * z * (b * c - a * e))
        / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d))) AS distance,
    distance > 4 AS is_anomaly
FROM centred
"""

ROBUST_DEVICE_BASELINE = """
WITH RECURSIVE passes AS (
    SELECT device_id, 0 AS rounds, count(*) AS total, list(temperature) AS kept
    FROM sensor_readings WHERE isfinite(temperature) GROUP BY device_id
    UNION ALL
    SELECT device_id, rounds + 1, total, list_filter(kept, lambda t: abs(t - centre) <= reach) AS remaining
    FROM (SELECT *, list_avg(kept) AS centre, 3 * greatest(list_stddev_pop(kept), 0.01) AS reach FROM passes)
    WHERE len(remaining) < len(kept))
SELECT device_id, rounds, len(kept) AS kept_readings, total - len(kept) AS removed_readings,
    list_avg(kept) AS baseline, greatest(list_stddev_pop(kept), 0.01) AS spread,
    baseline + 3 * spread AS alarm_limit
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id)
"""

SMOKE_HUMIDITY_CALIBRATION = """
WITH calm AS (
    FROM sensor_readings
    WHERE temperature BETWEEN -40 AND 35 AND humidity > 0 AND humidity <= 100 AND smoke BETWEEN 0 AND 0.3),
lines AS (
    SELECT device_id, CASE WHEN min(humidity) < max(humidity) THEN regr_slope(smoke, humidity) END AS slope,
        regr_intercept(smoke, humidity) AS intercept
    FROM calm GROUP BY device_id HAVING count(*) >= 30)
SELECT device_id, count(*) AS calm_readings, slope, intercept + 50 * slope AS smoke_at_50,
    sqrt(avg((smoke - intercept - slope * humidity) ** 2)) AS residual_rms
FROM calm JOIN lines USING (device_id) GROUP BY device_id, slope, intercept
"""
