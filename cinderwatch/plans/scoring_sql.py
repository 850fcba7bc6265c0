"""DuckDB SQL equivalents of the queries in `scoring`."""

from cinderwatch.plans.common_sql import (
    ABNORMAL_PREDICATE,
    FIRST_REPLIES_CTE,
    MESSAGE_CTES,
    RESULT_CTES,
    RISK_PREDICATE,
    json_field,
)

RISK_FLAG = f"SELECT reading_id, {RISK_PREDICATE} AS is_fire_risk FROM sensor_readings"

ALERT_LEVEL = f"""
SELECT reading_id, device_id, ts, if({RISK_PREDICATE}, 'HIGH', 'NORMAL') AS alert_level FROM sensor_readings
"""

ABNORMAL_GATE = (
    f"SELECT reading_id, {ABNORMAL_PREDICATE} AS is_abnormal FROM sensor_readings"
)

DROP_NORMAL = f"""
WITH {MESSAGE_CTES} SELECT message_id, error, payload FROM decoded WHERE error IS NOT NULL OR {ABNORMAL_PREDICATE}
"""

RULE_SCORING_BATCH = f"WITH {RESULT_CTES} SELECT * FROM rule_results"

SELECT_RISKS = f"""
WITH {RESULT_CTES}
SELECT message_id, timestamp_text, device_id, temperature, humidity, smoke
FROM rule_results WHERE is_fire_risk
"""

MODEL_SCORE = f"""
WITH {RESULT_CTES}
SELECT message_id, status, body
FROM decoded LEFT JOIN (FROM first_replies WHERE endpoint = 'score') USING (message_id)
WHERE error IS NULL AND {ABNORMAL_PREDICATE}
"""

MODEL_SCORING_BATCH = f"WITH {RESULT_CTES} SELECT * FROM model_results"

MERGE_PREDICTION = f"""
WITH {RESULT_CTES}
SELECT message_id, device_id, alert_level, model_prediction FROM model_results WHERE NOT model_failed
"""

MODEL_FALLBACK = f"""
WITH {RESULT_CTES}
SELECT message_id, device_id, temperature, humidity, smoke, alert_level FROM model_results WHERE model_failed
"""

CONFIRM_RISKS = f"WITH {RESULT_CTES} SELECT message_id, device_id, risk_level FROM confirmations WHERE confirmed"

SUPPLIED_MODEL_SCORING = f"""
SELECT reading_id, device_id,
    CASE WHEN reading_id % 17 = 0 OR reading_id % 19 = 0 THEN 'HIGH'
        WHEN temperature > 60 AND smoke > 0.8 AND NOT isnan(temperature) AND NOT isnan(smoke) THEN 'CRITICAL'
        WHEN humidity > 70 AND NOT isnan(humidity) THEN 'LOW' ELSE 'MEDIUM' END AS alert_level,
    reading_id % 17 = 0 OR reading_id % 19 = 0 AS model_failed
FROM sensor_readings WHERE {ABNORMAL_PREDICATE}
"""

MODEL_OUTAGE_WINDOWS = """
WITH calls AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, replied_at) AS slot, status IS DISTINCT FROM 200 AS failed
    FROM model_replies),
bad AS (
    SELECT endpoint, slot,
        slot - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY endpoint ORDER BY slot) AS outage
    FROM calls GROUP BY endpoint, slot HAVING count(*) >= 3 AND 2 * count(*) FILTER (failed) > count(*))
SELECT endpoint, min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS calls,
    count(*) FILTER (failed) AS failures, count(DISTINCT message_id) FILTER (failed) AS messages_hit
FROM calls JOIN bad USING (endpoint, slot) GROUP BY endpoint, outage
"""

MODEL_LEVEL_AGREEMENT = f"""
WITH {FIRST_REPLIES_CTE},
levels AS (
    SELECT message_id, endpoint, {json_field("reply", "risk_level")} AS item,
        CASE WHEN status = 200 AND json_type(item) = 'VARCHAR' THEN json_extract_string(item, '$') END AS level
    FROM first_replies)
SELECT s.level AS score_level, c.level AS confirm_level, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY s.level) AS share
FROM levels s JOIN levels c USING (message_id) WHERE s.endpoint = 'score' AND c.endpoint = 'confirm'
GROUP BY s.level, c.level
"""
