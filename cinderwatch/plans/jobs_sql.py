"""DuckDB SQL equivalents of the queries in `jobs`."""

from cinderwatch.plans.common_sql import MESSAGE_CTES, RESULT_CTES

SOURCE_TEXT_STREAM = "SELECT message_id, received_at, payload FROM sensor_messages"

SOURCE_JSON_REPLAY = f"""
WITH {MESSAGE_CTES}
SELECT message_id, CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
    WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    ELSE lower(json_type(doc)) END AS json_type
FROM documents
"""

SINK_TABLE_APPEND = f"""
WITH {MESSAGE_CTES}
SELECT message_id AS reading_id, device_id, ts, temperature, humidity, smoke, received_at
FROM validated WHERE reason IS NULL
"""

STORE_THEN_FORWARD = f"""
WITH {MESSAGE_CTES} SELECT message_id, received_at, payload FROM validated WHERE reason IS NULL
"""

INGEST_STORE_FORWARD = f"""
WITH {MESSAGE_CTES}
SELECT message_id, device_id, ts, temperature, humidity, smoke, payload AS forwarded
FROM validated WHERE reason IS NULL
"""

DATABASE_INGEST_JOB = rf"""
WITH {MESSAGE_CTES},
offered AS (
    SELECT *, isfinite(temperature) AND isfinite(humidity) AND isfinite(smoke)
        AND length(regexp_replace(device_id, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) <= 20 AS taken
    FROM validated WHERE reason IS NULL)
SELECT message_id, 'invalid' AS outcome, reason FROM validated WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT message_id, 'refused' AS outcome, 'database_refused' AS reason FROM offered WHERE NOT taken
UNION ALL BY NAME
SELECT message_id, 'stored' AS outcome, device_id, ts, temperature, humidity, smoke, payload AS forwarded
FROM offered WHERE taken
"""

RULE_SCORING_JOB = f"WITH {RESULT_CTES} SELECT * FROM rule_results"

MODEL_SCORING_JOB = f"WITH {RESULT_CTES} SELECT * FROM model_results"

SINK_ALERT_LOG = rf"""
WITH {RESULT_CTES},
entries AS (
    SELECT message_id, 'flagged' AS kind, device_id, NULL AS risk_level,
        'Fire risk flagged on ' || coalesce(device_id, 'null') AS line
    FROM confirmations
    UNION ALL
    SELECT message_id, 'confirmed', device_id, risk_level,
        'Fire risk confirmed on ' || coalesce(device_id, 'null') || ', level ' || coalesce(risk_level, 'null')
    FROM confirmations WHERE confirmed)
SELECT message_id, received_at, kind, device_id, risk_level, regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM entries JOIN sensor_messages USING (message_id)
"""

RISK_CONFIRMATION_JOB = f"WITH {RESULT_CTES} SELECT * FROM confirmations"

END_TO_END_ALERTS = f"""
WITH {RESULT_CTES}
SELECT message_id,
    CASE WHEN confirmed THEN 'confirmed' WHEN NOT confirmed THEN 'flagged' ELSE 'normal' END AS outcome,
    v.device_id, ts AS stored_ts, timestamp_text AS scored_timestamp, risk_level
FROM validated v LEFT JOIN confirmations USING (message_id) WHERE reason IS NULL
UNION ALL BY NAME
SELECT message_id, 'rejected' AS outcome FROM validated WHERE reason IS NOT NULL
"""

RESULT_STORE_UPSERT = f"""
WITH {RESULT_CTES}
SELECT r.message_id, r.device_id, r.timestamp_text, r.alert_level AS rule_level,
    m.message_id IS NOT NULL AS has_model_result, m.alert_level AS model_level, m.model_failed
FROM rule_results r LEFT JOIN (FROM model_results WHERE error IS NULL) m ON r.message_id = m.message_id
WHERE r.error IS NULL
"""
