"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

RISK_PREDICATE = "((temperature > 35 AND NOT isnan(temperature) AND humidity < 40) OR (smoke > 0.7 AND NOT isnan(smoke)))"
ABNORMAL_PREDICATE = "((temperature > 60 AND NOT isnan(temperature)) OR (smoke > 0.8 AND NOT isnan(smoke)))"
FINITE_PREDICATE = "(isfinite(temperature) AND isfinite(humidity) AND isfinite(smoke))"
PLAUSIBLE_PREDICATE = "(temperature BETWEEN -40 AND 200 AND humidity BETWEEN 0 AND 100 AND smoke BETWEEN 0 AND 1)"


def strict_json(text: str) -> str:
    """Return SQL that parses text as JSON, or null if invalid. Rejects trailing commas, which DuckDB accepts."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return (
        rf"CASE WHEN json_valid({text}) AND NOT regexp_matches({without_strings}, ',\s*[\]}}]') "
        f"THEN json({text}) END"
    )


def json_field(document: str, key: str) -> str:
    """Return SQL for the JSON value of a key's last occurrence, or null if the key is absent."""
    return (
        f"list_reverse(json_extract({document}, '$.*'))"
        f"[list_position(list_reverse(json_keys({document})), '{key}')]"
    )


def text_or_default(value: str, default: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN {default} ELSE json_extract_string({value}, '$') END"


def is_truthy(value: str) -> str:
    falsy_literals = """'null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}'"""
    return f"coalesce({value}::VARCHAR NOT IN ({falsy_literals}), false)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def _coerce_number(value: str) -> str:
    trimmed_text = (
        rf"regexp_replace(json_extract_string({value}, '$'), '^\s+|\s+$', '', 'g')"
    )
    return rf"""CASE WHEN {value} IS NULL THEN 0
        WHEN json_type({value}) = 'BOOLEAN' THEN ({value}::VARCHAR = 'true')::INT
        WHEN regexp_full_match({trimmed_text}, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
        THEN TRY_CAST({trimmed_text} AS DOUBLE) END"""


# Defines `documents`, `decoded` (with `error`) and `validated` (with `ts` and `reason`).
MESSAGE_CTES = rf"""
documents AS (SELECT *, {strict_json("payload")} AS doc FROM sensor_messages),
members AS (
    SELECT *, {json_field("doc", "timestamp")} AS j_timestamp, {json_field("doc", "device_id")} AS j_device_id,
        {json_field("doc", "temperature")} AS j_temperature, {json_field("doc", "humidity")} AS j_humidity,
        {json_field("doc", "smoke")} AS j_smoke
    FROM documents),
fields AS (
    SELECT *, {text_or_default("j_timestamp", "''")} AS timestamp_text,
        {text_or_default("j_device_id", "'unknown'")} AS device_id, {_coerce_number("j_temperature")} AS temperature,
        {_coerce_number("j_humidity")} AS humidity, {_coerce_number("j_smoke")} AS smoke
    FROM members),
decoded AS (
    SELECT *,
        CASE WHEN doc IS NULL THEN 'malformed_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
            WHEN temperature IS NULL OR humidity IS NULL OR smoke IS NULL THEN 'bad_number' END AS error,
        CASE WHEN j_timestamp IS NULL THEN date_trunc('second', received_at)
            WHEN regexp_full_match(timestamp_text, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM fields),
validated AS (
    SELECT *, CASE WHEN error <> 'bad_number' THEN error WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN error = 'bad_number' THEN error WHEN device_id IS NULL THEN 'null_device_id'
        WHEN length(device_id) > 20 THEN 'long_device_id' END AS reason
    FROM decoded)"""

# Defines `first_replies`, with each body parsed as `reply`.
FIRST_REPLIES_CTE = f"""
first_replies AS (
    SELECT message_id, endpoint, status, body, {strict_json("body")} AS reply FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY message_id, endpoint ORDER BY reply_id) = 1)"""

_RISK_LEVEL = text_or_default(json_field("reply", "risk_level"), "'HIGH'")

# Extends `MESSAGE_CTES` and `FIRST_REPLIES_CTE` with `rule_results`, `model_results` and `confirmations`.
RESULT_CTES = f"""{MESSAGE_CTES}, {FIRST_REPLIES_CTE},
rule_results AS (
    SELECT message_id, timestamp_text, device_id, temperature, humidity, smoke, {RISK_PREDICATE} AS is_fire_risk,
        if({RISK_PREDICATE}, 'HIGH', 'NORMAL') AS alert_level
    FROM decoded WHERE error IS NULL
    UNION ALL BY NAME
    SELECT message_id, error, payload AS original_data FROM decoded WHERE error IS NOT NULL),
asked AS (
    SELECT d.*, reply, {is_truthy("reply")} AS says_something,
        coalesce(error, CASE WHEN says_something AND json_type(reply) <> 'OBJECT'
            THEN 'bad_model_reply' END) AS problem
    FROM decoded d LEFT JOIN (FROM first_replies WHERE endpoint = 'score' AND status = 200) USING (message_id)
    WHERE error IS NOT NULL OR {ABNORMAL_PREDICATE}),
model_results AS (
    SELECT message_id, timestamp_text, device_id, temperature, humidity, smoke,
        if(says_something, {_RISK_LEVEL}, 'HIGH') AS alert_level, NOT says_something AS model_failed,
        CASE WHEN says_something THEN reply::VARCHAR END AS model_prediction
    FROM asked WHERE problem IS NULL
    UNION ALL BY NAME
    SELECT message_id, problem AS error, payload AS original_data FROM asked WHERE problem IS NOT NULL),
confirmations AS (
    SELECT message_id, device_id, {is_truthy(json_field("reply", "confirmed_risk"))} AS confirmed,
        CASE WHEN confirmed THEN {_RISK_LEVEL} END AS risk_level
    FROM rule_results LEFT JOIN (FROM first_replies WHERE endpoint = 'confirm') USING (message_id)
    WHERE is_fire_risk)"""
