"""DuckDB SQL equivalents of the queries in `vision`."""

from cinderwatch.plans.common_sql import RISK_PREDICATE, seconds, strict_json

# Shared CTEs: `replies` parses each response body as `doc`; `entries` has one row per image and box;
# `boxes` keeps valid boxes that meet the score threshold from the first image of each successful response.
_BOXES = f"""
replies AS (SELECT frame_id, status, {strict_json("body")} AS doc FROM detector_replies),
images AS (
    SELECT frame_id, status, unnest(json_extract(doc, '$[*]')) AS image,
        generate_subscripts(json_extract(doc, '$[*]'), 1)::INT - 1 AS image_index
    FROM replies),
items AS (
    SELECT frame_id, status, image_index, unnest(json_extract(image, '$[*]')) AS item,
        generate_subscripts(json_extract(image, '$[*]'), 1)::INT - 1 AS box_index
    FROM images),
checked AS (
    SELECT *, json_extract(item, '$[*]') AS parts,
        len(parts) = 6 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(item, '$[*]')) AS well_formed,
        CASE WHEN well_formed THEN TRY_CAST(parts AS DOUBLE[]) END AS v
    FROM items),
entries AS (
    SELECT frame_id, status, image_index, box_index, well_formed,
        v[1] AS xmin, v[2] AS ymin, v[3] AS xmax, v[4] AS ymax, v[5] AS score, v[6] AS cls
    FROM checked),
boxes AS MATERIALIZED (
    SELECT frame_id, box_index, xmin, ymin, xmax, ymax, score, trunc(cls)::BIGINT AS cls
    FROM entries WHERE status = 200 AND image_index = 0 AND score >= 0.25)"""


def _format_one_decimal(value: str) -> str:
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR"


_DETECTION_LINE = f"""class_name || ': ' || {_format_one_decimal("score * 100")} || '% at [' || {_format_one_decimal("xmin")} || ','
    || {_format_one_decimal("ymin")} || '-' || {_format_one_decimal("xmax")} || ',' || {_format_one_decimal("ymax")} || ']'"""

_INTERSECTION_AREA = """(greatest(least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin), 0)
    * greatest(least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin), 0))"""

_IOU = f"{_INTERSECTION_AREA} / (a.area + b.area - {_INTERSECTION_AREA})"

_POSITIVE_AREA_BOXES = "SELECT *, (xmax - xmin) * (ymax - ymin) AS area FROM boxes WHERE xmax > xmin AND ymax > ymin"

# Stub detector CTEs: `digests` hashes each frame's content; `found` derives bounding boxes from the hash bytes.
_STUB_DETECTIONS = """
digests AS (
    SELECT frame_id, NOT (starts_with(hex(content), 'FFD8') AND ends_with(hex(content), 'FFD9')) AS failed,
        list_transform(range(32), lambda i: ('0x' || substr(sha256(content), 2 * i + 1, 2))::INT) AS d
    FROM camera_frames),
found AS (
    SELECT frame_id, k::INT AS box_index, d[6 * k + 2]::DOUBLE AS xmin, d[6 * k + 3]::DOUBLE AS ymin,
        xmin + d[6 * k + 4] AS xmax, ymin + d[6 * k + 5] AS ymax, d[6 * k + 6] / 256 AS score,
        (d[6 * k + 7] % 3)::BIGINT AS cls
    FROM (SELECT *, unnest(range(d[1] % 4)) AS k FROM digests WHERE NOT failed) WHERE score >= 0.25)"""

IMAGE_REQUESTS = """
SELECT frame_id, base64(content) AS image_base64,
    '{"data":["' || base64(content) || '"],"threshold":0.25}' AS request
FROM camera_frames
"""

DETECT_OBJECTS = f"WITH {_STUB_DETECTIONS} SELECT * FROM found"

SUPPLIED_DETECTOR_SCORING = f"""
WITH {_STUB_DETECTIONS}
SELECT frame_id, failed, count(cls)::INT AS boxes, count(*) FILTER (cls = 0)::INT AS fire_boxes,
    count(*) FILTER (cls = 1)::INT AS smoke_boxes, max(score) AS top_score,
    max((xmax - xmin) * (ymax - ymin)) AS largest_area
FROM digests LEFT JOIN found USING (frame_id) GROUP BY frame_id, failed
"""

EXPLODE_DETECTIONS = f"WITH {_BOXES} SELECT * EXCLUDE (status) FROM entries"

FILTER_DETECTIONS = f"WITH {_BOXES} SELECT * FROM boxes"

LABEL_DETECTIONS = f"""
WITH {_BOXES} SELECT boxes.*, class_name FROM boxes LEFT JOIN detection_classes ON class_key = cls::VARCHAR
"""

FORMAT_DETECTIONS = f"""
WITH {_BOXES}
SELECT frame_id, box_index, {_DETECTION_LINE} AS line FROM boxes JOIN detection_classes ON class_key = cls::VARCHAR
"""

IMAGE_DETECTION_JOB = f"""
WITH {_BOXES}
SELECT frame_id, box_index, camera_id, xmin, ymin, xmax, ymax, score, cls, class_name, {_DETECTION_LINE} AS line
FROM boxes JOIN camera_frames USING (frame_id) LEFT JOIN detection_classes ON class_key = cls::VARCHAR
"""

BOX_OVERLAP_SUPPRESSION = f"""
WITH RECURSIVE {_BOXES},
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY frame_id, cls ORDER BY score DESC, box_index) AS n
    FROM ({_POSITIVE_AREA_BOXES})),
rivals AS MATERIALIZED (
    SELECT a.frame_id, a.cls, a.n, list(b.n) AS overlapping
    FROM ranked a JOIN ranked b USING (frame_id, cls) WHERE a.n = b.n OR {_IOU} > 0.5 GROUP BY ALL),
walk AS (
    SELECT frame_id, cls, n, n AS winner, [n] AS kept FROM ranked WHERE n = 1
    UNION ALL
    SELECT r.frame_id, r.cls, r.n, coalesce(list_min(list_intersect(kept, overlapping)), r.n),
        if(list_has_any(kept, overlapping), kept, list_append(kept, r.n))
    FROM walk w JOIN rivals r ON r.frame_id = w.frame_id AND r.cls = w.cls AND r.n = w.n + 1)
SELECT r.frame_id, box_index, r.cls, score, count(*)::INT - 1 AS absorbed
FROM walk w JOIN ranked r ON r.frame_id = w.frame_id AND r.cls = w.cls AND r.n = w.winner GROUP BY ALL
"""

BOX_TRACKS = f"""
WITH RECURSIVE {_BOXES},
frames AS (
    SELECT frame_id, camera_id, captured_at,
        row_number() OVER (PARTITION BY camera_id ORDER BY captured_at, frame_id) AS n
    FROM camera_frames),
nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY camera_id, n, box_index) AS node
    FROM ({_POSITIVE_AREA_BOXES}) JOIN frames USING (frame_id)),
forward AS MATERIALIZED (
    SELECT a.node AS one, b.node AS other
    FROM nodes a JOIN nodes b ON a.camera_id = b.camera_id AND a.cls = b.cls AND a.n + 1 = b.n
    WHERE b.captured_at <= a.captured_at + INTERVAL 120 SECOND AND {_IOU} >= 0.3),
links AS MATERIALIZED (SELECT one, other FROM forward UNION ALL SELECT other, one FROM forward),
tracks (node, track) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT l.other, min(t.track) FROM tracks t JOIN links l ON l.one = t.node
    JOIN recurring.tracks known ON known.node = l.other WHERE t.track < known.track GROUP BY l.other)
SELECT arg_min(frame_id, node) AS first_frame_id, arg_min(box_index, node) AS first_box_index, camera_id, cls,
    count(DISTINCT frame_id) AS frames, count(*) AS boxes,
    last(area ORDER BY n, area) / first(area ORDER BY n, area DESC) AS area_growth
FROM nodes JOIN tracks USING (node) GROUP BY track, camera_id, cls
"""

CAMERA_DETECTION_SUMMARY = f"""
WITH {_BOXES}
SELECT camera_id, captured_at::DATE AS capture_date, count(DISTINCT frame_id) AS frames,
    frames - count(DISTINCT frame_id) FILTER (status = 200 AND json_type(doc) = 'ARRAY') AS unanswered_frames,
    count(DISTINCT frame_id) FILTER (cls = 0) AS fire_frames,
    count(DISTINCT frame_id) FILTER (cls = 1) AS smoke_frames, count(score) AS boxes, max(score) AS top_score
FROM camera_frames LEFT JOIN replies USING (frame_id) LEFT JOIN boxes USING (frame_id)
GROUP BY camera_id, capture_date
"""

PERSISTENT_VISUAL_ALARMS = f"""
WITH {_BOXES},
scores AS (
    SELECT f.*, score
    FROM (SELECT frame_id, camera_id, captured_at, unnest([0, 1]) AS cls FROM camera_frames) f
    LEFT JOIN (SELECT frame_id, cls, max(score) AS score FROM boxes GROUP BY ALL) USING (frame_id, cls)),
marked AS (
    SELECT *, lag(score) OVER w IS NULL OR captured_at > lag(captured_at) OVER w + INTERVAL 120 SECOND AS opens
    FROM scores WINDOW w AS (PARTITION BY camera_id, cls ORDER BY captured_at, frame_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY camera_id, cls ORDER BY captured_at, frame_id) AS run
    FROM marked WHERE score IS NOT NULL)
SELECT first(frame_id ORDER BY captured_at, frame_id) AS first_frame_id,
    ['fire', 'smoke'][cls + 1] AS class_name, camera_id, list(captured_at ORDER BY captured_at)[3] AS alarmed_at,
    max(captured_at) AS ended_at, count(*) AS frames, max(score) AS top_score
FROM numbered GROUP BY camera_id, cls, run HAVING count(*) >= 3
"""

SENSOR_CAMERA_CONFIRMATION = f"""
WITH {_BOXES},
sightings AS (
    SELECT frame_id, location, captured_at, max(score) AS top_score
    FROM camera_frames JOIN boxes USING (frame_id) WHERE cls IN (0, 1) GROUP BY ALL)
SELECT reading_id, r.location, frame_id, {seconds("ts", "captured_at")} AS offset_seconds, top_score
FROM (FROM sensor_readings LEFT JOIN devices USING (device_id) WHERE {RISK_PREDICATE}) r
LEFT JOIN sightings s ON s.location = r.location
    AND captured_at BETWEEN ts - INTERVAL 300 SECOND AND ts + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY abs(offset_seconds), captured_at, frame_id) = 1
"""

FROZEN_CAMERA_RUNS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY captured_at, frame_id)
        - row_number() OVER (PARTITION BY camera_id, content ORDER BY captured_at, frame_id) AS run
    FROM camera_frames WHERE octet_length(content) > 0)
SELECT first(frame_id ORDER BY captured_at, frame_id) AS first_frame_id, camera_id,
    min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS frames,
    octet_length(content) AS byte_count
FROM numbered GROUP BY camera_id, content, run HAVING count(DISTINCT captured_at) >= 3
"""
