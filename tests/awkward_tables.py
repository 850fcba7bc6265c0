"""Small random tables covering ties, boundary values, hot keys and malformed text.

All data here, including the deliberately corrupted messages and replies, is synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cinderwatch.sources.catalog import SCHEMAS

# The data spans midnight and the hour skipped when North American daylight saving time starts.
START = datetime(2025, 3, 8, 21)

_DEVICES = [
    "hot",
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "A",
    "a ",
    "",
    "ü",
    "\U0001f525",
    "Ａ",
    "unregistered",
]
_SITES = ["north", "north", "north", "North", "", None]
_NOT_FINITE = [math.nan, math.inf, -math.inf]

BROKEN_JSON = [
    None,
    "",
    " ",
    "{",
    '{"a": 1,}',
    "{}{}",
    "{} x",
    "{}]",
    '{"a": 1}, 2',
    "{'a': 1}",
    "{'a': 'b'}",
]
BROKEN_JSON += ["{'it's': 'b'}", '{"smoke": 01}', '{"a": "line\nbreak"}']
NON_MESSAGE_JSON = [
    "null",
    "true",
    "false",
    "0",
    "0.0",
    "0.9",
    '""',
    '"text"',
    "[]",
    "[1]",
    '[{"smoke": 1}]',
    "{}",
]
EDGE_CASE_NUMBERS = [
    "null",
    "true",
    "false",
    '"0.9"',
    '" 61 "',
    '"+.9"',
    '"7e1"',
    '"1."',
    '"NaN"',
    '"-inf"',
    "6.1e1",
]
EDGE_CASE_NUMBERS += [
    '"Infinity"',
    '"1d"',
    '"0x1p3"',
    '"36,5"',
    '""',
    '"true"',
    "[1]",
    '{"value": 1}',
    "-0.0",
]
EDGE_CASE_IDS = [
    "null",
    "7",
    "7.5",
    "true",
    '""',
    '"x "',
    json.dumps("x" * 21),
    json.dumps("\U0001f525" * 20),
    "[1]",
]
EDGE_CASE_TIMESTAMPS = [
    "null",
    '""',
    "17",
    '"2025-3-9 2:3:4"',
    '"2025-02-30 00:00:00"',
    '"2025-03-09 24:00:00"',
]
EDGE_CASE_TIMESTAMPS += [
    '"2025-03-09T01:00:00"',
    '"2025-03-09 01:00:00\\n"',
    '"1969-12-31 23:59:59"',
    '"2025-03-09"',
]
EDGE_CASE_TIMESTAMPS += [
    '"0001-01-01 00:00:00"',
    '"1582-10-10 12:00:00"',
    '"9999-12-31 23:59:59"',
]


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _random_timestamp(rng: Random, step_seconds: int, num_steps: int) -> datetime:
    """Return a timestamp on a coarse grid with occasional jitter, so that ties and boundary values are common."""
    return at(
        step_seconds * rng.randrange(num_steps)
        + rng.choice([0] * 8 + [1, -1, 1e-6, -1e-6])
    )


def _assign_ids(rows: list[tuple]) -> list[tuple]:
    return [(2**55 + 3_000_001 * index, *row) for index, row in enumerate(rows)]


def _generate_readings(rng: Random) -> list[tuple]:
    def generate_measurements(is_risky: bool) -> tuple[float, float, float]:
        if rng.random() < 0.15:
            boundary_values = (
                [35.0, 60.0, 200.0, -999.0, 40.0],
                [40.0, 0.0, -0.0, 100.0, 255.0],
                [0.7, 0.8, 0.3, 1.0, -1.0],
            )
            return tuple(
                rng.choice(values + [rng.choice(_NOT_FINITE)])
                for values in boundary_values
            )
        if is_risky:
            return (
                round(rng.uniform(30, 90), 2),
                round(rng.uniform(10, 45), 2),
                round(rng.uniform(0.5, 1), 3),
            )
        return (
            round(rng.gauss(20, 2), 2),
            round(rng.uniform(40, 90), 2),
            round(rng.uniform(0, 0.2), 3),
        )

    rows = []
    for _ in range(1500):
        device = rng.choice(["hot"] * 8 + _DEVICES)
        ts = _random_timestamp(rng, 60, 600)
        phase = (ts.minute // 20 + ts.hour + len(device)) % 3
        if device == "hot" or (ts.hour + _DEVICES.index(device)) % 8 > 2:
            rows.append(
                (
                    device,
                    ts,
                    *generate_measurements(
                        rng.random() < (0.9 if phase == 0 else 0.05)
                    ),
                )
            )
    rows += [
        ("stuck", at(900 * n), math.nan, rng.choice([0.0, -0.0]), 0.1 * (n // 5))
        for n in range(19)
    ]
    rows += [
        ("steady", at(600 * n), 20.0, 50.0, 0.9 if n % 37 == 36 else 0.1)
        for n in range(75)
    ]
    rows += [("hot", at(36_000 + 60 * n), 20.0, 50.0, 0.1) for n in range(90)]
    rows += rng.sample(rows, 60) + [rng.choice(rows)] * 40
    rows.sort(
        key=lambda row: row[1]
        + timedelta(seconds=rng.choice([0] * 12 + [600, 601, 9000]))
    )
    return _assign_ids(rows)


def _generate_devices(rng: Random) -> list[tuple]:
    def generate_coordinate(step: float) -> float | None:
        return rng.choice([step * rng.randrange(-2, 3)] * 16 + [None, math.nan, 1e300])

    registered = [
        (name, rng.choice(_SITES), generate_coordinate(15.0), generate_coordinate(20.0))
        for name in _DEVICES[1:-1]
    ]
    chain = [(f"quiet {n}", "north", 25.0 * (n // 2), 0.0) for n in range(24)]
    return [
        (*row, rng.choice(["m1", "m2", None]))
        for row in [("hot", "north", -0.0, 0.0), *registered, *chain]
    ]


def _generate_json_object(rng: Random, fields: list[tuple[str, str]]) -> str:
    if rng.random() < 0.7:
        return "{" + ", ".join(f'"{key}": {value}' for key, value in fields) + "}"
    extra_fields = [
        ("Smoke", "1"),
        ("smok\\u0065", "0.95"),
        ("note", '{"smoke": 1, "smoke": "}"}'),
        ("", "null"),
    ]
    fields = rng.sample(fields + extra_fields, rng.randrange(len(fields) + 2))
    return " {\n" + ",".join(f'"{key}":{value}' for key, value in fields) + "}\r\n"


def _generate_payload(
    rng: Random, reading: tuple, include_metadata: bool = True
) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(BROKEN_JSON + NON_MESSAGE_JSON)
    _, device, ts, *values = reading

    def encode_or_fuzz(value: object, edge_cases: list[str]) -> str:
        is_text_or_finite = isinstance(value, str) or math.isfinite(value)
        return (
            json.dumps(value)
            if is_text_or_finite and rng.random() < 0.88
            else rng.choice(edge_cases)
        )

    metadata = [
        ("timestamp", encode_or_fuzz(f"{ts:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS)),
        ("device_id", encode_or_fuzz(device, EDGE_CASE_IDS)),
    ]
    measurements = [
        (key, encode_or_fuzz(v, EDGE_CASE_NUMBERS))
        for key, v in zip(("temperature", "humidity", "smoke"), values)
    ]
    return _generate_json_object(
        rng, metadata + measurements if include_metadata else measurements
    )


def _generate_messages(rng: Random, readings: list[tuple]) -> list[tuple]:
    payloads = [
        _generate_payload(rng, reading) for reading in rng.choices(readings, k=500)
    ]
    payloads += rng.sample(payloads, 100) + [_generate_payload(rng, readings[0])] * 120
    return _assign_ids(
        sorted(
            ((_random_timestamp(rng, 200, 110), payload) for payload in payloads),
            key=lambda row: row[0],
        )
    )


def _generate_model_replies(rng: Random, messages: list[tuple]) -> list[tuple]:
    def generate_body() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(BROKEN_JSON + NON_MESSAGE_JSON)
        level = rng.choice(['"LOW"', '"low"', '"HIGH"', '""', "null", "3", "false"])
        return _generate_json_object(
            rng,
            [
                ("risk_level", level),
                ("confirmed_risk", rng.choice(NON_MESSAGE_JSON + ['"false"'])),
            ],
        )

    rows = []
    for message_id, received_at, _ in (
        rng.choices(messages, k=1200) + [rng.choice(messages)] * 300
    ):
        replied_at = received_at + timedelta(
            seconds=rng.choice([-1, 0, 1, 60, 120, 120.000001, 500])
        )
        status = rng.choice(
            [200, 503, None] if replied_at.minute < 15 else [200] * 6 + [500]
        )
        endpoint = rng.choice(["score", "confirm"] * 5 + ["Score"])
        latency = rng.choice([None, *range(50)])
        rows.append(
            (message_id, endpoint, replied_at, status, latency, generate_body())
        )
    return _assign_ids(sorted(rows, key=lambda row: row[2]))


def _generate_incidents(rng: Random) -> list[tuple]:
    mistyped_end = datetime(9999, 1, 1)
    rows = [
        ("north", at(30_000), mistyped_end, "fire", None),
        ("", at(0), mistyped_end, "fire", ""),
    ]
    for _ in range(25):
        start = _random_timestamp(rng, 300, 120)
        end = rng.choice(
            [
                None,
                *(start + timedelta(minutes=minutes) for minutes in (-1, 0, 3, 10, 45)),
            ]
        )
        rows.append(
            (
                rng.choice(_SITES),
                start,
                end,
                rng.choice(["fire", "fire", "Fire", "drill", None]),
                None,
            )
        )
    return _assign_ids(rows + rows[-3:])


def _generate_frames(rng: Random) -> list[tuple]:
    images = [b"", b"\xff", b"\xff\xd8", b"\xff\xd8\xff\xd9"]
    images += [b"\xff\xd8" + rng.randbytes(200) + b"\xff\xd9" for _ in range(8)]
    rows = []
    for _ in range(400):
        camera = rng.choice(["hot", "hot", "Hot", ""])
        captured_at = _random_timestamp(rng, 60, 130)
        content = (
            images[captured_at.minute // 5]
            if rng.random() < 0.8
            else rng.choice(images)
        )
        rows.append((camera, rng.choice(_SITES), captured_at, content))
    return _assign_ids(rows)


def _generate_detector_replies(rng: Random, frames: list[tuple]) -> list[tuple]:
    def generate_box() -> object:
        x = rng.choice([0, 2, 4.5, 30])
        y = rng.choice([0, 1.25])
        size = rng.choice([10, 10, 13, 0, -4])
        score = rng.choice([0.1, 0.25, 0.5, 0.5, 0.8735, 1])
        box = [x, y, x + size, y + 11, score, rng.choice([0, 0, 1, 1, 1.9, -0.5, 7])]
        return rng.choice(
            [box] * 25 + [None, 3, [], box[1:], [*box, 1], [True, *box[1:]]]
        )

    def generate_body() -> str | None:
        boxes_per_image = [
            [generate_box() for _ in range(rng.randrange(9))]
            for _ in range(rng.choice([1] * 8 + [0, 2]))
        ]
        edge_cases = [
            json.dumps([None, *boxes_per_image]),
            '[[[0, 0, 9, 9, "0.9", 0], [0, 0, 9, null, 0.9, 0]]]',
        ]
        return (
            json.dumps(boxes_per_image)
            if rng.random() < 0.9
            else rng.choice(BROKEN_JSON + NON_MESSAGE_JSON + edge_cases * 5)
        )

    return [
        (row[0], rng.choice([200] * 20 + [500, None]), generate_body())
        for row in [*frames[10:], (1,)]
    ]


def _generate_broker_attributes(rng: Random) -> list[tuple]:
    names = [
        "kafka.server<type=A, name=B, topic=ü><>mean--rate9",
        "kafka.log<type=A, name=B, name=$1\\><>x><>-y",
        "kafka.network<type=A, name=B><>Count",
        "kafka.controller<type=A><>queueSize\nmore",
        "kafka.cluster<type=A><>value",
        "x kafka.server<type=A><>value",
        "java.lang<type=OperatingSystem><>_Free__Memoryü",
        "java.lang<type=Runtime><>UptimeMillis",
        "java.nio<type=BufferPool, name=direct><>count",
        "",
    ]
    values = [1.5, math.nan, None]
    return [
        (rng.choice(["one", ""]), _random_timestamp(rng, 60, 3), name, value)
        for name in names * 2
        for value in values
    ]


def write(data_dir: str, tables: dict[str, list[tuple]]) -> None:
    """Write every catalog table to `data_dir` as Parquet; those missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, []), name), f"{data_dir}/{name}.parquet"
        )
