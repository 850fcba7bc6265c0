"""Tests for scoring and its wire format. All messages, responses and service URLs are synthetic."""

import io
import json
import math
import threading
import time
import urllib.error

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cinderwatch.functions.risk import RiskRule
from cinderwatch.models.detectors import service_detector
from cinderwatch.models.function import FunctionModel
from cinderwatch.models.http import HttpEndpoint
from cinderwatch.models.recorded import RecordedModel
from cinderwatch.operators import decoding, detections, scoring, wire
from cinderwatch.plans import scoring as queries
from tests.awkward_tables import create_df
from tests.compare import assert_same_rows, collect_rows
from tests.test_decoding import collect_column_by_message_id, messages

HIGH_SMOKE_PAYLOAD = '{"smoke": 0.9}'


def create_recorded_model(spark, *responses):
    rows = [(message_id, *response) for message_id, response in enumerate(responses)]
    return RecordedModel(
        create_df(spark, "message_id bigint, status int, body string", rows),
        "message_id",
    )


def test_risk_rule_and_prefilter_use_strict_independent_thresholds(spark):
    cases = {
        '{"temperature": 36, "humidity": 39, "smoke": 0.1}': ("HIGH", False),
        '{"temperature": 35, "humidity": 39, "smoke": 0.7}': ("NORMAL", False),
        '{"temperature": 36, "humidity": 40, "smoke": 0.1}': ("NORMAL", False),
        '{"temperature": 60, "humidity": 50, "smoke": 0.8}': ("HIGH", False),
        '{"temperature": 65, "humidity": 50, "smoke": 0.1}': ("NORMAL", True),
        '{"temperature": 36}': ("HIGH", False),
        '{"smoke": true}': ("HIGH", True),
        '{"temperature": "nan", "smoke": "nan"}': ("NORMAL", False),
        '{"smoke": "abc"}': (None, True),
    }
    decoded_df = decoding.decode(messages(spark, *cases))
    retained_payloads = collect_column_by_message_id(
        scoring.drop_normal(decoded_df), "payload"
    )
    levels = collect_column_by_message_id(
        scoring.score_by_rule(decoded_df), "alert_level"
    )
    assert [
        (level, payload in retained_payloads) for level, payload in zip(levels, cases)
    ] == list(cases.values())


def test_risk_thresholds_are_configurable(spark):
    scored_df = scoring.score_by_rule(
        decoding.decode(messages(spark, HIGH_SMOKE_PAYLOAD)), RiskRule(smoke=0.95)
    )
    assert scored_df.first().alert_level == "NORMAL"


def test_model_failure_scores_high_but_does_not_itself_confirm_risk(spark):
    cases = {
        (200, '{"risk_level": "LOW", "confirmed_risk": true}'): (
            "LOW",
            False,
            None,
            True,
            "LOW",
        ),
        (200, '{"confirmed_risk": "false"}'): ("HIGH", False, None, True, "HIGH"),
        (200, '{"risk_level": null, "confirmed_risk": 0e0}'): (
            None,
            False,
            None,
            False,
            None,
        ),
        (200, "{}"): ("HIGH", True, None, False, None),
        (200, "[1]"): (None, None, "bad_model_reply", False, None),
        (500, '{"confirmed_risk": true}'): ("HIGH", True, None, True, "HIGH"),
        (None, None): ("HIGH", True, None, False, None),
    }
    decoded_df = decoding.decode(messages(spark, *[HIGH_SMOKE_PAYLOAD] * len(cases)))
    model = create_recorded_model(spark, *cases)
    scored_df = scoring.score_by_model(decoded_df, model).select(
        "message_id", "alert_level", "model_failed", "error"
    )
    confirmed_df = scoring.confirm_risks(
        scoring.score_by_rule(decoded_df), model, wire.rule_result_text()
    )
    assert_same_rows(
        scored_df.join(
            confirmed_df.select("message_id", "confirmed", "risk_level"), "message_id"
        ),
        [(message_id, *expected) for message_id, expected in enumerate(cases.values())],
    )


def test_each_result_type_serializes_only_its_own_fields(spark):
    decoded_df = decoding.decode(
        messages(spark, '{"smoke": 0.9, "device_id": null}', HIGH_SMOKE_PAYLOAD, None)
    )
    reading = {
        "timestamp": "",
        "device_id": "unknown",
        "temperature": 0,
        "humidity": 0,
        "smoke": 0.9,
    }
    error_record = {"error": "malformed_json", "original_data": None}

    def collect_payloads(df, payload_col):
        return [
            json.loads(payload)
            for payload in collect_column_by_message_id(
                wire.to_messages(df, payload_col), "payload"
            )
        ]

    flagged_record = reading | {"is_fire_risk": True, "alert_level": "HIGH"}
    rule_payloads = collect_payloads(
        scoring.score_by_rule(decoded_df), wire.rule_result_text()
    )
    assert rule_payloads == [
        flagged_record | {"device_id": None},
        flagged_record,
        error_record,
    ]

    abnormal_record = reading | {"is_abnormal": True, "alert_level": "HIGH"}
    scored_df = scoring.score_by_model(
        decoded_df, create_recorded_model(spark, (200, '{"p":\n[0.5]}'))
    )
    assert collect_payloads(scored_df, wire.model_result_text()) == [
        abnormal_record | {"device_id": None, "model_prediction": {"p": [0.5]}},
        abnormal_record | {"model_failed": True},
        error_record,
    ]


def test_invalid_result_payloads_are_marked_unreadable(spark):
    parsed_df = wire.parse_results(
        messages(
            spark, None, "", "{}", "[]", '{"is_fire_risk": true, "smoke": "thick"}'
        )
    )
    assert set(collect_rows(parsed_df.select("reason", "is_fire_risk"))) == {
        (wire.UNREADABLE_RESULT, None)
    }


def test_model_is_called_once_per_abnormal_message(spark):
    call_count = spark.sparkContext.accumulator(0)

    def echo(request):
        call_count.add(1)
        return 200, json.dumps({"risk_level": request})

    decoded_df = decoding.decode(
        messages(
            spark,
            HIGH_SMOKE_PAYLOAD,
            "{}",
            '{"smoke": 0.9, "humidity": null}',
            HIGH_SMOKE_PAYLOAD,
        )
    )
    scored_df = scoring.score_by_model(decoded_df, FunctionModel(echo)).where(
        F.col("alert_level").isNotNull()
    )
    assert [row.alert_level for row in scored_df.collect()] == [
        HIGH_SMOKE_PAYLOAD,
        HIGH_SMOKE_PAYLOAD,
    ]
    assert call_count.value == 2


def test_model_call_failures_are_isolated_per_row(spark):
    responses = {
        "fine": (200, "{}"),
        "bytes": (200, b"{}"),
        "huge": (2**40, "{}"),
        "nothing": None,
    }
    requests_df = create_df(
        spark,
        "request string",
        [(request,) for request in [*responses, "raises", None]],
    )
    responses_df = FunctionModel(lambda request: responses[request]).ask(
        requests_df.coalesce(1), F.col("request")
    )
    assert [row for row in collect_rows(responses_df) if row[1:] != (None, None)] == [
        ("fine", 200, "{}")
    ]


def test_model_concurrency_is_bounded_and_responses_match_their_rows(spark):
    def echo_with_worker_ids(request):
        time.sleep(0.01)
        return 200, json.dumps(
            [request, TaskContext.get().partitionId(), threading.get_ident()]
        )

    model = FunctionModel(echo_with_worker_ids, calls_per_task=3, max_tasks=2)
    response_rows = model.ask(
        spark.range(120, numPartitions=12), F.col("id").cast("string")
    ).collect()
    assert all(json.loads(row.body)[0] == str(row.id) for row in response_rows)
    assert 2 < len({tuple(json.loads(row.body)[1:]) for row in response_rows}) <= 6


class _FakeResponse(io.BytesIO):
    status = 200


def test_endpoint_posts_json_with_timeout():
    def open_url(request, timeout):
        assert (request.get_method(), request.get_header("Content-type"), timeout) == (
            "POST",
            "application/json",
            7,
        )
        return _FakeResponse(request.data * 50_000)

    assert HttpEndpoint("http://model.invalid/score", 7, open_url)("ü") == (
        200,
        "ü" * 50_000,
    )


def test_endpoint_returns_status_and_body_on_http_error():
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(b'{"confirmed_risk": 1}')
        )

    assert HttpEndpoint("http://model.invalid/score", 7, raise_http_error)("{}") == (
        503,
        '{"confirmed_risk": 1}',
    )


def test_endpoint_times_out_on_unbounded_response():
    class UnboundedResponse(_FakeResponse):
        def read1(self, size):
            return b" "

    with pytest.raises(TimeoutError):
        HttpEndpoint(
            "http://model.invalid/score",
            0.05,
            lambda request, timeout: UnboundedResponse(),
        )("{}")


def test_detector_service_receives_image_and_threshold(spark):
    def fake_service(request_body):
        request = json.loads(request_body)
        return 200, json.dumps(
            [[[0, 0, len(request["data"][0]), 1, request["threshold"], 1.9]]]
        )

    frames_df = create_df(spark, "frame_id bigint, content binary", [(1, bytes(300))])
    detections_df = detections.with_boxes(
        service_detector(FunctionModel(fake_service))(frames_df, 0.4), 0.4
    )
    assert collect_rows(
        detections.explode_boxes(detections_df).select("xmax", "score", "cls")
    ) == [(400.0, 0.4, 1)]
