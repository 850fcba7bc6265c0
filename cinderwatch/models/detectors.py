"""Object detectors that add a response `status` and `body` to rows with an image in `content`."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.models import HTTP_OK, Model
from cinderwatch.models.function import FunctionModel
from cinderwatch.models.recorded import RecordedModel
from cinderwatch.operators.detections import image_request

# Takes the frames and a minimum confidence score.
Detector = Callable[[DataFrame, float], DataFrame]


def service_detector(service: Model) -> Detector:
    """Create a detector backed by a JSON API, such as `http_model(url)`. Images are not shuffled."""
    if isinstance(service, FunctionModel):
        service = replace(service, shuffle=False)
    return lambda frames, min_score: service.ask(frames, image_request(min_score))


def function_detector(
    detect_boxes: Callable[[bytes], Iterable[Sequence[float]]],
) -> Detector:
    """Wrap a Python function that maps image bytes to bounding boxes. If it raises, only that frame fails."""

    def predict(content: bytes) -> tuple[int, str]:
        return HTTP_OK, json.dumps(
            [[list(map(float, box)) for box in detect_boxes(bytes(content))]]
        )

    return lambda frames, _: FunctionModel(predict).ask(frames, F.col("content"))


def recorded_detector(responses: DataFrame) -> Detector:
    """Create a detector that replays recorded responses by `frame_id` without reading the images."""
    return lambda frames, _: RecordedModel(responses, "frame_id").ask(
        frames, F.col("frame_id")
    )
