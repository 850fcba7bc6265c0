"""Deterministic stub models with simulated failures, for dry runs of the scoring jobs without a real model."""

from __future__ import annotations

import hashlib
import json

from cinderwatch.functions.risk import MEASUREMENTS
from cinderwatch.models import HTTP_OK
from cinderwatch.sources.images import JPEG_END, JPEG_START


def _classify_risk_level(reading: dict) -> str:
    temperature, humidity, smoke = (
        float(reading.get(name, 0)) for name in MEASUREMENTS
    )
    if temperature > 60 and smoke > 0.8:
        return "CRITICAL"
    return "LOW" if humidity > 70 else "MEDIUM"


def reading_model(request: str) -> tuple[int, str]:
    """Classify a stored reading using fixed thresholds. Every 17th id raises, and every 19th returns HTTP 503."""
    reading = json.loads(request)
    if reading["reading_id"] % 17 == 0:
        raise ConnectionError("the stand-in drops this call")
    if reading["reading_id"] % 19 == 0:
        return 503, json.dumps({"message": "the stand-in refuses this call"})
    return HTTP_OK, json.dumps({"risk_level": _classify_risk_level(reading)})


def box_detector(content: bytes) -> list[list[float]]:
    """Derive up to three bounding boxes from the image's hash. Raise if it is not a complete JPEG."""
    if not (content.startswith(JPEG_START) and content.endswith(JPEG_END)):
        raise ValueError("not a whole JPEG")
    digest = hashlib.sha256(content).digest()
    boxes = []
    for box_index in range(digest[0] % 4):
        x, y, width, height, score, cls = digest[6 * box_index + 1 : 6 * box_index + 7]
        boxes.append([x, y, x + width, y + height, score / 256, cls % 3])
    return boxes
