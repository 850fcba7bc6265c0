"""HTTP client for a remotely served model."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from cinderwatch.models.function import FunctionModel

_CHUNK_BYTES = 64 * 1024


@dataclass(frozen=True)
class HttpEndpoint:
    """Callable that POSTs JSON to `url` and returns the status and body, including for HTTP errors.

    Raises if the service is unresponsive for `timeout_seconds`, or is still sending after that time.
    """

    url: str
    timeout_seconds: float = 120.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, payload: str) -> tuple[int, str]:
        deadline = time.monotonic() + self.timeout_seconds
        request = urllib.request.Request(
            self.url, payload.encode(), {"Content-Type": "application/json"}
        )
        try:
            response = self.open_url(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        body = bytearray()
        with response:
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"{self.url} took more than {self.timeout_seconds} seconds."
                    )
                body += chunk
        return response.status, body.decode(errors="replace")


def http_model(
    url: str,
    timeout_seconds: float = 120.0,
    max_tasks: int = 8,
    calls_per_task: int = 4,
) -> FunctionModel:
    """Create an HTTP-backed model limited to `max_tasks * calls_per_task` concurrent requests."""
    return FunctionModel(HttpEndpoint(url, timeout_seconds), calls_per_task, max_tasks)
