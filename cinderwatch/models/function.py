"""Model backend that calls a Python function inside Spark tasks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps a request (text or bytes) to an HTTP-style status code and a JSON body.
Call = Callable[[Any], tuple[int, str | None]]

_NO_RESPONSE = (None, None)


def _call_safely(call: Call, request: Any) -> tuple[int | None, str | None]:
    """Call the model, isolating any failure to this request, including a response that Arrow cannot serialize."""
    if request is None:
        return _NO_RESPONSE
    try:
        status, body = call(request)
        if not 100 <= status <= 999:
            raise ValueError(f"{status} is no status code")
        return int(status), (
            None if body is None else body.encode(errors="replace").decode()
        )
    except Exception as error:
        logging.getLogger(__name__).info("Model call failed: %r", error)
        return _NO_RESPONSE


@dataclass(frozen=True)
class FunctionModel:
    """Invokes `call` once per request. Only requests and responses are serialized between the JVM and Python.

    At most `max_tasks * calls_per_task` calls are in flight across the cluster. Spark may retry a
    task, so `call` must be idempotent. Requests are repartitioned to `max_tasks`, which preserves
    upstream parallelism. With `shuffle=False` the input is coalesced instead, which suits large requests.
    """

    call: Call
    calls_per_task: int = 1
    max_tasks: int | None = None
    shuffle: bool = True

    def ask(self, df: DataFrame, request: Column) -> DataFrame:
        call, n_threads = self.call, self.calls_per_task

        @F.pandas_udf("status int, body string")
        def call_model(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(n_threads) as pool:
                map_fn = pool.map if n_threads > 1 else map
                for requests in batches:
                    responses = list(
                        map_fn(lambda payload: _call_safely(call, payload), requests)
                    )
                    yield pd.DataFrame(
                        responses, columns=["status", "body"], dtype=object
                    )

        if self.max_tasks:
            df = (
                df.repartition(self.max_tasks)
                if self.shuffle
                else df.coalesce(self.max_tasks)
            )
        # Marked nondeterministic so that Catalyst neither repeats the call nor moves it before a filter.
        response_df = df.withColumn("_reply", call_model.asNondeterministic()(request))
        return response_df.select(*df.columns, "_reply.*")
