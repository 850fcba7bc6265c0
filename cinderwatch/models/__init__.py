"""Backends for calling an external model per row: a Python function, an HTTP service or recorded responses."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame

HTTP_OK = 200


class Model(Protocol):
    def ask(self, df: DataFrame, request: Column) -> DataFrame:
        """Add the response `status` and `body` to each row. Both are null if the call failed without a response.

        Rows whose `request` is null are not sent to the model.
        """
