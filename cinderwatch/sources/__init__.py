"""Data sources and sinks: Parquet tables and logs, Kafka, databases and image directories."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

# Schema shared by all topics: message position, arrival time and raw payload.
MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"


@dataclass(frozen=True)
class BatchKey:
    """Identifies a batch by writer and batch number, so that sinks can detect replays."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:012d}"


class Source(Protocol):
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream starting at the earliest row. The consumer's checkpoint tracks progress."""


class Sink(Protocol):
    def append(self, df: DataFrame, batch_key: BatchKey) -> None:
        """Append `df`. After a failure, the batch is replayed with the same `batch_key`."""
