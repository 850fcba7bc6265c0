"""Kafka topics as message sources and sinks. Requires Spark's `spark-sql-kafka-0-10` package."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderwatch.operators.rows import OFFSET_BITS
from cinderwatch.sources import BatchKey

_ID_HEADER = "message_id"


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Forwarded records keep their id; others derive it from partition and offset.

    Ids only increase within a partition, so use `received_at` for arrival order.
    It is the broker timestamp in the session time zone, which should match the devices' time zone.
    """
    id_headers = F.filter("headers", lambda header: header["key"] == _ID_HEADER)
    forwarded_id = F.get(id_headers, 0)["value"].cast("string").try_cast("long")
    offset_id = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.coalesce(forwarded_id, offset_id).alias("message_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the message id as both the key and a header."""
    key = F.col("message_id").cast("string").cast("binary")
    return messages.select(
        key.alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.array(F.struct(F.lit(_ID_HEADER).alias("key"), key.alias("value"))).alias(
            "headers"
        ),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Writes are at-least-once, and duplicates have the same message id."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )
        return records_to_messages(reader.options(**self._connection()).load())

    def append(self, df: DataFrame, batch_key: BatchKey) -> None:
        messages_to_records(df).write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
