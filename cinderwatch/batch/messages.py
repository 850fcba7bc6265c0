"""Jobs that quarantine and replay messages rejected during ingestion. Each job returns the table it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinderwatch.operators import decoding, wire
from cinderwatch.sources import BatchKey, Sink
from cinderwatch.sources.published_table import PublishedTable


def quarantine(messages: DataFrame, path: str) -> PublishedTable:
    """Write each invalid message with its rejection reason and raw text."""
    return PublishedTable(path).replace(
        decoding.to_quarantine(decoding.validate(messages))
    )


def replay_repaired(
    messages: DataFrame, report_path: str, replay_sink: Sink, run_number: int = 0
) -> PublishedTable:
    """Report the repair status of every payload, and publish the repaired ones to `replay_sink`.

    Rerunning with the same `run_number` does not publish duplicates.
    """
    report = PublishedTable(report_path).replace(
        decoding.repair_quotes(messages).drop("payload")
    )
    repaired = report.read(messages.sparkSession).where(
        F.col("state") == decoding.REPAIRED
    )
    replay_sink.append(
        wire.to_messages(repaired, F.col("json_text")),
        BatchKey("quote-repair", run_number),
    )
    return report
