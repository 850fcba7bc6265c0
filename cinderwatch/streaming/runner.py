"""Run a streaming query with a batch handler, restarting it on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cinderwatch.sources import BatchKey
from cinderwatch.sources.keyed_log import KeyedLog
from cinderwatch.workspace import cached

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Checkpoint, trigger and retry settings for a streaming job.

    `checkpoint` is a directory on shared storage that holds this consumer's offsets. `follow_every` is
    the trigger interval (such as "10 seconds"); without it the job processes the available data and returns.
    `attempts` limits consecutive failures; a successful batch resets the count.
    """

    checkpoint: str
    follow_every: str | None = None
    attempts: int = 10
    retry_wait_seconds: float = 5.0

    def state_table(self, *keys: str) -> KeyedLog:
        """Return the job's state table. It is stored under the checkpoint, as neither is usable alone."""
        return KeyedLog(f"{self.checkpoint}/job_state", keys)


def run_stream(
    build_stream: Callable[[], DataFrame],
    process_batch: Callable[[DataFrame, BatchKey], None],
    options: RunOptions,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to `process_batch`. A failed batch is retried with the same batch key."""
    trigger = (
        {"processingTime": options.follow_every}
        if options.follow_every
        else {"availableNow": True}
    )
    failures = 0
    last_batch_id = None

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal failures, last_batch_id
        # The query id is stored in the checkpoint, so it identifies this consumer across restarts.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, BatchKey(query_id, batch_id))
        if batch_id != last_batch_id:
            failures, last_batch_id = 0, batch_id

    while True:
        try:
            writer = (
                build_stream().writeStream.foreachBatch(handle_batch).trigger(**trigger)
            )
            writer.start(
                outputMode=output_mode, checkpointLocation=options.checkpoint
            ).awaitTermination()
            return
        except Exception:
            failures += 1
            if failures >= options.attempts:
                raise
            _log.warning(
                "Attempt %d of %d failed.", failures, options.attempts, exc_info=True
            )
            time.sleep(options.retry_wait_seconds)


def run_with_state(
    build_stream: Callable[[], DataFrame],
    state: KeyedLog,
    process_batch: Callable[[DataFrame, BatchKey], None],
    options: RunOptions,
) -> None:
    """Like `run_stream`, but skip batches already applied to `state`. The handler must update `state` last."""

    def process_if_new(batch: DataFrame, delivery: BatchKey) -> None:
        if not state.has_applied(batch.sparkSession, delivery):
            process_batch(batch, delivery)

    run_stream(build_stream, process_if_new, options)


@contextmanager
def first_deliveries(
    rows: DataFrame,
    seen: KeyedLog,
    delivery: BatchKey,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[DataFrame]:
    """Yield one row per key not yet in `seen`, and record those keys once the `with` block succeeds.

    `prepare` may add columns. They are computed once per key and stay out of the deduplication shuffle.
    """
    with cached(prepare(rows.dropDuplicates(seen.keys))) as deduplicated:
        new_rows = deduplicated.join(
            seen.rows_for(deduplicated).select(*seen.keys), seen.keys, "anti"
        )
        yield new_rows
        seen.upsert(new_rows.select(*seen.keys), delivery)
