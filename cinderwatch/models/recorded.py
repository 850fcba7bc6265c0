"""Recorded model replies, for replays and audits that must not call the model again."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinderwatch.workspace import save

SCORE_ENDPOINT = "score"
CONFIRM_ENDPOINT = "confirm"


@dataclass
class RecordedModel:
    """Model that looks up replies by `key`. `replies` must have at most one `status` and `body` per key.

    The second call to `ask`, e.g. in a stream, materialises `replies` to avoid recomputing it for every batch.
    """

    replies: DataFrame
    key: str
    _times_asked: int = field(default=0, init=False)

    def ask(self, df: DataFrame, request: Column) -> DataFrame:
        self._times_asked += 1
        if self._times_asked == 2:
            self.replies = save(self.replies)
        joined_df = df.join(
            self.replies.select(self.key, "status", "body"), self.key, "left"
        )
        has_request = request.isNotNull()
        return joined_df.withColumns(
            {name: F.when(has_request, F.col(name)) for name in ("status", "body")}
        )


def first_replies(replies: DataFrame) -> DataFrame:
    """Return the `status` and `body` of the first reply per message and endpoint, ignoring retries."""
    return (
        replies.groupBy("message_id", "endpoint")
        .agg(F.min_by(F.struct("status", "body"), "reply_id").alias("reply"))
        .select("message_id", "endpoint", "reply.*")
    )


def recorded_endpoint(replies: DataFrame, endpoint: str) -> RecordedModel:
    """Create a model that replays the logged replies of one endpoint."""
    return RecordedModel(
        first_replies(replies.where(F.col("endpoint") == endpoint)), "message_id"
    )
