"""Incremental quality run: daily extracts merged into stored statistics.

Each micro-batch of new extract files changes the statistics stored by the
batch before it and is written as the next version; the scorecard follows from
these, so unique and distinct counts cover all batches. When Structured
Streaming replays a batch after a restart, it rewrites the same version, so no
batch counts twice and the run resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from qualis.functions.rules import UseCase
from qualis.streaming.quality import scorecard_stream


def incremental_scorecard(
    stream: DataFrame, use_case: UseCase, checkpoint: str, state: str, out: str, available_now: bool = True
) -> StreamingQuery:
    """Processes each new batch of ``stream`` once, keeping the statistics under
    ``state`` and the current scorecard in ``out``."""
    return scorecard_stream(stream, use_case, checkpoint, out, available_now, state=state, every="1 hour")
