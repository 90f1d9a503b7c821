"""Starting and finishing streaming queries.

Every job takes a `trigger`: an interval such as "5 seconds" runs it
continuously, and `AVAILABLE_NOW` drains what the source holds and stops, for
replays and backfills.  State and progress live in the job's checkpoint
folder, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available-now"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str, name: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger == AVAILABLE_NOW:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w.start()


def finish(queries: Iterable[StreamingQuery], timeout: float | None = None) -> None:
    """Wait until every query has stopped; re-raise the first failure."""
    for q in queries:
        q.awaitTermination(timeout)
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def current_watermark(query: StreamingQuery) -> str | None:
    """The event-time watermark of a running query, as reported by its last
    progress (ISO-8601 text), or None before the first watermark.  Windows that
    end at or before it are closed."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return None if mark in (None, "1970-01-01T00:00:00.000Z") else mark
