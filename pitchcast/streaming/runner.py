"""Run a streaming query until its input is drained, with a durable checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(stream: DataFrame, checkpoint: str, path: str | None = None,
          output_mode: str = "append", fmt: str = "parquet",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          query_name: str | None = None, timeout_s: float | None = None):
    """Process everything available now, then stop; returns the finished query,
    whose progress reports (rows read, state kept) stay readable.

    Progress (and join or aggregation state) lives in ``checkpoint``: running
    again on the same checkpoint resumes where the last run stopped, a fresh
    checkpoint replays all input.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        query = writer.format(fmt).option("path", path).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not drain within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query
