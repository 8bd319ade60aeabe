"""Running streaming queries to completion over what has landed, with restarts.

Every query takes a checkpoint folder; progress (files or offsets read) and
operator state live there, so stopping after any micro-batch and starting
again with the same folder continues exactly where the query stopped. The
checkpoint folder belongs on the shared file system the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(stream: DataFrame, checkpoint: str, sink: str | None = None,
                  fmt: str = "parquet", output_mode: str = "append",
                  foreach_batch: Callable[[DataFrame, int], None] | None = None,
                  query_name: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop (``trigger(availableNow=True)``).

    With ``foreach_batch`` each micro-batch goes to that function (used for
    update-mode results and external sinks); otherwise rows are appended to
    ``sink`` in ``fmt``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
