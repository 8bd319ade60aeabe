"""Running counts per key that continue across micro-batches and restarts.

Each micro-batch's rows are numbered on from the counts that earlier ones
left, in chunks, so many tasks share a key that most rows have. A batch keeps
the new counts of its keys in a folder of its own beside the stream's
checkpoint, and its rows in one under the sink; a batch that runs again after
a stop replaces both, so nothing is lost or repeated.
Rows must arrive in order: every row of a later micro-batch comes after the
rows of earlier ones (files land in order, offsets increase).
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans import ordered

#: Before and after every value of an order column.
FIRST, LAST = -(1 << 62), 1 << 62


def running_counts(keys: Sequence[str], order: Sequence[str], columns: Sequence[str], state: str, sink: str,
                   count_name: str = "cnt", chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: for each row, how many rows of its key arrived up to and including it.

    Writes ``columns`` and the count under ``sink/batch=<id>``, and the counts
    so far of the batch's keys under ``state/batch=<id>``. The first column of
    ``order`` is an integer; rows without it come last in their batch.
    """
    keys, order, columns = list(keys), list(order), list(columns)

    def number(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"_at": F.coalesce(F.col(order[0]).cast("long"), F.lit(LAST)), "_rows": F.lit(1).cast("long")})
        chunking = ordered.plan_chunks(rows, "_at", chunk_rows)
        if batch_id:
            # What was counted before stands as one row per key ahead of the new ones.
            seen = (batch.sparkSession.read.parquet(state).where(F.col("batch") < batch_id)
                    .groupBy(*keys).agg(F.max("seen").alias("_rows")).withColumn("_at", F.lit(FIRST)))
            rows = rows.unionByName(seen, allowMissingColumns=True)
        new = F.col("_at") > FIRST
        (rows.groupBy(*keys).agg(F.sum("_rows").alias("seen"), F.max(new).alias("_new")).where("_new").drop("_new")
         .write.mode("overwrite").parquet(f"{state}/batch={batch_id}"))
        counted = ordered.running(rows, keys, ["_at", *order[1:]], chunking, [ordered.Running(count_name, "sum", F.col("_rows"))])
        counted.where(new).select(*columns, count_name).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return number
