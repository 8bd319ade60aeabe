"""Last-write-wins sinks keyed by id: key-value hashes and search indexes.

The final state of such a sink is, per key, the row written last. Instead of
sending every row, the jobs reduce to that row first with ``max_by`` (a
partial aggregate, so hot keys collapse inside each task), then send one
write per key. Replaying a batch after a failure writes the same values
again, so the sinks are idempotent.

Transports take a client factory that runs on the executors: each partition
opens one client, sends its writes in pipelines or bulk requests, and closes
the client, also on failure.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, value: Column,
                   key_name: str = "field", value_name: str = "value") -> DataFrame:
    """One row per ``key``: the ``value`` of its row with the largest ``order``."""
    return df.groupBy(F.col(key).alias(key_name)).agg(F.max_by(value, F.col(order)).alias(value_name))


def _batched(rows: Iterable, size: int) -> Iterator[list]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def upsert_hash(entries: DataFrame, client_factory: Callable[[], object], hash_name: str,
                pipeline_size: int = 500) -> None:
    """Set ``field -> value`` in one key-value hash (``HSET``), one pipeline per batch of rows.

    ``client_factory()`` returns a client with ``hset(name, mapping=...)``
    (as redis-py's) and ``close()``.
    """
    def send(rows: Iterator) -> None:
        client = client_factory()
        try:
            for batch in _batched(rows, pipeline_size):
                client.hset(hash_name, mapping={r["field"]: r["value"] for r in batch})
        finally:
            client.close()

    entries.select("field", "value").foreachPartition(send)


def bulk_index(docs: DataFrame, client_factory: Callable[[], object], index: str,
               bulk_size: int = 1000) -> None:
    """Index ``doc_id -> source`` documents with bulk requests of ``bulk_size`` actions.

    ``client_factory()`` returns a client with ``bulk(actions)`` taking
    ``[{"index": index, "id": ..., "source": ...}, ...]`` and ``close()``.
    The bulk size only changes how requests are cut, not the final index.
    """
    def send(rows: Iterator) -> None:
        client = client_factory()
        try:
            for batch in _batched(rows, bulk_size):
                client.bulk([{"index": index, "id": r["doc_id"], "source": r["source"]}
                             for r in batch])
        finally:
            client.close()

    docs.select("doc_id", "source").foreachPartition(send)
