"""Which places in a corpus hold something that is also elsewhere.

Places (words or bytes of documents) carry a key, and places with equal keys
are found across all documents. There may be one place for nearly every word,
so they don't travel as rows: each slice of documents sorts its keys once,
settles what repeats within itself, and sends one packed run of distinct keys
to each part of the key space. A key is sent once per slice however often it
occurs, so frequent ones don't pile up. Each part sends back the places that
repeat, and these are put together by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.broadcast import small_side
from .texts import SLICE_BYTES, Hasher, slices

#: Most ids sent to every task.
FEW_DOCUMENTS = 1_000_000
#: Bytes of text whose places are sent together.
SLICE = 8 << 20
_ROW = "target long, slice long, keys binary, places binary, ids binary"


def packed(values: np.ndarray) -> bytes:
    """Ascending or small numbers by byte planes, which shuffle compression shrinks well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def one_per_id(docs: DataFrame) -> DataFrame:
    """Documents with an id, and one row for each; the texts only move if ids repeat."""
    docs = docs.where("doc_id is not null")
    repeats = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return docs.groupBy("doc_id").agg(*[F.min(c).alias(c) for c in docs.columns if c != "doc_id"]) if repeats else docs


def beside(docs: DataFrame, extra: DataFrame, others: bool = False) -> DataFrame:
    """Documents with their row of ``extra``; with ``others``, also those without one.

    Only texts that have such a row move, as long as the list of their ids is short enough to be sent to every task.
    """
    ids = small_side(extra.select("doc_id"), FEW_DOCUMENTS)
    found = docs.join(ids, "doc_id", "left_semi").join(extra, "doc_id")
    return found.unionByName(docs.join(ids, "doc_id", "left_anti"), allowMissingColumns=True) if others else found


def repeated_places(docs: DataFrame, find: Callable, later_only: bool = False, coarse: bool = False,
                    slice_bytes: int = SLICE) -> DataFrame:
    """Per document with any: doc_id and ``places``, ascending 32-bit numbers, whose keys also occur elsewhere.

    ``find(hasher, data, bounds, extra)`` gets a slice of documents and returns
    for each place its document (by order), its number in the document, and a 64-bit key. ``extra`` holds the
    values of a third column of ``docs``, if there is one. With ``later_only``
    the first place of each key, by doc_id and number, is not given. With
    ``coarse``, keys count by a good 32 bits only, so a few others may come along.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys are spread over the parts by multiplication: the top bits of the product are the part.
    spare = max(16, parts.bit_length())
    low, top = np.uint64(spare), np.uint64(64 - spare)

    def search(hasher: Hasher, data: np.ndarray, bounds: np.ndarray, extra: list | None) -> list[np.ndarray]:
        """What ``find`` gives for the whole slice, a small piece at a time, as hashing takes many times a text's size."""
        found, begin = [], 0
        while begin < len(bounds) - 1:
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + SLICE_BYTES, "right")) - 1)
            doc, place, keys = find(hasher, data[bounds[begin]:bounds[end]], bounds[begin:end + 1] - bounds[begin],
                                    extra and extra[begin:end])
            found.append((doc + begin, place, keys))
            begin = end
        return [np.concatenate(x) for x in zip(*found)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, number = Hasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in slices(batch.column(1), slice_bytes):
                size = len(bounds) - 1
                extra = batch.column(2).slice(row, size).to_pylist() if batch.num_columns > 2 else None
                own = ids[row:row + size]
                doc, place, keys = search(hasher, data, bounds, extra)
                if not len(keys):
                    continue
                number += 1
                rank = np.empty(size, np.int64)
                rank[np.argsort(own, kind="stable")] = np.arange(size)
                at = (rank[doc].astype(np.uint64) << np.uint64(32)) | place.astype(np.uint64)
                order = np.argsort(at)
                order = order[np.argsort(keys[order], kind="stable")]
                keys, at = keys[order], at[order]
                scaled = (keys >> low) * np.uint64(parts)
                if coarse:
                    keys = (scaled >> (top - np.uint64(32))) & np.uint64(0xFFFFFFFF)
                    same = (keys[1:] == keys[:-1]) & (scaled[1:] >> top == scaled[:-1] >> top)
                else:
                    same = keys[1:] == keys[:-1]
                first = np.concatenate([[True], ~same])
                known = ~first if later_only else np.concatenate([same, [False]]) | ~first
                target = (scaled[first] >> top).astype(np.int64)
                keys, sent = keys[first], at[first]
                cuts = np.searchsorted(target, np.arange(parts + 1))
                full = np.flatnonzero(np.diff(cuts))
                own = np.sort(own, kind="stable")
                rows = {"target": [*full.tolist(), -number], "slice": [number] * (len(full) + 1), "keys": [], "places": [], "ids": []}
                for a, b in zip(cuts[full], cuts[full + 1]):
                    rows["keys"].append(packed(np.diff(keys[a:b], prepend=np.uint64(0))))
                    rows["places"].append(packed(sent[a:b]))
                    rows["ids"].append(own.tobytes() if later_only else b"")
                rows["keys"].append(b"")
                rows["places"].append(packed(at[known]))
                rows["ids"].append(own.tobytes())
                yield pa.RecordBatch.from_pydict(rows, schema=arrow)

    arrow = pa.schema([("target", pa.int64()), ("slice", pa.int64()), ("keys", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["target"].iloc[0] < 0:
            return rows
        rows = rows.sort_values("slice")
        keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in rows["keys"]]
        places = [unpacked(x) for x in rows["places"]]
        source = np.repeat(np.arange(len(rows)), [len(k) for k in keys])
        keys, places = np.concatenate(keys), np.concatenate(places)
        if later_only:
            ids = np.concatenate([np.frombuffer(i, np.int64)[(p >> np.uint64(32)).astype(np.int64)]
                                  for i, p in zip(rows["ids"], np.split(places, np.flatnonzero(np.diff(source)) + 1))])
            order = np.lexsort((places & np.uint64(0xFFFFFFFF), ids, keys))
        else:
            order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        hit = np.zeros(len(keys), bool)
        hit[order[1:]] = same
        if not later_only:
            hit[order[:-1]] |= same
        found = np.unique(source[hit])
        return pd.DataFrame({"target": 0, "slice": rows["slice"].to_numpy()[found], "keys": b"",
                             "places": [packed(places[hit & (source == i)]) for i in found], "ids": b""})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.unique(np.concatenate([unpacked(x) for x in rows["places"]]))
        ids = np.frombuffer(max(rows["ids"], key=len), np.int64)
        doc, first = np.unique((places >> np.uint64(32)).astype(np.int64), return_index=True)
        return pd.DataFrame({"doc_id": ids[doc], "places": [x.tobytes() for x in np.split(
            (places & np.uint64(0xFFFFFFFF)).astype("<u4"), first[1:])][:len(doc)]})

    return docs.mapInArrow(send, _ROW).groupBy("target").applyInPandas(match, _ROW).groupBy("slice").applyInPandas(
        gather, "doc_id long, places binary")


def covered(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The union of the spans [place, place + width), for ascending places."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) > width) + 1
    return list(zip(places[np.concatenate([[0], cut])].tolist(), (places[np.concatenate([cut - 1, [-1]])] + width).tolist()))
