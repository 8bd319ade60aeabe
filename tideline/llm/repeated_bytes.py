"""Removing every copy of long repeated strings, by the intervals of a suffix array.

Two equal strings of ``WIDTH`` bytes contain the same anchor, the byte at
which the smallest hash of a short gram starts. Anchors whose gram occurs
once in the corpus can't lie in a repeat; the others are gathered by gram,
each with the bytes around it. Within a gram, the suffixes from the anchors on are
sorted and the lengths of common prefixes of neighbours computed. A scan with
a stack then gives the tree of common-prefix intervals: all suffixes that
share a prefix, for each length at which some drop out. Inside an interval
the preceding bytes are compared the same way; where they differ, the repeat
can't be extended to the left, and it is maximal. All its occurrences are
reported, not just neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .places import beside, one_per_id, repeated_places
from .tables import saved
from .texts import Hasher, slices

#: Bytes in a repeat, at least, and bytes in a gram.
WIDTH, GRAM = 200, 32
#: Bytes before an anchor that a repeat of WIDTH bytes can hold.
BEFORE = WIDTH - GRAM
AROUND = BEFORE + WIDTH
SLICE = 2 << 20
#: Rows compared at once, unless one anchor has more.
ROWS = 2048


def anchors(hasher: Hasher, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` of the smallest gram of each string of WIDTH bytes within a document, and the grams' hashes."""
    hashes = hasher.windows(hasher.running(data), GRAM)
    span = BEFORE + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64), hashes[:0]
    bits = np.uint64(max(24, len(data).bit_length()))
    # The place stands in the low bits, so of equal grams the first is the smallest.
    ranked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.pad(ranked, (0, -len(ranked) % span), constant_values=np.uint64(2**64 - 1)).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - span + 1
    smallest = np.minimum(behind[:count], ahead[span - 1:span - 1 + count])
    doc_end = np.repeat(bounds[1:], np.diff(bounds))[:count]
    within = np.arange(count) + WIDTH <= doc_end
    places = np.unique(smallest[within] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places, hashes[places]


def common(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the next, from the start."""
    differ = rows[1:] != rows[:-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])


def intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals of sorted suffixes: (first, last, length), from the prefixes neighbours share."""
    stack = [(0, -1)]
    for i, length in enumerate([*shared, -1]):
        first = i
        while stack and stack[-1][1] > length:
            first, longest = stack.pop()
            yield first, i, longest
        if length >= 0 and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def sorted_rows(rows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The order of rows that hold ``room`` bytes and then zeros; each comes before those that go on after it."""
    by_room = np.argsort(room, kind="stable")
    return by_room[np.argsort(np.ascontiguousarray(rows[by_room]).view(f"S{rows.shape[1]}").ravel(), kind="stable")]


def repeats_at_anchor(gram: np.ndarray, before: np.ndarray, after: np.ndarray, room_before: np.ndarray,
                      room_after: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Maximal repeats through each anchor: rows of their occurrences, bytes each takes before its anchor, bytes after.

    Rows with equal ``gram`` have the same anchor. ``before`` holds the preceding bytes, nearest first; the rooms say how
    many bytes really exist. All rows are sorted together, as most anchors have only a few.
    """
    # Bytes of neighbouring documents would sort a short row between two that share more than it has.
    before, after = (np.where(np.arange(rows.shape[1]) < room[:, None], rows, np.uint8(0))
                     for rows, room in ((before, room_before), (after, room_after)))
    order = sorted_rows(after, room_after)
    order = order[np.argsort(gram[order], kind="stable")]
    shared = np.minimum(common(after[order]), np.minimum(room_after[order][1:], room_after[order][:-1]))
    shared[gram[order][1:] != gram[order][:-1]] = -1  # no interval goes on to the next anchor
    found = np.array([x for x in intervals(shared.tolist()) if x[2] + before.shape[1] >= WIDTH], np.int64).reshape(-1, 3)
    rank = np.empty(len(order), np.int64)
    rank[sorted_rows(before, room_before)] = np.arange(len(order))
    sizes = found[:, 1] - found[:, 0] + 1
    # An anchor's intervals lie in each other, so their rows together can be many more than there are.
    for some in np.split(found, np.flatnonzero(np.diff(np.cumsum(sizes) // ROWS)) + 1) if len(found) else ():
        first, last, length = some.T
        size = last - first + 1
        interval = np.repeat(np.arange(len(some)), size)
        rows = order[np.arange(len(interval)) + np.repeat(first - np.cumsum(size) + size, size)]
        rows = rows[np.lexsort((rank[rows], interval))]
        left = np.minimum(common(before[rows]), np.minimum(room_before[rows][1:], room_before[rows][:-1]))
        left[interval[1:] != interval[:-1]] = 0
        best = np.maximum(np.append(left, 0), np.concatenate([[0], left]))
        long = best + length[interval] >= WIDTH
        yield rows[long], best[long], length[interval][long]


_ROW = "target long, grams binary, digests binary, ids binary, places binary, before binary, after binary, around binary"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, first, end) that are in a string of WIDTH bytes found elsewhere too; they may overlap."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(hasher, data, bounds, _):
        places, keys = anchors(hasher, data, bounds)
        doc = np.searchsorted(bounds, places, "right") - 1
        return doc, places - bounds[doc], keys

    hits = saved(repeated_places(docs, find, slice_bytes=SLICE), "anchor-hits")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids, own = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for row, data, bounds in slices(batch.column(1), SLICE // 4):
                own_places = [np.frombuffer(x, "<u4") for x in own[row:row + len(bounds) - 1]]
                doc = np.repeat(np.arange(len(own_places)), list(map(len, own_places)))
                at = np.concatenate(own_places).astype(np.int64) + bounds[doc]
                before = np.minimum(BEFORE, at - bounds[doc])
                after = np.minimum(WIDTH, bounds[doc + 1] - at)
                sums = hasher.running(data)
                grams = hasher.spans(sums, at, at + GRAM)
                digest = hasher.spans(sums, at - before, at + after) + (before * 512 + after).astype(np.uint64)
                padded = np.pad(data, (BEFORE, WIDTH))
                # Of equal surroundings in this slice one goes out; a second one shows that they repeat.
                order = np.lexsort((digest, grams))
                new = np.ones(len(order), bool)
                new[1:] = (digest[order][1:] != digest[order][:-1]) | (grams[order][1:] != grams[order][:-1])
                again = np.ones(len(order), bool)
                again[:-1] = new[1:]
                repeated = order[~(new & again)]
                sent = order[new]
                target = (grams[sent] % np.uint64(parts)).astype(np.int64)
                for t in [*np.unique(target).tolist(), -1]:
                    some = sent[target == t] if t >= 0 else repeated
                    around = padded[at[some][:, None] + np.arange(AROUND)] if t >= 0 else np.zeros(0, np.uint8)
                    yield pa.RecordBatch.from_pydict({
                        "target": pa.array([t], pa.int64()), "grams": [grams[some].tobytes()], "digests": [digest[some].tobytes()],
                        "ids": [ids[row + doc[some]].tobytes()], "places": [(at - bounds[doc])[some].tobytes()],
                        "before": [before[some].tobytes()], "after": [after[some].tobytes()], "around": [around.tobytes()]})

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        ids, places, before, after = (read(name, np.int64) for name in ("ids", "places", "before", "after"))
        if rows["target"].iloc[0] < 0:
            full = before + after >= WIDTH
            return pd.DataFrame({"doc_id": ids[full], "first": (places - before)[full], "end": (places + after)[full]})
        grams, digests, around = read("grams", np.uint64), read("digests", np.uint64), read("around", np.uint8).reshape(-1, AROUND)
        order = np.lexsort((digests, grams))
        new = np.ones(len(order), bool)
        new[1:] = (digests[order][1:] != digests[order][:-1]) | (grams[order][1:] != grams[order][:-1])
        again = np.ones(len(order), bool)
        again[:-1] = new[1:]
        copies = order[~(new & again) & (before + after >= WIDTH)[order]]
        out = [(ids[copies], (places - before)[copies], (places + after)[copies])]
        # Equal surroundings share one suffix; what it repeats, all of them repeat.
        start = np.flatnonzero(new)
        distinct = order[start]
        size = np.diff(np.append(start, len(order)))
        _, gram, copies = np.unique(grams[distinct], return_inverse=True, return_counts=True)
        shared = np.flatnonzero(copies[gram] > 1)
        begins = np.flatnonzero(np.diff(gram[shared], prepend=-1))
        for own in np.split(shared, begins[np.flatnonzero(np.diff(begins // ROWS)) + 1]):
            near = around[distinct[own]]
            for members, left, right in repeats_at_anchor(gram[own], near[:, :BEFORE][:, ::-1], near[:, BEFORE:],
                                                          before[distinct[own]], after[distinct[own]]):
                copies = size[own[members]]
                every = order[np.repeat(start[own[members]] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
                out.append((ids[every], places[every] - np.repeat(left, copies), places[every] + np.repeat(right, copies)))
        ids, first, end = (np.concatenate(x) for x in zip(*out))
        return pd.DataFrame({"doc_id": ids, "first": first, "end": end}).drop_duplicates()

    near = beside(docs, hits).select("doc_id", "text", "places")
    return near.mapInArrow(send, _ROW).groupBy("target").applyInPandas(match, "doc_id long, first long, end long")


def merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that spans cover together."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > reach[:-1]
    return first[new], reach[np.append(new[1:], True)] if len(first) else reach


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are in no repeat.

    A null text has no bytes. What is kept may break a character in two, so it is binary. Rows without doc_id are left out; of
    rows with the same doc_id, the smallest text counts. Other columns are not read.
    """
    docs = one_per_id(docs.select(F.col("doc_id").cast("long"), "text"))
    spans = saved(repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("spans")).select(
        "doc_id", F.col("spans.first").alias("first"), F.col("spans.end").alias("end")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, ends = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for row, data, bounds in slices(batch.column(1)):
                out = {"doc_id": batch.column(0).slice(row, len(bounds) - 1), "n_bytes": np.diff(bounds), "n_removed": [], "n_spans": [], "kept": []}
                for i in range(len(bounds) - 1):
                    own = data[bounds[i]:bounds[i + 1]]
                    first, end = merged(np.array(firsts[row + i] or [], np.int64), np.array(ends[row + i] or [], np.int64))
                    keep = np.zeros(len(own) + 1, np.int64)
                    keep[first] += 1
                    keep[end] -= 1
                    out["n_removed"].append(int((end - first).sum()))
                    out["n_spans"].append(len(first))
                    out["kept"].append(own[np.cumsum(keep[:-1]) == 0].tobytes() if len(first) else own.tobytes())
                yield pa.RecordBatch.from_pydict(out)

    return beside(docs, spans, others=True).select("doc_id", "text", "first", "end").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are in repeats, in how many runs, and a digest of the others."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
