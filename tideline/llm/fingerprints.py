"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes ends a chunk wherever it falls below a limit,
so chunk boundaries depend on the text around them and survive edits
elsewhere; a chunk also ends at twice the usual size. Each chunk gives one symbol, and the symbols of a text are its
signature. The limit follows from the text's length: about 24 to 48 chunks,
with a second signature at twice the chunk size. Two fingerprints compare by
edit distance where they have a chunk size in common.

A fingerprint reads ``level:signature:signature`` with two characters per
symbol; chunks of the first signature have about 2^level bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import Hasher, slices

ROLLING_BYTES = 7
#: Chunks wanted in the first signature, at most; the fewest are half as many.
CHUNKS = 48
#: Symbols kept apart in a signature; what follows goes into the last one.
LONGEST = 64
LEAST_LEVEL = 2
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


class Fingerprints:
    """Levels and signatures of a list of texts."""

    def __init__(self, texts: pa.Array, hasher: Hasher) -> None:
        self.level = np.zeros(len(texts), np.int64)
        self.symbols = np.full((2, len(texts), LONGEST), 0xFFFF, np.uint16)
        self.length = np.zeros((2, len(texts)), np.int64)
        for row, data, bounds in slices(texts):
            self._add(row, data, bounds, hasher)

    def _add(self, row: int, data: np.ndarray, bounds: np.ndarray, hasher: Hasher) -> None:
        sizes = np.diff(bounds)
        level = np.maximum(LEAST_LEVEL, np.ceil(np.log2(np.maximum(sizes, 1) / CHUNKS))).astype(np.int64)
        rows = slice(row, row + len(sizes))
        self.level[rows] = level
        sums = hasher.running(data)
        rolling = hasher.windows(sums, ROLLING_BYTES)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        for which in (0, 1):
            limit = np.uint64(1) << (64 - level - which).astype(np.uint64)
            if which == 0:
                first = np.flatnonzero(rolling < limit[doc[:len(rolling)]])
                cuts = first
            else:
                cuts = first[rolling[first] < limit[doc[first]]]
            ends = cuts + ROLLING_BYTES
            ends = ends[ends < bounds[doc[cuts] + 1]]  # within its document, and not at its end
            ends = np.sort(np.concatenate([ends, bounds[1:][sizes > 0]]))
            # A repetitive text may have no boundary for long; none may be over twice the chunk size.
            widest = 2 << (level[doc[ends - 1]] + which)
            begin = np.maximum(np.concatenate([[0], ends[:-1]]), bounds[doc[ends - 1]])
            more = (ends - begin - 1) // widest
            step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
            ends = np.sort(np.concatenate([ends, np.repeat(begin, more) + step * np.repeat(widest, more)]))
            of = doc[ends - 1]
            begin = np.searchsorted(of, np.arange(len(sizes)))
            count = np.searchsorted(of, np.arange(len(sizes)), "right") - begin
            place = np.arange(len(ends)) - begin[of]
            # Beyond the longest signature only the end of the document counts.
            keep = (place < LONGEST - 1) | (place == count[of] - 1)
            ends, of, place = ends[keep], of[keep], np.minimum(place[keep], LONGEST - 1)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            self.symbols[which, row + of, place] = hasher.spans(sums, starts, ends) >> np.uint64(52)
            self.length[which, rows] = np.minimum(count, LONGEST)

    def strings(self) -> list[str]:
        pairs = np.array([a + b for a in ALPHABET for b in ALPHABET])
        out = []
        for i, level in enumerate(self.level.tolist()):
            parts = ["".join(pairs[self.symbols[w, i, :self.length[w, i]]]) for w in (0, 1)]
            out.append(f"{level}:{parts[0]}:{parts[1]}")
        return out

    def likeness(self, rows: np.ndarray, other: Fingerprints, others: np.ndarray) -> np.ndarray:
        """Likeness of pairs, 0 to 1: the best of the signatures at common chunk sizes."""
        best = np.zeros(len(rows))
        for mine, theirs in ((0, 0), (1, 1), (1, 0), (0, 1)):
            same = np.flatnonzero(self.level[rows] + mine == other.level[others] + theirs)
            for part in np.array_split(same, len(same) // 512 + 1):
                a, b = rows[part], others[part]
                best[part] = np.maximum(best[part], signature_likeness(
                    self.symbols[mine, a], self.length[mine, a], other.symbols[theirs, b], other.length[theirs, b]))
        return best


def signature_likeness(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """1 - edit distance (insertions and deletions) / both lengths, for rows of symbols.

    The longest common subsequence comes from one machine word per pair, in
    which each bit stands for a symbol of ``a``. Two empty signatures are alike.
    """
    places = np.arange(LONGEST)
    open_bits = np.full(len(a), ~np.uint64(0))
    for j in range(int(b_length.max(initial=0))):
        hits = (a == b[:, j:j + 1]) & (places < a_length[:, None]) & (j < b_length[:, None])
        hits = np.packbits(hits, axis=1, bitorder="little").view(np.uint64)[:, 0]
        both = open_bits & hits
        open_bits = (open_bits + both) | (open_bits - both)
    common = np.bitwise_count(~open_bits).astype(np.int64)
    total = a_length + b_length
    return np.where(total == 0, 1.0, 2 * common / np.maximum(total, 1))


def neighbouring_texts(docs: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(ids, texts, next_texts)`` to documents beside their successors by doc_id.

    The table is dealt by ranges of doc_id, so its texts move once; the first
    document of each range also goes to the range before, and the first of
    all to the last. Ties go by text; rows without doc_id come last. The
    function gets Arrow arrays and returns a record batch.
    """
    spark = docs.sparkSession
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order"),
                      "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = np.unique(ids.approxQuantile("order", [i / parts for i in range(1, parts)], 0.2 / parts))

    @F.pandas_udf("int")
    def range_of(order):
        import pandas as pd
        return pd.Series(np.searchsorted(cuts, order.to_numpy().astype(np.float64), "right").astype(np.int32))

    ranged = ids.withColumn("range", range_of("order"))
    # At most one row for each range.
    firsts = sorted(ranged.groupBy("range").agg(F.min("order")).collect())
    if not firsts:
        return spark.createDataFrame([], schema)
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    heads = ids.where(F.col("order").isin(list(before)))
    goes_to = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    heads = heads.withColumn("range", F.element_at(goes_to, F.col("order")))
    together = ranged.withColumn("head", F.lit(False)).unionByName(heads.withColumn("head", F.lit(True)))
    together = together.repartition(parts // 3, "range").sortWithinPartitions("range", "head", "order", "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if table.num_rows > 1:
                own = table.slice(0, table.num_rows - 1)
                following = table["text"].combine_chunks().slice(1)
                keep = pa.array(~own["head"].to_numpy())
                own = own.filter(keep)
                if own.num_rows:
                    yield function(own["doc_id"].combine_chunks(), own["text"].combine_chunks(), following.filter(keep))
            held = table.slice(table.num_rows - 1).to_batches()[0]

    return together.select("doc_id", "text", "head").mapInArrow(pairs, schema)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose end is overwritten by the next document's start.

    The last half of the characters (rounded down) gives way to as many from
    the next document by doc_id; the last document takes from the first.
    ``near_edited`` and ``near_next`` are the likeness of the fingerprint to
    the edited copy's and to the next document's. A null text counts as
    empty; repeated rows are kept; columns other than doc_id and text are not read.
    """

    def report(ids: pa.Array, texts: pa.Array, following: pa.Array) -> pa.RecordBatch:
        hasher = Hasher()
        edited = []
        lengths = []
        for text, after in zip(texts.to_pylist(), following.to_pylist()):
            half = len(text) // 2
            edited.append(text[:len(text) - half] + after[:half])
            lengths.append(len(text))
        own, other, following = (Fingerprints(pa.array(x, pa.large_string()), hasher)
                                 for x in (texts, edited, following))
        rows = np.arange(len(ids))
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "n_chars": pa.array(lengths, pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": own.strings(), "edited_fingerprint": other.strings(),
            "near_edited": own.likeness(rows, other, rows), "near_next": own.likeness(rows, following, rows)})

    return neighbouring_texts(docs, report, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")
