"""Removing passages that repeat word for word, by rolling windows of words.

Every run of half a window's words has a key, and keys found at two places
show where a repeat may be. Only the full windows around these places are
compared, and all but the first place of each repeated window go. Windows overlap into
maximal repeats, as long as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .places import beside, covered, one_per_id, repeated_places
from .tables import saved
from .texts import Hasher, grams, slices, words

#: Words in a repeat, at least.
WINDOW = 20


def _word_grams(hasher: Hasher, data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a document: the document, the first word's number, the hash."""
    starts, ends, first = words(data, bounds)
    hashes = grams(hasher.spans(hasher.running(data), starts, ends), size)
    count = np.maximum(0, np.diff(first) - size + 1)
    doc = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    return doc, place, hashes[first[doc] + place]


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with any: doc_id and ``places``, the words at which an earlier window of words starts again.

    Earlier means a smaller doc_id, or the same document further up. ``places`` packs ascending 32-bit numbers.
    """
    block = window // 2

    def probes(hasher, data, bounds, _):
        doc, place, keys = _word_grams(hasher, data, bounds, block)
        # Only a document of a full window can hold a repeat.
        size = np.bincount(doc, minlength=len(bounds) - 1) + block - 1
        long = size[doc] >= window
        return doc[long], place[long], keys[long]

    def full_windows(hasher, data, bounds, hits):
        doc, place, keys = _word_grams(hasher, data, bounds, window)
        begin = np.searchsorted(doc, np.arange(len(bounds)))
        near = np.zeros(len(doc) + 1, np.int64)
        for i, own in enumerate(hits):
            own = np.frombuffer(own, "<u4").astype(np.int64)
            # A window holds the blocks that start up to half its length after it.
            low, high = np.maximum(0, own - (window - block)), np.minimum(own + 1, begin[i + 1] - begin[i])
            low = np.minimum(low, high)
            np.add.at(near, begin[i] + low, 1)
            np.add.at(near, begin[i] + high, -1)
        keep = np.cumsum(near[:-1]) > 0
        return doc[keep], place[keep], keys[keep]

    docs = one_per_id(docs.select(F.col("doc_id").cast("long"), "text"))
    hits = saved(repeated_places(docs, probes, coarse=True), "block-hits")
    return repeated_places(beside(docs, hits), full_windows, later_only=True)


def deduplicated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, its other words joined by single spaces.

    A word goes if it lies in a window of ``window`` words that started
    earlier in the corpus too. A null text has no words. Rows without doc_id
    are left out; of rows with the same doc_id, the smallest text counts.
    Other columns are not read.
    """
    repeats = saved(repeated_passages(docs, window), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2).to_pylist()
            for row, data, bounds in slices(batch.column(1)):
                starts, ends, first = words(data, bounds)
                raw = data.tobytes()
                out = {"doc_id": batch.column(0).slice(row, len(bounds) - 1), "n_words": np.diff(first), "n_removed": [], "kept": []}
                for i in range(len(bounds) - 1):
                    own = raw[bounds[i]:bounds[i + 1]].split()
                    gone = covered(np.frombuffer(places[row + i] or b"", "<u4").astype(np.int64), window)
                    for a, b in reversed(gone):
                        del own[a:b]
                    out["n_removed"].append(sum(b - a for a, b in gone))
                    out["kept"].append(b" ".join(own).decode())
                yield pa.RecordBatch.from_pydict(out)

    docs = one_per_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return beside(docs, repeats, others=True).select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many repeat earlier passages, and a digest of the others."""
    return deduplicated(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
