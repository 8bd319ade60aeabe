"""Fill-in-the-middle training texts: each text is cut in three and its middle moved to the end.

Cuts are counted in characters, but texts are UTF-8 bytes. The bytes are
viewed as 64-bit words, in which arithmetic on all eight bytes at once marks
those that end a character. A running sum of the marks finds the word that
holds a cut, and a running sum inside that word finds the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import slices

#: Marks before the prefix, the suffix and the middle. Their first character occurs in them only once.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged; and of 100 such texts, how many start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class Characters:
    """Positions of whole characters in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        starts = ~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _ONES
        #: 1 in each byte that ends a character, which the next byte's start tells.
        self.ends = (starts[:-1] >> np.uint64(8)) | (starts[1:] << np.uint64(56))
        self.before = np.zeros(len(self.ends) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.ends), out=self.before[1:])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte position after the ``number``-th character, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        so_far = self.ends[word] * _ONES  # in each byte, the marks up to it
        rank = (number - self.before[word]).astype(np.uint64)
        reached = ((so_far | _HIGH) - rank * _ONES) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def _draws(ids: list, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each id, the same in every run."""
    digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: its id, n_chars, form, prefix_chars, middle_chars and the new text, ``output``.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle)
    or "plain" for a text that stays as it is; then the two lengths are null.
    Empty and null texts stay plain and give an empty text, and so does a text
    that holds one of the marks. Both cuts are drawn from the id and the seed,
    anywhere from before the first character to after the last. Repeated rows
    are kept and get the same result; a null id draws as one more id. Other
    columns are not read.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_chars", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType())])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.columns
            held = [pc.fill_null(pc.match_substring(column, m.decode()), False).to_numpy(zero_copy_only=False) for m in marks]
            marked = np.logical_or.reduce(held)
            for row, data, bounds in slices(column):
                here = slice(row, row + len(bounds) - 1)
                chars = Characters(data)
                first = chars.count(bounds)
                n = np.diff(first)
                draws = _draws(ids[here].to_pylist(), seed)
                cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                at = np.where(cuts > 0, chars.end_of(np.maximum(first[:-1, None] + cuts, 1)), bounds[:-1, None])
                plain = (n == 0) | marked[here] | (draws[:, 2] % 100 >= rearranged)
                forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
                text, outputs = data.tobytes(), []
                for form, start, (a, b), end in zip(forms, bounds[:-1], at, bounds[1:]):
                    prefix, suffix = marks[0] + text[start:a], marks[1] + text[b:end]
                    outputs.append(text[start:end] if form == "plain" else b"".join(
                        [prefix, suffix, marks[2], text[a:b]] if form == "psm" else [suffix, prefix, marks[2], text[a:b]]))
                yield pa.RecordBatch.from_arrays(
                    [ids[here], pa.array(n), pa.array(forms.tolist(), pa.string()), pa.array(cuts[:, 0], mask=plain),
                     pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.string())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(rearrange, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    after = lambda mark: F.substring(output, F.locate(mark, output) + len(mark), F.length(output))
    until = lambda text, mark: F.substring_index(text, mark, 1)
    return (F.when(form == "psm", F.concat(until(after(PREFIX), SUFFIX), after(MIDDLE), until(after(SUFFIX), MIDDLE)))
            .when(form == "spm", F.concat(until(after(PREFIX), MIDDLE), after(MIDDLE), until(after(SUFFIX), PREFIX)))
            .otherwise(output))


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Per document: its length, form and cuts, and digests of the new text and of the original restored from it."""
    return fill_in_middle(docs).select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
