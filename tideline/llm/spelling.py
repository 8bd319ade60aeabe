"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Then what they share at the start and at the end adds up to at
least the longer length less one. Words are first brought together by all that
lies outside a short stretch: wherever the edit is, some stretch covers it, and
the rest is equal. So groups stay small, as their words differ in a few
neighbouring characters only. Within groups, code points are compared as
matrices, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_scan import LOWER, UPPER
from .tables import saved

#: Letters that words are made of.
LETTERS = r"A-Za-zÀ-ÿ"
#: Shorter and rarer words are left out: one letter changes their meaning, or they are slips that nobody repeats.
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How many times more frequent a form has to be than its variant.
FORM_RATIO = 10
#: A word is cut into stretches of two characters, or of more if that makes more than this many.
STRETCHES = 8
#: Characters compared at once in a task.
CELLS = 1 << 21


def vocabulary(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: the words of all texts with A-Z in lower case, and how often they occur."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _width(longer):
    """The length of a stretch in words of this length."""
    return F.greatest(F.lit(2), F.ceil(longer / STRETCHES)) if isinstance(longer, Column) else max(2, -(-longer // STRETCHES))


def _grouped(words: DataFrame) -> DataFrame:
    """Each word once for every stretch it may differ in from a word as long or longer, or one shorter."""
    size = F.length("word")
    out = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    width = _width(F.col("longer")).cast("int")
    out = out.select("word", "n", "longer", width.alias("width"),
                     F.explode(F.sequence(F.lit(0), F.floor((F.col("longer") - 1) / width).cast("int"))).alias("stretch"))
    start = F.col("stretch") * F.col("width")
    after = F.greatest(F.lit(0), F.col("longer") - start - F.col("width"))
    return out.select("longer", "stretch", F.xxhash64("stretch", F.left("word", start), F.right("word", after)).alias("rest"), "word", "n")


def _same_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, how many characters are equal from the left."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _matrices(words: pa.Array, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words up to ``longer`` characters, padded with 0 at the end; and from the last to the first."""
    lengths = pc.utf8_length(words).to_numpy()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    starts = np.cumsum(lengths) - lengths
    column = np.arange(longer)
    inside = column < lengths[:, None]
    forward = np.where(inside, points[np.minimum(starts[:, None] + column, len(points) - 1)], 0)
    backward = np.where(inside, points[np.maximum((starts + lengths - 1)[:, None] - column, 0)], 0)
    return forward, backward


def _near_rows(rows: pa.RecordBatch, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words in rows sorted by group, all for words of up to ``longer`` characters.

    Each block of rows is compared with the rows one, two and more places
    below, as far as groups reach, so a task holds one block of pairs at a time.
    """
    rest = rows["rest"].to_numpy()
    stretch = rows["stretch"].to_numpy()
    ends = np.searchsorted(rest, rest, "right")
    first, second, step = [], [], 1
    left = np.flatnonzero(ends > np.arange(len(rest)) + 1)
    used = np.unique(np.concatenate([left, left + 1])) if len(left) else left
    block = max(1, CELLS // longer)
    if len(used) > block:  # many long words: keep only a block of their characters at a time
        matrix = lambda at: _matrices(rows["word"].take(pa.array(at)), longer)
    else:
        place = np.searchsorted(used, np.arange(len(rest)))
        whole = _matrices(rows["word"].take(pa.array(used)), longer) if len(used) else None
        matrix = lambda at: (whole[0][place[at]], whole[1][place[at]])
    while len(left):
        for begin in range(0, len(left), block):
            a = left[begin:begin + block]
            b = a + step
            (a_forward, a_backward), (b_forward, b_backward) = matrix(a), matrix(b)
            start = _same_start(a_forward, b_forward)
            near = (start < longer) & (start + _same_start(a_backward, b_backward) >= longer - 1)
            near &= (a_forward[:, -1] > 0) | (b_forward[:, -1] > 0)  # else both are shorter
            near &= start // _width(longer) == stretch[a]  # a pair may share several groups, but counts in one
            first.append(a[near])
            second.append(b[near])
        step += 1
        left = left[left + step < ends[left]]
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *first]), np.concatenate([empty, *second])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, from both sides: word, near, near_n.

    ``words`` has distinct, non-null words and their numbers of occurrences, n.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([*([kept] if kept else []), batch]).combine_chunks().to_batches()[0]
            group = np.stack([rows["longer"].to_numpy(), rows["rest"].to_numpy()])
            cut = int(np.argmax((group == group[:, -1:]).all(axis=0)))  # the last group may go on in the next batch
            yield from pairs(rows.slice(0, cut))
            kept = rows.slice(cut)
        if kept:
            yield from pairs(kept)

    def pairs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        longer = rows["longer"].to_numpy()
        for start, end in zip(edges := np.flatnonzero(np.diff(longer, prepend=-1)), [*edges[1:], len(longer)]):
            part = rows.slice(start, end - start)
            a, b = (pa.array(x) for x in _near_rows(part, int(longer[start])))
            for one, other in ((a, b), (b, a)):
                yield pa.RecordBatch.from_arrays([part["word"].take(one), part["word"].take(other), part["n"].take(other)],
                                                 names=["word", "near", "near_n"])

    grouped = _grouped(words).repartition("longer", "rest").sortWithinPartitions("longer", "rest")
    return grouped.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root. Each turn doubles how far a word has looked."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "forms")
        reached = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The words of all texts with the form each should have: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals, the first in
    code-point order) if it is ``ratio`` times as frequent as the word, else
    null. ``root`` is where following forms ends, the word itself without a
    form. Null and empty texts have no words; repeated rows count again; other
    columns are not read.
    """
    words = saved(vocabulary(docs, text_col, least_length, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("back"), "near")).alias("best"))
    best = words.join(best, "word", "left").withColumn("form_n", -F.col("best.back"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = saved(best.select("word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(enough, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
