"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles, and its sketch the smallest
hashes of these. Documents with equal sets form one class. Classes meet in
inverted lists, keyed by three neighbouring values of a sketch: two sets with
a Jaccard similarity of 0.8 keep such a run in common all but surely (one
pair in ten million misses it), while sets that share a passage rarely do.
The k smallest values of two sketches together estimate their similarity, and
what may be similar is verified on the full sets.

In each list, members are ordered by their smallest hash, so that the most
alike tend to stand together, and each is first compared with the one before
it. These links join most near copies. What is still apart is then compared
in full: in short lists, all pairs of different components. A long list stems
from many near copies or from a passage that many documents hold, where pairs
would grow with the square; there, documents still apart are compared, in
blocks of full sets, with all others that the long lists connect.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.broadcast import small_side
from .graph import components
from .places import FEW_DOCUMENTS, one_per_id
from .tables import saved
from .texts import Hasher, grams, lowered, slices, words

#: Values in a sketch.
SKETCH = 48
#: Members of a list in which all that are still apart are paired.
SHORT_LIST = 64
#: Hashes on either side of a block of comparisons.
BLOCK_HASHES = 1 << 21


def shingle_sets(docs: DataFrame, size: int, smallest: int | None = None) -> DataFrame:
    """Per document: doc_id, n_shingles, identity (a digest of the set) and hashes, in ascending order.

    ``hashes`` holds the ``smallest`` ones, or all. A-Z count as a-z. A text with fewer words than
    ``size`` is one shingle; one without words has none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                data = lowered(data)
                starts, ends, first = words(data, bounds)
                hashes = hasher.spans(hasher.running(data), starts, ends)
                all_grams = grams(hashes, size)
                sets = []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    if b - a >= size:
                        sets.append(np.unique(all_grams[a:b - size + 1]))
                    else:
                        sets.append(grams(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
                kept = [s[:smallest] for s in sets]
                ends = np.cumsum([0, *map(len, kept)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "identity": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "hashes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64)))})

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        read, "doc_id long, n_shingles long, identity binary, hashes array<long>")


def _estimate(a: Column, b: Column) -> Column:
    """Similarity from the smallest values of two sketches together."""
    as_unsigned = lambda c: F.transform(c, lambda x: x.bitwiseXOR(F.lit(-2**63)))
    union = F.slice(F.array_sort(as_unsigned(F.array_union(a, b))), 1, SKETCH)
    return F.size(F.array_intersect(union, as_unsigned(F.array_intersect(a, b)))) / F.size(union)


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: float, floor: float) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are similar: by estimate first, then on the full sets."""
    of = lambda name: classes.select(F.col("doc_id").alias(name), F.col("hashes").alias(f"{name}_hashes"))
    likely = saved(pairs.join(of("a"), "a").join(of("b"), "b").where(
        _estimate(F.col("a_hashes"), F.col("b_hashes")) >= floor).select("a", "b"), "likely-pairs")
    ids = likely.select(F.col("a").alias("doc_id")).unionByName(likely.select(F.col("b").alias("doc_id"))).distinct()
    sets = shingle_sets(docs.join(small_side(ids, 1_000_000), "doc_id", "left_semi"), size)
    sets = saved(sets.dropDuplicates(["doc_id"]).select("doc_id", "hashes"), "full-sets")
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("hashes").alias(f"{name}_hashes"))
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    sized = likely.join(of("a"), "a").join(of("b"), "b").select(
        "a", "b", shared.alias("shared"), (F.size("a_hashes") + F.size("b_hashes") - shared).alias("union"))
    return sized.where(F.col("shared") * 100 >= F.col("union") * round(similarity * 100)).select("a", "b")


def _links_apart(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between members of one area that are in different components.

    ``members`` has area, doc_id, component and hashes, the full set. All
    members outside the area's commonest component are compared with all
    others of the area, so no pair of different components is left out; one
    link from a member to a component is enough.
    """
    sizes = members.groupBy("area", "component").agg(F.count("*").alias("n"), F.sum(F.size("hashes")).alias("hashes")).groupBy(
        "area").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("hashes").alias("total"))
    members = members.join(sizes, "area")
    blocks = F.ceil(F.col("total") / BLOCK_HASHES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    asking = members.where("component != main").select("*", own.alias("i")).select("*", every.alias("j"))
    asked = members.toDF(*members.columns).select("*", own.alias("j")).select("*", every.alias("i"))
    percent = round(similarity * 100)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = {"a": [], "b": []}
        if len(left) and len(right):
            lengths = right["hashes"].map(len).to_numpy()
            values = np.concatenate(right["hashes"].to_numpy())
            order = np.argsort(values, kind="stable")
            ordered, doc = values[order], np.repeat(np.arange(len(right)), lengths)[order]
            ids, component = right["doc_id"].to_numpy(), right["component"].to_numpy()
            for a, label, hashes in zip(left["doc_id"], left["component"], left["hashes"]):
                low, high = np.searchsorted(ordered, hashes), np.searchsorted(ordered, hashes, "right")
                shared = np.bincount(np.concatenate([doc[x:y] for x, y in zip(low, high)]), minlength=len(ids))
                rows = np.flatnonzero((component != label) & (shared * 100 >= (len(hashes) + lengths - shared) * percent))
                _, first = np.unique(component[rows], return_index=True)
                out["a"] += [a] * len(first)
                out["b"] += ids[rows[first]].tolist()
        return pd.DataFrame(out, dtype="int64")

    keys = ["area", "i", "j"]
    return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents are linked if the Jaccard similarity of their shingles of
    ``size`` words is at least ``similarity`` (in whole percent, 0.8 or more).
    Documents without words, null texts too, are linked with nothing. Rows
    with a null doc_id are left out; rows with the same doc_id and text
    repeat. Columns other than doc_id and text are not read.
    """
    if similarity < 0.8:
        raise ValueError("sketches of this size find similarities of 0.8 or more")
    floor = similarity - 4.5 * (similarity * (1 - similarity) / SKETCH) ** 0.5
    sketches = saved(shingle_sets(docs, size, SKETCH), "sketches")
    classes = saved(sketches.where("n_shingles > 0").groupBy("identity").agg(
        F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes")), "classes")

    # Sets of up to five shingles can be similar with only two neighbouring values in common.
    runs = lambda n: F.transform(F.sequence(F.lit(1), F.size("hashes") - n + 1), lambda i: F.xxhash64(
        *[F.element_at("hashes", i + j) for j in range(n)]))
    keys = F.when(F.size("hashes") > 3, F.concat(F.when(F.size("hashes") <= 6, runs(2)).otherwise(F.array().cast("array<long>")),
                                                 F.when(F.size("hashes") > 5, runs(3)).otherwise(F.array().cast("array<long>"))))
    postings = classes.select("doc_id", F.size(keys).alias("keys"), F.shiftright(F.element_at("hashes", 1), 32).cast("int").alias("smallest"),
                              F.explode(F.array_distinct(keys)).alias("key"))
    whole, by_likeness = Window.partitionBy("key"), Window.partitionBy("key").orderBy("smallest", "doc_id")
    lists = saved(postings.select("doc_id", "keys", "key", F.count("*").over(whole).alias("members"), F.min("doc_id").over(whole).alias("head"),
                                  F.lag("doc_id").over(by_likeness).alias("other")).where("members > 1"), "lists")
    short, long = lists.where(F.col("members") <= SHORT_LIST), lists.where(F.col("members") > SHORT_LIST)
    pair = lambda other: (F.least("doc_id", other).alias("a"), F.greatest("doc_id", other).alias("b"))
    pairs = lists.where("other is not null").select(*pair("other")).unionByName(long.where("head != doc_id").select(*pair("head")))
    found = components(saved(_verified(pairs.distinct(), classes, docs, size, similarity, floor), "links"))

    # Lists of two are settled; in longer ones only members still apart need comparing.
    placed = short.where("members > 2").join(found, F.col("doc_id") == F.col("vertex"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    left, right = placed.toDF("key", "a", "a_component"), placed.toDF("key", "b", "b_component")
    pairs = left.join(right, "key").where("a < b and a_component != b_component").select("a", "b").distinct()
    found = components(saved(_verified(pairs, classes, docs, size, similarity, floor), "links"), found)

    # Similar sets share at least an eighth of their keys, so only documents with as many long lists can have missed a link.
    crowded = saved(long.groupBy("doc_id").agg(F.count("*").alias("n"), F.first("keys").alias("keys"), F.collect_set("head").alias("heads")).where(
        "n * 8 >= keys").select("doc_id", "heads"), "crowded")
    areas = crowded.select(F.explode("heads").alias("a"), F.col("doc_id").alias("b"))
    crowded = crowded.select("doc_id")
    if areas.limit(1).count():
        areas = components(areas).join(crowded, F.col("vertex") == F.col("doc_id")).select("doc_id", F.col("component").alias("area"))
        sets = shingle_sets(docs.join(small_side(crowded, 1_000_000), "doc_id", "left_semi"), size).dropDuplicates(["doc_id"])
        members = areas.join(sets, "doc_id").join(found, F.col("doc_id") == F.col("vertex"), "left").select(
            "area", "doc_id", "hashes", F.coalesce("component", "doc_id").alias("component"))
        more = saved(_links_apart(saved(members, "areas"), similarity), "links")
        if more.limit(1).count():
            found = components(more, found)
    component = F.coalesce("component", "head")
    heads = classes.select("identity", F.col("doc_id").alias("head")).join(found, F.col("head") == F.col("vertex"), "left")
    return sketches.select("doc_id", "n_shingles", "identity").join(heads.select("identity", component.alias("component")), "identity", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Near duplicates by shingles of four words, and which document of each group stays."""
    return near_duplicates(docs, size=4).select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays, once.

    Rows without doc_id go; rows with one doc_id become one, with the smallest value of each column.
    """
    kept = near_duplicates(docs, size, similarity).where("doc_id = component_id").select("doc_id").distinct()
    return one_per_id(docs).join(small_side(kept, FEW_DOCUMENTS), "doc_id", "left_semi").select(*docs.columns)
