"""Mixing sources to target weights by exact quotas.

Every source gets a quota of words from its weight. Its documents are dealt
into blocks at random, and whole blocks are drawn, in a random order, until
the quota is full; the last one is drawn in part. The drawn blocks then go
down a splitting tree: at each node a random half goes left, so the number
from each source on either side follows the multivariate hypergeometric law
while the sums stay exact. The leaves are output shards, each a
representative sample of the mix, shuffled on its own.

Blocks are so large that there are at most ``MOST_BLOCKS`` and one for each
source, so the tree works on a small table whatever the corpus holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.broadcast import small_side
from .places import FEW_DOCUMENTS, one_per_id
from .tables import saved

#: Weights of the sources, in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most times a source may be repeated.
MOST_REPEATS = 2
#: Words in a block, unless that made more than MOST_BLOCKS.
BLOCK_WORDS = 1 << 14
MOST_BLOCKS = 1 << 15
WORD = r"[^\x20\x09-\x0D]+"


def _number(*values: Column) -> Column:
    """A random but repeatable number from the values."""
    return F.xxhash64(F.lit("mix"), *values)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: its words, and the words the mix should take from it.

    ``sizes`` has ``source`` and ``size``. Sources take the weights in code
    point order, null last. A source whose part would exceed ``most_repeats``
    times its words stops there and the rest is shared by weight again, which
    ends at one common number of words per weight, ``level``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(ordered)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    sources = sources.select("source", "source_size", rank.alias("source_no"), weight.alias("weight"),
                             (F.col("source_size") * most_repeats).alias("most"))
    # The sources that stop early are those with the fewest words per weight.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    sources = sources.withColumn("level", level)
    return sources.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_repeats: int = MOST_REPEATS, depth: int = 4) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and ``draws``.

    ``draws`` is an array of (round, shard, place, words): the document goes
    into ``shard`` (one of 2^depth) at the rank of ``place`` with its first
    ``words`` words, once for each round that draws it. It is empty for a
    document left out. Only the last document drawn from a source is cut.

    ``docs`` needs doc_id, source and text; other columns are not read. A
    null text has no words and is never drawn. Repeated rows count as
    documents of their own. The same rows give the same mix.
    """
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "mix-sizes")
    targets = saved(source_targets(sized, weights, share, most_repeats), "mix-targets")
    block_words = F.greatest(F.lit(float(BLOCK_WORDS)), F.sum("source_size").over(Window.partitionBy()) / MOST_BLOCKS)
    targets = targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)))

    dealt = sized.alias("d").join(small_side(targets).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "d.source", "size", "source_size", "target", "source_no",
        F.pmod(_number(F.lit(0), "doc_id", "size"), "blocks").alias("block"))
    in_block = Window.partitionBy("source_no", "block").orderBy(_number(F.lit(1), "doc_id", "size"), "doc_id", "size")
    dealt = dealt.withColumn("before", F.sum("size").over(in_block) - F.col("size"))

    # Each round goes once through the blocks of every source whose quota is not yet full.
    quotas = dealt.groupBy("source_no", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    quotas = quotas.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    permuted = Window.partitionBy("source_no", "round").orderBy(_number("source_no", "round", "block"), "block")
    left = (F.round("target").cast("long") - F.col("round") * F.col("source_size")
            - (F.sum("words").over(permuted) - F.col("words")))
    drawn = quotas.withColumn("quota", F.least("words", left)).where("quota > 0").select(
        "source_no", "block", "round", "quota", F.lit(0).alias("node"))
    for level in range(depth):
        order = Window.partitionBy("node").orderBy(_number(F.lit(level), "source_no", "block", "round"),
                                                   "source_no", "block", "round")
        right = F.row_number().over(order) * 2 > F.count("*").over(Window.partitionBy("node")) + F.col("node") % 2
        drawn = drawn.withColumn("node", F.col("node") * 2 + right.cast("int"))
    drawn = drawn.groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("round", "node", "quota"))).alias("rounds"))

    draws = F.transform("rounds", lambda r: F.struct(
        r["round"].alias("round"), r["node"].alias("shard"),
        _number(F.lit(2), "doc_id", "size", r["round"]).alias("place"),
        F.greatest(F.lit(0), F.least("size", r["quota"] - F.col("before"))).alias("words")))
    return dealt.join(drawn, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(F.filter(draws, lambda d: d["words"] > 0),
                   F.expr("cast(array() as array<struct<round:int,shard:int,place:bigint,words:bigint>>)")).alias("draws"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, once for each time they are drawn.

    Rows come grouped by shard and shuffled within it. A document drawn in
    part keeps its first words; one without words is never drawn. Rows without
    doc_id are left out; rows with one doc_id become one, with the smallest
    value of each column. A column named n_chars is brought up to date.
    """
    columns = docs.columns
    docs = one_per_id(docs)
    drawn = mix(docs, **settings).select(F.col("doc_id").alias("drawn_id"), F.col("size").alias("drawn_size"),
                                         F.explode("draws").alias("draw"))
    drawn = small_side(saved(drawn, "mix-draws"), FEW_DOCUMENTS)
    out = docs.select("doc_id", F.struct(*columns).alias("row")).join(drawn, F.col("doc_id") == F.col("drawn_id"))
    text, words = F.col("row.text"), F.col("draw.words")
    last = F.element_at(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", words + 1), -1)
    text = F.when(words < F.col("drawn_size"), text.substr(F.lit(1), F.length(text) - F.length(last))).otherwise(text)
    # A shard is cut along its random order, so that it isn't one task's work.
    stretch = F.shiftright("draw.place", 58)
    out = out.repartition("draw.shard", stretch).sortWithinPartitions("draw.shard", "draw.place")
    changed = {"text": text}
    if "n_chars" in columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return out.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    words = F.aggregate("draws", F.lit(0).cast("long"), lambda acc, d: acc + d["words"])
    return mix(docs).select("doc_id", "size", "source_size", "target", words.alias("taken"))
