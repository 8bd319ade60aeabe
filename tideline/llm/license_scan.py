"""License names and license texts in documents, found by votes on diagonals.

Every pair of neighbouring words is looked up, by its hash, in an index of
word positions in known names and texts. A hit at place p of a document and
place q of a template votes for the diagonal p - q, where the template would
start. A name needs all its votes on one diagonal. A longer text may have words
added or left out, which shifts the votes after them a little, so neighbouring
diagonals are merged, and enough of the template must be found on them.
Documents are read once; only hits and one small row per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.broadcast import small_side

#: What separates words: ASCII other than digits and letters (texts are in lower case by then).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that must match at once in a text; names are matched by pairs.
GRAM = 4
#: Diagonals this near to each other are one finding, and the share of a text's word groups that must be on them.
SLACK, SHARE = 12, 0.5


class Template(NamedTuple):
    """A name or text that shows a license. ``name`` is true if each word has to match, in unbroken order."""

    label: str
    text: str
    name: bool = False


#: Names of licenses, and the wording by which projects state them.
TEMPLATES = (
    Template("mit", "MIT License", name=True),
    Template("apache", "Apache License", name=True),
    Template("gpl", "General Public License", name=True),
    Template("cc", "licensed under CC BY"),
    Template("cc", "licensed under a Creative Commons Attribution"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                    "copies of the Software"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                       "http://www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                    "the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)


def _words(text):
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS, -1), "")


def _index(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Each group of words in the templates: its words, place, template, and how many groups the template has."""
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, body string, name boolean")
    words = rows.select("template", "label", "name", _words(F.col("body")).alias("w"))
    size = F.when(F.col("name") | (F.size("w") < GRAM), 2).otherwise(GRAM)
    places = words.withColumn("groups", F.size("w") - size + 1)
    return places.select("template", "label", "name", "groups", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("at"),
                         F.slice("w", F.col("at") + 1, size).alias("gram")).withColumn("pair", F.xxhash64(F.get("gram", F.lit(0)), F.get("gram", F.lit(1))))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Sequence[Template] = TEMPLATES, share: float = SHARE) -> DataFrame:
    """One row per document: its id, n_words and ``licenses``, an array of (start, end, label, name, share).

    ``start`` and ``end`` count words, the end is exclusive; ``share`` is how
    much of the template was found, 1 for a name. Findings come by start. A
    template has at least two words. Null and empty texts have no words and no
    licenses. Rows with the same id and text count once; rows with the same id
    and different texts stay apart. Other columns are not read.
    """
    w = F.col("w")
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), _words(F.col(text_col)).alias("w"))
    grams = words.select("id", "digest", F.size("w").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(*[F.slice(w, i + 1, F.greatest(F.size(w), F.lit(1))).alias(f"w{i}") for i in range(GRAM)])).alias("place", "g"))
    grams = grams.select("id", "digest", "n_words", "place", "g.*")
    index = small_side(_index(docs, templates))
    same = F.xxhash64("w0", "w1") == index["pair"]
    for i in range(GRAM):  # the words themselves decide, not their hash
        same = same & ((F.size("gram") <= i) | (F.get("gram", F.lit(i)) == F.col(f"w{i}")))
    hits = grams.join(index, same, "left").where("template IS NOT NULL OR place IS NULL OR place = 0")
    doc = ["id", "digest", "n_words"]
    hits = (hits.select(*doc, "template", "label", "name", "groups", "place", (F.col("place") - F.col("at")).alias("diagonal"),
                        F.size("gram").alias("size")).repartition("id", "digest"))

    found = [*doc, "template", "label", "name", "groups", "size"]
    votes = hits.groupBy(*found, "diagonal").agg(
        F.count_distinct("place").alias("votes"), F.min("place").alias("start"), F.max("place").alias("last"))
    along = Window.partitionBy(*found).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("name"), 0).otherwise(SLACK)
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("finding", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*found, "finding").agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("last").alias("last")))
    part = F.least(F.lit(1.0), F.col("votes") / F.col("groups"))
    verified = F.col("template").isNotNull() & (part >= F.when(F.col("name"), 1.0).otherwise(share))
    span = F.struct("start", (F.col("last") + F.col("size")).alias("end"), "label", "name", part.alias("share"))
    return merged.groupBy(*doc).agg(F.array_sort(F.collect_list(F.when(verified, span))).alias("licenses")).select(
        F.col("id").alias(id_col), F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), "licenses")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: how often and where licenses are named, and the labels of all findings.

    ``score`` is the largest share of a license's wording that was found; a
    mere name gives 0.5.
    """
    named = F.filter("licenses", lambda s: s["name"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    start = F.transform(named, lambda s: s["start"].cast("long"))
    sure = F.transform("licenses", lambda s: F.when(s["name"], 0.5).otherwise(s["share"]))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))
