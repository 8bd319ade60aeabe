"""Each stage of the corpus pipeline, and all of them, on made-up documents with odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Toxic texts hold one insult, made up for the test, in most sentences."""
    rng = random.Random(9)
    words = ["river", "level", "gauge", "water", "report", "hour", "storm", "bridge", "rain", "quiet", "north", "field", "mill", "dam"]
    rows, labels = [], []
    for i in range(160):
        toxic = i % 4 == 0
        text = " ".join(rng.choice(["zorgnit"] * 4 + words if toxic else words) for _ in range(rng.randrange(40, 90)))
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, 1, int(toxic)))
    clean = rows[1][1]
    rows += [(500, clean, "en", "s1", len(clean)), (501, clean + " more", "en", None, 0), (502, None, None, None, None), (503, "", "en", "s0", 0),
             (504, clean[::-1] + " write to jo@example.org", "en", "s0", 9), (504, clean[::-1] + " write to jo@example.org", "en", "s0", 9)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    calm = stages["toxicity"](spark, docs, folder)
    assert calm.columns == COLUMNS
    ids = {r.doc_id for r in calm.collect()}
    assert len([i for i in ids if i < 160 and i % 4 == 0]) <= 2 and len([i for i in ids if i < 160 and i % 4]) >= 118
    single = stages["near duplicates"](spark, docs, folder)
    assert single.columns == COLUMNS
    assert sorted(r.doc_id for r in single.collect()) == [*range(160), 502, 503, 504]
    masked = {r.doc_id: r for r in stages["personal data"](spark, docs, folder).collect()}
    assert masked[504].text.endswith("write to <email>") and masked[504].n_chars == len(masked[504].text)
    assert masked[502].text is None and masked[3].text == {r.doc_id: r.text for r in docs.collect()}[3]
    mixed = stages["source mix"](spark, docs, folder)
    assert mixed.columns == COLUMNS
    assert mixed.count() > 160 and mixed.where("text IS NULL OR text = ''").count() == 0
    assert mixed.where(F.length("text") != F.col("n_chars")).count() == 0
    pieces = stages["packing"](spark, docs, folder).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in pieces) <= 2048
    for name, stage in corpus_pipeline.STAGES:
        if name != "toxicity":
            assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 100
    assert os.listdir(folder)
