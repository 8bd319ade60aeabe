"""Jobs over a folder of corpus tables: documents, labels and embeddings as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (fill_in_middle, fingerprints, identifiers, license_scan, mixing, near_duplicates, neighbours, packing,
               repeated_bytes, repeated_words, secret_scan, toxicity)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary that packing uses, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_of_every(_table(spark, base_dir, "embeddings"))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of words that appeared before."""
    return repeated_words.repeated_words_report(_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stands in each document."""
    return identifiers.identifier_report(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mixing_report(_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near duplicates, and the document of each that stays."""
    return near_duplicates.duplicate_report(_table(spark, base_dir, "documents"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which training sequence holds each piece of each document."""
    return packing.pack(_table(spark, base_dir, "documents"), tokenizer_file())


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where secrets stand in each document."""
    return secret_scan.secret_report(_table(spark, base_dir, "documents"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without long strings found elsewhere too."""
    return repeated_bytes.repeated_bytes_report(_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licenses each document names or quotes."""
    return license_scan.license_report(_table(spark, base_dir, "documents"))


def middle_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training."""
    return fill_in_middle.fill_in_middle_report(_table(spark, base_dir, "documents"))
