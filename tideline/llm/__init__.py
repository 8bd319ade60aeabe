"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or embeddings):
search, fingerprints, removal of repeated passages, personal data, secrets,
mixing, near duplicates, packing and toxicity. Nothing else in the library
imports this package.
"""
