"""Preparing text corpora for language-model training with Spark.

Each module holds one operation over a table of documents or pages:
tokenizing, near-duplicate and substring removal, search, extraction, license
and language detection, quality scoring and benchmark decontamination.
``jobs`` applies them to a folder of Parquet tables.
"""
