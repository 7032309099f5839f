"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes what the one before it kept and is written as Parquet in the
session's shared folder, so that a lost executor costs no more than a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm import jobs
from equiscan.llm.decontamination import remove_contaminated
from equiscan.llm.language_id import UNKNOWN, identify_language
from equiscan.llm.sentencepiece_codec import encode
from equiscan.llm.simhash_dedup import keep_one_per_component
from equiscan.llm.substring_dedup import substring_dedup
from equiscan.llm.text import read_table
from equiscan.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; those that are null or have no letter go."""
    found = identify_language(docs, jobs.language_model(spark, tables_dir))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return keep_one_per_component(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without passages that an earlier one holds; ``n_chars`` follows the text."""
    cut = substring_dedup(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    out = encode(docs.select("doc_id", "lang", "source", "text"), decoded=True)
    return out.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's table."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
