"""The corpus operations applied to a folder of Parquet tables.

Each job is a function of ``(spark, tables_dir)`` that reads its whole table and
returns a DataFrame.  Texts and id lists are returned as lengths and checksums,
so that results can be compared without moving the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.bm25_search import search
from equiscan.llm.decontamination import find_contamination
from equiscan.llm.html_extraction import extract_main_text
from equiscan.llm.language_id import LanguageModel, fit_language_model, identify_language
from equiscan.llm.license_scan import license_templates, scan_licenses
from equiscan.llm.phrase_mining import collocations
from equiscan.llm.quality import fit_quality_model, score_quality
from equiscan.llm.sentencepiece_codec import decode, default_model, encode, with_ids_checksum
from equiscan.llm.sharding import assign_shards
from equiscan.llm.simhash_dedup import simhash_components
from equiscan.llm.substring_dedup import substring_dedup
from equiscan.llm.text import fixed_sample, read_table, settle
from equiscan.llm.token_counts import count_tokens, piece_vocabulary

#: A document scored below this is predicted to be of low quality.
LEAST_QUALITY = 0.3
#: Labelled documents that the quality model learns from, at most.
LABELLED_SAMPLE = 12_000
SHARDS = 24


def fold(folds: int) -> Column:
    """The fold of a document by the checksum of its id, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded into token ids and decoded again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = decode(with_ids_checksum(encode(docs).select("doc_id", "ids")))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that occur earlier."""
    out = substring_dedup(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of near-duplicates it belongs to."""
    out = simhash_components(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return out.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """The language model of a corpus, without the third of it that is held out."""
    return fit_language_model(read_table(spark, tables_dir, "documents").where(fold(3) != 1))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, with the held-out rows marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = identify_language(docs, language_model(spark, tables_dir))
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, with the held-out rows marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(fold(5) != 0)
    # The sample is drawn from the labels alone, and is small enough to go to every task.
    chosen = F.broadcast(fixed_sample(labels, LABELLED_SAMPLE))
    model = fit_quality_model(settle(docs.join(chosen, "doc_id").select("text", "quality")))
    return score_quality(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words and greedy word-piece tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, piece_vocabulary(default_model())).drop("text")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, license_templates(spark))


def find_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each hundredth document, out of all."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return search(docs, docs.where("doc_id % 100 = 0"), k=10)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, and what its text weighs.

    The law is ``rows``: shards differ by one document at most.  A further shard
    would move documents between all shards, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_text"))
    return assign_shards(docs, SHARDS, ["doc_id", "_text"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
