"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``, where ``folder`` holds
``<table>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, chat_format, exact_dedup, html_extraction, jaccard_join, language_id, packing, ppm_scoring, quality, url_filter,
    vector_search)
from ledgerline.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by five-word shingle similarity of 0.8 or more."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, with a word-end BPE."""
    coded = bpe.encode_texts(read_table(spark, folder, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    return quality.score_documents(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return ppm_scoring.score_documents(read_table(spark, folder, "documents"), held_out)


#: Hosts and path starts to allow or block; the longest that fits a URL decides.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by the character models."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector id."""
    return vector_search.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations in the chat template, as digests of what is read back from it."""
    records = chat_format.conversation_records(turns)
    return chat_format.read_back(chat_format.format_records(records, "conv_id", "record"), "conv_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL and main text."""
    texts = html_extraction.extract_text(read_table(spark, folder, "pages"), url_col="url")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language_id.identify_languages(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
