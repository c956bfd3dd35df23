"""From raw documents to packed training sequences.

Stages run in order; each reads what the one before it wrote::

    from corpus_pipeline import run
    run(spark, "s3a://bucket/corpus")     # holds documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.jaccard_join import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import keep_good
from ledgerline.llm.work import Workspace, arrow_batches
from ledgerline.sources.tables import read_table


#: Texts sent to a Python worker at once, and those that a packing task tokenizes at once.
TEXT_BATCH, PACKING_BATCH = "4m", "1m"
#: Words whose tokens a packing task remembers: few, as its executor runs other stages too.
CACHED_PARTS = 50_000


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps; null, empty and repeated ones are judged like any other."""
    with arrow_batches(spark, TEXT_BATCH):
        return keep_good(docs)


def exact_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text; null counts as empty."""
    return drop_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates; texts without words all stay."""
    with arrow_batches(spark, TEXT_BATCH):
        return drop_near_duplicates(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, their token ids and their places in training sequences.

    An empty text is one piece that holds its end token.
    """
    with arrow_batches(spark, PACKING_BATCH):
        return pack_documents(docs, with_ids=True, cached_parts=CACHED_PARTS)


STAGES = [
    ("quality", quality_stage),
    ("exact_duplicates", exact_stage),
    ("near_duplicates", near_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; each result is written before the next stage."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
