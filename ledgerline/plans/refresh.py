"""One entry point from raw to gold that resumes after a stop.

Each layer is built into a fresh attempt folder under ``target``; once
its outputs are complete, a small progress record naming that attempt is
written.  A rerun with the same ``target`` skips layers whose record
exists and reads their recorded output, so a stop at any point costs at
most the layer that was running, and no completed output is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.layers import bronze_from_raw, gold_from_silver, silver_from_bronze
from ledgerline.plans.raw import ingest_raw_csv
from ledgerline.plans.segments import segment_customers
from ledgerline.plans.storage import gold_report_suite
from ledgerline.plans.trend import monthly_sales_trend
from ledgerline.session import fresh_dir
from ledgerline.sources.parquet import write_new_parquet
from ledgerline.sources.paths import path_exists
from ledgerline.sources.tables import read_table, table_path

# Each layer and its wide table.
LAYERS = {"bronze": "bronze_txn", "silver": "silver_txn", "gold": "gold_retail"}


def _done(spark: SparkSession, target: str, layer: str) -> str | None:
    marker = f"{target}/_progress/{layer}"
    if not path_exists(spark, marker):
        return None
    return spark.read.json(marker).first()["attempt"]


def _mark(spark: SparkSession, target: str, layer: str, attempt: str) -> None:
    spark.createDataFrame([(layer, attempt)], "layer string, attempt string") \
        .coalesce(1).write.mode("overwrite").json(f"{target}/_progress/{layer}")


def raw_to_gold_refresh(spark: SparkSession, folder: str, target: str | None = None,
                        as_of_year: int | None = None, seed: int = 1,
                        stop_after: str | None = None) -> DataFrame:
    """Run raw → bronze → silver → gold in order, resuming from the last completed layer.

    ``target`` defaults to a fresh folder under the work root; pass the
    same one again to resume.  ``stop_after`` ends the run after a layer
    (as an interrupted run would).  Returns the gold wide table, or the
    last layer built when stopped early.
    """
    target = target or fresh_dir(spark, "refresh")
    result = None
    for layer in LAYERS:
        attempt = _done(spark, target, layer)
        if attempt is None:
            attempt = f"{target}/{layer}/attempt-{uuid.uuid4().hex[:12]}"
            if layer == "bronze":
                bronze_from_raw(spark, read_table(spark, folder, "retail_txn"), attempt, seed)
            elif layer == "silver":
                bronze = read_table(spark, _done(spark, target, "bronze"), "bronze_txn")
                silver_from_bronze(spark, bronze, attempt, as_of_year)
            else:
                silver = read_table(spark, _done(spark, target, "silver"), "silver_txn")
                gold_from_silver(spark, silver, attempt)
            _mark(spark, target, layer, attempt)
        result = read_table(spark, attempt, LAYERS[layer])
        if stop_after == layer:
            break
    return result


def gold_folder(spark: SparkSession, target: str) -> str:
    """The folder of the gold tables that a refresh of ``target`` completed."""
    folder = _done(spark, target, "gold")
    if folder is None:
        raise FileNotFoundError(f"no completed gold layer under {target}")
    return folder


def raw_csv_to_reports(spark: SparkSession, csv_path: str, target: str | None = None,
                       as_of_year: int | None = None) -> DataFrame:
    """Raw CSV files → all layers, sales trend and customer segments → the report suite.

    Everything is written under ``target`` (a fresh folder by default), which
    must not hold an earlier run; every report reads the gold tables of this run.
    """
    target = target or fresh_dir(spark, "reports")
    write_new_parquet(ingest_raw_csv(spark, csv_path), table_path(target, "retail_txn"))
    raw_to_gold_refresh(spark, target, target, as_of_year)
    gold = gold_folder(spark, target)
    write_new_parquet(monthly_sales_trend(spark, gold), f"{target}/monthly_sales_trend")
    write_new_parquet(segment_customers(spark, gold), f"{target}/customer_segments")
    return gold_report_suite(spark, gold)
