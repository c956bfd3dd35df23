"""Load the stored layer tables of a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYER_TABLES = ("retail_txn", "bronze_txn", "silver_txn", "gold_retail", "gold_orders",
                "gold_customers", "gold_products")
GOLD_TABLES = ("gold_retail", "gold_orders", "gold_customers", "gold_products")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four gold tables by name."""
    return {name: read_table(spark, folder, name) for name in GOLD_TABLES}
