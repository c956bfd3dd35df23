"""File manifest of stored tables: one row per data file with its size and row count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F


def file_manifest(spark: SparkSession, name: str, path: str) -> DataFrame:
    """``table, file_name, file_size, rows`` for every Parquet data file under ``path``.

    File names and sizes come from a listing (the binary-file source, with
    the content column pruned), row counts from one scan grouped by the
    hidden ``_metadata`` column; files with no rows are listed with 0.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(path)
               .select(F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_size").alias("file_size")))
    counts = (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("_path"))
              .groupBy("_path").agg(F.count(F.lit(1)).alias("rows")))
    return (listing.join(counts, "_path", "left")
            .select(F.lit(name).alias("table"),
                    "file_name",
                    F.col("file_size").cast("bigint"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def layer_manifest(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Manifest of several tables, given as ``name -> path``."""
    return reduce(DataFrame.unionByName, [file_manifest(spark, n, p) for n, p in tables.items()])
