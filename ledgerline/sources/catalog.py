"""SQL access to the gold layer: temp views, user SQL with parameters, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose each frame to SQL under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a user's query over the registered views; ``:name`` markers bind ``args``."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                   location: str | None = None) -> DataFrame:
    """Save each frame as a table of ``database``, creating it if missing.

    Tables of the same name are replaced, so publishing twice gives the
    same tables.  Returns ``table_name, row_count`` read back by name.
    """
    ident = f"`{database}`"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident}{where}")
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{ident}.`{name}`")
    counts = [spark.table(f"{ident}.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
