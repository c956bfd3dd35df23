"""Raw landing jobs: ingest CSV, validate lines, and keep the latest line per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.validation import reject_reason
from ledgerline.operators.merge import read_state, upsert_latest
from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.session import fresh_dir
from ledgerline.sources.csv import read_csv_strings, read_typed_csv
from ledgerline.sources.tables import read_table


def ingest_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Raw transaction CSV files → the 31 typed raw columns.

    Text stays exact; a whole field equal to a missing-value token or empty
    reads as null; integers written as ``12.0`` read as 12; a leading
    unnamed index column is dropped.
    """
    return read_typed_csv(spark, path, RAW_SCHEMA, multiline)


def read_silver_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A silver CSV export with every column as text, as written."""
    return read_csv_strings(spark, path)


def validate(raw: DataFrame) -> DataFrame:
    """Raw lines with ``reject_reason`` (null when the line passes every rule)."""
    return raw.select(*RAW_COLUMNS, reject_reason().alias("reject_reason"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's own partition of the table at ``path``, replacing what it wrote there before."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def write_validated(validated: DataFrame, target: str, batch_id: int = 0) -> None:
    """Passing lines to ``<target>/clean``, failing ones with their reason to ``<target>/quarantine``.

    Each batch owns one partition of both tables; running it again replaces
    its own lines only.
    """
    passed = F.col("reject_reason").isNull()
    write_batch(validated.where(passed).drop("reject_reason"), f"{target}/clean", batch_id)
    write_batch(validated.where(~passed), f"{target}/quarantine", batch_id)


def read_validated(spark: SparkSession, target: str) -> DataFrame:
    """All validated lines of ``target`` with their ``reject_reason``; either table may be empty."""
    clean = (spark.read.schema(RAW_SCHEMA).parquet(f"{target}/clean").select(*RAW_COLUMNS)
             .withColumn("reject_reason", F.lit(None).cast("string")))
    reasoned = StructType([*RAW_SCHEMA.fields, StructField("reject_reason", StringType())])
    bad = spark.read.schema(reasoned).parquet(f"{target}/quarantine")
    return clean.unionByName(bad.select(*RAW_COLUMNS, "reject_reason"))


def raw_row_validation(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate the raw landing table into clean and quarantine tables; returns both, reasoned.

    Validating into the same ``target`` again replaces the earlier lines.
    """
    target = target or fresh_dir(spark, "validation")
    write_validated(validate(read_table(spark, folder, "retail_txn")), target)
    return read_validated(spark, target)


def merge_latest(spark: SparkSession, state_path: str, batch: DataFrame) -> None:
    """Upsert raw lines into the current-state table keyed by ``Transaction_ID``."""
    upsert_latest(spark, state_path, batch.select(*RAW_COLUMNS), "Transaction_ID", "ingested_at")


def latest_txn_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the raw landing table into a current-state table; returns the table."""
    target = target or fresh_dir(spark, "latest_txn")
    merge_latest(spark, target, read_table(spark, folder, "retail_txn"))
    return read_state(spark, target).select(*RAW_COLUMNS)


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

_RAW_COLS = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
_ANY_SOURCE_NULL = " OR ".join(f'"{c}" IS NULL' for c in RAW_COLUMNS[:-1])
_PARSED_DATE = """CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END"""

RAW_ROW_VALIDATION_SQL = f"""
SELECT {_RAW_COLS},
  CASE WHEN {_ANY_SOURCE_NULL} THEN 'missing_value'
       WHEN ({_PARSED_DATE}) IS NULL THEN 'bad_date'
       WHEN Customer_Segment NOT IN ('Regular', 'Premium', 'New') THEN 'unknown_segment'
  END AS reject_reason
FROM retail_txn
"""

LATEST_TXN_SQL = f"""
SELECT {_RAW_COLS} FROM retail_txn WHERE Transaction_ID IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY Transaction_ID
  ORDER BY ingested_at DESC NULLS LAST, {", ".join(f'"{c}" ASC NULLS FIRST' for c in RAW_COLUMNS[:-1])}) = 1
"""

RAW_DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_RAW_COLS} FROM retail_txn"

MONTHLY_STREAM_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       sum(Total_Purchases) AS quantity, sum(Total_Amount) AS amount
FROM (SELECT {_PARSED_DATE} AS d, Total_Purchases, Total_Amount FROM retail_txn)
WHERE d IS NOT NULL GROUP BY 1
"""
