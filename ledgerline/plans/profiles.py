"""Profiling jobs: the audit numbers of bronze and raw, and the purchase distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.operators import layers as L, profiling as Q
from ledgerline.operators.reports import avg_purchase_per_customer
from ledgerline.operators.tables import distinct_rows
from ledgerline.schemas import (CUSTOMER_SPLIT, ORDER_SPLIT, PRODUCT_SPLIT, RAW_COLUMNS,
                                WIDE_COLUMNS, WIDE_FIELDS)
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import read_table


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``column_name, null_count`` for each of the 33 bronze columns."""
    return Q.null_counts(read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """``total_rows, distinct_rows, duplicate_rows`` of bronze over all 33 columns."""
    return Q.duplicate_count(read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS))


def year_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``Year, rows`` of the raw landing table, largest first."""
    return Q.value_counts(read_table(spark, folder, "retail_txn"), "Year", "rows")


def describe_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.describe_dates(read_table(spark, folder, "bronze_txn"), "Date")


def approx_describe_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.approx_describe_dates(read_table(spark, folder, "bronze_txn"), "Date")


def table_info(spark: SparkSession, folder: str) -> DataFrame:
    return Q.table_info(read_table(spark, folder, "bronze_txn"))


def raw_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw line once (all 31 columns, nulls equal)."""
    return distinct_rows(read_table(spark, folder, "retail_txn"), RAW_COLUMNS)


def silver_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts per column of the wide table and each split, before and after cleaning.

    ``table, stage, column_name, null_count``: the audit that silver
    cleaning reports, computed from bronze without writing silver.
    """
    bronze = read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS)
    before = {"wide": bronze, **L.entity_splits(bronze)}
    return L.null_audit(before, L.silver_tables(bronze, 2025, {k: v for k, v in before.items() if k != "wide"}))


def silver_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row in each cleaned silver table, computed from bronze.

    ``table, total_rows, distinct_rows, duplicate_rows``: the audit's second
    table.  The splits are distinct before cleaning, so only the wide table
    can hold repeats; all four are counted.
    """
    bronze = read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS)
    return L.duplicate_audit(L.silver_tables(bronze, 2025))


def _customer_means(spark, folder):
    """Per-customer mean quantity, written once: the range pass and the binning
    pass then read this small table instead of aggregating all orders twice."""
    means = avg_purchase_per_customer(read_table(spark, folder, "gold_orders"))
    path = fresh_dir(spark, "customer_means")
    means.where(F.col("avg_purchase").isNotNull()).write.parquet(path)
    return spark.read.parquet(path)


def purchase_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """``bin, lower, upper, n`` of the customers' mean purchase quantity."""
    return Q.histogram(_customer_means(spark, folder), "avg_purchase", bins)


def purchase_density(spark: SparkSession, folder: str, grid: int = 200) -> DataFrame:
    """``x, density, scaled_count``: kernel density of the customers' mean purchase quantity."""
    return Q.density(_customer_means(spark, folder), "avg_purchase", grid)


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

_DOUBLES = {n for n, t in WIDE_FIELDS if t.simpleString() == "double"}


def _missing(c: str) -> str:
    return f'("{c}" IS NULL OR isnan("{c}"))' if c in _DOUBLES else f'"{c}" IS NULL'


BRONZE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count
FROM bronze_txn""" for c in WIDE_COLUMNS)

BRONZE_DUPLICATE_ROWS_SQL = """
SELECT t.n AS total_rows, d.n AS distinct_rows, t.n - d.n AS duplicate_rows
FROM (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM bronze_txn) t,
     (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM bronze_txn)) d
"""

YEAR_VALUE_COUNTS_SQL = """
SELECT Year, CAST(COUNT(*) AS BIGINT) AS rows FROM retail_txn WHERE Year IS NOT NULL
GROUP BY Year ORDER BY rows DESC, Year
"""

DESCRIBE_SALE_DATES_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(d) AS mean_day, MIN(Date) AS min_date,
       quantile_cont(d, 0.25) AS q25_day, quantile_cont(d, 0.5) AS q50_day,
       quantile_cont(d, 0.75) AS q75_day, MAX(Date) AS max_date
FROM (SELECT Date, CAST(Date - DATE '1970-01-01' AS DOUBLE) AS d FROM bronze_txn
      WHERE Date IS NOT NULL)
"""

BRONZE_TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS position, '{n}' AS column_name, '{t.simpleString()}' AS data_type,
       CAST(COUNT("{n}") AS BIGINT) AS non_null FROM bronze_txn"""
    for i, (n, t) in enumerate(WIDE_FIELDS))

_CUSTOMER_MEANS = """
SELECT AVG(order_total_purchases) AS x FROM gold_orders GROUP BY Customer_ID
HAVING AVG(order_total_purchases) IS NOT NULL
"""

PURCHASE_HISTOGRAM_SQL = f"""
WITH v AS ({_CUSTOMER_MEANS}),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
e AS (SELECT b.range AS bin, r.lo + b.range * ((r.hi - r.lo) / 30) AS lower,
             CASE WHEN b.range = 29 THEN r.hi ELSE r.lo + (b.range + 1) * ((r.hi - r.lo) / 30) END
               AS upper
      FROM range(30) b, r),
placed AS (SELECT (SELECT COUNT(*) FROM range(1, 30) i, r
                   WHERE r.lo + i.range * ((r.hi - r.lo) / 30) <= v.x) AS bin FROM v)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, CAST(COUNT(placed.bin) AS BIGINT) AS n
FROM e LEFT JOIN placed ON placed.bin = e.bin
GROUP BY e.bin, e.lower, e.upper ORDER BY e.bin
"""

PURCHASE_DENSITY_SQL = f"""
WITH v AS ({_CUSTOMER_MEANS}),
s AS (SELECT COUNT(*) AS n, stddev_samp(x) AS sd, MIN(x) AS lo, MAX(x) AS hi FROM v),
g AS (SELECT s.lo + j.range * ((s.hi - s.lo) / 199) AS gx, s.n, s.sd * pow(s.n, -0.2) AS h,
             s.lo, s.hi
      FROM range(200) j, s WHERE s.n >= 2 AND s.sd > 0)
SELECT g.gx AS x,
       SUM(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       SUM(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi()))
         * g.n * (g.hi - g.lo) / 30 AS scaled_count
FROM g, v GROUP BY g.gx, g.n, g.h, g.lo, g.hi ORDER BY x
"""

_SPLIT_COLUMNS = {"wide": WIDE_COLUMNS, "customer": CUSTOMER_SPLIT, "order": ORDER_SPLIT,
                  "product": PRODUCT_SPLIT}


def _audit_sql(table: str, cols: list[str]) -> str:
    source = "bronze_txn" if table == "wide" else \
        f"(SELECT DISTINCT {', '.join(f'{chr(34)}{c}{chr(34)}' for c in cols)} FROM bronze_txn)"
    complete = " AND ".join(f"NOT {_missing(c)}" for c in cols)
    parts = []
    for stage, where in (("before", "TRUE"), ("after", complete)):
        for c in cols:
            parts.append(f"SELECT '{table}' AS \"table\", '{stage}' AS stage, '{c}' AS column_name, "
                         f"CAST(COUNT(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count "
                         f"FROM {source} WHERE {where}")
    if table == "customer":
        parts.append("SELECT 'customer', 'after', 'Birth_Year', CAST(0 AS BIGINT)")
    return "\nUNION ALL\n".join(parts)


SILVER_NULL_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(t, c) for t, c in _SPLIT_COLUMNS.items())


def _clean_sql(cols: list[str], distinct: bool) -> str:
    complete = " AND ".join(f"NOT {_missing(c)}" for c in cols)
    names = ", ".join(f'"{c}"' for c in cols)
    source = f"(SELECT DISTINCT {names} FROM bronze_txn)" if distinct else "bronze_txn"
    return f"SELECT {names} FROM {source} WHERE {complete}"


SILVER_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ({_clean_sql(c, t != "wide")}))) AS BIGINT)
         AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ({_clean_sql(c, t != "wide")})))
            AS BIGINT) AS duplicate_rows
FROM ({_clean_sql(c, t != "wide")})""" for t, c in _SPLIT_COLUMNS.items())
