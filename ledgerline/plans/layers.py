"""Layer jobs: build bronze, silver and gold from the stored tables, and their row-level steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.functions.dates import parse_sale_date, shift_to_year
from ledgerline.functions.draws import int_draw
from ledgerline.functions.fulfilment import fulfilment_dates
from ledgerline.operators import layers as L
from ledgerline.operators.joins import fits_broadcast
from ledgerline.operators.ordinal import resample, with_file_position, with_ordinal
from ledgerline.schemas import (CUSTOMER_SPLIT, GOLD_WIDE_RENAMES, WIDE_COLUMNS, WIDE_FIELDS,
                                WIDE_SCHEMA, struct_of)
from ledgerline.session import fresh_dir
from ledgerline.sources.catalog import register_views
from ledgerline.sources.csv import read_csv, write_csv, write_csv_indexed
from ledgerline.sources.parquet import overwrite_parquet, write_new_parquet
from ledgerline.sources.tables import read_gold, read_table, table_path

SILVER_INDEXED_SCHEMA = struct_of([("_c0", WIDE_SCHEMA["Transaction_ID"].dataType)] + WIDE_FIELDS)


# Row-level steps -------------------------------------------------------------

def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """``Transaction_ID, Date, sale_date`` for every raw line."""
    raw = read_table(spark, folder, "retail_txn")
    return raw.select("Transaction_ID", "Date", parse_sale_date("Date").alias("sale_date"))


def fulfilment_dates_job(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """``Transaction_ID, sale_date, ship_date, delivery_date`` for every raw line."""
    raw = L.with_stored_row_key(read_table(spark, folder, "retail_txn"))
    sale = parse_sale_date("Date")
    ship, delivery = fulfilment_dates(sale, F.col("Customer_Segment"),
                                      int_draw("delivery", [L.ROW_KEY], 2, seed))
    return raw.select("Transaction_ID", sale.alias("sale_date"), ship.alias("ship_date"),
                      delivery.alias("delivery_date"))


def shift_to_year_job(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """``order_id, order_date, shifted_date`` with each order date moved into ``year``."""
    gold = read_table(spark, folder, "gold_retail")
    return gold.select("order_id", "order_date",
                       shift_to_year("order_date", year).alias("shifted_date"))


def birth_years(spark: SparkSession, folder: str, as_of_year: int | None = None) -> DataFrame:
    """``Customer_ID, Age, Birth_Year`` of the gold customers."""
    customers = read_table(spark, folder, "gold_customers")
    return L.birth_year(customers.select("Customer_ID", "Age"), as_of_year)


def resample_rows(spark: SparkSession, folder: str, factor: float = 1.4, seed: int = 1) -> DataFrame:
    """``draw_id, order_id``: exactly ``floor(m * factor)`` draws with replacement from gold_retail."""
    gold = read_table(spark, folder, "gold_retail").select("order_id")
    return resample(gold, factor, seed, order_cols=["order_id"]).select("draw_id", "order_id")


def reindex_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``_c0, Transaction_ID, row_index``: silver rows numbered 0…n−1 in ``_c0`` order."""
    silver = read_table(spark, folder, "silver_txn").select("_c0", "Transaction_ID")
    return with_ordinal(silver, ["_c0"], "row_index").select(
        "_c0", "Transaction_ID", F.col("row_index").cast("bigint"))


def split_entities(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct customer, order and product rows of bronze; writes the order and product splits.

    Returns the customer split.
    """
    target = target or fresh_dir(spark, "split_entities")
    splits = L.entity_splits(read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS))
    splits["order"].write.mode("overwrite").parquet(f"{target}/order")
    splits["product"].write.mode("overwrite").parquet(f"{target}/product")
    splits["customer"].write.mode("overwrite").parquet(f"{target}/customer")
    return spark.read.parquet(f"{target}/customer").select(*CUSTOMER_SPLIT)


def _shared_lines(spark: SparkSession, wide: DataFrame) -> DataFrame | None:
    """The stored :func:`L.shared_lines` of ``wide``, or None when they are too many to broadcast."""
    path = fresh_dir(spark, "shared_lines")
    L.shared_lines(wide).write.parquet(path)
    shared = spark.read.parquet(path)
    return shared if fits_broadcast(shared) else None


# Bronze ----------------------------------------------------------------------

def bronze_from_raw(spark: SparkSession, raw: DataFrame, target: str, seed: int = 1) -> DataFrame:
    """Build bronze from a stored raw table: ``bronze_txn.parquet``, and CSV of it and its splits.

    Everything after the first write reads the Parquet table, so the splits
    describe exactly what was written and no CSV is parsed again.  The CSV
    files are gzipped.
    """
    overwrite_parquet(L.bronze_wide(L.with_stored_row_key(raw), seed), table_path(target, "bronze_txn"))
    stored = read_table(spark, target, "bronze_txn")
    write_csv(stored, f"{target}/wide", compressed=True)
    for name, split in L.entity_splits(stored, _shared_lines(spark, stored)).items():
        write_csv(split, f"{target}/{name}", compressed=True)
    return stored


def build_bronze(spark: SparkSession, folder: str, target: str | None = None,
                 seed: int = 1) -> DataFrame:
    """Raw landing table → bronze wide CSV and entity splits; returns the stored wide table."""
    target = target or fresh_dir(spark, "bronze")
    return bronze_from_raw(spark, read_table(spark, folder, "retail_txn"), target, seed)


# Silver ----------------------------------------------------------------------

def silver_from_bronze(spark: SparkSession, bronze: DataFrame, target: str,
                       as_of_year: int | None = None) -> DataFrame:
    """Clean bronze into the four silver tables and write the audit; returns silver wide.

    Each table is stored as Parquet (the wide one as ``silver_txn.parquet``)
    and exported as gzipped CSV.  Rows and nulls, before and after cleaning, are
    counted while the tables are written.  The distinct splits stay distinct
    unless cleaning casts a column, so as a rule only the wide table is read
    again to count repeated rows.
    """
    before, counts = {}, {}
    splits = L.entity_splits(bronze, _shared_lines(spark, bronze))
    for name, df in {"wide": bronze.select(*WIDE_COLUMNS), **splits}.items():
        before[name], counts[name, "before"] = L.counting_nulls(df)
    after = L.silver_tables(before["wide"], as_of_year, {n: before[n] for n in before if n != "wide"})
    null_rows, duplicate_rows, stored = [], [], {}
    for name, df in after.items():
        table = "silver_txn" if name == "wide" else f"silver_{name}"
        counted, counts[name, "after"] = L.counting_nulls(df)
        overwrite_parquet(counted, table_path(target, table))
        stored[name] = read_table(spark, target, table)
        write_csv(stored[name], f"{target}/{name}", compressed=True)
        for stage, columns in (("before", before[name].columns), ("after", df.columns)):
            seen = counts[name, stage].get
            null_rows += [(name, stage, c, seen.get(f"nulls{i}", 0)) for i, c in enumerate(columns)]
        rows = seen.get("rows", 0)
        if name == "wide":
            distinct = L.distinct_lines(stored[name], df.columns, _shared_lines(spark, stored[name])).count()
        else:
            distinct = rows if L.still_distinct(before[name], df) else stored[name].distinct().count()
        duplicate_rows.append((name, rows, distinct, rows - distinct))
    spark.createDataFrame(null_rows, "table string, stage string, column_name string, null_count bigint"
                          ).write.mode("overwrite").parquet(f"{target}/audit_nulls")
    spark.createDataFrame(duplicate_rows, "table string, total_rows bigint, distinct_rows bigint, duplicate_rows bigint"
                          ).write.mode("overwrite").parquet(f"{target}/audit_duplicates")
    return stored["wide"]


def build_silver(spark: SparkSession, folder: str, target: str | None = None,
                 as_of_year: int | None = None) -> DataFrame:
    """Bronze wide table → silver tables and audit; returns the stored silver wide table."""
    target = target or fresh_dir(spark, "silver")
    return silver_from_bronze(spark, read_table(spark, folder, "bronze_txn"), target, as_of_year)


def silver_csv_export_indexed(spark: SparkSession, folder: str,
                              target: str | None = None) -> DataFrame:
    """Clean bronze, write it as CSV led by each row's pre-cleaning position, read it back."""
    target = target or fresh_dir(spark, "silver_indexed")
    bronze = read_table(spark, folder, "bronze_txn").select(*WIDE_COLUMNS)
    positioned = with_file_position(bronze, "_c0")
    cleaned = L.clean(positioned.select(*WIDE_COLUMNS, "_c0")).select("_c0", *WIDE_COLUMNS)
    write_csv_indexed(cleaned, target, "_c0")
    return read_csv(spark, target, SILVER_INDEXED_SCHEMA)


# Gold ------------------------------------------------------------------------

def gold_from_silver(spark: SparkSession, silver: DataFrame, target: str,
                     export: bool = True) -> dict[str, DataFrame]:
    """Write the gold wide table once, derive the other three from what was written.

    The tables carry the names that the report jobs read, so those run on
    ``target``.  Parquet writes fail if a target exists.  Also exports gzipped
    CSV copies and registers the four tables as views.
    """
    write_new_parquet(L.gold_transactions(silver), table_path(target, "gold_retail"))
    wide = read_table(spark, target, "gold_retail")
    write_new_parquet(L.gold_orders(wide), table_path(target, "gold_orders"))
    write_new_parquet(L.gold_customers(wide), table_path(target, "gold_customers"))
    write_new_parquet(L.gold_products(wide), table_path(target, "gold_products"))
    tables = read_gold(spark, target)
    if export:
        for name, df in tables.items():
            write_csv(df, f"{target}/csv/{name}", compressed=True)
    register_views(tables)
    return tables


def build_gold(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Silver → gold Parquet tables, CSV exports and views; returns the gold wide table."""
    target = target or fresh_dir(spark, "gold")
    return gold_from_silver(spark, read_table(spark, folder, "silver_txn"), target)["gold_retail"]


def _single_gold(spark, folder, target, name, derive):
    target = target or fresh_dir(spark, f"gold_{name}")
    wide = L.gold_transactions(read_table(spark, folder, "silver_txn"))
    write_new_parquet(derive(wide), target)
    return spark.read.parquet(target)


def gold_customer_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Gold customers from silver: one row per customer, written once as Parquet."""
    return _single_gold(spark, folder, target, "customers", L.gold_customers)


def gold_order_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Gold orders from silver: one row per transaction, written once as Parquet."""
    return _single_gold(spark, folder, target, "orders", L.gold_orders)


def gold_product_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Gold products from silver: one row per product id, written once as Parquet."""
    return _single_gold(spark, folder, target, "products", L.gold_products)


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

def _cols(names) -> str:
    return ", ".join(f'"{c}"' for c in names)


_WIDE_GOLD_SELECT = ", ".join(f'"{c}" AS "{GOLD_WIDE_RENAMES.get(c, c)}"' for c in WIDE_COLUMNS)
_DOUBLE_COLUMNS = [n for n, t in WIDE_FIELDS if t.simpleString() == "double"]

PARSE_SALE_DATES_SQL = """
SELECT Transaction_ID, Date,
  CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE)
  END AS sale_date
FROM retail_txn
"""

SHIFT_TO_2025_SQL = """
SELECT order_id, order_date,
  CASE WHEN order_date IS NOT NULL THEN
    make_date(2025, month(order_date),
              least(day(order_date), day(last_day(make_date(2025, month(order_date), 1)))))
  END AS shifted_date
FROM gold_retail
"""

BIRTH_YEARS_2025_SQL = """
SELECT Customer_ID, Age, CAST(2025 - Age AS INTEGER) AS Birth_Year FROM gold_customers
"""

CUSTOMER_SPLIT_SQL = f"SELECT DISTINCT {_cols(CUSTOMER_SPLIT)} FROM bronze_txn"

REINDEX_ROWS_SQL = """
SELECT _c0, Transaction_ID, CAST(row_number() OVER (ORDER BY _c0) - 1 AS BIGINT) AS row_index
FROM silver_txn
"""

SILVER_WIDE_SQL = f"""
SELECT {_cols(WIDE_COLUMNS)} FROM bronze_txn
WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in WIDE_COLUMNS)}
  AND {" AND ".join(f'NOT isnan("{c}")' for c in _DOUBLE_COLUMNS)}
"""

GOLD_WIDE_SQL = f"""
SELECT {_WIDE_GOLD_SELECT} FROM silver_txn
WHERE Transaction_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Transaction_ID ORDER BY _c0) = 1
"""

GOLD_CUSTOMER_TABLE_SQL = f"""
WITH wide AS ({GOLD_WIDE_SQL})
SELECT Customer_ID, customer_name, Email AS customer_email, Phone AS customer_phone, Address,
       City, State, Zipcode, Country, Age, Gender, Income, Customer_Segment, Feedback, Ratings,
       order_id, product_id
FROM wide QUALIFY row_number() OVER (PARTITION BY Customer_ID ORDER BY order_id) = 1
"""

GOLD_ORDER_TABLE_SQL = f"""
WITH wide AS ({GOLD_WIDE_SQL})
SELECT order_id, order_date, ship_date, delivery_date, order_year, order_month, order_time,
       order_total_purchases, order_amount AS price, order_total_amount,
       Shipping_Method AS shipping_method, Payment_Method AS payment_method,
       Order_Status AS order_status, product_id, Customer_ID
FROM wide
"""

GOLD_PRODUCT_TABLE_SQL = f"""
WITH wide AS ({GOLD_WIDE_SQL})
SELECT product_id, product_name, Product_Category, Product_Brand, Product_Type, Customer_ID,
       order_id
FROM wide QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_id) = 1
"""
