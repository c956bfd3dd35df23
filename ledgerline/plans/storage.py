"""Storage and SQL jobs over the gold layer: exports, publishing, manifests and the report suite."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from ledgerline.plans import reports
from ledgerline.session import fresh_dir
from ledgerline.sources.catalog import publish_tables, register_views, run_sql
from ledgerline.sources.csv import write_csv
from ledgerline.sources.manifest import layer_manifest as manifest_of
from ledgerline.sources.parquet import rewrite_in_place
from ledgerline.sources.tables import GOLD_TABLES, LAYER_TABLES, read_gold, table_path


def gold_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each gold table as a CSV folder with a header; ``table, rows_written``.

    Rows are counted by an observation on the write itself, not a second pass.
    """
    target = target or fresh_dir(spark, "gold_csv")
    rows = []
    for name, df in read_gold(spark, folder).items():
        seen = Observation(name)
        write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{target}/{name}")
        rows.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(rows, "table string, rows_written bigint")


def rename_transform(mapping: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    """A table transformation that renames columns, failing if one is missing."""
    def transform(df: DataFrame) -> DataFrame:
        missing = [c for c in mapping if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        return df.withColumnsRenamed(mapping)
    return transform


def rewrite_table(spark: SparkSession, path: str,
                  transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Transform the table at ``path`` and store it under the same path (staged swap)."""
    return rewrite_in_place(spark, path, transform)


def publish_gold_database(spark: SparkSession, folder: str, database: str = "gold",
                          location: str | None = None) -> DataFrame:
    """Save the four gold tables as catalog tables of ``database``; ``table_name, row_count``."""
    location = location or fresh_dir(spark, f"warehouse-{database}")
    return publish_tables(spark, read_gold(spark, folder), database, location)


def layer_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file of every stored layer table: name, size and rows."""
    return manifest_of(spark, {name: table_path(folder, name) for name in LAYER_TABLES})


# A question a SQL user asks of the gold views, with a named parameter.
EXAMPLE_GOLD_SQL = """
SELECT o.payment_method, c.Customer_Segment,
       count(*) AS orders, sum(o.order_total_amount) AS money
FROM gold_orders o JOIN gold_customers c ON o.Customer_ID = c.Customer_ID
WHERE o.order_year >= :from_year
GROUP BY o.payment_method, c.Customer_Segment
"""


def sql_over_gold_views(spark: SparkSession, folder: str, text: str = EXAMPLE_GOLD_SQL,
                        args: dict | None = None) -> DataFrame:
    """Register the gold tables as views and run ``text`` with named ``args``."""
    register_views(read_gold(spark, folder))
    if args is None and text is EXAMPLE_GOLD_SQL:
        args = {"from_year": 2023}
    return run_sql(spark, text, args)


GOLD_REPORTS = (
    reports.customers_in_country,
    reports.segment_customer_orders,
    reports.revenue_by_category,
    reports.monthly_seasonality,
    reports.payment_method_usage,
    reports.revenue_by_city,
    reports.orders_by_product_type,
    reports.revenue_by_segment,
    reports.sales_by_brand,
    reports.avg_purchase_per_customer,
    reports.avg_purchase_by_product_type,
)

# Reports of a few rows (one per category, city, month name and the like) with a fixed order.
SORTED_REPORTS = tuple(r for r in GOLD_REPORTS if r not in (
    reports.customers_in_country, reports.segment_customer_orders,
    reports.avg_purchase_per_customer))

SUITE_COLUMNS = (
    "report", "position", "Customer_ID", "customer_name", "City", "State", "Country", "Age",
    "Gender", "Income", "Customer_Segment", "product_id", "product_name", "order_date",
    "order_total_purchases", "Product_Category", "Product_Type", "Product_Brand", "order_month",
    "payment_method", "total_revenue", "total_sales", "revenue", "avg_purchase",
    "payment_count", "total_orders",
)


def gold_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the eleven gold reports, with the gold views registered.

    ``report`` names the report and ``position`` is the row's place in a
    sorted report (null where a report has no order); then come the columns
    of all reports, null where a report lacks one.
    """
    register_views(read_gold(spark, folder))
    parts = []
    for report in GOLD_REPORTS:
        part = report(spark, folder)
        place = F.lit(None).cast("bigint")
        if report in SORTED_REPORTS:
            measure, key = part.columns[-1], part.columns[0]
            place = F.row_number().over(
                Window.orderBy(F.desc_nulls_last(measure), F.asc(key))).cast("bigint")
        parts.append(part.select(F.lit(report.__name__).alias("report"), place.alias("position"), "*"))
    stacked = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return stacked.select(*SUITE_COLUMNS)


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

GOLD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(COUNT(*) AS BIGINT) AS rows_written FROM {t}"
    for t in GOLD_TABLES)

PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in GOLD_TABLES)

EXAMPLE_GOLD_2023_SQL = EXAMPLE_GOLD_SQL.replace(":from_year", "2023")
