"""Jobs that look across tables: baskets, cohorts, forecasts, consistency, product keys, customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import baskets, history, product_keys, recovery
from ledgerline.operators.cohorts import cohort_retention
from ledgerline.operators.consistency import CHECKS, failing_rows
from ledgerline.operators.forecast import category_forecast
from ledgerline.schemas import RAW_COLUMNS
from ledgerline.session import fresh_dir
from ledgerline.sources.parquet import write_new_parquet
from ledgerline.sources.tables import GOLD_TABLES, read_gold, read_table


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_new_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that some customer bought both of, with counts and lift."""
    work = fresh_dir(spark, "baskets")
    retail = read_table(spark, folder, "gold_retail").where("Customer_ID IS NOT NULL")
    bought = _written(spark, retail.select("Customer_ID", "product_name").distinct(), f"{work}/bought")
    customers = bought.select("Customer_ID").distinct().count()
    named = bought.where("product_name IS NOT NULL")
    products = _written(spark, baskets.numbered_products(named), f"{work}/products")
    return baskets.bought_together(named, products, customers)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month order again in later months, and what they spend."""
    return cohort_retention(read_table(spark, folder, "gold_orders"))


def forecast_category_sales(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Each category's expected sales in the ``horizon`` months after the last one known."""
    return category_forecast(read_table(spark, folder, "gold_retail"), horizon)


def gold_consistency_check(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """``check_name, rows_checked, failing_rows`` of every check on the gold tables.

    Failing rows are written to ``<target>/failing_rows``, one folder per check, as
    ``table_name`` and ``row_key`` (the table's own id).
    """
    target = target or fresh_dir(spark, "consistency")
    gold = read_gold(spark, folder)
    failing_rows(gold).write.mode("errorifexists").partitionBy("check_name").parquet(f"{target}/failing_rows")
    failed = read_failing_rows(spark, target).groupBy("check_name").count()
    failing = {r["check_name"]: r["count"] for r in failed.collect()}
    rows = {name: gold[name].count() for name in GOLD_TABLES}
    return spark.createDataFrame([(check, rows[table], failing.get(check, 0)) for check, table in CHECKS.items()],
                                 "check_name string, rows_checked bigint, failing_rows bigint")


def read_failing_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows that :func:`gold_consistency_check` wrote: ``check_name, table_name, row_key``."""
    return spark.read.schema("table_name string, row_key bigint, check_name string").parquet(
        f"{target}/failing_rows").select("check_name", "table_name", "row_key")


def rekey_products(spark: SparkSession, folder: str, target: str | None = None,
                   register: str | None = None) -> DataFrame:
    """Give every product name one lasting key and credit its sales to it; returns the product table.

    Writes ``<target>/products`` and ``<target>/gold_retail.parquet``, the
    transactions with ``product_key`` in place of ``product_id``.  ``register``
    is the table of all keys ever given; pass the same one to every run.
    """
    target = target or fresh_dir(spark, "product_keys")
    retail = read_table(spark, folder, "gold_retail")
    sales = _written(spark, product_keys.product_sales(retail), f"{target}/sales")
    keys = product_keys.register_products(spark, sales.select("product_name"), register or f"{target}/register")
    write_new_parquet(product_keys.with_product_key(retail, keys), f"{target}/gold_retail.parquet")
    products = sales.join(keys.select("product_name", "product_key"), "product_name", "left")
    return _written(spark, products.select("product_key", *sales.columns), f"{target}/products")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's past and present details with the time they held, from the raw lines."""
    return history.customer_history(read_table(spark, folder, "retail_txn"))


def recover_incomplete_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line, its gaps filled from other lines of the same customer or product."""
    return recovery.recover(read_table(spark, folder, "retail_txn").select(*RAW_COLUMNS))


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT Customer_ID, product_name FROM gold_retail),
     buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY 1),
     pairs AS (SELECT x.product_name AS a, y.product_name AS b, count(*) AS n
               FROM bought x JOIN bought y
                 ON x.Customer_ID = y.Customer_ID AND x.product_name < y.product_name
               GROUP BY 1, 2)
SELECT pairs.a AS product_a, pairs.b AS product_b, ba.n AS customers_a, bb.n AS customers_b,
       pairs.n AS customers_both,
       pairs.n * (SELECT count(DISTINCT Customer_ID) FROM gold_retail) / (ba.n::DOUBLE * bb.n) AS lift
FROM pairs JOIN buyers ba ON ba.product_name = a JOIN buyers bb ON bb.product_name = b
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT Customer_ID, CAST(date_trunc('month', order_date) AS DATE) AS month,
                  order_total_amount AS amount FROM gold_orders),
     c AS (SELECT Customer_ID, min(month) AS cohort_month FROM o GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT Customer_ID) AS active_customers,
       count(DISTINCT Customer_ID) / any_value(cohort_size) AS retention, sum(amount) AS total_amount
FROM o JOIN c USING (Customer_ID) JOIN s USING (cohort_month)
GROUP BY cohort_month, month
"""

FORECAST_CATEGORY_SALES_SQL = """
WITH r AS (SELECT lower(trim(Product_Category, ' ')) AS category,
                  CAST(date_trunc('month', order_date) AS DATE) AS month, order_total_amount AS amount
           FROM gold_retail),
     m AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS i FROM (SELECT DISTINCT month FROM r)),
     n AS (SELECT count(*) AS n, max(month) AS last FROM m),
     g AS (SELECT c.category, m.i, coalesce(sum(r.amount), 0) AS y
           FROM (SELECT DISTINCT category FROM r) c CROSS JOIN m
           LEFT JOIN r ON r.category = c.category AND r.month = m.month GROUP BY 1, 2),
     whole AS (SELECT category, avg(y) AS y, avg(i) AS x, coalesce(regr_slope(y, i), 0) AS b
               FROM g GROUP BY 1),
     known AS (SELECT category, avg(y) AS y, avg(i) AS x, coalesce(regr_slope(y, i), 0) AS b
               FROM g, n WHERE i < n - 3 GROUP BY 1),
     held AS (SELECT g.category, avg(abs(g.y - (k.y + k.b * (g.i - k.x)))) AS holdout_error
              FROM g JOIN known k USING (category), n WHERE g.i >= n - 3 GROUP BY 1)
SELECT w.category, CAST(n.last + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       w.y + w.b * (n.n - 1 + k - w.x) AS forecast, held.holdout_error
FROM whole w LEFT JOIN held USING (category), n, range(1, 4) t(k)
"""

GOLD_CONSISTENCY_CHECK_SQL = """
WITH links AS (SELECT DISTINCT order_id, Customer_ID, product_id FROM gold_orders)
SELECT 'order_without_customer' AS check_name, count(*) AS rows_checked, count(*) FILTER (
         Customer_ID IS NULL OR Customer_ID NOT IN (SELECT Customer_ID FROM gold_customers)) AS failing_rows
FROM gold_orders
UNION ALL SELECT 'order_without_product', count(*), count(*) FILTER (
         product_id IS NULL OR product_id NOT IN (SELECT product_id FROM gold_products))
FROM gold_orders
UNION ALL SELECT 'dates_out_of_order', count(*), count(*) FILTER (
         NOT coalesce(order_date <= ship_date AND ship_date <= delivery_date, false))
FROM gold_orders
UNION ALL SELECT 'wrong_year', count(*), count(*) FILTER (order_year IS DISTINCT FROM year(order_date))
FROM gold_orders
UNION ALL SELECT 'customer_order_mismatch', count(*), count(*) FILTER (l.order_id IS NULL)
FROM gold_customers c LEFT JOIN links l USING (order_id, Customer_ID, product_id)
UNION ALL SELECT 'product_order_mismatch', count(*), count(*) FILTER (l.order_id IS NULL)
FROM gold_products p LEFT JOIN links l USING (order_id, Customer_ID, product_id)
UNION ALL SELECT 'city_differs', count(*), count(*) FILTER (r.City <> c.City)
FROM gold_retail r LEFT JOIN gold_customers c USING (Customer_ID)
UNION ALL SELECT 'category_differs', count(*), count(*) FILTER (r.Product_Category <> p.Product_Category)
FROM gold_retail r LEFT JOIN gold_products p USING (product_id)
"""

_DETAILS = ", ".join(history.DETAILS)
_BY_TIME = "OVER (PARTITION BY Customer_ID ORDER BY ingested_at)"

CUSTOMER_HISTORY_SQL = f"""
WITH moments AS (SELECT Customer_ID, ingested_at, {", ".join(f"max({c}) AS {c}" for c in history.DETAILS)}
                 FROM retail_txn WHERE Customer_ID IS NOT NULL GROUP BY 1, 2),
     filled AS (SELECT Customer_ID, ingested_at, {", ".join(
         f"last_value({c} IGNORE NULLS) {_BY_TIME} AS {c}" for c in history.DETAILS)} FROM moments),
     compared AS (SELECT *, row({_DETAILS}) AS now, lag(row({_DETAILS})) {_BY_TIME} AS before,
                         row_number() {_BY_TIME} AS place FROM filled)
SELECT Customer_ID, {_DETAILS}, ingested_at AS valid_from, lead(ingested_at) {_BY_TIME} AS valid_to
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before
"""


def _commonest_sql(key: str, column: str) -> str:
    return f"""(SELECT {key} AS k, {column} AS v FROM retail_txn WHERE {key} IS NOT NULL AND {column} IS NOT NULL
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) = 1)"""


_FILLS = {**dict.fromkeys(history.DETAILS, "Customer_ID"), **dict.fromkeys(recovery.PRODUCT_DETAILS, "products")}
_FILLED = {"Customer_ID": "l.Customer_ID", **{c: f"coalesce(l.{c}, of_{c}.v)" for c in _FILLS}}

RECOVER_INCOMPLETE_SALES_SQL = f"""
WITH owner AS (SELECT Email, min(Customer_ID) AS id FROM retail_txn
               WHERE Email IS NOT NULL GROUP BY 1 HAVING min(Customer_ID) = max(Customer_ID)),
     l AS (SELECT r.* REPLACE (coalesce(r.Customer_ID, owner.id) AS Customer_ID),
                  CAST(r.Customer_ID IS NULL AND owner.id IS NOT NULL AS INTEGER) AS found
           FROM retail_txn r LEFT JOIN owner ON r.Email = owner.Email)
SELECT {", ".join(f'{_FILLED.get(c, f"l.{c}")} AS "{c}"' for c in RAW_COLUMNS)},
       found + {" + ".join(f"CAST(l.{c} IS NULL AND of_{c}.v IS NOT NULL AS INTEGER)" for c in _FILLS)} AS filled_columns
FROM l {" ".join(f"LEFT JOIN {_commonest_sql(key, c)} of_{c} ON l.{key} = of_{c}.k" for c, key in _FILLS.items())}
"""
