"""Report jobs over the stored gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import joins as J, reports as R
from ledgerline.sources.tables import read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def revenue_by_category(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.revenue_by_category(*_t(spark, folder, "gold_orders", "gold_products"), measure=measure)


def money_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.money_by_category(*_t(spark, folder, "gold_orders", "gold_products"))


def orders_by_product_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.orders_by_product_type(*_t(spark, folder, "gold_orders", "gold_products"))


def sales_by_brand(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.sales_by_brand(*_t(spark, folder, "gold_orders", "gold_products"), measure=measure)


def avg_purchase_by_product_type(spark: SparkSession, folder: str,
                                 measure: str = R.QTY) -> DataFrame:
    return R.avg_purchase_by_product_type(*_t(spark, folder, "gold_orders", "gold_products"), measure=measure)


def monthly_seasonality(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.monthly_seasonality(*_t(spark, folder, "gold_orders"), measure=measure)


def payment_method_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.payment_method_usage(*_t(spark, folder, "gold_orders"))


def revenue_by_city(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.revenue_by_city(*_t(spark, folder, "gold_orders", "gold_customers"), measure=measure)


def revenue_by_segment(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.revenue_by_segment(*_t(spark, folder, "gold_orders", "gold_customers"), measure=measure)


def avg_purchase_per_customer(spark: SparkSession, folder: str, measure: str = R.QTY) -> DataFrame:
    return R.avg_purchase_per_customer(*_t(spark, folder, "gold_orders"), measure=measure)


def top_cities(spark: SparkSession, folder: str, k: int = 10,
               measure: str = R.QTY) -> DataFrame:
    return R.top_cities(*_t(spark, folder, "gold_orders", "gold_customers"), k=k,
                        measure=measure)


def top_product_types(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_product_types(*_t(spark, folder, "gold_orders", "gold_products"), k=k)


def top_brands(spark: SparkSession, folder: str, k: int = 10,
               measure: str = R.QTY) -> DataFrame:
    return R.top_brands(*_t(spark, folder, "gold_orders", "gold_products"), k=k,
                        measure=measure)


def top_customers(spark: SparkSession, folder: str, k: int = 10,
                  measure: str = R.QTY) -> DataFrame:
    return R.top_customers(*_t(spark, folder, "gold_orders"), k=k,
                           measure=measure)


def customers_in_country(spark: SparkSession, folder: str, country: str = "USA") -> DataFrame:
    return R.customers_in_country(*_t(spark, folder, "gold_customers"), country=country)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_customers_by_month(*_t(spark, folder, "gold_orders"))


def approx_purchase_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_purchase_quantiles_by_type(*_t(spark, folder, "gold_orders", "gold_products"))


def orders_with_products(spark: SparkSession, folder: str) -> DataFrame:
    return J.orders_with_products(*_t(spark, folder, "gold_orders", "gold_products"))


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return J.orders_with_customers(*_t(spark, folder, "gold_orders", "gold_customers"))


def customer_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    return J.customer_product_orders(
        *_t(spark, folder, "gold_customers", "gold_products", "gold_orders"))


def segment_customer_orders(spark: SparkSession, folder: str, segment: str = "Regular") -> DataFrame:
    return J.customer_product_orders(
        *_t(spark, folder, "gold_customers", "gold_products", "gold_orders"), segment=segment)


def delivery_days_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """How long each customer segment waits for shipping and delivery, from gold transactions."""
    return R.delivery_days_by_segment(*_t(spark, folder, "gold_retail"))


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders, and how much quantity and money, sit in each order status."""
    return R.order_status_breakdown(*_t(spark, folder, "gold_orders"))


def rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean customer rating per product category, from gold transactions."""
    return R.rating_by_category(*_t(spark, folder, "gold_retail"))


def foreign_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return J.foreign_order_rows(*_t(spark, folder, "gold_customers", "gold_products", "gold_orders"))


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

def _product_rollup_sql(attr: str, measure: str, out: str, order: str = "DESC") -> str:
    return f"""
SELECT p.{attr}, {measure} AS {out}
FROM gold_orders o JOIN gold_products p ON o.product_id = p.product_id
GROUP BY p.{attr} ORDER BY {out} {order}, p.{attr}
"""


def _customer_rollup_sql(attr: str, out: str) -> str:
    return f"""
SELECT c.{attr}, CAST(SUM(o.order_total_purchases) AS DOUBLE) AS {out}
FROM gold_orders o JOIN gold_customers c ON o.Customer_ID = c.Customer_ID
GROUP BY c.{attr} ORDER BY {out} DESC, c.{attr}
"""


REVENUE_BY_CATEGORY_SQL = _product_rollup_sql(
    "Product_Category", "CAST(SUM(o.order_total_purchases) AS DOUBLE)", "total_revenue")
MONEY_BY_CATEGORY_SQL = _product_rollup_sql(
    "Product_Category", "SUM(o.order_total_amount)", "total_amount")
ORDERS_BY_PRODUCT_TYPE_SQL = _product_rollup_sql(
    "Product_Type", "CAST(COUNT(*) AS BIGINT)", "total_orders")
SALES_BY_BRAND_SQL = _product_rollup_sql(
    "Product_Brand", "CAST(SUM(o.order_total_purchases) AS DOUBLE)", "total_sales")
AVG_PURCHASE_BY_PRODUCT_TYPE_SQL = _product_rollup_sql(
    "Product_Type", "AVG(o.order_total_purchases)", "avg_purchase")
REVENUE_BY_CITY_SQL = _customer_rollup_sql("City", "total_revenue")
REVENUE_BY_SEGMENT_SQL = _customer_rollup_sql("Customer_Segment", "revenue")

MONTHLY_SEASONALITY_SQL = """
SELECT order_month, CAST(SUM(order_total_purchases) AS DOUBLE) AS total_sales
FROM gold_orders GROUP BY order_month ORDER BY total_sales DESC, order_month
"""

PAYMENT_METHOD_USAGE_SQL = """
SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS payment_count
FROM gold_orders GROUP BY payment_method ORDER BY payment_count DESC, payment_method
"""

AVG_PURCHASE_PER_CUSTOMER_SQL = """
SELECT Customer_ID, AVG(order_total_purchases) AS avg_purchase FROM gold_orders GROUP BY Customer_ID
"""

TOP_CITIES_SQL = REVENUE_BY_CITY_SQL + " LIMIT 10"
TOP_PRODUCT_TYPES_SQL = ORDERS_BY_PRODUCT_TYPE_SQL + " LIMIT 10"
TOP_BRANDS_SQL = SALES_BY_BRAND_SQL + " LIMIT 10"
TOP_CUSTOMERS_SQL = """
SELECT Customer_ID, AVG(order_total_purchases) AS avg_purchase FROM gold_orders
GROUP BY Customer_ID HAVING AVG(order_total_purchases) IS NOT NULL
ORDER BY avg_purchase DESC, Customer_ID LIMIT 10
"""

CUSTOMERS_IN_USA_SQL = """
SELECT Customer_ID, customer_name, State, Country, Age, Gender, Income, Customer_Segment
FROM gold_customers WHERE Country = 'USA'
"""

ORDERS_WITH_PRODUCTS_SQL = """
SELECT o.order_id, o.product_id, p.Product_Category, p.Product_Brand, p.Product_Type,
       p.product_name, o.Customer_ID, o.order_total_purchases, o.order_total_amount
FROM gold_orders o JOIN gold_products p ON o.product_id = p.product_id
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.Customer_ID, c.City, c.State, c.Country, c.Customer_Segment,
       o.order_date, o.order_total_purchases, o.order_total_amount
FROM gold_orders o JOIN gold_customers c ON o.Customer_ID = c.Customer_ID
"""

_CUSTOMER_PRODUCT_ORDER_JOIN = """
FROM gold_customers c
JOIN gold_products p ON p.product_id = c.product_id
JOIN gold_orders o ON o.order_id = p.order_id
"""

CUSTOMER_PRODUCT_ORDERS_SQL = f"""
SELECT c.Customer_ID, c.City, c.Age, c.Gender, p.product_id, p.product_name, o.order_date,
       o.order_total_purchases
{_CUSTOMER_PRODUCT_ORDER_JOIN}
"""

REGULAR_CUSTOMER_ORDERS_SQL = CUSTOMER_PRODUCT_ORDERS_SQL + " WHERE c.Customer_Segment = 'Regular'"

FOREIGN_ORDER_ROWS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS joined_rows,
       CAST(COUNT(*) FILTER (WHERE o.Customer_ID IS DISTINCT FROM c.Customer_ID) AS BIGINT)
         AS foreign_rows
{_CUSTOMER_PRODUCT_ORDER_JOIN}
"""

DELIVERY_DAYS_BY_SEGMENT_SQL = """
SELECT Customer_Segment, CAST(COUNT(*) AS BIGINT) AS orders,
       AVG(ship_date - order_date) AS avg_days_to_ship,
       AVG(delivery_date - order_date) AS avg_days_to_deliver,
       CAST(MAX(delivery_date - order_date) AS INTEGER) AS max_days_to_deliver
FROM gold_retail GROUP BY Customer_Segment ORDER BY Customer_Segment
"""

ORDER_STATUS_BREAKDOWN_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(order_total_purchases) AS DOUBLE) AS quantity,
       SUM(order_total_amount) AS amount
FROM gold_orders GROUP BY order_status ORDER BY orders DESC, order_status
"""

RATING_BY_CATEGORY_SQL = """
SELECT Product_Category, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(Ratings) AS BIGINT) AS rated_orders, AVG(Ratings) AS avg_rating
FROM gold_retail GROUP BY Product_Category ORDER BY avg_rating DESC, Product_Category
"""
