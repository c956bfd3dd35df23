"""Gold sales reports: totals, counts and averages by product, customer and calendar attributes.

The reports call ``order_total_purchases`` revenue or sales although it is
a quantity; every summing report takes ``measure=`` so money
(``order_total_amount``) can be reported the same way.

Plan shape: the product dimension is bounded (five-digit ids), so its
lookups are broadcast after a size check and the aggregate runs map-side.
The customer dimension grows with the data, so orders are first reduced
to one partial row per customer (a map-side partial aggregate, which also
collapses a customer holding a large share of all orders) and only those
rows are joined to customers and re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.dates import month_start
from ledgerline.operators.joins import lookup
from ledgerline.operators.tables import top_k

QTY = "order_total_purchases"
MONEY = "order_total_amount"


def _sorted(df: DataFrame, measure: str, key: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), F.asc(key))


def _product_rollup(orders: DataFrame, products: DataFrame, attr: str, *aggs: Column) -> DataFrame:
    o = orders.select("product_id", QTY, MONEY)
    p = products.select("product_id", attr)
    return lookup(o, p, "product_id").groupBy(attr).agg(*aggs)


def _customer_rollup(orders: DataFrame, customers: DataFrame, attr: str, measure: str,
                     out: str) -> DataFrame:
    per_customer = orders.groupBy("Customer_ID").agg(F.sum(measure).alias("_m"))
    c = customers.select("Customer_ID", attr)
    return (lookup(per_customer, c, "Customer_ID").groupBy(attr)
            .agg(F.sum("_m").cast("double").alias(out)))


def revenue_by_category(orders: DataFrame, products: DataFrame, measure: str = QTY) -> DataFrame:
    """``Product_Category, total_revenue`` = sum of ``measure``, largest first."""
    return _sorted(_product_rollup(orders, products, "Product_Category",
                                   F.sum(measure).cast("double").alias("total_revenue")),
                   "total_revenue", "Product_Category")


def money_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``Product_Category, total_amount`` = money spent, largest first."""
    return _sorted(_product_rollup(orders, products, "Product_Category",
                                   F.sum(MONEY).cast("double").alias("total_amount")),
                   "total_amount", "Product_Category")


def orders_by_product_type(orders: DataFrame, products: DataFrame) -> DataFrame:
    """``Product_Type, total_orders``, most first."""
    return _sorted(_product_rollup(orders, products, "Product_Type",
                                   F.count(F.lit(1)).cast("bigint").alias("total_orders")),
                   "total_orders", "Product_Type")


def sales_by_brand(orders: DataFrame, products: DataFrame, measure: str = QTY) -> DataFrame:
    """``Product_Brand, total_sales``, largest first."""
    return _sorted(_product_rollup(orders, products, "Product_Brand",
                                   F.sum(measure).cast("double").alias("total_sales")),
                   "total_sales", "Product_Brand")


def avg_purchase_by_product_type(orders: DataFrame, products: DataFrame,
                                 measure: str = QTY) -> DataFrame:
    """``Product_Type, avg_purchase`` = mean ``measure`` per joined order, highest first."""
    return _sorted(_product_rollup(orders, products, "Product_Type",
                                   F.avg(measure).alias("avg_purchase")),
                   "avg_purchase", "Product_Type")


def monthly_seasonality(orders: DataFrame, measure: str = QTY) -> DataFrame:
    """``order_month, total_sales`` by month name with years pooled, largest first."""
    return _sorted(orders.groupBy("order_month")
                   .agg(F.sum(measure).cast("double").alias("total_sales")),
                   "total_sales", "order_month")


def payment_method_usage(orders: DataFrame) -> DataFrame:
    """``payment_method, payment_count``, most used first."""
    return _sorted(orders.groupBy("payment_method")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("payment_count")),
                   "payment_count", "payment_method")


def revenue_by_city(orders: DataFrame, customers: DataFrame, measure: str = QTY) -> DataFrame:
    """``City, total_revenue`` by the customer's city, largest first."""
    return _sorted(_customer_rollup(orders, customers, "City", measure, "total_revenue"),
                   "total_revenue", "City")


def revenue_by_segment(orders: DataFrame, customers: DataFrame, measure: str = QTY) -> DataFrame:
    """``Customer_Segment, revenue``, largest first."""
    return _sorted(_customer_rollup(orders, customers, "Customer_Segment", measure, "revenue"),
                   "revenue", "Customer_Segment")


def avg_purchase_per_customer(orders: DataFrame, measure: str = QTY) -> DataFrame:
    """``Customer_ID, avg_purchase`` = mean ``measure`` of the customer's orders (no order implied)."""
    return orders.groupBy("Customer_ID").agg(F.avg(measure).alias("avg_purchase"))


def top_cities(orders: DataFrame, customers: DataFrame, k: int = 10,
               measure: str = QTY) -> DataFrame:
    return top_k(_customer_rollup(orders, customers, "City", measure, "total_revenue"),
                 "total_revenue", k, ["City"])


def top_product_types(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    return top_k(orders_by_product_type(orders, products), "total_orders", k, ["Product_Type"])


def top_brands(orders: DataFrame, products: DataFrame, k: int = 10,
               measure: str = QTY) -> DataFrame:
    return top_k(sales_by_brand(orders, products, measure), "total_sales", k, ["Product_Brand"])


def top_customers(orders: DataFrame, k: int = 10, measure: str = QTY) -> DataFrame:
    """The ``k`` customers with the highest mean ``measure`` per order (null means left out)."""
    means = avg_purchase_per_customer(orders, measure).where(F.col("avg_purchase").isNotNull())
    return top_k(means, "avg_purchase", k, ["Customer_ID"])


def customers_in_country(customers: DataFrame, country: str = "USA") -> DataFrame:
    """Profile columns of the customers whose ``Country`` equals ``country`` exactly."""
    return (customers.where(F.col("Country") == F.lit(country))
            .select("Customer_ID", "customer_name", "State", "Country", "Age", "Gender",
                    "Income", "Customer_Segment"))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact ``orders`` and a HyperLogLog++ estimate of distinct ``customers``."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.approx_count_distinct("Customer_ID", rsd).cast("bigint").alias("customers"))
            .orderBy("month"))


def approx_purchase_quantiles_by_type(orders: DataFrame, products: DataFrame,
                                      accuracy: int = 10_000) -> DataFrame:
    """Per product type: order count, sketch median and 90th percentile of quantity."""
    o = orders.where(F.col(QTY).isNotNull()).select("product_id", QTY)
    q = F.percentile_approx(QTY, [0.5, 0.9], accuracy)
    return (lookup(o, products.select("product_id", "Product_Type"), "product_id")
            .groupBy("Product_Type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
            .select("Product_Type", "orders", F.col("_q")[0].alias("median_qty"),
                    F.col("_q")[1].alias("p90_qty")))


def delivery_days_by_segment(retail: DataFrame) -> DataFrame:
    """Per customer segment: orders and mean days from order to shipping and to delivery."""
    ship = F.datediff("ship_date", "order_date")
    deliver = F.datediff("delivery_date", "order_date")
    return (retail.groupBy("Customer_Segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.avg(ship).alias("avg_days_to_ship"),
                 F.avg(deliver).alias("avg_days_to_deliver"),
                 F.max(deliver).cast("int").alias("max_days_to_deliver"))
            .orderBy("Customer_Segment"))


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Per order status: orders, quantity and money, most orders first."""
    return _sorted(orders.groupBy("order_status")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                        F.sum(QTY).cast("double").alias("quantity"),
                        F.sum(MONEY).cast("double").alias("amount")),
                   "orders", "order_status")


def rating_by_category(retail: DataFrame) -> DataFrame:
    """Per product category of the transactions: orders, rated orders and mean rating."""
    return _sorted(retail.groupBy("Product_Category")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                        F.count("Ratings").cast("bigint").alias("rated_orders"),
                        F.avg("Ratings").alias("avg_rating")),
                   "avg_rating", "Product_Category")
