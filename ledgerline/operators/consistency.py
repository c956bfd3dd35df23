"""Checks that the gold tables fit together, keeping the rows that do not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.operators.joins import fits_broadcast

# Each check and the table whose rows it looks at.
CHECKS = {
    "order_without_customer": "gold_orders",
    "order_without_product": "gold_orders",
    "dates_out_of_order": "gold_orders",
    "wrong_year": "gold_orders",
    "customer_order_mismatch": "gold_customers",
    "product_order_mismatch": "gold_products",
    "city_differs": "gold_retail",
    "category_differs": "gold_retail",
}


def _with_partner(df: DataFrame, partner: DataFrame, on: str) -> DataFrame:
    """``df`` with the one ``partner`` row of its key; the partner is broadcast if measured small."""
    return df.join(F.broadcast(partner) if fits_broadcast(partner) else partner, on, "left")


def _failures(df: DataFrame, table: str, key: str, checks: dict[str, Column]) -> DataFrame:
    """``check_name, table_name, row_key`` for every check that a row does not hold; unknown fails."""
    failed = F.array_compact(F.array(*(
        F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in checks.items())))
    return df.select(F.explode(failed).alias("check_name"), F.lit(table).alias("table_name"),
                     F.col(key).cast("long").alias("row_key"))


def _same_everywhere(dim: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """One row per key: the least and greatest ``col``, which are equal unless the key repeats."""
    return dim.groupBy(key).agg(F.struct(F.min(col).alias("low"), F.max(col).alias("high")).alias(name))


def _agrees(col: str, partner: str) -> Column:
    """Whether ``col`` is the partner's value; a row without a partner agrees."""
    same = F.col(col).eqNullSafe(F.col(f"{partner}.low")) & F.col(col).eqNullSafe(F.col(f"{partner}.high"))
    return F.col(partner).isNull() | same


def failing_rows(gold: dict[str, DataFrame]) -> DataFrame:
    """``check_name, table_name, row_key`` of every gold row that fails a check.

    ``gold`` holds the four gold tables by name.  Each is read once for all
    its checks, and orders once more for the rows that point to them.  A row
    may fail several checks.
    """
    orders, customers, products, retail = (
        gold[t] for t in ("gold_orders", "gold_customers", "gold_products", "gold_retail"))
    known = [dim.select(key).distinct().withColumn(name, F.lit(True)) for dim, key, name in (
        (customers, "Customer_ID", "has_customer"), (products, "product_id", "has_product"))]
    checked = _with_partner(_with_partner(
        orders.select("order_id", "Customer_ID", "product_id", "order_date", "ship_date",
                      "delivery_date", "order_year"), known[0], "Customer_ID"), known[1], "product_id")
    parts = [_failures(checked, "gold_orders", "order_id", {
        "order_without_customer": F.col("has_customer"),
        "order_without_product": F.col("has_product"),
        "dates_out_of_order": (F.col("order_date") <= F.col("ship_date"))
                              & (F.col("ship_date") <= F.col("delivery_date")),
        "wrong_year": F.col("order_year") == F.year("order_date")})]

    link = ["order_id", "Customer_ID", "product_id"]
    pointing = [df.select(F.lit(check).alias("check_name"), F.lit(CHECKS[check]).alias("table_name"),
                          F.col(key).alias("row_key"), *link)
                for df, check, key in ((customers, "customer_order_mismatch", "Customer_ID"),
                                       (products, "product_order_mismatch", "product_id"))]
    parts.append(reduce(DataFrame.unionByName, pointing).join(orders.select(*link), link, "left_anti")
                 .select("check_name", "table_name", "row_key"))

    compared = _with_partner(_with_partner(
        retail.select("order_id", "Customer_ID", "product_id", "City", "Product_Category"),
        _same_everywhere(customers, "Customer_ID", "City", "home"), "Customer_ID"),
        _same_everywhere(products, "product_id", "Product_Category", "kind"), "product_id")
    parts.append(_failures(compared, "gold_retail", "order_id", {
        "city_differs": _agrees("City", "home"), "category_differs": _agrees("Product_Category", "kind")}))
    return reduce(DataFrame.unionByName, parts)
