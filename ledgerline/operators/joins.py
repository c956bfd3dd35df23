"""Lookup joins between gold facts and dimensions, with a checked broadcast.

Every join here is an inner equi-join, so null keys never match.  A
dimension is broadcast only after its size has been measured (row count
times the width of the columns actually carried) and found under a
budget.  Otherwise the row-level customer join splits out the hot keys
(one customer may hold a large share of all orders) and broadcasts only
their customer rows; adaptive execution's skew-join splitting stays on as
a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest estimated in-memory size of a side that is broadcast by choice.
BROADCAST_BUDGET_BYTES = 64 * 1024 * 1024


# Bytes a row and each of its values take beside the text itself.
_ROW_BYTES, _VALUE_BYTES = 16, 16


def estimated_bytes(df: DataFrame) -> int:
    """Size of the frame's rows: a fixed width per value, plus the measured length of all text."""
    text = [F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)) for f in df.schema.fields
            if f.dataType.simpleString() == "string"]
    size = df.agg(F.count(F.lit(1)).alias("rows"), sum(text, F.lit(0)).alias("text")).first()
    return size["rows"] * _width(df) + size["text"]


def fits_broadcast(df: DataFrame, budget: int = BROADCAST_BUDGET_BYTES) -> bool:
    return estimated_bytes(df) <= budget


def lookup(fact: DataFrame, dim: DataFrame, on: str | list[str],
           budget: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Inner join of ``fact`` to ``dim``, broadcasting ``dim`` only when it is measured small."""
    side = F.broadcast(dim) if fits_broadcast(dim, budget) else dim
    return fact.join(side, on, "inner")


# A key holding at least this share of the fact rows is joined apart, by broadcast.
HOT_KEY_SHARE = 0.001


def skew_safe_lookup(fact: DataFrame, dim: DataFrame, on: str,
                     budget: int = BROADCAST_BUDGET_BYTES,
                     hot_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Inner join of a fact to a dimension that may be too large to broadcast.

    A small dimension is broadcast.  Otherwise the fact's hot keys (each
    holding at least ``hot_share`` of its rows, so at most ``1/hot_share``
    of them) are found by one aggregate over the key column; their fact
    rows are joined to a broadcast of just their dimension rows, and the
    remaining rows go through an ordinary shuffle join, so no task receives
    a hot key's rows whole.
    """
    if fits_broadcast(dim, budget):
        return fact.join(F.broadcast(dim), on, "inner")
    total = fact.count()
    threshold = max(1, int(total * hot_share))
    hot = [r[on] for r in fact.groupBy(on).count().where(F.col("count") >= threshold)
           .where(F.col(on).isNotNull()).select(on).collect()]
    if not hot:
        return fact.join(dim, on, "inner")
    is_hot = F.col(on).isin(hot)
    hot_dim = dim.where(is_hot)
    hot_side = F.broadcast(hot_dim) if fits_broadcast(hot_dim, budget) else hot_dim
    return (fact.where(is_hot).join(hot_side, on, "inner")
            .unionByName(fact.where(~is_hot).join(dim.where(~is_hot), on, "inner")))


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with the category, brand, type and name of the product its id points to."""
    o = orders.select("order_id", "product_id", "Customer_ID", "order_total_purchases",
                      "order_total_amount")
    p = products.select("product_id", "Product_Category", "Product_Brand", "Product_Type",
                        "product_name")
    return lookup(o, p, "product_id").select(
        "order_id", "product_id", "Product_Category", "Product_Brand", "Product_Type",
        "product_name", "Customer_ID", "order_total_purchases", "order_total_amount")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with the city, state, country and segment of its customer."""
    o = orders.select("order_id", "Customer_ID", "order_date", "order_total_purchases",
                      "order_total_amount")
    c = customers.select("Customer_ID", "City", "State", "Country", "Customer_Segment")
    return skew_safe_lookup(o, c, "Customer_ID").select(
        "order_id", "Customer_ID", "City", "State", "Country", "Customer_Segment",
        "order_date", "order_total_purchases", "order_total_amount")


def _width(df: DataFrame) -> int:
    """Bytes of a row without text columns."""
    return _ROW_BYTES + _VALUE_BYTES * len(df.columns)


def _customer_product_order_rows(customers: DataFrame, products: DataFrame,
                                 orders: DataFrame) -> DataFrame:
    c = customers.select("Customer_ID", "City", "Age", "Gender", "product_id")
    p = products.select("product_id", "product_name", F.col("order_id").alias("_p_order_id"))
    cp = lookup(c, p, "product_id")
    o = orders.select(F.col("order_id").alias("_p_order_id"), "order_date",
                      "order_total_purchases", F.col("Customer_ID").alias("_o_customer"))
    # Only orders a product row points to can match.  Products are few, and
    # order ids are unique, so those orders are at most as many as the
    # product rows: filter the order scan against a broadcast of their ids
    # (no shuffle of all orders), then broadcast the matching orders.
    wanted = p.select("_p_order_id").where(F.col("_p_order_id").isNotNull()).distinct()
    n = wanted.count()
    if n * _width(wanted) > BROADCAST_BUDGET_BYTES:
        return cp.join(o, "_p_order_id", "inner")
    needed = o.join(F.broadcast(wanted), "_p_order_id", "left_semi")
    side = F.broadcast(needed) if n * _width(needed) <= BROADCAST_BUDGET_BYTES else needed
    return cp.join(side, "_p_order_id", "inner")


CUSTOMER_PRODUCT_ORDER_COLUMNS = ["Customer_ID", "City", "Age", "Gender", "product_id",
                                  "product_name", "order_date", "order_total_purchases"]


def customer_product_orders(customers: DataFrame, products: DataFrame, orders: DataFrame,
                            segment: str | None = None) -> DataFrame:
    """Customer → product (by the customer's stored product id) → that product's stored order.

    The order reached may belong to another customer; that is how the
    gold tables link and it is kept.  ``segment`` keeps one exact
    customer segment (filtered before the joins).
    """
    if segment is not None:
        customers = customers.where(F.col("Customer_Segment") == F.lit(segment))
    return _customer_product_order_rows(customers, products, orders).select(
        *CUSTOMER_PRODUCT_ORDER_COLUMNS)


def foreign_order_rows(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """``joined_rows`` of the customer-product-order join and ``foreign_rows`` showing another customer's order."""
    rows = _customer_product_order_rows(customers, products, orders)
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("joined_rows"),
        F.count_if(~F.col("_o_customer").eqNullSafe(F.col("Customer_ID"))).cast("bigint")
        .alias("foreign_rows"))
