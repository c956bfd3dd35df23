"""Gold orders, customers and products kept current together as sale lines arrive.

An order is the latest line of its transaction.  A customer's details, and a
product's, are those of the latest order that names them.  So one correction
may touch all three tables: a line that moves an order to another customer
changes what is known of both.

Each batch adds a few rows to each table in folders of its own and then puts
one list in force that names the folders of all three.  Readers see the
tables before the batch or after it, never a mixture, and a batch that is
stopped anywhere can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerline.functions.dates import parse_sale_date
from ledgerline.functions.draws import int_draw
from ledgerline.functions.fulfilment import fulfilment_dates
from ledgerline.operators.joins import BROADCAST_BUDGET_BYTES
from ledgerline.operators.merge import (latest_per_key, new_state, newest_list, read_latest,
                                        read_versions, with_part, write_list, write_part)
from ledgerline.operators.tables import rename_columns
from ledgerline.schemas import (GOLD_CUSTOMER_COLUMNS, GOLD_ORDER_COLUMNS, GOLD_PRODUCT_COLUMNS,
                                GOLD_WIDE_COLUMNS, GOLD_WIDE_RENAMES, RAW_COLUMNS, WIDE_COLUMNS)

# When a line arrived, and a hash of it to put lines of the same moment in a fixed order.
ARRIVAL = "arrival"
# The batch that last looked at a customer or product, and whether no order names it any more.
AS_OF, GONE = "as_of", "gone"

# Bytes a key takes in a broadcast.
KEY_BYTES = 32

ORDERS = "gold_orders"
ENTITIES = {"gold_customers": "Customer_ID", "gold_products": "product_id"}

_PROJECTIONS = {
    ORDERS: ({"order_amount": "price", "Shipping_Method": "shipping_method",
              "Payment_Method": "payment_method", "Order_Status": "order_status"}, GOLD_ORDER_COLUMNS),
    "gold_customers": ({"Email": "customer_email", "Phone": "customer_phone"}, GOLD_CUSTOMER_COLUMNS),
    "gold_products": ({}, GOLD_PRODUCT_COLUMNS),
}


def gold_lines(raw: DataFrame, seed: int = 1) -> DataFrame:
    """Valid raw lines under gold column names, with ``ARRIVAL``.

    The delivery lag is drawn from the line and the product id from the
    product's name, so neither depends on how lines are batched.
    """
    line = F.xxhash64(*RAW_COLUMNS)
    keyed = raw.withColumns({ARRIVAL: F.struct("ingested_at", line.alias("line")),
                             "Date": parse_sale_date("Date")})
    ship, delivery = fulfilment_dates("Date", "Customer_Segment",
                                      int_draw("delivery", [f"{ARRIVAL}.line"], 2, seed))
    product = F.lit(10000) + int_draw("product", ["products"], 90000, seed)
    wide = keyed.withColumns({"Ship_Date": ship, "Delivery_Date": delivery,
                              "Product_ID": product.cast("bigint")})
    return rename_columns(wide.select(*WIDE_COLUMNS, ARRIVAL), GOLD_WIDE_RENAMES)


def _orders_naming(spark: SparkSession, path: str, orders: dict, key: str, ids: DataFrame) -> DataFrame:
    """The current orders of some customers or products.

    Stored lines that name them give the orders to look at; only those are
    brought up to date, and some turn out to name another by now.
    """
    named = (read_versions(spark, path, orders).join(ids, key, "left_semi")
             .select("order_id").distinct())
    current = read_latest(spark, path, orders, lambda rows: rows.join(named, "order_id", "left_semi"))
    return current.join(ids, key, "left_semi")


def _changed_entities(spark: SparkSession, path: str, table: dict, orders: dict, key: str,
                      changes: DataFrame, as_of: int, small: Callable) -> DataFrame:
    """New rows for the customers or products that a batch's ``changes`` to orders touch.

    ``small`` marks a table with no more rows than the batch for broadcast if that is known to fit.
    """
    old_key = F.col(f"before.{key}")
    moved = changes.where(old_key != F.col(key)).select(old_key.alias(key)).distinct()
    lines = changes.drop("before")
    touched = small(lines.select(key).union(moved).distinct())
    known = (read_latest(spark, path, table, lambda rows: rows.join(touched, key, "left_semi"))
             .where(~F.col(GONE)).select(*lines.columns))
    gone = None
    if not moved.isEmpty():
        moved = small(moved)
        found = _orders_naming(spark, path, orders, key, moved)
        known = known.join(moved, key, "left_anti").unionByName(found)
        gone = moved.join(found, key, "left_anti")
    rows = latest_per_key(lines.unionByName(known), key, ARRIVAL, []).withColumn(GONE, F.lit(False))
    if gone is not None:
        rows = rows.unionByName(gone.withColumn(GONE, F.lit(True)), allowMissingColumns=True)
    return rows.withColumn(AS_OF, F.lit(as_of).cast("bigint"))


def refresh_gold(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Merge :func:`gold_lines` into the three tables at ``path`` (created if missing).

    Merging lines again, in other batches or in another order changes
    nothing.  One job may write to ``path`` at a time.

    What a batch reads of the stored orders is the id, arrival, customer and
    product of the orders it names.  Whole orders are looked up only for
    customers and products that lost an order to another.
    """
    number, tables = newest_list(spark, path)
    if tables is None:
        entity = StructType([*lines.schema, StructField(GONE, BooleanType()), StructField(AS_OF, LongType())])
        tables = {ORDERS: new_state("order_id", ARRIVAL, lines.schema, []),
                  **{name: new_state(key, AS_OF, entity, []) for name, key in ENTITIES.items()}}
    orders = tables[ORDERS]
    part = write_part(spark, path, latest_per_key(lines, "order_id", ARRIVAL, []))
    batch = read_versions(spark, path, {**orders, "parts": [part]})
    span = batch.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"),
                     F.count(F.lit(1)).alias("rows")).first()
    small = F.broadcast if 2 * span["rows"] * KEY_BYTES <= BROADCAST_BUDGET_BYTES else lambda keys: keys
    ids = small(batch.select("order_id"))
    before = read_latest(
        spark, path, orders, lambda rows: rows.where(F.col("order_id").between(span["low"], span["high"]))
        .select("order_id", ARRIVAL, *ENTITIES.values()).join(ids, "order_id", "left_semi"))
    before = before.select("order_id", F.struct(ARRIVAL, *ENTITIES.values()).alias("before"))
    changes = (batch.join(before, "order_id", "left")
               .where(F.col("before").isNull() | (F.col(ARRIVAL) > F.col(f"before.{ARRIVAL}"))).persist())
    try:
        current = {ORDERS: with_part(spark, path, orders, part)}
        for name, key in ENTITIES.items():
            rows = _changed_entities(spark, path, tables[name], current[ORDERS], key, changes, number + 1,
                                     small)
            fields = StructType.fromJson(tables[name]["schema"]).fieldNames()
            current[name] = with_part(spark, path, tables[name], write_part(spark, path, rows.select(*fields)))
        write_list(spark, path, number + 1, current)
    finally:
        changes.unpersist()


def read_current_gold(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The gold order, customer and product tables as of one and the same batch."""
    _, tables = newest_list(spark, path)
    if tables is None:
        raise FileNotFoundError(f"no gold tables at {path}")
    out = {}
    for name, (renames, columns) in _PROJECTIONS.items():
        rows = read_latest(spark, path, tables[name])
        rows = rows.where(~F.col(GONE)) if name in ENTITIES else rows
        out[name] = rename_columns(rows.select(*GOLD_WIDE_COLUMNS), renames).select(*columns)
    return out
