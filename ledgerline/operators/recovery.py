"""Fill gaps in sale lines from what other lines say of the same customer or product.

What is known of each customer and product is the commonest value of every
column, counted before anything is shuffled.  Only lines with a gap look it
up, so complete lines, also those of a customer with a large share of all,
are passed through as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.operators.history import DETAILS
from ledgerline.operators.joins import fits_broadcast

PRODUCT_DETAILS = ["Product_Category", "Product_Brand", "Product_Type"]
FILLED = "filled_columns"


def _commonest(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``_<column>``, each column's commonest value there; of equally common ones the smallest."""
    return lines.where(F.col(key).isNotNull()).groupBy(key).agg(
        *(F.mode(c, True).alias(f"_{c}") for c in columns))


def _look_up(lines: DataFrame, known: DataFrame, key: str) -> DataFrame:
    return lines.join(F.broadcast(known) if fits_broadcast(known) else known, key, "left")


def recover(lines: DataFrame) -> DataFrame:
    """``lines`` with gaps filled where other lines tell, and ``filled_columns``, how many were.

    A missing ``Customer_ID`` is that of the lines with the same email if they
    agree on one.  Then missing customer details come from the lines with that
    customer, and a missing category, brand or type from the lines with the
    same product name.  Only values of ``lines`` itself are counted, repeated
    lines as often as they occur.  No value that was there changes.
    """
    columns = lines.columns
    fillable = ["Customer_ID", *DETAILS, *PRODUCT_DETAILS]
    gap: Column = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in fillable])
    owners = (lines.where("Email IS NOT NULL").groupBy("Email")
              .agg(F.min("Customer_ID").alias("_Customer_ID"), F.max("Customer_ID").alias("_other"))
              .where("_Customer_ID = _other").drop("_other"))
    open_lines = lines.where(gap).withColumn("_missing", sum(F.col(c).isNull().cast("int") for c in fillable))
    found = _look_up(open_lines, owners, "Email").withColumn("Customer_ID", F.coalesce("Customer_ID", "_Customer_ID"))
    for key, details in (("Customer_ID", DETAILS), ("products", PRODUCT_DETAILS)):
        found = _look_up(found, _commonest(lines, key, details), key).withColumns(
            {c: F.coalesce(c, f"_{c}") for c in details})
    still = sum(F.col(c).isNull().cast("int") for c in fillable)
    return lines.where(~gap).select(*columns, F.lit(0).alias(FILLED)).unionByName(
        found.select(*columns, (F.col("_missing") - still).alias(FILLED)))
