"""A lasting key for every product name.

A name's key is a hash of it, so every run and every table gives it the same
one without looking anything up.  Where two names would share a key, the one
that came later takes the next hash in its sequence that is free.  Keys once
given are kept in a register, a table that only ever grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerline.functions.draws import hash_draw
from ledgerline.operators.joins import fits_broadcast
from ledgerline.sources.paths import path_exists

REGISTER_SCHEMA = "product_name string, product_key bigint, attempt int"


def hashed_key(name: Column | str, attempt: int = 0, key_bits: int = 63) -> Column:
    """The ``attempt``-th key in a name's sequence, a non-negative whole number; null without a name."""
    name = F.col(name) if isinstance(name, str) else name
    drawn = F.shiftright(hash_draw("product key", [name, F.lit(attempt)]), 63 - key_bits)
    return F.when(name.isNotNull(), drawn)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The keys given so far; a register that does not exist yet is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REGISTER_SCHEMA)
    return spark.read.schema(REGISTER_SCHEMA).parquet(path)


def register_products(spark: SparkSession, names: DataFrame, path: str, key_bits: int = 63) -> DataFrame:
    """Give each distinct ``product_name`` in ``names`` a key unless it has one; returns the register.

    New names are appended round by round: those whose key is free and which
    are first to ask for it.  With 63 bits a second round is as good as never
    needed.  One job may write to a register at a time; one that stops leaves
    the keys it has given, which stay valid.
    """
    names = names.where("product_name IS NOT NULL").select("product_name").distinct()
    attempt = 0
    while True:
        taken = read_register(spark, path)
        new = names.join(taken, "product_name", "left_anti").select(
            "product_name", hashed_key("product_name", attempt, key_bits).alias("product_key"),
            F.lit(attempt).alias("attempt"))
        first = F.row_number().over(Window.partitionBy("product_key").orderBy("product_name"))
        free = new.join(taken.select("product_key"), "product_key", "left_anti")
        (free.withColumn("asked", first).where("asked = 1")
         .select("product_name", "product_key", "attempt").write.mode("append").parquet(path))
        if names.join(read_register(spark, path), "product_name", "left_anti").isEmpty():
            return read_register(spark, path)
        attempt += 1


def with_product_key(lines: DataFrame, register: DataFrame, key_bits: int = 63) -> DataFrame:
    """``lines`` with ``product_key`` in place of ``product_id``, all else unchanged.

    Only names that did not get their first key are looked up; every other
    line's key is computed from its name, without a join.
    """
    moved = register.where("attempt > 0").select(
        F.col("product_name").alias("_moved"), F.col("product_key").alias("_key"))
    side = F.broadcast(moved) if fits_broadcast(moved) else moved
    key = F.coalesce("_key", hashed_key("product_name", 0, key_bits)).alias("product_key")
    joined = lines.join(side, F.col("product_name") == F.col("_moved"), "left")
    return joined.select(*(key if c == "product_id" else F.col(c) for c in lines.columns))


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product name: its category, brand and type, all from one row, and its orders and sales."""
    kept = ["Product_Category", "Product_Brand", "Product_Type"]
    return (lines.groupBy("product_name")
            .agg(F.min(F.struct("order_id", *kept)).alias("one"), F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total_purchases").alias("quantity"),
                 F.sum("order_total_amount").alias("total_amount"))
            .select("product_name", *(f"one.{c}" for c in kept), "orders", "quantity", "total_amount"))
