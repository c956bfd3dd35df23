"""The linked gold tables stay right under corrections, in any batches, and through stops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.validation import reject_reason
from ledgerline.operators import current_gold
from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.streaming import jobs

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def line(order: int, minute: int, customer: int, product: str, **changes) -> tuple:
    """A made-up valid sale line."""
    values = dict.fromkeys(RAW_COLUMNS, "x") | {
        "Transaction_ID": order, "Customer_ID": customer, "Zipcode": 1, "Age": 30, "Date": "2024-02-28", "Year": 2024,
        "Customer_Segment": "Regular", "Total_Purchases": 1.0, "Amount": 2.0, "Total_Amount": 2.0, "Ratings": 3.0,
        "products": product, "Name": f"customer {customer} at {minute}", "ingested_at": START + dt.timedelta(minutes=minute)}
    return tuple((values | changes)[c] for c in RAW_COLUMNS)


LINES = [
    line(1, 0, 10, "hat"), line(2, 1, 10, "mug"), line(3, 2, 11, "hat"), line(4, 3, 12, "bag"),
    line(3, 4, 10, "hat"),  # moves customer 11's only order away
    line(2, 5, 12, "cup"),  # moves an order, and drops the only mug
    line(1, 6, 10, "hat", Order_Status="returned"), line(1, 7, 10, "hat", Date="unknown"),
    line(5, 8, 11, "bag"), line(5, 9, 13, "bag"), line(4, 3, 12, "bag"),
]


def tables(spark, path):
    return {name: sorted(map(tuple, df.collect()), key=str)
            for name, df in current_gold.read_current_gold(spark, path).items()}


def merge(spark, path, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA).where(reject_reason().isNull())
    current_gold.refresh_gold(spark, path, current_gold.gold_lines(raw))


def test_corrections_reach_all_three_tables_in_any_batches(spark, scratch):
    merge(spark, f"{scratch}/whole", LINES)
    whole = tables(spark, f"{scratch}/whole")
    orders = {r[0]: r for r in whole["gold_orders"]}
    assert {i: r[-1] for i, r in orders.items()} == {1: 10, 2: 12, 3: 10, 4: 12, 5: 13}
    assert orders[1][12] == "returned"
    names = {r[0]: r[1] for r in whole["gold_customers"]}
    assert names == {10: "customer 10 at 6", 12: "customer 12 at 5", 13: "customer 13 at 9"}
    assert {r[1] for r in whole["gold_products"]} == {"hat", "cup", "bag"}

    for seed in range(2):
        rows = LINES[:]
        random.Random(seed).shuffle(rows)
        if seed == 0:
            rows = LINES
        for first in range(0, len(rows), 4):
            merge(spark, f"{scratch}/{seed}", rows[first:first + 4])
        merge(spark, f"{scratch}/{seed}", rows[:4])
        assert tables(spark, f"{scratch}/{seed}") == whole


def test_a_batch_stopped_before_its_list_changes_nothing(spark, scratch, monkeypatch):
    merge(spark, scratch, LINES[:4])
    before = tables(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(current_gold, "write_list", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            merge(spark, scratch, LINES[4:])
    assert tables(spark, scratch) == before
    merge(spark, scratch, LINES[4:])
    merge(spark, f"{scratch}-whole", LINES)
    assert tables(spark, scratch) == tables(spark, f"{scratch}-whole")


def test_the_stream_keeps_stored_lines_linked(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/retail_txn.parquet")
    for i in range(3):
        raw.where(F.pmod(F.dayofyear("ingested_at"), F.lit(3)) == i).write.mode("append").parquet(f"{scratch}/landing")
        jobs.gold_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint")
    gold = current_gold.read_current_gold(spark, f"{scratch}/out/gold")
    orders, customers, products = (gold[t].toPandas() for t in ("gold_orders", "gold_customers", "gold_products"))
    passing = raw.where(reject_reason().isNull())
    latest = passing.groupBy("Transaction_ID").agg(F.max_by("Customer_ID", "ingested_at").alias("customer")).toPandas()
    assert len(orders) == len(latest) and orders.order_id.is_unique
    assert customers.Customer_ID.is_unique and set(customers.Customer_ID) == set(orders.Customer_ID)
    assert products.product_id.is_unique and set(products.product_id) == set(orders.product_id)
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantine.count() == raw.count() - passing.count() and quarantine.where("reject_reason IS NULL").isEmpty()
