"""Baskets, cohorts, forecasts, consistency checks and product keys on small made-up gold rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import baskets, consistency, product_keys
from ledgerline.operators.cohorts import cohort_retention
from ledgerline.operators.forecast import category_forecast
from ledgerline.plans import insights
from ledgerline.schemas import GOLD_WIDE_COLUMNS


@pytest.mark.parametrize("block", [1, 2, 64])
def test_every_pair_is_counted_once_however_baskets_are_cut(spark, block):
    sets = {1: "abcdefg", 2: "gfa", 3: "b", 4: "", 5: "aé", 6: "abcdefg"}
    rows = [(c, p) for c, names in sets.items() for p in names]
    bought = spark.createDataFrame(rows, "Customer_ID long, product_name string")
    products = baskets.numbered_products(bought).toPandas()
    got = baskets.bought_together(bought, spark.createDataFrame(products), len(sets), block).collect()
    want = {}
    for names in sets.values():
        for pair in combinations(sorted(names), 2):
            want[pair] = want.get(pair, 0) + 1
    buyers = {p: sum(p in names for names in sets.values()) for p in "abcdefgé"}
    assert len(got) == len(want)
    for r in got:
        both = want[r.product_a, r.product_b]
        assert (r.customers_a, r.customers_b, r.customers_both) == (buyers[r.product_a], buyers[r.product_b], both)
        assert r.lift == pytest.approx(both * 6 / (buyers[r.product_a] * buyers[r.product_b]))


def test_cohorts_start_whole_and_keep_every_order(spark):
    day = dt.date
    rows = [(1, day(2024, 1, 31), 5.0), (1, day(2024, 2, 1), 7.0), (1, day(2024, 2, 9), 1.0), (2, day(2024, 1, 2), 2.0),
            (3, day(2024, 2, 2), 4.0), (None, day(2024, 2, 2), 9.0), (3, None, 9.0)]
    orders = spark.createDataFrame(rows, "Customer_ID long, order_date date, order_total_amount double")
    got = sorted(map(tuple, cohort_retention(orders).collect()))
    assert got == [(day(2024, 1, 1), 0, 2, 2, 1.0, 7.0), (day(2024, 1, 1), 1, 2, 1, 0.5, 8.0),
                   (day(2024, 2, 1), 0, 1, 1, 1.0, 4.0)]


def retail(spark, rows):
    return spark.createDataFrame(rows, "Product_Category string, order_date date, order_total_amount double")


def test_forecasts_of_categories_add_up_to_the_whole(spark):
    def month(i):
        return dt.date(2023 + i // 12, i % 12 + 1, 15)
    rows = [(c, month(i), float((i * 7 + len(c)) % 11)) for i in range(14) for c in ("Toys", " toys", "Food")
            if (i + len(c)) % 3 and i != 5]
    parts = category_forecast(retail(spark, rows), 4).collect()
    whole = {r.month: r.forecast for r in category_forecast(retail(spark, [("all", *r[1:]) for r in rows]), 4).collect()}
    assert {r.category for r in parts} == {"toys", "food"} and len(parts) == 8
    for m, forecast in whole.items():
        assert sum(r.forecast for r in parts if r.month == m) == pytest.approx(forecast)


def test_forecasts_from_one_month_and_from_none(spark):
    (one, two) = category_forecast(retail(spark, [("a", dt.date(2024, 12, 3), 6.0)]), 2).orderBy("month").collect()
    assert tuple(one) == ("a", dt.date(2025, 1, 1), 6.0, None) and two.month == dt.date(2025, 2, 1)
    assert category_forecast(retail(spark, [("a", None, 6.0)])).collect() == []


def test_each_check_finds_its_row(spark):
    """One made-up order breaks every rule for orders, and each other table has one bad row."""
    day = dt.date
    gold = {
        "gold_orders": spark.createDataFrame(
            [(1, 10, 100, day(2024, 1, 1), day(2024, 1, 2), day(2024, 1, 3), 2024),
             (2, 11, 101, day(2024, 1, 5), day(2024, 1, 2), None, 2023)],
            "order_id long, Customer_ID long, product_id long, order_date date, ship_date date, delivery_date date, "
            "order_year int"),
        "gold_customers": spark.createDataFrame([(10, 1, 100, "Rome"), (12, 1, 100, "Oslo")],
                                                "Customer_ID long, order_id long, product_id long, City string"),
        "gold_products": spark.createDataFrame([(100, 1, 10, "Toys"), (102, 2, 11, "Food")],
                                               "product_id long, order_id long, Customer_ID long, Product_Category string"),
        "gold_retail": spark.createDataFrame(
            [(1, 10, 100, "Rome", "Toys"), (2, 12, 102, "Rome", "food"), (3, 99, 999, "Rome", "Toys")],
            "order_id long, Customer_ID long, product_id long, City string, Product_Category string")}
    got = {(r.check_name, r.table_name, r.row_key) for r in consistency.failing_rows(gold).collect()}
    bad = {"gold_orders": 2, "gold_customers": 12, "gold_products": 102, "gold_retail": 2}
    assert got == {(check, table, bad[table]) for check, table in consistency.CHECKS.items()}


def test_consistent_tables_still_report_every_check(spark, sf001):
    got = {r.check_name: r for r in insights.gold_consistency_check(spark, sf001).collect()}
    assert set(got) == set(consistency.CHECKS) and got["wrong_year"].failing_rows == 0
    assert all(r.failing_rows <= r.rows_checked for r in got.values())


def test_product_keys_last_and_never_clash(spark, scratch):
    def keys(names, register):
        table = spark.createDataFrame([(n,) for n in names], "product_name string")
        return {r.product_name: r.product_key
                for r in product_keys.register_products(spark, table, register, key_bits=6).collect()}

    names = [f"made-up product {i}" for i in range(40)]
    first = keys([*names[:30], None], f"{scratch}/register")
    assert len(set(first.values())) == len(first) == 30 and max(first.values()) < 64
    later = keys(names[10:], f"{scratch}/register")
    assert len(set(later.values())) == len(later) == 40
    assert all(later[n] == key for n, key in first.items())
    assert keys(names[:3], f"{scratch}/register") == later

    lines = spark.createDataFrame([(i, n, i) for i, n in enumerate([*names, None])],
                                  "product_id long, product_name string, order_id long")
    register = product_keys.read_register(spark, f"{scratch}/register")
    rekeyed = product_keys.with_product_key(lines, register, key_bits=6)
    assert rekeyed.columns == ["product_key", "product_name", "order_id"]
    assert {r.product_name: r.product_key for r in rekeyed.collect()} == {**later, None: None}


def test_rekeyed_sales_keep_every_line(spark, sf001, scratch):
    before = spark.read.parquet(f"{sf001}/gold_retail.parquet")
    products = insights.rekey_products(spark, sf001, target=f"{scratch}/out").collect()
    assert sum(r.orders for r in products) == before.count()
    assert len({r.product_key for r in products}) == len({r.product_name for r in products}) == len(products)
    after = spark.read.parquet(f"{scratch}/out/gold_retail.parquet")
    same = [c for c in before.columns if c != "product_id"]
    assert set(GOLD_WIDE_COLUMNS) - set(after.columns) == {"product_id"}
    assert after.select(same).exceptAll(before.select(same)).isEmpty() and after.count() == before.count()
    by_key = {r.product_key: r.n for r in after.groupBy("product_key").agg(F.count("*").alias("n")).collect()}
    assert by_key == {r.product_key: r.orders for r in products}


def test_history_carries_details_over_months_and_merges_what_stays(spark):
    from ledgerline.operators.history import customer_history
    utc = dt.timezone.utc

    def at(month, day):
        return dt.datetime(2024, month, day, tzinfo=utc)
    rows = [(1, "a", None, at(1, 5)), (1, None, "x", at(1, 9)), (1, "a", None, at(3, 1)), (1, "b", "x", at(4, 1)),
            (1, "B", "x", at(4, 1)), (1, None, None, at(5, 1)), (1, "a", None, at(6, 2)), (1, "a", None, at(6, 2)),
            (2, None, None, at(2, 1)), (None, "a", "x", at(2, 1))]
    lines = spark.createDataFrame(rows, "Customer_ID long, Name string, City string, ingested_at timestamp")
    got = customer_history(lines, ["Name", "City"]).orderBy("Customer_ID", "valid_from").collect()
    ends = [None if r.valid_to is None else r.valid_to.astimezone(utc).month for r in got]
    assert [(r.Customer_ID, r.Name, r.City) for r in got] == [
        (1, "a", None), (1, "a", "x"), (1, "b", "x"), (1, "a", "x"), (2, None, None)]
    assert ends == [1, 4, 6, None, None]


def test_gaps_are_filled_only_where_lines_tell(spark):
    """Made-up lines: an email of one customer, an email of two, ties, and a product of one brand."""
    from ledgerline.operators.recovery import recover
    from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA

    def line(**values):
        return tuple(values.get(c) for c in RAW_COLUMNS)
    rows = [line(Transaction_ID=1, Customer_ID=1, Email="a", City="Rome", products="hat", Product_Brand="B"),
            line(Transaction_ID=2, Customer_ID=1, Email="a", City="Oslo"),
            line(Transaction_ID=3, Email="a", products="hat"), line(Transaction_ID=4, Email="b", City="Bonn"),
            line(Transaction_ID=5, Customer_ID=2, Email="b"), line(Transaction_ID=6, Customer_ID=3, Email="b"),
            line(Transaction_ID=7), line(Transaction_ID=7)]
    got = sorted(((r.Transaction_ID, r.Customer_ID, r.City, r.Product_Brand, r.filled_columns)
                  for r in recover(spark.createDataFrame(rows, RAW_SCHEMA)).collect()))
    assert got == [(1, 1, "Rome", "B", 0), (2, 1, "Oslo", None, 0), (3, 1, "Oslo", "B", 3), (4, None, "Bonn", None, 0),
                   (5, 2, None, None, 0), (6, 3, None, None, 0), (7, None, None, None, 0), (7, None, None, None, 0)]
