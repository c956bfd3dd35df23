"""The raw-line streams on small made-up landing files, across several runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.merge import read_state
from ledgerline.plans.raw import read_validated, validate
from ledgerline.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.streaming import jobs as S

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def line(txn, date, qty, at_hours, segment="Regular", status="Shipped", amount=10.0):
    # A made-up raw sale line; only the fields the streams look at vary.
    values = {c: None for c in RAW_COLUMNS}
    values.update({
        "Transaction_ID": txn, "Customer_ID": 7, "Name": "A Person", "Email": "a@example.com",
        "Phone": "5550000000", "Address": "1 Main St", "City": "Springfield", "State": "IL",
        "Zipcode": 62701, "Country": "USA", "Age": 40, "Gender": "Female", "Income": "Low",
        "Customer_Segment": segment, "Date": date, "Year": 2024, "Month": "March",
        "Time": "10:00:00", "Total_Purchases": qty, "Amount": amount,
        "Total_Amount": qty * amount, "Product_Category": "Books", "Product_Brand": "B",
        "Product_Type": "Novel", "products": "A Book", "Feedback": "Good", "Ratings": 4.0,
        "Shipping_Method": "Standard", "Payment_Method": "Cash", "Order_Status": status,
        "ingested_at": T0 + dt.timedelta(hours=at_hours),
    })
    return tuple(values[c] for c in RAW_COLUMNS)


BATCH_1 = [line(1, "3/1/2024", 2.0, 0), line(2, "2024-03-02", 1.0, 1),
           line(3, "2/30/2024", 5.0, 2), line(4, "3/3/2024", 1.0, 3, segment="Wholesale")]
BATCH_2 = [line(2, "2024-03-02", 1.0, 1),                   # re-delivered copy
           line(2, "2024-03-02", 1.0, 30, status="Returned"),  # a correction, later
           line(5, "1/15/2024", 3.0, 31)]                    # lands weeks after its sale


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, scratch, start):
    source, target, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(spark, source, BATCH_1)
    start(spark, source, target, ck)
    land(spark, source, BATCH_2)
    start(spark, source, target, ck)
    start(spark, source, target, ck)
    return target


def test_landing_keeps_distinct_lines_once(spark, scratch):
    target = run_twice(spark, scratch, S.land_raw)
    rows = S.read_landing(spark, target).collect()
    assert len(rows) == 6
    assert sorted(r.Transaction_ID for r in rows) == [1, 2, 2, 3, 4, 5]


def test_landing_collapses_a_hot_group_of_copies(spark, scratch):
    # Made-up burst: one line re-delivered many times within and across batches.
    source, target, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(spark, source, [BATCH_1[0]] * 500 + BATCH_1[1:])
    S.land_raw(spark, source, target, ck)
    land(spark, source, [BATCH_1[0]] * 300 + [line(6, "3/9/2024", 1.0, 40)])
    S.land_raw(spark, source, target, ck)
    assert sorted(r.Transaction_ID for r in S.read_landing(spark, target).collect()) == \
        [1, 2, 3, 4, 6]


def test_latest_state_holds_the_latest_arrival(spark, scratch):
    target = run_twice(spark, scratch, S.latest_state_stream)
    rows = {r.Transaction_ID: r for r in read_state(spark, target).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].Order_Status == "Returned"


def test_monthly_totals_take_late_lines(spark, scratch):
    target = run_twice(spark, scratch, S.monthly_sales_stream)
    got = {r.month: (r.lines, r.quantity) for r in S.read_monthly_totals(spark, target).collect()}
    assert got == {dt.date(2024, 3, 1): (5, 6.0), dt.date(2024, 1, 1): (1, 3.0)}


def test_validation_matches_the_batch_rules(spark, scratch):
    target = run_twice(spark, scratch, S.validate_stream)
    streamed = sorted((r.Transaction_ID, r.Order_Status, r.reject_reason)
                      for r in read_validated(spark, target).collect())
    batch = validate(spark.createDataFrame(BATCH_1 + BATCH_2, RAW_SCHEMA))
    want = sorted((r.Transaction_ID, r.Order_Status, r.reject_reason) for r in batch.collect())
    assert streamed == want
    reasons = {t: why for t, _, why in streamed}
    assert (reasons[1], reasons[3], reasons[4]) == (None, "bad_date", "unknown_segment")


def test_copies_of_a_line_draw_their_own_lags(spark, sf001, scratch):
    line = spark.read.parquet(f"{sf001}/retail_txn.parquet").where(
        "Customer_Segment = 'Regular' AND Date LIKE '____-__-__'").limit(1)
    copies = line.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy")
    copies.coalesce(1).write.parquet(f"{scratch}/landing")
    out = []
    for run in "ab":
        S.enrich_stream(spark, f"{scratch}/landing", f"{scratch}/{run}", f"{scratch}/checkpoint-{run}")
        out.append(sorted(map(tuple, spark.read.parquet(f"{scratch}/{run}").select(
            "Delivery_Date", "Product_ID").collect())))
    assert out[0] == out[1] and len(out[0]) == 200
    days = [day for day, _ in out[0]]
    assert len(set(days)) == 2 and all(60 < days.count(day) < 140 for day in set(days))
    assert len({product for _, product in out[0]}) > 190
