"""Hand-built cases for the operators' edge rules."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F, types as T

from ledgerline.functions.dates import parse_sale_date, shift_to_year
from ledgerline.functions.fulfilment import fulfilment_dates
from ledgerline.operators import profiling as Q, reports as R, segments as S, trend as TR
from ledgerline.operators.joins import customer_product_orders
from ledgerline.operators.layers import birth_year, clean
from ledgerline.operators.ordinal import resample, with_file_position, with_ordinal
from ledgerline.plans.storage import rename_transform
from ledgerline.schemas import struct_of
from ledgerline.sources.csv import read_typed_csv
from ledgerline.sources.parquet import rewrite_in_place, write_new_parquet

D = dt.date


def test_parse_sale_date_accepts_two_forms_only(spark):
    texts = ["2023-09-18", "9/18/2023", "09/18/2023", "2/30/2023", "13/45/2024", "31/12/2023",
             "00/00/0000", "unknown", "", None, "2023-9-18", "2024-02-29", "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_sale_date("d")).collect()]
    assert got == [D(2023, 9, 18), D(2023, 9, 18), D(2023, 9, 18), None, None, None, None,
                   None, None, None, None, D(2024, 2, 29), None]


def test_shift_to_year_clamps_leap_day(spark):
    df = spark.createDataFrame([(D(2024, 2, 29),), (D(2024, 12, 31),), (None,), (D(2025, 3, 1),)],
                               "d date")
    once = df.select(shift_to_year("d", 2025).alias("d"))
    twice = once.select(shift_to_year("d", 2025).alias("d"))
    want = [D(2025, 2, 28), D(2025, 12, 31), None, D(2025, 3, 1)]
    assert [r[0] for r in once.collect()] == want
    assert [r[0] for r in twice.collect()] == want


@pytest.mark.parametrize("day,segment,ship,deliveries", [
    (D(2024, 2, 27), "Regular", D(2024, 3, 2), {D(2024, 3, 4), D(2024, 3, 5)}),
    (D(2024, 12, 30), "Premium", D(2025, 1, 2), {D(2025, 1, 3), D(2025, 1, 4)}),
    (D(2023, 2, 27), "New", D(2023, 3, 3), {D(2023, 3, 6), D(2023, 3, 7)}),
])
def test_fulfilment_lags(spark, day, segment, ship, deliveries):
    df = spark.createDataFrame([(day, segment, p) for p in (0, 1)], "d date, s string, p int")
    s, d = fulfilment_dates("d", "s", F.col("p"))
    rows = df.select(s, d).collect()
    assert {r[0] for r in rows} == {ship}
    assert {r[1] for r in rows} == deliveries


def test_fulfilment_unknown_segment_or_date_gives_nulls(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "Wholesale"), (D(2024, 1, 1), None),
                                (None, "Regular"), (D(2024, 1, 1), "regular")],
                               "d date, s string")
    s, d = fulfilment_dates("d", "s", F.lit(0))
    assert all(r[0] is None and r[1] is None for r in df.select(s, d).collect())


def test_birth_year(spark):
    df = spark.createDataFrame([(30,), (None,)], "Age int")
    assert [r.Birth_Year for r in birth_year(df, 2025).collect()] == [1995, None]


@pytest.mark.parametrize("m,n", [(0, 0), (1, 1), (10, 14), (45, 62)])
def test_resample_exact_size(spark, m, n):
    df = spark.range(m).withColumnRenamed("id", "k")
    out = resample(df, 1.4, order_cols=["k"])
    rows = out.collect()
    assert len(rows) == n
    assert sorted(r.draw_id for r in rows) == list(range(n))
    assert all(0 <= r.k < m for r in rows)


def test_resample_share_never_drawn(spark):
    m = 20000
    out = resample(spark.range(m).withColumnRenamed("id", "k"), 1.4, order_cols=["k"])
    drawn = out.select("k").distinct().count()
    assert abs((m - drawn) / m - math.exp(-1.4)) < 0.02


def test_resample_reaches_any_row_under_any_settings(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    draws = []
    for partitions in ("8", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        draws.append({r.draw_id: r.k for r in resample(df.repartition(5), 1.4).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert draws[0] == draws[1]
    early = [draws[0][i] for i in range(1000)]
    assert min(early) < 100 and max(early) > 4900 and abs(sum(early) / 1000 - 2500) < 200


def test_ordinal_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(7)
    rows = with_ordinal(df, ["k"], "i").collect()
    assert sorted(r.i for r in rows) == list(range(5000))
    assert [r.k for r in sorted(rows, key=lambda r: r.i)] == sorted(r.k for r in rows)


def test_file_position_follows_scan_order(spark, scratch):
    spark.range(1000).select((F.col("id") * 3).alias("v")).coalesce(3).write.parquet(scratch)
    rows = with_file_position(spark.read.parquet(scratch), "pos").collect()
    assert sorted(r.pos for r in rows) == list(range(1000))


def test_clean_truncates_and_drops_nan(spark):
    df = spark.createDataFrame([(2.7, 1.0), (-2.7, float("nan")), (-2.7, 2.0), (None, 3.0)],
                               "Age double, Ratings double")
    got = clean(df).collect()
    assert [(r.Age, r.Ratings) for r in got] == [(2, 1.0), (-2, 2.0)]


def test_null_and_duplicate_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "a int")
    assert Q.null_counts(df).collect()[0].null_count == 2
    d = Q.duplicate_count(df).collect()[0]
    assert (d.total_rows, d.distinct_rows, d.duplicate_rows) == (5, 2, 3)
    e = Q.duplicate_count(df.limit(0)).collect()[0]
    assert (e.total_rows, e.distinct_rows, e.duplicate_rows) == (0, 0, 0)


def test_product_id_collisions_credit_one_category(spark):
    # Made-up orders: two unrelated products share product id 50000.
    orders = spark.createDataFrame(
        [(1, 10, 50000, 2.0, 1.0), (2, 20, 50000, 3.0, 1.0), (3, 20, 60000, 5.0, 1.0)],
        "order_id long, Customer_ID long, product_id long, order_total_purchases double, "
        "order_total_amount double").withColumn("order_date", F.lit(D(2024, 1, 1)))
    products = spark.createDataFrame(
        [(50000, "Books", "b", "t", "n", 10, 1), (60000, "Toys", "b", "t", "n", 20, 3)],
        "product_id long, Product_Category string, Product_Brand string, Product_Type string, "
        "product_name string, Customer_ID long, order_id long")
    got = {r[0]: r[1] for r in R.revenue_by_category(orders, products).collect()}
    assert got == {"Books": 5.0, "Toys": 5.0}
    customers = spark.createDataFrame(
        [(10, "X", 30, "F", 50000, "Regular"), (20, "Y", 40, "M", 50000, "New")],
        "Customer_ID long, City string, Age int, Gender string, product_id long, "
        "Customer_Segment string")
    joined = customer_product_orders(customers, products, orders).collect()
    assert sorted(r.Customer_ID for r in joined) == [10, 20]
    assert {r.order_total_purchases for r in joined} == {2.0}


def _months(spark, rows):
    return spark.createDataFrame(rows, "order_date date, order_total_amount double")


def test_trend_three_months(spark):
    retail = _months(spark, [(D(2024, 1, 5), 10.0), (D(2024, 2, 5), 30.0), (D(2024, 4, 5), 20.0)])
    monthly = TR.monthly_sales(retail)
    assert [r.Month_Index for r in monthly.collect()] == [0, 1, 2]
    fit = TR.fit_trend(monthly).collect()[0]
    assert (fit.months, fit.slope, fit.intercept) == (3, pytest.approx(5.0), pytest.approx(15.0))
    diffs = [r.Difference for r in TR.trend_residuals(monthly).collect()]
    assert diffs == [pytest.approx(-5.0), pytest.approx(10.0), pytest.approx(-5.0)]
    assert TR.trend_rmse(monthly).collect()[0].rmse == pytest.approx(math.sqrt(50.0))


def test_trend_single_and_no_month(spark):
    one = TR.fit_trend(TR.monthly_sales(_months(spark, [(D(2024, 1, 5), 5.0), (None, 7.0)])))
    r = one.collect()[0]
    assert (r.months, r.slope, r.intercept) == (1, 0.0, 5.0)
    none = TR.fit_trend(TR.monthly_sales(_months(spark, [(None, 7.0)]))).collect()[0]
    assert (none.months, none.slope, none.intercept) == (0, None, None)
    assert TR.trend_rmse(TR.monthly_sales(_months(spark, [(D(2024, 1, 5), 5.0)]))) \
        .collect()[0].rmse == 0.0


def test_income_encoding_by_frequency_then_label(spark):
    df = spark.createDataFrame([("Medium",), ("Medium",), ("Low",), ("High",)], "Income string")
    got = {r.Income: r.Income_Encoded for r in S.income_encoding(df).collect()}
    assert got == {"Medium": 0.0, "High": 1.0, "Low": 2.0}


def test_income_encoding_rejects_null(spark):
    df = spark.createDataFrame([("Low",), (None,)], "Income string")
    with pytest.raises(Exception):
        S.income_encoding(df).collect()


def _features(spark, rows):
    return spark.createDataFrame(
        rows, "Customer_ID long, Total_Amount_Spent double, Total_Transactions long, "
              "Average_Spend_Per_Transaction double, Total_Quantity_Purchased double, "
              "Average_Rating double, Customer_Age int, Income string")


def test_scaling_divides_by_sample_deviation(spark):
    rows = [(i, v, 1, 1.0, 1.0, 1.0, 30, "Low") for i, v in enumerate([1.0, 2.0, 2.0, 2.0])]
    scaled = S.scaled_columns(S.scale_features(_features(spark, rows))).orderBy("Customer_ID")
    got = scaled.collect()
    assert [r.Total_Amount_Spent for r in got] == pytest.approx([2.0, 4.0, 4.0, 4.0])
    assert all(r.Customer_Age == 0.0 and r.Total_Transactions == 0.0 for r in got)


def test_kmeans_finds_four_separated_groups(spark):
    rows = []
    for g, base in enumerate([0.0, 100.0, 200.0, 300.0]):
        for i in range(10):
            cid = g * 100 + i
            rows.append((cid, base + i * 0.01, 1 + g * 50, base, base, 1.0 + g, 20 + g * 10,
                         ["Low", "Medium", "High", "Low"][g]))
    labelled, model, scaled = S.segment_customers(_features(spark, rows), k=4, seed=1)
    got = labelled.collect()
    scaled.unpersist()
    groups = {}
    for r in got:
        groups.setdefault(r.Customer_ID // 100, set()).add(r.prediction)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4


def test_assign_nearest_ties_go_low(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 3.0)], "Customer_ID long, a double")
    got = {r.Customer_ID: (r.prediction, r.distance)
           for r in S.assign_nearest(df, [[0.0], [1.0], [4.0]], cols=["a"]).collect()}
    assert got == {1: (0, 0.5), 2: (2, 1.0)}


def test_histogram_edges_follow_counted_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (1.0,)], "v double")
    got = {r.bin: r.n for r in Q.histogram(df, "v", 10).collect()}
    assert got[0] == 1 and got[2] == 1 and got[9] == 1 and sum(got.values()) == 3
    const = Q.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 4).collect()
    assert const[0].lower == 1.5 and const[-1].upper == 2.5 and sum(r.n for r in const) == 2


def test_density_needs_spread(spark):
    assert Q.density(spark.createDataFrame([(1.0,)], "v double"), "v").count() == 0
    assert Q.density(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v").count() == 0
    values = [1.0, 2.0, 2.0, 4.0, 7.5]
    dens = Q.density(spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()
    assert len(dens) == 200
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** -0.2
    for r in dens[::37]:
        want = np.exp(-0.5 * ((r.x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-9)
        assert r.scaled_count == pytest.approx(want * len(v) * (7.5 - 1.0) / 30, rel=1e-9)


def test_describe_dates_interpolates(spark):
    df = spark.createDataFrame([(D(1970, 1, 1),), (D(1970, 1, 2),), (None,)], "d date")
    r = Q.describe_dates(df, "d").collect()[0]
    assert (r.n, r.mean_day, r.q25_day, r.q50_day, r.q75_day) == (2, 0.5, 0.25, 0.5, 0.75)
    e = Q.describe_dates(df.where("d is null"), "d").collect()[0]
    assert e.n == 0 and e.mean_day is None and e.min_date is None


def test_raw_csv_reading(spark, scratch):
    # Made-up CSV: an unnamed index column, an id written as 12.0, NA, a bare time,
    # a quoted line break and a field with spaces at both ends.
    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/in.csv", "w") as fh:
        fh.write(',Transaction_ID,Name,Time,Age\n0,12.0,"Ann\nLee",8:42:04,NA\n'
                 '1,13, Bob ,9:00:00,41\n')
    schema = struct_of([("Transaction_ID", T.LongType()), ("Name", T.StringType()),
                        ("Time", T.StringType()), ("Age", T.IntegerType())])
    rows = read_typed_csv(spark, folder, schema).orderBy("Transaction_ID").collect()
    assert [tuple(r) for r in rows] == [(12, "Ann\nLee", "8:42:04", None),
                                        (13, " Bob ", "9:00:00", 41)]


def test_create_once_and_staged_rewrite(spark, scratch):
    path = f"{scratch}/orders"
    df = spark.createDataFrame([(1, 2.0, 3.0)], "order_id long, price double, q double")
    write_new_parquet(df, path)
    with pytest.raises(Exception):
        write_new_parquet(df, path)
    renamed = rewrite_in_place(spark, path, rename_transform({"price": "order_amount"}))
    assert renamed.columns == ["order_id", "order_amount", "q"]
    with pytest.raises(ValueError):
        rewrite_in_place(spark, path, rename_transform({"price": "order_amount"}))

    def broken(frame):
        return frame.withColumn("x", F.raise_error(F.lit("boom")))

    with pytest.raises(Exception):
        rewrite_in_place(spark, path, broken)
    assert spark.read.parquet(path).columns == ["order_id", "order_amount", "q"]
    assert spark.read.parquet(path).count() == 1


def test_bronze_options_fresh_ids_and_one_id_per_name(spark):
    from ledgerline.operators.layers import bronze_wide
    from ledgerline.schemas import RAW_SCHEMA
    # Made-up raw lines: two 2024 lines of one product, one without a product name.
    base = {f.name: None for f in RAW_SCHEMA.fields}
    rows = []
    for txn, name in ((5, "Lamp"), (9, "Lamp"), (12, None)):
        r = dict(base, Transaction_ID=txn, Year=2024, Date="3/1/2024", products=name,
                 Customer_Segment="Regular", Total_Amount=10.0,
                 ingested_at=dt.datetime(2024, 3, 2))
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    wide = bronze_wide(raw, fresh_ids=True, per="name").collect()
    assert len(wide) == 3 + int(3 * 1.4)
    assert sorted(r.Transaction_ID for r in wide if r.Year == 2025) == [13, 14, 15, 16]
    ids = {}
    for r in wide:
        ids.setdefault(r.products, set()).add(r.Product_ID)
    assert all(len(v) == 1 for v in ids.values()) and len(ids) == 2
    assert len({next(iter(v)) for v in ids.values()}) == 2


def test_group_helpers(spark):
    from ledgerline.operators.tables import group_first, group_means, preview, row_count
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 4.0), ("b", 3, None)],
                               "k string, o int, v double")
    assert row_count(df).first().rows == 3
    assert {r.k: r.v for r in group_first(df, ["k"], "v", "o").collect()} == {"a": 2.0, "b": None}
    means = {r.k: r["avg(v)"] for r in group_means(df, ["k"]).collect()}
    assert means == {"a": 3.0, "b": None}
    assert [r.o for r in preview(df, 2, ["o"]).collect()] == [1, 2]


def test_skew_safe_lookup_matches_a_plain_join(spark):
    from ledgerline.operators.joins import skew_safe_lookup
    # Made-up orders: customer 9 holds most of them; customer 5 has no profile.
    orders = spark.range(3000).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 10 < 7, F.lit(9)).otherwise(F.col("id") % 7).alias("Customer_ID"))
    orders = orders.unionByName(spark.createDataFrame([(5000, None)], "order_id long, Customer_ID long"))
    customers = spark.range(7).where("id != 5").select(F.col("id").alias("Customer_ID"),
                                                        (F.col("id") * 10).alias("City")) \
        .unionByName(spark.createDataFrame([(9, 90)], "Customer_ID long, City long"))
    plain = sorted(tuple(r) for r in orders.join(customers, "Customer_ID").collect())
    split = sorted(tuple(r) for r in skew_safe_lookup(orders, customers, "Customer_ID",
                                                      budget=0).collect())
    assert split == plain and len(plain) > 2000


def test_sizing_follows_input_volume():
    from ledgerline.session import sizing_conf
    small = sizing_conf(3 * 1024 ** 2, 8)
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_command_line_runs_a_job(spark, sf001, capsys):
    from ledgerline.__main__ import available_jobs, main
    assert {"revenue_by_category", "build_gold", "raw_to_gold_refresh"} <= set(available_jobs())
    main(["payment_method_usage", sf001, "--show", "2"])
    assert "payment_count" in capsys.readouterr().out


def test_csv_round_trip_and_inferred_read(spark, scratch):
    from ledgerline.sources.csv import read_csv, write_csv
    # Made-up rows with a quote, a comma, a line break, spaces and an accent in text.
    df = spark.createDataFrame(
        [(1, 'say "hi", then\nleave', 2.5, D(2024, 2, 29)), (2, "  Zoë  ", None, None)],
        "id long, note string, amount double, day date")
    write_csv(df, scratch)
    back = read_csv(spark, scratch, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("id").collect()]
    inferred = read_csv(spark, scratch)
    assert dict(inferred.dtypes)["id"] == "int" and dict(inferred.dtypes)["amount"] == "double"


def test_a_large_csv_export_is_read_by_many_tasks(spark, scratch):
    from ledgerline.sources.csv import read_csv, write_csv
    lines = spark.range(1000).coalesce(1).selectExpr("id", "concat('two\nlines ', id) AS text")
    write_csv(lines, scratch, rows_per_file=300)
    back = read_csv(spark, scratch, lines.schema)
    assert len(back.inputFiles()) == 4 and back.exceptAll(lines).isEmpty() and back.count() == 1000


def test_no_task_of_the_k_means_fit_holds_a_large_share_of_the_customers(spark):
    customers = spark.range(300_000).withColumnRenamed("id", "Customer_ID")
    sizes = S.stable_layout(customers).groupBy(F.spark_partition_id()).count().select("count")
    assert max(r[0] for r in sizes.collect()) <= 60_000


def test_only_lines_that_share_their_ids_are_compared_for_distinct_splits(spark):
    from ledgerline.operators.layers import distinct_lines, shared_lines
    # Made-up lines: a copy, a pair with the same ids but other text, a null id, and lines on their own.
    lines = spark.createDataFrame(
        [(1, 7, 10, "a"), (1, 7, 10, "a"), (2, 7, 11, "b"), (2, 7, 11, None), (None, 7, 12, "c"), (3, None, 12, "c")],
        "Transaction_ID long, Customer_ID long, Product_ID long, products string")
    shared = shared_lines(lines)
    assert shared.count() == 2
    found = distinct_lines(lines, lines.columns, shared)
    assert found.count() == 5 and found.exceptAll(lines.distinct()).isEmpty()


@pytest.mark.parametrize("copies", [1, 2])
def test_resampling_sorts_names_of_rows_not_whole_rows(spark, copies):
    rows = spark.range(40).selectExpr("id", "nullif(id % 3, 1) AS part", "concat('text ', id) AS text")
    for _ in range(copies - 1):
        rows = rows.unionAll(rows)
    drawn = resample(rows, 1.5, order_cols=["id", "part"])
    assert drawn.count() == 60 * copies == drawn.select("draw_id").distinct().count()
    assert drawn.drop("draw_id").distinct().exceptAll(rows.distinct()).isEmpty()
    if copies == 1:
        numbered = drawn._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[1].splitlines()[1]
        assert "text" not in numbered


def test_compressed_csv_reads_back_whole(spark, scratch):
    from ledgerline.sources.csv import read_csv, write_csv
    lines = spark.range(1000).coalesce(1).selectExpr("id", "concat('two\nlines ', id) AS text")
    write_csv(lines, scratch, compressed=True)
    back = read_csv(spark, scratch, lines.schema)
    assert all(f.endswith(".csv.gz") for f in back.inputFiles()) and back.exceptAll(lines).isEmpty() and back.count() == 1000
