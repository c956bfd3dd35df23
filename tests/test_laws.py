"""Laws of the jobs whose exact rows are left open, checked against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import segments as S
from ledgerline.operators.layers import clean
from ledgerline.operators.merge import read_state
from ledgerline.plans import layers, profiles, raw, refresh, reports, segments, storage
from ledgerline.schemas import RAW_COLUMNS, WIDE_COLUMNS
from ledgerline.sources.csv import write_csv
from ledgerline.sources.manifest import file_manifest
from ledgerline.sources.tables import read_table
from tests.frames import compare


def test_report_totals_equal_order_totals(spark, sf001):
    orders = read_table(spark, sf001, "gold_orders")
    products = read_table(spark, sf001, "gold_products")
    customers = read_table(spark, sf001, "gold_customers")
    by_cat = reports.revenue_by_category(spark, sf001).agg(F.sum("total_revenue")).first()[0]
    joined = orders.join(products.select("product_id"), "product_id")
    assert by_cat == joined.agg(F.sum("order_total_purchases")).first()[0]
    by_city = reports.revenue_by_city(spark, sf001).agg(F.sum("total_revenue")).first()[0]
    joined = orders.join(customers.select("Customer_ID"), "Customer_ID")
    assert by_city == joined.agg(F.sum("order_total_purchases")).first()[0]
    counts = reports.payment_method_usage(spark, sf001).agg(F.sum("payment_count")).first()[0]
    assert counts == orders.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(job):
        return sorted(tuple(r) for r in job(spark, sf001).collect())

    before = rows(reports.revenue_by_city), rows(layers.gold_customer_table)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(reports.revenue_by_city), rows(layers.gold_customer_table)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_segment_join_is_the_full_join_restricted(spark, sf001):
    full = reports.customer_product_orders(spark, sf001)
    seg = read_table(spark, sf001, "gold_customers").where("Customer_Segment = 'Regular'")
    want = sorted(tuple(r) for r in full.join(seg.select("Customer_ID"), "Customer_ID")
                  .select(*full.columns).collect())
    assert sorted(tuple(r) for r in reports.segment_customer_orders(spark, sf001).collect()) == want
    f = reports.foreign_order_rows(spark, sf001).first()
    assert f.foreign_rows <= f.joined_rows <= read_table(spark, sf001, "gold_customers").count()


def test_cleaning_is_idempotent(spark, sf001):
    bronze = read_table(spark, sf001, "bronze_txn").select(*WIDE_COLUMNS)
    once = clean(bronze)
    assert once.count() == clean(once).count()


def test_validation_splits_every_row(spark, sf001, scratch):
    out = raw.raw_row_validation(spark, sf001, scratch)
    assert out.count() == read_table(spark, sf001, "retail_txn").count()
    assert spark.read.parquet(f"{scratch}/clean").count() == out.where("reject_reason is null").count()


def test_merge_is_idempotent_and_batch_free(spark, sf001, scratch):
    retail = read_table(spark, sf001, "retail_txn")
    t = F.unix_micros("ingested_at")
    cut = retail.select(t.cast("double").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    first, second = retail.where(t < cut), retail.where(t >= cut)
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    raw.merge_latest(spark, whole, retail)
    raw.merge_latest(spark, parts, first)
    raw.merge_latest(spark, parts, second)
    raw.merge_latest(spark, parts, first)

    def rows(path):
        return sorted(tuple(r) for r in read_state(spark, path).select(*RAW_COLUMNS).collect())

    assert rows(whole) == rows(parts)


def test_merge_takes_null_keys_and_survives_a_stop_before_the_switch(spark, sf001, scratch):
    retail = read_table(spark, sf001, "retail_txn")
    raw.merge_latest(spark, scratch, retail.withColumn("Transaction_ID", F.lit(None).cast("bigint")))
    assert read_state(spark, scratch).count() == 0
    raw.merge_latest(spark, scratch, retail)
    keys = retail.where("Transaction_ID is not null").select("Transaction_ID").distinct().count()
    # What a merge leaves behind when it stops after its write.
    retail.limit(5).write.parquet(f"{scratch}/part-unlisted")
    assert read_state(spark, scratch).count() == keys
    raw.merge_latest(spark, scratch, retail.limit(5))
    assert read_state(spark, scratch).count() == keys


def test_validation_of_clean_lines_only_and_again(spark, sf001, scratch):
    folder = f"{scratch}/in put"
    clean_lines = raw.validate(read_table(spark, sf001, "retail_txn")).where("reject_reason is null")
    clean_lines.drop("reject_reason").write.parquet(f"{folder}/retail_txn.parquet")
    for _ in range(2):
        out = raw.raw_row_validation(spark, folder, f"{scratch}/out")
        assert out.count() == clean_lines.count()


def test_manifest_counts_rows_under_a_path_with_a_space(spark, scratch):
    path = f"{scratch}/a table"
    spark.range(100).repartition(3).write.parquet(path)
    assert file_manifest(spark, "t", path).agg(F.sum("rows")).first()[0] == 100


def test_copies_of_a_line_draw_their_own_lags(spark, sf001, scratch):
    line = (read_table(spark, sf001, "retail_txn")
            .where("Customer_Segment = 'Regular' and Date = '1/5/2024'").limit(1))
    line = line if line.count() else read_table(spark, sf001, "retail_txn").where(
        "Customer_Segment = 'Regular' and Date rlike '^[0-9]+/[0-9]+/2024$' and Year = 2024").limit(1)
    line.crossJoin(spark.range(1000)).drop("id").write.parquet(f"{scratch}/retail_txn.parquet")
    out = layers.fulfilment_dates_job(spark, scratch)
    share = out.where("datediff(delivery_date, ship_date) = 2").count() / 1000
    assert 0.4 < share < 0.6


def test_export_positions_follow_file_order(spark, sf001, scratch):
    bronze = read_table(spark, sf001, "bronze_txn").where("Transaction_ID is not null")
    path = f"{scratch}/bronze_txn.parquet"
    for name, rows in (("a", 10), ("b", 300), ("c", 2000)):
        bronze.limit(rows).withColumn("part", F.lit(name)).coalesce(1).write.mode("append") \
            .partitionBy("part").parquet(path)
    out = layers.silver_csv_export_indexed(spark, scratch)
    want = []
    for name in "abc":
        want += spark.read.parquet(f"{path}/part={name}").select(*WIDE_COLUMNS).collect()
    got = out.collect()
    assert len(got) == len({r[0] for r in got}) > 0
    assert all(want[r[0]].Transaction_ID == r.Transaction_ID for r in got)


def test_raw_csv_reaches_the_reports(spark, sf001, scratch):
    write_csv(read_table(spark, sf001, "retail_txn"), f"{scratch}/csv")
    suite = refresh.raw_csv_to_reports(spark, f"{scratch}/csv", f"{scratch}/out", as_of_year=2025)
    gold = refresh.gold_folder(spark, f"{scratch}/out")
    orders = read_table(spark, gold, "gold_orders").count()
    sums = {r.report: r for r in suite.groupBy("report").agg(
        F.sum("payment_count").alias("payments"), F.sum("total_revenue").alias("revenue"),
        F.sum("total_sales").alias("sales"), F.sum("total_orders").alias("orders")).collect()}
    assert sums["payment_method_usage"].payments == sums["orders_by_product_type"].orders == orders > 0
    assert sums["revenue_by_category"].revenue == sums["revenue_by_city"].revenue \
        == sums["monthly_seasonality"].sales


def test_manifest_rows_add_up(spark, sf001):
    man = storage.layer_manifest(spark, sf001)
    for r in man.groupBy("table").agg(F.sum("rows").alias("rows")).collect():
        assert r.rows == read_table(spark, sf001, r.table).count()


def test_bronze_laws(spark, sf001):
    retail = read_table(spark, sf001, "retail_txn")
    m2024 = retail.where("Year = 2024").count()
    bronze = layers.build_bronze(spark, sf001)
    assert bronze.count() == retail.count() + int(m2024 * 1.4)
    raw2025 = retail.where("Year = 2025").count()
    assert bronze.where("Year = 2025").count() == raw2025 + int(m2024 * 1.4)
    moved = bronze.where("Year = 2025 and Date is not null and year(Date) != 2025").count()
    assert moved <= raw2025
    assert bronze.where("Product_ID < 10000 or Product_ID > 99999 or Product_ID is null").count() == 0
    lags = bronze.select("Customer_Segment", F.datediff("Ship_Date", "Date").alias("s"),
                         F.datediff("Delivery_Date", "Ship_Date").alias("d")).where("s is not null")
    got = {(r.Customer_Segment, r.s, r.d) for r in lags.distinct().collect()}
    assert got <= {("Regular", 4, 2), ("Regular", 4, 3), ("Premium", 3, 1), ("Premium", 3, 2),
                   ("New", 4, 3), ("New", 4, 4)}


def test_fulfilment_lags_split_about_half(spark, sf001):
    from ledgerline.functions.dates import parse_sale_date
    from ledgerline.functions.draws import int_draw
    from ledgerline.functions.fulfilment import fulfilment_dates
    from ledgerline.operators.layers import ROW_KEY, with_row_key
    keyed = with_row_key(read_table(spark, sf001, "retail_txn"))
    ship, delivery = fulfilment_dates(parse_sale_date("Date"), F.col("Customer_Segment"),
                                      int_draw("delivery", [ROW_KEY], 2))
    lags = keyed.select("Customer_Segment", F.datediff(delivery, ship).alias("lag")) \
        .where("lag is not null")
    short = {"Regular": 2, "Premium": 1, "New": 3}
    for seg, first in short.items():
        rows = lags.where(F.col("Customer_Segment") == seg)
        share = rows.where(F.col("lag") == first).count() / rows.count()
        assert 0.4 < share < 0.6


def test_resample_rows_laws(spark, sf001):
    gold = read_table(spark, sf001, "gold_retail")
    out = layers.resample_rows(spark, sf001)
    assert out.count() == int(gold.count() * 1.4)
    assert out.join(gold.select("order_id"), "order_id", "left_anti").count() == 0
    assert out.select("draw_id").distinct().count() == out.count()


def test_approx_reports_within_bounds(spark, sf001):
    orders = read_table(spark, sf001, "gold_orders")
    exact = {r.m: r.c for r in orders.groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.countDistinct("Customer_ID").alias("c")).collect()}
    for r in reports.approx_distinct_customers_by_month(spark, sf001).collect():
        assert abs(r.customers - exact[r.month]) <= 0.05 * exact[r.month]
    bronze = read_table(spark, sf001, "bronze_txn")
    days = sorted(r[0] for r in bronze.where("Date is not null").select("Date").collect())
    n = len(days)
    a = profiles.approx_describe_sale_dates(spark, sf001).first()
    assert a.n == n and a.min_date == days[0] and a.max_date == days[-1]
    for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
        lo, hi = days.index(q), n - 1 - days[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_approx_quantiles_by_type(spark, sf001):
    orders = read_table(spark, sf001, "gold_orders")
    products = read_table(spark, sf001, "gold_products")
    vals = {}
    for r in orders.join(products, "product_id").select("Product_Type",
                                                        "order_total_purchases").collect():
        if r.order_total_purchases is not None:
            vals.setdefault(r.Product_Type, []).append(r.order_total_purchases)
    for r in reports.approx_purchase_quantiles_by_type(spark, sf001).collect():
        v = sorted(vals[r.Product_Type])
        n = len(v)
        assert r.orders == n
        for p, q in ((0.5, r.median_qty), (0.9, r.p90_qty)):
            lo, hi = v.index(q), n - 1 - v[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_segmentation_laws(spark, sf001):
    labelled = segments.segment_customers(spark, sf001)
    features = segments.customer_features(spark, sf001)
    assert labelled.count() == features.count()
    assert {r.prediction for r in labelled.select("prediction").distinct().collect()} <= {0, 1, 2, 3}
    centres = segments.fit_customer_kmeans(spark, sf001)
    assert centres.agg(F.sum("customers")).first()[0] == features.count()
    coords = [[getattr(r, f) for f in S.FEATURES] for r in centres.orderBy("cluster").collect()]
    scaled = segments.scaled_customer_features(spark, sf001)
    nearest = S.assign_nearest(scaled, coords)
    sizes = {r.prediction: r["count"] for r in nearest.groupBy("prediction").count().collect()}
    assert sizes == {r.cluster: r.customers for r in centres.collect() if r.customers}
    profile = segments.cluster_profile(spark, sf001).collect()
    total = sum(r.customers for r in profile)
    overall = features.agg(F.avg("Total_Amount_Spent")).first()[0]
    weighted = sum(r.customers * r.Total_Amount_Spent for r in profile) / total
    assert weighted == pytest.approx(overall, rel=1e-9)


def test_refresh_resumes_after_a_stop(spark, sf001, scratch):
    bronze = refresh.raw_to_gold_refresh(spark, sf001, scratch, as_of_year=2025,
                                         stop_after="bronze")
    first_bronze = sorted(bronze.inputFiles())
    gold = refresh.raw_to_gold_refresh(spark, sf001, scratch, as_of_year=2025)
    again = refresh.raw_to_gold_refresh(spark, sf001, scratch, as_of_year=2025,
                                        stop_after="bronze")
    assert sorted(again.inputFiles()) == first_bronze
    assert gold.select("order_id").distinct().count() == gold.count() > 0
    assert refresh.raw_to_gold_refresh(spark, sf001, scratch).count() == gold.count()


def test_gold_tables_are_written_once(spark, sf001, scratch):
    first = layers.gold_order_table(spark, sf001, scratch).count()
    with pytest.raises(Exception):
        layers.gold_order_table(spark, sf001, scratch)
    silver = read_table(spark, sf001, "silver_txn")
    assert first == spark.read.parquet(scratch).count() == \
        silver.where("Transaction_ID is not null").select("Transaction_ID").distinct().count()


def test_birth_year_uses_current_year_by_default(spark, sf001):
    row = layers.birth_years(spark, sf001).where("Age is not null").first()
    assert row.Birth_Year == dt.date.today().year - row.Age


def test_silver_audit_agrees_with_direct_counts(spark, sf001, scratch):
    from ledgerline.operators.profiling import duplicate_count
    wide = layers.build_silver(spark, sf001, scratch, as_of_year=2025)
    dups = {r.table: r for r in spark.read.parquet(f"{scratch}/audit_duplicates").collect()}
    direct = duplicate_count(wide).first()
    assert (dups["wide"].total_rows, dups["wide"].duplicate_rows) == \
        (direct.total_rows, direct.duplicate_rows)
    nulls = spark.read.parquet(f"{scratch}/audit_nulls")
    assert nulls.where("stage = 'after' and null_count != 0").count() == 0
    bronze = read_table(spark, sf001, "bronze_txn")
    before = {r.column_name: r.null_count
              for r in nulls.where("table = 'wide' and stage = 'before'").collect()}
    assert before["Date"] == bronze.where("Date is null").count()


def test_report_suite_holds_every_column_of_every_report(spark, sf001):
    suite = {}
    for row in storage.gold_report_suite(spark, sf001).collect():
        suite.setdefault(row.report, []).append(row)
    assert set(suite) == {job.__name__ for job in storage.GOLD_REPORTS}
    for job in storage.GOLD_REPORTS:
        want = job(spark, sf001)
        got = [tuple(row[c] for c in want.columns) for row in suite[job.__name__]]
        assert compare(got, [tuple(r) for r in want.collect()]) == [], job.__name__
    ranked = sorted(suite["revenue_by_category"], key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r.total_revenue for r in ranked] == sorted((r.total_revenue for r in ranked), reverse=True)
