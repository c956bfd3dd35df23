"""Physical plan checks: pushdown, pruning, map-side reduction, broadcasts and no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.operators.tables import dedupe_by_key
from ledgerline.plans import layers, profiles, reports, trend
from ledgerline.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_country_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(reports.customers_in_country(spark, sf001))
    assert "EqualTo(Country,USA)" in plan


def test_product_report_reads_two_columns_and_broadcasts(spark, sf001):
    plan = plan_of(reports.revenue_by_category(spark, sf001))
    assert "ReadSchema: struct<order_total_purchases:double,product_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan


def test_city_report_reduces_per_customer_before_the_join(spark, sf001):
    plan = plan_of(reports.revenue_by_city(spark, sf001))
    join_at = plan.index("HashJoin")
    assert plan.index("partial_sum") > join_at  # listed below the join: runs before it


def test_keyed_dedupe_limits_before_the_shuffle(spark, sf001):
    gold = read_table(spark, sf001, "gold_retail")
    plan = plan_of(dedupe_by_key(gold, ["Customer_ID"], ["order_id"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_keeps_k_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(reports.top_customers(spark, sf001))


@pytest.mark.parametrize("job", [
    reports.revenue_by_city, reports.segment_customer_orders, reports.foreign_order_rows,
    profiles.null_counts, profiles.duplicate_row_count, profiles.purchase_density,
    layers.parse_sale_dates, layers.fulfilment_dates_job, trend.monthly_sales_trend,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
