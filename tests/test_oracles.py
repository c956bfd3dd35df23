"""Every job with a SQL statement of its result matches DuckDB on the stored tables."""

from __future__ import annotations

from functools import partial

import pytest

from ledgerline.plans import insights, layers, profiles, raw, reports, segments, storage, trend
from tests.frames import compare, duck_rows, duckdb_views, spark_rows

CASES = {
    "parse_sale_dates": (layers.parse_sale_dates, layers.PARSE_SALE_DATES_SQL),
    "shift_to_year": (layers.shift_to_year_job, layers.SHIFT_TO_2025_SQL),
    "birth_years": (partial(layers.birth_years, as_of_year=2025), layers.BIRTH_YEARS_2025_SQL),
    "split_entities": (layers.split_entities, layers.CUSTOMER_SPLIT_SQL),
    "raw_row_validation": (raw.raw_row_validation, raw.RAW_ROW_VALIDATION_SQL),
    "latest_txn_merge": (raw.latest_txn_merge, raw.LATEST_TXN_SQL),
    "raw_distinct_rows": (profiles.raw_distinct_rows, raw.RAW_DISTINCT_ROWS_SQL),
    "reindex_rows": (layers.reindex_rows, layers.REINDEX_ROWS_SQL),
    "build_silver": (partial(layers.build_silver, as_of_year=2025), layers.SILVER_WIDE_SQL),
    "build_gold": (layers.build_gold, layers.GOLD_WIDE_SQL),
    "gold_customer_table": (layers.gold_customer_table, layers.GOLD_CUSTOMER_TABLE_SQL),
    "gold_order_table": (layers.gold_order_table, layers.GOLD_ORDER_TABLE_SQL),
    "gold_product_table": (layers.gold_product_table, layers.GOLD_PRODUCT_TABLE_SQL),
    "gold_csv_export": (storage.gold_csv_export, storage.GOLD_ROW_COUNTS_SQL),
    "publish_gold_database": (storage.publish_gold_database, storage.PUBLISHED_ROW_COUNTS_SQL),
    "sql_over_gold_views": (storage.sql_over_gold_views, storage.EXAMPLE_GOLD_2023_SQL),
    "revenue_by_category": (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "money_by_category": (reports.money_by_category, reports.MONEY_BY_CATEGORY_SQL),
    "orders_by_product_type": (reports.orders_by_product_type, reports.ORDERS_BY_PRODUCT_TYPE_SQL),
    "sales_by_brand": (reports.sales_by_brand, reports.SALES_BY_BRAND_SQL),
    "avg_purchase_by_product_type": (reports.avg_purchase_by_product_type,
                                     reports.AVG_PURCHASE_BY_PRODUCT_TYPE_SQL),
    "monthly_seasonality": (reports.monthly_seasonality, reports.MONTHLY_SEASONALITY_SQL),
    "payment_method_usage": (reports.payment_method_usage, reports.PAYMENT_METHOD_USAGE_SQL),
    "revenue_by_city": (reports.revenue_by_city, reports.REVENUE_BY_CITY_SQL),
    "revenue_by_segment": (reports.revenue_by_segment, reports.REVENUE_BY_SEGMENT_SQL),
    "avg_purchase_per_customer": (reports.avg_purchase_per_customer,
                                  reports.AVG_PURCHASE_PER_CUSTOMER_SQL),
    "top_cities": (reports.top_cities, reports.TOP_CITIES_SQL),
    "top_product_types": (reports.top_product_types, reports.TOP_PRODUCT_TYPES_SQL),
    "top_brands": (reports.top_brands, reports.TOP_BRANDS_SQL),
    "top_customers": (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    "customers_in_country": (reports.customers_in_country, reports.CUSTOMERS_IN_USA_SQL),
    "orders_with_products": (reports.orders_with_products, reports.ORDERS_WITH_PRODUCTS_SQL),
    "orders_with_customers": (reports.orders_with_customers, reports.ORDERS_WITH_CUSTOMERS_SQL),
    "customer_product_orders": (reports.customer_product_orders,
                                reports.CUSTOMER_PRODUCT_ORDERS_SQL),
    "segment_customer_orders": (reports.segment_customer_orders,
                                reports.REGULAR_CUSTOMER_ORDERS_SQL),
    "foreign_order_rows": (reports.foreign_order_rows, reports.FOREIGN_ORDER_ROWS_SQL),
    "null_counts": (profiles.null_counts, profiles.BRONZE_NULL_COUNTS_SQL),
    "duplicate_row_count": (profiles.duplicate_row_count, profiles.BRONZE_DUPLICATE_ROWS_SQL),
    "year_value_counts": (profiles.year_value_counts, profiles.YEAR_VALUE_COUNTS_SQL),
    "describe_sale_dates": (profiles.describe_sale_dates, profiles.DESCRIBE_SALE_DATES_SQL),
    "table_info": (profiles.table_info, profiles.BRONZE_TABLE_INFO_SQL),
    "purchase_histogram": (profiles.purchase_histogram, profiles.PURCHASE_HISTOGRAM_SQL),
    "purchase_density": (profiles.purchase_density, profiles.PURCHASE_DENSITY_SQL),
    "monthly_sales": (trend.monthly_sales, trend.MONTHLY_SALES_SQL),
    "fit_trend": (trend.fit_trend, trend.FIT_TREND_SQL),
    "monthly_sales_trend": (trend.monthly_sales_trend, trend.MONTHLY_SALES_TREND_SQL),
    "trend_rmse": (trend.trend_rmse, trend.TREND_RMSE_SQL),
    "trend_direction": (trend.trend_direction, trend.TREND_DIRECTION_SQL),
    "customer_features": (segments.customer_features, segments.CUSTOMER_FEATURES_SQL),
    "income_encoding": (segments.income_encoding, segments.INCOME_ENCODING_SQL),
    "scaled_customer_features": (segments.scaled_customer_features,
                                 segments.SCALED_CUSTOMER_FEATURES_SQL),
    "assign_nearest_centroid": (segments.assign_nearest_centroid,
                                segments.ASSIGN_EXAMPLE_CENTRES_SQL),
    "silver_null_audit": (profiles.silver_null_audit, profiles.SILVER_NULL_AUDIT_SQL),
    "silver_duplicate_audit": (profiles.silver_duplicate_audit,
                               profiles.SILVER_DUPLICATE_AUDIT_SQL),
    "delivery_days_by_segment": (reports.delivery_days_by_segment,
                                 reports.DELIVERY_DAYS_BY_SEGMENT_SQL),
    "order_status_breakdown": (reports.order_status_breakdown,
                               reports.ORDER_STATUS_BREAKDOWN_SQL),
    "recover_incomplete_sales": (insights.recover_incomplete_sales,
                                 insights.RECOVER_INCOMPLETE_SALES_SQL),
    "customer_history": (insights.customer_history, insights.CUSTOMER_HISTORY_SQL),
    "products_bought_together": (insights.products_bought_together,
                                 insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_cohort_retention": (insights.customer_cohort_retention,
                                  insights.CUSTOMER_COHORT_RETENTION_SQL),
    "forecast_category_sales": (insights.forecast_category_sales,
                                insights.FORECAST_CATEGORY_SALES_SQL),
    "gold_consistency_check": (insights.gold_consistency_check,
                               insights.GOLD_CONSISTENCY_CHECK_SQL),
    "rating_by_category": (reports.rating_by_category, reports.RATING_BY_CATEGORY_SQL),
}


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_views(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck_sf, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert compare(spark_rows(df), duck_rows(duck_sf, sql), df.columns) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    df = job(spark, odd)
    assert compare(spark_rows(df), duck_rows(duck_odd, sql), df.columns) == []
