"""Monthly sales trend jobs over the gold wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import trend as T
from ledgerline.sources.tables import read_table


def _monthly(spark, folder):
    return T.monthly_sales(read_table(spark, folder, "gold_retail"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _monthly(spark, folder)


def fit_trend(spark: SparkSession, folder: str) -> DataFrame:
    return T.fit_trend(_monthly(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return T.trend_residuals(_monthly(spark, folder))


def trend_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return T.trend_rmse(_monthly(spark, folder))


def trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    return T.trend_direction(_monthly(spark, folder))


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

MONTHLY_SALES_SQL = """
SELECT order_month, order_total_amount,
       CAST(row_number() OVER (ORDER BY order_month) - 1 AS INTEGER) AS Month_Index
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             SUM(order_total_amount) AS order_total_amount
      FROM gold_retail WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_month
"""

FIT_TREND_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS months,
       CASE WHEN COUNT(*) = 1 THEN 0.0 ELSE regr_slope(order_total_amount, Month_Index) END AS slope,
       CASE WHEN COUNT(*) = 1 THEN AVG(order_total_amount)
            ELSE regr_intercept(order_total_amount, Month_Index) END AS intercept
FROM m
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL}), f AS ({FIT_TREND_SQL})
SELECT m.order_month, m.order_total_amount,
       f.intercept + f.slope * m.Month_Index AS Predicted_Sales,
       m.order_total_amount - (f.intercept + f.slope * m.Month_Index) AS Difference
FROM m, f ORDER BY m.order_month
"""

TREND_RMSE_SQL = f"""
WITH r AS ({MONTHLY_SALES_TREND_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS months, sqrt(AVG(Difference * Difference)) AS rmse FROM r
"""

TREND_DIRECTION_SQL = f"""
WITH r AS ({MONTHLY_SALES_TREND_SQL})
SELECT order_month, Difference, Difference >= 0 AS above_trend FROM r
"""
