"""Monthly money totals and their in-sample straight-line trend.

The months table has one row per calendar month present in the data, so
its size follows the calendar, not the number of sale lines; numbering it
with a global window and fitting it with ``regr_slope``/``regr_intercept``
runs on that small table after one partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.dates import month_start, to_order_date


def monthly_sales(retail: DataFrame, date_col: str = "order_date",
                  money_col: str = "order_total_amount") -> DataFrame:
    """``order_month`` (first day), ``order_total_amount`` and ``Month_Index`` over months present.

    A text or timestamp date column is turned into a date first.
    """
    kind = retail.schema[date_col].dataType.simpleString()
    if kind != "date":
        retail = retail.withColumn(date_col, to_order_date(date_col, kind))
    months = (retail.where(F.col(date_col).isNotNull())
              .groupBy(month_start(date_col).alias("order_month"))
              .agg(F.sum(money_col).cast("double").alias("order_total_amount")))
    index = F.row_number().over(Window.orderBy("order_month")) - 1
    return months.withColumn("Month_Index", index.cast("int")).orderBy("order_month")


def fit_trend(monthly: DataFrame) -> DataFrame:
    """One row: ``months``, ``slope``, ``intercept`` of y = a + b·index (one month: b = 0, a = y)."""
    y, x = F.col("order_total_amount"), F.col("Month_Index").cast("double")
    fit = monthly.agg(F.count(F.lit(1)).cast("bigint").alias("months"),
                      F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
                      F.avg(y).alias("_mean"))
    one = F.col("months") == 1
    return fit.select(
        "months",
        F.when(one, F.lit(0.0)).otherwise(F.col("_b")).alias("slope"),
        F.when(one, F.col("_mean")).otherwise(F.col("_a")).alias("intercept"))


def trend_residuals(monthly: DataFrame) -> DataFrame:
    """``order_month, order_total_amount, Predicted_Sales, Difference`` per month.

    The line is fitted by window aggregates over the months, so the sale
    lines behind them are read once.
    """
    months = Window.partitionBy()
    y, x = F.col("order_total_amount"), F.col("Month_Index").cast("double")
    slope = F.when(F.count(F.lit(1)).over(months) == 1, F.lit(0.0)).otherwise(
        F.covar_pop(y, x).over(months) / F.var_pop(x).over(months))
    return (monthly.withColumn("_slope", slope)
            .withColumn("_mean", F.avg(y).over(months)).withColumn("_middle", F.avg(x).over(months))
            .withColumn("Predicted_Sales", F.col("_mean") + F.col("_slope") * (x - F.col("_middle")))
            .withColumn("Difference", y - F.col("Predicted_Sales"))
            .select("order_month", "order_total_amount", "Predicted_Sales", "Difference")
            .orderBy("order_month"))


def trend_rmse(monthly: DataFrame) -> DataFrame:
    """One row: ``months`` and the root mean squared residual (divisor: months)."""
    return trend_residuals(monthly).agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.sqrt(F.avg(F.pow("Difference", 2))).alias("rmse"))


def trend_direction(monthly: DataFrame) -> DataFrame:
    """``order_month, Difference, above_trend`` (Difference ≥ 0)."""
    return (trend_residuals(monthly)
            .select("order_month", "Difference", (F.col("Difference") >= 0).alias("above_trend")))
