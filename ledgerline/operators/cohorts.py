"""Customers grouped by the month of their first order, followed over later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.dates import month_start


def cohort_retention(orders: DataFrame) -> DataFrame:
    """One row per cohort and month in which any of its customers ordered.

    Orders are summed per customer and month before anything else, so a
    customer has no more rows than there are months, whatever their share of
    all orders.  Orders without a customer or a date are left out.
    """
    monthly = (orders.where("Customer_ID IS NOT NULL AND order_date IS NOT NULL")
               .groupBy("Customer_ID", month_start("order_date").alias("month"))
               .agg(F.sum("order_total_amount").alias("amount")))
    first = F.min("month").over(Window.partitionBy("Customer_ID"))
    months = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("total_amount")))
    # Everyone in a cohort ordered in its first month, which comes first here.
    cohort = Window.partitionBy("cohort_month").orderBy("month")
    return (months.withColumn("cohort_size", F.first("active_customers").over(cohort))
            .select("cohort_month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
                    "total_amount"))
