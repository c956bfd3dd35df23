"""Straight-line sales forecasts per category, with the error on months held back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.functions.dates import month_start


def _line(months: int, index: Column, sales: Column) -> tuple[Column, Column]:
    """Mean and slope, as aggregates, of the least-squares line over months ``0 … months-1``.

    A month without a row has no sales and adds nothing to either sum, so
    missing months count without being filled in.
    """
    seen = F.when(index < months, sales).otherwise(0.0)
    spread = months * (months * months - 1) / 12
    slope = F.sum((index - F.lit((months - 1) / 2)) * seen) / F.lit(spread) if months > 1 else F.lit(0.0)
    return F.sum(seen) / F.lit(months), slope


def _at(mean: Column, slope: Column, months: int, index: int) -> Column:
    return mean + slope * F.lit(index - (months - 1) / 2)


def category_forecast(retail: DataFrame, horizon: int = 3) -> DataFrame:
    """``category, month, forecast, holdout_error`` for ``horizon`` months after the last one.

    Categories compare in lower case without surrounding spaces.  The months
    are those with any row, a list as long as the calendar, and a category
    without sales in one of them sold 0.  ``holdout_error`` is the mean
    absolute error over the last ``horizon`` months of a line fitted to the
    months before; it is null where none are left.  Sales are read once
    more than the list of months and summed per category and month at once.
    """
    dated = retail.where(F.col("order_date").isNotNull()).select(
        F.lower(F.trim("Product_Category")).alias("category"),
        month_start("order_date").alias("month"), "order_total_amount")
    months = sorted(r["month"] for r in dated.select("month").distinct().collect())
    n, known = len(months), len(months) - horizon
    if not n:
        return dated.select("category", "month", F.lit(0.0).alias("forecast"),
                            F.lit(0.0).alias("holdout_error"))
    monthly = (dated.groupBy("category", "month")
               .agg(F.coalesce(F.sum("order_total_amount"), F.lit(0.0)).alias("sales")))
    index, sales = F.col("index"), F.col("sales")
    monthly = monthly.withColumn(
        "index", F.array_position(F.array(*map(F.lit, months)), F.col("month")) - 1)
    mean, slope = _line(n, index, sales)
    sums = [mean.alias("mean"), slope.alias("slope")]
    error = F.lit(None).cast("double")
    if known > 0:
        known_mean, known_slope = _line(known, index, sales)
        sums += [known_mean.alias("known_mean"), known_slope.alias("known_slope")]
        sums += [F.sum(F.when(index == i, sales).otherwise(0.0)).alias(f"sales_{i}")
                 for i in range(known, n)]
        error = sum(F.abs(F.col(f"sales_{i}") - _at(F.col("known_mean"), F.col("known_slope"), known, i))
                    for i in range(known, n)) / F.lit(horizon)
    ahead = F.explode(F.array(*(
        F.struct(F.add_months(F.lit(months[-1]), k + 1).alias("month"),
                 _at(F.col("mean"), F.col("slope"), n, n + k).alias("forecast"))
        for k in range(horizon))))
    return (monthly.groupBy("category").agg(*sums)
            .select("category", ahead.alias("ahead"), error.alias("holdout_error"))
            .select("category", "ahead.month", "ahead.forecast", "holdout_error"))
