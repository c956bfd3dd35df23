"""Each customer's details over time, from lines that tell some of them at a time.

A customer's lines are first reduced to one row per moment, then cut into
months.  Months are worked through side by side; what a month starts with is
the last that the months before it told, a table of one row per customer and
month.  So a customer with a large share of all lines is spread over as many
tasks as there are months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DETAILS = ["Name", "Email", "Phone", "Address", "City", "State", "Zipcode", "Country", "Age", "Gender",
           "Income", "Customer_Segment"]


def _latest(c: str, window) -> Column:
    return F.last(c, ignorenulls=True).over(window)


def customer_history(lines: DataFrame, details: list[str] = DETAILS) -> DataFrame:
    """``Customer_ID``, the details, ``valid_from`` and ``valid_to`` of every period without a change.

    At each ``ingested_at`` a detail is the last one told by then; of several
    told at once, the greatest.  ``valid_to`` is null for the period that
    still holds.  Lines without a customer or a time are left out.
    """
    moments = (lines.where("Customer_ID IS NOT NULL AND ingested_at IS NOT NULL")
               .groupBy("Customer_ID", F.col("ingested_at").alias("valid_from"))
               .agg(*(F.max(c).alias(c) for c in details))
               .withColumn("month", F.trunc("valid_from", "month")))
    told = moments.groupBy("Customer_ID", "month").agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("valid_from"))).alias(c) for c in details))
    earlier = Window.partitionBy("Customer_ID").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    start = told.select("Customer_ID", "month",
                        *(_latest(c, earlier).alias(c) for c in details),
                        F.lag("month").over(Window.partitionBy("Customer_ID").orderBy("month")).alias("previous"))
    # The row a month starts with stands before its moments and is not a period itself.
    opening = start.where("previous IS NOT NULL").drop("previous")
    rows = moments.unionByName(opening, allowMissingColumns=True)
    in_month = Window.partitionBy("Customer_ID", "month").orderBy(F.asc_nulls_first("valid_from"))
    filled = rows.select("Customer_ID", "month", "valid_from", *(
        _latest(c, in_month.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in details))
    now = F.struct(*details)
    changed = (filled.withColumn("before", F.lag(now).over(in_month))
               .where(F.col("valid_from").isNotNull() & ~now.eqNullSafe(F.col("before"))))
    periods = Window.partitionBy("Customer_ID").orderBy("valid_from")
    return changed.select("Customer_ID", *details, "valid_from",
                          F.lead("valid_from").over(periods).alias("valid_to"))
