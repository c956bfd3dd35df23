"""Customer segmentation jobs over the gold wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import segments as S
from ledgerline.session import fresh_dir
from ledgerline.sources.parquet import overwrite_parquet
from ledgerline.sources.tables import read_table

# Centres used when scoring customers against a saved segmentation in tests.
EXAMPLE_CENTRES = [[0.0] * 7, [1.0] * 7, [2.0] * 7, [4.0] * 7]


def _features(spark, folder):
    return S.customer_features(read_table(spark, folder, "gold_retail"))


def _stored_features(spark, folder):
    """Customer features written once, so each fit reads the small table, not the transactions."""
    path = fresh_dir(spark, "customer_features")
    _features(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)


def income_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Income codes by how many gold customers hold each label."""
    return S.income_encoding(read_table(spark, folder, "gold_customers"))


def scaled_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.scaled_columns(S.scale_features(_stored_features(spark, folder)))


def fit_customer_kmeans(spark: SparkSession, folder: str, k: int = 4, seed: int = 1) -> DataFrame:
    """``cluster, customers`` and the k centres in scaled units."""
    scaled = S.stable_layout(S.scale_features(_stored_features(spark, folder))).persist()
    try:
        model = S.fit_kmeans(scaled, k=k, seed=seed)
        return S.cluster_centres(spark, model)
    finally:
        scaled.unpersist()


def segment_customers(spark: SparkSession, folder: str, target: str | None = None,
                      k: int = 4, seed: int = 1) -> DataFrame:
    """Labelled customer table, overwritten as Parquet at ``target`` and read back."""
    target = target or fresh_dir(spark, "segments")
    labelled, _, scaled = S.segment_customers(_stored_features(spark, folder), k=k, seed=seed)
    try:
        overwrite_parquet(labelled, target)
    finally:
        scaled.unpersist()
    return spark.read.parquet(target)


def cluster_profile(spark: SparkSession, folder: str, k: int = 4, seed: int = 1) -> DataFrame:
    return S.cluster_profile(segment_customers(spark, folder, k=k, seed=seed))


def assign_nearest_centroid(spark: SparkSession, folder: str,
                            centres: list[list[float]] | None = None) -> DataFrame:
    """Nearest of the given centres (scaled units) for every customer."""
    return S.assign_nearest(scaled_customer_features(spark, folder), centres or EXAMPLE_CENTRES)


# Reference SQL (DuckDB, over views named as the stored tables) ----------------

CUSTOMER_FEATURES_SQL = """
SELECT Customer_ID,
       CAST(SUM(order_total_amount) AS DOUBLE) AS Total_Amount_Spent,
       CAST(COUNT(order_id) AS BIGINT) AS Total_Transactions,
       AVG(order_amount) AS Average_Spend_Per_Transaction,
       CAST(SUM(order_total_purchases) AS DOUBLE) AS Total_Quantity_Purchased,
       AVG(Ratings) AS Average_Rating,
       CAST(arg_min(Age, order_id) AS INTEGER) AS Customer_Age,
       arg_min(Income, order_id) AS Income
FROM gold_retail GROUP BY Customer_ID
"""

INCOME_ENCODING_SQL = """
SELECT Income, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, Income) - 1 AS DOUBLE) AS Income_Encoded
FROM gold_customers GROUP BY Income
"""

_FEATURE_LIST = ["Total_Amount_Spent", "Total_Transactions", "Average_Spend_Per_Transaction",
                 "Total_Quantity_Purchased", "Average_Rating", "Customer_Age", "Income_Encoded"]

SCALED_CUSTOMER_FEATURES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
enc AS (SELECT Income,
               CAST(row_number() OVER (ORDER BY COUNT(*) DESC, Income) - 1 AS DOUBLE)
                 AS Income_Encoded
        FROM f GROUP BY Income),
x AS (SELECT f.Customer_ID, {", ".join(f"CAST(f.{c} AS DOUBLE) AS {c}" for c in _FEATURE_LIST[:-1])},
             enc.Income_Encoded FROM f JOIN enc ON f.Income = enc.Income),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS sd_{c}" for c in _FEATURE_LIST)} FROM x)
SELECT x.Customer_ID,
       {", ".join(f"CASE WHEN s.sd_{c} = 0 THEN 0.0 ELSE x.{c} / s.sd_{c} END AS {c}"
                  for c in _FEATURE_LIST)}
FROM x, s
"""


def _nearest_sql(centres) -> str:
    d2 = [" + ".join(f"pow({c} - {float(v)!r}, 2)" for c, v in zip(_FEATURE_LIST, centre))
          for centre in centres]
    picks = []
    for i in range(len(centres)):
        others = [f"d{i} <= d{j}" for j in range(i + 1, len(centres))]
        picks.append(f"WHEN {' AND '.join(others) or 'TRUE'} THEN {i}")
    return f"""
WITH sc AS ({SCALED_CUSTOMER_FEATURES_SQL}),
d AS (SELECT Customer_ID, {", ".join(f"{e} AS d{i}" for i, e in enumerate(d2))} FROM sc)
SELECT Customer_ID, CAST(CASE {" ".join(picks)} END AS INTEGER) AS prediction,
       sqrt(least({", ".join(f"d{i}" for i in range(len(centres)))})) AS distance
FROM d
"""


ASSIGN_EXAMPLE_CENTRES_SQL = _nearest_sql(EXAMPLE_CENTRES)
