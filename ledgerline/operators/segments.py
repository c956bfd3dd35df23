"""Customer segmentation: spending features, income codes, scaling and k-means.

Features are one aggregate per customer (a partial aggregate map-side, so
a customer with a large share of all lines costs one row per task).  The
label index, the scaler and k-means are MLlib estimators: each fit sends
only bounded summaries (label counts, seven deviations, k centres) to the
driver and broadcasts the centres on each round.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

FEATURES = ["Total_Amount_Spent", "Total_Transactions", "Average_Spend_Per_Transaction",
            "Total_Quantity_Purchased", "Average_Rating", "Customer_Age", "Income_Encoded"]


def customer_features(retail: DataFrame) -> DataFrame:
    """Per ``Customer_ID``: money, transaction count, mean unit price, quantity, rating, age, income.

    Age and income come from the same row, the customer's smallest order id.
    """
    first = F.min_by(F.struct("Age", "Income"), F.col("order_id"))
    return (retail.groupBy("Customer_ID")
            .agg(F.sum("order_total_amount").cast("double").alias("Total_Amount_Spent"),
                 F.count("order_id").cast("bigint").alias("Total_Transactions"),
                 F.avg("order_amount").alias("Average_Spend_Per_Transaction"),
                 F.sum("order_total_purchases").cast("double").alias("Total_Quantity_Purchased"),
                 F.avg("Ratings").alias("Average_Rating"),
                 first.alias("_first"))
            .select("Customer_ID", "Total_Amount_Spent", "Total_Transactions",
                    "Average_Spend_Per_Transaction", "Total_Quantity_Purchased", "Average_Rating",
                    F.col("_first.Age").cast("int").alias("Customer_Age"),
                    F.col("_first.Income").alias("Income")))


def income_encoding(df: DataFrame, col: str = "Income") -> DataFrame:
    """``Income, customers, Income_Encoded``: 0.0 for the commonest label, ties by label.

    The label table has one row per distinct label, so the global window
    that numbers it is small.  A null label fails the job.
    """
    labels = df.select(F.when(F.col(col).isNull(), F.raise_error(
        F.lit(f"null {col} label cannot be encoded"))).otherwise(F.col(col)).alias(col))
    counts = labels.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    rank = F.row_number().over(Window.orderBy(F.desc("customers"), F.asc(col))) - 1
    return counts.withColumn("Income_Encoded", rank.cast("double"))


def _prepare(features: DataFrame) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="Income", outputCol="Income_Encoded",
                      stringOrderType="frequencyDesc", handleInvalid="error"),
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="error"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True),
    ])


def scale_features(features: DataFrame) -> DataFrame:
    """Adds ``Income_Encoded`` and ``_scaled``: the seven features over their sample deviations.

    Not centred; a constant feature becomes 0.  A null feature fails the job.
    """
    return _prepare(features).fit(features).transform(features).drop("_raw")


def scaled_columns(scaled: DataFrame) -> DataFrame:
    """``Customer_ID`` and the seven scaled features as plain double columns."""
    arr = vector_to_array("_scaled")
    return scaled.select("Customer_ID", *[arr[i].alias(name) for i, name in enumerate(FEATURES)])


# Customers per partition of the k-means input: about 30 MB, read again by each round of the fit.
CUSTOMERS_PER_PARTITION = 50_000


def stable_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fix partitioning and in-partition order so a seeded fit repeats exactly.

    The partition count follows the number of customers, not session
    settings, so the same data gives the same fit in any session.
    """
    n = partitions or max(1, -(-df.count() // CUSTOMERS_PER_PARTITION))
    return df.repartition(n, "Customer_ID").sortWithinPartitions("Customer_ID")


def fit_kmeans(scaled: DataFrame, k: int = 4, seed: int = 1, max_iter: int = 20,
               tol: float = 1e-4):
    """Euclidean k-means (k-means|| start) on ``_scaled``; returns the MLlib model."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_scaled",
                predictionCol="prediction", distanceMeasure="euclidean")
    return km.fit(scaled)


def cluster_centres(spark, model) -> DataFrame:
    """``cluster, customers`` and the centre's seven coordinates (k rows)."""
    sizes = model.summary.clusterSizes
    rows = [(i, int(sizes[i]), *[float(v) for v in centre])
            for i, centre in enumerate(model.clusterCenters())]
    schema = "cluster int, customers bigint, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def assign_nearest(df: DataFrame, centres: list[list[float]], cols=FEATURES) -> DataFrame:
    """``Customer_ID, prediction, distance`` to the nearest of the given centres (ties: lowest)."""
    candidates = []
    for idx, centre in enumerate(centres):
        sq = None
        for name, value in zip(cols, centre):
            term = F.pow(F.col(name) - F.lit(float(value)), 2)
            sq = term if sq is None else sq + term
        candidates.append(F.struct(sq.alias("d2"), F.lit(idx).alias("idx")))
    best = F.array_min(F.array(*candidates))
    return df.select("Customer_ID", best.idx.cast("int").alias("prediction"),
                     F.sqrt(best.d2).alias("distance"))


def cluster_profile(segments: DataFrame) -> DataFrame:
    """Per ``prediction``: customer count and the mean of each unscaled feature."""
    return (segments.groupBy("prediction")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES])
            .orderBy("prediction"))


def segment_customers(features: DataFrame, k: int = 4, seed: int = 1):
    """Label every customer with a k-means cluster; returns ``(labelled, model, scaled)``.

    The labelled frame holds the unscaled features, ``Income``,
    ``Income_Encoded`` and ``prediction``.  ``scaled`` is the persisted
    model input; the caller unpersists it once ``labelled`` is written.
    """
    scaled = stable_layout(scale_features(features)).persist()
    model = fit_kmeans(scaled, k=k, seed=seed)
    labelled = model.transform(scaled).select(
        "Customer_ID", "Total_Amount_Spent", "Total_Transactions",
        "Average_Spend_Per_Transaction", "Total_Quantity_Purchased", "Average_Rating",
        "Customer_Age", "Income", "Income_Encoded", F.col("prediction").cast("int"))
    return labelled, model, scaled
