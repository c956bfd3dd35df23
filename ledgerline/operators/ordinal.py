"""Dense row numbers over a large table, and exact-size resampling.

Both avoid a global sort in one task.  Rows are cut into buckets, each
bucket is numbered by its own task, and a bucket's offset is the number
of rows in the buckets before it; only one count per bucket (a bound set
by the bucket count, not by the data) reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.functions.draws import int_draw

# Rows per bucket the numbering aims for; each bucket is sorted by one task, in memory
# even when its rows are wide.
ROWS_PER_BUCKET = 250_000


def _bucket_count(spark, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET), 1)


def bucketize(df: DataFrame, col, splits: list[float], out: str) -> DataFrame:
    """``out`` = index of the split interval holding ``col`` (binary search, JVM-side)."""
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=col, outputCol=out,
                      handleInvalid="keep").transform(df)


def _offsets(counts: list[tuple]) -> list[tuple]:
    out, running = [], 0
    for bucket, n in sorted(counts):
        out.append((bucket, running))
        running += n
    return out


# Quantile grid found in the counting pass; finer cuts need a second pass.
_GRID = 1024


def with_ordinal(df: DataFrame, order_cols: list[str], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 0, 1, …, n−1 following ``order_cols`` (the first one numeric).

    The first order column is cut into range buckets at approximate
    quantiles, found in the same pass that counts the rows.
    """
    spark = df.sparkSession
    key = F.col(order_cols[0]).cast("double")
    grid = [i / _GRID for i in range(1, _GRID)]
    probe = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(key, grid, 20 * _GRID).alias("q")).first()
    buckets = _bucket_count(spark, probe["n"])
    if buckets <= _GRID:
        quantiles = probe["q"] or []
        bounds = [quantiles[round(j * _GRID / buckets) - 1] for j in range(1, buckets)] \
            if quantiles else []
    else:
        probs = [j / buckets for j in range(1, buckets)]
        bounds = df.agg(F.percentile_approx(key, probs, 20 * buckets).alias("q")).first()["q"]
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    bucketed = bucketize(df.withColumn("_order_key", key), "_order_key", splits, "_bucket")
    counts = [(r["_bucket"], r["count"]) for r in bucketed.groupBy("_bucket").count().collect()]
    offset_df = spark.createDataFrame(_offsets(counts) or [(0.0, 0)],
                                      "_bucket double, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (bucketed.join(F.broadcast(offset_df), "_bucket")
            .withColumn(name, F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_bucket", "_offset", "_order_key"))


def resample(df: DataFrame, factor: float = 1.4, seed: int = 1,
             order_cols: list[str] | None = None) -> DataFrame:
    """Draw exactly ``floor(m * factor)`` of the ``m`` rows, with replacement.

    The rows are numbered 0 to m-1 in the order of ``order_cols`` (the
    first column by default; together they should tell rows apart), and
    each draw takes the row whose number is a hash of the draw id.  So
    every draw picks any row with equal chance, independently of the
    others, and neither partitioning nor session settings change a draw.
    Output: ``draw_id`` then the drawn row's columns.
    """
    order_cols = order_cols or [df.columns[0]]
    keys = df.groupBy(*order_cols).count().agg(F.count(F.lit(1)).alias("distinct"), F.sum("count").alias("rows")).first()
    m = keys["rows"] or 0
    n = int(m * factor)
    if n == 0:
        return df.limit(0).select(F.lit(0).cast("bigint").alias("draw_id"), *df.columns)
    draws = df.sparkSession.range(n).select(
        F.col("id").alias("draw_id"), int_draw("draw", ["id"], m, seed).alias("_row"))
    if keys["distinct"] < m or len(df.columns) == len(order_cols):
        return draws.join(with_ordinal(df, order_cols, "_row"), "_row").drop("_row")
    # The order columns name each row, so only they are sorted and numbered.
    names = {c: f"_key{i}" for i, c in enumerate(order_cols)}
    numbered = with_ordinal(df.select(*(F.col(c).alias(k) for c, k in names.items())), list(names.values()), "_row")
    same_row = [F.col(k).eqNullSafe(F.col(c)) for c, k in names.items()]
    return draws.join(numbered, "_row").join(df, same_row).select("draw_id", *df.columns)


def with_file_position(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Add ``name`` = each row's zero-based position in a stored Parquet table.

    Files follow one another in the order of their paths.  Must be applied
    directly to a Parquet scan, whose rows know their file and their place in
    it.  One row count per file (Spark's driver lists the files anyway) gives
    the offsets; no row is sorted or shuffled.
    """
    cols = df.columns
    tagged = df.select(*cols, F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_place"))
    counts = [(r["_file"], r["count"]) for r in tagged.groupBy("_file").count().collect()]
    offsets = df.sparkSession.createDataFrame(_offsets(counts) or [("", 0)],
                                              "_file string, _offset long")
    return (tagged.join(F.broadcast(offsets), "_file")
            .select((F.col("_offset") + F.col("_place")).alias(name), *cols))
