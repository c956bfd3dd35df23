"""Data-quality profiling: null and duplicate counts, value counts, summaries and distributions.

Every profile is one or two aggregate passes with map-side partial
aggregation; where a result depends on a few global scalars (a minimum,
a maximum, a deviation), those scalars are fetched as one row and used as
literals, so no full table is ever gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from ledgerline.operators.tables import is_missing


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unpivot_one_row(row_df: DataFrame, cols: list[str], name_col: str, value_col: str) -> DataFrame:
    pairs = ", ".join(f"'{c.replace(chr(39), chr(92) + chr(39))}', {_quoted('v' + str(i))}"
                      for i, c in enumerate(cols))
    renamed = row_df.toDF(*[f"v{i}" for i in range(len(cols))])
    return renamed.selectExpr(f"stack({len(cols)}, {pairs}) as ({name_col}, {value_col})")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` per column; NaN counts as missing in float columns."""
    agg = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    return _unpivot_one_row(agg, df.columns, "column_name", "null_count")


def duplicate_count(df: DataFrame) -> DataFrame:
    """``total_rows, distinct_rows, duplicate_rows``; nulls compare equal."""
    groups = df.groupBy(*[F.col(_quoted(c)) for c in df.columns]).count()
    return groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(col)))


def describe_dates(df: DataFrame, col: str) -> DataFrame:
    """Count, mean day, min, interpolated quartiles and max of a date column.

    Days are counted from 1970-01-01.  ``percentile`` keeps one counter
    per distinct day, so its memory follows the calendar, not the rows.
    """
    day = F.unix_date(F.col(col))
    q = F.percentile(day, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.where(F.col(col).isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.avg(day).alias("mean_day"),
                 F.min(col).alias("min_date"), q.alias("_q"), F.max(col).alias("max_date"))
            .select("n", "mean_day", "min_date",
                    F.col("_q")[0].cast("double").alias("q25_day"),
                    F.col("_q")[1].cast("double").alias("q50_day"),
                    F.col("_q")[2].cast("double").alias("q75_day"), "max_date"))


def approx_describe_dates(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with sketch quartiles (rank error about 1/accuracy) in one pass."""
    day = F.unix_date(F.col(col))
    q = F.percentile_approx(day, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(col).isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("min_date"),
                 F.max(col).alias("max_date"), q.alias("_q"))
            .select("n", "min_date", "max_date",
                    *[F.date_from_unix_date(F.col("_q")[i]).alias(name)
                      for i, name in enumerate(["q25", "q50", "q75"])]))


def table_info(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null`` per column."""
    spark = df.sparkSession
    agg = df.agg(*[F.count(F.col(_quoted(c))).alias(c) for c in df.columns])
    counts = _unpivot_one_row(agg, df.columns, "column_name", "non_null")
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string")
    return (meta.join(counts, "column_name")
            .select("position", "column_name", "data_type", F.col("non_null").cast("bigint"))
            .orderBy("position"))


def _range_of(values: DataFrame, col: str):
    row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                     F.count(col).alias("n"), F.stddev_samp(col).alias("s")).first()
    return row["lo"], row["hi"], row["n"], row["s"]


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over ``[min, max]``: ``bin, lower, upper, n``, empty bins included.

    A value's bin is the number of interior edges ``lo + i*((hi-lo)/bins)``
    at or below it, so the last bin is closed on the right.  Constant
    input uses the range ``v ± 0.5``.
    """
    spark = values.sparkSession
    lo, hi, n, _ = _range_of(values, col)
    bins_df = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return bins_df.select("bin", F.lit(None).cast("double").alias("lower"),
                              F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = (float(lo), float(hi)) if lo != hi else (float(lo) - 0.5, float(hi) + 0.5)
    width = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(width)

    v = F.col(col)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(0)),
                    F.lit(bins - 1))
    up = F.when((guess < bins - 1) & (edge(guess + 1) <= v), guess + 1).otherwise(guess)
    exact = F.when((up > 0) & (edge(up) > v), up - 1).otherwise(up)
    counts = (values.where(v.isNotNull()).select(exact.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    b = F.col("bin")
    return (bins_df.join(counts, "bin", "left")
            .select("bin", edge(b).alias("lower"),
                    F.when(b == bins - 1, F.lit(hi)).otherwise(edge(b + 1)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def density(values: DataFrame, col: str, grid: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on a grid over ``[min, max]``.

    Returns ``x, density, scaled_count`` (density times ``n`` times the
    width of one of ``hist_bins`` histogram bins).  Equal values are
    grouped first; each distinct value then adds its weighted kernel to
    every grid point, and a partial aggregate per task sums those before
    the shuffle, so the shuffle carries ``grid`` rows per task.
    """
    spark = values.sparkSession
    lo, hi, n, s = _range_of(values, col)
    schema = "x double, density double, scaled_count double"
    if n is None or n < 2 or not s:
        return spark.createDataFrame([], schema)
    lo, hi, s = float(lo), float(hi), float(s)
    h = s * n ** (-0.2)
    step = (hi - lo) / (grid - 1)
    xs = F.array(*[F.lit(lo + j * step) for j in range(grid)])
    weighted = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("w"))
    contrib = (weighted.select("w", F.col(col).alias("v"), F.posexplode(xs).alias("j", "x"))
               .groupBy("j", "x")
               .agg(F.sum(F.col("w") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.lit(h), 2)))
                    .alias("k")))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return (contrib.select("x", (F.col("k") * F.lit(norm)).alias("density"))
            .withColumn("scaled_count", F.col("density") * F.lit(n * (hi - lo) / hist_bins))
            .orderBy("x"))
