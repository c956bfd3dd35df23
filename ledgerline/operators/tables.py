"""Generic table operators: keyed deduplication, distinct rows, cleaning and casts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by``.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: every map task already keeps
    at most one row per key, so a key holding a third of the table sends
    one row per task across the network, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_keep", F.row_number().over(w)).where("_keep = 1").drop("_keep")


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct row once over ``cols`` (all columns by default); nulls compare equal.

    ``distinct`` is a hash aggregate with a map-side partial step, so
    repeated rows are combined before they are shuffled.
    """
    return (df.select(*cols) if cols else df).distinct()


def drop_incomplete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols``."""
    cols = cols or df.columns
    if not cols:
        return df
    return df.where(~reduce(lambda a, b: a | b, [is_missing(df, c) for c in cols]))


def cast_columns(df: DataFrame, longs=(), ints=()) -> DataFrame:
    """Cast the named columns that are present to bigint or int (floats truncate)."""
    casts = {c: F.col(c).cast("bigint") for c in longs if c in df.columns}
    casts.update({c: F.col(c).cast("int") for c in ints if c in df.columns})
    return df.withColumns(casts) if casts else df


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename in one projection; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties are cut by ``tie_break``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc(c) for c in tie_break]).limit(k)


def sort_by(df: DataFrame, measure: str, key: str, descending: bool = True) -> DataFrame:
    """Report order: ``measure`` (descending by default, nulls last), then ``key`` to break ties."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return df.orderBy(first, F.asc(key))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def group_sum(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per group, nulls ignored (a null key forms its own group)."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"sum_{col}"))


def group_count(df: DataFrame, keys: list[str], col: str | None = None,
                name: str = "count") -> DataFrame:
    """Rows per group, or non-null values of ``col`` per group."""
    counted = F.count(F.lit(1)) if col is None else F.count(col)
    return df.groupBy(*keys).agg(counted.cast("bigint").alias(name))


def group_avg(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of ``col`` per group, nulls ignored."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name or f"avg_{col}"))


def group_first(df: DataFrame, keys: list[str], col: str, order_by: str,
                name: str | None = None) -> DataFrame:
    """One value of ``col`` per group: the one at the smallest ``order_by``."""
    return df.groupBy(*keys).agg(F.min_by(col, order_by).alias(name or col))


def group_means(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of every numeric column per group."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"avg({c})") for c in numeric])
