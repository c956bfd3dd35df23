"""Intermediate tables in the cluster's shared folder, row keys, and measured broadcasts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir
from ledgerline.sources.paths import hadoop_path

BROADCAST_BYTES = 64 * 1024 * 1024
#: Bits of a stored row's key that hold its place in its file.
PLACE_BITS = 40

_temporary: ContextVar[list | None] = ContextVar("temporary", default=None)


class Workspace:
    """One run's intermediate tables, each written once under a folder of its own.

    Writing a table cuts the lineage: a lost executor costs the tasks that
    were running, not the stages behind the table.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_dir(spark, label)
        self._saved = 0
        if (made := _temporary.get()) is not None:
            made.append(self)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{self._saved:03d}-{name}"
        self._saved += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Remove the tables saved here."""
        fs, path = hadoop_path(self.spark, self.root)
        fs.delete(path, True)

    def with_row_key(self, df: DataFrame) -> tuple[DataFrame, str]:
        """``df`` with a number of its own for every row, and the name of that column.

        Rows of a Parquet table are known by their file and their place in
        it; any other rows are written first.
        """
        key = "_row_key"
        while key in df.columns:
            key += "_"
        if not _is_stored(df):
            return self.save(df.withColumn(key, F.monotonically_increasing_id()), "rows"), key
        file = F.col("_metadata.file_path")
        paths = sorted(r[0] for r in df.select(file).distinct().collect())
        numbers = self.spark.createDataFrame(list(zip(paths, range(len(paths)))), f"`{key}_path` string, `{key}_file` long")
        number = F.shiftleft(f"{key}_file", PLACE_BITS) + F.col("_metadata.row_index")
        return df.join(F.broadcast(numbers), file == F.col(f"{key}_path")).select(
            *(df[f"`{c}`"] for c in df.columns), number.alias(key)), key


def _is_stored(df: DataFrame) -> bool:
    """Whether ``df`` is a Parquet table as read, all of its rows once."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and "HadoopFsRelation" in plan.relation().getClass().getName()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables of every workspace made in this block when it ends."""
    made: list[Workspace] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for work in made:
            work.remove()


def without_rows(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``keyed`` without its row keys and without the rows whose keys the written table ``dropped`` holds."""
    return keyed.join(broadcast_if_small(dropped, dropped.count(), 40), key, "left_anti").drop(key)


def returning_memory(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, that ends by giving freed memory back to the system.

    Python workers outlive their tasks; what they held on to would be missing in later stages.
    """
    def lean(batches):
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc's own
            trim(0)

    return lean


@contextmanager
def arrow_batches(spark: SparkSession, size: str) -> Iterator[None]:
    """Send rows to Python workers in batches of about ``size``, such as ``4m``, in this block.

    An executor and its workers hold several copies of a batch, which Spark lets grow to 64 MB.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, size)
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def values(column: pa.Array) -> Iterator:
    """The Python values of an Arrow column, made one at a time."""
    return (value.as_py() for value in column)


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int,
                       limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows fit the limit; else leave the join to Spark."""
    return F.broadcast(df) if rows * row_bytes <= limit else df
