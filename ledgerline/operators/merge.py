"""Current-state tables: latest row per key, and an idempotent keyed upsert into Parquet.

A state table is a few Parquet folders, each holding one row per key, and
a list that names the folders now in force.  An upsert writes the latest
rows of its batch as a new folder and then switches the list, which is one
small file, so a stop at any point leaves the table as it was.  Readers
take the latest row per key over the listed folders.  Keeping the latest
is idempotent and order-free, so re-applying a batch, or splitting the
input into batches differently, gives the same table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.tables import dedupe_by_key
from ledgerline.sources.paths import (folder_bytes, list_names, path_exists, read_text,
                                      write_text_atomically)


def _latest_order(df: DataFrame, order_col: str, content_cols: list[str] | None):
    ties = [F.col(c).asc_nulls_first() for c in (df.columns if content_cols is None else content_cols)
            if c != order_col]
    return [F.desc_nulls_last(order_col), *ties]


def latest_per_key(df: DataFrame, key: str, order_col: str,
                   content_cols: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the one with the greatest ``order_col``.

    Rows tied on ``order_col`` are ranked by their ``content_cols`` values
    in order (all columns by default, nulls first), a total order that is
    the same however the rows are batched or partitioned.  Where ``order_col``
    itself tells rows apart, ``content_cols`` may be empty.
    """
    return dedupe_by_key(df.where(F.col(key).isNotNull()), [key],
                         _latest_order(df, order_col, content_cols))


def newest_list(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of the newest list of ``path``; ``(0, None)`` for a new table."""
    if not path_exists(spark, f"{path}/_lists"):
        return 0, None
    numbers = [int(n) for n in list_names(spark, f"{path}/_lists") if n.isdigit()]
    if not numbers:
        return 0, None
    return max(numbers), json.loads(read_text(spark, f"{path}/_lists/{max(numbers):012d}"))


def write_list(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Put list ``number`` in force: from now on readers find the folders that it names."""
    write_text_atomically(spark, f"{path}/_lists/{number:012d}", json.dumps(content))


def new_state(key: str, order_col: str, schema: StructType,
              content_cols: list[str] | None = None) -> dict:
    """What a list says of a table without rows."""
    return {"key": key, "order": order_col, "content": content_cols, "parts": [],
            "schema": schema.jsonValue()}


def read_versions(spark: SparkSession, path: str, state: dict) -> DataFrame:
    """All stored rows of a table: of every key the latest, and older ones from other folders."""
    schema = StructType.fromJson(state["schema"])
    if not state["parts"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name, _ in state["parts"]])


def read_latest(spark: SparkSession, path: str, state: dict,
                only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The latest row of every key; ``only`` may keep some keys before rows are compared."""
    rows = only(read_versions(spark, path, state))
    return rows if len(state["parts"]) < 2 else latest_per_key(
        rows, state["key"], state["order"], state.get("content"))


def write_part(spark: SparkSession, path: str, df: DataFrame) -> list:
    """Name and size of a new folder of ``path`` holding ``df``, which has one row per key."""
    name = f"part-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return [name, folder_bytes(spark, f"{path}/{name}")]


def with_part(spark: SparkSession, path: str, state: dict, part: list) -> dict:
    """The table with a new folder's rows merged in.

    Folders no larger than the newer ones together are joined with them into
    one, so a table has a number of folders that grows with the logarithm of
    its size, and a row is rewritten that often instead of once per batch.
    """
    older, newest = list(state["parts"]), [part]
    while older and older[-1][1] <= sum(size for _, size in newest):
        newest.insert(0, older.pop())
    if len(newest) > 1:
        newest = [write_part(spark, path, read_latest(spark, path, {**state, "parts": newest}))]
    return {**state, "parts": older + newest}


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, key: str,
                  order_col: str) -> None:
    """Merge ``updates`` into the keyed state table at ``path`` (created if missing).

    The batch is reduced to its latest row per key (a partial limit runs
    before the shuffle, so a key with a huge share of the batch costs one
    row per task) and written as a new folder.

    One job may merge into a table at a time.  Replaced folders stay until
    the table's owner removes them, so running readers are not disturbed.
    """
    number, state = newest_list(spark, path)
    state = state or new_state(key, order_col, updates.schema)
    columns = StructType.fromJson(state["schema"]).fieldNames()
    part = write_part(spark, path, latest_per_key(updates.select(*columns), key, order_col))
    write_list(spark, path, number + 1, with_part(spark, path, state, part))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table: the latest row of every key merged so far."""
    _, state = newest_list(spark, path)
    if state is None:
        raise FileNotFoundError(f"no state table at {path}")
    return read_latest(spark, path, state)
