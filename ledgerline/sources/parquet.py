"""Parquet layer writes: create-once, replace, and staged rewrite of a table in place."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.paths import list_names, path_exists, rename


# Layer tables are written once and kept; this packs them a third smaller than Spark's default.
COMPRESSION = "zstd"


def write_new_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table that must not exist yet; an existing target fails and stays untouched."""
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Write a table, replacing whatever ``path`` held."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def restore_replaced(spark: SparkSession, path: str) -> None:
    """Move the old table back to ``path`` if a rewrite stopped between its two renames."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if path_exists(spark, path) or not path_exists(spark, parent or "."):
        return
    aside = [n for n in list_names(spark, parent or ".") if n.startswith(f"{name}.replaced-")]
    if aside:
        rename(spark, f"{parent}/{max(aside)}" if parent else max(aside), path)


def rewrite_in_place(spark: SparkSession, path: str,
                     transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``transform`` to the Parquet table at ``path`` and store the result there.

    Spark cannot overwrite a path it is reading from, and a direct
    overwrite would delete the old table before the new one exists.  The
    new table is therefore written completely to a staging folder beside
    ``path``; only then is the old table moved aside to
    ``<path>.replaced-<id>`` and the staged one moved in.  If the
    transformation or the write fails, ``path`` is untouched.  The moved-
    aside copy is kept for the owner to remove.  A run that finds no table at
    ``path`` first restores the newest copy, so a rewrite that was stopped
    between the two moves can simply be run again.  On object stores a
    rename is a copy, not an atomic step.
    """
    restore_replaced(spark, path)
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    staging = f"{path.rstrip('/')}.staging-{run_id}"
    transform(spark.read.parquet(path)).write.mode("errorifexists").parquet(staging)
    aside = f"{path.rstrip('/')}.replaced-{run_id}"
    if not rename(spark, path, aside):
        raise OSError(f"could not move {path} aside; staged table left at {staging}")
    if not rename(spark, staging, path):
        rename(spark, aside, path)
        raise OSError(f"could not move staged table into {path}; original restored")
    return spark.read.parquet(path)
