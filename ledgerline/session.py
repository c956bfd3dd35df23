"""Session helpers: a sensibly configured SparkSession and a shared work root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per scan split and per shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` on ``cores`` cores.

    Scan splits and shuffle partitions aim at ``PARTITION_BYTES`` each (so a
    task's share fits executor memory and spills little), with at least two
    waves of tasks per core; adaptive execution then coalesces partitions
    that turn out small and splits skewed ones.
    """
    partitions = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
    }


def get_session(master: str | None = None, app_name: str = "ledgerline",
                conf: dict[str, str] | None = None, input_bytes: int | None = None,
                cores: int | None = None) -> SparkSession:
    """Return the active session, or build one with the library defaults.

    Given ``input_bytes`` and ``cores``, partition sizes follow
    :func:`sizing_conf`; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing_conf(input_bytes, cores) if input_bytes and cores else {}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write intermediate and output tables under.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), which
    every executor can reach; a job never falls back to a machine-local
    temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster (or call sparkContext.setCheckpointDir)")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"
