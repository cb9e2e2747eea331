"""SparkSession setup, with configuration tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from wagecraft.sources import files

# On-disk input expands several times during a sort; at this size a partition still fits in a task.
INPUT_BYTES_PER_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Folds and repeated fits generate identical code; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each boosting stage writes shuffle files, which are deleted once its plan is garbage-collected.
    "spark.cleaner.periodicGC.interval": "2min",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Every sort and aggregate in every task allocates a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Training runs many short Python stages, and over TCP each one waits for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wagecraft").config(map=_SPARK_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SPARK_CONF)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size at ``paths``, unless already configured.

    Adaptive query execution coalesces small partitions but never increases the partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None:
        target_partitions = (
            sum(files.get_total_bytes(spark, path) for path in paths)
            // INPUT_BYTES_PER_PARTITION
        )
        min_partitions = max(
            int(spark.conf.get(conf_key)), 2 * spark.sparkContext.defaultParallelism
        )
        spark.conf.set(
            conf_key,
            max(min_partitions, min(target_partitions, MAX_SHUFFLE_PARTITIONS)),
        )
