"""A SparkSession configured for the scoring jobs.

Cluster deployments usually build their own session; this helper documents
the settings the jobs are planned for and is what the command line uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "yardstick",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session.

    * Adaptive execution re-plans at every shuffle: it coalesces small
      partitions, splits skewed ones and turns sort-merge joins into
      broadcast joins when a side turns out small.  Static broadcast joins
      only happen below ``autoBroadcastJoinThreshold``, which Spark checks
      against the plan's size estimate; larger sides fall back to a
      sort-merge join.
    * ``shuffle_partitions`` is the starting count that adaptive execution
      coalesces; on a cluster size it to the largest shuffle (about
      128-256 MB per partition).
    * Streaming state lives in RocksDB, so deduplication state can exceed
      executor memory.
    * ``checkpoint_dir`` must be a folder every executor can reach; jobs
      that write keep their tables under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.autoBroadcastJoinThreshold": "32m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
