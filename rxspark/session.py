"""Session settings suited to the jobs at cluster scale.

The jobs never change session settings themselves; a deployment applies these
when it builds its session. They assume tables of many terabytes:

* Adaptive execution re-plans joins from measured sizes, coalesces small
  shuffle partitions and splits skewed ones (a drug in a tenth of all sale
  lines, the insurer holding half the members).
* The initial shuffle partition count is sized for the largest shuffle (the
  sale lines joined to their purchases): its bytes over the advisory partition
  size. Adaptive execution only merges partitions, never adds them, so the
  count must fit the largest shuffle; smaller shuffles are coalesced.
* Streaming state (every purchase id seen, for deduplication) lives in RocksDB
  on local disk instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "40000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


#: Each stateful step of a stream keeps one state store per shuffle partition and starts a task for
#: each in every micro-batch, so streams take far fewer partitions than batch jobs over whole tables.
STREAM_CONF: dict[str, str] = {"spark.sql.shuffle.partitions": "400"}


def configure(builder: SparkSession.Builder, checkpoint_dir: str,
              overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply `CLUSTER_CONF` and the shared folder for materialized data to a session builder."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.config("spark.checkpoint.dir", checkpoint_dir)


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partitions so that the largest shuffle's partitions stay near `partition_bytes`."""
    return max(1, -(-shuffle_bytes // partition_bytes))
