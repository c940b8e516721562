"""Backup planning driven by a stream of server snapshots.

Each micro-batch of server rows is planned against the current projects, volumes, catalog and
tasks, those that earlier batches planned included, and its new tasks are appended with fresh
ids under the batch id. A snapshot delivered twice plans no backup twice (a volume whose status
rules a backup out is reported as failed each time), and a replayed batch replaces its own
folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.plans.backup_cycle import plan_backups
from snapwarden.policy import Policy
from snapwarden.sources.schemas import SCHEMAS
from snapwarden.sources.snapshots import append_rows, conform_to


def read_server_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """Server snapshot files at ``snapshots`` (a folder or a pattern) as a stream."""
    return (spark.readStream.schema(SCHEMAS["servers"])
            .option("recursiveFileLookup", "true").parquet(snapshots))


def plan_batches(current: Callable[[], dict[str, DataFrame]], policy: Policy, out: str):
    """``foreachBatch`` function planning each batch of servers.

    ``current`` returns the other inputs as of now: ``projects``, ``volumes``, ``backups``
    and ``tasks`` (with the stored ``NULL`` backup-id marker read as null).
    """
    def plan(servers: DataFrame, batch_id: int) -> None:
        t = current()
        tasks = conform_to(t["tasks"], "tasks")
        if batch_id > 0:
            earlier = servers.sparkSession.read.parquet(out).where(F.col("batch_id") < batch_id)
            tasks = tasks.unionByName(conform_to(earlier, "tasks"))
        planned = plan_backups(servers, t["projects"], t["volumes"], t["backups"], tasks, policy)
        (append_rows(tasks, planned.withColumn("created_at", ntz(policy.as_of)), "tasks",
                     ["instance_id", "volume_id"])
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
    return plan


def start_planning(spark: SparkSession, snapshots: str,
                   current: Callable[[], dict[str, DataFrame]], policy: Policy, out: str,
                   checkpoint: str, available_now: bool = True, interval: str = "30 minutes"):
    """Start planning each arriving server snapshot; returns the streaming query."""
    writer = (read_server_snapshots(spark, snapshots).writeStream
              .foreachBatch(plan_batches(current, policy, out))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()
