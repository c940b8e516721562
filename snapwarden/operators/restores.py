"""Which volumes can be restored from backups that are still intact on the storage side, and
the backups to restore, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.operators.common import group_sequence, left_join_nonnull
from snapwarden.operators.history import completed_chains
from snapwarden.operators.inventory import explode_attachments, opted_in_servers

# Remote status of a backup that can be restored.
INTACT_STATUS = "available"


def restore_steps(backups: DataFrame, remote_backups: DataFrame) -> DataFrame:
    """Per volume, the backups that bring back its latest restorable state: a full and the
    incrementals after it, numbered by ``step``, with their listed ``size_gb``.

    A backup is restorable when it and every earlier one of its chain are listed as intact.
    Chains are numbered in order of time, so the latest restorable backup is the last one of
    the highest chain that has any.
    """
    intact = (remote_backups
              .where(F.col("backup_id").isNotNull() & (F.col("status") == INTACT_STATUS))
              .groupBy("backup_id").agg(F.max("size_gb").alias("size_gb"),
                                        F.lit(0).alias("_missing")))
    chained = completed_chains(left_join_nonnull(
        backups.where(F.col("volume_id").isNotNull()), intact, "backup_id"))
    steps = group_sequence(chained.where(F.col("chain") >= 1), ["volume_id", "chain"],
                           [F.col("created_at"), F.col("id")],
                           {"_gaps": F.coalesce("_missing", F.lit(1))})
    restorable = steps.where(F.col("_gaps") == 0)
    last_chain = F.max("chain").over(Window.partitionBy("volume_id"))
    return (restorable.withColumn("_last_chain", last_chain)
            .where(F.col("chain") == F.col("_last_chain"))
            .select("volume_id", F.col("seq").alias("step"), "id", "backup_id", "created_at",
                    "size_gb"))


def attached_volumes(servers: DataFrame, opt_in_key: str | None) -> DataFrame:
    """Distinct volumes attached to each opted-in server."""
    return (explode_attachments(opted_in_servers(servers, opt_in_key))
            .where(F.col("volume_id").isNotNull())
            .select("instance_id", "volume_id").distinct())


def restore_readiness(attached: DataFrame, steps: DataFrame) -> DataFrame:
    """Per server of ``attached``, whether all its volumes can be restored, the time of the
    oldest of their restore points, and the gigabytes a restore reads."""
    points = steps.groupBy("volume_id").agg(
        F.max("created_at").alias("restore_point"),
        F.sum(F.coalesce("size_gb", F.lit(0))).alias("_gb"))
    return (attached.join(points, "volume_id", "left").groupBy("instance_id")
            .agg(F.count(F.lit(1)).alias("volume_count"),
                 F.count("restore_point").alias("ready_count"),
                 F.min("restore_point").alias("oldest_point"),
                 F.coalesce(F.sum("_gb"), F.lit(0)).cast("long").alias("restore_gb"))
            .select("instance_id", "volume_count", "ready_count",
                    (F.col("volume_count") == F.col("ready_count")).alias("ready"),
                    "oldest_point", "restore_gb"))


def restore_list(attached: DataFrame, steps: DataFrame) -> DataFrame:
    """The backups to restore for each server and volume; ``step`` gives their order."""
    return (attached.join(steps, "volume_id")
            .select("instance_id", "volume_id", "step", "id", "backup_id", "created_at",
                    "size_gb"))
