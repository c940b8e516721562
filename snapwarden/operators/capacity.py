"""Storage held by backups and how steadily volumes are protected.

Both are aggregates that combine map-side, so a large tenant or a volume with a long
history adds rows to a task's input, never a whole group to one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.common import left_join_nonnull, with_membership


def backup_storage_by_project(remote_backups: DataFrame, volumes: DataFrame,
                              backups: DataFrame) -> DataFrame:
    """Per project and day of creation: listed backups and their gigabytes, split into those
    the catalog manages and those it does not. A backup's project is its volume's; backups
    of unlisted volumes form the null project. Repeated listing rows count once."""
    listing = (remote_backups.where(F.col("backup_id").isNotNull())
               .groupBy("backup_id")
               .agg(F.max("volume_id").alias("volume_id"), F.max("size_gb").alias("size_gb"),
                    F.max("created_at").alias("created_at")))
    owners = (volumes.where(F.col("volume_id").isNotNull()).groupBy("volume_id")
              .agg(F.min("project_id").alias("project_id")))
    with_project = left_join_nonnull(listing, owners, "volume_id")
    flagged = with_membership(with_project, backups, "backup_id", "managed")
    size = F.coalesce(F.col("size_gb"), F.lit(0)).cast("long")
    return (flagged.groupBy("project_id", F.to_date("created_at").alias("backup_day"))
            .agg(F.count(F.lit(1)).alias("backup_count"), F.sum(size).alias("total_gb"),
                 F.sum(F.when(F.col("managed"), size).otherwise(0)).alias("managed_gb"),
                 F.sum(F.when(~F.col("managed"), size).otherwise(0)).alias("unmanaged_gb")))


def volume_backup_coverage(backups: DataFrame, as_of: datetime) -> DataFrame:
    """Per volume with completed backups before ``as_of``'s day: the days from its first
    completed backup to the day before ``as_of`` and how many of them had one."""
    last_day = (as_of - timedelta(days=1)).date()
    done = (backups.where((F.col("backup_completed") == 1) & F.col("volume_id").isNotNull())
            .select("volume_id", F.to_date("created_at").alias("day"))
            .where(F.col("day") <= F.lit(last_day)))
    per_volume = done.groupBy("volume_id").agg(
        F.min("day").alias("first_day"), F.count_distinct("day").alias("covered_days"))
    span = (F.datediff(F.lit(last_day), F.col("first_day")) + 1).cast("long")
    return per_volume.select(
        "volume_id", "first_day", span.alias("span_days"), "covered_days",
        (F.col("covered_days") / span).cast("double").alias("coverage"))


def retention_savings(sweep: DataFrame, projects: DataFrame, remote_backups: DataFrame
                      ) -> DataFrame:
    """Per project, the backups and gigabytes that a protected retention sweep frees, and
    those it would free if no later backup still depended on them.

    A backup on several rows of the sweep counts once, as held if any of them is held.
    """
    sizes = remote_backups.groupBy("backup_id").agg(F.max("size_gb").alias("size_gb"))
    deletable = (sweep.where(F.col("unprotected_action") == "delete")
                 .groupBy("project_id", "backup_id").agg(F.max("held").alias("held"))
                 .join(sizes, "backup_id"))
    held, size = F.col("held"), F.col("size_gb").cast("long")
    sums = deletable.groupBy("project_id").agg(
        F.count_if(~held).alias("freed_count"), F.sum(F.when(~held, size)).alias("freed_gb"),
        F.count_if(held).alias("held_count"), F.sum(F.when(held, size)).alias("held_gb"))
    return projects.select("project_id").join(sums, "project_id", "left").fillna(0)


def quota_exhaustion(usage: DataFrame, remote_backups: DataFrame, volumes: DataFrame,
                     as_of: datetime, days: int = 14) -> DataFrame:
    """Per project, the days until its backup gigabytes reach the quota limit if backups go on
    growing as in the last ``days`` days. Null where nothing grows or no limit applies."""
    recent = (remote_backups.where((F.col("created_at") >= ntz(as_of - timedelta(days=days)))
                                   & (F.col("created_at") < ntz(as_of)))
              .groupBy("backup_id").agg(F.max("volume_id").alias("volume_id"),
                                        F.max("size_gb").cast("long").alias("size_gb")))
    growth = (recent.join(volumes.select("volume_id", F.col("project_id")), "volume_id")
              .groupBy("project_id").agg((F.sum("size_gb") / days).alias("gb_per_day")))
    limit, used, rate = F.col("quota_limit"), F.col("used_gb"), F.col("gb_per_day")
    left = (F.when(limit.isNull() | used.isNull() | (limit < 0), F.lit(None).cast("double"))
            .when(used >= limit, 0.0)
            .when(rate > 0, (limit - used) / rate))
    return (usage.select("project_id", limit.cast("long").alias("quota_limit"),
                         (F.col("in_use") + F.col("reserved")).cast("long").alias("used_gb"))
            .join(growth, "project_id", "left").fillna(0.0, ["gb_per_day"])
            .withColumn("days_left", left))
