"""Audits that hold the catalog, the task queue and the storage listing against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.text import nonempty
from snapwarden.operators.common import left_join_nonnull, with_membership

# Task states in which a later cycle still settles the task's backup.
UNSETTLED_TASKS = (0, 1, 4)


def leaked_backups(remote_backups: DataFrame, backups: DataFrame, projects: DataFrame,
                   tasks: DataFrame, api_log: DataFrame, volumes: DataFrame) -> DataFrame:
    """Listed backups that the service made but never deletes, with the ``cause``.

    ``unknown_project``: no catalog row with the id has a listed project, so each retention
    sweep skips it. ``forgotten``: the catalog lacks it although a task or an accepted create
    call names it, and no unsettled task does. What the tables say about an id is put together
    in one aggregate, so its size is that of the ids, however often they are named.
    """
    flags = ("cataloged", "known", "made", "unsettled")

    def facts(rows: DataFrame, **said: Column) -> DataFrame:
        return (rows.where(F.col("backup_id").isNotNull())
                .select("backup_id", *[said.get(f, F.lit(False)).alias(f) for f in flags]))

    cataloged = with_membership(backups.where(F.col("backup_id").isNotNull()), projects,
                                "project_id", "_known")
    accepted = api_log.where((F.col("kind") == "create") & F.col("error").isNull())
    unsettled = F.coalesce(F.col("backup_status").isin(*UNSETTLED_TASKS), F.lit(False))
    named = reduce(DataFrame.unionByName, [
        facts(cataloged, cataloged=F.lit(True), known=F.col("_known")),
        facts(tasks, made=F.lit(True), unsettled=unsettled),
        facts(accepted, made=F.lit(True))]).groupBy("backup_id").agg(
            *[F.bool_or(f).alias(f) for f in flags])
    cause = (F.when(F.col("cataloged") & ~F.col("known"), "unknown_project")
             .when(~F.col("cataloged") & F.col("made") & ~F.col("unsettled"), "forgotten"))
    listed = (remote_backups.where(F.col("backup_id").isNotNull()).groupBy("backup_id")
              .agg(F.max(F.struct("volume_id", "status", "size_gb")).alias("listed"))
              .select("backup_id", "listed.*"))
    leaked = (listed.join(named.withColumn("cause", cause).where(F.col("cause").isNotNull()),
                          "backup_id"))
    owners = volumes.where(F.col("volume_id").isNotNull()).select("volume_id", "project_id")
    return left_join_nonnull(leaked, owners, "volume_id").select(
        "backup_id", "cause", "project_id", "status", "size_gb")


def snapshot_completeness(backups: DataFrame, servers: DataFrame, remote_backups: DataFrame,
                          most_missing: float = 0.1) -> DataFrame:
    """Do the snapshots a retention sweep relies on hold what the catalog names?

    One row each for ``servers`` and ``remote_backups`` (there, completed backups count). A
    snapshot is ``complete`` if it lacks at most the share ``most_missing`` of the distinct ids
    named. A missing server would lose its own retention time, a missing backup its catalog row.
    """
    def check(rows: DataFrame, snapshot: DataFrame, name: str, key: str) -> DataFrame:
        named = rows.where(nonempty(key)).groupBy(key).agg(F.count(F.lit(1)).alias("named_by"))
        gone = ~F.col("present")
        return (with_membership(named, snapshot, key, "present")
                .agg(F.lit(name).alias("snapshot"), F.count(F.lit(1)).alias("named_ids"),
                     F.count_if(gone).alias("missing_ids"),
                     F.coalesce(F.sum(F.when(gone, F.col("named_by"))), F.lit(0))
                     .alias("affected_rows"))
                .withColumn("missing_share", F.when(F.col("named_ids") == 0, 0.0).otherwise(
                    F.try_divide("missing_ids", "named_ids")))
                .withColumn("complete", F.col("missing_share") <= most_missing))

    return check(backups, servers, "servers", "instance_id").unionByName(
        check(backups.where(F.col("backup_completed") == 1), remote_backups, "remote_backups",
              "backup_id"))
