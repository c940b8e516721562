"""Servers, their attached volumes and the volumes' state: who is due for planning.

All joins here are equi-joins on ``project_id`` or ``volume_id``. Which side gets
broadcast is left to adaptive execution, which only does so after measuring the side at
run time, so a project or volume listing that grows past the threshold is joined by
sort-merge instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.text import TASK_NAME_CHARS, first_chars, task_volume_name
from snapwarden.policy import FAILED, PLANNED

# Volume statuses that allow a backup to start.
BACKUP_READY_STATUSES = ("available", "in-use")


def opted_in_servers(servers: DataFrame, opt_in_key: str | None = "backup") -> DataFrame:
    """Servers whose metadata value under ``opt_in_key`` (exact key) lower-cases to ``true``.

    Values are not trimmed, so `` true`` does not opt in. No key configured keeps all.
    """
    if opt_in_key is None:
        return servers
    flag = F.try_element_at("metadata", F.lit(opt_in_key))
    return servers.where(F.lower(flag) == "true")


def explode_attachments(servers: DataFrame) -> DataFrame:
    """One row per server and attachment entry, with its 0-based position ``att_index``."""
    return (servers
            .select("instance_id", "project_id",
                    F.posexplode("attached_volumes").alias("att_index", "att"))
            .select("instance_id", "project_id", F.col("att_index").cast("int"),
                    F.col("att.id").alias("volume_id"), F.col("att.name").alias("volume_name")))


def join_inventory(projects: DataFrame, servers: DataFrame, volumes: DataFrame) -> DataFrame:
    """Attached volumes with their server, project and status.

    Servers of unknown projects and attachments of unlisted volumes drop out; a volume
    attached twice appears twice. The attachment list is exploded after the project join,
    so servers of unknown projects are never exploded.
    """
    with_project = servers.join(projects.select("project_id", "project_name"), "project_id")
    attached = (with_project
                .select("project_id", "project_name", "instance_id", "instance_name",
                        F.posexplode("attached_volumes").alias("att_index", "att"))
                .select("project_id", "project_name", "instance_id", "instance_name",
                        F.col("att_index").cast("int"), F.col("att.id").alias("volume_id"),
                        F.col("att.name").alias("volume_name")))
    return attached.join(
        volumes.select("volume_id", F.col("status").alias("volume_status")), "volume_id")


def candidate_volumes(projects: DataFrame, servers: DataFrame, volumes: DataFrame,
                      opt_in_key: str | None = "backup") -> DataFrame:
    """Inventory rows of opted-in servers: the volumes a backup cycle considers."""
    return join_inventory(projects, opted_in_servers(servers, opt_in_key), volumes)


def volume_readiness(status: str = "volume_status"):
    """``(backup_status, reason)`` columns for a volume's status."""
    ready = F.col(status).isin(*BACKUP_READY_STATUSES)
    code = F.when(ready, F.lit(PLANNED)).otherwise(F.lit(FAILED)).cast("int")
    reason = F.when(~ready, F.format_string(
        "Volume %s is not triger new backup task because it is in %s status",
        F.col("volume_id"), F.col(status)))
    return code, reason


def classify_volumes(projects: DataFrame, servers: DataFrame, volumes: DataFrame,
                     opt_in_key: str | None = "backup") -> DataFrame:
    """Per attached volume of opted-in servers, PLANNED if its status allows a backup,
    else FAILED with the reason."""
    code, reason = volume_readiness()
    return (candidate_volumes(projects, servers, volumes, opt_in_key)
            .select("instance_id", "att_index", "volume_id",
                    F.col("volume_status").alias("status"),
                    code.alias("backup_status"), reason.alias("reason")))


def new_task_rows(servers: DataFrame, opt_in_key: str | None = "backup") -> DataFrame:
    """Task names for attachments of opted-in servers.

    The volume name is the attachment name cut to 100 characters, or the volume id when
    the name is null or empty; the instance name is cut to 100 characters.
    """
    opted = opted_in_servers(servers, opt_in_key)
    return (opted.select("instance_id", "instance_name",
                         F.posexplode("attached_volumes").alias("att_index", "att"))
            .select("instance_id", F.col("att_index").cast("int"),
                    F.col("att.id").alias("volume_id"),
                    task_volume_name(F.col("att.name"), F.col("att.id")).alias("volume_name"),
                    first_chars("instance_name", TASK_NAME_CHARS).alias("instance_name")))


def shared_volumes(servers: DataFrame) -> DataFrame:
    """Volumes with more than one attachment entry: attached to several servers, or listed
    twice by one. Each gets several backup tasks per cycle."""
    return (explode_attachments(servers)
            .where(F.col("volume_id").isNotNull())
            .groupBy("volume_id")
            .agg(F.count(F.lit(1)).alias("entry_count"),
                 F.count_distinct("instance_id").alias("server_count"),
                 F.sort_array(F.collect_set("instance_id")).alias("instance_ids"))
            .where(F.col("entry_count") > 1))


def scan_inventory(servers: DataFrame, projects: DataFrame, opt_in_key: str = "backup",
                   retention_key: str = "retention") -> DataFrame:
    """The server snapshot as read: project known or not, attachment count, and the raw
    opt-in and retention values (exact keys, values as stored)."""
    known = projects.select("project_id").distinct().withColumn("known_project", F.lit(True))
    return (servers.join(known, "project_id", "left")
            .select("instance_id", "project_id",
                    F.coalesce("known_project", F.lit(False)).alias("known_project"),
                    F.size("attached_volumes").cast("int").alias("attachments"),
                    F.try_element_at("metadata", F.lit(opt_in_key)).alias("opt_in"),
                    F.try_element_at("metadata", F.lit(retention_key)).alias("retention")))
