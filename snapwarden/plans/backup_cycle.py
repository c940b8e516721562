"""The backup cycle: plan new tasks, dispatch them, apply the storage side's answers,
settle in-flight backups, and record finished ones in the catalog.

Each step is its own job because the storage side answers between them. Every step
returns its decisions as a DataFrame; the ``commit_*`` functions turn decisions into the
next table snapshots and outbox rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.text import TASK_NAME_CHARS, first_chars, task_volume_name
from snapwarden.functions.times import ntz
from snapwarden.operators.history import choose_backup_mode
from snapwarden.operators.inventory import candidate_volumes, volume_readiness
from snapwarden.policy import PLANNED, WIP, Policy
from snapwarden.sources.snapshots import append_rows, conform_to, write_snapshot

PLANNED_TASK_COLUMNS = ("project_id", "instance_id", "volume_id", "backup_status",
                        "incremental", "volume_name", "instance_name", "reason")


def drop_recently_backed_up(candidates: DataFrame, backups: DataFrame,
                            policy: Policy) -> DataFrame:
    """Candidates whose volume has no catalog row newer than ``as_of - min_interval``
    (any ``backup_completed``). A zero interval removes none.

    The time bound is a constant, so it is pushed into the catalog scan before the join.
    """
    if policy.min_interval_seconds == 0:
        return candidates
    bound = F.timestamp_add("SECOND", F.lit(-policy.min_interval_seconds),
                            ntz(policy.as_of))
    recent = backups.where(F.col("created_at") > bound).select("volume_id")
    return candidates.join(recent, "volume_id", "left_anti")


def drop_already_queued(candidates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Candidates whose volume has no PLANNED or WIP task, in any project."""
    open_tasks = tasks.where(F.col("backup_status").isin(PLANNED, WIP)).select("volume_id")
    return candidates.join(open_tasks, "volume_id", "left_anti")


def plan_backups(servers: DataFrame, projects: DataFrame, volumes: DataFrame,
                 backups: DataFrame, tasks: DataFrame, policy: Policy) -> DataFrame:
    """New tasks for this cycle: one per attachment of an opted-in server of a listed
    project whose volume is listed, not backed up within the minimum interval and not
    already queued. Volumes in a bad status get a FAILED task with the reason; the others
    PLANNED, incremental or full by the depth rule.

    A volume attached to two servers gets two tasks unless ``policy.one_per_volume``,
    which keeps the server with the lowest ``instance_id`` (then the first entry).
    """
    candidates = candidate_volumes(projects, servers, volumes, policy.opt_in_key)
    candidates = drop_recently_backed_up(candidates, backups, policy)
    candidates = drop_already_queued(candidates, tasks)
    modes = choose_backup_mode(backups, policy.full_backup_depth)
    code, reason = volume_readiness()
    planned = (candidates.join(modes, "volume_id", "left")
               .select("project_id", "instance_id", "volume_id", code.alias("backup_status"),
                       F.coalesce(F.col("incremental"), F.lit(False)).alias("incremental"),
                       task_volume_name("volume_name", "volume_id").alias("volume_name"),
                       first_chars("instance_name", TASK_NAME_CHARS).alias("instance_name"),
                       reason.alias("reason"), "att_index"))
    if policy.one_per_volume:
        keep = [c for c in planned.columns if c != "volume_id"]
        planned = (planned.groupBy("volume_id")
                   .agg(F.min_by(F.struct(*keep), F.struct("instance_id", "att_index"))
                        .alias("t"))
                   .select("volume_id", *[F.col(f"t.{c}").alias(c) for c in keep]))
    return planned


def planned_task_rows(tasks_raw: DataFrame, planned: DataFrame, policy: Policy) -> DataFrame:
    """Planned tasks as task-table rows: fresh ids above the table's largest, no backup id,
    created and updated at ``as_of``."""
    as_of = ntz(policy.as_of)
    rows = planned.select(*PLANNED_TASK_COLUMNS, "att_index",
                          F.lit(None).cast("string").alias("backup_id"),
                          as_of.alias("created_at"), as_of.alias("updated_at"))
    return append_rows(tasks_raw, rows, "tasks", order=["instance_id", "att_index"])


def commit_planned_tasks(tasks_raw: DataFrame, planned: DataFrame, policy: Policy,
                         out_path: str) -> str:
    """Write the task table with the planned tasks appended as a new snapshot."""
    new_rows = planned_task_rows(tasks_raw, planned, policy)
    return write_snapshot(conform_to(tasks_raw, "tasks").unionByName(new_rows), out_path)
