"""Write steps of the task lifecycle and of catalog validation.

Each commit writes the decisions first and derives every other output from that written
table, so the decisions are computed once and a lost executor cannot change them between
outputs. Inputs are never overwritten: each output is a new snapshot folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.lifecycle import record_backups
from snapwarden.plans.outbox import OUTBOX_COLUMNS, create_requests, task_delete_requests
from snapwarden.policy import Policy
from snapwarden.sources.snapshots import (append_rows, conform_to, update_rows,
                                          write_snapshot)
from snapwarden.sources.tables import task_backup_id

# Task columns a settled task's decision overwrites.
SETTLED_TASK_COLUMNS = ["backup_status", "reason"]


def _changes(decided: DataFrame, columns: list[str], now: datetime | None) -> DataFrame:
    """What the decisions change: ``columns`` and the time of the change (``now``, or the
    present) of every task but those that are dropped or still waiting."""
    moment = ntz(now) if now else F.to_utc_timestamp(
        F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")
    return decided.where(~F.col("outcome").isin("dropped", "waiting")).select(
        "id", *columns, moment.alias("updated_at"))


def _decisions(df: DataFrame, path: str) -> DataFrame:
    write_snapshot(df, path)
    return df.sparkSession.read.parquet(path)


def _next_tasks(tasks_raw: DataFrame, decided: DataFrame, columns: list[str],
                now: datetime | None) -> DataFrame:
    """The task table without dropped tasks and with ``columns`` taken from the decisions
    of the others; waiting tasks stay as they are."""
    dropped = decided.where(F.col("outcome") == "dropped").select("id")
    kept = tasks_raw.join(dropped, "id", "left_anti")
    changes = _changes(decided, columns, now)
    return conform_to(update_rows(kept, changes, [*columns, "updated_at"]), "tasks")


def commit_dispatch(tasks_raw: DataFrame, dispatched: DataFrame, out_dir: str,
                    now: datetime | None = None) -> dict:
    """Create requests to the outbox; dropped tasks removed; requested tasks set to INIT."""
    decided = _decisions(dispatched, f"{out_dir}/decisions")
    requests = write_snapshot(create_requests(decided), f"{out_dir}/create_requests")
    tasks = write_snapshot(_next_tasks(tasks_raw, decided, ["backup_status"], now),
                           f"{out_dir}/tasks")
    return {"decisions": f"{out_dir}/decisions", "create_requests": requests, "tasks": tasks}


def commit_dispatch_results(tasks_raw: DataFrame, applied: DataFrame, out_dir: str,
                            now: datetime | None = None) -> dict:
    """INIT tasks updated from their create responses, as a new task snapshot."""
    decided = _decisions(applied, f"{out_dir}/decisions")
    columns = ["backup_status", "backup_id", "incremental", "reason"]
    changes = _changes(decided, columns, now)
    tasks = conform_to(update_rows(tasks_raw.withColumn("backup_id", task_backup_id()),
                                   changes, [*columns, "updated_at"]), "tasks")
    return {"decisions": f"{out_dir}/decisions",
            "tasks": write_snapshot(tasks, f"{out_dir}/tasks")}


def commit_settled(tasks_raw: DataFrame, backups: DataFrame, settled: DataFrame,
                   source: str, policy: Policy, out_dir: str,
                   now: datetime | None = None) -> dict:
    """Settled WIP tasks (from reconcile or timeout): dropped tasks removed, the others'
    status and reason updated, delete requests to the outbox, and the catalog rows they add
    appended with fresh ids (a backup id the catalog holds is not added again)."""
    decided = _decisions(settled, f"{out_dir}/decisions")
    requests = write_snapshot(task_delete_requests(decided, source).select(*OUTBOX_COLUMNS),
                              f"{out_dir}/delete_requests")
    tasks = write_snapshot(_next_tasks(tasks_raw, decided, SETTLED_TASK_COLUMNS, now),
                           f"{out_dir}/tasks")
    new_rows = append_rows(backups, record_backups(decided, backups, policy), "backups",
                           order=["created_at", "backup_id"], unique_key="backup_id")
    catalog = write_snapshot(conform_to(backups, "backups").unionByName(new_rows),
                             f"{out_dir}/backups")
    return {"decisions": f"{out_dir}/decisions", "delete_requests": requests, "tasks": tasks,
            "backups": catalog}


def commit_validation(checked: DataFrame, out_dir: str) -> dict:
    """Catalog rows split by :func:`~snapwarden.operators.history.validate_catalog`'s
    problems: passing rows to the clean catalog, failing rows with their problems to a
    quarantine table."""
    decided = _decisions(checked, f"{out_dir}/checked")
    clean = write_snapshot(conform_to(decided.where(F.size("problems") == 0), "backups"),
                           f"{out_dir}/backups")
    quarantine = write_snapshot(decided.where(F.size("problems") > 0), f"{out_dir}/quarantine")
    return {"backups": clean, "quarantine": quarantine}
