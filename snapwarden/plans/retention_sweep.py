"""The retention sweep: expired backups per instance cutoff, newest first per instance,
and for each one skip, drop the catalog row, or request deletion.

With ``policy.protect_chains`` an expired completed backup that a surviving incremental of
its chain still depends on is held instead of deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.operators.audits import snapshot_completeness
from snapwarden.operators.retention import (attach_retention, deletion_order, flag_held,
                                            retention_actions)
from snapwarden.policy import Policy
from snapwarden.sources.snapshots import delete_rows, write_snapshot

SWEEP_COLUMNS = ("id", "backup_id", "instance_id", "project_id", "volume_id",
                 "backup_completed", "created_at", "cutoff", "delete_rank")


def plan_retention(backups: DataFrame, servers: DataFrame, projects: DataFrame,
                   remote_backups: DataFrame, policy: Policy) -> DataFrame:
    """Every expired catalog row with its cutoff, ``delete_rank`` and ``action``; with
    chain protection also ``held`` (and action ``hold`` for held rows) and
    ``unprotected_action``, what would happen without it.

    With protection, held flags are worked out per volume before the rows are ranked per
    instance, in one pass over the catalog.
    """
    dated = attach_retention(backups, servers, policy)
    columns = list(SWEEP_COLUMNS)
    if policy.protect_chains:
        dated = flag_held(dated)
        columns.append("held")
    expired = dated.where(F.col("created_at") < F.col("cutoff"))
    decided = retention_actions(deletion_order(expired).select(*columns), projects,
                                remote_backups)
    if not policy.protect_chains:
        return decided
    return decided.withColumn("unprotected_action", F.col("action")).withColumn(
        "action", F.when(F.col("held"), F.lit("hold")).otherwise(F.col("action")))


def retention_delete_requests(sweep: DataFrame) -> DataFrame:
    """Delete requests (``force`` false) for the sweep's ``delete`` rows, in rank order per
    instance (``delete_rank`` travels with each request)."""
    return (sweep.where(F.col("action") == "delete")
            .select(F.lit("delete").alias("action"), F.lit("retention").alias("source"),
                    F.lit(None).cast("long").alias("task_id"), "backup_id", "volume_id",
                    "project_id", F.lit(None).cast("string").alias("name"),
                    F.lit(None).cast("boolean").alias("incremental"),
                    F.lit(False).alias("force"), "instance_id", "delete_rank"))


def commit_retention(backups: DataFrame, sweep: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the sweep's outputs: its decisions, the delete requests ordered by instance
    and rank, and the catalog without its ``drop_row`` rows.

    The decisions are written first and the other outputs read from them, so the sweep is
    computed once and a lost executor recomputes nothing upstream of that table.
    """
    decisions = write_snapshot(sweep, f"{out_dir}/decisions")
    written = sweep.sparkSession.read.parquet(decisions)
    requests = (retention_delete_requests(written)
                .repartitionByRange("instance_id", "delete_rank").sortWithinPartitions("instance_id", "delete_rank"))
    requests_path = write_snapshot(requests, f"{out_dir}/delete_requests")
    dropped = written.where(F.col("action") == "drop_row").select("id")
    catalog_path = write_snapshot(delete_rows(backups, dropped), f"{out_dir}/backups")
    return {"decisions": decisions, "delete_requests": requests_path, "backups": catalog_path}


class IncompleteSnapshot(ValueError):
    """A snapshot lacks so much of what the catalog names that a sweep would do harm."""


def run_retention(backups: DataFrame, servers: DataFrame, projects: DataFrame,
                  remote_backups: DataFrame, policy: Policy, out_dir: str) -> dict[str, str]:
    """Plan a sweep and write its outputs, but only if the server and backup snapshots are
    complete; otherwise nothing is written and :class:`IncompleteSnapshot` says what is missing."""
    found = snapshot_completeness(backups, servers, remote_backups).where(~F.col("complete"))
    missing = [f"{r.snapshot} lacks {r.missing_ids} of {r.named_ids} ids" for r in found.collect()]
    if missing:
        raise IncompleteSnapshot("; ".join(missing))
    sweep = plan_retention(backups, servers, projects, remote_backups, policy)
    return commit_retention(backups, sweep, out_dir)
