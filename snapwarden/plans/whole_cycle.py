"""One whole backup cycle over one evolving queue: plan, dispatch, apply the responses, settle,
record and report.

Every step reads the snapshots that the one before it wrote, so a cycle that stops can go on
from its last snapshot, and the next cycle starts from the last ``tasks``, ``backups`` and
``report_log``. Inputs are never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.operators.lifecycle import (apply_dispatch_results, dispatch_tasks,
                                            reconcile_tasks)
from snapwarden.operators.reporting import is_report_due
from snapwarden.plans.backup_cycle import commit_planned_tasks, plan_backups
from snapwarden.plans.outbox import write_outbox
from snapwarden.plans.reports import build_reports, commit_reports
from snapwarden.plans.task_lifecycle import (commit_dispatch, commit_dispatch_results,
                                             commit_settled)
from snapwarden.policy import Policy
from snapwarden.sources.tables import Tables, task_backup_id


def run_backup_cycle(t: Tables, policy: Policy, out_dir: str) -> dict[str, str]:
    """Run the cycle and return the folders it wrote below ``out_dir``.

    ``tasks``, ``backups`` and ``report_log`` are the next cycle's tables, ``outbox`` the create
    and delete requests and ``messages`` the reports. ``planned``, ``answered`` and ``settled``
    hold the queue after those steps. Changed tasks carry ``policy.as_of`` as update time.
    Tasks dispatched in this cycle have no response yet, so only earlier ones take theirs.
    """
    spark, now = t.spark, policy.as_of

    def queue(path: str) -> tuple[DataFrame, DataFrame]:
        rows = spark.read.parquet(path)
        return rows, rows.withColumn("backup_id", task_backup_id())

    new = plan_backups(t.servers, t.projects, t.volumes, t.backups, t.tasks, policy)
    planned = commit_planned_tasks(t.raw("tasks"), new, policy, f"{out_dir}/planned")

    stored, tasks = queue(planned)
    dispatched = commit_dispatch(stored, dispatch_tasks(tasks, t.projects, policy),
                                 f"{out_dir}/dispatch", now)

    stored, tasks = queue(dispatched["tasks"])
    just_sent = spark.read.parquet(dispatched["decisions"]).select("id")
    earlier = tasks.join(just_sent, "id", "left_anti")
    answered = commit_dispatch_results(stored, apply_dispatch_results(earlier, t.api_log, policy),
                                       f"{out_dir}/responses", now)

    stored, tasks = queue(answered["tasks"])
    settled = commit_settled(
        stored, t.backups, reconcile_tasks(tasks, t.projects, t.remote_backups, t.api_log),
        "reconcile", policy, f"{out_dir}/settle", now)

    requests = [spark.read.parquet(p) for p in (dispatched["create_requests"],
                                                settled["delete_requests"])]
    outbox = write_outbox(requests[0].unionByName(requests[1]), f"{out_dir}/outbox")

    stored, tasks = queue(settled["tasks"])
    due = is_report_due(t.report_log, policy)
    reports = build_reports(tasks, t.projects, t.servers, t.quota_sets, t.report_log,
                            t.role_assignments, t.users, policy, due)
    reported = commit_reports(stored, t.report_log, reports, policy, due, f"{out_dir}/reports")
    return {"planned": planned, "answered": answered["tasks"], "settled": settled["tasks"],
            "tasks": reported["tasks"], "backups": settled["backups"],
            "report_log": reported["report_log"], "messages": reported["messages"],
            "outbox": outbox}


def task_fates(tasks: DataFrame, written: dict[str, str]) -> DataFrame:
    """What a cycle did with each task of ``tasks`` and each new one (null ``task_id``): its
    status before and after, the last backup id it held, and whether it was ``dropped``,
    ``reported`` (and so purged) or ``kept``.

    A task's last appearance in the queue's snapshots tells its fate, so they are stacked and
    aggregated by id, not joined.
    """
    spark = tasks.sparkSession
    snapshots = [tasks, *[spark.read.parquet(written[s])
                          for s in ("planned", "answered", "settled", "tasks")]]
    stored, settled, kept = 0, 3, 4
    columns = ["id", "project_id", "instance_id", "volume_id", "backup_status", "backup_id"]
    stacked = reduce(DataFrame.unionByName, [
        rows.withColumn("backup_id", task_backup_id()).select(*columns, F.lit(n).alias("stage"))
        for n, rows in enumerate(snapshots)])
    last = (stacked.groupBy("id")
            .agg(F.max_by(F.struct(*columns), F.col("stage")).alias("t"),
                 F.max("stage").alias("last_stage"), F.min("stage").alias("first_stage"),
                 F.max(F.when(F.col("stage") == stored, F.col("backup_status")))
                 .alias("start_status")))
    stage = F.col("last_stage")
    return last.select(
        F.when(F.col("first_stage") == stored, F.col("id")).alias("task_id"),
        *[F.col(f"t.{c}").alias(c) for c in ("project_id", "instance_id", "volume_id")],
        "start_status",
        F.when(stage >= settled, F.col("t.backup_status")).alias("end_status"),
        F.col("t.backup_id").alias("backup_id"),
        F.when(stage == kept, "kept").when(stage == settled, "reported").otherwise("dropped")
        .alias("fate"))
