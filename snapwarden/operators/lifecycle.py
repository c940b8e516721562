"""The task queue's state transitions, each over the whole table at once.

Every operator joins tasks to observed facts (project listing, create responses, the
storage listing, delete-call errors) and returns the next state of each task with an
``outcome`` column. Within an operator the first matching rule wins. Tasks read here have
the stored ``NULL`` marker already turned into a null ``backup_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.durations import duration_seconds
from snapwarden.functions.text import (ERROR_DETAIL_CHARS, backup_name, first_chars,
                                       nonempty, or_none)
from snapwarden.functions.times import ntz
from snapwarden.operators.common import latest_by, left_join_nonnull, with_membership
from snapwarden.policy import (COMPLETED, FAILED, FAILED_BACKDATE_SECONDS, INIT,
                               NO_BASE_FOR_INCREMENTAL, PLANNED, WIP, Policy)


def _int(value) -> Column:
    return F.lit(value).cast("int")


def backup_names(tasks: DataFrame, policy: Policy) -> DataFrame:
    """Name of the backup each PLANNED task will request."""
    return (tasks.where(F.col("backup_status") == PLANNED)
            .select("id", backup_name("instance_name", "volume_name",
                                      policy.as_of_epoch_seconds).alias("backup_name")))


def dispatch_tasks(tasks: DataFrame, projects: DataFrame, policy: Policy) -> DataFrame:
    """PLANNED tasks become create requests and INIT, or are dropped.

    Dropped: the task already holds a backup id, or its project is not listed.
    """
    planned = with_membership(tasks.where(F.col("backup_status") == PLANNED), projects,
                              "project_id", "_known")
    outcome = (F.when(F.col("backup_id").isNotNull(), "dropped")
               .when(~F.col("_known"), "dropped")
               .otherwise("requested"))
    requested = F.col("outcome") == "requested"
    name = backup_name("instance_name", "volume_name", policy.as_of_epoch_seconds)
    return (planned.withColumn("outcome", outcome)
            .select("id", "outcome",
                    F.when(requested, _int(INIT)).alias("backup_status"),
                    F.when(requested, name).alias("backup_name"),
                    "volume_id", "incremental", "project_id", "instance_id"))


def create_responses(api_log: DataFrame) -> DataFrame:
    """Per task, its latest create response (by ``called_at``, then ``call_id``)."""
    latest = (api_log.where((F.col("kind") == "create") & F.col("task_id").isNotNull())
              .groupBy("task_id")
              .agg(latest_by(["backup_id", "error", "called_at"], ["called_at", "call_id"])
                   .alias("r")))
    return latest.select("task_id", F.col("r.backup_id").alias("response_backup_id"),
                         F.col("r.error").alias("response_error"),
                         F.col("r.called_at").alias("response_at"))


def apply_dispatch_results(tasks: DataFrame, api_log: DataFrame, policy: Policy) -> DataFrame:
    """INIT tasks after their create response.

    No response: ``waiting``. Accepted (no error, a new backup id): WIP with that id. The
    storage side has no base for an incremental: back to PLANNED as a full
    (``retry_full``). Any other response: FAILED with the error's first 64 characters.
    """
    responses = create_responses(api_log).withColumnRenamed("task_id", "id")
    init = tasks.where(F.col("backup_status") == INIT).join(responses, "id", "left")
    err = F.col("response_error")
    responded = F.col("response_at").isNotNull()
    outcome = (F.when(~responded, "waiting")
               .when(err.isNull() & nonempty("response_backup_id"), "accepted")
               .when(F.coalesce(err.contains(NO_BASE_FOR_INCREMENTAL), F.lit(False)),
                     "retry_full")
               .otherwise("failed"))
    o = F.col("outcome")
    name = backup_name("instance_name", "volume_name", policy.as_of_epoch_seconds)
    reason = F.format_string("Backup (name: %s) creation for the volume %s failled. %s",
                             name, or_none("volume_id"),
                             first_chars(F.coalesce(err, F.lit("")), ERROR_DETAIL_CHARS))
    return (init.withColumn("outcome", outcome)
            .select("id", "outcome",
                    F.when(o == "accepted", _int(WIP)).when(o == "retry_full", _int(PLANNED))
                    .when(o == "failed", _int(FAILED)).otherwise(F.col("backup_status"))
                    .alias("backup_status"),
                    F.when(o == "accepted", F.col("response_backup_id"))
                    .otherwise(F.col("backup_id")).alias("backup_id"),
                    F.when(o == "retry_full", F.lit(False)).otherwise(F.col("incremental"))
                    .alias("incremental"),
                    F.when(o == "failed", reason).otherwise(F.col("reason")).alias("reason")))


def remote_status(remote_backups: DataFrame) -> DataFrame:
    """One listed status per backup id; repeated listing rows are copies."""
    return (remote_backups.where(F.col("backup_id").isNotNull())
            .groupBy("backup_id").agg(F.max("status").alias("remote_status"),
                                      F.lit(True).alias("_listed")))


def delete_errors(api_log: DataFrame) -> DataFrame:
    """Per backup id, the latest failed delete call's error (by ``called_at``, ``call_id``)."""
    failed = api_log.where((F.col("kind") == "delete") & F.col("error").isNotNull()
                           & F.col("backup_id").isNotNull())
    return (failed.groupBy("backup_id")
            .agg(latest_by(["error"], ["called_at", "call_id"]).alias("e"))
            .select("backup_id", F.col("e.error").alias("delete_error")))


def _with_remote_facts(wip: DataFrame, projects: DataFrame, remote_backups: DataFrame,
                       api_log: DataFrame) -> DataFrame:
    flagged = with_membership(wip, projects, "project_id", "_known")
    with_status = left_join_nonnull(flagged, remote_status(remote_backups), "backup_id")
    return left_join_nonnull(with_status, delete_errors(api_log), "backup_id")


def _reconciled() -> Column:
    """Outcome of a WIP task with its facts by the storage side's listing."""
    status = F.col("remote_status")
    return (F.when(F.col("backup_id").isNull(), "prefailed")
            .when(~F.col("_known") | F.col("_listed").isNull(), "dropped")
            .when(status == "error", "failed")
            .when(status == "creating", "waiting")
            .otherwise("completed"))


def _cancelled() -> Column:
    """Outcome of a WIP task with its facts once the cycle has timed out."""
    return (F.when(~F.col("_known") | F.col("_listed").isNull(), "dropped")
            .when(F.col("delete_error").isNotNull(), "cancel_failed")
            .otherwise("timed_out"))


def reconcile_tasks(tasks: DataFrame, projects: DataFrame, remote_backups: DataFrame,
                    api_log: DataFrame) -> DataFrame:
    """WIP tasks settled against the storage listing.

    No backup id: ``prefailed``. Project unknown or backup not listed: ``dropped``.
    Remote ``error``: ``failed`` with a delete request, and a failed catalog row unless
    the delete call errored. Remote ``creating``: ``waiting``. Anything else:
    ``completed`` with a catalog row.
    """
    wip = _with_remote_facts(tasks.where(F.col("backup_status") == WIP), projects,
                             remote_backups, api_log)
    o = F.col("outcome")
    reason = (F.when(o == "prefailed", F.format_string(
                  "The backup creation for the volume %s was prefailed.", or_none("volume_id")))
              .when(o == "failed", F.format_string(
                  "The status of backup for the volume %s is error.", or_none("volume_id"))))
    return (wip.withColumn("outcome", _reconciled())
            .select("id", "outcome",
                    F.when(o.isin("prefailed", "failed"), _int(FAILED))
                    .when(o == "waiting", _int(WIP))
                    .when(o == "completed", _int(COMPLETED)).alias("backup_status"),
                    reason.alias("reason"), "remote_status",
                    (o == "failed").alias("delete_request"),
                    F.when(o == "completed", _int(1))
                    .when((o == "failed") & F.col("delete_error").isNull(), _int(0))
                    .alias("catalog_completed"),
                    "backup_id", "project_id", "volume_id", "instance_id", "incremental"))


def cycle_timed_out(policy: Policy, cycle_start) -> bool:
    """True once ``as_of - timeout >= cycle_start``; an invalid timeout means ``5min``."""
    timeout = timedelta(seconds=duration_seconds(policy.cycle_timeout, "5min"))
    return policy.as_of - timeout >= cycle_start


def cancel_timed_out_tasks(tasks: DataFrame, projects: DataFrame, remote_backups: DataFrame,
                           api_log: DataFrame, policy: Policy, cycle_start) -> DataFrame:
    """Once the cycle timeout has elapsed, every WIP task is cancelled.

    Project unknown or backup not listed: ``dropped``. A delete call for the backup
    errored: ``cancel_failed`` (no catalog row). Otherwise ``timed_out``: a delete
    request and a failed catalog row.
    """
    wip = tasks.where(F.col("backup_status") == WIP)
    if not cycle_timed_out(policy, cycle_start):
        wip = wip.where(F.lit(False))
    wip = _with_remote_facts(wip, projects, remote_backups, api_log)
    o = F.col("outcome")
    reason = (F.when(o == "cancel_failed", F.format_string(
                  "Backup %s deletion failed. Need delete manually: %s", or_none("backup_id"),
                  first_chars("delete_error", ERROR_DETAIL_CHARS)))
              .when(o == "timed_out", F.format_string(
                  "Cancel backup %s because of timeout.", or_none("backup_id"))))
    return (wip.withColumn("outcome", _cancelled())
            .select("id", "outcome",
                    F.when(o != "dropped", _int(FAILED)).alias("backup_status"),
                    reason.alias("reason"), (o == "timed_out").alias("delete_request"),
                    F.when(o == "timed_out", _int(0)).alias("catalog_completed"),
                    "backup_id", "project_id", "volume_id", "instance_id", "incremental"))


def deletes_of_running_backups(tasks: DataFrame, projects: DataFrame, remote_backups: DataFrame,
                               api_log: DataFrame, policy: Policy, cycle_start) -> DataFrame:
    """WIP tasks whose backup has to be deleted, once for each ``source``: ``reconcile`` for
    those that :func:`reconcile_tasks` fails, ``timeout`` for those that
    :func:`cancel_timed_out_tasks` cancels. The facts are joined once for both."""
    wip = _with_remote_facts(tasks.where(F.col("backup_status") == WIP), projects,
                             remote_backups, api_log)
    sources = [F.when(_reconciled() == "failed", "reconcile")]
    if cycle_timed_out(policy, cycle_start):
        sources.append(F.when(_cancelled() == "timed_out", "timeout"))
    return wip.withColumn("source", F.explode(F.array_compact(F.array(*sources))))


def record_backups(settled: DataFrame, backups: DataFrame, policy: Policy) -> DataFrame:
    """Catalog rows for settled tasks that carry ``catalog_completed``.

    Completed rows are dated ``as_of``; failed ones are backdated by ten years so the
    retention sweep retries their deletion at once. A backup id already in the catalog
    adds nothing; two tasks with one backup id add one row, from the lower task id.
    """
    rows = settled.where(F.col("catalog_completed").isNotNull() & F.col("backup_id").isNotNull())
    first = (rows.groupBy("backup_id")
             .agg(F.min_by(F.struct("project_id", "volume_id", "instance_id", "incremental",
                                    "catalog_completed"), F.col("id")).alias("t")))
    new = first.join(backups.select("backup_id").where(F.col("backup_id").isNotNull()),
                     "backup_id", "left_anti")
    as_of = ntz(policy.as_of)
    completed = F.col("t.catalog_completed") == 1
    return new.select(
        "backup_id", F.col("t.project_id").alias("project_id"),
        F.col("t.volume_id").alias("volume_id"), F.col("t.instance_id").alias("instance_id"),
        F.col("t.catalog_completed").cast("int").alias("backup_completed"),
        F.coalesce(F.col("t.incremental"), F.lit(False)).alias("incremental"),
        F.when(completed, as_of)
        .otherwise(F.timestamp_add("SECOND", F.lit(-FAILED_BACKDATE_SECONDS), as_of))
        .alias("created_at"))


# Failure causes recognised in a FAILED task's reason, in match order: the cause and the
# test on the reason text.
FAILURE_CAUSES = (
    ("volume_status", lambda r: r.contains("is not triger new backup task")),
    ("create_error", lambda r: r.contains("creation for the volume") & r.contains("failled.")),
    ("prefailed", lambda r: r.contains("was prefailed.")),
    ("backup_error", lambda r: r.startswith("The status of backup for the volume")),
    ("cancel_failed", lambda r: r.contains("Need delete manually")),
    ("timeout", lambda r: r.contains("because of timeout.")),
)
# The error detail follows the first of these markers in a reason.
_DETAIL_PATTERN = r"(?s)^.*?(?:failled\. |manually: )(.*)$"


def failure_reasons(tasks: DataFrame) -> DataFrame:
    """Each FAILED task's cause, from its reason text, and the error detail (64 chars)."""
    r = F.col("reason")
    code = None
    for cause, test in FAILURE_CAUSES:
        cond = F.coalesce(test(r), F.lit(False))
        code = F.when(cond, cause) if code is None else code.when(cond, cause)
    code = code.otherwise("unknown")
    detail = F.when(F.coalesce(r.rlike(_DETAIL_PATTERN), F.lit(False)),
                    first_chars(F.regexp_extract(r, _DETAIL_PATTERN, 1), ERROR_DETAIL_CHARS))
    return (tasks.where(F.col("backup_status") == FAILED)
            .select("id", "project_id", code.alias("reason_code"), detail.alias("detail")))


def failure_reason_counts(tasks: DataFrame) -> DataFrame:
    """Per project (null is a group) and cause, the number of failed tasks."""
    return (failure_reasons(tasks).groupBy("project_id", "reason_code")
            .agg(F.count(F.lit(1)).alias("task_count")))


def stale_tasks(tasks: DataFrame, policy: Policy, init_grace_seconds: int = 1800) -> DataFrame:
    """Tasks stuck in the queue, by kind (first match wins).

    ``stuck_init``: INIT and untouched for ``init_grace_seconds`` (nothing picks INIT up
    again). ``planned_with_backup``: PLANNED but already holding a backup id.
    ``wip_without_backup``: WIP with no backup id.
    """
    limit = F.timestamp_add("SECOND", F.lit(-init_grace_seconds),
                            ntz(policy.as_of))
    s = F.col("backup_status")
    has_backup = F.col("backup_id").isNotNull()
    kind = (F.when((s == INIT) & (F.coalesce("updated_at", "created_at") <= limit),
                   "stuck_init")
            .when((s == PLANNED) & has_backup, "planned_with_backup")
            .when((s == WIP) & ~has_backup, "wip_without_backup"))
    return (tasks.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("id", "kind", "backup_status"))
