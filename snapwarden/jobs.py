"""Ready-to-run jobs: each takes a session and a folder of table exports and returns its
result as a DataFrame (nothing is collected).

All jobs run under :data:`STANDARD_POLICY` unless given another ``policy``: decisions
as of one fixed evaluation time, so reruns over the same snapshots agree. Jobs whose
decisions feed table changes or outboxes have ``commit_*`` counterparts in
:mod:`snapwarden.plans`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwarden.functions.text import short_backup_id
from snapwarden.functions.times import ntz
from snapwarden.operators import (access, audits, capacity, history, inventory, lifecycle,
                                  reporting, restores, retention, task_events)
from snapwarden.operators.common import with_membership
from snapwarden.plans import (backup_cycle, load_forecast, outbox, reports, retention_sweep,
                              whole_cycle)
from snapwarden.policy import PLANNED, WIP, Policy
from snapwarden.sources import snapshots
from snapwarden.sources.tables import Tables
from snapwarden.streaming import planning, runs

STANDARD_POLICY = Policy(as_of=datetime(2027, 1, 1))
# The report job's settings: reports twice a day, no sender configured (log only).
REPORT_POLICY = STANDARD_POLICY.replace(report_period_seconds=43200)
# Recipient routing as configured with a sender but no receiver list or domain.
ROUTING_POLICY = STANDARD_POLICY.replace(sender="reports@example.net")
# When the cycle whose in-flight tasks are cancelled started.
CYCLE_START = datetime(2026, 12, 31, 23, 55)
# Window of days the forecast and the report-gap audit look at.
FORECAST_START = date(2027, 1, 1)
FORECAST_DAYS = 14
REPORT_SPAN = (date(2026, 10, 1), date(2026, 12, 31))
# The filter, key lookup and page size the access jobs demonstrate.
TASK_FILTER = {"backup_status": 3, "created_at__gte": "2026-12-31T12:00:00"}
PAGE_SIZE = 100


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- catalog health -------------------------------------------------------------------

def validate_catalog(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Catalog rows failing a check, with the problems found (quarantine candidates)."""
    checked = history.validate_catalog(_t(spark, data_dir).backups, policy.as_of)
    return checked.where(F.size("problems") > 0).select("id", "backup_id", "problems")


def last_good_backup(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per volume, the restore point to use: its latest completed backup."""
    return history.last_good_backup(_t(spark, data_dir).backups, policy.as_of)


def restore_chains(spark, data_dir) -> DataFrame:
    """Backups needed to restore each volume's latest completed backup."""
    return history.restore_chains(_t(spark, data_dir).backups)


def orphan_incrementals(spark, data_dir) -> DataFrame:
    """Completed incrementals with no completed full before them: broken chains."""
    return history.orphan_incrementals(_t(spark, data_dir).backups)


def catalog_remote_drift(spark, data_dir) -> DataFrame:
    """Where the catalog and the storage listing disagree."""
    t = _t(spark, data_dir)
    return history.catalog_remote_drift(t.backups, t.remote_backups)


def rpo_gaps(spark, data_dir) -> DataFrame:
    """Per volume, the longest gap between completed backups and the gaps over 36 h."""
    return history.rpo_gaps(_t(spark, data_dir).backups)


def chain_depth_audit(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Volumes with longer runs of incrementals than the depth rule allows."""
    return history.chain_depth_audit(_t(spark, data_dir).backups, policy.full_backup_depth)


def daily_backup_outcomes(spark, data_dir) -> DataFrame:
    """Per project and day: completed, failed, full and incremental catalog rows."""
    return history.daily_backup_outcomes(_t(spark, data_dir).backups)


def approx_daily_backed_up_volumes(spark, data_dir) -> DataFrame:
    """Approximate distinct volumes backed up per day."""
    return history.approx_daily_backed_up_volumes(_t(spark, data_dir).backups)


def scan_catalog(spark, data_dir) -> DataFrame:
    """What the service's three tables hold: rows, ids, time span, missing backup ids."""
    t = _t(spark, data_dir)
    return history.scan_catalog(t.backups, t.raw("tasks"), t.report_log)


def unprotected_volumes(spark, data_dir, policy=STANDARD_POLICY,
                        window_seconds: int = 48 * 3600) -> DataFrame:
    """Attached volumes of opted-in servers with no completed backup in the window."""
    t = _t(spark, data_dir)
    candidates = (inventory.candidate_volumes(t.projects, t.servers, t.volumes,
                                              policy.opt_in_key)
                  .select("instance_id", "volume_id", "project_id").distinct())
    latest = (t.backups.where((F.col("backup_completed") == 1) & F.col("volume_id").isNotNull())
              .groupBy("volume_id").agg(F.max("created_at").alias("last_completed_at")))
    bound = F.timestamp_add("SECOND", F.lit(-window_seconds),
                            ntz(policy.as_of))
    return (candidates.join(latest, "volume_id", "left")
            .where(F.col("last_completed_at").isNull() | (F.col("last_completed_at") < bound))
            .select("instance_id", "volume_id", "project_id", "last_completed_at"))


def project_backup_summary(spark, data_dir, policy=STANDARD_POLICY,
                           window_seconds: int = 48 * 3600) -> DataFrame:
    """Per project: opted-in servers, attached and recently protected volumes, expired
    backups and quota band."""
    t = _t(spark, data_dir)
    opted = (inventory.opted_in_servers(t.servers, policy.opt_in_key)
             .groupBy("project_id").agg(F.count(F.lit(1)).alias("opted_in")))
    attached = (inventory.candidate_volumes(t.projects, t.servers, t.volumes, policy.opt_in_key)
                .select("project_id", "volume_id").distinct())
    bound = F.timestamp_add("SECOND", F.lit(-window_seconds),
                            ntz(policy.as_of))
    recent = (t.backups.where((F.col("backup_completed") == 1) & (F.col("created_at") >= bound))
              .select("volume_id").distinct().withColumn("_protected", F.lit(True)))
    volumes = (attached.join(recent, "volume_id", "left")
               .groupBy("project_id")
               .agg(F.count(F.lit(1)).alias("attached_volumes"),
                    F.count_if(F.col("_protected").isNotNull()).alias("protected_volumes")))
    expired = (retention.expired_backups(t.backups, t.servers, policy)
               .groupBy("project_id").agg(F.count(F.lit(1)).alias("expired")))
    quota = reporting.quota_usage(reporting.scan_quotas(t.quota_sets)).select(
        "project_id", F.col("band").alias("quota_band"))
    out = t.projects.select("project_id", "project_name")
    for part in (opted, volumes, expired, quota):
        out = out.join(part, "project_id", "left")
    return out.select("project_id", "project_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("opted_in", "attached_volumes", "protected_volumes",
                                  "expired")],
                      "quota_band")


# --- inventory and planning -----------------------------------------------------------

def opted_in_servers(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Servers opted in to automatic backups."""
    return (inventory.opted_in_servers(_t(spark, data_dir).servers, policy.opt_in_key)
            .select("instance_id", "project_id"))


def explode_attachments(spark, data_dir) -> DataFrame:
    """One row per server and attachment entry."""
    return inventory.explode_attachments(_t(spark, data_dir).servers)


def join_inventory(spark, data_dir) -> DataFrame:
    """Attached volumes with project, server and volume status."""
    t = _t(spark, data_dir)
    return (inventory.join_inventory(t.projects, t.servers, t.volumes)
            .select("project_id", "project_name", "instance_id", "att_index", "volume_id",
                    "volume_status"))


def classify_volumes(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per attached volume of opted-in servers: may it be backed up, and if not why."""
    t = _t(spark, data_dir)
    return inventory.classify_volumes(t.projects, t.servers, t.volumes, policy.opt_in_key)


def new_task_rows(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Task names for attachments of opted-in servers."""
    return inventory.new_task_rows(_t(spark, data_dir).servers, policy.opt_in_key)


def shared_volumes(spark, data_dir) -> DataFrame:
    """Volumes with several attachment entries."""
    return inventory.shared_volumes(_t(spark, data_dir).servers)


def scan_inventory(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The server snapshot as read, with unknown projects marked."""
    t = _t(spark, data_dir)
    return inventory.scan_inventory(t.servers, t.projects, policy.opt_in_key or "backup",
                                    policy.retention_key or "retention")


def drop_recently_backed_up(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Candidate volumes without a catalog row inside the minimum interval."""
    t = _t(spark, data_dir)
    candidates = inventory.candidate_volumes(t.projects, t.servers, t.volumes,
                                             policy.opt_in_key)
    return (backup_cycle.drop_recently_backed_up(candidates, t.backups, policy)
            .select("instance_id", "att_index", "volume_id"))


def drop_already_queued(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Candidate volumes without a PLANNED or WIP task."""
    t = _t(spark, data_dir)
    candidates = inventory.candidate_volumes(t.projects, t.servers, t.volumes,
                                             policy.opt_in_key)
    return (backup_cycle.drop_already_queued(candidates, t.tasks)
            .select("instance_id", "att_index", "volume_id"))


def active_tasks(spark, data_dir) -> DataFrame:
    """Tasks still open for planning: PLANNED and WIP."""
    return (_t(spark, data_dir).tasks.where(F.col("backup_status").isin(PLANNED, WIP))
            .select("id", "volume_id", "backup_status"))


def choose_backup_mode(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per volume with history: is its next backup incremental?"""
    return history.choose_backup_mode(_t(spark, data_dir).backups, policy.full_backup_depth)


def plan_backups(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The backup cycle's new tasks."""
    t = _t(spark, data_dir)
    planned = backup_cycle.plan_backups(t.servers, t.projects, t.volumes, t.backups, t.tasks,
                                        policy)
    return planned.select(*backup_cycle.PLANNED_TASK_COLUMNS)


def plan_backups_one_per_volume(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The backup cycle's new tasks with one task per volume."""
    return plan_backups(spark, data_dir, policy.replace(one_per_volume=True))


def forecast_backup_load(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Full and incremental backups that each of the next days' cycles will start."""
    t = _t(spark, data_dir)
    return load_forecast.forecast_backup_load(spark, t.servers, t.projects, t.volumes, t.backups,
                                              policy, FORECAST_START, FORECAST_DAYS)


def run_backup_cycle(spark, data_dir, policy=REPORT_POLICY) -> DataFrame:
    """One whole cycle, written to a new folder below the checkpoint folder: what became of
    each task."""
    t = _t(spark, data_dir)
    written = whole_cycle.run_backup_cycle(t, policy, runs.new_run(spark, "cycle").root)
    return whole_cycle.task_fates(t.raw("tasks"), written)


# --- task lifecycle -------------------------------------------------------------------

def backup_names(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The backup name each PLANNED task will request."""
    return lifecycle.backup_names(_t(spark, data_dir).tasks, policy)


def dispatch_tasks(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """PLANNED tasks turned into create requests, or dropped."""
    t = _t(spark, data_dir)
    return (lifecycle.dispatch_tasks(t.tasks, t.projects, policy)
            .select("id", "outcome", "backup_status", "backup_name", "volume_id",
                    "incremental"))


def apply_dispatch_results(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """INIT tasks after their create responses."""
    t = _t(spark, data_dir)
    return lifecycle.apply_dispatch_results(t.tasks, t.api_log, policy)


def reconcile_tasks(spark, data_dir) -> DataFrame:
    """WIP tasks settled against the storage listing."""
    t = _t(spark, data_dir)
    return (lifecycle.reconcile_tasks(t.tasks, t.projects, t.remote_backups, t.api_log)
            .select("id", "outcome", "backup_status", "reason", "remote_status",
                    "delete_request", "catalog_completed"))


def cancel_timed_out_tasks(spark, data_dir, policy=STANDARD_POLICY,
                           cycle_start=CYCLE_START) -> DataFrame:
    """WIP tasks cancelled once the cycle timed out."""
    t = _t(spark, data_dir)
    return (lifecycle.cancel_timed_out_tasks(t.tasks, t.projects, t.remote_backups,
                                             t.api_log, policy, cycle_start)
            .select("id", "outcome", "backup_status", "reason", "delete_request",
                    "catalog_completed"))


def record_backups(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Catalog rows that the reconcile outcomes add."""
    t = _t(spark, data_dir)
    settled = lifecycle.reconcile_tasks(t.tasks, t.projects, t.remote_backups, t.api_log)
    return lifecycle.record_backups(settled, t.backups, policy)


def failure_reasons(spark, data_dir) -> DataFrame:
    """Each failed task's cause and error detail."""
    return lifecycle.failure_reasons(_t(spark, data_dir).tasks).select(
        "id", "reason_code", "detail")


def failure_reason_counts(spark, data_dir) -> DataFrame:
    """Failed tasks per project and cause."""
    return lifecycle.failure_reason_counts(_t(spark, data_dir).tasks)


def stale_tasks(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Tasks stuck in the queue."""
    return lifecycle.stale_tasks(_t(spark, data_dir).tasks, policy)


def flag_unknown_projects(spark, data_dir) -> DataFrame:
    """Tasks and catalog rows whose project is not listed."""
    t = _t(spark, data_dir)
    parts = []
    for name, df in (("tasks", t.tasks), ("backups", t.backups)):
        flagged = with_membership(df.select("id", "project_id"), t.projects, "project_id",
                                  "known")
        parts.append(flagged.select(F.lit(name).alias("table_name"), "id", "project_id",
                                    "known"))
    return parts[0].unionByName(parts[1])


def action_outbox(spark, data_dir, policy=STANDARD_POLICY,
                  cycle_start=CYCLE_START) -> DataFrame:
    """Create and delete requests of one cycle for the storage side."""
    t = _t(spark, data_dir)
    dispatched = lifecycle.dispatch_tasks(t.tasks, t.projects, policy)
    deletes = lifecycle.deletes_of_running_backups(t.tasks, t.projects, t.remote_backups,
                                                   t.api_log, policy, cycle_start)
    sweep = retention_sweep.plan_retention(t.backups, t.servers, t.projects, t.remote_backups,
                                           policy)
    return outbox.action_outbox(dispatched, deletes,
                                retention_sweep.retention_delete_requests(sweep))


def update_rows(spark, data_dir) -> DataFrame:
    """Tasks with their latest create response applied: new backup id (null included) and
    update time. Tasks without a response keep their stored values."""
    t = _t(spark, data_dir)
    changes = lifecycle.create_responses(t.api_log).select(
        F.col("task_id").alias("id"), F.col("response_backup_id").alias("backup_id"),
        F.col("response_at").alias("updated_at"))
    return snapshots.update_rows(t.raw("tasks"), changes, ["backup_id", "updated_at"]).select(
        "id", "backup_id", "backup_status", "updated_at")


def backfill_backup_ids(spark, data_dir) -> DataFrame:
    """Short 12-character ids derived from the storage side's UUID backup ids."""
    ids = _t(spark, data_dir).remote_backups.select("backup_id").where(
        F.col("backup_id").isNotNull()).distinct()
    return ids.select("backup_id", short_backup_id("backup_id").alias("short_id"))


# --- retention ------------------------------------------------------------------------

def parse_retention_policies(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Each server's retention override, parsed and validated."""
    return retention.parse_retention_policies(_t(spark, data_dir).servers,
                                              policy.retention_key)


def retention_cutoffs(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Each valid override's cutoff."""
    return retention.instance_cutoffs(_t(spark, data_dir).servers, policy)


def attach_retention(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Every catalog row's cutoff and where it came from."""
    t = _t(spark, data_dir)
    return (retention.attach_retention(t.backups, t.servers, policy)
            .select("id", "instance_id", "cutoff", "source"))


def expired_backups(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Catalog rows past their cutoff."""
    t = _t(spark, data_dir)
    return (retention.expired_backups(t.backups, t.servers, policy)
            .select("id", "backup_id", "instance_id", "created_at", "cutoff"))


def deletion_order(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Expired backups ranked newest first per instance."""
    t = _t(spark, data_dir)
    return (retention.deletion_order(retention.expired_backups(t.backups, t.servers, policy))
            .select("id", "instance_id", "created_at", "delete_rank"))


def protect_chains(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Expired completed backups, held while a surviving incremental depends on them."""
    t = _t(spark, data_dir)
    return retention.protect_chains(t.backups, t.servers, policy)


def retention_actions(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per expired backup: skip, drop_row or delete."""
    t = _t(spark, data_dir)
    expired = retention.expired_backups(t.backups, t.servers, policy)
    return (retention.retention_actions(expired, t.projects, t.remote_backups)
            .select("id", "backup_id", "action"))


def soft_retention_actions(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per expired backup, the gentler rule: delete only deletable ones."""
    t = _t(spark, data_dir)
    expired = retention.expired_backups(t.backups, t.servers, policy)
    return (retention.soft_retention_actions(expired, t.remote_backups)
            .select("id", "remote_status", "action"))


def plan_retention(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The retention sweep's decisions."""
    t = _t(spark, data_dir)
    return (retention_sweep.plan_retention(t.backups, t.servers, t.projects,
                                           t.remote_backups, policy)
            .select("id", "backup_id", "instance_id", "cutoff", "delete_rank", "action"))


def plan_retention_protected(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The retention sweep's decisions with incremental chains protected."""
    t = _t(spark, data_dir)
    return (retention_sweep.plan_retention(t.backups, t.servers, t.projects,
                                           t.remote_backups,
                                           policy.replace(protect_chains=True))
            .select("id", "backup_id", "instance_id", "cutoff", "delete_rank", "held",
                    "action"))


def delete_rows(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """The catalog without the rows the sweep drops."""
    t = _t(spark, data_dir)
    sweep = retention_sweep.plan_retention(t.backups, t.servers, t.projects, t.remote_backups,
                                           policy)
    keys = sweep.where(F.col("action") == "drop_row").select("id")
    return snapshots.delete_rows(t.backups, keys).select(
        "id", "backup_id", "volume_id", "instance_id", "backup_completed", "created_at")


def retention_forecast(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Backups newly expiring on each of the next days."""
    t = _t(spark, data_dir)
    return retention.retention_forecast(spark, t.backups, t.servers, policy, FORECAST_START,
                                        FORECAST_DAYS)


def stuck_deletions(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Expired backups still listed although their deletion was requested, and why."""
    t = _t(spark, data_dir)
    decided = retention.retention_actions(
        retention.expired_backups(t.backups, t.servers, policy), t.projects, t.remote_backups)
    return retention.stuck_deletions(decided, t.remote_backups, t.api_log)


def retention_preflight(spark, data_dir) -> DataFrame:
    """Whether the snapshots that a retention sweep relies on are complete."""
    t = _t(spark, data_dir)
    return audits.snapshot_completeness(t.backups, t.servers, t.remote_backups)


def leaked_backups(spark, data_dir) -> DataFrame:
    """Stored backups that the service made and will never delete."""
    t = _t(spark, data_dir)
    return audits.leaked_backups(t.remote_backups, t.backups, t.projects, t.tasks, t.api_log,
                                 t.volumes)


# --- reports --------------------------------------------------------------------------

def report_due(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Whether a report is due, for twice-daily and daily report periods."""
    return reporting.report_due(_t(spark, data_dir).report_log, policy, (43200, 86400))


def report_projects(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Projects that get a report section."""
    t = _t(spark, data_dir)
    return reporting.report_projects(t.projects, t.servers, policy.opt_in_key)


def summarize_outcomes(spark, data_dir) -> DataFrame:
    """Per project, its completed and failed task ids."""
    return reporting.summarize_outcomes(_t(spark, data_dir).tasks)


def scan_quotas(spark, data_dir) -> DataFrame:
    """Quota documents flattened to one row per project and backup resource."""
    return reporting.scan_quotas(_t(spark, data_dir).quota_sets)


def quota_usage(spark, data_dir) -> DataFrame:
    """Backup-gigabyte quota use and band per project."""
    return reporting.quota_usage(reporting.scan_quotas(_t(spark, data_dir).quota_sets))


def scan_identity(spark, data_dir) -> DataFrame:
    """Role assignments reduced to project and user id."""
    return reporting.identity_assignments(_t(spark, data_dir).role_assignments)


def project_member_emails(spark, data_dir) -> DataFrame:
    """Each project's member emails."""
    t = _t(spark, data_dir)
    return reporting.project_member_emails(t.role_assignments, t.users)


def resolve_recipients(spark, data_dir, policy=ROUTING_POLICY) -> DataFrame:
    """Each reported project's route and recipients."""
    t = _t(spark, data_dir)
    reported = reporting.report_projects(t.projects, t.servers, policy.opt_in_key)
    emails = reporting.project_member_emails(t.role_assignments, t.users)
    return reporting.resolve_recipients(reported, emails, policy)


def render_reports(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Report lines, one per finished task of a reported project."""
    t = _t(spark, data_dir)
    return reporting.report_lines(t.tasks, t.projects, t.servers, policy.opt_in_key)


def build_reports(spark, data_dir, policy=REPORT_POLICY) -> DataFrame:
    """The report job's messages, when a report is due."""
    t = _t(spark, data_dir)
    return reports.build_reports(t.tasks, t.projects, t.servers, t.quota_sets, t.report_log,
                                 t.role_assignments, t.users, policy)


def report_outbox(spark, data_dir, policy=REPORT_POLICY) -> DataFrame:
    """Messages and their report-log rows."""
    return reports.report_outbox(build_reports(spark, data_dir, policy), policy)


def purge_reported_tasks(spark, data_dir, policy=REPORT_POLICY) -> DataFrame:
    """Tasks left once the reports went out."""
    t = _t(spark, data_dir)
    sent = build_reports(spark, data_dir, policy)
    return reports.purge_reported_tasks(t.tasks, sent).select("id", "project_id",
                                                              "backup_status")


def prune_report_log(spark, data_dir, policy=REPORT_POLICY) -> DataFrame:
    """The report log after pruning rows older than ten report periods."""
    log = _t(spark, data_dir).report_log
    due = reporting.is_report_due(log, policy)
    return reports.prune_report_log(log, policy, due).select("id", "sender", "created_at")


def missed_report_days(spark, data_dir) -> DataFrame:
    """Days without a logged report."""
    return reporting.missed_report_days(spark, _t(spark, data_dir).report_log, *REPORT_SPAN)


# --- table access ---------------------------------------------------------------------

def filter_rows(spark, data_dir) -> DataFrame:
    """Failed tasks created since midday on the last day, through the field filter."""
    return (access.filter_rows(_t(spark, data_dir).tasks, "tasks", TASK_FILTER)
            .select("id", "project_id", "volume_id", "backup_status", "reason", "created_at"))


def lookup_rows(spark, data_dir) -> DataFrame:
    """Catalog rows for the backup ids the storage side asked about."""
    t = _t(spark, data_dir)
    keys = t.api_log.where(F.col("kind") == "guard").select("backup_id")
    return access.lookup_rows(t.backups, keys).select(
        "backup_id", "id", "volume_id", "instance_id", "backup_completed", "created_at")


def sort_limit(spark, data_dir) -> DataFrame:
    """First page of tasks by creation time."""
    return access.sort_limit(_t(spark, data_dir).tasks, PAGE_SIZE).select(
        "row_no", "id", "created_at")


def page_after(spark, data_dir) -> DataFrame:
    """The page after the first one."""
    tasks = _t(spark, data_dir).tasks
    last = (access.sort_limit(tasks, PAGE_SIZE).where(F.col("row_no") == PAGE_SIZE)
            .select("created_at", "id").collect())
    marker = last[0].asDict() if last else None
    return access.page_after(tasks, marker, PAGE_SIZE, PAGE_SIZE + 1).select(
        "row_no", "id", "created_at")


def deletion_guard(spark, data_dir) -> DataFrame:
    """Decisions on the storage side's deletion checks."""
    t = _t(spark, data_dir)
    guard = t.api_log.where(F.col("kind") == "guard").select("call_id", "backup_id")
    return access.deletion_guard(guard, t.backups)


# --- task status feed -----------------------------------------------------------------

# Timeout from a task's first event to its outcome.
TASK_TIMEOUT_SECONDS = 300
# Timeouts to choose from, in seconds: 5 minutes to an hour.
CANDIDATE_TIMEOUTS = (300, 600, 900, 1200, 1800, 2700, 3600)


def _stream_path(data_dir, table) -> str:
    """A pattern that matches exactly this table, which may be one file or a folder: streams
    read a folder or a pattern, never a single file."""
    return f"{data_dir.rstrip('/')}/{table}[.]parquet"


def _feed_events(spark, data_dir) -> DataFrame:
    """The whole feed deduplicated with the batch rules."""
    return task_events.dedupe_events(_t(spark, data_dir).task_events)


def _deduplicated(spark, data_dir) -> tuple[runs.FeedRun, DataFrame]:
    run = runs.new_run(spark, "feed")
    runs.run_to_end(runs.start_dedupe(spark, run, _stream_path(data_dir, "task_events")))
    return run, runs.deduplicated_events(spark, run)


def _settled(spark, data_dir, as_of) -> runs.FeedRun:
    """A run whose tasks are settled by the stream, and by a catch-up where events came late."""
    run, _ = _deduplicated(spark, data_dir)
    runs.run_to_end(runs.start_settling(spark, run, _stream_path(data_dir, "task_events"),
                                        timeout_seconds=TASK_TIMEOUT_SECONDS))
    runs.catch_up(spark, run, as_of, TASK_TIMEOUT_SECONDS)
    return run


def dedupe_task_events_stream(spark, data_dir) -> DataFrame:
    """The feed ingested once: one row per event id, earliest delivery, status normalised.
    Runs the streaming dedupe to the end of the feed and returns its output table."""
    return _deduplicated(spark, data_dir)[1]


def task_status_counts_stream(spark, data_dir) -> DataFrame:
    """Event and task counts per project and status, from the stream's events table."""
    return task_events.status_counts(_deduplicated(spark, data_dir)[1])


def track_tasks_stream(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """One outcome per task, from the stream that settles tasks as their deadlines pass."""
    return runs.outcomes(spark, _settled(spark, data_dir, policy.as_of)).select(
        "task_id", "outcome", "final_status", "backup_id", "settled_at")


def report_windows_stream(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Settled tasks per project and UTC day, from the stream of outcomes."""
    run = _settled(spark, data_dir, policy.as_of)
    runs.run_to_end(runs.start_windows(spark, run))
    return runs.windows(spark, run)


def compare_timeouts(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """What each candidate cycle timeout would have done to the tasks of the feed."""
    return task_events.compare_timeouts(_feed_events(spark, data_dir), policy.as_of,
                                        CANDIDATE_TIMEOUTS)


def concurrent_backups(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per hour, how many backups run at the same time."""
    events = _feed_events(spark, data_dir)
    outcomes = task_events.task_outcomes(events, policy.as_of, TASK_TIMEOUT_SECONDS)
    return task_events.concurrent_backups(events, outcomes, policy.as_of)


def stuck_wip_age(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """WIP tasks with the age of their last status event from the feed."""
    return task_events.stuck_wip_age(_t(spark, data_dir).tasks, _feed_events(spark, data_dir),
                                     policy.as_of)


def task_duration_quantiles(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Approximate median and 95th percentile of time to outcome per project."""
    outcomes = task_events.task_outcomes(_feed_events(spark, data_dir), policy.as_of,
                                         TASK_TIMEOUT_SECONDS)
    return task_events.duration_quantiles(outcomes)


def plan_backups_stream(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Backup planning run as a stream over server snapshot files: each micro-batch of
    servers is planned against the current catalog and tasks; returns the planned tasks."""
    t = _t(spark, data_dir)
    run = runs.new_run(spark, "planning")
    out = f"{run.root}/planned"
    query = planning.start_planning(
        spark, _stream_path(data_dir, "servers"),
        lambda: {"projects": t.projects, "volumes": t.volumes, "backups": t.backups,
                 "tasks": t.tasks},
        policy, out, run.checkpoint("planning"))
    runs.run_to_end(query)
    return (spark.read.parquet(out)
            .select(*backup_cycle.PLANNED_TASK_COLUMNS))


# --- capacity and protection ----------------------------------------------------------

def backup_storage_by_project(spark, data_dir) -> DataFrame:
    """Gigabytes held by listed backups per project and day, managed and unmanaged."""
    t = _t(spark, data_dir)
    return capacity.backup_storage_by_project(t.remote_backups, t.volumes, t.backups)


def volume_backup_coverage(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per volume, the share of days since its first completed backup that had one."""
    return capacity.volume_backup_coverage(_t(spark, data_dir).backups, policy.as_of)


def retention_savings(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Gigabytes the next retention sweep frees per project, and those it has to keep."""
    t = _t(spark, data_dir)
    sweep = retention_sweep.plan_retention(t.backups, t.servers, t.projects, t.remote_backups,
                                           policy.replace(protect_chains=True))
    return capacity.retention_savings(sweep, t.projects, t.remote_backups)


def quota_exhaustion_forecast(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Days until each project's backups reach its quota."""
    t = _t(spark, data_dir)
    return capacity.quota_exhaustion(quota_usage(spark, data_dir), t.remote_backups, t.volumes,
                                     policy.as_of)


def restore_readiness(spark, data_dir, policy=STANDARD_POLICY) -> DataFrame:
    """Per opted-in server, whether all its volumes can be restored. Writes the backups to
    restore to a new folder below the checkpoint folder, and answers from the same steps."""
    t = _t(spark, data_dir)
    out_dir = runs.new_run(spark, "restores").root
    steps = spark.read.parquet(snapshots.write_snapshot(
        restores.restore_steps(t.backups, t.remote_backups), f"{out_dir}/steps"))
    attached = restores.attached_volumes(t.servers, policy.opt_in_key)
    in_order = ["instance_id", "volume_id", "step"]
    snapshots.write_snapshot(restores.restore_list(attached, steps).orderBy(*in_order),
                             f"{out_dir}/restore_list")
    return restores.restore_readiness(attached, steps)
