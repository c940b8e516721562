"""The report job: when a report is due, one report per project with finished tasks,
routed to its recipients; then the report is logged and the reported tasks purged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.reporting import (is_report_due, project_member_emails,
                                            quota_usage, report_bodies, report_lines,
                                            report_projects, resolve_recipients, scan_quotas)
from snapwarden.policy import COMPLETED, FAILED, LOG_ONLY_SENDER, Policy
from snapwarden.sources.snapshots import append_rows, conform_to, write_snapshot

REPORT_COLUMNS = ("project_id", "project_name", "completed_count", "failed_count",
                  "quota_ratio", "quota_band", "route", "recipients", "subject", "body")

SUBJECT_PREFIX = "Backup result: "


def build_reports(tasks: DataFrame, projects: DataFrame, servers: DataFrame,
                  quota_sets: DataFrame, report_log: DataFrame, role_assignments: DataFrame,
                  users: DataFrame, policy: Policy, due: bool | None = None) -> DataFrame:
    """One report row per listed project with an opted-in server and finished tasks, or
    none when no report is due (the gate is global across projects)."""
    if due is None:
        due = is_report_due(report_log, policy)
    reported = report_projects(projects, servers, policy.opt_in_key)
    s = F.col("backup_status")
    counts = (tasks.where(s.isin(COMPLETED, FAILED))
              .groupBy("project_id")
              .agg(F.count_if(s == COMPLETED).alias("completed_count"),
                   F.count_if(s == FAILED).alias("failed_count")))
    header = reported.join(counts, "project_id")
    if not due:
        header = header.where(F.lit(False))
    quota = quota_usage(scan_quotas(quota_sets))
    header = header.join(quota, "project_id", "left")
    lines = report_lines(tasks, projects, servers, policy.opt_in_key)
    bodies = report_bodies(lines, header, policy)
    routes = resolve_recipients(reported, project_member_emails(role_assignments, users),
                                policy)
    return (bodies.join(routes, "project_id", "left")
            .withColumnRenamed("ratio", "quota_ratio").withColumnRenamed("band", "quota_band")
            .withColumn("subject", F.concat(F.lit(SUBJECT_PREFIX), F.col("project_id")))
            .select(*REPORT_COLUMNS))


def purge_reported_tasks(tasks: DataFrame, reports: DataFrame) -> DataFrame:
    """Tasks left once reports went out: all but the COMPLETED and FAILED tasks of the
    reported projects."""
    reported = reports.select("project_id")
    finished = F.coalesce(F.col("backup_status").isin(COMPLETED, FAILED), F.lit(False))
    return (tasks.where(~finished | F.col("project_id").isNull())
            .unionByName(tasks.where(finished & F.col("project_id").isNotNull())
                         .join(reported, "project_id", "left_anti")))


def prune_report_log(report_log: DataFrame, policy: Policy, due: bool) -> DataFrame:
    """When a report is due, the log without rows older than ten report periods."""
    if not due:
        return report_log
    bound = policy.as_of - timedelta(seconds=10 * policy.report_period_seconds)
    return report_log.where(F.col("created_at") >= ntz(bound))


def report_log_rows(reports: DataFrame, policy: Policy) -> DataFrame:
    """One report-log row per report sent (without ids)."""
    as_of = ntz(policy.as_of)
    return reports.select("project_id",
                          F.lit(policy.sender or LOG_ONLY_SENDER).alias("sender"),
                          as_of.alias("created_at"), as_of.alias("updated_at"))


def report_outbox(reports: DataFrame, policy: Policy) -> DataFrame:
    """Messages for the mailer and their report-log rows, in one table by ``kind``."""
    messages = reports.select(F.lit("message").alias("kind"), "project_id", "recipients",
                              "subject", F.lit(None).cast("string").alias("sender"),
                              F.lit(None).cast("timestamp_ntz").alias("created_at"))
    logs = report_log_rows(reports, policy).select(
        F.lit("log").alias("kind"), "project_id",
        F.lit(None).cast("string").alias("recipients"),
        F.lit(None).cast("string").alias("subject"), "sender", "created_at")
    return messages.unionByName(logs)


def commit_reports(tasks_raw: DataFrame, report_log: DataFrame, reports: DataFrame,
                   policy: Policy, due: bool, out_dir: str) -> dict[str, str]:
    """Write the report job's outputs: messages, the report log with the new rows appended
    (and old rows pruned), and the task table without the reported tasks.

    Reports are written first and everything else is derived from that written table.
    """
    messages = write_snapshot(reports, f"{out_dir}/messages")
    sent = reports.sparkSession.read.parquet(messages)
    new_log = append_rows(report_log, report_log_rows(sent, policy), "report_log",
                          order=["project_id"])
    log = conform_to(prune_report_log(report_log, policy, due), "report_log").unionByName(new_log)
    log_path = write_snapshot(log, f"{out_dir}/report_log")
    tasks_path = write_snapshot(purge_reported_tasks(tasks_raw, sent), f"{out_dir}/tasks")
    return {"messages": messages, "report_log": log_path, "tasks": tasks_path}
