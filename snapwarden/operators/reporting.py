"""Project reports: when one is due, which projects get one, what it says (quota use,
completed and failed tasks) and who receives it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwarden.functions.text import format_time, html_escape, nonempty
from snapwarden.functions.times import ntz
from snapwarden.operators.common import group_sequence
from snapwarden.operators.inventory import opted_in_servers
from snapwarden.policy import COMPLETED, FAILED, Policy
from snapwarden.sources.schemas import QUOTA_DOCUMENT

# Quota bands: above the first bound is RED, above the second YELLOW, otherwise GREEN.
QUOTA_RED_ABOVE = 0.8
QUOTA_YELLOW_ABOVE = 0.5

# Quota resources a report reads.
QUOTA_RESOURCES = ("backups", "backup_gigabytes")


def report_due(report_log: DataFrame, policy: Policy,
               periods: tuple[int, ...] | None = None) -> DataFrame:
    """Per report period: due when no report was logged within the period before ``as_of``.

    One pass over the log computes every period at once; an empty log is due.
    """
    periods = periods or (policy.report_period_seconds,)
    as_of = ntz(policy.as_of)
    aggs = [F.max("created_at").alias("last_report_at")]
    aggs += [F.count_if(F.col("created_at") > F.timestamp_add("SECOND", F.lit(-p), as_of))
             .alias(f"_recent_{i}") for i, p in enumerate(periods)]
    summary = report_log.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(p).cast("long").alias("period_seconds"),
                              (F.col(f"_recent_{i}") == 0).alias("due"))
                     for i, p in enumerate(periods)])
    return summary.select(F.inline(rows), "last_report_at")


def is_report_due(report_log: DataFrame, policy: Policy) -> bool:
    """The report gate as a plain boolean: one aggregate row reaches the driver."""
    return bool(report_due(report_log, policy).first()["due"])


def report_projects(projects: DataFrame, servers: DataFrame,
                    opt_in_key: str | None = "backup") -> DataFrame:
    """Listed projects with at least one opted-in server, even one without volumes."""
    opted = opted_in_servers(servers, opt_in_key).select("project_id")
    return projects.join(opted, "project_id", "left_semi").select("project_id", "project_name")


def summarize_outcomes(tasks: DataFrame) -> DataFrame:
    """Per project (null is a group) with finished tasks: the COMPLETED and FAILED task ids
    in ascending order, and their counts.

    The id lists are bounded by the task queue's window (one backup cycle's tasks); the
    line-level form of the same content is :func:`report_lines`.
    """
    s = F.col("backup_status")
    finished = tasks.where(s.isin(COMPLETED, FAILED))
    return (finished.groupBy("project_id")
            .agg(F.count_if(s == COMPLETED).alias("completed_count"),
                 F.count_if(s == FAILED).alias("failed_count"),
                 F.sort_array(F.collect_list(F.when(s == COMPLETED, F.col("id"))))
                 .alias("completed_ids"),
                 F.sort_array(F.collect_list(F.when(s == FAILED, F.col("id"))))
                 .alias("failed_ids")))


def scan_quotas(quota_sets: DataFrame) -> DataFrame:
    """One row per quota document and backup resource present in it."""
    doc = F.from_json("body", QUOTA_DOCUMENT).getField("quota_set")
    entries = F.array(*[F.struct(F.lit(r).alias("resource"), doc.getField(r).alias("q"))
                        for r in QUOTA_RESOURCES])
    return (quota_sets.select("project_id", F.inline(entries))
            .where(F.col("q").isNotNull())
            .select("project_id", "resource", F.col("q.limit").alias("quota_limit"),
                    F.col("q.in_use").alias("in_use"), F.col("q.reserved").alias("reserved")))


def quota_usage(quotas: DataFrame) -> DataFrame:
    """Backup-gigabyte use per project: ``(in_use + reserved) / limit`` and a band.

    A zero limit or a missing part gives null ratio and band; a negative (unlimited) limit
    gives a negative ratio, GREEN.
    """
    gb = quotas.where(F.col("resource") == "backup_gigabytes")
    used = (F.col("in_use") + F.col("reserved")).cast("double")
    ratio = F.when(F.col("quota_limit") != 0, used / F.col("quota_limit").cast("double"))
    band = (F.when(F.col("ratio") > QUOTA_RED_ABOVE, "RED")
            .when(F.col("ratio") > QUOTA_YELLOW_ABOVE, "YELLOW")
            .when(F.col("ratio").isNotNull(), "GREEN"))
    return (gb.select("project_id", "quota_limit", "in_use", "reserved", ratio.alias("ratio"))
            .withColumn("band", band))


def identity_assignments(role_assignments: DataFrame) -> DataFrame:
    """Role assignments reduced to ``project_id, user_id, role_name``.

    ``user_ref`` is either a user id or a JSON object text with a string ``id``; others
    (null, empty, an object without an id, a group assignment) are dropped.
    """
    ref = F.col("user_ref")
    parsed = F.try_parse_json(ref)
    json_id = F.when(F.schema_of_variant(F.variant_get(parsed, "$.id", "variant")) == "STRING",
                     F.try_variant_get(parsed, "$.id", "string"))
    user_id = (F.when(ref.startswith("{"), json_id)
               .when(nonempty(ref), ref))
    return (role_assignments.select("project_id", user_id.alias("user_id"), "role_name")
            .where(F.col("user_id").isNotNull()))


def project_member_emails(role_assignments: DataFrame, users: DataFrame) -> DataFrame:
    """Per project, its members' non-empty emails as stored, sorted, repeats kept."""
    emails = (identity_assignments(role_assignments)
              .join(users.select("user_id", "email"), "user_id")
              .where(nonempty("email")))
    return (emails.groupBy("project_id")
            .agg(F.sort_array(F.collect_list("email")).alias("emails"))
            .withColumn("email_count", F.size("emails").cast("int")))


def resolve_recipients(reported: DataFrame, member_emails: DataFrame,
                       policy: Policy) -> DataFrame:
    """Per reported project, the first matching route: ``log_only`` (no sender),
    ``list`` (configured receivers), ``domain`` (``project_name@domain``), ``members``
    (member emails joined by ``, ``), else ``deferred``."""
    if not policy.sender:
        return reported.select("project_id", F.lit("log_only").alias("route"),
                               F.lit(None).cast("string").alias("recipients"))
    if policy.receivers:
        return reported.select("project_id", F.lit("list").alias("route"),
                               F.lit(", ".join(policy.receivers)).alias("recipients"))
    if policy.project_receiver_domain:
        return reported.select(
            "project_id", F.lit("domain").alias("route"),
            F.concat("project_name", F.lit("@" + policy.project_receiver_domain))
            .alias("recipients"))
    joined = reported.join(member_emails.select("project_id", "emails"), "project_id", "left")
    has = F.coalesce(F.size("emails") > 0, F.lit(False))
    return joined.select("project_id",
                         F.when(has, "members").otherwise("deferred").alias("route"),
                         F.when(has, F.array_join("emails", ", ")).alias("recipients"))


def report_lines(tasks: DataFrame, projects: DataFrame, servers: DataFrame,
                 opt_in_key: str | None = "backup") -> DataFrame:
    """One report line per finished task of a reported project, with its escaped HTML.

    Sections are ``success`` (COMPLETED) and ``failure`` (FAILED); ``line_no`` counts
    within project and section by task id.
    """
    reported = report_projects(projects, servers, opt_in_key).select("project_id")
    s = F.col("backup_status")
    lines = (tasks.where(s.isin(COMPLETED, FAILED))
             .join(reported, "project_id", "left_semi")
             .withColumn("section", F.when(s == COMPLETED, "success").otherwise("failure")))
    success = F.col("section") == "success"
    mode = F.when(success, F.when(F.col("incremental") == F.lit(True), "Incremental")
                  .otherwise("Full"))
    lines = (group_sequence(lines, ["project_id", "section"], [F.col("id")], split=True)
             .withColumnRenamed("seq", "line_no")
             .withColumn("mode", mode)
             .withColumn("backup_id", F.when(success, F.col("backup_id")))
             .withColumn("reason", F.when(~success, F.col("reason"))))

    def show(c):
        return F.coalesce(html_escape(c), F.lit("-"))

    def when_(c):
        return F.coalesce(format_time(c), F.lit("-"))

    html = F.when(success, F.concat(
        F.lit("Volume "), show("volume_id"), F.lit(" | backup "), show("backup_id"),
        F.lit(" | "), show("mode"), F.lit(" | created "), when_("created_at"),
        F.lit(" | updated "), when_("updated_at"))).otherwise(F.concat(
        F.lit("Volume "), show("volume_id"), F.lit(" | reason "), show("reason"),
        F.lit(" | created "), when_("created_at"), F.lit(" | updated "), when_("updated_at")))
    return lines.select("project_id", "section", "line_no", "id", "volume_id", "backup_id",
                        "mode", "reason", "created_at", "updated_at", html.alias("html"))


def report_bodies(lines: DataFrame, header: DataFrame, policy: Policy) -> DataFrame:
    """Per project, the report's HTML: time header, project and quota line, then the
    success and failure sections, lines joined by ``<br>``.

    ``header`` holds ``project_id, project_name, quota_limit, in_use, reserved, ratio,
    band`` for each reported project.
    """
    ordered = (lines.groupBy("project_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.when(F.col("section") == "success", 0).otherwise(1).alias("s"),
                   "line_no", "section", "html"))).alias("_lines")))

    def section(name: str):
        picked = F.filter("_lines", lambda x: x["section"] == name)
        return F.coalesce(F.array_join(F.transform(picked, lambda x: x["html"]), "<br>"),
                          F.lit(""))

    stamp = F.date_format(ntz(policy.as_of), "yyyy-MM-dd HH:mm:ss")
    ratio_text = F.coalesce(F.format_string("%.4f", F.col("ratio")), F.lit("n/a"))

    def num(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))

    body = F.concat(
        F.lit("<h2>Backups of "), F.coalesce(html_escape("project_name"), F.lit("an unnamed project")),
        F.lit("</h2><p>As of "), stamp, F.lit(" UTC, project "), html_escape("project_id"), F.lit("</p>"),
        F.lit("<h4>Backup gigabytes quota: limit "), num("quota_limit"),
        F.lit(" GB, in use "), num("in_use"), F.lit(" GB, reserved "), num("reserved"),
        F.lit(" GB, ratio "), ratio_text, F.lit(", band "),
        F.coalesce(F.col("band"), F.lit("n/a")), F.lit("</h4>"),
        F.lit("<h3>Succeeded</h3><p>"), section("success"), F.lit("</p>"),
        F.lit("<h3>Failed</h3><p>"), section("failure"), F.lit("</p>"))
    return header.join(ordered, "project_id", "left").withColumn("body", body).drop("_lines")


def missed_report_days(spark: SparkSession, report_log: DataFrame, first_day: date,
                       last_day: date) -> DataFrame:
    """Days between ``first_day`` and ``last_day`` (inclusive) with no report logged, each
    with the latest report before it.

    The log is reduced to one row per day before anything is ordered, so the ordered pass
    runs over the calendar, not over the log.
    """
    days = (last_day - first_day).days + 1
    # Day 0 stands for everything before the span; it carries the last earlier report.
    calendar = spark.range(days + 1).select(
        F.date_add(F.lit(first_day), (F.col("id") - 1).cast("int")).alias("report_day"))
    day0 = first_day - timedelta(days=1)
    per_day = (report_log.groupBy(F.to_date("created_at").alias("report_day"))
               .agg(F.max("created_at").alias("_last")))
    folded = per_day.select(
        F.when(F.col("report_day") < F.lit(first_day), F.lit(day0))
        .otherwise(F.col("report_day")).alias("report_day"), "_last")
    in_span = (folded.where(F.col("report_day") <= F.lit(last_day))
               .groupBy("report_day").agg(F.max("_last").alias("_last")))
    joined = calendar.join(in_span, "report_day", "left")
    w = Window.orderBy("report_day").rowsBetween(Window.unboundedPreceding, -1)
    return (joined.withColumn("previous_report_at", F.max("_last").over(w))
            .where((F.col("report_day") >= F.lit(first_day)) & F.col("_last").isNull())
            .select("report_day", "previous_report_at"))

