"""The task status feed over a whole table: deduplicated events, each task's outcome,
settled tasks per day, status counts and task durations.

The streams in :mod:`snapwarden.streaming` keep the events; these rules say what follows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
# Statuses that do not decide a task's outcome.
PENDING_STATUSES = ("planned", "init", "creating")
# Remote status that makes a settled task a failure.
ERROR_STATUS = "error"
# Outcomes that end a task, in report column order.
SETTLED_OUTCOMES = ("completed", "failed", "timed_out")


def normalized_status(col: str | Column = "status") -> Column:
    """Status trimmed of white space and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest delivery (by ``ingested_at``, then ``ts``,
    then the other columns, so that order of arrival never matters), status normalised. An
    aggregate, so redeliveries combine map-side."""
    cols = ["task_id", "backup_id", "project_id", "status", "ts", "ingested_at"]
    first = (events.groupBy("event_id")
             .agg(F.min_by(F.struct(*cols), F.struct("ingested_at", "ts", *cols)).alias("e")))
    return first.select("event_id", *[F.col(f"e.{c}").alias(c) for c in cols]).withColumn(
        "status", normalized_status("status"))


def task_outcomes(events: DataFrame, as_of: datetime, timeout_seconds: int = 300) -> DataFrame:
    """Each task's outcome from its deduplicated, normalised events.

    Per task, events are ordered by ``ts`` then ``event_id``; ``start`` is the first ts and
    the deciding event the first whose status is not pending. ``completed``/``failed``
    when the deciding event comes within the timeout (failed for ``error``); otherwise
    ``timed_out`` once ``start + timeout`` is not after ``as_of``, else ``waiting``.
    ``backup_id`` is the last non-null one up to ``settled_at`` (all events if waiting).
    """
    order = F.struct("ts", "event_id")
    decisive = ~F.col("status").isin(*PENDING_STATUSES)
    per_task = (events.groupBy("task_id")
                .agg(F.min_by(F.struct("ts", "project_id"), order).alias("first"),
                     F.min_by(F.struct("ts", "status"), F.when(decisive, order)).alias("dec")))
    start = F.col("first.ts")
    deadline = F.timestamp_add("SECOND", F.lit(timeout_seconds), start)
    dec_ts, dec_status = F.col("dec.ts"), F.col("dec.status")
    in_time = dec_ts.isNotNull() & (dec_ts <= deadline)
    outcome = (F.when(in_time, F.when(dec_status == ERROR_STATUS, "failed").otherwise("completed"))
               .when(deadline <= ntz(as_of), "timed_out")
               .otherwise("waiting"))
    settled = per_task.select(
        "task_id", F.col("first.project_id").alias("project_id"), start.alias("start"),
        outcome.alias("outcome"), dec_status.alias("final_status"),
        F.when(in_time, dec_ts).when(outcome == "timed_out", deadline).alias("settled_at"))
    ids = (events.where(F.col("backup_id").isNotNull())
           .select("task_id", "ts", "event_id", "backup_id")
           .join(settled.select("task_id", "settled_at"), "task_id")
           .where(F.col("settled_at").isNull() | (F.col("ts") <= F.col("settled_at")))
           .groupBy("task_id")
           .agg(F.max_by("backup_id", order).alias("backup_id")))
    return settled.join(ids, "task_id", "left")


def settled_windows(outcomes: DataFrame, period_seconds: int = 86400) -> DataFrame:
    """Settled tasks per project and fixed window of ``settled_at`` (aligned to the epoch,
    so daily windows start at 00:00 UTC)."""
    settled = outcomes.where(F.col("outcome").isin(*SETTLED_OUTCOMES))
    epoch = ntz(datetime(1970, 1, 1))
    elapsed = F.timestamp_diff("SECOND", epoch, F.col("settled_at"))
    window_start = F.timestamp_add(
        "SECOND", elapsed - F.pmod(elapsed, F.lit(period_seconds)), epoch)
    o = F.col("outcome")
    return (settled.withColumn("window_start", window_start)
            .groupBy("project_id", "window_start")
            .agg(*[F.count_if(o == name).alias(f"{name}_count") for name in SETTLED_OUTCOMES])
            .select("project_id", "window_start",
                    F.timestamp_add("SECOND", F.lit(period_seconds), F.col("window_start"))
                    .alias("window_end"),
                    *[f"{name}_count" for name in SETTLED_OUTCOMES]))


def status_counts(events: DataFrame) -> DataFrame:
    """Distinct events and distinct tasks per project and normalised status."""
    return (events.groupBy("project_id", "status")
            .agg(F.count_distinct("event_id").alias("event_count"),
                 F.count_distinct("task_id").alias("task_count")))


def duration_quantiles(outcomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per project, settled-task count and approximate median and 95th percentile of
    ``settled_at - start`` in seconds for completed and failed tasks.

    ``percentile_approx`` keeps a bounded sketch per project, so a project with most of the
    tasks costs no more memory than a small one; the rank error is ``1 / accuracy``.
    """
    done = outcomes.where(F.col("outcome").isin("completed", "failed"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("settled_at")) / F.lit(1e6)
    q = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return (done.groupBy("project_id")
            .agg(F.count(F.lit(1)).alias("task_count"), q.alias("_q"))
            .select("project_id", "task_count",
                    F.col("_q")[0].cast("double").alias("p50_seconds"),
                    F.col("_q")[1].cast("double").alias("p95_seconds")))


def compare_timeouts(events: DataFrame, as_of: datetime, timeouts: tuple[int, ...]) -> DataFrame:
    """How each candidate timeout (seconds) would have treated the tasks of the feed.

    A task runs from its first event to its first decisive one. ``finished`` tasks end within
    the timeout and ``cut_short`` ones later; of those without an end, ``stuck`` ones have
    exceeded the timeout by ``as_of`` and the rest are ``running``. All candidates are counted
    in one aggregate over the tasks.
    """
    decisive = ~F.col("status").isin(*PENDING_STATUSES)
    per_task = events.groupBy("task_id").agg(
        F.min("ts").alias("start"), F.min(F.when(decisive, F.col("ts"))).alias("end"))
    end, open_ended = F.col("end"), F.col("end").isNull()

    def counts(seconds: int) -> Column:
        limit = F.timestamp_add("SECOND", F.lit(seconds), F.col("start"))
        return F.struct(F.lit(seconds).cast("long").alias("timeout_seconds"),
                        F.count_if(end <= limit).alias("finished"),
                        F.count_if(end > limit).alias("cut_short"),
                        F.count_if(open_ended & (limit <= ntz(as_of))).alias("stuck"),
                        F.count_if(open_ended & (limit > ntz(as_of))).alias("running"))

    return per_task.agg(F.array(*[counts(t) for t in timeouts]).alias("_rows")).select(
        F.inline("_rows"))


def stuck_wip_age(tasks: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """WIP tasks with their last status event from the feed (by ``ts``, then ``event_id``)
    and its age at ``as_of`` in whole seconds, rounded down; null when the feed has none.
    Spots backups the storage side never settles."""
    last = (events.groupBy("task_id")
            .agg(F.max_by(F.struct("ts", "status"), F.struct("ts", "event_id")).alias("e"))
            .select(F.col("task_id").alias("id"), F.col("e.ts").alias("last_event_at"),
                    F.col("e.status").alias("last_status")))
    wip = tasks.where(F.col("backup_status") == 1).select("id", "backup_id")
    age_us = F.timestamp_diff("MICROSECOND", F.col("last_event_at"), ntz(as_of))
    return (wip.join(last, "id", "left")
            .withColumn("age_seconds", F.floor(age_us / F.lit(1000000)).cast("long")))


def concurrent_backups(events: DataFrame, outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Per clock hour, how many backups start, and run at once at the peak and on average.

    A backup runs from its task's first ``creating`` event until the task settles, or until
    ``as_of`` while it waits. Runs are cut at full minutes, and running totals are taken within
    each minute, so the busiest hour spreads over 60 groups. A run rarely spans more than a few
    minutes, as tasks time out. A run that ends as another starts doesn't overlap it.
    """
    epoch, minute, hour = ntz(datetime(1970, 1, 1)), F.lit(60_000_000), F.lit(3_600_000_000)

    def micros(col: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch, col)

    begun = (events.where(F.col("status") == "creating").groupBy("task_id")
             .agg(micros(F.min("ts")).alias("start")))
    runs = (begun.join(outcomes.select("task_id", micros(F.coalesce("settled_at", ntz(as_of)))
                                       .alias("end")), "task_id")
            .where(F.col("start") < F.col("end")))
    start, end, at = F.col("start"), F.col("end"), F.col("minute")
    cut = runs.select("start", "end", F.explode(F.sequence(
        start - F.pmod(start, minute), end - 1, minute)).alias("minute"))
    left, right = F.greatest(start, at), F.least(end, at + minute)
    steps = cut.select("minute", F.explode(F.array(
        F.struct(left.alias("at"), F.lit(1).alias("step"), (right - left).alias("lasted"),
                 (start >= at).cast("int").alias("started")),
        F.struct(right.alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("lasted"),
                 F.lit(0).alias("started")))).alias("s")).select("minute", "s.*")
    moments = steps.groupBy("minute", "at").agg(
        *[F.sum(c).alias(c) for c in ("step", "lasted", "started")])
    running = F.sum("step").over(Window.partitionBy("minute").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return (moments.withColumn("running", running)
            .groupBy((at - F.pmod(at, hour)).alias("hour"))
            .agg(F.sum("started").alias("started_count"), F.max("running").alias("peak_running"),
                 (F.sum("lasted") / F.lit(3.6e9)).alias("mean_running"))
            .select(F.timestamp_add("MICROSECOND", F.col("hour"), epoch).alias("hour_start"),
                    "started_count", "peak_running", "mean_running"))
