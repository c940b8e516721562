"""Write steps re-read as written; approximate jobs against exact answers; the feed streams
over several micro-batches, with a late event and a restart from the checkpoint."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapwarden import jobs
from snapwarden.operators import task_events
from snapwarden.plans import backup_cycle, outbox, reports, retention_sweep
from snapwarden.sources import snapshots
from snapwarden.sources.schemas import SCHEMAS
from snapwarden.sources.tables import Tables
from snapwarden.streaming import runs, task_feed
from tests.conftest import data_root

POLICY = jobs.STANDARD_POLICY


def _fresh(scratch_dir, name):
    return f"{scratch_dir}/{name}-{uuid.uuid4().hex}"


def test_planned_tasks_are_appended_with_fresh_ids(spark, scratch_dir):
    t = Tables(spark, str(data_root() / "sf0.01"))
    planned = backup_cycle.plan_backups(t.servers, t.projects, t.volumes, t.backups, t.tasks,
                                        POLICY)
    path = backup_cycle.commit_planned_tasks(t.raw("tasks"), planned, POLICY,
                                             _fresh(scratch_dir, "tasks"))
    written = spark.read.parquet(path)
    old_max = t.raw("tasks").agg(F.max("id")).first()[0]
    new = written.where(F.col("id") > old_max)
    assert written.count() == t.raw("tasks").count() + planned.count()
    assert new.count() == planned.count()
    assert new.select("id").distinct().count() == new.count()
    assert new.agg(F.max("id")).first()[0] == old_max + planned.count()
    assert new.where(F.col("backup_id").isNotNull()).count() == 0
    # Replanning over the new snapshot adds no PLANNED task.
    replanned = backup_cycle.plan_backups(t.servers, t.projects, t.volumes, t.backups,
                                          Tables(spark, str(data_root() / "sf0.01")).tasks
                                          .unionByName(new.select(*t.tasks.columns)), POLICY)
    assert replanned.where("backup_status = 0").count() == 0


def test_catalog_import_rejects_known_and_repeated_ids(spark):
    catalog = spark.createDataFrame([(1, "b1")], "id long, backup_id string")
    batch = spark.createDataFrame(
        [("b1", datetime(2026, 1, 1)), ("b2", datetime(2026, 1, 3)), ("b2", datetime(2026, 1, 3)),
         ("b3", datetime(2026, 1, 2)), ("b4", datetime(2026, 1, 4)), ("b4", datetime(2026, 1, 5))],
        "backup_id string, created_at timestamp_ntz")
    added = snapshots.append_rows(catalog, batch, "backups", ["created_at", "backup_id"],
                                  unique_key="backup_id")
    got = [(r["id"], r["backup_id"]) for r in added.orderBy("id").collect()]
    assert got == [(2, "b3"), (3, "b2")]


def test_update_may_set_null_and_ignores_unknown_ids(spark):
    table = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "id long, backup_id string, s int")
    changes = spark.createDataFrame([(1, None), (9, "z")], "id long, backup_id string")
    got = {r["id"]: r["backup_id"] for r in
           snapshots.update_rows(table, changes, ["backup_id"]).collect()}
    assert got == {1: None, 2: "b"}


def test_retention_commit_writes_decisions_requests_and_catalog(spark, scratch_dir):
    t = Tables(spark, str(data_root() / "sf0.01"))
    sweep = retention_sweep.plan_retention(t.backups, t.servers, t.projects, t.remote_backups,
                                           POLICY)
    paths = retention_sweep.commit_retention(t.backups, sweep, _fresh(scratch_dir, "sweep"))
    decisions = spark.read.parquet(paths["decisions"])
    dropped = decisions.where("action = 'drop_row'").count()
    assert spark.read.parquet(paths["backups"]).count() == t.backups.count() - dropped
    assert (spark.read.parquet(paths["delete_requests"]).count()
            == decisions.where("action = 'delete'").count())


def test_report_commit_logs_and_purges(spark, scratch_dir):
    t = Tables(spark, str(data_root() / "sf0.01"))
    policy = jobs.REPORT_POLICY
    sent = reports.build_reports(t.tasks, t.projects, t.servers, t.quota_sets, t.report_log,
                                 t.role_assignments, t.users, policy, due=True)
    paths = reports.commit_reports(t.raw("tasks"), t.report_log, sent, policy, True,
                                   _fresh(scratch_dir, "reports"))
    log = spark.read.parquet(paths["report_log"])
    n = spark.read.parquet(paths["messages"]).count()
    assert log.where(F.col("created_at") == F.lit(policy.as_of)).count() == n
    assert log.select("id").distinct().count() == log.count()
    remaining = spark.read.parquet(paths["tasks"])
    expected = jobs.purge_reported_tasks(spark, str(data_root() / "sf0.01"))
    assert remaining.count() == expected.count()


def test_outbox_is_written_by_action(spark, scratch_dir):
    box = jobs.action_outbox(spark, str(data_root() / "sf0.01"))
    path = outbox.write_outbox(box, _fresh(scratch_dir, "outbox"))
    back = spark.read.parquet(path)
    assert sorted(r["action"] for r in back.select("action").distinct().collect()) == [
        "create", "delete"]
    assert back.count() == box.count()


def test_report_bodies_hold_every_line(spark):
    lines = jobs.render_reports(spark, str(data_root() / "sf0.01"))
    sent = jobs.build_reports(spark, str(data_root() / "sf0.01"))
    per_project = {r["project_id"]: r["n"] for r in
                   lines.groupBy("project_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in sent.collect():
        assert r["body"].count(" | created ") == per_project[r["project_id"]]
        assert r["completed_count"] + r["failed_count"] == per_project[r["project_id"]]


def test_approximate_daily_volumes_within_five_percent(spark):
    d = str(data_root() / "sf0.1")
    est = {r["backup_day"]: r["volumes_estimate"]
           for r in jobs.approx_daily_backed_up_volumes(spark, d).collect()}
    exact = {r["d"]: r["n"] for r in
             Tables(spark, d).backups.where("backup_completed = 1 AND volume_id IS NOT NULL")
             .groupBy(F.to_date("created_at").alias("d"))
             .agg(F.count_distinct("volume_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_within_rank_tolerance(spark):
    d = str(data_root() / "sf0.1")
    got = {r["project_id"]: r for r in jobs.task_duration_quantiles(spark, d).collect()}
    outcomes = task_events.task_outcomes(task_events.dedupe_events(Tables(spark, d).task_events),
                                         POLICY.as_of)
    done = outcomes.where(F.col("outcome").isin("completed", "failed")).select(
        "project_id", (F.unix_micros(F.col("settled_at").cast("timestamp"))
                       - F.unix_micros(F.col("start").cast("timestamp"))).alias("us"))
    by_project = {}
    for r in done.collect():
        by_project.setdefault(r["project_id"], []).append(r["us"] / 1e6)
    assert got.keys() == by_project.keys()
    for p, values in by_project.items():
        values.sort()
        assert got[p]["task_count"] == len(values)
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= got[p][col] <= hi


def _feed_parts(spark, n_files):
    """The feed cut into ``n_files`` parts in delivery order."""
    events = spark.read.schema(SCHEMAS["task_events"]).parquet(
        str(data_root() / "sf0.01" / "task_events.parquet"))
    cuts = events.select(F.percentile_approx(
        "ingested_at", [i / n_files for i in range(1, n_files)], 1000)).first()[0]
    bounds = [None] + list(cuts) + [None]
    parts = []
    for i in range(n_files):
        part = events
        if bounds[i] is not None:
            part = part.where(F.col("ingested_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("ingested_at") <= bounds[i + 1])
        parts.append(part.orderBy("ingested_at").coalesce(1))
    return parts, events


def _run_stages(spark, run, folder):
    runs.run_to_end(runs.start_dedupe(spark, run, folder, max_files_per_trigger=1))
    runs.run_to_end(runs.start_settling(spark, run, folder, max_files_per_trigger=1))
    runs.run_to_end(runs.start_windows(spark, run))


def _rows(df):
    return sorted(df.collect(), key=str)


def _check_against_batch_rules(spark, run, events):
    """The tables as the streams have written them, then what a catch-up makes of them."""
    exact = task_events.dedupe_events(events)
    for path, key in ((run.events, ["event_id"]), (run.outcomes, ["task_id"]),
                      (run.windows, ["project_id", "window_start"])):
        sent = spark.read.parquet(path)
        assert sent.count() == sent.select(*key).distinct().count()
    assert spark.read.parquet(run.events).count() == exact.count()
    assert _rows(runs.deduplicated_events(spark, run)) == _rows(exact.select(task_feed.EVENT_COLUMNS))
    runs.catch_up(spark, run, POLICY.as_of)
    want = task_events.task_outcomes(exact, POLICY.as_of)
    found = runs.outcomes(spark, run)
    assert _rows(found.select(want.columns)) == _rows(want)
    assert _rows(runs.windows(spark, run)) == _rows(task_events.settled_windows(want))
    return {r["task_id"]: r["outcome"] for r in found.collect()}


def test_streams_over_batches_survive_a_restart_and_a_replay(spark, scratch_dir):
    parts, events = _feed_parts(spark, 4)
    folder = _fresh(scratch_dir, "feed")
    run = runs.FeedRun(_fresh(scratch_dir, "run"))
    for half in (parts[:2], parts[2:]):
        for part in half:
            part.write.parquet(f"{folder}/{uuid.uuid4().hex}")
        _run_stages(spark, run, folder)
    _check_against_batch_rules(spark, run, events)
    sent = [_rows(spark.read.parquet(p)) for p in (run.outcomes, run.windows)]
    assert all(sent)
    for stage in ("dedupe", "settling", "windows"):  # as if the last batch had never been committed
        commits = sorted((Path(run.checkpoint(stage)) / "commits").glob("[0-9]*"),
                         key=lambda p: int(p.name))
        commits[-1].unlink()
        commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
    _run_stages(spark, run, folder)
    _check_against_batch_rules(spark, run, events)
    assert sent == [_rows(spark.read.parquet(p)) for p in (run.outcomes, run.windows)]


def test_late_misdated_and_differing_deliveries_settle_by_the_rules(spark, scratch_dir):
    t0 = datetime(2026, 12, 20, 10, 0)
    minute, later = timedelta(minutes=1), t0 + timedelta(days=6)
    # Made-up feed: task 1 completes and has an update six days later; task 2's error comes
    # hours late; task 3's clock runs a year fast; task 4's event has two differing deliveries,
    # the earlier of which arrives last.
    data = [
        (1, 1, None, "p", "planned", t0, t0),
        (2, 1, "bk1", "p", "\tAvailable\n", t0 + 2 * minute, t0 + 2 * minute),
        (3, 2, None, "p", "creating", t0 + minute, t0 + minute),
        (5, 3, None, "p", "planned", t0 + timedelta(days=365), t0 + minute),
        (6, 4, "bk4", "p", "available", t0, t0 + 9 * minute),
        (4, 2, None, "p", " ERROR", t0 + 3 * minute, t0 + timedelta(hours=4)),
        (6, 4, "bk4", "p", "error", t0, t0 + 8 * minute),
        (7, 1, "bk1", "p", "error", later, later),
    ]
    columns = ["event_id", "task_id", "backup_id", "project_id", "status", "ts", "ingested_at"]
    assert columns == task_feed.EVENT_COLUMNS
    events = spark.createDataFrame(data, SCHEMAS["task_events"])
    folder = _fresh(scratch_dir, "late")
    run = runs.FeedRun(_fresh(scratch_dir, "laterun"))
    for arrived in (data[:5], data[5:7], data[7:]):
        spark.createDataFrame(arrived, SCHEMAS["task_events"]).coalesce(1).write.parquet(
            f"{folder}/{uuid.uuid4().hex}")
        _run_stages(spark, run, folder)
    assert _check_against_batch_rules(spark, run, events) == {
        1: "completed", 2: "failed", 3: "waiting", 4: "failed"}
    # The stream has settled task 1 when its deadline passed, and not again six days later.
    assert [r["outcome"] for r in spark.read.parquet(run.outcomes).where("task_id = 1").collect()] == [
        "completed"]


@pytest.mark.parametrize("name", ["dedupe_task_events_stream", "track_tasks_stream",
                                  "report_windows_stream", "task_status_counts_stream",
                                  "plan_backups_stream"])
def test_streams_read_tables_stored_as_folders(spark, scratch_dir, name):
    source = data_root() / "sf0.001"
    folder = Path(_fresh(scratch_dir, "tables"))
    folder.mkdir()
    for path in source.glob("*.parquet"):
        if path.stem in ("task_events", "servers"):
            spark.read.parquet(str(path)).repartition(2).write.parquet(str(folder / path.name))
        else:
            (folder / path.name).symlink_to(path)
    both = [sorted(getattr(jobs, name)(spark, str(d)).collect(), key=str) for d in (source, folder)]
    assert both[0] and both[0] == both[1]


def test_planning_stream_plans_each_attachment_once(spark, scratch_dir):
    from snapwarden.streaming import planning

    t = Tables(spark, str(data_root() / "sf0.01"))
    folder, out, checkpoint = (_fresh(scratch_dir, n) for n in ("snapshots", "planned", "state"))

    def current():
        return {"projects": t.projects, "volumes": t.volumes, "backups": t.backups,
                "tasks": t.tasks}

    for delivery in range(2):  # the same snapshot twice, with a restart between
        t.servers.coalesce(1).write.parquet(f"{folder}/snapshot{delivery}")
        planning.start_planning(spark, folder, current, POLICY, out, checkpoint).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = backup_cycle.plan_backups(t.servers, t.projects, t.volumes, t.backups, t.tasks,
                                      POLICY).select(*backup_cycle.PLANNED_TASK_COLUMNS)
    planned = [sorted(rows.where("backup_status = 0").select(*batch.columns).collect(), key=str)
               for rows in (streamed, batch)]
    assert planned[0] and planned[0] == planned[1]
    assert streamed.agg(F.min("id")).first()[0] > t.tasks.agg(F.max("id")).first()[0]
    assert streamed.select("id").distinct().count() == streamed.count()


def test_lifecycle_commits_write_consistent_snapshots(spark, scratch_dir):
    from snapwarden.operators import history, lifecycle
    from snapwarden.plans import task_lifecycle

    d = str(data_root() / "odd")
    t = Tables(spark, d)
    raw, n_tasks = t.raw("tasks"), t.raw("tasks").count()

    dispatched = lifecycle.dispatch_tasks(t.tasks, t.projects, POLICY)
    out = task_lifecycle.commit_dispatch(raw, dispatched, _fresh(scratch_dir, "dispatch"))
    dropped = dispatched.where("outcome = 'dropped'").count()
    requested = dispatched.where("outcome = 'requested'").select("id")
    tasks = spark.read.parquet(out["tasks"])
    assert tasks.count() == n_tasks - dropped
    assert spark.read.parquet(out["create_requests"]).count() == requested.count()
    assert tasks.join(requested, "id", "left_semi").where("backup_status = 4").count() == \
        requested.count()

    stamped = tasks.join(requested, "id", "left_semi").where(F.col("updated_at") > POLICY.as_of)
    assert stamped.count() == requested.count()

    applied = lifecycle.apply_dispatch_results(t.tasks, t.api_log, POLICY)
    out = task_lifecycle.commit_dispatch_results(raw, applied, _fresh(scratch_dir, "applied"))
    tasks = spark.read.parquet(out["tasks"])
    assert tasks.count() == n_tasks
    accepted = applied.where("outcome = 'accepted'").select("id", "backup_id")
    assert tasks.join(accepted, ["id", "backup_id"], "left_semi").where(
        "backup_status = 1").count() == accepted.count()

    for source, settled in (
            ("reconcile", lifecycle.reconcile_tasks(t.tasks, t.projects, t.remote_backups,
                                                    t.api_log)),
            ("timeout", lifecycle.cancel_timed_out_tasks(
                t.tasks, t.projects, t.remote_backups, t.api_log, POLICY, jobs.CYCLE_START))):
        out = task_lifecycle.commit_settled(raw, t.backups, settled, source, POLICY,
                                            _fresh(scratch_dir, source))
        dropped = settled.where("outcome = 'dropped'").count()
        added = lifecycle.record_backups(settled, t.backups, POLICY).count()
        assert spark.read.parquet(out["tasks"]).count() == n_tasks - dropped
        catalog = spark.read.parquet(out["backups"])
        assert catalog.count() == t.backups.count() + added
        assert catalog.select("id").distinct().count() == catalog.count()
        assert (spark.read.parquet(out["delete_requests"]).count()
                == settled.where("delete_request").count())

    checked = history.validate_catalog(t.backups, POLICY.as_of)
    out = task_lifecycle.commit_validation(checked, _fresh(scratch_dir, "validation"))
    clean = spark.read.parquet(out["backups"]).count()
    quarantined = spark.read.parquet(out["quarantine"]).count()
    assert clean + quarantined == t.backups.count()
    assert quarantined == jobs.validate_catalog(spark, d).count()
