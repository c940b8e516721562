"""Audits of the catalog, snapshots and running backups, worked out by hand on made-up rows."""

from datetime import datetime, timedelta

import pytest

from snapwarden.operators import audits, task_events
from snapwarden.plans import retention_sweep
from snapwarden.policy import Policy

NOW = datetime(2027, 1, 1)
CATALOG = ("id long, backup_id string, project_id string, volume_id string, instance_id string, "
           "backup_completed int, incremental boolean, created_at timestamp_ntz, "
           "updated_at timestamp_ntz")
LISTING = "backup_id string, volume_id string, status string, size_gb int"


def _catalog(spark, *rows):
    return spark.createDataFrame(
        [(k, backup, project, "v", server, done, False, NOW - timedelta(days=40), None)
         for k, (backup, project, server, done) in enumerate(rows)], CATALOG)


def test_leaked_backups(spark):
    catalog = _catalog(spark, ("kept", "p", "s", 1), ("kept", None, "s", 1), ("lost", "gone", "s", 1),
                       ("null", None, "s", 1), (None, "gone", "s", 1))
    names = ["kept", "lost", "lost", "null", "by hand", "made", "logged", "refused", "open", "Made"]
    listed = spark.createDataFrame([(n, "v" if n != "made" else None, "error", 5) for n in names], LISTING)
    tasks = spark.createDataFrame([("made", 3), ("open", 3), ("open", 4), (None, 3), ("kept", 2)],
                                  "backup_id string, backup_status int")
    calls = spark.createDataFrame([("logged", "create", None), ("refused", "create", "quota"),
                                   ("by hand", "delete", None)], "backup_id string, kind string, error string")
    projects = spark.createDataFrame([("p",)], "project_id string")
    volumes = spark.createDataFrame([("v", "owner")], "volume_id string, project_id string")
    got = audits.leaked_backups(listed, catalog, projects, tasks, calls, volumes).collect()
    assert sorted(tuple(r) for r in got if r.project_id) == [
        ("logged", "forgotten", "owner", "error", 5), ("lost", "unknown_project", "owner", "error", 5),
        ("null", "unknown_project", "owner", "error", 5)]
    assert [tuple(r) for r in got if not r.project_id] == [("made", "forgotten", None, "error", 5)]


def test_a_sweep_needs_complete_snapshots(spark, scratch_dir):
    catalog = _catalog(spark, *[(f"b{k}", "p", f"s{k}", 1) for k in range(10)], ("failed", "p", "", 0),
                       (None, "p", None, 1), ("b0", "p", "s0", 1))
    servers = spark.createDataFrame([(f"s{k}", "p", {}) for k in range(1, 10)],
                                    "instance_id string, project_id string, metadata map<string,string>")
    listed = spark.createDataFrame([(f"b{k}", "v", "available", 1) for k in (2, 2, 3, 4, 5, 6, 7, 8, 9)], LISTING)
    got = {r.snapshot: tuple(r)[1:] for r in audits.snapshot_completeness(catalog, servers, listed).collect()}
    assert got == {"servers": (10, 1, 2, 0.1, True), "remote_backups": (10, 2, 3, 0.2, False)}
    empty = audits.snapshot_completeness(catalog.where("false"), servers, listed).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, 0.0, True)] * 2

    projects = spark.createDataFrame([("p",)], "project_id string")
    policy = Policy(as_of=NOW)
    with pytest.raises(retention_sweep.IncompleteSnapshot, match="remote_backups lacks 2 of 10"):
        retention_sweep.run_retention(catalog, servers, projects, listed, policy, f"{scratch_dir}/refused")
    more = listed.unionByName(listed.limit(1).selectExpr("'b1' backup_id", "volume_id", "status", "size_gb"))
    paths = retention_sweep.run_retention(catalog, servers, projects, more, policy, f"{scratch_dir}/swept")
    assert spark.read.parquet(paths["decisions"]).count() == 13


def test_concurrent_backups(spark):
    def at(minutes):
        return NOW + timedelta(minutes=minutes)

    # Task 1 and 2 overlap across an hour; 3 starts as 2 ends; 4 never starts; 5 still waits.
    events = spark.createDataFrame(
        [(1, "creating", at(-64)), (1, "creating", at(-63)), (2, "creating", at(-61.5)),
         (3, "creating", at(-58)), (4, "init", at(-58)), (5, "creating", at(-0.5)), (6, "creating", at(-20))],
        "task_id long, status string, ts timestamp_ntz")
    outcomes = spark.createDataFrame(
        [(1, at(-59)), (2, at(-58)), (3, at(-57)), (4, at(-53)), (5, None), (6, at(-20))],
        "task_id long, settled_at timestamp_ntz")
    got = {r.hour_start: (r.started_count, r.peak_running, round(r.mean_running * 60, 6))
           for r in task_events.concurrent_backups(events, outcomes, NOW).collect()}
    assert got == {at(-120): (2, 2, 5.5), at(-60): (2, 2, 4.5)}
