"""One cycle over an evolving queue with every expected row worked out by hand; forecast cycles
against planning each day in turn; deletions that had no effect."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapwarden import jobs
from snapwarden.operators import lifecycle, retention
from snapwarden.plans import backup_cycle, load_forecast, whole_cycle
from snapwarden.policy import COMPLETED, FAILED, INIT, NO_BASE_FOR_INCREMENTAL, PLANNED, WIP
from snapwarden.sources.schemas import SCHEMAS
from snapwarden.sources.tables import Tables
from tests.conftest import data_root

NOW = jobs.STANDARD_POLICY.as_of
BEFORE = NOW - timedelta(hours=2)


def _task(task_id, status, volume, backup="NULL", project="p"):
    return (task_id, backup, project, volume, "s", status, volume, "server", True, None, BEFORE,
            BEFORE)


# Made-up tables of one small cloud.
CLOUD = {
    "projects": [("p", "Project", "d")],
    "servers": [("s", "p", "server", {"backup": "true"},
                 [("v1", None), ("v2", None), ("v5", None)], BEFORE)],
    "volumes": [("v1", "p", "in-use", 1, BEFORE), ("v2", "p", "error", 1, BEFORE),
                ("v5", "p", "available", 1, BEFORE)],
    "backups": [(7, "b0", "p", "v0", "s", 1, False, BEFORE, BEFORE)],
    "tasks": [
        _task(1, PLANNED, "v11"),
        _task(2, PLANNED, "v12", project="gone"),
        _task(3, INIT, "v13"),
        _task(4, INIT, "v14"),
        _task(5, WIP, "v5", "b5"),
        _task(6, WIP, "v16", "b6"),
        _task(7, WIP, "v17", "b7"),
        _task(8, INIT, "v18"),
        _task(9, COMPLETED, "v19", "b9", project="gone"),
    ],
    "remote_backups": [("b3", "v13", "available", True, 1, BEFORE),
                       ("b5", "v5", "creating", True, 1, BEFORE),
                       ("b7", "v17", "error", True, 1, BEFORE)],
    # Task 1 is dispatched in this cycle: a response under its id is not its own.
    "api_log": [(1, "create", 1, "b1", None, BEFORE), (2, "create", 3, "b3", None, BEFORE),
                (3, "create", 4, None, NO_BASE_FOR_INCREMENTAL, BEFORE)],
    "report_log": [], "quota_sets": [], "role_assignments": [], "users": [],
}


@pytest.fixture(scope="module")
def cycle(spark, scratch_dir):
    folder = f"{scratch_dir}/cloud-{uuid.uuid4().hex}"
    for name, rows in CLOUD.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    tables = Tables(spark, folder)
    return tables, whole_cycle.run_backup_cycle(tables, jobs.REPORT_POLICY, f"{folder}/cycle")


def test_each_task_meets_its_fate(cycle):
    tables, written = cycle
    fates = whole_cycle.task_fates(tables.raw("tasks"), written)
    assert {(r.task_id, r.volume_id, r.start_status, r.end_status, r.backup_id, r.fate)
            for r in fates.collect()} == {
        (1, "v11", PLANNED, INIT, None, "kept"),
        (2, "v12", PLANNED, None, None, "dropped"),
        (3, "v13", INIT, COMPLETED, "b3", "reported"),
        (4, "v14", INIT, PLANNED, None, "kept"),
        (5, "v5", WIP, WIP, "b5", "kept"),
        (6, "v16", WIP, None, "b6", "dropped"),
        (7, "v17", WIP, FAILED, "b7", "reported"),
        (8, "v18", INIT, INIT, None, "kept"),
        (9, "v19", COMPLETED, COMPLETED, "b9", "kept"),
        (None, "v1", None, INIT, None, "kept"),
        (None, "v2", None, FAILED, None, "reported"),
    }


def test_the_next_cycle_finds_its_tables(spark, cycle):
    _, written = cycle
    tasks = spark.read.parquet(written["tasks"])
    assert {r.volume_id: r.updated_at for r in tasks.collect()} == {
        "v11": NOW, "v14": NOW, "v1": NOW, "v5": BEFORE, "v18": BEFORE, "v19": BEFORE}
    stale = lifecycle.stale_tasks(tasks.replace("NULL", None, ["backup_id"]), jobs.STANDARD_POLICY)
    assert [r.id for r in stale.collect()] == [8]
    catalog = spark.read.parquet(written["backups"])
    assert {(r.backup_id, r.backup_completed) for r in catalog.where("id > 7").collect()} == {
        ("b3", 1), ("b7", 0)}
    outbox = spark.read.parquet(written["outbox"])
    assert {(r.action, r.volume_id, r.backup_id) for r in outbox.collect()} == {
        ("create", "v11", None), ("create", "v1", None), ("delete", "v17", "b7")}
    assert [r.project_id for r in spark.read.parquet(written["messages"]).collect()] == ["p"]
    assert [r.created_at for r in spark.read.parquet(written["report_log"]).collect()] == [NOW]


@pytest.mark.parametrize("depth", [0, 2])
def test_forecast_equals_planning_day_by_day(spark, depth):
    t = Tables(spark, str(data_root() / "odd"))
    policy, start, days = jobs.STANDARD_POLICY.replace(full_backup_depth=depth), date(2026, 12, 31), 4
    catalog, next_id = t.backups, t.backups.agg(F.max("id")).first()[0] + 1
    sizes = {r.volume_id: r.size_gb or 0 for r in t.volumes.collect()}
    want = []
    for n in range(days):
        at = datetime.combine(start, datetime.min.time()) + timedelta(days=n)
        planned = backup_cycle.plan_backups(
            t.servers, t.projects, t.volumes, catalog, t.tasks.limit(0),
            policy.replace(as_of=at)).where(F.col("backup_status") == PLANNED).collect()
        fulls = [r for r in planned if not r.incremental]
        want.append((at.date(), len(fulls), len(planned) - len(fulls),
                     sum(sizes[r.volume_id] for r in fulls)))
        done = [(next_id + i, None, r.project_id, r.volume_id, r.instance_id, 1, r.incremental,
                 at, at) for i, r in enumerate(planned)]
        next_id += len(done)
        catalog = catalog.unionByName(spark.createDataFrame(done, SCHEMAS["backups"]))
    got = load_forecast.forecast_backup_load(spark, t.servers, t.projects, t.volumes, t.backups,
                                             policy, start, days)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert sum(r[1] for r in want) > 0


def test_stuck_deletions(spark):
    hour = timedelta(hours=1)
    decided = spark.createDataFrame(
        [(1, "a", "p", BEFORE, BEFORE + hour, "delete"), (2, "b", "p", BEFORE, NOW, "delete"),
         (3, "c", "p", BEFORE, NOW, "delete"), (4, "never asked", "p", BEFORE, NOW, "delete"),
         (5, "a", "p", BEFORE, NOW, "skip"), (6, None, "p", BEFORE, NOW, "delete")],
        "id long, backup_id string, project_id string, created_at timestamp_ntz, "
        "cutoff timestamp_ntz, action string")
    listed = spark.createDataFrame([(b, None, "available", None, 5, BEFORE) for b in "aabc"],
                                   SCHEMAS["remote_backups"])
    refused = f"409: {retention.HAS_DEPENDENTS}."
    calls = spark.createDataFrame(
        [(1, "delete", None, "a", refused, BEFORE), (2, "delete", None, "a", None, BEFORE),
         (2, "delete", None, "a", None, BEFORE), (3, "delete", None, "b", refused, BEFORE),
         (4, "delete", None, "c", "timeout", BEFORE), (5, "guard", None, "c", None, NOW),
         (6, "delete", None, None, None, NOW)], SCHEMAS["api_log"])
    got = retention.stuck_deletions(decided, listed, calls).collect()
    assert {tuple(r) for r in got} == {
        (1, "a", "p", 3600, 5, 2, 1, "accepted"), (2, "b", "p", 7200, 5, 1, 1, "dependents"),
        (3, "c", "p", 7200, 5, 1, 1, "error")}
