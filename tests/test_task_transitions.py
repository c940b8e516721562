"""Every transition of the task queue and the decisions around it: one made-up input row and
its expected result each, worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from snapwarden.operators import access, lifecycle, reporting, retention
from snapwarden.policy import COMPLETED, FAILED, INIT, PLANNED, WIP
from tests.test_rules import AS_OF, POLICY, backup, rows

EPOCH = "1798761600"  # AS_OF


def task(i, status, bid=None, project="p1", volume="v1", inc=False):
    return {"id": i, "backup_status": status, "backup_id": bid, "project_id": project,
            "volume_id": volume, "instance_id": "s1", "instance_name": "web",
            "volume_name": "disk", "incremental": inc, "created_at": AS_OF}


def call(i, kind, task_id=None, bid=None, error=None):
    return {"call_id": i, "kind": kind, "task_id": task_id, "backup_id": bid, "error": error,
            "called_at": AS_OF + timedelta(seconds=i)}


def by_id(df, *columns):
    return {r["id"]: tuple(r[c] for c in columns) for r in df.collect()}


def projects(spark):
    return rows(spark, "projects", [{"project_id": "p1", "project_name": "one"}])


def test_dispatch(spark):
    tasks = rows(spark, "tasks", [
        task(1, PLANNED, inc=True), task(2, PLANNED, bid="b2"), task(3, PLANNED, project="gone"),
        task(4, PLANNED, project=None), task(5, WIP)])
    out = lifecycle.dispatch_tasks(tasks, projects(spark), POLICY)
    assert by_id(out, "outcome", "backup_status", "backup_name", "incremental") == {
        1: ("requested", INIT, f"web_disk_{EPOCH}", True),
        2: ("dropped", None, None, False),
        3: ("dropped", None, None, False),
        4: ("dropped", None, None, False)}


def test_create_responses(spark):
    tasks = rows(spark, "tasks", [task(i, INIT, inc=True) for i in range(1, 6)] + [task(6, WIP)])
    log = rows(spark, "api_log", [
        call(1, "create", 2, "b2"),
        call(2, "create", 3, error="No backups available to do an incremental backup."),
        call(3, "create", 4, error="x" * 70),
        call(4, "create", 5, error="busy"), call(5, "create", 5, "b5"),  # the later one counts
        call(6, "create", 6, "b6")])
    out = lifecycle.apply_dispatch_results(tasks, log, POLICY)
    failed = f"Backup (name: web_disk_{EPOCH}) creation for the volume v1 failled. " + "x" * 64
    assert by_id(out, "outcome", "backup_status", "backup_id", "incremental", "reason") == {
        1: ("waiting", INIT, None, True, None),
        2: ("accepted", WIP, "b2", True, None),
        3: ("retry_full", PLANNED, None, False, None),
        4: ("failed", FAILED, None, True, failed),
        5: ("accepted", WIP, "b5", True, None)}


def running(spark):
    """WIP tasks with every kind of observed fact."""
    tasks = rows(spark, "tasks", [
        task(1, WIP), task(2, WIP, "b2", project="gone"), task(3, WIP, "unlisted"),
        task(4, WIP, "b4"), task(5, WIP, "b5"), task(6, WIP, "b6"), task(7, WIP, "b7"),
        task(8, COMPLETED, "b7")])
    listing = rows(spark, "remote_backups", [
        {"backup_id": b, "status": s} for b, s in [
            ("b2", "available"), ("b4", "error"), ("b5", "error"), ("b6", "creating"),
            ("b7", "available"), ("b7", "available")]])
    log = rows(spark, "api_log", [call(1, "delete", bid="b5", error="locked"),
                                  call(2, "delete", bid="b4")])
    return tasks, projects(spark), listing, log


def test_reconcile(spark):
    out = lifecycle.reconcile_tasks(*running(spark))
    error = "The status of backup for the volume v1 is error."
    assert by_id(out, "outcome", "backup_status", "reason", "delete_request",
                 "catalog_completed") == {
        1: ("prefailed", FAILED, "The backup creation for the volume v1 was prefailed.",
            False, None),
        2: ("dropped", None, None, False, None),
        3: ("dropped", None, None, False, None),
        4: ("failed", FAILED, error, True, 0),
        5: ("failed", FAILED, error, True, None),
        6: ("waiting", WIP, None, False, None),
        7: ("completed", COMPLETED, None, False, 1)}


def test_timeout(spark):
    out = lifecycle.cancel_timed_out_tasks(*running(spark), POLICY, AS_OF - timedelta(hours=1))
    assert by_id(out, "outcome", "backup_status", "reason", "delete_request",
                 "catalog_completed") == {
        1: ("dropped", None, None, False, None),
        2: ("dropped", None, None, False, None),
        3: ("dropped", None, None, False, None),
        4: ("timed_out", FAILED, "Cancel backup b4 because of timeout.", True, 0),
        5: ("cancel_failed", FAILED,
            "Backup b5 deletion failed. Need delete manually: locked", False, None),
        6: ("timed_out", FAILED, "Cancel backup b6 because of timeout.", True, 0),
        7: ("timed_out", FAILED, "Cancel backup b7 because of timeout.", True, 0)}


def test_deletes_of_running_backups(spark):
    def found(start):
        out = lifecycle.deletes_of_running_backups(*running(spark), POLICY, start)
        return sorted((r["source"], r["id"]) for r in out.collect())

    reconcile = [("reconcile", 4), ("reconcile", 5)]
    assert found(AS_OF) == reconcile
    assert found(AS_OF - timedelta(hours=1)) == reconcile + [
        ("timeout", 4), ("timeout", 6), ("timeout", 7)]


def test_catalog_rows_of_settled_tasks(spark):
    tasks = rows(spark, "tasks", [
        task(1, WIP, "ok", inc=None), task(2, WIP, "bad"), task(3, WIP, "known"),
        task(5, WIP, "twice", volume="late"), task(4, WIP, "twice", volume="early")])
    listing = rows(spark, "remote_backups", [
        {"backup_id": b, "status": s} for b, s in [
            ("ok", "available"), ("bad", "error"), ("known", "available"),
            ("twice", "available")]])
    settled = lifecycle.reconcile_tasks(tasks, projects(spark), listing, rows(spark, "api_log", []))
    out = lifecycle.record_backups(settled, rows(spark, "backups", [backup(1, bid="known")]), POLICY)
    assert {r["backup_id"]: (r["volume_id"], r["backup_completed"], r["incremental"],
                             r["created_at"]) for r in out.collect()} == {
        "ok": ("v1", 1, False, AS_OF),
        "bad": ("v1", 0, False, datetime(2017, 1, 3)),
        "twice": ("early", 1, False, AS_OF)}


def test_retention_actions(spark):
    expired = rows(spark, "backups", [
        backup(1), backup(2, project="gone"), backup(3, project=None), backup(4)])
    listing = rows(spark, "remote_backups", [{"backup_id": f"b{i}", "status": "available"}
                                             for i in (1, 2, 3)])
    out = retention.retention_actions(expired, projects(spark), listing)
    assert by_id(out, "action") == {1: ("delete",), 2: ("skip",), 3: ("skip",), 4: ("drop_row",)}


def test_deletion_order(spark):
    old = AS_OF - timedelta(days=40)
    expired = rows(spark, "backups", [
        backup(1, at=old), backup(2, at=old + timedelta(days=1)), backup(3, at=old),
        backup(4, at=old, instance=None), backup(5, at=old + timedelta(days=1), instance=None)])
    assert by_id(retention.deletion_order(expired), "delete_rank") == {
        2: (1,), 1: (2,), 3: (3,), 5: (1,), 4: (2,)}


def test_deletion_checks(spark):
    checks = rows(spark, "api_log", [
        call(1, "delete_check", bid="b1"), call(1, "delete_check", bid="b1"),
        call(2, "delete_check", bid="other"), call(3, "delete_check")])
    out = access.deletion_guard(checks, rows(spark, "backups", [backup(1)]))
    assert sorted((r["call_id"], r["decision"]) for r in out.collect()) == [
        (1, "deny"), (2, "allow"), (3, "invalid")]


def test_member_emails_keep_repeats_and_read_both_shapes_of_users(spark):
    members = rows(spark, "role_assignments", [
        {"project_id": "p1", "user_ref": "u1", "role_name": "member"},
        {"project_id": "p1", "user_ref": '{"id": "u1"}', "role_name": "admin"},
        {"project_id": "p1", "user_ref": "u2", "role_name": "member"},
        {"project_id": "p1", "user_ref": "nobody", "role_name": "member"},
        {"project_id": "p1", "group_id": "g1", "role_name": "member"},
        {"project_id": "p2", "user_ref": "u3", "role_name": "member"}])
    users = rows(spark, "users", [
        {"user_id": "u1", "email": "One@example.org"}, {"user_id": "u2", "email": "a@example.org"},
        {"user_id": "u3", "email": ""}])
    out = reporting.project_member_emails(members, users).collect()
    assert [(r["project_id"], r["emails"], r["email_count"]) for r in out] == [
        ("p1", ["One@example.org", "One@example.org", "a@example.org"], 3)]
