"""Hand-built cases for the rules and boundaries, on small tables the tests make."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapwarden.functions.durations import duration_cutoff, duration_parts, parse_duration
from snapwarden.functions.text import html_escape, short_backup_id
from snapwarden.operators import access, history, lifecycle, reporting, retention
from snapwarden.plans import backup_cycle
from snapwarden.policy import Policy
from snapwarden.sources.schemas import SCHEMAS

AS_OF = datetime(2027, 1, 1)
POLICY = Policy(as_of=AS_OF)


def rows(spark, table, data):
    """A table with the declared schema; unspecified columns are null."""
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in data], schema)


def backup(i, volume="v1", inc=False, done=1, at=None, instance="s1", project="p1", bid=None):
    return {"id": i, "backup_id": bid or f"b{i}", "project_id": project, "volume_id": volume,
            "instance_id": instance, "backup_completed": done, "incremental": inc,
            "created_at": at or AS_OF - timedelta(days=30 - i)}


# --- durations ------------------------------------------------------------------------

@pytest.mark.parametrize("text", ["2w3d", "1y2mon10d5h30min10s", "0s", "1w", "5min"])
def test_valid_durations(spark, text):
    parts = duration_parts(F.lit(text))
    assert spark.range(1).select(parts["valid"]).first()[0] is True
    assert parse_duration(text) is not None


@pytest.mark.parametrize("text", ["", "1m", "3d2w", "1.5h", "5min\n", "99999999999d", "7 d",
                                  "1W"])
def test_invalid_durations(spark, text):
    # Upper case is only valid after lower-casing, which the override reader does.
    parts = duration_parts(F.lit(text))
    assert spark.range(1).select(parts["valid"]).first()[0] is False


@pytest.mark.parametrize("start,text,expected", [
    (datetime(2024, 3, 31), "1mon", datetime(2024, 2, 29)),
    (datetime(2024, 2, 29), "1y1mon", datetime(2023, 1, 29)),
    (datetime(2024, 1, 31), "1y2mon10d5h30min10s", datetime(2022, 11, 19, 18, 29, 50)),
    (AS_OF, "1y2mon10d5h30min10s", datetime(2025, 10, 21, 18, 29, 50)),
    (AS_OF, "2w3d", datetime(2026, 12, 15)),
])
def test_calendar_subtraction(spark, start, text, expected):
    assert spark.range(1).select(duration_cutoff(start, text)).first()[0] == expected


def test_cutoff_before_year_one_is_null(spark):
    servers = rows(spark, "servers", [{"instance_id": "s1", "project_id": "p",
                                       "metadata": {"retention": "2147483647y"},
                                       "attached_volumes": []}])
    cut = retention.instance_cutoffs(servers, POLICY).first()
    assert cut["cutoff"] is None


# --- planning -------------------------------------------------------------------------

def test_backup_mode_follows_id_order_and_depth(spark):
    hist = rows(spark, "backups", [
        backup(1, "full-only"),
        backup(2, "f-i", False), backup(3, "f-i", True),
        backup(4, "f-i-i", False), backup(5, "f-i-i", True), backup(6, "f-i-i", True),
        backup(7, "null-mode", None),
        # id order differs from time order: the later id decides
        backup(9, "by-id", False, at=AS_OF - timedelta(days=1)),
        backup(8, "by-id", True, at=AS_OF - timedelta(days=2)),
        backup(10, "by-id", True, at=AS_OF - timedelta(days=3)),
    ])
    modes = {r["volume_id"]: r["incremental"]
             for r in history.choose_backup_mode(hist, 2).collect()}
    assert modes == {"full-only": True, "f-i": True, "f-i-i": False, "null-mode": True,
                     "by-id": True}
    assert all(not r["incremental"] for r in history.choose_backup_mode(hist, 0).collect())


def test_recent_backup_exactly_one_interval_old_does_not_block(spark):
    cands = spark.createDataFrame([("s1", 0, "v1"), ("s1", 1, "v2")],
                                  "instance_id string, att_index int, volume_id string")
    hist = rows(spark, "backups", [
        backup(1, "v1", at=AS_OF - timedelta(seconds=1800)),
        backup(2, "v2", at=AS_OF - timedelta(seconds=1799)),
    ])
    kept = backup_cycle.drop_recently_backed_up(cands, hist, POLICY)
    assert [r["volume_id"] for r in kept.collect()] == ["v1"]
    none_removed = backup_cycle.drop_recently_backed_up(
        cands, hist, POLICY.replace(min_interval_seconds=0))
    assert none_removed.count() == 2


# --- retention ------------------------------------------------------------------------

def test_backup_exactly_at_cutoff_is_kept(spark):
    cutoff = datetime(2026, 12, 15)
    hist = rows(spark, "backups", [backup(1, at=cutoff),
                                   backup(2, at=cutoff - timedelta(microseconds=1))])
    servers = rows(spark, "servers", [{"instance_id": "s1", "project_id": "p1", "metadata": {},
                                       "attached_volumes": []}])
    assert [r["id"] for r in retention.expired_backups(hist, servers, POLICY).collect()] == [2]


@pytest.mark.parametrize("modes,expired,held", [
    ([False, True, True], [True, True, False], {1: True, 2: True}),
    ([False, True, False], [True, True, False], {1: False, 2: False}),
])
def test_chain_protection(spark, modes, expired, held):
    cutoff = datetime(2026, 12, 15)
    data = [backup(i + 1, inc=m, at=cutoff - timedelta(days=1) if e else cutoff + timedelta(days=i))
            for i, (m, e) in enumerate(zip(modes, expired))]
    servers = rows(spark, "servers", [{"instance_id": "s1", "project_id": "p1", "metadata": {},
                                       "attached_volumes": []}])
    out = retention.protect_chains(rows(spark, "backups", data), servers, POLICY)
    assert {r["id"]: r["held"] for r in out.collect()} == held


def test_protected_sweep_never_orphans_an_incremental(spark):
    """Property: after deleting what the protected sweep deletes, every surviving completed
    incremental still has its chain's full."""
    import random
    rnd = random.Random(7)
    data, i = [], 0
    for v in range(30):
        for d in range(rnd.randint(1, 12)):
            i += 1
            data.append(backup(i, f"v{v}", inc=rnd.random() < 0.6, done=int(rnd.random() > 0.1),
                               at=AS_OF - timedelta(days=40 - 3 * d, hours=rnd.randint(0, 5))))
    hist = rows(spark, "backups", data)
    servers = rows(spark, "servers", [{"instance_id": "s1", "project_id": "p1",
                                       "metadata": {}, "attached_volumes": []}])
    expired = retention.expired_backups(hist, servers, POLICY)
    held = retention.protect_chains(hist, servers, POLICY)
    gone = {r["id"] for r in expired.join(held.where("held"), "id", "left_anti").collect()}
    chains = history.completed_chains(hist).collect()
    survivors = [r for r in chains if r["id"] not in gone]
    for r in survivors:
        if r["chain"] >= 1:
            members = [c for c in chains if c["volume_id"] == r["volume_id"]
                       and c["chain"] == r["chain"] and (c["created_at"], c["id"])
                       <= (r["created_at"], r["id"])]
            assert all(c["id"] not in gone for c in members)


def test_soft_retention_statuses(spark):
    expired = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)],
                                    "id long, backup_id string")
    remote = rows(spark, "remote_backups", [
        {"backup_id": "a", "status": "available"}, {"backup_id": "b", "status": "error_restoring"},
        {"backup_id": "c", "status": "deleting"}, {"backup_id": "c", "status": "deleting"}])
    actions = retention.soft_retention_actions(expired, remote).collect()
    got = {r["id"]: r["action"] for r in actions}
    assert got == {1: "delete", 2: "delete", 3: "skip", 4: "drop_row", 5: "drop_row"}


# --- task lifecycle -------------------------------------------------------------------

def test_timeout_exactly_elapsed_cancels(spark):
    start = AS_OF - timedelta(minutes=5)
    assert lifecycle.cycle_timed_out(POLICY, start)
    assert not lifecycle.cycle_timed_out(POLICY, start + timedelta(seconds=1))
    assert lifecycle.cycle_timed_out(POLICY.replace(cycle_timeout="bogus"), start)


def test_failure_detail_follows_first_marker(spark):
    tasks = rows(spark, "tasks", [
        {"id": 1, "backup_status": 3,
         "reason": "Backup (name: x) creation for the volume v failled. boom manually: no"},
        {"id": 2, "backup_status": 3,
         "reason": "Backup b deletion failed. Need delete manually: " + "e" * 80},
        {"id": 3, "backup_status": 3, "reason": None},
    ])
    got = {r["id"]: (r["reason_code"], r["detail"])
           for r in lifecycle.failure_reasons(tasks).collect()}
    assert got == {1: ("create_error", "boom manually: no"), 2: ("cancel_failed", "e" * 64),
                   3: ("unknown", None)}


# --- reports --------------------------------------------------------------------------

def test_report_due_boundaries(spark):
    empty = rows(spark, "report_log", [])
    assert reporting.is_report_due(empty, POLICY)
    exactly = rows(spark, "report_log", [{"id": 1, "created_at": AS_OF - timedelta(days=1)}])
    assert reporting.is_report_due(exactly, POLICY)
    recent = rows(spark, "report_log", [{"id": 1, "created_at": AS_OF - timedelta(hours=23)}])
    assert not reporting.is_report_due(recent, POLICY)


def test_quota_bands(spark):
    quotas = spark.createDataFrame(
        [("half", "backup_gigabytes", 1000, 500, 0), ("eighty", "backup_gigabytes", 1000, 800, 0),
         ("zero", "backup_gigabytes", 0, 5, 0), ("unlimited", "backup_gigabytes", -1, 50, 0),
         ("red", "backup_gigabytes", 10, 9, 1), ("missing", "backup_gigabytes", 10, None, 1)],
        "project_id string, resource string, quota_limit long, in_use long, reserved long")
    got = {r["project_id"]: r["band"] for r in reporting.quota_usage(quotas).collect()}
    assert got == {"half": "GREEN", "eighty": "YELLOW", "zero": None, "unlimited": "GREEN",
                   "red": "RED", "missing": None}


def test_report_html_is_escaped(spark):
    # Names and reasons below are made up for the test.
    got = spark.range(1).select(html_escape(F.lit("<b>\"x\" & 'y'</b>"))).first()[0]
    assert got == "&lt;b&gt;&quot;x&quot; &amp; &#x27;y&#x27;&lt;/b&gt;"


def test_recipient_routes(spark):
    reported = spark.createDataFrame([("p1", "Alpha"), ("p2", "Beta")],
                                     "project_id string, project_name string")
    emails = spark.createDataFrame([("p1", ["a@x.org", "a@x.org", "b@x.org"])],
                                   "project_id string, emails array<string>")

    def routes(policy):
        return {r["project_id"]: (r["route"], r["recipients"])
                for r in reporting.resolve_recipients(reported, emails, policy).collect()}

    assert routes(POLICY)["p1"] == ("log_only", None)
    with_sender = POLICY.replace(sender="reports@example.net")
    assert routes(with_sender.replace(receivers=("ops@example.net",)))["p2"] == (
        "list", "ops@example.net")
    assert routes(with_sender.replace(project_receiver_domain="example.net"))["p2"] == (
        "domain", "Beta@example.net")
    assert routes(with_sender) == {"p1": ("members", "a@x.org, a@x.org, b@x.org"),
                                   "p2": ("deferred", None)}


# --- table access ---------------------------------------------------------------------

def test_filter_rejects_unknown_fields_and_operators(spark):
    tasks = rows(spark, "tasks", [{"id": 1, "backup_status": 3}])
    with pytest.raises(ValueError):
        access.filter_condition("tasks", {"reason": "x"})
    with pytest.raises(ValueError):
        access.filter_condition("tasks", {"backup_status__like": 3})
    assert access.filter_rows(tasks, "tasks", {"backup_id": None}).count() == 1
    assert access.filter_rows(tasks, "tasks", {"backup_status__neq": 3}).count() == 0


def test_pages_concatenate_to_the_full_sort(spark):
    data = [{"id": i, "created_at": AS_OF - timedelta(minutes=i % 7)} for i in range(1, 58)]
    tasks = rows(spark, "tasks", data)
    first = access.sort_limit(tasks, 20)
    ordered = [r["id"] for r in first.orderBy("row_no").collect()]
    marker = first.where("row_no = 20").select("created_at", "id").first().asDict()
    while marker:
        page = access.page_after(tasks, marker, 20, len(ordered) + 1).orderBy("row_no").collect()
        ordered += [r["id"] for r in page]
        marker = ({"created_at": page[-1]["created_at"], "id": page[-1]["id"]}
                  if len(page) == 20 else None)
    expected = [r["id"] for r in tasks.orderBy("created_at", "id").collect()]
    assert ordered == expected


def test_short_id_of_example_uuid(spark):
    got = spark.createDataFrame([("12345678-9abc-4def-8123-456789abcdef",),
                                 ("12345678-9abc-1def-8123-456789abcdef",)], "u string")
    assert [r[0] for r in got.select(short_backup_id("u")).collect()] == ["3342xqjdivty", None]
