"""Savings of a retention sweep and quota forecasts, worked out by hand on made-up rows."""

from datetime import datetime, timedelta

from snapwarden.operators import capacity

NOW = datetime(2027, 1, 1)


def test_retention_savings(spark):
    sweep = spark.createDataFrame([
        ("p", "b1", False, "delete"), ("p", "b1", True, "delete"),  # held on one of two rows
        ("p", "b2", False, "delete"), ("p", "b3", True, "skip"), ("gone", "b2", False, "delete"),
    ], "project_id string, backup_id string, held boolean, unprotected_action string")
    projects = spark.createDataFrame([("p",), ("q",)], "project_id string")
    listed = spark.createDataFrame([("b1", 5), ("b2", 7), ("b2", 7), ("b3", 9)],
                                   "backup_id string, size_gb int")
    rows = {tuple(r) for r in capacity.retention_savings(sweep, projects, listed).collect()}
    assert rows == {("p", 1, 7, 1, 5), ("q", 0, 0, 0, 0)}


def test_quota_exhaustion(spark):
    usage = spark.createDataFrame([
        ("grows", 100, 20, 10), ("full", 30, 30, 0), ("unlimited", -1, 5, 0),
        ("still", 50, 1, 0), ("unknown", 50, None, 0),
    ], "project_id string, quota_limit long, in_use long, reserved long")
    volumes = spark.createDataFrame([("v", "grows")], "volume_id string, project_id string")
    listed = spark.createDataFrame([
        ("b1", "v", 14, NOW - timedelta(days=14)), ("b2", "v", 14, NOW - timedelta(days=1)),
        ("b2", "v", 14, NOW - timedelta(days=1)), ("b3", "v", 99, NOW),
        ("b4", "missing", 99, NOW - timedelta(days=1)),
    ], "backup_id string, volume_id string, size_gb int, created_at timestamp_ntz")
    rows = {r.project_id: (r.used_gb, r.gb_per_day, r.days_left)
            for r in capacity.quota_exhaustion(usage, listed, volumes, NOW).collect()}
    assert rows == {"grows": (30, 2.0, 35.0), "full": (30, 0.0, 0.0), "unlimited": (5, 0.0, None),
                    "still": (1, 0.0, None), "unknown": (None, 0.0, None)}
