"""Declared schemas of every input table. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ATTACHMENT = T.StructType([T.StructField("id", _S), T.StructField("name", _S)])

SCHEMAS: dict[str, T.StructType] = {
    # The service's own tables.
    "backups": _schema(
        ("id", _L), ("backup_id", _S), ("project_id", _S), ("volume_id", _S),
        ("instance_id", _S), ("backup_completed", _I), ("incremental", _B),
        ("created_at", _TS), ("updated_at", _TS)),
    "tasks": _schema(
        ("id", _L), ("backup_id", _S), ("project_id", _S), ("volume_id", _S),
        ("instance_id", _S), ("backup_status", _I), ("volume_name", _S),
        ("instance_name", _S), ("incremental", _B), ("reason", _S),
        ("created_at", _TS), ("updated_at", _TS)),
    "report_log": _schema(
        ("id", _L), ("sender", _S), ("created_at", _TS), ("updated_at", _TS)),
    # Inventory snapshots exported from the cloud.
    "projects": _schema(("project_id", _S), ("project_name", _S), ("domain_id", _S)),
    "servers": _schema(
        ("instance_id", _S), ("project_id", _S), ("instance_name", _S),
        ("metadata", T.MapType(_S, _S)), ("attached_volumes", T.ArrayType(ATTACHMENT)),
        ("updated_at", _TS)),
    "volumes": _schema(
        ("volume_id", _S), ("project_id", _S), ("status", _S), ("size_gb", _I),
        ("updated_at", _TS)),
    "remote_backups": _schema(
        ("backup_id", _S), ("volume_id", _S), ("status", _S), ("is_incremental", _B),
        ("size_gb", _I), ("created_at", _TS)),
    "quota_sets": _schema(("project_id", _S), ("fetched_at", _TS), ("body", _S)),
    "users": _schema(("user_id", _S), ("user_name", _S), ("email", _S)),
    "role_assignments": _schema(
        ("project_id", _S), ("user_ref", _S), ("group_id", _S), ("role_name", _S)),
    # Calls made and received, and the task status feed.
    "api_log": _schema(
        ("call_id", _L), ("kind", _S), ("task_id", _L), ("backup_id", _S), ("error", _S),
        ("called_at", _TS)),
    "task_events": _schema(
        ("event_id", _L), ("task_id", _L), ("backup_id", _S), ("project_id", _S),
        ("status", _S), ("ts", _TS), ("ingested_at", _TS)),
}

# A quota document's resources, as read by ``from_json``; key order and white space in the
# text do not matter.
_QUOTA_RESOURCE = T.StructType([
    T.StructField("limit", _L), T.StructField("in_use", _L), T.StructField("reserved", _L)])
QUOTA_DOCUMENT = T.StructType([T.StructField("quota_set", T.StructType([
    T.StructField("backups", _QUOTA_RESOURCE),
    T.StructField("backup_gigabytes", _QUOTA_RESOURCE),
]))])
