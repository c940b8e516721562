"""Retention: per-instance cutoffs from server metadata, expiry, deletion order, chain
protection and the action taken for each expired backup.

A cutoff is ``as_of`` minus a calendar duration: a server's valid override under the
retention key, else the policy default. An override wins whether shorter or longer.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwarden.functions.durations import (PART_NAMES, duration_cutoff, duration_parts,
                                            subtract_duration)
from snapwarden.functions.times import ntz
from snapwarden.operators.common import (floor_seconds_between, group_sequence, latest_by,
                                         left_join_nonnull, with_membership)
from snapwarden.operators.history import is_full, number_chains
from snapwarden.policy import Policy

# Remote statuses in which a backup may be deleted besides those contained in the word
# ``available``.
DELETABLE_ERROR_STATUSES = ("error", "error_restoring")
# Remote error text meaning that later incrementals still need the backup.
HAS_DEPENDENTS = "Incremental backups exist for this backup"


def parse_retention_policies(servers: DataFrame, retention_key: str = "retention") -> DataFrame:
    """Per server carrying the retention key: the lower-cased value, its validity and its
    seven parts (null when invalid, which then falls back to the default)."""
    lowered = F.lower(F.try_element_at("metadata", F.lit(retention_key)))
    rows = (servers.where(F.map_contains_key("metadata", F.lit(retention_key)))
            .select("instance_id", lowered.alias("lowered_value")))
    parts = duration_parts(F.col("lowered_value"))
    return rows.select("instance_id", "lowered_value", parts["valid"].alias("valid"),
                       *[parts[p].alias(p) for p in PART_NAMES])


def retention_cutoffs(policies: DataFrame, as_of: datetime) -> DataFrame:
    """Per valid override: ``as_of`` minus its duration (null if before 0001-01-01)."""
    parts = {p: F.col(p) for p in PART_NAMES}
    return (policies.where("valid")
            .select("instance_id",
                    subtract_duration(ntz(as_of), parts)
                    .alias("cutoff")))


def instance_cutoffs(servers: DataFrame, policy: Policy) -> DataFrame:
    """``instance_id, cutoff`` for every server with a valid override."""
    if policy.retention_key is None:
        return servers.select("instance_id", F.lit(None).cast("timestamp_ntz").alias("cutoff")
                              ).where(F.lit(False))
    return retention_cutoffs(parse_retention_policies(servers, policy.retention_key),
                             policy.as_of)


def attach_retention(backups: DataFrame, servers: DataFrame, policy: Policy) -> DataFrame:
    """Every catalog row with its ``cutoff`` and its ``source`` (override or default).

    The override table is joined on ``instance_id``; rows without an instance skip the
    shuffle and take the default.
    """
    overrides = instance_cutoffs(servers, policy).select(
        "instance_id", F.col("cutoff").alias("_override"), F.lit(True).alias("_has_override"))
    default = duration_cutoff(policy.as_of, policy.retention)
    joined = left_join_nonnull(backups, overrides, "instance_id")
    has = F.coalesce(F.col("_has_override"), F.lit(False))
    return (joined
            .withColumn("cutoff", F.when(has, F.col("_override")).otherwise(default))
            .withColumn("source", F.when(has, F.lit("override")).otherwise(F.lit("default")))
            .drop("_override", "_has_override"))


def expired_backups(backups: DataFrame, servers: DataFrame, policy: Policy) -> DataFrame:
    """Catalog rows created strictly before their cutoff; failed rows included."""
    return attach_retention(backups, servers, policy).where(
        F.col("created_at") < F.col("cutoff"))


def deletion_order(expired: DataFrame) -> DataFrame:
    """Adds ``delete_rank``: 1 for the newest expired backup of each instance (null is one
    group), by ``created_at`` descending, ties by ``id`` ascending."""
    ranked = group_sequence(expired, ["instance_id"], [F.col("created_at").desc(), F.col("id")],
                            split=True)
    return ranked.withColumnRenamed("seq", "delete_rank")


def protect_chains(backups: DataFrame, servers: DataFrame, policy: Policy) -> DataFrame:
    """Expired completed backups, with ``held`` true when a later row of the same volume and
    chain survives: deleting them would orphan that incremental."""
    return held_backups(attach_retention(backups, servers, policy))


def held_backups(dated: DataFrame) -> DataFrame:
    """:func:`protect_chains` over catalog rows that already carry their ``cutoff``."""
    flagged = flag_held(dated.where(F.col("backup_completed") == 1))
    return (flagged.where(F.col("created_at") < F.col("cutoff"))
            .select("id", "volume_id", "chain", "held"))


def flag_held(dated: DataFrame) -> DataFrame:
    """``dated`` (catalog rows with their ``cutoff``) plus ``chain`` and ``held``.

    ``chain`` is the running count of the volume's completed fulls. An expired completed row
    is held while a later completed row of its chain survives. Failed rows never hold a chain
    and are never held.
    """
    completed = F.coalesce(F.col("backup_completed") == 1, F.lit(False))
    expired = F.coalesce(F.col("created_at") < F.col("cutoff"), F.lit(False))
    return number_chains(dated, completed & is_full(), completed & ~expired).select(
        *dated.columns, "chain", (completed & expired & F.col("outlived")).alias("held"))


def retention_actions(expired: DataFrame, projects: DataFrame,
                      remote_backups: DataFrame) -> DataFrame:
    """Adds ``action`` per expired backup; first match wins.

    ``skip``: the project is not listed (kept for a later retry). ``drop_row``: the
    storage side does not list the backup, so only the catalog row goes. ``delete``:
    request deletion; the row stays until the backup is gone.
    """
    flagged = with_membership(expired, projects, "project_id", "_known_project")
    flagged = with_membership(flagged, remote_backups, "backup_id", "_listed")
    action = (F.when(~F.col("_known_project"), "skip")
              .when(~F.col("_listed"), "drop_row")
              .otherwise("delete"))
    return flagged.withColumn("action", action).drop("_known_project", "_listed")


def soft_retention_actions(expired: DataFrame, remote_backups: DataFrame) -> DataFrame:
    """Adds ``remote_status`` and ``action``: delete only backups in a deletable state.

    Not listed: ``drop_row``. Status ``error``, ``error_restoring``, or contained in the
    word ``available``: ``delete``. Anything else (busy): ``skip``. Projects are not
    checked.
    """
    statuses = (remote_backups.where(F.col("backup_id").isNotNull())
                .groupBy("backup_id").agg(F.max("status").alias("remote_status"),
                                          F.lit(True).alias("_listed")))
    joined = left_join_nonnull(expired, statuses, "backup_id")
    s = F.col("remote_status")
    deletable = s.isin(*DELETABLE_ERROR_STATUSES) | F.lit("available").contains(s)
    action = (F.when(F.col("_listed").isNull(), "drop_row")
              .when(F.coalesce(deletable, F.lit(False)), "delete")
              .otherwise("skip"))
    return joined.withColumn("action", action).drop("_listed")


def stuck_deletions(decided: DataFrame, remote_backups: DataFrame, api_log: DataFrame
                    ) -> DataFrame:
    """Expired backups to ``delete`` (see :func:`retention_actions`) whose deletion was
    requested before, though they are still listed.

    ``cause`` tells from the latest delete call why: ``accepted`` without effect so far,
    refused because of ``dependents``, or another ``error``. Repeated log rows count once.
    """
    calls = (api_log.where((F.col("kind") == "delete") & F.col("backup_id").isNotNull())
             .dropDuplicates().groupBy("backup_id")
             .agg(F.count(F.lit(1)).alias("delete_calls"), F.count("error").alias("refused_calls"),
                  latest_by(["error"], ["called_at", "call_id"]).alias("_last")))
    sizes = (remote_backups.where(F.col("backup_id").isNotNull())
             .groupBy("backup_id").agg(F.max("size_gb").alias("size_gb")))
    error = F.col("_last.error")
    cause = (F.when(error.isNull(), "accepted")
             .when(error.contains(HAS_DEPENDENTS), "dependents").otherwise("error"))
    return (decided.where(F.col("action") == "delete").join(calls, "backup_id")
            .join(sizes, "backup_id", "left")
            .select("id", "backup_id", "project_id",
                    floor_seconds_between("created_at", "cutoff").alias("overdue_seconds"),
                    "size_gb", "delete_calls", "refused_calls", cause.alias("cause")))


def retention_forecast(spark: SparkSession, backups: DataFrame, servers: DataFrame,
                       policy: Policy, start: date, days: int = 14) -> DataFrame:
    """How many catalog backups newly expire on each of ``days`` days from ``start``, each
    day judged at its midnight with today's overrides and default re-applied.

    Expiry only moves forward as the day advances, so each backup has one first day of
    expiry. That day is found per row from the instance's ``days + 1`` cutoffs (the day
    before ``start`` included), giving one pass over the catalog and a tiny aggregate.
    """
    day0 = datetime.combine(start - timedelta(days=1), datetime.min.time())
    days_array = F.sequence(ntz(day0),
                            ntz(day0 + timedelta(days=days)),
                            F.expr("INTERVAL 1 DAY"))
    parts = ({p: F.col(p) for p in PART_NAMES} if policy.retention_key else None)
    if parts is not None:
        overrides = (parse_retention_policies(servers, policy.retention_key)
                     .where("valid")
                     .select("instance_id",
                             F.transform(days_array, lambda d: subtract_duration(d, parts))
                             .alias("_cutoffs"), F.lit(True).alias("_has_override")))
        joined = left_join_nonnull(backups.select("id", "instance_id", "created_at"), overrides,
                                   "instance_id")
    else:
        joined = backups.select("instance_id", "created_at",
                                F.lit(None).cast("array<timestamp_ntz>").alias("_cutoffs"),
                                F.lit(None).cast("boolean").alias("_has_override"))
    # The default's cutoffs are the same for every row: worked out once, then plain values.
    defaults = spark.range(1).select(
        F.transform(days_array, lambda d: duration_cutoff(d, policy.retention))).first()[0]
    default = F.array(*[F.lit(None).cast("timestamp_ntz") if c is None else ntz(c) for c in defaults])
    cutoffs = F.when(F.col("_has_override").isNotNull(), F.col("_cutoffs")).otherwise(default)
    # Number of judged days (day before start included) on which the row is not yet expired.
    alive_days = F.size(F.filter(cutoffs, lambda c: ~F.coalesce(F.col("created_at") < c,
                                                                F.lit(False))))
    first = joined.select(alive_days.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    # Day 0 is the day before ``start``: rows already expired then count from day 1 on.
    calendar = spark.range(0, days + 1).select(
        F.col("id").cast("int").alias("k"),
        F.date_add(F.lit(start), (F.col("id") - 1).cast("int")).alias("forecast_day"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = calendar.join(first, "k", "left").fillna(0, ["n"])
    return (per_day.withColumn("_cum", F.sum("n").over(w))
            .where(F.col("k") >= 1)
            .select("forecast_day", F.col("n").cast("long").alias("newly_expiring"),
                    F.col("_cum").cast("long").alias("already_expired")))
