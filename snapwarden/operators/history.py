"""The backup catalog read as per-volume histories: backup modes, incremental chains,
restore points, gaps between backups, and the catalog's own consistency.

Per-volume orderings (chain numbers, steps, gaps, runs) go through
:func:`~snapwarden.operators.common.group_sequence` as windows, since a volume has only so
many backups. Per-volume results that need only the extreme row use
``max_by`` aggregates, which combine map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.functions.text import nonempty
from snapwarden.functions.times import ntz
from snapwarden.operators.common import (floor_seconds_between, group_sequence, latest_by,
                                         left_join_nonnull)

# Problems ``validate_catalog`` reports, in the order they are listed.
CATALOG_PROBLEMS = ("null_backup_id", "repeated_backup_id", "null_volume", "null_instance",
                    "null_project", "bad_completed", "future", "updated_before_created")


def is_full(col: str = "incremental"):
    """A catalog row is a full backup unless ``incremental`` is true (null reads as full)."""
    return ~F.coalesce(F.col(col), F.lit(False))


def choose_backup_mode(backups: DataFrame, depth: int = 2) -> DataFrame:
    """Per volume with history: is its next backup incremental?

    Incremental iff one of the volume's last ``depth`` catalog rows by ``id`` (not by time;
    failed rows count) is a full. Depth 0 makes every backup full. The row-number filter
    is planned as a window group limit, so each map task forwards at most ``depth`` rows
    per volume to the shuffle.
    """
    hist = backups.where(F.col("volume_id").isNotNull())
    if depth == 0:
        return hist.select("volume_id").distinct().withColumn("incremental", F.lit(False))
    w = Window.partitionBy("volume_id").orderBy(F.col("id").desc())
    recent = (hist.select("volume_id", "id", "incremental")
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= depth))
    return recent.groupBy("volume_id").agg(F.bool_or(is_full()).alias("incremental"))


def number_chains(backups: DataFrame, opens: Column, survives: Column | None = None) -> DataFrame:
    """``backups`` plus ``chain``: how many rows of the volume for which ``opens`` holds have come
    so far, itself included, in the order of ``created_at`` and ``id``. With ``survives``, also
    ``outlived``: does a later row of the same chain survive?

    Rows without a volume are one group, which may hold most of the table. They are dealt to tasks
    by the hour. A table with a row for each hour says how many chains earlier hours have opened,
    and whether an hour's last chain has a survivor in a later hour. It grows with the time that
    the catalog spans, not with its rows, so it is broadcast.
    """
    at = F.struct("created_at", "id")
    seconds = F.timestamp_diff("SECOND", ntz(datetime(1970, 1, 1)), F.col("created_at"))
    hour = F.coalesce(F.floor(seconds / F.lit(3600)), F.lit(-2**40))
    alive = F.lit(False) if survives is None else survives
    rows = (backups.withColumn("_hour", F.when(F.col("volume_id").isNull(), hour))
            .withColumn("_opens", opens).withColumn("_alive", alive))

    hours = rows.where(F.col("volume_id").isNull()).groupBy("volume_id", "_hour").agg(
        F.count_if("_opens").alias("_opened"), F.min(F.when(F.col("_opens"), at)).alias("first"),
        F.min(F.when(F.col("_alive"), at)).alias("alive"))
    in_order = Window.partitionBy("volume_id").orderBy("_hour")
    goes_on = F.col("alive").isNotNull() & (F.col("first").isNull() | (F.col("alive") < F.col("first")))
    entered = F.coalesce(F.sum("_opened").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_alive = F.max(F.when(goes_on, F.col("_hour"))).over(
        Window.partitionBy("volume_id", "_entered"))
    carried = (hours.withColumn("_entered", entered).withColumn("last_alive", last_alive)
               .withColumn("_carried", F.lead("last_alive").over(in_order) > F.col("_hour"))
               .select("_hour", "_opened", "_entered", "_carried"))

    group = ["volume_id", "_hour"]
    so_far = Window.partitionBy(*group).orderBy("created_at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumn("_inside", F.count_if("_opens").over(so_far))
    if survives is not None:
        latest = F.max(F.when(F.col("_alive"), at)).over(Window.partitionBy(*group, "_inside"))
        numbered = numbered.withColumn("_outlived", F.coalesce(latest > at, F.lit(False)))
    chain = (F.col("_inside") + F.coalesce("_entered", F.lit(0))).cast("int").alias("chain")
    later = F.coalesce(F.col("_carried") & (F.col("_inside") == F.col("_opened")), F.lit(False))
    outlived = [] if survives is None else [(F.col("_outlived") | later).alias("outlived")]
    kept = [c for c in backups.columns if c not in ("chain", "outlived")]
    return numbered.join(F.broadcast(carried), "_hour", "left").select(*kept, chain, *outlived)


def completed_chains(backups: DataFrame) -> DataFrame:
    """Completed catalog rows with their incremental chain.

    Per volume (null is one group), in ``created_at, id`` order, ``chain`` counts the full
    rows at or before each row, so rows before the first full are chain 0. Failed rows
    are not part of any chain.
    """
    done = backups.where(F.col("backup_completed") == 1).withColumn("is_full", is_full())
    return number_chains(done, F.col("is_full"))


def last_good_backup(backups: DataFrame, as_of) -> DataFrame:
    """Per volume, the latest completed backup (by ``created_at``, ties by larger ``id``):
    the restore point to use, and its age at ``as_of`` in whole seconds."""
    cols = ["id", "backup_id", "incremental", "created_at"]
    latest = (backups.where((F.col("backup_completed") == 1) & F.col("volume_id").isNotNull())
              .groupBy("volume_id")
              .agg(latest_by(cols, ["created_at", "id"]).alias("b")))
    return latest.select(
        "volume_id", *[F.col(f"b.{c}").alias(c) for c in cols],
        floor_seconds_between(F.col("b.created_at"),
                              ntz(as_of)).alias("age_seconds"))


def restore_chains(backups: DataFrame) -> DataFrame:
    """The backups needed to restore each volume's latest completed backup.

    Members are the rows of that backup's chain up to it, in chain order; ``complete`` is
    true when the chain starts at a full.
    """
    chains = completed_chains(backups.where(F.col("volume_id").isNotNull()))
    last = chains.groupBy("volume_id").agg(F.max("chain").alias("chain"))
    members = chains.join(last, ["volume_id", "chain"], "left_semi")
    stepped = group_sequence(members, ["volume_id"], [F.col("created_at"), F.col("id")])
    return stepped.select("volume_id", F.col("seq").alias("step"), "id", "backup_id",
                          (F.col("chain") >= 1).alias("complete"))


def orphan_incrementals(backups: DataFrame) -> DataFrame:
    """Completed incrementals with no completed full before them on their volume."""
    return (completed_chains(backups)
            .where((F.col("incremental") == F.lit(True)) & (F.col("chain") == 0))
            .select("id", "volume_id", "created_at"))


def rpo_gaps(backups: DataFrame, long_gap_seconds: int = 36 * 3600) -> DataFrame:
    """Per volume with two or more completed backups: the longest gap between consecutive
    ones in whole seconds, and how many gaps exceed ``long_gap_seconds``."""
    done = (backups.where((F.col("backup_completed") == 1) & F.col("volume_id").isNotNull())
            .select("volume_id", "id", "created_at"))
    paired = group_sequence(done, ["volume_id"], [F.col("created_at"), F.col("id")],
                            previous={"_prev": "created_at"})
    gap_micros = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("created_at"))
    return (paired.groupBy("volume_id")
            .agg(F.count(F.lit(1)).alias("backup_count"),
                 F.max(floor_seconds_between("_prev", "created_at")).alias("max_gap_seconds"),
                 F.count_if(gap_micros > F.lit(long_gap_seconds * 1000000))
                 .alias("long_gaps"))
            .where(F.col("backup_count") >= 2))


def chain_depth_audit(backups: DataFrame, depth: int = 2) -> DataFrame:
    """Volumes with a run of more than ``depth`` consecutive incrementals in ``id`` order.

    Each full (or null ``incremental``) row starts a new segment; a run's length is the
    number of incrementals in its segment.
    """
    inc = F.coalesce(F.col("incremental"), F.lit(False))
    rows = (backups.where(F.col("volume_id").isNotNull())
            .select("volume_id", "id", inc.alias("_inc")))
    segs = group_sequence(rows, ["volume_id"], [F.col("id")],
                          {"_seg": (~F.col("_inc")).cast("int")})
    runs = segs.groupBy("volume_id", "_seg").agg(F.count_if("_inc").alias("_run"))
    return (runs.groupBy("volume_id").agg(F.max("_run").cast("int").alias("longest_run"))
            .where(F.col("longest_run") > depth))


def validate_catalog(backups: DataFrame, as_of) -> DataFrame:
    """Every catalog row with its list of problems (empty when it passes).

    A backup id held by more than one row fails all of them. Repeats are found with an
    aggregate over non-empty ids only; rows without an id spread over the join.
    """
    bid = F.col("backup_id")
    repeated = (backups.where(nonempty(bid)).groupBy("backup_id")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("backup_id", F.lit(True).alias("_repeated")))
    keyed = backups.withColumn("_key", F.when(nonempty(bid), bid))
    flagged = left_join_nonnull(keyed, repeated.withColumnRenamed("backup_id", "_key"), "_key")
    as_of_col = ntz(as_of)
    checks = {
        "null_backup_id": ~nonempty(bid),
        "repeated_backup_id": F.coalesce(F.col("_repeated"), F.lit(False)),
        "null_volume": ~nonempty("volume_id"),
        "null_instance": ~nonempty("instance_id"),
        "null_project": ~nonempty("project_id"),
        "bad_completed": ~F.coalesce(F.col("backup_completed").isin(0, 1), F.lit(False)),
        "future": F.coalesce(F.col("created_at") > as_of_col, F.lit(False)),
        "updated_before_created": F.coalesce(F.col("updated_at") < F.col("created_at"),
                                             F.lit(False)),
    }
    problems = F.array_sort(F.filter(
        F.array(*[F.when(checks[code], F.lit(code)) for code in CATALOG_PROBLEMS]),
        lambda x: x.isNotNull()))
    return flagged.withColumn("problems", problems).drop("_key", "_repeated")


def catalog_remote_drift(backups: DataFrame, remote_backups: DataFrame) -> DataFrame:
    """Backup ids the catalog and the storage listing disagree on.

    ``missing_remote``: in the catalog, not listed; ``unmanaged``: listed, not in the
    catalog; ``status_mismatch``: a completed row listed as ``error`` or a failed row
    listed as ``available``. Repeated listing rows count once.
    """
    catalog = (backups.where(F.col("backup_id").isNotNull())
               .groupBy("backup_id")
               .agg(F.min_by("backup_completed", "id").alias("catalog_completed"),
                    F.lit(True).alias("_in_catalog")))
    listing = (remote_backups.where(F.col("backup_id").isNotNull())
               .groupBy("backup_id")
               .agg(F.max("status").alias("remote_status"), F.lit(True).alias("_listed")))
    both = catalog.join(listing, "backup_id", "full_outer")
    kind = (F.when(F.col("_listed").isNull(), "missing_remote")
            .when(F.col("_in_catalog").isNull(), "unmanaged")
            .when(((F.col("catalog_completed") == 1) & (F.col("remote_status") == "error"))
                  | ((F.col("catalog_completed") == 0)
                     & (F.col("remote_status") == "available")), "status_mismatch"))
    return (both.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("backup_id", "kind", "catalog_completed", "remote_status"))


def daily_backup_outcomes(backups: DataFrame) -> DataFrame:
    """Per project and day of ``created_at``: completed, failed, full and incremental rows."""
    inc = F.col("incremental") == F.lit(True)
    return (backups.groupBy("project_id", F.to_date("created_at").alias("backup_day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("backup_completed") == 1).alias("completed_count"),
                 F.count_if(F.col("backup_completed") == 0).alias("failed_count"),
                 F.count_if(~F.coalesce(inc, F.lit(False))).alias("full_count"),
                 F.count_if(F.coalesce(inc, F.lit(False))).alias("incremental_count")))


def approx_daily_backed_up_volumes(backups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct volumes with a completed backup per day (HyperLogLog++,
    relative standard deviation ``rsd``), for dashboards."""
    return (backups.where((F.col("backup_completed") == 1) & F.col("volume_id").isNotNull())
            .groupBy(F.to_date("created_at").alias("backup_day"))
            .agg(F.approx_count_distinct("volume_id", rsd).cast("double")
                 .alias("volumes_estimate")))


def scan_catalog(backups: DataFrame, tasks: DataFrame, report_log: DataFrame) -> DataFrame:
    """What was read from the service's three tables: rows, distinct ids, the span of
    ``created_at`` and, where there is one, how many rows lack a backup id (the stored
    ``NULL`` marker and the empty string read as null)."""
    def summary(df: DataFrame, name: str, has_backup_id: bool) -> DataFrame:
        missing = (F.count_if(F.col("backup_id").isNull() | F.col("backup_id").isin("NULL", ""))
                   if has_backup_id else F.lit(None).cast("long"))
        return df.agg(F.lit(name).alias("table_name"),
                      F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("id").alias("distinct_ids"),
                      F.min("created_at").alias("min_created_at"),
                      F.max("created_at").alias("max_created_at"),
                      missing.alias("null_backup_ids"))
    return (summary(backups, "backups", True)
            .unionByName(summary(tasks, "tasks", True))
            .unionByName(summary(report_log, "report_log", False)))
