"""How many full and incremental backups the coming cycles will start.

Volumes don't influence each other's backups, so each one's cycles are worked out in one pass
over its own row: no cycle has to wait for the table that the one before it would write.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.history import is_full
from snapwarden.operators.inventory import BACKUP_READY_STATUSES, candidate_volumes
from snapwarden.policy import Policy


def _recent_fulls(backups: DataFrame, depth: int) -> DataFrame:
    """Per volume, which of its last ``depth`` catalog rows are fulls, newest first."""
    newest = Window.partitionBy("volume_id").orderBy(F.col("id").desc())
    recent = (backups.where(F.col("volume_id").isNotNull())
              .select("volume_id", "id", is_full().alias("full"))
              .withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= depth))
    ordered = F.sort_array(F.collect_list(F.struct("id", "full")), asc=False)
    return recent.groupBy("volume_id").agg(ordered["full"].alias("fulls"))


def forecast_backup_load(spark: SparkSession, servers: DataFrame, projects: DataFrame,
                         volumes: DataFrame, backups: DataFrame, policy: Policy, start: date,
                         days: int = 14) -> DataFrame:
    """One row per day from ``start``: the fulls and incrementals that a cycle at its midnight
    starts, and the gigabytes of the fulls' volumes.

    Assumes that servers, projects and volumes stay as they are, that every backup completes
    before the next cycle, and that nothing leaves the catalog. A volume attached several
    times counts, and adds catalog rows, as often, unless the policy plans one per volume.
    """
    first = datetime.combine(start, datetime.min.time())
    gap = timedelta(seconds=policy.min_interval_seconds)
    entries = F.lit(1) if policy.one_per_volume else F.count(F.lit(1)).cast("int")
    due = (candidate_volumes(projects, servers, volumes, policy.opt_in_key)
           .where(F.col("volume_status").isin(*BACKUP_READY_STATUSES))
           .groupBy("volume_id").agg(entries.alias("entries"))
           .join(volumes.select("volume_id", "size_gb"), "volume_id"))
    # Catalog rows so new, or dated ahead, that they keep their volume out of a cycle.
    newest = (backups.where(F.col("created_at") > ntz(first - gap))
              .groupBy("volume_id").agg(F.max("created_at").alias("newest")))
    state = due.join(newest, "volume_id", "left")
    depth = policy.full_backup_depth
    if depth:
        state = state.join(_recent_fulls(backups, depth), "volume_id", "left")
    else:
        state = state.withColumn("fulls", F.lit(None).cast("array<boolean>"))

    no_fulls = F.array().cast("array<boolean>")
    begin = F.struct(F.coalesce("fulls", no_fulls).alias("fulls"),
                     F.array().cast("array<struct<day:int,full:boolean>>").alias("started"))

    def cycle(seen, day):
        """``seen`` after the cycle of a day: the newest fulls and what each day started."""
        midnight_less_gap = F.timestamp_add("DAY", day, ntz(first - gap))
        held_back = F.coalesce(F.col("newest") > midnight_less_gap, F.lit(False))
        if not policy.min_interval_seconds:
            held_back = F.lit(False)
        full = ~F.exists(seen["fulls"], lambda f: f)
        added = F.array_repeat(full, F.least(F.col("entries"), F.lit(depth)))
        started = F.array(F.struct(day.alias("day"), full.alias("full")))
        return F.when(held_back, seen).otherwise(F.struct(
            F.slice(F.concat(added, seen["fulls"]), 1, depth).alias("fulls"),
            F.concat(seen["started"], started).alias("started")))

    day_numbers = F.sequence(F.lit(0), F.lit(days - 1))
    load = (state.select("entries", "size_gb", F.inline(
                F.aggregate(day_numbers, begin, cycle, lambda seen: seen["started"])))
            .groupBy("day")
            .agg(F.sum(F.when(F.col("full"), F.col("entries"))).alias("full_count"),
                 F.sum(F.when(~F.col("full"), F.col("entries"))).alias("incremental_count"),
                 F.sum(F.when(F.col("full"), F.col("entries") * F.col("size_gb").cast("long")))
                 .alias("full_gb")))
    calendar = spark.range(days).select(F.col("id").cast("int").alias("day"))
    return (calendar.join(load, "day", "left")
            .select(F.date_add(F.lit(start), F.col("day")).alias("cycle_day"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("full_count", "incremental_count", "full_gb")]))
