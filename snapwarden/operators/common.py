"""Join and ranking helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Join keys never start with a NUL character, so a salted stand-in for a missing key
# matches nothing.
_MISSING_KEY_PREFIX = "\u0000"


def spread_missing_key(df: DataFrame, key: str) -> Column:
    """``df[key]``, or for rows without one a unique stand-in that matches no real key.

    Used as a join key, rows with a null key then spread over all shuffle partitions
    instead of meeting in one, in a single pass over ``df``. The stand-in hashes the
    frame's first column (each table's row key), so no other column has to be read.
    """
    first = next(f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType))
    salt = F.concat(F.lit(_MISSING_KEY_PREFIX), F.xxhash64(F.col(first)).cast("string"))
    return F.coalesce(F.col(key), salt)


def with_membership(left: DataFrame, right: DataFrame, key: str, flag: str,
                    right_key: str | None = None) -> DataFrame:
    """``left`` plus a boolean ``flag``: does ``left[key]`` occur in ``right[right_key]``?

    Null keys never match, and they spread over partitions (see
    :func:`spread_missing_key`).
    """
    right_key = right_key or key
    keys = (right.select(F.col(right_key).alias("_join_key")).where(F.col("_join_key").isNotNull())
            .distinct().withColumn(flag, F.lit(True)))
    joined = (left.withColumn("_join_key", spread_missing_key(left, key))
              .join(keys, "_join_key", "left").drop("_join_key"))
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def left_join_nonnull(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` where left rows with a null key spread over the
    shuffle instead of meeting in one partition. ``right`` holds at most one row per key."""
    renamed = right.withColumnRenamed(key, "_join_key")
    return (left.withColumn("_join_key", spread_missing_key(left, key))
            .join(renamed, "_join_key", "left").drop("_join_key"))


def latest_by(value_cols: list[str], order: list[str | Column]) -> Column:
    """Aggregate: the struct of ``value_cols`` from the row with the largest ``order``.

    An aggregate rather than a window, so it combines map-side and a hot key never lands
    whole in one task.
    """
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return F.max_by(F.struct(*value_cols), ordering)


def floor_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (also when negative)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(1000000)).cast("long")


def group_sequence(df: DataFrame, group_cols: list[str], order: list[Column],
                   running: dict[str, Column] | None = None,
                   split: bool = False,
                   previous: dict[str, str] | None = None) -> DataFrame:
    """``df`` plus ``seq`` (1-based row number within each group in ``order``), for each
    ``running`` entry its running sum within the group up to and including the row, and for
    each ``previous`` entry (new name: column) the column's value on the group's previous
    row (null on the first).

    For groups that stay small by nature, such as one volume's backups, this is a window
    partitioned by the group. With ``split``, for groups that may hold a large share of all
    rows (a project, or the rows without an instance), rows are range-partitioned on group and
    order, so a hot group spans several tasks; rows are numbered within each (partition,
    group), and each partition's offset within a group comes from a table of the
    per-partition totals of groups that span partitions. A range boundary cuts at most one
    group, so that table has at most two rows per partition, which is what makes
    broadcasting it safe. The range-partitioned rows are checkpointed to the shared
    checkpoint folder so every branch sees the same partitions. ``order`` must be a total
    order within a group; null group values form one group.
    """
    running = running or {}
    if not split:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        out = df.withColumn("seq", F.row_number().over(w).cast("int"))
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, value in running.items():
            out = out.withColumn(name, F.sum(value).over(frame))
        for name, col in (previous or {}).items():
            out = out.withColumn(name, F.lag(col).over(w))
        return out
    out = _split_group_sequence(df, group_cols, order, running)
    if previous:
        prior = out.select(*group_cols, (F.col("seq") + 1).alias("_next_seq"),
                           *[F.col(c).alias(name) for name, c in previous.items()])
        cond = F.col("seq") == F.col("_next_seq")
        for g in group_cols:
            cond = cond & out[g].eqNullSafe(prior[g])
        out = out.join(prior, cond, "left").select(out["*"], *[prior[n] for n in previous])
    return out


def _split_group_sequence(df, group_cols, order, running):
    from snapwarden.session import checkpoint_dir

    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = [c.alias(f"_run_{name}") for name, c in running.items()]
    ranged = (df.select("*", *values)
              .repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    frame = (Window.partitionBy("_part", *group_cols).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("seq", F.row_number().over(Window.partitionBy(
        "_part", *group_cols).orderBy(*order)))
    for name in running:
        local = local.withColumn(name, F.sum(f"_run_{name}").over(frame))
    totals = ranged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_run_{name}").alias(f"_s_{name}")
                                         for name in running])
    spanning = (totals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_parts"))
                .where(F.col("_parts") > 1).drop("_parts"))
    span_totals = totals.join(spanning, _null_safe(totals, spanning, group_cols), "left_semi")
    before = (Window.partitionBy(*group_cols).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = span_totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols], F.col("_part").alias("_g_part"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in running])
    cond = F.col("_part") == F.col("_g_part")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = local.join(F.broadcast(offsets), cond, "left")
    out = joined.withColumn("seq", (F.col("seq") + F.coalesce("_off_n", F.lit(0))).cast("int"))
    for name in running:
        out = out.withColumn(name, F.col(name) + F.coalesce(F.col(f"_off_{name}"), F.lit(0)))
    return out.drop("_part", "_g_part", "_off_n", *[f"_g_{g}" for g in group_cols],
                    *[f"_off_{name}" for name in running], *[f"_run_{name}" for name in running])


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
