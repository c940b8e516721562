"""Changing the service's tables without row-level updates.

Parquet has no UPDATE or DELETE, so every change produces a new snapshot: a new folder
holding the whole next state of the table. Inputs are never overwritten, so a failed or
repeated job leaves the previous state intact and readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.sources.schemas import SCHEMAS
from snapwarden.sources.tables import task_backup_id


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new snapshot folder; refuses to replace an existing one."""
    df.write.mode("errorifexists").parquet(path)
    return path


def conform_to(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the columns of ``table``'s schema, in order, cast to their types;
    columns it lacks become typed nulls."""
    schema = SCHEMAS[table]
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def conform_schema(old_rows: DataFrame, current_rows: DataFrame, table: str = "tasks"
                   ) -> DataFrame:
    """Upgrade rows exported before later schema changes and union them with current rows.

    Columns later migrations added (names, ``incremental``, ``reason``) become nulls on the
    old rows; task rows also have the ``NULL`` backup-id marker read as a real null.
    """
    unioned = conform_to(current_rows, table).unionByName(conform_to(old_rows, table))
    if table == "tasks":
        unioned = unioned.withColumn("backup_id", task_backup_id())
    return unioned


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id in a table (0 if empty). One aggregate value reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(rows: DataFrame, order: list[str | Column], after: int,
               id_col: str = "id") -> DataFrame:
    """Give ``rows`` distinct ids above ``after``, increasing in ``order``.

    The rows are range-partitioned and sorted by ``order`` (a distributed sort; ``order``
    should be a total order so reruns agree), each row takes its position within its
    partition, and per-partition offsets come from a count table with one row per
    partition, which is the only thing broadcast. Ids are dense: ``after + 1`` onward.
    The sorted rows are checkpointed to the shared checkpoint folder first, so positions
    and counts are read from the same partitions.
    """
    from snapwarden.session import checkpoint_dir

    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(rows.sparkSession))
    sorted_rows = (rows.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the
    # row's position within the partition in the lower 33.
    pos = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(
        _partition_order()) - F.col("_n")).alias("_offset"))
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(after) + F.col("_offset") + pos + 1).cast("long"))
            .drop("_part", "_mono", "_offset"))


def _partition_order():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def append_rows(table_rows: DataFrame, new_rows: DataFrame, table: str,
                order: list[str | Column], unique_key: str | None = None) -> DataFrame:
    """New rows for ``table`` with fresh increasing ids above the table's largest.

    With ``unique_key``, a key the table already holds is rejected, identical repeated new
    rows count once, and a key the new rows repeat with different values is rejected.
    Returns only the accepted new rows, shaped to the table's schema.
    """
    candidates = new_rows
    if unique_key is not None:
        candidates = candidates.dropDuplicates()
        existing = table_rows.select(unique_key).where(F.col(unique_key).isNotNull())
        counted = (candidates.groupBy(unique_key)
                   .agg(F.count(F.lit(1)).alias("_copies")))
        once = counted.where(F.col("_copies") == 1).select(unique_key)
        candidates = (candidates.where(F.col(unique_key).isNotNull())
                      .join(once, unique_key, "left_semi")
                      .join(existing, unique_key, "left_anti"))
    with_ids = assign_ids(candidates.drop("id") if "id" in candidates.columns else candidates,
                          order, max_id(table_rows))
    return conform_to(with_ids, table)


def update_rows(table_rows: DataFrame, changes: DataFrame, columns: list[str],
                key: str = "id") -> DataFrame:
    """Overwrite ``columns`` of the rows whose ``key`` has a change; a change may set null.

    Change rows for unknown keys change nothing and add no row. ``changes`` must hold one
    row per key.
    """
    marked = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_changed"))
    joined = table_rows.join(marked, key, "left")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.when(F.col("_changed"), F.col(f"_new_{c}"))
                             .otherwise(F.col(c)))
    return out.select(*table_rows.columns)


def commit_rows(table_rows: DataFrame, table: str, path: str, new_rows: DataFrame | None = None,
                changes: DataFrame | None = None) -> str:
    """Write the next snapshot of a table to ``path``: its rows, those in ``changes`` (``id``
    and the columns to overwrite) changed, followed by the accepted ``new_rows`` of
    :func:`append_rows`."""
    rows = conform_to(table_rows, table)
    if changes is not None:
        rows = update_rows(rows, changes, [c for c in changes.columns if c != "id"])
    if new_rows is not None:
        rows = rows.unionByName(conform_to(new_rows, table))
    return write_snapshot(rows, path)


def delete_rows(table_rows: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Every row whose ``key`` is not among ``keys``; keys matching nothing change nothing."""
    return table_rows.join(keys.select(key).distinct(), key, "left_anti")

