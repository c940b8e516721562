"""One outbox of requests for the storage side: creates from dispatch, deletes from
reconcile, timeout and retention. Tools that call the storage API read it, partitioned by
``action``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTBOX_COLUMNS = ("action", "source", "task_id", "backup_id", "volume_id", "project_id",
                  "name", "incremental", "force")


def create_requests(dispatched: DataFrame) -> DataFrame:
    """Create requests (``force`` true) for dispatched tasks."""
    requested = dispatched.where(F.col("outcome") == "requested")
    return requested.select(
        F.lit("create").alias("action"), F.lit("dispatch").alias("source"),
        F.col("id").alias("task_id"), F.lit(None).cast("string").alias("backup_id"),
        "volume_id", "project_id", F.col("backup_name").alias("name"), "incremental",
        F.lit(True).alias("force"))


def task_delete_requests(settled: DataFrame, source: str) -> DataFrame:
    """Delete requests for settled tasks marked ``delete_request``."""
    return delete_requests(settled.where("delete_request").withColumn("source", F.lit(source)))


def delete_requests(tasks: DataFrame) -> DataFrame:
    """Delete requests (``force`` false) for the backups of ``tasks``, which name their
    ``source``."""
    return tasks.select(
        F.lit("delete").alias("action"), "source",
        F.col("id").alias("task_id"), "backup_id", "volume_id", "project_id",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("boolean").alias("incremental"), F.lit(False).alias("force"))


def action_outbox(dispatched: DataFrame, running_deletes: DataFrame,
                  retention_deletes: DataFrame) -> DataFrame:
    """All requests of one cycle in a single table."""
    return (create_requests(dispatched).unionByName(delete_requests(running_deletes))
            .unionByName(retention_deletes.select(*OUTBOX_COLUMNS)))


def write_outbox(outbox: DataFrame, path: str) -> str:
    """Write the outbox partitioned by ``action`` as a new folder."""
    outbox.write.mode("errorifexists").partitionBy("action").parquet(path)
    return path
