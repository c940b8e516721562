"""The task status feed as a stream, and the table of its events.

Each event enters the table once, when it is first delivered. A later delivery that turns out to
be the earlier one (files can arrive out of order) goes to a table of corrections. Both are written
under the id of their micro-batch, so a replayed batch replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwarden.operators.task_events import normalized_status
from snapwarden.sources.schemas import SCHEMAS

EVENT_COLUMNS = [f.name for f in SCHEMAS["task_events"].fields]
EVENTS, CORRECTIONS = "events", "corrections"


def read_feed(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None
              ) -> DataFrame:
    """The Parquet files at ``feed`` (a file, a folder with sub-folders, or a pattern) as a
    stream with the declared schema; new files are picked up in arrival order."""
    reader = (spark.readStream.schema(SCHEMAS["task_events"])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed)


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """Per ``event_id`` its earliest delivery so far, status normalised, and the ``table`` it
    belongs to: the events if this micro-batch has brought the event, the corrections if it has
    brought an earlier delivery of a known one, else none."""
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    # Within a micro-batch the current time is one fixed value, in a replay as well.
    arrived = feed.withColumn("arrived", F.current_timestamp())
    kept = arrived.groupBy("event_id").agg(
        F.min_by(F.struct(*rest, "arrived"), F.struct("ingested_at", "ts", *rest)).alias("e"),
        F.min("arrived").alias("first"), F.max("arrived").alias("last"))
    is_new, is_better = F.col("first") == F.col("last"), F.col("e.arrived") == F.col("last")
    table = F.when(is_new, EVENTS).when(is_better, CORRECTIONS)
    return (kept.select("event_id", *[F.col(f"e.{c}").alias(c) for c in rest], table.alias("table"))
            .withColumn("status", normalized_status()))


def write_events(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of the events table and its corrections, both below ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where("table is not null").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table", "batch_id").parquet(path))
    return write


def corrected_events(spark: SparkSession, path: str) -> DataFrame:
    """Every event once, as its earliest delivery has it."""
    rest = [c for c in EVENT_COLUMNS if c != "event_id"]
    schema = T.StructType([*SCHEMAS["task_events"].fields, T.StructField("table", T.StringType()),
                           T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(path)
    better = (rows.where(F.col("table") == CORRECTIONS).groupBy("event_id")
              .agg(F.max_by(F.struct(*rest), "batch_id").alias("e")).select("event_id", "e.*"))
    return (rows.where(F.col("table") == EVENTS).select(*EVENT_COLUMNS)
            .join(better, "event_id", "left_anti").unionByName(better))
