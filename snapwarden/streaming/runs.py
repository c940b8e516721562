"""Running the task-feed streams: each keeps its own table and checkpoint, and can be stopped
and restarted at any point."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.task_events import settled_windows, task_outcomes
from snapwarden.session import checkpoint_dir, ship_package
from snapwarden.streaming import outcomes as settling
from snapwarden.streaming import task_feed as feed

#: How far behind the newest event others may arrive and still reach their task's state.
LATENESS = "1 hour"
TIMEOUT_SECONDS = 300
DAY_SECONDS = 86_400


@dataclass(frozen=True)
class FeedRun:
    """Where one run of the feed streams keeps its tables and checkpoints."""

    root: str

    @property
    def feed(self) -> str:
        return f"{self.root}/feed"

    @property
    def events(self) -> str:
        return f"{self.feed}/table={feed.EVENTS}"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def windows(self) -> str:
        return f"{self.root}/windows"

    @property
    def caught_up(self) -> str:
        return f"{self.root}/caught_up"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"


def new_run(spark: SparkSession, name: str) -> FeedRun:
    """A fresh run folder under the session's checkpoint folder."""
    return FeedRun(f"{checkpoint_dir(spark)}/snapwarden/{name}/{uuid.uuid4().hex}")


def _start(writer, checkpoint: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=interval)).start()


def start_dedupe(spark: SparkSession, run: FeedRun, feed_path: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 interval: str = "1 minute"):
    """Add every event to ``run.events`` once."""
    rows = feed.earliest_deliveries(feed.read_feed(spark, feed_path, max_files_per_trigger))
    writer = rows.writeStream.outputMode("update").foreachBatch(feed.write_events(run.feed))
    return _start(writer, run.checkpoint("dedupe"), available_now, interval)


def start_settling(spark: SparkSession, run: FeedRun, feed_path: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   interval: str = "1 minute", lateness: str = LATENESS,
                   timeout_seconds: int = TIMEOUT_SECONDS):
    """Add each task's outcome to ``run.outcomes`` once, when event time has passed its deadline."""
    ship_package(spark)
    rows = feed.read_feed(spark, feed_path, max_files_per_trigger)
    settled = settling.settled_tasks(rows, lateness, timeout_seconds)
    return _start(settled.writeStream.outputMode("append").format("parquet").option("path", run.outcomes),
                  run.checkpoint("settling"), available_now, interval)


def start_windows(spark: SparkSession, run: FeedRun, available_now: bool = True,
                  interval: str = "1 minute", lateness: str = LATENESS,
                  period_seconds: int = DAY_SECONDS):
    """Add each project's settled tasks per window to ``run.windows`` once the window is final.
    Reads the outcomes as they are added."""
    _make_table(spark, run.outcomes, settling.OUTCOME_SCHEMA)
    rows = spark.readStream.schema(settling.OUTCOME_SCHEMA).parquet(run.outcomes)
    final = settling.final_windows(rows, lateness, period_seconds)
    return _start(final.writeStream.outputMode("append").format("parquet").option("path", run.windows),
                  run.checkpoint("windows"), available_now, interval)


def _make_table(spark: SparkSession, path: str, schema: str) -> None:
    """An empty table, unless there is one: a stream that has sent nothing yet has no folder."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()


def deduplicated_events(spark: SparkSession, run: FeedRun) -> DataFrame:
    """Every event once, as its earliest delivery has it."""
    return feed.corrected_events(spark, run.feed)


def _sent(spark: SparkSession, path: str, schema: str) -> DataFrame:
    _make_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def catch_up(spark: SparkSession, run: FeedRun, as_of: datetime,
             timeout_seconds: int = TIMEOUT_SECONDS) -> None:
    """Settle, as of a moment, the tasks that the stream hasn't settled or has settled without all
    their events: those behind the watermark, and those that came after the outcome.

    An outcome says on how many events it rests, so a count for each task finds these tasks, and
    only their events are looked at again. The result replaces that of an earlier catch-up.
    """
    events = deduplicated_events(spark, run)
    sent = _sent(spark, run.outcomes, settling.OUTCOME_SCHEMA)
    too_early = (F.col("outcome") == "timed_out") & (F.col("settled_at") > ntz(as_of))
    complete = (sent.where(~too_early).select("task_id", "n_events")
                .join(events.groupBy("task_id").agg(F.count("*").alias("n_events")),
                      ["task_id", "n_events"]))
    missed = events.join(complete, "task_id", "left_anti")
    task_outcomes(missed, as_of, timeout_seconds).write.mode("overwrite").parquet(run.caught_up)


def outcomes(spark: SparkSession, run: FeedRun) -> DataFrame:
    """Each task's one outcome: what the last catch-up says, else what the stream has sent."""
    late = spark.read.parquet(run.caught_up)
    sent = _sent(spark, run.outcomes, settling.OUTCOME_SCHEMA).drop("n_events")
    return sent.join(late, "task_id", "left_anti").unionByName(late)


def corrected_windows(spark: SparkSession, run: FeedRun,
                      period_seconds: int = DAY_SECONDS) -> DataFrame:
    """Settled tasks per project and window that the stream has not sent like this: windows that
    are not final yet, and those that late events have changed since."""
    sent = _sent(spark, run.windows, settling.WINDOW_SCHEMA)
    return settled_windows(outcomes(spark, run), period_seconds).join(sent, sent.columns, "left_anti")


def windows(spark: SparkSession, run: FeedRun, period_seconds: int = DAY_SECONDS) -> DataFrame:
    """Settled tasks per project and window: the windows sent, as far as they still hold, and the
    corrected ones."""
    sent = _sent(spark, run.windows, settling.WINDOW_SCHEMA)
    hold = settled_windows(outcomes(spark, run), period_seconds)
    return sent.join(hold, sent.columns, "left_semi").unionByName(
        corrected_windows(spark, run, period_seconds))
