"""Each task's outcome from the status feed, sent once and when it falls.

A task's events stay in its state until event time has passed its deadline; a timer then settles
the task by the same rule as :func:`snapwarden.operators.task_events.task_outcomes` and clears the
events. What remains is a mark that the task is settled, which a second timer removes.

Event time is a row's ``ts``, but never later than its arrival, so one clock that runs fast can't
make all other events late. Events behind the watermark never reach the state: a batch run settles
their tasks (:func:`snapwarden.streaming.runs.catch_up`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapwarden.functions.times import ntz
from snapwarden.operators.task_events import ERROR_STATUS, PENDING_STATUSES, normalized_status

#: A settled task is remembered for so long after its deadline, so that later events of it don't
#: settle it again.
REMEMBERED_DAYS = 30

_FIELDS = ("event_id", "ingested", "ts", "status", "project_id", "backup_id")
_STATE = ("settled boolean, event_id array<long>, ingested array<long>, ts array<long>, "
          "status array<string>, project_id array<string>, backup_id array<string>")
_SETTLED = ("task_id long, project_id string, start long, outcome string, final_status string, "
            "settled long, backup_id string, n_events long")
OUTCOME_SCHEMA = ("task_id long, project_id string, start timestamp_ntz, outcome string, "
                  "final_status string, settled_at timestamp_ntz, backup_id string, n_events long")


def micros(column: str) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", ntz(datetime(1970, 1, 1)), F.col(column))


def from_micros(column: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(column), ntz(datetime(1970, 1, 1)))


def _earliest(deliveries: Iterable[tuple]) -> dict[int, tuple]:
    """One delivery of each event: the earliest, by the order of ``dedupe_events``."""
    def order(row: tuple) -> list[tuple]:
        _, ingested, ts, status, project, backup = row
        return [(ingested, ts), *[(v is not None, v or "") for v in (backup, project, status)]]

    kept: dict[int, tuple] = {}
    for row in deliveries:
        if row[0] not in kept or order(row) < order(kept[row[0]]):
            kept[row[0]] = row
    return kept


def settle(events: Iterable[tuple], timeout: int) -> tuple:
    """Project, start, outcome, deciding status, time of settlement and backup id of a task whose
    deadline has passed. Times are in microseconds."""
    in_order = sorted(events, key=lambda e: (e[2], e[0]))
    _, _, start, _, project, _ = in_order[0]
    decided = next((e for e in in_order if e[3] is not None and e[3] not in PENDING_STATUSES), None)
    status, settled, outcome = decided and decided[3], start + timeout, "timed_out"
    if decided and decided[2] <= settled:
        settled, outcome = decided[2], "failed" if status == ERROR_STATUS else "completed"
    backups = [e[5] for e in in_order if e[5] is not None and e[2] <= settled]
    return project, start, outcome, status, settled, backups[-1] if backups else None


def settled_tasks(feed: DataFrame, delay: str, timeout_seconds: int) -> DataFrame:
    """The outcome of each task in a streamed feed, once event time has passed its deadline by
    ``delay``; ``n_events`` says how many events it rests on."""
    timeout, remembered = timeout_seconds * 1_000_000, REMEMBERED_DAYS * 86_400_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict(zip(("settled", *_FIELDS), state.get, strict=True)) if state.exists else {}
        now = state.getCurrentWatermarkMs()
        if state.hasTimedOut and known["settled"]:
            state.remove()
            return
        if known.get("settled"):
            for _ in batches:
                pass
            state.setTimeoutTimestamp(now + remembered)
            return
        rows = [*zip(*(known[f] for f in _FIELDS), strict=True)] if known else []
        if not state.hasTimedOut:
            for batch in batches:
                rows += zip(*(batch[f].astype(object).where(batch[f].notna(), None).tolist()
                              for f in _FIELDS), strict=True)
        rows = [*_earliest(rows).values()]
        deadline = min(r[2] for r in rows) + timeout
        if state.hasTimedOut:
            state.update((True, *[[] for _ in _FIELDS]))
            state.setTimeoutTimestamp(max(now, deadline // 1000) + remembered)
            yield pd.DataFrame([(key[0], *settle(rows, timeout), len(rows))],
                               columns=[f.split()[0] for f in _SETTLED.split(", ")])
        else:
            state.update((False, *map(list, zip(*rows, strict=True))))
            state.setTimeoutTimestamp(max(now + 1, deadline // 1000 + 1))

    seen = F.timestamp_micros(F.least(micros("ts"), micros("ingested_at")))
    return (feed.select("task_id", "event_id", micros("ingested_at").alias("ingested"),
                        micros("ts").alias("ts"), normalized_status().alias("status"), "project_id",
                        "backup_id", seen.alias("seen"))
            .withWatermark("seen", delay).groupBy("task_id")
            .applyInPandasWithState(follow, _SETTLED, _STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout)
            .select("task_id", "project_id", from_micros("start").alias("start"), "outcome",
                    "final_status", from_micros("settled").alias("settled_at"), "backup_id", "n_events"))


def final_windows(outcomes: DataFrame, delay: str, period_seconds: int) -> DataFrame:
    """Settled tasks of a stream of outcomes per project and window, once the window is final."""
    at = F.timestamp_micros(micros("settled_at"))
    counts = [F.count_if(F.col("outcome") == o).alias(f"{o}_count")
              for o in ("completed", "failed", "timed_out")]
    window = F.window("at", f"{period_seconds} seconds")
    return (outcomes.withColumn("at", at).withWatermark("at", delay)
            .groupBy("project_id", window.alias("window")).agg(*counts)
            .select("project_id", F.unix_micros("window.start").alias("start"),
                    F.unix_micros("window.end").alias("end"), "completed_count", "failed_count",
                    "timed_out_count")
            .select("project_id", from_micros("start").alias("window_start"),
                    from_micros("end").alias("window_end"), "completed_count", "failed_count",
                    "timed_out_count"))


WINDOW_SCHEMA = ("project_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "completed_count long, failed_count long, timed_out_count long")
