"""Settings that change results, gathered in one frozen value.

Operators never read the clock: ``as_of`` is part of the policy, so a rerun with the same
inputs and policy gives the same tables.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import datetime

# Task status codes stored in ``tasks.backup_status``.
PLANNED = 0
WIP = 1
COMPLETED = 2
FAILED = 3
INIT = 4

# The string the task table stores in ``backup_id`` when a task has no backup yet.
NULL_MARKER = "NULL"

# Failed catalog rows are backdated by this many seconds so the retention sweep retries
# them at once.
FAILED_BACKDATE_SECONDS = 315360000

# Remote error text meaning an incremental was asked for but no full exists to base it on.
NO_BASE_FOR_INCREMENTAL = "No backups available to do an incremental backup"

# Sender recorded in the report log when reports are only logged, not mailed.
LOG_ONLY_SENDER = "RecordInLog"


@dataclass(frozen=True)
class Policy:
    """Everything a job needs besides its input tables.

    ``opt_in_key`` / ``retention_key``: server metadata keys (case-sensitive); an unset
    opt-in key selects every server, an unset retention key disables overrides.
    ``min_interval_seconds``: minimum gap between two backups of a volume; 0 disables.
    ``full_backup_depth``: incrementals allowed between fulls; 0 means always full.
    ``retention``: default retention as a duration string such as ``2w3d``.
    ``cycle_timeout``: wait before cancelling in-flight backups; invalid means ``5min``.
    ``report_period_seconds``: minimum gap between reports.
    ``sender`` / ``receivers`` / ``project_receiver_domain``: report routing.
    """

    as_of: datetime
    opt_in_key: str | None = "backup"
    retention_key: str | None = "retention"
    min_interval_seconds: int = 1800
    full_backup_depth: int = 2
    retention: str = "2w3d"
    cycle_timeout: str = "5min"
    report_period_seconds: int = 86400
    sender: str | None = None
    receivers: tuple[str, ...] = ()
    project_receiver_domain: str | None = None
    one_per_volume: bool = False
    protect_chains: bool = False

    def __post_init__(self):
        if self.full_backup_depth < 0:
            raise ValueError("full_backup_depth must be >= 0")
        if self.min_interval_seconds < 0:
            raise ValueError("min_interval_seconds must be >= 0")
        if self.report_period_seconds < 600:
            raise ValueError("report_period_seconds must be at least 600")

    def replace(self, **changes) -> Policy:
        return dataclasses.replace(self, **changes)

    @property
    def as_of_epoch_seconds(self) -> int:
        """``as_of`` read as UTC, in whole seconds since 1970-01-01."""
        return int((self.as_of - datetime(1970, 1, 1)).total_seconds())
