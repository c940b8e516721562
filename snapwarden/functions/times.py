"""Wall-clock time literals.

All times are UTC wall-clock values stored as ``timestamp_ntz``. A Python ``datetime``
passed to ``F.lit`` would be read in the Python process's local zone and cast with the
session's zone; writing it as text first keeps the value the same on any machine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime | Column) -> Column:
    """``value`` as a ``timestamp_ntz`` column, with no time-zone conversion."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
