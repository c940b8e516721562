"""Calendar durations such as ``2w3d`` or ``1y2mon10d5h30min10s``, as column expressions.

A duration is one or more ``<digits><unit>`` parts with units in the fixed order
y, mon, w, d, h, min, s, each at most once, every number fitting a 32-bit signed integer.
Anything else (``1m``, ``3d2w``, ``1.5h``, ``7 d``, empty text, a trailing newline) is
invalid. Subtracting one from a time first takes ``years * 12 + months`` calendar months,
clamping the day to the end of the target month, and then the weeks, days, hours,
minutes and seconds as elapsed time.

The same rules run on columns (server overrides) and on literals (policy defaults), so a
default and an override with the same text always give the same cutoff.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
# Duration units, in the order the parts must appear.
UNITS = ("y", "mon", "w", "d", "h", "min", "s")
PART_NAMES = ("n_years", "n_months", "n_weeks", "n_days", "n_hours", "n_minutes", "n_seconds")

# Whole-text match (Java regex: \A and \z so a trailing newline does not pass); digits are
# ASCII only.
DURATION_PATTERN = r"\A" + "".join(f"(?:([0-9]+){u})?" for u in UNITS) + r"\z"

# Offsets beyond these bounds put the cutoff before 0001-01-01 for any representable as_of.
_MAX_MONTHS = 12 * 10000
_MAX_SECONDS = 10000 * 366 * 86400
_EARLIEST = datetime(1, 1, 1)


def duration_parts(text: Column) -> dict[str, Column]:
    """The seven integer parts of ``text`` and its validity, as columns.

    Returns ``{"valid": ..., "n_years": ..., ...}``. Absent parts are 0; all parts are null
    when the text is invalid (including a number that overflows a 32-bit integer, which
    must never read as 0 and expire backups early).
    """
    matched = text.rlike(DURATION_PATTERN) & (F.length(text) > 0)
    raw = [F.regexp_extract(text, DURATION_PATTERN, i + 1) for i in range(len(UNITS))]
    ints = [F.when(r == "", F.lit(0)).otherwise(r.try_cast("int")) for r in raw]
    fits = F.lit(True)
    for r, i in zip(raw, ints):
        fits = fits & ((r == "") | i.isNotNull())
    valid = F.coalesce(matched & fits, F.lit(False))
    out = {"valid": valid}
    for name, i in zip(PART_NAMES, ints):
        out[name] = F.when(valid, i).cast("int")
    return out


def subtract_duration(ts: Column, parts: dict[str, Column]) -> Column:
    """``ts`` minus the calendar duration in ``parts``; null when before 0001-01-01."""
    months = parts["n_years"].cast("long") * 12 + parts["n_months"].cast("long")
    seconds = ((((parts["n_weeks"].cast("long") * 7 + parts["n_days"]) * 24
                 + parts["n_hours"]) * 60 + parts["n_minutes"]) * 60 + parts["n_seconds"])
    in_range = (months <= _MAX_MONTHS) & (seconds <= _MAX_SECONDS)
    shifted = F.timestamp_add("MONTH", F.when(in_range, -months.cast("int")), ts)
    shifted = F.timestamp_add("SECOND", F.when(in_range, -seconds), shifted)
    return F.when(in_range & (shifted >= ntz(_EARLIEST)), shifted)


def parse_duration(text: str) -> tuple[int, ...] | None:
    """The seven parts of a duration written in a setting, or None if it is invalid."""
    m = re.fullmatch(DURATION_PATTERN.replace(r"\A", "").replace(r"\z", ""), text,
                     flags=re.ASCII)
    if not text or m is None:
        return None
    parts = tuple(int(g) if g else 0 for g in m.groups())
    if any(p > 2**31 - 1 for p in parts):
        return None
    return parts


def literal_parts(text: str) -> dict[str, Column]:
    """Column parts of a duration setting; raises ValueError if the setting is invalid."""
    parts = parse_duration(text.lower())
    if parts is None:
        raise ValueError(f"invalid duration setting: {text!r}")
    out = {"valid": F.lit(True)}
    out.update({name: F.lit(v).cast("int") for name, v in zip(PART_NAMES, parts)})
    return out


def duration_cutoff(as_of, text: str) -> Column:
    """``as_of`` minus a duration setting, as a constant column."""
    return subtract_duration(ntz(as_of), literal_parts(text))


def duration_seconds(text: str, fallback: str) -> int:
    """Elapsed seconds of a short duration setting such as a timeout; invalid -> fallback.

    Months and years have no fixed length, so a timeout using them is invalid too.
    """
    parts = parse_duration(text.lower()) if text else None
    if parts is None or parts[0] or parts[1]:
        parts = parse_duration(fallback)
    _, _, w, d, h, mi, s = parts
    return (((w * 7 + d) * 24 + h) * 60 + mi) * 60 + s
