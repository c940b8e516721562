"""Text column expressions: names, HTML escaping, fixed formats and short backup ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters and their entities; ``&`` must be replaced first.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))

# Digits of the 12-character short backup id: base 32 written with a-z then 2-7.
BASE32_FROM = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_TO = "abcdefghijklmnopqrstuvwxyz234567"

# A canonical hyphenated UUID whose version digit is 4.
UUID_V4_PATTERN = (r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-"
                   r"[0-9a-fA-F]{12}\z")

# Longest stored task names and backup request names, in characters.
TASK_NAME_CHARS = 100
BACKUP_NAME_CHARS = 255
ERROR_DETAIL_CHARS = 64

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_chars(c: str | Column, n: int) -> Column:
    """The first ``n`` characters (code points) of a string."""
    return F.substring(col_(c), 1, n)


def or_none(c: str | Column) -> Column:
    """A value as text, with null written as ``None``."""
    return F.coalesce(col_(c).cast("string"), F.lit("None"))


def nonempty(c: str | Column) -> Column:
    """True when a string is neither null nor empty."""
    c = col_(c)
    return c.isNotNull() & (c != "")


def html_escape(c: str | Column) -> Column:
    out = col_(c).cast("string")
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def format_time(c: str | Column) -> Column:
    """A timestamp in the fixed ``YYYY-MM-DD hh:mm:ss`` form used in reports."""
    return F.date_format(col_(c), TIME_FORMAT)


def backup_name(instance_name: str | Column, volume_name: str | Column,
                epoch_seconds: int) -> Column:
    """``<instance>_<volume>_<epoch seconds>`` cut to 255 characters; null parts read None."""
    return first_chars(F.concat(or_none(instance_name), F.lit("_"), or_none(volume_name),
                                F.lit(f"_{epoch_seconds}")), BACKUP_NAME_CHARS)


def task_volume_name(name: str | Column, volume_id: str | Column) -> Column:
    """The attachment name cut to 100 characters, or the volume id when it is null or empty."""
    return F.when(nonempty(name), first_chars(name, TASK_NAME_CHARS)).otherwise(col_(volume_id))


def short_backup_id(uuid_text: str | Column) -> Column:
    """12 base-32 characters from the 60 time bits of a version 4 UUID, else null.

    The bits are the UUID's hex digits 14-16, 9-12 and 1-8 (dash-free positions), most
    significant first.
    """
    u = col_(uuid_text)
    hexdigits = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    b32 = F.lpad(F.conv(hexdigits, 16, 32), 12, "0")
    return F.when(u.rlike(UUID_V4_PATTERN), F.translate(F.upper(b32), BASE32_FROM, BASE32_TO))
