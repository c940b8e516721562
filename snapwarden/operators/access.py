"""Reading the service tables the way its API does: field filters, key lookups, sorted
pages, and the storage side's deletion checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.functions.times import ntz
from snapwarden.operators.common import with_membership

# Fields each table may be filtered on.
FILTERABLE_FIELDS = {
    "backups": ("volume_id", "backup_id", "project_id", "backup_completed", "instance_id",
                "created_at"),
    "tasks": ("backup_id", "project_id", "volume_id", "instance_id", "backup_status",
              "created_at"),
    "report_log": ("sender", "created_at"),
}
# Fields holding times: ISO strings given for them are read as timestamps.
TIME_FIELDS = ("created_at", "updated_at")

_OPERATORS = {
    "eq": lambda c, v: c == v,
    "neq": lambda c, v: c != v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
}


def filter_condition(table: str, filters: dict) -> Column:
    """The AND of ``{field__op: value}`` terms as one predicate.

    Ops: none (equality), ``eq``, ``neq``, ``gt``, ``gte``, ``lt``, ``lte``. A value of
    None means ``is null`` (``neq``: is not null). A comparison against a null column
    value is false. Unknown fields or operators raise ValueError, so a typo never widens
    a query silently.
    """
    allowed = FILTERABLE_FIELDS.get(table)
    if allowed is None:
        raise ValueError(f"table {table!r} cannot be filtered")
    cond = F.lit(True)
    for term, value in filters.items():
        field, _, op = term.partition("__")
        op = op or "eq"
        if field not in allowed:
            raise ValueError(f"field {field!r} cannot be filtered on {table}")
        if op not in _OPERATORS:
            raise ValueError(f"unknown filter operator {op!r} in {term!r}")
        col = F.col(field)
        if value is None:
            if op == "eq":
                term_cond = col.isNull()
            elif op == "neq":
                term_cond = col.isNotNull()
            else:
                raise ValueError(f"operator {op!r} cannot compare with None in {term!r}")
        else:
            if field in TIME_FIELDS and isinstance(value, str):
                lit = ntz(datetime.fromisoformat(value))
            else:
                lit = F.lit(value)
            term_cond = _OPERATORS[op](col, lit)
        cond = cond & term_cond
    return cond


def filter_rows(df: DataFrame, table: str, filters: dict) -> DataFrame:
    """Rows of ``table`` matching every term; the predicate reaches the Parquet scan."""
    return df.where(filter_condition(table, filters))


def lookup_rows(backups: DataFrame, keys: DataFrame, key: str = "backup_id") -> DataFrame:
    """Catalog rows for a table of keys, at most one per key (lowest ``id`` if the catalog
    ever repeats one). Keys without a match give no row."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    cols = [c for c in backups.columns if c != key]
    one = (backups.where(F.col(key).isNotNull()).join(wanted, key, "left_semi")
           .groupBy(key).agg(F.min_by(F.struct(*cols), F.col("id")).alias("r")))
    return one.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def sort_limit(df: DataFrame, limit: int, sort_key: str = "created_at",
               descending: bool = False) -> DataFrame:
    """The first ``limit`` rows by ``sort_key`` then ``id``, with ``row_no`` from 1.

    Planned as a top-k (each task keeps its best ``limit`` rows), never a full sort.
    Nulls in the sort key come first ascending and last descending.
    """
    order = ([F.col(sort_key).desc_nulls_last(), F.col("id").desc()] if descending
             else [F.col(sort_key).asc_nulls_first(), F.col("id").asc()])
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def page_after(df: DataFrame, marker: dict | None, limit: int, first_row_no: int,
               sort_key: str = "created_at") -> DataFrame:
    """The ``limit`` rows strictly after ``marker`` (its ``sort_key`` and ``id`` values)
    in ascending ``sort_key, id`` order, numbered from ``first_row_no``.

    No marker gives no rows: a page after a missing row is empty, not the first page.
    """
    if marker is None:
        return sort_limit(df, limit, sort_key).where(F.lit(False))
    k, i = F.col(sort_key), F.col("id")
    mk, mi = marker[sort_key], F.lit(marker["id"])
    mk = ntz(mk) if isinstance(mk, datetime) else F.lit(mk)
    if marker[sort_key] is None:
        after = k.isNotNull() | (k.isNull() & (i > mi))
    else:
        after = (k > mk) | ((k == mk) & (i > mi))
    page = sort_limit(df.where(after), limit, sort_key)
    return page.withColumn("row_no", (F.col("row_no") + first_row_no - 1).cast("int"))


def deletion_guard(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """Per deletion check (``call_id``, ``backup_id``): ``invalid`` without a backup id,
    ``deny`` when the catalog owns the backup, else ``allow``.

    Repeated checks with one ``call_id`` are copies and count once.
    """
    checks = requests.groupBy("call_id").agg(F.max("backup_id").alias("backup_id"))
    flagged = with_membership(checks, backups, "backup_id", "_owned")
    decision = (F.when(F.col("backup_id").isNull(), "invalid")
                .when(F.col("_owned"), "deny")
                .otherwise("allow"))
    return flagged.select("call_id", "backup_id", decision.alias("decision"))
