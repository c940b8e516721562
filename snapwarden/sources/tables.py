"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwarden.policy import NULL_MARKER
from snapwarden.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    A missing or unreadable table fails the job: a partial snapshot would silently turn
    into deletions or lost overrides downstream.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table_jdbc(spark: SparkSession, url: str, name: str, table: str,
                    properties: dict[str, str], lower_id: int, upper_id: int,
                    partitions: int) -> DataFrame:
    """Read a service table from a live database over JDBC, split into ``partitions``
    parallel range reads on ``id`` between ``lower_id`` and ``upper_id``, and shaped to the
    table's declared schema (missing columns become typed nulls)."""
    raw = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                          numPartitions=partitions, properties=properties)
    schema = SCHEMAS[name]
    return raw.select(*[
        (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def task_backup_id(col: str | Column = "backup_id") -> Column:
    """A task's backup id with the stored ``NULL`` marker read as a real null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


class Tables:
    """Lazily read tables of one data folder, by attribute: ``Tables(spark, d).backups``.

    ``tasks`` comes with the ``NULL`` marker already turned into a null ``backup_id``;
    ``raw("tasks")`` gives the rows exactly as stored.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def tasks(self) -> DataFrame:
        return self.raw("tasks").withColumn("backup_id", task_backup_id())

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.raw(name)
