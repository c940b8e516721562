"""Backup lifecycle analytics on Spark.

The package answers the questions a volume-backup service asks of its fleet -- which
volumes need a backup now, what became of the backups in flight, which backups have
expired and may go, and what each project's report says -- as DataFrame and Structured
Streaming jobs over inventory snapshots, the backup catalog, the task queue and the
storage side's listing. Decisions come back as tables; creating, deleting and mailing
are left to the tools that read those tables.

Layout:

* ``sources``    declared schemas, table readers, snapshot writers and outboxes
* ``functions``  column expressions: durations, names, HTML, short ids
* ``operators``  the building blocks, each a function from DataFrames to a DataFrame
* ``plans``      the end-to-end jobs: backup planning, retention sweep, reports
* ``streaming``  the task status feed as Structured Streaming queries
* ``jobs``       one ``(spark, data_dir)`` function per named query
"""

from snapwarden.policy import Policy

__all__ = ["Policy"]
