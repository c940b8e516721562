"""Chains of a catalog most of whose rows have no volume."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from snapwarden.operators.history import completed_chains
from snapwarden.operators.retention import flag_held


def catalog(spark, rows, seed):
    """Made-up catalog rows over two days: nine of ten lack a volume, and few are full."""
    draw, start = Random(seed), datetime(2026, 12, 1)
    made = [(k, None if draw.random() < 0.9 else f"v{draw.randrange(3)}", int(draw.random() < 0.9),
             draw.choice([True, True, True, True, True, False, None] if seed else [True]),
             start + timedelta(minutes=10 * draw.randrange(288)),
             draw.choice([None, start + timedelta(hours=draw.randrange(60))])) for k in range(rows)]
    return made, spark.createDataFrame(
        made, "id long, volume_id string, backup_completed int, incremental boolean, "
              "created_at timestamp_ntz, cutoff timestamp_ntz")


def expected(made, completed_only):
    """``id``: chain and held, row by row from the last to the first."""
    out, groups = {}, {}
    for row in made:
        if row[2] == 1 or not completed_only:
            groups.setdefault(row[1], []).append(row)
    for rows in groups.values():
        rows.sort(key=lambda r: (r[4], r[0]))
        opened, chains = 0, []
        for r in rows:
            opened += r[2] == 1 and not r[3]
            chains.append(opened)
        for k in range(len(rows)):
            def gone(r):
                return r[5] is not None and r[4] < r[5]
            later = any(chains[j] == chains[k] and rows[j][2] == 1 and not gone(rows[j])
                        for j in range(k + 1, len(rows)))
            out[rows[k][0]] = (chains[k], rows[k][2] == 1 and gone(rows[k]) and later)
    return out


def test_rows_without_a_volume_form_one_history(spark):
    for seed in (0, 1, 2):  # with seed 0 nothing is full: one chain runs through all hours
        made, backups = catalog(spark, 500, seed)
        held = {r["id"]: (r["chain"], r["held"]) for r in flag_held(backups).collect()}
        assert held == expected(made, completed_only=False)
        chains = {r["id"]: r["chain"] for r in completed_chains(backups).collect()}
        assert chains == {k: c for k, (c, _) in expected(made, completed_only=True).items()}


def test_rows_without_a_volume_spread_over_tasks(spark):
    _, backups = catalog(spark, 5000, 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = [r["count"] for r in flag_held(backups).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(tasks) < 3 * sorted(tasks)[len(tasks) // 2]
