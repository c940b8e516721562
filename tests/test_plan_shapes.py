"""The physical plans: no Python in batch jobs, bounds and projections reach the scans,
and grouped orderings stay correct when hot groups are split across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapwarden import jobs
from snapwarden.operators import common
from snapwarden.sqlfiles import query_sql
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

BATCH_JOBS = ("plan_backups", "plan_retention_protected", "reconcile_tasks", "build_reports",
              "restore_chains", "rpo_gaps", "validate_catalog", "deletion_guard",
              "scan_identity", "scan_quotas", "retention_forecast")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root() / "sf0.01")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                   "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_interval_bound_and_columns_reach_the_catalog_scan(spark):
    df = jobs.drop_recently_backed_up(spark, str(data_root() / "sf0.01"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "backups.parquet" in line]
    assert any("PushedFilters: [IsNotNull(created_at), GreaterThan(created_at" in s
               for s in scans)
    assert all("ReadSchema: struct<volume_id:string,created_at:timestamp_ntz>" in s
               for s in scans)


def test_split_groups_are_numbered_like_whole_ones(spark):
    rows = spark.range(500).selectExpr("if(id % 5 = 0, null, id % 3) as g", "id", "id % 7 as v")
    both = [sorted((common.group_sequence(rows, ["g"], [F.col("id")], {"total": F.col("v")}, split,
                                          {"before": "v"}).select("id", "seq", "total", "before")
                    ).collect()) for split in (False, True)]
    assert both[0] == both[1]


@pytest.mark.parametrize("name", ["plan_backups", "plan_retention_protected", "restore_chains",
                                  "record_backups", "missed_report_days", "retention_forecast"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = str(data_root() / "odd")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(getattr(jobs, name)(spark, folder).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def _nodes(node):
    """Every node of a physical plan, looking inside adaptive plans and query stages."""
    yield node
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from _nodes(node.executedPlan())
        return
    if kind.endswith("QueryStageExec"):
        yield from _nodes(node.plan())
        return
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("name", ["plan_backups", "plan_retention_protected", "restore_chains",
                                  "rpo_gaps", "chain_depth_audit", "render_reports",
                                  "validate_catalog", "track_tasks_stream"])
def test_no_window_over_a_whole_table(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.01"))
    df.count()
    windows = [n for n in _nodes(df._jdf.queryExecution().executedPlan())
               if n.getClass().getSimpleName() == "WindowExec"]
    assert not [w for w in windows if w.partitionSpec().isEmpty()]


def test_the_window_check_sees_an_unpartitioned_window(spark):
    df = jobs.sort_limit(spark, str(data_root() / "sf0.01"))
    df.count()
    windows = [n for n in _nodes(df._jdf.queryExecution().executedPlan())
               if n.getClass().getSimpleName() == "WindowExec"]
    assert [w for w in windows if w.partitionSpec().isEmpty()]


def test_results_do_not_depend_on_the_process_time_zone(spark, monkeypatch):
    import time

    folder = str(data_root() / "sf0.01")
    names = ("plan_retention", "retention_forecast", "stale_tasks", "last_good_backup")
    before = {n: sorted(getattr(jobs, n)(spark, folder).collect()) for n in names}
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        after = {n: sorted(getattr(jobs, n)(spark, folder).collect()) for n in names}
    finally:
        monkeypatch.undo()
        time.tzset()
    assert before == after
