"""Property tests: calendar subtraction against dateutil, schema upgrade of old rows."""

from __future__ import annotations

from datetime import datetime

from dateutil.relativedelta import relativedelta
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapwarden.functions.durations import PART_NAMES, UNITS, duration_parts, subtract_duration
from snapwarden.sources.schemas import SCHEMAS
from snapwarden.sources.snapshots import conform_schema

# Start times weighted to month ends, where clamping matters.
starts = st.one_of(
    st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2090, 12, 31)),
    st.builds(lambda y, m, h: datetime(y, m, 1) - relativedelta(days=1) + relativedelta(hours=h),
              st.integers(1990, 2090), st.integers(1, 12), st.integers(0, 23)),
)
parts = st.tuples(*[st.integers(0, n) for n in (30, 40, 60, 400, 100, 500, 5000)])


def _text(values):
    return "".join(f"{v}{u}" for v, u in zip(values, UNITS) if v) or "0s"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(starts, parts), min_size=60, max_size=60))
def test_subtraction_matches_dateutil(spark, cases):
    rows = [(start, _text(p)) for start, p in cases]
    df = spark.createDataFrame(rows, "start timestamp_ntz, text string")
    cols = duration_parts(F.col("text"))
    got = [r[0] for r in df.select(subtract_duration(F.col("start"), cols)).collect()]
    for (start, p), value in zip(cases, got):
        y, mon, w, d, h, mi, s = p
        expected = (start - relativedelta(years=y, months=mon)
                    - relativedelta(weeks=w, days=d, hours=h, minutes=mi, seconds=s))
        assert value == expected, (start, p)
    assert all(df.select(cols["valid"]).toPandas().iloc[:, 0])
    assert set(PART_NAMES) <= set(cols)


def test_old_task_rows_are_upgraded(spark):
    # Made-up rows: an export written before names, mode and reason existed.
    old = spark.createDataFrame(
        [(1, "NULL", "p", "v", "s", 0, datetime(2026, 1, 1), None)],
        "id long, backup_id string, project_id string, volume_id string, instance_id string, "
        "backup_status int, created_at timestamp_ntz, updated_at timestamp_ntz")
    current = spark.createDataFrame(
        [(2, "b2", "p", "v", "s", 2, "disk", "vm", True, None, datetime(2026, 1, 2), None)],
        SCHEMAS["tasks"])
    out = {r["id"]: r for r in conform_schema(old, current).collect()}
    assert set(out) == {1, 2}
    assert out[1]["backup_id"] is None and out[1]["volume_name"] is None
    assert out[1]["incremental"] is None and out[1]["reason"] is None
    assert out[2]["volume_name"] == "disk" and out[2]["incremental"] is True
