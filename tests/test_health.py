"""Landing health: hours are reported once over, late lines correct them, and stops lose or repeat nothing."""

import datetime as dt

import pytest

from reelgraph.plans.versions import VersionedTable
from reelgraph.session import fresh_dir
from reelgraph.streaming.health import LandingHealth, stream_landing_health
from reelgraph.streaming.jobs import LINES_SCHEMA

GOOD, BAD = "<a> <b> <c> .", "@prefix m: <x> ."


def lines(spark, *rows):
    """Lines from (hour, source, value), each landed a few minutes past the hour."""
    landed = [(i, s, i, v, dt.datetime(2026, 3, 2, h, 5, tzinfo=dt.timezone.utc)) for i, (h, s, v) in enumerate(rows)]
    return spark.createDataFrame(landed, LINES_SCHEMA)


def rows(df):
    return sorted((r["hour"].astimezone(dt.timezone.utc).hour, *r[1:]) for r in df.collect())


def batches(spark):
    return [
        lines(spark, (1, "a", GOOD), (1, "a", BAD), (2, "a", GOOD)),
        lines(spark, (2, "a", ""), (2, "b", GOOD)),
        lines(spark),
        lines(spark, (1, "a", GOOD), (1, "c", BAD), (4, "b", GOOD)),
    ]


TOTAL = [(1, "a", 3, 1), (1, "c", 1, 1), (2, "a", 2, 1), (2, "b", 1, 0), (4, "b", 1, 0)]


def test_late_lines_correct_reported_hours(spark):
    job = LandingHealth(spark, fresh_dir(spark, "health"))
    assert job.result().count() == job.reported().count() == 0
    first, second, nothing, third = batches(spark)
    job.write_batch(first, 0)
    assert rows(job.reported()) == [(1, "a", 2, 1, 0)]
    job.write_batch(second, 1)
    job.write_batch(nothing, 2)
    assert rows(job.reported()) == [(1, "a", 2, 1, 0)]
    job.write_batch(third, 3)
    assert rows(job.reported()) == [(1, "a", 3, 1, 1), (1, "c", 1, 1, 1), (2, "a", 2, 1, 0), (2, "b", 1, 0, 0)]
    assert rows(job.result()) == TOTAL


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_a_stopped_batch_counts_once(spark, monkeypatch, stop_after_commit):
    job = LandingHealth(spark, fresh_dir(spark, "health"))
    write = VersionedTable.write

    def stop(table, *args, **marker):
        if stop_after_commit:
            write(table, *args, **marker)
        raise RuntimeError("stopped")

    for i, batch in enumerate(batches(spark)):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(VersionedTable, "write", stop)
            job.write_batch(batch, i)
        job.write_batch(batch, i)
    assert rows(job.result()) == TOTAL


def test_stream_resumes_where_it_stopped(spark):
    landing, out, checkpoint = (fresh_dir(spark, name) for name in ("landing", "health", "progress"))
    for batch in batches(spark):
        batch.write.mode("append").parquet(landing)
        stream_landing_health(spark, landing, out, checkpoint, max_files_per_trigger=2)
    assert rows(LandingHealth(spark, out).result()) == TOTAL
