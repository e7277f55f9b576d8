"""Restartable jobs: runs that stop part-way, with more lines landing before the next one.

The landed lines are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import M, O, RANGES
from reelgraph.operators import mining
from reelgraph.plans import upsert, versions
from reelgraph.session import fresh_dir

LINES = "line_id long, source string, line_no long, value string, landed_at timestamp"


@pytest.fixture(scope="module")
def landed(spark):
    start = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(240):
        video = (1, 110, 300)[i % 3]
        value = f"{M.format(f'Video{video}_Shot{i}')} {O.format('hasVisual')} {M.format(f'Video{video}_thing{chr(97 + i * i % 11)}{i}')} ."
        rows.append((i, "a.nt", i, value, start + dt.timedelta(hours=i // 10)))
    return spark.createDataFrame(rows, LINES).cache()


@pytest.mark.parametrize("writes", range(5))
def test_stopped_upsert_takes_later_lines_once(spark, landed, monkeypatch, writes):
    ranges = spark.createDataFrame(RANGES, "event string, lo long, hi long")
    job = upsert.EventAxiomUpsert(spark, fresh_dir(spark, "stopped-upsert"))
    # Two lines of the first run's last hour land after it.
    job.run(landed.filter("line_id < 58"), ranges)
    left = [writes]
    write = versions.VersionedTable.write_attempt

    def stopping(table, version, df):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return write(table, version, df)

    with monkeypatch.context() as patch:
        patch.setattr(versions.VersionedTable, "write_attempt", stopping)
        if writes < 4:
            with pytest.raises(RuntimeError):
                job.run(landed.filter("line_id < 150"), ranges)
        else:
            job.run(landed.filter("line_id < 150"), ranges)
    got = {tuple(map(str, row)) for row in job.run(landed, ranges).collect()}
    want = mining.describe_events(upsert.event_counts(landed, ranges), ("event",))
    assert got == {tuple(map(str, row)) for row in want.collect()} and got
    assert job.last_commit()["v"] == (2 if writes == 4 else 1)
    assert job.last_changes().filter(~F.col("op").isin("upsert", "delete")).count() == 0
