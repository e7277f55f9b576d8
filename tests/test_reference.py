"""Each job against its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from reelgraph.plans import landing_jobs, store_jobs
from reelgraph.plans.reference_sql import reference_sql
from reelgraph.session import fresh_dir
from reelgraph.sources import tables
from reelgraph.streaming import health

SQL = reference_sql()
# Jobs whose input is staged elsewhere (streams and repeated runs) are tested with their staging.
JOBS = {name: getattr(store_jobs, name, None) or getattr(landing_jobs, name, None) for name in SQL}
JOBS = {k: v for k, v in JOBS.items() if v is not None}


def landing_health(spark, tables_dir):
    """The stream over all lines, landed at once."""
    work = fresh_dir(spark, "landing-health")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    tables.annotation_lines(spark, tables_dir).write.parquet(landing)
    health.stream_landing_health(spark, landing, out, os.path.join(work, "checkpoint"))
    return health.LandingHealth(spark, out).result()


JOBS["stream_landing_health"] = landing_health


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, tables_dir, con, name):
    got = spark_rows(JOBS[name](spark, tables_dir))
    want = duck_rows(con, SQL[name])
    assert got == want, diff(got, want)


def test_every_job_with_sql_is_covered():
    staged = {"stream_ingest_lines", "stream_event_object_frequencies", "stream_activity_shot_counts",
              "stream_describe_events", "describe_events_upsert"}
    assert set(SQL) - set(JOBS) == staged
