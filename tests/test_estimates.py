"""Jobs whose result SQL cannot state exactly: estimates, matrices with data-made columns, learning."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from reelgraph.operators import classifier
from reelgraph.plans import store_jobs
from reelgraph.plans.reference_sql import (
    DISTINCT_ACTIVITIES_SQL,
    PERCEIVED_TRIPLES_SQL,
    SHOT_OBJECT_COUNTS_SQL,
    TAG_EVENTS_SQL,
)


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_activity_count_within_5_percent(spark, tables_dir):
    exact = duck(tables_dir).execute(f"SELECT count(*) FROM ({DISTINCT_ACTIVITIES_SQL})").fetchone()[0]
    est = store_jobs.approx_activity_count(spark, tables_dir).first()["activity_estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_instances_within_5_percent(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(
        f"SELECT event, count(DISTINCT o) FROM ({TAG_EVENTS_SQL}) t WHERE contains(p, 'hasVisual') "
        "OR contains(p, 'hasAural') GROUP BY event").fetchall())
    est = {r.event: r.instance_estimate for r in store_jobs.approx_distinct_instances_by_event(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    for event, n in exact.items():
        assert abs(est[event] - n) <= 0.05 * n, event


def one_hot_cells(matrix, names, keys):
    """The (*keys, name) cells that are 1, by way of the written table of slots and names."""
    cells = matrix.select(*keys, F.explode("slots").alias("slot")).join(names, [*keys[:-1], "slot"])
    return {tuple(r) for r in cells.select(*keys, "name").collect()}


def test_one_hot_matrix_is_presence_of_shot_histograms(spark, tables_dir, tmp_path):
    out = str(tmp_path / "names")
    hot = store_jobs.one_hot_matrix(spark, tables_dir, out)
    names = spark.read.parquet(out)
    hist = duck(tables_dir).execute(SHOT_OBJECT_COUNTS_SQL).fetchall()
    assert one_hot_cells(hot, names, ["VideoShotID"]) == {(shot, e["name"]) for shot, counts in hist for e in counts}
    found = [tuple(r) for r in names.orderBy("slot").collect()]
    assert found == list(enumerate(sorted({e["name"] for _, counts in hist for e in counts})))
    assert hot.count() == len(hist)


def test_event_one_hot_matrices(spark, tables_dir, tmp_path):
    out = str(tmp_path / "names")
    hot = store_jobs.event_one_hot_matrices(spark, tables_dir, out)
    names = spark.read.parquet(out)
    con = duck(tables_dir)
    want = set(con.execute(
        "SELECT DISTINCT event, regexp_extract(s, '([A-Z][\\s\\S]*)>', 1), "
        "COALESCE(NULLIF(regexp_extract(COALESCE(NULLIF(regexp_extract(o, '_([\\s\\S]*)>', 1), ''), o), "
        "'(\\w+[a-z]+)', 1), ''), COALESCE(NULLIF(regexp_extract(o, '_([\\s\\S]*)>', 1), ''), o)) "
        f"FROM ({TAG_EVENTS_SQL}) WHERE (contains(p, 'hasVisual') OR contains(p, 'hasAural'))").fetchall())
    assert one_hot_cells(hot, names, ["event", "VideoShotID"]) == want
    assert {(r.event, r.name) for r in names.collect()} == {(e, n) for e, _, n in want}


def test_perceived_counts_sum_to_matrix_total(spark, tables_dir):
    total = duck(tables_dir).execute(f"SELECT count(*) FROM ({PERCEIVED_TRIPLES_SQL})").fetchone()[0]
    hist = store_jobs.shot_object_counts(spark, tables_dir)
    assert hist.select(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x["count"]).alias("n")).agg(
        F.sum("n")).first()[0] == total


def test_classifier_on_held_out_videos(spark, tables_dir):
    preds = store_jobs.shot_event_classifier(spark, tables_dir)
    m = classifier.held_out_accuracy(preds).first()
    assert m.shots > 100
    assert m.accuracy > m.majority_share + 0.1
    splits = {r.split for r in preds.select("split").distinct().collect()}
    assert splits <= {"train", "held_out", "unlabelled"}


def test_type_closure_reaches_event_class(spark, tables_dir):
    closure = store_jobs.event_type_closure(spark, tables_dir)
    deep = closure.filter(F.col("depth") == 2).filter(F.col("class_term") == "<http://media.example.org/vid#Event>")
    assert deep.count() > 0
