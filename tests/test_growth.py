"""Jobs on hand-made graphs that outgrow fixed limits, restart, or hold blank subjects."""

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from fixtures import TINY_VOCAB as V
from reelgraph.operators import activities, closure, events, features, mining, profile
from reelgraph.operators.shared import task_count
from reelgraph.plans import landing_jobs, store_jobs, upsert
from reelgraph.sources import tables
from reelgraph.sources.lines import parse_landed_lines

TYPE = f"<{V.rdf_type}>" if not V.rdf_type.startswith("<") else V.rdf_type
SEES = "<http://example.org/o/hasVisual>"


def graph(spark, rows):
    return spark.createDataFrame(rows, "s string, p string, o string")


def test_one_hot_takes_any_number_of_names(spark):
    ids = spark.range(12_000)
    # Made-up names of letters only, since trailing digits would be cut as an index.
    letters = F.translate(F.format_string("%05d", "id"), "0123456789", "abcdefghij")
    rows = ids.select(
        F.concat(F.lit("<http://e.org/v#Video1_Shot"), F.col("id") % 7, F.lit(">")).alias("s"), F.lit(SEES).alias("p"),
        F.concat(F.lit("<http://e.org/v#Video1_"), letters, F.lit(">")).alias("o"),
    )
    rows = rows.union(graph(spark, [("<http://e.org/v#Video1_Shot0>", SEES, f"<http://e.org/v#Video1_{n}>") for n in ("Cup", "cup")]))
    pairs = features.shot_names(rows)
    slots = features.numbered_names(pairs)
    hot = features.sparse_one_hot(pairs, slots)
    assert [r.slot for r in slots.orderBy("name").collect()] == list(range(12_002))
    assert hot.agg(F.count("*"), F.sum(F.size("slots"))).first()[:] == (7, 12_002)


def test_closure_follows_long_chains_and_cycles(spark):
    chain = [(f"<n{i}>", TYPE, f"<n{i + 1}>") for i in range(70)]
    cycle = [("<a>", TYPE, "<b>"), ("<b>", TYPE, "<a>")]
    found = {(r.s, r.class_term): r.depth for r in closure.type_closure(graph(spark, chain + cycle), V).collect()}
    assert found.pop(("<a>", "<a>")) == found.pop(("<b>", "<b>")) == 2
    assert found.pop(("<a>", "<b>")) == found.pop(("<b>", "<a>")) == 1
    assert found == {(f"<n{i}>", f"<n{j}>"): j - i for i in range(70) for j in range(i + 1, 71)}


def test_blank_subjects_count_as_perceived(spark):
    # A blank node carries the video id 12 but has no local name.
    rows = graph(spark, [("_:n12", SEES, "<http://e.org/v#Video12_cup1>"), ("<http://e.org/v#Video12_Shot1>", SEES, "<http://e.org/v#Video12_cup2>")])
    ranges = spark.createDataFrame([("Golf", 1, 100)], "event string, lo long, hi long")
    freqs = profile.object_frequencies(events.tag_events(rows, ranges))
    assert [tuple(r) for r in freqs.collect()] == [("Golf", "cup", 2)]


def test_tagging_extracts_each_id_once(spark, tmp_path):
    subjects = ["<http://e.org/v#Video5_Shot1>", "<http://e.org/v#Video500_Shot1>", "<no id>", "<n99999999999>", None]
    graph(spark, [(s, SEES, "x") for s in subjects]).write.parquet(str(tmp_path / "g"))
    ranges = spark.createDataFrame([("Golf", 1, 100), ("Early", 0, 5), ("Open", None, 9)], "event string, lo long, hi long")
    found = events.tag_events(spark.read.parquet(str(tmp_path / "g")), ranges)
    assert sorted((r.event, r.video_id) for r in found.collect()) == [("Early", 5), ("Golf", 5)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("regexp_extract") == 1


def landed(spark, rows):
    return spark.createDataFrame(
        [(i, "f.nt", i, f"<http://e.org/v#Video{v}_Shot1> {SEES} <http://e.org/v#Video{v}_{o}1> .", datetime.datetime(2026, 3, d, h)) for i, v, o, d, h in rows],
        "line_id long, source string, line_no long, value string, landed_at timestamp",
    )


def test_upsert_takes_late_and_simultaneous_lines(spark, tmp_path):
    ranges = spark.createDataFrame([("Golf", 1, 100)], "event string, lo long, hi long")
    job = upsert.EventAxiomUpsert(spark, str(tmp_path / "work"))
    rows = [(1, 1, "cup", 2, 1), (2, 1, "tree", 2, 1), (3, 1, "cup", 2, 1)]
    later = [(4, 1, "tree", 2, 1), (5, 1, "tree", 2, 1), (6, 1, "dog", 2, 2)]
    job.run(landed(spark, rows), ranges, until="2026-03-09 00:00:00")
    job.run(landed(spark, rows + later[:1]), ranges)
    job.run(landed(spark, rows + later), ranges)
    got = job.run(landed(spark, rows + later), ranges)
    want = mining.describe_events(upsert.event_counts(landed(spark, rows + later), ranges))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    start = datetime.datetime(2026, 1, 1)
    rows = landed(spark, [(i, 1, "cup", 1, 3) for i in range(120)])
    # Sixty landing dates. Made-up damage: every tenth line is cut short.
    day = F.make_dt_interval((F.col("line_id") % 60).cast("int"))
    rows = rows.withColumn("landed_at", F.lit(start) + day).withColumn("value", F.when(F.col("line_id") % 10 == 0, "<a> <b>").otherwise(F.col("value")))
    table = os.path.join(tables, "annotation_lines.parquet")
    rows.filter("line_id % 60 < 20").write.parquet(table)
    parse, scans = parse_landed_lines, []

    def counted(lines, *args):
        scans.append(1)
        return parse(lines, *args)

    monkeypatch.setattr(landing_jobs.lines, "parse_landed_lines", counted)
    assert landing_jobs.ingest_annotation_lines(spark, tables, out).count() == 40
    first = {f: os.stat(f).st_mtime_ns for f in files(out, "triples")}
    rows.filter("line_id % 60 >= 20").write.mode("append").parquet(table)
    # The next run stops after it has written its lines and before they are committed.
    with monkeypatch.context() as patch:
        patch.setattr(landing_jobs.F, "count_if", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing_jobs.ingest_annotation_lines(spark, tables, out)
    assert landing_jobs.ingested_triples(spark, out).count() == 40
    got = landing_jobs.ingest_annotation_lines(spark, tables, out)
    assert sorted(r.line_id for r in got.collect()) == list(range(120))
    assert all(os.stat(f).st_mtime_ns == t for f, t in first.items())
    assert landing_jobs.ingest_report(spark, out).agg(F.sum("lines"), F.sum("error_rows")).first()[:] == (120, 12)
    # One pass for each run, whatever the number of open dates, and none without open dates.
    assert len(scans) == 3 and landing_jobs.ingest_annotation_lines(spark, tables, out).count() == 120 and len(scans) == 3


def files(out, folder):
    return [os.path.join(d, f) for d, _, names in os.walk(os.path.join(out, folder)) for f in names if f.endswith(".parquet")]


def test_activity_profile_reads_once_and_keeps_undecoded_terms(spark, tmp_path):
    acts = "<http://example.org/o/hasActivity>"
    shot = "<http://e.org/v#Video1_Shot1>"
    graph(spark, [(shot, acts, "<http://e.org/v#Activity_walk>"), (shot, acts, "no name"), (shot, SEES, "<http://e.org/v#Video1_cup1>")]).write.parquet(str(tmp_path / "g"))
    found = activities.activity_object_profile(spark.read.parquet(str(tmp_path / "g")))
    rows = {r.activity_term: (r.activity is None, r.shot_count, r.object_total) for r in found.collect()}
    assert rows["<http://e.org/v#Activity_walk>"] == (False, 1, 1)
    assert rows["no name"] == (True, 0, 1)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", ["activities_by_event", "one_hot_matrix", "shot_phrases", "event_label_counts"])
def test_job_reads_the_stored_graph_once(spark, data_root, monkeypatch, name):
    tables_dir = os.path.join(data_root, "sf0.001")
    graph, seen = tables.media_triples(spark, tables_dir), spark.sparkContext.accumulator(0)

    def passed(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    counted = graph.mapInPandas(passed, graph.schema)
    monkeypatch.setattr(store_jobs.tables, "media_triples", lambda *_: counted)
    assert getattr(store_jobs, name)(spark, tables_dir).collect()
    assert seen.value == graph.count()


@pytest.fixture
def parts(spark, monkeypatch):
    """A made-up stored graph that is read in five parts."""
    shot, cup = (F.format_string(f"<http://e.org/v#Video1_{name}%d>", "id") for name in ("Shot", "cup"))
    rows = spark.range(0, 50, 1, 5).select(shot.alias("s"), F.lit(SEES).alias("p"), cup.alias("o"))
    monkeypatch.setattr(store_jobs.tables, "media_triples", lambda *_: rows)
    monkeypatch.setattr(store_jobs.tables, "event_ranges", lambda *_: spark.createDataFrame([("Golf", 1, 100)], "event string, lo long, hi long"))
    monkeypatch.setattr(store_jobs.tables, "class_columns", lambda *_: spark.createDataFrame([(0, "Cup")], "pos int, name string"))
    return rows


@pytest.mark.parametrize("name", ["unresolved_terms", "event_label_counts", "shot_class_count_matrix", "shot_class_counts", "label_counts"])
def test_counts_get_more_tasks_with_more_input(spark, parts, name):
    plan = getattr(store_jobs, name)(spark, "")._jdf.queryExecution().executedPlan().toString()
    tasks = {int(n) for n in re.findall(r"hashpartitioning\((?:entity|term|shot)#\d+, (\d+)\)", plan)}
    assert tasks == {task_count(parts)} and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_export_sorts_in_more_tasks_with_more_input(spark, parts, tmp_path):
    kept = store_jobs.export_event_owl(spark, "", str(tmp_path / "owl"))
    # The predicate is none of the ontology, so there are no property assertions.
    assert kept.count() == 100 and kept.rdd.getNumPartitions() >= 2 * task_count(parts)


def test_refresh_merges_in_more_tasks_with_more_input(spark, parts, tmp_path, monkeypatch):
    stored = parts.union(parts).union(parts)
    monkeypatch.setattr(landing_jobs.tables, "media_triples", lambda *_: stored)
    monkeypatch.setattr(landing_jobs.tables, "annotation_lines", lambda *_: landed(spark, [(1, 1, "cup", 2, 1), (2, 2, "cup", 2, 1)]))
    write, plans = landing_jobs.sinks.write_table, []

    def planned(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path)

    monkeypatch.setattr(landing_jobs.sinks, "write_table", planned)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = landing_jobs.refresh_triple_store(spark, "", str(tmp_path / "store"))
    assert found.count() == 51 and found.filter("is_new").count() == 1
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(s#\d+, p#\d+, o#\d+, (\d+)\)", plans[-1])]
    assert tasks and min(tasks) >= 2 * stored.rdd.getNumPartitions() > int(before)
    # Statements are still combined before the shuffle, and the session keeps its setting.
    assert "partial_" in plans[-1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
