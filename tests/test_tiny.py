"""Every operator on the tiny graph of 37 statements, against answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from fixtures import RANGES, TINY_VOCAB, tiny_lines
from reelgraph.operators import activities, enrich, events, features, filters, mining, owl, profile
from reelgraph.sources import sinks
from reelgraph.sources.lines import parse_lines

V = TINY_VOCAB
SWING = "Activity_스윙"


def m(x):
    return f"<http://example.org/media#{x}>"


@pytest.fixture(scope="module")
def tiny(spark):
    lines = spark.createDataFrame([(v,) for v in tiny_lines()], "value string")
    return parse_lines(lines).cache()


@pytest.fixture(scope="module")
def ranges(spark):
    return spark.createDataFrame(RANGES, "event string, lo long, hi long")


@pytest.fixture(scope="module")
def tagged(tiny, ranges):
    return events.tag_events(tiny, ranges, V)


def test_filters(tiny):
    assert filters.filter_by_predicate(tiny, "hasAural").count() == 3
    assert filters.type_triples(tiny, V).count() == 14
    assert filters.label_triples(tiny, V).count() == 3
    assert filters.activity_triples(tiny, V).count() == 5
    assert filters.object_triples(tiny, V).count() == 14
    assert filters.perceived_triples(tiny, V).count() == 13
    assert filters.filter_by_object(tiny, "GolfEvent").count() == 2
    assert sorted(r.s for r in filters.event_subjects(tiny, V).collect()) == [m("GolfEvent"), m("HikingEvent")]
    assert filters.filter_by_video_range(tiny, 1, 100, V).count() == 26


def test_tag_events(tagged, tiny, ranges):
    counts = {r.event: r["count"] for r in tagged.groupBy("event").count().collect()}
    assert counts == {"Golf": 26, "Hiking": 6}
    # The bucketed joins (broadcast and shuffled) give the same pairs as the nested-loop range join.
    want = sorted(map(tuple, tagged.collect()))
    for limit in (1, 5):
        joined = events.tag_events(tiny, ranges, V, max_broadcast_rows=limit)
        assert sorted(map(tuple, joined.collect())) == want


def test_activities_by_event(tiny):
    got = {r.event_class: r.activities for r in activities.activities_by_event(tiny, V).collect()}
    assert got == {m("GolfEvent"): ["Activity_rest", SWING], m("HikingEvent"): ["Activity_walk"]}
    counts = {r.event_class: r.activity_count for r in activities.activity_count_by_event(tiny, V).collect()}
    assert counts == {m("GolfEvent"): 2, m("HikingEvent"): 1}


def test_label_counts(tiny):
    assert [tuple(r) for r in enrich.label_counts(tiny, tiny, (), V).collect()] == [('"golf ball"', 3)]


def test_shot_class_counts(tiny):
    rows = enrich.shot_class_counts(tiny, tiny, V).collect()
    assert [(r.shot, [tuple(x) for x in r.counts]) for r in rows] == [("Video1_Shot1", [("Ball", 1), ("Person", 3)])]


def test_shot_phrases(tiny):
    rows = enrich.shot_phrases(tiny, V).collect()
    assert [tuple(r) for r in rows] == [("Video1_Shot1", '"hit"-"golf ball"')]


def test_activity_object_bags(tagged):
    got = {(r.event, r.activity): r.objects for r in activities.activity_object_bags(tagged, ("event",), V).collect()}
    assert got == {
        ("Golf", SWING): ["golf_ball"] * 3 + ["person"] * 4 + ["tree", "wind"],
        ("Hiking", "Activity_walk"): ["bird", "tree", "tree"],
    }


def test_activity_object_profile(tiny):
    rows = activities.activity_object_profile(tiny, (), V).collect()
    got = {r.activity: (r.shot_count, r.object_total, [tuple(x) for x in r.counts]) for r in rows}
    assert got == {
        SWING: (3, 10, [("golf_ball", 4), ("person", 4), ("tree", 1), ("wind", 1)]),
        "Activity_walk": (1, 3, [("tree", 2), ("bird", 1)]),
    }


def test_profiles(tiny):
    assert profile.shot_count(tiny, V).first()[0] == 6
    assert sorted(r[0] for r in profile.distinct_classes(tiny, V).collect()) == sorted(
        m(x) for x in ["Ball", "Event", "GolfEvent", "HikingEvent", "Person", "Shot"]
    )
    assert sorted(r[0] for r in profile.distinct_objects(tiny, V).collect()) == [
        "TV1", "bird", "golf_ball", "person", "tree", "wind"
    ]
    assert sorted(r[0] for r in profile.distinct_activities(tiny, V).collect()) == [
        "Activity_rest", "Activity_walk", SWING
    ]
    assert profile.activity_count(tiny, V).first()[0] == 3
    index = {r.activity: r.shots for r in profile.shots_by_activity(tiny, V).collect()}
    assert index[SWING] == [m("Video100_Shot1"), m("Video1_Shot1"), m("Video1_Shot2")]
    assert index["Activity_rest"] == [m("Video1_Shot2")]
    assert [tuple(r) for r in profile.shot_count_by_activity(tiny, V).collect()] == [
        (SWING, 3), ("Activity_rest", 1), ("Activity_walk", 1)
    ]


def test_object_counts(tiny):
    assert [tuple(r) for r in profile.object_counts(tiny, V).collect()] == [
        ("person1", 3), ("golf_ball1", 2), ("tree1", 2), ("TV1", 1), ("bird1", 1), ("golf_ball2", 1),
        ("person2", 1), ("tree2", 1), ("wind1", 1),
    ]
    freqs = {r.object_name: r["count"] for r in profile.object_frequencies(tiny, (), V).collect()}
    assert freqs == {"person": 4, "golf_ball": 3, "tree": 3, "TV1": 1, "bird": 1, "wind": 1}
    assert [tuple(r) for r in profile.object_counts_in_range(tiny, 1, 100, V).collect()] == [
        ("http", 8), ("golf_ball", 4), ("person", 4), (r"\uC2A4\uC719", 3), ("golf", 2), ("hit", 2),
        ("rest", 1), ("tree", 1), ("wind", 1),
    ]


MATRIX = {
    "Video100_Shot1": {"golf_ball": 2, "person": 1, "tree": 1},
    "Video101_Shot1": {"bird": 1, "tree": 2},
    "Video1_Shot1": {"golf_ball": 1, "person": 3, "wind": 1},
    "Video250_Shot1": {"TV1": 1},
}
NAMES = ["TV1", "bird", "golf_ball", "person", "tree", "wind"]


def test_shot_object_counts_and_matrices(tiny):
    hist = profile.shot_object_counts(tiny, V)
    got = {r.shot: [tuple(x) for x in r.counts] for r in hist.collect()}
    assert got == {k: sorted(v.items()) for k, v in MATRIX.items()}
    wide = features.count_matrix(hist, NAMES)
    assert wide.columns == ["VideoShotID", *NAMES]
    assert {r[0]: list(r[1:]) for r in wide.collect()} == {k: [v.get(n, 0) for n in NAMES] for k, v in MATRIX.items()}
    hot = features.one_hot_columns(features.shot_names(tiny, (), V), NAMES)
    assert hot.columns == ["VideoShotID", *NAMES]
    assert {r[0]: list(r[1:]) for r in hot.collect()} == {
        k: [int(n in v) for n in NAMES] for k, v in MATRIX.items()
    }


def test_count_matrix_rules(spark):
    # Made-up detector lists: a repeated name keeps its last entry, unlisted names keep the row.
    hist = spark.createDataFrame(
        [("a", [("x", 2), ("y", 1), ("x", 5)]), ("b", [("z", 3)]), ("c", [])],
        "shot string, counts array<struct<name:string,count:bigint>>",
    )
    got = {r[0]: list(r[1:]) for r in features.count_matrix(hist, ["y", "x"]).collect()}
    assert got == {"a": [1, 5], "b": [0, 0], "c": [0, 0]}
    cups = spark.createDataFrame([("a", [("Cup", 2), ("cup", 1)])], hist.schema)
    assert [tuple(r) for r in features.count_matrix(cups, ["cup", "Cup"]).collect()] == [("a", 1, 2)]


def test_mining(tagged):
    freqs = profile.object_frequencies(tagged, ("event",), V)
    stats = {r.event: (r.mean, round(r.stddev, 6)) for r in mining.frequency_stats(freqs).collect()}
    assert stats == {"Golf": (2.25, 1.299038), "Hiking": (1.5, 0.5)}
    z = {(r.event, r.object_name): round(r.z, 6) for r in mining.score_objects(freqs).collect()}
    assert z == {
        ("Golf", "person"): 1.347151, ("Golf", "golf_ball"): 0.57735, ("Golf", "tree"): -0.96225,
        ("Golf", "wind"): -0.96225, ("Hiking", "tree"): 1.0, ("Hiking", "bird"): -1.0,
    }
    got = {(r.event, r.axiom): r.objects for r in mining.describe_events(freqs).collect()}
    assert got == {
        ("Golf", "closure"): ["person"], ("Golf", "existential"): ["golf_ball"],
        ("Golf", "universal"): ["tree", "wind"],
        ("Hiking", "closure"): ["tree"], ("Hiking", "universal"): ["bird"],
    }


def test_cdf(tagged):
    freqs = profile.object_frequencies(tagged, ("event",), V)
    cdf = {(r.event, r.object_name): r.cdf_value for r in mining.score_objects(freqs).collect()}
    assert cdf[("Hiking", "tree")] == pytest.approx(0.8413447460685429, abs=1e-15)
    assert cdf[("Hiking", "bird")] == pytest.approx(0.15865525393145707, abs=1e-15)


def test_owl(tiny):
    perceived = filters.perceived_triples(tiny, V)
    assert owl.class_assertions(perceived, (), V).count() == 9
    assert owl.property_assertions(perceived, (), V).count() == 13
    decl = owl.declarations(perceived, (), V)
    assert decl.count() == 13 and decl.distinct().count() == 4
    one = tiny.filter((F.col("s") == m("Video1_Shot1")) & (F.col("o") == m("Video1_golf_ball1"))
                      & F.col("p").contains("hasVisual"))
    assert owl.class_assertions(one, (), V).first().fragment == (
        '<ClassAssertion>\n        <Class IRI="#GolfBall"/>\n        <NamedIndividual IRI="#golf_ball1"/>\n'
        "    </ClassAssertion>"
    )
    assert owl.property_assertions(one, (), V).first().fragment == (
        '<ObjectPropertyAssertion>\n        <ObjectProperty IRI="#hasVisual"/>\n'
        '        <NamedIndividual IRI="#video1_shot1"/>\n        <NamedIndividual IRI="#golf_ball1"/>\n'
        "    </ObjectPropertyAssertion>"
    )
    assert owl.declarations(one, (), V).first().fragment == (
        '<Declaration>\n        <NamedIndividual IRI="#video1_shot1"/>\n    </Declaration>'
    )


def test_write_text(tiny, tmp_path):
    out = str(tmp_path / "acts")
    sinks.write_text(sinks.render_tuples(filters.activity_triples(tiny, V)), out)
    lines = [r.value for r in tiny.sparkSession.read.text(out).collect()]
    assert len(lines) == 5 and all(x.startswith("(<") and x.endswith(">)") for x in lines)


def test_text_lines_keep_missing_fields(spark):
    rows = spark.createDataFrame([("a", None, [1, 2]), (None, 3, None)], "x string, y int, z array<int>")
    assert [r.line for r in sinks.render_tuples(rows).collect()] == ["(a,null,[1,2])", "(null,3,null)"]
