"""Association rules against a plain search of all object sets, and hand-worked answers of the checks on terms and detectors.

All graphs are made up for the tests.
"""

import os
from collections import defaultdict
from fractions import Fraction

import pytest

from reelgraph.functions import terms
from reelgraph.operators import quality, rules

SHOT = "<http://example.org/media#{}>"
SEES = "<http://example.org/ontology/hasVisual>"
HEARS = "<http://example.org/ontology/hasAural>"
DOES = "<http://example.org/ontology/hasActivity>"
BEHAVES = "<http://example.org/ontology/hasWhatBehavior>"
TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"


def graph(spark, rows):
    return spark.createDataFrame(rows, "s string, p string, o string")


def expected(rows, min_support):
    """Rules by intersecting the shots of each object, set by set, as long as enough shots are left."""
    with_object, with_activity = defaultdict(set), defaultdict(set)
    for s, name, activity in rows:
        if name is not None:
            with_object[name].add(s)
        if activity is not None:
            with_activity[activity].add(s)
    n = len(set().union(*with_object.values(), *with_activity.values()))
    rules = {}

    def extend(objects, shots):
        for activity, acting in with_activity.items():
            both = len(shots & acting)
            if both >= min_support * n:
                rules[objects, activity] = (both, both / n, both / len(shots), both / len(shots) / (len(acting) / n))
        for name in sorted(with_object):
            if (not objects or name > objects[-1]) and len(shots & with_object[name]) >= min_support * n:
                extend((*objects, name), shots & with_object[name])

    for name in with_object:
        if len(with_object[name]) >= min_support * n:
            extend((name,), with_object[name])
    return rules


def check(df, min_support=rules.MIN_SUPPORT):
    named = df.select("s", "p", terms.object_name_of("o").alias("name"), terms.activity_name("o").alias("activity")).collect()
    rows = [(r.s, r.name if "hasVisual" in r.p or "hasAural" in r.p else None, r.activity if "hasActivity" in r.p else None) for r in named]
    got = {(tuple(r.objects), r.activity): r[2:] for r in rules.activity_rules(df, min_support).collect()}
    want = expected(rows, min_support)
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    return got


def test_rules_match_a_full_count(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "media_triples.parquet")).select("s", "p", "o")
    assert check(df)


def test_rule_at_the_limit_counts(spark):
    # 7 of 700 shots are exactly 1%, which binary fractions put just above 7.
    rows = [(SHOT.format(f"Video1_Shot{i}"), SEES, SHOT.format(f"Video1_{'cup' if i < 7 else 'sky'}{i}")) for i in range(700)]
    rows += [(SHOT.format(f"Video1_Shot{i}"), DOES, SHOT.format("Activity_sip")) for i in range(7)] * 2
    found = check(graph(spark, rows))
    assert found[("cup",), "Activity_sip"][0] == 7


def test_no_shots_no_rules(spark):
    assert rules.activity_rules(graph(spark, [("a", TYPE, "b")])).collect() == []
    only_undecoded = graph(spark, [("a", DOES, "no name")])
    assert rules.activity_rules(only_undecoded, Fraction(1, 2)).collect() == []


def test_unresolved_terms(spark):
    shot = SHOT.format("Video1_Shot1")
    rows = [
        (shot, SEES, "cup"), (shot, SEES, "cup"), (shot, HEARS, "dog"), (shot, SEES, "_:b1"), (shot, BEHAVES, "hit"), (shot, BEHAVES, "run"),
        (shot, BEHAVES, "dog"), ("cup", LABEL, '"cup"'), ("dog", TYPE, "Dog"), ("hit", LABEL, '"hit"'), ("unused", LABEL, '"x"'),
    ]
    got = [tuple(r) for r in quality.unresolved_terms(graph(spark, rows)).collect()]
    assert got == [("cup", 2, False, True), ("dog", 2, True, False), ("_:b1", 1, True, True), ("run", 1, True, False)]


def test_audit_detector(spark):
    schema = "shot string, model string, counts array<struct<name string, count bigint>>"
    found = [
        ("Video1_Shot1", "v1", [("TV", 2), ("tv", 1), ("cup", 0), (None, 3), ("", 1)]),
        ("Video1_Shot2", "v1", [("tv", 1)]),
        ("Video1_Shot3", None, []),
    ]
    rows = [(SHOT.format(f"Video1_Shot{i}"), SEES, SHOT.format(o)) for i, o in [(1, "Video1_TV3"), (1, "Video1_TV4"), (1, "Video1_cup1"), (3, "Video1_t-shirt1"), (4, "Video1_sky")]]
    rows += [(SHOT.format("Video1_Shot1"), SEES, "_:p0b1"), (SHOT.format("Video1_Shot1"), SEES, SHOT.format("Video1_7"))]
    got = {tuple(r) for r in quality.audit_detector(spark.createDataFrame(found, schema), graph(spark, rows)).collect()}
    assert got == {("v1", "tv", 1, 1, 0, 0.5, 1.0), ("v1", "cup", 0, 0, 1, None, 0.0), (None, "t-shirt", 0, 0, 1, None, 0.0)}
