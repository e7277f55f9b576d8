"""Activity bags and profiles against a brute-force pairing of their rows.

Both operators read their input once and split it by counts. These tests pair
the rows one by one in Python (names derived by the same column rules) and
compare. The graph is made up for the test: a predicate holding both
perceived words, one holding a perceived word and the activity word, a shot
with many repeated rows, an escaped activity spelled two ways, and subjects
without a local name.
"""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from reelgraph.functions import terms
from reelgraph.operators import activities, enrich, filters

M = "<http://example.org/media#{}>"
O = "<http://example.org/ontology/{}>"


def rows():
    out = []
    hot = M.format("Video1_Shot1")
    for i in range(40):
        out.append((hot, O.format("hasVisual"), M.format(f"Video1_ball{i % 3}")))
    out += [
        (hot, O.format("hasActivity"), M.format("Activity_swing")),
        (hot, O.format("hasActivity"), M.format("Activity_swing")),
        (hot, O.format("hasActivity"), M.format("Activity_\\u0073wing")),
        (hot, O.format("hasAuralhasVisual"), M.format("Video1_crowd1")),
        (hot, O.format("hasWhatObject"), M.format("Video1_club1")),
        (M.format("Video2_Shot1"), O.format("hasVisualhasActivity"), M.format("Activity_walk")),
        (M.format("Video2_Shot1"), O.format("hasAural"), M.format("Video2_bird1")),
        (M.format("Video2_Shot2"), O.format("hasActivity"), M.format("Activity_rest")),
        ("<http://example.org/media#video3_shot1>", O.format("hasVisual"), M.format("Video3_cup1")),
        ("<http://example.org/media#video3_shot1>", O.format("hasActivity"), M.format("Activity_sip")),
    ]
    return out


@pytest.fixture(scope="module")
def tagged(spark):
    df = spark.createDataFrame(rows(), "s string, p string, o string")
    return df.withColumn("event", F.when(F.col("s").contains("Video2"), "Hike").otherwise("Golf"))


def named(tagged):
    return tagged.select(
        "event", "s", "p", "o",
        terms.local_name("s").alias("shot"),
        terms.bag_name(terms.local_name("o")).alias("bag"),
        terms.activity_name("o").alias("activity"),
        terms.object_name_of("o").alias("object_name"),
        filters.perceived_weight().alias("w"),
    ).collect()


def test_bags_equal_pairing(tagged):
    seen, acts = [], []
    for r in named(tagged):
        if r.shot is None:
            continue
        if r.w > 0 and r.bag is not None:
            seen += [(r.event, r.shot, r.bag)] * r.w
        if "hasActivity" in r.p and r.activity is not None:
            acts.append((r.event, r.shot, r.activity))
    want = {}
    for e, shot, act in acts:
        for e2, shot2, bag in seen:
            if (e, shot) == (e2, shot2):
                want.setdefault((e, act), []).append(bag)
    want = {k: sorted(v) for k, v in want.items()}
    got = {(r.event, r.activity): list(r.objects) for r in activities.activity_object_bags(tagged).collect()}
    assert got == want
    # Three activity rows of the hot shot (one escaped) times 40 + 2 weighted perceived rows.
    assert len(want[("Golf", "Activity_swing")]) == 3 * 42


def test_profile_equals_pairing(tagged):
    rs = named(tagged)
    objs = [r for r in rs if any(w in r.p for w in ("hasAural", "hasVisual", "hasWhatObject"))]
    acts = [r for r in rs if "hasActivity" in r.p]
    shot_count = Counter(r.activity for r in acts if r.activity is not None)
    want = {}
    for a in acts:
        pairs = Counter(o.object_name for o in objs if o.s == a.s)
        if not pairs or a.activity is None:
            continue
        total, hist = want.get(a.o, (0, Counter()))
        want[a.o] = (total + sum(pairs.values()), hist + pairs)
    expect = {
        term: (terms_activity, shot_count[terms_activity], total, sorted(hist.items(), key=lambda x: (-x[1], x[0])))
        for term, (total, hist) in want.items()
        for terms_activity in [next(r.activity for r in acts if r.o == term)]
    }
    got = {
        r.activity_term: (r.activity, r.shot_count, r.object_total, [(c.name, c["count"]) for c in r.counts])
        for r in activities.activity_object_profile(tagged.drop("event")).collect()
    }
    assert got == expect
    # Two spellings of one activity: separate rows sharing the combined shot count.
    assert got[M.format("Activity_swing")][1] == got[M.format("Activity_\\u0073wing")][1] == 3


RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
RDFS_LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"


@pytest.fixture(scope="module")
def store(spark, data_root):
    odd = spark.read.parquet(os.path.join(data_root, "odd", "media_triples.parquet")).select("s", "p", "o")
    # Made up for the test: rows that are references and lookups at once, and repeats.
    both = [
        # A predicate holding both 'hasVisual' and the full rdfs:label IRI.
        (M.format("Video9_Shot1"), "<http://example.org/ontology/hasVisual" + RDFS_LABEL[1:], M.format("Video9_cup1")),
        (M.format("Video9_cup1"), RDFS_LABEL, '"cup"'),
        (M.format("Video9_cup1"), RDFS_LABEL, '"cup"'),
        (M.format("Video9_Shot1"), O.format("hasAural") + RDF_TYPE, M.format("Video9_cup1")),
        (M.format("Video9_cup1"), RDF_TYPE, O.format("Cup")),
    ]
    return odd.unionByName(spark.createDataFrame(both, "s string, p string, o string"))


def test_one_input_paths_equal_two_input_paths(store):
    other = store.select("*")
    assert spark_rows(enrich.label_counts(store, store)) == spark_rows(enrich.label_counts(store, other))
    assert spark_rows(enrich.shot_class_counts(store, store)) == spark_rows(enrich.shot_class_counts(store, other))
