"""Scenes, similar shots and spellings of labels against plain loops over small graphs.

The graphs are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from fixtures import LABEL, M, O
from reelgraph.operators import scenes, similar, spellings
from reelgraph.sources import tables


def local(term):
    found = re.search(r"(?s)[A-Z].*(?=>)", term)
    return found and found[0]


def plain_scenes(rows):
    activities = defaultdict(set)
    for s, p, o in rows:
        shot = local(s)
        if shot and re.fullmatch(r"Video[0-9]{1,9}_Shot[0-9]{1,18}", shot):
            activities[shot] |= {local(o)} - {None} if "hasActivity" in p else set()
    videos = defaultdict(list)
    for shot in activities:
        videos[shot.split("_")[0]].append(shot)
    for video, shots in videos.items():
        shots.sort(key=lambda shot: (int(shot.rsplit("Shot", 1)[1]), shot))
        open_ = {}
        for before, shot in zip([None, *shots], [*shots, None]):
            for activity in [a for a in open_ if not shot or a not in activities[shot]]:
                first, n = open_.pop(activity)
                yield video, activity, first, before, n
            for activity in activities[shot] if shot else ():
                first, n = open_.get(activity, (shot, 0))
                open_[activity] = first, n + 1


@pytest.fixture(scope="module")
def shot_graph():
    rng = random.Random(3)
    rows = []
    for video in (1, 2, 10):
        for shot in rng.sample(range(200), 90):
            s = M.format(f"Video{video}_Shot{shot}")
            rows.append((s, O.format("type"), M.format("Shot")))
            rows += [(s, O.format("hasActivity"), M.format(f"Activity_{a}")) for a in ("walk", "run", "sit") if rng.random() < 0.8]
    rows += [(M.format("Video1_Shot007"), O.format("hasVisual"), "x"), (M.format("Video1_Shot7"), O.format("hasVisual"), "x")]
    return rows + rows[:50] + [("ERROR", "ERROR", "ERROR"), (M.format("Video1_Shot3x"), O.format("hasActivity"), M.format("Activity_walk"))]


@pytest.mark.parametrize("block", [1, 7, 100_000])
def test_scenes_equal_plain_loop(spark, shot_graph, block):
    triples = spark.createDataFrame(shot_graph, "s string, p string, o string")
    # Small blocks cut every video, and most runs, into several parts.
    found = scenes.activity_scenes(triples, block=block).select("video", "activity", "first_shot", "last_shot", "shots")
    assert sorted(map(tuple, found.collect())) == sorted(plain_scenes(shot_graph))
    assert scenes.activity_scenes(triples.limit(0)).count() == 0


def plain_pairs(rows, percent=80):
    objects = defaultdict(set)
    for s, p, o in rows:
        if "hasVisual" in p or "hasAural" in p:
            objects[s].add(o)
    for a, b in combinations(sorted(objects), 2):
        shared, every = len(objects[a] & objects[b]), len(objects[a] | objects[b])
        if 100 * shared >= percent * every:
            yield a, b, shared, shared / every


@pytest.fixture(scope="module")
def object_graph():
    rng = random.Random(5)
    # Common objects, near copies of sets of all sizes, groups of equal sets, and one very large set.
    sets = [set(rng.choices(range(40), weights=range(1, 41), k=rng.randint(1, 14))) for _ in range(300)]
    sets += [{*some} ^ {rng.randrange(40)} for some in sets[:100]] + sets[:20] * 2 + [{*range(100, 900)}]
    rows = [(f"<Shot{i}>", rng.choice(["hasVisual", "hasAural"]), f"_:{o}") for i, some in enumerate(sets) for o in some]
    return rows + rows[::5] + [("<Shot1>", "hasActivity", "_:1")]


@pytest.mark.parametrize("percent", [80, 50])
def test_similar_shots_equal_all_pairs(spark, object_graph, percent):
    triples = spark.createDataFrame(object_graph, "s string, p string, o string")
    want = sorted(plain_pairs(object_graph, percent))
    assert sorted(map(tuple, similar.similar_shots(triples, percent=percent).collect())) == want and len(want) > 50
    assert similar.similar_shots(triples.limit(0)).count() == 0


def test_only_sets_that_can_be_similar_are_compared(spark):
    # All sets of five and of six out of eight objects. Two of one size share too little; five of six are enough.
    sets = [*combinations(range(8), 5), *combinations(range(8), 6)]
    rows = spark.createDataFrame([(i, len(some), o, 1) for i, some in enumerate(sets) for o in some], "set long, size long, item long, sets long")
    compared = {(r.a, r.b) for r in similar.pairs_to_compare(rows).collect()}
    alike = {(a, b) for a, b in combinations(range(len(sets)), 2) if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a]} | {*sets[b]})}
    assert len(alike) == 28 * 6 and compared >= alike
    assert all(len(sets[a]) == 5 and len(sets[b]) == 6 for a, b in compared)


def test_missing_objects_count_but_are_never_shared(spark):
    rows = [(s, "hasVisual", o) for s, some in (("a", "12345"), ("b", "12345"), ("c", "1234"), ("d", "1234")) for o in some]
    rows += [("b", "hasVisual", None), ("d", "hasVisual", None), (None, "hasVisual", "1")]
    found = similar.similar_shots(spark.createDataFrame(rows, "s string, p string, o string"))
    assert sorted((r.shot, r.other_shot, r.shared_objects) for r in found.collect()) == [("a", "b", 5), ("a", "c", 4), ("c", "d", 4)]


def test_stored_graph_has_the_same_similar_shots(spark, data_root):
    triples = tables.media_triples(spark, os.path.join(data_root, "sf0.001"))
    rows = triples.filter("p like '%hasVisual%' or p like '%hasAural%'").collect()
    assert sorted(map(tuple, similar.similar_shots(triples).collect())) == sorted(plain_pairs(rows))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_spellings(rows):
    carried = defaultdict(set)
    for s, p, o in rows:
        if "http://www.w3.org/2000/01/rdf-schema#label" in p:
            carried[o].add(s)
    form = {o: re.sub(r"[\W_]+", " ", o.lower()).strip() for o in carried}
    for a, b in combinations(sorted(o for o in carried if form[o]), 2):
        length = max(len(form[a]), len(form[b]))
        if 5 * abs(len(form[a]) - len(form[b])) <= length and 5 * (found := edits(form[a], form[b])) <= length:
            yield a, b, found, len(carried[a]), len(carried[b])


def test_spellings_equal_all_pairs(spark, data_root):
    rng = random.Random(9)
    words = ["".join(rng.choices("abü", k=rng.randint(1, 26))) for _ in range(300)]
    for word in words[:250]:
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abc") + word[at:], word[:at] + word[at + 1 :], word[: at // 2] + "a" + word[at // 2 + 1 :]])
        words.append(word)
    labels = [f'"{w}"' for w in words] + ['"Golf Ball"', '"golf-ball"', '"golf_ball "', '"--"', '""', '"TV3"', '"TV4"', '"' + "long " * 300 + '"']
    rows = [(f"<s{i % 100}>", LABEL, o) for i, o in enumerate(labels + labels[:40])]
    triples = spark.createDataFrame(rows, "s string, p string, o string")
    want = sorted(plain_spellings(rows))
    assert sorted(map(tuple, spellings.similar_labels(triples).collect())) == want and len(want) > 100
    assert spellings.similar_labels(triples.limit(0)).count() == 0
    stored = tables.media_triples(spark, os.path.join(data_root, "sf0.001"))
    want = sorted(plain_spellings(stored.filter("p like '%#label%'").collect()))
    assert sorted(map(tuple, spellings.similar_labels(stored).collect())) == want
