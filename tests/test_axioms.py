"""Axiom boundaries: exact ties at z = 1, margins, and groups without spread."""

import pytest

from reelgraph.functions.stats import existential_lower_bound
from reelgraph.operators import mining


def classify(spark, counts, alpha):
    rows = [(f"n{i}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "object_name string, count long") if rows else spark.createDataFrame(
        [], "object_name string, count long")
    out = mining.classify_axioms(df, (), alpha).collect()
    got = {r.object_name: r.axiom for r in out}
    return [got[f"n{i}"] for i in range(len(counts))] if rows else out


@pytest.mark.parametrize(
    "counts,alpha,expected",
    [
        ([4, 3, 1, 1], 0.2, ["closure", "existential", "universal", "universal"]),
        ([4, 3, 1, 1], 0.0, ["closure", "universal", "universal", "universal"]),
        ([4, 3, 1, 1], 0.9, ["closure", "existential", "existential", "existential"]),
        ([2, 1], 0.2, ["closure", "universal"]),
        ([7, 7, 7, 2, 2, 2], 0.2, ["closure"] * 3 + ["universal"] * 3),
        ([5, 5], 0.2, [None, None]),
        ([9], 0.2, [None]),
        ([], 0.2, []),
    ],
)
def test_boundaries(spark, counts, alpha, expected):
    assert classify(spark, counts, alpha) == expected


def test_bound_constant():
    assert existential_lower_bound(0.2) == pytest.approx(0.36205556540212913, abs=1e-15)
    assert existential_lower_bound(0.0) == 1.0
    assert existential_lower_bound(0.9) == float("-inf")


def test_sweep_and_describe_skip_flat_groups(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "y", 5), ("b", "x", 2), ("b", "y", 1)],
                               "event string, object_name string, count long")
    assert {r.event for r in mining.describe_events(df).collect()} == {"b"}
    sweep = {(r.alpha, r.event, r.axiom): r.names for r in mining.axiom_alpha_sweep(df, (0.0, 0.9)).collect()}
    assert sweep == {(0.0, "b", "closure"): 1, (0.0, "b", "universal"): 1,
                     (0.9, "b", "closure"): 1, (0.9, "b", "existential"): 1}


def test_large_counts_stay_exact(spark):
    # Counts far beyond 2^53 still decide the tie at z = 1 exactly.
    big = 10**15
    df = spark.createDataFrame([("x", 2 * big), ("y", big)], "object_name string, count long")
    got = {r.object_name: r.axiom for r in mining.classify_axioms(df, ()).collect()}
    assert got == {"x": "closure", "y": "universal"}
