"""Axiom mining: sort each event's objects into closure, existential and universal candidates.

Within a group (an event), let c be a name's mention count, n the number of
names present, S = sum(c) and Q = sum(c^2). Then z = (c - mean) / sd with the
population sd, which equals d / sqrt(V) for d = n*c - S and V = n*Q - S^2.
A name is a closure candidate when z >= 1, decided on the integers d and V so
that a name sitting exactly on the threshold is never lost to rounding; an
existential candidate when z lies above Phi^-1(Phi(1) - alpha) and below 1;
universal otherwise. A group whose counts are all equal has no spread and no
candidates.

The group sums come from a second aggregate over the frequency table, one row
per (group, name), and are joined back to it. No task holds all names of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import stats
from reelgraph.functions.stats import AXIOMS

DEFAULT_ALPHA = 0.2
SWEEP_ALPHAS = (0.0, 0.1, 0.2, 0.3, 0.5, 0.9)


def _sums(freqs: DataFrame, by: Sequence[str]) -> DataFrame:
    """(*by, __n, __s, __q): number, sum and sum of squares of the counts of each group."""
    return freqs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("count").alias("__s"),
        F.sum(F.col("count").cast("decimal(38,0)") * F.col("count")).alias("__q"),
    )


def _with_moments(freqs: DataFrame, by: Sequence[str]) -> DataFrame:
    """The frequencies with d and V of each name; groups are summed in parts and joined back."""
    sums = _sums(freqs, by)
    keys = [f"__{i}" for i in range(len(by))]
    for column, key in zip(by, keys, strict=True):
        sums = sums.withColumnRenamed(column, key)
    same = [F.col(column).eqNullSafe(F.col(key)) for column, key in zip(by, keys, strict=True)]
    joined = freqs.join(sums, same) if same else freqs.crossJoin(sums)
    m = stats.exact_moments(F.col("count"), F.col("__n"), F.col("__s"), F.col("__q"))
    return joined.withColumns({"__d": m["d"], "__v": m["v"]}).drop(*keys)


def frequency_stats(freqs: DataFrame, by: Sequence[str] = ("event",)) -> DataFrame:
    """Mean and population standard deviation of the counts of each group: (*by, mean, stddev)."""
    dec = "decimal(38,0)"
    g = _sums(freqs, by)
    v = F.col("__n").cast(dec) * F.col("__q") - F.col("__s").cast(dec) * F.col("__s")
    return g.select(
        *by,
        (F.col("__s").cast("double") / F.col("__n").cast("double")).alias("mean"),
        (F.sqrt(v.cast("double")) / F.col("__n").cast("double")).alias("stddev"),
    )


def score_objects(freqs: DataFrame, by: Sequence[str] = ("event",)) -> DataFrame:
    """(*by, object_name, count, z, cdf_value): z-score and normal distribution function of each count."""
    m = _with_moments(freqs, by)
    z = stats.z_score(F.col("__d"), F.col("__v"))
    return m.select(*by, "object_name", "count", z.alias("z")).withColumn("cdf_value", stats.normal_cdf(F.col("z")))


def classify_axioms(freqs: DataFrame, by: Sequence[str] = ("event",), alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """(*by, object_name, count, axiom); axiom is NULL in a group without spread."""
    m = _with_moments(freqs, by)
    bound = stats.existential_lower_bound(alpha)
    return m.select(*by, "object_name", "count", stats.axiom_of(F.col("__d"), F.col("__v"), bound).alias("axiom"))


def describe(classified: DataFrame, by: Sequence[str] = ("event",)) -> DataFrame:
    """(*by, axiom, objects): the ascending candidate names of each axiom that has any."""
    return (
        classified.filter(F.col("axiom").isNotNull())
        .groupBy(*by, "axiom")
        .agg(F.sort_array(F.collect_list("object_name")).alias("objects"))
    )


def describe_events(freqs: DataFrame, by: Sequence[str] = ("event",), alpha: float = DEFAULT_ALPHA) -> DataFrame:
    return describe(classify_axioms(freqs, by, alpha), by)


def axiom_alpha_sweep(freqs: DataFrame, alphas: Sequence[float] = SWEEP_ALPHAS,
                      by: Sequence[str] = ("event",)) -> DataFrame:
    """(alpha, *by, axiom, names): how many names fall under each axiom for each margin.

    The margins are a short literal array exploded next to each scored name,
    so every alpha is answered from one pass over the frequencies.
    """
    m = _with_moments(freqs, by).filter(F.col("__v") > 0)
    grid = F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), F.lit(stats.existential_lower_bound(a)).alias("bound"))
        for a in alphas
    ])
    swept = m.withColumn("__g", F.explode(grid)).withColumn(
        "axiom", stats.axiom_of(F.col("__d"), F.col("__v"), F.col("__g.bound"))
    )
    return swept.groupBy(F.col("__g.alpha").alias("alpha"), *by, "axiom").agg(F.count(F.lit(1)).alias("names"))


__all__ = [
    "AXIOMS",
    "DEFAULT_ALPHA",
    "SWEEP_ALPHAS",
    "axiom_alpha_sweep",
    "classify_axioms",
    "describe",
    "describe_events",
    "frequency_stats",
    "score_objects",
]
