"""Profiles of the graph: counts, distinct lists, histograms and inverted indexes.

Counts are computed with partial (map-side) aggregation before any shuffle.
Nested results are built last, from pre-counted long form, so that a hot key
(one shot or activity with a large share of the rows) is only ever a handful
of pre-aggregated rows when it reaches its single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.filters import (
    activity_triples,
    filter_by_video_range,
    is_perceived,
    object_triples,
    perceived_weight,
)
from reelgraph.vocabulary import DEFAULT, Vocabulary

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_RSD = 0.01


def shot_count(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One row: the number of shot-typing rows ('#type' predicate, Shot class object), not distinct."""
    hits = triples.filter(F.col("p").contains(vocab.type_fragment) & F.col("o").contains(vocab.shot_class))
    return hits.agg(F.count(F.lit(1)).alias("shot_count"))


def distinct_classes(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct raw objects of rows whose predicate contains '#type'."""
    return (
        triples.filter(F.col("p").contains(vocab.type_fragment))
        .select(F.col("o").alias("class_term"))
        .distinct()
    )


def distinct_objects(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct object names of the rows that show, hear or act on an object."""
    return object_triples(triples, vocab).select(terms.object_name_of("o", vocab).alias("object_name")).distinct()


def activities(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Activity rows with their decoded activity name; rows without a local name are skipped."""
    return (
        activity_triples(triples, vocab)
        .withColumn("activity", terms.activity_name("o", vocab))
        .filter(F.col("activity").isNotNull())
    )


def distinct_activities(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    return activities(triples, vocab).select("activity").distinct()


def activity_count(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One row: the exact number of distinct decoded activities."""
    return activities(triples, vocab).agg(F.count_distinct("activity").alias("activity_count"))


def approx_activity_count(triples: DataFrame, vocab: Vocabulary = DEFAULT, rsd: float = APPROX_RSD) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct activities."""
    return activities(triples, vocab).agg(
        F.approx_count_distinct("activity", rsd).cast("double").alias("activity_estimate")
    )


def shot_count_by_activity(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Activity rows per decoded activity (repeats count), largest first, ties by name."""
    return (
        activities(triples, vocab)
        .groupBy("activity")
        .agg(F.count(F.lit(1)).alias("shot_count"))
        .orderBy(F.col("shot_count").desc(), F.col("activity"))
    )


def expand_counts(pairs: str, value: str = "value", count: str = "count"):
    """Column expanding a sorted array of (value, count) structs into a flat array with repeats."""
    return F.flatten(
        F.transform(F.col(pairs), lambda x: F.array_repeat(x[value], x[count].cast("int")))
    )


def shots_by_activity(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Inverted index: decoded activity -> ascending raw subjects, one entry per row.

    Rows are first counted per (activity, subject), so the index is built from
    one row per distinct pair and expanded only in the final projection.
    """
    per_pair = activities(triples, vocab).groupBy("activity", F.col("s").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    nested = per_pair.groupBy("activity").agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("pairs"))
    return nested.select("activity", expand_counts("pairs").alias("shots"))


def perceived_rows(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Visual and aural rows with a 'weight' column (2 for a row that is both)."""
    return triples.filter(is_perceived(vocab)).withColumn("weight", perceived_weight(vocab))


def object_counts(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Perceived mentions per instance name (index kept, video prefix gone), largest first."""
    return (
        perceived_rows(triples, vocab)
        .groupBy(terms.instance("o", vocab).alias("instance"))
        .agg(F.sum("weight").alias("count"))
        .orderBy(F.col("count").desc(), F.col("instance"))
    )


def object_counts_in_range(triples: DataFrame, lo: int, hi: int, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Every row of a video range counted by the stripped name of its object, largest first."""
    return (
        filter_by_video_range(triples, lo, hi, vocab)
        .groupBy(terms.object_name_of("o", vocab).alias("object_name"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("object_name"))
    )


def shot_object_counts(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Each shot's histogram of perceived object names, entries sorted by name."""
    counted = (
        perceived_rows(triples, vocab)
        .withColumn("shot", terms.local_name("s", vocab))
        .filter(F.col("shot").isNotNull())
        .groupBy("shot", terms.object_name_of("o", vocab).alias("name"))
        .agg(F.sum("weight").alias("count"))
    )
    return counted.groupBy("shot").agg(F.sort_array(F.collect_list(F.struct("name", "count"))).alias("counts"))


def object_frequencies(tagged: DataFrame, by: Sequence[str] = ("event",), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Perceived mentions (not shots) per group and object name: (*by, object_name, count).

    Every perceived row counts, whatever its subject. ``by=()`` gives one group.
    """
    return (
        perceived_rows(tagged, vocab)
        .groupBy(*by, terms.object_name_of("o", vocab).alias("object_name"))
        .agg(F.sum("weight").alias("count"))
    )


def approx_distinct_instances(tagged: DataFrame, by: Sequence[str] = ("event",), vocab: Vocabulary = DEFAULT,
                              rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct raw perceived objects per group."""
    return (
        tagged.filter(is_perceived(vocab))
        .groupBy(*by)
        .agg(F.approx_count_distinct("o", rsd).cast("double").alias("instance_estimate"))
    )
