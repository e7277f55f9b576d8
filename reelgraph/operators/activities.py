"""Activities: which activities each event has, and which objects appear with them.

Both sides of every join are counted down to one row per join key and value
before the shuffle, so a shot holding a large share of the rows reaches the
join as one row per distinct object name, and pair counts are products of
counts rather than materialised pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.filters import is_object_predicate, is_perceived, perceived_weight
from reelgraph.operators.profile import expand_counts
from reelgraph.operators.shared import side
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary


def _event_class_activities(triples: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(event_class, activity): typed videos paired with the decoded activities of their shots.

    One pass finds the distinct classes and activity terms of each video. They are
    few and are kept, so that both sides start from them. Names are decoded last,
    once for each event class and term.
    """
    shared_dir(triples.sparkSession)
    of_video = F.col("s").contains("Video")
    typed = of_video & F.col("p").contains("type") & F.col("o").contains("Event")
    acting = of_video & F.col("p").contains(vocab.activity) & F.col("o").contains("Activity")
    name = terms.local_name("s", vocab)
    # A row may be both; it then counts under the subject's own name and under its video.
    entries = F.array(
        F.when(typed, F.struct(name.alias("video"), F.lit(True).alias("is_class"))),
        F.when(acting, F.struct(terms.video_of(name).alias("video"), F.lit(False).alias("is_class"))),
    )
    found = (
        triples.filter(typed | acting)
        .select(F.explode(entries).alias("e"), F.col("o").alias("term"))
        .select("e.video", "e.is_class", "term")
        .filter(F.col("video").isNotNull())
        .distinct()
        .checkpoint()
    )
    classes = found.filter("is_class").select("video", F.col("term").alias("event_class"))
    acts = found.filter("not is_class").select("video", F.col("term").alias("activity_term"))
    pairs = classes.join(acts, "video").select("event_class", "activity_term").distinct()
    return pairs.select("event_class", terms.activity_name("activity_term", vocab).alias("activity")).filter(F.col("activity").isNotNull())


def activities_by_event(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(event_class, activities): ascending distinct activities of the videos typed with each event class."""
    return (
        _event_class_activities(triples, vocab)
        .groupBy("event_class")
        .agg(F.sort_array(F.collect_set("activity")).alias("activities"))
    )


def activity_count_by_event(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(event_class, activity_count): distinct activities per event class."""
    return (
        _event_class_activities(triples, vocab)
        .groupBy("event_class")
        .agg(F.count_distinct("activity").alias("activity_count"))
    )


def activity_object_counts(tagged: DataFrame, by: Sequence[str] = ("event",), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, activity, object_name, count): how often each activity meets each perceived object in its shots.

    Activity and perceived rows are paired on the local shot name within each
    group, repeats included; object_name is the bag name.

    Both sides come from one aggregation of the input: each (shot, bag name,
    activity) is counted once as a perceived mention and once as an activity
    row. The sides select by those counts, so their plans agree up to the
    shuffle and Spark reads the input once and reuses the exchange.
    """
    perceived = is_perceived(vocab)
    acting = F.col("p").contains(vocab.activity)
    named = (
        tagged.filter(perceived | acting)
        .select(
            *by,
            terms.local_name("s", vocab).alias("shot"),
            F.when(perceived, terms.bag_name(terms.local_name("o", vocab), vocab)).alias("value"),
            F.when(acting, terms.activity_name("o", vocab)).alias("activity"),
            perceived_weight(vocab).alias("w"),
        )
        .filter(F.col("shot").isNotNull())
    )
    counted = named.groupBy(*by, "shot", "value", "activity").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("w")).otherwise(F.lit(0))).alias("n"),
        F.count_if(F.col("activity").isNotNull()).alias("m"),
    )
    seen = counted.filter(side("n", "m")).groupBy(*by, "shot", "value").agg(F.sum("n").alias("n"))
    acts = counted.filter(side("m", "n")).groupBy(*by, "shot", "activity").agg(F.sum("m").alias("m"))
    return (
        acts.join(seen, [*by, "shot"])
        .groupBy(*by, "activity", F.col("value").alias("object_name"))
        .agg(F.sum(F.col("n") * F.col("m")).alias("count"))
    )


def activity_object_bags(tagged: DataFrame, by: Sequence[str] = ("event",), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, activity, objects): bag names of the perceived objects of each activity's shots.

    ``objects`` holds one entry per pair of an activity row and a perceived row, ascending.
    """
    pair_counts = activity_object_counts(tagged, by, vocab).withColumnRenamed("object_name", "value")
    return (
        pair_counts.groupBy(*by, "activity")
        .agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("pairs"))
        .select(*by, "activity", expand_counts("pairs").alias("objects"))
    )


def activity_object_profile(tagged: DataFrame, by: Sequence[str] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(*by, activity_term, activity, shot_count, object_total, counts) per raw activity term.

    Each activity row is paired with each object row (shown, heard or acted on)
    of the same raw subject. object_total is the number of pairs, counts the
    pairs per object name (largest first, then by name), and shot_count the
    number of activity rows whose decoded name equals the term's, whatever
    the spelling. Terms without any pair have no row. A paired term whose name
    can't be decoded has a NULL activity and a shot_count of 0.
    """
    # One aggregation feeds every side (see activity_object_counts): rows are
    # counted per (subject, object name, activity term) as object rows and as
    # activity rows, and each side selects by its count.
    is_obj = is_object_predicate(vocab)
    acting = F.col("p").contains(vocab.activity)
    counted = (
        tagged.filter(is_obj | acting)
        # The joins below need these keys; testing them here keeps all sides alike.
        .filter(functools.reduce(Column.__and__, [F.col(c).isNotNull() for c in (*by, "s")]))
        .groupBy(
            *by,
            "s",
            F.when(is_obj, terms.object_name_of("o", vocab)).alias("name"),
            F.when(acting, F.col("o")).alias("activity_term"),
        )
        .agg(F.count_if(is_obj).alias("n"), F.count_if(acting).alias("m"))
    )
    objs = counted.filter(side("n", "m")).groupBy(*by, "s", "name").agg(F.sum("n").alias("n"))
    acts = counted.filter(side("m", "n")).groupBy(*by, "s", "activity_term").agg(F.sum("m").alias("m"))
    # As an aggregate, the name can be tested without a filter moving below the shared count.
    name = F.max(terms.activity_name("activity_term", vocab)).alias("activity")
    per_name = (
        acts.join(objs, [*by, "s"])
        .groupBy(*by, "activity_term", "name")
        .agg(F.sum(F.col("n") * F.col("m")).alias("count"))
    )
    hist = per_name.groupBy(*by, "activity_term").agg(
        F.sum("count").alias("object_total"),
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("k"), "name", "count"))).alias("h"),
    )
    hist = hist.select(
        *by,
        "activity_term",
        terms.activity_name("activity_term", vocab).alias("activity"),
        "object_total",
        F.transform("h", lambda x: F.struct(x["name"].alias("name"), x["count"].alias("count"))).alias("counts"),
    )
    per_term = acts.groupBy(*by, "activity_term").agg(F.sum("m").alias("m"), name)
    shots = per_term.groupBy(*by, "activity").agg(F.sum("m").alias("shot_count"))
    shot_count = F.coalesce("shot_count", F.lit(0).cast("long")).alias("shot_count")
    return hist.join(shots, [*by, "activity"], "left").select(
        *by, "activity_term", "activity", shot_count, "object_total", "counts"
    )
