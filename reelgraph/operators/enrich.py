"""Lookups of labels and classes for the objects that shots refer to.

Lookup relations (entity -> label, entity -> class) grow with the data, so
they are joined with ordinary shuffle joins, never collected. Both sides are
counted per join key first; a repeated lookup row multiplies the count
instead of duplicating rows. Rows are dealt by that key to as many tasks as the
input needs, and the join keeps this layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.events import tag_events
from reelgraph.operators.filters import (
    is_object_predicate,
    is_perceived,
    label_triples,
    object_triples,
    perceived_weight,
    type_triples,
)
from reelgraph.operators.shared import side, task_count
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary


def _entity_counts(rows: DataFrame, refs: tuple[Column, Column, Column], lookups: Column) -> DataFrame:
    """(entity, other, n, k) from one pass over rows that hold both references and lookups.

    ``refs`` is (condition, other column, weight): a reference row counts its
    weight under (o, other). A lookup row counts one under (s, o). A row that
    is both gives both entries.
    """
    ref_cond, ref_other, ref_weight = refs
    entries = F.array(
        F.when(ref_cond, F.struct(F.col("o").alias("entity"), ref_other.cast("string").alias("other"),
                                  ref_weight.cast("long").alias("n"), F.lit(0).cast("long").alias("k"))),
        F.when(lookups, F.struct(F.col("s").alias("entity"), F.col("o").alias("other"),
                                 F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("k"))),
    )
    return (
        rows.filter(ref_cond | lookups)
        .select(F.explode(entries).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("e.*")
        .repartition(task_count(rows), "entity")
        .groupBy("entity", "other")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    )


def label_counts(
    objects_from: DataFrame,
    labels_from: DataFrame,
    by: Sequence[str] = (),
    vocab: Vocabulary = DEFAULT,
    ordered: bool = True,
) -> DataFrame:
    """(*by, label, count): references to labelled objects, summed by label.

    Object rows (shown, heard or acted on) of ``objects_from`` are counted per
    raw object; each label row of ``labels_from`` whose subject is such an
    object adds that count to its label. Unlabelled objects drop out, an
    object with two labels counts under both, a repeated label row twice.
    """
    if objects_from is labels_from and not by:
        # One input for both sides: count it once (see reelgraph.operators.shared).
        counted = _entity_counts(
            objects_from,
            (is_object_predicate(vocab), F.lit(None), F.lit(1)),
            F.col("p").contains(vocab.rdfs_label),
        )
        refs = counted.filter(side("n", "k")).select("entity", "n")
        labels = counted.filter(side("k", "n")).select("entity", F.col("other").alias("label"), "k")
    else:
        tasks = task_count(objects_from, labels_from)
        refs = (
            object_triples(objects_from, vocab)
            .select(*by, F.col("o").alias("entity"))
            .repartition(tasks, "entity")
            .groupBy(*by, "entity")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        labels = (
            label_triples(labels_from, vocab)
            .select(F.col("s").alias("entity"), F.col("o").alias("label"))
            .repartition(tasks, "entity")
            .groupBy("entity", "label")
            .agg(F.count(F.lit(1)).alias("k"))
        )
    out = refs.join(labels, "entity").groupBy(*by, "label").agg(F.sum(F.col("n") * F.col("k")).alias("count"))
    if ordered:
        out = out.orderBy(*by, F.col("count").desc(), F.col("label"))
    return out


def event_label_counts(triples: DataFrame, ranges: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(event, label, count): as label_counts, for the references of each event; labels come from all rows.

    References are counted per object and video and labels per object in one pass.
    The counts are kept, and only they meet the event catalogue.
    """
    shared_dir(triples.sparkSession)
    tasks = task_count(triples)
    counted = _entity_counts(
        triples, (is_object_predicate(vocab), terms.video_id("s", vocab), F.lit(1)), F.col("p").contains(vocab.rdfs_label)
    ).checkpoint()
    refs = tag_events(counted.filter("n > 0").select("entity", "n", F.col("other").cast("int").alias("video_id")), ranges)
    refs = refs.repartition(tasks, "entity").groupBy("event", "entity").agg(F.sum("n").alias("n"))
    labels = counted.filter("k > 0").select("entity", F.col("other").alias("label"), "k").repartition(tasks, "entity")
    return refs.join(labels, "entity").groupBy("event", "label").agg(F.sum(F.col("n") * F.col("k")).alias("count"))


def shot_class_counts(perceived_from: DataFrame, types_from: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(shot, counts): perceived objects per raw class, counted on raw terms and then shortened.

    Same-named classes from two namespaces stay two entries; entries are
    sorted by name, then count.
    """
    tasks = task_count(perceived_from) if perceived_from is types_from else task_count(perceived_from, types_from)
    if perceived_from is types_from:
        # One input for both sides: count it once (see reelgraph.operators.shared).
        counted = _entity_counts(
            perceived_from,
            (is_perceived(vocab), F.col("s"), perceived_weight(vocab)),
            F.col("p").contains(vocab.rdf_type),
        )
        refs = counted.filter(side("n", "k")).select("entity", F.col("other").alias("s"), "n")
        classes = counted.filter(side("k", "n")).select("entity", F.col("other").alias("class_term"), "k")
    else:
        refs = (
            perceived_from.filter(is_perceived(vocab))
            .select(F.col("o").alias("entity"), "s", perceived_weight(vocab).alias("n"))
            .repartition(tasks, "entity")
            .groupBy("entity", "s")
            .agg(F.sum("n").alias("n"))
        )
        classes = (
            type_triples(types_from, vocab)
            .select(F.col("s").alias("entity"), F.col("o").alias("class_term"))
            .repartition(tasks, "entity")
            .groupBy("entity", "class_term")
            .agg(F.count(F.lit(1)).alias("k"))
        )
    # Dealt by shot once, for the counts per raw subject and for the histograms.
    per_class = (
        refs.join(classes, "entity")
        .select(terms.local_name("s", vocab).alias("shot"), "s", "class_term", (F.col("n") * F.col("k")).alias("count"))
        .filter(F.col("shot").isNotNull())
        .repartition(tasks, "shot")
        .groupBy("shot", "s", "class_term")
        .agg(F.sum("count").alias("count"))
    )
    named = per_class.select("shot", terms.local_name("class_term", vocab).alias("name"), "count").filter(F.col("name").isNotNull())
    return named.groupBy("shot").agg(F.sort_array(F.collect_list(F.struct("name", "count"))).alias("counts"))


def shot_phrases(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(shot, phrase): labels of each subject's behaviours, then acted-on objects, joined by '-'.

    A target's label is its smallest label (code-point order), else the raw
    target. Within each kind, pieces are ordered by raw target; repeated rows
    repeat. Labels keep their quotes and escapes.

    One pass counts the pieces and finds the labels; both are kept together and
    then joined, so the input is read once.
    """
    shared_dir(triples.sparkSession)
    is_behavior, is_label = F.col("p").contains(vocab.what_behavior), F.col("p").contains(vocab.rdfs_label)
    is_piece = is_behavior | F.col("p").contains(vocab.what_object)
    piece = F.struct(F.col("o").alias("target"), "s", F.when(is_behavior, 0).otherwise(1).alias("kind"), F.lit(None).cast("string").alias("label"))
    label = F.struct(F.col("s").alias("target"), F.lit(None).cast("string").alias("s"), F.lit(2).alias("kind"), F.col("o").alias("label"))
    found = (
        triples.filter(is_piece | is_label)
        .select(F.inline(F.filter(F.array(F.when(is_piece, piece), F.when(is_label, label)), lambda entry: entry.isNotNull())))
        .groupBy("target", "s", "kind")
        .agg(F.count("*").alias("count"), F.min("label").alias("label"))
        .checkpoint()
    )
    labels = found.filter("kind = 2").select("target", "label")
    named = found.filter("kind < 2").drop("label").join(labels, "target", "left").withColumn("label", F.coalesce("label", "target"))
    grouped = named.groupBy("s").agg(
        F.sort_array(F.collect_list(F.struct("kind", "target", "label", "count"))).alias("parts")
    )
    words = F.flatten(F.transform("parts", lambda x: F.array_repeat(x["label"], x["count"].cast("int"))))
    return grouped.select(
        terms.local_name("s", vocab).alias("shot"), F.array_join(words, "-").alias("phrase")
    ).filter(F.col("shot").isNotNull())
