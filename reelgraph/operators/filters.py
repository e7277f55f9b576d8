"""Selections of triples by predicate, object or video range.

Every test is a case-sensitive substring test, which Spark pushes into the
Parquet scan as a StringContains filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.vocabulary import DEFAULT, Vocabulary


def filter_by_predicate(triples: DataFrame, fragment: str) -> DataFrame:
    """Rows whose predicate contains ``fragment``."""
    return triples.filter(F.col("p").contains(fragment))


def filter_by_object(triples: DataFrame, fragment: str) -> DataFrame:
    """Rows whose object contains ``fragment``, under any predicate."""
    return triples.filter(F.col("o").contains(fragment))


def type_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Class-membership rows: the predicate holds the full rdf:type IRI."""
    return filter_by_predicate(triples, vocab.rdf_type)


def label_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Label rows: the predicate holds the full rdfs:label IRI."""
    return filter_by_predicate(triples, vocab.rdfs_label)


def type_and_label_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Type and label rows in one scan, tagged with kind 'type' or 'label'."""
    is_type = F.col("p").contains(vocab.rdf_type)
    is_label = F.col("p").contains(vocab.rdfs_label)
    return triples.filter(is_type | is_label).select(
        F.when(is_type, F.lit("type")).otherwise(F.lit("label")).alias("kind"), "s", "p", "o"
    )


def activity_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows linking a shot to an activity."""
    return filter_by_predicate(triples, vocab.activity)


def is_object_predicate(vocab: Vocabulary = DEFAULT) -> Column:
    return terms.contains_any("p", [vocab.aural, vocab.visual, vocab.what_object])


def object_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows linking a shot to an object it shows, hears or acts on; each row once."""
    return triples.filter(is_object_predicate(vocab))


def perceived_weight(vocab: Vocabulary = DEFAULT) -> Column:
    """How many times a row counts among the perceived rows: once per matching word.

    A predicate holding both 'hasVisual' and 'hasAural' counts twice, as in the
    bag union of the two selections.
    """
    return F.col("p").contains(vocab.visual).cast("long") + F.col("p").contains(vocab.aural).cast("long")


def is_perceived(vocab: Vocabulary = DEFAULT) -> Column:
    return terms.contains_any("p", [vocab.visual, vocab.aural])


def perceived_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Bag union of the visual and the aural rows, from a single scan.

    Rows that match both words are repeated by a generator instead of reading
    the input a second time.
    """
    both = F.col("p").contains(vocab.visual) & F.col("p").contains(vocab.aural)
    cols = triples.columns
    return (
        triples.filter(is_perceived(vocab))
        .withColumn("__copy", F.explode(F.when(both, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))))
        .select(*cols)
    )


def event_triples(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows whose object contains the Event class term, under any predicate."""
    return filter_by_object(triples, vocab.event_class)


def event_subjects(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Subjects of the rows pointing at the Event class, duplicates kept."""
    return event_triples(triples, vocab).select("s")


def with_video_id(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    if "video_id" in triples.columns:
        return triples
    return triples.withColumn("video_id", terms.video_id("s", vocab))


def filter_by_video_range(triples: DataFrame, lo: int, hi: int, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows whose subject's video id lies in [lo, hi], both ends inclusive, with video_id."""
    return with_video_id(triples, vocab).filter(F.col("video_id").between(F.lit(lo), F.lit(hi)))
