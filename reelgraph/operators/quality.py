"""Validation of a triple store: rows that fail ingest or a naming rule, terms without a label or
class, and how well an external detector agrees with the annotations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.filters import is_object_predicate, is_perceived
from reelgraph.operators.shared import task_count
from reelgraph.sources.lines import ERROR
from reelgraph.vocabulary import DEFAULT, Vocabulary

# An escape that the decoder leaves as text: '\u' without four hex digits, a
# high surrogate not followed by a low one, or a low surrogate not preceded
# by a high one.
BAD_ESCAPE = (
    r"\\u(?![0-9a-fA-F]{4})"
    r"|\\u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2})"
    r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2})\\u[dD][c-fC-F][0-9a-fA-F]{2}"
)

RULES = ("error_row", "no_video_id", "no_local_subject", "no_property", "bad_escape")


def rule_checks(vocab: Vocabulary = DEFAULT) -> dict[str, Column]:
    """Boolean failure test of each rule on a row (s, p, o)."""
    return {
        "error_row": F.col("s") == F.lit(ERROR),
        "no_video_id": terms.video_id("s", vocab).isNull(),
        "no_local_subject": terms.local_name("s", vocab).isNull(),
        "no_property": terms.property_name("p", vocab).isNull(),
        "bad_escape": F.col("p").contains(vocab.activity) & F.col("o").rlike(BAD_ESCAPE),
    }


def term_quality_report(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(rule, failed_rows): one row per rule, all always present, from a single pass."""
    checks = rule_checks(vocab)
    counts = triples.agg(*[F.count_if(checks[r]).alias(r) for r in RULES])
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed_rows")) for r in RULES])
    return counts.select(F.inline(pairs))


def unresolved_terms(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(term, mentions, no_label, no_class): objects and behaviours in use that lack a label or class, most used first.

    Only objects need a class. Each row tells something about the term it
    refers to, or about the term that it labels or types. Both kinds are counted
    by term in one aggregation, so the store is read once and never joined. The
    rows are dealt by term first: each task then counts a bounded share of them.
    """
    tasks = task_count(triples)
    order = (F.desc("mentions"), F.asc("term"))
    is_object = is_object_predicate(vocab)
    refers = is_object | F.col("p").contains(vocab.what_behavior)
    labels, types = F.col("p").contains(vocab.rdfs_label), F.col("p").contains(vocab.rdf_type)

    def fact(term: str, mentions: int, **flags: Column) -> Column:
        named = [flags.get(flag, F.lit(False)).alias(flag) for flag in ("is_object", "labelled", "typed")]
        return F.struct(F.col(term).alias("term"), F.lit(mentions).alias("mentions"), *named)

    facts = F.array(
        F.when(refers, fact("o", 1, is_object=is_object)),
        F.when(labels | types, fact("s", 0, labelled=labels, typed=types)),
    )
    by_term = (
        triples.filter(refers | labels | types)
        .select(F.inline(F.array_compact(facts)))
        .repartition(tasks, "term")
        .groupBy("term")
        .agg(F.sum("mentions").alias("mentions"), *[F.bool_or(c).alias(c) for c in ("is_object", "labelled", "typed")])
    )
    return (
        by_term.filter(F.col("mentions") > 0)
        .select("term", "mentions", (~F.col("labelled")).alias("no_label"), (F.col("is_object") & ~F.col("typed")).alias("no_class"))
        .filter(F.col("no_label") | F.col("no_class"))
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
    )


def audit_detector(histograms: DataFrame, triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Agreement of detected and annotated objects, per detector version (``model``) and object name.

    Names are compared in lower case, annotated ones without their index. A name
    counts once in a shot, and detections with a count of 0 don't count. The
    three shot counts say where a name is in both sources or in one only.
    Precision and recall are NULL where nothing was detected or annotated.
    Histograms of one shot by the same model count as one.
    """
    entries = histograms.select("shot", "model", F.inline("counts"))
    detected = entries.filter((F.col("count") > 0) & (F.col("name") != "")).select(
        "shot", "model", F.lower("name").alias("object_name"), F.lit(True).alias("detected"), F.lit(False).alias("annotated")
    )
    name = F.lower(F.regexp_replace(terms.indexed_name("o", vocab), r"[0-9]+\z", ""))
    annotated = (
        triples.filter(is_perceived(vocab))
        .select(terms.local_name("s", vocab).alias("shot"), name.alias("object_name"))
        .filter(F.col("object_name") != "")
        .distinct()
        .join(histograms.select("shot", "model").distinct(), "shot")
        .select("shot", "model", "object_name", F.lit(False).alias("detected"), F.lit(True).alias("annotated"))
    )
    by_shot = detected.unionByName(annotated).groupBy("shot", "model", "object_name").agg(
        F.bool_or("detected").alias("detected"), F.bool_or("annotated").alias("annotated")
    )
    counts = by_shot.groupBy("model", "object_name").agg(
        F.count_if(F.col("detected") & F.col("annotated")).alias("both_shots"),
        F.count_if(~F.col("annotated")).alias("detected_only_shots"),
        F.count_if(~F.col("detected")).alias("annotated_only_shots"),
    )
    both = F.col("both_shots")
    return counts.select(
        "*",
        F.try_divide(both, both + F.col("detected_only_shots")).alias("detection_precision"),
        F.try_divide(both, both + F.col("annotated_only_shots")).alias("detection_recall"),
    )
