"""Jobs over the ingested triple store (media_triples) and the event catalogue.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators import (
    activities,
    classifier,
    closure,
    enrich,
    events,
    features,
    filters,
    mining,
    normalize,
    owl,
    profile,
    quality,
    rules,
    scenes,
    similar,
    spellings,
)
from reelgraph.operators.shared import task_count
from reelgraph.plans.outputs import materialize, output_dir
from reelgraph.sources import sinks, tables

# Golf preset of the video-range examples: videos 1 to 100, both inclusive.
GOLF_LO, GOLF_HI = 1, 100


def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.media_triples(spark, tables_dir)


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.tag_events(_triples(spark, tables_dir), tables.event_ranges(spark, tables_dir))


def _tagged_perceived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceived rows only, then tagged: the filter runs next to the scan, before the range join."""
    perceived = _triples(spark, tables_dir).filter(filters.is_perceived())
    return events.tag_events(perceived, tables.event_ranges(spark, tables_dir))


def _event_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.object_frequencies(_tagged_perceived(spark, tables_dir), ("event",))


def _named_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies over shots with a local name only; blank nodes are left out."""
    named = _tagged_perceived(spark, tables_dir).filter(terms.local_name("s").isNotNull())
    return profile.object_frequencies(named, ("event",))


# Filters and projections


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with the derived naming columns."""
    return normalize.normalize_terms(_triples(spark, tables_dir))


def filter_by_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose predicate contains 'hasAural'."""
    return filters.filter_by_predicate(_triples(spark, tables_dir), "hasAural")


def type_and_label_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.type_and_label_triples(_triples(spark, tables_dir))


def object_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.object_triples(_triples(spark, tables_dir))


def filter_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose object contains 'GolfEvent'."""
    return filters.filter_by_object(_triples(spark, tables_dir), "GolfEvent")


def filter_by_video_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of videos 1 to 100 with their video_id."""
    return filters.filter_by_video_range(_triples(spark, tables_dir), GOLF_LO, GOLF_HI)


def perceived_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.perceived_triples(_triples(spark, tables_dir))


def tag_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir)


# Profiles


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_classes(_triples(spark, tables_dir))


def distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_objects(_triples(spark, tables_dir))


def distinct_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_activities(_triples(spark, tables_dir))


def approx_activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_activity_count(_triples(spark, tables_dir))


def object_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each object is seen or heard in the whole graph, by name without index, largest first."""
    return profile.object_frequencies(_triples(spark, tables_dir), ()).orderBy(F.desc("count"), "object_name")


def activity_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored statements that link a shot to an activity."""
    return filters.activity_triples(_triples(spark, tables_dir))


def shots_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shots_by_activity(_triples(spark, tables_dir))


def object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.object_counts(_triples(spark, tables_dir))


def object_counts_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.object_counts_in_range(_triples(spark, tables_dir), GOLF_LO, GOLF_HI)


def shot_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shot_object_counts(_triples(spark, tables_dir))


def object_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named_frequencies(spark, tables_dir)


def approx_distinct_instances_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_instances(_tagged_perceived(spark, tables_dir), ("event",))


# Mining


def frequency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.frequency_stats(_named_frequencies(spark, tables_dir), ("event",))


def score_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.score_objects(_named_frequencies(spark, tables_dir), ("event",))


def classify_axioms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.classify_axioms(_named_frequencies(spark, tables_dir), ("event",))


def describe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axiom candidates of every event: (event, axiom, objects)."""
    return mining.describe_events(_event_frequencies(spark, tables_dir), ("event",))


def axiom_alpha_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.axiom_alpha_sweep(_event_frequencies(spark, tables_dir), mining.SWEEP_ALPHAS, ("event",))


def shot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shot_count(_triples(spark, tables_dir))


def activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.activity_count(_triples(spark, tables_dir))


def shot_count_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.shot_count_by_activity(_triples(spark, tables_dir))


def event_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects of every stored statement pointing at the Event class, duplicates kept."""
    return filters.event_subjects(_triples(spark, tables_dir))


def activities_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event class: the ascending distinct activities of its videos, over the stored graph."""
    return activities.activities_by_event(_triples(spark, tables_dir))


def activity_object_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event and activity: the bag names of every object perceived in the activity's shots."""
    return activities.activity_object_bags(_tagged(spark, tables_dir), ("event",))


def describe_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axiom candidates of every activity of every event, from the objects perceived in its shots."""
    by = ("event", "activity")
    return mining.describe_events(activities.activity_object_counts(_tagged(spark, tables_dir), ("event",)), by)


def mine_activity_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object sets that point to an activity, with support, confidence and lift."""
    return rules.activity_rules(_triples(spark, tables_dir))


def activity_scenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of neighbouring shots of a video with the same activity: their first and last shot and their length."""
    found = scenes.activity_scenes(_triples(spark, tables_dir))
    return found.select("video", "activity", "first_shot", "last_shot", "shots")


def similar_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of shots that share at least four fifths of their objects, such as retakes."""
    return similar.similar_shots(_triples(spark, tables_dir))


def resolve_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of labels that are probably spellings of one name, with the number of terms that carry each."""
    return spellings.similar_labels(_triples(spark, tables_dir))


# Lookups and activity profiles


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to labelled objects summed by label, largest first."""
    t = _triples(spark, tables_dir)
    return enrich.label_counts(t, t, ())


def event_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: references to labelled objects summed by label (labels from the whole store)."""
    return enrich.event_label_counts(_triples(spark, tables_dir), tables.event_ranges(spark, tables_dir))


def shot_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _triples(spark, tables_dir)
    return enrich.shot_class_counts(t, t)


def shot_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.shot_phrases(_triples(spark, tables_dir))


def event_activity_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activities.activity_object_profile(_tagged(spark, tables_dir), ("event",))


# Features, closure, learning and validation


def one_hot_matrix(spark: SparkSession, tables_dir: str, names_dir: str | None = None) -> DataFrame:
    """(VideoShotID, slots): for each shot with a perceived object, the slots of its object names.

    Each slot is one 0/1 column. The table of slot and name is written to
    names_dir, or to a new folder below the shared one.
    """
    pairs = materialize(features.shot_names(_triples(spark, tables_dir)))
    out = output_dir(spark, "one-hot-names", names_dir)
    features.numbered_names(pairs).write.parquet(out)
    return features.sparse_one_hot(pairs, spark.read.parquet(out))


def event_one_hot_matrices(spark: SparkSession, tables_dir: str, names_dir: str | None = None) -> DataFrame:
    """(event, VideoShotID, slots): as one_hot_matrix, for the shots of each event.

    The written table has event, slot and name: an event's columns are the slots
    of the names found in it.
    """
    pairs = materialize(features.shot_names(_tagged_perceived(spark, tables_dir), ("event",)))
    slots = features.numbered_names(pairs)
    out = output_dir(spark, "event-one-hot-names", names_dir)
    pairs.select("event", "name").distinct().join(slots, "name").select("event", "slot", "name").write.parquet(out)
    return features.sparse_one_hot(pairs, slots, ("event",))


def count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector histograms widened over the caller's feature column list, in its order."""
    cols = tables.feature_columns(spark, tables_dir)
    names = [r["name"] for r in cols.orderBy("pos").collect()]
    return features.count_matrix(tables.shot_histograms(spark, tables_dir), names)


def shot_class_count_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-shot class histograms of the graph, widened over the caller's class column list."""
    cols = tables.class_columns(spark, tables_dir)
    names = [r["name"] for r in cols.orderBy("pos").collect()]
    return features.count_matrix(shot_class_counts(spark, tables_dir), names)


def event_type_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closure.type_closure(_triples(spark, tables_dir))


def shot_event_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classifier.shot_event_classifier(_triples(spark, tables_dir))


def term_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.term_quality_report(_triples(spark, tables_dir))


def unresolved_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and behaviours that shots refer to but that lack a label or class, most used first."""
    return quality.unresolved_terms(_triples(spark, tables_dir))


def audit_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each detector version and object name against the annotations."""
    return quality.audit_detector(tables.shot_histograms(spark, tables_dir), _triples(spark, tables_dir))


# OWL/XML export


def _golf_perceived(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges = tables.event_ranges(spark, tables_dir).filter(F.col("event") == "Golf")
    rows = filters.perceived_triples(_triples(spark, tables_dir))
    return events.tag_events(rows, ranges)


def _export(spark: SparkSession, frags: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = output_dir(spark, job, out_dir)
    kept = materialize(frags)
    sinks.write_text(kept.select("fragment"), out)
    return kept


def export_class_assertions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class assertions of the distinct instances seen or heard in golf videos, saved as text."""
    frags = owl.class_assertions(_golf_perceived(spark, tables_dir))
    return _export(spark, frags, "class-assertions", out_dir)


def export_property_assertions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    frags = owl.property_assertions(_golf_perceived(spark, tables_dir))
    return _export(spark, frags, "property-assertions", out_dir)


def export_declarations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    frags = owl.declarations(_golf_perceived(spark, tables_dir))
    return _export(spark, frags, "declarations", out_dir)


def export_event_owl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three kinds of fragments for every event, written as one text folder per event and kind."""
    out = output_dir(spark, "event-owl", out_dir)
    rows = events.tag_events(filters.perceived_triples(_triples(spark, tables_dir)), tables.event_ranges(spark, tables_dir))
    by = ("event",)
    # The three kinds share one scan: the tagged rows' names are kept once
    # (a few short columns, far smaller than the store) and read three times.
    # Writing a folder per event and kind sorts each task's fragments, so the
    # names are dealt to as many tasks as the store needs.
    named = materialize(owl.owl_terms(rows, by).repartition(task_count(rows), "subject", "instance"))
    frags = (
        owl.class_fragments(named, by).select("event", F.lit("class").alias("kind"), "fragment")
        .unionByName(owl.property_fragments(named, by).select("event", F.lit("property").alias("kind"), "fragment"))
        .unionByName(owl.declaration_fragments(named, by).select("event", F.lit("declaration").alias("kind"), "fragment"))
    )
    kept = materialize(frags)
    sinks.write_text(kept, out, partition_by=["event", "kind"])
    return kept
