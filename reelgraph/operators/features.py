"""Feature matrices of shots by object name.

Names found in the data can be many, so their matrix is sparse: each name has a
slot, and each shot lists the slots that are 1. Only a caller's own column list
makes a wide matrix, with one column per name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.filters import is_perceived
from reelgraph.operators.shared import numbered
from reelgraph.vocabulary import DEFAULT, Vocabulary

SHOT_COLUMN = "VideoShotID"


def shot_names(triples: DataFrame, by: Sequence[str] = (), vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct (*by, VideoShotID, name) of the perceived rows with a local shot name."""
    return (
        triples.filter(is_perceived(vocab))
        .select(*by, terms.local_name("s", vocab).alias(SHOT_COLUMN), terms.object_name_of("o", vocab).alias("name"))
        .filter(F.col(SHOT_COLUMN).isNotNull())
        .distinct()
    )


def numbered_names(names: DataFrame) -> DataFrame:
    """(slot, name): the distinct names in ascending order, numbered from 0 without gaps."""
    return numbered(names.select("name").distinct(), ["name"], "slot").select("slot", "name")


def sparse_one_hot(pairs: DataFrame, slots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(*by, VideoShotID, slots): the ascending slots that are 1 for each shot of the pairs."""
    found = pairs.join(slots, "name").groupBy(*by, SHOT_COLUMN)
    return found.agg(F.sort_array(F.collect_list("slot")).alias("slots"))


def one_hot_columns(pairs: DataFrame, names: Sequence[str]) -> DataFrame:
    """VideoShotID and one 0/1 column for each of the caller's names, in the given order."""
    listed = F.when(F.col("name").isin(list(names)), F.col("name"))
    per_shot = pairs.groupBy(SHOT_COLUMN).agg(F.collect_set(listed).alias("found"))
    return per_shot.select(SHOT_COLUMN, *[F.array_contains("found", n).cast("int").alias(n) for n in names])


def last_count(counts: str, name: str) -> Column:
    """The last count that a histogram gives for a name, 0 if it has none."""
    named = F.filter(counts, lambda entry: entry["name"] == name)
    return F.coalesce(F.try_element_at(named, F.lit(-1))["count"], F.lit(0).cast("long"))


def count_matrix(histograms: DataFrame, names: Sequence[str], shot: str = "shot", counts: str = "counts") -> DataFrame:
    """VideoShotID and one count column per given name, in the given order, one row per histogram.

    Absent names are 0, unlisted names are ignored, and case matters. Names are
    looked up within each row, so nothing is shuffled.
    """
    return histograms.select(F.col(shot).alias(SHOT_COLUMN), *[last_count(counts, n).alias(n) for n in names])
