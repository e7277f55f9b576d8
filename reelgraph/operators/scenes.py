"""Scenes: runs of neighbouring shots of a video that have the same activity.

A video may hold any number of shots, so no step puts a whole video into one task.
Shots are numbered by a distributed sort. Runs are then found inside blocks of
numbers, and only the runs that touch the edge of a block are joined with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.shared import numbered
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

# Local names of shots, in full: video number and shot number.
SHOT_PATTERN = r"^Video[0-9]{1,9}_Shot[0-9]{1,18}\z"
# Neighbouring shots whose runs are found together.
BLOCK = 100_000


def shot_activities(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct (shot, activity) of all rows about a shot; activity is null in one row of each shot that has other rows."""
    activity = F.when(F.col("p").contains(vocab.activity), terms.activity_name("o", vocab))
    rows = triples.select(terms.local_name("s", vocab).alias("shot"), activity.alias("activity"))
    return rows.filter(F.col("shot").rlike(SHOT_PATTERN)).distinct()


def shots_in_order(shots: DataFrame) -> DataFrame:
    """(shot, video, at): distinct shots, numbered without gaps by video, shot number and name."""
    number = F.regexp_extract("shot", "([0-9]+)$", 1).cast("long")
    named = shots.select("shot").distinct().select("shot", terms.video_of("shot").alias("video"), number.alias("number"))
    return numbered(named, ["video", "number", "shot"], "at").select("shot", "video", "at")


def activity_scenes(triples: DataFrame, vocab: Vocabulary = DEFAULT, block: int = BLOCK) -> DataFrame:
    """(video, activity, first_at, last_at, first_shot, last_shot, shots): every longest run of shots with an activity.

    Neighbours follow each other in the order of shots_in_order(), even where
    numbers between them are missing. first_at and last_at are places in that order.
    """
    shared_dir(triples.sparkSession)
    known = shot_activities(triples, vocab).checkpoint()
    placed = shots_in_order(known).join(known.filter(F.col("activity").isNotNull()), "shot")
    by = ["video", "activity"]

    # In a run, places and row numbers grow alike.
    inside = Window.partitionBy(*by, "block").orderBy("at")
    rows = placed.withColumn("block", F.floor(F.col("at") / block))
    end = F.struct("at", "shot")
    runs = (
        rows.withColumn("run", F.col("at") - F.row_number().over(inside))
        .groupBy(*by, "block", "run")
        .agg(F.min(end).alias("first"), F.max(end).alias("last"))
        .select(*by, "first", "last")
        .checkpoint()
    )
    touches = (F.col("first.at") % block == 0) | (F.col("last.at") % block == block - 1)

    # Two runs at most touch the edges of each block.
    across = Window.partitionBy(*by).orderBy("first.at")
    starts = F.coalesce(F.lag("last.at").over(across) != F.col("first.at") - 1, F.lit(True))
    joined = (
        runs.filter(touches)
        .withColumn("starts", starts.cast("int"))
        .withColumn("scene", F.sum("starts").over(across))
        .groupBy(*by, "scene")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return runs.filter(~touches).unionByName(joined.select(*by, "first", "last")).select(
        *by,
        F.col("first.at").alias("first_at"),
        F.col("last.at").alias("last_at"),
        F.col("first.shot").alias("first_shot"),
        F.col("last.shot").alias("last_shot"),
        (F.col("last.at") - F.col("first.at") + 1).alias("shots"),
    )
