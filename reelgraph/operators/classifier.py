"""Shot event classifier: predict a shot's event class from the objects it shows and hears.

Labels come from the graph itself: a shot inherits the event class of its
video (a 'VideoN type XEvent' statement). Features are the shot's object names,
hashed into sparse vectors, so that no list of names is needed. A multinomial
naive Bayes model trains in one distributed aggregation pass. Whole videos are
held out, by a hash of their name: many objects occur in one video only, and
shots of a video on both sides would give its class away.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.features import SHOT_COLUMN, shot_names
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

HELD_OUT_BUCKETS = 5  # one bucket of videos in five is held out
SLOTS = 1 << 18


def shot_labels(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(video, event_class): the event class of each typed video, by local video name.

    A video typed with two event classes is ambiguous and left unlabelled.
    """
    typed = triples.filter(
        F.col("s").contains("Video")
        & F.col("p").contains(vocab.rdf_type)
        & F.col("o").contains("Event")
        & (F.col("o") != F.lit(vocab.event_class))
    ).select(terms.local_name("s", vocab).alias("video"), F.col("o").alias("event_class"))
    per_video = typed.filter(F.col("video").isNotNull()).groupBy("video").agg(
        F.count_distinct("event_class").alias("n"), F.min("event_class").alias("event_class")
    )
    return per_video.filter(F.col("n") == 1).select("video", "event_class")


def shot_features(triples: DataFrame, vocab: Vocabulary = DEFAULT, slots: int = SLOTS) -> DataFrame:
    """(VideoShotID, video, features): which object names each shot has, hashed into a sparse vector.

    Names that share a slot count as one, so any number of names fits.
    """
    named = shot_names(triples, (), vocab).groupBy(SHOT_COLUMN).agg(F.sort_array(F.collect_set("name")).alias("names"))
    hashed = HashingTF(numFeatures=slots, binary=True, inputCol="names", outputCol="features").transform(named)
    return hashed.select(SHOT_COLUMN, terms.video_of(SHOT_COLUMN).alias("video"), "features")


def shot_event_classifier(triples: DataFrame, vocab: Vocabulary = DEFAULT, smoothing: float = 1.0) -> DataFrame:
    """(shot, event_class, predicted_class, probability, split) for every shot with perceived objects.

    event_class is NULL for shots of unlabelled videos; split is 'train',
    'held_out' or 'unlabelled'. The model is fitted on the 'train' shots only.
    """
    labelled = shot_features(triples, vocab).join(shot_labels(triples, vocab), "video", "left")
    bucket = F.pmod(F.xxhash64("video"), F.lit(HELD_OUT_BUCKETS))
    data = labelled.withColumn(
        "split",
        F.when(F.col("event_class").isNull(), F.lit("unlabelled"))
        .when(bucket == 0, F.lit("held_out"))
        .otherwise(F.lit("train")),
    )
    # Fitting reads the features twice and scoring once more: materialise them
    # once in the shared checkpoint folder (reliable, unlike a local cache).
    shared_dir(data.sparkSession)
    data = data.checkpoint()
    train = data.filter(F.col("split") == "train")
    indexer = StringIndexer(inputCol="event_class", outputCol="label").fit(train)
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label").fit(
        indexer.transform(train)
    )
    scored = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels).transform(
        model.transform(data)
    )
    return scored.select(
        F.col(SHOT_COLUMN).alias("shot"),
        "event_class",
        "predicted_class",
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        "split",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: accuracy on the held-out shots, their number and the share of their most common class."""
    per_class = (
        predictions.filter(F.col("split") == "held_out")
        .groupBy("event_class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((F.col("event_class") == F.col("predicted_class")).cast("long")).alias("hits"),
        )
    )
    return per_class.agg(
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        F.sum("n").alias("shots"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )
