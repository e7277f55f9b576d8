"""Association rules: which sets of objects point to which activity.

Each shot is a basket of its object names and activities. Items that are rare on
their own can't be part of a frequent set, so they are dropped before baskets are
built. At most 1/min_support times the mean basket size are left, which also
bounds the basket of a shot with very many objects. Frequent sets come from
Spark's parallel FP-growth.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions import terms
from reelgraph.operators.filters import is_perceived
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

MIN_SUPPORT = Fraction(1, 100)
# First characters that tell items apart in a basket.
OBJECT, ACTIVITY = "o", "a"
RULE_SCHEMA = "objects array<string>, activity string, shots long, support double, confidence double, lift double"


def shot_items(triples: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(s, item): the distinct perceived object names and decoded activities of each raw subject."""
    acting = F.col("p").contains(vocab.activity)
    items = F.array(
        F.when(is_perceived(vocab), F.concat(F.lit(OBJECT), terms.object_name_of("o", vocab))),
        F.when(acting, F.concat(F.lit(ACTIVITY), terms.activity_name("o", vocab))),
    )
    rows = triples.filter(is_perceived(vocab) | acting)
    return rows.select("s", F.explode(F.array_compact(items)).alias("item")).distinct()


def activity_rules(triples: DataFrame, min_support: Fraction = MIN_SUPPORT, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """(objects, activity, shots, support, confidence, lift) of each object set and activity that meet often enough.

    A rule holds if at least min_support of all shots with an object or an
    activity have the activity and every object of the set. Object sets are
    non-empty, of any size and ascending. A graph without shots has no rules.
    """
    spark = triples.sparkSession
    shared_dir(spark)
    pairs = shot_items(triples, vocab).checkpoint()
    shots = pairs.agg(F.count_distinct("s")).first()[0]
    if not shots:
        return spark.createDataFrame([], RULE_SCHEMA)
    least = max(1, -(-shots * min_support.numerator // min_support.denominator))
    frequent = pairs.groupBy("item").count().filter(F.col("count") >= least).select("item")
    baskets = pairs.join(frequent, "item", "left_semi").groupBy("s").agg(F.collect_set("item").alias("items"))
    # FP-growth takes a share of the baskets; half a shot less keeps rounding from raising the limit.
    share = (least - 0.5) / max(1, baskets.count())
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, share)).fit(baskets).freqItemsets

    def named(kind: str):
        chosen = F.filter("items", lambda item: item.startswith(kind))
        return F.sort_array(F.transform(chosen, lambda item: F.substring(item, 2, 2147483647)))

    sets = found.select(named(OBJECT).alias("objects"), named(ACTIVITY).alias("activities"), F.col("freq").alias("shots")).checkpoint()
    both = sets.filter((F.size("objects") > 0) & (F.size("activities") == 1))
    alone = sets.filter(F.size("activities") == 0).select("objects", F.col("shots").alias("with_objects"))
    acting = sets.filter((F.size("objects") == 0) & (F.size("activities") == 1)).select(
        F.col("activities")[0].alias("activity"), F.col("shots").alias("with_activity")
    )
    rules = both.withColumn("activity", F.col("activities")[0]).join(alone, "objects").join(acting, "activity")
    confidence = F.col("shots") / F.col("with_objects")
    return rules.select(
        "objects",
        "activity",
        "shots",
        (F.col("shots") / F.lit(shots)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_activity") / F.lit(shots))).alias("lift"),
    )
