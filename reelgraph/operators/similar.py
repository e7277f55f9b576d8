"""Pairs of shots with nearly the same objects: an exact set-similarity join.

Shots with equal objects form a class, and only classes are compared. Two sets can
only be similar if they share one of their rarest objects, so a class is looked up
by a few of its rarest objects and never by common ones. Sets whose size no other
set comes near, such as the one of a very long shot, drop out before that. Where two
sets meet, their sizes and the places of the object bound what they can share, so
most pairs that aren't similar are dropped before their objects are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.filters import is_perceived
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

# Least similarity: shared objects by all objects of both, in per cent.
PERCENT = 80


def _can_match(size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return (100 * size >= percent * other) & (100 * other >= percent * size)


def _similar(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar if they share so many items."""
    return 100 * shared >= percent * (size + other - shared)


def _sizes_with_partners(classes: DataFrame, percent: int) -> DataFrame:
    """Sizes that another class has or comes near; distinct sizes are few, since all sets share the rows among them."""
    sizes = classes.groupBy("size").agg(F.count("*").alias("n"))
    order = Window.orderBy("size")
    near = _can_match(F.col("size"), F.lag("size").over(order), percent) | _can_match(F.col("size"), F.lead("size").over(order), percent)
    # Different sets of one size share all but one item at most.
    equal = (F.col("n") > 1) & _similar(F.col("size") - 1, F.col("size"), F.col("size"), percent)
    return sizes.withColumn("near", F.coalesce(near, F.lit(False)) | equal).filter("near").select("size")


def pairs_to_compare(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b, size_a, size_b): pairs of sets that can be similar, from distinct rows (set, size, item, sets) of different sets.

    sets is the number of sets that have the item. a is the smaller set; of two equally large ones, the first in order.
    """
    order = Window.partitionBy("set").orderBy("sets", "item")
    # Similar sets of sizes n and more have at least percent * n in common, so they meet in the first of n - percent * n + 1 items.
    looked_up = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    rarest = items.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= looked_up)
    rarest = rarest.withColumn("from_here", F.col("size") - F.col("rank") + 1)
    left, right = (
        rarest.select("item", F.col("set").alias(side), F.col("size").alias(f"size_{side}"), F.col("from_here").alias(f"from_here_{side}"))
        for side in ("a", "b")
    )
    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    # At the first item that both have, they can share what is left of either from there on, and b has an item that a lacks.
    most = F.least("from_here_a", "from_here_b", F.col("size_b") - 1)
    may = left.join(right, "item").filter(ordered & _similar(most, F.col("size_a"), F.col("size_b"), percent))
    return may.select("a", "b", "size_a", "size_b").distinct()


def similar_sets(items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b, shared, size_a, size_b): pairs of sets that are similar, from distinct rows (set, item) of different sets.

    The sets' sizes are known as column size. Each pair comes once, as in pairs_to_compare.
    """
    # Numbers stand for items in the joins, since items can be long texts. They are kept, as a second count could number otherwise.
    frequency = items.groupBy("item").agg(F.count("*").alias("sets")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    items = items.join(frequency, "item").select("set", "size", "sets", F.col("number").alias("item")).checkpoint()
    may = pairs_to_compare(items, percent)
    shared = may.join(items.select(F.col("set").alias("a"), "item"), "a").join(items.select(F.col("set").alias("b"), "item"), ["b", "item"])
    counted = shared.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    return counted.filter(_similar(F.col("shared"), F.col("size_a"), F.col("size_b"), percent))


def similar_shots(triples: DataFrame, vocab: Vocabulary = DEFAULT, percent: int = PERCENT) -> DataFrame:
    """(shot, other_shot, shared_objects, similarity): all pairs of shots whose objects are similar.

    Objects are raw terms that a shot shows or plays. similarity is the number of
    objects that both have by the number that at least one has. Equal sets are
    recognised by their size and 128 bits of hashes.
    """
    shared_dir(triples.sparkSession)
    items = triples.filter(is_perceived(vocab)).select("s", F.col("o").alias("item")).distinct().checkpoint()
    hashes = F.bit_xor(F.xxhash64("item")).alias("hash"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("other_hash")
    members = items.groupBy("s").agg(F.count("*").alias("size"), *hashes).checkpoint()
    key = ["size", "hash", "other_hash"]

    # One member lends its objects to the class, and a number names the class in the joins, since terms are longer.
    classes = members.groupBy(*key).agg(F.min("s").alias("s")).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    compared = classes.join(F.broadcast(_sizes_with_partners(classes, percent)), "size")
    near = similar_sets(items.join(compared.select("s", "set", "size"), "s").select("set", "size", "item").checkpoint(), percent)

    # Members of similar classes, and members of one class, are similar to each other.
    numbered = members.join(compared.select(*key, "set"), key)
    of_a, of_b = (numbered.select(F.col("set").alias(side), F.col("s").alias(name)) for side, name in (("a", "one"), ("b", "two")))
    across = near.join(of_a, "a").join(of_b, "b").select("one", "two", "shared", (F.col("size_a") + F.col("size_b") - F.col("shared")).alias("all"))
    one, two = (members.select(*key, F.col("s").alias(name)) for name in ("one", "two"))
    within = one.join(two, key).filter("one < two").select("one", "two", F.col("size").alias("shared"), F.col("size").alias("all"))
    return across.unionByName(within).select(
        F.least("one", "two").alias("shot"),
        F.greatest("one", "two").alias("other_shot"),
        F.col("shared").alias("shared_objects"),
        (F.col("shared") / F.col("all")).alias("similarity"),
    )
