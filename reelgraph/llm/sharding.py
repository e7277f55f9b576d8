"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree. At each level every child draws a number from the
document's id and its own name, scaled by its weight, and the smallest draw wins.
A child's draw depends on nothing else, so rows move only into subtrees whose
weight grew and out of those whose weight shrank.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (region, rack, shard number, weight) of each shard.
Layout = list[tuple[str, str, int, float]]

LEVELS = 3
RACK_SHARDS = 4
REGION_SHARDS = 8
# Parts of a shard whose rows are numbered independently.
CELLS = 256


def even_layout(shards: int) -> Layout:
    """Shards of weight 1, filling one rack and region after the other.

    A shard that opens a new region takes rows only into itself. One that joins
    an open region also draws rows into that region's other shards.
    """
    return [(f"region{i // REGION_SHARDS}", f"rack{i // RACK_SHARDS}", i, 1.0) for i in range(shards)]


def children(layout: Layout) -> Column:
    """The tree as a map from each inner node to its children's names and weights; a node weighs as much as its shards."""
    tree: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for region, rack, shard, weight in layout:
        path = ["", f"/{region}", f"/{region}/{rack}", f"/{region}/{rack}/{shard}"]
        for parent, child in zip(path, path[1:], strict=False):
            tree[parent][child] += weight
    entries = []
    for parent, below in tree.items():
        nodes = (F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in below.items() if weight > 0)
        entries += [F.lit(parent), F.array(*nodes)]
    return F.create_map(*entries)


def shard_of(key: Column, layout: Layout) -> Column:
    """The shard number of a key; null keys all go to one shard."""
    tree, node = children(layout), F.lit("")
    for _ in range(LEVELS):
        # The upper 53 bits of the hash give a number above 0 and up to 1.
        uniform = lambda child: (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / math.pow(2, 53)
        draws = F.transform(
            tree[node], lambda child: F.struct((-F.log(uniform(child)) / child["weight"]).alias("draw"), child["name"].alias("name"))
        )
        node = F.array_min(draws)["name"]
    return F.substring_index(node, "/", -1).cast("int")


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in no task with a whole shard.

    Expects the columns key and shard; adds slot. Cells of a shard are counted
    first, and each then starts where the one before it ends. There are CELLS
    counts for each shard.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")
    counts = rows.select("shard", cell.alias("cell")).groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(key)) - 1
    numbered = rows.withColumn("cell", cell).withColumn("place", place)
    slot = (F.col("start") + F.col("place")).alias("slot")
    return numbered.join(F.broadcast(starts), ["shard", "cell"]).select(*rows.columns, slot)


def place_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of each document, and its shard with one shard more, as even_layout places it.

    The law is `key`: only doc_id and the layout decide. Null texts have no bytes,
    and repeated rows share a shard but not a slot.
    """
    text = F.coalesce("text", F.lit(""))
    layout = even_layout(shards)
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), layout).alias("shard"),
        shard_of(F.col("doc_id"), even_layout(shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "doc_id")


def write_shards(docs: DataFrame, path: str, layout: Layout) -> None:
    """Write the documents below path, one folder for each shard."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), layout)).write.partitionBy("shard").parquet(path)
