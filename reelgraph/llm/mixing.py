"""Mix sources to target weights, with exact quotas for every output shard.

Each source gets a target in words. Its documents lie in a random but fixed
order, cut into blocks. The source gives as many whole rounds of its documents as
fit into its target, and then a part of one more round, up to the block and the
document where the target is reached. A splitting tree halves the drawn blocks of
all sources among the output shards by the multivariate hypergeometric law, as if
blocks were dealt out at random, so every shard has its exact number of blocks.
Shards draw disjoint blocks and are shuffled inside.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import named, saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_ROUNDS = 2
SHARDS = 64
SEED = 11
# A document's place in its source's order has LEVELS digits of BITS bits each; the first digit is its block.
BITS, LEVELS = 10, 3
BLOCKS = 1 << BITS
# Documents of a source that may change sides to meet its target more closely.
CHANGES = 4


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST_ROUNDS) -> list[float]:
    """Split share times all sizes by weight, none above most times its own size; the excess goes to the others by weight."""
    found = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            found[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return found


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks among shards; rows are shards, and their sums differ by one block at most."""
    if shards == 1:
        return quotas[None, :]
    total, left = int(quotas.sum()), shards // 2
    part = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.vstack([split_blocks(part, left, rng), split_blocks(quotas - part, shards - left, rng)])


def place(doc_id: Column) -> Column:
    """A document's place in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED)), 64 - BITS * LEVELS)


def size_of(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def cut_places(rows: DataFrame, plan: list[dict]) -> None:
    """Set, for each source, the place below which documents add up to what its last round needs.

    Each step reads the sums of one more digit, 1,024 for each source. At last a few
    documents change sides, one at a time: the one that brings its source nearest.
    """
    session = rows.sparkSession
    for source in plan:
        source["cut"], source["changed"] = 0, []

    def state() -> DataFrame:
        fields = [(s["number"], s["cut"], float(s["need"]), s["changed"]) for s in plan]
        return F.broadcast(session.createDataFrame(fields, "number int, cut long, need double, changed array<long>"))

    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        near = rows.join(state(), "number").where(F.shiftright("place", shift + BITS) == F.col("cut"))
        sums = near.groupBy("number", F.shiftright("place", shift).alias("digit")).agg(F.sum("size").alias("words"))
        by_source = sums.groupBy("number").agg(F.sort_array(F.collect_list(F.struct("digit", "words"))).alias("cells"))
        found = {row["number"]: row["cells"] for row in by_source.toLocalIterator()}
        for source in plan:
            source["cut"] <<= BITS
            last = source["cut"] + BLOCKS - 1
            for cell in found.get(source["number"], []):
                if cell["words"] > source["need"]:
                    last = cell["digit"]
                    break
                source["need"] -= cell["words"]
            source["cut"] = last
    gain = F.when(F.col("place") < F.col("cut"), -F.col("size")).otherwise(F.col("size"))
    off = F.abs(F.col("need") - gain)
    for _ in range(CHANGES):
        better = rows.join(state(), "number").where((off < F.abs("need")) & ~F.array_contains("changed", F.col("place")))
        best = F.min_by(F.struct("place", gain.alias("gain")), F.struct(off, "place"))
        for row in better.groupBy("number").agg(best.alias("best")).toLocalIterator():
            plan[row["number"]]["changed"].append(row["best"]["place"])
            plan[row["number"]]["need"] -= row["best"]["gain"]


def source_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """One row for each source: its size and target, whole rounds, the cut of the last one, and the shards' block bounds.

    Sources are ordered by code point, null last, and take the weights in turn.
    The driver holds one entry for each source, as it holds their weights.
    """
    sized = docs.select("source", place(F.col("doc_id")).alias("place"), size_of(F.col("text")).alias("size"))
    sized = saved(sized, "mix-sizes")
    totals = sorted(
        sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or "")
    )
    sizes = [row["size"] for row in totals]
    plan = [
        {"number": i, "source": row["source"], "size": row["size"], "target": target}
        for i, (row, target) in enumerate(zip(totals, targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))]), strict=True))
    ]
    for source in plan:
        source["rounds"] = int(source["target"] // source["size"]) if source["size"] else 0
        source["need"] = source["target"] - source["rounds"] * source["size"]
    session = docs.sparkSession
    names = session.createDataFrame([(s["source"], s["number"]) for s in plan], "of_source string, number int")
    numbered = sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("of_source"))).select("number", "place", "size")
    cut_places(numbered, plan)
    # Blocks of whole rounds, then those of the last one up to the cut.
    quotas = np.array([s["rounds"] * BLOCKS + (s["cut"] >> BITS * (LEVELS - 1)) + 1 for s in plan], np.int64)
    bounds = np.cumsum(split_blocks(quotas, shards, np.random.default_rng(SEED)), axis=0) if plan else []
    rows = [
        (s["source"], s["size"], s["target"], s["rounds"], s["cut"], s["changed"], [int(b) for b in bounds[:, s["number"]]]) for s in plan
    ]
    schema = "of_source string, source_size long, target double, rounds int, cut long, changed array<long>, bounds array<long>"
    return session.createDataFrame(rows, schema)


def drawn(docs: DataFrame, keep: list[str], weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The columns to keep as struct doc, source_size, target, and the shard of each copy that the mix takes.

    Documents are taken whole, so a source's words come near its target. Null
    texts have no words, rows with the same doc_id are drawn together, and the
    same input gives the same mix.
    """
    plan = source_plan(docs, weights, shards)
    rows = docs.select(F.struct(*named(keep)).alias("doc"), "source", "text", place(F.col("doc_id")).alias("place"))
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source")))
    again = (F.col("place") < F.col("cut")) != F.array_contains("changed", F.col("place"))
    copies = F.col("rounds") + F.when(again, 1).otherwise(0)
    block = F.shiftright("place", BITS * (LEVELS - 1))
    # A document that was added at last may lie beyond the last block; it joins the last shard.
    shard = lambda copy: F.least(F.size(F.filter("bounds", lambda b: b <= copy * BLOCKS + block)), F.lit(shards - 1))
    every = F.transform(F.sequence(F.lit(0), F.lit(MOST_ROUNDS)), lambda copy: F.struct(copy.alias("copy"), shard(copy).alias("shard")))
    return rows.select("doc", "text", "place", "source_size", "target", F.slice(every, 1, copies).alias("copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    found = drawn(docs, ["doc_id"]).withColumn("size", size_of(F.col("text")))
    return found.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), F.col("copies.shard").alias("shards")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The mixed documents with their columns unchanged, shard by shard and shuffled in each; copies are rows.

    A shard takes as many tasks as its rows need: each holds a range of its shuffled order.
    """
    rows = drawn(docs, docs.columns, weights, shards).select("doc", "place", F.inline("copies"))
    order = ["shard", F.xxhash64("place", "copy")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*")
