"""Transitive closure of class membership (video -> event class -> Event, and so on).

Semi-naive iteration: each round extends only the pairs found in the round
before by one type edge. The extending edges are those whose subject is
itself a class (it appears as the object of some edge); that relation is
small next to the instance edges and is broadcast when a size check allows,
so the large frontier is never shuffled to meet it. Each round's result is
checkpointed to cut lineage; a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.filters import type_triples
from reelgraph.session import shared_dir
from reelgraph.vocabulary import DEFAULT, Vocabulary

MAX_BROADCAST_EDGES = 1_000_000


def type_closure(
    triples: DataFrame,
    vocab: Vocabulary = DEFAULT,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
) -> DataFrame:
    """(s, class_term, depth): every class reachable from s along type edges, with the shortest depth.

    Cycles end; a subject that reaches itself yields itself. Rounds go on until
    nothing new is found, so chains may have any length.
    """
    spark = triples.sparkSession
    shared_dir(spark)
    edges = type_triples(triples, vocab).select("s", "o").distinct().checkpoint()
    class_edges = edges.join(edges.select(F.col("o").alias("s")).distinct(), "s", "left_semi").select(
        F.col("s").alias("via"), F.col("o").alias("next")
    ).checkpoint()
    small = class_edges.limit(max_broadcast_edges + 1).count() <= max_broadcast_edges
    step_edges = F.broadcast(class_edges) if small else class_edges

    found = edges.select("s", F.col("o").alias("class_term"), F.lit(1).alias("depth"))
    frontier = found
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        candidates = (
            frontier.join(step_edges, frontier["class_term"] == step_edges["via"])
            .select("s", F.col("next").alias("class_term"))
            .distinct()
        )
        fresh = candidates.join(found, ["s", "class_term"], "left_anti").withColumn("depth", F.lit(depth))
        # Each round is written once; the union only refers to the rounds before it.
        frontier = fresh.checkpoint()
        found = found.unionByName(frontier)
    return found
