"""Hard negatives: for each anchor and each of its positives, the best different-label rows in a window of scores.

Anchors of a block form a spanning tree of near neighbours. A candidate's score at
a parent, plus or minus the length of the edge times the candidate's norm, bounds its
score at the child. Only candidates whose bounds overlap the window in question are
scored there in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest blocks of anchors and of candidates that meet in a task.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192
# Candidates bounded at a time, which limits the memory of a task.
STEP = 2_048


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Edges (child, parent, length) of a minimum spanning tree, parents first; the root is its own parent."""
    squares = (anchors**2).sum(axis=1)
    nearest, parent = np.full(len(anchors), np.inf), np.zeros(len(anchors), int)
    edges, new = [], 0
    for _ in range(len(anchors)):
        length = 0.0 if not edges else float(np.linalg.norm(anchors[new] - anchors[parent[new]]))
        edges.append((new, int(parent[new]), length))
        away = squares + squares[new] - 2 * anchors @ anchors[new]
        closer = (away < nearest) & (nearest >= 0)
        nearest[closer], parent[closer] = np.maximum(away[closer], 0), new
        nearest[new] = -1  # in the tree
        new = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))
    return edges


def overlapping(
    anchors: np.ndarray, candidates: np.ndarray, window: Callable[[int], tuple[float, float]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates whose bounds overlap its window, as places, with their scores.

    window gives the lowest and highest score that matter to an anchor. It is asked
    when the anchor's turn comes, so it may narrow as scores become known.
    """
    edges = spanning_tree(anchors)
    for start in range(0, len(candidates), STEP):
        some = candidates[start : start + STEP]
        norms = np.linalg.norm(some, axis=1)
        low, high = np.empty((2, len(anchors), len(some)))
        for child, parent, length in edges:
            if child == parent:
                low[child] = high[child] = some @ anchors[child]
            else:
                # Scores are whole numbers; half of one covers rounding.
                reach = length * norms + 0.5
                low[child], high[child] = low[parent] - reach, high[parent] + reach
            least, most = window(child)
            near = np.flatnonzero((high[child] >= least) & (low[child] <= most))
            if len(near):
                scores = (some @ anchors[child])[near] if 2 * len(near) > len(some) else some[near] @ anchors[child]
                low[child, near] = high[child, near] = scores
                yield child, start + near, scores


def stacked(rows: pd.DataFrame, scale: int) -> np.ndarray:
    """The rows' vectors with components floor(scale * x)."""
    return np.floor(scale * np.stack(rows["embedding"].to_list()).astype("f8"))


def first_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        may = np.flatnonzero(scores >= least)
    else:
        may = np.arange(len(scores))
    return may[np.lexsort((ids[may], -scores[may]))[:k]]


def positives_in(anchors: pd.DataFrame, others: pd.DataFrame, k: int, scale: int) -> pd.DataFrame:
    """The k highest-scoring others of each anchor."""
    ids, own = others["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    best = [(np.zeros(0, "i8"), np.zeros(0)) for _ in own]

    def window(i: int) -> tuple[float, float]:
        return (best[i][1][-1] if len(best[i][1]) == k else -np.inf), np.inf

    for i, near, scores in overlapping(stacked(anchors, scale), stacked(others, scale), window):
        other = ids[near] != own[i]
        found = np.r_[best[i][0], ids[near][other]], np.r_[best[i][1], scores[other]]
        top = first_of(found[1], found[0], k)
        best[i] = found[0][top], found[1][top]
    return pd.DataFrame(
        {
            "anchor_id": np.repeat(own, [len(found) for found, _ in best]),
            "positive_id": np.concatenate([found for found, _ in best]),
            "positive_score": np.concatenate([scores for _, scores in best]).astype("i8"),
        }
    )


def negatives_in(anchors: pd.DataFrame, others: pd.DataFrame, k: int, scale: int, share: tuple[int, int]) -> pd.DataFrame:
    """For each anchor and positive, the k highest-scoring others of another label within the window of the positive."""
    ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
    own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives = [[(p["positive_id"], p["positive_score"]) for p in found] for found in anchors["positives"]]
    found_rows = []

    def window(i: int) -> tuple[float, float]:
        scores = [score for _, score in positives[i] if score >= 0]
        return (min(scores) * share[0] / 100 - 0.5, max(scores) * share[1] / 100 + 0.5) if scores else (np.inf, -np.inf)

    for i, near, scores in overlapping(stacked(anchors, scale), stacked(others, scale), window):
        different = labels[near] != own_label[i]
        near, scores = near[different], scores[different].astype("i8")
        for positive, score in positives[i]:
            inside = np.flatnonzero((share[0] * score <= 100 * scores) & (100 * scores <= share[1] * score))
            top = inside[first_of(scores[inside], ids[near[inside]], k)]
            found_rows += [(own[i], positive, score, ids[near[at]], scores[at]) for at in top]
    return pd.DataFrame(found_rows, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]).astype("i8")


def blocks_of(rows: Column, size: int) -> Column:
    """How many blocks of at most about size rows so many rows need."""
    return F.greatest(F.ceil(rows / size), F.lit(1)).cast("int")


def met(anchors: DataFrame, others: DataFrame, keys: list[str], compare, schema: str) -> DataFrame:
    """compare(anchors, others) for each pair of blocks that agree on keys.

    Both sides have a column with their number of blocks, anchor_blocks and
    other_blocks. Every pair of blocks is a task of a bounded size.
    """

    def dealt(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = anchors.withColumn("anchor_block", dealt("anchor_blocks")).withColumn("other_block", every("other_blocks"))
    found = others.withColumn("other_block", dealt("other_blocks")).withColumn("anchor_block", every("anchor_blocks"))
    by = [*keys, "anchor_block", "other_block"]
    empty = pd.DataFrame({field.split()[0]: [] for field in schema.split(", ")}, dtype="int64")

    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return empty if left.empty or right.empty else compare(left, right)

    return asked.groupBy(*by).cogroup(found.groupBy(*by)).applyInPandas(both, schema)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of each anchor's hard negatives.

    vectors has vec_id, embedding and label. Anchors are the rows whose vec_id is
    divisible by every. A score is the inner product of vectors with components
    floor(scale * x). An anchor's positives are its highest-scoring other rows of the
    same label. For each of them, the highest-scoring rows of other labels are
    returned whose score is between the two percentages share of the positive's.
    Ties go to the smaller vec_id.

    Rows without vec_id or label take no part, nor do vectors that are null or hold a
    null or non-finite component; vectors of different length aren't compared. Of
    anchors with the same vec_id one is used, while repeated candidates all count.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    valid = valid.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.size("embedding").alias("width"))
    asked = valid.where(F.col("vec_id") % every == 0).groupBy("vec_id")
    asked = asked.agg(F.min(F.struct("label", "width", "embedding")).alias("row")).select(F.col("vec_id").alias("vec_id"), "row.*")

    def sized(anchors: DataFrame, others: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        """Both sides with their numbers of blocks for each key.

        The numbers are broadcast for keys with more than one block only. That is
        one key for each ANCHOR_BLOCK rows at most.
        """
        rows = others.select(*keys, F.lit(None).alias("anchor")).unionByName(anchors.select(*keys, F.lit(1).alias("anchor")))
        n_anchors = F.count("anchor")
        sizes = rows.groupBy(*keys).agg(
            blocks_of(n_anchors, ANCHOR_BLOCK).alias("anchor_blocks"), blocks_of(F.count("*") - n_anchors, CANDIDATE_BLOCK).alias("other_blocks")
        )
        many = F.broadcast(sizes.where("anchor_blocks > 1 or other_blocks > 1"))
        return tuple(side.join(many, keys, "left").fillna(1, ["anchor_blocks", "other_blocks"]) for side in (anchors, others))

    same = ["label", "width"]
    schema = "anchor_id long, positive_id long, positive_score long"
    close = met(*sized(asked, valid, same), same, lambda a, b: positives_in(a, b, positives, scale), schema)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = close.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    chosen = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    width = ["width"]
    far = met(*sized(asked.join(chosen, "vec_id"), valid, width), width, lambda a, b: negatives_in(a, b, negatives, scale, share), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
