"""Quality classifier: a regularised quadratic discriminant over statistics of a text.

A text becomes a few transformed statistics: its length, its words, its repeats and
what characters it has. Each class of labelled texts has a mean and a covariance of
these, and the covariance is shrunk towards that of all classes and towards its own
diagonal. The score compares the log-densities of both classes, which come from
Mahalanobis distances through the inverted Cholesky factors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import saved

# Share of the covariance taken from all classes together, and then from its diagonal alone.
POOLED, DIAGONAL = 0.2, 0.1
MARKS = frozenset(b".,;:?'\"()-")


def byte_class(byte: int) -> int:
    """0: lower-case letters and spaces, 1: capitals, 2: digits, 3: common marks, 4: other marks, 5: bytes beyond ASCII."""
    char = chr(byte)
    if byte > 127:
        return 5
    if char.isupper():
        return 1
    if char.isdigit():
        return 2
    if char.islower() or char.isspace():
        return 0
    return 3 if byte in MARKS else 4


CLASS_OF_BYTE = np.eye(6)[[byte_class(byte) for byte in range(256)]]


def statistics_of(text: str) -> list[float]:
    """Transformed statistics of a whole text; logarithms and roots bring them nearer to normal distributions."""
    data, words = text.encode(), text.split()
    if not words:
        return [0.0] * 13
    size, n_words = len(data), len(words)
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    _, capitals, digits, marks, symbols, _ = np.sqrt(histogram @ CLASS_OF_BYTE / size)
    shares = histogram[histogram > 0] / size
    lengths = np.fromiter(map(len, words), float, n_words)
    return [
        np.log1p(n_words),
        np.log1p(lengths.mean()),
        np.log1p(lengths.std()),
        capitals,
        digits,
        marks,
        symbols,
        -(shares * np.log2(shares)).sum(),
        np.sqrt(sum(map(str.__eq__, words, words[1:])) / n_words),
        np.log(len(set(words)) / n_words),
        sum(map(str.isalpha, words)) / n_words,
        np.log(len(zlib.compress(data, 1)) / size),
        np.log1p(size / (1 + histogram[10])),
    ]


def statistics(text: Column) -> Column:
    """statistics_of() as a column of arrays; null counts as empty."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics_of(text) for text in texts.fillna("")])

    return compute(text)


def class_moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """For each label, the sums of products of all statistics and of a constant 1.

    Tasks add up their own rows, so the driver receives one small matrix for each
    label, whatever the number of rows.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for rows in batches:
            for label, part in rows.groupby("label"):
                known = np.stack(part["stats"].to_list())
                known = np.hstack([np.ones((len(known), 1)), known])
                totals[label] = totals.get(label, 0) + known.T @ known
        for label, total in totals.items():
            yield pd.DataFrame({"label": label, "cell": np.arange(total.size), "total": total.ravel()})

    cells = labelled.select("label", "stats").mapInPandas(add_up, "label int, cell int, total double")
    found: dict[int, list[float]] = {}
    for row in cells.groupBy("label", "cell").agg(F.sum("total").alias("total")).orderBy("label", "cell").collect():
        found.setdefault(row["label"], []).append(row["total"])
    return {label: np.reshape(cells, (int(len(cells) ** 0.5), -1)) for label, cells in found.items()}


def learn(labelled: DataFrame, pooled: float = POOLED, diagonal: float = DIAGONAL) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """Mean, inverted Cholesky factor and log-weight of each label, from rows of label (0 or 1) and stats."""
    moments = class_moments(labelled)
    counts = {label: total[0, 0] for label, total in moments.items()}
    means = {label: total[0, 1:] / counts[label] for label, total in moments.items()}
    spreads = {label: total[1:, 1:] - counts[label] * np.outer(means[label], means[label]) for label, total in moments.items()}
    rows = sum(counts.values())
    together = sum(spreads.values())
    found = {}
    for label, spread in spreads.items():
        shrunk = ((1 - pooled) * spread + pooled * together) / ((1 - pooled) * counts[label] + pooled * rows)
        # Statistics that never vary get a little room of their own.
        spare = np.diag(np.diag(together) / rows + 1e-6)
        factor = np.linalg.cholesky((1 - diagonal) * shrunk + diagonal * spare)
        found[label] = means[label], np.linalg.inv(factor), np.log(counts[label] / rows) - np.log(np.diag(factor)).sum()
    return found


def log_density(stats: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Log-density of each row of statistics in one class, up to a constant."""
    mean, whiten, weight = model
    return weight - (((stats - mean) @ whiten.T) ** 2).sum(axis=1) / 2


def quality_score(stats: Column, classes: dict[int, tuple[np.ndarray, np.ndarray, float]]) -> Column:
    """How likely label 1 is, 0 to 1, by the mean difference of the log-densities for each statistic.

    Where only one label was learnt, all texts get it; where none was, they get 0.5.
    """
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))

    @F.pandas_udf("double")
    def compute(column: pd.Series) -> pd.Series:
        known = np.stack(column.to_list()) if len(column) else np.zeros((0, len(classes[0][0])))
        lead = (log_density(known, classes[1]) - log_density(known, classes[0])) / known.shape[1]
        return pd.Series(1 / (1 + np.exp(-np.clip(lead, -700, 700))))

    return compute(stats)


def score_documents(docs: DataFrame, labels: DataFrame, pooled: float = POOLED, diagonal: float = DIAGONAL) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    labels has doc_id and quality (0 or 1; rows with other values are ignored). A
    third of the documents, fixed by doc_id, is held out: nothing is learnt from
    them, so that their labels can judge the scores. Only text decides a score. Null
    texts count as empty, and texts without words are scored like the others.
    Repeated rows stay repeated. Each text is read once: its statistics are written,
    and both learning and scoring start from there.
    """
    third = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    known = saved(docs.select("doc_id", third.alias("held_out"), statistics(F.col("text")).alias("stats")), "quality-statistics")
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    classes = learn(known.where("not held_out").join(marked, "doc_id"), pooled, diagonal)
    scored = known.select("doc_id", "held_out", quality_score(F.col("stats"), classes).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
