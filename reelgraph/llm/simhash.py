"""Near-duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within the radius agree on some blocks of bits, so only fingerprints
that share such blocks meet in a task. There they are compared bit-sliced: bit
planes are stored vertically, 64 fingerprints to a machine word, and carry-save
counters add up the distances of a whole plane at once. A comparison stops as
soon as every distance exceeds the radius.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import named, part_of, saved
from reelgraph.llm.components import components

SHINGLE_WORDS = 4
RADIUS = 4
# Blocks of bits on which two fingerprints in one bucket agree.
SHARED_BLOCKS = 2
# Larger buckets are split, and each pair of parts is compared in a task of its own.
MAX_BUCKET = 16_384


def fingerprint_of(text: str, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A-Z are lower-cased, and words end at space, tab and line breaks. A bit is set
    if it is set in over half of the shingles' XXH64 values (seed 42). Texts of
    fewer words than a shingle have one shingle, and texts without words give 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False)) if len(found) >= size else [b" ".join(found)]
    hashes = np.fromiter(map(functools.partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """fingerprint_of() as a column; null counts as empty."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, size) for t in texts.fillna("")], dtype="int64")

    return compute(text)


def block_masks(radius: int, shared: int) -> list[int]:
    """Masks of which at least one is equal in any two fingerprints within radius."""
    count = radius + shared
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of machine words; bit i of row b is bit b of values[i]. One spare word ends each row."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    room = np.zeros((64, 8 * (-(-len(values) // 64) + 1)), np.uint8)
    room[:, : packed.shape[1]] = packed
    return room.view("<u8")


def within(planes: np.ndarray, steps: range, alive: np.ndarray, radius: int) -> np.ndarray:
    """Of the values set in alive, those within radius of the value so many places on; a row for each step.

    All steps lie between the same two multiples of 64.
    """
    words, width = steps[0] // 64, alive.shape[1]
    bits = np.array([step % 64 for step in steps], np.uint64)[:, None]
    counters = [np.zeros_like(alive) for _ in range(radius.bit_length() + 1)]
    for plane in range(64):
        low, high = planes[plane, words : words + width], planes[plane, words + 1 : words + 1 + width]
        carry = planes[plane, :width] ^ ((low >> bits) | (high << (np.uint64(63) - bits) << np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        alive = alive & ~carry
        if plane % 16 == 15:
            alive &= ~exceeds(counters, radius)
            if not alive.any():
                break
    return alive


def exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the number held in the counters' bits, lowest first, is over radius."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal &= counters[i]
        else:
            over |= equal & counters[i]
            equal &= ~counters[i]
    return over


def bit_rows(flags: list[np.ndarray], width: int) -> np.ndarray:
    """Each row of flags as width machine words, zeros beyond its end."""
    rows = np.zeros((len(flags), 8 * width), np.uint8)
    for row, flag in zip(rows, flags, strict=True):
        packed = np.packbits(flag, bitorder="little")
        row[: len(packed)] = packed
    return rows.view("<u8")


def linked(values: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within radius in the same bucket; both arrays are ordered by bucket.

    Each value links to the first one of its group, so there are fewer links than values.
    """
    label = np.arange(len(values))
    planes = bit_planes(values)
    longest = int(np.unique(buckets, return_counts=True)[1].max(initial=0))
    for start in range(0, longest, 64):
        steps = range(max(start, 1), min(start + 64, longest))
        if not steps:
            break
        same = bit_rows([buckets[:-step] == buckets[step:] for step in steps], planes.shape[1] - 1 - start // 64)
        found = within(planes, steps, same, radius)
        row, at = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
        other = at + steps[0] + row
        while len(open_ := np.flatnonzero(label[at] != label[other])):
            at, other = at[open_], other[open_]
            a, b = label[at], label[other]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():
                label = label[label]
    joined = np.flatnonzero(label != np.arange(len(values)))
    return values[joined], values[label[joined]]


def links_within(values: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[pd.DataFrame]:
    """linked() for many buckets at once, taking buckets of about the same size together."""
    order = np.argsort(buckets, kind="stable")
    values, buckets = values[order], buckets[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(buckets)])
    size_class = np.repeat(np.ceil(np.log2(np.maximum(sizes, 1))).astype(int), sizes)
    for k in range(1, int(size_class.max(initial=0)) + 1):
        rows = size_class == k
        if rows.any():
            a, b = linked(values[rows], buckets[rows], radius)
            yield pd.DataFrame({"a": a, "b": b})


def close_pairs(prints: DataFrame, radius: int = RADIUS, shared: int = SHARED_BLOCKS) -> DataFrame:
    """Links (a, b) between distinct values of prints.fingerprint that join all values within radius.

    Groups of close values are joined without listing all their pairs.
    """
    masks = block_masks(radius, shared)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    placed = prints.select("fingerprint", F.inline(keys))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        bucket = rows.groupby(["mask", "bits"], sort=False).ngroup().to_numpy()
        large = np.bincount(bucket)[bucket] > MAX_BUCKET
        yield rows[large].rename(columns={"fingerprint": "a", "bits": "b"})[["a", "b", "mask"]]
        for found in links_within(rows["fingerprint"].to_numpy()[~large], bucket[~large], radius):
            yield found.assign(mask=-1)

    def compare_parts(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["a"].drop_duplicates().to_numpy()
        a, b = linked(values, np.zeros(len(values), int), radius)
        return pd.DataFrame({"a": a, "b": b})

    met = saved(placed.repartition("mask", "bits").mapInPandas(compare, "a long, b long, mask int"), "close-pairs")
    waiting = met.where("mask >= 0")
    parts = waiting.groupBy("mask", "b").agg(F.ceil(F.count("*") / MAX_BUCKET).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int")
    pairs = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    split = waiting.join(parts, ["mask", "b"]).select("a", "b", "mask", own.alias("own"), pairs.alias("other"))
    split = split.select("a", "b", "mask", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    rest = split.groupBy("mask", "b", "low", "high").applyInPandas(compare_parts, "a long, b long")
    return met.where("mask < 0").select("a", "b").unionByName(rest).distinct()


def near_duplicates(docs: DataFrame, radius: int = RADIUS, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in radius bits or fewer are linked, and
    component_id is the smallest doc_id reachable over links. Null texts count as
    empty. Rows without a doc_id take part, and their group's id is null if no
    other row has one. Repeated rows stay repeated.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")), "fingerprints")
    prints = prints.withColumn("part", part_of("doc_id"))
    # The parts that occur are kept beside each value, so that rows of a frequent one needn't meet in one task.
    by_part = prints.groupBy("fingerprint", "part").agg(F.min("doc_id").alias("first"))
    distinct = by_part.groupBy("fingerprint").agg(F.min("first").alias("first"), F.collect_set("part").alias("parts"))
    roots = components(close_pairs(distinct, radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", "parts", F.coalesce("root", "fingerprint").alias("root"), part_of("fingerprint").alias("root_part")
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"), F.collect_set("root_part").alias("root_parts"))
    smallest = smallest.select("root", "component_id", F.explode("root_parts").alias("root_part"))
    named = placed.join(smallest, ["root", "root_part"]).select("fingerprint", "component_id", F.explode("parts").alias("part"))
    return prints.join(named, ["fingerprint", "part"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, radius: int = RADIUS, size: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller doc_id; columns unchanged.

    Rows with the same doc_id count as one document, and rows without one stay.
    """
    extra = near_duplicates(docs, radius, size).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*named(docs.columns))
