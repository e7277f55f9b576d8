"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Places where tokens of both tokenizers end are shared cuts. They are found by divide
and conquer: a common end near the middle splits an interval, and both halves are
searched in turn. An interval without a common end is a group, whose tokens only
match as a whole.

Both tokenizers end a token wherever a word meets a following space. These cuts are
known beforehand, so each distinct piece between them is encoded and aligned once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import saved
from reelgraph.llm.tokens import WHITE_SPACE

# A piece starts with a space and ends before a space that follows something else than white space. The last one takes what is left.
WORD = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+"
PIECE = re.compile(f"{WORD}(?:(?! ){WORD})*(?:[{WHITE_SPACE}]+$)?|[{WHITE_SPACE}]+")
# A worker forgets its pieces when their links and groups as text take more places than this.
MAX_KNOWN = 15_000_000
BATCH_CHARS = 2_000_000
# Up to so many distinct id pairs are broadcast; more are joined by a shuffle.
MAX_BROADCAST_PAIRS = 1_000_000

# Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(byte): byte for byte in PRINTABLE}
BYTE_OF |= {chr(0x100 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Common ends of two ascending arrays of token ends, ascending, each as the numbers of tokens of a and b before it.

    known holds the common ends that are known beforehand, in the same form; the last
    one covers all tokens. All intervals of a step are searched together. Each looks
    for a common end at its middle and then ever farther from it.
    """
    before = np.vstack([[[0, 0]], known[:-1]])
    waiting = np.column_stack([before[:, 0], known[:, 0], before[:, 1], known[:, 1], np.zeros(len(known), "i8")])
    found = []
    while len(waiting):
        a_low, a_high, b_low, b_high, step = waiting.T
        # An interval's last end is its own. Without another one of each side, it is a group.
        is_group = (step >= 2 * (a_high - a_low)) | (a_high - a_low == 1) | (b_high - b_low == 1)
        found.append(waiting[is_group][:, [1, 3]])
        waiting = waiting[~is_group]
        a_low, a_high, b_low, b_high, step = waiting.T
        at = (a_low + a_high - 1) // 2 + np.where(step % 2, 1, -1) * ((step + 1) // 2)
        inside = (at >= a_low) & (at < a_high - 1)
        at = np.where(inside, at, a_low)
        other = np.minimum(np.searchsorted(b, a[at]), len(b) - 1)
        cut = inside & (b[other] == a[at])
        left = np.column_stack([a_low, at + 1, b_low, other + 1, 0 * at])[cut]
        right = np.column_stack([at + 1, a_high, other + 1, b_high, 0 * at])[cut]
        waiting = np.vstack([waiting[~cut] + [0, 0, 0, 0, 1], left, right])
    cuts = np.vstack(found)
    return cuts[np.argsort(cuts[:, 0])]


def filled(values: list, dtype: str) -> np.ndarray:
    """The lists of values joined to one array."""
    return np.fromiter(chain.from_iterable(values), dtype, sum(map(len, values)))


class Aligner:
    """Remembers how pieces of text align under a byte-level and a sentencepiece tokenizer, within a bounded memory."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=pieces)
        tokens = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(BYTE_OF.get(char, 0) for char in tokens.get(i, "")) for i in range(max(tokens) + 1)]
        self.b_bytes = [
            bytes([int(token[3:5], 16)]) if self.b.is_byte(i) else token.replace("▁", " ").encode()
            for i, token in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes))
        self.a_bytes, self.b_bytes = np.array(self.a_bytes, object), np.array(self.b_bytes, object)
        # Ids as text, followed by a comma or by what ends a side of a group.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.texts = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"}
        self.forget()

    def forget(self) -> None:
        self.size = 0
        self.number: dict[str, int] = {}
        # For each piece: its groups as text, its numbers of tokens of a and b, groups and links, and where its links end.
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), "i8")
        self.links = np.zeros(0, "i8")
        # Pieces that the tokens of a or b don't give back.
        self.lost: set[int] = set()

    def learn(self, pieces: set[str]) -> None:
        """Encode and align the pieces that are new."""
        if self.size > MAX_KNOWN:
            self.forget()
        new = [piece for piece in pieces if piece not in self.number]
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            of_a = [found.ids for found in self.a.encode_batch_fast(some, add_special_tokens=False)]
            # The second tokenizer adds the space itself.
            of_b = self.b.encode([piece[1:] for piece in some], num_threads=1)
            self.number.update(zip(some, range(len(self.groups), len(self.groups) + len(some)), strict=True))
            for i in self.lost_of(some, of_a, of_b):
                self.lost.add(len(self.groups) + i)
                # One token of no meaning on both sides keeps the places of the others right.
                of_a[i], of_b[i] = [0], [0]
            self.add(of_a, of_b)

    def lost_of(self, pieces: list[str], of_a: list[list[int]], of_b: list[list[int]]) -> list[int]:
        """Places of the pieces whose bytes the tokens of a or b don't give back."""

        def given_back(some: slice) -> bool:
            data = "".join(pieces[some]).encode()
            sides = ((self.a_bytes, of_a[some]), (self.b_bytes, of_b[some]))
            return all(b"".join(entries[filled(ids, "i8")].tolist()) == data for entries, ids in sides)

        # Most blocks are whole; only the others are compared piece by piece.
        blocks = [slice(low, low + 500) for low in range(0, len(pieces), 500)]
        return [i for block in blocks if not given_back(block) for i in range(len(pieces))[block] if not given_back(slice(i, i + 1))]

    def add(self, of_a: list[list[int]], of_b: list[list[int]]) -> None:
        """Align the tokens of new pieces, all in one line of text."""
        a, b = filled(of_a, "i8"), filled(of_b, "i8")
        known = np.cumsum([[*map(len, of_a)], [*map(len, of_b)]], axis=1).T
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Lost pieces may differ in size; from their end on, both sides count alike again.
        gap = a_ends[known[:, 0] - 1] - b_ends[known[:, 1] - 1]
        if gap.any():
            room = np.maximum(np.diff(gap, prepend=0), 0), np.maximum(-np.diff(gap, prepend=0), 0)
            b_ends += np.repeat(np.cumsum(room[0]), np.diff(known[:, 1], prepend=0))
            a_ends += np.repeat(np.cumsum(room[1]), np.diff(known[:, 0], prepend=0))
        cuts = shared_cuts(a_ends, b_ends, known)
        # Between two neighbouring ends of either side, one token of a and one of b overlap.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        # The groups as text: each side's tokens stand behind what comes before them on the other side.
        parts = np.empty(len(a) + len(b), object)
        group_of_a, group_of_b = np.searchsorted(cuts[:, 0], np.arange(len(a)), "right"), np.searchsorted(cuts[:, 1], np.arange(len(b)), "right")
        a_texts, b_texts = self.texts[","][a], self.texts[","][b]
        a_texts[cuts[:, 0] - 1], b_texts[cuts[:, 1] - 1] = self.texts["|"][a[cuts[:, 0] - 1]], self.texts[";"][b[cuts[:, 1] - 1]]
        parts[np.arange(len(a)) + np.r_[0, cuts[:, 1]][group_of_a]] = a_texts
        parts[np.arange(len(b)) + cuts[group_of_b, 0]] = b_texts
        words, stops = parts.tolist(), known.sum(axis=1).tolist()
        self.groups += ["".join(words[low:high]) for low, high in zip([0, *stops], stops, strict=False)]
        upto = np.searchsorted(cuts[:, 0], known[:, 0], "right"), np.searchsorted(ends, a_ends[known[:, 0] - 1], "right")
        self.counts = np.vstack([self.counts, np.diff(np.column_stack([known, *upto]), axis=0, prepend=0)])
        self.links = np.r_[self.links, links]
        self.size += len(links) + sum(map(len, self.groups[-len(of_a) :]))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of a and b, groups, links, a digest of the groups, and distinct linked ids with their counts."""
        split = [PIECE.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*split))
        link_ends = np.cumsum(self.counts[:, 3])
        for pieces in split:
            numbers = [self.number[piece] for piece in pieces]
            if not numbers or not self.lost.isdisjoint(numbers):
                yield 0, 0, 0, 0, "", np.zeros(0, "i8"), np.zeros(0, "i8")
                continue
            digest = sha256("".join([self.groups[i] for i in numbers])[:-1].encode()).hexdigest()
            counts = self.counts[numbers]
            ends, sizes = link_ends[numbers], counts[:, 3]
            places = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            yield *counts.sum(axis=0).tolist(), digest, *np.unique(self.links[places], return_counts=True)


@functools.cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each Python worker, kept from task to task."""
    return Aligner(byte_level, pieces)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and links of each document.

    Both tokenizers read a space before the text, and strings of special tokens are
    plain text. byte_level is the path of a byte-level tokenizers .json file, pieces
    that of a sentencepiece model that adds the space itself. A group is written as
    ids of the first, a bar and ids of the second, and groups are joined by
    semicolons. links holds each distinct pair of ids whose tokens overlap, with the
    number of times they do. Texts that are null, empty or not given back by the
    tokens of both have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_level, pieces)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            sizes = np.cumsum([len(text) for text in texts]) // BATCH_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for low, high in zip(bounds, bounds[1:], strict=False):
                if low < high:
                    yield rows_of(batch.column(0).slice(low, high - low), list(known.align(texts[low:high])))

    def rows_of(doc_ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
        n_a, n_b, n_groups, n_links, digests, pairs, times = zip(*found, strict=True)
        both = np.concatenate(pairs)
        fields = [pa.array((both >> 32).astype("i4")), pa.array((both & 0xFFFFFFFF).astype("i4")), pa.array(np.concatenate(times).astype("i4"))]
        ends = np.cumsum([0, *map(len, pairs)]).astype("i4")
        links = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
        numbers = [pa.array(column, pa.int64()) for column in (n_a, n_b, n_groups, n_links)]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
        return pa.RecordBatch.from_arrays([doc_ids, *numbers, pa.array(digests), links], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, n: int>>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """a, b, the number of documents that link them, and whether no other b has more with the same a."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    pairs = saved(pairs, "link-counts")
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    return pairs.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("is_best"))


def alignment_report(docs: DataFrame, byte_level: str, pieces: str, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """align_documents() without links, but with n_best and count_sum.

    A pair of ids counts the documents of the whole table that link it. count_sum
    adds this up over a document's links, and n_best is the number of links whose
    count is the highest of their first id. Repeated rows count as documents of their own.
    """
    aligned = align_documents(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id())
    aligned = saved(aligned, "aligned-documents")
    counts = saved(link_counts(aligned), "link-table")
    if counts.count() <= max_broadcast:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
