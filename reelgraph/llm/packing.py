"""Best-fit packing of tokenized documents into sequences of a fixed size.

Pieces are dealt out by a hash, so that every partition has a mix of lengths, and
each partition packs its own best-fit. Sequences that are nearly full are final. All
others travel up a tree: partitions meet in ever fewer nodes, each underfull sequence
counts as one item, and best-fit runs again. A level has as many nodes as its
sequences need. The tree ends in a single node, or where a level joins next to
nothing any more, since what is left doesn't fit together.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.common import named, saved
from reelgraph.llm.tokens import Encoder

CAPACITY = 4096
FAN_IN = 8
# A sequence with at most this share of free places is final at once.
NEARLY_FULL = 0.005
# Underfull sequences that meet in a node, about.
NODE_SEQUENCES = 100_000
# With more than one node left, a level must join at least this share of its sequences for another one to follow.
LEAST_GAIN = 0.001
BATCH_BYTES = 8_000_000
# Words encoded in one call.
LINE_WORDS = 200
# Marks that often end a word.
ENDINGS = ".,;:!?*#$%&)"


class WordEncoder(Encoder):
    """Ids of single words as bytes. Forms that differ only in case or in marks at their end share their work."""

    def __init__(self, path: str) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__(path, lambda found: np.array(found.ids, "<u4").tobytes())
        before, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = before.normalize_str if before else str
        # Some letters turn into a letter and a mark, which the tokenizer joins with what follows.
        self.is_letter = functools.cache(lambda char: char.isalpha() and normal(char).isalpha())
        self.ignores_case = before is not None and before.normalize_str("Ab") == "ab"
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        pieces = [piece for piece, _ in split.pre_tokenize_str("ab" + ENDINGS)] if split else []
        self.splits_endings = pieces == ["ab", ENDINGS]
        # Which ids end a part of a text. None count unless every part is sure to end in one.
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def parts(self, word: str) -> tuple[str, str]:
        """The form of a word that is encoded, and the marks that follow it."""
        if self.ignores_case and word.isascii():
            lower = word.lower()
            # The tokenizer looks for added tokens before it changes the case.
            if lower != word and not any(token in lower for token in self.added):
                word = lower
        stem = word.rstrip(ENDINGS) if self.splits_endings else word
        return (stem, word[len(stem) :]) if self.is_letter(stem[-1:]) else (word, "")

    def encoded(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids. Words of letters are encoded a line at a time, which costs less than one by one."""
        others = [word for word in pieces if not word.isalpha()]
        letters = [word for word in pieces if word.isalpha()]
        lines = [letters[i : i + LINE_WORDS] for i in range(0, len(letters), LINE_WORDS)]
        found = self.tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            # With as many parts as words, each word is one part.
            if len(ends) != len(line):
                others += line
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(line, ends.tolist(), strict=True):
                yield word, data[start:end]
                start = end
        yield from super().encoded(others)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        parts = [self.parts(word) for word in words]
        known = self.learn({part for both in parts for part in both})
        return [known[stem] + known[ending] if ending else known[stem] for stem, ending in parts]


@functools.cache
def id_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(path)


def encoded(texts: pa.Array, encoder: WordEncoder, end_id: int) -> Iterator[bytes]:
    """Each text's ids as little-endian 32-bit numbers, followed by end_id."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    ids = pa.array(encoder.encode(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
    at = np.frombuffer(ids.buffers()[1], "<i4", len(ids) + 1) if len(ids) else np.zeros(1, "<i4")
    data = memoryview(ids.buffers()[2] or b"")
    ends = at[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))].tolist()
    start, last = int(at[0]), end_id.to_bytes(4, "little")
    for end in ends:
        yield bytes(data[start:end]) + last
        start = end


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids, cut into pieces of at most capacity tokens.

    Returns doc_id, piece (from 0), start (the document's ids before the piece),
    length and ids (little-endian 32-bit numbers). The tokenizer must drop white
    space, so that words encode alike alone and in a text. A null text has only
    its end_id. Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8")) // BATCH_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
            for low, high in zip(bounds, bounds[1:], strict=False):
                if low < high:
                    found = list(encoded(texts.slice(low, high - low), encoder, end_id))
                    yield pieces_of(batch.column(0).slice(low, high - low), found)

    def pieces_of(doc_ids: pa.Array, found: list[bytes]) -> pa.RecordBatch:
        rows = [(i, k, ids[k : k + 4 * capacity]) for i, ids in enumerate(found) for k in range(0, len(ids), 4 * capacity)]
        place = np.array([k for _, k, _ in rows], "i8") // 4
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array([i for i, _, _ in rows], pa.int64())),
                pa.array((place // capacity).astype("i4")),
                pa.array(place),
                pa.array([len(ids) // 4 for _, _, ids in rows], pa.int64()),
                pa.array([ids for _, _, ids in rows], pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest first, put each item where the least room stays; returns bin numbers and offsets."""
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms: a bin with r free places exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + length
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            open_bins[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def merged(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the sequences of rows together; each keeps its inner order and moves as one item."""
    sizes = rows.groupby("sequence_id", sort=True)["length"].sum()
    bins, offsets = best_fit(sizes.to_numpy(), capacity)
    packed = pd.DataFrame({"old": sizes.index, "bin": bins, "shift": offsets, "size": sizes.to_numpy()})
    packed["new"] = packed.groupby("bin")["old"].transform("min")
    packed["is_open"] = capacity - packed.groupby("bin")["size"].transform("sum") > NEARLY_FULL * capacity
    found = packed.set_index("old").loc[rows["sequence_id"]]
    return rows.assign(
        offset=rows["offset"].to_numpy() + found["shift"].to_numpy(),
        sequence_id=found["new"].to_numpy(),
        is_open=found["is_open"].to_numpy(),
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces, each with a length of 1 to capacity, into as few sequences as best-fit finds.

    Returns the pieces' columns with sequence_id and offset. Offsets in a
    sequence run without gaps from 0. Columns of these names in the input are
    replaced. An empty table gives an empty result.
    """
    own = ("sequence_id", "offset", "is_open")
    rows = pieces.select(*named(c for c in pieces.columns if c.lower() not in own))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    schema = f"{fields}, sequence_id long, offset long, is_open boolean"

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            part = pd.concat(parts, ignore_index=True)
            part["sequence_id"] = (TaskContext.get().partitionId() << 32) + np.arange(len(part), dtype="i8")
            yield merged(part.assign(offset=0), capacity)

    def again(group: pd.DataFrame) -> pd.DataFrame:
        return merged(group.drop(columns="node").sort_values(["sequence_id", "offset"]), capacity)

    def still_open(level: DataFrame) -> tuple[int, int]:
        """Underfull sequences, and partitions of the first level that they began in."""
        return level.where("is_open and offset = 0").agg(F.count("*"), F.count_distinct(F.shiftright("sequence_id", 32))).first()[:]

    level = saved(rows.repartition(F.xxhash64(*named(rows.columns))).mapInPandas(first, schema), "packing")
    done, (left, nodes) = [level.where("not is_open")], still_open(level)
    while nodes > 1 and left > 1:
        nodes = max(-(-nodes // FAN_IN), -(-left // NODE_SEQUENCES))
        # Every level deals anew, so that others meet.
        node = F.pmod(F.xxhash64("sequence_id", F.lit(len(done))), F.lit(nodes)).alias("node")
        level = saved(level.where("is_open").select("*", node).groupBy("node").applyInPandas(again, schema), "packing")
        done.append(level.where("not is_open"))
        before, left = left, still_open(level)[0]
        if nodes > 1 and before - left < LEAST_GAIN * before:
            break
    done.append(level.where("is_open"))
    return functools.reduce(DataFrame.unionByName, done).drop("is_open")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in order, from packed pieces that still carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate(parts, F.lit("").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))
