"""Pack documents into training sequences of a fixed length with little padding.

Texts are encoded; what is longer than a sequence is first cut into full ones.
The remainders are packed best-fit decreasing: the longest first, each into the
open sequence whose free room it leaves smallest. A segment tree over the room
left finds that sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from arenaflow.llm.tokens import text_encoder, with_end

SEQUENCE_TOKENS = 2048
DOCS_PER_GROUP = 50_000
"""Remainders that are packed together; more groups run side by side."""
TEXTS_AT_ONCE = 300


class RoomTree:
    """Open sequences by the room left in them; finds the least room that suffices."""

    def __init__(self, most: int) -> None:
        self._leaves = 1 << most.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._sequences[room].append(sequence)
        node = room + self._leaves
        while node:
            self._open[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest sequence, if any suffices."""
        node = least + self._leaves
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            self._open[node] -= 1
            node >>= 1
        return room, self._sequences[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, numbered from 0, and the offset in it of each piece."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, n_sequences = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found = capacity, n_sequences
            n_sequences += 1
        room, sequences[i] = found
        offsets[i] = capacity - room
        if room > length:
            tree.add(room - length, int(sequences[i]))
    return sequences, offsets


_PIECE = ["start", "length", "ids_crc32", "doc_tokens"]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    A document is the ids of its whole text and ``end_id``; a null text is
    empty. ``start`` and ``length`` say which of them the piece holds,
    ``sequence_id`` and ``offset`` where it stands. Sequences fill up from
    offset 0 without gaps. Rows that share a key are packed each on its own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                ids, bounds = with_end(*encoder.encode(some.column(1).to_pylist()), end_id)
                tokens = np.diff(bounds)
                pieces = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = capacity * (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc])
                length = np.minimum(tokens[doc] - start, capacity)
                first = bounds[doc] + start
                ids = ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(),
                                                            (first + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(tokens[doc])], names=["key", *_PIECE])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if not group:
            return
        pieces = pa.Table.from_batches(group).combine_chunks()
        lengths = pieces["length"].to_numpy()
        sequences, offsets = best_fit_decreasing(lengths, capacity)
        sequences += TaskContext.get().partitionId() << 40
        yield from (pieces.append_column("sequence_id", pa.array(sequences))
                    .append_column("offset", pa.array(offsets)).to_batches())

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, " + ", ".join(f"{name} long" for name in _PIECE)
    groups = docs.count() // DOCS_PER_GROUP + 1
    return (rows.mapInArrow(cut, schema).repartition(groups)
            .mapInArrow(place, schema + ", sequence_id long, offset long")
            .withColumnRenamed("key", key))
