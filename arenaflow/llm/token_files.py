"""Token ids in compact files: Simple-8b words, readable from any block.

The format: Parquet rows in ascending document order, one for each document.
``words`` holds 64-bit little-endian words. The low 4 bits of a word are its
selector, which says how many ids the other 60 bits hold and how wide each is.
Every ``BLOCK`` ids begin a new word, whose number is in ``block_words``, so a
reader can decode all blocks side by side, or only some of them. Selector 15
is an escape for a value of more than 60 bits: the word holds its low 60 bits,
``escapes`` its high 4 bits. Each file's rows also say at which id of the file
a document starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from arenaflow.llm.tokens import text_encoder, with_end

BLOCK = 128
#: How many values a word holds, and their width in bits, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 60])
ESCAPE = 15
TEXTS_AT_ONCE = 500
PIECE_LIMIT = 1_000_000
"""Pieces of text whose ids a worker remembers."""


def pack(values: np.ndarray, bounds: np.ndarray):
    """Simple-8b words of several sequences that stand in one array.

    Returns the words, the number of each sequence's first word, the first word
    of every block, each sequence's first block, and the escapes with their
    sequences' bounds.
    """
    values = values.astype(np.uint64)
    lengths = np.diff(bounds)
    n_blocks = -(-lengths // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(n_blocks)))
    sequence = np.repeat(np.arange(len(lengths)), n_blocks)
    begin = bounds[sequence] + BLOCK * (np.arange(len(sequence)) - first_block[sequence])
    size = np.minimum(bounds[sequence + 1] - begin, BLOCK)

    bits = np.zeros(len(values), np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        bits += (np.uint8(step) * ((values >> bits.astype(np.uint64)) >= np.uint64(1) << np.uint64(step)))
    bits += 1
    column = np.arange(BLOCK)
    inside = column < size[:, None]
    grid = np.full((len(sequence), BLOCK + COUNTS[0]), 255, np.uint8)
    grid[:, :BLOCK][inside] = bits
    widest = grid[:, :BLOCK].copy()
    selectors = np.where(widest > 60, np.uint8(ESCAPE), np.uint8(13))
    for n in range(2, COUNTS[0] + 1):
        np.maximum(widest, grid[:, n - 1:n - 1 + BLOCK], out=widest)
        for selector in np.flatnonzero(COUNTS == n):
            selectors[widest <= WIDTHS[selector]] = selector

    opens = np.zeros((len(sequence), BLOCK), bool)  # where each block's words begin
    live, at = np.arange(len(sequence)), np.zeros(len(sequence), np.int64)
    while len(live):
        opens[live, at] = True
        at = at + COUNTS[selectors[live, at]]
        more = at < size[live]
        live, at = live[more], at[more]
    word_starts = np.flatnonzero(opens[inside])
    chosen = selectors[inside][word_starts]
    word_of = np.repeat(np.arange(len(word_starts)), np.diff(np.append(word_starts, len(values))))
    shift = 4 + (np.arange(len(values)) - word_starts[word_of]) * WIDTHS[chosen][word_of]
    words = chosen.astype(np.uint64)
    if len(values):
        words |= np.bitwise_or.reduceat(values << shift.astype(np.uint64), word_starts)
    escaped = word_starts[chosen == ESCAPE]
    return (words, np.searchsorted(word_starts, bounds), np.searchsorted(word_starts, begin),
            first_block, (values[escaped] >> np.uint64(60)).astype(np.uint8),
            np.searchsorted(escaped, bounds))


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of Simple-8b words."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    word_of = np.repeat(np.arange(len(words)), counts)
    place = np.arange(len(word_of)) - (ends - counts)[word_of]
    width = WIDTHS[selectors]
    shift = (4 + place * width[word_of]).astype(np.uint64)
    mask = ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))[word_of]
    values = words[word_of] >> shift & mask
    if len(escapes):
        values[(ends - 1)[selectors == ESCAPE]] |= escapes.astype(np.uint64) << np.uint64(60)
    return values


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of an array as a binary column."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer((bounds * data.itemsize).astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, with ``end_id`` after it, to files under the new folder ``path``.

    Documents are in ascending order of ``key``, a null first; rows that share a
    key keep the order in which they are read. A null text is empty. Files are
    named in order too, and ``file`` numbers them.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, PIECE_LIMIT)
        file, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                ids, bounds = with_end(*encoder.encode(some.column(1).to_pylist()), end_id)
                words, first_word, block_words, first_block, escapes, first_escape = pack(ids, bounds)
                block_words = block_words - np.repeat(first_word[:-1], np.diff(first_block))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(some.num_rows, file, np.int32)),
                     pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                     _binaries(words, first_word),
                     _binaries(block_words.astype(np.uint32), first_block),
                     _binaries(escapes, first_escape)],
                    names=["key", "file", "start_in_file", "n_tokens", "words", "block_words",
                           "escapes"])
                start += int(bounds[-1])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("read"))
    kind = dict(rows.dtypes)["key"]
    (rows.repartitionByRange("key", "read").sortWithinPartitions("key", "read")
     .select("key", "text")
     .mapInArrow(encoded, f"key {kind}, file int, start_in_file long, n_tokens long, "
                          "words binary, block_words binary, escapes binary")
     .write.parquet(path))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: each document's place among all ids and a checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = [], []
            for words, escapes in zip(batch.column(3), batch.column(4)):
                ids = unpack(np.frombuffer(words.as_buffer(), np.uint64),
                             np.frombuffer(escapes.as_buffer(), np.uint8)).astype("<u4")
                sums.append(zlib.crc32(ids))
                counts.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["key", "file", "start_in_file", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    kind = dict(files.dtypes)["key"]
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.groupBy("file").agg(F.sum("n_tokens").alias("_in_file"))
               .select("file", F.coalesce(F.sum("_in_file").over(before), F.lit(0)).alias("_before")))
    return (files.select("key", "file", "start_in_file", "words", "escapes")
            .mapInArrow(decoded, f"key {kind}, file int, start_in_file long, n_tokens long, "
                                 "ids_crc32 long")
            .join(offsets, "file")
            .select("key", (F.col("_before") + F.col("start_in_file")).alias("start"), "n_tokens",
                    "ids_crc32"))
