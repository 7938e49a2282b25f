"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 4 bits differ in at most one bit
in one of three segments. So each fingerprint is indexed under the variants of
its segments in which one bit is left out, pairs that share a variant come
together by an equality join, and the join checks their distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from arenaflow.llm.components import connected_components
from arenaflow.session import scratch_path

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 43), (43, 64))
"""First and end bit of each segment; more than ``MOST_BITS`` / 2 of them, so one has one
differing bit at most."""


def _fingerprint(text: str | None, words: int) -> int:
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(
        starts[:n].tolist(), ends[len(found) - n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        part = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of a text's shingles, as a long.

    Shingles are ``words`` consecutive words with a space between them, in lower
    case (A to Z only), repeats included; a shorter text is one shingle. A bit is
    set if it is set in over half of their XXH64 hashes. A text without words,
    or a null, has fingerprint 0.
    """
    @F.arrow_udf(returnType=LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.as_py(), words) for text in texts], pa.int64())

    return fingerprints(text)


def _bits(first: int, end: int) -> int:
    """A mask of some bits, as a signed 64-bit number."""
    mask = (1 << end) - (1 << first)
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of ``fingerprint`` that differ in 1 to 4 bits.

    Each pair comes out once, at the first variant that both have. The join is
    never a broadcast: Spark estimates the index by the fingerprints it is made
    of, but it has 64 rows for each of them.
    """
    def variant(bit: int, first: int, end: int) -> Column:
        kept = F.col("fingerprint").bitwiseAND(F.lit(_bits(first, end) & ~_bits(bit, bit + 1)))
        return F.struct(F.lit(bit).alias("bit"), kept.alias("rest"))

    variants = [variant(bit, first, end) for first, end in SEGMENTS for bit in range(first, end)]
    index = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.inline(F.array(*variants))))
    a = index.withColumnRenamed("fingerprint", "a")
    b = index.withColumnRenamed("fingerprint", "b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    meeting = None
    for first, end in reversed(SEGMENTS):
        part = apart.bitwiseAND(F.lit(_bits(first, end)))
        bit = F.when(part == 0, F.lit(_bits(first, first + 1))).otherwise(part)
        meeting = bit if meeting is None else F.when(F.bit_count(part) <= 1, bit).otherwise(meeting)
    return (a.hint("merge").join(b, ["bit", "rest"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(apart) <= MOST_BITS)
                   & (F.expr("shiftleft(1L, bit)") == meeting))
            .select("a", "b"))


def _grouped(rows: DataFrame, value: Column) -> DataFrame:
    """``fingerprint``, its smallest ``value`` as ``least`` and the ``group`` it is linked to."""
    groups = connected_components(near_fingerprints(rows))
    least = rows.groupBy("fingerprint").agg(F.min(value).alias("least"))
    # Every fingerprint's component: that of its links or, without any, its own.
    return least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every row.

    Documents whose fingerprints differ in at most 4 bits are linked;
    ``component`` is the smallest key that links lead to, the row's own included.
    Rows with a null key take part; only a component of nothing else has a null.
    Fingerprints are made once and written to the shared scratch folder.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    (docs.select(F.col(key).alias("key"), simhash(F.col(text)).alias("fingerprint"))
     .write.parquet(path + "/documents"))
    rows = spark.read.parquet(path + "/documents")
    joined = _grouped(rows, F.col("key"))
    smallest = joined.groupBy("group").agg(F.min("least").alias("component"))
    joined.join(smallest, "group").select("fingerprint", "component").write.parquet(
        path + "/components")
    return (rows.join(spark.read.parquet(path + "/components"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate class: that with the smallest key.

    A null key counts as larger than all others. Of rows of a class that share
    the smallest key, one stays. The columns are those of ``docs``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    (docs.select(F.monotonically_increasing_id().alias("number"), F.col(key).alias("key"),
                 simhash(F.col(text)).alias("fingerprint"),
                 F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
     .write.parquet(path, compression="zstd"))
    rows = spark.read.parquet(path)
    by_key = F.struct(F.col("key").isNull().alias("unknown"), "key", "number")
    kept = (_grouped(rows, by_key).groupBy("group").agg(F.min("least").alias("least"))
            .select("least.number"))
    return rows.join(kept, "number", "left_semi").select("row.*")
