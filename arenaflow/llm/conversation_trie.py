"""Prefix trie of conversations that begin with turns of another one.

Many conversations are stored as a reference to the head of a base conversation
and turns of their own. To find which beginnings they share, nobody has to write
out the rebuilt texts: a sequence of turns has a fingerprint, and the fingerprint
of two sequences in a row follows from theirs and the length of the first,

    of(a + b) = of(a) + BASE ** len(a) * of(b)   (modulo a prime),

so the parts of a rebuilt conversation are combined as numbers. Equal prefixes are
then grouped by fingerprint. Every group keeps references to the stored turns it
ends with, and is only accepted if they are all the same turn after the same
parent. If any two differ, the whole is done again with other bases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from arenaflow.session import scratch_path

PRIME = 2**31 - 1
"""Products of two smaller numbers fit into 64 bits. Each fingerprint has two parts."""
MAX_TURNS_BITS = 31
_NODE = ["depth", "print_1", "print_2"]
_EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


def _power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, by the bits of the exponent."""
    squares = [base]
    for _ in range(MAX_TURNS_BITS - 1):
        squares.append(squares[-1] ** 2 % PRIME)
    return reduce(lambda product, bit: product * F.when(
        exponent.bitwiseAND(F.lit(1 << bit[0])) != 0, bit[1]).otherwise(1) % PRIME,
        enumerate(squares), F.lit(1).cast("long"))


def _prints(code: Column, place: Column, bases: tuple[int, int]) -> list[Column]:
    """What a turn adds to both parts of a fingerprint at ``place``, counted from 0."""
    return [F.pmod(value, F.lit(PRIME)) * _power(base, place) % PRIME
            for value, base in zip((code, F.xxhash64(code)), bases)]


def _stored_turns(conversations: DataFrame, names: list[str], head: Column, max_head: int,
                  seed: int, bases: tuple[int, int]) -> DataFrame:
    """One narrow row per turn: its place, code and length, and running fingerprints.

    ``own_*`` cover the turns after the head that is replaced, ``head_*`` the first
    ``max_head`` turns, which other conversations may begin with."""
    conv, turn, role, text = names
    rows = conversations.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.select("conv_id", F.row_number().over(order).cast("long").alias("place"),
                       F.xxhash64(F.lit(seed), "role", "text").alias("code"),
                       F.char_length("text").cast("long").alias("chars")).withColumn("head", head)
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = _prints(F.col("code"), F.greatest(F.col("place") - F.col("head") - 1, F.lit(0)), bases)
    first = _prints(F.col("code"), F.least(F.col("place") - 1, F.lit(max_head)), bases)
    return rows.select("*", *[
        (F.sum(F.when(F.col("place") > F.col("head"), p)).over(so_far) % PRIME).alias(f"own_{i}")
        for i, p in enumerate(own, 1)], *[
        (F.sum(F.when(F.col("place") <= max_head, p)).over(so_far) % PRIME).alias(f"head_{i}")
        for i, p in enumerate(first, 1)])


def _prefixes(turns: DataFrame, base: Column, max_head: int, bases: tuple[int, int]) -> DataFrame:
    """One row per prefix of each rebuilt conversation, the empty one included."""
    begin = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("code"),
                     F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("head_1"),
                     F.lit(0).cast("long").alias("head_2"))
    heads = turns.where(F.col("place") <= max_head).groupBy(F.col("conv_id").alias("base")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code", "chars", "head_1", "head_2")))
        .alias("turns"))
    plans = (turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("stored"),
                                          F.first("head").alias("head"))
             .withColumn("base", base).join(heads, "base", "left")
             .withColumn("taken", F.concat(F.array(begin), F.filter(
                 F.coalesce("turns", F.array().cast(heads.schema["turns"].dataType)),
                 lambda t: t["place"] <= F.col("head"))))
             .withColumn("n_head", F.size("taken").cast("long") - 1)
             .withColumn("length", F.col("n_head")
                         + F.greatest(F.col("stored") - F.col("head"), F.lit(0)))
             .withColumn("last", F.element_at("taken", -1)))
    taken = plans.select("conv_id", "length", F.explode("taken").alias("t")).select(
        "conv_id", F.col("t.place").alias("depth"), F.col("t.head_1").alias("print_1"),
        F.col("t.head_2").alias("print_2"), "t.code", "t.chars", "length")
    own = turns.where(F.col("place") > F.col("head")).drop("head").join(
        plans.select("conv_id", "head", "n_head", "length", "last"), "conv_id")
    joined = [((F.col(f"last.head_{i}") + _power(b, F.col("n_head")) * F.col(f"own_{i}"))
               % PRIME).alias(f"print_{i}") for i, b in enumerate(bases, 1)]
    return taken.unionByName(own.select(
        "conv_id", (F.col("n_head") + F.col("place") - F.col("head")).alias("depth"), *joined,
        "code", "chars", "length"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted by node and id.

    Ids are hashed as they stream by, so a node may have any number of them."""
    node, digest, done = None, None, []

    def finished() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
            names=[*_NODE, "ends_sha256"])

    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        ids = batch.column(3).to_pylist()
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, len(ids)]):
            if start == end:
                continue
            here = tuple(keys[:, start].tolist())
            if here != node:
                if digest is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids[start:end])).encode())
        yield finished()
        done = []
    if digest is not None:
        done.append((*node, digest.hexdigest()))
        yield finished()


def conversation_trie(conversations: DataFrame, base: Column, head: Column, max_head: int,
                      names: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
                      max_tries: int = 5) -> DataFrame:
    """The trie of all rebuilt conversations: one row per different prefix of turns.

    A conversation is rebuilt from the first ``head`` stored turns of conversation
    ``base`` (all it has, if fewer; none, if it doesn't exist) and its own turns
    after its first ``head``. Both are expressions on ``conv_id``; ``head`` is at most
    ``max_head``. Turns are ordered by turn (nulls first), then role and text, which
    count as empty where null; repeated rows are further turns. Rows without a
    conversation id are left out, and other columns don't matter.

    Columns: conv_id (smallest member, a conversation that begins with the prefix),
    depth (turns of the prefix), parent_conv_id (null for the empty prefix), n_convs,
    n_children, n_leaves (prefixes in the subtree that nothing continues),
    saved_tokens (characters of turns that need not be stored again in the subtree)
    and ends_sha256 (of the ids of conversations that end here).

    Sums over a subtree are sums over its members: each conversation brings the
    characters from here to its end, and the smallest member of each node takes off
    those that have to be stored once. So the work grows with the number of turns,
    not with depth times turns. A conversation is ordered in one task, by narrow rows
    that may spill.
    """
    spark = conversations.sparkSession
    for attempt in range(max_tries):
        bases = tuple(int(b) for b in np.random.default_rng(attempt).integers(2**20, PRIME, 2))
        root = scratch_path(spark, "conversation-trie")
        _stored_turns(conversations, list(names), head, max_head, attempt, bases) \
            .write.parquet(f"{root}/turns")
        _prefixes(spark.read.parquet(f"{root}/turns"), base, max_head, bases) \
            .write.parquet(f"{root}/prefixes")
        prefixes = spark.read.parquet(f"{root}/prefixes")
        prefixes.groupBy(*_NODE).agg(
            F.min("conv_id").alias("owner"), F.max("length").alias("longest"),
            F.min("code").alias("code"), F.max("code").alias("other_code"),
        ).write.parquet(f"{root}/nodes")
        nodes = spark.read.parquet(f"{root}/nodes")
        if (nodes.where("code != other_code").isEmpty()
                and _mixed_codes(conversations, names, attempt).isEmpty()):
            return _summed(prefixes, nodes, bases)
    raise RuntimeError(f"different turns shared a fingerprint in {max_tries} attempts")


def _mixed_codes(conversations: DataFrame, names: tuple, seed: int) -> DataFrame:
    """Codes that stand for more than one stored turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in names[2:])
    turn = F.struct(role.alias("role"), text.alias("text"))
    return (conversations.groupBy(F.xxhash64(F.lit(seed), role, text).alias("code"))
            .agg(F.min(turn).alias("least"), F.max(turn).alias("most"))
            .where("least != most"))


def _summed(prefixes: DataFrame, nodes: DataFrame, bases: tuple[int, int]) -> DataFrame:
    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", F.lit(1).alias("owned"),
                         (F.col("longest") == F.col("depth")).cast("int").alias("leaf"))
    rows = prefixes.join(owned, ["conv_id", "depth"], "left").na.fill(0, ["owned", "leaf"])
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    to_end = from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        *_NODE, "conv_id", "code",
        F.coalesce(F.lag("owned").over(from_end), F.lit(0)).alias("child"),
        F.sum("leaf").over(to_end).alias("leaf"),
        F.sum(F.col("chars") * (1 - F.col("owned"))).over(to_end).alias("saved"))
    found = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.first("code").alias("code"))

    ends = prefixes.where("depth = length").select(*_NODE, "conv_id")
    digests = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(
        _digest_ends, "depth bigint, print_1 bigint, print_2 bigint, ends_sha256 string")
    found = found.join(digests, _NODE, "left")

    # Without its last turn, the fingerprint of a prefix is that of its parent. All first
    # turns have the same parent, so they get it without a join.
    last = _prints(F.col("code"), F.greatest(F.col("depth") - 1, F.lit(0)), bases)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print_1").alias("parent_1"),
                           F.col("print_2").alias("parent_2"), F.col("owner").alias("parent_conv_id"))
    deep = found.where("depth > 1").withColumns({
        f"parent_{i}": F.pmod(F.col(f"print_{i}") - p, F.lit(PRIME)) for i, p in enumerate(last, 1)})
    smallest = nodes.where("depth = 0").agg(F.min("owner")).first()[0]
    top = found.where("depth <= 1").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest)).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY_DIGEST)).alias("ends_sha256")]
    return deep.join(parents, ["depth", "parent_1", "parent_2"]).select(*columns).unionByName(
        top.select(*columns))
