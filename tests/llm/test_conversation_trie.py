"""The conversation trie against a plain one; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arenaflow.llm import conversation_trie as trie
from arenaflow.llm import jobs


def plain(rows, base, head):
    """The rows of the trie from texts that are really rebuilt."""
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in stored.items()}
    rebuilt = {c: tuple(turns.get(base(c), [])[:head(c)] + ts[head(c):]) for c, ts in turns.items()}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m),
                   len(children[node]), leaves[node], saved[node], hashlib.sha256(
                       ",".join(str(c) for c in m if rebuilt[c] == node).encode()).hexdigest())
                  for node, m in members.items())


def of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


SCHEMA = "conv_id long, turn long, role string, text string, depth int, code string"


def made_up_turns():
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} {c % 3 if t > 2 else ''}")
            for c in range(0, 40) for t in range(c % 7 + 1)]
    rows += [(50, None, None, None), (50, 0, "user", "é" * 3), (50, 0, "user", "é" * 3),
             (51, 0, "user", ""), (52, 0, "", "user"), (None, 0, "user", "lost"),
             (7, 1, "assistant", "a tie"), (60, 5, "user", "x" * 700_000)]
    return rows + [(70, t, "user", "again") for t in range(300)] + [
        (71, t, "user", "again") for t in range(299)]


def built(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)


def test_trie_equals_a_plain_one(spark):
    rows = made_up_turns()
    got = trie.conversation_trie(built(spark, rows), F.col("conv_id") - F.col("conv_id") % 10,
                                 F.col("conv_id") % 4, 3)
    want = plain(rows, lambda c: c - c % 10, lambda c: c % 4)
    assert of(got) == want and len(want) > 300


def test_other_bases_follow_when_different_turns_share_a_fingerprint(spark, monkeypatch):
    """With a tiny prime nearly every prefix collides, which must never go unnoticed."""
    rows = made_up_turns()
    monkeypatch.setattr(trie, "PRIME", 5)
    monkeypatch.setattr(trie.np.random, "default_rng", lambda seed: Bases())
    with pytest.raises(RuntimeError, match="2 attempts"):
        trie.conversation_trie(built(spark, rows), F.col("conv_id"), F.lit(0), 0, max_tries=2)


class Bases:
    def integers(self, low, high, size):
        return [2, 3]


def test_no_conversations(spark):
    rows = built(spark, made_up_turns()).where("conv_id < 0")
    assert trie.conversation_trie(rows, F.col("conv_id"), F.lit(0), 0).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_prefixes_of_the_table(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables_dir}/conversations.parquet").select(
        "conv_id", "turn", "role", "text").collect()
    got = jobs.conversation_prefixes(spark, tables_dir)
    assert [t for _, t in got.dtypes] == ["bigint"] * 7 + ["string"]
    assert of(got) == plain(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
