"""Near-duplicate classes against all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from arenaflow.llm.components import connected_components
from arenaflow.llm.simhash import near_duplicate_classes, near_fingerprints, without_near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(links, nodes):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "É é", "é É"]
    for _ in range(25):
        words = [f"W{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 400))]
        for _ in range(rng.randrange(1, 7)):  # copies with one word changed after another
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rows = [(i + 10, text, "x", "x") for i, text in enumerate(texts)] + [(12, texts[9], "", "")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = [plain_fingerprint(r[1]) for r in rows]
    keys = [r[0] for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if (prints[i] ^ prints[j]).bit_count() <= 4]
    classes = plain_classes(links, range(len(rows)))
    least = {}
    for i, c in classes.items():
        least[c] = min(least.get(c, keys[i]), keys[i])
    expected = sorted((keys[i], prints[i], least[classes[i]]) for i in range(len(rows)))
    found = near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component) for r in found) == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_every_near_pair_comes_out_once(spark):
    rng = random.Random(9)
    values = {0, 2**64 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(rng.randrange(1, 5)):
                value ^= 1 << rng.randrange(64)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = near_fingerprints(spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long"))
    expected = sorted((a, b) for a in signed for b in signed
                      if a < b and ((a ^ b) % 2**64).bit_count() <= 4)
    assert sorted(map(tuple, found.collect())) == expected


def test_the_index_of_fingerprints_is_never_broadcast(spark):
    # it has 64 rows for each fingerprint, which Spark's estimate of its size leaves out
    pairs = near_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("fingerprint")))
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_null_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", ""), (4, "c", "", "")],
                                 SCHEMA)
    assert {(r.doc_id, r.component) for r in near_duplicate_classes(docs).collect()} == {
        (None, None), (4, 4)}
    assert without_near_duplicates(docs).count() == 2
    assert near_duplicate_classes(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    rng.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == plain_classes(
        [x for x in links if x[0] != x[1]], nodes)
    assert len(found) == len(nodes)


def test_passes_over_few_links_have_few_tasks(spark):
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in held}
    context = spark.sparkContext
    links = spark.createDataFrame([(i, i + 1) for i in range(12)], "a long, b long").coalesce(1)
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        context.setJobGroup("few links", "components of a short chain")
        found = connected_components(links).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in found} == {(i, 0) for i in range(13)}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few links")
              for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks < 1500


def test_different_texts_stay_whatever_their_keys(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("ash", "birch", "cedar", "elm")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]),
            (8, texts[3]), (None, texts[3])]
    found = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=repr)
