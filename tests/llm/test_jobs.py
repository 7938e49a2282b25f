"""The corpus jobs and the pipeline on whole small tables that the tests build."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
import xxhash

import corpus_pipeline
from arenaflow.llm import jobs

GOOD = "the river carried small boats past quiet villages while farmers gathered wheat before rain".split()
BAD = "click buy cheap now win free $$$ offer !!! deal".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents, good ones with even ids, with copies, empty texts and a null."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(BAD if i % 2 else GOOD, k=60)), "de" if i % 3 else "en",
             ["a", "b", None][i % 3]) for i in range(240)]
    rows += [(300, rows[10][1], "en", "a"), (302, rows[10][1] + " rain", "en", "b"),
             (304, None, None, None), (306, "", "en", "a"), (308, " 12 34 ", "en", "b")]
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", "cast(length(text) as long) as n_chars").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(240)], "doc_id long, quality int"
                          ).write.parquet(f"{path}/labels.parquet")
    return str(path), {row[0]: row[1] for row in rows}


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(prints):
    """The smallest key that links of at most four bits lead to, by comparing all pairs."""
    classes = {}
    for start in sorted(prints):
        waiting = [] if start in classes else [start]
        while waiting:
            at = waiting.pop()
            if at not in classes:
                classes[at] = start
                waiting += [k for k in prints if (prints[k] ^ prints[at]).bit_count() <= 4]
    return classes


def test_near_duplicate_classes_equal_a_search_of_all_pairs(spark, tables):
    path, texts = tables
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    classes = plain_classes(prints)
    found = jobs.near_duplicate_classes(spark, path)
    assert found.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()} == {
        k: (f"{prints[k]:016x}", classes[k]) for k in texts}


def test_quality_is_learned_without_the_held_out_labels(spark, tables):
    path, texts = tables
    rows = jobs.quality_scores(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        assert r.doc_id >= 240 or r.predicted == (r.doc_id % 2 == 0)


def test_texts_without_letters_have_no_language(spark, tables):
    path, texts = tables
    rows = jobs.document_languages(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert (r.lang_pred == "und") == (r.doc_id in (304, 306, 308))
        assert r.lang_pred in ("de", "en", "und") and 0 <= r.score <= 1


def test_shards_are_gapless_and_equal(spark, tables):
    path, texts = tables
    slots = {}
    for r in jobs.document_shards(spark, path).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "rows")
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(texts) // 16, len(texts) // 16 + 1}


def test_what_is_left_of_a_copy_is_nothing(spark, tables):
    path, texts = tables
    rows = {r.doc_id: r for r in jobs.repeated_passages(spark, path).collect()}
    assert sorted(rows) == sorted(texts)
    copy = rows[300]
    assert (copy.n_removed, copy.n_spans) == (copy.n_bytes, 1)
    assert copy.kept_sha256 == rows[304].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_pipeline_packs_one_document_of_each_good_class(spark, tables):
    path, texts = tables
    pieces = corpus_pipeline.run(spark, path).collect()
    good = {i: plain_fingerprint(text) for i, text in texts.items() if i % 2 == 0 and i <= 302}
    assert {p.doc_id for p in pieces if p.doc_id <= 302} == {
        i for i, least in plain_classes(good).items() if i == least}
    assert all(p.offset + p.length <= 2048 for p in pieces)
