"""Encoding, token files and packing: exact round trips on texts made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from arenaflow.llm.packing import best_fit_decreasing, pack_documents
from arenaflow.llm.token_files import BLOCK, pack, token_file_digests, unpack, write_token_files
from arenaflow.llm.tokens import text_encoder


def made_up_texts(n):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "b'", "'s", "é", "12", "!!", "　", "日", "\x1f", " x",
             " word", "\x1c", "\x85", "\xa0", " and", " "]
    texts = [None, "", " ", "  a  b", "a  <|endoftext|> b", " \n", "x" * 3000]
    return texts + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(n)]


def plain_ids(tokenizer, text, end_id):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    return encoder.encode(text or "", add_special_tokens=False).ids + [end_id]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_ids_equal_those_of_the_whole_text(tokenizer):
    encoder, texts = text_encoder(tokenizer), made_up_texts(2000)
    for _ in range(2):  # the second time from remembered pieces
        ids, bounds = encoder.encode(texts)
        expected = encoder._tokenizer.encode_batch([t or "" for t in texts],
                                                   add_special_tokens=False)
        for i, one in enumerate(expected):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == one.ids, texts[i]
    assert encoder.encode([])[0].tolist() == []


@pytest.mark.parametrize("piece_limit", [0, 20, 300])
def test_ids_stay_right_when_pieces_are_forgotten(tokenizer, piece_limit):
    encoder, texts = text_encoder(tokenizer, piece_limit), made_up_texts(600)
    for i in range(0, len(texts), 25):
        some = texts[i:i + 25] + [f"common words and number{i}"]
        ids, bounds = encoder.encode(some)
        for k, text in enumerate(some):
            plain = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[bounds[k]:bounds[k + 1]].tolist() == plain, text


@pytest.mark.parametrize("bits", [1, 7, 16, 33, 60, 64])
def test_packed_values_come_back(bits):
    rng = np.random.default_rng(bits)
    lengths = np.array([0, 1, BLOCK, 0, BLOCK + 1, 700, 3])
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    values = rng.integers(0, 2**64, bounds[-1], np.uint64) >> rng.integers(
        64 - bits, 64, bounds[-1]).astype(np.uint64)
    words, first_word, block_words, first_block, escapes, first_escape = pack(values, bounds)
    for i in range(len(lengths)):
        part = values[bounds[i]:bounds[i + 1]]
        assert (unpack(words[first_word[i]:first_word[i + 1]],
                       escapes[first_escape[i]:first_escape[i + 1]]) == part).all()
        if lengths[i] > BLOCK and bits <= 60:
            second = block_words[first_block[i] + 1]
            assert (unpack(words[second:first_word[i + 1]], escapes[:0]) == part[BLOCK:]).all()


def test_token_files_in_document_order(spark, tokenizer, scratch_dir):
    texts = made_up_texts(300)
    rows = [(i * 3 % 307, text, "x") for i, text in enumerate(texts)] + [(5, "again", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(7)
    write_token_files(docs, scratch_dir + "/tokens", tokenizer, 2)
    found = sorted(token_file_digests(spark, scratch_dir + "/tokens").collect(),
                   key=lambda r: r.start)
    assert [r.key for r in found] == sorted(r[0] for r in rows)
    expected, at = defaultdict(list), 0
    for key, text, _ in rows:
        ids = plain_ids(tokenizer, text, 2)
        expected[key].append((len(ids), crc(ids)))
    for row in found:
        assert row.start == at
        expected[row.key].remove((row.n_tokens, row.ids_crc32))
        at += row.n_tokens


def test_token_files_of_an_empty_table(spark, tokenizer, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, scratch_dir + "/none", tokenizer, 2)
    assert token_file_digests(spark, scratch_dir + "/none").collect() == []
    assert pack_documents(docs, tokenizer, 1).collect() == []


def test_every_id_is_packed_once_and_without_gaps(spark, tokenizer):
    texts = made_up_texts(300)
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "again", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    found = pack_documents(docs, tokenizer, 1, capacity=64).collect()
    ids = {i: plain_ids(tokenizer, text, 1) for i, text in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            assert r.doc_tokens == len(ids[r.doc_id])
            assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
            pieces[r.doc_id].append((r.start, r.length))
    for parts, ends in [(pieces[i], len(ids[i])) for i in ids] + [
            (s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == ends if ends is not None else at <= 64
    assert sum(r.length for r in found) > 0.95 * 64 * len(sequences)


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = np.array([6, 5, 4, 3, 2, 10, 1])
    sequences, offsets = best_fit_decreasing(lengths, 10)
    filled = defaultdict(int)
    for s, n in zip(sequences, lengths):
        filled[s] += n
    assert sorted(filled.values()) == [1, 10, 10, 10]

    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 2049, 3000)
    sequences, _ = best_fit_decreasing(lengths, 2048)
    rooms, expected = [], np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [(room, -k) for k, room in enumerate(rooms) if room >= lengths[i]]
        if not fitting:
            rooms.append(2048)
            fitting = [(2048, 1 - len(rooms))]
        expected[i] = min(fitting)[0] - lengths[i]
        rooms[-min(fitting)[1]] -= lengths[i]
    assert sequences.max() + 1 == len(rooms)
