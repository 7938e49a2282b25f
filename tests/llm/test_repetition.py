"""Repetition measures against a plain count over words and lines."""

from __future__ import annotations

import random
import re

from arenaflow.llm.repetition import NGRAM_LIMITS, with_repetition_verdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)

    def places(n):
        seen = {}
        for i in range(len(words) - n + 1):
            seen.setdefault(tuple(words[i:i + n]), []).append(i)
        return [at for at in seen.values() if len(at) > 1]

    inside = {i + k for at in places(8) for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    again = [line for i, line in enumerate(lines) if line in lines[:i]]
    out = {"n_words": len(words), "word_chars": sum(map(len, words)),
           "n_symbols": sum(c in "#*$%&|<>" for c in text), "n_dup_lines": len(again),
           "n_repeat_words": len(inside),
           "dup_line_chars": sum(len(w) for line in again for w in WORD.findall(line))}
    for n in NGRAM_LIMITS:
        later = {i + k for at in places(n) for i in at[1:] for k in range(n)}
        out[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in later)
    return out


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "é ü | # \n x", "a b\na b\n\na b \n a b",
             "x\x0by\x0cz\n\n\nx", "the " * 500, "line one here\n" * 40, "\n", "last\n"]
    for _ in range(150):
        words = rng.choices(["la", "é", "word", "%%", "Tree", "日本"], k=rng.randrange(1, 90))
        texts.append("".join(w + rng.choice(["  ", " ", "\n", "\t"]) for w in words))
    texts += [" ".join(f"w{i}" for i in range(200)), texts[-1]]
    return texts


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_repetition_verdict(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_measures(texts[row.doc_id])
        assert {k: row[k] for k in expected} == expected, texts[row.doc_id]
        failed = expected["n_words"] < 20 or (
            100 * expected["n_repeat_words"] > 30 * expected["n_words"])
        assert row.base_failed == failed
        assert not (row.kept and failed)


def test_clean_text_is_kept_and_repeats_are_not(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, clean), (2, clean + "\n" + "\n".join([clean[:90]] * 9))],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in with_repetition_verdict(docs).collect()}
    assert kept == {1: True, 2: False}


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept string, n_words string")
    assert with_repetition_verdict(docs).collect() == []
    docs = spark.createDataFrame([(1, "a", "old", "old")],
                                 "doc_id long, text string, kept string, n_words string")
    row = with_repetition_verdict(docs).first()
    assert (row.kept, row.n_words) == (False, 1)
