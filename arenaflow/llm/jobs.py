"""Corpus jobs: each applies one operator to a whole table under ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from arenaflow.llm import (collocations, conversation_trie, language_id, mixing, neighbours, packing,
                           passages, quality, repetition, secrets, sharding, simhash, token_files)
from arenaflow.llm.tokens import default_tokenizer
from arenaflow.session import scratch_path
from arenaflow.sources.tables import read_table


def _part(key: str, parts: int) -> Column:
    """A stable part number of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def _first(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns, then all others."""
    return df.select(*columns, *[c for c in df.columns if c not in columns])


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind each verdict."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    judged = repetition.with_repetition_verdict(docs).drop("text")
    return _first(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                  "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on two thirds of the labels.

    ``held_out`` marks the documents whose labels the model has not seen.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    model = quality.fit_quality_model(docs, labels.where(_part("doc_id", 3) != 1))
    scored = docs.select("doc_id", F.coalesce(_part("doc_id", 3) == 1, F.lit(False))
                         .alias("held_out"),
                         quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on three quarters of them.

    ``held_out`` marks the documents that were not used for fitting.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = language_id.fit_language_model(docs.where(_part("doc_id", 4) != 2))
    found = docs.select("doc_id", F.coalesce(_part("doc_id", 4) == 2, F.lit(False))
                        .alias("held_out"),
                        language_id.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document.

    The sources weigh 5, 2 and 1 in turn; none is repeated more than three times.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    mixed = mixing.mix_sources(docs, [5, 2, 1]).drop("text")
    return _first(mixed, "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard from 0 to 15 for every document, with equal numbers of documents in each."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.lit("rows").alias("law"))
    return (sharding.assign_shards(rows, ["doc_id", "text_crc32"], 16)
            .withColumn("grown_shard", F.lit(None).cast("int")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicate_classes(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest_vectors(vectors, lambda vec_id: vec_id % 100 == 0)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold of each."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, default_tokenizer(), end_id=2)
    return token_files.token_file_digests(spark, path).withColumnRenamed("key", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, default_tokenizer(), end_id=1)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 50-byte strings of documents with smaller ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    removed = F.aggregate("spans", F.lit(0).cast("long"),
                          lambda total, span: total + span["end"] - span["start"])
    return passages.with_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two or three words in each language."""
    docs = read_table(spark, tables_dir, "documents", ["text", "lang"])
    return collocations.collocations(docs, group=F.col("lang")).withColumnRenamed("group", "lang")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which beginnings the conversations share, with what storing them once would save.

    Each conversation begins with up to five turns of the first one of its hundred.
    """
    rows = read_table(spark, tables_dir, "conversations", ["conv_id", "turn", "role", "text"])
    conv_id = F.col("conv_id")
    return conversation_trie.conversation_trie(rows, conv_id - conv_id % 100, _part("conv_id", 6),
                                               max_head=5)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens.

    The network learns from what the rules find in the same documents.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    model = secrets.fit_secret_model(secrets.labelled_findings(docs))
    found = docs.select("doc_id", secrets.secret_spans(model, F.col("text")).alias("spans"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    learned = secrets.KINDS.index("learned")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        of_kind = F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != learned)), 256)
        .alias("base_sha256"), joined(F.col("spans")).alias("spans"))
