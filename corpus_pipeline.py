"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, applies one corpus operator
and is written as Parquet before the next one reads it:

1. reject documents of low quality,
2. keep one document of each group of near-duplicates,
3. remove passages that an earlier document holds too,
4. repeat documents so that the sources come nearer to their target weights,
5. pack the documents into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from arenaflow.llm import mixing, packing, passages, quality, simhash
from arenaflow.llm.tokens import default_tokenizer
from arenaflow.session import scratch_path
from arenaflow.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model fitted on the labelled ones finds to be of low quality."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    model = quality.fit_quality_model(docs, labels)
    return docs.where(quality.quality_score(model, docs["text"]) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that a document with a smaller id holds too."""
    cut = passages.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document and repeat some, half as many words again, by source weight."""
    return mixing.mixed_documents(docs, [5, 2, 1], budget=1.5, least_epochs=1)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    path = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
