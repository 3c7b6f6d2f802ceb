"""Prepare a document corpus for training, stage by stage.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), decides
over all documents that the step before kept, and returns the documents it keeps
with their columns unchanged; the last returns packed token sequences. ``docs``
needs doc_id and text; empty tables and null texts pass through every stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams.llm import content_sort, decontamination, ngram_jaccard, packing, quality
from citystreams.llm.storage import stored

#: Ids that are broadcast at most; longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``dropped``; null ids stay."""
    dropped = stored(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped")
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the labels, rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_score(docs, quality.train(docs, labels))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of equal texts, and one row of repeated rows."""
    found = stored(content_sort.exact_duplicates(docs), "copies")
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(docs, found.where("not kept").select("doc_id").union(repeated)).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of similar documents."""
    return _without(docs, ngram_jaccard.similar_documents(docs).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that share a full passage with a benchmark item.

    Items too short for one, such as one-word answers, are no evidence."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where(
        F.size(decontamination.words_of(F.col("text"))) >= decontamination.SPAN)
    return _without(docs, decontamination.contamination(docs, items).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents, each from a written table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
