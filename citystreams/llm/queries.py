"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystreams.llm import (
    content_sort, decontamination, lexical_search, main_text, ngram_jaccard, packing, quality, secret_scan,
    sentence_pieces, sharding, suffix_tree, vector_codes, warc)
from citystreams.llm.storage import shared_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts; of each group the newest row stays."""
    return content_sort.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document and how many of them look live."""
    spans = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    listed = lambda kept: F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return spans.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != secret_scan.BARE[0])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2048."""
    pieces = packing.pack_documents(
        _table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards of near equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def fold_of(folds: int):
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; one third of the ids is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(fold_of(3) != 1)
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.with_score(docs, model).select(
        "doc_id", (fold_of(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return ngram_jaccard.similar_documents(_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every text; one fifth of the ids is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = suffix_tree.score_documents(docs, docs.where(fold_of(5) != 1))
    return scores.select("doc_id", (fold_of(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = shared_path(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.page_records(warc.read_archive(spark, folder))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.main_texts(pages, main_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-part code for every embedding, with its error."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = sentence_pieces.decode_ids(sentence_pieces.encode_texts(_table(spark, data_dir, "documents"), model), model)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
