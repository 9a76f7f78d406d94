"""Each operator of this subpackage applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intensiva.llm import (
    byte_bpe, collocations, embedding_dedup, exact_dedup, language_mixture, near_dedup, packing, passages,
    perplexity, quality_model, secret_scan, sharding)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """The fold, from 0 to ``of`` - 1, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, cut in the order of their ids."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"))
    return (sharding.shard_by_size(rows, "doc_id", "size", shards=16)
            .withColumn("grown_shard", F.lit(None).cast("int")))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that is kept."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and of what they decode to."""
    return byte_bpe.encode_documents(_table(spark, data_dir, "documents"),
                                     _tokenizer("byte_bpe_50k.tiktoken"), keep_ids=False)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, data_dir, "documents"),
                                             _tokenizer("word_bpe_49k.json")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    langs, model = language_mixture.learn_languages(docs.where(_fold(3) != 1))
    found = language_mixture.identify_languages(docs, langs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with the number of its near-duplicates and their component."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near-duplicate texts."""
    return near_dedup.near_groups(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of all documents that an earlier document has already, with their places."""
    return passages.repeated_spans(_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents; values show their first four characters only."""
    found = secret_scan.scan(_table(spark, data_dir, "documents"))
    return found.withColumn("value", F.rpad(F.left("value", F.lit(4)), F.col("length"), F.lit("*")))


def perplexity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the rules and its language's band of perplexity keep it."""
    docs = _table(spark, data_dir, "documents")
    return perplexity.apply_rules(docs, perplexity.learn_models(docs))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
