"""Exact deduplication of whole texts, safe for groups of any size.

Copies are combined in three steps, each comparing the full content next to its
digest: every task keeps one winner per text it has read, the winners of some
tasks meet under a salt, and the winners of all salts meet last. A text that a
third of all rows repeat thus sends a few rows per task instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    body = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    return body.select("id", "body", F.sha2("body", 256).alias("digest"),
                       F.xxhash64("body").alias("check"))


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: digest, check, keep_id, group_size.

    ``keep_id`` is the smallest id of the group; null ids count only where a
    group has no other. ``check`` is a second hash, so that later joins need
    not carry the text.
    """
    winner = [F.min("id").alias("id"), F.sum("n").alias("n")]
    texts = _identified(docs, id_col, text_col).select(
        "*", F.lit(1).alias("n"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    salted = texts.groupBy("digest", "check", "body", "salt").agg(*winner)
    return (salted.groupBy("digest", "check", "body").agg(*winner)
            .select("digest", "check", F.col("id").alias("keep_id"), F.col("n").alias("group_size")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id is kept. Where a row repeats
    both the id and the text of the kept one, only one of them is kept. Null
    and empty texts form one group. Other columns are ignored.
    """
    rows = (_identified(docs, id_col, text_col).groupBy("id", "digest", "check")
            .agg(F.count(F.lit(1)).alias("copies")))
    groups = text_groups(docs, id_col, text_col)
    return (rows.join(groups, ["digest", "check"])
            .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct normalised text, all columns and texts as they were."""
    # The hash of an id is never null, so one shuffle by these three serves the join and the last step.
    kept = ["who", "digest", "check"]
    winners = text_groups(docs, id_col, text_col).select(F.xxhash64("keep_id").alias("who"), "digest", "check")
    body = normalised(F.col(text_col))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.xxhash64(id_col).alias("who"), F.sha2(body, 256).alias("digest"),
                        F.xxhash64(body).alias("check"))
    return keyed.join(winners, kept, "left_semi").dropDuplicates(kept).select("row.*")
