"""Repeated passages, found by hashing the normalised units of all documents.

Lines are compared sentence by sentence, so that a passage is also found where
it shares its first or last line with other text. Equal units are grouped
globally by their digest, and the first document in id order keeps them.
Repeated units that follow each other in a later document form a span. Every
span that holds a whole line is removed, however short; a few common words
within a line that is otherwise new are no repetition.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType
from pyspark.sql.window import Window

from intensiva.llm.storage import durable
from intensiva.llm.tasks import map_texts

#: From a visible character to the end of its sentence or line.
_UNIT = re.compile(r"\S[^\n.!?]*(?:[.!?](?!\s)[^\n.!?]*)*[.!?]?")


def text_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The units of each text in order: id, starts, lengths (in characters), words, digests, agains, opens.

    Digests ignore case and white space. ``agains`` marks units that repeat one
    earlier in the same text, ``opens`` those that begin a line.
    """
    def work(texts: list[str | None]) -> dict:
        out: dict = {"starts": [], "lengths": [], "words": [], "digests": [], "agains": [], "opens": []}
        for text in texts:
            seen, rows, last = set(), [], 0
            for unit in _UNIT.finditer(text or ""):
                words = unit[0].lower().split()
                digest = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "replace")) - (1 << 63)
                start, end = unit.span()
                rows.append((start, end - start, len(words), digest, digest in seen,
                             not rows or "\n" in text[last:start]))
                seen.add(digest)
                last = end
            for column, values in zip(out.values(), zip(*rows) if rows else [()] * len(out)):
                column.append(values)
        return out

    return map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", {
        "starts": ArrayType(IntegerType()), "lengths": ArrayType(IntegerType()), "words": ArrayType(IntegerType()),
        "digests": ArrayType(LongType()), "agains": ArrayType(BooleanType()),
        "opens": ArrayType(BooleanType())}, work)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 20) -> DataFrame:
    """The spans to remove: id, start, length, words, and first_id, a document that keeps the passage.

    ``start`` and ``length`` count characters of the text as it was given.
    Repeats within one text are removed as well. Spans that hold no whole line
    need ``min_words`` words. Null texts have no units; rows that share an id
    count as one document, so equal ones give one span; null ids never come
    first. Other columns are ignored.
    """
    texts = durable(text_units(docs, id_col, text_col)).withColumn("row", F.monotonically_increasing_id())
    at = F.col("unit")
    units = (texts.select("*", F.posexplode("digests").alias("unit", "digest"))
             .select("id", "row", "unit", "digest", F.get("starts", at).alias("start"), F.get("lengths", at).alias("length"),
                     F.get("words", at).alias("words"), F.get("agains", at).alias("again"),
                     F.get("opens", at).alias("opens"), F.coalesce(F.get("opens", at + 1), F.lit(True)).alias("closes")))
    # The word count makes a chance match of two 64-bit digests still less likely.
    unit = ["digest", "words"]
    firsts = durable(units.where(~F.col("again")).groupBy(*unit).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                     .where("n > 1"))
    # Units with a ten-thousandth of all places or more: at most 10,000, which every task may hold.
    total = texts.agg(F.sum(F.size("digests"))).first()[0] or 0
    common = F.broadcast(firsts.where(F.col("n") >= max(2, total / 10_000)).drop("n"))
    rare = firsts.where(F.col("n") < max(2, total / 10_000)).drop("n")
    known = units.join(common, unit).unionByName(
        units.join(common, unit, "left_anti").join(rare, unit, "left").where("again or first_id is not null"))
    repeated = known.where("again or first_id < id").withColumn("first_id", F.coalesce("first_id", "id"))
    runs = repeated.withColumn("run", F.col("unit") - F.row_number().over(Window.partitionBy("row").orderBy("unit")))
    end = F.max(F.col("start") + F.col("length"))
    whole_line = F.min(F.when(F.col("opens"), F.col("unit"))) <= F.max(F.when(F.col("closes"), F.col("unit")))
    return (runs.groupBy("id", "row", "run").agg(
        F.min("start").alias("start"), (end - F.min("start")).alias("length"),
        F.sum("words").alias("words"), F.min("first_id").alias("first_id"), whole_line.alias("whole"))
        .where((F.col("words") >= min_words) | F.col("whole"))
        .select(F.col("id").alias(id_col), "start", "length", "words", "first_id").distinct())


def _without(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, which are in order."""
    cut = F.aggregate(
        spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("text"),
            (span["start"] + span["length"]).alias("at")))
    return F.concat(cut["text"], F.substring(text, cut["at"] + 1, F.length(text)))


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` cut out of their texts and listed in ``removed``, with their old places.

    An input column named ``removed`` gives way to this one.
    """
    removed = spans.groupBy(id_col).agg(F.sort_array(F.collect_list(
        F.struct("start", "length", "words", "first_id"))).alias("removed"))
    text = F.when(F.col("removed").isNull(), F.col(text_col)).otherwise(_without(F.col(text_col), F.col("removed")))
    return docs.drop("removed").join(removed, id_col, "left").withColumn(text_col, text)
