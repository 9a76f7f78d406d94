"""Phrases of words that occur together more often than apart, mined length by length (SETM).

All texts become an occurrence relation: their words in order, with a break
after every piece. A pass merges neighbouring occurrences into phrases of one
more word and Spark counts them. The relation is then semi-joined with the
frequent phrases, so that it keeps only runs in which every phrase of that
length is frequent, and is stored for the next length. Occurrences never leave
their place; only counts that each task has summed are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from intensiva.llm.storage import durable

#: Words that are worked on at once; a text is never split.
BLOCK = 1 << 19
#: Bits of the filter for frequent phrases. It may let others through, which are counted in vain.
FILTER_BITS = 26

_BREAK = b"."
_TIDY = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
_RELATION = "lang string, vocabulary binary, words binary"

#: Of a block: its language, its different words (the first is the break), and which of them follow each other.
Block = tuple[str, list[bytes], np.ndarray]


def _squeezed(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _stored(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for lang, vocabulary, words in blocks:
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang], pa.string()), pa.array([_squeezed(b" ".join(vocabulary))], pa.binary()),
             pa.array([_squeezed(words.astype(np.int32).tobytes())], pa.binary())], ["lang", "vocabulary", "words"])


def _loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for lang, vocabulary, words in zip(*batch.columns):
            yield (lang.as_py(), _restored(vocabulary.as_py()).split(b" "),
                   np.frombuffer(_restored(words.as_py()), np.int32))


def occurrences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The words of all texts in order, many texts a row: lang, vocabulary, words."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            waiting: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = waiting.setdefault(lang, [_BREAK])
                words += text.translate(_TIDY).replace(_BREAK, b" . ").split()
                words.append(_BREAK)
                if len(words) > BLOCK:
                    yield _coded(lang, waiting.pop(lang))
            for lang, words in waiting.items():
                yield _coded(lang, words)

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(lambda batches: _stored(blocks(batches)), _RELATION)


def _coded(lang: str, words: list[bytes]) -> Block:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return lang, coded.dictionary.to_pylist(), coded.indices.to_numpy()


def _ids(vocabulary: list[bytes]) -> np.ndarray:
    """A number for each word, the same in all blocks; 0 for the break."""
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    ids[0] = 0
    return ids


def _phrases(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each place on, and whether no break lies between them."""
    n = max(0, len(ids) - size + 1)
    hashes, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for at in range(size):
        part = ids[at:at + n]
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + part
        whole &= part != 0
    return hashes * np.uint64(0xD6E8FEB86659FD93), whole


def phrase_counts(relation: DataFrame, size: int) -> DataFrame:
    """How often each phrase of ``size`` words occurs in ``relation``: lang, phrase, n and, of single words, word.

    ``phrase`` has 8 bytes per word. The empty phrase counts all words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words in _loaded(batches):
            ids = _ids(vocabulary)
            if size == 1:
                n = np.bincount(words, minlength=len(vocabulary))
                n[0] = n[1:].sum()
                keys = [b"", *map(int.to_bytes, ids[1:].tolist(), [8] * len(ids))]
                texts = pa.array([b"", *vocabulary[1:]], pa.binary()).cast(pa.string())
            else:
                ids = ids[words]
                hashes, whole = _phrases(ids, size)
                places = np.flatnonzero(whole)
                _, first, n = np.unique(hashes[places], return_index=True, return_counts=True)
                parts = ids[places[first][:, None] + np.arange(size)].astype(">u8")
                keys = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(8 * size), len(parts), [None, pa.py_buffer(parts.tobytes())]).cast(pa.binary())
                texts = pa.nulls(len(parts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(keys, pa.binary()), texts, pa.array(n, pa.int64())],
                ["lang", "phrase", "word", "n"])

    rows = relation.mapInArrow(count, "lang string, phrase binary, word string, n long")
    return rows.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))


def _filter_of(frequent: DataFrame, size: int) -> np.ndarray:
    """A bit for the hash of each frequent phrase, in ``2 ** FILTER_BITS`` bits at any number of phrases."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u8").astype(np.uint64).reshape(-1, size)
            places = _places(_phrases(np.pad(ids, ((0, 0), (0, 1))).ravel(), size)[0][::size + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(places >> 6), pa.array(np.int64(1) << (places & 63))], ["at", "bits"])

    rows = (frequent.where(F.octet_length("phrase") == 8 * size).select("phrase").mapInArrow(mark, "at long, bits long")
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def frequent_runs(relation: DataFrame, frequent: DataFrame, size: int) -> DataFrame:
    """The runs of ``relation`` that hold a longer phrase, all of whose phrases of ``size`` words are frequent."""
    shared = relation.sparkSession.sparkContext.broadcast(_filter_of(frequent, size))

    def narrow(blocks: Iterator[Block]) -> Iterator[Block]:
        for lang, vocabulary, words in blocks:
            hashes, whole = _phrases(_ids(vocabulary)[words], size)
            places = _places(hashes)
            fits = whole & (shared.value[places >> 6] >> (places & 63) & 1).astype(bool)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], fits.astype(np.int8), [0]])))
            begin, n = edges[::2], edges[1::2] - edges[::2]
            begin, n = begin[n > 1], n[n > 1] + size  # the run's words and a break
            if len(begin):
                ends = np.cumsum(n)
                kept = words[np.minimum(np.repeat(begin - ends + n, n) + np.arange(ends[-1]), len(words) - 1)].copy()
                kept[ends - 1] = 0
                used, kept = np.unique(kept, return_inverse=True)
                yield lang, [vocabulary[word] for word in used], kept

    return relation.mapInArrow(lambda batches: _stored(narrow(_loaded(batches))), _RELATION)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language: lang, phrase, word, n."""
    relation = durable(occurrences(docs, text_col, lang_col))
    found = durable(phrase_counts(relation, 1).where((F.col("n") >= least) | (F.octet_length("phrase") == 0)))
    every = found
    for size in range(2, longest + 1):
        relation = durable(frequent_runs(relation, found, size - 1))
        found = durable(phrase_counts(relation, size).where(F.col("n") >= least))
        every = every.unionByName(found)
    return every


def _part(phrase: Column, first: Column, words: Column) -> Column:
    return F.substring(phrase, 8 * first + 1, 8 * words)


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Letters A to Z count as lower-case ones; a phrase lies between two of
    ``.,;:!?`` and line breaks. ``a``, ``l`` and ``r`` count the phrase, its
    first and its second part, where it is cut so that ``score``, two million
    times a / (l + r), is least; ``n`` counts all words. Phrases inside a longer
    one that has at least ``covered`` percent of their occurrences are left out.
    Null texts have no words, null languages are ``und``, repeated rows count
    again and other columns are ignored.
    """
    every = frequent_phrases(docs, least, longest, text_col, lang_col)
    size = (F.octet_length("phrase") / 8).cast("int")
    counts = every.select("lang", "phrase", "n")
    phrases = counts.where(size > 1)

    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", _part(F.col("phrase"), F.lit(0), F.col("cut")))
            .withColumn("right", _part(F.col("phrase"), F.col("cut"), size - F.col("cut")))
            .withColumnRenamed("n", "a"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (l + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    inner = (phrases.where(size > 2).withColumn("words", F.explode(F.sequence(F.lit(2), size - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(0), size - F.col("words"))))
             .groupBy("lang", _part(F.col("phrase"), F.col("first"), F.col("words")).alias("phrase"))
             .agg(F.max("n").alias("longer")))
    alone = (scored.join(inner, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer"))

    # Most phrases fall away in shares of a language, before each language is ranked as a whole.
    order = [F.desc("score"), F.desc("a")]
    share = Window.partitionBy("lang", F.crc32("phrase") % 64).orderBy(*order)
    lang = Window.partitionBy("lang")
    first = durable(alone.withColumn("rank", F.rank().over(share)).where(F.col("rank") <= top)
                    .withColumn("rank", F.rank().over(lang.orderBy(*order))).where(F.col("rank") <= top))
    words = every.where(size == 1).select("lang", F.col("phrase").alias("part"), "word")
    texts = (first.select("lang", "phrase", F.explode(F.sequence(F.lit(0), size - 1)).alias("at"))
             .withColumn("part", _part(F.col("phrase"), F.col("at"), F.lit(1))).join(words, ["lang", "part"])
             .groupBy("lang", "phrase").agg(F.array_join(F.transform(
                 F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text")))
    totals = every.where(size == 0).select("lang", "n")
    return (first.join(texts, ["lang", "phrase"]).join(F.broadcast(totals), "lang")
            .withColumn("rank", F.row_number().over(lang.orderBy(*order, "text")).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
