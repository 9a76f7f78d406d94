"""Quality rules: text statistics, then bands of perplexity under an n-gram model of each language.

Spark counts the byte n-grams of all texts per language and derives a modified
Kneser-Ney model from them. An n-gram of ``ORDER`` bytes fits into 64 bits, so
it is its own collision-free hash; the model is one sorted array of such hashes
per order and language. Of a model that is too large for a task, tasks get the
frequent n-grams; the others are joined to the texts. Texts that surprise the model of their language far
more, or far less, than its other texts do are rejected: noise and foreign
text lie above the band, monotonous text lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from intensiva.llm.storage import durable

ORDER = 5
#: N-grams of at least this share of all n-grams are sent to every task. So there are at most
#: 1 / LEAST_SHARE of each size, however large the corpus is.
LEAST_SHARE = 1e-7
#: Bytes that are worked on at once.
BLOCK = 1 << 20
WINDOW_WORDS = 8  # a power of two

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Stands before a text; white space inside a text is always one space.
_START = b"\n" * (ORDER - 1)

Arrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Models(dict[str, list[Arrays] | tuple[np.ndarray, np.ndarray]]):
    """The model of each language, or only its frequent n-grams and their bits if ``shares`` holds the whole models.

    Then ``known`` has the bits of every n-gram that was learned.
    """

    shares: DataFrame | None = None
    known: DataFrame | None = None


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some ``texts`` at a time: their n-grams, the numbers of the texts, and where each begins and ends.

    Every byte of a text ends one n-gram; those that end in a line break lie
    before a text. Texts of over ``BLOCK`` bytes go on in the next block.
    """
    parts, numbers, edges, at = [], [], [], 0
    for number, text in enumerate(texts):
        for begin in range(0, len(text), BLOCK):
            part = text[begin:begin + BLOCK]
            if numbers and at + len(part) > BLOCK:
                yield _grams(b"".join(parts)), np.array(numbers), np.array(edges)
                parts, numbers, edges, at = [], [], [], 0
            parts += [text[begin - ORDER + 1:begin] if begin else _START, part]
            at = at + len(_START) if numbers else 0
            numbers.append(number)
            edges += [at, at + len(part)]
            at += len(part)
    if numbers:
        yield _grams(b"".join(parts)), np.array(numbers), np.array(edges)


def _grams(buffer: bytes) -> np.ndarray:
    """The n-gram that ends at each byte of ``buffer`` which has enough bytes before it."""
    raw = np.frombuffer(buffer, np.uint8).astype(np.int64)
    grams = raw[:len(raw) - ORDER + 1].copy()
    for at in range(1, ORDER):
        grams <<= 8
        grams |= raw[at:at + len(grams)]
    return grams


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each n-gram of ``docs`` (lang, text) occurs: lang, gram, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                for grams, _, _ in _blocks([b" ".join(t.split()) for k, t in zip(langs, texts) if k == lang]):
                    found, n = np.unique(grams[grams & 255 != 10], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                        ["lang", "gram", "n"])

    return docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounted_shares(counts: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The share of each n-gram in what follows its first bytes, less its discount: lang, size, gram, share, rest, frequent.

    ``size`` is the n-gram's number of bytes. An n-gram shorter than ``ORDER``
    counts as often as there are different bytes before it. ``rest`` is what the
    discounts leave to n-grams not seen after these first bytes. Frequent are those
    that make up ``least_share`` or more of all n-grams of their size.
    """
    level = counts.withColumn("size", F.lit(ORDER))
    levels = [level]
    for size in range(ORDER - 1, 0, -1):
        level = (level.groupBy("lang", F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram"))
                 .agg(F.count(F.lit(1)).alias("n")).withColumn("size", F.lit(size)))
        levels.append(level)
    grams = levels[0]
    for level in levels[1:]:
        grams = grams.unionByName(level)

    def rows_of(n: int) -> Column:
        return F.greatest(F.count_if(F.col("n") == n), F.lit(1))

    kinds = grams.groupBy("lang", "size").agg(
        F.sum("n").alias("all_n"), *[rows_of(n).alias(f"n{n}") for n in range(1, 5)])
    whole = Window.partitionBy("size")
    single = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    # Small corpora can give discounts outside what a count can lose.
    discounts = kinds.select("lang", "size", F.sum("all_n").over(whole).alias("all_n"), *[
        F.greatest(F.lit(0.05), F.least(F.lit(0.95 * n), n - (n + 1) * single * F.col(f"n{n + 1}") / F.col(f"n{n}")))
        .alias(f"less{n}") for n in (1, 2, 3)])
    less = F.when(F.col("n") == 1, F.col("less1")).when(F.col("n") == 2, F.col("less2")).otherwise(F.col("less3"))
    # At most 256 bytes can follow, so no window is large.
    context = Window.partitionBy("lang", "size", F.shiftright("gram", 8))
    return (grams.withColumn("follow", F.sum("n").over(context)).join(F.broadcast(discounts), ["lang", "size"])
            .withColumn("share", (F.col("n") - less) / F.col("follow"))
            .select("lang", "size", "gram", "share",
                    F.greatest(1 - F.sum("share").over(context), F.lit(1e-6)).alias("rest"),
                    (F.col("n") >= least_share * F.col("all_n")).alias("frequent")))


def _end(size: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * size) - 1)


def known_surprise(shares: DataFrame) -> DataFrame:
    """What ``surprise`` gives for all n-grams of ``ORDER`` bytes in ``shares``: lang, gram, frequent, bits."""
    chances = shares.where("size = 1").withColumn("chance", F.col("share") + F.col("rest") / 256)
    for size in range(2, ORDER + 1):
        shorter = chances.select("lang", F.col("gram").alias("end"), F.col("chance").alias("shorter"))
        chances = (shares.where(F.col("size") == size).withColumn("end", _end(size - 1)).join(shorter, ["lang", "end"])
                   .withColumn("chance", F.col("share") + F.col("rest") * F.col("shorter")))
    return chances.select("lang", "gram", "frequent", (-F.log2("chance")).alias("bits"))


def joined_surprise(shares: DataFrame, asked: DataFrame) -> DataFrame:
    """What ``surprise`` gives for any n-grams ``asked`` (lang, gram), by joins with ``shares``: lang, gram, bits."""
    found = asked.select("lang", "gram", F.lit(1 / 256).alias("chance"))
    for size in range(1, ORDER + 1):
        level = shares.where(F.col("size") == size)
        known = level.select("lang", F.col("gram").alias("end"), "share")
        contexts = level.select("lang", F.shiftright("gram", 8).alias("before"), "rest").dropDuplicates(["lang", "before"])
        found = (found.withColumn("end", _end(size)).withColumn("before", F.shiftright("end", 8))
                 .join(known, ["lang", "end"], "left").join(contexts, ["lang", "before"], "left")
                 .select("lang", "gram", (F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0))
                                          * F.col("chance")).alias("chance")))
    return found.select("lang", "gram", (-F.log2("chance")).alias("bits"))


def surprise(model: list[Arrays], grams: np.ndarray, size: int = ORDER) -> np.ndarray:
    """Bits by which the last byte of each n-gram surprises after the bytes before it."""
    bits = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    for known, cost, contexts, backoff in model[size - 1::-1]:
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        hit = known[at] == grams
        bits[open_[hit]] += cost[at[hit]]
        open_, grams = open_[~hit], grams[~hit]
        if not len(open_):
            return bits
        before = grams >> 8
        at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
        bits[open_] += np.where(contexts[at] == before, backoff[at], 0)
        size -= 1
        grams = grams & (1 << 8 * size) - 1
    bits[open_] += 8  # any byte is as likely
    return bits


def _arrays(sizes: np.ndarray, grams: np.ndarray, shares: np.ndarray) -> list[Arrays]:
    """For each size, shortest first: sorted n-grams, their bits, sorted contexts, their bits of backing off."""
    model: list[Arrays] = []
    for size in range(1, ORDER + 1):
        known, share = grams[sizes == size], shares[sizes == size]
        if not len(known):
            break
        order = np.argsort(known)
        known, share = known[order], share[order]
        contexts, of = np.unique(known >> 8, return_inverse=True)
        rest = np.maximum(1 - np.bincount(of, share), 1e-6)
        shorter = surprise(model, known & (1 << 8 * (size - 1)) - 1, size - 1) if model else 8.0
        model.append((known, -np.log2(share + rest[of] * 2.0 ** -shorter), contexts, -np.log2(rest)))
    return model


def learn_models(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 least_share: float = LEAST_SHARE) -> Models:
    """An n-gram model for each language, learned from all texts; null languages are ``und``."""
    shares = durable(discounted_shares(durable(gram_counts(_texts(docs, text_col, lang_col))), least_share))
    models = Models()
    if shares.where("not frequent").isEmpty():
        rows, names = shares.toArrow(), ("size", "gram", "share")
    else:
        models.shares = shares
        models.known = durable(known_surprise(shares))
        frequent = models.known.where("frequent").select("lang", "gram", "bits")
        # No n-gram is -1; this row stands for languages without frequent ones.
        none = shares.where("size = 1").select("lang", F.lit(-1).cast("long"), F.lit(float("nan"))).distinct()
        rows, names = frequent.union(none).toArrow().sort_by("gram"), ("gram", "bits")
    langs = rows["lang"].combine_chunks().dictionary_encode()
    of = langs.indices.to_numpy()
    columns = [rows[name].to_numpy() for name in names]
    for number, lang in enumerate(langs.dictionary.to_pylist()):
        mine = [column[of == number] for column in columns]
        models[lang] = _arrays(*mine) if models.shares is None else tuple(mine)
    return models


def _texts(docs: DataFrame, text_col: str, lang_col: str, *others: Column) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"), *others)


def repeated_words(words: list[bytes]) -> int:
    """How many of ``words`` lie in a sequence of ``WINDOW_WORDS`` words that occurs twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    runs = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step, odd in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0xD6E8FEB86659FD93)):
        runs = runs[:-step] * np.uint64(odd) + runs[step:]  # now of twice as many words
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.isin(runs, again)
    edges[:len(runs)] += starts
    edges[WINDOW_WORDS:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(raw: bytes) -> tuple[bytes, tuple[int, ...]]:
    """The words of a text with one space between them, and its statistics.

    These are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    how many words hold more than punctuation.
    """
    words = raw.split()
    line = b" ".join(words)
    codes = np.frombuffer(line, np.uint8)
    chars = int(((codes & 0xC0) != 0x80).sum()) - max(0, len(words) - 1)
    lines = [part for part in raw.split(b"\n") if part.strip()]
    # Letters beyond ASCII begin with a byte of 128 or more.
    wordy = (codes >= 128) | (codes >= 48) & (codes < 58) | ((codes | 32) >= 97) & ((codes | 32) < 123)
    starts = np.flatnonzero(np.append(True, codes == 32)[:len(codes)])
    spoken = int(np.logical_or.reduceat(wordy, starts).sum()) if len(codes) else 0
    return line, (len(words), chars, int(_SYMBOLS[codes].sum()), len(lines) - len(set(lines)),
                  repeated_words(words), spoken)


def _bits(model: list[Arrays] | tuple[np.ndarray, np.ndarray], grams: np.ndarray) -> np.ndarray:
    """The surprise of each n-gram; NaN if only the whole model tells it."""
    if isinstance(model, list):
        return surprise(model, grams)
    known, bits = model
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, bits[at], np.nan)


def measure(docs: DataFrame, models: dict[str, list[Arrays]], id_col: str = "doc_id",
            text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Statistics of every text, and ``bits``, the logarithm of its perplexity per word.

    Signs that stand alone are no words of their own here: their surprise
    counts towards the words around them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(models))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "spoken"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            lines, counts = zip(*map(text_statistics, batch.column(1).to_pylist())) if langs else ((), ())
            counts = np.array(counts, np.int64).reshape(-1, len(names))
            bits = np.full(len(langs), np.nan)
            rare, rare_of = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for lang in dict.fromkeys(langs):
                if not (model := shared.value.get(lang)):
                    continue
                here = np.array([i for i, other in enumerate(langs) if other == lang])
                total = np.zeros(len(here))
                for grams, of, edges in _blocks([lines[i] for i in here]):
                    coded = pa.array(grams).dictionary_encode()
                    cost = _bits(model, coded.dictionary.to_numpy())[coded.indices.to_numpy()]
                    unknown = np.flatnonzero(np.isnan(cost))
                    cost[unknown] = 0
                    unknown = unknown[grams[unknown] & 255 != 10]
                    rare.append(grams[unknown])
                    rare_of.append(here[of[np.searchsorted(edges, unknown, "right") // 2]])
                    total += np.bincount(of, np.add.reduceat(np.append(cost, 0), edges)[::2], len(here))
                bits[here] = total / np.maximum(counts[here, -1], 1)
            owners = np.concatenate(rare_of)
            ends = np.cumsum(np.bincount(owners, minlength=len(langs)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                             pa.array(np.concatenate(rare)[np.argsort(owners, kind="stable")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(0), *[pa.array(column) for column in counts.T],
                 pa.array(bits, mask=np.isnan(bits)), lists], [id_col, "lang", *names, "bits", "rare"])

    schema = docs.select(id_col).schema.add("lang", "string")
    for name in names:
        schema = schema.add(name, "long")
    schema = schema.add("bits", "double").add("rare", ArrayType(LongType()))
    rows = _texts(docs, text_col, lang_col, F.col(id_col)).mapInArrow(run, schema)
    if getattr(models, "shares", None) is None:
        return rows.drop("rare")
    rows = durable(rows.withColumn("row", F.monotonically_increasing_id()))
    asked = rows.select("row", "lang", F.explode("rare").alias("gram"))
    known = models.known.where("not frequent").select("lang", "gram", "bits")
    more = durable(asked.join(known, ["lang", "gram"], "left").groupBy("row").agg(
        F.sum("bits").alias("more"), F.count_if(F.col("bits").isNull()).alias("unseen")))
    if not more.where("unseen > 0").isEmpty():
        unseen = asked.join(known, ["lang", "gram"], "left_anti")
        costs = joined_surprise(models.shares, unseen.select("lang", "gram").distinct())
        more = (more.select("row", "more").union(unseen.join(costs, ["lang", "gram"]).select("row", "bits"))
                .groupBy("row").agg(F.sum("more").alias("more")))
    return (rows.join(more, "row", "left")
            .withColumn("bits", F.col("bits") + F.coalesce("more", F.lit(0.0)) / F.greatest("spoken", F.lit(1)))
            .drop("row", "rare", "more", "unseen"))


def _median(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """The median of ``value`` in each language, to two places, from counts of equal values."""
    return (rows.select("lang", F.round(value, 2).alias("value")).groupBy("lang", "value").count()
            .groupBy("lang").agg(F.percentile("value", 0.5, F.col("count")).alias(name)))


def apply_rules(docs: DataFrame, models: dict[str, list[Arrays]], width: float = 7.0, least_spread: float = 3.0,
                id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``bits``, its band and ``kept``.

    Texts of under 20 words, or with over 30% of their words in repeated
    sequences, fail at once. Of the others, those are kept whose ``bits`` lie
    in the band around the median of their language. The band reaches
    ``width`` typical deviations to both sides and is wider for short texts,
    whose averages stray more. Null and empty texts have no words and fail; a
    null language is ``und``, and a language without a model rejects nothing.
    Repeated rows stay repeated; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = durable(measure(docs, models, id_col, text_col, lang_col).withColumn("base_failed", failed))
    sound = rows.where("not base_failed and bits is not null")
    middle = _median(sound, F.col("bits"), "middle")
    # Averages of n words stray as 1 / sqrt(n), but texts also differ from each other at any length.
    words = F.greatest("n_words", F.lit(1))
    scale = F.sqrt(words / (1 + words / 300))
    # Each language has a row in its model, whose size is bounded.
    spread = _median(sound.join(F.broadcast(middle), "lang"), F.abs(F.col("bits") - F.col("middle")) * scale, "spread")
    reach = width * F.greatest(1.4826 * F.col("spread"), F.lit(least_spread)) / scale
    banded = (rows.join(F.broadcast(middle.join(spread, "lang")), "lang", "left")
              .withColumn("lower_bits", F.col("middle") - reach).withColumn("upper_bits", F.col("middle") + reach))
    inside = F.coalesce(F.col("bits").between(F.col("lower_bits"), F.col("upper_bits")), F.lit(True))
    return banded.select(
        F.col(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "lang", "bits", "lower_bits", "upper_bits")
