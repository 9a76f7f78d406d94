"""Languages of documents as mixtures, found by expectation-maximisation.

Character trigrams are counted per language over all labelled documents. A
document's trigrams are then explained as a mixture of these languages:
expectation-maximisation estimates the proportions, languages are left out one
after the other, and the set with the best penalised likelihood is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from intensiva.llm.tasks import map_texts

BUCKETS = 1 << 14
#: Characters of text that are explained at once.
BATCH = 400_000


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased text in UTF-8, and how often each occurs."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * 961 + raw[1:-1] * 31 + raw[2:]) * np.uint32(2654435761) >> np.uint32(18)
    counts = np.bincount(mixed, minlength=BUCKETS)
    grams = np.flatnonzero(counts)
    return grams, counts[grams]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and, for each trigram bucket, its probability in each of them.

    Counts every row with a language and a text. The driver gets one number per
    language and bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = trigram_counts(text)
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[grams] += counts
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                 pa.array(total[grams], pa.int64())], ["lang", "gram", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = (known.mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[rows["gram"].to_numpy(int), np.searchsorted(langs, rows["lang"]) if langs else []] += rows["n"]
    return langs, counts / counts.sum(0)


def _mix(likely: np.ndarray, weight: np.ndarray, first: np.ndarray, total: np.ndarray,
         shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of all documents of a batch.

    ``likely`` has a row per document and trigram, a document's rows begin at
    ``first``; zero ``shares`` stay zero.
    """
    lengths = np.diff(np.append(first, len(weight)))
    for _ in range(rounds):
        joint = likely * np.repeat(shares, lengths, axis=0)
        joint *= (weight / joint.sum(1))[:, None]
        shares = np.add.reduceat(joint, first, axis=0) / total[:, None]
    fit = np.log((likely * np.repeat(shares, lengths, axis=0)).sum(1)) * weight
    return shares, np.add.reduceat(fit, first)


def mixtures(texts: list[str], model: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> np.ndarray:
    """Each text's proportion of each language; languages outside its set are 0.

    Each further language in the set has to raise the log-likelihood by
    ``penalty`` times the logarithm of the number of trigrams.
    """
    counted = [trigram_counts(text) for text in texts]
    sizes = np.array([len(grams) for grams, _ in counted])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    likely = model[np.concatenate([grams for grams, _ in counted])]
    weight = np.concatenate([counts for _, counts in counted]).astype(float)
    total = np.add.reduceat(weight, first)
    cost = penalty * np.log(total + 1)
    shares, fit = _mix(likely, weight, first, total, np.full((len(texts), model.shape[1]), 1 / model.shape[1]), rounds)
    best, score = shares, fit - cost * model.shape[1]
    for size in range(model.shape[1] - 1, 0, -1):
        fewer = shares.copy()
        fewer[np.arange(len(texts)), np.where(shares > 0, shares, np.inf).argmin(1)] = 0
        fewer = np.where(fewer > 0, np.maximum(fewer, 1e-9), 0)
        shares, fit = _mix(likely, weight, first, total, fewer / fewer.sum(1, keepdims=True), rounds if size > 1 else 0)
        better = fit - cost * size > score
        best = np.where(better[:, None], shares, best)
        score = np.maximum(score, fit - cost * size)
    return best


def identify_languages(docs: DataFrame, langs: list[str], model: np.ndarray,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, languages (of the chosen set, with their shares).

    ``lang_pred`` has the largest share, ``score``. Texts that are null or have
    no letter, and all texts if no language was learned, are ``und`` with
    score 0. Other columns are ignored; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]) -> dict:
        out: dict = {"lang_pred": ["und"] * len(texts), "score": [0.0] * len(texts),
                     "languages": [[] for _ in texts]}
        known = [i for i, text in enumerate(texts) if langs and text and any(map(str.isalpha, text))]
        # A text has at most as many different trigrams as there are buckets.
        ends = np.cumsum([min(len(texts[i]), BUCKETS) for i in known])
        for part in np.split(known, np.flatnonzero(np.diff(ends // BATCH)) + 1) if known else ():
            for i, share in zip(part, mixtures([texts[i] for i in part], shared.value)):
                top = int(share.argmax())
                out["lang_pred"][i], out["score"][i] = langs[top], min(1.0, float(share[top]))
                out["languages"][i] = [{"lang": langs[k], "share": float(share[k])} for k in np.flatnonzero(share)]
        return out

    share = StructType([StructField("lang", StringType()), StructField("share", DoubleType())])
    return map_texts(docs, id_col, text_col, {
        "lang_pred": StringType(), "score": DoubleType(), "languages": ArrayType(share)}, work)
