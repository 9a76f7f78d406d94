"""Quality scores of documents from a factorisation machine.

Features are hashed words, statistics of a text's structure and its length.
The machine gives each feature a weight and a short vector; the product of two
vectors weighs that pair. The sum over all pairs is half of the squared sum
minus the sum of squares, so scoring takes time in proportion to the features
that a document has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from intensiva.llm.tasks import map_texts

#: The first feature is always 1, so its weight is the bias.
STATISTICS = ["constant", "log_length", "upper", "digits", "marks", "word_length", "distinct", "repeated"]
BUCKETS = 1 << 10


@functools.lru_cache(1)
def _kinds() -> np.ndarray:
    """For each character below 65536: 0 upper case, 1 digit, 2 mark, 3 anything else."""
    return np.array([0 if c.isupper() else 1 if c in "0123456789" else 3 if c.isalnum() or c.isspace() else 2
                     for c in map(chr, range(1 << 16))], np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """The statistics of a text and its counts of hashed words, scaled to length 1; null counts as empty."""
    text = text or ""
    words = text.lower().split()
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    length, n, distinct = len(text) + 1, len(words) + 1, len(set(words))
    shares = np.bincount(_kinds()[np.minimum(characters, 0xFFFF)], minlength=4)[:3] / length
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(BUCKETS)
    counts = np.bincount(hashed.astype(np.int64), minlength=BUCKETS)
    statistics = [1, np.log(length), *shares, length / n / 20, distinct / n, np.log(n / (distinct + 1))]
    return np.append(statistics, counts / max(1, np.sqrt((counts ** 2).sum()))).astype(np.float32)


class FactorisationMachine:
    """Weights of features and, through a vector for each, of all their pairs."""

    def __init__(self, weights: np.ndarray, vectors: np.ndarray):
        self.weights, self.vectors = weights, vectors

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        pairs = ((rows @ self.vectors) ** 2 - rows ** 2 @ self.vectors ** 2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + pairs, -500, 500)))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, factors: int, rounds: int, step: float, decay: float,
            seed: int) -> FactorisationMachine:
        """Least logistic loss, by steps along the gradient that adapt to each parameter (Adam)."""
        largest = np.ones(rows.shape[1], np.float32)
        largest[:len(STATISTICS)] = np.maximum(np.abs(rows[:, :len(STATISTICS)]).max(0), 1e-6)
        rows = rows / largest
        squares = rows ** 2
        both = np.random.default_rng(seed).normal(0, 0.05, (rows.shape[1], 1 + factors)).astype(np.float32)
        both[:, 0] = 0
        mean, spread = np.zeros_like(both), np.zeros_like(both)
        for at in range(1, rounds + 1):
            machine = cls(both[:, 0], both[:, 1:])
            error = ((machine.score(rows) - labels) / len(rows)).astype(np.float32)
            slope = decay * both
            slope[:, 0] += rows.T @ error
            slope[:, 1:] += rows.T @ (error[:, None] * (rows @ machine.vectors)) - machine.vectors * (squares.T @ error)[:, None]
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.999 * spread + 0.001 * slope ** 2
            both = both - step * (mean / (1 - 0.9 ** at)) / (np.sqrt(spread / (1 - 0.999 ** at)) + 1e-8)
        return cls(both[:, 0] / largest, both[:, 1:] / largest[:, None])


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", most_labels: int = 8000, factors: int = 4, rounds: int = 300,
                      step: float = 0.05, decay: float = 1e-5, seed: int = 5) -> FactorisationMachine | None:
    """A model fitted on at most ``most_labels`` labelled documents, drawn evenly by a hash of the id.

    Labels are 0 or 1; null labels and labels without a document are not used.
    Of documents that share an id, the one with the smallest text is used. None
    if the labels are not of both kinds. One task fits the model, since
    ``most_labels`` bounds its rows.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id", "label").limit(most_labels))
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")
             .groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label")))
    rows = map_texts(known, "label", "text", {"features": ArrayType(FloatType())},
                     lambda texts: {"features": [text_features(text) for text in texts]})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).flatten().to_numpy()) for b in batches if b.num_rows]
        label = np.concatenate([label for label, _ in held] or [np.zeros(0)])
        if len(np.unique(label)) == 2:
            features = np.concatenate([part for _, part in held]).reshape(len(label), -1)
            order = np.lexsort((*features.T[:len(STATISTICS)], label))  # the same sums wherever the rows come from
            machine = FactorisationMachine.fit(features[order], label[order], factors, rounds, step, decay, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(machine.weights, pa.float64()), pa.array(list(machine.vectors.astype(float)), pa.list_(pa.float64()))],
                ["weight", "vector"])

    fitted = rows.repartition(1).mapInArrow(fit, "weight double, vector array<double>").toArrow()
    if not fitted.num_rows:
        return None
    return FactorisationMachine(fitted["weight"].to_numpy(), np.array(fitted["vector"].to_pylist()))


def score_quality(docs: DataFrame, model: FactorisationMachine | None, id_col: str = "doc_id",
                  text_col: str = "text", accept: float = 0.3) -> DataFrame:
    """One row per document: id, score (0 to 1, higher is better) and predicted (1 from ``accept`` on).

    Null and empty texts are scored as texts without words; without a model
    every score is 0.5. Other columns are ignored; repeated rows stay repeated.
    """
    if model is None:
        scored = docs.select(id_col, F.lit(0.5).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def work(texts: list[str | None]) -> dict:
            return {"score": np.concatenate([
                shared.value.score(np.stack([text_features(text) for text in texts[at:at + 500]]))
                for at in range(0, len(texts), 500)] or [np.zeros(0)])}

        scored = map_texts(docs, id_col, text_col, {"score": DoubleType()}, work)
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def keep_accepted(docs: DataFrame, model: FactorisationMachine | None, text_col: str = "text", accept: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return score_quality(whole, model, "row", "text", accept).where("predicted = 1").select("row.*")
