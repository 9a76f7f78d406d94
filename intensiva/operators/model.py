"""Mortality model operators: split, folds, imputer, scaler, weights, fit, scores.

The model is a class-weighted logistic regression on standardised features
that minimises ``0.5 * (|w|^2 + b^2) + C * sum_i s_i * logloss_i``, so the
intercept is penalised like every weight. Rows stay on the executors; only
per-feature statistics and the coefficients reach the driver.

Fit: Newton steps, each one aggregation of the loss, gradient and Hessian
over the training rows (the Hessian is (d+1)^2 for d features), solved on
the driver; about ten passes reach the optimum, where MLlib's L-BFGS needs
dozens and leaves the intercept unpenalised.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intensiva.functions.quantiles import exact_median

SID = "subject_id"
LABEL = "target"
SEED = 42
TEST_FRACTION = 0.3
N_FOLDS = 5
C_PENALTY = 0.1
INTERCEPT = "(intercept)"
_HASH_BUCKET_DIGITS = 3


def split_hash(seed: int = SEED) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<subject_id>'``: the shuffle order of rows."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(SID).cast("string")))


def class_ranks(table: DataFrame, seed: int = SEED) -> DataFrame:
    """Rank rows within their class by (hash, subject_id), from 1.

    A window over a whole class would put each class in one task. Rows are
    ranked inside (class, hash-prefix bucket) and shifted by the sizes of
    the class's earlier buckets, which form a short table (at most 4096
    rows per class) that is broadcast.
    """
    hashed = table.select(SID, F.col(LABEL).cast("int").alias(LABEL)).withColumn("_h", split_hash(seed))
    hashed = hashed.withColumn(
        "_b", F.conv(F.substring("_h", 1, _HASH_BUCKET_DIGITS), 16, 10).cast("int"))
    sizes = hashed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(LABEL).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(LABEL, "_b").orderBy("_h", SID)
    return (hashed.join(F.broadcast(offsets.select(LABEL, "_b", "_off")), [LABEL, "_b"])
            .withColumn("rank", F.col("_off") + F.row_number().over(within))
            .select(SID, LABEL, "_h", "rank"))


def _class_counts(table: DataFrame) -> dict[int, int]:
    return {int(r[LABEL]): int(r["n"]) for r in
            table.groupBy(F.col(LABEL).cast("int").alias(LABEL)).count()
            .withColumnRenamed("count", "n").collect()}


def test_quotas(counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(fraction * n), the remainder
    to the class with the larger fractional part (ties: larger class, then 0)."""
    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: (n_test * k) // n for c, k in counts.items()}
    short = n_test - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), -counts[c], c))
    for c in order[:short]:
        quotas[c] += 1
    return quotas


def stratified_split(table: DataFrame, seed: int = SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``split`` = 'test' for the first quota rows of each class, else 'train'."""
    quotas = test_quotas(_class_counts(table), test_fraction)
    ranked = class_ranks(table, seed)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(LABEL) == c, F.lit(q)).otherwise(quota)
    return ranked.select(
        SID, LABEL, F.when(F.col("rank") <= quota, "test").otherwise("train").alias("split"),
        "rank")


def stratified_folds(table: DataFrame, seed: int = SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Fold = position in (class, hash, subject_id) order, modulo ``n_folds``."""
    counts = _class_counts(table)
    offset = F.lit(0)
    running = 0
    for c in sorted(counts):
        offset = F.when(F.col(LABEL) == c, F.lit(running)).otherwise(offset)
        running += counts[c]
    ranked = class_ranks(table, seed)
    number = offset + F.col("rank") - 1
    return ranked.select(SID, LABEL, F.pmod(number, F.lit(n_folds)).cast("int").alias("fold"),
                         "rank")


def long_features(table: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., feature, value) rows, one per row and feature."""
    keep = keep or []
    return table.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])).alias("r")).select(*keep, "r.feature", "r.value")


@dataclass
class Preprocessing:
    """Fitted imputer and scaler: per kept feature, its median, mean and scale."""
    features: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]

    def scale(self, f: str) -> float:
        return self.stds[f] if self.stds[f] != 0 else 1.0

    def filled(self, f: str) -> F.Column:
        return F.coalesce(F.col(f).cast("double"), F.lit(self.medians[f]))

    def z(self, f: str) -> F.Column:
        return (self.filled(f) - F.lit(self.means[f])) / F.lit(self.scale(f))


def fit_preprocessing(train: DataFrame, features: list[str]) -> Preprocessing:
    """Exact training medians, then mean and population deviation of the filled rows.

    A feature with no non-null training value is dropped.
    """
    medians = {r["feature"]: r["median"] for r in
               exact_median(long_features(train, features), "feature", "value").collect()}
    kept = [f for f in features if f in medians]
    filled = train.select(*[F.coalesce(F.col(f).cast("double"), F.lit(medians[f])).alias(f)
                            for f in kept])
    aggs = []
    for f in kept:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = filled.agg(*aggs).collect()[0] if kept else {}
    return Preprocessing(kept, {f: medians[f] for f in kept},
                         {f: row[f"m_{f}"] for f in kept}, {f: row[f"s_{f}"] for f in kept})


def balanced_weights(train: DataFrame) -> DataFrame:
    """Per class present: rows and weight n_train / (k * rows)."""
    counts = train.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # both sides hold one row per class
    return counts.crossJoin(F.broadcast(totals)).select(
        LABEL, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


@dataclass
class LinearModel:
    """Fitted preprocessing, weights and intercept, plus the MLlib stages."""
    prep: Preprocessing
    coefficients: dict[str, float]
    intercept: float
    pipeline: PipelineModel

    def margin(self) -> F.Column:
        m = F.lit(self.intercept)
        for f in self.prep.features:
            m = m + F.lit(self.coefficients[f]) * self.prep.z(f)
        return m


def _scaled_sql(prep: Preprocessing) -> tuple[str, str]:
    def num(v: float) -> str:
        return f"CAST('{float(v)!r}' AS DOUBLE)"
    fill = ", ".join(f"coalesce(CAST(`{f}` AS DOUBLE), {num(prep.medians[f])}) AS `_x_{f}`"
                     for f in prep.features)
    scale = ", ".join(f"(`_x_{f}` - {num(prep.means[f])}) / {num(prep.scale(f))} AS `_z_{f}`"
                      for f in prep.features)
    impute_sql = f"SELECT *, {fill} FROM __THIS__" if fill else "SELECT * FROM __THIS__"
    scale_sql = (f"SELECT *, {scale + ', ' if scale else ''}CAST(1.0 AS DOUBLE) AS `_bias` "
                 "FROM __THIS__")
    return impute_sql, scale_sql


def _step_sums(beta: np.ndarray):
    """Per task: the loss, the gradient and the Hessian sums of its rows at
    ``beta``, one array of 1 + d + d^2 values, computed with numpy on Arrow
    batches."""
    dim = len(beta)

    def run(batches):
        acc = np.zeros(1 + dim + dim * dim)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy())
            y = pdf["_y"].to_numpy(dtype=float)
            s = pdf["_s"].to_numpy(dtype=float)
            m = x @ beta
            p = 1.0 / (1.0 + np.exp(-m))
            acc[0] += float(np.sum(s * (np.maximum(m, 0.0) + np.log1p(np.exp(-np.abs(m)))
                                        - y * m)))
            acc[1:1 + dim] += x.T @ (s * (p - y))
            acc[1 + dim:] += (x.T @ (x * (s * p * (1.0 - p))[:, None])).reshape(-1)
        yield pd.DataFrame({"_v": [acc.tolist()]})

    return run


def newton_solve(rows: DataFrame, dim: int, c_penalty: float, max_iter: int = 50,
                  tol: float = 1e-12) -> list[float]:
    """Minimise 0.5 |beta|^2 + C * sum_i s_i * logloss(y_i, beta . x_i) by Newton steps.

    ``rows`` holds ``_x`` (array of ``dim`` doubles, bias included), ``_y``
    and ``_s``. Each step is one pass over the rows: every task sums the
    loss, gradient and Hessian of its rows into one array, the arrays are
    summed cell by cell, and the small linear system is solved on the
    driver. A step that raises the loss is halved; the objective is strongly
    convex, so the steps converge quadratically to its unique minimum.
    """
    beta = np.zeros(dim)
    prev_beta, prev_loss = None, None
    for _ in range(max_iter):
        partial = rows.mapInPandas(_step_sums(beta.copy()), "_v array<double>")
        # at most one (1 + d + d^2)-array per task; summed per cell
        sums = (partial.select(F.posexplode("_v").alias("_i", "_v"))
                .groupBy("_i").agg(F.sum("_v").alias("_v")).collect())
        out = [0.0] * (1 + dim + dim * dim)
        for row in sums:
            out[row["_i"]] = float(row["_v"])
        total = 0.5 * float(beta @ beta) + c_penalty * out[0]
        if prev_loss is not None and total > prev_loss * (1 + 1e-12):
            if np.max(np.abs(beta - prev_beta)) <= tol:
                return [float(b) for b in prev_beta]
            beta = (beta + prev_beta) / 2.0
            continue
        grad = beta + c_penalty * np.array(out[1:1 + dim])
        hess = np.eye(dim) + c_penalty * np.array(out[1 + dim:]).reshape(dim, dim)
        if np.max(np.abs(grad)) <= 1e-13:
            break
        step = np.linalg.solve(hess, grad)
        prev_beta, prev_loss = beta, total
        beta = beta - step
        if np.max(np.abs(step)) <= tol * max(1.0, float(np.max(np.abs(beta)))):
            break
    else:
        raise RuntimeError(f"the fit did not converge in {max_iter} steps")
    return [float(b) for b in beta]


def _scoring_sql(prep: Preprocessing, coefficients: dict[str, float], intercept: float) -> str:
    def num(v: float) -> str:
        return f"CAST('{float(v)!r}' AS DOUBLE)"
    margin = " + ".join([num(intercept)] + [f"{num(coefficients[f])} * `_z_{f}`"
                                            for f in prep.features])
    return (f"SELECT *, ({margin}) AS margin FROM __THIS__")


def fit_model(train: DataFrame, features: list[str], c_penalty: float = C_PENALTY,
              max_iter: int = 1000) -> LinearModel:
    """Fit imputer, scaler, class weights and the penalised weighted logistic model.

    ``train`` needs ``target`` and the features.
    """
    train = train.cache()
    prep = fit_preprocessing(train, features)
    impute_sql, scale_sql = _scaled_sql(prep)
    impute, scale = SQLTransformer(statement=impute_sql), SQLTransformer(statement=scale_sql)
    z_cols = [f"_z_{f}" for f in prep.features]
    weights = balanced_weights(train)
    weighted = train.join(F.broadcast(weights.select(LABEL, "weight")), LABEL)
    scaled = scale.transform(impute.transform(weighted))
    rows = scaled.select(
        F.array(*[F.col(c) for c in z_cols], F.col("_bias")).alias("_x"),
        F.col(LABEL).cast("double").alias("_y"), F.col("weight").alias("_s")).cache()
    coefs = newton_solve(rows, len(z_cols) + 1, c_penalty, max_iter)
    rows.unpersist()
    train.unpersist()
    weights_by_name = dict(zip(prep.features, coefs[:-1]))
    scorer = SQLTransformer(statement=_scoring_sql(prep, weights_by_name, coefs[-1]))
    return LinearModel(prep, weights_by_name, coefs[-1], PipelineModel(stages=[impute, scale, scorer]))


def score(model: LinearModel, rows: DataFrame) -> DataFrame:
    """Margin, probability and class (1 when the margin is above 0) per row."""
    m = model.margin()
    return rows.select(
        "*", m.alias("margin"), (1.0 / (1.0 + F.exp(-m))).alias("probability"),
        (m > 0).cast("int").alias("prediction"))


def score_with_pipeline(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a stored pipeline."""
    m = F.col("margin")
    return pipeline.transform(rows).select(
        SID, m.alias("margin"), (1.0 / (1.0 + F.exp(-m))).alias("probability"),
        (m > 0).cast("int").alias("prediction"))


def binary_metrics(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 of class 1 and accuracy; 0 where undefined."""
    y, p = F.col(LABEL), F.col("prediction")
    c = predictions.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if(y == p).alias("ok"),
        F.count(F.lit(1)).alias("n"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    out = c.select(prec.alias("precision"), rec.alias("recall"),
                   F.coalesce(F.try_divide(F.col("ok").cast("double"), F.col("n")), F.lit(0.0))
                   .alias("accuracy"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.select("precision", "recall", f1.alias("f1"), "accuracy")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts for all four (actual, predicted) cells, empty cells included."""
    y, p = F.col(LABEL), F.col("prediction")
    c = predictions.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}")
                          for a in (0, 1) for b in (0, 1)])
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"),
                 F.col(f"c{a}{b}").cast("long").alias("n"))
        for a in (0, 1) for b in (0, 1)])).alias("r")).select("r.*")


def calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted probability against the observed death rate in ``bins``
    equal-width probability bins, the last one closed; empty bins keep
    their row with zero patients.

    ``predictions`` needs the label and ``margin``; the probability is
    recomputed from the margin. The grid of bins is a fixed-size broadcast.
    """
    prob = 1.0 / (1.0 + F.exp(-F.col("margin")))
    b = F.least(F.floor(prob * bins).cast("int") + 1, F.lit(bins))
    counts = (predictions.where(F.col("margin").isNotNull())
              .select(b.alias("bin"), prob.alias("_p"), F.col(LABEL).cast("double").alias("_y"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("patients"),
                                  F.avg("_p").alias("mean_predicted"),
                                  F.avg("_y").alias("observed_rate")))
    grid = predictions.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"))
    return (F.broadcast(grid).join(counts, "bin", "left")
            .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
                    (F.col("bin") / F.lit(float(bins))).alias("upper"),
                    F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
                    "mean_predicted", "observed_rate")
            .orderBy("bin"))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    y, p = F.col(LABEL), F.col("prediction")
    c = predictions.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}")
                          for a in (0, 1) for b in (0, 1)]).cache()
    per_class = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec = F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0))
        rec = F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        present = (tp + fp + fn) > 0
        per_class.append(c.where(present).select(
            F.lit(str(k)).alias("label"), prec.alias("precision"), rec.alias("recall"),
            f1.alias("f1_score"), (tp + fn).cast("long").alias("support")))
    classes = per_class[0].unionByName(per_class[1])
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    accuracy = c.select(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"),
                        F.coalesce(F.try_divide((F.col("c00") + F.col("c11")).cast("double"), total),
                                   F.lit(0.0)).alias("f1_score"),
                        total.cast("long").alias("support"))
    sums = classes.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1_score") * F.col("support")) / F.sum("support")).alias("wf"))
    sums = sums.crossJoin(accuracy.select(F.col("support").alias("n")))
    macro = sums.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1_score"),
                        F.col("n").alias("support"))
    weighted = sums.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1_score"),
                           F.col("n").alias("support"))
    return classes.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def scaled_features(model: LinearModel, rows: DataFrame) -> DataFrame:
    """(subject_id, feature, z): rows after median filling and standardisation."""
    prep = model.prep
    return rows.select(SID, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), prep.z(f).alias("z")) for f in prep.features]))
        .alias("r")).select(SID, "r.feature", "r.z")


def linear_shap(model: LinearModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Additive log-odds contribution w_j * (z_j - mean of z_j over training rows).

    ``base_value`` = b + sum_j w_j * mean_j, so base value plus a row's
    contributions equals its margin.
    """
    prep = model.prep
    if not prep.features:
        return test.sparkSession.createDataFrame(
            [], "subject_id bigint, feature string, contribution double, base_value double")
    means_row = train.agg(*[F.avg(prep.z(f)).alias(f) for f in prep.features]).collect()[0]
    z_means = {f: float(means_row[f]) for f in prep.features}
    base = model.intercept + sum(model.coefficients[f] * z_means[f] for f in prep.features)
    return test.select(SID, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (F.lit(model.coefficients[f]) * (prep.z(f) - F.lit(z_means[f])))
                 .alias("contribution"))
        for f in prep.features])).alias("r")).select(
        SID, "r.feature", "r.contribution", F.lit(base).alias("base_value"))


def shap_importance(contributions: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, ranked (ties by feature name)."""
    imp = contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("importance"))
    # one row per model feature: a small, bounded ranking
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(order).cast("int"))


def shap_summary(contributions: DataFrame, importance: DataFrame, table: DataFrame,
                 features: list[str]) -> DataFrame:
    """Each contribution beside the raw (unfilled, unscaled) feature value and rank."""
    raw = long_features(table.join(contributions.select(SID).distinct(), SID, "left_semi"),
                        features, [SID]).withColumnRenamed("value", "raw_value")
    return (contributions.join(raw, [SID, "feature"], "left")
            .join(F.broadcast(importance.select("feature", "rank")), "feature", "left")
            .select(SID, "feature", "contribution", "raw_value", "rank"))
