"""Model jobs: train, validate, save, score and explain the mortality model.

The model job reads the feature table back from its CSV folder under the
declared schema, cuts the lineage with a reliable checkpoint, splits it,
fits on the training rows only and reports on the hold-out rows. One fit
per source folder is kept for the life of the session, so the reports
below (weights, scores, explanations) share it instead of refitting; a
change to the source files starts a new fit.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intensiva.operators import courses
from intensiva.operators import model as M
from intensiva.operators.features import MODEL_FEATURES
from intensiva.plans.clinical import build_feature_table
from intensiva.session import work_path, work_root
from intensiva.sources.catalog import clinical_tables
from intensiva.sources.versioned import (
    file_stamps, latest_version, mark_committed, new_version_path, read_latest, write_version)


@dataclass
class Training:
    table: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame
    model: M.LinearModel


_FITS: dict[tuple, Training] = {}


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as the model job reads it, checkpointed."""
    work_root(spark)
    return build_feature_table(spark, data_dir).checkpoint(eager=True)


def training(spark: SparkSession, data_dir: str) -> Training:
    """Split the feature table and fit the model on its training rows."""
    key = (spark.sparkContext.applicationId, data_dir, file_stamps(spark, data_dir))
    if key in _FITS:
        return _FITS[key]
    table = feature_rows(spark, data_dir)
    split = M.stratified_split(table).checkpoint(eager=True)
    joined = table.join(split.select(M.SID, "split", "rank"), M.SID)
    train = joined.where(F.col("split") == "train")
    test = joined.where(F.col("split") == "test")
    fitted = M.fit_model(train, MODEL_FEATURES)
    _FITS[key] = Training(table, split, train, test, fitted)
    return _FITS[key]


# ---------------------------------------------------------------- split and statistics

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return training(spark, data_dir).split.select(M.SID, M.LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_folds(feature_rows(spark, data_dir)).select(M.SID, M.LABEL, "fold")


def median_imputer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = training(spark, data_dir).model.prep
    rows = [(f, MODEL_FEATURES.index(f) + 1, float(prep.medians[f])) for f in prep.features]
    return spark.createDataFrame(rows, "feature string, position int, median double")


def standard_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = training(spark, data_dir).model.prep
    rows = [(f, float(prep.means[f]), float(prep.stds[f]), float(prep.scale(f)))
            for f in prep.features]
    return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.balanced_weights(training(spark, data_dir).train)


def model_coefficients(fit: M.LinearModel) -> list[tuple[str, float]]:
    return ([(f, float(fit.coefficients[f])) for f in fit.prep.features]
            + [(M.INTERCEPT, float(fit.intercept))])


# ---------------------------------------------------------------- hold-out scores

def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = training(spark, data_dir)
    return M.score(tr.model, tr.test).select(M.SID, F.col(M.LABEL).cast("int"), "margin",
                                             "prediction")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_metrics(predict_holdout(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predicted probability against observed death rate, ten bins."""
    return M.calibration(predict_holdout(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(predict_holdout(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(predict_holdout(spark, data_dir))


def scaled_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = training(spark, data_dir)
    return M.scaled_features(tr.model, tr.test)


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = training(spark, data_dir)
    return M.linear_shap(tr.model, tr.train, tr.test)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shap_importance(linear_shap(spark, data_dir))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = training(spark, data_dir)
    contributions = M.linear_shap(tr.model, tr.train, tr.test)
    return M.shap_summary(contributions, M.shap_importance(contributions), tr.table,
                          tr.model.prep.features)


# ---------------------------------------------------------------- cross-validation

@dataclass
class FoldFit:
    fold: int
    model: M.LinearModel
    scores: tuple


def cross_validation_fits(table: DataFrame, n_folds: int = M.N_FOLDS) -> list[FoldFit]:
    """Refit the whole procedure on all rows outside each fold and score the fold."""
    folds = M.stratified_folds(table, n_folds=n_folds)
    rows = table.join(folds.select(M.SID, "fold", "rank"), M.SID).cache()

    def one_fold(f: int) -> FoldFit:
        fit = M.fit_model(rows.where(F.col("fold") != f), MODEL_FEATURES)
        held = M.score(fit, rows.where(F.col("fold") == f))
        m = M.binary_metrics(held).collect()[0]
        return FoldFit(f, fit, (m["precision"], m["recall"], m["f1"], m["accuracy"]))

    # the folds are independent; their jobs are submitted side by side and
    # share the executors, instead of waiting on each other's small steps
    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        fits = list(pool.map(one_fold, range(n_folds)))
    rows.unpersist()
    return fits


_CV_FITS: dict[tuple, list[FoldFit]] = {}


def _fold_fits(spark: SparkSession, data_dir: str) -> list[FoldFit]:
    """The cross-validation fits of a source folder, kept for the session
    like the main fit, so scores and coefficients share them."""
    key = (spark.sparkContext.applicationId, data_dir, file_stamps(spark, data_dir))
    if key not in _CV_FITS:
        _CV_FITS[key] = cross_validation_fits(training(spark, data_dir).table)
    return _CV_FITS[key]


def cross_validation_scores(table: DataFrame, n_folds: int = M.N_FOLDS) -> list[tuple]:
    """Per fold precision, recall, F1 and accuracy, then their unweighted means."""
    return _scores_of(cross_validation_fits(table, n_folds))


def _scores_of(fits: list[FoldFit]) -> list[tuple]:
    scores = [(f.fold, *f.scores) for f in fits]
    means = tuple(sum(s[i] for s in scores) / len(scores) for i in range(1, 5))
    return scores + [(None, *means)]


_CV_SCHEMA = "fold int, precision double, recall double, f1 double, accuracy double"


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(_scores_of(_fold_fits(spark, data_dir)), _CV_SCHEMA)


def fold_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept fitted on each cross-validation fold, beside the
    final fit (fold NULL), with each weight's spread across the folds, to
    show how stable the model is."""
    rows = [(f.fold, name, value) for f in _fold_fits(spark, data_dir)
            for name, value in model_coefficients(f.model)]
    rows += [(None, name, value) for name, value in model_coefficients(training(spark, data_dir).model)]
    coefs = spark.createDataFrame(rows, "fold int, feature string, coefficient double")
    spread = (coefs.where(F.col("fold").isNotNull()).groupBy("feature")
              .agg(F.stddev_pop("coefficient").alias("fold_std")))
    return coefs.join(spread, "feature", "left").select(
        "fold", "feature", "coefficient", "fold_std")


# ---------------------------------------------------------------- stored model

def save_model(spark: SparkSession, fit: M.LinearModel, model_dir: str) -> str:
    """Store the fitted imputer, scaler and scorer as a new
    committed version of ``model_dir``."""
    path = new_version_path(model_dir)
    fit.pipeline.write().save(path)
    mark_committed(spark, path)
    return path


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The newest committed model of ``model_dir``."""
    return PipelineModel.load(latest_version(spark, model_dir))


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, data_dir, "model")


def check_stored_model(path: str, fit: M.LinearModel, table: DataFrame) -> None:
    """An error unless the model stored at ``path`` scores each row of ``table`` as ``fit`` does."""
    stored = M.score_with_pipeline(PipelineModel.load(path), table).select(
        M.SID, F.col("margin").alias("_loaded"))
    fitted = M.score(fit, table).select(M.SID, "margin")
    gap = fitted.join(stored, M.SID).agg(
        F.max(F.abs(F.col("margin") - F.col("_loaded")))).collect()[0][0]
    if gap is not None and gap > 1e-9:
        raise RuntimeError(f"stored model scores differ from the fitted model by {gap}")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, check that the stored pipeline scores every
    feature table row as the fitted model does, and report what the stored
    stages hold: per feature the fill value, mean, scale and weight, and the
    intercept."""
    tr = training(spark, data_dir)
    path = save_model(spark, tr.model, _model_dir(spark, data_dir))
    check_stored_model(path, tr.model, tr.table)
    prep = tr.model.prep
    rows = [(f, float(prep.medians[f]), float(prep.means[f]), float(prep.scale(f)),
             float(tr.model.coefficients[f])) for f in prep.features]
    rows.append((M.INTERCEPT, None, None, None, float(tr.model.intercept)))
    return spark.createDataFrame(
        rows, "feature string, median double, mean double, scale double, coefficient double")


def train_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, cross-validate, fit, save, evaluate and explain the model.

    Writes the model and, beside it, the cross-validation scores, the
    hold-out report and confusion matrix and the feature importance.
    Returns one row per feature weight plus the intercept.
    """
    tr = training(spark, data_dir)
    save_model(spark, tr.model, _model_dir(spark, data_dir))
    out = work_path(spark, data_dir, "model_reports")
    write_version(cross_validate(spark, data_dir), os.path.join(out, "cross_validation"))
    write_version(classification_report(spark, data_dir), os.path.join(out, "classification_report"))
    write_version(confusion_matrix(spark, data_dir), os.path.join(out, "confusion_matrix"))
    write_version(shap_importance(spark, data_dir), os.path.join(out, "shap_importance"))
    return spark.createDataFrame(model_coefficients(tr.model), "feature string, coefficient double")


def score_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature table row with the stored model (saved first when
    none is stored yet), write the scores as a table and return them."""
    model_dir = _model_dir(spark, data_dir)
    try:
        pipeline, table = load_model(spark, model_dir), None
    except FileNotFoundError:
        fitted = training(spark, data_dir)
        save_model(spark, fitted.model, model_dir)
        pipeline, table = load_model(spark, model_dir), fitted.table
    scored = M.score_with_pipeline(pipeline, feature_rows(spark, data_dir) if table is None else table)
    out = work_path(spark, data_dir, "scores")
    write_version(scored, out)
    return read_latest(spark, out)



# ---------------------------------------------------------------- first ICU day

FIRST_DAY_FEATURES = ["heart_rate_min", "heart_rate_max", "respiratory_rate_min", "respiratory_rate_max",
                      "lactate_max", "creatinine_max", "bilirubin_total_max", "gender", "anchor_age"]


def first_day_rows(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                   labevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Stays of a day or more with their first day's measurements and ``target``, death in hospital."""
    died = admissions.groupBy(M.SID, "hadm_id").agg(F.max("hospital_expire_flag").alias(M.LABEL))
    long = icustays.where(F.col("outtime") >= F.col("intime") + F.expr("INTERVAL 24 HOURS"))
    people = patients.select(M.SID, "anchor_age", F.when(F.col("gender") == "M", 1).when(
        F.col("gender") == "F", 0).alias("gender"))
    return (courses.first_day_features(long, labevents, chartevents).dropDuplicates(["stay_id"])
            .join(died, [M.SID, "hadm_id"]).join(people, M.SID, "left"))


def patient_split(rows: DataFrame, test_fraction: float = M.TEST_FRACTION) -> DataFrame:
    """``rows`` with ``test``: whether their patient, with all rows, is held out."""
    patients = rows.select(M.SID).distinct().withColumn(M.LABEL, F.lit(0))
    quota = M.test_quotas({0: patients.count()}, test_fraction).get(0, 0)
    ranked = M.class_ranks(patients)
    return rows.join(ranked.select(M.SID, (F.col("rank") <= quota).alias("test")), M.SID)


def train_first_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of death in hospital of held-out stays, from measurements of the first ICU day.

    Writes the model, and the report and confusion matrix of the held-out stays.
    """
    t = clinical_tables(spark, data_dir)
    work_root(spark)
    rows = patient_split(first_day_rows(
        t.patients, t.admissions, t.icustays, t.labevents, t.chartevents).checkpoint()).checkpoint()
    fit = M.fit_model(rows.where(~F.col("test")), FIRST_DAY_FEATURES)
    save_model(spark, fit, work_path(spark, data_dir, "first_day_model"))
    scored = M.score(fit, rows.where("test")).checkpoint()
    out = work_path(spark, data_dir, "first_day_reports")
    write_version(M.classification_report(scored), os.path.join(out, "classification_report"))
    write_version(M.confusion_matrix(scored), os.path.join(out, "confusion_matrix"))
    return scored.select("stay_id", M.SID, F.col(M.LABEL).cast("int").alias("died"), "probability", "prediction")
