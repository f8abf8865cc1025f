"""Admission-chance regression: least squares, contiguous folds and predictions.

The default feature list includes the applicant's serial number, and the fit
has no intercept; both are parameters.  Fold f
is scored on its own held-out block, and the final model is refit on every
usable training row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import least_squares as ls
from tessera.operators.features import Standardizer, VectorColumns
from tessera.operators.gradient_descent import GradientDescentRegression
from tessera.session import read_table, work_dir
from tessera.sources.csv import read_numeric_csv
from tessera.sources.sinks import write_text_report, write_values_in_order

FEATURES = ["serial_no", "gre_score", "toefl_score", "university_rating", "sop", "lor",
            "cgpa", "research"]
SCORE_FEATURES = FEATURES[1:]
LABEL = "chance_of_admit"
ORDER = "serial_no"
K = 5


def usable(train: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    return ls.complete_rows(train, list(features) + [label])


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable(read_table(spark, data_dir, "admission_train"))


def weights_table(spark: SparkSession, names, weights) -> DataFrame:
    rows = [(name, pos, float(w)) for pos, (name, w) in enumerate(zip(names, weights))]
    return spark.createDataFrame(rows, "feature string, pos int, weight double")


def admission_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights on all eight features, no intercept."""
    w = ls.fit(_train(spark, data_dir), FEATURES, LABEL)
    return weights_table(spark, FEATURES, w)


def admission_ols_fit_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights on the seven score features plus an intercept."""
    rows = usable(read_table(spark, data_dir, "admission_train"), SCORE_FEATURES)
    w = ls.fit(rows, SCORE_FEATURES, LABEL, intercept=True)
    return weights_table(spark, SCORE_FEATURES + ["intercept"], w).select("feature", "weight")


def fit_predict(train: DataFrame) -> DataFrame:
    w = ls.fit(train, FEATURES, LABEL)
    return train.select(ORDER, LABEL, ls.prediction(FEATURES, w).alias("prediction"))


def admission_ols_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the usable training rows and predict those same rows."""
    return fit_predict(_train(spark, data_dir))


def admission_train_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample mean squared error of the least-squares fit."""
    train = _train(spark, data_dir)
    if train.isEmpty():
        return spark.createDataFrame([(0, None)], "n bigint, mse double")
    w = ls.fit(train, FEATURES, LABEL)
    return ls.mse(train, LABEL, ls.prediction(FEATURES, w))


def admission_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds in serial order; leftover rows get no fold."""
    train = _train(spark, data_dir).select(ORDER)
    return ls.assign_folds(train, ORDER, K).select(ORDER, "row_index", "fold")


ADMISSION_KFOLD_ASSIGN_SQL = """
WITH u AS (
  SELECT serial_no, row_number() OVER (ORDER BY serial_no) - 1 AS i, count(*) OVER () AS n
  FROM admission_train
  WHERE serial_no IS NOT NULL AND gre_score IS NOT NULL AND NOT isnan(gre_score)
    AND toefl_score IS NOT NULL AND NOT isnan(toefl_score)
    AND university_rating IS NOT NULL AND NOT isnan(university_rating)
    AND sop IS NOT NULL AND NOT isnan(sop) AND lor IS NOT NULL AND NOT isnan(lor)
    AND cgpa IS NOT NULL AND NOT isnan(cgpa) AND research IS NOT NULL AND NOT isnan(research)
    AND chance_of_admit IS NOT NULL AND NOT isnan(chance_of_admit))
SELECT serial_no, CAST(i AS BIGINT) AS row_index,
       CAST(CASE WHEN i < 5 * (n // 5) THEN i // (n // 5) END AS INTEGER) AS fold
FROM u
"""


def cross_validation(train: DataFrame, k: int = K, features=FEATURES, intercept: bool = False):
    folded = ls.assign_folds(train, ORDER, k)
    return ls.cross_validate(folded, list(features), LABEL, k, intercept=intercept)


def write_fold_report(scores: DataFrame, path: str) -> None:
    """One line per fold: ``Fold i, MSE x``."""
    write_text_report(scores.orderBy("fold"),
                      F.format_string("Fold %d, MSE %s", "fold", F.col("mse").cast("string")),
                      path)


def admission_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated MSE, with the per-fold text report stored."""
    scores, _ = cross_validation(_train(spark, data_dir))
    write_fold_report(scores, work_dir(spark, "admission-cv-report"))
    return scores


def out_of_fold_predictions(train: DataFrame, k: int = K) -> DataFrame:
    """``(serial_no, fold, chance_of_admit, prediction)`` for every row, predicted by the
    model that did not see its fold; rows left over by equal folds have neither."""
    folded = ls.assign_folds(train, ORDER, k)
    _, weights = ls.cross_validate(folded, FEATURES, LABEL, k)
    fold = F.col("fold")
    pred = None
    for f, w in enumerate(weights):
        branch = ls.prediction(FEATURES, w)
        pred = F.when(fold == f, branch) if pred is None else pred.when(fold == f, branch)
    return folded.select(ORDER, "fold", LABEL, pred.alias("prediction"))


def admission_cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of the five-fold cross-validation, for residual analysis."""
    return out_of_fold_predictions(_train(spark, data_dir))


def feature_ablation(train: DataFrame, k: int = K, features=FEATURES) -> DataFrame:
    """``(left_out, n, mse)``: cross-validated error with each feature left out, and with none.

    The sums of all fits come from one pass, and one more pass scores every row with all fits.
    """
    folded = ls.assign_folds(train, ORDER, k)
    parts = {r["fold"]: ls.Normal.from_row(r, len(features))
             for r in ls.gram_sums(folded, features, LABEL, group="fold").collect()}
    total = sum((part for part in list(parts.values())[1:]), next(iter(parts.values())))
    errors = {}
    for i, left_out in enumerate(["none", *features]):
        used = [f for f in features if f != left_out]
        fits = [total - parts[f] for f in range(k)]
        weights = [(fit.without(i - 1) if i else fit).solve() for fit in fits]
        predicted = F.coalesce(*(F.when(F.col("fold") == f, ls.prediction(used, w)) for f, w in enumerate(weights)))
        errors[left_out] = F.avg(F.pow(predicted - F.col(LABEL), 2))
    scores = folded.where("fold IS NOT NULL").agg(
        F.count("*").alias("n"), F.array(*(F.struct(F.lit(name).alias("left_out"), e.alias("mse"))
                                           for name, e in errors.items())).alias("runs"))
    return scores.select("n", F.explode("runs").alias("run")).select("run.left_out", "n", "run.mse")


def admission_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which applicant features matter: the error of least squares without each of them."""
    return feature_ablation(_train(spark, data_dir))


def read_applicants(spark: SparkSession, path: str) -> DataFrame:
    """Applicant rows from Parquet, or from a headed CSV (``.csv``) read by position.

    CSV fields are the serial number, the seven scores and the admission
    chance, in that order; a missing chance is NULL.
    """
    if path.lower().endswith(".csv"):
        rows = read_numeric_csv(spark, path, FEATURES + [LABEL])
        return rows.withColumn(ORDER, F.col(ORDER).cast("bigint"))
    return spark.read.parquet(path)


def fit_descent_model(train: DataFrame, features=SCORE_FEATURES, max_iter: int = 1000,
                      step: float = 0.01) -> PipelineModel:
    """Join the feature columns, standardise them and fit by gradient descent, as one staged model.

    Rows with a missing feature or label are not learned from.
    """
    stages = [VectorColumns(inputCols=list(features), outputCol="scores"),
              Standardizer(inputCol="scores", outputCol="features"),
              GradientDescentRegression(labelCol=LABEL, maxIter=max_iter, stepSize=step)]
    return Pipeline(stages=stages).fit(usable(train, features))


def run_descent_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> DataFrame:
    """Fit the staged gradient-descent model on one set of applicants and predict another.

    The inputs are Parquet or headed CSV (see :func:`read_applicants`).  The model is saved
    as ``<out_dir>/model``, and the saved model predicts.  An applicant with a missing
    score gets a NULL prediction.  Returns ``(serial_no, prediction)``.
    """
    fit_descent_model(read_applicants(spark, train_path)).write().overwrite().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    return model.transform(read_applicants(spark, test_path)).select(ORDER, "prediction")


def run_predict_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str,
                    k: int = K, refit: bool = True, features=FEATURES,
                    intercept: bool = False) -> DataFrame:
    """Cross-validate on the training rows, refit on all of them, predict the test rows.

    With ``refit=False`` the test rows are predicted by the last fold's model
    instead.  ``features`` and ``intercept`` choose the design; the default is
    all eight columns, serial number included, without intercept.

    Writes ``<out_dir>/cv_report`` (one ``Fold i, MSE x`` line per fold) and
    ``<out_dir>/predictions`` (one prediction per line in serial order, no
    header).  A test row with a missing feature gets a NULL prediction.
    Returns the stored predictions as ``(serial_no, prediction)``.
    """
    features = list(features)
    train = usable(read_applicants(spark, train_path), features)
    scores, fold_weights = cross_validation(train, k, features, intercept)
    write_fold_report(scores, f"{out_dir}/cv_report")
    w = ls.fit(train, features, LABEL, intercept=intercept) if refit else fold_weights[-1]
    test = read_applicants(spark, test_path)
    predicted = test.select(ORDER, ls.prediction(features, w, intercept).alias("prediction"))
    predicted.write.mode("overwrite").parquet(f"{out_dir}/scored")
    stored = spark.read.parquet(f"{out_dir}/scored")
    write_values_in_order(stored, "prediction", [F.col(ORDER).asc()], f"{out_dir}/predictions")
    return stored


def admission_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end admission job over the train and test tables."""
    root = data_dir.rstrip("/")
    return run_predict_job(spark, f"{root}/admission_train.parquet",
                           f"{root}/admission_test.parquet", work_dir(spark, "admission-job"))
