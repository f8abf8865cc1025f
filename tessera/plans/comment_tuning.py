"""Choice of each comment classifier's penalty by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import text_features as tx
from tessera.operators.auc import roc_auc
from tessera.operators.joint_logistic import Fit, fit_together
from tessera.operators.least_squares import assign_folds
from tessera.plans.comments import LABELS, NUM_FEATURES, prepare_test, prepare_train
from tessera.session import checkpoint, read_table

PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 5
DEFAULT_PENALTY = 0.01


def tune_penalties(train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS,
                   default: float = DEFAULT_PENALTY, num_features: int = NUM_FEATURES) -> DataFrame:
    """Held-out ROC area of each label's classifier per penalty, and which penalty to take.

    Rows of both tables have id, comment_text and the labels; -1 marks a test label that is
    not scored.  Training comments are cut into ``folds`` runs in id order.  Returns target,
    penalty, n_folds, cv_auc (the mean area over folds that can be judged), chosen, and
    test_auc of the chosen classifier, refitted on all training comments.

    The models of all folds, labels and penalties are fitted together on plain term counts.
    That equals fitting each on TF-IDF values of its own training comments: features are
    scaled to unit deviation inside the fit, which cancels the weight of a term, unless the
    term is in every comment and has weight zero.
    """
    def counts(rows: DataFrame) -> DataFrame:
        return tx.hashed_counts(tx.tokenize(rows), out="features", num_features=num_features)

    train = checkpoint(counts(assign_folds(train, "id", folds)).select("fold", "features", *LABELS))
    fits = [Fit(target, penalty, fold) for fold in (*range(folds), None) for target in LABELS for penalty in penalties]
    models = fit_together(train, fits, fold="fold", skip_common=True)
    per_fold = len(LABELS) * len(penalties)

    def areas(rows: DataFrame, first_model) -> dict[int, float | None]:
        """ROC area by number of the model, for as many models per row as one fold has."""
        scores = F.slice(models.probabilities(F.col("features")), first_model + 1, per_fold)
        labels = F.array(*(F.col(target) for target in LABELS for _ in penalties))
        one = rows.select(first_model.alias("first"), F.posexplode(F.arrays_zip(scores.alias("score"), labels.alias("label"))))
        one = one.select((F.col("first") + F.col("pos")).alias("model"), "col.score", "col.label")
        return {r["model"]: r["roc_auc"] for r in roc_auc(one, "score", "label", ["model"]).collect()}

    # One number per model comes back, however many comments there are.
    held_out = areas(train.where("fold IS NOT NULL"), F.col("fold") * per_fold)
    refitted = areas(counts(test), F.lit(folds * per_fold))
    rows = []
    for t, target in enumerate(LABELS):
        found = []
        for p, penalty in enumerate(penalties):
            numbers = [fold * per_fold + t * len(penalties) + p for fold in range(folds)]
            # An infinite intercept marks a model that saw one class only.
            judged = [held_out[i] for i in numbers if held_out.get(i) is not None and math.isfinite(models.intercepts[i])]
            found.append((penalty, len(judged), sum(judged) / len(judged) if judged else None))
        best = max(((auc, penalty) for penalty, _, auc in found if auc is not None), default=(None, default))[1]
        for p, (penalty, n, auc) in enumerate(found):
            chosen = penalty == best
            rows.append((target, penalty, n, auc, chosen,
                         refitted.get(folds * per_fold + t * len(penalties) + p) if chosen else None))
    return train.sparkSession.createDataFrame(
        rows, "target string, penalty double, n_folds int, cv_auc double, chosen boolean, test_auc double")


def comment_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the penalties on all complete training comments and judge them on the test comments."""
    train = prepare_train(read_table(spark, data_dir, "comments_train"), cap=None)
    test = prepare_test(read_table(spark, data_dir, "comments_test"), read_table(spark, data_dir, "comment_test_labels"))
    return tune_penalties(train, test)
