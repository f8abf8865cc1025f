"""Comment moderation: train on labelled comments, store the models, score new comments.

Training and scoring are separate runs that share only the stored models, so new
comments can be scored whenever they arrive.  A second model predicts how many labels
a comment carries, to put the worst ones first in a review.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, Tokenizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.classification import add_scores, fit_targets
from tessera.operators.gradient_descent import GradientDescentRegression
from tessera.plans.comments import LABELS, NUM_FEATURES, prepare_train
from tessera.session import checkpoint, read_table, work_dir

FLAG_ABOVE = 0.5
SEVERITY_FEATURES = 8192


def _text_stages(num_features: int) -> list:
    """TF-IDF of the comment text, in the column ``features``."""
    return [Tokenizer(inputCol="comment_text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features")]


def _texts(comments: DataFrame) -> DataFrame:
    """Ids and texts, with '' for a NULL text and ``_present`` false."""
    return comments.select("id", F.col("comment_text").isNotNull().alias("_present"),
                           F.coalesce("comment_text", F.lit("")).alias("comment_text"))


def train_models(labelled: DataFrame, folder: str, num_features: int = NUM_FEATURES) -> None:
    """Fit the text features and one classifier per label on all complete comments, and store them.

    ``folder`` then holds ``features`` and one model named after each label.
    """
    train = prepare_train(labelled, cap=None)
    features = Pipeline(stages=_text_stages(num_features)).fit(train)
    models = fit_targets(checkpoint(features.transform(train).select("features", *LABELS)), LABELS, parallelism=2)
    features.write().overwrite().save(f"{folder}/features")
    for label, model in models.items():
        model.write().overwrite().save(f"{folder}/{label}")


def score_comments(comments: DataFrame, folder: str, flag_above: float = FLAG_ABOVE) -> DataFrame:
    """Score every comment with the models stored in ``folder``.

    Returns id, the probability of each label, and flagged: whether any of them is
    above ``flag_above``.  A NULL text gives NULL in all of these; an empty text is scored.
    """
    features = PipelineModel.load(f"{folder}/features")
    models = {label: LogisticRegressionModel.load(f"{folder}/{label}") for label in LABELS}
    scored, columns = add_scores(features.transform(_texts(comments)).select("id", "_present", "features"), models)
    found = scored.select("id", *(F.when(F.col("_present"), columns[label][0]).alias(label) for label in LABELS))
    return found.withColumn("flagged", F.greatest(*LABELS) > flag_above)


def comment_moderation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers on all labelled comments, then score the new ones from the stored models."""
    folder = work_dir(spark, "moderation-models")
    train_models(read_table(spark, data_dir, "comments_train"), folder)
    return score_comments(read_table(spark, data_dir, "comments_test"), folder)


def train_severity(labelled: DataFrame, num_features: int = SEVERITY_FEATURES, max_iter: int = 100) -> PipelineModel:
    """Fit the number of labels that a comment carries on its TF-IDF vector, scaled to length 1."""
    train = prepare_train(labelled, cap=None).select(
        "comment_text", sum((F.col(label) == 1).cast("int") for label in LABELS).alias("n_labels"))
    return Pipeline(stages=[
        *_text_stages(num_features), Normalizer(inputCol="features", outputCol="scaled"),
        GradientDescentRegression(featuresCol="scaled", labelCol="n_labels", predictionCol="severity",
                                  maxIter=max_iter, stepSize=1.0)]).fit(train)


def score_severity(comments: DataFrame, model: PipelineModel) -> DataFrame:
    """id and severity, the predicted number of labels, of every comment; NULL for a NULL text."""
    return model.transform(_texts(comments)).select("id", F.when(F.col("_present"), F.col("severity")).alias("severity"))


def comment_severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn severity from all labelled comments and score the new ones."""
    model = train_severity(read_table(spark, data_dir, "comments_train"))
    return score_severity(read_table(spark, data_dir, "comments_test"), model)
