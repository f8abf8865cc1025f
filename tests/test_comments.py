import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation, functions as F
from tessera.plans import comments as C
from tests.conftest import compare_with_sql, data_dir

SQL_CASES = [
    (C.comment_train_prepare, C.COMMENT_TRAIN_PREPARE_SQL),
    (C.comment_test_prepare, C.COMMENT_TEST_PREPARE_SQL),
    (C.toxic_comments_all_rows, C.TOXIC_COMMENTS_ALL_ROWS_SQL),
    (C.comment_label_balance, C.COMMENT_LABEL_BALANCE_SQL),
    (C.score_roc_auc, C.SCORE_ROC_AUC_SQL),
    (C.comment_length_auc_by_split, C.COMMENT_LENGTH_AUC_BY_SPLIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, query, sql, scale):
    compare_with_sql(query(spark, data_dir(scale)), sql, scale=scale)


def _java_like_tokens(text):
    parts = re.split("[ \t\n\x0b\x0c\r]", text.lower())
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_match_plain_split(spark, scale):
    got = {(r.split, r.id): r.tokens for r in C.comment_tokenize(spark, data_dir(scale)).collect()}
    import pandas as pd
    d = data_dir(scale)
    want = {}
    for split, table in [("train", "comments_train"), ("test", "comments_test")]:
        pdf = pd.read_parquet(os.path.join(d, f"{table}.parquet"))
        for i, t in zip(pdf.id, pdf.comment_text):
            if t is not None:
                want[(split, i)] = _java_like_tokens(t)
    assert got.keys() == want.keys()
    assert sum(got[k] != want[k] for k in want) == 0


def test_term_buckets_sum_to_token_counts(spark):
    buckets = C.comment_term_buckets(spark, data_dir())
    per_doc = {(r.split, r.id): r.total for r in
               buckets.groupBy("split", "id").agg(F.sum("count").alias("total")).collect()}
    tokens = {(r.split, r.id): len(r.tokens) for r in C.comment_tokenize(spark, data_dir()).collect()}
    assert {k: v for k, v in tokens.items() if v} == {k: int(v) for k, v in per_doc.items()}


def test_logistic_scores_are_consistent(spark):
    d = data_dir()
    scores = C.comment_test_scores(spark, d).collect()
    assert scores
    for r in scores:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0)
    test = C.comment_test_prepare(spark, d)
    scored = test.select(F.lit(1).alias("k"), *[F.sum((F.col(t) != -1).cast("int")).alias(t)
                                                for t in C.LABELS]).first()
    per_target = Counter(r.target for r in scores)
    assert {t: per_target[t] for t in C.LABELS} == {t: scored[t] for t in C.LABELS}


def test_cap_comes_before_null_drop(spark):
    cols = "id string, comment_text string, " + ", ".join(f"{t} string" for t in C.LABELS)
    rows = [("a", None, *["0"] * 6), ("b", "x", *["1"] * 6), ("c", "y", *["0"] * 6),
            ("d", "z", "1.0", *["0"] * 5)]
    raw = spark.createDataFrame(rows, cols)
    assert [r.id for r in C.prepare_train(raw, cap=2).collect()] == ["b"]
    assert sorted(r.id for r in C.prepare_train(raw, cap=None).collect()) == ["b", "c"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_balance_sums_to_row_counts(spark, scale):
    d = data_dir(scale)
    totals = {"train": spark.read.parquet(os.path.join(d, "comments_train.parquet")).count(),
              "test": spark.read.parquet(os.path.join(d, "comment_test_labels.parquet")).count()}
    sums = {}
    for r in C.comment_label_balance(spark, d).collect():
        sums[(r.split, r.target)] = sums.get((r.split, r.target), 0) + r.n
    assert sums == {(s, t): totals[s] for s in totals for t in C.LABELS}


def test_uncapped_results_cover_more_than_the_cap(spark, scratch):
    n = C.TRAIN_CAP + 500
    labels = [F.lit("1").alias(t) if t == "toxic" else (F.col("id") % 2).cast("string").alias(t) for t in C.LABELS]
    text = F.concat(F.lit("made up words "), F.repeat(F.lit("x"), (F.col("id") % 7).cast("int")))
    train = spark.range(n).select(F.format_string("%016x", "id").alias("id"), text.alias("comment_text"), *labels)
    train.write.parquet(scratch + "/comments_train.parquet")
    train.limit(5).select("id", "comment_text").write.parquet(scratch + "/comments_test.parquet")
    train.limit(5).select("id", *C.LABELS).write.parquet(scratch + "/comment_test_labels.parquet")
    assert C.toxic_comments_all_rows(spark, scratch).count() == n
    assert C.comment_idf_all_rows(spark, scratch).agg(F.max("df")).first()[0] == n
    assert C.comment_tfidf_all_rows(spark, scratch).where("split = 'train'").select("id").distinct().count() == n
    assert {r.token: r.cnt for r in C.comment_vocabulary_all_rows(spark, scratch).collect()}["made"] == n
    areas = C.comment_length_auc_by_split(spark, scratch).where("split = 'train'").collect()
    assert {r.n for r in areas} == {n}


@pytest.fixture(scope="module")
def separable(spark, tmp_path_factory):
    """Tables of made-up comments: label 1 always comes with the word "zzbad" and a longer text."""
    folder = str(tmp_path_factory.mktemp("separable"))
    bad = F.col("n") % 3 == 0
    text = F.concat(F.when(bad, "zzbad zzbad zzbad much longer ").otherwise("fine good "), F.format_string("w%d", F.col("n") % 7))
    rows = spark.range(600).select(F.col("id").alias("n")).select(
        "n", F.format_string("%016x", "n").alias("id"), text.alias("comment_text"),
        *[F.when((F.col("n") >= 500) | ((F.col("n") % 5 == 0) & F.lit(t == "threat")), "-1")
           .otherwise(bad.cast("int").cast("string")).alias(t) for t in C.LABELS])
    train, test = rows.where("n < 300").replace("-1", "0", C.LABELS), rows.where("n >= 300")
    train.drop("n").write.parquet(folder + "/comments_train.parquet")
    test.select("id", "comment_text").write.parquet(folder + "/comments_test.parquet")
    test.select("id", *C.LABELS).write.parquet(folder + "/comment_test_labels.parquet")
    return folder


@pytest.mark.parametrize("query", [C.comment_tfidf_auc, C.comment_tfidf_auc_all_rows, C.comment_word2vec_auc])
def test_classifiers_find_a_separable_label(spark, separable, query):
    got = {r.target: r for r in query(spark, separable).collect()}
    assert list(got) == C.LABELS
    for t, r in got.items():
        assert (r.n_train, r.n_test) == (300, 160 if t == "threat" else 200)
        assert r.roc_auc > 0.95


def test_scores_after_the_session_observed_rows(spark, separable):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    assert all(r.roc_auc > 0.95 for r in C.comment_tfidf_auc(spark, separable).collect())
    assert all(r.roc_auc > 0.95 for r in C.comment_tfidf_size_sweep(spark, separable, sizes=[64]).collect())


def test_size_sweep_reports_every_size_and_target(spark, separable):
    got = C.comment_tfidf_size_sweep(spark, separable, sizes=[64, 256]).collect()
    assert {(r.num_features, r.target) for r in got} == {(n, t) for n in (64, 256) for t in C.LABELS}
    assert all(r.roc_auc > 0.95 for r in got)


def test_logistic_models_need_no_test_comments(spark, separable, scratch):
    spark.read.parquet(separable + "/comments_train.parquet").write.parquet(scratch + "/comments_train.parquet")
    got = {r.target: r for r in C.comment_logistic_models(spark, scratch).collect()}
    assert set(got) == set(C.LABELS)
    assert all(len(r.coefficients) == C.NUM_FEATURES and r.n_nonzero > 0 for r in got.values())


def test_binned_area_is_near_the_exact_one(spark):
    exact = {r.target: r for r in C.score_roc_auc(spark, data_dir()).collect()}
    binned = {r.target: r for r in C.score_roc_auc_binned(spark, data_dir()).collect()}
    for t in C.LABELS:
        assert (binned[t].n, binned[t].n_positive) == (exact[t].n, exact[t].n_positive)
        assert binned[t].roc_auc == pytest.approx(exact[t].roc_auc, abs=0.01)


def test_label_terms_of_counted_comments(spark):
    # Made-up comments: "bad" in six, four of them toxic; "ok" in all ten, six toxic.
    rows = [(str(i), ("Bad bad " if i < 6 else "") + "ok", int(i < 4 or i > 7), *[0] * 5) for i in range(10)]
    docs = spark.createDataFrame(rows, "id string, comment_text string, " + ", ".join(f"{t} int" for t in C.LABELS))
    got = {(r.target, r.token): tuple(r)[2:] for r in C.label_terms(docs).collect()}
    assert len(got) == 12
    assert got["toxic", "bad"] == pytest.approx((6, 4, (4 / 6) / 0.6, 10 * (4 * 2 - 2 * 2) ** 2 / (6 * 4 * 6 * 4)))
    assert got["toxic", "ok"] == (10, 6, 1.0, None) and got["threat", "bad"] == (6, 0, None, None)


def test_threshold_report_counts_what_is_flagged(spark):
    scores = spark.createDataFrame([("toxic", 1, 0.9), ("toxic", 0, 0.5), ("toxic", 1, 0.2)],
                                   "target string, label int, probability double")
    got = {(r.target, r.threshold_percent): tuple(r)[2:] for r in C.threshold_report(scores).collect()}
    assert len(got) == 114
    assert got["toxic", 5] == (3, 2, 3, 2, 2 / 3, 1.0) and got["toxic", 50] == (3, 2, 1, 1, 1.0, 0.5)
    assert got["toxic", 95] == (3, 2, 0, 0, None, 0.0) and got["threat", 5] == (0, 0, 0, 0, None, None)
