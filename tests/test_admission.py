import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import least_squares as ls
from tessera.plans import admission as A
from tests.conftest import compare_with_sql, data_dir


def _numpy_rows(spark, scale="sf0.01", features=A.FEATURES):
    pdf = spark.read.parquet(os.path.join(data_dir(scale), "admission_train.parquet")).toPandas()
    pdf = pdf.dropna(subset=list(features) + [A.LABEL]).sort_values("serial_no")
    return pdf


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ols_matches_numpy(spark, scale):
    pdf = _numpy_rows(spark, scale)
    X, y = pdf[A.FEATURES].to_numpy(float), pdf[A.LABEL].to_numpy(float)
    want, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = [r.weight for r in A.admission_ols_fit(spark, data_dir(scale)).orderBy("pos").collect()]
    np.testing.assert_allclose(got, want, rtol=1e-7, atol=1e-12)
    pred = {r.serial_no: r.prediction for r in
            A.admission_ols_fit_predict(spark, data_dir(scale)).collect()}
    np.testing.assert_allclose([pred[s] for s in pdf.serial_no], X @ want, rtol=1e-9)
    row = A.admission_train_mse(spark, data_dir(scale)).first()
    assert row.n == len(pdf)
    assert row.mse == pytest.approx(np.mean((X @ want - y) ** 2), rel=1e-7)


def test_ols_intercept_matches_numpy(spark):
    pdf = _numpy_rows(spark, features=A.SCORE_FEATURES)
    X = np.column_stack([pdf[A.SCORE_FEATURES].to_numpy(float), np.ones(len(pdf))])
    want, *_ = np.linalg.lstsq(X, pdf[A.LABEL].to_numpy(float), rcond=None)
    got = {r.feature: r.weight for r in A.admission_ols_fit_intercept(spark, data_dir()).collect()}
    np.testing.assert_allclose([got[f] for f in A.SCORE_FEATURES + ["intercept"]], want, rtol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kfold_matches_sql(spark, scale):
    compare_with_sql(A.admission_kfold_assign(spark, data_dir(scale)),
                     A.ADMISSION_KFOLD_ASSIGN_SQL, scale=scale)


def test_folds_on_eleven_rows(spark):
    df = spark.createDataFrame([(i * 3 + 1,) for i in range(11)], "serial_no bigint")
    rows = sorted(ls.assign_folds(df, "serial_no", 5).collect(), key=lambda r: r.serial_no)
    assert [r.fold for r in rows] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]
    assert [r.row_index for r in rows] == list(range(11))
    with pytest.raises(ValueError):
        ls.assign_folds(df.limit(3), "serial_no", 5)


def test_cross_validation_matches_numpy(spark):
    pdf = _numpy_rows(spark)
    X, y = pdf[A.FEATURES].to_numpy(float), pdf[A.LABEL].to_numpy(float)
    n = len(y)
    size = n // 5
    got = {r.fold: r for r in A.admission_cross_validation(spark, data_dir()).collect()}
    for f in range(5):
        test = np.zeros(n, bool)
        test[f * size:(f + 1) * size] = True
        w, *_ = np.linalg.lstsq(X[~test], y[~test], rcond=None)
        assert got[f].n_test == size and got[f].n_train == n - size
        assert got[f].mse == pytest.approx(np.mean((X[test] @ w - y[test]) ** 2), rel=1e-6)


def test_singular_design_gives_finite_predictions(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i + 1) for i in range(1, 20)],
                               "a double, b double, y double")
    w = ls.fit(df, ["a", "b"], "y", intercept=True)
    preds = [r.p for r in df.select(ls.prediction(["a", "b"], w, True).alias("p")).collect()]
    assert np.all(np.isfinite(preds))
    np.testing.assert_allclose(preds, [2.0 * i + 1 for i in range(1, 20)], rtol=1e-9)


def test_predict_job_writes_ordered_predictions(spark, scratch):
    d = data_dir()
    out = A.run_predict_job(spark, f"{d}/admission_train.parquet", f"{d}/admission_test.parquet",
                            scratch + "/job")
    test = spark.read.parquet(f"{d}/admission_test.parquet")
    assert out.count() == test.count()
    lines = []
    for f in sorted(glob.glob(scratch + "/job/predictions/part-*")):
        lines += open(f).read().splitlines()
    ordered = [r.prediction for r in out.orderBy("serial_no").collect()]
    assert len(lines) == len(ordered)
    for text, value in zip(lines, ordered):
        assert (text == "" and value is None) or float(text) == pytest.approx(value, rel=1e-12)
    report = open(glob.glob(scratch + "/job/cv_report/part-*")[0]).read().splitlines()
    assert [line.split(",")[0] for line in report] == [f"Fold {i}" for i in range(5)]
    nulls = test.where(F.col("toefl_score").isNull() | F.col("lor").isNull() | F.col("cgpa").isNull())
    ids = {r.serial_no for r in nulls.collect()}
    assert all(r.prediction is None for r in out.collect() if r.serial_no in ids)


def test_running_totals_restart_per_group_across_ranges(spark):
    from tessera.operators.ranking import running_total_before
    rows = [(g, k, (k * 7 + len(g or "")) % 5) for g in ("a", "b", None) for k in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v bigint")
    got = running_total_before(df, [F.col("k").asc()], "v", "before", group_by=["g"],
                               num_ranges=7).collect()
    want = {}
    for g in ("a", "b", None):
        acc = 0
        for k in range(200):
            want[(g, k)] = acc
            acc += (k * 7 + len(g or "")) % 5
    assert {(r.g, r.k): r.before for r in got} == want


def test_out_of_fold_predictions_match_numpy(spark):
    pdf = _numpy_rows(spark)
    X, y = pdf[A.FEATURES].to_numpy(float), pdf[A.LABEL].to_numpy(float)
    n, size = len(y), len(y) // 5
    got = {r.serial_no: r for r in A.admission_cv_predictions(spark, data_dir()).collect()}
    assert len(got) == n
    left = set(pdf.serial_no[5 * size:])
    assert {s for s, r in got.items() if r.fold is None and r.prediction is None} == left
    for f in range(5):
        test = np.zeros(n, bool)
        test[f * size:(f + 1) * size] = True
        w, *_ = np.linalg.lstsq(X[~test], y[~test], rcond=None)
        for s, p in zip(pdf.serial_no[test], X[test] @ w):
            assert got[s].fold == f and got[s].prediction == pytest.approx(p, rel=1e-6)


def test_predict_job_reads_csv(spark, scratch):
    # Made-up applicants for the test, in the headed CSV layout with CRLF line ends.
    train = os.path.join(scratch, "train.csv")
    test = os.path.join(scratch, "test.csv")
    rng = np.random.default_rng(3)
    with open(train, "w", newline="") as f:
        f.write("Serial No.,GRE,TOEFL,Rating,SOP,LOR ,CGPA,Research,Chance of Admit \r\n")
        for i in range(1, 41):
            x = rng.random(7)
            f.write(",".join([str(i)] + [f"{v:.4f}" for v in x] + [f"{x.sum() / 7:.4f}"]) + "\r\n")
    with open(test, "w", newline="") as f:
        f.write("Serial No.,GRE,TOEFL,Rating,SOP,LOR ,CGPA,Research\r\n")
        for i in range(41, 46):
            f.write(",".join([str(i)] + ["0.5"] * 7) + "\r\n")
    out = A.run_predict_job(spark, train, test, scratch + "/job")
    got = sorted((r.serial_no, r.prediction) for r in out.collect())
    assert [s for s, _ in got] == [41, 42, 43, 44, 45]
    assert all(abs(p - 0.5) < 0.05 for _, p in got)


def test_refit_and_design_options(spark, scratch):
    d = data_dir()
    train, test = f"{d}/admission_train.parquet", f"{d}/admission_test.parquet"
    refit = {r.serial_no: r.prediction for r in
             A.run_predict_job(spark, train, test, scratch + "/a").collect()}
    last = {r.serial_no: r.prediction for r in
            A.run_predict_job(spark, train, test, scratch + "/b", refit=False).collect()}
    pdf = _numpy_rows(spark)
    X, y = pdf[A.FEATURES].to_numpy(float), pdf[A.LABEL].to_numpy(float)
    size = len(y) // 5
    held = np.zeros(len(y), bool)
    held[4 * size:5 * size] = True
    w_last, *_ = np.linalg.lstsq(X[~held], y[~held], rcond=None)
    tpdf = spark.read.parquet(test).toPandas().dropna(subset=A.FEATURES)
    want = tpdf[A.FEATURES].to_numpy(float) @ w_last
    np.testing.assert_allclose([last[s] for s in tpdf.serial_no], want, rtol=1e-6)
    assert any(abs(refit[s] - last[s]) > 1e-9 for s in tpdf.serial_no)
    scored = A.run_predict_job(spark, train, test, scratch + "/c", features=A.SCORE_FEATURES,
                               intercept=True)
    Xi = np.column_stack([_numpy_rows(spark, features=A.SCORE_FEATURES)[A.SCORE_FEATURES]
                          .to_numpy(float), np.ones(len(_numpy_rows(spark, features=A.SCORE_FEATURES)))])
    wi, *_ = np.linalg.lstsq(Xi, _numpy_rows(spark, features=A.SCORE_FEATURES)[A.LABEL].to_numpy(float),
                             rcond=None)
    got = {r.serial_no: r.prediction for r in scored.collect()}
    tp = tpdf[A.SCORE_FEATURES].to_numpy(float) @ wi[:-1] + wi[-1]
    np.testing.assert_allclose([got[s] for s in tpdf.serial_no], tp, rtol=1e-6)


def test_feature_ablation_equals_separate_cross_validations(spark):
    train = A._train(spark, data_dir("sf0.001"))
    got = {r.left_out: r for r in A.feature_ablation(train).collect()}
    assert set(got) == {"none", *A.FEATURES}
    for left_out in ("none", "cgpa", "serial_no"):
        scores, _ = A.cross_validation(train, features=[f for f in A.FEATURES if f != left_out])
        folds = scores.collect()
        assert got[left_out].n == sum(r.n_test for r in folds)
        assert got[left_out].mse == pytest.approx(sum(r.mse for r in folds) / len(folds), rel=1e-7)
