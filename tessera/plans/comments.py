"""Comment classification: preparation, text features, classifiers and ROC areas.

Training comments are capped at the 20,000 smallest ids before incomplete
rows are dropped; test comments are joined to their labels, where -1 marks a
label that is not scored.  Features are TF-IDF over hashed term buckets (IDF
from training documents only) or averaged Word2Vec vectors learned from
training documents only.  Every ROC area is measured on the held-out test
comments.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.parsing import int_label
from tessera.functions.text import code_points
from tessera.operators import text_features as tx
from tessera.operators.auc import binned_roc_auc, roc_auc
from tessera.operators.classification import evaluate_targets, fit_targets, fit_targets_together, score_targets
from tessera.operators.ranking import kth_smallest
from tessera.session import checkpoint, read_table, work_dir
from tessera.sources.csv import read_quoted_csv

# The six label columns, in their usual reporting order.
LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
TRAIN_CAP = 20000
NUM_FEATURES = 1024
SWEEP_SIZES = [512, 1024, 2048, 4096, 8192]


# ---------------------------------------------------------------- preparation

def _typed(rows: DataFrame) -> DataFrame:
    typed = rows.select("id", "comment_text", *[int_label(F.col(t)).alias(t) for t in LABELS])
    return typed.na.drop("any")


def prepare_train(raw: DataFrame, cap: int | None = TRAIN_CAP) -> DataFrame:
    """Cap at the ``cap`` smallest ids, then drop incomplete rows and type the labels.

    The cap comes first, so fewer than ``cap`` rows may remain.  Only the id
    column takes part in finding the cut.
    """
    rows = raw.select("id", "comment_text", *LABELS)
    if cap is not None:
        rows = rows.where(F.col("id") <= kth_smallest(rows, "id", cap))
    return _typed(rows.na.drop("any"))


def prepare_test(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Test comments inner-joined to their labels on id; incomplete rows dropped."""
    joined = comments.select("id", "comment_text").join(labels.select("id", *LABELS), "id", "inner")
    return _typed(joined.na.drop("any"))


def _train(spark: SparkSession, data_dir: str, cap: int | None = TRAIN_CAP) -> DataFrame:
    return prepare_train(read_table(spark, data_dir, "comments_train"), cap)


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_test(read_table(spark, data_dir, "comments_test"),
                        read_table(spark, data_dir, "comment_test_labels"))


def comment_train_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training comments with int labels."""
    return _train(spark, data_dir)


def comment_test_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared test comments with int labels (-1 = not scored)."""
    return _test(spark, data_dir)


def toxic_comments_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All complete training comments labelled toxic."""
    return _train(spark, data_dir, cap=None).where(F.col("toxic") == 1).select("id", "comment_text")


_LABEL_CASTS = ", ".join(f"TRY_CAST({t} AS INTEGER) AS {t}" for t in LABELS)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in ["id", "comment_text"] + LABELS)
_CASTS_OK = " AND ".join(f"TRY_CAST({t} AS INTEGER) IS NOT NULL" for t in LABELS)

COMMENT_TRAIN_PREPARE_SQL = f"""
SELECT id, comment_text, {_LABEL_CASTS}
FROM (SELECT * FROM comments_train ORDER BY id LIMIT {TRAIN_CAP})
WHERE {_NOT_NULL} AND {_CASTS_OK}
"""

ALL_TRAIN_ROWS_SQL = f"""
SELECT id, comment_text, {_LABEL_CASTS} FROM comments_train WHERE {_NOT_NULL} AND {_CASTS_OK}
"""

COMMENT_TEST_PREPARE_SQL = f"""
SELECT id, comment_text, {_LABEL_CASTS}
FROM (SELECT c.id, c.comment_text, {", ".join("l." + t for t in LABELS)}
      FROM comments_test c JOIN comment_test_labels l ON c.id = l.id)
WHERE {_NOT_NULL} AND {_CASTS_OK}
"""

TOXIC_COMMENTS_ALL_ROWS_SQL = f"SELECT id, comment_text FROM ({ALL_TRAIN_ROWS_SQL}) WHERE toxic = 1"


def label_balance(train_raw: DataFrame, test_labels: DataFrame) -> DataFrame:
    """``(split, target, label, n)``: raw label strings counted per target."""
    def counts(df: DataFrame, split: str) -> DataFrame:
        long = df.select(*LABELS).unpivot([], LABELS, "target", "label")
        return long.groupBy("target", "label").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(split).alias("split"), "target", "label", "n")
    return counts(train_raw, "train").unionByName(counts(test_labels, "test"))


def comment_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label value counts per target, for training comments and test labels."""
    return label_balance(read_table(spark, data_dir, "comments_train"),
                         read_table(spark, data_dir, "comment_test_labels"))


COMMENT_LABEL_BALANCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{split}' AS split, '{t}' AS target, {t} AS label, count(*) AS n "
    f"FROM {table} GROUP BY {t}"
    for split, table in [("train", "comments_train"), ("test", "comment_test_labels")]
    for t in LABELS)


# ----------------------------------------------------------------- text work

def _split_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "comments_train").select(
        F.lit("train").alias("split"), "id", "comment_text")
    test = read_table(spark, data_dir, "comments_test").select(
        F.lit("test").alias("split"), "id", "comment_text")
    return train.unionByName(test).where(F.col("comment_text").isNotNull())


def comment_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of every training and test comment."""
    return tx.tokenize(_split_texts(spark, data_dir)).select("split", "id", "tokens")


def comment_term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts in 1,024 buckets, one row per non-empty bucket."""
    tf = tx.hashed_counts(tx.tokenize(_split_texts(spark, data_dir)), num_features=NUM_FEATURES)
    return tx.explode_entries(tf, ["split", "id"], "tf", "bucket", "count")


def _counts(rows: DataFrame) -> DataFrame:
    return tx.hashed_counts(tx.tokenize(rows), num_features=NUM_FEATURES)


def comment_idf_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of each of 1,024 buckets over all complete training comments."""
    return tx.idf_table(spark, tx.fit_idf(_counts(_train(spark, data_dir, cap=None))))


def comment_tfidf_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights per (split, id, bucket) with a non-zero count; IDF from all training comments."""
    # Stored once, for the IDF and for the weights.
    path = work_dir(spark, "train-counts")
    _counts(_train(spark, data_dir, cap=None)).select("id", "tf").write.parquet(path)
    train, test = spark.read.parquet(path), _counts(_test(spark, data_dir))
    idf = tx.idf_table(spark, tx.fit_idf(train))
    docs = (train.select(F.lit("train").alias("split"), "id", "tf")
                 .unionByName(test.select(F.lit("test").alias("split"), "id", "tf")))
    counts = tx.explode_entries(docs, ["split", "id"], "tf", "bucket", "count")
    # One row per bucket, bounded by the bucket count.
    weights = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return weights.select("split", "id", "bucket", (F.col("count") * F.col("idf")).alias("weight"))


def comment_vocabulary_all_rows(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Tokens seen at least ``min_count`` times in all complete training comments."""
    tokens = tx.tokenize(_train(spark, data_dir, cap=None)).select(F.explode("tokens").alias("token"))
    return (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))
                  .where(F.col("cnt") >= min_count))


def label_terms(train: DataFrame, min_docs: int = 5) -> DataFrame:
    """How strongly each token found in ``min_docs`` comments or more goes with each label.

    lift is the label's share among comments with the token over its share among
    all; chi2 tests the 2 x 2 table of token and label.
    """
    positive = [F.sum((F.col(t) == 1).cast("long")).alias(t) for t in LABELS]
    totals = train.agg(F.count("*").alias("n"), *positive).first()
    tokens = tx.tokenize(train).select(F.explode(F.array_distinct("tokens")).alias("token"), *LABELS)
    counts = tokens.groupBy("token").agg(F.count("*").alias("n_docs"), *positive).where(F.col("n_docs") >= min_docs)
    per_label = counts.select("token", "n_docs", F.explode(F.array(*(F.struct(
        F.lit(t).alias("target"), F.col(t).alias("n_positive"), F.lit(float(totals[t] or 0)).alias("p"))
        for t in LABELS))).alias("x")).select("token", "n_docs", "x.*")
    n, p, docs, hit = F.lit(float(totals["n"])), F.col("p"), F.col("n_docs").cast("double"), F.col("n_positive")
    # ad - bc equals N a - (a + b)(a + c).
    divisor = docs * (n - docs) * p * (n - p)
    return per_label.select(
        "target", "token", "n_docs", "n_positive",
        F.when(p > 0, (hit / docs) / (p / n)).alias("lift"),
        F.when(divisor > 0, n * F.pow(n * hit - docs * p, 2) / divisor).alias("chi2"))


def comment_label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark each comment label, over all complete training comments."""
    return label_terms(_train(spark, data_dir, cap=None))


# ---------------------------------------------------------- fixed-score AUCs

def _length_scores(test: DataFrame) -> DataFrame:
    long = test.select(code_points(F.col("comment_text")).alias("score"), *LABELS).unpivot(
        ["score"], LABELS, "target", "label")
    return long.where(F.col("label") != -1)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of comment length per target on scored test comments."""
    aucs = roc_auc(_length_scores(_test(spark, data_dir)), "score", "label", group_by=["target"])
    names = spark.createDataFrame([(t,) for t in LABELS], "target string")
    return names.join(aucs, "target", "left").select(
        "target", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"), "roc_auc")


def score_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of comment length per target from the binned evaluator (1,000 bins)."""
    scores = checkpoint(_length_scores(_test(spark, data_dir)))
    counts = {r.target: r for r in scores.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("label") == 1).cast("long")).alias("p")).collect()}
    rows = []
    for t in LABELS:
        c = counts.get(t)
        auc = binned_roc_auc(scores.where(F.col("target") == t), "score", "label") if c else None
        rows.append((t, c.n if c else 0, int(c.p or 0) if c else 0, auc))
    return spark.createDataFrame(rows, "target string, n bigint, n_positive bigint, roc_auc double")


def length_auc_by_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Exact ROC area of comment length per (split, target), scored labels only."""
    both = (_length_scores(train).withColumn("split", F.lit("train"))
            .unionByName(_length_scores(test).withColumn("split", F.lit("test"))))
    return roc_auc(both, "score", "label", group_by=["split", "target"])


def comment_length_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of comment length per target on training and test comments side by side,
    to check that the fixed score behaves alike on both."""
    return length_auc_by_split(_train(spark, data_dir, cap=None), _test(spark, data_dir))


_TEST_UNPIVOTED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, length(comment_text) AS s, {t} AS label FROM ("
    + COMMENT_TEST_PREPARE_SQL + ")" for t in LABELS)

_SPLIT_UNPIVOTED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{split}' AS split, '{t}' AS target, length(comment_text) AS s, {t} AS label "
    f"FROM ({sql})" for split, sql in [("train", ALL_TRAIN_ROWS_SQL),
                                        ("test", COMMENT_TEST_PREPARE_SQL)] for t in LABELS)

COMMENT_LENGTH_AUC_BY_SPLIT_SQL = f"""
WITH u AS ({_SPLIT_UNPIVOTED_SQL}),
g AS (SELECT split, target, s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
      FROM u WHERE label IN (0, 1) GROUP BY split, target, s),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY split, target ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT split, target, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM r GROUP BY split, target
"""

SCORE_ROC_AUC_SQL = f"""
WITH u AS ({_TEST_UNPIVOTED_SQL}),
g AS (SELECT target, s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
      FROM u WHERE label IN (0, 1) GROUP BY target, s),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY target ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT target, sum(pos) + sum(neg) AS n, sum(pos) AS p, sum(neg) AS q,
             sum(pos * (below + neg / 2.0)) AS area FROM r GROUP BY target)
SELECT t.target, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(p, 0) AS BIGINT) AS n_positive,
       CASE WHEN p > 0 AND q > 0 THEN area / (p * q) END AS roc_auc
FROM (VALUES {", ".join(f"('{t}')" for t in LABELS)}) t(target) LEFT JOIN a USING (target)
"""


# ----------------------------------------------------------------- features

def _fit_tfidf(tokens: DataFrame, num_features: int = NUM_FEATURES):
    """IDF model of the training rows, and their stored TF-IDF features."""
    tf = tx.hashed_counts(tokens, num_features=num_features)
    model = tx.fit_idf(tf)
    return model, checkpoint(model.transform(tf).select("id", "features", *LABELS))


def tfidf_features(train_tokens: DataFrame, test_tokens: DataFrame,
                   num_features: int = NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """TF-IDF features of training rows (stored) and test rows; IDF from training."""
    model, train = _fit_tfidf(train_tokens, num_features)
    tf_test = tx.hashed_counts(test_tokens, num_features=num_features)
    return train, model.transform(tf_test).select("id", "features", *LABELS)


def _tokens(df: DataFrame) -> DataFrame:
    return checkpoint(tx.tokenize(df).select("id", "tokens", *LABELS))


def _scored(test: DataFrame) -> DataFrame:
    """Test rows with a scored label for at least one target."""
    return test.where((F.greatest(*LABELS) != -1) | (F.least(*LABELS) != -1))


def _tfidf_sets(spark: SparkSession, data_dir: str, cap: int | None = TRAIN_CAP):
    return tfidf_features(_tokens(_train(spark, data_dir, cap)), tx.tokenize(_scored(_test(spark, data_dir))))


def comment_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target logistic coefficients over TF-IDF features of the training comments."""
    _, train = _fit_tfidf(_tokens(_train(spark, data_dir)))
    models = fit_targets(train, LABELS)
    rows = []
    for t in LABELS:
        m = models[t]
        coef = m.coefficients.toArray().tolist()
        rows.append((t, float(m.intercept), coef, sum(1 for c in coef if c != 0),
                     int(m.summary.totalIterations)))
    return spark.createDataFrame(
        rows, "target string, intercept double, coefficients array<double>, "
              "n_nonzero int, iterations int")


def comment_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and predicted class per scored (test comment, target)."""
    train, test = _tfidf_sets(spark, data_dir)
    scores = score_targets(test, fit_targets(train, LABELS))
    return scores.select("id", "target", "probability", "prediction")


def comment_tfidf_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area per target of TF-IDF logistic classifiers."""
    train, test = _tfidf_sets(spark, data_dir)
    return evaluate_targets(train, test, LABELS)


def comment_tfidf_auc_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """As comment_tfidf_auc, trained on every complete training comment (no cap)."""
    train, test = _tfidf_sets(spark, data_dir, cap=None)
    return evaluate_targets(train, test, LABELS, together=True)


def threshold_report(scores: DataFrame, percents=range(5, 100, 5)) -> DataFrame:
    """Precision and recall per target when a probability above each threshold is flagged.

    ``scores`` has target, label and probability.  All thresholds are counted in one pass.
    """
    hit = F.col("label") == 1
    counts = [F.struct(F.lit(p).alias("threshold_percent"),
                       F.count_if(F.col("probability") > p / 100).alias("n_flagged"),
                       F.count_if((F.col("probability") > p / 100) & hit).alias("n_hit")) for p in percents]
    named = scores.sparkSession.createDataFrame([(t,) for t in LABELS], "target string")
    # A row without a label stands for each target, so that one without scored rows is reported too.
    rows = scores.select("target", "label", "probability").unionByName(
        named.withColumns({"label": F.lit(None).cast("int"), "probability": F.lit(None).cast("double")}))
    per_target = rows.groupBy("target").agg(F.count("label").alias("n_test"), F.count_if(hit).alias("n_positive"),
                                            F.array(*counts).alias("at"))
    return per_target.select("target", "n_test", "n_positive", F.explode("at").alias("at")).select(
        "target", "at.threshold_percent", "n_test", "n_positive", "at.n_flagged", "at.n_hit",
        F.expr("try_divide(at.n_hit, at.n_flagged)").alias("precision"),
        F.expr("try_divide(at.n_hit, n_positive)").alias("recall"))


def comment_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each comment classifier at rising probability thresholds."""
    train, test = _tfidf_sets(spark, data_dir, cap=None)
    return threshold_report(score_targets(test, fit_targets_together(train, LABELS)))


def tfidf_size_sweep(train_tokens: DataFrame, test_tokens: DataFrame, sizes: list[int],
                     parallelism: int = 5, together: bool = False) -> DataFrame:
    """Held-out ROC area per (bucket count, target), refitting IDF for each count.

    Bucket counts are independent, so up to ``parallelism`` of them are
    featurised and fitted at the same time; each runs its six target fits
    concurrently as well.  Each fit caches its own training blocks, which the
    20,000-row training cap keeps small.  For larger training sets the fits of one
    bucket count can be made ``together``, in shared passes over the rows.
    """
    def one(n: int) -> DataFrame:
        train, test = tfidf_features(train_tokens, test_tokens, n)
        part = evaluate_targets(train, test, LABELS, together=together).select(
            F.lit(n).cast("int").alias("num_features"), "*")
        return checkpoint(part)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(sizes)))) as pool:
        parts = list(pool.map(one, sizes))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def comment_tfidf_size_sweep(spark: SparkSession, data_dir: str,
                             sizes: list[int] | None = None) -> DataFrame:
    """Held-out ROC area per (bucket count, target) for 512 to 8,192 buckets."""
    return tfidf_size_sweep(_tokens(_train(spark, data_dir)), _tokens(_scored(_test(spark, data_dir))),
                            sizes or SWEEP_SIZES)


def tfidf_auc_from_csv(spark: SparkSession, train_csv: str, test_csv: str, labels_csv: str,
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """Held-out ROC area per target from the raw headed, quoted, multi-line CSV files.

    Every field is read as a string by position: training files hold id,
    comment_text and the six labels; test files id and comment_text; label
    files id and the six labels.  The text files cannot be split, so the
    rows are spread over the cluster before tokenising.
    """
    parallelism = spark.sparkContext.defaultParallelism
    train_raw = read_quoted_csv(spark, train_csv, ["id", "comment_text", *LABELS])
    test_raw = read_quoted_csv(spark, test_csv, ["id", "comment_text"])
    labels = read_quoted_csv(spark, labels_csv, ["id", *LABELS])
    train = prepare_train(train_raw).repartition(parallelism)
    test = prepare_test(test_raw, labels).repartition(parallelism)
    tr, te = tfidf_features(_tokens(train), tx.tokenize(_scored(test)), num_features)
    return evaluate_targets(tr, te, LABELS)


def compare_features_from_csv(spark: SparkSession, train_csv: str, test_csv: str, labels_csv: str,
                              sizes: list[int] | None = None) -> DataFrame:
    """Held-out ROC area of hashed TF-IDF of several sizes and of word vectors, per label.

    The headed CSV files have the columns that :func:`tfidf_auc_from_csv` reads.  An
    empty field, quoted or not, is a missing value, and all complete rows take part.
    Returns features (``tfidf`` or ``word2vec``), num_features, and the columns of
    :func:`~tessera.operators.classification.evaluate_targets`.
    """
    def rows(path: str, columns: list[str]) -> DataFrame:
        return read_quoted_csv(spark, path, columns).replace("", None)

    # A text file with line breaks in its fields is read by one task; what follows is spread out.
    parts = spark.sparkContext.defaultParallelism
    train = checkpoint(prepare_train(rows(train_csv, ["id", "comment_text", *LABELS]), cap=None).repartition(parts))
    test = checkpoint(_scored(prepare_test(rows(test_csv, ["id", "comment_text"]),
                                           rows(labels_csv, ["id", *LABELS]))).repartition(parts))
    hashed = tfidf_size_sweep(_tokens(train), _tokens(test), sizes or SWEEP_SIZES, parallelism=2, together=True)
    vectors, vectors_test = _w2v_sets(train, test)
    size = len(vectors.select("features").first()["features"]) if not vectors.isEmpty() else None
    averaged = evaluate_targets(vectors, vectors_test, LABELS, together=True).withColumn("num_features", F.lit(size))
    return hashed.withColumn("features", F.lit("tfidf")).unionByName(
        averaged.withColumn("features", F.lit("word2vec"))).select(
        "features", "num_features", "target", "n_train", "n_test", "n_test_positive", "roc_auc")


def comment_word2vec_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-dimensional word vectors learned from the prepared training comments."""
    model = tx.fit_word2vec(_tokens(_train(spark, data_dir)))
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def _w2v_sets(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    train_tokens = _tokens(train)
    model = tx.fit_word2vec(train_tokens)
    keep = ["id", "features", *LABELS]
    return (checkpoint(model.transform(train_tokens).select(*keep)),
            model.transform(tx.tokenize(test)).select(*keep))


def comment_word2vec_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged word vectors per prepared training and test comment."""
    train, test = _w2v_sets(_train(spark, data_dir), _test(spark, data_dir))
    return (train.select(F.lit("train").alias("split"), "id",
                         vector_to_array("features").alias("features"))
                 .unionByName(test.select(F.lit("test").alias("split"), "id",
                                          vector_to_array("features").alias("features"))))


def comment_word2vec_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area per target of logistic classifiers over averaged word vectors."""
    train, test = _w2v_sets(_train(spark, data_dir), _scored(_test(spark, data_dir)))
    return evaluate_targets(train, test, LABELS)
