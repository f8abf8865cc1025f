"""Document quality from rule statistics and an isolation forest.

Simple rules reject texts that are too short or repeat themselves.  For the
rest, an isolation forest splits the statistics at random; documents that are
separated after few splits are anomalous.  How short a path is too short is set
from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import WORD, stored
from tessera.session import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
TREES = 200
TREE_ROWS = 256  # rows per tree; trees * rows bounds the sample that is fitted
KEEP_GOOD = 0.99  # share of documents labelled good that the threshold keeps at least
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Only ratios that say little of a text's length; repeats are left to the base rules.
FEATURES = ("word_length", "symbols", "distinct_words", "capitals", "word_marks")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_CAPITAL, _MARK = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[^\w\s]")


def repeated_words(codes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Number of positions covered by windows whose contents occur twice or more."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    # Number the windows by doubling: equal numbers mean equal contents.
    names, length = codes.astype(np.int64), 1
    while length < window:
        step = min(length, window - length)
        pair = names[:len(names) - step] * (int(names.max()) + 1) + names[step:]
        names, length = np.unique(pair, return_inverse=True)[1], length + step
    starts = np.bincount(names)[names] > 1
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(starts), 1)
    np.add.at(covered, np.flatnonzero(starts) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts (COUNTS) and the derived features (FEATURES) of one whole text."""
    text = text or ""
    words = WORD.findall(text)
    n, names = len(words), {}
    codes = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, n)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = [n, sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)),
              repeated_words(codes)]
    chars, per_word = max(1, counts[1]), max(1, n)
    features = [counts[1] / per_word, counts[2] / chars, len(names) / per_word ** 0.8,
                len(_CAPITAL.findall(text)) / chars, len(_MARK.findall(text)) / chars]
    return counts, features


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the counts, and features as an array."""
    def run(batches):
        for batch in batches:
            found = [text_statistics(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c, _ in found], pa.int64()) for i in range(len(COUNTS))),
                 pa.array([f for _, f in found], pa.list_(pa.float64()))], ["doc_id", *COUNTS, "features"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", features array<double>"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def _mean_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among so many rows."""
    rows = np.maximum(np.asarray(rows, float), 2)
    return 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


class IsolationForest:
    """Trees of random splits, as arrays: feature, threshold, and path length at leaves."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(2, min(tree_rows, len(rows))))))
        self.scale = float(_mean_path(min(tree_rows, len(rows))))
        size = 2 ** (self.depth + 1)
        self.feature = np.full((trees, size), -1, np.int16)
        self.threshold, self.path = np.zeros((trees, size)), np.zeros((trees, size))
        for tree in range(trees):
            own = rows[rng.choice(len(rows), min(tree_rows, len(rows)), replace=False)]
            self._grow(tree, 1, 0, own, rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = rows.min(0), rows.max(0)
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            self.path[tree, node] = depth + (_mean_path(len(rows)) if len(rows) > 1 else 0)
            return
        feature = rng.choice(varied)
        at = rng.uniform(low[feature], high[feature])
        left = rows[:, feature] <= at
        self.feature[tree, node], self.threshold[tree, node] = feature, at
        self._grow(tree, 2 * node, depth + 1, rows[left], rng)
        self._grow(tree, 2 * node + 1, depth + 1, rows[~left], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: short mean paths score high."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                down = 2 * node + (rows[at, split] > threshold[node])
                node = np.where(split >= 0, down, node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def fit_forest(statistics: DataFrame, trees: int = TREES, tree_rows: int = TREE_ROWS) -> IsolationForest | None:
    """Fit on a sample of about trees * tree_rows rows.

    Rows are drawn one by one, by a hash of id and features, so copies of a text do not
    come in together and every run draws the same.
    """
    rows, size = statistics.count(), trees * tree_rows
    draw = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 30))
    chosen = statistics.select("features", draw.alias("draw")).where(F.col("draw") * float(rows) < size * float(1 << 30))
    # Twice the expected size bounds what the driver takes; ordered, so that even then the same rows stay.
    sample = np.array(sorted(r[0] for r in chosen.orderBy("draw", "features").limit(2 * size).collect()))
    return IsolationForest(sample, trees, tree_rows) if len(sample) else None


def anomaly_scores(statistics: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Add ``anomaly`` to document statistics; without a forest it is 0."""
    columns = statistics.columns

    def run(batches):
        for batch in batches:
            rows = np.array(batch.column("features").to_pylist(), float).reshape(batch.num_rows, -1)
            scores = forest.score(rows) if forest and len(rows) else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*columns, "anomaly"])

    schema = ", ".join(f"{name} {kind}" for name, kind in statistics.dtypes)
    return statistics.mapInArrow(run, f"{schema}, anomaly double")


def anomaly_limit(scored: DataFrame, labels: DataFrame, label_col: str = "quality",
                  keep_good: float = KEEP_GOOD) -> float:
    """The anomaly above which documents are dropped, from labels of 1 (good) and 0 (bad).

    Of all limits that keep ``keep_good`` of the good documents, it is the one that
    best separates good from bad.  Without labels of both kinds nothing is dropped.
    """
    marks = labels.select(F.col("doc_id"), F.col(label_col).alias("good")).where("good IN (0, 1)").distinct()
    bins = scored.join(marks, "doc_id").groupBy(F.ceil(F.col("anomaly") * 1000).alias("bin")).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("bin").collect()
    good, bad = (np.cumsum([r[k] for r in bins]) / max(1, sum(r[k] for r in bins)) for k in ("good", "bad"))
    if not bins or not good[-1] or not bad[-1]:
        return 1.0
    gain = np.where(good >= keep_good, good - bad, -1)
    return bins[int(gain.argmax())]["bin"] / 1000


def document_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """The counts, base_failed, anomaly and kept of every row of ``docs``.

    ``labels`` has doc_id and quality (1 or 0).  A null or empty text has no words
    and fails the base rules; repeated rows are judged each; no rows give none.
    """
    statistics = stored(document_statistics(docs, id_col, text_col), "statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = statistics.withColumn("base_failed", failed)
    passed = judged.where("NOT base_failed")
    forest = fit_forest(passed)
    limit = anomaly_limit(anomaly_scores(passed, forest), labels)
    return anomaly_scores(judged, forest).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= limit)).drop("features")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
