"""Secret scan: candidate strings judged by a random forest.

Long strings with digits or capitals are candidates for keys and tokens, and so is
every value that is assigned to or follows a name like password, whatever its length
and characters.  Most are harmless: numbers, file names, checksums, plain words.  A random forest, trained from labelled findings,
removes those false positives by the candidate's length, character transitions,
dictionary coverage, place in a path, and neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import stored
from tessera.session import work_dir

_CHARS = "[A-Za-z0-9_+/-]"
# A run right after "=", or a long one; "=" at its end is padding.
CANDIDATE = (f"(?<!{_CHARS})(?:(?<==){_CHARS}++|(?=[0-9]|{_CHARS}[a-z_+/-]*+[A-Z0-9])"
             f"(?=[A-Za-z0-9_+/=-]{{16}}){_CHARS}{{14,}}+)(?:={{1,2}}(?![A-Za-z0-9_+/=-]))?+")
_SECRET_WORDS = (r"(?i:secret|token|passw|pass.?phrase|passcode|pwd|api.?key|access.?key|private|auth|credential|bearer)")
# A secret-like name up to its value: name = ", name: Bearer, name is, or only a blank.
_NAME = (_SECRET_WORDS + r"[\w.-]*+[\"'`\])]*+(?:\s*+[:=]++>?+\s*+[\"'`]?+(?:(?i:bearer|basic)\s++)?+"
         r"|\s++(?:(?:is|was)\b:?+\s*+)?+(?![\w.-]*+[\"'`]?+\s*+[:=])[\"'`]?+)")
# Up to the closing quote, or else to the next blank without closing signs.
_NAMED = _NAME + (r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|(?<=`)[^`\n]++(?=`)|\S*[^\s\"'`,;.)\]}>])")
AROUND = 60  # characters before and after a candidate that count as its neighbourhood
MAX_TRAINING_ROWS = 50_000
TREES = 40
MIN_PROBABILITY = 0.5
# Words that are common in names, paths and addresses.
_COMMON = ("com|org|net|www|http|https|html|index|image|img|file|page|post|user|name|data|test|example|sample|"
           "version|release|build|config|static|public|assets|news|article|category|product|view|main|page")
_HARMLESS_WORDS = r"(?i)commit|checksum|sha-?\d|md5|hash|uuid|digest|revision|isbn|order|serial|card|account|number"
FEATURES = ("length", "transitions", "distinct", "digits", "hexadecimal", "coverage", "path", "secret_words",
            "harmless_words", "assigned", "quoted")


def _matches(docs: DataFrame, pattern: str, name: str | None = None) -> DataFrame:
    """Matches of ``pattern`` with their place; what matches ``name`` at their start belongs to the text before."""
    # Between the matches lie the pieces of the text; the last piece has no match.
    pieces = F.transform(F.split("text", pattern, -1), lambda piece: F.struct(
        F.char_length(piece).alias("size"), F.left(piece, F.lit(AROUND)).alias("head"),
        F.right(piece, F.lit(AROUND)).alias("before")))
    cut = docs.where(F.col("text").rlike(pattern)).select(
        "doc", "doc_id", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), pieces.alias("piece"))
    cut = cut.withColumn("after", F.slice("piece.head", F.lit(2), F.size("match")))
    each = cut.select("doc", "doc_id", F.posexplode(F.arrays_zip("match", "piece", "after")).alias("at", "x")).select(
        "doc", "doc_id", "at", "x.match", "x.piece.size", "x.piece.before", "x.after").where("match IS NOT NULL")
    so_far = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("size") + F.char_length("match")).over(so_far)
    lead = F.regexp_extract("match", f"^{name}", 0) if name else F.lit("")
    placed = each.dropDuplicates(["doc", "at"]).withColumn("end", end).withColumn("lead", lead)
    value = F.expr("substring(match, char_length(lead) + 1)")
    return placed.select("doc", "doc_id", (F.col("end") - F.char_length(value)).alias("start"), "end", value.alias("value"),
                         F.right(F.concat("before", "lead"), F.lit(AROUND)).alias("before"), "after")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start and end (code points), value, and the text just before and after each candidate."""
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = _matches(rows, CANDIDATE).union(_matches(rows, _NAMED, _NAME))
    # Both may find a value; the longer one stays, with the longer text before it.
    best = F.max(F.struct("end", F.char_length("before").alias("known"), "doc_id", "value", "before", "after")).alias("x")
    return found.groupBy("doc", "start").agg(best).select("x.doc_id", "start", "x.end", "x.value", "x.before", "x.after")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    value, size = F.col("value"), F.char_length("value")
    last_words = F.regexp_extract("before", r"(\S+\s+)?(\S+\s*)?\S*$", 0)
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    columns = {
        "length": size.cast("double"),
        "transitions": count(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])") / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64)),
        "digits": count("[0-9]") / size,
        "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "coverage": 1 - F.char_length(F.regexp_replace(value, f"(?i){_COMMON}", "")) / size,
        "path": (F.col("before").rlike(r"[/.@\\\\]$") | F.col("after").rlike(r"^[.@\\\\]\w")).cast("double") + count("/") / size,
        "secret_words": last_words.rlike(_SECRET_WORDS).cast("double"),
        "harmless_words": last_words.rlike(_HARMLESS_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]>?\s*[\"'`]?$").cast("double"),
        "quoted": F.col("before").rlike(r"[\"'`]$").cast("double"),
    }
    return found.withColumns(columns)


def fit_forest(found: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
    """Train on labelled findings: doc_id, start and is_secret.  At most about ``max_rows``,
    chosen by hash, are used.  Returns None unless both classes occur."""
    marks = labels.select("doc_id", "start", F.col("is_secret").cast("double").alias("label")).dropna()
    rows = stored(found.join(marks, ["doc_id", "start"]).select(*FEATURES, "label"), "training")
    total, classes = rows.agg(F.count("*"), F.count_distinct("label")).first()
    if classes < 2:
        return None
    draw = F.pmod(F.xxhash64(*FEATURES, F.monotonically_increasing_id()), F.lit(1 << 30))
    chosen = rows.where(draw * float(total) <= max_rows * float(1 << 30))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=11).fit(assembled.select("features", "label"))
    # A fitted model holds its session by the training summary and then may not reach the executors; a loaded one has none.
    path = work_dir(found.sparkSession, "forest")
    forest.save(path)
    return RandomForestClassificationModel.load(path)


def scan_secrets(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Every candidate of every whole text with its probability and verdict.

    Returns doc_id, start, end, value, probability and is_secret.  Null and empty
    texts have no candidates, and a repeated row counts once.  Without labels of
    both classes nothing can be ruled out: probability is null, is_secret true.
    """
    found = stored(with_features(candidates(docs, id_col, text_col)), "candidates")
    forest = fit_forest(found, labels)
    if forest is None:
        judged = found.withColumn("probability", F.lit(None).cast("double"))
    else:
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)
        judged = forest.transform(assembled).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "end", "value", "probability",
                         F.coalesce(F.col("probability") >= min_probability, F.lit(True)).alias("is_secret"))
