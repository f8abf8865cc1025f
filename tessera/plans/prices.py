"""Price moments over raw price text lines.

A line is valid when, after removing surrounding spaces, tabs, CRs and LFs,
it is an optional sign and ASCII digits that fit a signed 64-bit integer.
Every other line is quarantined with its position and raw text, never fatal.
Moments are count, mean and population variance (divisor n), computed with
mergeable partial aggregates so any split of the lines into chunks gives the
same answer.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tessera.operators.moments import merge_moments, moment_columns, moments
from tessera.functions.parsing import strip_line
from tessera.session import read_table, work_dir
from tessera.sources.sinks import write_text_report
from tessera.sources.text_lines import (parse_integer_lines, quarantined_lines, read_lines, read_split_lines,
                                        valid_integers)

PRICE_LINE_SCHEMA = "chunk string, line_no bigint, line string"
SUMMARY_SCHEMA = "chunk string, n bigint, mean double, variance double"


def _price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lines")


def parse_prices(lines: DataFrame) -> DataFrame:
    """Raw lines plus ``price``: the integer value, NULL for a quarantined line."""
    return parse_integer_lines(lines, "line", "price")


def valid_prices(lines: DataFrame) -> DataFrame:
    return valid_integers(parse_prices(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    return quarantined_lines(parse_prices(lines))


# ------------------------------------------------------------- parse job

def run_price_parse(lines: DataFrame, out_dir: str) -> dict:
    """Parse lines once and store valid rows and the quarantine side by side.

    Writes ``<out_dir>/parsed`` partitioned by ``status`` (``valid`` or
    ``quarantine``) from one scan of the input, then a one-line report with
    the quarantine count.  Returns the output paths and that count.
    """
    spark = lines.sparkSession
    parsed = parse_prices(lines).withColumn(
        "status", F.when(F.col("price").isNotNull(), "valid").otherwise("quarantine"))
    parsed_path = f"{out_dir}/parsed"
    parsed.write.mode("overwrite").partitionBy("status").parquet(parsed_path)
    stored = spark.read.schema(parsed.schema).parquet(parsed_path)
    counts = stored.groupBy().agg(
        F.count_if(F.col("status") == "valid").alias("n_valid"),
        F.count_if(F.col("status") == "quarantine").alias("n_invalid"))
    write_text_report(counts, F.format_string("valid lines: %d, quarantined lines: %d",
                                              "n_valid", "n_invalid"), f"{out_dir}/report")
    n_invalid = stored.where(F.col("status") == "quarantine").count()
    return {"parsed": parsed_path, "report": f"{out_dir}/report", "n_invalid": n_invalid}


def stored_valid(spark: SparkSession, parsed_path: str) -> DataFrame:
    schema = "chunk string, line_no bigint, price bigint, status string"
    return (spark.read.schema(schema).parquet(parsed_path).where(F.col("status") == "valid")
                 .select("chunk", "line_no", "price"))


def stored_quarantine(spark: SparkSession, parsed_path: str) -> DataFrame:
    return (spark.read.parquet(parsed_path).where(F.col("status") == "quarantine")
                 .select("chunk", "line_no", "line"))


def price_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every price line, store the quarantine, and return the valid prices."""
    out = run_price_parse(_price_lines(spark, data_dir), work_dir(spark, "price-parse"))
    return stored_valid(spark, out["parsed"])


PRICE_LINES_PARSE_SQL = """
SELECT chunk, line_no, TRY_CAST(trim(line, ' \t\r\n') AS BIGINT) AS price
FROM price_lines
WHERE regexp_full_match(trim(line, ' \t\r\n'), '[+-]?[0-9]+')
  AND TRY_CAST(trim(line, ' \t\r\n') AS BIGINT) IS NOT NULL
"""


def price_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines that are not one integer, with position and raw text."""
    return quarantine(_price_lines(spark, data_dir))


PRICE_LINES_QUARANTINE_SQL = """
SELECT chunk, line_no, line FROM price_lines
WHERE NOT coalesce(regexp_full_match(trim(line, ' \t\r\n'), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(line, ' \t\r\n') AS BIGINT) IS NOT NULL, false)
"""


# -------------------------------------------------------------- reports

def run_price_report(lines: DataFrame, out_dir: str, variance: bool) -> DataFrame:
    """Moments of all valid prices, stored as a table plus a one-line text report.

    Invalid lines go to ``<out_dir>/quarantine``.  Returns the stored
    one-row result.
    """
    spark = lines.sparkSession
    # The moments are observed while the quarantine is written, so the lines are read once.
    seen = Observation()
    parsed = parse_prices(lines).observe(seen, *moment_columns("price"))
    quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    found = seen.get
    result = spark.createDataFrame([(found["n"], found["mean"], found["variance"])], "n bigint, mean double, variance double")
    if not variance:
        result = result.select("n", "mean")
    result.write.mode("overwrite").parquet(f"{out_dir}/result")
    stored = spark.read.parquet(f"{out_dir}/result")
    text = (F.format_string("n=%d mean=%s variance=%s", "n",
                            F.coalesce(F.col("mean").cast("string"), F.lit("NULL")),
                            F.coalesce(F.col("variance").cast("string"), F.lit("NULL")))
            if variance else
            F.format_string("n=%d mean=%s", "n",
                            F.coalesce(F.col("mean").cast("string"), F.lit("NULL"))))
    write_text_report(stored, text, f"{out_dir}/report")
    return stored


def require_all_valid(lines: DataFrame) -> None:
    """Raise if any line is not one integer (for inputs that must be clean)."""
    bad = quarantine(lines)
    first = bad.first()
    if first is not None:
        raise ValueError(f"{bad.count()} lines are not integers; first: {first['chunk']} "
                         f"line {first['line_no']}: {first['line']!r}")


def run_text_price_report(spark: SparkSession, path: str, out_dir: str,
                          strict: bool = False, line_numbers: bool = False) -> DataFrame:
    """Moments of the prices in plain text files, one integer per line.

    Each file is a chunk.  With ``strict`` any line that is not an integer
    fails the run instead of going to the quarantine.  Strict runs and those with
    ``line_numbers`` tell where a bad line stands, which takes a second pass over the files.
    """
    lines = (read_lines if strict or line_numbers else read_split_lines)(spark, path)
    if strict:
        require_all_valid(lines)
    return run_price_report(lines, out_dir, variance=True)


def file_errors(spark: SparkSession, path: str) -> DataFrame:
    """``(file_line, line)``: number and text of each line of a number file that holds no integer."""
    return quarantine(read_lines(spark, path)).select(F.col("line_no").alias("file_line"), "line")


def file_and_table_moments(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Moments of a number file's lines beside those of the column ``price`` it came from.

    ``source`` is 'file' or 'table'; lines that hold no integer are left out.
    """
    parsed = parse_integer_lines(lines)
    return moments(parsed, "price").select(F.lit("file").alias("source"), "*").unionByName(
        moments(prices, "price").select(F.lit("table").alias("source"), "*"))


def price_mean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all valid prices, with the quarantine and a text report stored."""
    return run_price_report(_price_lines(spark, data_dir), work_dir(spark, "price-mean"), False)


_VALID_PRICES_SQL = PRICE_LINES_PARSE_SQL

PRICE_MEAN_REPORT_SQL = ("SELECT count(price) AS n, avg(price) AS mean FROM ("
                         + _VALID_PRICES_SQL + ")")


def price_variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of all valid prices, with a text report stored."""
    return run_price_report(_price_lines(spark, data_dir), work_dir(spark, "price-var"), True)


PRICE_VARIANCE_REPORT_SQL = ("SELECT count(price) AS n, avg(price) AS mean, "
                             "var_pop(price) AS variance FROM (" + _VALID_PRICES_SQL + ")")


# ------------------------------------------------------ chunk summaries

def chunk_summaries(lines: DataFrame) -> DataFrame:
    """``(chunk, n, mean, variance)`` per chunk with at least one valid line."""
    return moments(valid_prices(lines), "price", ["chunk"])


def price_moments_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mergeable summary per price file."""
    return chunk_summaries(_price_lines(spark, data_dir))


PRICE_MOMENTS_BY_CHUNK_SQL = ("SELECT chunk, count(price) AS n, avg(price) AS mean, "
                              "var_pop(price) AS variance FROM (" + _VALID_PRICES_SQL
                              + ") GROUP BY chunk")


def chunk_quality(lines: DataFrame) -> DataFrame:
    """``(chunk, n_lines, n_valid, n_quarantined)`` per price file, from one scan."""
    parsed = parse_prices(lines)
    valid = F.col("price").isNotNull()
    return parsed.groupBy("chunk").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.count_if(valid).alias("n_valid"),
                                       F.count_if(~valid).alias("n_quarantined"))


def price_chunk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per price file: all, valid and quarantined, to find bad exports."""
    return chunk_quality(_price_lines(spark, data_dir))


PRICE_CHUNK_QUALITY_SQL = """
SELECT chunk, count(*) AS n_lines,
       count(*) FILTER (WHERE v) AS n_valid, count(*) FILTER (WHERE NOT v) AS n_quarantined
FROM (SELECT chunk, coalesce(regexp_full_match(trim(line, ' \t\r\n'), '[+-]?[0-9]+')
                             AND TRY_CAST(trim(line, ' \t\r\n') AS BIGINT) IS NOT NULL,
                             false) AS v
      FROM price_lines)
GROUP BY chunk
"""


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """``(reason, n)``: quarantined lines counted by why they are not one integer.

    Reasons are checked in order on the line without surrounding white space:
    ``blank``; ``too_large`` (digits beyond 64 bits); ``currency`` (a leading
    ``$``); ``decimal`` (digits with a fractional part); ``thousands`` (digits
    grouped by commas); ``other``.
    """
    text = strip_line(F.col("line"))
    reason = (F.when(text == "", "blank")
               .when(text.rlike(r"\A[+-]?[0-9]+\z"), "too_large")
               .when(text.startswith("$"), "currency")
               .when(text.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), "decimal")
               .when(text.rlike(r"\A[+-]?[0-9]{1,3}(,[0-9]{3})+\z"), "thousands")
               .otherwise("other"))
    return quarantine(lines).groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def price_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined price lines counted by reason, to tell export formats from junk."""
    return quarantine_reasons(_price_lines(spark, data_dir))


PRICE_QUARANTINE_REASONS_SQL = """
WITH q AS (""" + PRICE_LINES_QUARANTINE_SQL + """),
t AS (SELECT trim(line, ' \t\r\n') AS s FROM q)
SELECT CASE WHEN s = '' THEN 'blank'
            WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN 'too_large'
            WHEN starts_with(s, '$') THEN 'currency'
            WHEN regexp_full_match(s, '[+-]?[0-9]+\\.[0-9]+') THEN 'decimal'
            WHEN regexp_full_match(s, '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN 'thousands'
            ELSE 'other' END AS reason,
       count(*) AS n
FROM t GROUP BY reason
"""


def store_chunk_summaries(lines: DataFrame, path: str) -> None:
    chunk_summaries(lines).write.mode("overwrite").parquet(path)


def merge_stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Overall moments from a stored summary table alone."""
    return merge_moments(spark.read.schema(SUMMARY_SCHEMA).parquet(path))


def price_moments_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-chunk summaries, then merge them without rereading the lines."""
    path = work_dir(spark, "price-summaries")
    store_chunk_summaries(_price_lines(spark, data_dir), path)
    return merge_stored_summaries(spark, path)


PRICE_MOMENTS_MERGED_SQL = PRICE_VARIANCE_REPORT_SQL


# ------------------------------------------------ upserted summary table

_BUCKETS = 256  # a table's rows are dealt over these by hash for its whole life


def _bucket(chunk: str) -> Column:
    return F.pmod(F.xxhash64(chunk), F.lit(_BUCKETS)).cast("int")


class ChunkSummaryTable:
    """A stored per-chunk summary table kept current as chunks arrive.

    Rows lie in hash buckets, each in a folder of its own.  A delivery of whole chunks
    rewrites only the buckets of its chunks, into new folders: their rows without the
    delivered chunks, plus the fresh summaries.  A chunk delivered again replaces its row;
    one whose new delivery has no valid line loses its row.  A version is a line in the
    commit log that names the folder of every bucket, so a run stopped before that line
    changes nothing, and its batch can simply be delivered again.  Older versions stay
    readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version bigint, buckets map<int,string>").parquet(f"{self.path}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit yet

    def latest_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def bucket_folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows in ``version`` (default: the latest committed one)."""
        v = self.latest_version() if version is None else version
        return dict(self._log().where(F.col("version") == v).first()["buckets"]) if v else {}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def current(self, version: int | None = None) -> DataFrame:
        """The summary rows of ``version`` (default: the latest committed one)."""
        return self._rows(list(self.bucket_folders(version).values()))

    def upsert(self, batch_lines: DataFrame) -> int:
        """Apply one delivery of whole chunks; returns the committed version.

        One writer at a time: concurrent deliveries to the same table would
        race for the next version number.
        """
        previous = self.latest_version()
        held = self.bucket_folders(previous)
        delivered = batch_lines.select(F.col("chunk").alias("delivered")).distinct()
        touched = {row[0] for row in delivered.select(_bucket("delivered")).distinct().collect()}  # at most _BUCKETS
        kept = self._rows([folder for bucket, folder in held.items() if bucket in touched]).join(
            delivered, F.col("chunk").eqNullSafe(F.col("delivered")), "left_anti")
        folder = f"buckets/{uuid.uuid4().hex}"
        written = kept.unionByName(chunk_summaries(batch_lines)).withColumn("bucket", _bucket("chunk"))
        written.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        stored = self.spark.read.schema(written.schema).parquet(f"{self.path}/{folder}")
        held = {bucket: old for bucket, old in held.items() if bucket not in touched}
        held |= {row[0]: f"{folder}/bucket={row[0]}" for row in stored.select("bucket").distinct().collect()}
        (self.spark.createDataFrame([(previous + 1, held)], "version bigint, buckets map<int,string>")
             .write.mode("append").parquet(f"{self.path}/commits"))
        return previous + 1

    def overall(self) -> DataFrame:
        """Overall count, mean and population variance, each chunk counted once."""
        return merge_moments(self.current())
