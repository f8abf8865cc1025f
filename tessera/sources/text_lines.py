"""Text files holding one integer per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.parsing import integer_line


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(chunk, line_no, line)`` for every line of the text files under ``path``.

    ``chunk`` is the file's path and ``line_no`` is 1-based within the file.  Only a
    line feed ends a line; CRs stay in the text, and nothing follows the last line feed.

    Large files are read in parts by many tasks.  A first pass counts the lines of each
    part; the sum of the parts before it is where a part's numbers begin.
    """
    rows = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("chunk"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        # Ids rise by one from line to line of a part.
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    parts = rows.groupBy("chunk", "start", "length").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("chunk").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).drop("first", "n")
    number = F.coalesce(F.col("id") + F.col("before") + 1,
                        F.raise_error(F.lit("the files were divided differently in the second pass")))
    return rows.join(parts, ["chunk", "start", "length"], "left").select("chunk", number.cast("bigint").alias("line_no"), "line")


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_lines` in a single pass, with NULL as ``line_no``."""
    return spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("chunk"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def parse_integer_lines(lines: DataFrame, column: str = "line", out: str = "price") -> DataFrame:
    """Add ``out``: the line's integer, or NULL when the line is not one integer."""
    return lines.withColumn(out, integer_line(F.col(column)))


def valid_integers(parsed: DataFrame, keys=("chunk", "line_no"), out: str = "price") -> DataFrame:
    return parsed.where(F.col(out).isNotNull()).select(*keys, out)


def quarantined_lines(parsed: DataFrame, keys=("chunk", "line_no"), column: str = "line",
                      out: str = "price") -> DataFrame:
    return parsed.where(F.col(out).isNull()).select(*keys, column)
