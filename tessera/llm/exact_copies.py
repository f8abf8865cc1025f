"""Exact deduplication of documents by recipes of content-defined chunks.

A text is cut where its own content says so (after each line break), so equal
passages give equal chunks wherever they stand.  Each chunk gets a short
identifier.  A dictionary of all chunks verifies that an identifier stands for
one content only; where it does not, the chunk's SHA-256 digest joins it.  Two
texts are equal when their ordered lists of identifiers are equal.  Only
identifiers and digests are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import ascii_lower, stored
from tessera.session import read_table

CHUNK_END = r"(?<=\n)"


def chunk_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk: doc_id, text_digest, position, short, digest."""
    text = docs.select(F.col(id_col).alias("doc_id"),
                       ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("body"))
    cut = text.select("doc_id", F.unhex(F.sha2("body", 256)).alias("text_digest"),
                      F.posexplode(F.split("body", CHUNK_END, -1)).alias("position", "chunk"))
    return cut.select("doc_id", "text_digest", "position", F.xxhash64("chunk").alias("short"),
                      F.unhex(F.sha2("chunk", 256)).alias("digest"))


def ambiguous_identifiers(chunks: DataFrame) -> DataFrame:
    """Short identifiers that stand for more than one chunk content."""
    dictionary = chunks.groupBy("short", "digest").agg(F.count("*").alias("uses"))
    return dictionary.groupBy("short").agg(F.count("*").alias("contents")).where("contents > 1")


def chunk_recipes(chunks: DataFrame) -> DataFrame:
    """The ordered list of verified chunk identifiers of every document."""
    unclear = ambiguous_identifiers(chunks).select("short", F.lit(True).alias("unclear"))
    named = chunks.join(unclear, "short", "left").select(
        "doc_id", "text_digest",
        F.struct("position", "short", F.when(F.col("unclear"), F.col("digest")).alias("digest"))
        .alias("part"))
    return named.groupBy("doc_id", "text_digest").agg(
        F.sort_array(F.collect_set("part")).alias("parts")).select(
        "doc_id", "text_digest",
        F.transform("parts", lambda p: F.struct(p["short"], p["digest"])).alias("recipe"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256.  A null text counts as empty.  A document that is given
    several times with the same id and text counts once.  A null id never wins
    over another; a group of null ids alone keeps its row.  An empty table gives
    no rows, and further columns are ignored.
    """
    chunks = stored(chunk_rows(docs, id_col, text_col), "chunks")
    recipes = stored(chunk_recipes(chunks), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_digest")).alias("text_sha256"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the copy with the largest doc_id stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
