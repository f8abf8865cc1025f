"""Removal of lines that repeat, exactly or but for one word, across a corpus.

Equal lines meet by hash.  Lines that differ in one word are found by their
deletion neighbourhood: a line emits the hash of each variant that lacks one
word, and two lines within one edit share a variant.  Only lines that share
their first or last half with another line emit variants, since one edit leaves
one half as it is.  Links are verified on the words; the earliest line stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tessera.llm.texts import freeing, split_by_keys, stored
from tessera.llm.tokens import slices
from tessera.operators.ranking import row_index
from tessera.session import read_table

MIN_WORDS = 1  # blank lines stay, since they separate paragraphs
# Lines that differ in one word count as repeats if the longer has this many words.  In shorter
# lines one word is most of what they say: all lines of one word are within one edit.
MIN_WORDS_EDITED = 5
_SLICE_BYTES = 1 << 20  # text whose lines are Python objects at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
# line and more are 96 bits of one hash, so that different lines of a very large corpus stay apart.
_LINES = "doc long, doc_id long, line_no int, line long, more int, halves array<long>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _hash(words: list[bytes], seed: int = 0) -> int:
    return _signed(xxhash.xxh3_64_intdigest(b" ".join(words), seed))


def _line_key(words: list[bytes]) -> tuple[int, int]:
    digest = xxhash.xxh3_128_digest(b" ".join(words))
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:12], "big", signed=True)


def _halves(words: list[bytes]) -> list[int]:
    """Keys of which two lines within one edit share at least one."""
    n = len(words)
    return [_hash(part, 2 * h + side) for h in {n // 2, (n - 1) // 2}
            for side, part in enumerate((words[:h], words[n - h:]))]


def _line_rows(docs: DataFrame, min_words: int, min_words_edited: int) -> DataFrame:
    def run(batches):
        for batch in slices(batches, slice_bytes=_SLICE_BYTES):
            rows = []
            for doc, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for number, line in enumerate((text or b"").split(b"\n")):
                    words = line.split()
                    if len(words) >= min_words:
                        # Spacing and line ends do not count: the key is that of the words.
                        rows.append((doc, doc_id, number, *_line_key(words),
                                     _halves(words) if len(words) >= min_words_edited - 1 else None))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc", "doc_id", "line_no", "line", "more", "halves"])

    return docs.select("doc", "doc_id", "text").mapInArrow(freeing(run), _LINES)


def variants(words: list[bytes]) -> np.ndarray:
    """Hashes of the line without each of its words, then of the whole line."""
    values = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = len(values)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
    before = np.concatenate([[np.uint64(0)], np.cumsum(values * power[:n], dtype=np.uint64)])
    shifted = np.concatenate([[np.uint64(0)], np.cumsum(values[1:] * power[:n - 1], dtype=np.uint64)])
    gaps = before[:n] + shifted[-1] - shifted
    return np.concatenate([gaps, before[n:]]).view(np.int64)


def _variant_rows(found: DataFrame, min_words_edited: int) -> DataFrame:
    """age, position and variant per deletion; a row with position -1 has the whole line and its text.

    Lines under ``min_words_edited`` have only the latter, which meets longer lines that lack a word.
    """
    def run(batches):
        for batch in batches:
            for text, lines in zip(*(c.to_pylist() for c in batch.columns)):
                every = text.split(b"\n")
                for line in lines:
                    words = every[line["line_no"]].split()
                    n = len(words) if len(words) >= min_words_edited else 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n + 1, line["age"])), pa.array([*range(n), -1], pa.int32()),
                         pa.array(variants(words)[-n - 1:]), pa.array([None] * n + [b" ".join(words)], pa.binary())],
                        ["age", "position", "variant", "words"])

    return found.select("text", "lines").mapInArrow(freeing(run), "age long, position int, variant long, words binary")


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word inserted, deleted or replaced makes the lists equal."""
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return len(long) - len(short) <= 1 and short[same + (len(short) == len(long)):] == long[same + 1:]


@F.pandas_udf(BooleanType())
def _verified(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_one_edit(x.split(), y.split()) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, numbers: pd.Series) -> pd.Series:
    def cut(body, removed):
        if body is None or removed is None:
            return body
        removed = set(removed)
        return "\n".join(line for i, line in enumerate(body.split("\n")) if i not in removed)

    return pd.Series([cut(*pair) for pair in zip(text, numbers)], dtype=object)


def _join_documents(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on doc and doc_id, so that documents whose hashes collide stay apart; null ids match."""
    found = found.withColumnsRenamed({"doc": "_doc", "doc_id": "_doc_id"})
    same = (F.col("doc") == F.col("_doc")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return rows.join(found, same, how).drop("_doc", "_doc_id")


def _edited_lines(docs: DataFrame, lines: DataFrame, firsts: DataFrame, min_words_edited: int) -> DataFrame:
    """First occurrences (doc, doc_id, line_no) of lines within one edit of an earlier line."""
    halves = lines.where("halves IS NOT NULL").select("line", F.explode("halves").alias("half")).distinct()
    halves = stored(halves, "halves")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    similar = halves.join(shared, "half", "left_semi").select("line").distinct()
    aged = stored(row_index(firsts.join(similar, "line", "left_semi").select("doc_id", "doc", "line_no"),
                            [F.col("doc_id").asc_nulls_first(), F.col("doc"), F.col("line_no")], "age"), "similar")
    wanted = aged.groupBy("doc", "doc_id").agg(F.collect_list(F.struct("line_no", "age")).alias("lines"))
    texts = split_by_keys(docs.select("doc", "doc_id", "text").where("text IS NOT NULL"), "doc", aged)[0]
    texts = _join_documents(texts, wanted, "inner").dropDuplicates(["doc", "doc_id"])
    rows = stored(_variant_rows(texts, min_words_edited), "variants")

    gaps, whole = rows.where("position >= 0"), rows.where("position < 0")
    # Replaced words: both lines lack the word at the same position.
    same = gaps.groupBy("variant", "position").agg(F.min("age").alias("first"), F.count("*").alias("n")).where("n > 1")
    replaced = gaps.join(same, ["variant", "position"]).select("age", "first")
    # Inserted words: one line lacks a word and is then the other.
    longer = gaps.groupBy("variant").agg(F.min("age").alias("first"))
    wholes = whole.select("variant", F.col("age").alias("first"))
    inserted = (gaps.join(wholes, "variant").select("age", "first")
                .union(whole.join(longer, "variant").select("age", "first")))
    links = replaced.union(inserted).where("first < age").distinct()
    words = whole.select("age", "words")
    links = links.join(words, "age").join(words.select(F.col("age").alias("first"), F.col("words").alias("others")), "first")
    found = links.where(_verified("words", "others")).select("age").distinct()
    return aged.join(found, "age", "left_semi").select("doc", "doc_id", "line_no")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED) -> DataFrame:
    """The lines to remove, from rows of doc (a key of id and text), doc_id and text.

    Returns doc, doc_id and line_nos, the numbers (from 0) of lines that equal an earlier
    line, or differ from it in one word.  Earlier means a smaller doc_id, null
    first, then a smaller line number.
    """
    bodies = docs.select("doc", "doc_id", F.col("text").cast("binary").alias("text"))
    lines = stored(_line_rows(bodies, min_words, min_words_edited), "lines")
    place = F.struct("doc_id", "doc", "line_no")
    firsts = stored(lines.groupBy("line", "more").agg(F.min(place).alias("at")).select("line", "more", "at.*"), "firsts")
    first = firsts.select("line", "more", F.col("doc").alias("first_doc"), F.col("doc_id").alias("first_id"),
                          F.col("line_no").alias("first_no"))
    again = lines.join(first, ["line", "more"]).where(
        "doc <> first_doc OR line_no <> first_no OR NOT doc_id <=> first_id").select("doc", "doc_id", "line_no")
    removed = again.union(_edited_lines(bodies, lines, firsts, min_words_edited))
    return stored(removed.groupBy("doc", "doc_id").agg(F.collect_set("line_no").alias("line_nos")), "removed")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED) -> DataFrame:
    """Return ``docs`` without repeated lines; every document stays, if need be with an empty text.

    Null texts stay null.  Rows with equal id and text count as one document, so
    they do not remove each other's lines.  Other columns are unchanged.
    """
    key = F.xxhash64(id_col, text_col)
    rows = docs.select(key.alias("doc"), F.col(id_col).cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
    plain = rows.select("doc", "doc_id", F.col("row")[text_col].alias("text"))
    removed = repeated_lines(plain, min_words, min_words_edited)
    touched, untouched = split_by_keys(rows, "doc", removed)
    touched = _join_documents(touched, removed, "left")
    text = F.col("row")[text_col]
    columns = [_without_lines(text, "line_nos").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return touched.select(*columns).union(untouched.select("row.*"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
