"""Language identification by compression.

For every language a passage of known text serves as a raw-content zstandard
dictionary.  A text is encoded with each dictionary, and the language whose
dictionary makes it smallest wins.  Where the margin to the next is narrow, the
prediction is rejected.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import freeing
from tessera.session import read_table

PASSAGES = 200  # sampled texts per language, on average; with the two below the model's size is bounded
PASSAGE_CHARS = 2000
DICTIONARY_BYTES = 1 << 18
LEVEL = 5
BLOCK_BYTES = 1 << 13  # a dictionary helps a long text all along if its blocks are encoded on their own
MIN_MARGIN = 0.002
UNDETERMINED = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """Lower-cased words with single spaces around them; signs and digits say little of a language."""
    return f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "


def language_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Learn one dictionary per language from a bounded sample of labelled rows.

    The languages come in order of their frequency.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1)
    sample = rows.join(F.broadcast(counts), "lang").where(draw * F.col("n") < PASSAGES * float(1 << 30)).select(
        -F.col("n"), "lang", F.substr("text", (start + 1).cast("int"), F.lit(PASSAGE_CHARS)))
    joined: dict[str, str] = {}
    for _, lang, passage in sorted(sample.distinct().collect()):
        joined[lang] = joined.get(lang, "") + _letters(passage)
    return {lang: text.encode()[:DICTIONARY_BYTES] for lang, text in joined.items()}


def _classifier(dictionaries: dict[str, bytes]):
    """A function from text to (language, score): score is the relative margin to the next language."""
    coders = []
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        coders.append((lang, zstandard.ZstdCompressor(dict_data=known, write_content_size=False,
                                                      write_checksum=False, write_dict_id=False)))

    def classify(text: str | None) -> tuple[str, float]:
        if not coders or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = memoryview(_letters(text).encode())
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = [sum(len(coder.compress(b)) for b in blocks) for _, coder in coders]
        least, *others = sorted(sizes)
        return coders[sizes.index(least)][0], 1 - least / others[0] if others else 1.0

    return classify


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """Return each row of ``docs`` as struct ``row``, with lang_pred, score and rejected.

    A null text or one without letters is ``und`` with score 0, and is rejected;
    so is any text without dictionaries.  Ties go to the first dictionary.
    """
    def run(batches):
        classify = _classifier(dictionaries)
        for batch in batches:
            found = [classify(text.as_py()) for text in batch.column(0).field(text_col)]
            names, scores = [f[0] for f in found], [f[1] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s < min_margin for s in scores], pa.bool_())],
                ["row", "lang_pred", "score", "rejected"])

    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return rows.mapInArrow(freeing(run), f"row {rows.schema['row'].dataType.simpleString()}, "
                                         "lang_pred string, score double, rejected boolean")


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_dictionaries(docs.where(~_held_out(F.col("doc_id"))))
    found = predict_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
