"""Number of tokens of every text, without the tokens themselves.

Texts are encoded in Arrow batches of about equal size in bytes, and only their
lengths leave the batch.  A text longer than a batch is cut where no token can
span the cut, so memory does not grow with the longest text's tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import freeing
from tessera.llm.tokens import SLICE_BYTES, safe_cut, slices, text_encoder
from tessera.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048


def cut_text(text: str, chars: int, cut: re.Pattern | None) -> Iterator[str]:
    """Parts of a text of about ``chars`` characters, cut only where ``cut`` matches."""
    start = 0
    while cut and len(text) - start > chars:
        at = cut.search(text, start + chars)
        if not at:
            break
        yield text[start:at.start()]
        start = at.end()
    yield text[start:]


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", batch_bytes: int = SLICE_BYTES) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``max_tokens``) of every row.

    ``tokenizer_file`` is a .json, .model or .tiktoken file that every executor can
    read.  Texts are counted whole, as the file's library encodes them, without
    tokens at their ends.  A null text counts as empty; repeated rows are counted
    each; no rows give none.
    """
    def run(batches):
        encode, cut = text_encoder(tokenizer_file), safe_cut(tokenizer_file)
        for batch in slices(batches, slice_bytes=batch_bytes):
            texts = batch.column("text").fill_null("")
            sizes = pc.binary_length(texts).cast(pa.int64())
            if len(texts) == 1 and sizes[0].as_py() > batch_bytes:
                parts = cut_text(texts[0].as_py(), batch_bytes, cut)
                counts = pa.array([sum(len(encode(pa.array([part])).values) for part in parts)], pa.int64())
            else:
                counts = pa.array(np.diff(encode(texts).offsets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counted = rows.mapInArrow(freeing(run), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to find those that exceed a context of 2048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file)
