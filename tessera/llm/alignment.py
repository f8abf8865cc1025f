"""Alignment of the tokens that two tokenizers give the same text.

Both tokenizers cut a text into byte ranges.  Where both have a cut, a group of
tokens ends that stands for the same bytes on either side; inside a group, tokens
are linked if their ranges overlap.  How many documents hold a pair of linked ids
tells which ids of the two vocabularies correspond.

The work is done on Arrow columns: token lists are flattened with the index of
their document, running sums of token lengths give the ends, and a join on
document and end finds the common cuts.  Pairs are counted within blocks of
documents first; Spark adds up the blocks and sends the totals back to them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import stored
from tessera.llm.tokens import slices, text_encoder, token_texts
from tessera.session import read_table

FIRST_FILE = "byte_bpe_50k.tiktoken"
SECOND_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 22
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ROWS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                   ("groups", pa.string()), ("codes", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())),
                   ("numbers", pa.list_(pa.int32()))])
_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "codes array<int>, pairs array<long>, numbers array<int>")


class _Side:
    """One tokenizer: its encoder, and the bytes of each of its tokens."""

    def __init__(self, path: str):
        self.encode, self.texts = text_encoder(path), pa.array(token_texts(path), pa.large_binary())
        self.lengths = pc.binary_length(self.texts)


@lru_cache(maxsize=2)
def _side(path: str) -> _Side:
    return _Side(path)


@lru_cache(maxsize=1)
def _labels(size: int) -> pa.Array:
    """Every id in decimal with each of the four signs that may follow it."""
    return pa.array([f"{i}{sign}" for i in range(size) for sign in (",", "|", ";", "")], pa.large_string())


def _same_bytes(side: _Side, tokens: pa.ListArray, texts: pa.Array) -> np.ndarray:
    """Whether the tokens of each text, put together, are the text."""
    joined = side.texts.take(tokens.values)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[tokens.offsets.to_numpy()].tolist()
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[start:end] == text for start, end, text in
                     zip(ends, ends[1:], texts.cast(pa.binary()).to_pylist())], bool)


def _ends(side: _Side, tokens: pa.ListArray) -> pa.Table:
    """document, end (bytes from the start of the document) and position of every token."""
    flat, parents = tokens.flatten(), pc.list_parent_indices(tokens)
    sums = pc.cumulative_sum(side.lengths.take(flat).cast(pa.int64()))
    before = np.concatenate([[0], sums.to_numpy()])[tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()]
    return pa.table({"document": parents, "end": pc.subtract(sums, pa.array(before).take(parents)),
                     "position": pa.array(np.arange(len(flat)))})


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 starts: np.ndarray) -> pa.Array:
    """The groups of each document as text: ``a1,a2|b1;a3|b2,b3``.

    ``last_a`` and ``last_b`` are the positions of the last tokens of each group, and
    ``starts`` counts the tokens of both sides before each document and after all.
    """
    is_last = [np.zeros(len(ids), np.int64) for ids in (a, b)]
    is_last[0][last_a], is_last[1][last_b] = 1, 1
    groups = [np.cumsum(last) - last for last in is_last]
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[groups[0]]] = 4 * a + is_last[0]
    codes[np.arange(len(b)) + (last_a + 1)[groups[1]]] = 4 * b + 2 * is_last[1]
    codes[starts[1:][np.diff(starts) > 0] - 1] += 1  # nothing follows a document's last token
    written = _labels(int(max(a.max(initial=0), b.max(initial=0))) // 65_536 * 65_536 + 65_536).take(pa.array(codes))
    offsets = np.frombuffer(written.buffers()[1], np.int64)[starts]
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets), written.buffers()[2]).cast(pa.string())


def align_texts(first: _Side, second: _Side, texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array, pa.Table]:
    """Counts and groups of each text, and its links as document, pair (both ids) and links."""
    texts = texts.fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar(""), texts, " ")
    tokens = [first.encode(spaced), second.encode(texts)]
    usable = (pc.binary_length(texts).to_numpy() > 0) & _same_bytes(first, tokens[0], spaced) & _same_bytes(
        second, tokens[1], spaced)
    # A text that cannot be aligned keeps its place without tokens.
    tokens = [pc.if_else(pa.array(usable), side, pa.scalar([], side.type)) for side in tokens]
    tables = [_ends(side, ids) for side, ids in zip((first, second), tokens)]
    common = tables[0].join(tables[1], ["document", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    last = [np.sort(common.column(name).to_numpy()) for name in ("position", "position_b")]
    ids = [side.flatten().to_numpy() for side in tokens]
    sizes = [pc.list_value_length(side).to_numpy() for side in tokens]
    starts = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1], dtype=np.int64)])
    groups = _group_texts(*ids, *last, starts)

    # Between two neighbouring ends, of whichever side, lie the shared bytes of one link.
    bytes_before = np.concatenate([[0], np.cumsum(np.where(usable, pc.binary_length(spaced).to_numpy(), 0), dtype=np.int64)])
    marks = []
    for table in tables:
        mark = np.zeros(bytes_before[-1] + 1, np.int32)
        mark[table.column("end").to_numpy() + bytes_before[table.column("document").to_numpy()]] = 1
        marks.append(mark)
    ends = np.flatnonzero(marks[0] | marks[1])
    at = [np.cumsum(mark, dtype=np.int32)[ends] - mark[ends] for mark in marks]
    document = tables[0].column("document").to_numpy()[at[0]]
    pair = ids[0][at[0]].astype(np.int64) << 32 | ids[1][at[1]]
    links = pa.table({"document": document, "pair": pair}).group_by(["document", "pair"], use_threads=False).aggregate(
        [([], "count_all")])
    size = len(texts)
    counts = {"n_a": sizes[0], "n_b": sizes[1], "n_links": np.bincount(document, minlength=size),
              "n_groups": np.bincount(common.column("document").to_numpy(), minlength=size)}
    return counts, groups, links


def _blocks(docs: DataFrame, first_file: str, second_file: str, block_bytes: int) -> DataFrame:
    """A row per document, and one per block with its pairs and the number of documents that hold each.

    A document's ``codes`` are the places of its pairs in those of its block; ``numbers`` are its links of each.
    """
    def run(batches):
        sides = _side(first_file), _side(second_file)
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, slice_bytes=block_bytes):
            block, rows = block + 1, batch.num_rows
            counts, groups, links = align_texts(*sides, batch.column("text"))
            held = links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
            codes = np.searchsorted(held.column("pair").to_numpy(), links.column("pair").to_numpy())
            order = np.lexsort([codes, links.column("document").to_numpy()])
            offsets = pa.array(np.searchsorted(links.column("document").to_numpy()[order], np.arange(rows + 1)), pa.int32())
            numbers = links.column("count_all").to_numpy()[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(rows, block)), batch.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in _COUNTS),
                 groups, pa.ListArray.from_arrays(offsets, pa.array(codes[order], pa.int32())),
                 pa.nulls(rows, pa.list_(pa.int64())), pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32()))],
                schema=_ROWS)
            pairs = {"block": block, "pairs": held.column("pair").to_pylist(), "numbers": held.column("count_all").to_pylist()}
            yield pa.RecordBatch.from_pylist([pairs], schema=_ROWS)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, _SCHEMA)


def _totals(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add n_best and count_sum to the documents of one block, from the totals of its pairs."""
    total, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    code = pairs.column("code").to_numpy()
    total[code], best[code] = pairs.column("total").to_numpy(), pairs.column("best").to_numpy()
    codes, numbers = (documents.column(c).combine_chunks() for c in ("codes", "numbers"))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(codes).to_numpy(), dtype=np.int64)])
    codes, numbers = codes.flatten().to_numpy(), numbers.flatten().to_numpy()
    for name, values in (("n_best", best), ("count_sum", total)):
        sums = np.concatenate([[0], np.cumsum(values[codes] * numbers)])[ends]
        documents = documents.append_column(name, pa.array(np.diff(sums), pa.int64()))
    return documents.select(["doc_id", *_COUNTS, "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text",
                     groups: Callable[[Column], Column] = lambda text: text, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of two tokenizers over a corpus.

    Both read a space before the text: the first as part of the text, the second (a .model
    file) by itself.  Returns per row doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links to an
    id that shares the most documents with the first one's), count_sum (over the links, the documents that
    hold the pair) and groups, as ``a1,a2|b1;a3|b2,b3`` in ids of the two.  ``groups`` may turn that text into
    something smaller before it is stored.  A text that is null, empty or not what its tokens spell has no
    tokens: zeros and ''.  Repeated rows count as documents each; no rows give none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = _blocks(texts, first_file, second_file, block_bytes).withColumn("groups", groups(F.col("groups")))
    rows = stored(rows, "aligned")
    pairs = rows.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "numbers"))).select(
        "block", F.col("pos").alias("code"), F.col("col.pairs").alias("pair"), F.col("col.numbers").alias("number"))
    totals = pairs.groupBy("pair").agg(F.sum("number").alias("total"))
    # One row per id of the first vocabulary, which bounds what is broadcast.
    most = totals.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("total").alias("most"))
    known = pairs.join(totals, "pair").join(F.broadcast(most), F.shiftright("pair", 32) == F.col("id")).select(
        F.col("block").alias("held_by"), "code", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
    documents = rows.where("codes IS NOT NULL").drop("pairs")
    kind = dict(documents.dtypes)["groups"]
    return documents.groupBy("block").cogroup(known.groupBy("held_by")).applyInArrow(
        _totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 f"groups {kind}")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece-wise tokenizer over all documents, with hashed groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(
        read_table(spark, data_dir, "documents"), os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE),
        groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")
