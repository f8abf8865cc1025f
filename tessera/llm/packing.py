"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  The
histogram of piece lengths, at most one count per possible length, is packed
shortest-pack-first: lengths are placed from the longest down, each on the
emptiest packs that still have room, and packs with the same contents are kept
as one pattern with a count.  Pieces then find their place by their rank among
the pieces of equal length.  Only the histogram reaches the driver.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import freeing, stored
from tessera.llm.tokens import slices, text_encoder
from tessera.session import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_RANKED_TOGETHER = 100_000  # pieces of one length that one task ranks


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most one sequence."""
    end, size = end_token.to_bytes(4, "little"), 4 * sequence_tokens

    def run(batches):
        encode = text_encoder(tokenizer_file)
        for batch in slices(batches):
            tokens = encode(batch.column("text").fill_null(""))
            ends = (4 * tokens.offsets.to_numpy().astype(np.int64)).tolist()
            data, rows = tokens.values.to_numpy().astype("<u4", copy=False).tobytes(), []
            for doc, first, last in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                ids = data[first:last] + end
                rows += [(doc, at // 4, min(size, len(ids) - at) // 4, zlib.crc32(ids[at:at + size]),
                          len(ids) // 4) for at in range(0, len(ids), size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(freeing(run), PIECES)


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``counts[length]`` pieces of each length into packs of ``capacity``.

    Returns patterns as (number of packs, [(length, pieces per pack), ...]).
    """
    packs: dict[int, list] = {}  # free room -> [(number of packs, contents), ...]
    rooms: list[int] = []  # the keys of packs as a heap, largest first

    def put(room: int, count: int, content: list) -> None:
        if count and room not in packs:
            heapq.heappush(rooms, -room)
        if count:
            packs.setdefault(room, []).append((count, content))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and rooms and -rooms[0] >= length:
            room = -rooms[0]
            count, content = packs[room].pop()
            if not packs[room]:
                del packs[room]
                heapq.heappop(rooms)
            each = max(1, min(room // length, left // count))
            filled = min(count, left)
            put(room, count - filled, content)
            put(room - each * length, filled, content + [(length, each)])
            left -= filled * each
        each = capacity // length
        put(capacity - each * length, left // each, [(length, each)])
        if left % each:
            put(capacity - left % each * length, 1, [(length, left % each)])
    return [pack for same in packs.values() for pack in same]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by (length, first rank):
    length, first rank, number of packs, first sequence, first offset."""
    rows, placed, sequence = [], {}, 0
    for count, content in patterns:
        offset = 0
        for length, each in content:
            for _ in range(each):
                rank = placed.get(length, 0)
                rows.append((length, rank, count, sequence, offset))
                placed[length] = rank + count
                offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add rank, counted from 0 among the pieces of equal length.

    Frequent lengths are ranked in several groups, each from where the last ended.
    """
    groups = [F.lit(-(-counts.get(n, 1) // _RANKED_TOGETHER)) for n in range(max(counts, default=0) + 1)]
    group = F.pmod(F.xxhash64("doc_id", "start"), F.element_at(F.array(*groups), F.col("length").cast("int") + 1))
    pieces = pieces.withColumn("part", group)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    return pieces.withColumn("within", within).join(first, ["length", "part"]).withColumn(
        "rank", F.col("first") + F.col("within") - 1).drop("part", "within", "first")


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with a length of 1 to ``sequence_tokens``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(pack_histogram(counts, sequence_tokens), sequence_tokens)
    ranked = _ranked(pieces, counts)
    columns, span = pieces.columns, 1 + max(counts.values(), default=0)
    starts = slots[:, 0] * span + slots[:, 1]

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(starts, length * span + rank, "right") - 1]
            sequence = slot[:, 3] + rank - slot[:, 1]
            keep = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(sequence), pa.array(slot[:, 4])],
                                             [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*columns, "rank").mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Place every token of every document in exactly one sequence.

    Returns one row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset.  A null or empty text is
    its end token alone; repeated rows are packed each; no rows give no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, id_col, text_col, sequence_tokens, end_token), "pieces")
    return pack_pieces(pieces, sequence_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
