"""Removal of passages that an earlier document has, by a suffix sort.

Every window of 50 bytes has an anchor, the smallest hash of the 26-byte strings
in it, so equal windows have equal anchors.  Consecutive windows with one anchor
form a piece of text.  Anchors that occur in one document only are dropped early;
the rest of the pieces meet by anchor, equal pieces are merged, and where different
pieces share an anchor, their suffixes are sorted by their bytes.  Neighbours in this order
that share 50 bytes are a repeat.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import split_by_keys, stored
from tessera.session import read_table

LENGTH = 50
ANCHOR = 26
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64)
_BLOCK = 1 << 20


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each 26-byte string in ``data``."""
    grams = {1: _BYTES[data]}
    for n in (1, 2, 4, 8):
        grams[2 * n] = grams[n][:-n] * _BASE ** np.uint64(n) + grams[n][n:]
    m = len(data) - ANCHOR + 1
    least = grams[16][:m] * _BASE ** np.uint64(10) + grams[8][16:16 + m] * _BASE ** np.uint64(2) + grams[2][24:24 + m]
    least = (least ^ least >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return least ^ least >> np.uint64(32)


def _window_anchors(least: np.ndarray) -> np.ndarray:
    """The anchor of each window, the smallest of the hashes in it."""
    for n in (1, 2, 4, 8):
        least = np.minimum(least[:-n], least[n:])
    return np.minimum(least[:-9], least[9:])


def anchored_runs(text: bytes, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: code (below ``codes``), first window, end of the run."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, _BLOCK):
        data = np.frombuffer(text, np.uint8, min(_BLOCK + LENGTH - 1, len(text) - at), at)
        anchors = _window_anchors(_gram_hashes(data))
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        found.append((anchors[starts] % np.uint64(codes), at + starts, at + np.append(starts[1:], len(anchors))))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found))


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """doc and codes (packed longs) of the anchors that another document has too."""
    codes = buckets << 32
    schema = "bucket int, batch long, codes binary, places binary"
    names = ["bucket", "batch", "codes", "places"]

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1 << 14):
                part = batch.slice(first, 1 << 14)
                docs_here = part.column(0).to_numpy()
                own = [np.unique(anchored_runs(t or b"", codes)[0]) for t in part.column(1).to_pylist()]
                places = np.repeat(np.arange(len(own), dtype=np.uint16), [len(c) for c in own])
                every = np.concatenate(own)
                order = np.lexsort((places, every))
                every, places = every[order], places[order]
                new = np.append(True, every[1:] != every[:-1])[:len(every)]
                here = (~new) | np.append(~new[1:], False)[:len(every)]  # several documents of this part have it
                name = xxhash.xxh3_64_intdigest(docs_here.tobytes()) >> 1
                rows = [(-1, name, docs_here.tobytes(), b""), (-2, name, every[here].tobytes(), places[here].tobytes())]
                every, places = every[new], places[new]
                order = np.argsort(every % buckets, kind="stable")
                every, places = every[order], places[order]
                cuts = np.searchsorted(every % buckets, np.arange(buckets + 1))
                rows += [(b, name, (every[i:j] // buckets).astype(np.uint32).tobytes(), places[i:j].tobytes())
                         for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                    zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names)

    def meet(table: pa.Table) -> pa.Table:
        """Of one bucket: the codes that several parts have."""
        bucket = table.column(0)[0].as_py()
        parts = [np.frombuffer(c, np.uint32) for c in table.column(2).to_pylist()]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        common = values[counts > 1]
        rows = []
        for batch, part, places in zip(table.column(1).to_pylist(), parts, table.column(3).to_pylist()):
            hit = np.isin(part, common)
            rows.append((bucket, batch, (part[hit].astype(np.int64) * buckets + bucket).tobytes(),
                         np.frombuffer(places, np.uint16)[hit].tobytes()))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(
            zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names)

    def by_document(table: pa.Table) -> pa.Table:
        """Of one part: the shared codes of each document."""
        rows = list(zip(*(table.column(i).to_pylist() for i in (0, 2, 3))))
        keys = np.frombuffer(next(codes for kind, codes, _ in rows if kind == -1), np.int64)
        every = np.concatenate([np.frombuffer(codes, np.int64) for kind, codes, _ in rows if kind != -1])
        places = np.concatenate([np.frombuffer(p, np.uint16) for kind, _, p in rows if kind != -1])
        order = np.argsort(places, kind="stable")
        every, places = every[order], places[order]
        has = np.unique(places)
        cuts = np.append(np.searchsorted(places, has), len(places))
        return pa.Table.from_arrays([pa.array(keys[has]), pa.array(
            [every[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())], ["doc", "codes"])

    parts = stored(docs.select("doc", "text").mapInArrow(run, schema), "anchors")
    common = parts.where("bucket >= 0").groupBy("bucket").applyInArrow(meet, schema)
    return common.union(parts.where("bucket < 0")).groupBy("batch").applyInArrow(by_document, "doc long, codes binary")


def _pieces(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Texts of the runs with a shared anchor: code, doc, doc_id, start, content."""
    names = ["code", "doc", "doc_id", "start", "content"]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        docs_here, ids, codes, starts, contents = zip(*found)
        counts = [len(c) for c in codes]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(codes)), pa.array(np.repeat(docs_here, counts)), pa.array(np.repeat(ids, counts)),
             pa.array(np.concatenate(starts)), pa.array(list(chain.from_iterable(contents)), pa.binary())], names)

    def run(batches):
        found, size = [], 0
        for batch in batches:
            for doc, doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                codes, starts, ends = anchored_runs(text, buckets << 32)
                hit = np.isin(codes, np.concatenate([np.frombuffer(w, np.int64) for w in wanted]))
                starts, ends = starts[hit], ends[hit] + LENGTH - 1
                found.append((doc, doc_id, codes[hit], starts, [text[i:j] for i, j in zip(starts.tolist(), ends.tolist())]))
                size += len(starts)
                if size > 1 << 16:
                    yield batch_of(found)
                    found, size = [], 0
        if found:
            yield batch_of(found)

    wanted = stored(shared.groupBy("doc").agg(F.collect_list("codes").alias("wanted")), "shared")
    rows = split_by_keys(docs, "doc", wanted)[0].dropDuplicates(["doc"]).join(wanted, "doc")
    return rows.select("doc", "doc_id", "text", "wanted").mapInArrow(
        run, "code long, doc long, doc_id long, start long, content binary")


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group and their first 50 bytes.

    ``group`` is ascending.  Returns the order and, for each place in it, whether
    the suffix differs from the one before.  All groups are sorted at the same time,
    eight bytes further in each step; suffixes that stand alone by then keep their place.
    """
    order = np.arange(len(starts))
    new = np.append(True, group[1:] != group[:-1])[:len(group)]
    # The eight bytes from each place on as one number, which compares as they do.
    words = np.ndarray(max(0, len(data) - 7), ">u8", np.ascontiguousarray(data), strides=(1,))
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        tied = np.flatnonzero(~new | np.append(~new[1:], False)[:len(new)])
        if not len(tied):
            break
        word = words[starts[order[tied]] + at].astype(np.uint64)
        by_word = np.lexsort((word, np.cumsum(new)[tied]))
        order[tied], word = order[tied[by_word]], word[by_word]
        new[tied[1:]] |= word[1:] != word[:-1]
    return order, new


def _earliest(codes: np.ndarray, firsts: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, ...]:
    """For pieces with their anchor's code and first doc_id: runs of windows
    (piece, from, to, smallest doc_id with the same window)."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    lengths = np.array([len(c) for c in contents])
    begins = np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(contents)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[piece] + inside
    # Equal windows have their anchor at the same distance, so only those are compared.
    grams = _gram_hashes(data)
    own = np.repeat(_window_anchors(grams)[begins], lengths)
    anchors = np.flatnonzero(grams == own[:len(grams)])
    distance = anchors[np.searchsorted(anchors, starts)] - starts
    by_group = np.lexsort((distance, codes[piece]))
    group = np.cumsum(np.append(0, (np.diff(codes[piece][by_group]) != 0) | (np.diff(distance[by_group]) != 0)))
    order, new = sorted_suffixes(data, starts[by_group], group)
    order, heads = by_group[order], np.flatnonzero(new)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(firsts[piece[order]], heads), np.diff(np.append(heads, len(order))))
    cut = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (first[1:] != first[:-1])))
    return piece[cut], inside[cut], inside[np.append(cut[1:], len(piece)) - 1], first[cut]


def _suffix_sorted(contents: DataFrame, buckets: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        codes, names, firsts, lasts = (table.column(c).to_numpy() for c in ("code", "name", "first", "last"))
        piece, start, end, first = _earliest(codes, firsts, table.column("content").to_pylist())
        useful = first < lasts[piece]
        columns = (codes[piece], names[piece], start, end, first)
        return pa.Table.from_arrays([pa.array(c[useful]) for c in columns], ["code", "name", "from", "to", "first"])

    return contents.withColumn("bucket", F.pmod(F.xxhash64("code"), F.lit(4 * buckets))).groupBy("bucket").applyInArrow(
        run, "code long, name long, `from` long, `to` long, first long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc and spans (start, end in bytes, possibly overlapping) that a document with a smaller doc_id has.

    ``docs`` has doc (a key of id and text), doc_id and text (binary).
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(_pieces(docs, _shared_anchors(docs, buckets), buckets), "pieces")
    named = pieces.withColumn("name", F.xxhash64("content"))
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    contents = stored(named.groupBy("code", "name").agg(*ends, F.max(F.octet_length("content")).alias("length")), "contents")
    several = stored(contents.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code"), "several")
    differing = split_by_keys(named, "code", several)[0].groupBy("code", "name").agg(*ends, F.first("content").alias("content"))
    mixed = _suffix_sorted(differing.join(several, "code", "left_semi"), buckets)
    alone = contents.where("first < last").join(several, "code", "left_anti").select(
        "code", "name", F.lit(0).cast("long"), F.col("length").cast("long") - LENGTH, "first")
    runs = stored(mixed.union(alone), "runs")
    hits = named.select("code", "name", "doc", "doc_id", "start").join(runs, ["code", "name"]).where("first < doc_id")
    return hits.groupBy("doc").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + LENGTH).alias("end"))).alias("spans"))


def _later_copies(rows: DataFrame) -> DataFrame:
    """doc and n_bytes of the rows whose whole text a smaller doc_id has."""
    texts = rows.select("doc", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"))
    texts = stored(texts.where(F.col("n_bytes") >= LENGTH), "digests")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stored(texts.join(firsts, "digest").where("first < doc_id").select("doc", "n_bytes").distinct(), "copies")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that a 50-byte string covers which also starts in an earlier document.

    Returns doc_id, n_bytes, spans (removed runs as start and end in bytes) and kept
    (the remaining bytes) of every row.  Null texts count as empty and null ids as
    the smallest; rows with equal id are never compared with each other.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), F.col(id_col).alias("id"))
    copies = _later_copies(rows)
    maybe, others = split_by_keys(rows.select("doc", "doc_id", "text"), "doc", copies)
    spans = repeated_spans(maybe.join(copies, "doc", "left_anti").union(others))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    spans = stored(spans.union(copies.select("doc", whole)), "spans")

    def run(batches):
        for batch in batches:
            ids, texts, found = (c.to_pylist() for c in batch.columns)
            merged = [_merged([(s["start"], s["end"]) for s in some or []]) for some in found]
            kept = [b"".join(t[i:j] for i, j in zip([0, *(e for _, e in m)], [*(s for s, _ in m), len(t)]))
                    for t, m in zip(texts, merged)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([[{"start": s, "end": e} for s, e in m] for m in merged],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    touched, untouched = split_by_keys(rows, "doc", spans)
    cut = touched.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(run, schema)
    return cut.union(untouched.select("id", F.octet_length("text").cast("long"), F.array().cast(cut.schema["spans"].dataType), "text"))


def document_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed of each document, with a digest of what is kept."""
    found = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
