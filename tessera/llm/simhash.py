"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments, and each segment's value is an entry of that
segment's table.  Fingerprints within the maximum distance are close in at least
one segment, so every fingerprint looks up the small Hamming ball around each of
its segment values.  What it meets there is verified by the complete distance.

Many fingerprints of near copies can share one segment value.  Whatever touches
such a crowded value is matched by balls around the complete fingerprint instead,
where a key never has more members than the ball.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import freeing, split_by_keys, stored
from tessera.session import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2
CROWDED = 64  # a segment value with more distinct fingerprints is split by the complete fingerprint
_BITS = 64
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text: a bit is 1 if over half the shingle hashes have it."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(_BITS, np.int64)
    for start in range(0, len(shingles), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[start:start + _BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, _BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc (a key of id and text), doc_id and fingerprint (a signed long) of every document.

    A null text counts as empty.
    """
    def run(batches):
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             ["doc", "doc_id", "fingerprint"])

    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(freeing(run), "doc long, doc_id long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _flips(radius: int, bits: range = range(_BITS)) -> list[int]:
    """Masks that flip up to ``radius`` of the given bits, as signed longs."""
    return [_signed(sum(1 << bit for bit in some)) for r in range(radius + 1) for some in combinations(bits, r)]


def _segment_balls(max_distance: int, segments: int) -> list[tuple[range, int]]:
    """The bits of each segment that needs a table, and the radius of the ball to look up in it.

    If the first segments differ by more than their radius and all others by more
    than theirs, the sum is above ``max_distance``: no close pair is missed.
    """
    radius, wider = divmod(max_distance, segments)
    cuts = [_BITS * i // segments for i in range(segments + 1)]
    balls = [(range(cuts[i], cuts[i + 1]), radius - (i > wider)) for i in range(segments)]
    return [ball for ball in balls if ball[1] >= 0]


def _links_by_whole(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints by balls around the complete value.

    Two close fingerprints meet at a key half-way between them.  A key links its
    members to one of them, not all pairs.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    inner = set(_flips(near))
    masks = F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(m in inner).alias("entry")) for m in _flips(far)))
    keys = prints.select("fingerprint", F.explode(masks).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("key"),
        F.col("flip.entry").alias("entry"))
    # Lookups within the larger radius match the entries within the smaller one.
    entry = F.min(F.when(F.col("entry"), F.col("fingerprint"))).over(Window.partitionBy("key"))
    return keys.select(F.col("fingerprint").alias("a"), entry.alias("b"))


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS,
                       crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    They have the same connected components as the full list of close pairs,
    whatever ``segments`` and ``crowded`` are.
    """
    balls = _segment_balls(max_distance, segments)
    # A key is the fingerprint with all bits outside the segment cleared.
    tables = F.array(*(F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(
        F.lit(_signed(sum(1 << bit for bit in bits)))).alias("key")) for i, (bits, _) in enumerate(balls)))
    entries = prints.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    crowds = stored(entries.groupBy("key").count().where(F.col("count") > crowded).select("key"), "crowds")
    in_crowd, entries = split_by_keys(entries, "key", crowds)

    masks = F.array(*(F.array(*map(F.lit, _flips(radius, bits))) for bits, radius in balls))
    lookups = entries.select("fingerprint", F.col("key").alias("own"), F.explode(masks[F.col("segment")]).alias("flip"))
    lookups = lookups.select("fingerprint", "own", F.col("own").bitwiseXOR(F.col("flip")).alias("key"))
    near_crowd, lookups = split_by_keys(lookups, "key", crowds)
    # Of two different values, the larger one's lookup is enough.
    met = lookups.where("key <= own").select("key", F.col("fingerprint").alias("a")).join(
        entries.select("key", F.col("fingerprint").alias("b")), "key").select("a", "b")

    rest = in_crowd.select("fingerprint").union(near_crowd.select("fingerprint")).distinct()
    return met.union(_links_by_whole(rest, max_distance)).where("a <> b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    segments: int = SEGMENTS) -> DataFrame:
    """Return doc_id, fingerprint, component_id, doc and kept for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints that differ in at most ``max_distance`` bits.  Texts without
    words have fingerprint 0 and link like any other.  Repeated rows stay, each
    with the same result; a component of null ids alone has a null component_id.
    doc_id and ``doc``, a hash of id and text, name a document; ``kept`` is true for
    one document of each component, that with the smallest id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct")
    parts = connected_components(close_fingerprints(distinct, max_distance, segments))
    labelled = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    firsts = labelled.join(smallest, "component").select("fingerprint", "smallest")
    return prints.join(firsts, "fingerprint").select(
        "doc_id", "fingerprint", F.col("smallest.doc_id").alias("component_id"), "doc",
        F.expr("doc = smallest.doc AND doc_id <=> smallest.doc_id").alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Null ids come last.  Rows with equal id and text count as one document, of
    which one row stays.  Only texts that may have to go are shuffled.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    groups = stored(found.select("doc", "doc_id", "kept"), "groups")
    dropped = groups.where("NOT kept").select("doc", "doc_id").distinct()
    repeated = groups.where("kept").groupBy("doc", "doc_id").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    changed = stored(dropped.withColumn("drop", F.lit(True)).union(repeated.withColumn("drop", F.lit(False))), "changed")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).cast("long").alias("doc_id"),
                       F.struct(*docs.columns).alias("row"))
    touched, untouched = split_by_keys(rows, "doc", changed)
    # The hash alone could be that of another document too.
    same = F.expr("t.doc = c.doc AND t.doc_id <=> c.doc_id")
    left = touched.alias("t").join(changed.where("drop").alias("c"), same, "left_anti").dropDuplicates(["doc", "doc_id"])
    return left.union(untouched).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
