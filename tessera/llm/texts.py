"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

# A word is a run of characters other than space, tab and the line breaks \n \v \f \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = str.maketrans(_UPPER, _UPPER.lower())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    # lower() has a fast path, and equals the translation where all characters are ASCII.
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and nothing before this point is computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def freeing(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function over Arrow batches, which gives unused memory back when it ends.

    A Python worker outlives its task, and Arrow keeps freed memory for later use.
    """
    def freed(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return freed


_SLOTS = 1 << 24  # bits of the filter: a table of at most 2^18 rows is broadcast


def split_by_keys(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` in those whose long ``key`` may be in ``wanted`` and those where it is not.

    A bitmap of fixed size stands for the wanted keys, so that only rows that may
    match are shuffled by a later join.  With very many keys more rows than needed
    count as possible matches; a key that is wanted is never missed.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_SLOTS))
    bits = wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("_bits"))
    bits = stored(bits, "bitmap")
    marked = rows.withColumn("_slot", slot).join(F.broadcast(bits), F.shiftright("_slot", 6) == F.col("_word"), "left")
    hit = F.expr("coalesce(shiftright(_bits, CAST(_slot & 63 AS INT)) & 1L, 0L) = 1L")
    return (marked.where(hit).select(*rows.columns), marked.where(~hit).select(*rows.columns))
