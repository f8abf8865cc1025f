"""Mixing sources to target weights by repeating whole documents.

Word counts are summed per source, targets follow from weights and limits, and
each source gets a repetition rate.  A document is taken floor(rate) times, plus
once more if a draw seeded by its hash falls below the rate's fraction.  Of a
few seeds, each source uses the one whose draws come nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import WORD_PATTERN, stored
from tessera.operators.ranking import row_index
from tessera.session import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
SEEDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _copies(rate: Column, seed: Column | int, key: Column) -> Column:
    """How often a document is taken at this rate."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64(seed, key), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target words per source, from rows of source and size.

    The sources, in code point order with null last, take the weights in turn and
    share ``total_share`` of all words.  A target stops at ``most_repeats`` times
    its source's words; the others share the excess by weight.  Returns source,
    source_size, target and rate.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = row_index(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * float(most_repeats)).alias("most")), "sources")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        at_most = F.col("most") <= F.col("weight") * level
        taken, weight_left, now_full = ranked.agg(
            F.coalesce(F.sum(F.when(at_most, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(at_most, 1))).first()
        if now_full == full or not weight_left:
            break
        level, full = (total - taken) / weight_left, now_full
    target = F.least("most", F.col("weight") * level)
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(most_repeats))))
    return ranked.select("source", "source_size", target.alias("target"), F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_repeats: float = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """Source targets with the seed of each source's draws, from rows of doc_id, source and size."""
    targets = stored(source_targets(sizes, weights, total_share, most_repeats), "targets")
    rates = targets.select(F.col("source").alias("of"), "rate")
    rated = sizes.join(rates, F.col("source").eqNullSafe(F.col("of")))
    sums = rated.groupBy("source").agg(*(
        F.sum(F.col("size") * _copies(F.col("rate"), s, F.col("doc_id"))).alias(f"s{s}") for s in range(seeds)))
    sums = sums.select(F.col("source").alias("of"), F.array(*(f"s{s}" for s in range(seeds))).alias("sums"))
    off = F.transform("sums", lambda words, s: F.struct(F.abs(words - F.col("target")).alias("off"), s.alias("seed")))
    return targets.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed"))


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Rows of ``docs`` as struct ``doc``, with source_size, target and copies from the plan."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(plan, F.col("doc")[source_col].eqNullSafe(F.col("source"))).select(
        "doc", "source_size", "target", _copies(F.col("rate"), F.col("seed"), F.col("doc")[id_col]).alias("copies"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """doc_id, source and size in words of every row, stored; a null text has size 0."""
    return stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "sizes")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                  most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Emit every document as often as the mix takes it, with the columns of ``docs``.

    A null source is a source of its own.  Repeated rows get equal draws.  An
    empty table gives an empty mix, and so do sources without words.
    """
    plan = stored(mixing_plan(document_sizes(docs, id_col, text_col, source_col), weights, total_share,
                              most_repeats), "plan")
    taken = with_copies(docs, plan, id_col, source_col).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    sizes = document_sizes(read_table(spark, data_dir, "documents"))
    taken = with_copies(sizes, stored(mixing_plan(sizes), "plan"))
    size = F.col("doc.size")
    return taken.select("doc.doc_id", size, "source_size", "target", (size * F.col("copies")).alias("taken"))
