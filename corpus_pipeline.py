"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what is left of the documents;
the last returns the packed pieces.  The result of each stage is written as
Parquet and read again before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.language import language_dictionaries, predict_languages
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.mixing import mix_documents
from tessera.llm.packing import TOKENIZER_FILE, pack_documents
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.texts import stored
from tessera.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language compression cannot tell."""
    found = predict_languages(docs, language_dictionaries(docs))
    return found.where("NOT rejected").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that equal or nearly equal an earlier line."""
    return drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources meet their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
