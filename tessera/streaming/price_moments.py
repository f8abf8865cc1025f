"""Running price moments over price-line files as they arrive.

Files of ``(chunk, line_no, line)`` rows land in a folder.  One streaming
query reads each file once.  Every micro-batch writes two outputs under its
batch id: its quarantined lines, and a mergeable ``(n, mean, variance)``
summary of its valid prices.  The running result merges the stored batch
summaries.  The query keeps its progress in a checkpoint folder; a batch that
is replayed after a failure carries the same id and the same files and
overwrites its own outputs, so a stopped query restarted on the same folders
loses nothing and counts nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.moments import merge_moments, moments
from tessera.sources.text_lines import parse_integer_lines, quarantined_lines, valid_integers

PRICE_LINE_SCHEMA = "chunk string, line_no bigint, line string"
SUMMARY_SCHEMA = "n bigint, mean double, variance double"


@dataclass(frozen=True)
class StreamPaths:
    """Folders for one running-moments stream: input, outputs and progress.

    ``result`` holds one summary per micro-batch, ``quarantine`` one folder of
    rejected lines per micro-batch.
    """

    landing: str
    result: str
    quarantine: str
    checkpoint: str


def _write_batch(paths: StreamPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_integer_lines(batch, "line", "price").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (quarantined_lines(parsed).write.mode("overwrite")
                .parquet(f"{paths.quarantine}/batch={batch_id}"))
            (moments(valid_integers(parsed), "price").write.mode("overwrite")
                .parquet(f"{paths.result}/batch={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def start(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int = 1000,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``paths.landing``."""
    reader = (spark.readStream.schema(PRICE_LINE_SCHEMA).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    writer = (reader.parquet(paths.landing).writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_write_batch(paths)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(spark: SparkSession, paths: StreamPaths,
                  max_files_per_trigger: int = 1000) -> None:
    """Process every file that has landed so far, then stop.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in several batches rather than one.
    """
    start(spark, paths, max_files_per_trigger=max_files_per_trigger,
          available_now=True).awaitTermination()


def result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The running count, mean and population variance over every batch so far."""
    try:
        summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(paths.result)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing written yet: no batch has run.
        summaries = spark.createDataFrame([], SUMMARY_SCHEMA)
    return merge_moments(summaries)
