"""Plain text lines from files, folders and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of every text file under ``path``.

    ``path`` may be a file, a folder or a distributed file system URI; lines
    are kept exactly, with leading, trailing and inner white space.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files landing in ``folder`` as an unbounded stream.

    At most ``max_files_per_trigger`` new files are taken per micro-batch;
    the query's checkpoint remembers which files were read, so each file is
    read exactly once, also across a stop and restart.
    """
    return (spark.readStream.format("text")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(folder))
