"""Word counts over the free-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import words
from ..plans import ordered
from ..sources import tables, text


def word_count_text(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of a folder of text files (one line per row)."""
    return words.word_count(text.read_lines(spark, folder), "value")


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write the counts as the job's output (Parquet, one row per word)."""
    counts.write.mode("overwrite").parquet(path)


def running_word_count(spark: SparkSession, base_dir: str,
                       chunk_rows: int = ordered.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For each word occurrence, in line order, the count of that word so far."""
    lines = tables.word_lines(spark, base_dir)
    chunking = ordered.plan_chunks(lines, "line_id", chunk_rows)
    return words.running_word_count(lines, chunking)


_PIECES = """
WITH l AS (SELECT line_id, CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM word_lines),
p AS (SELECT line_id, CAST(i - 1 AS INT) AS pos, w[i] AS word FROM l, range(1, len(w) + 1) t(i))
"""

RUNNING_WORD_COUNT_SQL = _PIECES + """
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                          ROWS UNBOUNDED PRECEDING) AS cnt FROM p
"""

#: Final word counts over the word lines, for checking the text-file job.
WORD_COUNTS_SQL = _PIECES + "SELECT word, count(*) AS cnt FROM p GROUP BY word"
