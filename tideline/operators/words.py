"""Word counts over lines of text: final counts, and running counts in line order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_dropping_trailing
from ..plans import ordered


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of each line cut at single spaces: ``(*keep, pos, word)``.

    Only U+0020 separates; tabs belong to words. Trailing empty pieces are
    dropped, other empty pieces (a leading or doubled space) count as the
    empty word, and an empty line gives one empty word.
    """
    return (lines.select(*keep, F.posexplode(split_dropping_trailing(line_col, " ")))
            .select(*keep, F.col("pos").cast("int").alias("pos"), F.col("col").alias("word")))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Final count per exact word; partial counts per task keep hot words cheap."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(lines: DataFrame, chunking: ordered.Chunking, id_col: str = "line_id",
                       line_col: str = "line") -> DataFrame:
    """For each word occurrence in line order, the count of that word so far.

    A chunked running count keyed by word, ordered by (line, position), so a
    word that makes up a third of the text is still counted by many tasks.
    """
    occ = words(lines, line_col, keep=(id_col,))
    out = ordered.running(occ, ["word"], [id_col, "pos"], chunking,
                          [ordered.Running("cnt", "count", F.lit(1))])
    return out.select(id_col, "pos", "word", "cnt")
