"""Splitting text the way the readings' producers do.

Their splitter cuts at every separator and then drops the empty pieces at
the end: ``"a b "`` gives ``[a, b]``, a string of separators only gives no
piece at all, and the empty string gives one empty piece. Empty pieces
elsewhere (a leading or doubled separator) are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(col: str | Column, sep: str) -> Column:
    """Split ``col`` at every ``sep`` (one character) and drop trailing empty pieces."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = re.escape(sep)
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def split_sql(expr: str, sep: str) -> str:
    """The same split as a Spark SQL expression over ``expr``."""
    pattern = re.escape(sep).replace("\\", "\\\\")
    stripped = f"trim(TRAILING '{sep}' FROM {expr})"
    return (f"CASE WHEN {expr} = '' THEN array('') WHEN {stripped} = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split({stripped}, '{pattern}') END")
