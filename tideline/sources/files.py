"""Headerless delimited files as tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: How text fields are told apart: quotes inside are doubled, a quoted empty field is an empty text, an unquoted one
#: is a null. (The null marker is a character that text can't hold, so no text is read as a null.)
DIALECT = {"header": "false", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\u0000"}


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   stream: bool = False) -> DataFrame:
    """Rows of headerless delimited text files under ``path`` with a declared schema.

    Texts come back exactly: outer spaces, separators, quotes and empty texts
    (written as "") are kept, and a field without anything is a null. With
    ``stream`` the folder is read as a stream of newly landing files.
    """
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).option("sep", sep).options(**DIALECT).csv(path)


def register_delimited_table(spark: SparkSession, name: str, path: str, columns: str,
                             sep: str = ",") -> None:
    """Declare a SQL table over delimited files: ``CREATE TABLE name (columns) USING csv``.

    Fields are read as by ``read_delimited``. A table of that name must not
    exist yet. Computed columns (such as an event time from epoch
    milliseconds) belong in a view over this table.
    """
    options = ", ".join(f"{key} '{value}'" for key, value in {"path": path, "sep": sep, **DIALECT}.items())
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING csv OPTIONS ({options})")


def insert_select(spark: SparkSession, source: str, sink: str, condition: str) -> None:
    """Copy the rows of one table that satisfy ``condition`` into another (``INSERT INTO ... SELECT``)."""
    spark.sql(f"INSERT INTO `{sink}` SELECT * FROM `{source}` WHERE {condition}")


def stream_insert_select(spark: SparkSession, source: str, sink: str, condition: str,
                         checkpoint: str):
    """The continuous form: new rows of the source table that satisfy ``condition`` flow to the sink table."""
    query = (spark.readStream.table(source).where(condition).writeStream
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(sink))
    query.awaitTermination()
    return query
