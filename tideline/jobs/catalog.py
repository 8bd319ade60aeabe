"""Readings stored as a persistent table of the session catalog and read by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import files, tables

DATABASE = "monitoring"
TABLE = "water_readings"


def save_to_catalog(df: DataFrame, database: str, table: str, location: str | None = None) -> None:
    """Create the database if needed and store ``df`` as its persistent table (Parquet).

    With ``location`` the table's files live there (an external table on
    shared storage). A table of that name must not exist yet.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(f"`{database}`.`{table}`")


def read_from_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by name from a new session that selects its database."""
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)
    return session.table(table)


def catalog_table_query(spark: SparkSession, base_dir: str, database: str = DATABASE,
                        table: str | None = None) -> DataFrame:
    """Store the readings as a table of the catalog's ``database`` and read them back by name.

    Without a name, the table is a new one, ``water_readings_`` and a random
    suffix, so a run never touches a table that others made. Its files go to
    a new folder under the session's checkpoint root (shared storage on a
    cluster).
    """
    table = table or f"{TABLE}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, "catalog-water-readings")
    save_to_catalog(tables.water_readings(spark, base_dir), database, table, location)
    return read_from_catalog(spark, database, table)


CATALOG_TABLE_QUERY_SQL = "SELECT * FROM water_readings"


def csv_sensor_count(spark: SparkSession, folder: str, result: str | None = None) -> DataFrame:
    """Count the lines of each sensor in a folder of headerless CSV files (id, ts, vc), all in SQL.

    The folder is declared as a table with a schema, and an insert fills the
    table ``result`` (id, cnt), which must not exist yet; without a name it
    is a new one with a random suffix. Its files go to a new folder under the
    session's checkpoint root. The declaration of the folder is dropped again.
    """
    run = uuid.uuid4().hex[:12]
    source, result = f"csv_readings_{run}", result or f"sensor_count_{run}"
    files.register_delimited_table(spark, source, folder, "id STRING, ts BIGINT, vc INT")
    spark.sql(f"CREATE TABLE `{result}` (id STRING, cnt BIGINT) USING parquet LOCATION '{scratch_path(spark, 'sensor-count')}'")
    spark.sql(f"INSERT INTO `{result}` SELECT id, count(*) FROM `{source}` GROUP BY id")
    spark.sql(f"DROP TABLE `{source}`")
    return spark.table(result)
