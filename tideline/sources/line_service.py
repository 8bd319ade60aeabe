"""A parallel source of reading lines, pulled from services through a client that is passed in.

Each endpoint is read by its own task on an executor, so many are pulled at
once. A table read takes the lines that are there when it starts; a stream
keeps, in its checkpoint, how many lines of each endpoint it has taken, so a
restart neither loses nor repeats one. The source only moves raw lines;
parsing them into typed readings is the Spark expression in ``sources.lines``.
A running read is cancelled like any Spark job (job tags and
``spark.interruptTag``), which ends the tasks and closes their clients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from .lines import parse_reading_lines

RAW_SCHEMA = "endpoint STRING, line_no BIGINT, line STRING"


class LineClient(Protocol):
    """A connection to one endpoint, whose lines are numbered from 0 and never change."""

    def count(self) -> int:
        """How many lines the endpoint has now."""

    def lines(self, start: int, end: int) -> Iterator[str]:
        """Lines ``start`` to ``end``, the end not included."""

    def close(self) -> None:
        """End the connection."""


class TextFileLines:
    """A client for endpoints that are text files on storage that all machines see."""

    def __init__(self, path: str):
        self.file = open(path.removeprefix("file:"), encoding="utf-8", newline="\n")

    def count(self) -> int:
        self.file.seek(0)
        return sum(line.endswith("\n") for line in self.file)

    def lines(self, start: int, end: int) -> Iterator[str]:
        self.file.seek(0)
        return (line.removesuffix("\n") for line in islice(self.file, start, end))

    def close(self) -> None:
        self.file.close()


class LineSpan(InputPartition):
    """The lines of one endpoint that one task reads."""

    def __init__(self, endpoint: str, start: int, end: int):
        super().__init__(endpoint)
        self.endpoint, self.start, self.end = endpoint, start, end


def line_source(endpoints: list[str], connect: Callable[[str], LineClient]) -> type[DataSource]:
    """A Spark data source named ``line_service`` over ``endpoints``; ``connect`` opens a client for one of them.

    ``connect`` runs on the driver to count lines and in tasks to read them.
    """
    def counts() -> dict[str, int]:
        found = {}
        for endpoint in endpoints:
            with closing(connect(endpoint)) as client:
                found[endpoint] = client.count()
        return found

    def pull(span: LineSpan) -> Iterator[tuple]:
        with closing(connect(span.endpoint)) as client:
            for number, line in enumerate(client.lines(span.start, span.end), span.start):
                yield span.endpoint, number, line

    class Table(DataSourceReader):
        def partitions(self):
            return [LineSpan(endpoint, 0, count) for endpoint, count in counts().items()]

        def read(self, partition):
            return pull(partition)

    class Stream(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return dict.fromkeys(endpoints, 0)

        def latestOffset(self) -> dict:
            return counts()

        def partitions(self, start: dict, end: dict):
            return [LineSpan(endpoint, start.get(endpoint, 0), count) for endpoint, count in end.items()
                    if count > start.get(endpoint, 0)]

        def read(self, partition):
            return pull(partition)

    class LineSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "line_service"

        def schema(self) -> str:
            return RAW_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Table()

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Stream()

    return LineSource


def pull_readings(spark: SparkSession, endpoints: list[str], connect: Callable[[str], LineClient],
                  stream: bool = False) -> DataFrame:
    """Typed readings pulled from the endpoints in parallel, with a ``valid`` flag per line."""
    spark.dataSource.register(line_source(endpoints, connect))
    raw = (spark.readStream if stream else spark.read).format("line_service").load()
    return parse_reading_lines(raw).select("endpoint", "line_no", "valid", "sensor_id", "ts", "vc")
