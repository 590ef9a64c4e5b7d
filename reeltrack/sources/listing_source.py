"""The ranked listing as a source that ``spark.read`` can load, page range by page range.

``spark.dataSource.register(listing_source(transport_factory))`` makes the format ``ranked_listing``
known. Each partition reads a range of pages one after another through a transport of its own, so
a lost executor costs the range that it was reading.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reeltrack.sources.fetch import LISTING_PAGE_SCHEMA

FORMAT = "ranked_listing"


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


class PageReader(DataSourceReader):
    def __init__(self, transport_factory: Callable[[], object], first: int, last: int, pages: int, attempts: int, wait: float):
        self.transport_factory, self.first, self.last = transport_factory, first, last
        self.pages, self.attempts, self.wait = pages, attempts, wait

    def partitions(self) -> list[PageRange]:
        return [PageRange(a, min(a + self.pages - 1, self.last)) for a in range(self.first, self.last + 1, self.pages)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        if partition is None:  # an empty range of pages
            return
        transport = self.transport_factory()
        for page in range(partition.first, partition.last + 1):
            for attempt in range(1, self.attempts + 1):
                status, body = transport.get(f"movie/popular?page={page}")
                if status == 200:
                    break
                time.sleep(self.wait * attempt)
            else:
                raise RuntimeError(f"page {page} of the listing failed {self.attempts} times, last with status {status}")
            yield page, attempt, body


def listing_source(transport_factory: Callable[[], object]) -> type[DataSource]:
    """A data source whose partitions get their pages from ``transport_factory().get(path)``, which
    returns a status and a body. Options: ``first`` and ``last`` page (inclusive),
    ``pagesPerPartition`` (10), ``attempts`` for each page (5) and ``waitSeconds`` between them (1)."""

    class RankedListing(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return "page bigint, attempt int, body string"

        def reader(self, schema) -> PageReader:
            option = lambda name, default, kind=int: kind(self.options.get(name, default))
            return PageReader(transport_factory, option("first", 1), option("last", 1), option("pagesPerPartition", 10),
                              option("attempts", 5), option("waitSeconds", 1, float))

    return RankedListing


def read_listing(spark: SparkSession, first: int, last: int, **options) -> DataFrame:
    """The records of pages ``first`` to ``last`` with their page and position, through the registered
    source."""
    pages = spark.read.format(FORMAT).options(first=first, last=last, **options).load()
    return (pages.select("page", F.posexplode(F.from_json("body", LISTING_PAGE_SCHEMA)["results"]).alias("position", "record"))
            .select("page", "position", "record.*"))
