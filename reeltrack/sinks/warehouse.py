"""A folder of stored tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reeltrack.sinks.bucketed import BucketedTable
from reeltrack.sinks.versioned import PartitionedTable, VersionedTable


class Warehouse:
    """Tables by name: those in ``partitions`` are replaced partition by partition, those in ``keys``
    are kept up to date by key, and the others are published as a whole.

    ``keys`` has the key columns of each table, and ``closed_by`` the column that closes a
    history's versions. Tables named in ``views`` can be read by that name from Spark's catalog.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 partitions: dict[str, list[str]] | None = None, keys: dict[str, list[str]] | None = None,
                 closed_by: dict[str, str] | None = None, buckets: int = 4, views: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.partitions = partitions or {}
        self.keys = keys or {}
        self.closed_by = closed_by or {}
        self.buckets = buckets
        self.views = views or {}
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.root}/{name}", self.schemas[name], view=self.views.get(name))
        return self._tables[name]

    def partitioned(self, name: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", self.schemas[name], self.partitions[name])

    def keyed(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/{name}", self.schemas[name], self.keys[name], self.buckets,
                             self.closed_by.get(name), self.views.get(name))

    def read(self, name: str) -> DataFrame:
        kind = self.partitioned if name in self.partitions else self.keyed if name in self.keys else self.table
        return kind(name).read()

    def register_views(self, names: list[str] | None = None, prefix: str = "", upper_case: bool = False) -> list[str]:
        """Name each table's current version as a temporary view (``prefix + name``),
        so SQL can read it by name; re-registering after a publish repoints the view.
        ``upper_case`` names the columns as tools that fold unquoted names expect them."""
        registered = []
        for name in names or list(self.schemas):
            table = self.read(name)
            if upper_case:
                table = table.toDF(*map(str.upper, table.columns))
            table.createOrReplaceTempView(prefix + name)
            registered.append(prefix + name)
        return registered
