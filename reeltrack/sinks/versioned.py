"""Versioned tables on plain Parquet: write, audit, then publish in one step.

A table is a folder of immutable versions ``v000001/``, ``v000002/``, ... Publishing a
version writes it in full, refuses an empty batch when asked to, reconciles the rows
read back from the written files with the rows sent (counted while writing, through
an ``Observation``), and only then creates the version's ``_PUBLISHED`` marker. Creating
that one file is the switch: readers take the newest published version, so a failure
at any earlier point leaves the live version untouched, and running readers keep
reading the previous version, which is never removed by a publish.

Tables that are updated by key are in :mod:`reeltrack.sinks.bucketed`.

File-system calls go through Hadoop's ``FileSystem`` so that the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_PUBLISHED"
#: Tells a table's rows from those that only keep a partition in place.
PRESENT = "_present"
#: Files that one write adds to a partition at most.
FILES_PER_PARTITION = 8


class PublishError(RuntimeError):
    """A batch was refused or failed its audit; the live version is unchanged."""


@dataclass(frozen=True)
class PublishResult:
    table: str
    version: int
    rows: int


class HadoopFS:
    """File-system calls on a folder through Hadoop's ``FileSystem`` (local disk, HDFS
    or an object store alike)."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.root = self._path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._path(p, part)
        return p

    def exists(self, p) -> bool:
        return bool(self.fs.exists(p))

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def touch(self, p) -> None:
        out = self.fs.create(p, False)
        out.close()

    def delete(self, p) -> None:
        self.fs.delete(p, True)

    def move(self, source, target) -> None:
        """Give a folder another name, which must be free."""
        if self.fs.exists(target) or not self.fs.rename(source, target):
            raise PublishError(f"{target} exists: another run has changed the table")

    def write_text(self, name: str, text: str) -> None:
        """Create a small file. It gets its name when it is whole."""
        part = self.path(f"_{name}")
        out = self.fs.create(part, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not self.fs.rename(part, self.path(name)):
            raise PublishError(f"{self.path(name)} exists: another run has changed the table")

    def read_text(self, name: str) -> str:
        stream = self.fs.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Names of the entries directly in the folder (files and folders)."""
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root)]


def inline(spark: SparkSession, name: str, kind: str, values: list) -> DataFrame:
    """A column of a few values that the plan holds itself, so no task has to fetch them."""
    listed = F.array(*[F.lit(v).cast(kind) for v in values]).cast(f"array<{kind}>")
    return spark.range(0, 1, 1, 1).select(F.explode(listed).alias(name))


def show_as_view(spark: SparkSession, view: str, folder: str, schema: T.StructType, where: str = "true") -> None:
    """Let ``view`` (``database.name``) in Spark's catalog show the Parquet files in ``folder``. Every
    session that shares the catalog can then read them by that name."""
    columns = ", ".join(f"`{c}`" for c in schema.names)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{view.split('.')[0]}`")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{folder}` WHERE {where}")


def conform(table: str, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape a batch like its table: reject unknown columns, then order, cast and
    null-fill by name (``DataFrame.to`` alone would drop unknown columns silently)."""
    known = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in known]
    if unknown:
        raise PublishError(f"{table}: unknown columns {unknown}")
    return df.to(schema)


class VersionedTable:
    """A named table stored as published Parquet versions under ``path``. ``view`` names a view
    of the current version in Spark's catalog."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None, view: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])
        self.view = view
        self._fs = HadoopFS(spark, self.path)
        #: Published versions found so far. They never alter.
        self._known: set[int] = set()

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def versions(self) -> list[int]:
        """Published versions, oldest first."""
        for name in self._fs.names():
            if name.startswith("v") and name[1:].isdigit() and int(name[1:]) not in self._known:
                if self._fs.exists(self._fs.path(name, MARKER)):
                    self._known.add(int(name[1:]))
        return sorted(self._known)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _dir(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The newest published version (or ``version``); empty with the table's
        schema before the first publish."""
        version = self.current_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._dir(version))

    def conform(self, df: DataFrame) -> DataFrame:
        return conform(self.name, df, self.schema)

    def next_version(self) -> int:
        """The first version number not used by any folder, published or not."""
        used = [int(c[1:]) for c in self._fs.children() if c.startswith("v") and c[1:].isdigit()]
        return max(used, default=0) + 1

    def write_version(self, df: DataFrame, version: int) -> int:
        """Write ``df`` (conformed) as unpublished ``version``; returns the rows sent,
        counted while writing. Several versions may be written concurrently."""
        batch = self.conform(df)
        obs = Observation(f"publish_{self.name}_{version}")
        writer = batch.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._dir(version))
        return int(obs.get["rows"])

    def write_versions(self, df: DataFrame, by: str, values: list) -> list[tuple[int, int, int]]:
        """Write an unpublished version for each of ``values`` of column ``by``, in one job over ``df``.
        Returns each version's number, the rows sent, counted while writing, and the rows read back."""
        if not values:
            return []
        first, number = self.next_version(), "_version"
        versions = range(first, first + len(values))
        listed = F.array(*[F.lit(v).cast(self.schema[by].dataType) for v in values])
        batch = self.conform(df).withColumn(number, F.array_position(listed, F.col(by)) + F.lit(first - 1))
        obs = Observation(f"publish_{self.name}_{first}")
        counts = [F.count_if(F.col(number) == v).alias(f"v{v}") for v in versions]
        # Written next to the versions, so that a run that stops here leaves none of them half there.
        shared = f"_{uuid.uuid4().hex[:12]}"
        batch.where(F.col(number) >= first).hint("rebalance", number).observe(obs, *counts).write.partitionBy(number).parquet(f"{self.path}/{shared}")
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(number, T.LongType())])).parquet(f"{self.path}/{shared}")
        back = {r[number]: r["count"] for r in written.groupBy(number).count().collect()}
        for v in back:
            self._fs.move(self._fs.path(shared, f"{number}={v}"), self._fs.path(f"v{v:06d}"))
        self._fs.delete(self._fs.path(shared))
        return [(v, int(obs.get[f"v{v}"]), back.get(v, 0)) for v in versions]

    def count_written(self, version: int) -> int:
        """Rows read back from a written version's files."""
        return self.spark.read.schema(self.schema).parquet(self._dir(version)).count()

    def commit(self, version: int, sent: int, allow_empty: bool = False,
               reconcile: bool = True, read_back: int | None = None) -> PublishResult:
        """Audit a written version and publish it: refuse an empty batch, reconcile the
        rows read back with the rows sent, then create the marker (the one-step
        switch). On refusal the unpublished folder, made by this run, is removed.
        ``read_back`` passes a count already taken with :meth:`count_written`."""
        if sent == 0 and not allow_empty:
            self._fs.delete(self._fs.path(f"v{version:06d}"))
            raise PublishError(f"{self.name}: refusing to publish an empty batch")
        if reconcile:
            if read_back is None:
                read_back = self.count_written(version)
            if read_back != sent:
                raise PublishError(f"{self.name}: wrote {sent} rows but read back {read_back}")
        self._fs.touch(self._fs.path(f"v{version:06d}", MARKER))
        if self.view:
            show_as_view(self.spark, self.view, self._dir(version), self.schema)
        return PublishResult(self.name, version, sent)

    def publish(self, df: DataFrame, allow_empty: bool = False,
                reconcile: bool = True) -> PublishResult:
        """Write ``df`` as the next version and publish it after the audit.

        ``reconcile=False`` skips reading the written files back, for derived tables
        that can be rebuilt from their inputs."""
        version = self.next_version()
        sent = self.write_version(df, version)
        return self.commit(version, sent, allow_empty=allow_empty, reconcile=reconcile)


class PartitionedTable:
    """A table of independent partitions (one per load) replaced partition by partition.

    Writing a DataFrame replaces the partitions it holds rows for, and those named in
    ``replaced`` or ``removed`` (dynamic partition overwrite); other partitions are untouched.
    Suited to per-load batches that a late landing revises one load at a time. A named partition
    holds a row that readers never see, which a column of its own tells apart.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._fs = HadoopFS(spark, self.path)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        """Whether anything was written so far. A write that stopped halfway doesn't count."""
        return any("=" in name for name in self._fs.names())

    def overwrite_partitions(self, df: DataFrame, replaced: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Write ``df``. Partitions in ``replaced`` exist afterwards even without rows; those in
        ``removed`` only if ``df`` or ``replaced`` has them."""
        rows = conform(self.name, df, self.schema).withColumn(PRESENT, F.lit(True))
        for named, present in ((replaced, F.lit(False)), (removed, F.lit(None).cast("boolean"))):
            if named is not None:
                rows = rows.unionByName(named.select(*self.partition_by).distinct().withColumn(PRESENT, present), allowMissingColumns=True)
        (rows.repartition(*self.partition_by, F.pmod(F.xxhash64(*self.schema.names), F.lit(FILES_PER_PARTITION)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.path))

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PRESENT, T.BooleanType())])
        if not self._fs.exists(self._fs.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._stored().where(PRESENT).select(*self.schema.names)

    def partitions(self) -> DataFrame:
        """The partitions there are, those without rows included."""
        return self._stored().where(F.col(PRESENT).isNotNull()).select(*self.partition_by).distinct()
