"""Tables kept up to date by key: plain Parquet, partitioned by a hash of the key.

A change rewrites only the partitions of the buckets that its keys fall into, through Spark's
dynamic partition overwrite. Each table has two copies. A change goes to the idle one, together
with the partitions that the change before it wrote to the other. A small file then names that
copy as the live one, with the loads that it has taken in. So readers of the live copy see a
whole table until the change after the next, storage doesn't grow with the number of changes,
and a run that stops halfway leaves nothing to undo.

A history keeps its open versions apart from the closed ones, which lie by the time they were
closed. Applying a load reads the open versions alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reeltrack.sinks.versioned import PRESENT, HadoopFS, conform, inline, show_as_view

PART = "_part"
#: The part of a bucket that holds current rows: all of them, or a history's open versions.
NOW = "now"


@dataclass(frozen=True)
class Live:
    """Which copy readers take, the parts that its last change wrote, and the loads it has taken
    in, each with the digest of its landings."""

    number: int = 0
    copy: int = 1
    parts: list[str] = field(default_factory=list)
    loads: dict[datetime, str] = field(default_factory=dict)


class BucketedTable:
    """A table kept by ``key`` in ``buckets`` partitions, one row for each, or a history, which has
    more: ``closed_by`` then names the column that is null in open versions. ``view`` names a view
    of the live copy in Spark's catalog."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], buckets: int = 4,
                 closed_by: str | None = None, view: str | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.buckets, self.closed_by, self.view = list(key), buckets, closed_by, view
        self._log = HadoopFS(spark, f"{self.path}/live")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def bucket(self) -> Column:
        """The bucket of a row, from its key."""
        return F.pmod(F.hash(*self.key), F.lit(self.buckets))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that some keys fall into: a number per bucket at most."""
        return sorted(r[0] for r in keys.select(self.bucket()).distinct().collect())

    def live(self) -> Live:
        names = [n for n in self._log.names() if n[0].isdigit()]
        if not names:
            return Live()
        said = json.loads(self._log.read_text(max(names)))
        loads = {datetime.fromisoformat(at): digest for at, digest in said["loads"].items()}
        return Live(int(max(names).split(".")[0]), said["copy"], said["parts"], loads)

    def _copy(self, copy: int) -> str:
        return f"{self.path}/copy{copy}"

    def _parts(self, copy: int) -> list[str]:
        return [n.split("=", 1)[1] for n in HadoopFS(self.spark, self._copy(copy)).names() if n.startswith(f"{PART}=")]

    def _stored(self, copy: int) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PRESENT, T.BooleanType()), T.StructField(PART, T.StringType())])
        return self.spark.read.schema(schema).parquet(self._copy(copy))

    def read(self, buckets: Iterable[int] | None = None, open_only: bool = False) -> DataFrame:
        """The live rows, or those of some buckets, or a history's open versions. Spark reads no
        other partitions."""
        live = self.live()
        if not live.number:
            return self.spark.createDataFrame([], self.schema)
        rows = self._stored(live.copy).where(PRESENT)
        if buckets is not None:
            rows = rows.where(F.substring_index(PART, ".", 1).isin([str(b) for b in buckets]))
        if open_only:
            rows = rows.where(F.col(PART).endswith(f".{NOW}"))
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, buckets: Iterable[int] | None = None, closing: datetime | None = None,
                loads: dict[datetime, str] | None = None) -> None:
        """Make ``rows`` all that ``buckets`` (by default all) hold.

        With ``closing``, a history's versions that were closed at other times stay as they are,
        and ``rows`` holds open versions and those closed at that time. ``loads`` are noted as
        taken in, in the same step.
        """
        live = self.live()
        idle = 1 - live.copy
        chosen = {str(b) for b in (range(self.buckets) if buckets is None else buckets)}
        kept_apart = closing and (NOW, f"{closing:%Y%m%d%H%M%S%f}".rstrip("0"))
        touched = lambda part: part.split(".")[0] in chosen and (closing is None or part.split(".")[1] in kept_apart)
        # Parts that the change empties, and all parts of a new table, get a row that readers never see.
        emptied = [p for p in self._parts(live.copy) if touched(p)] if live.number else [f"{b}.{NOW}" for b in range(self.buckets)]
        digits = lambda c: F.rtrim(F.regexp_replace(F.col(c).cast("string"), "[^0-9]", ""), F.lit("0"))
        within = F.lit(NOW) if self.closed_by is None else F.coalesce(digits(self.closed_by), F.lit(NOW))
        new = (conform(self.name, rows, self.schema).withColumn(PRESENT, F.lit(True))
               .withColumn(PART, F.concat_ws(".", self.bucket().cast("string"), within)))
        new = new.unionByName(inline(self.spark, PART, "string", emptied).withColumn(PRESENT, F.lit(False)), allowMissingColumns=True)
        if carried := [p for p in live.parts if not touched(p)]:
            new = new.unionByName(self._stored(live.copy).where(F.col(PART).isin(carried)))
        (new.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self._copy(idle)))
        noted = live.loads | (loads or {})
        written = [p for p in self._parts(idle) if touched(p)] if live.number else self._parts(idle)
        self._log.write_text(f"{live.number + 1:08d}.json", json.dumps(
            {"copy": idle, "parts": written, "loads": {at.isoformat(): digest for at, digest in sorted(noted.items())}}))
        if self.view:
            show_as_view(self.spark, self.view, self._copy(idle), self.schema, where=PRESENT)
