"""Landing streams and the bronze layer they feed."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.sources.landings import SCHEMAS

# Tag of the landed table a streamed row came from.
KIND = "_landing"


def landing_stream(spark: SparkSession, folder: str, name: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """A file stream over a landing folder of Parquet files, with the landing's schema,
    taking ``max_files_per_trigger`` newly arrived files per micro-batch."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder)
            .withColumn(KIND, F.lit(name)))


def merged_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several landings; columns a landing lacks are null."""
    out = None
    for df in streams.values():
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def in_parallel(tasks: list[Callable[[], object]]) -> list:
    """Run independent Spark actions as concurrent jobs and wait for all of them."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def land_epoch(batch: DataFrame, bronze_root: str, epoch_id: int, names: list[str]) -> None:
    """Write a micro-batch's rows of each landing to ``{bronze_root}/{name}/epoch={id}``,
    partitioned by ``load_ts`` so that recomputing a load reads only its own files. A
    replayed epoch overwrites its own folder, so landing is idempotent."""
    def land(name: str):
        cols = [f.name for f in SCHEMAS[name].fields]
        rows = batch.filter(F.col(KIND) == name).select(*cols)
        return lambda: (rows.write.mode("overwrite").partitionBy("load_ts")
                        .parquet(f"{bronze_root}/{name}/epoch={epoch_id}"))

    in_parallel([land(n) for n in names])


def read_bronze(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """Every landed row of one landing, copies and replays included (the per-load
    plans remove copies by their identity columns). A filter on ``load_ts`` prunes
    partitions."""
    schema = SCHEMAS[name]
    path = f"{bronze_root}/{name}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        *[f.name for f in schema.fields])


def touched_loads(batch: DataFrame) -> list:
    """Distinct ``load_ts`` in a micro-batch: a handful of values per batch."""
    return sorted(r[0] for r in batch.select("load_ts").distinct().collect() if r[0] is not None)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, query_name: str | None = None):
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint; with
    ``available_now`` the query processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
