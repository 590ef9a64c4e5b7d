"""Versioned publishing: refusals and audit failures leave the live version alone."""

import re
from datetime import datetime

import pytest

from reeltrack.operators.scd2 import scd2_apply
from reeltrack.operators.upsert import upsert
from reeltrack.plans.schemas import ddl
from reeltrack.session import new_state_dir
from reeltrack.sinks.bucketed import BucketedTable
from reeltrack.sinks.versioned import PartitionedTable, PublishError, VersionedTable

SCHEMA = ddl("k bigint, v string")


@pytest.fixture
def table(spark):
    return VersionedTable(spark, new_state_dir(spark, "test-sink") + "/t", SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_publish_and_previous_version_stays_readable(spark, table):
    first = table.publish(spark.createDataFrame([(1, "a")], SCHEMA))
    second = table.publish(spark.createDataFrame([(2, "b")], SCHEMA))
    assert (first.version, second.version) == (1, 2)
    assert rows(table.read()) == [(2, "b")]
    assert rows(table.read(first.version)) == [(1, "a")]


def test_one_pass_writes_a_version_for_each_value(spark, table):
    table.publish(spark.createDataFrame([(7, "old")], SCHEMA))
    batches = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (4, "not asked for")], SCHEMA)
    written = table.write_versions(batches, "k", [3, 2, 1])
    assert written == [(2, 2, 2), (3, 0, 0), (4, 1, 1)]
    assert rows(table.read()) == [(7, "old")]
    table.commit(2, 2, read_back=2)
    assert rows(table.read()) == [(3, "b"), (3, "c")]
    with pytest.raises(PublishError):
        table.commit(3, 0, read_back=0)
    table.commit(4, 1, read_back=1)
    assert rows(table.read()) == [(1, "a")]
    assert table.versions() == [1, 2, 4] and table.next_version() == 5


def test_empty_batch_is_refused(spark, table):
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(PublishError):
        table.publish(spark.createDataFrame([], SCHEMA))
    assert rows(table.read()) == [(1, "a")]


def test_count_mismatch_keeps_live_version(spark, table, monkeypatch):
    table.publish(spark.createDataFrame([(1, "a")], SCHEMA))
    monkeypatch.setattr(table, "count_written", lambda version: 999)
    with pytest.raises(PublishError):
        table.publish(spark.createDataFrame([(2, "b")], SCHEMA))
    assert rows(table.read()) == [(1, "a")]


def test_unknown_columns_are_rejected(spark, table):
    with pytest.raises(PublishError):
        table.publish(spark.createDataFrame([(1, "a", 3)], "k bigint, v string, extra int"))
    assert table.current_version() is None


def test_missing_columns_are_null_filled(spark, table):
    table.publish(spark.createDataFrame([(1,)], "k bigint"))
    assert rows(table.read()) == [(1, None)]


def test_read_before_first_publish_is_empty(table):
    assert table.read().count() == 0
    assert table.read().schema == SCHEMA


def test_a_change_rewrites_only_its_buckets(spark):
    table = BucketedTable(spark, new_state_dir(spark, "test-sink") + "/t", SCHEMA, ["k"], buckets=4)
    want = {k: "old" for k in range(40)}
    table.replace(spark.createDataFrame(list(want.items()), SCHEMA))
    for i, keys in enumerate(([1, 99], [5], [], [7, 8, 1])):
        changes = spark.createDataFrame([(k, f"new {i}") for k in keys], SCHEMA)
        buckets, before = table.buckets_of(changes), table.read()
        table.replace(upsert(table.read(buckets), changes, ["k"]), buckets, loads={datetime(2026, 1, 1 + i): "d"})
        assert rows(before) == sorted(want.items())  # a reader of the copy before isn't disturbed
        want |= {k: f"new {i}" for k in keys}
        assert rows(table.read()) == sorted(want.items())
        assert {p.split(".")[0] for p in table.live().parts} == {str(b) for b in buckets}
    assert len(table.live().loads) == 4
    table.replace(spark.createDataFrame([], SCHEMA), [0])  # an emptied bucket stays empty in both copies
    table.replace(spark.createDataFrame([], SCHEMA), [1])
    assert table.read([0, 1]).count() == 0 and table.read().count() == table.read([2, 3]).count() > 0


def test_a_large_bucket_is_written_by_several_tasks(spark):
    table = BucketedTable(spark, new_state_dir(spark, "test-sink") + "/t", SCHEMA, ["k"], buckets=1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        table.replace(spark.range(0, 100_000, 1, 8).selectExpr("id AS k", "sha2(string(id), 256) AS v"))
    finally:
        spark.conf.set(size, before)
    assert len(table.read().inputFiles()) > 2
    assert table.read().distinct().count() == 100_000


def test_a_load_reads_only_open_versions(spark):
    schema = ddl("k bigint, v double, at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
    table = BucketedTable(spark, new_state_dir(spark, "test-sink") + "/h", schema, ["k"], buckets=2, closed_by="valid_to")
    for day, v in ((1, 1.0), (2, 2.0), (3, 2.0), (4, 5.0)):
        batch = spark.createDataFrame([(1, v, datetime(2026, 1, day)), (day + 10, v, datetime(2026, 1, day))], "k long, v double, at timestamp_ntz")
        open_versions = table.read(open_only=True)
        if day > 1:
            assert "EndsWith(_part" in re.search(r"PartitionFilters: \[(.*?)\]", open_versions._jdf.queryExecution().toString()).group(1)
        table.replace(scd2_apply(open_versions, batch, "k", "at", ["v"]), closing=datetime(2026, 1, day))
    versions = [(r.v, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.read().where("k = 1").collect()]
    assert sorted(versions) == [(1.0, 1, 2), (2.0, 2, 4), (5.0, 4, None)]
    assert table.read().count() == 7


def test_partitions_without_rows_and_rows_of_nulls_are_told_apart(spark):
    table = PartitionedTable(spark, new_state_dir(spark, "test-sink") + "/p", ddl("k bigint, v string, day int"), ["day"])
    days = lambda *n: spark.createDataFrame([(i,) for i in n], "day int")
    table.overwrite_partitions(spark.createDataFrame([(None, None, 1), (4, "d", 4)], table.schema), days(1, 2), days(3))
    assert sorted(table.read().collect(), key=repr) == [(4, "d", 4), (None, None, 1)]
    assert sorted(r.day for r in table.partitions().collect()) == [1, 2, 4]
