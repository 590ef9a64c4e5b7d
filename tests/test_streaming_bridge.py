"""Bridge revision when a micro-batch touches two loads with an untouched load between
them. Rows are made up for the test."""

from datetime import datetime

from reeltrack.plans import schemas
from reeltrack.plans.marts import bridge_from_credit_rows
from reeltrack.session import new_state_dir
from reeltrack.sinks.versioned import PartitionedTable
from reeltrack.streaming.credits_bridge import bridge_table, update_bridge

T0, T1, T2 = datetime(2026, 1, 5), datetime(2026, 1, 12), datetime(2026, 1, 19)


def credit(cid, movie, ts, pos=0):
    return (cid, movie, 7, "CAST", "hero", None, None, 0, ts, 0, pos)


def test_id_dropped_from_newer_touched_load_falls_back_to_untouched_load(spark):
    state = new_state_dir(spark, "test-bridge")
    silver = PartitionedTable(spark, f"{state}/credit_rows", schemas.CREDIT_ROWS, ["loaded_at"])
    before = spark.createDataFrame([credit("x", 1, T0), credit("x", 2, T1), credit("x", 3, T2),
                                    credit("y", 4, T2)], schemas.CREDIT_ROWS)
    silver.overwrite_partitions(before)
    bridge = bridge_table(spark, f"{state}/bridge")
    bridge.replace(bridge_from_credit_rows(before))

    revised = spark.createDataFrame([credit("x", 1, T0), credit("y", 5, T2), credit("z", 6, T2)], schemas.CREDIT_ROWS)
    silver.overwrite_partitions(revised)
    update_bridge(spark, bridge, silver.path, [T0, T2])

    got = {r.credit_id: (r.movie_id, r.loaded_at) for r in bridge.read().collect()}
    assert got == {"x": (2, T1), "y": (5, T2), "z": (6, T2)}


def test_an_update_reads_the_bridge_and_the_credit_rows_once_each(spark, monkeypatch):
    state = new_state_dir(spark, "test-bridge")
    silver = PartitionedTable(spark, f"{state}/credit_rows", schemas.CREDIT_ROWS, ["loaded_at"])
    before = spark.createDataFrame([credit("kept", 1, T0), credit("newer", 2, T2), credit("moved", 3, T1)], schemas.CREDIT_ROWS)
    silver.overwrite_partitions(before)
    bridge = bridge_table(spark, f"{state}/bridge")
    bridge.replace(bridge_from_credit_rows(before))

    silver.overwrite_partitions(spark.createDataFrame(
        [credit("newer", 9, T1), credit("moved", 4, T1), credit("moved", 5, T1, pos=1), credit(None, 6, T1)], schemas.CREDIT_ROWS))
    written, replace = [], type(bridge).replace
    monkeypatch.setattr(type(bridge), "replace", lambda self, rows, *args: (written.append(rows), replace(self, rows, *args)))
    update_bridge(spark, bridge, silver.path, [T1])

    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    got = {r.credit_id: (r.movie_id, r.loaded_at) for r in bridge.read().collect()}
    assert got == {"kept": (1, T0), "newer": (2, T2), "moved": (5, T1)}
