"""JSON record reading and named views over stored tables. Rows are
made up for the test."""

import json

from reeltrack.plans.schemas import ddl
from reeltrack.session import new_state_dir
from reeltrack.sinks.warehouse import Warehouse
from reeltrack.sources.landings import read_records_json


def test_json_records_with_explicit_schema(spark, tmp_path):
    path = tmp_path / "records.json"
    path.write_text("\n".join(json.dumps(r) for r in [{"id": 1, "title": "a", "extra": 1}, {"id": 2}]))
    df = read_records_json(spark, str(path), ddl("id bigint, title string"))
    assert sorted(map(tuple, df.collect())) == [(1, "a"), (2, None)]


def test_views_follow_the_current_version(spark):
    schema = ddl("k bigint")
    wh = Warehouse(spark, new_state_dir(spark, "test-views"), {"t": schema})
    wh.table("t").publish(spark.createDataFrame([(1,)], schema))
    wh.register_views(prefix="views_test_")
    assert spark.sql("SELECT k FROM views_test_t").collect()[0].k == 1
    wh.table("t").publish(spark.createDataFrame([(2,)], schema))
    wh.register_views(prefix="views_test_")
    assert spark.sql("SELECT k FROM views_test_t").collect()[0].k == 2
    wh.register_views(prefix="views_test_", upper_case=True)
    assert spark.table("views_test_t").columns == ["K"]
