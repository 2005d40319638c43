"""The table store: versions, failed writes, views, drops, segments."""

import pytest

from wharf.operators.checks import KeyViolation
from wharf.sinks.warehouse import Warehouse


def test_failed_write_leaves_previous_version_readable(spark):
    wh = Warehouse.in_shared_dir(spark, "wh-test")
    wh.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), key=["id"])
    with pytest.raises(KeyViolation):
        wh.write("t", spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, v string"), key=["id"])
    assert sorted(map(tuple, wh.read("t").collect())) == [(1, "a"), (2, "b")]
    assert wh.abandoned_temporaries("t") == []
    assert len(wh.versions("t")) == 1


def test_view_and_table_replace_each_other(spark):
    wh = Warehouse.in_shared_dir(spark, "wh-test")
    wh.write("x", spark.createDataFrame([(1,)], "id bigint"), key=["id"])
    source = {"n": 2}
    wh.publish_view("x", lambda: spark.range(source["n"]).withColumnRenamed("id", "id"))
    assert wh.kind("x") == "view" and wh.read("x").count() == 2
    source["n"] = 5
    assert wh.read("x").count() == 5
    wh.write("x", spark.createDataFrame([(7,)], "id bigint"), key=["id"])
    assert wh.kind("x") == "table" and [r.id for r in wh.read("x").collect()] == [7]


def test_drop_and_empty_tables(spark):
    wh = Warehouse.in_shared_dir(spark, "wh-test")
    wh.write("e", spark.createDataFrame([], "id bigint, v string"), key=["id"])
    assert wh.read("e").count() == 0 and wh.read("e").columns == ["id", "v"]
    wh.drop("e")
    assert not wh.exists("e")
    with pytest.raises(LookupError):
        wh.read("e")


def test_other_process_keeps_versions_it_did_not_write(spark):
    root = Warehouse.in_shared_dir(spark, "wh-test").root
    first = Warehouse(spark, root)
    first.write("t", spark.createDataFrame([(1,)], "id bigint"), key=["id"])
    second = Warehouse(spark, root)
    second.write("t", spark.createDataFrame([(2,)], "id bigint"), key=["id"])
    assert second.versions("t") == [1, 2]
    assert [r.id for r in second.read("t").collect()] == [2]
    assert [r.id for r in second.read("t", version=1).collect()] == [1]


def test_segments_are_written_once_and_widen(spark):
    wh = Warehouse.in_shared_dir(spark, "wh-test")
    assert wh.append_segment("s", 1, spark.createDataFrame([(1,)], "id bigint"))
    assert not wh.append_segment("s", 1, spark.createDataFrame([(9,)], "id bigint"))
    assert wh.append_segment("s", 2, spark.createDataFrame([(2, "x")], "id bigint, extra string"))
    rows = sorted(map(tuple, wh.read_segments("s").collect()))
    assert rows == [(1, None), (2, "x")]
    assert [tuple(r) for r in wh.read_segments("s", upto=1).collect()] == [(1,)]


def test_published_view_is_queryable_from_sql(spark):
    wh = Warehouse.in_shared_dir(spark, "wh-test")
    wh.publish_view("small_numbers", lambda: spark.range(3).withColumnRenamed("id", "n"))
    assert [r.n for r in spark.sql("select n from small_numbers order by n").collect()] == [0, 1, 2]


def test_leftover_staging_table_is_replaced_not_reused(spark):
    from wharf.plans.incremental import IncrementalModel

    wh = Warehouse.in_shared_dir(spark, "wh-test")
    model = IncrementalModel(wh, "t", ["id"], staging="table")
    model.run(1, spark.createDataFrame([(1, "a")], "id bigint, v string"))
    # A stopped run left a staging table behind with rows of its own.
    wh.write("t__staging", spark.createDataFrame([(9, "stale")], "id bigint, v string"), key=())
    model.run(2, spark.createDataFrame([(2, "b")], "id bigint, v string"))
    assert sorted(map(tuple, wh.read("t").collect())) == [(1, "a"), (2, "b")]
    assert not wh.exists("t__staging")
