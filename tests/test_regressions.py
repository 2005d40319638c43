"""Inputs that once lost rows or stopped a job; all texts and tables are made up for the tests."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from wharf.functions.dates import current_timestamp_utc
from wharf.operators.checks import KeyViolation
from wharf.operators.scd2 import SnapshotSpec
from wharf.operators.upsert import merge_with_schema_change
from wharf.plans.history import History
from wharf.plans.incremental import IncrementalModel, full_refresh
from wharf.plans.seeds import typed_seed
from wharf.sinks.warehouse import Warehouse
from wharf.sources.csv_seed import convert, parse_fields


def parsed(spark, body):
    fields = parse_fields(spark.createDataFrame([(1, "f", body)], "file_id long, file_name string, body string"))
    out = {}
    for r in fields.collect():
        out.setdefault(r.record_no, {})[r.column_no] = r.value
    return [[v for _, v in sorted(out[k].items())] for k in sorted(out)]


@pytest.mark.parametrize("body", [
    "a,b\n1,2", "a,b\r\n1,\"x\"\"y\"", "a\n\"" + '""' * 20_000 + "\"\n", ",".join(["1"] * 8_000) + "\n",
    "a,b\n\"two\nlines\",\n"], ids=["no final break", "no final break, quoted", "quotes", "columns", "line break"])
def test_csv_shapes(spark, body):
    assert parsed(spark, body) == [[v or None for v in row] for row in csv.reader(io.StringIO(body, newline=""))]


def test_stray_quote_fails(spark):
    with pytest.raises(Exception, match="malformed"):
        parsed(spark, 'a,b\n1,5" pipe\n2,3\n')


def test_integer_beyond_64_bits_fails(spark):
    with pytest.raises(Exception, match="beyond 64 bits"):
        spark.range(1).select(convert(F.lit("9" * 25), "bigint")).collect()


@pytest.mark.parametrize("kind,values", [
    ("boolean", [True, False, None]), ("string", ["", "x", None]), ("decimal(5,2)", ["1.50", "2.00", None]),
    ("timestamp_ntz", ["2025-01-01 00:00:00", "2025-01-02 10:30:00", None])])
def test_partitions_are_replaced_by_value(spark, kind, values):
    rows = spark.createDataFrame([(i, v if kind != "boolean" else str(v).lower() if v is not None else None)
                                  for i, v in enumerate(values)], "id long, p string").withColumn("p", F.col("p").cast(kind))
    wh = Warehouse.in_shared_dir(spark, "partitions")
    wh.write_partitions("t", rows, "p", key=["id"])
    for r in rows.collect():
        assert r.id in [x.id for x in wh.read("t", partitions=[r.p]).collect()]
    first = rows.where("id = 0").first().p
    wh.write_partitions("t", rows.where("id = 1"), "p", replace=[first], key=["id"])
    assert 0 not in [r.id for r in wh.read("t").collect()]


def image(spark, *rows):
    return spark.createDataFrame([(i, s, u) for i, s, u in rows], "order_id long, status string, updated_at timestamp_ntz")


def test_run_stopped_between_commits_leaves_history_right(spark, monkeypatch):
    t = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    wh = Warehouse.in_shared_dir(spark, "stopped")
    history = History(wh, "h", SnapshotSpec(key=("order_id",)))
    history.run(image(spark, (1, "a", t[0]), (2, "a", t[0])), t[0])
    with monkeypatch.context() as stopped:
        stopped.setattr(wh, "commit_folder", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            history.run(image(spark, (1, "b", t[1]), (2, "a", t[0])), t[1])
    history.run(image(spark, (1, "a", t[0]), (2, "c", t[2])), t[2])
    found = sorted((r.order_id, r.status, r.valid_to) for r in history.read().collect() if r.order_id == 2 or r.valid_to is None)
    assert [(i, s) for i, s, _ in found] == [(1, "a"), (2, "a"), (2, "c")]
    assert history.read().count() == 3


def test_missing_source_time_keeps_the_open_version(spark):
    t = [dt.datetime(2025, 1, d) for d in (1, 2)]
    history = History(Warehouse.in_shared_dir(spark, "null-time"), "h",
                      SnapshotSpec(key=("order_id",), strategy="timestamp", updated_at="updated_at"))
    history.run(image(spark, (1, "a", t[0])), t[0])
    history.run(image(spark, (1, "b", None)), t[1])
    assert [(r.order_id, r.status) for r in history.read().collect()] == [(1, "a")]


def test_full_refresh_records_the_newest_change(spark):
    feed = spark.createDataFrame([(1, 5, 7, dt.date(2025, 1, 1), "placed", dt.datetime(2025, 1, 3), "web", dt.datetime(2025, 1, 4))],
                                 "batch_id long, order_id long, user_id long, order_date date, status string, "
                                 "updated_at timestamp_ntz, channel string, loaded_at timestamp_ntz")
    wh = Warehouse.in_shared_dir(spark, "refresh")
    full_refresh(wh, "orders", feed)
    assert wh.props("orders")["props"]["high_water"] == "2025-01-03T00:00:00"


def test_current_time_is_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        now = spark.range(1).select(current_timestamp_utc().cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(dt.datetime.fromisoformat(now) - dt.datetime.now(dt.UTC).replace(tzinfo=None)) < dt.timedelta(minutes=5)


def test_sql_reads_the_table_that_replaced_a_view(spark):
    wh = Warehouse.in_shared_dir(spark, "views")
    wh.publish_view("replaced_view", lambda: spark.range(3))
    wh.write("replaced_view", spark.range(5), key=["id"])
    assert spark.sql("select * from replaced_view").count() == 5


def test_upsert_refuses_values_that_change_type(spark):
    target = spark.createDataFrame([(1, 10)], "id bigint, n int")
    whole = spark.createDataFrame([(1, 3.0), (2, None)], "id int, n double")
    assert sorted(map(tuple, merge_with_schema_change(target, whole, ["id"]).collect())) == [(1, 3), (2, None)]
    with pytest.raises(Exception, match="does not fit int unchanged"):
        merge_with_schema_change(target, spark.createDataFrame([(1, 3.7)], "id bigint, n double"), ["id"]).collect()


def test_partitioned_writes_group_rows_first(spark):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "id % 10 as part")
    store = Warehouse.in_shared_dir(spark, "grouped")
    for stored in (store.write("whole", rows, key=["id"], partition_by=["part"]),
                   store.write_partitions("scoped", rows, "part", key=["id"])):
        assert stored.count() == 4000 and len(stored.inputFiles()) == 10


def test_a_text_that_does_not_fit_its_declared_type_stops_the_load(spark):
    from pyspark.errors import PySparkException

    for text in ("12.5", "x7"):
        with pytest.raises(PySparkException, match="not a bigint"):
            spark.createDataFrame([(text,)], "v string").select(convert(F.col("v"), "bigint")).collect()


def test_a_column_without_values_in_one_file_keeps_its_type(spark):
    files = spark.createDataFrame([(1, "a_1.csv", "id,n\n1,5\n"), (2, "a_2.csv", "id,n\n2,\n")], "file_id bigint, file_name string, body string")
    assert typed_seed(files)[1] == [("id", "bigint"), ("n", "bigint")]


def test_a_table_without_a_key_is_refused(spark):
    with pytest.raises(ValueError, match="key"):
        Warehouse.in_shared_dir(spark).write("numbers", spark.range(2))


def test_a_key_that_moves_to_another_partition_is_refused(spark):
    model = IncrementalModel(Warehouse.in_shared_dir(spark), "t", ["id"], partition_col="month")
    model.run(1, spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id bigint, month string"))
    with pytest.raises(KeyViolation):
        model.run(2, spark.createDataFrame([(1, "2024-02")], "id bigint, month string"))
