"""Tables stored in clusters by key: run after run, no stored row is shuffled."""

import datetime as dt

import pytest

from wharf.operators.checks import KeyViolation
from wharf.plans import incremental
from wharf.plans.nightly import run_night
from wharf.sinks.warehouse import Warehouse

ORDERS = ("order_id long, user_id long, order_date date, status string, updated_at timestamp_ntz, channel string, "
          "batch_id long")
DAY, T = dt.date(2026, 1, 1), dt.datetime(2026, 1, 5, 3)


def changes(spark, batch, rows):
    return spark.createDataFrame([(i, user, DAY, status, T + dt.timedelta(hours=batch), "web", batch)
                                  for i, user, status in rows], ORDERS)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_no_shuffle(df, capsys):
    capsys.readouterr()
    df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_clustered_table_keeps_rows_and_checks_keys(spark, no_broadcast, capsys):
    wh = Warehouse.in_shared_dir(spark, "clustered")
    rows = [(1, "a"), (2, None), (3, "c")]
    stored = wh.write("t", spark.createDataFrame(rows, "id long, `odd name` string"), key=["id"], cluster_by=["id"])
    assert sorted(map(tuple, stored.collect())) == rows
    assert_no_shuffle(stored.join(wh.read("t").select("id"), "id"), capsys)
    with pytest.raises(KeyViolation):
        wh.write("t", spark.createDataFrame([(1, "a"), (1, "b")], "id long, `odd name` string"), key=["id"], cluster_by=["id"])
    assert wh.read("t").count() == 3
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("wharf_")]


def test_nights_shuffle_no_stored_table(spark, no_broadcast, capsys):
    wh = Warehouse.in_shared_dir(spark, "nights")
    payments = spark.createDataFrame([(1, 1, "coupon", 250)], "id long, order_id long, payment_method string, amount long")
    run_night(wh, 1, changes(spark, 1, [(1, 7, "placed"), (2, 7, "placed")]), payments, T)
    history = run_night(wh, 2, changes(spark, 2, [(2, 8, "placed"), (3, 9, "placed")]), payments, T + dt.timedelta(days=1))
    found = sorted((r.order_id, r.customer_id, r.valid_to is None) for r in history.collect())
    assert found == [(1, 7, True), (2, 7, False), (2, 8, True), (3, 9, True)]
    assert all(len(r.scd_id) == 32 for r in history.collect())
    tables = [wh.read(t).select("order_id") for t in ("orders", "order_mart", "order_mart_history__open")]
    assert_no_shuffle(tables[0].join(tables[1], "order_id").join(tables[2], "order_id"), capsys)


def test_customer_summary_keeps_orders_clustered(spark, no_broadcast, capsys, tmp_path, monkeypatch):
    wh = Warehouse.in_shared_dir(spark, "summary")
    monkeypatch.setattr(Warehouse, "in_shared_dir", lambda *_: wh)
    both = changes(spark, 1, [(1, 7, "placed"), (2, 7, "placed")]).union(changes(spark, 2, [(2, 8, "returned")]))
    both.write.parquet(str(tmp_path / "order_batches.parquet"))
    summary = incremental.incremental_customer_summary(spark, str(tmp_path))
    assert sorted((r.customer_id, r.number_of_orders, r.returned_orders, r.changed_in) for r in summary.collect()) == [
        (7, 1, 0, 2), (8, 1, 1, 2)]
    assert_no_shuffle(wh.read("orders").groupBy("order_id").count(), capsys)
