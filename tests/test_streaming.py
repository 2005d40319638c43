"""Streaming sinks: exactly once across restarts, including a replayed micro-batch."""

import datetime as dt

from wharf.session import run_folder
from wharf.sinks import fs
from wharf.sinks.warehouse import Warehouse
from wharf.streaming import feeds

SCHEMA = "batch_id bigint, order_id bigint, updated_at timestamp_ntz, status string"


def _land(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def test_upsert_stream_survives_restart_and_replay(spark):
    root = run_folder(spark, "stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    like = spark.createDataFrame([], SCHEMA)
    t = dt.datetime(2024, 1, 1)
    _land(spark, landing, 0, [(1, 1, t, "placed"), (1, 2, t, "placed"), (1, 1, t + dt.timedelta(hours=1), "shipped")])
    _land(spark, landing, 1, [(2, 2, t, "returned"), (2, 3, t, "placed")])

    def run():
        wh = Warehouse(spark, f"{root}/tables")
        stream = feeds.file_stream(spark, f"{landing}/*/*.parquet", like, files_per_batch=1)
        return feeds.upsert_micro_batches(stream, wh, "orders", ["order_id"], ["batch_id", "updated_at"], checkpoint)

    first = sorted((r.order_id, r.status) for r in run().collect())
    assert first == [(1, "shipped"), (2, "returned"), (3, "placed")]
    segments = Warehouse(spark, f"{root}/tables").segments("orders__deltas")

    # Forget that the last micro-batch was committed: the restarted query replays it.
    commits = sorted(n for n in fs.list_names(spark, f"{checkpoint}/commits") if not n.startswith("."))
    fs.delete(spark, f"{checkpoint}/commits/{commits[-1]}")
    again = sorted((r.order_id, r.status) for r in run().collect())
    assert again == first
    assert Warehouse(spark, f"{root}/tables").segments("orders__deltas") == segments

    _land(spark, landing, 2, [(3, 3, t, "completed")])
    final = sorted((r.order_id, r.status) for r in run().collect())
    assert final == [(1, "shipped"), (2, "returned"), (3, "completed")]


def test_quarantine_stream_writes_each_row_once(spark):
    root = run_folder(spark, "stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    schema = "batch_id bigint, loaded_at timestamp_ntz, order_id bigint, user_id bigint, status string, updated_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, 1, 10, "placed", t), (1, t, 2, None, "placed", t), (1, t, 3, 99, "placed", t), (1, t, 4, 10, " placed", t),
            (1, t, 4, 10, " placed", t)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/arrival-000")
    customers = spark.createDataFrame([(10,), (10,)], "id bigint")
    like = spark.createDataFrame([], schema)

    def run():
        stream = feeds.file_stream(spark, f"{landing}/*/*.parquet", like)
        return feeds.quarantine_micro_batches(stream, customers, Warehouse(spark, f"{root}/tables"), checkpoint)

    got = sorted((r.order_id, r.reason) for r in run().collect())
    assert got == [(1, None), (2, "null_user"), (3, "unknown_user"), (4, "bad_status"), (4, "bad_status")]
    commits = sorted(n for n in fs.list_names(spark, f"{checkpoint}/commits") if not n.startswith("."))
    fs.delete(spark, f"{checkpoint}/commits/{commits[-1]}")
    assert sorted((r.order_id, r.reason) for r in run().collect()) == got


CHANGES = "batch_id bigint, order_id bigint, user_id bigint, order_date date, status string, updated_at timestamp_ntz"
PAYMENTS = "id bigint, order_id bigint, payment_method string, amount bigint"


def test_order_mart_takes_payments_before_their_order_and_none_twice(spark):
    root = run_folder(spark, "stream-test")
    t, day = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)

    def arrive(i, changes, payments):
        spark.createDataFrame(changes, CHANGES).coalesce(1).write.parquet(f"{root}/orders/arrival-{i}")
        spark.createDataFrame(payments, PAYMENTS).coalesce(1).write.parquet(f"{root}/payments/arrival-{i}")

    def run():
        streams = [feeds.file_stream(spark, f"{root}/{name}/*/*.parquet", spark.createDataFrame([], schema), 1)
                   for name, schema in (("orders", CHANGES), ("payments", PAYMENTS))]
        mart = feeds.order_mart_micro_batches(*streams, Warehouse(spark, f"{root}/tables"), f"{root}/checkpoint", compact_every=2)
        amounts = ("coupon_amount", "gift_card_amount", "amount")
        return {r.order_id: (r.status, *(None if r[c] is None else float(r[c]) for c in amounts)) for r in mart.collect()}

    arrive(0, [(1, 1, 7, day, "placed", t)], [(1, 2, "coupon", 500), (2, 1, "coupon", 100), (3, None, "coupon", 1), (4, 9, "coupon", 1)])
    assert run() == {1: ("placed", 1.0, 0.0, 1.0)}
    arrive(1, [(2, 2, 7, day, "placed", t), (2, 3, 7, day, "placed", t)], [(5, 1, "gift_card", 250), (6, 2, "paypal", None)])
    final = {1: ("placed", 1.0, 2.5, 3.5), 2: ("placed", 5.0, 0.0, 5.0), 3: ("placed", None, None, None)}
    assert run() == final
    # Forget that the last micro-batch was committed, and lose the mart's part of it: all tables end up the same.
    last = sorted(n for n in fs.list_names(spark, f"{root}/checkpoint/commits") if not n.startswith("."))[-1]
    fs.delete(spark, f"{root}/checkpoint/commits/{last}")
    assert run() == final


def test_a_new_checkpoint_goes_on_in_an_existing_table(spark):
    root = run_folder(spark, "stream-test")
    t = dt.datetime(2024, 1, 1)
    for i, rows in enumerate([[(1, 1, t, "placed")], [(2, 1, t, "shipped"), (2, 2, t, "placed")]]):
        _land(spark, f"{root}/landing-{i}", 0, rows)
        stream = feeds.file_stream(spark, f"{root}/landing-{i}/*/*.parquet", spark.createDataFrame([], SCHEMA))
        table = feeds.upsert_micro_batches(stream, Warehouse(spark, f"{root}/tables"), "orders", ["order_id"],
                                           ["batch_id", "updated_at"], f"{root}/checkpoint-{i}")
    assert {(r.order_id, r.status) for r in table.collect()} == {(1, "shipped"), (2, "placed")}
