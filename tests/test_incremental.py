import pandas as pd
import pytest
from pyspark.sql import functions as F

from wharf.plans import incremental as I
from wharf.sinks.warehouse import Warehouse
from tests.helpers import assert_same, data_dir, odd_dir, norm_rows

COLS = I.ORDER_COLUMNS


def test_incremental_orders_reaches_latest_by_batch(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(I.incremental_orders(spark, folder).select(*COLS), I.LATEST_BY_BATCH_SQL, folder)


def test_staged_and_restarted_runs_match(spark):
    folder = data_dir()
    assert_same(I.incremental_orders_staged(spark, folder).select(*COLS), I.LATEST_BY_BATCH_SQL, folder)
    feed = spark.read.parquet(f"{folder}/order_batches.parquet")
    root = Warehouse.in_shared_dir(spark, "restarts").root

    def restarted():
        return I.IncrementalModel(Warehouse(spark, root), "orders", ["order_id"], latest_by=["updated_at"])

    def stop(_written):
        raise InterruptedError

    restarted().run_pending(I.feed_batches(feed), max_runs=3)
    stopped = restarted()
    with pytest.raises(InterruptedError):
        stopped.wh.write("orders", stopped.wh.read("orders").limit(1), key=["order_id"], props={"batch_id": 4}, check=stop)
    assert restarted().applied() == I.feed_batch_ids(feed)[2]
    assert_same(restarted().run_pending(I.feed_batches(feed)).select(*COLS), I.LATEST_BY_BATCH_SQL, folder)


def test_full_refresh_matches(spark):
    folder = data_dir()
    assert_same(I.full_refresh_orders(spark, folder).select(*COLS), I.LATEST_BY_BATCH_SQL, folder)


def test_dedupe_latest_state(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(I.dedupe_latest_order_state(spark, folder), I.LATEST_BY_TIME_SQL, folder)


def test_upsert_latest_batch(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(I.upsert_latest_batch(spark, folder), I.UPSERT_LATEST_BATCH_SQL, folder)


def _watermark_brute_force(feed: pd.DataFrame) -> list[tuple]:
    target: dict = {}
    mark = None
    for b in sorted(feed.batch_id.unique()):
        rows = feed[feed.batch_id == b]
        if target and mark is not None:
            rows = rows[rows.updated_at > mark]
        rows = rows.sort_values("updated_at").groupby("order_id").tail(1)
        for r in rows.itertuples(index=False):
            target[r.order_id] = tuple(getattr(r, c) for c in COLS)
        if len(rows):
            newest = rows.updated_at.max()
            mark = newest if mark is None else max(mark, newest)
    return list(target.values())


def test_watermark_runs_match_brute_force(spark):
    folder = data_dir()
    got = I.incremental_orders_watermark(spark, folder).select(*COLS).toPandas()
    feed = pd.read_parquet(f"{folder}/order_batches.parquet")[COLS]
    want = _watermark_brute_force(feed)
    got_rows = [tuple(None if pd.isna(v) else v for v in r) for r in got.itertuples(index=False)]
    want_rows = [tuple(None if pd.isna(v) else v for v in r) for r in want]
    assert len(got_rows) == len(want_rows)
    assert norm_rows([tuple(pd.Timestamp(v).to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r)
                      for r in got_rows]) == norm_rows(
        [tuple(pd.Timestamp(v).to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in want_rows])


def test_replaying_a_batch_changes_nothing(spark):
    folder = data_dir()
    wh = Warehouse.in_shared_dir(spark, "replay")
    model = I.IncrementalModel(wh, "orders", ["order_id"])
    feed = spark.read.parquet(f"{folder}/order_batches.parquet").select(*COLS)
    model.run_pending(I.feed_batches(feed), max_runs=3)
    before = sorted(map(tuple, wh.read("orders").collect()))
    model.run(3, I.latest_order_rows(feed.where(F.col("batch_id") == 3)))
    assert sorted(map(tuple, wh.read("orders").collect())) == before
    assert model.applied() == 3


def test_null_key_batch_is_refused_and_target_stays(spark):
    import pytest
    from wharf.operators.checks import KeyViolation

    wh = Warehouse.in_shared_dir(spark, "nullkey")
    model = I.IncrementalModel(wh, "t", ["id"])
    model.run(1, spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"))
    with pytest.raises(KeyViolation):
        model.run(2, spark.createDataFrame([(None, "x"), (3, "c")], "id bigint, v string"))
    assert sorted(map(tuple, wh.read("t").collect())) == [(1, "a"), (2, "b")]
    assert model.applied() == 1


def test_month_partitioned_runs_match_and_touch_only_their_months(spark):
    folder = data_dir()
    assert_same(I.incremental_orders_by_month(spark, folder).select(*COLS), I.LATEST_BY_BATCH_SQL, folder)
    wh = Warehouse.in_shared_dir(spark, "months")
    model = I.IncrementalModel(wh, "t", ["id"], partition_col="m")
    model.run(1, spark.createDataFrame([(1, "a", "2024-01"), (2, "b", "2024-02")], "id bigint, v string, m string"))
    first = wh.partitions("t")
    model.run(2, spark.createDataFrame([(2, "c", "2024-02"), (3, "d", "2024-03")], "id bigint, v string, m string"))
    second = wh.partitions("t")
    assert second["2024-01"] == first["2024-01"]
    assert second["2024-02"] != first["2024-02"]
    assert sorted(map(tuple, wh.read("t").collect())) == [(1, "a", "2024-01"), (2, "c", "2024-02"), (3, "d", "2024-03")]


def test_merge_on_read_matches_and_appends_only_batches(spark):
    folder = data_dir()
    assert_same(I.incremental_orders_merge_on_read(spark, folder), I.LATEST_BY_BATCH_SQL, folder)
    wh = Warehouse.in_shared_dir(spark, "mor")
    model = I.MergeOnReadModel(wh, "t", ["id"], latest_by=["u"], compact_every=2)
    schema = "id bigint, u bigint, v string"
    model.run(1, spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, 2, "b2")], schema))
    model.run(2, spark.createDataFrame([(2, 0, "late"), (3, 1, "c"), (4, 1, "extra")], schema))
    model.run(3, spark.createDataFrame([(1, 5, "z")], schema))
    model.run(3, spark.createDataFrame([(1, 9, "replayed")], schema))
    assert wh.props("t__base")["props"]["through"] == 2
    assert sorted(map(tuple, model.read().collect())) == [(1, 5, "z"), (2, 0, "late"), (3, 1, "c"), (4, 1, "extra")]
    assert [tuple(r)[0] for r in wh.read_segments("t__deltas", after=2).collect()] == [1]


def test_watermark_runs_match_closed_form_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(I.incremental_orders_watermark(spark, folder).select(*COLS), I.WATERMARK_SQL, folder)
