import datetime as dt

import pytest

from wharf.plans import feed as FD
from tests.helpers import assert_same, data_dir, odd_dir


@pytest.mark.parametrize("job,sql", [
    (FD.quarantine_order_changes, FD.QUARANTINE_SQL),
    (FD.union_all_order_sources, FD.UNION_ALL_SQL),
    (FD.customers_without_orders, FD.EXCEPT_SQL),
    (FD.feed_customers, FD.INTERSECT_SQL),
    (FD.table_diff_orders, FD.TABLE_DIFF_SQL),
], ids=["quarantine", "union_all", "except", "intersect", "table_diff"])
def test_feed_jobs_match_sql(spark, job, sql):
    for folder in (data_dir(), odd_dir()):
        assert_same(job(spark, folder), sql, folder)


def _payments(spark, folder):
    return spark.read.parquet(f"{folder}/shop_payments.parquet")


def test_retention_drops_and_keeps_whole_partitions(spark):
    from wharf.sinks.retention import expire_partitions
    from wharf.sinks.warehouse import Warehouse

    wh = Warehouse.in_shared_dir(spark, "ttl")
    rows = [(1, dt.datetime(2025, 1, 5), "2025-01"), (2, dt.datetime(2025, 5, 20), "2025-05"),
            (3, dt.datetime(2025, 6, 20), "2025-06"), (4, None, "none"), (5, dt.datetime(2025, 7, 2), "2025-07")]
    wh.write_partitions("p", spark.createDataFrame(rows, "id bigint, t timestamp_ntz, m string"), "m", key=["id"])
    before = wh.partitions("p")
    expire_partitions(wh, "p", "t", dt.timedelta(days=30), dt.datetime(2025, 7, 1), "m")
    after = wh.partitions("p")
    assert "2025-01" not in after and "2025-05" not in after
    assert after["2025-06"] == before["2025-06"] and after["2025-07"] == before["2025-07"]
    assert sorted(r.id for r in wh.read("p").collect()) == [3, 4, 5]
    expire_partitions(wh, "p", "t", dt.timedelta(days=30), dt.datetime(2025, 7, 1), "m")
    assert sorted(r.id for r in wh.read("p").collect()) == [3, 4, 5]


def test_rows_of_one_buyer_are_validated_by_several_tasks(spark):
    rows = spark.createDataFrame([(i, 7, "placed") for i in range(200)], "order_id long, user_id long, status string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        checked = FD.validate(rows.coalesce(1), spark.createDataFrame([(7,), (7,), (None,)], "id long"))
        parts = checked.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(parts) == 200 and max(parts) < 200
    assert checked.where("reason is null").count() == 200
