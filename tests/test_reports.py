import datetime as dt

import pytest

from tests.helpers import assert_same, data_dir, odd_dir
from wharf.plans import catalog, change_log, reports
from wharf.sinks.warehouse import KeyViolation, Warehouse

JOBS = [
    (reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (reports.order_history_paid, reports.ORDER_HISTORY_PAID_SQL),
    (reports.daily_orders_by_status, reports.DAILY_ORDERS_BY_STATUS_SQL),
    (change_log.rolling_order_changes, change_log.ROLLING_ORDER_CHANGES_SQL),
    (catalog.profile_shop_tables, catalog.PROFILE_SHOP_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_report_matches_sql(spark, job, sql):
    for folder in (data_dir("sf0.001"), odd_dir()):
        assert_same(job(spark, folder), sql, folder)


def test_log_refuses_missing_keys_and_skips_repeated_runs(spark):
    warehouse = Warehouse.in_shared_dir(spark, "log-test")
    at = dt.datetime(2026, 2, 1)
    schema = ("order_id long, updated_at timestamp_ntz, user_id long, order_date date, status string, channel string, "
              "batch_id long, loaded_at timestamp_ntz")
    row = lambda order, updated, run: (order, updated, 1, None, "placed", None, run, at)
    first = [row(1, at, 1), row(1, at, 1), row(2, at - dt.timedelta(days=30), 1), row(3, at - dt.timedelta(days=29), 1)]
    assert change_log.roll(warehouse, 1, spark.createDataFrame(first, schema), at).count() == 2
    for order, updated in ((None, at), (4, None)):
        with pytest.raises(KeyViolation):
            change_log.roll(warehouse, 2, spark.createDataFrame([row(order, updated, 2)], schema), at)
    assert warehouse.read("order_changes").count() == 2
    later = spark.createDataFrame([row(5, at, 2)], schema)
    for _ in range(2):
        log = change_log.roll(warehouse, 2, later, at + dt.timedelta(days=1))
        assert sorted(r.order_id for r in log.collect()) == [1, 5]
