from wharf.plans import shop
from tests.helpers import assert_same, data_dir, odd_dir


def test_customer_mart_matches_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(shop.customer_mart_job(spark, folder), shop.CUSTOMER_MART_SQL, folder)


def test_order_mart_matches_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(shop.order_mart_job(spark, folder), shop.ORDER_MART_SQL, folder)


def test_daily_revenue_matches_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(shop.daily_revenue_job(spark, folder), shop.DAILY_REVENUE_SQL, folder)


def test_staging_views_match_sql(spark):
    folder = data_dir()
    assert_same(shop.stg_customers_job(spark, folder), shop.STG_CUSTOMERS_SQL, folder)
    assert_same(shop.stg_orders_job(spark, folder), shop.STG_ORDERS_SQL, folder)
    assert_same(shop.stg_payments_job(spark, folder), shop.STG_PAYMENTS_SQL, folder)
