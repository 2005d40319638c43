import pytest

from wharf.plans import quality as Q
from tests.helpers import assert_same, data_dir, odd_dir

CASES = [
    (Q.unique_customer_id, Q.UNIQUE_CUSTOMER_ID_SQL),
    (Q.not_null_payment_amount, Q.NOT_NULL_PAYMENT_AMOUNT_SQL),
    (Q.accepted_order_status, Q.ACCEPTED_ORDER_STATUS_SQL),
    (Q.accepted_payment_method, Q.ACCEPTED_PAYMENT_METHOD_SQL),
    (Q.order_customer_exists, Q.ORDER_CUSTOMER_EXISTS_SQL),
    (Q.payment_order_exists, Q.PAYMENT_ORDER_EXISTS_SQL),
    (Q.feed_primary_key, Q.FEED_PRIMARY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, job, sql):
    for folder in (data_dir(), odd_dir()):
        assert_same(job(spark, folder), sql, folder)


def test_amount_balance_flags_off_list_payments(spark):
    folder = data_dir()
    rows = Q.order_amount_balance(spark, folder).collect()
    assert rows, "off-list and NULL methods must unbalance some orders"
    for r in rows:
        assert r.amount != r.methods_total


def test_shop_build_reports_twenty_tests(spark):
    rows = {r.test_name: r for r in Q.shop_build(spark, data_dir()).collect()}
    assert len(rows) == 20
    assert rows["unique_customers_customer_id"].passed
    assert rows["not_null_stg_payments_payment_id"].passed
    assert not rows["accepted_values_stg_orders_status"].passed
    assert not rows["relationships_orders_customer_id"].passed
    assert not rows["not_null_orders_amount"].passed
    for r in rows.values():
        assert r.passed == (r.failures == 0)


def test_balance_and_build_match_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(Q.order_amount_balance(spark, folder), Q.AMOUNT_BALANCE_SQL, folder)
        assert_same(Q.shop_build(spark, folder), Q.SHOP_BUILD_SQL, folder)
