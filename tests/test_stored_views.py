"""Views stored in the catalog over tables that are replaced."""

from wharf.plans import incremental
from wharf.sinks.warehouse import Warehouse
from wharf.session import run_folder
from tests.helpers import assert_same, odd_dir


def test_view_follows_its_table_in_every_session(spark):
    root = run_folder(spark, "views")
    wh = Warehouse(spark, root, database="followed")
    wh.write("numbers", spark.range(3), key=["id"])
    view = wh.store_view("total", f"select count(*) as n from {wh.catalog_name('numbers')}")
    early = spark.newSession()
    assert early.table(view).first().n == 3
    wh.write("numbers", spark.range(10), key=["id"])
    assert spark.table(view).first().n == 10 and spark.newSession().table(view).first().n == 10
    wh.write("numbers", spark.range(4).selectExpr("id", "'x' as more"), key=["id"])
    assert spark.newSession().table(view).first().n == 4
    Warehouse(spark, root, database="followed").write("numbers", spark.range(7), key=["id"])
    assert spark.newSession().table(view).first().n == 7


def test_daily_report_after_a_full_refresh(spark):
    assert_same(incremental.daily_orders_view(spark, odd_dir()), incremental.DAILY_ORDERS_SQL, odd_dir())
