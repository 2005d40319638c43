"""The shop's nightly run: three tables that build on each other, brought forward night by night."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from wharf.plans.history import History, order_spec
from wharf.plans.incremental import ORDER_COLUMNS, IncrementalModel, feed_batches
from wharf.plans.shop import ORDER_MART_SQL, mart_orders, stg_payments
from wharf.sinks.warehouse import Warehouse
from wharf.sources.scan import read_table


def run_night(warehouse: Warehouse, night: int, changes: DataFrame, payments: DataFrame, at: dt.datetime) -> DataFrame:
    """Upsert the night's order changes, rebuild the order mart and record its history; returns the history.

    Each table is replaced in one step after its own checks, so a night that
    fails leaves the tables of the night before.  Run again, it skips the steps
    that were done: the orders table knows its last batch, the history its last
    run.  The mart must hold every order once before its history is touched.
    All three are clustered by order, so a night shuffles only its changes, and
    the payments unless these are clustered alike.
    """
    orders = IncrementalModel(warehouse, "orders", ["order_id"], latest_by=["updated_at"], clustered=True).run(night, changes)
    staged = orders.select("order_id", F.col("user_id").alias("customer_id"), "order_date", "status")
    mart = warehouse.write("order_mart", mart_orders(staged, stg_payments(payments)), key=["order_id"], props={"night": night},
                           cluster_by=["order_id"])
    return History(warehouse, "order_mart_history", order_spec(), clustered=True).run_all([(at, mart)])


def nightly_shop_run(spark: SparkSession, data_dir: str, eve: dt.datetime = dt.datetime(2026, 1, 4, 3)) -> DataFrame:
    """One night per load batch of the order feed, each at the hour of ``eve``; returns the order mart's history."""
    warehouse = Warehouse.in_shared_dir(spark, "nightly")
    payments = read_table(spark, data_dir, "shop_payments").repartition(warehouse.clusters(), "order_id")
    payments = warehouse.write("payments", payments, key=(), cluster_by=["order_id"])  # they are the same every night
    for night, changes in feed_batches(read_table(spark, data_dir, "order_batches", ORDER_COLUMNS)):
        history = run_night(warehouse, night, changes, payments, eve + dt.timedelta(days=night))
    return history


# ---------------------------------------- expected result as SQL (DuckDB)
# Payments are the same every night, so a version starts where a night changes an order's own columns.
NIGHTLY_HISTORY_SQL = f"""with nights as (
    select *, timestamp '2026-01-04 03:00:00' + to_days(cast(batch_id as integer)) as t from (
      select *, row_number() over (partition by order_id, batch_id order by updated_at desc) as rn from order_batches)
    where rn = 1),
  changes as (select *, lag(struct_pack(user_id, order_date, status)) over (partition by order_id order by batch_id) as before
              from nights),
  versions as (select *, lead(t) over (partition by order_id order by batch_id) as ended from changes
               where before is null or before is distinct from struct_pack(user_id, order_date, status)),
  shop_orders as (select distinct order_id as id, null as user_id, null as order_date, null as status from order_batches),
  mart as ({ORDER_MART_SQL})
  select md5(cast(order_id as varchar) || '|' || strftime(t, '%Y-%m-%d %H:%M:%S.%f')) as scd_id, order_id,
    v.user_id as customer_id, v.order_date, v.status, credit_card_amount, coupon_amount, bank_transfer_amount, gift_card_amount,
    amount, t as scd_updated_at, t as valid_from, ended as valid_to
  from versions v join mart using (order_id)"""
