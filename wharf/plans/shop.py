"""The shop's models: staging views, the customer and order marts, daily revenue.

Raw inputs are the shop's customer export, current orders and payments.
Money arrives as integer cents; sums run on cents (fast long arithmetic in
whole-stage code) and are turned into exact ``decimal(22,2)`` dollars once,
at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wharf.sinks.warehouse import Warehouse
from wharf.sources.scan import read_table

ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]
DOLLARS = "decimal(22,2)"


def dollars(cents: Column | str) -> Column:
    """Exact cents-to-dollars conversion as decimal(22,2); NULL stays NULL."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(22,0)") / 100).cast(DOLLARS)


def cents(dollar_amount: Column | str) -> Column:
    c = F.col(dollar_amount) if isinstance(dollar_amount, str) else dollar_amount
    return (c * 100).cast("bigint")


# ------------------------------------------------------------------ staging
def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id.

    Repeated export rows are exact copies, so a distinct over the kept
    columns gives one row per id; it runs as a hash aggregate with a
    map-side partial step.
    """
    return customers.select(F.col("id").alias("customer_id"), "first_name", "last_name").distinct()


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders renamed to the warehouse vocabulary; every row kept as written."""
    return orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
                         "order_date", "status")


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments with the amount converted from cents to dollars."""
    return payments.select(F.col("id").alias("payment_id"), "order_id", "payment_method",
                           dollars("amount").alias("amount"))


# -------------------------------------------------------------------- marts
def order_payment_totals(payments: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """Per order id: cents paid with each listed method (0 when unused) and in total.

    ``payments`` has ``order_id``, ``payment_method`` and ``amount`` in dollars.
    NULL amounts are skipped; a sum over NULL amounts only is NULL.
    """
    c = cents("amount")
    aggs = [F.sum(F.when(F.col("payment_method") == m, c).otherwise(F.lit(0))).alias(f"{m}_cents")
            for m in methods]
    return payments.groupBy("order_id").agg(*aggs, F.sum(c).alias("amount_cents"))


def mart_orders(stg_orders_df: DataFrame, stg_payments_df: DataFrame) -> DataFrame:
    """Per order: amount paid with each of the four methods and in total, in dollars.

    Orders without payments have NULL in all five amounts; an order with
    payments has 0 for a method it did not use.  Payments on unknown orders
    appear nowhere.
    """
    return orders_with_totals(stg_orders_df, order_payment_totals(stg_payments_df))


def orders_with_totals(stg_orders_df: DataFrame, totals: DataFrame) -> DataFrame:
    """The order mart from staged orders and what ``order_payment_totals`` gives for them."""
    return stg_orders_df.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status",
        *[dollars(f"{m}_cents").alias(f"{m}_amount") for m in PAYMENT_METHODS],
        dollars("amount_cents").alias("amount"),
    )


def mart_customers(stg_customers_df: DataFrame, stg_orders_df: DataFrame,
                   stg_payments_df: DataFrame) -> DataFrame:
    """Per customer: first and latest order date, number of orders, lifetime value in dollars.

    Payments are first summed per order (one row per order crosses the next
    shuffle), then orders with their payment totals are aggregated per
    customer; the partial aggregate keeps a very large customer cheap.
    """
    per_order = stg_payments_df.groupBy("order_id").agg(F.sum(cents("amount")).alias("paid_cents"))
    orders = stg_orders_df.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    per_customer = (
        orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"),
             F.max("order_date").alias("most_recent_order"),
             F.count(F.lit(1)).alias("number_of_orders"),
             F.sum("paid_cents").alias("ltv_cents"))
    )
    return stg_customers_df.join(per_customer, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "first_order", "most_recent_order",
        "number_of_orders", dollars("ltv_cents").alias("customer_lifetime_value"),
    )


def daily_revenue(payments: DataFrame) -> DataFrame:
    """Per payment day: count and dollar sums per method, for other methods, and in total.

    ``payments`` is the raw payments table (amounts in cents).  A sum with
    rows but only NULL amounts is NULL; a sum with no rows is 0.
    """
    amount = F.col("amount")
    method = F.col("payment_method")

    def sum_where(cond: Column, name: str) -> Column:
        # Sum over the matching rows only: 0 with no such row, NULL when all their amounts are NULL.
        return F.when(F.count_if(cond) == 0, F.lit(0)).otherwise(F.sum(F.when(cond, amount))).alias(name)

    aggs = [sum_where(method == m, f"{m}_cents") for m in PAYMENT_METHODS]
    other = sum_where(F.coalesce(~method.isin(PAYMENT_METHODS), F.lit(True)), "other_cents")
    daily = (payments.groupBy(F.to_date("created_at").alias("payment_date"))
             .agg(F.count(F.lit(1)).alias("n_payments"), *aggs, other, F.sum(amount).alias("amount_cents")))
    return daily.select(
        "payment_date", "n_payments",
        *[dollars(f"{m}_cents").alias(f"{m}_amount") for m in PAYMENT_METHODS],
        dollars("other_cents").alias("other_amount"),
        dollars("amount_cents").alias("amount"),
    )


# -------------------------------------------------------------------- jobs
def _raw(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "shop_customers"), read_table(spark, data_dir, "shop_orders"),
            read_table(spark, data_dir, "shop_payments"))


def customer_mart_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the customer mart and store it as a table keyed by customer_id."""
    wh = warehouse or Warehouse.in_shared_dir(spark, "shop")
    customers, orders, payments = _raw(spark, data_dir)
    mart = mart_customers(stg_customers(customers), stg_orders(orders), stg_payments(payments))
    return wh.write("customers", mart, key=["customer_id"])


def order_mart_job(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the order mart and store it as a table keyed by order_id."""
    wh = warehouse or Warehouse.in_shared_dir(spark, "shop")
    _, orders, payments = _raw(spark, data_dir)
    return wh.write("orders", mart_orders(stg_orders(orders), stg_payments(payments)), key=["order_id"])


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment revenue by method, from every payment row."""
    return daily_revenue(read_table(spark, data_dir, "shop_payments",
                                    ["payment_method", "amount", "created_at"]))


def _publish_staging(spark: SparkSession, data_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    views = {
        "stg_customers": lambda: stg_customers(read_table(spark, data_dir, "shop_customers")),
        "stg_orders": lambda: stg_orders(read_table(spark, data_dir, "shop_orders")),
        "stg_payments": lambda: stg_payments(read_table(spark, data_dir, "shop_payments")),
    }
    return {name: wh.publish_view(name, build) for name, build in views.items()}


def stg_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer staging view and read through it."""
    wh = Warehouse.in_shared_dir(spark, "shop")
    return _publish_staging(spark, data_dir, wh)["stg_customers"]


def stg_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order staging view and read through it."""
    wh = Warehouse.in_shared_dir(spark, "shop")
    return _publish_staging(spark, data_dir, wh)["stg_orders"]


def stg_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment staging view and read through it."""
    wh = Warehouse.in_shared_dir(spark, "shop")
    return _publish_staging(spark, data_dir, wh)["stg_payments"]


def payments_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment staging query as a stored view and read through it.

    Publishing replaces any table or view of the same name; nothing is
    stored, so reads always see the current source.
    """
    wh = Warehouse.in_shared_dir(spark, "views")
    return wh.publish_view("stg_payments", lambda: stg_payments(read_table(spark, data_dir, "shop_payments")))


# ---------------------------------------- expected results as SQL (DuckDB)
# Each statement states what a job returns, over the raw tables as views.
CUSTOMER_MART_SQL = """
with customers as (select distinct id, first_name, last_name from shop_customers),
order_paid as (
  select o.id as order_id, o.user_id, o.order_date, sum(p.amount) as paid
  from shop_orders o left join shop_payments p on p.order_id = o.id
  group by o.id, o.user_id, o.order_date)
select c.id as customer_id, c.first_name, c.last_name,
       min(op.order_date) as first_order, max(op.order_date) as most_recent_order,
       case when count(op.order_id) = 0 then null else count(op.order_id) end as number_of_orders,
       cast(sum(op.paid) / 100 as decimal(22,2)) as customer_lifetime_value
from customers c left join order_paid op on op.user_id = c.id
group by c.id, c.first_name, c.last_name
"""

ORDER_MART_SQL = """
with paid as (
  select order_id,
    sum(case when payment_method = 'credit_card' then amount else 0 end) as cc,
    sum(case when payment_method = 'coupon' then amount else 0 end) as cp,
    sum(case when payment_method = 'bank_transfer' then amount else 0 end) as bt,
    sum(case when payment_method = 'gift_card' then amount else 0 end) as gc,
    sum(amount) as total
  from shop_payments group by order_id)
select o.id as order_id, o.user_id as customer_id, o.order_date, o.status,
  cast(p.cc / 100 as decimal(22,2)) as credit_card_amount, cast(p.cp / 100 as decimal(22,2)) as coupon_amount,
  cast(p.bt / 100 as decimal(22,2)) as bank_transfer_amount, cast(p.gc / 100 as decimal(22,2)) as gift_card_amount,
  cast(p.total / 100 as decimal(22,2)) as amount
from shop_orders o left join paid p on p.order_id = o.id
"""

DAILY_REVENUE_SQL = """
select cast(created_at as date) as payment_date, count(*) as n_payments,
  cast(case when count(*) filter (where payment_method = 'credit_card') = 0 then 0 else sum(amount) filter (where payment_method = 'credit_card') end / 100 as decimal(22,2)) as credit_card_amount,
  cast(case when count(*) filter (where payment_method = 'coupon') = 0 then 0 else sum(amount) filter (where payment_method = 'coupon') end / 100 as decimal(22,2)) as coupon_amount,
  cast(case when count(*) filter (where payment_method = 'bank_transfer') = 0 then 0 else sum(amount) filter (where payment_method = 'bank_transfer') end / 100 as decimal(22,2)) as bank_transfer_amount,
  cast(case when count(*) filter (where payment_method = 'gift_card') = 0 then 0 else sum(amount) filter (where payment_method = 'gift_card') end / 100 as decimal(22,2)) as gift_card_amount,
  cast(case when count(*) filter (where payment_method is null or payment_method not in ('credit_card','coupon','bank_transfer','gift_card')) = 0 then 0
       else sum(amount) filter (where payment_method is null or payment_method not in ('credit_card','coupon','bank_transfer','gift_card')) end / 100 as decimal(22,2)) as other_amount,
  cast(sum(amount) / 100 as decimal(22,2)) as amount
from shop_payments group by 1
"""

STG_CUSTOMERS_SQL = "select distinct id as customer_id, first_name, last_name from shop_customers"
STG_ORDERS_SQL = "select id as order_id, user_id as customer_id, order_date, status from shop_orders"
STG_PAYMENTS_SQL = """
select id as payment_id, order_id, payment_method, cast(amount / 100 as decimal(22,2)) as amount from shop_payments
"""

PAYMENT_TOTALS_SQL = """select order_id, count(*) as n_payments, cast(sum(amount) / 100 as decimal(22,2)) as amount
  from shop_payments where order_id is not null group by order_id"""
