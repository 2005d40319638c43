"""Data tests over the shop's raw tables and models, and the shop build that runs them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wharf.operators import checks
from wharf.plans import shop
from wharf.sinks.warehouse import Warehouse
from wharf.sources.scan import read_table


def unique_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that occur more than once, with their counts."""
    return checks.unique(read_table(spark, data_dir, "shop_customers", ["id"]), "id")


def not_null_payment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose amount is missing."""
    return checks.not_null(read_table(spark, data_dir, "shop_payments"), "amount")


def accepted_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses outside the allowed list, with the number of orders holding each."""
    return checks.accepted_values(read_table(spark, data_dir, "shop_orders", ["status"]), "status",
                                  shop.ORDER_STATUSES)


def accepted_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods outside the allowed list, with the number of payments holding each."""
    return checks.accepted_values(read_table(spark, data_dir, "shop_payments", ["payment_method"]),
                                  "payment_method", shop.PAYMENT_METHODS)


def order_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose buyer id names no customer (one row per such order)."""
    return checks.relationships(read_table(spark, data_dir, "shop_orders", ["user_id"]), "user_id",
                                read_table(spark, data_dir, "shop_customers", ["id"]), "id")


def payment_order_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order id names no order (one row per such payment)."""
    return checks.relationships(read_table(spark, data_dir, "shop_payments", ["order_id"]), "order_id",
                                read_table(spark, data_dir, "shop_orders", ["id"]), "id")


def feed_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, order_id) pairs of the change feed that are NULL or repeated."""
    return checks.primary_key(read_table(spark, data_dir, "order_batches", ["batch_id", "order_id"]),
                              ["batch_id", "order_id"])


def order_amount_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total differs from the sum of the four method amounts (NULL equals NULL)."""
    _, orders, payments = shop._raw(spark, data_dir)
    mart = shop.mart_orders(shop.stg_orders(orders), shop.stg_payments(payments))
    parts = [F.col(f"{m}_amount") for m in shop.PAYMENT_METHODS]
    total = sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0)))
    all_null = parts[0].isNull()
    for p in parts[1:]:
        all_null = all_null & p.isNull()
    with_total = mart.select("order_id", "amount",
                             F.when(all_null, F.lit(None)).otherwise(total).cast(shop.DOLLARS).alias("methods_total"))
    return checks.assert_equal(with_total, "amount", "methods_total")


# -------------------------------------------------------------- shop build
def _tally(name: str, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("test_name"), "failures")


def _not_null_tallies(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Not-null failure counts for several columns of one model in a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'not_null_{model}_{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (test_name, failures)")


def run_declared_tests(views: dict[str, DataFrame], customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The shop's declared tests over staging views and marts: one row per test.

    ``failures`` counts what the test returns; ``passed`` is failures = 0.
    """
    stg_c, stg_o, stg_p = views["stg_customers"], views["stg_orders"], views["stg_payments"]
    parts = [
        _tally("unique_stg_customers_customer_id", checks.unique(stg_c, "customer_id")),
        _tally("unique_stg_orders_order_id", checks.unique(stg_o, "order_id")),
        _tally("unique_stg_payments_payment_id", checks.unique(stg_p, "payment_id")),
        _tally("unique_customers_customer_id", checks.unique(customers, "customer_id")),
        _tally("unique_orders_order_id", checks.unique(orders, "order_id")),
        _not_null_tallies("stg_customers", stg_c, ["customer_id"]),
        _not_null_tallies("stg_orders", stg_o, ["order_id"]),
        _not_null_tallies("stg_payments", stg_p, ["payment_id"]),
        _not_null_tallies("customers", customers, ["customer_id"]),
        _not_null_tallies("orders", orders, ["order_id", "customer_id", "amount"]
                          + [f"{m}_amount" for m in shop.PAYMENT_METHODS]),
        _tally("accepted_values_stg_orders_status",
               checks.accepted_values(stg_o, "status", shop.ORDER_STATUSES)),
        _tally("accepted_values_orders_status", checks.accepted_values(orders, "status", shop.ORDER_STATUSES)),
        _tally("accepted_values_stg_payments_payment_method",
               checks.accepted_values(stg_p, "payment_method", shop.PAYMENT_METHODS)),
        _tally("relationships_orders_customer_id",
               checks.relationships(orders, "customer_id", customers, "customer_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("passed"))


def shop_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the staging views, store both marts as keyed tables, then run every declared test."""
    wh = warehouse or Warehouse.in_shared_dir(spark, "shop")
    views = shop._publish_staging(spark, data_dir, wh)
    customers = wh.write("customers",
                         shop.mart_customers(views["stg_customers"], views["stg_orders"], views["stg_payments"]),
                         key=["customer_id"])
    orders = wh.write("orders", shop.mart_orders(wh.read("stg_orders"), wh.read("stg_payments")),
                      key=["order_id"])
    views = {name: wh.read(name) for name in views}
    return run_declared_tests(views, customers, orders)


# ---------------------------------------- expected results as SQL (DuckDB)
UNIQUE_CUSTOMER_ID_SQL = """select id as unique_field, count(*) as n_records from shop_customers
  where id is not null group by id having count(*) > 1"""
NOT_NULL_PAYMENT_AMOUNT_SQL = "select * from shop_payments where amount is null"
ACCEPTED_ORDER_STATUS_SQL = """select status as value_field, count(*) as n_records from shop_orders
  where status is not null and status not in ('placed','shipped','completed','return_pending','returned') group by status"""
ACCEPTED_PAYMENT_METHOD_SQL = """select payment_method as value_field, count(*) as n_records from shop_payments
  where payment_method is not null and payment_method not in ('credit_card','coupon','bank_transfer','gift_card')
  group by payment_method"""
ORDER_CUSTOMER_EXISTS_SQL = """select o.user_id as from_field from shop_orders o
  where o.user_id is not null and not exists (select 1 from shop_customers c where c.id = o.user_id)"""
PAYMENT_ORDER_EXISTS_SQL = """select p.order_id as from_field from shop_payments p
  where p.order_id is not null and not exists (select 1 from shop_orders o where o.id = p.order_id)"""
FEED_PRIMARY_KEY_SQL = """select batch_id, order_id, count(*) as n_records from order_batches
  group by batch_id, order_id having count(*) > 1 or batch_id is null or order_id is null"""

AMOUNT_BALANCE_SQL = f"""with m as ({shop.ORDER_MART_SQL})
  select order_id, amount,
    case when credit_card_amount is null and coupon_amount is null and bank_transfer_amount is null
              and gift_card_amount is null then null
         else cast(coalesce(credit_card_amount, 0) + coalesce(coupon_amount, 0) + coalesce(bank_transfer_amount, 0)
                   + coalesce(gift_card_amount, 0) as decimal(22,2)) end as methods_total
  from m"""
AMOUNT_BALANCE_SQL = f"select * from ({AMOUNT_BALANCE_SQL}) where amount is distinct from methods_total"


def _shop_build_sql() -> str:
    statuses = ", ".join(f"'{s}'" for s in shop.ORDER_STATUSES)
    methods = ", ".join(f"'{m}'" for m in shop.PAYMENT_METHODS)
    tests = [
        ("unique_stg_customers_customer_id", "select count(*) from (select customer_id from stg_c where customer_id is not null group by customer_id having count(*) > 1)"),
        ("unique_stg_orders_order_id", "select count(*) from (select order_id from stg_o where order_id is not null group by order_id having count(*) > 1)"),
        ("unique_stg_payments_payment_id", "select count(*) from (select payment_id from stg_p where payment_id is not null group by payment_id having count(*) > 1)"),
        ("unique_customers_customer_id", "select count(*) from (select customer_id from cm where customer_id is not null group by customer_id having count(*) > 1)"),
        ("unique_orders_order_id", "select count(*) from (select order_id from om where order_id is not null group by order_id having count(*) > 1)"),
        ("not_null_stg_customers_customer_id", "select count(*) from stg_c where customer_id is null"),
        ("not_null_stg_orders_order_id", "select count(*) from stg_o where order_id is null"),
        ("not_null_stg_payments_payment_id", "select count(*) from stg_p where payment_id is null"),
        ("not_null_customers_customer_id", "select count(*) from cm where customer_id is null"),
        ("not_null_orders_order_id", "select count(*) from om where order_id is null"),
        ("not_null_orders_customer_id", "select count(*) from om where customer_id is null"),
        ("not_null_orders_amount", "select count(*) from om where amount is null"),
        *[(f"not_null_orders_{m}_amount", f"select count(*) from om where {m}_amount is null") for m in shop.PAYMENT_METHODS],
        ("accepted_values_stg_orders_status", f"select count(distinct status) from stg_o where status is not null and status not in ({statuses})"),
        ("accepted_values_orders_status", f"select count(distinct status) from om where status is not null and status not in ({statuses})"),
        ("accepted_values_stg_payments_payment_method", f"select count(distinct payment_method) from stg_p where payment_method is not null and payment_method not in ({methods})"),
        ("relationships_orders_customer_id", "select count(*) from om where customer_id is not null and customer_id not in (select customer_id from cm where customer_id is not null)"),
    ]
    body = " union all ".join(f"select '{name}' as test_name, ({q}) as failures" for name, q in tests)
    return f"""with stg_c as ({shop.STG_CUSTOMERS_SQL}), stg_o as ({shop.STG_ORDERS_SQL}), stg_p as ({shop.STG_PAYMENTS_SQL}),
  cm as ({shop.CUSTOMER_MART_SQL}), om as ({shop.ORDER_MART_SQL})
  select test_name, failures, failures = 0 as passed from ({body})"""


SHOP_BUILD_SQL = _shop_build_sql()
