"""Reports over the shop's orders in time: customer cohorts, payments per order version, daily status balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wharf.plans.history import ORDER_HISTORY_FROM_FEED_SQL, versions_from_changes
from wharf.plans.shop import dollars
from wharf.sources.scan import read_table


def cohorts(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their orders and what was paid on them.

    Orders are first summed per customer and month, so a very large customer is
    a few rows by the time its first month is looked up.
    """
    paid = payments.groupBy(F.col("order_id").alias("id")).agg(F.sum("amount").alias("cents"))
    known = customers.select(F.col("id").alias("user_id")).distinct()
    month = F.trunc("order_date", "month")
    monthly = (orders.select("id", "user_id", month.alias("month")).join(known, "user_id", "left_semi").join(paid, "id", "left")
               .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("cents").alias("cents")))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    months = lambda c: F.year(c) * 12 + F.month(c)
    report = monthly.groupBy("cohort_month", (months("month") - months("cohort_month")).cast("bigint").alias("month_no")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n_orders").alias("n_orders"), dollars(F.sum("cents")).alias("amount"))
    # Everyone in a cohort ordered in its first month.
    size = F.first("n_customers").over(Window.partitionBy("cohort_month").orderBy("month_no"))
    return report.select("cohort_month", "month_no", size.alias("cohort_size"), "n_customers", "n_orders", "amount")


def versions_with_payments(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order version with the payments made before it began and while it was in force.

    Versions and payments of an order pass by in order of time, with running
    sums; nothing is paired.  A payment at the moment a version begins belongs to it.
    """
    paid = (payments.where("order_id is not null").groupBy("order_id", F.col("created_at").alias("at"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("cents")))
    version = F.struct("scd_id", "status", "valid_from", "valid_to").alias("version")
    events = versions.select("order_id", F.col("valid_from").alias("at"), version).unionByName(paid, allowMissingColumns=True)
    order = Window.partitionBy("order_id")
    earlier = order.orderBy("at", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    for c in ("n", "cents"):
        events = events.withColumn(f"{c}_before", F.coalesce(F.sum(c).over(earlier), F.lit(0))).withColumn(
            f"{c}_all", F.coalesce(F.sum(c).over(order), F.lit(0)))
    rows = events.where("version is not null")
    during = {c: F.lead(f"{c}_before").over(order.orderBy("at")) for c in ("n", "cents")}
    during = {c: F.coalesce(following, f"{c}_all") - F.col(f"{c}_before") for c, following in during.items()}
    return rows.select("version.scd_id", "order_id", "version.status", "version.valid_from", "version.valid_to",
                       "n_before", dollars("cents_before").alias("paid_before"),
                       during["n"].alias("n_during"), dollars(during["cents"]).alias("paid_during"))


def daily_status_balance(versions: DataFrame) -> DataFrame:
    """Per day and status: orders that stood in it at the day's end, that entered it and that left it.

    Only days on which an order changes are looked at per order; what they add up
    to is carried over the days between per status.
    """
    day = F.to_date("valid_from").alias("day")
    last = versions.groupBy("order_id", day).agg(F.max(F.struct("valid_from", "status")).alias("last"))
    timeline = Window.partitionBy("order_id").orderBy("day")
    ends = last.select("order_id", "day", F.struct("last.status").alias("now")).withColumn("before", F.lag("now").over(timeline))
    moved = ends.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    moves = F.array(F.struct(F.col("now").alias("at"), F.lit(1).alias("entered"), F.lit(0).alias("left")),
                    F.struct(F.col("before").alias("at"), F.lit(0).alias("entered"), F.lit(1).alias("left")))
    changes = (moved.select("day", F.inline(moves)).where("at is not null").groupBy("day", F.col("at.status").alias("status"))
               .agg(F.sum("entered").alias("n_entered"), F.sum("left").alias("n_left")))
    by_status = Window.partitionBy("status").orderBy("day")
    final_day = versions.select(F.to_date(F.max("valid_from"))).scalar()
    changes = changes.select("*", F.sum(F.col("n_entered") - F.col("n_left")).over(by_status).alias("n_orders"),
                             F.coalesce(F.date_sub(F.lead("day").over(by_status), 1), final_day).alias("until"))
    days = changes.withColumn("status_date", F.explode(F.sequence("day", "until")))
    on_day = lambda c: F.when(F.col("status_date") == F.col("day"), F.col(c)).otherwise(0).alias(c)
    return days.select("status_date", "status", "n_orders", on_day("n_entered"), on_day("n_left")).where("n_orders > 0 or n_left > 0")


# -------------------------------------------------------------------- jobs
def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_from_changes(read_table(spark, data_dir, "order_batches"), ["user_id", "order_date", "status"])


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each month's newcomers came back in later months, and what they paid."""
    return cohorts(*(read_table(spark, data_dir, t) for t in ("shop_customers", "shop_orders", "shop_payments")))


def order_history_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order history from the change feed with what had been paid before and during each version."""
    return versions_with_payments(_versions(spark, data_dir), read_table(spark, data_dir, "shop_payments"))


def daily_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders stood in each status at the end of every day of the change feed."""
    return daily_status_balance(_versions(spark, data_dir))


# ---------------------------------------- expected results as SQL (DuckDB)
CUSTOMER_COHORTS_SQL = """with o as (
    select id, user_id, date_trunc('month', order_date) as m, min(date_trunc('month', order_date)) over (partition by user_id) as c,
      (select sum(amount) from shop_payments p where p.order_id = shop_orders.id) as paid
    from shop_orders where user_id in (select id from shop_customers))
  select cast(c as date) as cohort_month, date_diff('month', c, m) as month_no,
    (select count(distinct user_id) from o o2 where o2.c = o.c) as cohort_size, count(distinct user_id) as n_customers,
    count(*) as n_orders, cast(sum(paid) / 100 as decimal(22,2)) as amount
  from o group by c, m"""
ORDER_HISTORY_PAID_SQL = f"""with v as ({ORDER_HISTORY_FROM_FEED_SQL})
  select scd_id, v.order_id, status, valid_from, valid_to,
    count(*) filter (where created_at < valid_from) as n_before,
    cast(coalesce(sum(amount) filter (where created_at < valid_from), 0) / 100 as decimal(22,2)) as paid_before,
    count(*) filter (where created_at >= valid_from and (valid_to is null or created_at < valid_to)) as n_during,
    cast(coalesce(sum(amount) filter (where created_at >= valid_from and (valid_to is null or created_at < valid_to)), 0) / 100
      as decimal(22,2)) as paid_during
  from v left join shop_payments p on p.order_id = v.order_id group by all"""
DAILY_ORDERS_BY_STATUS_SQL = f"""with v as ({ORDER_HISTORY_FROM_FEED_SQL}),
  days as (select cast(unnest(generate_series(min(valid_from)::date, max(valid_from)::date, interval 1 day)) as date) as d from v),
  s as (select d, order_id, status from days join v on valid_from < d + 1 and (valid_to is null or valid_to >= d + 1)),
  m as (select coalesce(a.d, b.d + 1) as d, a.order_id as now, b.order_id as before, coalesce(a.status, b.status) as status
        from s a full join s b on a.order_id = b.order_id and a.d = b.d + 1 and a.status is not distinct from b.status)
  select d as status_date, status, count(now) as n_orders, count(*) filter (where before is null) as n_entered,
    count(*) filter (where now is null) as n_left
  from m where d <= (select max(d) from days) group by all"""
