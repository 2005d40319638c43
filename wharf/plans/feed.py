"""Jobs over the order change feed: validation, source union, set operations, comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from wharf.operators import checks
from wharf.operators.upsert import latest_per_key
from wharf.plans.shop import ORDER_STATUSES
from wharf.session import setting
from wharf.sinks.warehouse import Warehouse
from wharf.sources.scan import read_table

FEED_COLUMNS = ["batch_id", "loaded_at", "order_id", "user_id", "order_date", "status", "updated_at", "channel"]
VALIDATED_COLUMNS = ["batch_id", "loaded_at", "order_id", "updated_at", "status", "user_id", "reason"]
SHARES = 8
SIX = ["order_id", "user_id", "order_date", "status", "updated_at", "channel"]


def rejection_reason(known_user: Column) -> Column:
    """The first failed rule of a feed row, or NULL when it is accepted."""
    status, user = F.col("status"), F.col("user_id")
    return (F.when(status.isNull(), F.lit("null_status"))
            .when(~status.isin(ORDER_STATUSES), F.lit("bad_status"))
            .when(user.isNull(), F.lit("null_user"))
            .when(~F.coalesce(known_user, F.lit(False)), F.lit("unknown_user")))


def validate(feed: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Feed rows with ``reason``; the customer lookup is a left join on distinct ids.

    Every feed row is kept once (the lookup side is distinct), so accepted
    plus rejected rows are exactly the input.  Each buyer's rows are dealt over
    ``SHARES`` tasks, each with a copy of the ids, so that neither a buyer holding
    much of the feed nor the rows without one fill a task.  The ids are hashed
    and the feed streams past them, unsorted.
    """
    ids = customer_ids.select(F.col("id").alias("__known_id")).where(F.col("__known_id").isNotNull()).distinct()
    ids = ids.select("__known_id", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__known_share"))
    dealt = feed.withColumn("__share", F.pmod(F.xxhash64(*feed.columns), F.lit(SHARES)).cast("int"))
    joined = dealt.join(ids.hint("shuffle_hash"), (F.col("user_id") == F.col("__known_id")) &
                        (F.col("__share") == F.col("__known_share")), "left")
    reason = rejection_reason(F.col("__known_id").isNotNull())
    return joined.withColumn("reason", reason).drop("__known_id", "__known_share", "__share")


def route(warehouse: Warehouse, validated: DataFrame, clean: str = "order_changes_clean",
          quarantine: str = "order_changes_quarantine") -> DataFrame:
    """Write accepted rows (feed columns) and rejected rows (with reason); return both as one result.

    The validated feed is written once, split by outcome, and each half is
    committed as its table, so every row lands in exactly one of them.
    """
    scratch = warehouse.scratch_folder(clean)
    try:
        with setting(warehouse.spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):  # both files open, so no sort
            validated.withColumn("__accepted", F.col("reason").isNull()).write.partitionBy("__accepted").parquet(scratch)
        full = validated.schema
        feed_only = T.StructType([f for f in full.fields if f.name != "reason"])
        warehouse.commit_folder(clean, f"{scratch}/__accepted=true", feed_only)
        warehouse.commit_folder(quarantine, f"{scratch}/__accepted=false", full)
    finally:
        warehouse.discard(scratch)
    good, bad = warehouse.read(clean), warehouse.read(quarantine)
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


def quarantine_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every feed row into the clean table or the quarantine table with its rejection reason."""
    feed = read_table(spark, data_dir, "order_batches", FEED_COLUMNS)
    customers = read_table(spark, data_dir, "shop_customers", ["id"])
    routed = route(Warehouse.in_shared_dir(spark, "quarantine"), validate(feed, customers))
    return routed.select(*VALIDATED_COLUMNS)


def union_all_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders followed by every feed row, aligned by column name, NULL where a side lacks one."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        F.lit("orders").alias("source"), F.col("id").alias("order_id"), "user_id", "order_date", "status",
        "updated_at", "channel")
    feed = read_table(spark, data_dir, "order_batches").select(F.lit("feed").alias("source"), *FEED_COLUMNS)
    return orders.unionByName(feed, allowMissingColumns=True).select(
        "source", *SIX, "batch_id", "loaded_at")


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids minus the distinct buyer ids of current orders."""
    customers = read_table(spark, data_dir, "shop_customers", ["id"]).select(F.col("id").alias("customer_id"))
    buyers = read_table(spark, data_dir, "shop_orders", ["user_id"]).where(F.col("user_id").isNotNull())
    return customers.subtract(buyers.select(F.col("user_id").alias("customer_id")))


def feed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids that also appear as buyers in the change feed."""
    customers = read_table(spark, data_dir, "shop_customers", ["id"]).select(F.col("id").alias("customer_id"))
    buyers = read_table(spark, data_dir, "order_batches", ["user_id"]).where(F.col("user_id").isNotNull())
    return customers.intersect(buyers.select(F.col("user_id").alias("customer_id")))


def table_diff_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders against the feed's latest state per order: row-count difference and unmatched rows."""
    a = read_table(spark, data_dir, "shop_orders").select(F.col("id").alias("order_id"), *SIX[1:])
    feed = read_table(spark, data_dir, "order_batches", [*SIX, "batch_id"])
    b = latest_per_key(feed, ["order_id"], ["updated_at", "batch_id"]).select(*SIX)
    return checks.table_diff(a, b, SIX)


# ---------------------------------------- expected results as SQL (DuckDB)
QUARANTINE_SQL = """select b.batch_id, b.loaded_at, b.order_id, b.updated_at, b.status, b.user_id,
  case when b.status is null then 'null_status'
       when b.status not in ('placed','shipped','completed','return_pending','returned') then 'bad_status'
       when b.user_id is null then 'null_user'
       when not exists (select 1 from shop_customers c where c.id = b.user_id) then 'unknown_user' end as reason
  from order_batches b"""
UNION_ALL_SQL = """select 'orders' as source, id as order_id, user_id, order_date, status, updated_at, channel,
  cast(null as bigint) as batch_id, cast(null as timestamp) as loaded_at from shop_orders
  union all select 'feed', order_id, user_id, order_date, status, updated_at, channel, batch_id, loaded_at
  from order_batches"""
EXCEPT_SQL = """select id as customer_id from shop_customers
  except select user_id from shop_orders where user_id is not null"""
INTERSECT_SQL = """select id as customer_id from shop_customers
  intersect select user_id from order_batches where user_id is not null"""
TABLE_DIFF_SQL = """with a as (select id as order_id, user_id, order_date, status, updated_at, channel from shop_orders),
  b as (select order_id, user_id, order_date, status, updated_at, channel from (
    select *, row_number() over (partition by order_id order by updated_at desc, batch_id desc) rn
    from order_batches) where rn = 1)
  select (select count(*) from a) - (select count(*) from b) as row_count_difference,
    (select count(*) from a where not exists (select 1 from b where a.order_id is not distinct from b.order_id
       and a.user_id is not distinct from b.user_id and a.order_date is not distinct from b.order_date
       and a.status is not distinct from b.status and a.updated_at is not distinct from b.updated_at
       and a.channel is not distinct from b.channel))
    + (select count(*) from b where not exists (select 1 from a where a.order_id is not distinct from b.order_id
       and a.user_id is not distinct from b.user_id and a.order_date is not distinct from b.order_date
       and a.status is not distinct from b.status and a.updated_at is not distinct from b.updated_at
       and a.channel is not distinct from b.channel)) as num_mismatched"""
