"""Incremental tables fed by the order change feed.

The feed delivers one load batch per day.  An incremental model is created
from its first batch and then upserts each later batch by key, in batch
order.  Every committed version of the target records the batch it applied
(and, for watermark models, the high-water mark), so a stopped job resumes
with the first batch not yet applied and never applies one twice.  A run
that stops mid-write leaves only an uncommitted folder, which readers never
see; the run is simply redone.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from wharf.operators.checks import KeyViolation
from wharf.operators.upsert import latest_per_key, merge_with_schema_change, upsert
from wharf.session import run_folder
from wharf.sinks.warehouse import Warehouse, partition_names
from wharf.sources.scan import read_table
from wharf.functions.dates import ntz

ORDER_COLUMNS = ["order_id", "user_id", "order_date", "status", "updated_at", "channel", "batch_id"]


class StagingTypeError(TypeError):
    """A staged batch's column types differ from the target's."""


def feed_batch_ids(feed: DataFrame) -> list[int]:
    """The feed's load batch numbers in order (a short list: one per load)."""
    return [r[0] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]


def feed_batches(feed: DataFrame, columns: list[str] | None = None) -> Iterator[tuple[int, DataFrame]]:
    """``(batch_id, rows)`` for each load batch, in order; each read prunes to one batch."""
    cols = columns or [c for c in ORDER_COLUMNS if c in feed.columns]
    for batch_id in feed_batch_ids(feed):
        yield batch_id, feed.where(F.col("batch_id") == batch_id).select(*cols)


def latest_order_rows(batch: DataFrame) -> DataFrame:
    """Within one batch, each order's row with the greatest updated_at (ties are copies)."""
    return latest_per_key(batch, ["order_id"], ["updated_at"])


class IncrementalModel:
    """A keyed table that each run upserts one batch into.

    ``mode`` is the schema-change mode; ``staging='table'`` freezes each
    batch into a staging table before the target is touched and merges from
    it; ``watermark`` names a column whose high-water mark in the target
    filters later batches to strictly newer rows.  With ``latest_by`` the
    model reduces each batch to its latest row per key itself; keys are then
    unique by construction and only NULL keys are looked for, in the raw
    batch rows, before anything is written.  Without it a batch must hold
    one row per key, which is checked.  With ``clustered`` the table is stored in
    clusters by key, so that a run shuffles its batch only.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: list[str], mode: str = "ignore",
                 staging: str = "view", watermark: str | None = None, partition_col: str | None = None,
                 latest_by: list[str] | None = None, clustered: bool = False):
        if staging not in ("view", "table"):
            raise ValueError("staging must be 'view' or 'table'")
        self.wh, self.name, self.key = warehouse, name, list(key)
        self.mode, self.staging, self.watermark = mode, staging, watermark
        self.partition_col = partition_col
        self.cluster_by = self.key if clustered else []
        self.latest_by = list(latest_by) if latest_by else None

    @property
    def staging_name(self) -> str:
        return f"{self.name}__staging"

    def applied(self) -> int | None:
        """The last batch applied to the committed target, or None before the first run."""
        return self.wh.props(self.name).get("props", {}).get("batch_id") if self.wh.exists(self.name) else None

    def high_water(self) -> dt.datetime | None:
        mark = self.wh.props(self.name).get("props", {}).get("high_water")
        return dt.datetime.fromisoformat(mark) if mark else None

    def _mark_after(self, batch: DataFrame, previous: dt.datetime | None) -> str | None:
        if not self.watermark:
            return None
        newest = batch.agg(F.max(self.watermark)).first()[0]
        marks = [m for m in (previous, newest) if m is not None]
        return max(marks).isoformat() if marks else None

    def _stage(self, batch: DataFrame, target: DataFrame | None) -> DataFrame:
        if self.staging == "view":
            return batch
        # A leftover staging table from a stopped run is replaced by this write, never reused.
        staged = self.wh.write(self.staging_name, batch, key=())
        if target is not None:
            for field in staged.schema.fields:
                if field.name in target.columns and target.schema[field.name].dataType != field.dataType:
                    raise StagingTypeError(f"staged column {field.name} is {field.dataType.simpleString()}, "
                                           f"target has {target.schema[field.name].dataType.simpleString()}")
        return staged

    def _reduce(self, batch: DataFrame) -> tuple[DataFrame, bool]:
        """The batch as one row per key, and whether its keys are already verified."""
        if not self.latest_by:
            return batch, False
        missing = F.lit(False)
        for k in self.key:
            missing = missing | F.col(k).isNull()
        if not batch.where(missing).isEmpty():
            raise KeyViolation(f"{self.name}: batch has a NULL key {self.key}")
        return latest_per_key(batch, self.key, self.latest_by), True

    def run(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Apply one batch and commit the new target."""
        applied = self.applied()
        if applied is not None and batch_id <= applied:
            return self.wh.read(self.name)
        batch, verified = self._reduce(batch)
        if not self.wh.exists(self.name):
            staged = self._stage(batch, None)
            props = {"batch_id": batch_id, "high_water": self._mark_after(staged, None)}
            if self.partition_col:
                result = self.wh.write_partitions(self.name, staged, self.partition_col, key=self.key, props=props,
                                                  key_verified=verified)
            else:
                result = self.wh.write(self.name, staged, key=self.key, props=props, key_verified=verified,
                                       cluster_by=self.cluster_by)
        else:
            target = self.wh.read(self.name)
            mark = self.high_water()
            if self.watermark and mark is not None:
                batch = batch.where(F.col(self.watermark) > ntz(mark))
            staged = self._stage(batch, target)
            if self.partition_col:
                result = self._merge_partitions(staged, batch_id, mark, verified)
            else:
                merged = merge_with_schema_change(target, staged, self.key, self.mode)
                result = self.wh.write(self.name, merged, key=self.key, key_source=staged, key_verified=verified,
                                       props={"batch_id": batch_id, "high_water": self._mark_after(staged, mark)},
                                       cluster_by=self.cluster_by)
        if self.staging == "table":
            self.wh.drop(self.staging_name)
        return result

    def _merge_partitions(self, staged: DataFrame, batch_id: int, mark: dt.datetime | None,
                          verified: bool) -> DataFrame:
        """Upsert into only the partitions the batch touches; the rest carry over unread.

        A key must stay in one partition (here: an order keeps its order
        month), so the rows it replaces are in the partitions it touches.  A batch
        that moves a key out of another one is refused.
        """
        touched = [r[0] for r in staged.select(self.partition_col).distinct().collect()]
        names = partition_names(self.wh.spark, touched)
        others = [p for p in self.wh.partitions(self.name) if p not in names]
        if others:
            elsewhere = self.wh.read(self.name, partitions=others).select(*self.key)
            if not elsewhere.join(staged.select(*self.key), self.key, "left_semi").isEmpty():
                raise KeyViolation(f"{self.name}: the batch moves a key to another partition")
        current = self.wh.read(self.name, partitions=touched)
        merged = merge_with_schema_change(current, staged, self.key, self.mode)
        return self.wh.write_partitions(self.name, merged, self.partition_col, key=self.key, key_source=staged,
                                        key_verified=verified,
                                        props={"batch_id": batch_id, "high_water": self._mark_after(staged, mark)})

    def run_pending(self, batches: Iterable[tuple[int, DataFrame]], max_runs: int | None = None) -> DataFrame:
        """Apply, in order, every batch after the last applied one (at most ``max_runs``)."""
        done = 0
        applied = self.applied()
        for batch_id, rows in batches:
            if applied is not None and batch_id <= applied:
                continue
            if max_runs is not None and done >= max_runs:
                break
            self.run(batch_id, rows if self.latest_by else latest_order_rows(rows))
            done += 1
        return self.wh.read(self.name)


class MergeOnReadModel:
    """A keyed table whose runs append their batch and whose reads resolve the latest row per key.

    Each run reduces its batch to one row per key and commits it as one
    segment tagged with the run number, so a run writes only its batch and
    never rewrites the table.  A read takes, per key, the row of the latest
    run across the compacted base and the newer segments (a partial
    aggregate, so each task sends one row per key).  ``compact_every`` runs,
    the current state is written as a new base; segments up to it are then
    no longer read.  New batch columns are dropped, or with
    ``append_new_columns`` added to the table (NULL on rows already there); a
    missing column is an error.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: list[str], latest_by: list[str],
                 compact_every: int | None = None, watermark: str | None = None, append_new_columns: bool = False):
        self.append_new_columns = append_new_columns
        self.wh, self.name, self.key, self.latest_by = warehouse, name, list(key), list(latest_by)
        self.compact_every, self.watermark = compact_every, watermark

    @property
    def deltas(self) -> str:
        return f"{self.name}__deltas"

    @property
    def base(self) -> str:
        return f"{self.name}__base"

    def _base_through(self) -> int | None:
        """The last run folded into the base, or None before the first compaction."""
        return self.wh.props(self.base).get("props", {}).get("through") if self.wh.exists(self.base) else None

    def applied(self) -> int | None:
        runs = self.wh.segments(self.deltas)
        return runs[-1] if runs else None

    def _columns(self) -> list[str] | None:
        runs = self.wh.segments(self.deltas)
        if not runs:
            return None
        last = self.wh.read_segments(self.deltas, only=runs[-1:])
        return [c for c in last.columns if c != "__run"]

    def _high_water(self) -> dt.datetime | None:
        runs = self.wh.segments(self.deltas)
        mark = self.wh.segment_props(self.deltas, runs[-1]).get("high_water") if runs else None
        return dt.datetime.fromisoformat(mark) if mark else None

    def run_epoch(self, stream: str, epoch: int, batch: DataFrame) -> None:
        """Apply one micro-batch of a stream as the next run, unless that stream has brought it already."""
        run = self.wh.next_segment(self.deltas, stream, epoch)
        if run is not None:
            self.run(run, batch, {"stream": stream, "epoch": epoch})

    def run(self, batch_id: int, batch: DataFrame, props: dict | None = None) -> None:
        """Append one batch as the segment of run ``batch_id`` (skipped when already applied)."""
        applied = self.applied()
        if applied is not None and batch_id <= applied:
            return
        missing = F.lit(False)
        for k in self.key:
            missing = missing | F.col(k).isNull()
        if not batch.where(missing).isEmpty():
            raise KeyViolation(f"{self.name}: batch has a NULL key {self.key}")
        columns = self._columns()
        mark = self._high_water()
        if columns is not None:
            lacking = [c for c in columns if c not in batch.columns]
            if lacking:
                raise ValueError(f"{self.name}: batch lacks columns {lacking}")
            added = [c for c in batch.columns if c not in columns] if self.append_new_columns else []
            batch = batch.select(*columns, *added)
            if self.watermark and mark is not None:
                batch = batch.where(F.col(self.watermark) > ntz(mark))
        reduced = latest_per_key(batch, self.key, self.latest_by)
        newest = reduced.agg(F.max(self.watermark)).first()[0] if self.watermark else None
        marks = [m for m in (mark, newest) if m is not None]
        self.wh.append_segment(self.deltas, batch_id, reduced.withColumn("__run", F.lit(batch_id).cast("bigint")),
                               props={"high_water": max(marks).isoformat() if marks else None, **(props or {})})
        through = self._base_through()
        pending = [s for s in self.wh.segments(self.deltas) if through is None or s > through]
        if self.compact_every and len(pending) >= self.compact_every:
            self.compact()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The current table: per key, the row of the latest run.

        With ``keys`` only their rows, so that no others are shuffled.
        """
        through = self._base_through()
        parts = []
        if through is not None:
            parts.append(self.wh.read(self.base))
        newer = self.wh.read_segments(self.deltas, after=through)
        if newer is not None:
            parts.append(newer)
        if not parts:
            raise LookupError(f"{self.name} has no runs")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        if keys is not None:
            rows = rows.join(keys.select(*self.key), self.key, "left_semi")
        return latest_per_key(rows, self.key, ["__run"]).drop("__run")

    def compact(self) -> DataFrame:
        """Write the current state as the new base; later reads start from it."""
        through = self.applied()
        current = self.read().withColumn("__run", F.lit(through).cast("bigint"))
        # One row per key by construction (latest per key over non-NULL keys).
        return self.wh.write(self.base, current, key=self.key, key_verified=True, props={"through": through})

    def run_pending(self, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
        for batch_id, rows in batches:
            self.run(batch_id, rows)
        return self.read()


def full_refresh(warehouse: Warehouse, name: str, feed: DataFrame) -> DataFrame:
    """Rebuild the incremental orders table from the whole feed in one pass, then swap it in.

    The rebuilt table is committed as a new version beside the old one, which
    stays readable until the commit.  Per order the row with the greatest
    batch_id, then updated_at, wins: the state the incremental runs reach.
    """
    latest = latest_per_key(feed.select(*ORDER_COLUMNS), ["order_id"], ["batch_id", "updated_at"])
    last_batch, newest = feed.agg(F.max("batch_id"), F.max("updated_at")).first()
    return warehouse.write(name, latest, key=["order_id"], props={
        "batch_id": last_batch, "high_water": newest.isoformat() if newest else None})


# --------------------------------------------------------------------- jobs
def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_batches", ORDER_COLUMNS)


def run_feed(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], mode: str = "ignore",
             staging: str = "view", watermark: str | None = None) -> DataFrame:
    """Apply every batch to a new incremental orders table; return the final target."""
    wh = Warehouse.in_shared_dir(spark, "incremental")
    model = IncrementalModel(wh, "orders", ["order_id"], mode=mode, staging=staging, watermark=watermark,
                             latest_by=["updated_at"])
    return model.run_pending(batches)


def incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the orders table from batch 1, then upsert batches 2.. in order."""
    return run_feed(spark, feed_batches(_feed(spark, data_dir)))


def incremental_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``incremental_orders``, stored by order month: each run rewrites only the months its batch touches."""
    wh = Warehouse.in_shared_dir(spark, "incremental")
    model = IncrementalModel(wh, "orders", ["order_id"], partition_col="order_month", latest_by=["updated_at"])
    feed = _feed(spark, data_dir).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    return model.run_pending(feed_batches(feed, [*ORDER_COLUMNS, "order_month"])).select(*ORDER_COLUMNS)


def incremental_orders_merge_on_read(spark: SparkSession, data_dir: str, compact_every: int = 4) -> DataFrame:
    """As ``incremental_orders``, but each run appends only its batch; reads resolve the latest run per order."""
    wh = Warehouse.in_shared_dir(spark, "incremental")
    model = MergeOnReadModel(wh, "orders", ["order_id"], latest_by=["updated_at"], compact_every=compact_every)
    return model.run_pending(feed_batches(_feed(spark, data_dir))).select(*ORDER_COLUMNS)


def incremental_orders_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``incremental_orders``, freezing each batch into a staging table first."""
    return run_feed(spark, feed_batches(_feed(spark, data_dir)), staging="table")


def incremental_orders_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``incremental_orders``, but later runs load only rows newer than the target's newest change."""
    return run_feed(spark, feed_batches(_feed(spark, data_dir)), watermark="updated_at")


def full_refresh_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the incremental orders table from the whole feed beside the old one and swap it in."""
    wh = Warehouse.in_shared_dir(spark, "incremental")
    feed = _feed(spark, data_dir)
    model = IncrementalModel(wh, "orders", ["order_id"])
    model.run(1, latest_order_rows(feed.where(F.col("batch_id") == 1)))
    return full_refresh(wh, "orders", feed)


DAILY_ORDERS = """select order_date, count(*) as n_orders, count_if(status = 'returned') as n_returned
  from {orders} group by order_date"""


def daily_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily order report, stored once as a view and read by another session after the orders table was replaced."""
    root = run_folder(spark, "incremental")
    wh = Warehouse(spark, root, database=re.sub(r"\W", "_", root.rsplit("/", 1)[1]))
    model = IncrementalModel(wh, "orders", ["order_id"], latest_by=["updated_at"])
    feed = _feed(spark, data_dir)
    model.run_pending(feed_batches(feed), max_runs=1)
    view = wh.store_view("daily_orders", DAILY_ORDERS.format(orders=wh.catalog_name("orders")))
    model.run_pending(feed_batches(feed))
    full_refresh(wh, "orders", feed)
    return spark.newSession().table(view)


def upsert_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest batch into the current orders table by order id."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        F.col("id").alias("order_id"), "user_id", "order_date", "status", "updated_at", "channel")
    feed = read_table(spark, data_dir, "order_batches")
    last = feed.agg(F.max("batch_id")).first()[0]
    batch = latest_order_rows(feed.where(F.col("batch_id") == last).select(*ORDER_COLUMNS)).drop("batch_id")
    return upsert(orders, batch, ["order_id"])


def append_above_max_id(warehouse: Warehouse, name: str, run: int, source: DataFrame, key: str = "id") -> int:
    """One run of an append-only model: add the source rows whose key exceeds the loaded maximum.

    Each run is one committed segment that records the new maximum, so the
    mark is read from a few bytes of metadata rather than from the data.
    Returns the number of segments after the run.
    """
    segments = warehouse.segments(name)
    if run in segments:
        return len(segments)
    mark = warehouse.segment_props(name, segments[-1]).get("max_key") if segments else None
    rows = source if mark is None else source.where(F.col(key) > F.lit(mark))
    newest = rows.agg(F.max(key)).first()[0]
    warehouse.append_segment(name, run, rows, props={"max_key": newest if newest is not None else mark})
    return len(warehouse.segments(name))


def dedupe_latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each order: its most recent change by source time, then latest batch."""
    return latest_per_key(_feed(spark, data_dir), ["order_id"], ["updated_at", "batch_id"])


def summarise_customers(orders: DataFrame) -> DataFrame:
    """Per buyer: first and latest order date, number of orders and of returned ones."""
    return orders.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("most_recent_order"),
        F.count(F.lit(1)).alias("number_of_orders"), F.count_if(F.col("status") == "returned").alias("returned_orders"))


def refresh_summary(summary: DataFrame | None, orders: DataFrame, touched: DataFrame | None, run: int) -> DataFrame:
    """``summary`` after a run: only ``touched`` customers are summed up again, all others keep their row.

    ``changed_in`` becomes ``run`` where any value differs.  A touched customer
    without orders keeps a row with NULL dates and counts of 0.
    """
    if summary is None:
        return summarise_customers(orders).withColumn("changed_in", F.lit(run).cast("bigint"))
    bought = orders.join(touched, orders["user_id"] == touched["customer_id"], "left_semi")
    none = F.lit(0).cast("bigint")
    now = touched.join(summarise_customers(bought), "customer_id", "left").select(
        "customer_id", "first_order", "most_recent_order", F.coalesce("number_of_orders", none).alias("number_of_orders"),
        F.coalesce("returned_orders", none).alias("returned_orders"))
    values = F.struct(*[c for c in now.columns if c != "customer_id"])
    before = summary.select("customer_id", values.alias("before"), "changed_in")
    same = F.col("before").isNotNull() & values.eqNullSafe(F.col("before"))
    dated = now.join(before, "customer_id", "left").select(
        *now.columns, F.when(same, F.col("changed_in")).otherwise(F.lit(run)).cast("bigint").alias("changed_in"))
    return upsert(summary, dated, ["customer_id"])


def incremental_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customer summary kept up to date with the incremental orders table, run by run.

    A run touches the buyers that its batch names and those who held the
    batch's orders before it, so an order that changes hands corrects both.
    """
    wh = Warehouse.in_shared_dir(spark, "incremental")
    model = IncrementalModel(wh, "orders", ["order_id"], latest_by=["updated_at"], clustered=True)
    summary = None
    for run, batch in feed_batches(_feed(spark, data_dir)):
        touched = None
        if summary is not None:
            held = wh.read("orders").join(batch.select("order_id"), "order_id", "left_semi").select("user_id")
            buyers = held.unionByName(latest_order_rows(batch).select("user_id")).where("user_id is not null")
            # Stored, because the orders it was read from are about to be replaced.
            touched = wh.write("touched_customers", buyers.distinct().withColumnRenamed("user_id", "customer_id"),
                               key=["customer_id"], key_verified=True)
        orders = model.run(run, batch)
        summary = wh.write("customer_summary", refresh_summary(summary, orders, touched, run), key=["customer_id"])
    return summary


# ---------------------------------------- expected results as SQL (DuckDB)
LATEST_BY_BATCH_SQL = """select order_id, user_id, order_date, status, updated_at, channel, batch_id from (
  select *, row_number() over (partition by order_id order by batch_id desc, updated_at desc) as rn
  from order_batches) where rn = 1"""
LATEST_BY_TIME_SQL = """select order_id, user_id, order_date, status, updated_at, channel, batch_id from (
  select *, row_number() over (partition by order_id order by updated_at desc, batch_id desc) as rn
  from order_batches) where rn = 1"""
UPSERT_LATEST_BATCH_SQL = """with b as (
  select order_id, user_id, order_date, status, updated_at, channel from (
    select *, row_number() over (partition by order_id order by updated_at desc) as rn
    from order_batches where batch_id = (select max(batch_id) from order_batches)) where rn = 1)
  select id as order_id, user_id, order_date, status, updated_at, channel from shop_orders
  where id not in (select order_id from b)
  union all select * from b"""

DAILY_ORDERS_SQL = f"with latest as ({LATEST_BY_BATCH_SQL}) {DAILY_ORDERS.format(orders='latest')}"

# Every row a run keeps is newer than the mark, so the mark before run r is the running maximum
# of the earlier batches' greatest updated_at.
WATERMARK_SQL = """with bm as (select batch_id, max(updated_at) as m from order_batches group by batch_id),
  marks as (select batch_id, max(m) over (order by batch_id rows between unbounded preceding and 1 preceding) as mark
            from bm),
  kept as (select b.* from order_batches b join marks k using (batch_id) where k.mark is null or b.updated_at > k.mark)
  select order_id, user_id, order_date, status, updated_at, channel, batch_id from (
    select *, row_number() over (partition by order_id order by batch_id desc, updated_at desc) as rn from kept)
  where rn = 1"""
