"""Streaming jobs: the change feed, payments and order images read as streams.

All sinks go through ``foreachBatch`` into the table store.  Every commit
is tied to the micro-batch (epoch) that produced it, so when a stopped
query restarts from its checkpoint and replays the last micro-batch, the
replay is recognised and skipped: each micro-batch lands exactly once, all
or nothing.  Queries run with ``availableNow``: they process what has arrived
and stop, which is how a scheduled streaming job catches up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from wharf.plans.incremental import MergeOnReadModel
from wharf.plans.feed import validate
from wharf.plans.history import History
from wharf.plans.shop import dollars, order_payment_totals, orders_with_totals, stg_payments
from wharf.sinks.warehouse import Warehouse
from wharf.functions.dates import ntz


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Run ``handle`` on every micro-batch of what has arrived, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------ order upserts
def upsert_micro_batches(stream: DataFrame, warehouse: Warehouse, name: str, key: list[str],
                         order_by: list[str], checkpoint: str, compact_every: int | None = 8,
                         append_new_columns: bool = False) -> DataFrame:
    """Upsert each micro-batch by ``key``: within it, the row greatest by ``order_by`` wins.

    The target is kept merge-on-read: a micro-batch appends its reduced rows
    as a segment that records its epoch (so its cost is its own size, and a
    replayed epoch finds its segment and is skipped); reads take each key's row
    from the latest one, and every ``compact_every`` epochs the state is folded
    into a new base.  With ``append_new_columns`` a stream restarted with a wider
    schema adds its columns to the target.
    """
    table = MergeOnReadModel(warehouse, name, key, latest_by=order_by, compact_every=compact_every,
                             append_new_columns=append_new_columns)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.run_epoch(checkpoint, epoch, batch)

    run_until_caught_up(stream, handle, checkpoint)
    return table.read()


# --------------------------------------------------------------- order mart
def order_mart_micro_batches(changes: DataFrame, payments: DataFrame, warehouse: Warehouse, checkpoint: str,
                             compact_every: int | None = 8) -> DataFrame:
    """Keep the order mart current from order changes and payments, whichever arrives first.

    Both streams feed one query, whose micro-batches update three tables in
    turn: each order's latest change, what has been paid per order so far (also
    for orders still unknown), and the mart rows of the orders touched.  Every
    table remembers the micro-batch it took last.  After a stop the first two
    skip what they have, and the mart rows are worked out again from them.
    """
    def table(name: str, order_by: list[str]) -> MergeOnReadModel:
        return MergeOnReadModel(warehouse, name, ["order_id"], latest_by=order_by, compact_every=compact_every)

    orders, paid, mart = table("orders", ["batch_id", "updated_at"]), table("paid", ["amount_cents"]), table("order_mart", ["status"])
    both = changes.select(F.struct("*").alias("change"), _nothing(payments).alias("payment")).unionByName(
        payments.where("order_id is not null").select(_nothing(changes).alias("change"), F.struct("*").alias("payment")))

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = batch.where("change is not null").select("change.*")
        new = order_payment_totals(stg_payments(batch.where("payment is not null").select("payment.*")))
        orders.run_epoch(checkpoint, epoch, changed)
        if paid.applied() is None:
            paid.run_epoch(checkpoint, epoch, new)
        else:
            sums = [F.sum(c).alias(c) for c in new.columns if c != "order_id"]
            paid.run_epoch(checkpoint, epoch, paid.read(new).unionByName(new).groupBy("order_id").agg(*sums))
        touched = changed.select("order_id").unionByName(new.select("order_id"))
        known = orders.read(touched).select("order_id", F.col("user_id").alias("customer_id"), "order_date", "status")
        mart.run_epoch(checkpoint, epoch, orders_with_totals(known, paid.read(touched)))

    run_until_caught_up(both, handle, checkpoint)
    return mart.read()


def _nothing(like: DataFrame) -> Column:
    """A NULL in place of a row of ``like``."""
    return F.lit(None).cast(like.schema)


# ----------------------------------------------------------- payment totals
def payment_totals(stream: DataFrame, warehouse: Warehouse, name: str, checkpoint: str) -> DataFrame:
    """Running per-order payment counts and totals; the running state lives in the checkpoint.

    The aggregation emits, per micro-batch, the new totals of the orders it
    touched (update mode); those rows replace the stored rows.
    """
    totals = (stream.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("amount_cents")))

    # Update mode emits one row per touched order and micro-batch; the latest epoch's row wins.
    table = MergeOnReadModel(warehouse, name, ["order_id"], latest_by=["n_payments"], compact_every=8)

    def handle(batch: DataFrame, epoch: int) -> None:
        table.run_epoch(checkpoint, epoch, batch)

    run_until_caught_up(totals, handle, checkpoint, output_mode="update")
    return table.read().select("order_id", "n_payments", dollars("amount_cents").alias("amount"))


# ------------------------------------------------------- feed validation
def quarantine_micro_batches(stream: DataFrame, customer_ids: DataFrame, warehouse: Warehouse,
                             checkpoint: str, clean: str = "order_changes_clean",
                             quarantine: str = "order_changes_quarantine") -> DataFrame:
    """Validate each micro-batch against the customers and append it to the clean or quarantine table.

    Each micro-batch's rows land as one segment of each table; a replayed
    micro-batch finds its segments committed and writes nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        segment, source = warehouse.next_segment(quarantine, checkpoint, epoch), {"stream": checkpoint, "epoch": epoch}
        if segment is None:
            return
        checked = validate(batch, customer_ids)
        scratch = warehouse.scratch_folder(clean)
        try:
            checked.withColumn("__accepted", F.col("reason").isNull()).write.partitionBy("__accepted").parquet(scratch)
            feed_only = T.StructType([f for f in checked.schema.fields if f.name != "reason"])
            # The quarantine segment is committed last and marks the micro-batch done.
            warehouse.commit_segment_folder(clean, segment, f"{scratch}/__accepted=true", feed_only, source)
            warehouse.commit_segment_folder(quarantine, segment, f"{scratch}/__accepted=false", checked.schema, source)
        finally:
            warehouse.discard(scratch)

    run_until_caught_up(stream, handle, checkpoint)
    good = warehouse.read_segments(clean)
    bad = warehouse.read_segments(quarantine)
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


# ------------------------------------------------------- snapshot images
def snapshot_micro_batches(stream: DataFrame, history: History, checkpoint: str,
                           columns: list[str]) -> DataFrame:
    """Run one snapshot step per image (``image_at`` value) of each micro-batch, in time order.

    The history records its last run time, so a replayed image is skipped.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        times = [r[0] for r in batch.select("image_at").distinct().orderBy("image_at").collect()]
        history.run_all((t, batch.where(F.col("image_at") == ntz(t)).select(*columns)) for t in times)

    run_until_caught_up(stream, handle, checkpoint)
    return history.read()


def arrived_schema(spark: SparkSession, path: str) -> DataFrame:
    """An empty frame with every column that the Parquet files below ``path`` have by now.

    A stream started with it reads columns that older files lack as NULL.
    """
    return spark.read.option("mergeSchema", "true").parquet(path).limit(0)


def file_stream(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``path`` (oldest first), with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
