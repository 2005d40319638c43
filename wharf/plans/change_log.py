"""A rolling log of order changes: every load upserts its changes and expires old ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wharf.operators.upsert import latest_per_key, upsert
from wharf.plans.incremental import feed_batches
from wharf.sinks.retention import expire
from wharf.sinks.warehouse import KeyViolation, Warehouse
from wharf.sources.scan import read_table

KEY = ["order_id", "updated_at"]
COLUMNS = [*KEY, "user_id", "order_date", "status", "channel", "batch_id", "loaded_at"]


def roll(warehouse: Warehouse, run: int, batch: DataFrame, at: dt.datetime, keep: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Upsert ``batch`` into the log and drop changes that are ``keep`` old at ``at``, in one commit.

    A batch with a NULL in the key is refused before the log changes.  A run that
    was already committed changes nothing.
    """
    name = "order_changes"
    exists = warehouse.exists(name)
    if exists and run <= warehouse.props(name)["props"]["run"]:
        return warehouse.read(name)
    if not batch.where(" or ".join(f"{c} is null" for c in KEY)).isEmpty():
        raise KeyViolation(f"{name}: batch has a NULL key {KEY}")
    rows = latest_per_key(expire(batch, "updated_at", keep, at), KEY, ["batch_id", "loaded_at"])
    if exists:
        rows = upsert(expire(warehouse.read(name), "updated_at", keep, at), rows, KEY)
    return warehouse.write(name, rows, key=KEY, key_verified=True, props={"run": run})


def rolling_order_changes(spark: SparkSession, data_dir: str, eve: dt.datetime = dt.datetime(2026, 1, 4, 3)) -> DataFrame:
    """One run per load batch of the order feed, each at the hour of ``eve``; returns the log after the last."""
    warehouse = Warehouse.in_shared_dir(spark, "change-log")
    for run, batch in feed_batches(read_table(spark, data_dir, "order_batches"), COLUMNS):
        log = roll(warehouse, run, batch, eve + dt.timedelta(days=run))
    return log


# ---------------------------------------- expected result as SQL (DuckDB)
ROLLING_ORDER_CHANGES_SQL = """select order_id, updated_at, user_id, order_date, status, channel, batch_id, loaded_at from (
    select *, row_number() over (partition by order_id, updated_at order by batch_id desc) as rn from order_batches)
  where rn = 1 and updated_at + interval 30 day > timestamp '2026-01-04 03:00:00' + to_days((select max(batch_id)::int from order_batches))"""
