"""Order history (snapshots) from weekly full images of the orders source.

History is stored as two tables: the open versions (at most one per key,
rewritten by every run) and the closed versions (append-only, one committed
segment per run).  A run therefore rewrites only what can still change and
never touches closed history.  The open table records the run number and
run time with each version; readers take closed segments up to that run,
so a run stopped between its two writes is invisible, and redoing it
rewrites the same segment.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from wharf.operators import scd2
from wharf.operators.checks import KeyViolation, primary_key
from wharf.operators.upsert import latest_per_key
from wharf.sinks.warehouse import Warehouse
from wharf.sources.scan import read_table
from wharf.functions.dates import ntz

IMAGE_COLUMNS = ["order_id", "customer_id", "order_date", "status", "amount", "updated_at"]
FAR_FUTURE = dt.datetime(9999, 12, 31)


class RunOrderError(ValueError):
    """A snapshot run time is not later than the previous run's."""


class History:
    """A type-2 history table kept by snapshot runs.

    With ``clustered``, open versions are stored in clusters by key, so that
    a run over a source clustered alike shuffles neither.  Version ids are then
    left out of the files where they follow from key and start: they are most
    of a version's bytes.
    """

    def __init__(self, warehouse: Warehouse, name: str, spec: scd2.SnapshotSpec, clustered: bool = False):
        self.wh, self.name, self.spec = warehouse, name, spec
        self.cluster_by = list(spec.key) if clustered else []
        self.leaves_ids_out = clustered and spec.hard_deletes != "new_record"

    @property
    def open_name(self) -> str:
        return f"{self.name}__open"

    @property
    def closed_name(self) -> str:
        return f"{self.name}__closed"

    def last_run(self) -> tuple[int, dt.datetime] | None:
        if not self.wh.exists(self.open_name):
            return None
        props = self.wh.props(self.open_name)["props"]
        return props["run"], dt.datetime.fromisoformat(props["t"])

    def open_versions(self) -> DataFrame:
        return self._with_ids(self.wh.read(self.open_name))

    def _with_ids(self, versions: DataFrame) -> DataFrame:
        names = self.spec.names
        if names["scd_id"] in versions.columns:
            return versions
        version_id = scd2.key_and_time_id([F.col(k) for k in self.spec.key], F.col(names["valid_from"]))
        return versions.select(version_id.alias(names["scd_id"]), "*")

    def _stored(self, versions: DataFrame) -> DataFrame:
        return versions.drop(self.spec.names["scd_id"]) if self.leaves_ids_out else versions

    def _closed_segments(self) -> list[int]:
        """Segments that belong to committed runs, as the open table's record names them."""
        return self.wh.props(self.open_name)["props"].get("closed", []) if self.wh.exists(self.open_name) else []

    @property
    def closed_base_name(self) -> str:
        return f"{self.name}__closed_base"

    def _compacted_through(self) -> int:
        if not self.wh.exists(self.closed_base_name):
            return 0
        return self.wh.props(self.closed_base_name)["props"]["through"]

    def closed_versions(self) -> DataFrame | None:
        """Closed versions: the compacted base plus the segments of later committed runs."""
        last = self.last_run()
        if last is None:
            return None
        schema = self.wh.read(self.open_name).schema
        through = self._compacted_through()
        replaces = self.spec.replaces_versions
        newer = self.wh.read_segments(self.closed_name, upto=last[0], schema=schema, after=through,
                                      only=self._closed_segments(), number_as="__run" if replaces else None)
        newer = None if newer is None else self._with_ids(newer)
        base = self.wh.read(self.closed_base_name) if through else None
        if base is None or newer is None:
            closed = newer if base is None else base
        else:
            closed = base.unionByName(newer, allowMissingColumns=True)
        if closed is None or not replaces:
            return closed
        # Of the versions with one id the latest run's counts, which may also be open by now.
        version = [self.spec.names["scd_id"]]
        if "__run" in closed.columns:
            closed = latest_per_key(closed.fillna(0, ["__run"]), version, ["__run"]).drop("__run")
        return closed.join(self.open_versions().select(*version), version, "left_anti")

    def compact(self) -> None:
        """Fold the closed segments of all committed runs into a new closed base.

        Later reads list one base plus the newer segments, however many runs
        have passed.  Closed versions never change, so the base is their
        union; segments stay in place and are simply no longer read.
        """
        last = self.last_run()
        if last is None or last[0] <= self._compacted_through():
            return
        closed = self.closed_versions()
        if closed is None:
            return
        self.wh.write(self.closed_base_name, closed, key=[self.spec.names["scd_id"]], key_verified=True,
                      props={"through": last[0]})

    def read(self) -> DataFrame:
        """Every version, closed and open."""
        opened = self.open_versions()
        closed = self.closed_versions()
        if closed is None:
            return opened
        return closed.unionByName(opened, allowMissingColumns=True).select(*opened.columns)

    def run(self, source: DataFrame, t: dt.datetime) -> None:
        """One snapshot run of ``source`` (one row per key) at run time ``t``."""
        spec = self.spec
        last = self.last_run()
        if last is not None and t <= last[1]:
            raise RunOrderError(f"run time {t} is not later than the previous run at {last[1]}")
        keys = source.select(*spec.key)
        repeated = keys.groupBy(*spec.key).count().where("count > 1") if spec.null_keys else primary_key(keys, list(spec.key))
        if not repeated.isEmpty():
            raise KeyViolation(f"source repeats or lacks keys {list(spec.key)}")
        # A run that stopped between its two commits leaves a segment behind.  Its number is
        # never used again, and the open table's record decides which segments count.
        run = max([0 if last is None else last[0], *self.wh.segments(self.closed_name)]) + 1
        props = {"run": run, "t": t.isoformat(), "closed": []}
        if last is None:
            self.wh.write(self.open_name, self._stored(scd2.initial_history(source, t, spec)), key=list(spec.key),
                          key_verified=True, props=props, cluster_by=self.cluster_by)
            return
        opened = self.open_versions()
        last_closed = None
        if spec.strategy == "timestamp" and spec.hard_deletes != "ignore":
            closed = self.closed_versions()
            if closed is not None:
                def key(df: DataFrame) -> list[Column]:
                    return [df[k] for k in spec.key]

                returning = keys.join(opened, spec.same_key(key(keys), key(opened)), "left_anti")
                last_closed = scd2.last_close_per_key(
                    closed.join(returning, spec.same_key(key(closed), key(returning)), "left_semi"), spec)
        step = self._stored(scd2.snapshot_step(opened, source, t, spec, last_closed))
        props["closed"] = [*self._closed_segments(), run]
        # One pass writes both outcomes; the closed segment is committed
        # first, then the open version, whose record names it and completes the run.
        scratch = self.wh.scratch_folder(self.name)
        try:
            self.wh.write_files(step, scratch, ["__role"], self.cluster_by)
            schema = T.StructType([f for f in step.schema.fields if f.name != "__role"])
            self.wh.commit_segment_folder(self.closed_name, props["run"], f"{scratch}/__role=closed", schema)
            # Kept and new open versions are disjoint by key and the source's
            # keys were checked above, so the open set is keyed by construction.
            self.wh.commit_folder(self.open_name, f"{scratch}/__role=open", schema, key=list(spec.key),
                                  props=props, cluster_by=self.cluster_by)
        finally:
            self.wh.discard(scratch)

    def run_all(self, images: Iterable[tuple[dt.datetime, DataFrame]], compact_every: int | None = None) -> DataFrame:
        """Run every image later than the last run, in order; return the history.

        With ``compact_every``, closed versions are compacted whenever that
        many runs have passed since the last compaction.
        """
        last = self.last_run()
        for t, rows in images:
            if last is not None and t <= last[1]:
                continue
            self.run(rows, t)
            if compact_every and self.last_run()[0] - self._compacted_through() >= compact_every:
                self.compact()
        return self.read()


# ------------------------------------------------------------------ images
def image_times(images: DataFrame) -> list[dt.datetime]:
    """The image times in order (a short list: one per weekly copy)."""
    return [r[0] for r in images.select("image_at").distinct().orderBy("image_at").collect()]


def split_images(images: DataFrame, columns: list[str] | None = None) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """``(image_at, rows)`` per image in time order; each read prunes to one image."""
    cols = columns or [c for c in IMAGE_COLUMNS if c in images.columns]
    for t in image_times(images):
        yield t, images.where(F.col("image_at") == ntz(t)).select(*cols)


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_images")


def order_spec(**kwargs) -> scd2.SnapshotSpec:
    return scd2.SnapshotSpec(key=("order_id",), **kwargs)


def build_history(spark: SparkSession, images: Iterable[tuple[dt.datetime, DataFrame]],
                  spec: scd2.SnapshotSpec, label: str = "history") -> DataFrame:
    """Run each image as one snapshot run into a new history table; return every version."""
    history = History(Warehouse.in_shared_dir(spark, label), "orders_snapshot", spec)
    return history.run_all(images)


def _out(history: DataFrame, spec: scd2.SnapshotSpec) -> DataFrame:
    cols = ["scd_id", *IMAGE_COLUMNS, "scd_updated_at", "valid_from", "valid_to"]
    if spec.hard_deletes == "new_record":
        cols.append("is_deleted")
    return history.select(*cols)


def _history_job(spark: SparkSession, data_dir: str, spec: scd2.SnapshotSpec) -> DataFrame:
    return _out(build_history(spark, split_images(_images(spark, data_dir)), spec), spec)


def orders_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history: a new version whenever any column changes; absent orders left alone."""
    return _history_job(spark, data_dir, order_spec())


def orders_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history driven by the source's updated_at."""
    return _history_job(spark, data_dir, order_spec(strategy="timestamp", updated_at="updated_at"))


def orders_snapshot_timestamp_invalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp history that also closes vanished orders and reopens returning ones."""
    return _history_job(spark, data_dir, order_spec(strategy="timestamp", updated_at="updated_at",
                                                    hard_deletes="invalidate"))


def orders_snapshot_check_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history that versions only changes of status or amount."""
    return _history_job(spark, data_dir, order_spec(check_cols=("status", "amount")))


def orders_snapshot_invalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history that closes an order's version when it vanishes from the source."""
    return _history_job(spark, data_dir, order_spec(hard_deletes="invalidate"))


def orders_snapshot_new_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history that records vanished orders as deleted-flag versions."""
    return _history_job(spark, data_dir, order_spec(hard_deletes="new_record"))


def orders_snapshot_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history whose open versions end at 9999-12-31 instead of NULL."""
    return _history_job(spark, data_dir, order_spec(open_until=FAR_FUTURE))


def orders_snapshot_check_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history that compares all columns but dates each version by the source's updated_at."""
    return _history_job(spark, data_dir, order_spec(updated_at="updated_at"))


def buyer_order_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order histories keyed by buyer and order together, one for each way to treat vanished rows.

    An order that changes hands vanishes under one key and appears under another;
    orders without a buyer have a key of their own.
    """
    columns = ["customer_id", "order_id", *[c for c in IMAGE_COLUMNS if c not in ("customer_id", "order_id")]]
    images = list(split_images(_images(spark, data_dir), columns))
    histories = []
    for mode in scd2.HARD_DELETES:
        spec = scd2.SnapshotSpec(key=("customer_id", "order_id"), hard_deletes=mode, null_keys=True)
        history = build_history(spark, images, spec)
        deleted = F.col("is_deleted") if mode == "new_record" else F.lit(False).alias("is_deleted")
        histories.append(history.select(F.lit(mode).alias("delete_mode"), "scd_id", *columns, "scd_updated_at",
                                        "valid_from", "valid_to", deleted))
    return functools.reduce(DataFrame.unionByName, histories)


def snapshot_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first run alone: the earliest image as a history of open versions, keyed by scd_id."""
    images = _images(spark, data_dir)
    first = images.agg(F.min("image_at")).first()[0]
    spec = order_spec()
    wh = Warehouse.in_shared_dir(spark, "history")
    rows = images.where(F.col("image_at") == ntz(first)).select(*IMAGE_COLUMNS)
    return _out(wh.write("orders_snapshot", scd2.initial_history(rows, first, spec), key=["scd_id"]), spec)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set of the last run against the invalidating history built from the earlier images."""
    images = _images(spark, data_dir)
    runs = list(split_images(images))
    spec = order_spec(hard_deletes="invalidate")
    history = History(Warehouse.in_shared_dir(spark, "history"), "orders_snapshot", spec)
    history.run_all(runs[:-1])
    t, last_image = runs[-1]
    return scd2.snapshot_changes(history.open_versions(), last_image, t, spec)


def snapshot_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version id of every imaged order row: hash of order_id and updated_at."""
    images = read_table(spark, data_dir, "order_images", ["image_at", "order_id", "updated_at"])
    return images.select("image_at", "order_id",
                         scd2.key_and_time_id([F.col("order_id")], F.col("updated_at")).alias("scd_id"))


def orders_as_of(spark: SparkSession, data_dir: str, offset: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """The orders as they stood at each image time plus ``offset``, read from the invalidating history.

    The moments are a short list (one per image), so each version is
    expanded to the moments it covers with a generator, not a join.
    """
    images = _images(spark, data_dir)
    moments = [t + offset for t in image_times(images)]
    spec = order_spec(hard_deletes="invalidate")
    history = build_history(spark, split_images(images), spec)
    return point_in_time(history, moments)


def point_in_time(history: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """One row per version and moment it was valid at: valid_from <= m < valid_to (open: no end)."""
    arr = F.array(*[ntz(m) for m in moments])
    covered = F.filter(arr, lambda m: (F.col("valid_from") <= m) & (F.col("valid_to").isNull() | (F.col("valid_to") > m)))
    return history.select(F.explode(covered).alias("as_of"), *IMAGE_COLUMNS)


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time each order spent in each status across the imaged weeks."""
    images = _images(spark, data_dir)
    end = images.agg(F.max("image_at")).first()[0]
    history = build_history(spark, split_images(images), order_spec(hard_deletes="invalidate"))
    return status_durations(history, end)


def status_durations(history: DataFrame, end: dt.datetime) -> DataFrame:
    """Per key and non-NULL status: summed version spans in microseconds and the version count."""
    from wharf.functions.dates import epoch_micros

    stop = F.coalesce(F.col("valid_to"), ntz(end))
    span = epoch_micros(stop) - epoch_micros("valid_from")
    return (history.where(F.col("status").isNotNull())
            .groupBy("order_id", "status")
            .agg(F.sum(span).cast("bigint").alias("duration_us"), F.count(F.lit(1)).alias("n_versions")))


def versions_from_changes(changes: DataFrame, values: list[str]) -> DataFrame:
    """Every version of every order from all its changes at once, however late each was delivered.

    A version opens at an order's first change and wherever one of ``values``
    differs from the change just before it in ``updated_at`` order; it ends
    where the next one opens.  Of changes with the same order and time the one
    of the latest batch counts.  Both windows use one shuffle by order.
    """
    timeline = Window.partitionBy("order_id").orderBy("updated_at")
    now = F.struct(*values)
    dated = latest_per_key(changes.select("order_id", "updated_at", *values, "batch_id"),
                           ["order_id", "updated_at"], ["batch_id"])
    opened = (dated.withColumn("before", F.lag(now).over(timeline))
              .where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before"))))
    return opened.select(scd2.key_and_time_id([F.col("order_id")], F.col("updated_at")).alias("scd_id"),
                         "order_id", *values, F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(timeline).alias("valid_to"))


def order_history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order history from the whole change feed and store it, keyed by version id."""
    versions = versions_from_changes(read_table(spark, data_dir, "order_batches"), ["user_id", "order_date", "status"])
    return Warehouse.in_shared_dir(spark, "history").write("orders_from_feed", versions, key=["scd_id"])


# ---------------------------------------- expected results as SQL (DuckDB)
ORDER_HISTORY_FROM_FEED_SQL = """with c as (
    select * from (select *, row_number() over (partition by order_id, updated_at order by batch_id desc) as rn
                   from order_batches) where rn = 1),
  p as (select *, row_number() over w as n, lag(user_id) over w as p_user_id, lag(order_date) over w as p_order_date,
          lag(status) over w as p_status from c window w as (partition by order_id order by updated_at)),
  v as (select * from p where n = 1 or user_id is distinct from p_user_id or order_date is distinct from p_order_date
          or status is distinct from p_status)
  select md5(cast(order_id as varchar) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id, order_id,
    user_id, order_date, status, updated_at as valid_from,
    lead(updated_at) over (partition by order_id order by updated_at) as valid_to from v"""
VERSION_IDS_SQL = """select image_at, order_id,
  md5(cast(order_id as varchar) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id
  from order_images"""
SNAPSHOT_INIT_SQL = """select md5(cast(order_id as varchar) || '|' || strftime(image_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id,
  order_id, customer_id, order_date, status, amount, updated_at, image_at as scd_updated_at, image_at as valid_from,
  cast(null as timestamp) as valid_to
  from order_images where image_at = (select min(image_at) from order_images)"""

# A version starts at a key's first appearance or where its checked values differ from the
# previous appearance; absent keys stay open.
_CHANGES_ALL = """customer_id is distinct from p_customer_id or order_date is distinct from p_order_date
  or status is distinct from p_status or amount is distinct from p_amount or updated_at is distinct from p_updated_at"""
_APPEARANCES = """select *, row_number() over w as rn, lag(customer_id) over w as p_customer_id,
    lag(order_date) over w as p_order_date, lag(status) over w as p_status, lag(amount) over w as p_amount,
    lag(updated_at) over w as p_updated_at, lag(image_no) over w as p_image_no
  from (select *, dense_rank() over (order by image_at) as image_no from order_images)
  window w as (partition by order_id order by image_at)"""


def _kept_open_sql(changed: str, open_end: str) -> str:
    return f"""with a as ({_APPEARANCES}),
  v as (select *, lead(image_at) over (partition by order_id order by image_at) as next_start
        from a where rn = 1 or {changed})
  select md5(cast(order_id as varchar) || '|' || strftime(image_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id,
    order_id, customer_id, order_date, status, amount, updated_at, image_at as scd_updated_at,
    image_at as valid_from, {open_end} as valid_to from v"""


ORDERS_SNAPSHOT_SQL = _kept_open_sql(_CHANGES_ALL, "next_start")
CHECK_COLS_SNAPSHOT_SQL = _kept_open_sql(
    "status is distinct from p_status or amount is distinct from p_amount", "next_start")
SENTINEL_SNAPSHOT_SQL = _kept_open_sql(_CHANGES_ALL, "coalesce(next_start, timestamp '9999-12-31 00:00:00')")

# With invalidation a version is a run of consecutive images with equal values; it ends at the
# image after its last appearance (the key is gone there, or a new version starts).
_INVALIDATE_VERSIONS = f"""with a as ({_APPEARANCES}),
  s as (select *, sum(case when rn = 1 or image_no <> p_image_no + 1 or {_CHANGES_ALL} then 1 else 0 end)
          over (partition by order_id order by image_at) as version_no from a),
  v as (select order_id, version_no, min(image_at) as valid_from, max(image_no) as last_no,
          any_value(customer_id order by image_at) as customer_id, any_value(order_date order by image_at) as order_date,
          any_value(status order by image_at) as status, any_value(amount order by image_at) as amount,
          any_value(updated_at order by image_at) as updated_at
        from s group by order_id, version_no),
  images as (select distinct image_at, dense_rank() over (order by image_at) as image_no from order_images),
  hist as (select v.*, i.image_at as valid_to from v left join images i on i.image_no = v.last_no + 1)"""
INVALIDATE_SNAPSHOT_SQL = _INVALIDATE_VERSIONS + """
  select md5(cast(order_id as varchar) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) as scd_id,
    order_id, customer_id, order_date, status, amount, updated_at, valid_from as scd_updated_at, valid_from, valid_to
  from hist"""
ORDERS_AS_OF_SQL = _INVALIDATE_VERSIONS + """,
  moments as (select distinct image_at + interval 3 day as m from order_images)
  select m as as_of, order_id, customer_id, order_date, status, amount, updated_at
  from hist join moments on valid_from <= m and (valid_to is null or valid_to > m)"""
STATUS_DURATIONS_SQL = _INVALIDATE_VERSIONS + """
  select order_id, status,
    sum(epoch_us(coalesce(valid_to, (select max(image_at) from order_images))) - epoch_us(valid_from)) as duration_us,
    count(*) as n_versions
  from hist where status is not null group by order_id, status"""

# Under the timestamp strategy the open version always starts at the greatest updated_at seen so
# far, so a version starts where an appearance's updated_at exceeds every earlier one.
TIMESTAMP_SNAPSHOT_SQL = """with a as (
    select *, row_number() over w as rn,
      max(updated_at) over (w rows between unbounded preceding and 1 preceding) as prev_max
    from order_images window w as (partition by order_id order by image_at)),
  v as (select *, lead(updated_at) over (partition by order_id order by image_at) as next_from
        from a where rn = 1 or updated_at > prev_max)
  select md5(cast(order_id as varchar) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id,
    order_id, customer_id, order_date, status, amount, updated_at, updated_at as scd_updated_at,
    updated_at as valid_from, next_from as valid_to from v"""

SNAPSHOT_CHANGES_SQL = _INVALIDATE_VERSIONS.replace(
    "from order_images", "from (select * from order_images where image_at < (select max(image_at) from order_images))"
) + """,
  opened as (select * from hist where valid_to is null),
  latest as (select * from order_images where image_at = (select max(image_at) from order_images))
  select coalesce(l.order_id, o.order_id) as order_id,
    case when o.order_id is null then 'insert' when l.order_id is null then 'delete' else 'update' end as change_type,
    case when l.order_id is null then o.customer_id else l.customer_id end as customer_id,
    case when l.order_id is null then o.order_date else l.order_date end as order_date,
    case when l.order_id is null then o.status else l.status end as status,
    case when l.order_id is null then o.amount else l.amount end as amount,
    case when l.order_id is null then o.updated_at else l.updated_at end as updated_at,
    (select max(image_at) from order_images) as change_at
  from opened o full outer join latest l on o.order_id = l.order_id
  where o.order_id is null or l.order_id is null
     or o.customer_id is distinct from l.customer_id or o.order_date is distinct from l.order_date
     or o.status is distinct from l.status or o.amount is distinct from l.amount
     or o.updated_at is distinct from l.updated_at"""

# With tombstones, each version closed because its key is gone is followed by a deleted-flag
# version from that moment until the key's next appearance.
NEW_RECORD_SNAPSHOT_SQL = _INVALIDATE_VERSIONS + """,
  live as (select *, md5(cast(order_id as varchar) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) as scd_id
           from hist),
  gone as (select l.*, (select min(a2.image_at) from a a2 where a2.order_id = l.order_id and a2.image_no > l.last_no)
                   as back_at
           from live l where l.valid_to is not null)
  select scd_id, order_id, customer_id, order_date, status, amount, updated_at, valid_from as scd_updated_at,
    valid_from, valid_to, false as is_deleted from live
  union all
  select md5(scd_id || '|' || strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f')), order_id, customer_id, order_date, status,
    amount, updated_at, valid_to, valid_to, back_at, true
  from gone where back_at is null or back_at > valid_to"""

# The timestamp strategy with invalidation depends on each key's state after every run (its open
# version's start and payload, and its last closing time), so it is stated as a recursion over the
# images; versions are the distinct open states, each ending where the state first changes.
TIMESTAMP_INVALIDATE_SNAPSHOT_SQL = """with recursive
  imgs as (select image_at, dense_rank() over (order by image_at) as k from (select distinct image_at from order_images)),
  rows as (select i.k, o.order_id, o.customer_id, o.order_date, o.status, o.amount, o.updated_at
           from order_images o join imgs i using (image_at)),
  keys as (select distinct order_id from order_images),
  state(k, order_id, f, customer_id, order_date, status, amount, updated_at, c) as (
    select 1, kk.order_id, r.updated_at, r.customer_id, r.order_date, r.status, r.amount, r.updated_at,
           cast(null as timestamp)
    from keys kk left join rows r on r.order_id = kk.order_id and r.k = 1
    union all
    select s.k + 1, s.order_id,
      case when r.order_id is null then null
           when s.f is null then case when s.c is null or r.updated_at > s.c then r.updated_at else t.image_at end
           when r.updated_at > s.f then r.updated_at else s.f end,
      case when r.order_id is not null and (s.f is null or r.updated_at > s.f) then r.customer_id else s.customer_id end,
      case when r.order_id is not null and (s.f is null or r.updated_at > s.f) then r.order_date else s.order_date end,
      case when r.order_id is not null and (s.f is null or r.updated_at > s.f) then r.status else s.status end,
      case when r.order_id is not null and (s.f is null or r.updated_at > s.f) then r.amount else s.amount end,
      case when r.order_id is not null and (s.f is null or r.updated_at > s.f) then r.updated_at else s.updated_at end,
      case when r.order_id is null and s.f is not null then t.image_at else s.c end
    from state s join imgs t on t.k = s.k + 1
    left join rows r on r.order_id = s.order_id and r.k = s.k + 1),
  versions as (select order_id, f, min(k) as k0, any_value(customer_id) as customer_id, any_value(order_date) as order_date,
                 any_value(status) as status, any_value(amount) as amount, any_value(updated_at) as updated_at
               from state where f is not null group by order_id, f),
  ends as (select v.order_id, v.f, min(s.k) as k1 from versions v join state s
             on s.order_id = v.order_id and s.k > v.k0 and s.f is distinct from v.f group by v.order_id, v.f)
  select md5(cast(v.order_id as varchar) || '|' || strftime(v.f, '%Y-%m-%d %H:%M:%S.%f')) as scd_id,
    v.order_id, v.customer_id, v.order_date, v.status, v.amount, v.updated_at, v.f as scd_updated_at,
    v.f as valid_from, coalesce(s.f, t.image_at) as valid_to
  from versions v left join ends e on e.order_id = v.order_id and e.f = v.f
  left join state s on s.order_id = e.order_id and s.k = e.k1
  left join imgs t on t.k = e.k1"""
