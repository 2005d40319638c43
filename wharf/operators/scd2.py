"""Type-2 history (snapshots): versions of each business key over time.

A snapshot run compares the source as it is now with the open versions of
the history and emits, from one full outer join on the business key:

* unchanged keys: the open version stays open;
* changed keys: the open version is closed and a new one opens;
* new keys (or keys whose open version is a deletion marker): a new version opens;
* keys gone from the source: left alone, closed (``invalidate``), or closed
  with a deletion marker opened in their place (``new_record``).

A row "changed" under the ``check`` strategy when any checked column
differs, NULL equal to NULL; under ``timestamp`` when its updated-at value
is later than the open version's start.  The ``check`` strategy dates versions
by the run, or by the source's updated-at value where one is named.

Version ids are the MD5 of the key(s) and the version start as text,
joined by '|', so re-running a run gives the same ids.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F
from wharf.functions.dates import ntz

STRATEGIES = ("check", "timestamp")
HARD_DELETES = ("ignore", "invalidate", "new_record")


@dataclass(frozen=True)
class SnapshotSpec:
    """How a history is kept.

    ``check_cols`` is a list of columns or ``'all'`` (every source column
    except the key).  ``open_until`` replaces NULL as the end of open
    versions.  With ``null_keys`` parts of the key may be NULL, and NULL equals
    NULL.  The metadata column names can be renamed.
    """

    key: tuple[str, ...]
    strategy: str = "check"
    check_cols: tuple[str, ...] | str = "all"
    updated_at: str | None = None
    hard_deletes: str = "ignore"
    open_until: dt.datetime | None = None
    null_keys: bool = False
    names: dict = field(default_factory=lambda: {
        "scd_id": "scd_id", "scd_updated_at": "scd_updated_at", "valid_from": "valid_from",
        "valid_to": "valid_to", "is_deleted": "is_deleted"})

    def __post_init__(self):
        if self.strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}")
        if self.hard_deletes not in HARD_DELETES:
            raise ValueError(f"hard_deletes must be one of {HARD_DELETES}")
        if self.strategy == "timestamp" and not self.updated_at:
            raise ValueError("the timestamp strategy needs an updated_at column")

    @property
    def replaces_versions(self) -> bool:
        """Whether a new version can have the id of an older one, which it then replaces."""
        return self.strategy == "check" and self.updated_at is not None

    def same_key(self, left: list[Column], right: list[Column]) -> Column:
        """Join condition between two sets of key columns."""
        parts = [a.eqNullSafe(b) if self.null_keys else a == b for a, b in zip(left, right)]
        return functools.reduce(Column.__and__, parts)

    @property
    def meta(self) -> list[str]:
        cols = [self.names[k] for k in ("scd_updated_at", "valid_from", "valid_to")]
        if self.hard_deletes == "new_record":
            cols.append(self.names["is_deleted"])
        return cols


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a zone-less timestamp, built from its fields."""
    t = F.col(c) if isinstance(c, str) else c
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint") % 1_000_000
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d.%06d", F.year(t), F.month(t), F.dayofmonth(t),
                           F.hour(t), F.minute(t), F.second(t), micros)


def version_id(parts: list[Column]) -> Column:
    """MD5 hex of the parts as text joined by '|', a NULL part counting as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def key_and_time_id(key: list[Column], ts: Column) -> Column:
    return version_id([k.cast("string") for k in key] + [timestamp_text(ts)])


def is_open(spec: SnapshotSpec, valid_to: Column) -> Column:
    """One open test everywhere: NULL end, or the configured far-future end."""
    if spec.open_until is None:
        return valid_to.isNull()
    return valid_to.isNull() | (valid_to == ntz(spec.open_until))


def _open_end(spec: SnapshotSpec) -> Column:
    if spec.open_until is None:
        return F.lit(None).cast("timestamp_ntz")
    return ntz(spec.open_until)


def _checked(spec: SnapshotSpec, source_cols: list[str]) -> list[str]:
    if spec.check_cols == "all":
        return [c for c in source_cols if c not in spec.key]
    return list(spec.check_cols)


def initial_history(source: DataFrame, t: dt.datetime, spec: SnapshotSpec) -> DataFrame:
    """First run: every source row becomes an open version."""
    n = spec.names
    start = F.col(spec.updated_at).cast("timestamp_ntz") if spec.updated_at else ntz(t)
    if spec.replaces_versions:
        start = F.coalesce(start, ntz(t))
    payload = list(source.columns)
    cols = [key_and_time_id([F.col(k) for k in spec.key], start).alias(n["scd_id"]),
            *[F.col(c) for c in payload],
            start.alias(n["scd_updated_at"]), start.alias(n["valid_from"]), _open_end(spec).alias(n["valid_to"])]
    if spec.hard_deletes == "new_record":
        cols.append(F.lit(False).alias(n["is_deleted"]))
    return source.select(*cols)


def history_columns(spec: SnapshotSpec, payload: list[str]) -> list[str]:
    return [spec.names["scd_id"], *payload, *spec.meta]


def _compare(open_versions: DataFrame, source: DataFrame, t: dt.datetime, spec: SnapshotSpec,
             last_closed: DataFrame | None):
    """The full outer join of open versions and source, with per-key outcome flags."""
    n = spec.names
    hist_payload = [c for c in open_versions.columns if c not in (n["scd_id"], *spec.meta)]
    src_payload = list(source.columns)
    payload = src_payload + [c for c in hist_payload if c not in src_payload]
    added = [c for c in src_payload if c not in hist_payload]

    o = open_versions.select(*[F.col(c).alias(f"o__{c}") for c in open_versions.columns],
                             F.lit(True).alias("o__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in src_payload], F.lit(True).alias("s__present"))
    def key(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}__{k}") for k in spec.key]

    j = o.join(s, spec.same_key(key("o"), key("s")), "full_outer")
    if last_closed is not None:
        lc = last_closed.select(*[F.col(k).alias(f"l__{k}") for k in spec.key], F.col("last_closed").alias("l__last"))
        present = [F.when(F.col("s__present"), a).otherwise(b) for a, b in zip(key("s"), key("o"))]
        j = j.join(lc, spec.same_key(present, key("l")), "left")

    has_o = F.col("o__present").isNotNull()
    has_s = F.col("s__present").isNotNull()
    o_deleted = F.coalesce(F.col(f"o__{n['is_deleted']}"), F.lit(False)) \
        if spec.hard_deletes == "new_record" else F.lit(False)
    t_lit = ntz(t)

    if spec.strategy == "check":
        checked = _checked(spec, src_payload)
        diff = F.lit(False)
        for c in checked:
            if c in added:
                # A checked column the history lacks counts as a change for every key.
                diff = diff | F.lit(True)
            elif c in hist_payload:
                diff = diff | ~F.col(f"o__{c}").eqNullSafe(F.col(f"s__{c}"))
        changed = diff
        live_start = t_lit
        if spec.updated_at:  # a row without a source time is dated by the run
            live_start = F.coalesce(F.col(f"s__{spec.updated_at}").cast("timestamp_ntz"), t_lit)
        replace_at = live_start
    else:
        src_time = F.col(f"s__{spec.updated_at}").cast("timestamp_ntz")
        changed = F.coalesce(src_time > F.col(f"o__{n['valid_from']}"), F.lit(False))  # no source time: no change seen
        # A key coming back after a deletion restarts at its source time only
        # if that is later than the deletion; otherwise at the run time, so
        # version ids never repeat and versions never overlap.
        floor = F.col("l__last") if last_closed is not None else F.lit(None).cast("timestamp_ntz")
        floor = F.when(has_o & o_deleted, F.col(f"o__{n['valid_from']}")).otherwise(floor)
        live_start = F.when(floor.isNotNull() & (src_time <= floor), t_lit).otherwise(src_time)
        replace_at = F.when(o_deleted, live_start).otherwise(src_time)

    gone_closes = F.lit(spec.hard_deletes in ("invalidate", "new_record"))
    new_live = has_s & (~has_o | o_deleted | (has_o & changed))
    close_replaced = has_o & has_s & (o_deleted | changed)
    close_gone = has_o & ~has_s & ~o_deleted & gone_closes
    tombstone = close_gone & F.lit(spec.hard_deletes == "new_record")
    flags = {
        "has_o": has_o, "has_s": has_s, "o_deleted": o_deleted, "changed": changed,
        "new_live": new_live, "close_replaced": close_replaced, "close_gone": close_gone,
        "tombstone": tombstone, "live_start": live_start, "replace_at": replace_at, "t": t_lit,
    }
    return j, flags, payload, src_payload, hist_payload


def _version_struct(spec: SnapshotSpec, payload: list[str], types: dict, role: str, emit: Column,
                    prefix_for: dict, meta: dict) -> Column:
    """One candidate output row; every candidate has the same field names and types."""
    n = spec.names
    fields = [F.coalesce(emit, F.lit(False)).alias("__emit"), F.lit(role).alias("__role"),
              meta["scd_id"].cast("string").alias(n["scd_id"])]
    for c in payload:
        p = prefix_for.get(c)
        value = F.col(f"{p}__{c}") if p else F.lit(None)
        fields.append(value.cast(types[c]).alias(c))
    fields += [meta[k].cast("timestamp_ntz").alias(n[k]) for k in ("scd_updated_at", "valid_from", "valid_to")]
    if spec.hard_deletes == "new_record":
        fields.append(meta["is_deleted"].cast("boolean").alias(n["is_deleted"]))
    return F.struct(*fields)


def snapshot_step(open_versions: DataFrame, source: DataFrame, t: dt.datetime, spec: SnapshotSpec,
                  last_closed: DataFrame | None = None) -> DataFrame:
    """One run over the open versions: rows tagged ``__role`` 'open' (the next open set) or 'closed'.

    ``last_closed`` (key columns and ``last_closed``) gives, for keys with no
    open version, the end of their latest version; it is only needed by the
    timestamp strategy when deletes close versions.
    """
    n = spec.names
    j, f, payload, src_payload, hist_payload = _compare(open_versions, source, t, spec, last_closed)
    types = {fld.name: fld.dataType for fld in source.schema.fields}
    types.update({fld.name: fld.dataType for fld in open_versions.schema.fields if fld.name not in types})

    def typed(prefix_for):
        return {c: prefix_for.get(c) for c in payload}

    def version(role, emit, prefix_for, meta):
        return _version_struct(spec, payload, types, role, emit, typed(prefix_for), meta)

    from_o = {c: "o" for c in hist_payload}
    from_s = {c: "s" for c in src_payload}
    o_meta = {k: F.col(f"o__{n[k]}") for k in ("scd_id", "scd_updated_at", "valid_from", "valid_to")}
    o_meta["is_deleted"] = F.col(f"o__{n['is_deleted']}") if spec.hard_deletes == "new_record" else F.lit(False)
    open_end = _open_end(spec)

    keep = version("open", f["has_o"] & ~f["close_replaced"] & ~f["close_gone"], from_o, o_meta)
    closed_meta = dict(o_meta)
    closed_meta["valid_to"] = F.when(f["close_gone"], f["t"]).otherwise(f["replace_at"])
    start = f["live_start"]
    # A new version with the open one's id takes its place.
    takes_place = F.lit(spec.replaces_versions) & f["close_replaced"] & (F.col(f"o__{n['valid_from']}") == start)
    closed = version("closed", (f["close_replaced"] & ~takes_place) | f["close_gone"], from_o, closed_meta)
    live_meta = {"scd_id": key_and_time_id([F.col(f"s__{k}") for k in spec.key], start),
                 "scd_updated_at": start, "valid_from": start, "valid_to": open_end,
                 "is_deleted": F.lit(False)}
    live = version("open", f["new_live"], from_s, live_meta)
    tomb_meta = {"scd_id": version_id([F.col(f"o__{n['scd_id']}"), timestamp_text(f["t"])]),
                 "scd_updated_at": f["t"], "valid_from": f["t"], "valid_to": open_end,
                 "is_deleted": F.lit(True)}
    tomb = version("open", f["tombstone"], from_o, tomb_meta)

    rows = j.select(F.inline(F.filter(F.array(keep, closed, live, tomb), lambda x: x["__emit"])))
    return rows.select("__role", *history_columns(spec, payload))


def snapshot_changes(open_versions: DataFrame, source: DataFrame, t: dt.datetime, spec: SnapshotSpec,
                     last_closed: DataFrame | None = None) -> DataFrame:
    """The change set of a run: one row per key inserted, updated or deleted, with ``change_at``.

    Payload comes from the source row for inserts and updates and from the
    open version for deletes.
    """
    j, f, payload, src_payload, hist_payload = _compare(open_versions, source, t, spec, last_closed)
    change_type = (F.when(f["has_s"] & (~f["has_o"] | f["o_deleted"]), F.lit("insert"))
                   .when(f["has_s"] & f["changed"], F.lit("update"))
                   .when(f["close_gone"], F.lit("delete")))
    cols = []
    for c in payload:
        s_val = F.col(f"s__{c}") if c in src_payload else F.lit(None)
        o_val = F.col(f"o__{c}") if c in hist_payload else F.lit(None)
        cols.append(F.when(f["has_s"], s_val).otherwise(o_val).alias(c))
    keys = [c for c in payload if c in spec.key]
    out = j.select(change_type.alias("change_type"), *cols, f["t"].alias("change_at"))
    out = out.where(F.col("change_type").isNotNull())
    return out.select(*keys, "change_type", *[c for c in payload if c not in keys], "change_at")


def split_history(history: DataFrame, spec: SnapshotSpec) -> tuple[DataFrame, DataFrame]:
    """(open versions, closed versions) of a history table."""
    open_test = is_open(spec, F.col(spec.names["valid_to"]))
    return history.where(open_test), history.where(~open_test)


def last_close_per_key(closed: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """For each key with closed versions, the end of its latest version."""
    return closed.groupBy(*spec.key).agg(F.max(spec.names["valid_to"]).alias("last_closed"))

