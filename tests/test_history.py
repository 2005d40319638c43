"""Snapshot jobs against a plain-Python simulation of the history rules."""

import datetime as dt
import hashlib

import pandas as pd
import pytest

from wharf.plans import history as H
from tests.helpers import assert_same, data_dir, norm_rows, odd_dir

PAYLOAD = H.IMAGE_COLUMNS
CHECKED_ALL = ["customer_id", "order_date", "status", "amount", "updated_at"]


def _ts(v):
    return f"{v:%Y-%m-%d %H:%M:%S.%f}"


def _md5(*parts):
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def _load(folder):
    df = pd.read_parquet(f"{folder}/order_images.parquet")
    out = []
    for t, g in sorted(df.groupby("image_at"), key=lambda x: x[0]):
        rows = {}
        for r in g.itertuples(index=False):
            rows[r.order_id] = {c: (None if pd.isna(getattr(r, c)) else getattr(r, c)) for c in PAYLOAD}
            for c in ("updated_at",):
                rows[r.order_id][c] = pd.Timestamp(rows[r.order_id][c]).to_pydatetime()
        out.append((pd.Timestamp(t).to_pydatetime(), rows))
    return out


def simulate(images, strategy="check", checked=CHECKED_ALL, deletes="ignore", open_until=None):
    versions, open_by_key, last_close = [], {}, {}

    def new_version(row, start, deleted=False, scd_id=None):
        v = dict(row)
        v.update(scd_id=scd_id or _md5(str(row["order_id"]), _ts(start)), scd_updated_at=start,
                 valid_from=start, valid_to=None, is_deleted=deleted)
        versions.append(v)
        open_by_key[row["order_id"]] = v

    for run, (t, rows) in enumerate(images):
        for k, row in rows.items():
            o = open_by_key.get(k)
            src = row["updated_at"]
            if o is None:
                if strategy == "check":
                    start = t
                else:
                    start = src if (k not in last_close or src > last_close[k]) else t
                new_version(row, start)
            elif o["is_deleted"]:
                start = t if strategy == "check" else (src if src > o["valid_from"] else t)
                o["valid_to"] = start
                new_version(row, start)
            else:
                if strategy == "check":
                    changed = any(o[c] != row[c] for c in checked)
                    at = t
                else:
                    changed = src > o["valid_from"]
                    at = src
                if changed:
                    o["valid_to"] = at
                    new_version(row, at)
        if run and deletes != "ignore":
            for k, o in list(open_by_key.items()):
                if k in rows or o["is_deleted"]:
                    continue
                o["valid_to"] = t
                last_close[k] = t
                del open_by_key[k]
                if deletes == "new_record":
                    new_version({c: o[c] for c in PAYLOAD}, t, deleted=True, scd_id=_md5(o["scd_id"], _ts(t)))
    cols = ["scd_id", *PAYLOAD, "scd_updated_at", "valid_from", "valid_to"]
    if deletes == "new_record":
        cols.append("is_deleted")
    out = []
    for v in versions:
        if open_until is not None and v["valid_to"] is None:
            v["valid_to"] = open_until
        out.append(tuple(v[c] for c in cols))
    return cols, out


def _same(df, expected_cols, expected_rows):
    got = df.select(*expected_cols).collect()
    assert len(got) == len(expected_rows)
    assert norm_rows([tuple(r) for r in got]) == norm_rows(expected_rows)


CASES = [
    (H.orders_snapshot, {}),
    (H.orders_snapshot_check_cols, {"checked": ["status", "amount"]}),
    (H.orders_snapshot_invalidate, {"deletes": "invalidate"}),
    (H.orders_snapshot_new_record, {"deletes": "new_record"}),
    (H.orders_snapshot_sentinel, {"open_until": H.FAR_FUTURE}),
    (H.orders_snapshot_timestamp, {"strategy": "timestamp"}),
    (H.orders_snapshot_timestamp_invalidate, {"strategy": "timestamp", "deletes": "invalidate"}),
]


@pytest.mark.parametrize("job,rules", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_simulation(spark, job, rules):
    for folder in (data_dir("sf0.001"), odd_dir()):
        cols, rows = simulate(_load(folder), **rules)
        _same(job(spark, folder), cols, rows)


def test_history_laws(spark):
    from pyspark.sql import functions as F

    hist = H.orders_snapshot_timestamp_invalidate(spark, data_dir("sf0.001"))
    assert hist.where(F.col("valid_to").isNull()).groupBy("order_id").count().where("count > 1").isEmpty()
    assert hist.groupBy("scd_id").count().where("count > 1").isEmpty()
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.scd_id") < F.col("b.scd_id"))
                     & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
                     & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1)))))
    assert overlap.isEmpty()


def test_snapshot_changes_match_simulation(spark):
    folder = data_dir("sf0.001")
    images = _load(folder)
    cols, rows = simulate(images[:-1], deletes="invalidate")
    open_rows = {r[1]: dict(zip(cols, r)) for r in rows if r[cols.index("valid_to")] is None}
    t, last = images[-1]
    want = []
    for k, row in last.items():
        o = open_rows.get(k)
        if o is None:
            want.append((k, "insert", *[row[c] for c in PAYLOAD[1:]], t))
        elif any(o[c] != row[c] for c in CHECKED_ALL):
            want.append((k, "update", *[row[c] for c in PAYLOAD[1:]], t))
    for k, o in open_rows.items():
        if k not in last:
            want.append((k, "delete", *[o[c] for c in PAYLOAD[1:]], t))
    got = H.snapshot_changes(spark, folder)
    assert got.columns == ["order_id", "change_type", *PAYLOAD[1:], "change_at"]
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows(want)


def test_version_ids_and_init_match_sql(spark):
    for folder in (data_dir(), odd_dir()):
        assert_same(H.snapshot_version_ids(spark, folder), H.VERSION_IDS_SQL, folder)
        assert_same(H.snapshot_init(spark, folder), H.SNAPSHOT_INIT_SQL, folder)


def test_as_of_equals_latest_image(spark):
    folder = data_dir("sf0.001")
    images = _load(folder)
    got = H.orders_as_of(spark, folder).collect()
    want = []
    for i, (t, rows) in enumerate(images):
        m = t + dt.timedelta(days=3)
        latest = [rs for (tt, rs) in images if tt <= m][-1]
        want += [(m, *[r[c] for c in PAYLOAD]) for r in latest.values()]
    assert norm_rows([tuple(r) for r in got]) == norm_rows(want)


def test_status_durations_match_simulation(spark):
    folder = data_dir("sf0.001")
    images = _load(folder)
    cols, rows = simulate(images, deletes="invalidate")
    end = images[-1][0]
    acc = {}
    for r in rows:
        v = dict(zip(cols, r))
        if v["status"] is None:
            continue
        span = ((v["valid_to"] or end) - v["valid_from"]) // dt.timedelta(microseconds=1)
        d, n = acc.get((v["order_id"], v["status"]), (0, 0))
        acc[(v["order_id"], v["status"])] = (d + span, n + 1)
    want = [(k[0], k[1], d, n) for k, (d, n) in acc.items()]
    got = H.order_status_durations(spark, folder).collect()
    assert norm_rows([tuple(r) for r in got]) == norm_rows(want)


def test_history_does_not_depend_on_the_session_zone(spark):
    folder = data_dir("sf0.001")
    utc = sorted(map(tuple, H.orders_snapshot_timestamp_invalidate(spark, folder).collect()))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(map(tuple, H.orders_snapshot_timestamp_invalidate(spark, folder).collect()))
        as_of = sorted(map(tuple, H.orders_as_of(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == utc
    assert as_of == sorted(map(tuple, H.orders_as_of(spark, folder).collect()))


@pytest.mark.parametrize("job,sql", [
    (H.orders_snapshot, H.ORDERS_SNAPSHOT_SQL),
    (H.orders_snapshot_check_cols, H.CHECK_COLS_SNAPSHOT_SQL),
    (H.orders_snapshot_sentinel, H.SENTINEL_SNAPSHOT_SQL),
    (H.orders_snapshot_invalidate, H.INVALIDATE_SNAPSHOT_SQL),
    (H.orders_as_of, H.ORDERS_AS_OF_SQL),
    (H.order_status_durations, H.STATUS_DURATIONS_SQL),
    (H.orders_snapshot_timestamp, H.TIMESTAMP_SNAPSHOT_SQL),
    (H.snapshot_changes, H.SNAPSHOT_CHANGES_SQL),
    (H.orders_snapshot_new_record, H.NEW_RECORD_SNAPSHOT_SQL),
    (H.orders_snapshot_timestamp_invalidate, H.TIMESTAMP_INVALIDATE_SNAPSHOT_SQL),
], ids=["snapshot", "check_cols", "sentinel", "invalidate", "as_of", "durations", "timestamp", "changes", "new_record",
        "timestamp_invalidate"])
def test_history_matches_window_sql(spark, job, sql):
    folder = data_dir()
    assert_same(job(spark, folder), sql, folder)
