"""Histories dated by the source and histories with composite keys that may be NULL, against plain simulations."""

import datetime as dt
import hashlib

import pytest

from wharf.operators import scd2
from wharf.operators.checks import KeyViolation
from wharf.plans import history as H
from wharf.sinks.warehouse import Warehouse
from tests.helpers import data_dir, odd_dir

COLUMNS = H.IMAGE_COLUMNS


def images_of(spark, folder):
    """Per image its time and rows as dicts, in time order."""
    rows = spark.read.parquet(f"{folder}/order_images.parquet").distinct().collect()
    return [(t, [{c: r[c] for c in COLUMNS} for r in rows if r.image_at == t]) for t in sorted({r.image_at for r in rows})]


def version_id(*parts):
    text = [f"{p:%Y-%m-%d %H:%M:%S.%f}" if isinstance(p, dt.datetime) else "" if p is None else str(p) for p in parts]
    return hashlib.md5("|".join(text).encode()).hexdigest()


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), odd_dir()])
def test_versions_dated_by_the_source(spark, folder):
    versions, opened = {}, {}
    for _, rows in images_of(spark, folder):
        for row in rows:
            before = versions.get(opened.get(row["order_id"]))
            if before and all(before[c] == row[c] for c in COLUMNS):
                continue
            u = row["updated_at"]
            if before:
                before["valid_to"] = u
            opened[row["order_id"]] = scd_id = version_id(row["order_id"], u)
            versions[scd_id] = {**row, "scd_id": scd_id, "scd_updated_at": u, "valid_from": u, "valid_to": None}
    found = [r.asDict() for r in H.orders_snapshot_check_updated_at(spark, folder).collect()]
    assert len(found) == len(versions) and {r["scd_id"]: r for r in found} == versions
    assert sorted(r["order_id"] for r in found if r["valid_to"] is None) == sorted(opened)


def test_a_source_time_that_returns_replaces_the_closed_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    schema = "order_id bigint, status string, updated_at timestamp_ntz"
    history = H.History(Warehouse.in_shared_dir(spark, "history"), "h", H.order_spec(updated_at="updated_at"))
    for run, (status, updated) in enumerate([("placed", 1), ("shipped", 2), ("lost", 1), ("found", 1), ("late", 3)], 10):
        history.run(spark.createDataFrame([(1, status, day(updated))], schema), day(run))
        if run == 12:
            history.compact()
    found = {(r.status, r.valid_from, r.valid_to) for r in history.read().collect()}
    assert found == {("shipped", day(2), day(1)), ("found", day(1), day(3)), ("late", day(3), None)}


def composite(images, mode):
    """All versions of the history keyed by buyer and order."""
    versions, opened = [], {}

    def start(key, row, t, deleted, scd_id):
        opened[key] = {**row, "scd_id": scd_id, "scd_updated_at": t, "valid_from": t, "valid_to": None, "is_deleted": deleted}
        versions.append(opened[key])

    for t, rows in images:
        present = {(r["customer_id"], r["order_id"]): r for r in rows}
        for key, row in present.items():
            before = opened.get(key)
            if before and not before["is_deleted"] and all(before[c] == row[c] for c in COLUMNS):
                continue
            if before:
                before["valid_to"] = t
            start(key, row, t, False, version_id(*key, t))
        for key in set(opened) - set(present) if mode != "ignore" else ():
            before = opened[key]
            if before["is_deleted"]:
                continue
            before["valid_to"] = t
            del opened[key]
            if mode == "new_record":
                start(key, {c: before[c] for c in COLUMNS}, t, True, version_id(before["scd_id"], t))
    return {(mode, v["scd_id"]): {**v, "delete_mode": mode} for v in versions}


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), odd_dir()])
def test_histories_by_buyer_and_order(spark, folder):
    images = images_of(spark, folder)
    expected = {}
    for mode in scd2.HARD_DELETES:
        expected |= composite(images, mode)
    found = [r.asDict() for r in H.buyer_order_histories(spark, folder).collect()]
    assert len(found) == len(expected) and {(r["delete_mode"], r["scd_id"]): r for r in found} == expected


def test_repeated_pair_is_refused_also_without_a_buyer(spark):
    spec = scd2.SnapshotSpec(key=("customer_id", "order_id"), null_keys=True)
    history = H.History(Warehouse.in_shared_dir(spark, "history"), "h", spec)
    image = spark.createDataFrame([(None, 1, "a"), (None, 1, "b")], "customer_id bigint, order_id bigint, status string")
    with pytest.raises(KeyViolation):
        history.run(image, dt.datetime(2024, 1, 1))
