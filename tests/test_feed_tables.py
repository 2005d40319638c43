"""Tables built from the change feed and from dropped files, against SQL and plain-Python versions."""

import csv
import io

import pandas as pd
import pytest

from wharf.plans import history, incremental, seeds
from tests.helpers import assert_same, data_dir, norm_rows, odd_dir

FOLDERS = [lambda: data_dir("sf0.001"), odd_dir]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_from_feed(spark, folder):
    assert_same(history.order_history_from_feed(spark, folder()), history.ORDER_HISTORY_FROM_FEED_SQL, folder())


def summaries(folder):
    """The customer summary after each batch, from all orders each time."""
    feed = pd.read_parquet(f"{folder}/order_batches.parquet").sort_values(["batch_id", "updated_at"])
    orders, rows = {}, {}
    for run, batch in feed.groupby("batch_id"):
        orders |= {r.order_id: r for r in batch.itertuples()}
        held = {}
        for r in orders.values():
            if not pd.isna(r.user_id):
                held.setdefault(int(r.user_id), []).append(r)
        for customer in held.keys() | rows.keys():
            own = held.get(customer, [])
            dates = [r.order_date for r in own if not pd.isna(r.order_date)]
            now = (min(dates, default=None), max(dates, default=None), len(own), sum(r.status == "returned" for r in own))
            if customer not in rows or rows[customer][:4] != now:
                rows[customer] = (*now, run)
    return [(customer, *row) for customer, row in rows.items()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_summary_after_all_batches(spark, folder):
    got = incremental.incremental_customer_summary(spark, folder()).collect()
    assert norm_rows(map(tuple, got)) == norm_rows(summaries(folder()))


def records(folder, kind):
    """All records of the files of a kind in loading order, empty fields as None."""
    files = pd.read_parquet(f"{folder}/landing_files.parquet").sort_values("file_id")
    for f in files[files.file_name.str.startswith(f"{kind}_")].itertuples():
        lines = list(csv.reader(io.StringIO(f.body, newline="")))
        for line in lines[1:]:
            if line:
                yield f.file_id, {k: v or None for k, v in zip(lines[0], line)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_mart_from_files(spark, folder):
    orders = {int(r["id"]): r for _, r in records(folder(), "orders")}
    paid = {}
    for r in {int(r["id"]): r for _, r in records(folder(), "payments")}.values():
        paid.setdefault(int(r["order_id"] or -1), []).append(int(r["amount"] or 0))
    got = {r.order_id: r for r in seeds.seed_order_mart(spark, folder()).collect()}
    assert got.keys() == orders.keys()
    for i, r in got.items():
        assert (r.status, r.customer_id) == (orders[i]["status"], orders[i]["user_id"] and int(orders[i]["user_id"]))
        assert int((r.amount or 0) * 100) == sum(paid.get(i, []))


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_payments_against_the_shop(spark, folder):
    number = lambda v: None if v is None or pd.isna(v) else int(v)
    loaded = {(file, int(r["id"])): (int(r["id"]), number(r["order_id"]), r["payment_method"], number(r["amount"]))
              for file, r in records(folder(), "payments")}.values()
    shop = [(number(r.id), number(r.order_id), None if pd.isna(r.payment_method) else r.payment_method, number(r.amount))
            for r in pd.read_parquet(f"{folder()}/shop_payments.parquet").itertuples()]
    in_files, in_shop = set(loaded), set(shop)
    apart = sum(r not in in_shop for r in loaded) + sum(r not in in_files for r in shop)
    assert tuple(seeds.table_diff_payments_seed(spark, folder()).first()) == (len(loaded) - len(shop), apart)
