"""Operators on small hand-built rows: schema changes, staging, snapshot edge cases."""

import datetime as dt

import pytest
from wharf.operators import scd2
from wharf.operators.checks import KeyViolation, expression, table_diff
from wharf.operators.upsert import SchemaChangeError, latest_per_key, merge_with_schema_change
from wharf.plans.history import History, RunOrderError
from wharf.plans.incremental import IncrementalModel, StagingTypeError
from wharf.sinks.warehouse import Warehouse

T = dt.datetime


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_schema_change_modes(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, v string, w int")
    batch = spark.createDataFrame([(2, "B", "x"), (3, "C", "y")], "id bigint, v string, n string")
    with pytest.raises(SchemaChangeError):
        merge_with_schema_change(target, batch, ["id"], "ignore")
    with pytest.raises(SchemaChangeError):
        merge_with_schema_change(target, batch, ["id"], "fail")
    synced = merge_with_schema_change(target, batch, ["id"], "sync_all_columns")
    assert synced.columns == ["id", "v", "n"]
    assert rows(synced) == [(1, "a", None), (2, "B", "x"), (3, "C", "y")]
    appended = merge_with_schema_change(target, batch, ["id"], "append_new_columns")
    assert appended.columns == ["id", "v", "w", "n"]
    assert rows(appended) == [(1, "a", 10, None), (2, "B", 20, "x"), (3, "C", None, "y")]
    narrow = spark.createDataFrame([(3, "c", 30, "extra")], "id bigint, v string, w int, z string")
    assert rows(merge_with_schema_change(target, narrow, ["id"], "ignore")) == [(1, "a", 10), (2, "b", 20), (3, "c", 30)]


def test_staged_batch_with_other_types_fails(spark):
    wh = Warehouse.in_shared_dir(spark, "ops")
    model = IncrementalModel(wh, "t", ["id"], staging="table")
    model.run(1, spark.createDataFrame([(1, 5)], "id bigint, v int"))
    with pytest.raises(StagingTypeError):
        model.run(2, spark.createDataFrame([(2, "x")], "id bigint, v string"))
    assert rows(wh.read("t")) == [(1, 5)] and model.applied() == 1
    model.run(2, spark.createDataFrame([(2, 7)], "id bigint, v int"))
    assert rows(wh.read("t")) == [(1, 5), (2, 7)] and not wh.exists("t__staging")


def test_latest_per_key_prefers_later_columns_in_order(spark):
    df = spark.createDataFrame([(1, 1, T(2024, 1, 2), "old"), (1, 2, T(2024, 1, 1), "late"), (1, 2, T(2024, 1, 1), "late"),
                                (2, 1, None, "n"), (2, 1, T(2024, 1, 1), "t")], "k bigint, b bigint, u timestamp_ntz, s string")
    assert rows(latest_per_key(df, ["k"], ["b", "u"])) == [(1, 2, T(2024, 1, 1), "late"), (2, 1, T(2024, 1, 1), "t")]
    assert rows(latest_per_key(df, ["k"], ["u", "b"])) == [(1, 1, T(2024, 1, 2), "old"), (2, 1, T(2024, 1, 1), "t")]


def test_table_diff_counts_null_rows_as_equal_by_default(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id bigint, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "id bigint, v string")
    r = table_diff(a, b).first()
    assert (r.row_count_difference, r.num_mismatched) == (1, 2)
    r = table_diff(a, b, null_safe=False).first()
    assert (r.row_count_difference, r.num_mismatched) == (1, 5)


def _history(spark, spec, label="hist"):
    return History(Warehouse.in_shared_dir(spark, label), "h", spec)


def test_snapshot_refuses_repeated_keys_and_old_run_times(spark):
    spec = scd2.SnapshotSpec(key=("id",))
    h = _history(spark, spec)
    h.run(spark.createDataFrame([(1, "a")], "id bigint, v string"), T(2024, 1, 1))
    with pytest.raises(RunOrderError):
        h.run(spark.createDataFrame([(1, "b")], "id bigint, v string"), T(2024, 1, 1))
    with pytest.raises(KeyViolation):
        h.run(spark.createDataFrame([(1, "b"), (1, "c")], "id bigint, v string"), T(2024, 1, 2))
    h.run(spark.createDataFrame([(1, "b")], "id bigint, v string"), T(2024, 1, 2))
    got = rows(h.read().select("id", "v", "valid_from", "valid_to"))
    assert got == [(1, "a", T(2024, 1, 1), T(2024, 1, 2)), (1, "b", T(2024, 1, 2), None)]


def test_snapshot_composite_key_with_tombstones(spark):
    spec = scd2.SnapshotSpec(key=("a", "b"), hard_deletes="new_record")
    h = _history(spark, spec)
    schema = "a bigint, b string, v string"
    h.run(spark.createDataFrame([(1, "x", "p"), (1, "y", "q")], schema), T(2024, 1, 1))
    h.run(spark.createDataFrame([(1, "x", "p")], schema), T(2024, 1, 2))
    h.run(spark.createDataFrame([(1, "x", "p")], schema), T(2024, 1, 3))
    h.run(spark.createDataFrame([(1, "x", "p"), (1, "y", "q")], schema), T(2024, 1, 4))
    got = rows(h.read().select("a", "b", "v", "valid_from", "valid_to", "is_deleted"))
    assert got == [
        (1, "x", "p", T(2024, 1, 1), None, False),
        (1, "y", "q", T(2024, 1, 1), T(2024, 1, 2), False),
        (1, "y", "q", T(2024, 1, 2), T(2024, 1, 4), True),
        (1, "y", "q", T(2024, 1, 4), None, False),
    ]
    assert h.read().groupBy("scd_id").count().where("count > 1").isEmpty()


def test_timestamp_strategy_restarts_a_returning_key_after_its_deletion(spark):
    spec = scd2.SnapshotSpec(key=("id",), strategy="timestamp", updated_at="u", hard_deletes="invalidate")
    h = _history(spark, spec)
    schema = "id bigint, u timestamp_ntz"
    h.run(spark.createDataFrame([(1, T(2024, 1, 1))], schema), T(2024, 1, 5))
    h.run(spark.createDataFrame([], schema), T(2024, 1, 6))
    h.run(spark.createDataFrame([(1, T(2024, 1, 1))], schema), T(2024, 1, 7))
    got = rows(h.read().select("u", "valid_from", "valid_to"))
    assert got == [(T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 6)), (T(2024, 1, 1), T(2024, 1, 7), None)]


def test_sentinel_versions_close_like_open_ones(spark):
    end = T(9999, 12, 31)
    spec = scd2.SnapshotSpec(key=("id",), open_until=end, hard_deletes="invalidate")
    h = _history(spark, spec)
    schema = "id bigint, v string"
    h.run(spark.createDataFrame([(1, "a"), (2, "b")], schema), T(2024, 1, 1))
    h.run(spark.createDataFrame([(1, "z")], schema), T(2024, 1, 2))
    got = rows(h.read().select("id", "v", "valid_to"))
    assert got == [(1, "a", T(2024, 1, 2)), (1, "z", end), (2, "b", T(2024, 1, 2))]


def test_expression_check_and_history_split(spark):
    df = spark.createDataFrame([(1, 5), (2, -1), (3, None)], "id bigint, amount bigint")
    assert sorted(r.id for r in expression(df, "amount >= 0").collect()) == [2, 3]
    spec = scd2.SnapshotSpec(key=("id",), open_until=T(9999, 12, 31))
    hist = spark.createDataFrame([(1, T(9999, 12, 31)), (1, T(2024, 1, 2)), (2, None)], "id bigint, valid_to timestamp_ntz")
    opened, closed = scd2.split_history(hist, spec)
    assert sorted(r.id for r in opened.collect()) == [1, 2] and [r.id for r in closed.collect()] == [1]


def test_history_compaction_keeps_every_version(spark):
    spec = scd2.SnapshotSpec(key=("id",), hard_deletes="invalidate")
    h = _history(spark, spec, "compact")
    schema = "id bigint, v string"
    images = [[(1, "a"), (2, "b")], [(1, "a2")], [(1, "a3"), (2, "b")], [(2, "b2")]]
    for day, rows_ in enumerate(images, start=1):
        h.run(spark.createDataFrame(rows_, schema), T(2024, 1, day))
        if day == 2:
            h.compact()
    before = rows(h.read())
    h.compact()
    assert rows(h.read()) == before
    assert h.wh.props("h__closed_base")["props"]["through"] == 4
    assert len(before) == 6


def test_latest_per_key_matches_plain_python_on_generated_rows(spark):
    from hypothesis import HealthCheck, given, settings, strategies as st

    row = st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3), st.text("ab", max_size=2))

    @settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, max_size=25, unique_by=lambda r: (r[0], r[1], r[2])))
    def check(rows_):
        want = {}
        for k, b, u, s in rows_:
            rank = (b is not None, b if b is not None else 0, u)
            if k not in want or rank > want[k][0]:
                want[k] = (rank, (k, b, u, s))
        df = spark.createDataFrame(rows_, "k bigint, b bigint, u bigint, s string")
        got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["b", "u"]).collect())
        assert got == sorted(v for _, v in want.values())

    check()
