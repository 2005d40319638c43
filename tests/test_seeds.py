"""Seed loading against Python's csv module and a plain-Python statement of the type rules."""

import csv
import datetime as dt
import io
import re

import pandas as pd

from wharf.plans import seeds as S
from wharf.sources import csv_seed
from tests.helpers import data_dir, norm_rows, odd_dir


def _records(body):
    return list(csv.reader(io.StringIO(body, newline="")))


def _python_long(files):
    out = []
    for f in files.itertuples(index=False):
        recs = _records(f.body)
        if not recs:
            continue
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            for j, v in enumerate(rec, start=1):
                if j <= len(header):
                    out.append((f.file_id, i, j, header[j - 1], v if v != "" else None))
    return out


def _rule_type(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    def every(p):
        return all(re.fullmatch(p, v) for v in vals)
    if every(r"-?[0-9]+"):
        return "bigint"
    if every(r"-?[0-9]+(\.[0-9]+)?") and any("." in v for v in vals):
        return "double"
    if every(r"(?i)(true|false)"):
        return "boolean"
    def valid_date(v):
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if every(r"[0-9]{4}-[0-9]{2}-[0-9]{2}") and all(valid_date(v) for v in vals):
        return "date"
    ts = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    def valid_ts(v):
        m = re.fullmatch(ts, v)
        if not m:
            return False
        try:
            dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}:{m.group(3)}:{m.group(4)}")
            return True
        except ValueError:
            return False
    if all(valid_ts(v) for v in vals):
        return "timestamp"
    if every(r"([0-9]+ days?, )?[0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"):
        return "interval"
    return "string"


def _files(folder):
    return pd.read_parquet(f"{folder}/landing_files.parquet")


def test_parse_matches_csv_module(spark):
    for folder in (data_dir(), odd_dir()):
        files = _files(folder)
        got = csv_seed.parse_records(spark.read.parquet(f"{folder}/landing_files.parquet")).collect()
        assert norm_rows([tuple(r) for r in got]) == norm_rows(_python_long(files))


def test_inferred_types_follow_rules(spark):
    for folder in (data_dir(), odd_dir()):
        files = _files(folder)
        long = _python_long(files)
        want = []
        for f in files.itertuples(index=False):
            header = _records(f.body)[0]
            for j, name in enumerate(header, start=1):
                want.append((f.file_id, j, name, _rule_type([r[4] for r in long if r[0] == f.file_id and r[2] == j])))
        got = S.seed_infer_types(spark, folder).collect()
        assert norm_rows([tuple(r) for r in got]) == norm_rows(want)


def test_made_up_csv_edge_cases(spark):
    # Made-up files for the test: quotes, embedded line breaks, CRLF, blanks, a header-only file.
    bodies = [
        (1, "a_1.csv", 'id,name,note\r\n1,"x, y","say ""hi"""\r\n2,,\r\n3," spaced ","multi\nline"\r\n'),
        (2, "b_2.csv", "id,flag\n1,TRUE\n2,false\n"),
        (3, "c_3.csv", "id,when\n"),
        (4, "d_4.csv", 'id,v\n1,""\n2,z\n'),
    ]
    files = spark.createDataFrame(bodies, "file_id bigint, file_name string, body string")
    got = norm_rows([tuple(r) for r in csv_seed.parse_records(files).collect()])
    want = norm_rows([
        (1, 1, 1, "id", "1"), (1, 1, 2, "name", "x, y"), (1, 1, 3, "note", 'say "hi"'),
        (1, 2, 1, "id", "2"), (1, 2, 2, "name", None), (1, 2, 3, "note", None),
        (1, 3, 1, "id", "3"), (1, 3, 2, "name", " spaced "), (1, 3, 3, "note", "multi\nline"),
        (2, 1, 1, "id", "1"), (2, 1, 2, "flag", "TRUE"), (2, 2, 1, "id", "2"), (2, 2, 2, "flag", "false"),
        (4, 1, 1, "id", "1"), (4, 1, 2, "v", None), (4, 2, 1, "id", "2"), (4, 2, 2, "v", "z"),
    ])
    assert got == want
    types = {(r.file_id, r.column_name): r.column_type for r in csv_seed.infer_types(files).collect()}
    assert types[(2, "flag")] == "boolean" and types[(3, "when")] == "string" and types[(1, "id")] == "bigint"


def test_zoned_times_and_durations_convert_exactly(spark):
    df = spark.createDataFrame([("2024-01-02T06:04:05+03:00", "1 day, 0:00:02.000003"),
                                ("2024-01-02 06:04:05.5Z", "0:00:01.5"),
                                ("2024-01-02T06:04:05-05:30", "2 days, 23:59:59")], "t string, d string")
    rows = df.select(csv_seed.utc_timestamp(df.t).alias("u"), csv_seed.duration_micros(df.d).alias("us")).collect()
    assert rows[0].u == dt.datetime(2024, 1, 2, 3, 4, 5) and rows[0].us == 86_402_000_003
    assert rows[1].u == dt.datetime(2024, 1, 2, 6, 4, 5, 500000) and rows[1].us == 1_500_000
    assert rows[2].u == dt.datetime(2024, 1, 2, 11, 34, 5) and rows[2].us == (2 * 86400 + 86399) * 1_000_000


def test_seed_load_writes_tables_and_refuses_null_keys(spark):
    from wharf.sinks.warehouse import Warehouse

    # Made-up files for the test: a repeated key and a file whose key is missing on one record.
    bodies = [(1, "p_1.csv", "id,v\n1,a\n2,b\n1,c\n"), (2, "p_2.csv", "id,v\n,x\n3,y\n"), (3, "e_3.csv", "id,v\n")]
    files = spark.createDataFrame(bodies, "file_id bigint, file_name string, body string")
    out = S.load_seeds(Warehouse.in_shared_dir(spark, "seed-test"), files)
    assert [r.file_id for r in out["refused"].collect()] == [2]
    rows = sorted(map(tuple, out["tables"]["seed_p"].select("file_id", "id", "v").collect()))
    assert rows == [(1, 1, "c"), (1, 2, "b")]
    assert out["tables"]["seed_e"].count() == 0


def test_kind_specific_loads(spark):
    for folder in (data_dir(), odd_dir()):
        files = _files(folder)
        pay = S.seed_load_payments(spark, folder)
        assert pay.columns == ["file_id", "id", "order_id", "payment_method", "amount"]
        assert pay.groupBy("file_id", "id").count().where("count > 1").isEmpty()
        want = {}
        for f in files[files.file_name.str.startswith("payments_")].itertuples(index=False):
            recs = _records(f.body)
            for rec in recs[1:]:
                want[(f.file_id, int(rec[0]))] = (f.file_id, int(rec[0]), int(rec[1]) if rec[1] else None,
                                                 rec[2] or None, int(rec[3]) if rec[3] else None)
        assert norm_rows([tuple(r) for r in pay.collect()]) == norm_rows(list(want.values()))
        dur = S.seed_load_durations(spark, folder).collect()
        assert all(r.duration_us == r.duration // dt.timedelta(microseconds=1) for r in dur)
        typed = S.seed_load_typed(spark, folder)
        assert [f.dataType.simpleString() for f in typed.schema.fields] == [
            "bigint", "bigint", "double", "boolean", "date", "timestamp_ntz", "string"]
        look = S.seed_type_overrides(spark, folder)
        assert dict((f.name, f.dataType.simpleString()) for f in look.schema.fields)["looks_like_a_bool"] == "string"


def _write_csv(header, records, line_end):
    out = io.StringIO(newline="")
    w = csv.writer(out, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    w.writerow(header)
    for rec in records:
        w.writerow(rec)
    return out.getvalue()


def test_parser_round_trips_generated_files(spark):
    from hypothesis import HealthCheck, given, settings, strategies as st

    text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té東0-.')), max_size=8)
    table = st.integers(min_value=1, max_value=4).flatmap(
        lambda n: st.tuples(st.lists(st.text(alphabet="xyz", min_size=1, max_size=3), min_size=n, max_size=n),
                            st.lists(st.lists(text, min_size=n, max_size=n), max_size=6),
                            st.sampled_from(["\n", "\r\n"])))

    @settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(table, min_size=1, max_size=4))
    def check(tables):
        bodies, want = [], []
        for file_id, (header, records, line_end) in enumerate(tables, start=1):
            # A record of one empty field would be a blank line, which is no record at all.
            records = [r for r in records if not (len(r) == 1 and r[0] == "")]
            bodies.append((file_id, f"f_{file_id}.csv", _write_csv(header, records, line_end)))
            for i, rec in enumerate(records, start=1):
                for j, v in enumerate(rec, start=1):
                    want.append((file_id, i, j, header[j - 1], v if v != "" else None))
        files = spark.createDataFrame(bodies, "file_id bigint, file_name string, body string")
        got = [tuple(r) for r in csv_seed.parse_records(files).collect()]
        assert norm_rows(got) == norm_rows(want)

    check()
