"""Seed loads: CSV files dropped in the landing area, typed and stored as keyed tables.

Files of one kind that share a header and inferred types are stored
together, as one table partitioned by file (each file's partition is its own
typed table), so the number of writes grows with the number of layouts, not
with the number of files.  The first column is each file's key: a repeated
key keeps its last record, and a file with a NULL key is refused before
anything of it is written.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from wharf.operators.checks import KeyViolation, table_diff
from wharf.operators.upsert import latest_per_key
from wharf.plans import shop
from wharf.sinks.warehouse import Warehouse
from wharf.sources import csv_seed
from wharf.sources.scan import read_table


def files_of_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.where(F.col("file_name").startswith(f"{kind}_"))


def typed_seed(files: DataFrame, overrides: Mapping[str, str] | None = None,
               fields: DataFrame | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Wide typed rows of files that share one header, with the ``(name, type)`` layout used."""
    fields = csv_seed.parse_fields(files) if fields is None else fields
    layout = csv_seed.column_layout(csv_seed.infer_types(files, fields, without_values=None), overrides)
    long = fields.where(F.col("record_no") > 0)
    return csv_seed.typed_table(long, layout), layout


def keep_last_record(wide: DataFrame, key: list[str]) -> DataFrame:
    """Upsert in record order: per key, the values of the last record."""
    return latest_per_key(wide, key, ["record_no"])


def file_layouts(files: DataFrame, types: DataFrame, overrides: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Per file: its kind and a layout signature (column names and final types, in order)."""
    kind = F.regexp_extract("file_name", r"^(.*)_[^_]*$", 1)
    kinds = files.select("file_id", F.when(kind == "", F.regexp_replace("file_name", r"\.[^.]*$", ""))
                         .otherwise(kind).alias("kind"))
    typed = types.join(kinds, "file_id")
    final = F.col("column_type")
    for k, declared in overrides.items():
        for column, t in declared.items():
            final = F.when((F.col("kind") == k) & (F.col("column_name") == column), F.lit(t)).otherwise(final)
    entry = F.struct("column_no", "column_name", final.alias("column_type"))
    return (typed.groupBy("file_id", "kind").agg(F.sort_array(F.collect_list(entry)).alias("columns"))
            .withColumn("signature", F.to_json("columns")))


def load_seeds(warehouse: Warehouse, files: DataFrame,
               overrides: Mapping[str, Mapping[str, str]] | None = None) -> dict:
    """Load every file into a typed table keyed by its first column.

    Files of one kind with the same layout go into one table, partitioned by
    file.  Only the distinct layouts reach the driver (one per kind and
    header), never per-file metadata.  A file with an empty key on any
    record is refused whole.  Returns ``{"tables": {name: stored rows},
    "refused": DataFrame of refused file ids}``.
    """
    overrides = overrides or {}
    files = files.select("file_id", "file_name", "body")
    fields = csv_seed.parse_fields(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layouts = file_layouts(files, csv_seed.infer_types(files, fields), overrides)
        refused = fields.where((F.col("record_no") > 0) & (F.col("column_no") == 1) & F.col("value").isNull()) \
            .select("file_id").distinct()
        # One row per file, kept for the loop below so inference runs once.
        accepted = layouts.join(refused, "file_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        groups = accepted.select("kind", "signature").distinct().orderBy("kind", "signature").collect()
        tables = {}
        for i, g in enumerate(groups):
            columns = [(c["column_name"], c["column_type"]) for c in json.loads(g["signature"])]
            members = accepted.where((F.col("kind") == g["kind"]) & (F.col("signature") == g["signature"])) \
                .select("file_id")
            long = fields.where(F.col("record_no") > 0).join(members, "file_id", "left_semi")
            wide = csv_seed.typed_table(long, columns)
            key = columns[0][0]
            rows = keep_last_record(wide, ["file_id", key]).drop("record_no")
            name = f"seed_{g['kind']}" if f"seed_{g['kind']}" not in tables else f"seed_{g['kind']}_{i}"
            tables[name] = warehouse.write(name, rows, key=["file_id", key], partition_by=["file_id"])
        accepted.unpersist()
        return {"tables": tables, "refused": refused}
    finally:
        fields.unpersist()


# --------------------------------------------------------------------- jobs
def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files", ["file_id", "file_name", "body"])


def seed_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred type of every column of every dropped file."""
    return csv_seed.infer_types(_files(spark, data_dir))


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dropped file into its own typed keyed table; return all fields in long form with types."""
    files = _files(spark, data_dir)
    load_seeds(Warehouse.in_shared_dir(spark, "seeds"), files)
    fields = csv_seed.parse_fields(files)
    types = csv_seed.infer_types(files, fields)
    return csv_seed.parse_records(files, fields).join(
        types.select("file_id", "column_no", "column_type"), ["file_id", "column_no"]
    ).select("file_id", "record_no", "column_no", "column_name", "column_type", "value")


ORDER_TYPES = {"id": "bigint", "user_id": "bigint", "order_date": "date", "status": "string"}
PAYMENT_TYPES = {"id": "bigint", "order_id": "bigint", "payment_method": "string", "amount": "bigint"}
TYPED_TYPES = {"id": "bigint", "amount": "double", "flag": "boolean", "created_on": "date",
               "created_at": "timestamp", "name": "string"}
DURATION_TYPES = {"id": "bigint", "duration": "interval", "label": "string"}
LOOKALIKE_TYPES = {"row_id_str": "string", "looks_like_a_bool": "string", "looks_like_a_date": "string"}


def seed_load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payments files as one typed table keyed by (file_id, id); a repeated id keeps its last record."""
    files = files_of_kind(_files(spark, data_dir), "payments")
    wide, _ = typed_seed(files, PAYMENT_TYPES)
    rows = keep_last_record(wide, ["file_id", "id"]).select("file_id", "id", "order_id", "payment_method", "amount")
    wh = Warehouse.in_shared_dir(spark, "seeds")
    return wh.write("payments", rows, key=["file_id", "id"])


def table_diff_payments_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payments loaded from files with the shop's payments table."""
    return table_diff(seed_load_payments(spark, data_dir), read_table(spark, data_dir, "shop_payments"),
                      list(PAYMENT_TYPES))


def seed_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order and payment files into two raw tables and build the order mart from these.

    Files are applied in order of their id, so the last record of an id wins
    over those of earlier files too.  A record without an id stops the load
    before either table is written.
    """
    wh = Warehouse.in_shared_dir(spark, "seeds")
    records = {kind: typed_seed(files_of_kind(_files(spark, data_dir), kind), types)[0].select(
                   "file_id", "record_no", *types)
               for kind, types in (("orders", ORDER_TYPES), ("payments", PAYMENT_TYPES))}
    for kind, rows in records.items():
        if not rows.where(F.col("id").isNull()).isEmpty():
            raise KeyViolation(f"{kind} files hold a record without an id")
    raw = {kind: wh.write(f"raw_{kind}", latest_per_key(rows, ["id"], ["file_id", "record_no"])
                          .drop("file_id", "record_no"), key=["id"])
           for kind, rows in records.items()}
    mart = shop.mart_orders(shop.stg_orders(raw["orders"]), shop.stg_payments(raw["payments"]))
    return wh.write("order_mart", mart, key=["order_id"])


def seed_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-type files with decimals, booleans, dates and zoned date-times typed (UTC)."""
    wide, _ = typed_seed(files_of_kind(_files(spark, data_dir), "typed"), TYPED_TYPES)
    return wide.select("file_id", *TYPED_TYPES)


def seed_load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration files with each duration as an exact interval and in microseconds."""
    wide, _ = typed_seed(files_of_kind(_files(spark, data_dir), "durations"), {**DURATION_TYPES,
                                                                               "duration": "string"})
    return wide.select("file_id", "id", csv_seed.duration_interval(F.col("duration")).alias("duration"),
                       csv_seed.duration_micros(F.col("duration")).alias("duration_us"), "label")


def seed_type_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The look-alike files with declared text columns kept as text."""
    wide, _ = typed_seed(files_of_kind(_files(spark, data_dir), "lookalike"), LOOKALIKE_TYPES)
    return wide.select("file_id", "row_id", "row_id_str", "a_bool", "looks_like_a_bool", "a_date",
                       "looks_like_a_date", "relative", "weekday")
