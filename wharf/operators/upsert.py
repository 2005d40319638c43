"""Upserts by primary key, latest-row selection and schema reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

SCHEMA_CHANGE_MODES = ("ignore", "append_new_columns", "sync_all_columns", "fail")


class SchemaChangeError(ValueError):
    """A batch's columns do not fit the target under the chosen mode."""


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_by`` (compared left to right).

    Written as a ``max`` over a struct whose leading fields are the ordering
    columns, so the aggregate runs partially on each map task and only one
    row per key and task crosses the shuffle: repeated and re-sent rows are
    collapsed before they move.  Rows tied on every ordering column must be
    copies (the remaining fields break the tie deterministically).
    """
    keys, order_by = list(keys), list(order_by)
    payload = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)],
                       *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("__best"))
    restored = [F.col(f"__best.__o{i}").alias(c) for i, c in enumerate(order_by)]
    restored += [F.col(f"__best.{c}").alias(c) for c in payload]
    return best.select(*keys, *restored).select(*df.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row whose key is not in the batch, plus every batch row; nothing deleted.

    The key alone decides: a batch row replaces the target row with its key
    whatever their other values.  The anti join streams the target and
    shuffles only the batch's key column beside it.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys)
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def _cast_unchanged(name: str, source: T.DataType, target: T.DataType) -> Column:
    """Column ``name`` in the target's type; a value that doesn't survive the cast and its way back fails."""
    if source == target:
        return F.col(name)
    value = F.col(name).cast(target)
    lost = F.raise_error(F.lit(f"column {name}: a value does not fit {target.simpleString()} unchanged"))
    return F.when(value.cast(source).eqNullSafe(F.col(name)), value).otherwise(lost.cast(target)).alias(name)


def reconcile(target_schema: T.StructType, batch: DataFrame, mode: str = "ignore") -> tuple[DataFrame, list[str]]:
    """Fit a batch to the target's columns under a schema-change mode.

    Returns the batch to merge and the columns the target gains.

    * ``ignore``: the target's columns; extra batch columns are dropped and
      a missing one is an error.
    * ``append_new_columns``: the union; new batch columns are added to the
      target (NULL on old rows), columns missing from the batch stay.
    * ``sync_all_columns``: the batch's columns; removed columns disappear.
    * ``fail``: any difference is an error.

    Column types never change: a column present in both keeps the target's
    type, and the batch value is cast to it.  A value that the target's type
    cannot hold unchanged (3.7 for an integer) fails the run.
    """
    if mode not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"unknown schema-change mode {mode!r}")
    target_fields = {f.name: f for f in target_schema.fields}
    batch_cols = list(batch.columns)
    missing = [c for c in target_fields if c not in batch_cols]
    extra = [c for c in batch_cols if c not in target_fields]

    def cast_common(cols: list[str]) -> list[Column]:
        return [_cast_unchanged(c, batch.schema[c].dataType, target_fields[c].dataType) if c in target_fields
                else F.col(c) for c in cols]

    if mode == "fail":
        if missing or extra:
            raise SchemaChangeError(f"schema differs: missing {missing}, new {extra}")
        return batch.select(*cast_common(list(target_fields))), []
    if mode == "ignore":
        if missing:
            raise SchemaChangeError(f"batch lacks target columns {missing}")
        return batch.select(*cast_common(list(target_fields))), []
    # append_new_columns and sync_all_columns both keep the batch's columns; they differ in merging.
    return batch.select(*cast_common(batch_cols)), extra


def merge_with_schema_change(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                             mode: str = "ignore") -> DataFrame:
    """Upsert ``batch`` into ``target`` after reconciling columns under ``mode``.

    Under ``append_new_columns`` a matched row takes the batch's values for
    the batch's columns and keeps its old values for columns the batch lacks.
    """
    fitted, added = reconcile(target.schema, batch, mode)
    keys = list(keys)
    if mode == "sync_all_columns":
        kept = target.join(fitted.select(*keys), keys, "left_anti")
        kept = kept.select(*[F.col(c) if c in kept.columns else F.lit(None).cast(fitted.schema[c].dataType).alias(c)
                             for c in fitted.columns])
        return kept.unionByName(fitted)
    if mode == "append_new_columns":
        widened = target
        for c in added:
            widened = widened.withColumn(c, F.lit(None).cast(fitted.schema[c].dataType))
        lacking = [c for c in widened.columns if c not in fitted.columns]
        if lacking:
            old = widened.select(*keys, *lacking)
            fitted = fitted.join(old, keys, "left")
        columns = widened.columns
        kept = widened.join(fitted.select(*keys), keys, "left_anti")
        return kept.unionByName(fitted.select(*columns))
    return upsert(target, fitted, keys)
