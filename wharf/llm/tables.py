"""Small helpers for the tables that operators keep between their steps."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wharf.session import run_folder, setting
from wharf.sinks import fs


class Stored:
    """A DataFrame written once below the shared folder, which every executor can read again.

    It cuts the lineage: a lost executor costs a read of this table, not the
    work before it.  What the write shuffled leaves the disks as soon as it is
    done, and not when the driver happens to collect its garbage.  ``drop``
    removes the files once nothing reads them.
    """

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._path = run_folder(self._spark, label)
        with setting(self._spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        fs.delete(self._spark, self._path)


def documents_with_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and ``text_key``, a hash of the text.

    A document is identified by its id together with ``text_key``: a repeated
    row is the same document, and two texts under one id (or under a NULL id)
    are two documents.  All other columns are left behind, so their names
    cannot clash.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text")).withColumn(
        "text_key", F.xxhash64("text"))


def same_document(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Join condition between raw documents and results that carry ``doc_id`` and ``text_key``."""
    key = F.xxhash64(F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit("")))
    return (key == found["text_key"]) & docs[f"`{id_col}`"].eqNullSafe(found["doc_id"])


def batch_maker(schema: StructType) -> Callable[[list[tuple]], pa.RecordBatch]:
    """A function for tasks that turns rows into an Arrow batch of ``schema``; no rows give an empty one."""
    arrow = to_arrow_schema(schema)

    def make(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(arrow)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return make


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned in the first task of a worker process that asked for ``key``.

    This package travels with each task and starts anew there, so such values
    are kept under a module name of their own.
    """
    kept = vars(sys.modules.setdefault("kept_worker_values", types.ModuleType("kept_worker_values")))
    if key not in kept:
        kept[key] = make()
    return kept[key]
