"""Keyed Parquet tables and views under one shared root folder.

A table is a folder of committed versions, ``v=00000001``, ``v=00000002``...
A write lands in a hidden temporary folder, is checked there (the primary
key is verified on the written files, reading only the key columns, so the
query that produced it never runs twice), and is then renamed into place.
Readers always see the newest committed version, so a failed or stopped
write leaves the previous table readable.  Each version carries a small
JSON record with its schema, key, layout and caller-supplied properties
(for example, which batch an incremental run applied).

Spark and the file system only ignore folders starting with ``_`` or ``.``,
which is what keeps uncommitted data invisible to partition discovery.

The store removes only folders it created itself in this process: its own
temporary folders, and versions it wrote that a later write of its own has
superseded.
"""

from __future__ import annotations

import json
import urllib.parse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from wharf.operators.checks import KeyViolation, primary_key
from wharf.session import run_folder
from wharf.sinks import fs

_VERSION_PREFIX = "v="
_PROPS = "_wharf.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_names(spark: SparkSession, values: Sequence) -> set[str]:
    """The manifest names of partition values: Spark's own text for each, as its writer names folders.

    NULL and empty text share Spark's default partition.
    """
    texts = spark.range(1).select(*[F.lit(v).cast("string") for v in values]).first() if values else []
    return {text or NULL_PARTITION for text in texts}


def _by_partition(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows grouped by stored partition, so that not every task writes a file into each of them.

    Adaptive execution splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in cols])


class Warehouse:
    """Named tables and views below ``root``.

    With ``database``, all tables are also listed in Spark's catalog, in a
    database of that name, and follow every commit.  Views stored there go on
    working for any session after the tables under them are replaced; how long
    they last is up to the catalog, which a metastore keeps for good.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(f"create database if not exists `{database}` location '{self.root}/_catalog'")
        self._made: set[str] = set()
        self._views: dict[str, Callable[[], DataFrame]] = {}

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse below the session's shared folder."""
        return cls(spark, run_folder(spark, label))

    # ------------------------------------------------------------ versions
    def table_path(self, name: str) -> str:
        if not name or "/" in name or name.startswith(("_", ".")):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/{name}"

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{version:08d}"

    def versions(self, name: str) -> list[int]:
        out = []
        for entry in fs.list_names(self.spark, self.table_path(name)):
            if entry.startswith(_VERSION_PREFIX):
                out.append(int(entry[len(_VERSION_PREFIX):]))
        return sorted(out)

    def latest_version(self, name: str) -> int | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def props(self, name: str, version: int | None = None) -> dict:
        """The record stored with a version (default: the newest)."""
        version = self.latest_version(name) if version is None else version
        if version is None:
            return {}
        return json.loads(fs.read_text(self.spark, f"{self._version_path(name, version)}/{_PROPS}"))

    def kind(self, name: str) -> str | None:
        """'table', 'view' or None when the name is unused or dropped."""
        record = self.props(name)
        kind = record.get("kind")
        return None if kind in (None, "dropped") else kind

    def exists(self, name: str) -> bool:
        return self.kind(name) is not None

    # ------------------------------------------------------------ clusters
    def clusters(self) -> int:
        """How many clusters a table written now gets: as many as a shuffle has partitions."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def write_files(self, df: DataFrame, folder: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet files into ``folder``, a new one, dealt into clusters by the hash of ``cluster_by``.

        Only catalog tables can be clustered, so one without files of its own
        stands there during the write.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not cluster_by:
            writer.parquet(folder)
            return
        entry = f"wharf_{uuid.uuid4().hex}"
        try:
            writer.format("parquet").bucketBy(self.clusters(), *cluster_by).option("path", folder).saveAsTable(entry)
        finally:
            self.spark.sql(f"drop table if exists {entry}")

    def _scan(self, folder: str, schema: T.StructType, cluster_by: Sequence[str] | None, clusters: int | None) -> DataFrame:
        """The rows of one folder; joins and aggregates by the columns it is clustered by need no shuffle."""
        if not cluster_by:
            return self.spark.read.schema(schema).option("basePath", folder).parquet(folder)
        entry = f"wharf_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(f"`{c}`" for c in cluster_by)
        self.spark.sql(f"create table {entry} ({columns}) using parquet clustered by ({keys}) into {clusters} buckets "
                       f"location '{folder}'")
        try:
            return self.spark.table(entry)
        finally:
            self.spark.sql(f"drop table {entry}")  # the DataFrame knows its files by now

    # ---------------------------------------------------------------- read
    def read(self, name: str, version: int | None = None, partitions: Sequence | None = None) -> DataFrame:
        """The newest committed version of a table, or the current result of a view.

        For a partition-scoped table, ``partitions`` restricts the read to
        those partition values (only their folders are listed and scanned).
        """
        version = self.latest_version(name) if version is None else version
        if version is None:
            raise LookupError(f"no table or view named {name!r} in {self.root}")
        record = self.props(name, version)
        if record["kind"] == "view":
            if name not in self._views:
                raise LookupError(f"view {name!r} was published by another process")
            return self._views[name]()
        if record["kind"] != "table":
            raise LookupError(f"{name!r} was dropped")
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        if record.get("parts") is not None:
            parts = record["parts"]
            if partitions is not None:
                wanted = partition_names(self.spark, list(partitions))
                parts = {v: p for v, p in parts.items() if v in wanted}
            folders = [f"{self.table_path(name)}/{p}" for p in sorted(parts.values())]
            if not folders:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*folders).select(*[F.col(f.name) for f in schema.fields])
        path = self._version_path(name, version)
        df = self._scan(path, schema, record.get("cluster_by"), record.get("clusters"))
        return df.select(*[F.col(f.name) for f in schema.fields])

    # --------------------------------------------------------------- write
    def write(self, name: str, df: DataFrame, key: Sequence[str] | None = None,
              partition_by: Sequence[str] | None = None, sort_by: Sequence[str] | None = None,
              props: dict | None = None, check: Callable[[DataFrame], None] | None = None,
              key_source: DataFrame | None = None, key_verified: bool = False,
              cluster_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return the stored rows.

        Every table declares its ``key``; only scratch tables pass an empty one.
        The write refuses NULL or repeated keys; they are checked
        on the written files, or, when ``key_source`` is given, on those rows
        instead.  An upsert passes its batch there: a unique target minus the
        batch's keys, plus a unique batch, is unique, so only the batch needs
        checking and the stored table is never re-shuffled.  ``partition_by``
        stores one folder per value; ``sort_by`` sorts rows inside each output
        file.  ``check`` may inspect the written rows and raise to abort.
        ``key_verified`` records the key without checking it, for callers that
        proved it already.  ``cluster_by`` deals the rows into clusters by the hash
        of these columns: tables that are rewritten and joined by them run after
        run are then never shuffled.
        """
        if key is None:
            raise ValueError(f"{name}: declare the table's key")
        tmp = f"{self.table_path(name)}/_tmp-{uuid.uuid4().hex}"
        self._made.add(tmp)
        order = [*(partition_by or []), *(sort_by or [])]
        writer_df = _by_partition(df, partition_by) if partition_by else df
        writer_df = writer_df.sortWithinPartitions(*order) if order else writer_df
        clusters = self.clusters() if cluster_by else None
        self.write_files(writer_df, tmp, partition_by or (), cluster_by)
        try:
            def written() -> DataFrame:
                return self._scan(tmp, df.schema, cluster_by, clusters)

            if key and not key_verified:
                keyed = written() if key_source is None else key_source
                bad = primary_key(keyed.select(*key), key)
                if not bad.isEmpty():
                    sample = [r.asDict() for r in bad.limit(5).collect()]
                    raise KeyViolation(f"{name}: NULL or repeated key {list(key)}, e.g. {sample}")
            if check is not None:
                check(written())
            record = {
                "kind": "table",
                "schema": df.schema.json(),
                "key": list(key) if key else None,
                "partition_by": list(partition_by) if partition_by else None,
                "cluster_by": list(cluster_by), "clusters": clusters,
                "props": props or {},
            }
            fs.write_text(self.spark, f"{tmp}/{_PROPS}", json.dumps(record))
            self._commit(name, tmp)
        except BaseException:
            fs.delete(self.spark, tmp)
            raise
        if self._views.pop(name, None):
            self.read(name).createOrReplaceTempView(name)  # SQL must not go on reading the replaced view
        return self.read(name)

    def _commit(self, name: str, tmp: str) -> int:
        previous = self.latest_version(name)
        version = (previous or 0) + 1
        target = self._version_path(name, version)
        if not fs.rename(self.spark, tmp, target):
            raise RuntimeError(f"another writer committed {name} version {version} first")
        self._made.discard(tmp)
        self._made.add(target)
        if self.database:
            self._list_in_catalog(name, target)
        # Versions this store wrote itself and has now superseded are removed.
        for old in self.versions(name)[:-1]:
            old_path = self._version_path(name, old)
            if old_path in self._made:
                fs.delete(self.spark, old_path)
                self._made.discard(old_path)
        return version

    def catalog_name(self, name: str) -> str:
        """The name of a table or stored view in SQL statements of any session."""
        return f"`{self.database}`.`{name}`"

    def _list_in_catalog(self, name: str, path: str) -> None:
        """Let the catalog's entry point at the newest version; views refer to its name."""
        record, entry = self.props(name), self.catalog_name(name)
        if record["kind"] != "table":
            self.spark.sql(f"drop table if exists {entry}")
            return
        if record.get("partition_by"):
            raise ValueError(f"{name}: tables stored by partition cannot be listed in the catalog")
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        if self.spark.catalog.tableExists(entry):
            if self.spark.table(entry).schema == schema:
                self.spark.sql(f"alter table {entry} set location '{path}'")
                return
            self.spark.sql(f"drop table {entry}")
        self.spark.catalog.createTable(entry, path=path, source="parquet", schema=schema)

    def store_view(self, name: str, query: str) -> str:
        """Store a view over SQL text in the catalog, replacing one of that name; returns its full name.

        No rows are stored.  The query names tables by their ``catalog_name``.
        """
        self.spark.sql(f"create or replace view {self.catalog_name(name)} as {query}")
        return self.catalog_name(name)

    def scratch_folder(self, name: str) -> str:
        """A new hidden folder inside table ``name`` for a write that will be committed in parts."""
        tmp = f"{self.table_path(name)}/_tmp-{uuid.uuid4().hex}"
        self._made.add(tmp)
        return tmp

    def discard(self, folder: str) -> None:
        """Remove a scratch folder this store made."""
        if folder in self._made:
            fs.delete(self.spark, folder)
            self._made.discard(folder)

    def commit_folder(self, name: str, folder: str, schema: T.StructType, key: Sequence[str] | None = None,
                      props: dict | None = None, cluster_by: Sequence[str] = ()) -> int:
        """Commit already-written Parquet files in ``folder`` (made by this store) as a new version.

        The caller vouches for the key and for ``cluster_by``, which ``write_files`` was
        given; a missing folder means no rows.
        """
        fs.mkdirs(self.spark, folder)
        record = {"kind": "table", "schema": schema.json(), "key": list(key) if key else None,
                  "partition_by": None, "cluster_by": list(cluster_by), "clusters": self.clusters() if cluster_by else None,
                  "props": props or {}}
        fs.write_text(self.spark, f"{folder}/{_PROPS}", json.dumps(record))
        self._made.add(folder)
        return self._commit(name, folder)

    def _commit_marker(self, name: str, record: dict) -> None:
        tmp = f"{self.table_path(name)}/_tmp-{uuid.uuid4().hex}"
        self._made.add(tmp)
        fs.write_text(self.spark, f"{tmp}/{_PROPS}", json.dumps(record))
        self._commit(name, tmp)

    def publish_view(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Publish a lazy query under ``name``, replacing any table or view of that name.

        Nothing is stored: each read builds the query again, so it sees later
        changes to its sources.  The view is also registered as a temporary
        view of the session under the same name, for SQL.
        """
        self._views[name] = build
        self._commit_marker(name, {"kind": "view", "props": {}})
        build().createOrReplaceTempView(name)
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop a table or view: commit an empty 'dropped' version, then remove what this store wrote."""
        if self.latest_version(name) is None:
            return
        self._views.pop(name, None)
        self._commit_marker(name, {"kind": "dropped", "props": {}})
        for version in self.versions(name):
            path = self._version_path(name, version)
            if path in self._made and version != self.latest_version(name):
                fs.delete(self.spark, path)
                self._made.discard(path)

    # ---------------------------------------------------- partition-scoped
    def partitions(self, name: str, version: int | None = None) -> dict[str, str]:
        """``{partition value: folder}`` of a partition-scoped table version."""
        record = self.props(name, version)
        return dict(record.get("parts") or {})

    def write_partitions(self, name: str, df: DataFrame, partition_col: str, replace: Sequence[str] = (),
                         key: Sequence[str] | None = None, key_source: DataFrame | None = None,
                         sort_by: Sequence[str] | None = None, props: dict | None = None,
                         key_verified: bool = False) -> DataFrame:
        """Commit a version in which only some partitions change.

        ``df`` holds the complete new rows of every partition it touches;
        those partitions replace the previous version's.  Partitions named
        in ``replace`` that ``df`` leaves without rows are dropped.  Every
        other partition carries over by reference, unread and uncopied.
        The partition value is kept inside the files as well, so a version
        is read as one scan over its listed folders.
        """
        previous = self.latest_version(name)
        old_parts = {}
        if previous is not None and self.kind(name) == "table":
            if self.props(name).get("parts") is None:
                raise ValueError(f"{name} is not partition-scoped; rewrite it whole first")
            old_parts = self.partitions(name)
        tmp = f"{self.table_path(name)}/_tmp-{uuid.uuid4().hex}"
        self._made.add(tmp)
        try:
            out = _by_partition(df.withColumn("__part", F.col(partition_col).cast("string")), ["__part"])
            out = out.sortWithinPartitions("__part", *(sort_by or []))
            out.write.mode("overwrite").partitionBy("__part").parquet(tmp)
            if key and not key_verified:
                keyed = key_source if key_source is not None else \
                    self.spark.read.schema(df.schema).parquet(tmp)
                bad = primary_key(keyed.select(*key), key)
                if not bad.isEmpty():
                    raise KeyViolation(f"{name}: NULL or repeated key {list(key)}")
            version = (previous or 0) + 1
            written = {}
            for entry in fs.list_names(self.spark, tmp):
                if entry.startswith("__part="):
                    value = urllib.parse.unquote(entry[len("__part="):])
                    written[value] = f"{_VERSION_PREFIX}{version:08d}/{entry}"
            dropped = partition_names(self.spark, list(replace))
            parts = {v: p for v, p in old_parts.items() if v not in written and v not in dropped}
            parts.update(written)
            record = {"kind": "table", "schema": df.schema.json(), "key": list(key) if key else None,
                      "partition_by": [partition_col], "parts": parts, "props": props or {}}
            fs.write_text(self.spark, f"{tmp}/{_PROPS}", json.dumps(record))
            if not fs.rename(self.spark, tmp, self._version_path(name, version)):
                raise RuntimeError(f"another writer committed {name} version {version} first")
        except BaseException:
            fs.delete(self.spark, tmp)
            raise
        self._made.discard(tmp)
        self._made.add(self._version_path(name, version))
        # Versions this store wrote that no partition of the new version still uses are removed.
        used = {p.split("/", 1)[0] for p in parts.values()}
        for old in self.versions(name)[:-1]:
            old_path = self._version_path(name, old)
            if old_path in self._made and f"{_VERSION_PREFIX}{old:08d}" not in used:
                fs.delete(self.spark, old_path)
                self._made.discard(old_path)
        return self.read(name)

    # ------------------------------------------------------------ segments
    def append_segment(self, name: str, segment: int, df: DataFrame, props: dict | None = None) -> bool:
        """Append rows to an append-only table as segment ``segment``, committed by rename.

        A segment is written once: if it is already committed (a retried run
        of a deterministic job), the write is skipped and False is returned.
        """
        target = f"{self.table_path(name)}/seg={segment:08d}"
        if fs.exists(self.spark, target):
            return False
        tmp = f"{self.table_path(name)}/_tmp-{uuid.uuid4().hex}"
        self._made.add(tmp)
        try:
            df.write.mode("overwrite").parquet(tmp)
            record = {"kind": "segment", "schema": df.schema.json(), "props": props or {}}
            fs.write_text(self.spark, f"{tmp}/{_PROPS}", json.dumps(record))
            if not fs.rename(self.spark, tmp, target):
                raise RuntimeError(f"segment {segment} of {name} was committed by another writer")
        except BaseException:
            fs.delete(self.spark, tmp)
            raise
        self._made.discard(tmp)
        self._made.add(target)
        return True

    def commit_segment_folder(self, name: str, segment: int, folder: str, schema: T.StructType,
                              props: dict | None = None) -> bool:
        """Commit already-written Parquet files in ``folder`` as segment ``segment`` (once)."""
        target = f"{self.table_path(name)}/seg={segment:08d}"
        if fs.exists(self.spark, target):
            return False
        fs.mkdirs(self.spark, folder)
        record = {"kind": "segment", "schema": schema.json(), "props": props or {}}
        fs.write_text(self.spark, f"{folder}/{_PROPS}", json.dumps(record))
        if not fs.rename(self.spark, folder, target):
            raise RuntimeError(f"segment {segment} of {name} was committed by another writer")
        self._made.add(target)
        return True

    def segment_props(self, name: str, segment: int) -> dict:
        path = f"{self.table_path(name)}/seg={segment:08d}/{_PROPS}"
        return json.loads(fs.read_text(self.spark, path)).get("props", {})

    def next_segment(self, name: str, stream: str, epoch: int) -> int | None:
        """The number for the segment of a stream's micro-batch, or None where that one is committed already.

        Segments record the stream (its checkpoint) and epoch they came from, so
        a stream with a new checkpoint goes on after the segments of others.
        """
        known = self.segments(name)
        for segment in reversed(known):
            props = self.segment_props(name, segment)
            if props.get("stream") == stream:
                if epoch <= props["epoch"]:
                    return None
                break
        return known[-1] + 1 if known else 0

    def segments(self, name: str) -> list[int]:
        return sorted(int(e[4:]) for e in fs.list_names(self.spark, self.table_path(name)) if e.startswith("seg="))

    def read_segments(self, name: str, upto: int | None = None, schema: T.StructType | None = None,
                      after: int | None = None, only: Sequence[int] | None = None,
                      number_as: str | None = None) -> DataFrame | None:
        """Rows of the committed segments numbered in ``(after, upto]``, under a widened schema.

        With ``only``, segments whose numbers it doesn't hold are left out.  ``number_as``
        names a further column with the number of each row's segment.

        Older segments that lack a later column read it as NULL; nothing is rewritten.
        """
        chosen = [s for s in self.segments(name) if (upto is None or s <= upto) and (after is None or s > after)
                  and (only is None or s in only)]
        if not chosen:
            return None
        fields: dict[str, T.StructField] = {}
        for s in chosen:
            record = json.loads(fs.read_text(self.spark, f"{self.table_path(name)}/seg={s:08d}/{_PROPS}"))
            for f in T.StructType.fromJson(json.loads(record["schema"])).fields:
                fields.setdefault(f.name, f)
        if schema is not None:
            for f in schema.fields:
                fields.setdefault(f.name, f)
        merged = T.StructType(list(fields.values()))
        paths = [f"{self.table_path(name)}/seg={s:08d}" for s in chosen]
        df = self.spark.read.schema(merged).parquet(*paths)
        number = F.regexp_extract("_metadata.file_path", "seg(?:=|%3D)([0-9]+)", 1).cast("long")
        return df.select(*[F.col(f.name) for f in merged.fields], *([number.alias(number_as)] if number_as else []))

    def abandoned_temporaries(self, name: str) -> list[str]:
        """Uncommitted folders left by stopped writes; they are never read."""
        return [e for e in fs.list_names(self.spark, self.table_path(name)) if e.startswith("_tmp-")]
