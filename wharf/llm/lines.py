"""Line dedup: lines that several documents share stay only in the first of them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from wharf.llm.tables import Stored, documents_with_key, same_document

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ROUTED = "kind string, part int, h1 long, h2 long, doc_id long, text_key long, pos int, n_lines int"


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition and mark what follows the first document of each line.

    Emits ``drop`` rows for lines of later documents.  A partition may begin
    in the middle of a line's run, so the first document of its first run is
    emitted as ``head``, and its last run as ``tail``; these few rows settle
    across partitions which heads have an earlier holder.
    """
    part = TaskContext.get().partitionId()
    last = None  # (h1, h2, first document of the run, whether it is the partition's first run)
    for batch in batches:
        if not batch.num_rows:
            continue
        col = {n: batch.column(n) for n in batch.schema.names}
        h1, h2, key, pos, n_lines = (col[n].to_numpy() for n in ("h1", "h2", "text_key", "pos", "n_lines"))
        missing = col["doc_id"].is_null().to_numpy(zero_copy_only=False)
        ids = col["doc_id"].fill_null(0).to_numpy()
        starts = np.ones(len(h1), bool)
        starts[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        carried = last is not None and (h1[0], h2[0]) == last[:2]
        run = np.maximum.accumulate(np.where(starts, np.arange(len(h1)), 0))
        first = [a[run] for a in (missing, ids, key)]
        in_head = np.zeros(len(h1), bool)
        if last is None or (carried and last[3]):
            in_head = run == 0
        if carried:
            for a, value in zip(first, last[2]):
                a[run == 0] = value
        later = (missing != first[0]) | (ids != first[1]) | (key != first[2])
        chosen = later | in_head
        kind = np.where(later, "drop", "head")[chosen]
        yield pa.record_batch([pa.array(kind, pa.string()), pa.array(np.full(len(kind), part, np.int32)),
                               pa.array(h1[chosen]), pa.array(h2[chosen]),
                               pa.array(ids[chosen], mask=missing[chosen]), pa.array(key[chosen]),
                               pa.array(pos[chosen]), pa.array(n_lines[chosen])],
                              names=["kind", "part", "h1", "h2", "doc_id", "text_key", "pos", "n_lines"])
        last = (h1[-1], h2[-1], tuple(a[-1] for a in first), bool(in_head[-1]))
    if last is not None:
        yield pa.record_batch([pa.array(["tail"]), pa.array([part], pa.int32()), pa.array([last[0]], pa.int64()),
                               pa.array([last[1]], pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                               pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32())],
                              names=["kind", "part", "h1", "h2", "doc_id", "text_key", "pos", "n_lines"])


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    out = []
    for at, n in zip(dropped, n_lines):
        keep = np.ones(n, bool)
        keep[np.asarray(at, np.int64)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    out = []
    for t, b in zip(text, bitmap):
        if b is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(b), np.uint8))
            t = "\n".join([line for line, k in zip(t.split("\n"), keep.tolist()) if k])
        out.append(t)
    return pd.Series(out, dtype=object)


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = 10) -> DataFrame:
    """Which lines stay, for each document that loses some.

    Columns: ``doc_id, text_key`` (the document), ``n_lines``, ``n_dropped`` and
    ``keep_bitmap``, a zlib-compressed bit per line, 1 where it stays.  Lines
    are compared without blanks at both ends and with A-Z lower-cased; those
    under ``min_chars`` characters always stay.  The document with the smallest
    id keeps all its copies of a line (NULL ids come last).

    Only hashes travel: they are range-partitioned by (hash, document) and
    sorted by document and position, so a line that a third of all documents
    hold is spread over many partitions.
    """
    split = documents_with_key(docs, id_col, text_col).select(
        "doc_id", "text_key", F.split("text", "\n", -1).alias("lines"))
    line = split.select("doc_id", "text_key", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    hashes = Stored(line.withColumn("line", key).where(F.char_length("line") >= min_chars).select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.col("doc_id").cast("long").alias("doc_id"), "text_key", "pos", "n_lines"), "line-hashes")
    by_document = ["h1", "h2", F.col("doc_id").asc_nulls_last(), "text_key"]
    routed = Stored(hashes.df.repartitionByRange(*by_document).sortWithinPartitions(*by_document, "pos")
                    .mapInArrow(_first_occurrences, ROUTED), "line-runs")
    hashes.drop()
    rows = routed.df
    heads = rows.where("kind = 'head'")
    tails = rows.where("kind = 'tail'").groupBy("h1", "h2").agg(F.min("part").alias("first_part"))
    continued = heads.join(tails, ["h1", "h2"]).where("first_part < part")
    columns = ["doc_id", "text_key", "pos", "n_lines"]
    return (rows.where("kind = 'drop'").select(*columns).unionByName(continued.select(*columns))
            .groupBy("doc_id", "text_key")
            .agg(F.max("n_lines").alias("n_lines"), F.collect_set("pos").alias("dropped"))
            .select("doc_id", "text_key", "n_lines", F.size("dropped").cast("long").alias("n_dropped"),
                    _keep_bitmap("dropped", "n_lines").alias("keep_bitmap")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, counts: str = "lines") -> DataFrame:
    """``docs`` with its repeated lines gone from the text, and a struct named by ``counts`` of ``n_lines`` and ``n_dropped``.

    NULL text is one empty line and becomes empty.  All other columns stay,
    but for one named like the struct.  See ``repeated_line_bitmaps`` for the rule.
    """
    marks = repeated_line_bitmaps(docs, id_col, text_col, min_chars).hint("shuffle_hash")
    text = F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit(""))
    found = F.struct(F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
                     F.coalesce(marks["n_dropped"], F.lit(0)).cast("long").alias("n_dropped"))
    kept = [_kept_lines(text, marks["keep_bitmap"]).alias(c) if c == text_col else docs[f"`{c}`"]
            for c in docs.columns if c != counts]
    return docs.join(marks, same_document(docs, marks, id_col, text_col), "left").select(*kept, found.alias(counts))
