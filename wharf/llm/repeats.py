"""Suffix-array dedup: bytes covered by long strings that also start earlier are removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from wharf.llm.suffix_array import permuted_common_prefixes, suffix_array
from wharf.llm.tables import Stored, documents_with_key

GRAM = 16
STRETCH = 1 << 22  # windows handled at once, so that a very long text needs bounded memory
SHARD_BYTES = 1 << 20
GROUP_ROWS = 2048
SEPARATOR = b"\xff"  # no byte of UTF-8 text

SEGMENTS = "anchor long, digest long, doc_id long, tag long, start int, n int"
SLICES = "anchor long, salt int, split boolean, doc_id long, tag long, start int, n int, bytes binary"
FOUND = "open long, doc_id long, tag long, start int, n int"


def text_segments(raw: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all ``width``-byte windows into segments by their anchors.

    A window's anchor is its 16-byte gram with the smallest hash, the leftmost
    one of equals: it depends on the window's bytes only.  Neighbouring windows
    with the same anchor form a segment.  Equal windows thus have equal anchor
    hashes, and never lie in one segment.  Returns hashes, starts and counts.
    """
    anchors, starts, total = [], [], len(raw) - width + 1
    for low in range(0, total, STRETCH):
        part = raw[low:min(low + STRETCH, total) + width - 1]
        words = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        gram = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        gram ^= gram >> np.uint64(29)
        gram *= np.uint64(0xBF58476D1CE4E5B9)
        gram ^= gram >> np.uint64(32)
        least = gram & np.uint64(0xFFFFFFFFFF << 24) | np.arange(len(gram), dtype=np.uint64)
        reach, wanted = 1, width - GRAM + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors.append(gram[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)])
        starts.append(first + low)
    start = np.concatenate(starts)
    return np.concatenate(anchors).view(np.int64), start, np.diff(start, append=total)


def _segments(width: int):
    """Map task: segments of a batch of documents, repeats within the batch already folded."""
    digest = xxhash.xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
            frame = frame[frame["text"].str.len() * 4 >= width].drop_duplicates(["doc_id", "tag"]).sort_values(
                ["doc_id", "tag"], na_position="last")
            found = []
            for at, text in enumerate(frame["text"]):
                raw = text.encode()
                if len(raw) >= width:
                    anchor, start, n = text_segments(raw, width)
                    content = [digest(raw[a:b]) for a, b in zip(start.tolist(), (start + n + width - 1).tolist())]
                    found.append((anchor, np.array(content, np.uint64).view(np.int64), np.full(len(n), at), start, n))
            if not found:
                continue
            anchor, content, at, start, n = map(np.concatenate, zip(*found))
            _, firsts = np.unique(anchor ^ (content * 31), return_index=True)
            again = np.ones(len(n), bool)
            again[firsts] = False
            # A repeat is settled here.  Adjoining repeats become one row, dealt out by place (n < 0 marks them).
            opens = again.copy()
            opens[1:] &= ~again[:-1] | (at[1:] != at[:-1])
            run_of = np.flatnonzero(opens)
            span = np.add.reduceat(np.where(again, n, 0), run_of) if len(run_of) else n[:0]
            keep = np.concatenate([np.sort(firsts), run_of])
            anchor[run_of] = content[run_of]
            size = np.concatenate([n[np.sort(firsts)], -span])
            doc = frame.iloc[at[keep]]
            yield pa.record_batch([pa.array(anchor[keep]), pa.array(content[keep]),
                                   pa.array(doc["doc_id"], pa.int64(), from_pandas=True),
                                   pa.array(doc["tag"].to_numpy(np.int64)), pa.array(start[keep].astype(np.int32)),
                                   pa.array(size.astype(np.int32))],
                                  names=["anchor", "digest", "doc_id", "tag", "start", "n"])

    return run


def _cut_slices(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, tag, text, spans in zip(frame["doc_id"], frame["tag"], frame["text"], frame["spans"]):
                raw = text.encode()
                for s in spans:
                    rows.append((s["anchor"], s["salt"], s["split"], doc_id, tag, s["start"], s["n"],
                                 raw[s["start"]:s["start"] + s["n"] + width - 1]))
            yield pd.DataFrame(rows, columns=["anchor", "salt", "split", "doc_id", "tag", "start", "n", "bytes"]).astype(
                {"doc_id": "Int64"})

    return run


def repeated_windows(shard: pd.DataFrame, width: int) -> pd.DataFrame:
    """Windows of a shard that repeat an earlier one, as runs; ``open`` is NULL there.

    The shard's slices are laid out in document order, so of equal windows the
    one first in the shard's text is the first of all.  Windows that are first
    here but belong to a group split over shards come back one by one, with a
    digest in ``open``.
    """
    place = ["doc_id", "tag", "start"]
    shard = shard.drop_duplicates(place).sort_values(place, na_position="last")
    text = np.frombuffer(SEPARATOR.join(shard["bytes"]) + SEPARATOR, np.uint8)
    n = shard["n"].to_numpy(np.int64)
    base = np.concatenate([[0], np.cumsum(n + width)[:-1]])
    owner = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    starts = base[owner] + inner
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    order = suffix_array(text)
    order = order[is_start[order]]
    shared = permuted_common_prefixes(text, order, width)
    heads = np.flatnonzero(np.concatenate([[True], shared[order[1:]] < width]))
    first = np.zeros(len(text), bool)
    first[np.minimum.reduceat(order, heads)] = True
    again = ~first[starts]
    opens = again.copy()
    opens[1:] &= ~again[:-1] | (owner[1:] != owner[:-1])
    run_of = np.flatnonzero(opens)
    length = np.add.reduceat(again.astype(np.int64), run_of) if len(run_of) else run_of
    free = np.flatnonzero(~again & shard["split"].to_numpy(bool)[owner])
    raw = text.tobytes()
    digests = [xxhash.xxh3_64_intdigest(raw[s:s + width]) for s in starts[free].tolist()]
    at = np.concatenate([run_of, free])
    source = shard.iloc[owner[at]]
    return pd.DataFrame({
        "open": pd.array([None] * len(run_of) + np.array(digests, np.uint64).view(np.int64).tolist(), "Int64"),
        "doc_id": source["doc_id"].to_numpy(), "tag": source["tag"].to_numpy(),
        "start": source["start"].to_numpy() + inner[at], "n": np.concatenate([length, np.ones(len(free), np.int64)])})


def _search_shards(width: int):
    """Gather sorted slices into shards of about a megabyte, whole groups each, and search every shard."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame.astype({"doc_id": "Int64"}))
            size += frame["bytes"].str.len().sum()
            if size < SHARD_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            group = (rows[["anchor", "salt"]] != rows[["anchor", "salt"]].shift()).any(axis=1).cumsum().to_numpy()
            shard = rows["bytes"].str.len().cumsum().to_numpy() // SHARD_BYTES
            shard = shard[np.searchsorted(group, group)]  # a group goes where its first row falls
            last = np.searchsorted(group, group[-1])  # the last group may go on in the next frame
            for _, part in rows[:last].groupby(shard[:last]):
                yield repeated_windows(part, width)
            held = [rows[last:]]
            size = held[0]["bytes"].str.len().sum()
        if held and len(rest := pd.concat(held, ignore_index=True)):
            yield repeated_windows(rest, width)

    return run


def _same(left: DataFrame, right: DataFrame) -> Column:
    return (left["tag"] == right["tag"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def repeated_spans(docs: DataFrame, width: int = 100) -> DataFrame:
    """Runs of windows that start earlier elsewhere: ``doc_id, tag, start, n`` over ``doc_id, tag, text``.

    Equal windows share an anchor, so segments meet by anchor.  Segments of
    equal bytes need no search: the first stays, the others repeat it.  Only
    where one anchor has different segments are their bytes fetched and
    searched by suffix array.
    """
    segments = docs.mapInArrow(_segments(width), SEGMENTS)
    place = [F.col("doc_id").asc_nulls_last(), "tag", "start"]
    by_anchor = Window.partitionBy("anchor")
    met = segments.select(
        "*", F.dense_rank().over(Window.partitionBy("anchor", "digest").orderBy(*place)).alias("nth"),
        (F.min("digest").over(by_anchor) != F.max("digest").over(by_anchor)).alias("mixed"),
        F.count("*").over(by_anchor).alias("rows"))
    met = Stored(met.where("n < 0 or nth > 1 or mixed").select(
        "anchor", "doc_id", "tag", "start", F.abs("n").alias("n"), (F.expr("n < 0 or nth > 1")).alias("again"), "rows"),
        "segments").df
    salt = F.pmod(F.xxhash64("doc_id", "tag", "start"), F.ceil(F.col("rows") / GROUP_ROWS)).cast("int")
    wanted = (met.where("not again").groupBy("doc_id", "tag")
              .agg(F.collect_set(F.struct("anchor", salt.alias("salt"), (F.col("rows") > GROUP_ROWS).alias("split"),
                                           "start", "n")).alias("spans")).hint("shuffle_hash"))
    slices = (docs.join(wanted, _same(docs, wanted)).select(docs["doc_id"], docs["tag"], "text", "spans")
              .mapInPandas(_cut_slices(width), SLICES)
              .repartition("anchor", "salt").sortWithinPartitions("anchor", "salt"))
    found = Stored(slices.mapInPandas(_search_shards(width), FOUND), "repeats").df
    still_open = found.where("open is not null")
    holder = still_open.groupBy("open").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tag", "start"))
                                            .alias("first"), F.count("*").alias("holders")).where("holders > 1")
    later = still_open.join(holder, "open").where(
        ~(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tag", "start").eqNullSafe(F.col("first"))))
    columns = ["doc_id", "tag", "start", "n"]
    return (met.where("again").select(*columns).unionByName(found.where("open is null").select(*columns))
            .unionByName(later.select(*columns)))


@F.pandas_udf(StructType().add("text", StringType()).add("n_bytes", LongType()).add("n_removed", LongType())
              .add("n_spans", LongType()).add("kept_sha256", StringType()))
def _without_spans(texts: pd.Series, spans: pd.Series, widths: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found, width in zip(texts, spans, widths):
        raw, kept, end, runs = text.encode(), [], 0, 0
        for s in found if found is not None else ():
            if s["start"] > end or not runs:
                kept.append(raw[end:s["start"]])
                runs += 1
            end = max(end, s["start"] + s["n"] + width - 1)
        kept = b"".join(kept) + raw[end:]
        rows.append((kept.decode("utf-8", "ignore"), len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100,
                   counts: str = "repeats") -> DataFrame:
    """``docs`` without bytes that repeat earlier ones, and a struct named by ``counts``.

    Texts are UTF-8 bytes (NULL: empty).  A byte goes if any ``width``-byte string
    over it also starts earlier: in a document with a smaller id (NULL ids come
    last), or further left in the same one.  Matches are judged on the input and
    never cross documents.  A row repeated under its id is the same document
    and gets the same result.  The struct holds ``n_bytes, n_removed, n_spans`` (runs
    removed) and ``kept_sha256`` over the bytes that stay; the text column leaves
    out characters of which only a part stayed.  Other columns are unchanged,
    but for one named like the struct.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM} bytes")
    tagged = documents_with_key(docs, id_col, text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text_key").alias("tag"), "text")
    spans = (repeated_spans(tagged, width).groupBy("doc_id", "tag")
             .agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans")).hint("shuffle_hash"))
    text = F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit(""))
    same = (F.xxhash64(text) == spans["tag"]) & docs[f"`{id_col}`"].eqNullSafe(spans["doc_id"])
    columns = [c for c in docs.columns if c != counts]
    cut = docs.join(spans, same, "left").select(
        *[docs[f"`{c}`"] for c in columns if c != text_col], _without_spans(text, "spans", F.lit(width)).alias(counts))
    return cut.select(*[F.col(f"`{counts}`.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
                      F.col(f"`{counts}`").dropFields("text").alias(counts))
