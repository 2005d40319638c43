"""Best-fit packing: tokenised documents laid into as few fixed-length sequences as possible."""

from __future__ import annotations

import bisect
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wharf.llm.tables import Stored, kept_in_worker
from wharf.llm.word_tokens import tokenizer_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of blank-free words as little-endian bytes, filled on first use.

    For byte-level tokenizers that lower-case, drop white space, keep letters
    apart from punctuation and mark the last token of a word: a text's ids are
    then the ids of its words in a row.  The new words of a text are encoded
    together.  Words of letters alone, but for a closing mark, need not be
    searched for places to split them, which is half of a tokenizer's work.
    """

    SIGMA = "\u03a3"  # the one letter whose small form depends on its neighbours
    BETWEEN = "\0"  # stands between all other words that are encoded together

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        # Spark's tasks fill the cores already; threads of the tokenizer's own would wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), limit
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self._ids(self.tokenizer, mark).tobytes() for mark in ".,;:!?"}
        self.between = self._ids(self.tokenizer, self.BETWEEN)

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[str]) -> None:
        whole = [word for word in new if word.isalpha()]
        other = new.difference(whole)
        marked = [word for word in other if word[-1:] in self.marks and word[:-1].isalpha()]
        text = " ".join(whole + [word[:-1] for word in marked])
        small = unicodedata.normalize("NFC", text).lower()
        # Some letters become a letter and a sign, which would be split.
        if self.SIGMA in text or not small.replace(" ", "").isalpha():
            other = new
        else:
            ids = self._ids(self.letters, small)
            ends, raw = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist(), ids.tobytes()
            parts = [raw[at:end] for at, end in zip([0, *ends], ends)]
            self.known.update(zip(whole + marked, parts, strict=True))
            for word in marked:
                self.known[word] += self.marks[word[-1]]
            other = other.difference(marked)
        apart = [word for word in other if self.BETWEEN in word] if len(self.between) == 1 else other
        for word in apart:
            self.known[word] = self._ids(self.tokenizer, word).tobytes()
        if together := list(other.difference(apart)):
            ids = self._ids(self.tokenizer, f" {self.BETWEEN} ".join([*together, ""]))
            ends, raw = (4 * np.flatnonzero(ids == self.between[0])).tolist(), ids.tobytes()
            self.known.update(zip(together, [raw[at:end] for at, end in zip([0, *[end + 4 for end in ends]], ends)], strict=True))

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of ``capacity``.

    One row per piece: ``doc_id, piece, start, length`` and ``ids_crc32`` over the
    piece's ids as little-endian 32-bit numbers.  NULL text is empty: one piece
    that holds the end id alone.
    """
    path = tokenizer_path(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = kept_in_worker(("word ids", path), lambda: WordIds(path))
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def match_sizes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit for whole classes of equal sizes: rows (length, first rank, n, first sequence, offset).

    Documents and gaps are kept as sorted runs of equal size, which never
    outgrow ``capacity`` entries of each kind however many documents there are.
    A sweep takes the longest unplaced length and finds the successor gap, the
    smallest that holds it; the documents with the lowest ranks get the gap's
    sequences, one each, the filled gaps move to their new size, and the sweep
    repeats with the rest.  Without a gap new sequences open.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size of gap -> runs (first sequence, n)
    sizes: list[int] = []  # the gap sizes in order
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if n > left:
                    gaps[gap].append((first + left, n - left))
                    n = left
                elif not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                # Open as many sequences as these documents fill when laid side by side.
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            plan.append((length, rank, n, first, capacity - gap))
            rank, left, rest = rank + n, left - n, gap - length
            if rest:
                if rest not in gaps:
                    gaps[rest] = []
                    bisect.insort(sizes, rest)
                gaps[rest].append((first, n))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, salts: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence exceeds ``capacity``, offsets have no gaps.

    ``pieces`` needs a column ``length`` from 1 to ``capacity`` and is read twice.
    Documents of one length are ranked in salted groups whose sizes are added
    up first, so a very common length is never sorted by one task.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).toPandas()  # at most capacity * salts rows
    groups = groups.sort_values(["length", "salt"])
    groups["before"] = groups.groupby("length")["n"].cumsum() - groups["n"]
    plan = match_sizes({int(k): int(v) for k, v in groups.groupby("length")["n"].sum().items()}, capacity)
    spark = pieces.sparkSession
    before = spark.createDataFrame(groups[["length", "salt", "before"]].astype("int64"), "length long, salt long, before long")
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *run in plan:
        runs.setdefault(length, []).append(tuple(run))
    places = spark.createDataFrame(list(runs.items()),
                                   "length long, runs array<struct<rank:long,n:long,sequence:long,offset:long>>")
    ranked = (salted.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece", *[c for c in ("ids_crc32",) if c in pieces.columns])) - 1)
        .join(F.broadcast(before), ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before")))
    run = F.expr("element_at(filter(runs, r -> r.rank <= rank), -1)")
    return (ranked.join(F.broadcast(places), "length").withColumn("run", run)
            .select(*[F.col(f"`{c}`") for c in pieces.columns],
                    (F.col("run.sequence") + F.col("rank") - F.col("run.rank")).alias("sequence_id"),
                    F.col("run.offset").alias("offset")))


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece with its place in a sequence."""
    return pack(Stored(token_pieces(docs, tokenizer_file, id_col, text_col, capacity), "pieces").df, capacity)
