"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.components import connected_components
from wharf.llm.tables import Stored, documents_with_key

BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one whole text.

    A-Z is lower-cased and words are runs without ASCII blanks.  Each shingle
    of ``shingle`` words (all words, if there are fewer) is hashed with XXH64,
    seed 42; a bit is set if more than half of the hashes set it.  No words
    give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = functools.partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, text_key`` and ``bits``, the fingerprint as a signed long; one row per document."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return documents_with_key(docs, id_col, text_col).select("doc_id", "text_key", bits("text").alias("bits"))


def hamming_anchors(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of the Hamming code of ``width`` bits (7 or 15) near every word.

    The code covers all words with radius 1.  Returns, for each word, its one
    codeword within distance 1, and the codewords at distance exactly 2
    (-1 where there is none), which a word one bit away may have as its own.
    """
    words = np.arange(1 << width)
    syndrome = np.zeros_like(words)
    for bit in range(width):
        syndrome ^= np.where(words >> bit & 1, bit + 1, 0)
    own = words ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    near = np.full((len(words), width // 2), -1)
    filled = np.zeros(len(words), int)
    for i, j in itertools.combinations(range(1, width + 1), 2):
        at = np.flatnonzero((syndrome == i ^ j) & (syndrome > 0))
        near[at, filled[at]] = words[at] ^ (1 << i - 1) ^ (1 << j - 1)
        filled[at] += 1
    return own, near


def anchor_sets(bits: np.ndarray, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of each fingerprint: its own one per band, and all that near ones may own.

    The 64 bits are cut into bands of 15 + 6 bits (the last one leaves a bit
    over).  A band's anchors are the Hamming codewords of its first 15 bits,
    combined with every value of the other 6: a covering code of radius 1.
    Fingerprints at most ``spread`` bits apart differ by at most one bit in some
    band when ``spread`` is under six, so there one's own anchor lies within
    radius 1 + 1 of the other.
    """
    if not 0 <= spread <= 5:
        raise ValueError("three bands cover distances from 0 to 5")
    own15, near15 = hamming_anchors(15)
    owns, visits = [], []
    for band in range(3):
        part = (bits.view(np.uint64) >> np.uint64(21 * band)).astype(np.int64) & 0x1FFFFF
        code, rest = part & 0x7FFF, part >> 15
        tag = band << 21
        own = tag | rest << 15 | own15[code]
        flips = [tag | (rest ^ 1 << i) << 15 | own15[code] for i in range(6)]
        others = np.where(near15[code] >= 0, tag | rest[:, None] << 15 | near15[code], -1)
        owns.append(own)
        visits.append(np.column_stack([own, *flips, others]))
    return np.column_stack(owns), np.column_stack(visits)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a < b`` of values of ``bits`` (distinct) that differ in at most ``max_bits`` bits.

    Every fingerprint goes to its own anchor in each band, and as a visitor to
    every anchor within the covering radius plus the band's threshold; an
    anchor compares its owners with its visitors only.  A fingerprint has about
    45 rows here, so their number says nothing about the size of ``prints``:
    the join is a merge join, which never gathers a side on the driver.
    """
    @F.pandas_udf("array<int>")
    def own(values: pd.Series) -> pd.Series:
        return pd.Series(list(anchor_sets(values.to_numpy(np.int64), max_bits)[0].astype(np.int32)))

    @F.pandas_udf("array<int>")
    def visited(values: pd.Series) -> pd.Series:
        return pd.Series([row[row >= 0] for row in anchor_sets(values.to_numpy(np.int64), max_bits)[1].astype(np.int32)])

    owners = prints.select(F.col("bits").alias("a"), F.explode(own("bits")).alias("anchor"))
    visitors = prints.select(F.col("bits").alias("b"), F.explode(visited("bits")).alias("anchor"))
    return (owners.join(visitors.hint("merge"), "anchor")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id`` and ``text_key``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id``
    is the smallest id that links reach, the document's own included.  NULL and
    empty texts share fingerprint zero, which links like any other.  NULL ids
    never name a component unless it has no other id.  No join gathers a side on
    the driver, since stored tables are much larger in memory than their files.
    """
    prints = Stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints").df
    distinct = Stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes").df
    members = connected_components(near_links(distinct.select("bits"), max_bits)).hint("merge")
    named = distinct.join(members, distinct["bits"] == members["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest.hint("merge"), "component").select("bits", "component_id")
    return prints.join(classes.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_key")
