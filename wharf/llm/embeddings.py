"""Near-duplicate vectors by cosine, found on int8 codes and settled in double precision."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.components import connected_components, merge_labels
from wharf.llm.tables import Stored

TILE = 2048
LINKS = "vec_id long, n_links long, root long"


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors with, per vector, the scale, the code's length and the error's length.

    With x = code * scale + error, the product x.y of two unit vectors exceeds
    the product of their decoded codes by at most
    |decoded x| * |error y| + |error x|.
    """
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    decoded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(decoded, axis=1), np.linalg.norm(unit - decoded, axis=1)


def tile_links(unit: np.ndarray, codes, rows: slice, columns: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of linked pairs i < j between two ranges of vectors.

    Products of int8 codes are exact in single precision up to 1,024
    components (127 * 127 * 1024 < 2**24), beyond that in double precision.
    Pairs whose upper bound reaches the threshold are computed again in full.
    """
    code, scale, length, error = codes
    kind = np.float32 if code.shape[1] <= 1024 else np.float64
    product = code[rows].astype(kind) @ code[columns].astype(kind).T
    slack = length[rows].max() * error[columns].max() + error[rows].max() + 1e-6
    product *= scale[columns].astype(kind)
    at, to = np.nonzero(product >= ((threshold - slack) / scale[rows]).astype(kind)[:, None])
    at, to = at + rows.start, to + columns.start
    at, to = at[at < to], to[at < to]
    upper = np.einsum("ij,ij->i", code[at].astype(np.int32), code[to].astype(np.int32)) * scale[at] * scale[to] \
        + length[at] * error[to] + error[at] if len(at) < TILE * TILE // 16 else np.ones(len(at))
    at, to = at[upper >= threshold - 1e-9], to[upper >= threshold - 1e-9]
    if len(at) < TILE * TILE // 16:
        exact = np.einsum("ij,ij->i", unit[at], unit[to])
    else:
        exact = (unit[rows] @ unit[columns].T)[at - rows.start, to - columns.start]
    return at[exact >= threshold], to[exact >= threshold]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two vectors link if their cosine is at least ``threshold``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    that links reach and ``kept`` marks the row that bears it.  Vectors that are
    NULL, empty or zero, or hold a NULL or non-finite component, link with
    nothing, nor do vectors of different lengths.  Rows with a NULL id are
    returned without links and don't link others.

    Identical vectors are one class before anything is compared, so many copies
    of a vector cost no more than one.  Classes fall into blocks of about
    ``block_rows``; every pair of blocks is one task-sized group, which returns
    link counts and one root per vector instead of pairs.
    """
    rows = Stored(vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"),
                                 F.col(f"`{vector_col}`").cast("array<double>").alias("v")), "vectors").df
    usable = (F.col("vec_id").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    classes = Stored(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("first_id"),
                                                         F.count("*").alias("n")), "vector-classes").df
    blocks = max(1, -(-classes.count() // block_rows))
    block = F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int")
    cells = classes.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("size", F.size("v"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["block", "first_id"])
        unit = np.array(cell["v"].tolist(), float)
        unit /= np.abs(unit).max(axis=1)[:, None]  # so that no square overflows or vanishes
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        codes, ids, n = quantise(unit), cell["first_id"].to_numpy(), cell["n"].to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(ids))
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        within = cell["block"].iloc[0] == cell["other"].iloc[0]
        second = int((cell["block"] == cell["block"].iloc[0]).sum())
        for i in range(0, second, TILE):
            for j in (range(i, second, TILE) if within else range(second, len(ids), TILE)):
                a, b = tile_links(unit, codes, slice(i, min(i + TILE, second)), slice(j, min(j + TILE, len(ids))), threshold)
                links += np.bincount(a, n[b], len(ids)).astype(np.int64) + np.bincount(b, n[a], len(ids)).astype(np.int64)
                merge_labels(labels, place[a], place[b])
        linked = links > 0
        return pd.DataFrame({"vec_id": ids, "n_links": links, "root": ids[order][labels[place]]})[linked]

    found = Stored(cells.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "size")
                   .applyInPandas(compare, LINKS), "vector-links").df
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("linked"))
    members = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    named = (classes.join(counts, classes["first_id"] == counts["vec_id"], "left").drop("vec_id")
             .join(members, F.col("first_id") == members["node"], "left")
             .select("v", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    matched = rows.withColumn("v", F.when(usable, F.col("v"))).join(named, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return matched.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
