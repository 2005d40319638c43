"""Connected components of a link graph, in Spark and (for one block of it) in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import Stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach: columns ``node`` and ``component``.

    ``edges`` holds links in long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter.  Nodes without a link to another node are absent.
    Alternating star contractions: first every larger neighbour of a node is
    tied to the node's smallest neighbour, then every smaller one.  The graph
    shrinks to one star per component in a logarithmic number of rounds, and
    each round only aggregates minima, so a node with very many links is
    reduced before the shuffle.  Merge joins keep the links off the driver.
    """
    links = Stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.df.unionByName(links.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = (both.where("b > a").join(smallest.hint("merge"), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        parents = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(parents.hint("merge"), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        contracted = Stored(small, "links")
        links.drop()
        links = contracted
        # Fixed point: the same set of links as in the round before.
        state = links.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.df.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets that ``labels`` describes along links ``a[i]``-``b[i]``, in place.

    ``labels[i]`` is the smallest member of i's set, before and after.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further
