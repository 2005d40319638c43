"""Exact duplicates: groups of documents whose whole texts are identical."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import Stored, documents_with_key

IDENTITY = ["text_sha256", "n_bytes", "text_key"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` says whether the smallest or the largest id of equal texts stays.
    NULL text counts as empty.  A NULL id never wins against another id; where
    all ids of a group are NULL, ``keep_id`` is NULL and its rows stay.  Rows
    repeated under the winning id all stay and all count in ``group_size``.

    Digests are merged as a tree.  Every partition starts with a run: its
    distinct digests, each with its best id and its count.  There are
    ``fan_in ** rounds`` cells; in each round a cell takes over one more digit
    of the digest and gives up one digit of the run, so it merges ``fan_in``
    runs of the round before and no cell ever receives a whole group that was
    not merged already.  After the last round a cell holds all of its digests.
    Texts are the same only if SHA-256, byte length and a second hash agree,
    and that is checked at every level by grouping on all three.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    digests = Stored(documents_with_key(docs, id_col, text_col).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes"), "text_key"),
        "digests").df
    cells = fan_in ** rounds
    digit = F.pmod(F.col("text_key"), F.lit(cells))
    runs = digests.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(cells))).select(
        "run", *IDENTITY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    for level in range(1, rounds + 1):
        rest = fan_in ** (rounds - level)
        runs = (runs.withColumn("run", (F.floor(digit / rest) * rest + F.pmod("run", F.lit(rest))).cast("long"))
                .groupBy("run", *IDENTITY)
                .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return digests.join(runs.drop("run"), IDENTITY).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
