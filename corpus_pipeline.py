"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data folder) and returns what the next one works
on.  ``run`` writes every stage's result below the shared folder and reads it
again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.lines import drop_repeated_lines
from wharf.llm.packing import packed_documents
from wharf.llm.quality import quality_scores
from wharf.llm.repeats import remove_repeats
from wharf.llm.simhash import simhash_groups
from wharf.llm.tables import Stored, same_document
from wharf.sources.scan import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is among ``chosen``."""
    return docs.join(chosen, same_document(docs, chosen), "left_semi")


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the character count following the changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def _unused(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't use."""
    return "_" + "_".join(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the table of labels."""
    scores = quality_scores(docs, read_table(spark, data_dir, "labels"))
    return _only(docs, scores.where("predicted = 1"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document holds."""
    return _measured(drop_repeated_lines(docs, counts=_unused(docs)), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, NULL ids last.

    Each row gets a key of its own, stored with it, so that neither a row
    delivered twice nor a group without any id leaves more than one row.
    """
    rows = Stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows").df
    key = F.struct(F.col("doc.doc_id").isNull().alias("last"), "doc.doc_id", F.xxhash64("doc.text").alias("text_key"), "row")
    groups = simhash_groups(rows.select(key.alias("doc_id"), "doc.text"), shingle=4, max_bits=4)
    first = groups.where("doc_id = component_id").select("doc_id.row")
    return rows.join(first.hint("merge"), "row", "left_semi").select("doc.*")


def keep_first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that start earlier."""
    return _measured(remove_repeats(docs, width=100, counts=_unused(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2048 tokens."""
    return packed_documents(docs, capacity=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", keep_first_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    stored = None
    for name, stage in STAGES:
        result = Stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
        if stored:
            stored.drop()
        stored, docs = result, result.df
    return docs
