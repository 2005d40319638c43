"""The operators applied to the raw tables, each to the whole of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import (divergence, embeddings, exact, fill_middle, language_model, licenses, lines, packing, quality,
                       repeats, sentence_pieces, simhash, word_tokens)
from wharf.sources.scan import read_table


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts, of which the newest document (largest id) stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and the digest of what it keeps."""
    kept = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95, whatever their labels."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to 100-byte strings that start earlier, and the digest of the rest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), width=100).select("doc_id", "repeats.*")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a unigram and a neural language model find the whole text of each document."""
    return language_model.text_scores(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode_pieces(docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_key"))))
    decoded = sentence_pieces.decode_pieces(encoded)
    return decoded.select("doc_id.doc_id", "ids", "n_ids",
                          (F.xxhash64("text") == F.col("doc_id.text_key")).alias("restored"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text, paragraph and line of the documents that is a known licence or licence notice."""
    return licenses.license_matches(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text they decode to."""
    encoded = word_tokens.encode_texts(read_table(spark, data_dir, "documents"))
    return word_tokens.decode_ids(encoded).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                                  F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_with_moved_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form of each document's fill-in-the-middle text, with digests of that text and of the text restored from it."""
    return fill_middle.check_restoration(fill_middle.fill_in_middle(read_table(spark, data_dir, "documents")))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use is from the other sources of its language, and the terms that set it apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
