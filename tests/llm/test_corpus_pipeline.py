"""Stages of the training-data pipeline on small made-up documents."""

from collections import Counter

import corpus_pipeline


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    # Made up for the test: rows delivered twice, groups without ids, one id with two texts.
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ash", "birch", "cedar", "elm"))
    docs = spark.createDataFrame(
        [(1, one, "a"), (1, one, "a"), (2, one, "a"), (None, one, "a"), (None, two, "b"), (None, two, "b"), (None, two, "b"),
         (None, three, "c"), (None, three, "c"), (1, four, "d"), (1, four, "d"), (None, None, "e"), (None, None, "e")],
        "doc_id long, text string, row string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(1, one, "a"), (None, two, "b"), (None, three, "c"), (1, four, "d"), (None, None, "e")])


def test_text_stages_keep_all_other_columns(spark):
    # Made up for the test: a shared line, a shared passage, and columns named like the operators' own.
    line, passage = "the same long line", " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"{line}\n{passage}", 7, "x"), (2, f"other words\n{line}", 8, "y"), (3, f"more {passage}", 9, "z")],
                                 "doc_id long, text string, lines int, repeats string")
    kept = {tuple(r) for r in corpus_pipeline.keep_first_lines(spark, docs, "").collect()}
    assert kept == {(1, f"{line}\n{passage}", 7, "x"), (2, "other words", 8, "y"), (3, f"more {passage}", 9, "z")}
    kept = {tuple(r) for r in corpus_pipeline.keep_first_passages(spark, docs, "").collect()}
    assert kept == {(1, f"{line}\n{passage}", 7, "x"), (2, f"other words\n{line}", 8, "y"), (3, "more ", 9, "z")}


def test_texts_without_ids_that_share_half_their_hash_keep_their_bytes(spark):
    from pyspark.sql import functions as F

    # Made up for the test: a text that repeats itself and one that doesn't, whose hashes agree in the lower 31 bits.
    digest = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    low = lambda text: F.xxhash64(text).bitwiseAND(0x7FFFFFFF).alias("low")
    again = spark.range(200_000).select(F.repeat(digest("a"), 4).alias("again")).select("again", low("again"))
    unique = spark.range(200_000).select(F.concat(*map(digest, "bcde")).alias("unique")).select("unique", low("unique"))
    pair = again.join(unique, "low").first()
    docs = spark.createDataFrame([(None, pair.again), (None, pair.unique)], "doc_id long, text string")
    kept = {r.text for r in corpus_pipeline.keep_first_passages(spark, docs, "").collect()}
    assert pair.unique in kept and pair.again not in kept
