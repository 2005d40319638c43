"""What the text operators leave on disks, and what they keep off the driver."""

import time
import tracemalloc

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from wharf.llm import language_model, simhash
from wharf.llm.tables import Stored


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_near_duplicates_are_joined_without_the_driver(spark, capsys):
    links = simhash.near_links(spark.createDataFrame([(0,), (1,), (-1,)], "bits long"))
    assert "Broadcast" not in plan_of(links, capsys)
    assert [tuple(r) for r in links.distinct().collect()] == [(0, 1)]
    groups = simhash.simhash_groups(spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "doc_id long, text string"))
    assert "Broadcast" not in plan_of(groups, capsys)


def test_rows_to_keep_are_found_without_the_driver(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert "Broadcast" not in plan_of(kept, capsys)
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    stored = Stored(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert stored.df.count() == 7


def test_training_holds_no_table_of_all_class_pairs():
    size = 1500
    pairs = np.arange(0, size * size, 97)
    tracemalloc.start()
    try:
        before, after = language_model.learn_pairs(pairs, np.ones(len(pairs)), size, steps=2)
        assert tracemalloc.get_traced_memory()[1] < 8 * size * size
    finally:
        tracemalloc.stop()
    assert np.allclose((10 ** (before @ after.T)).sum(axis=1), 1)


def test_long_texts_are_scored_in_parts():
    rng = np.random.default_rng(3)
    before, after, classes = rng.normal(size=(5, 4)), rng.normal(size=(5, 4)), rng.integers(0, 5, 24)
    expected = (before @ after.T)[classes[:-1], classes[1:]]
    for n in range(1, 25):
        assert np.isclose(language_model.path_score(before, after, classes[:n], most=7), expected[:n - 1].sum())
