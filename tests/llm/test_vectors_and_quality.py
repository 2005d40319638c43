"""Near-duplicate vectors against all pairs, and the quality classifier on held-out rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wharf.llm.components import merge_labels
from wharf.llm.embeddings import near_duplicate_vectors
from wharf.llm.quality import quality_scores

SCHEMA = "vec_id long, embedding array<float>, n_links string, v int"


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_near_duplicate_vectors(spark, block_rows):
    rng = np.random.default_rng(7)
    centre = np.repeat(rng.normal(size=(40, 24)), 8, axis=0)
    x = (centre + rng.normal(size=centre.shape) * rng.choice([0, 0.15, 0.3], (320, 1))).astype(np.float32)
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    labels = np.arange(len(x))
    merge_labels(labels, *np.nonzero(linked))
    assert linked.sum() > 400 and len(found) == len(rows)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), labels[i], labels[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(1000, 1007))


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(None, [1.0], None, None)] * 2, SCHEMA)).count() == 2


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_scores(docs, labels)
    right = scores.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert scores.count() == docs.count() and right.first()[0] > 0.95
    assert scores.where("score < 0 or score > 1 or score is null").isEmpty()
