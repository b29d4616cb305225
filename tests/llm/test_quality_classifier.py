"""Trees against a step-by-step walk, held-out accuracy, and odd inputs."""

import os

import numpy as np
from pyspark.sql import functions as F

from souk.llm.quality_classifier import FEATURES, document_scores, fit, score, train


def test_flat_trees_equal_a_walk_and_learn():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4)).round(1)
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    model = fit(x[:2000], y[:2000], trees=40, depth=3)
    got = model.scores(x[2000:])
    assert ((got > 0.5) == y[2000:]).mean() > 0.97
    for row, value in zip(x[2000:2100], got):
        total = model.start
        for feature, threshold, leaves in zip(model.features, model.thresholds, model.leaves):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaves[node - len(feature)]
        assert np.isclose(value, 1 / (1 + np.exp(-total)))


def test_held_out_documents_are_ranked_right(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = document_scores(spark, source).join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert len(bad) > 20
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "made up words"), (3, "x" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    scored = score(docs.withColumn("score", F.lit("clash")), train(docs, labels)).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert score(docs.limit(0), train(docs.limit(0), labels.limit(0))).count() == 0
    assert len(FEATURES) == 16
