"""Texts in this file are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm import quality_classifier as quality


def test_pools_equal_the_min_max_formula():
    draw = np.random.default_rng(3)
    for n in (1, 2, 7, 30):
        values, sizes = draw.integers(0, 5, n) / 4, draw.integers(1, 4, n).astype(float)
        mean = lambda a, b: np.average(values[a:b + 1], weights=sizes[a:b + 1])
        want = [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
        assert np.allclose(quality.pool_violators(values, sizes), want)


def _made_up(spark):
    pick = random.Random(8)
    words = "river stone letter window garden paper evening road".split()
    good = [" ".join(pick.choices(words, k=pick.randint(5, 60))) + "." for _ in range(150)]
    bad = [" | ".join(pick.choices(words, k=pick.randint(5, 60))) for _ in range(150)]
    rows = [(i, t, int(i < 150), "x") for i, t in enumerate(good + bad)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, quality_score string")


def test_weights_solve_the_ridge_equations(spark):
    labelled = _made_up(spark)
    model = quality.learn_quality(labelled.select("doc_id", "text"), labelled.select("doc_id", "quality"))
    fits = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(quality.CALIBRATION_SHARE)) != 0
    rows = labelled.where(fits).collect()
    features = model.features(np.array([quality.text_statistics(r.text) for r in rows]))
    ridge = np.diag([quality.RIDGE * len(rows) / quality.FEATURES] * quality.FEATURES + [0.0])
    want = np.linalg.solve(features.T @ features + ridge, features.T @ np.array([r.quality for r in rows]))
    assert np.allclose(features @ model.weights, features @ want, atol=1e-6)
    odd = [(1, None), (1, ""), (None, "a | b | c | d | e"), (2, "garden " * 300_000)]
    scored = quality.score_quality(
        labelled.select("doc_id", "text", "quality_score").union(
            spark.createDataFrame([(*o, "x") for o in odd], "doc_id long, text string, quality_score string")), model
    ).collect()
    assert len(scored) == 304 and all(0 <= r.quality_score <= 1 for r in scored)
    assert sum((r.quality_score >= 0.5) == (r.doc_id < 150) for r in scored[:300]) >= 297


def test_without_labels(spark):
    docs = _made_up(spark).select("doc_id", "text")
    for labels, score in (([], 0.5), ([(1, None), (None, 1)], 0.5), ([(1, 1), (2, 1)], 1.0)):
        marks = spark.createDataFrame(labels, "doc_id long, quality int")
        model = quality.learn_quality(docs, marks)
        assert {r.quality_score for r in quality.score_quality(docs, model).collect()} == {score}
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, sf001):
    scores = jobs.quality_scores(spark, sf001)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scores.where("held_out").join(labels, on="doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
