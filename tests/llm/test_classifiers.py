from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.language_id import identify_language, learn_languages
from tessera.llm.toxicity import learn_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang", "text")
    got = jobs.document_languages(spark, sf001).join(truth, on="doc_id").where("held_out")
    right, total, low, high = got.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.min("score"), F.max("score")
    ).first()
    assert total > 200 and right > 0.98 * total and 0 <= low <= high <= 1


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("xyz", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, "THE DOG", 0), (4, "THE DOG", 0),
                                  (5, "le chien " * 90_000, 0), (6, "ж", 0)], "doc_id long, text string, language int")
    got = [(r.doc_id, r.language.lang) for r in identify_language(docs, learn_languages(labelled)).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr"), (6, "en")]
    nothing = learn_languages(labelled.limit(0))
    assert {r.language.lang for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), nothing).count() == 0


def test_toxicity_of_held_out_documents(spark, sf001):
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    got = jobs.toxicity_scores(spark, tables).join(labels, on="doc_id").where("held_out")
    right, total, clean, spared = got.agg(
        F.count_if(F.col("predicted") == F.col("toxic")), F.count("*"),
        F.count_if(F.col("toxic") == 0), F.count_if((F.col("toxic") == 0) & (F.col("predicted") == 0)),
    ).first()
    assert total > 500 and right > 0.9 * total and spared > 0.97 * clean


def test_toxicity_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(f"you awful thing number{i}" if i % 2 else f"a kind word number{i}", i % 2) for i in range(200)] + [(None, 0), ("x", None)],
        "text string, toxic int")
    model = learn_toxicity(labelled)
    docs = spark.createDataFrame([(1, "AWFUL!", "a"), (2, "kind", "a"), (3, None, "a"), (4, "", "a"), (5, "kind " * 200_000, None)],
                                 "doc_id long, text string, toxicity string")
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert score[1] > score[3] > score[2] == score[5] and score[3] == score[4]
    assert {r.toxicity for r in score_toxicity(docs, learn_toxicity(labelled.limit(0))).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0
