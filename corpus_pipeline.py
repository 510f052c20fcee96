"""From raw documents to token ids: toxic documents, near duplicates and benchmark leaks are
removed, personal data is replaced, and what is left is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import jobs
from tessera.session import read_table, work_path

#: (name, function of (spark, docs, tables_dir)); each works on what the one before kept.
STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_leaking),
    ("personal_data", jobs.anonymise),
    ("tokens", jobs.tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages for the ``documents`` table. Every stage is written below
    the shared checkpoint folder and read again by the next, so a failure costs one stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
