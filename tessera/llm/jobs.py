"""The corpus operators applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``.

``documents`` has doc_id and text, ``labels`` marks toxic documents, ``benchmark`` holds the
test items that must not leak into training data. Each job reads whole tables and returns
one row per document, unless it says otherwise.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe, decontamination, language_id, near_duplicates, quality_classifier, quality_ledger, secrets,
    sharding, surrogates, token_counts, toxicity,
)
from tessera.llm.samples import bounded_sample
from tessera.session import read_table, work_path

CONTEXT_TOKENS = 1024
SHARD_BYTES = 128 * 2**20
LABELLED_TEXTS = 40_000
# Without a key of one's own, each session draws one that nobody knows.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or token_hex(16)


def _fold(folds: int) -> Column:
    """A document's fold, by which training and held-out documents are told apart."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of the certain kinds, a digest of their spans,
    and all spans with the weak parts that stand together."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    certain = secrets.of_kinds(F.col("spans"), *secrets.CERTAIN)
    return found.select(
        "doc_id",
        *[F.size(secrets.of_kinds(F.col("spans"), k)).cast("bigint").alias(f"n_{k}") for k in secrets.CERTAIN],
        F.sha2(secrets.span_list(certain), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=2)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_tokens(
            read_table(spark, tables_dir, "documents").select("doc_id", "text"), file.read()
        )
    return counted.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def anonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates. The key that surrogates
    depend on is taken from SURROGATE_KEY; with the same key they stay the same in later runs."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), SURROGATE_KEY)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    known = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Labels are chosen first, so only the chosen texts are read in full, each where it lies."""
    marked = labels.select("doc_id", "toxic").where((_fold(5) != 0) & F.col("toxic").isNotNull())
    chosen = F.broadcast(bounded_sample(marked, "doc_id", LABELLED_TEXTS))  # that many narrow rows
    return toxicity.learn_toxicity(docs.select("doc_id", "text").join(chosen, on="doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = _toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return decontamination.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    ).drop("content_key")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("tokens.ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of each document, the rules it fails and whether it is kept."""
    ledger = quality_ledger.quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes(quality_ledger.BASE_POLICY)).alias("base_failed"),
        quality_ledger.passes(quality_ledger.DEFAULT_POLICY).alias("kept"),
        "failed_rules",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    model = quality_classifier.learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as shards of at most 128 MiB of text each, below the checkpoint
    folder, and return what the shards hold: each document with its shard and their sizes."""
    path = work_path(spark, "shards")
    sharding.write_shards(read_table(spark, tables_dir, "documents"), path, SHARD_BYTES)
    written = spark.read.parquet(path).select(
        "doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    sizes = written.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return written.join(sizes, on="shard").select("doc_id", "shard", "n_bytes", "shard_bytes", "shard_rows")


# Stages of the corpus pipeline: documents in, the documents that pass out.


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that the toxicity model rejects."""
    model = _toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where("toxicity < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, by five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_leaking(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return decontamination.remove_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with personal data replaced and ``n_chars`` counted again."""
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, ready for training, checked to decode to its text."""
    ranks = byte_bpe.read_ranks()
    checked = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "text"), ranks), ranks)
    return checked.select(
        "doc_id", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )
