"""Toxicity scores by logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned by FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps the weights of uninformative features at exactly zero. What is left is small
enough to broadcast. Shards of a bounded sample are trained side by side and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import bounded_sample

FEATURE_BITS = 24
MAX_TEXTS, TEXTS_PER_SHARD = 24_000, 4000
PASSES = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.1
BIAS = -1
# Capitals become small and ASCII punctuation becomes blank; other bytes stay.
_PLAIN = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a text: its words, neighbouring words and words two apart."""
    words = (text or "").encode().translate(_PLAIN).split()
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - FEATURE_BITS)
    pairs = [((one[:-gap] * mix) ^ one[gap:]) * (mix + np.uint64(2 * gap)) for gap in (1, 2) if len(one) > gap]
    return np.unique(np.concatenate([one * mix, *pairs]) >> shift).astype(np.int64)


def _train(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over the texts in turn: features, their weights and the bias."""
    rows = [text_features(t).astype(np.int32) for t in texts]
    present = np.zeros(1 << FEATURE_BITS, bool)
    for row in rows:
        present[row] = True
    features = np.flatnonzero(present)
    del present
    for i, row in enumerate(rows):  # in place: the rows are the bulk of what training holds
        rows[i] = np.append(np.searchsorted(features, row), len(features)).astype(np.int32)
    z, n = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    penalty = np.full(len(features) + 1, L1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for row, label in zip(rows, labels):
            w = weights(row)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[row] += gradient - (np.sqrt(n[row] + gradient**2) - np.sqrt(n[row])) / ALPHA * w
            n[row] += gradient**2
    w = weights(slice(None))
    return features[w[:-1] != 0], w[:-1][w[:-1] != 0], float(w[-1])


def learn_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_texts: int = MAX_TEXTS
) -> ToxicityModel:
    """The model learned from about ``max_texts`` texts labelled 0 or 1.

    Rows without a label are left out and a null text counts as empty. Without any row the
    model scores every text 0.5.
    """
    rows = labelled.select(
        F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")
    ).where("label in (0, 1)").distinct()  # copies of a text teach nothing new
    sample = bounded_sample(rows, "text", max_texts).cache()
    shards = max(1, round(sample.count() / TEXTS_PER_SHARD))

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        order = shard["text"].map(lambda t: xxhash.xxh3_64_intdigest(t, seed=1)).argsort(kind="stable")
        shard = shard.iloc[order.to_numpy()]
        features, weights, bias = _train(shard["text"].tolist(), shard["label"].to_numpy())
        return pd.DataFrame({"feature": [*features, BIAS], "weight": [*weights, bias]})

    trained = sample.withColumn("shard", F.pmod(F.xxhash64("text", F.lit("shard")), F.lit(shards))).groupBy(
        "shard"
    ).applyInPandas(train, "feature bigint, weight double").groupBy("feature").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    ).toPandas()
    sample.unpersist()
    bias = trained[trained["feature"] == BIAS]
    if bias.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    shards = int(bias["n"].iloc[0])  # an empty shard trains nothing
    # A feature that a single shard found telling is more likely its noise.
    rest = trained[(trained["feature"] != BIAS) & (2 * trained["n"] > shards)].sort_values("feature")
    return ToxicityModel(
        rest["feature"].to_numpy(), rest["weight"].to_numpy() / shards, float(bias["weight"].iloc[0]) / shards
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a column of that name is replaced. Null and
    empty texts get the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        telling = np.zeros(1 << FEATURE_BITS, bool)  # a quarter of what a table of weights takes
        telling[known.features] = True
        weights = known.weights.astype(np.float32)

        def total(text: str | None) -> float:
            found = text_features(text)
            return weights[np.searchsorted(known.features, found[telling[found]])].sum(dtype=float)

        for batch in batches:
            sums = np.array([total(t.as_py()) for t in batch])
            yield pa.array(1 / (1 + np.exp(-np.clip(sums + known.bias, -30, 30))))

    return docs.withColumn("toxicity", scored(text_col))
