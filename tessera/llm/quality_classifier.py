"""Quality scores from the statistics of a text, by a kernel method with linear cost.

A text is described by some twenty shares and averages: symbols, capitals, repeated words,
line lengths. Random Fourier features turn them into cosines whose products approximate a
Gaussian kernel, so a ridge regression on them bends as freely as one on the kernel. Its
normal equations are sums over texts: each task adds up its own part. Isotonic regression
then maps raw scores to shares of good texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 384
WIDTH = 6.0  # of the kernel, in standard deviations of the statistics taken together
RIDGE = 1e-2  # per text and feature
MAX_TEXTS = 60_000
CALIBRATION_SHARE = 4  # one labelled text in so many calibrates instead of fitting
BINS = 2000
SYMBOLS = b"#*$%&|<>!?.,;:-_/\\()[]{}\"'@=+~^`"
_KIND = np.zeros(256, np.uint8)  # 1 small letter, 2 capital, 3 digit, 4 white space, 5 symbol
for _range, _number in ((range(97, 123), 1), (range(65, 91), 2), (range(48, 58), 3), ((9, 10, 11, 12, 13, 32), 4), (SYMBOLS, 5)):
    _KIND[list(_range)] = _number


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of a whole text; all are finite, also for an empty one."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(_KIND, weights=counts, minlength=6)
    words = raw.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    seen = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    neighbours = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    letters = max(1.0, kinds[1] + kinds[2])
    return np.array([
        np.log1p(len(words)), np.log1p(len(raw)), lengths.mean() if len(words) else 0.0,
        lengths.std() if len(words) else 0.0, kinds[2] / letters, kinds[3] / size, kinds[5] / size,
        *(np.sqrt(counts[ord(c)] / n) for c in "|!#$%&*.,<"),
        len(seen) / n, max(seen.values(), default=0) / n, neighbours / n, pairs / n,
        len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
    ])


N_STATISTICS = len(text_statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Scale of the statistics, cosine waves, their weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.scale, -8, 8)
        cosines = np.cos(scaled @ self.waves + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([cosines, np.ones(len(cosines))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.share)


def pool_violators(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``, each weighted by its size."""
    pools: list[list[float]] = []
    for value, size in zip(values, sizes):
        pools.append([value * size, size, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, count = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + count]
    return np.concatenate([np.full(int(count), total / weight) for total, weight, count in pools])


def _calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve from raw scores to shares of label 1. It passes through the middle of
    each level of the isotonic fit, so texts on one level keep their order."""
    order = np.argsort(raw, kind="stable")
    groups = np.array_split(order, min(BINS, len(order)))
    at = np.array([raw[g].mean() for g in groups])
    fitted = pool_violators(np.array([labels[g].mean() for g in groups]), np.array([float(len(g)) for g in groups]))
    starts = np.flatnonzero(np.append(True, np.diff(fitted) > 0))
    middle = np.array([part.mean() for part in np.split(at, starts[1:])])
    spread = max(float(at[-1] - at[0]), 1e-9)
    return (
        np.concatenate([[min(middle[0], at[0]) - spread], middle, [max(middle[-1], at[-1]) + spread]]),
        np.concatenate([[0.0], fitted[starts], [1.0]]),
    )


def learn_quality(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", max_texts: int = MAX_TEXTS
) -> QualityModel:
    """The model learned from about ``max_texts`` of the ``docs`` that ``labels`` marks 0 or 1.

    The sample is chosen by a hash of doc_id from the labels alone, so only chosen texts are
    described, each where it lies. Other labels and null ids are left out; a null text counts
    as empty. Without labels of both kinds every text scores 0.5 (or the one label)."""
    marked = labels.select("doc_id", F.col(label_col).cast("int").alias("_label")).where("_label in (0, 1) and doc_id is not null")
    share = min(1.0, max_texts / max(1, marked.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1_000_000))
    # At most about max_texts narrow rows, so they can go to every worker.
    chosen = F.broadcast(marked.where(place < share * 1_000_000))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), *batch.columns[1:]], ["statistics", "label", "fits"])

    fits = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) != 0
    statistics = docs.select("doc_id", text_col).join(chosen, on="doc_id").select(
        text_col, "_label", fits.alias("fits")
    ).mapInArrow(described, "statistics array<double>, label int, fits boolean").cache()
    try:
        return _fit(statistics)
    finally:
        statistics.unpersist()


def _fit(statistics: DataFrame) -> QualityModel:
    each = [F.get("statistics", F.lit(i)) for i in range(N_STATISTICS)]
    totals = statistics.agg(
        F.count("*"), F.avg("label"), *[F.avg(s) for s in each], *[F.stddev_pop(s) for s in each]
    ).first()
    if not totals[0] or totals[1] in (0, 1):
        level = 0.5 if totals[1] is None else float(totals[1])
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros((N_STATISTICS, FEATURES)),
                            np.zeros(FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.array([level]))
    draw = np.random.default_rng(20)
    centre, scale = np.array(totals[2:2 + N_STATISTICS]), np.array(totals[2 + N_STATISTICS:])
    model = QualityModel(
        centre, np.where(scale > 0, scale, 1.0), draw.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES)),
        draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's part of the normal equations, one row for each of their lines."""
        lines = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                features = model.features(np.array(part.column(0).to_pylist()))
                label = part.column(1).to_numpy().astype(float)
                lines += features.T @ np.column_stack([features, label])
        if lines.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(lines)), pa.int32()), pa.array(list(lines), pa.list_(pa.float64()))], ["line", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines of one number, from all tasks, added up as they come."""
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines[line] = lines.get(line, 0) + sums.values.to_numpy()
        if lines:
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.int32()), pa.array(list(lines.values()), pa.list_(pa.float64()))], ["line", "sums"])

    kind = "line int, sums array<double>"
    summed = statistics.where("fits").select("statistics", "label").mapInArrow(equations, kind).repartition("line").mapInArrow(added, kind)
    lines = np.array([r.sums for r in summed.orderBy("line").collect()])
    if len(lines):
        texts = lines[-1, -2]
        ridge = np.diag([RIDGE * texts / FEATURES] * FEATURES + [0.0])  # the constant is free
        model.weights[:] = np.linalg.solve(lines[:, :-1] + ridge, lines[:, -1])
    held = statistics.where("not fits").select("statistics", "label").toPandas()  # a share of the bounded sample
    if held.empty:
        held = statistics.select("statistics", "label").toPandas()
    raw = model.features(np.array(held["statistics"].tolist())) @ model.weights
    at, share = _calibration(raw, held["label"].to_numpy(float))
    return QualityModel(model.centre, model.scale, model.waves, model.phases, model.weights, at, share)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1; a column of that name is replaced. Null texts
    score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch.to_pylist()]).reshape(-1, N_STATISTICS)
            yield pa.array(shared.value.score(rows))

    return docs.withColumn("quality_score", scored(text_col))
