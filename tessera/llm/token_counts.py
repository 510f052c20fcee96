"""Token counts by a byte-level BPE tokenizer file, without encoding most of the text.

A text's length in tokens is the sum over its pieces. The lengths of frequent pieces are
broadcast; any other piece is encoded once per worker and remembered there. No piece is
ever shuffled: a bounded sample of texts tells which pieces are frequent, and a piece that
the sample lacks costs time, never a wrong count.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import character_classes, cut_pieces, in_slices

FREQUENT_PIECES = 50_000
LONGEST_FREQUENT = 64
SAMPLED_TEXTS = 4000
CACHED_PIECES = 250_000


@lru_cache(maxsize=1)
def _tokenizer(settings: str) -> Tokenizer:
    return Tokenizer.from_str(settings)


@lru_cache(maxsize=1)
def _lengths(settings: str) -> dict[bytes, int]:
    """Lengths in tokens that this worker has worked out, kept for its next tasks."""
    return {}


def _length(settings: str, text: str) -> int:
    return len(_tokenizer(settings).encode(text, add_special_tokens=False).ids)


def _special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer takes out of a text before it cuts the text into pieces."""
    settings = json.loads(tokenizer_json)
    cut = settings["pre_tokenizer"] or {}
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or settings["normalizer"]:
        raise ValueError("only byte-level tokenizers that take texts as they are can be counted by piece")
    return [token["content"] for token in settings["added_tokens"]]


def frequent_pieces(
    docs: DataFrame, at_most: int = FREQUENT_PIECES, text_col: str = "text", texts: int = SAMPLED_TEXTS
) -> list[bytes]:
    """The ``at_most`` most frequent pieces of a sample of about ``texts`` texts."""
    kinds = docs.sparkSession.sparkContext.broadcast(character_classes())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for part in in_slices([t or "" for t in batch.column(0).to_pylist()]):
                seen.update(cut_pieces(part, kinds.value)[0])
        top = [(p, n) for p, n in seen.items() if n > 1 and len(p) <= LONGEST_FREQUENT]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    share = min(1.0, texts / max(1, docs.count()))
    total: Counter[bytes] = Counter()
    for piece, n in docs.select(text_col).sample(share, seed=1).mapInArrow(counted, "piece binary, n bigint").toLocalIterator():
        total[bytes(piece)] += n
    return [piece for piece, _ in total.most_common(at_most)]


def count_tokens(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens that the tokenizer of that JSON text
    gives for the whole text, without tokens added around it. A column of that name is
    replaced.

    A null text counts as empty, with 0 tokens. A text that holds one of the tokenizer's
    special strings is encoded as a whole, which treats them as the tokenizer does.
    """
    special = _special_strings(tokenizer_json)
    frequent = frequent_pieces(docs, text_col=text_col)
    encoded = _tokenizer(tokenizer_json).encode_batch([p.decode() for p in frequent], add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, character_classes(), {p: len(e.ids) for p, e in zip(frequent, encoded)})
    )

    def counted(texts: list[str]) -> np.ndarray:
        """Tokens of each text, by its pieces."""
        settings, kinds, known = shared.value
        pieces, counts = cut_pieces(texts, kinds)
        sizes = np.fromiter(map(known.get, pieces, repeat(0)), np.int64, len(pieces))
        missing = np.flatnonzero(sizes == 0)
        missed = [pieces[i] for i in missing.tolist()]
        worked_out = _lengths(settings)
        if len(worked_out) > CACHED_PIECES:
            worked_out.clear()
        new = list(set(missed).difference(worked_out))
        worked_out.update(zip(new, (len(e.ids) for e in _tokenizer(settings).encode_batch(
            [p.decode() for p in new], add_special_tokens=False))))
        sizes[missing] = np.fromiter(map(worked_out.__getitem__, missed), np.int64, len(missed))
        return np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))])

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settings = shared.value[0]
        for batch in batches:
            out = [np.zeros(0, np.int64)]
            for texts in in_slices([t or "" for t in batch.to_pylist()]):
                sizes = counted(texts)
                for i, text in enumerate(texts):
                    if any(s in text for s in special):
                        sizes[i] = _length(settings, text)
                out.append(sizes)
            yield pa.array(np.concatenate(out))

    return docs.withColumn("n_tokens", tokens(text_col))
