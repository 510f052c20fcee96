"""Columns of the per-document jobs against plain Python and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.byte_bpe import read_ranks
from tests.llm.test_quality_ledger import measured
from tests.llm.test_tokens import PATTERN


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, request, sf001):
    """A folder of tables, and its documents as (doc_id, text)."""
    tables = os.path.join(os.path.dirname(sf001), request.param)
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return tables, [(r.doc_id, r.text or "") for r in rows]


def same(got, want) -> None:
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_document_tokens(spark, case):
    tables, docs = case
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = [len(e.ids) for e in library.encode_batch([text for _, text in docs], add_special_tokens=False)]
    want = [(doc_id, len(text.encode()), n, n > 1024) for (doc_id, text), n in zip(docs, counts)]
    same(jobs.document_tokens(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect(), want)


def test_token_round_trip(spark, case):
    tables, docs = case
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(), special_tokens={})
    want = []
    for doc_id, text in docs:
        ids = library.encode_ordinary(text)
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text)))
    same(jobs.token_round_trip(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect(), want)


def test_quality_verdicts(spark, case):
    tables, docs = case
    got = jobs.quality_verdicts(spark, tables).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert not any(r.base_failed and r.kept for r in got)
    want = []
    for doc_id, text in docs:
        figures = measured(text)
        want.append((doc_id, *figures, figures[0] < 10 or 100 * figures[4] > 20 * figures[0]))
    same([tuple(r)[:-1] for r in got], want)
