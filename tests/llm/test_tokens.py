from __future__ import annotations

import os
import random
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import _Vocabulary, character_classes, cut_pieces, decode, encode, in_parts, merge_pairs, read_ranks
from tessera.llm.token_counts import count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["'", "'s", "'re", "'ll", "l", "'v", "r", "e", " ", "  ", "\n", "\t", "a", "Bc", "é", "12", "!", " ",
        "𝒳", "中文", "''", " '", "\u0085", "٣", "\r\n", "<|endoftext|>", "\x1c", "​"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    made = ["".join(pick.choices(BITS, k=pick.randint(0, 20))) for _ in range(800)]
    return [None, "", "x" * 30_000, " " * 5000 + "a", "It's they'll " * 4000, *made, *made[:20]]


def test_round_trip_equals_library(spark, texts):
    ranks = read_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        lengths = [len(library.decode_single_token_bytes(i)) for i in r.tokens.ids]
        assert r.tokens.starts == [sum(lengths[:k]) for k in range(len(lengths))] or len(lengths) > 100
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_every_character_is_cut_as_by_both_libraries(spark):
    """Each code point stands behind a letter, a number and a blank, and before a contraction."""
    kinds = character_classes()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read()).pre_tokenizer
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(every), 50_000):
        text = "".join(f"a{c}1{c}'s {c}!" for c in every[start:start + 50_000])
        ends = [end for _, (_, end) in library.pre_tokenize_str(text)]
        assert ends == list(accumulate(len(p.decode()) for p in cut_pieces([text], kinds)[0]))

    ranks = read_ranks()
    tokens = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    told_apart = "".join(f"{c}'s" for c in every if kinds[ord(c)] or ord(c) < 0x3000)
    docs = spark.createDataFrame([(told_apart,)], "text string")
    assert encode(docs, ranks).first().tokens.ids == tokens.encode_ordinary(told_apart)


def test_equal_pairs_merge_from_the_left():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaaa": 257}
    assert merge_pairs(b"aaaaa", ranks) == [257, 97]
    assert merge_pairs(b"baaa", ranks) == [98, 256, 97]


def test_counts_equal_library(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = file.read()
    library = Tokenizer.from_str(settings)
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").withColumnRenamed("n_tokens", "doc_id")
    got = count_tokens(docs.withColumn("n_tokens", F.lit("clash")), settings).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
    assert count_tokens(docs.limit(0), settings).count() == 0
    with pytest.raises(ValueError):
        count_tokens(docs, settings.replace('"add_prefix_space":false', '"add_prefix_space":true').replace(
            '"add_prefix_space": false', '"add_prefix_space": true'))


def test_a_batch_of_long_texts_takes_little_memory():
    """Two million tokens, each with its id and start in four bytes, and one slice at work."""
    vocabulary = _Vocabulary({bytes([i]): i for i in range(256)}, character_classes())
    texts = pa.array(["ab cd " * 8000] * 42)
    vocabulary.tokens(texts[:1])
    tracemalloc.start()
    tokens = vocabulary.tokens(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    n = len(tokens.field("ids").flatten())
    assert n == 42 * 48_000 and peak < 40 * n


def test_a_batch_is_handed_on_in_small_parts():
    texts = pa.array(["ab", None, "é" * 3, "", "x" * 50, "y"] * 30)
    parts = list(in_parts(texts, 20))
    assert pa.concat_arrays(parts).equals(texts)
    assert all(len(part) and sum(len((t or "").encode()) for t in part.to_pylist()) <= 70 for part in parts)
    assert [len(part) for part in in_parts(texts[:0])] == [0]
