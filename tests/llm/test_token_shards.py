"""Token shards against the tokenizers library, and the hash function behind them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.test_operators import sentence
from tickerlake.llm import jobs
from tickerlake.llm.token_shards import PerfectHash, ShardIndex, WordEncoder, read_token_shards, write_token_shards

ODD = [
    None, "", " \n\t ", "Don't stop... it's 'quoted' (REALLY), isn't it?!", "»x«, ä, é.; 12.5% 3,000.", "a<|endoftext|>B <|ENDOFTEXT|>.",
    "İ. é,  x y.", "x" * 50_000 + ".", "a,b c,,d ,e f', g'. h's", "tab\x0bvt\x0cff\x1cfs\x85nel, end",
]


def test_words_are_encoded_as_in_the_whole_text():
    tokenizer, encoder = Tokenizer.from_file(jobs.word_tokenizer()), WordEncoder(jobs.word_tokenizer())
    rng = random.Random(5)
    noise = ["".join(rng.choice("aB3é' .,-!»\n<|>$") for _ in range(200)) for _ in range(300)]
    texts = [t or "" for t in ODD] + noise
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]
    assert not encoder.plain


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_the_hash_function_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).permutation(np.arange(n, dtype=np.uint64) * np.uint64(977))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(n))


def test_the_index_knows_which_keys_it_holds():
    keys = np.array([-5, -5, 0, 3, 3, 3, 2**62], np.int64)
    index = ShardIndex.from_bytes(ShardIndex.build(keys, 2, np.arange(9)).to_bytes())
    first, count = index.find(np.array([3, -5, 2**62, 0, *range(100, 5000)], np.int64))
    assert first[:4].tolist() == [5, 2, 8, 4] and count[:4].tolist() == [3, 2, 1, 1] and not count[4:].any()
    assert index.bounds.tolist() == [0, 0, 1, 3, 6, 10, 15, 21, 28, 36]


def test_every_document_is_found_by_its_key(spark, tmp_path):
    rng = random.Random(9)
    texts = ODD + [" ".join(sentence(rng, rng.randint(0, 300))) for _ in range(200)]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, None), (10, "again"), (10, "and again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    write_token_shards(docs, f"{tmp_path}/ids", jobs.word_tokenizer(), end_id=2)
    found = read_token_shards(spark, f"{tmp_path}/ids", docs.select("doc_id")).collect()
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    hashed = docs.select("doc_id", "text", F.xxhash64(F.col("text").cast("binary")).alias("h")).collect()
    at, wanted = 0, []
    for r in sorted(hashed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.h)):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        wanted.append((r.doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found), key=lambda r: r[1]) == wanted
    some = spark.createDataFrame([(10,), (10,), (11,), (None,)], "k long")
    assert sorted(str(r.doc_id) for r in read_token_shards(spark, f"{tmp_path}/ids", some).collect()) == ["10"] * 3 + ["None"] * 2


def test_an_empty_table_has_no_shards(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_shards(none, f"{tmp_path}/ids", jobs.word_tokenizer()).count() == 0
    assert read_token_shards(spark, f"{tmp_path}/ids", spark.range(5)).count() == 0
