"""Tokens of two vocabularies matched up, against a plain comparison of their ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harvestry.llm import queries
from harvestry.llm.token_alignment import TokenAligner, byte_level_tokens, piece_tokens

ODD = [None, "", " ", "  two  spaces\n\n\tx ", "naïve café 漢字 🙂🏽 é", "<|endoftext|> <s>[INST]</s>",
       "underline ▁ as text", "\x00\x01 \xa0z", "x" * 3000, " " * 150_000 + "end", "same text", "same text"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts, files):
    """Per id: sizes, groups as text, and the links counted over all texts."""
    vocabulary, model = files
    a_encoder = Tokenizer.from_file(vocabulary)
    a_encoder.encode_special_tokens = True
    b_encoder = sentencepiece.SentencePieceProcessor(model_file=model)
    a_tokens, b_tokens = byte_level_tokens(open(vocabulary).read()), piece_tokens(open(model, "rb").read())
    found, counts = {}, Counter()
    for i, text in texts.items():
        a = a_encoder.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_encoder.encode(text) if text else []
        if b"".join(b_tokens[t] for t in b) != f" {text or ''}".encode():
            found[i] = 0, 0, "", []
            continue
        ends, at = {}, 0
        for n, token in enumerate(a, 1):
            at += len(a_tokens[token])
            ends[at] = n
        groups, links, at, a_from, b_from = [], [], 0, 0, 0
        for n, token in enumerate(b, 1):
            at += len(b_tokens[token])
            if at in ends:
                groups.append(f"{','.join(map(str, a[a_from:ends[at]]))}|{','.join(map(str, b[b_from:n]))}")
                links.append((a[ends[at] - 1], token))
                a_from, b_from = ends[at], n
        found[i] = len(a), len(b), ";".join(groups), links
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {i: (n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links),
                sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if links else "")
            for i, (n_a, n_b, groups, links) in found.items()}


def test_groups_and_counts_equal_a_plain_comparison(spark, files, tmp_path):
    texts = dict(enumerate(ODD)) | {100 + i: f"word{i % 7} of the {i * i} others, isn't it" for i in range(60)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert got == expected(texts, files)


def test_sample_documents(spark, small_dir, files):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = {r[0]: tuple(r[1:]) for r in queries.aligned_tokens(spark, small_dir).collect()}
    assert got == expected(docs, files)


def test_groups_are_readable(spark, files):
    row = (spark.createDataFrame([("hello world",)], "text string")
           .select(TokenAligner(spark, *files).align("text").alias("x")).select("x.*").first())
    assert [g.count("|") for g in row.groups.split(";")] == [1] * len(row.links)
    assert row.n_a == 2 and row.n_b >= 2


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, links int").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokens(spark, str(tmp_path)).count() == 0
