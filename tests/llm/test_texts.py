"""Tokenisers, classifiers, mixing, fingerprints and URL rules on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from betaweave.llm import jobs, language_id, mixing, pieces, quality, text_sketch, token_files, url_reputation
from betaweave.llm.url_reputation import Rule

LETTERS = "abc  ▁\n\téß中文😀\x00\x1f'<s></s><|endoftext|>aaa\xa0　ﬁ=-*# 12"


def odd_texts(n: int = 3000) -> list[str]:
    r = random.Random(1)
    return ["", "a" * 3000, " " * 70, "the" * 900] + ["".join(r.choices(LETTERS, k=r.randint(0, 60))) for _ in range(n)]


def test_pieces_equal_the_library():
    path = jobs.tokenizer_file(jobs.PIECE_MODEL)
    model, library, texts = pieces.PieceModel(path), SentencePieceProcessor(model_file=path), odd_texts()
    ids, counts = model.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text, add_eos=True)
        assert model.decode(own) == library.decode(own.tolist())


def test_token_files_give_back_the_library_ids(spark, scratch):
    path = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    assert library.encode("a<|endoftext|>b").ids == [64, 50256, 65]
    # Made up for this test: texts that hold the tokenizer's own end mark.
    marked = ["a<|endoftext|>b", "<|endoftext|>", "one <|endoftext|> two  <|endoftext|>\n<|endoftext|><|endoftext|> é", "one <|endoftext|>two three <|endof text|>"]
    rows = [(None, "no id"), (9000, None), *enumerate(odd_texts(500) + marked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = token_files.read_token_files(token_files.write_token_files(docs, path, scratch)).collect()
    texts, start = dict(rows), 0
    for row in sorted(found, key=lambda row: (row.doc_id is not None, row.doc_id)):
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(found) == len(rows)


def test_packed_ids_of_every_width():
    ids = np.concatenate([np.arange(70_000), np.zeros(5, int), [2**20]])
    by_rank, control, data = token_files.pack(ids)
    assert (token_files.unpack(by_rank, control, data, len(ids)) == ids).all()
    assert by_rank[0] == 0


def test_targets_stop_at_the_limit_and_quotas_add_up():
    mix = mixing.Mix()
    assert mixing.targets([100, 100, 100], mix) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.targets([10, 0, 1000], mix) == pytest.approx([20, 0, 1495])
    quotas = np.array([5, 0, 70, 900])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (4, 7) and (dealt.sum(axis=1) == quotas).all() and np.ptp(dealt.sum(axis=0)) <= 3


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 40), None if i % 7 == 0 else f"s{i % 3}", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shards int")
    mixed = mixing.mix_documents(docs, mixing.Mix(words_per_shard=20_000, rows_per_block=50))
    assert mixed.columns == docs.columns
    words = F.sum(mixing.word_count())
    sizes, taken = ({r[0]: r[1] for r in t.groupBy("source").agg(words).collect()} for t in (docs, mixed))
    names = ["s0", "s1", "s2", None]
    for name, target in zip(names, mixing.targets([sizes[n] for n in names], mixing.Mix())):
        assert abs(taken[name] - target) <= 40
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_fingerprints_recover_what_differs(spark):
    lines = [f"line {k}" for k in range(300)]
    pairs = [("", None), ("a\nb", "a\nb"), ("a\n\n", "b"), ("\n".join(lines[:200]), "\n".join(lines[150:])), ("\n".join(lines), "\n".join(lines[1:]))]
    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = rows.select(*(text_sketch.passage_digests(F.col(c)).alias(c) for c in "ab"))
    rows = rows.select("*", *(text_sketch.sketch(F.col(c)).alias(f"{c}_table") for c in "ab"))
    like = text_sketch.likeness(*(F.col(c) for c in ("a", "a_table", "b", "b_table")))
    assert [r[0] for r in rows.select(like).collect()] == pytest.approx([1, 1, 0, 50 / 300, 299 / 300])


def test_edits_leave_the_rest_of_long_lines_alike(spark):
    r = random.Random(5)
    letters = lambda n: "".join(r.choices("etaoinshrdlu", k=n))
    sentences = [" ".join(letters(5) for _ in range(12)) + "." for _ in range(90)]
    olds = [" ".join(sentences), " ".join(letters(5) for _ in range(900)), letters(6000), "".join(r.choices("中文字符编码测试", k=6000)), "a" * 6000]
    pairs = [(old, f"{old[:2000]} new {old[2010:]}") for old in olds]
    digests = [text_sketch.passage_digests(F.col(name)) for name in ("old", "new")]
    rows = spark.createDataFrame(pairs, "old string, new string").select(*(d.alias(n) for d, n in zip(digests, ("old", "new"))))
    apart = rows.select(F.size(F.array_except("old", "new")).alias("lost"), F.size(F.array_intersect("old", "new")).alias("kept")).collect()
    assert all(row.lost <= 4 and row.kept >= 1 for row in apart)
    assert all(row.kept > 50 for row in apart[:3])


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.ORG/es/1", "http://example.org/en/12?x", "http://x.org/a#b", "http://x.org", "notorg/", None, "http://bad.net/z"]
    urls += [f"http://bad.net/spam/{k}" for k in range(40)] + [f"http://good{k}.com/ok/" for k in range(40)]
    rules = [*jobs.URL_RULES, Rule("bad.net", "/spam/", "block"), Rule("com", "/ok/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.filter_urls(pages, rules).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("x.org", "/a", "org/", "allow")
    assert found[3][:3] == ("x.org", "", None) and found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6] == ("bad.net", "/z", None, "block")
    assert len(found) == len(urls)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    scores = jobs.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    found = jobs.languages(spark, folder).join(docs, "doc_id").filter("held_out AND length(text) > 100")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "12 !", "en"), (3, "word", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()] == [0.5] * 3
    nothing = language_id.learn_dictionaries(docs.filter("lang = 'xx'"))
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}
