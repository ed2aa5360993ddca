"""All stages of the corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS row", "1 AS score").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("zq" not in (text or "")), 0) for i, text, *_ in rows if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect(spark, scratch):
    r = random.Random(8)
    good, bad = [f"word{k}" for k in range(90)], [f"zq{k}" for k in range(90)]
    text = lambda words: " ".join(r.choices(words, k=60))
    texts = [text(good) for _ in range(150)] + [text(bad) for _ in range(150)]
    texts += [texts[0], texts[0].replace(" ", "  "), texts[1] + " end", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    folder = tables(spark, scratch, rows)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        left.append({row["doc_id"] for row in docs.select("doc_id").collect()})
    scored, exact, near, mixed, encoded = left
    assert len(scored & set(range(150))) > 140 and len(scored & set(range(150, 300))) < 10
    assert len(exact & {0, 300, 301}) == 1 and len(near & {1, 302}) == 1 and near < exact < scored
    assert mixed <= near and encoded == mixed and docs.filter("size(ids) < 1").isEmpty()


def test_empty_corpus(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [])).count() == 0
