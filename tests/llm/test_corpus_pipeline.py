"""The corpus pipeline on a small made-up corpus: what each stage drops, changes and keeps."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of these seven rivers runs north past the old mill before it meets the sea"
INSULT = "gruntlebeast"  # made up, as are all texts here


def line(dice, count):
    return " ".join(f"w{dice.randint(0, 5000)}" for _ in range(count))


@pytest.fixture(scope="module")
def corpus():
    dice = random.Random(31)
    texts = {i: line(dice, 60) for i in range(400)}
    for i in range(0, 400, 4):
        texts[i] += f" {INSULT} {INSULT}"
    near = texts[1].split()
    texts.update({
        500: texts[1], 501: " ".join(near[:58] + ["else"]), 502: f"{line(dice, 30)} {ITEM} {line(dice, 30)}",
        503: f"{line(dice, 40)} write to someone@example.com today", 504: None, 505: "", 506: line(dice, 30000)})
    return texts


@pytest.fixture(scope="module")
def source(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or "")) for i, t in corpus.items()]
    docs = spark.createDataFrame(rows + rows[-1:], DOCS).withColumns({"label": F.lit("own"), "email": F.lit("own"), "token": F.lit(1)})
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_nothing_else(spark, corpus, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, left = docs.columns, {i for i in corpus if i >= 400 or i % 4}
    gone = {"toxicity": set(), "near copies": {500, 501}, "benchmark leaks": {502}, "personal data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{source}/{name.replace(' ', '-')}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
        left -= gone[name]
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
        assert docs.columns == columns
    texts = {r.doc_id: r for r in docs.collect()}
    assert "someone@example.com" not in texts[503].text and texts[503].n_chars == len(texts[503].text)
    assert texts[2].text == corpus[2] and texts[506].text == corpus[506]
    assert {(r.label, r.email, r.token) for r in texts.values()} == {("own", "own", 1)}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= left and mixed.count() > 0


def test_the_pipeline_takes_empty_tables(spark, source, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
