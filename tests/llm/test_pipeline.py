"""The corpus pipeline on documents that the test makes up."""

import random

import pytest

import corpus_pipeline
from tests.llm.cases import frame, odd_rows


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(count))


def folder(spark, path, rows, items=(), labels=()):
    """The tables that the pipeline reads; documents have further columns."""
    frame(spark, rows).selectExpr("*", "length(text) AS n_chars").write.parquet(f"{path}/documents.parquet")
    frame(spark, list(items), "item_id").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def stages(spark, path):
    """The documents after each stage but the last."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, path)
        assert result.columns == docs.columns
        result.write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        yield {r.doc_id: r.text for r in docs.collect()}


def test_each_stage_takes_effect(spark, tmp_path):
    passage, question = words(1, 60), words(2, 14)
    clean = {i: words(i, 150) for i in range(100, 400)}
    shouted = {i: words(i, 60).upper() for i in range(400, 600)}
    copies = {600: clean[100], 601: clean[100] + " end"}
    sharing = {i: f"{words(i, 150)} {passage} {words(i + 1000, 150)}" for i in (700, 701)}
    leaking = {800: f"{words(800, 150)} {question.title()}, {words(801, 150)}"}
    rows = clean | shouted | copies | sharing | leaking
    labels = [(i, int(i < 400)) for i in [*clean, *shouted]]
    path = folder(spark, tmp_path, list(rows.items()), [(1, question)], labels)
    good, different, unrepeated, untested = stages(spark, path)
    assert good == clean | copies | sharing | leaking
    assert different == clean | sharing | leaking
    assert set(unrepeated) == set(untested) == set(different)
    assert {i for i in different if unrepeated[i] != different[i]} == {700, 701}
    assert all(passage not in unrepeated[i] and words(i, 150) in unrepeated[i] for i in (700, 701))
    assert untested == unrepeated | {800: f"{words(800, 150)} , {words(801, 150)}"}
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(different)


def test_quality_is_learned_from_few_of_the_labelled_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SAMPLE", 250)
    clean = {i: words(i, 60) for i in range(150)}
    shouted = {i: words(i, 60).upper() for i in range(150, 250)}
    labels = [(i, int(i < 150)) for i in range(250)] + [(i, i % 2) for i in range(1_000, 31_000)]
    path = folder(spark, tmp_path, list((clean | shouted).items()), labels=labels)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.good_quality(spark, docs, path).collect()} == set(clean)


@pytest.mark.parametrize("rows", [odd_rows(), []])
def test_odd_rows_and_none(spark, tmp_path, rows):
    """Rows without words are one group, as are copies; without labels all rows are kept by the first stage."""
    path = folder(spark, tmp_path, rows)
    kept = list(stages(spark, path))
    assert kept[-1] == ({3: None, 1: "some words of a text", 2: "another text", 6: "é€𝄞 x", 7: "x\x00y"} if rows else {})
    assert corpus_pipeline.run(spark, path).count() == len(kept[-1])
