"""The quality classifier on labels that the test makes up."""

import random

import pytest

from reelstats.llm.quality import STATISTICS, learn_rules, text_statistics
from tests.llm.cases import frame, odd_rows


def made_up(count):
    """Sentences (label 1) and shouted or repeated words (label 0), made up for this test."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(20, 60))]
        good = rng.random() < 0.6
        if not good:
            text = [w.upper() for w in text] if rng.random() < 0.5 else text[:3] * 12
        rows.append((i, " ".join(text) + "."))
        labels.append((i, int(good)))
    return rows, labels


def scores(statistics, rules):
    return {r.id: r.score for r in statistics.select("id", rules.score().alias("score")).collect()}


def test_held_out_accuracy(spark):
    rows, labels = made_up(2000)
    statistics = text_statistics(frame(spark, rows))
    rules = learn_rules(statistics, spark.createDataFrame(labels[:1000], "doc_id long, quality int"))
    got = scores(statistics, rules)
    assert sum((got[i] >= 0.5) == label for i, label in labels[1000:]) >= 970
    assert 0 < len(rules.rules) < 200
    assert all(1 <= len(conditions) <= 3 for conditions, _ in rules.rules)


def test_sample_is_a_bound(spark):
    rows, labels = made_up(300)
    statistics, known = text_statistics(frame(spark, rows)), spark.createDataFrame(labels, "doc_id long, quality int")
    assert learn_rules(statistics, known, sample=100) == learn_rules(statistics.repartition(3), known.repartition(5), sample=100)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, None), (None, 1), (2, 7)], 0.5), ([(2, 1), (4, 1)], 0.8), ([(4, 0)], 1 / 3)])
def test_few_labels(spark, labels, score):
    statistics = text_statistics(frame(spark, odd_rows()))
    got = scores(statistics, learn_rules(statistics, spark.createDataFrame(labels, "doc_id long, quality int")))
    assert len(set(got.values())) == 1
    assert got[4] == pytest.approx(score)


def test_statistics(spark):
    texts = [(1, "Two words! two words\n"), (2, None), (3, ""), (4, "é"), (5, "word " * 300_000)]
    got = {r.id: r.asDict() for r in text_statistics(frame(spark, texts)).collect()}
    want = {"n_bytes": 21, "n_words": 4, "word_length": 4.25, "different_words": 1, "repeated_words": 0, "most_common_word": 0.25, "capitals": 1 / 21, "shouts": 1 / 21, "lines": 1 / 21}
    assert {k: got[1][k] for k in want} == pytest.approx(want)
    assert all(got[i][s] == 0 for i in (2, 3) for s in STATISTICS)
    assert got[4]["beyond_ascii"] == 1
    assert (got[5]["n_words"], got[5]["repeated_words"]) == (300_000, pytest.approx(1, abs=1e-5))


def test_no_rows(spark):
    assert text_statistics(frame(spark, [])).count() == 0
