"""Histories, means, pairs and communities of films against brute force, on small made-up rows."""

import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelstats.operators import activity, communities, history, reliability, resemblance
from reelstats.sources.scratch import stored

RATINGS = "userId long, movieId long, rating double, timestamp long"
MONTH = 2_629_800


def _ratings(seed, count=400, users=25, films=8):
    """Copies, nulls in all columns, equal times and times before 1970."""
    rng = random.Random(seed)
    rows = [(rng.randrange(users), rng.randrange(films), rng.randint(1, 10) / 2, rng.randint(-3, 40) * MONTH // 2 + rng.randrange(3)) for _ in range(count)]
    rows += [tuple(None if rng.random() < 0.4 else v for v in row) for row in rows[:40]]
    return rows + rows[:10]


def test_earlier_means_equal_brute_force(spark):
    rows = _ratings(1)
    found = history.ratings_with_earlier_mean(spark.createDataFrame(rows, RATINGS)).collect()
    want = []
    for row in rows:
        before = [r for _, f, r, t in rows if row[1] is not None and row[3] is not None and f == row[1] and r is not None and t is not None and t < row[3]]
        want.append((*row, len(before), sum(before) / len(before) if before else None))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert history.ratings_with_earlier_mean(spark.createDataFrame([], RATINGS)).count() == 0


def test_steady_spans_equal_trying_all_cuts():
    rng = random.Random(2)
    for _ in range(60):
        months = [[rng.choice([1.0, 3.0, 4.5]) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 8))]
        price, best = rng.choice([0.5, 3.0, 10.0]), None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(months)), k) for k in range(len(months))):
            starts = [0, *cuts]
            spans = [sum(months[a:b], []) for a, b in zip(starts, [*cuts, len(months)])]
            cost = round(sum(((np.array(s) - np.mean(s)) ** 2).sum() + price for s in spans), 9)
            best = min(best or (cost, len(starts), starts), (cost, len(starts), starts))
        assert history.steady_spans(np.array([len(m) for m in months]), np.array([sum(m) for m in months]), price) == best[2]


def test_films_cut_together_get_the_spans_they_get_alone():
    rng = np.random.default_rng(7)
    lengths = rng.integers(1, 40, 150)
    counts = rng.integers(1, 9, lengths.sum())
    sums = counts * rng.choice([1.0, 3.0, 4.5], lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    alone = [first + start for first, n in zip(firsts, lengths) for start in history.steady_spans(counts[first : first + n], sums[first : first + n], 10.0)]
    assert history.span_starts(lengths, counts, sums, 10.0).tolist() == alone and len(alone) > 300


def test_shifts_of_a_film_that_fell_out_of_favour(spark):
    rows = [(u, 1, 4.5 if m < 6 else 1.5, m * MONTH + 20_000) for m in range(12) for u in range(5)] + [(1, 2, 3.0, 0), (1, None, 3.0, 0), (1, 3, None, 0)]
    found = sorted(map(tuple, history.film_mean_shifts(spark.createDataFrame(rows, RATINGS)).collect()))
    day = datetime.date
    assert found == [
        (1, 1, day(1970, 1, 1), day(1970, 6, 1), 30, 4.5), (1, 2, day(1970, 7, 1), day(1970, 12, 1), 30, 1.5), (2, 1, day(1970, 1, 1), day(1970, 1, 1), 1, 3.0),
    ]


def test_users_between_months_are_near_exact_counts(spark):
    rows = [(u, 1, 3.0, m * MONTH + 20_000) for m in range(0, 30) for u in range(m * 40, m * 40 + 2_000) if m % 15 < 13]
    found = activity.users_between(activity.monthly_users(spark.createDataFrame(rows + [(None, 1, 3.0, 0), (1, 1, 3.0, None)], RATINGS)))
    months = defaultdict(set)
    for user, _, _, time in rows:
        at = datetime.datetime.fromtimestamp(time, datetime.UTC)
        months[at.year * 12 + at.month - 1].add(user)
    assert found.count() == len(months)
    for date, *counts in found.collect():
        now = months[date.year * 12 + date.month - 1]
        before = set().union(*(months.get(date.year * 12 + date.month - 1 - i, set()) for i in range(1, 13)))
        exact = (len(now & before), len(now - before), len(before - now))
        assert all(abs(a - b) <= 0.05 * len(now | before) for a, b in zip(counts, exact))


def test_careless_raters_get_little_weight(spark):
    rng = random.Random(3)
    truth = [rng.randint(2, 10) / 2 for _ in range(20)]
    rows = [(u, f, truth[f] if u < 12 else rng.randint(1, 10) / 2, 0) for u in range(16) for f in range(20)]
    films, users = reliability.weighted_film_means(spark.createDataFrame(rows + [(1, None, 3.0, 0), (None, 1, 3.0, 0), (1, 1, None, 0)], RATINGS))
    weights, means = {r.userId: r.weight for r in users.collect()}, {r.movieId: r for r in films.collect()}
    assert min(weights[u] for u in range(12)) > 5 * max(weights[u] for u in range(12, 16))
    for f, r in means.items():
        rule = sum(weights[u] * x for u, g, x, _ in rows if g == f) / sum(weights.values())
        assert r.n_ratings == 16 and abs(r.weightedAvg - rule) < 1e-6 and abs(r.weightedAvg - truth[f]) < 0.1
    assert reliability.weighted_film_means(spark.createDataFrame([], RATINGS))[0].count() == 0


def test_shared_raters_equal_all_pairs(spark):
    rng = random.Random(4)
    groups = [rng.sample(range(300), 40) for _ in range(12)]
    raters = {film: {u for u in groups[film % 12] if rng.random() < 0.85} for film in range(60)}
    pairs = [(film, user) for film, users in raters.items() for user in users]
    found = resemblance.films_with_shared_raters(spark.createDataFrame(pairs + pairs[:50] + [(None, 1), (1, None)], "movieId long, userId long"))
    want = {(a, b): len(raters[a] & raters[b]) for a in raters for b in raters if a < b and 2 * len(raters[a] & raters[b]) >= len(raters[a] | raters[b])}
    got = {(r.movieId, r.otherMovieId): r.n_shared for r in found.collect()}
    assert all(want.get(k) == n for k, n in got.items()) and len(got) >= 0.9 * len(want) > 100


def test_title_variants_equal_all_pairs(spark):
    def distance(a, b):
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            line, above = [i], line
            for j, y in enumerate(b, 1):
                line.append(min(above[j] + 1, line[-1] + 1, above[j - 1] + (x != y)))
        return line[-1]

    rng = random.Random(5)
    titles = ["The Long Night é (1999)", "𝄞 Music of a Film (2001)", "Short", None, "x" * 15, "A" * 300]
    for title in [t for t in titles if t] * 8:
        for _ in range(rng.randint(0, 3)):
            at, edit = rng.randrange(len(title)), rng.choice(["", "é", "12"])
            title = title[:at] + edit + title[at + rng.randint(0, 1) :]
        titles.append(title)
    rows = [(i, t) for i, t in enumerate(titles)] * 2
    found = resemblance.film_title_variants(spark.createDataFrame(rows, "movieId long, title string"))
    long = [(i, t) for i, t in enumerate(titles) if t and len(t) >= 15]
    want = [(i, a, j, b, distance(a, b)) for i, a in long for j, b in long if i < j and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2]
    assert sorted(map(tuple, found.collect())) == want and len(want) > 50


@pytest.fixture(scope="module")
def planted(spark):
    """Users who like one of four kinds of films each, and dislike the others."""
    rng = random.Random(6)
    rows = [(u + 2**40, f, (4.5 if f % 4 == u % 4 else 2.0) + rng.choice([-0.5, 0, 0.5]), 0) for u in range(80) for f in range(60) if rng.random() < 0.4]
    return spark.createDataFrame(rows, RATINGS).cache()


def test_communities_follow_planted_tastes(spark, planted):
    once, again = (sorted(map(tuple, communities.taste_communities(planted).collect())) for _ in range(2))
    assert once == again and len(once) == 60 and len({c for _, c in once}) <= 8
    members = defaultdict(set)
    for film, community in once:
        members[community].add(film % 4)
        assert community <= film
    assert sum(len(kinds) == 1 for kinds in members.values()) >= len(members) - 1
    assert communities.taste_communities(planted.where("false")).count() == 0


def test_raters_of_a_film_are_stored_together(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(resemblance, "stored", lambda rows, name: kept.setdefault(name, stored(rows, name)))
    rows = [(film, user) for film in range(30) for user in range(film % 3, 200)]
    found = resemblance.films_with_shared_raters(spark.createDataFrame(rows, "movieId long, userId long").repartition(8))
    assert found.count() == 30 * 29 // 2
    assert kept["raters"].select("movieId", "_metadata.file_path").distinct().count() == 30


def test_raters_of_a_very_popular_film_are_split(spark, monkeypatch):
    rows = spark.createDataFrame([(film, user) for film in range(6) for user in range(film, 90)], "movieId long, userId long")
    want = sorted(map(tuple, resemblance.films_with_shared_raters(rows).collect()))
    monkeypatch.setattr(resemblance, "TOGETHER", 10)
    assert len(want) == 15 and sorted(map(tuple, resemblance.films_with_shared_raters(rows).collect())) == want


def test_titles_meet_without_sending_them_all_to_every_task(spark):
    titles = [(1, "The Long Way Home (1990)"), (2, "The Long Way Hame (1991)"), (3, "Another Film (1990)")]
    found = resemblance.film_title_variants(spark.createDataFrame(titles, "movieId long, title string"))
    assert [(r.movieId, r.otherMovieId, r.distance) for r in found.collect()] == [(1, 2, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
