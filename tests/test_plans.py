"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from reelstats.operators import genres
from reelstats.operators import ratings as ratings_ops
from reelstats.plans import reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mean_rating_aggregates_before_the_join(spark, folder):
    plan = _plan(reports.movie_avg_rating(spark, folder))
    assert "partial_count(rating" in plan and "partial_sum(rating" in plan
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(movieId)]" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["movie_avg_rating", "monthly_activity", "movie_rating_stats", "tag_usage", "genre_avg_rating"])
def test_no_python_in_report_plans(spark, folder, name):
    plan = _plan(getattr(reports, name)(spark, folder))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_tags_limit_per_film_before_the_shuffle(spark, folder):
    df = reports.genome_top_tags(spark, folder)
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_top_rated_is_an_ordered_limit(spark, folder):
    plan = _plan(reports.top_rated_movies(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_monthly_counts_deal_rows_out_before_they_group_them(spark):
    """Tasks that group all they read or joined need memory for each pair of month and id in it."""
    ratings = spark.createDataFrame([(1, 1, 3.0, 0), (None, 1, None, None)], "userId long, movieId long, rating double, timestamp long")
    films = spark.createDataFrame([(1, "Drama|Comedy")], "movieId long, genres string")
    counted = ratings_ops.monthly_activity(ratings)
    assert "REBALANCE" in counted._jdf.queryExecution().executedPlan().toString().rpartition("HashAggregate")[2]
    assert {tuple(r)[1:] for r in counted.collect()} == {(1, 1, 1), (1, 0, 1)}
    by_genre = genres.genre_monthly_activity(films, ratings)
    assert "REPARTITION_BY_COL" in by_genre._jdf.queryExecution().executedPlan().toString()
    assert {(r.genre, r.n_ratings, r.n_users, r.avgRating) for r in by_genre.collect()} == {(g, 1, *x) for g in ("Drama", "Comedy") for x in ((1, 3.0), (0, None))}
