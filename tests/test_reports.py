"""Every report job against its SQL statement, on the small tables and on the odd ones.

The odd folder holds nulls, repeated rows and repeated keys in every table.
"""

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import reports
from tests.conftest import duck
from tests.helpers import same

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(reports.QUERY_SQL))
def test_report_matches_sql(spark, folder, con, name):
    same(getattr(reports, name)(spark, folder), con, reports.QUERY_SQL[name])


def test_approx_movie_rating_stats_close_to_exact(spark, folder):
    exact = reports.movie_rating_stats(spark, folder)
    approx = reports.approx_movie_rating_stats(spark, folder)
    assert approx.columns == exact.columns
    on = (F.col("e.movieId") == F.col("a.movieId")) & F.col("e.title").eqNullSafe(F.col("a.title"))
    j = exact.alias("e").join(approx.alias("a"), on, "full")
    assert j.where(F.col("e.n_ratings").isNull() | F.col("a.n_ratings").isNull()).count() == 0
    assert j.where(F.col("e.n_ratings") != F.col("a.n_ratings")).count() == 0
    assert j.where(~F.col("e.avgRating").eqNullSafe(F.col("a.avgRating"))).count() == 0
    worst = j.select(F.max(F.abs(F.col("a.n_users") - F.col("e.n_users")) / F.greatest(F.col("e.n_users"), F.lit(1)))).first()[0]
    assert worst <= 0.1


def test_approx_monthly_activity_close_to_exact(spark, folder):
    exact = reports.monthly_activity(spark, folder)
    approx = reports.approx_monthly_activity(spark, folder)
    assert approx.columns == exact.columns
    j = exact.alias("e").join(approx.alias("a"), exact["date_part"].eqNullSafe(approx["date_part"]), "full")
    assert j.where(F.col("e.n_ratings").isNull() | F.col("a.n_ratings").isNull()).count() == 0
    assert j.where(F.col("e.n_ratings") != F.col("a.n_ratings")).count() == 0
    for c in ("n_movies", "n_users"):
        worst = j.select(F.max(F.abs(F.col(f"a.{c}") - F.col(f"e.{c}")) / F.greatest(F.col(f"e.{c}"), F.lit(1)))).first()[0]
        assert worst <= 0.1, c


def test_films_with_few_raters_take_little_memory(spark, folder):
    plan = reports.approx_movie_rating_stats(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # The other kind of sketch has all its registers from the first rater on.
    assert "hll_sketch" in plan and "approx_count_distinct" not in plan
