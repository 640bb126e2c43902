"""Report jobs over a folder holding the dataset's tables as Parquet.

Each function takes a SparkSession and the folder, reads the tables it needs
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame;
nothing is collected or stored. These are the jobs a dashboard or a scheduled
report runs against the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.dates import epoch_to_timestamp, month_start, utc_date, with_month
from reelstats.operators import catalogue, communities, genome, genres, history, quality, ratings, resemblance, tags, tastes
from reelstats.sources.parquet import read_parquet_table as _t


def movie_avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return ratings.average_ratings(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def avg_rating_distribution(spark: SparkSession, d: str) -> DataFrame:
    return ratings.average_distribution(movie_avg_rating(spark, d), 0.5)


def rating_distribution(spark: SparkSession, d: str) -> DataFrame:
    return ratings.rating_distribution(_t(spark, d, "ratings"))


def monthly_activity(spark: SparkSession, d: str) -> DataFrame:
    return ratings.monthly_activity(_t(spark, d, "ratings"))


def approx_monthly_activity(spark: SparkSession, d: str) -> DataFrame:
    return ratings.approx_monthly_activity(_t(spark, d, "ratings"))


def append_month_column(spark: SparkSession, d: str) -> DataFrame:
    return with_month(_t(spark, d, "ratings"))


def ratings_with_instant(spark: SparkSession, d: str) -> DataFrame:
    """Ratings with ``rated_at``, the instant of the epoch-second time as a timestamp."""
    r = _t(spark, d, "ratings")
    return r.select("*", epoch_to_timestamp("timestamp").alias("rated_at"))


def ratings_with_day(spark: SparkSession, d: str) -> DataFrame:
    """Ratings with ``rated_on``, the UTC calendar day of the rating."""
    r = _t(spark, d, "ratings")
    return r.select("*", utc_date("timestamp").alias("rated_on"))


def tags_with_month(spark: SparkSession, d: str) -> DataFrame:
    """Tags with ``date_part``, the first day of the month of the tag's UTC day."""
    t = _t(spark, d, "tags")
    return t.select("*", month_start(utc_date("timestamp")).alias("date_part"))


def movie_rating_join(spark: SparkSession, d: str) -> DataFrame:
    return ratings.join_ratings(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def orphan_ratings(spark: SparkSession, d: str) -> DataFrame:
    return quality.orphan_ratings(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def unrated_movies(spark: SparkSession, d: str) -> DataFrame:
    return quality.unrated_movies(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def orphan_tags(spark: SparkSession, d: str) -> DataFrame:
    return quality.orphan_tags(_t(spark, d, "movies"), _t(spark, d, "tags"))


def movies_without_links(spark: SparkSession, d: str) -> DataFrame:
    return quality.movies_without_links(_t(spark, d, "movies"), _t(spark, d, "links"))


def duplicate_rating_rows(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_rows(_t(spark, d, "ratings"))


def rating_revisions(spark: SparkSession, d: str) -> DataFrame:
    return quality.rating_revisions(_t(spark, d, "ratings"))


def movie_rating_stats(spark: SparkSession, d: str) -> DataFrame:
    return ratings.movie_rating_stats(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def approx_movie_rating_stats(spark: SparkSession, d: str) -> DataFrame:
    return ratings.approx_movie_rating_stats(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def user_avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return ratings.user_average_ratings(_t(spark, d, "ratings"))


def monthly_avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return ratings.monthly_average_ratings(_t(spark, d, "ratings"))


def monthly_rating_distribution(spark: SparkSession, d: str) -> DataFrame:
    return ratings.monthly_rating_distribution(_t(spark, d, "ratings"))


def movie_monthly_avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return ratings.movie_monthly_average_ratings(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def movie_rating_span(spark: SparkSession, d: str) -> DataFrame:
    return ratings.movie_rating_span(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def summary_with_links(spark: SparkSession, d: str) -> DataFrame:
    return ratings.summary_with_links(movie_avg_rating(spark, d), _t(spark, d, "links"))


def tag_usage(spark: SparkSession, d: str) -> DataFrame:
    return tags.tag_usage(_t(spark, d, "tags"))


def tag_monthly_activity(spark: SparkSession, d: str) -> DataFrame:
    return tags.tag_monthly_activity(_t(spark, d, "tags"))


def movie_tag_counts(spark: SparkSession, d: str) -> DataFrame:
    return tags.movie_tag_counts(_t(spark, d, "movies"), _t(spark, d, "tags"))


def genome_tag_scores(spark: SparkSession, d: str) -> DataFrame:
    return genome.genome_tag_scores(_t(spark, d, "genome_scores"), _t(spark, d, "genome_tags"))


def genome_top_tags(spark: SparkSession, d: str) -> DataFrame:
    return genome.genome_top_tags(_t(spark, d, "genome_scores"), _t(spark, d, "genome_tags"), 3)


def tag_genome_agreement(spark: SparkSession, d: str) -> DataFrame:
    return genome.tag_genome_agreement(_t(spark, d, "tags"), _t(spark, d, "genome_scores"), _t(spark, d, "genome_tags"), 3)


def genre_avg_rating(spark: SparkSession, d: str) -> DataFrame:
    return genres.genre_average_ratings(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def genre_monthly_activity(spark: SparkSession, d: str) -> DataFrame:
    return genres.genre_monthly_activity(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def user_genre_profile(spark: SparkSession, d: str) -> DataFrame:
    return genres.user_genre_profile(_t(spark, d, "movies"), _t(spark, d, "ratings"))


def top_rated_movies(spark: SparkSession, d: str) -> DataFrame:
    """The ten best-rated films among those with at least 50 ratings: the dashboard's leader board."""
    return ratings.top_rated(ratings.film_means_with_counts(_t(spark, d, "movies"), _t(spark, d, "ratings")), 10, 50)


def movie_profiles(spark: SparkSession, d: str) -> DataFrame:
    """One record for each film: title, genres, external ids, ratings, tags and strongest genome tags."""
    names = ("movies", "links", "ratings", "tags", "genome_scores", "genome_tags")
    return catalogue.movie_profiles(*(_t(spark, d, name) for name in names))


def similar_movies(spark: SparkSession, d: str) -> DataFrame:
    """For each scored film, the ten others whose genome tags are most like its own."""
    return catalogue.similar_movies(_t(spark, d, "genome_scores"), 10)


def screen_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Every ratings row with the reason why it isn't fit for analysis, if there is one."""
    return quality.screen_ratings(_t(spark, d, "ratings"), _t(spark, d, "movies"))


def current_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Each user's current rating of each film, from all deliveries."""
    return ratings.current_ratings(_t(spark, d, "rating_drops"))


def predict_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Ratings given since 2023, and what a model of the earlier ones expected."""
    return tastes.predict_ratings(_t(spark, d, "rating_drops"))


def recommend_movies(spark: SparkSession, d: str) -> DataFrame:
    """For each user, the ten films they would probably like best among those they haven't rated."""
    return tastes.recommend_films(_t(spark, d, "rating_drops"), _t(spark, d, "movies"), 10)


def rating_against_earlier_mean(spark: SparkSession, d: str) -> DataFrame:
    """Each rating beside the mean its film had just before."""
    return history.ratings_with_earlier_mean(_t(spark, d, "ratings"))


def film_mean_shifts(spark: SparkSession, d: str) -> DataFrame:
    """The spans of time over which the opinion of each film was steady."""
    return history.film_mean_shifts(_t(spark, d, "ratings"))


def taste_communities(spark: SparkSession, d: str) -> DataFrame:
    """The community of each film: up to eight, each of films that appeal to the same users."""
    return communities.taste_communities(_t(spark, d, "rating_drops"))


def film_title_variants(spark: SparkSession, d: str) -> DataFrame:
    """Films whose titles differ by a slip or two: candidates for double entries."""
    return resemblance.film_title_variants(_t(spark, d, "movies"))


# SQL statements (DuckDB dialect) stating what each report returns, over views
# named after the tables. Tests compare the Spark jobs with these.
MONTH_OF_TIMESTAMP_SQL = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE)"

FILMS_SQL = "(SELECT DISTINCT movieId, title FROM movies WHERE movieId IS NOT NULL)"

MOVIE_AVG_RATING_SQL = f"""
SELECT f.movieId, f.title, avg(r.rating) AS avgRating
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
GROUP BY f.movieId, f.title
"""

AVG_RATING_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(avgRating / 0.5) AS DOUBLE) * 0.5 AS bucket, count(*) AS n_movies
FROM ({MOVIE_AVG_RATING_SQL}) GROUP BY 1
"""

RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS n_ratings FROM ratings GROUP BY rating"

MONTHLY_ACTIVITY_SQL = f"""
SELECT {MONTH_OF_TIMESTAMP_SQL} AS date_part, count(DISTINCT movieId) AS n_movies,
       count(DISTINCT userId) AS n_users, count(*) AS n_ratings
FROM ratings GROUP BY 1
"""

APPEND_MONTH_COLUMN_SQL = f"SELECT *, {MONTH_OF_TIMESTAMP_SQL} AS date_part FROM ratings"

RATINGS_WITH_INSTANT_SQL = "SELECT *, make_timestamp(timestamp * 1000000) AS rated_at FROM ratings"

RATINGS_WITH_DAY_SQL = "SELECT *, CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS DATE) AS rated_on FROM ratings"

TAGS_WITH_MONTH_SQL = f"SELECT *, {MONTH_OF_TIMESTAMP_SQL} AS date_part FROM tags"

MOVIE_RATING_JOIN_SQL = "SELECT m.movieId, m.title, r.rating FROM movies m JOIN ratings r ON m.movieId = r.movieId"

ORPHAN_RATINGS_SQL = """
SELECT * FROM ratings r
WHERE r.movieId IS NULL OR NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
"""

UNRATED_MOVIES_SQL = """
SELECT DISTINCT movieId, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = m.movieId)
"""

ORPHAN_TAGS_SQL = "SELECT * FROM tags t WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = t.movieId)"

MOVIES_WITHOUT_LINKS_SQL = """
SELECT DISTINCT movieId, title, genres FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.movieId = m.movieId)
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, timestamp, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT f.movieId, f.title, count(r.rating) AS n_ratings,
       count(DISTINCT CASE WHEN r.rating IS NOT NULL THEN r.userId END) AS n_users,
       avg(r.rating) AS avgRating
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
GROUP BY f.movieId, f.title
"""

USER_AVG_RATING_SQL = """
SELECT userId, count(rating) AS n_ratings, avg(rating) AS avgRating
FROM ratings WHERE userId IS NOT NULL GROUP BY userId
"""

MONTHLY_AVG_RATING_SQL = f"""
SELECT {MONTH_OF_TIMESTAMP_SQL} AS date_part, count(rating) AS n_ratings, avg(rating) AS avgRating
FROM ratings GROUP BY 1
"""

MONTHLY_RATING_DISTRIBUTION_SQL = f"""
SELECT {MONTH_OF_TIMESTAMP_SQL} AS date_part, rating, count(*) AS n_ratings
FROM ratings GROUP BY 1, 2
"""

MOVIE_MONTHLY_AVG_RATING_SQL = f"""
SELECT f.movieId, f.title, {MONTH_OF_TIMESTAMP_SQL} AS date_part,
       count(r.rating) AS n_ratings, avg(r.rating) AS avgRating
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
GROUP BY 1, 2, 3
"""

MOVIE_RATING_SPAN_SQL = f"""
SELECT f.movieId, f.title, min({MONTH_OF_TIMESTAMP_SQL}) AS first_month,
       max({MONTH_OF_TIMESTAMP_SQL}) AS last_month,
       count(DISTINCT {MONTH_OF_TIMESTAMP_SQL}) AS n_months
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
GROUP BY 1, 2
"""

SUMMARY_WITH_LINKS_SQL = f"""
SELECT a.movieId, a.title, a.avgRating, l.imdbId, l.tmdbId
FROM ({MOVIE_AVG_RATING_SQL}) a LEFT JOIN links l ON a.movieId = l.movieId
"""

TAG_USAGE_SQL = """
SELECT tag, count(*) AS n_tags, count(DISTINCT movieId) AS n_movies, count(DISTINCT userId) AS n_users
FROM tags GROUP BY tag
"""

TAG_MONTHLY_ACTIVITY_SQL = f"""
SELECT {MONTH_OF_TIMESTAMP_SQL} AS date_part, count(DISTINCT movieId) AS n_movies,
       count(DISTINCT userId) AS n_users, count(*) AS n_tags
FROM tags GROUP BY 1
"""

MOVIE_TAG_COUNTS_SQL = f"""
SELECT f.movieId, f.title, count(*) AS n_tags, count(DISTINCT t.userId) AS n_taggers
FROM {FILMS_SQL} f JOIN tags t ON f.movieId = t.movieId
GROUP BY 1, 2
"""

GENOME_TAG_SCORES_SQL = """
SELECT s.movieId, s.tagId, g.tag, s.relevance
FROM genome_scores s JOIN genome_tags g ON s.tagId = g.tagId
"""

GENOME_TOP_TAGS_SQL = """
SELECT movieId, CAST(rank AS INTEGER) AS rank, tagId, tag, relevance FROM (
  SELECT s.movieId, s.tagId, g.tag, s.relevance,
         row_number() OVER (PARTITION BY s.movieId ORDER BY s.relevance DESC, s.tagId) AS rank
  FROM genome_scores s LEFT JOIN genome_tags g ON s.tagId = g.tagId
) WHERE rank <= 3
"""

MONTH_RANGE_AVG_RATING_SQL = f"""
SELECT f.movieId, f.title, avg(r.rating) AS avgRating
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
WHERE {MONTH_OF_TIMESTAMP_SQL} BETWEEN DATE '2018-01-01' AND DATE '2018-12-01'
GROUP BY f.movieId, f.title
"""

GENRE_AVG_RATING_SQL = """
WITH films AS (SELECT DISTINCT movieId, g AS genre
               FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE movieId IS NOT NULL)
               WHERE g <> '' AND g <> '(none)'),
     totals AS (SELECT movieId, count(rating) AS n, sum(rating) AS s FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT genre, count(*) AS n_movies, CAST(sum(n) AS BIGINT) AS n_ratings,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS avgRating
FROM films JOIN totals USING (movieId) GROUP BY genre
"""

GENRE_MONTHLY_ACTIVITY_SQL = f"""
WITH films AS (SELECT DISTINCT movieId, g AS genre
               FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE movieId IS NOT NULL)
               WHERE g <> '' AND g <> '(none)')
SELECT f.genre, {MONTH_OF_TIMESTAMP_SQL} AS date_part, count(*) AS n_ratings,
       count(DISTINCT r.userId) AS n_users, avg(r.rating) AS avgRating
FROM films f JOIN ratings r ON f.movieId = r.movieId
GROUP BY 1, 2
"""

USER_GENRE_PROFILE_SQL = """
WITH films AS (SELECT DISTINCT movieId, g AS genre
               FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE movieId IS NOT NULL)
               WHERE g <> '' AND g <> '(none)')
SELECT r.userId, f.genre, count(r.rating) AS n_ratings, avg(r.rating) AS avgRating
FROM films f JOIN ratings r ON f.movieId = r.movieId
WHERE r.userId IS NOT NULL
GROUP BY 1, 2
"""

RATING_REVISIONS_SQL = """
SELECT userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY userId, movieId HAVING count(DISTINCT rating) >= 2
"""

TAG_GENOME_AGREEMENT_SQL = f"""
WITH top AS (SELECT movieId, tagId, 1 AS top FROM ({GENOME_TOP_TAGS_SQL})),
     texts AS (SELECT DISTINCT movieId, trim(regexp_replace(lower(tag), '[ \t\n\r\f]+', ' ', 'g')) AS text
               FROM tags WHERE tag IS NOT NULL)
SELECT x.movieId, count(*) AS n_texts, count(s.relevance) AS n_genome, avg(s.relevance) AS avg_relevance,
       count(top.top) AS n_top
FROM texts x
LEFT JOIN genome_tags g ON g.tag = x.text
LEFT JOIN genome_scores s ON s.movieId = x.movieId AND s.tagId = g.tagId
LEFT JOIN top ON top.movieId = x.movieId AND top.tagId = g.tagId
WHERE x.text <> '' AND x.movieId IN (SELECT movieId FROM genome_scores)
GROUP BY x.movieId
"""

TOP_RATED_MOVIES_SQL = f"""
SELECT f.movieId, f.title, count(r.rating) AS n_ratings, avg(r.rating) AS avgRating
FROM {FILMS_SQL} f JOIN ratings r ON f.movieId = r.movieId
GROUP BY f.movieId, f.title
HAVING count(r.rating) >= 50
ORDER BY avgRating DESC, n_ratings DESC, f.movieId, f.title NULLS FIRST
LIMIT 10
"""

MOVIE_PROFILES_SQL = """
WITH films AS (SELECT DISTINCT movieId, title, genres FROM movies),
     r AS (SELECT movieId, count(rating) AS n, avg(rating) AS mean FROM ratings GROUP BY movieId),
     t AS (SELECT movieId, count(*) AS n FROM tags GROUP BY movieId),
     ranked AS (SELECT s.movieId, g.tag, row_number() OVER (PARTITION BY s.movieId ORDER BY s.relevance DESC, s.tagId) AS rank
                FROM genome_scores s JOIN genome_tags g ON s.tagId = g.tagId),
     top AS (SELECT movieId, list(tag ORDER BY rank) AS tags FROM ranked WHERE rank <= 3 GROUP BY movieId)
SELECT f.movieId, f.title,
       CASE WHEN f.genres IS NULL OR f.genres IN ('', '(none)') THEN CAST([] AS VARCHAR[]) ELSE string_split(f.genres, '|') END AS genres,
       l.imdbId, l.tmdbId, coalesce(r.n, 0) AS n_ratings, r.mean AS avgRating, coalesce(t.n, 0) AS n_tags,
       coalesce(top.tags, CAST([] AS VARCHAR[])) AS top_tags
FROM films f LEFT JOIN links l ON l.movieId = f.movieId LEFT JOIN r ON r.movieId = f.movieId
LEFT JOIN t ON t.movieId = f.movieId LEFT JOIN top ON top.movieId = f.movieId
"""

SCREEN_RATINGS_SQL = """
SELECT *, CASE
  WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'missing value'
  WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off scale'
  WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown film'
  WHEN row_number() OVER (PARTITION BY userId, movieId, rating, timestamp) > 1 THEN 'copy' END AS reason
FROM ratings
"""

CURRENT_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp, dropId, line FROM rating_drops
WHERE userId IS NOT NULL AND movieId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC NULLS LAST, dropId DESC, line DESC) = 1
"""

RATING_AGAINST_EARLIER_MEAN_SQL = """
SELECT *, CASE WHEN movieId IS NULL OR timestamp IS NULL THEN 0 ELSE count(rating) OVER earlier END AS n_earlier,
    CASE WHEN movieId IS NOT NULL AND timestamp IS NOT NULL THEN avg(rating) OVER earlier END AS earlierMean
FROM ratings WINDOW earlier AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

FILM_TITLE_VARIANTS_SQL = """
WITH films AS (SELECT DISTINCT movieId, title FROM movies WHERE length(title) >= 15)
SELECT a.movieId, a.title, b.movieId AS otherMovieId, b.title AS otherTitle, CAST(levenshtein(a.title, b.title) AS INTEGER) AS distance
FROM films a JOIN films b ON a.movieId < b.movieId WHERE levenshtein(a.title, b.title) <= 2
"""

QUERY_SQL = {
    "rating_against_earlier_mean": RATING_AGAINST_EARLIER_MEAN_SQL,
    "film_title_variants": FILM_TITLE_VARIANTS_SQL,
    "movie_profiles": MOVIE_PROFILES_SQL,
    "screen_ratings": SCREEN_RATINGS_SQL,
    "current_ratings": CURRENT_RATINGS_SQL,
    "movie_avg_rating": MOVIE_AVG_RATING_SQL,
    "genre_avg_rating": GENRE_AVG_RATING_SQL,
    "tag_genome_agreement": TAG_GENOME_AGREEMENT_SQL,
    "rating_revisions": RATING_REVISIONS_SQL,
    "genre_monthly_activity": GENRE_MONTHLY_ACTIVITY_SQL,
    "user_genre_profile": USER_GENRE_PROFILE_SQL,
    "top_rated_movies": TOP_RATED_MOVIES_SQL,
    "avg_rating_distribution": AVG_RATING_DISTRIBUTION_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "monthly_activity": MONTHLY_ACTIVITY_SQL,
    "append_month_column": APPEND_MONTH_COLUMN_SQL,
    "ratings_with_instant": RATINGS_WITH_INSTANT_SQL,
    "ratings_with_day": RATINGS_WITH_DAY_SQL,
    "tags_with_month": TAGS_WITH_MONTH_SQL,
    "movie_rating_join": MOVIE_RATING_JOIN_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "unrated_movies": UNRATED_MOVIES_SQL,
    "orphan_tags": ORPHAN_TAGS_SQL,
    "movies_without_links": MOVIES_WITHOUT_LINKS_SQL,
    "duplicate_rating_rows": DUPLICATE_RATING_ROWS_SQL,
    "movie_rating_stats": MOVIE_RATING_STATS_SQL,
    "user_avg_rating": USER_AVG_RATING_SQL,
    "monthly_avg_rating": MONTHLY_AVG_RATING_SQL,
    "monthly_rating_distribution": MONTHLY_RATING_DISTRIBUTION_SQL,
    "movie_monthly_avg_rating": MOVIE_MONTHLY_AVG_RATING_SQL,
    "movie_rating_span": MOVIE_RATING_SPAN_SQL,
    "summary_with_links": SUMMARY_WITH_LINKS_SQL,
    "tag_usage": TAG_USAGE_SQL,
    "tag_monthly_activity": TAG_MONTHLY_ACTIVITY_SQL,
    "movie_tag_counts": MOVIE_TAG_COUNTS_SQL,
    "genome_tag_scores": GENOME_TAG_SCORES_SQL,
    "genome_top_tags": GENOME_TOP_TAGS_SQL,
}
