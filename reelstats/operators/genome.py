"""Tag-genome operators: naming scored tags and ranking each film's strongest tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def genome_tag_scores(scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """genome_scores rows whose tagId is in genome_tags, with the tag text.

    The vocabulary is fixed (1,128 tags), so Spark broadcasts it by size.
    """
    return scores.join(genome_tags.select("tagId", "tag"), "tagId", "inner").select(
        "movieId", "tagId", "tag", "relevance"
    )


def genome_top_tags(scores: DataFrame, genome_tags: DataFrame, k: int = 3) -> DataFrame:
    """For each film, its k most relevant genome tags ranked 1..k (ties: smaller tagId first).

    ``row_number() <= k`` over a window partitioned by movieId is planned as a
    WindowGroupLimit: each task keeps only its top k per film before the
    shuffle, so a film's 1,128 scores are never shipped whole.
    """
    return strongest(scores, k).join(genome_tags.select("tagId", "tag"), "tagId", "left").select(
        "movieId", F.col("rank").cast("int").alias("rank"), "tagId", "tag", "relevance"
    )


def strongest(scores: DataFrame, k: int) -> DataFrame:
    """The k scores with the highest relevance of each film, with their rank."""
    w = Window.partitionBy("movieId").orderBy(F.col("relevance").desc(), F.col("tagId").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def normalized_tag(tag):
    """Tag text folded for comparison: lower case, runs of whitespace as one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.lower(tag), r"[ \t\n\r\f]+", " "))


def tag_genome_agreement(tags: DataFrame, scores: DataFrame, genome_tags: DataFrame, k: int = 3) -> DataFrame:
    """Per scored film with free-text tags: how well users' tags agree with the film's genome scores.

    ``n_texts`` counts the film's distinct folded tag texts
    (:func:`normalized_tag`), ``n_genome`` those that are genome tags,
    ``avg_relevance`` the mean relevance the film scores for those, and
    ``n_top`` those among its k strongest genome tags. The texts are
    deduplicated per film map-side, so a heavily tagged film ships one row per
    text and task; each text then meets at most one genome tag (tag texts are
    unique) through equi-joins on (movieId, tagId) and (movieId, text).
    """
    texts = (
        tags.where(F.col("tag").isNotNull())
        .select("movieId", normalized_tag(F.col("tag")).alias("text"))
        .where(F.col("text") != "")
        .distinct()
    )
    vocabulary = genome_tags.select("tagId", F.col("tag").alias("text"))
    relevance = scores.select("movieId", "tagId", "relevance")
    films = strongest(scores, k).groupBy("movieId").agg(F.collect_list("tagId").alias("top"))
    known = texts.join(films, "movieId").join(vocabulary, "text", "left").join(relevance, ["movieId", "tagId"], "left")
    return known.groupBy("movieId").agg(
        F.count("*").alias("n_texts"),
        F.count("relevance").alias("n_genome"),
        F.avg("relevance").alias("avg_relevance"),
        F.count_if(F.array_contains("top", F.col("tagId"))).alias("n_top"),
    )
