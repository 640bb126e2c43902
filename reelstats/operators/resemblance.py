"""Pairs of films that resemble each other: in their titles, or in who rated them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.scratch import stored

#: Hashes of a band, and bands: sets that share half of their members agree in one band at least with a chance of 98 %.
BAND, BANDS = 3, 30
#: Ratings of one film that come together in a task.
TOGETHER = 2_000_000


def films_with_shared_raters(pairs: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of films whose raters overlap by ``least`` or more: users who rated both, of those who rated either.

    ``pairs`` has rows of movieId and userId; repeated ones count once. Films whose smallest hashes of raters agree in a
    band are candidates, and only those are counted exactly. A film's raters are stored together, in several parts if they are
    very many, so that tasks pass on the smallest hashes of each part once, however many films and tasks there are.
    """
    known = pairs.where("movieId is not null and userId is not null").select("movieId", "userId")
    large = known.groupBy("movieId").agg(F.ceil(F.count("*") / TOGETHER).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("userId"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = known.join(F.broadcast(large), "movieId", "left").select("movieId", part, "userId").repartition("movieId", "part")
    raters = stored(dealt.distinct().select("movieId", "userId"), "raters")
    smallest = [F.min(F.xxhash64("userId", F.lit(i))).alias(f"h{i}") for i in range(BAND * BANDS)]
    hashes = raters.groupBy("movieId").agg(F.count("*").alias("n"), *smallest)
    bands = [F.xxhash64(F.lit(b), *(f"h{b * BAND + i}" for i in range(BAND))) for b in range(BANDS)]
    keyed = stored(hashes.select("movieId", "n", F.explode(F.array(*bands)).alias("band")), "rater_bands")
    left, right = keyed.alias("a"), keyed.alias("b")
    alike = (F.col("a.band") == F.col("b.band")) & (F.col("a.movieId") < F.col("b.movieId"))
    # Sets of very different sizes can't overlap enough.
    alike &= F.least("a.n", "b.n") >= least * F.greatest("a.n", "b.n")
    met = left.join(right, alike).select("a.movieId", F.col("b.movieId").alias("otherMovieId"), (F.col("a.n") + F.col("b.n")).alias("both")).distinct()
    # The raters of the first film of each pair, and those among them who rated the other.
    shared = met.join(raters, "movieId").join(raters.select(F.col("movieId").alias("otherMovieId"), "userId"), ["otherMovieId", "userId"])
    counted = shared.groupBy("movieId", "otherMovieId", "both").agg(F.count("*").alias("n_shared"))
    overlap = F.col("n_shared") / (F.col("both") - F.col("n_shared"))
    return counted.select("movieId", "otherMovieId", "n_shared", overlap.alias("overlap")).where(F.col("overlap") >= least)


def _without_one(text: Column, length: Column) -> Column:
    """The text, and all that is left of it without one character."""
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)))
    return F.when(length > 0, F.concat(F.array(text), shorter)).otherwise(F.array(text))


def _parts(length: Column, cut: Column, side: str) -> Column:
    """Hashes of one part of the column title, cut after `cut` characters, and of what is left of it without one more."""
    text = F.substring("title", F.lit(1), cut) if side == "start" else F.substring("title", cut + 1, length)
    size = cut if side == "start" else length - cut
    return F.transform(_without_one(text, size), lambda t: F.xxhash64(F.lit(side), t))


def film_title_variants(movies: DataFrame, shortest: int = 15) -> DataFrame:
    """Pairs of films whose titles, both of ``shortest`` characters or more, differ by two single-character edits at most.

    Cut in two, titles that close have a part with one edit at most, and such parts are equal after each loses one
    character at most. So titles meet by hashes of their shortened parts, and the edit distance is checked only then. The
    cut leaves the year at the end to a longer second part. Distinct titles meet once, however many films have them.
    """
    films = movies.where(F.length("title") >= shortest).select("movieId", "title").dropDuplicates(["movieId"])
    length = F.length("title")
    # A title makes hundreds of rows, so that even few titles are work for all tasks.
    titles = films.select("title").repartition(4 * movies.sparkSession.sparkContext.defaultParallelism, "title").distinct()
    cut = F.floor((length - 7) / 2).cast("int")
    own = F.array_union(_parts(length, cut, "start"), _parts(length, cut, "end"))
    # The other title may be cut anywhere that two edits can move this one's cut to.
    nearby = F.flatten(F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda by: F.concat(_parts(length, cut + by, "start"), _parts(length, cut + by, "end"))))
    left = titles.select(F.col("title").alias("one"), F.explode(own).alias("part"))
    right = titles.select(F.col("title").alias("other"), F.explode(F.array_distinct(nearby)).alias("part"))
    close = F.levenshtein("one", "other", 2)
    # Each title has hundreds of parts, so that neither side is ever small enough to send to all tasks.
    met = left.join(right.hint("merge"), "part").where("one <> other and abs(length(one) - length(other)) <= 2").where(close >= 0)
    # Which of two titles was cut for itself and which nearby doesn't matter: both orders are kept, then one of them.
    orders = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    both = met.select(F.explode(orders).alias("pair"), close.alias("distance")).select("pair.*", "distance").distinct()
    same = titles.select(F.col("title").alias("one"), F.col("title").alias("other"), F.lit(0).alias("distance"))
    first = films.select("movieId", F.col("title").alias("one"))
    second = films.select(F.col("movieId").alias("otherMovieId"), F.col("title").alias("other"))
    found = both.union(same).join(first.hint("merge"), "one").join(second.hint("merge"), "other").where("movieId < otherMovieId")
    return found.select("movieId", F.col("one").alias("title"), "otherMovieId", F.col("other").alias("otherTitle"), "distance")
