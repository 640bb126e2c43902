"""Similar films against brute force, and estimated ratings against plain means."""

import os

import numpy as np
from reelstats.plans import reports


def test_similar_movies_as_by_comparing_all(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = spark.read.parquet(f"{folder}/genome_scores.parquet").toPandas().pivot(index="movieId", columns="tagId", values="relevance").fillna(0)
    ids, matrix = scores.index.to_numpy(), scores.to_numpy()
    sizes = np.linalg.norm(matrix, axis=1)
    cosine = matrix @ matrix.T / sizes / sizes[:, None]
    np.fill_diagonal(cosine, -1)
    got = reports.similar_movies(spark, folder).toPandas().sort_values(["movieId", "rank"])
    for i, film in enumerate(ids):
        own = got[got.movieId == film]
        best = np.lexsort((ids, -np.round(cosine[i], 12)))[: min(10, len(ids) - 1)]
        assert own["rank"].tolist() == list(range(1, len(best) + 1))
        assert own.similarMovieId.tolist() == ids[best].tolist()
        assert np.allclose(own.similarity, cosine[i][best])


def test_predictions_beat_film_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = reports.predict_ratings(spark, folder).toPandas()
    assert found.prediction.between(0.5, 5).all()
    current = reports.current_ratings(spark, folder).toPandas().dropna(subset=["rating", "timestamp"])
    earlier = current[current.timestamp < 1672531200]
    assert len(found) == len(current) - len(earlier)
    plain = found.movieId.map(earlier.groupby("movieId").rating.mean()).fillna(earlier.rating.mean())
    error, of_means = (np.sqrt(((p - found.rating) ** 2).mean()) for p in (found.prediction, plain))
    assert error <= 0.8 * of_means, (error, of_means)
