"""reelstats: batch and streaming analytics for film-ratings data on Apache Spark.

The library loads the ratings dataset's CSV files (plain or zipped) into
published Parquet tables with a month partitioning and key ordering, builds the
per-film mean-rating summary, and computes the dashboard tiles and quality
reports over those tables. Every function takes DataFrames or paths and a
caller-owned SparkSession; nothing here starts a session of its own.
"""

__version__ = "0.1.0"
