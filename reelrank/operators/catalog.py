"""Operators over the movie catalogue: release years and genre tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.catalog import genre_tokens, release_year


def movies_with_year(movies: DataFrame) -> DataFrame:
    """Catalogue rows as stored plus ``release_year`` read from the title."""
    return movies.select("movie_id", "title", "genres", release_year(F.col("title")).alias("release_year"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct normalised genre token."""
    return movies.select("movie_id", F.explode(genre_tokens(F.col("genres"))).alias("genre"))


def first_genre(movies: DataFrame) -> DataFrame:
    """Each catalogued movie's first surviving genre token, left to right (NULL when none)."""
    return movies.select("movie_id", F.get(genre_tokens(F.col("genres")), 0).alias("first_genre"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Number of catalogue movies per genre token."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"))


def year_range(movies: DataFrame) -> DataFrame:
    """Oldest and newest known release year."""
    years = movies_with_year(movies)
    return years.agg(F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"))
