"""Descriptive jobs over clean ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import catalog, stats
from reelrank.operators.ratings import valid_ratings
from reelrank.plans.common import CLEAN_RATINGS_SQL, GENRE_TOKENS_SQL, MOVIES_WITH_YEAR_SQL, Inputs


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per rating value."""
    return stats.rating_distribution(Inputs(spark, data_dir).clean())


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members with the most clean ratings."""
    return stats.most_active_users(Inputs(spark, data_dir).clean(), 10)


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten catalogued movies rated most often, with mean rating, title and genres."""
    src = Inputs(spark, data_dir)
    return stats.most_rated_movies(src.clean(), src.movies, 10)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct members and movies, mean rating and sparsity of the clean ratings."""
    return stats.dataset_stats(Inputs(spark, data_dir).clean())


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and normalised genre."""
    return catalog.movie_genres(Inputs(spark, data_dir).movies)


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies per genre."""
    return catalog.genre_counts(Inputs(spark, data_dir).movies)


def release_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and newest release year in the catalogue."""
    return catalog.year_range(Inputs(spark, data_dir).movies)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and summed rating of every rated movie."""
    return stats.item_popularity(Inputs(spark, data_dir).clean())


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and summed rating per genre; a rating counts for each genre of its movie."""
    src = Inputs(spark, data_dir)
    return stats.genre_popularity(src.clean(), src.movies)


def genre_preferences_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's three favourite genres by summed rating."""
    src = Inputs(spark, data_dir)
    return stats.genre_preferences(src.clean(), src.movies, 3)


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each sign-up month rate or watch in the months after joining."""
    src = Inputs(spark, data_dir)
    rated = valid_ratings(src.raw_ratings).select("user_id", stats.utc_month(F.col("rated_epoch")).alias("month"))
    watched = src.table("viewing_history").select("user_id", stats.utc_month(F.unix_timestamp("watched_at")).alias("month"))
    return stats.retention_by_cohort(src.members, rated.unionByName(watched))


# Expected-result SQL (DuckDB) stating each job's result over the input tables.
RATING_DISTRIBUTION_SQL = f"SELECT rating, count(*) AS n FROM ({CLEAN_RATINGS_SQL}) c GROUP BY rating"

MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, user_id) AS INTEGER) AS rank, user_id, num_ratings
FROM (SELECT user_id, count(*) AS num_ratings FROM ({CLEAN_RATINGS_SQL}) c GROUP BY user_id)
ORDER BY num_ratings DESC, user_id LIMIT 10
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, num_ratings, avg_rating, title, genres
FROM (SELECT s.movie_id, num_ratings, avg_rating, title, genres
      FROM (SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id) s
      JOIN movie_catalog m ON m.movie_id = s.movie_id)
ORDER BY num_ratings DESC, movie_id LIMIT 10
"""

DATASET_STATS_SQL = f"""
SELECT count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users, count(DISTINCT movie_id) AS unique_movies,
       avg(rating) AS avg_rating,
       1 - count(*) / nullif(CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT movie_id), 0) AS sparsity
FROM ({CLEAN_RATINGS_SQL}) c
"""

MOVIE_GENRES_SQL = f"SELECT movie_id, genre FROM ({GENRE_TOKENS_SQL}) g"

GENRE_DISTRIBUTION_SQL = f"SELECT genre, count(*) AS num_movies FROM ({GENRE_TOKENS_SQL}) g GROUP BY genre"

RELEASE_YEAR_RANGE_SQL = f"SELECT min(release_year) AS min_year, max(release_year) AS max_year FROM ({MOVIES_WITH_YEAR_SQL}) y"

ITEM_POPULARITY_SQL = f"""
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating, sum(rating) AS popularity_score
FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id
"""

GENRE_POPULARITY_SQL = f"""
SELECT genre, count(*) AS num_ratings, avg(rating) AS avg_rating, sum(rating) AS genre_score
FROM ({CLEAN_RATINGS_SQL}) c JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id) GROUP BY genre
"""

GENRE_PREFERENCES_FROM_RATINGS_SQL = f"""
SELECT user_id, list(genre ORDER BY pos) AS preferred_genres FROM (
  SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, genre) AS pos
  FROM (SELECT user_id, genre, sum(rating) AS score
        FROM ({CLEAN_RATINGS_SQL}) c JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id) GROUP BY user_id, genre) s
) t WHERE pos <= 3 GROUP BY user_id
"""


def monthly_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per UTC calendar month and genre: count, mean and share of the month's genre tokens.

    Ratings without a time are left out. A rating counts once for each genre
    of its (catalogued) movie, as in genre popularity; the share divides a
    genre's count by all genre-counted ratings of that month.
    """
    src = Inputs(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.col("rated_epoch") / F.lit(86400)).cast("int"))
    timed = src.clean().where(F.col("rated_epoch").isNotNull()).select(
        "movie_id", "rating", F.trunc(day, "month").alias("month")
    )
    per_genre = (
        timed.join(catalog.movie_genres(src.movies), "movie_id")
        .groupBy("month", "genre")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )
    # Partitioned by month: one row per genre in each window.
    month_total = F.sum("num_ratings").over(Window.partitionBy("month"))
    return per_genre.select("month", "genre", "num_ratings", "avg_rating", (F.col("num_ratings") / month_total).alias("share"))


MONTHLY_GENRE_TRENDS_SQL = f"""
SELECT month, genre, num_ratings, avg_rating, num_ratings / sum(num_ratings) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(c.rated_epoch / 86400) AS INTEGER)) AS DATE) AS month, g.genre,
             count(*) AS num_ratings, avg(c.rating) AS avg_rating
      FROM ({CLEAN_RATINGS_SQL}) c JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id)
      WHERE c.rated_epoch IS NOT NULL GROUP BY 1, 2) t
"""


def age_band_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre popularity per member age band: what members of each age rate, and how highly.

    Clean ratings of catalogued movies count once per genre of the movie, as
    in genre popularity, grouped by the rating member's age-band code (NULL
    for members without a profile or an age).
    """
    src = Inputs(spark, data_dir)
    return stats.age_band_genres(src.clean(), src.movies, src.members)


AGE_BAND_GENRE_POPULARITY_SQL = f"""
SELECT p.age, g.genre, count(*) AS num_ratings, avg(c.rating) AS avg_rating, sum(c.rating) AS genre_score,
       count(DISTINCT c.user_id) AS members
FROM ({CLEAN_RATINGS_SQL}) c JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id)
LEFT JOIN member_profiles p ON p.user_id = c.user_id
GROUP BY p.age, g.genre
"""
