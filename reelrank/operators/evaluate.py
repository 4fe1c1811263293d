"""Accuracy, ranking and diversity measures.

Every measure is one aggregation that returns a one-row (or grouped)
DataFrame, so a report is a projection of scalar subqueries, never a
collection of results on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import entropy_bits
from reelrank.operators.catalog import movie_genres

RELEVANT_RATING = 4.0


def error_row(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and the number of scored rows; errors are NULL when nothing is scored."""
    err = F.col("rating") - F.col("prediction")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count(F.lit(1)).alias("scored_rows"),
    )


def relevant_pairs(test: DataFrame, threshold: float = RELEVANT_RATING) -> DataFrame:
    """Distinct (user_id, movie_id) test pairs rated at least ``threshold``."""
    return test.where(F.col("rating") >= threshold).select("user_id", "movie_id").distinct()


def precision_at_k(entries: DataFrame, test: DataFrame, k: int = 10, threshold: float = RELEVANT_RATING) -> DataFrame:
    """Mean over members with a list of hits in the top ``k`` divided by ``k``."""
    relevant = relevant_pairs(test, threshold).withColumn("hit", F.lit(1))
    per_user = (
        entries.where(F.col("rank") <= k)
        .join(relevant, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("hit"), F.lit(0)).alias("hits"))
    )
    return per_user.agg(F.avg(F.col("hits") / F.lit(float(k))).alias("precision_at_k"), F.count(F.lit(1)).alias("users"))


def recall_at_k(entries: DataFrame, test: DataFrame, k: int = 10, threshold: float = RELEVANT_RATING) -> DataFrame:
    """Mean over members with a relevant test pair of the share found in their top ``k``."""
    top = entries.where(F.col("rank") <= k).select("user_id", "movie_id").withColumn("found", F.lit(1))
    per_user = (
        relevant_pairs(test, threshold)
        .join(top, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg((F.coalesce(F.sum("found"), F.lit(0)) / F.count(F.lit(1))).alias("recall"))
    )
    return per_user.agg(F.avg("recall").alias("recall_at_k"), F.count(F.lit(1)).alias("users"))


def user_coverage(entries: DataFrame, test: DataFrame) -> DataFrame:
    """|listed| / |test members| and |listed and tested| / |test members|."""
    tested = test.select("user_id").distinct().withColumn("in_test", F.lit(True))
    listed = entries.select("user_id").distinct().withColumn("in_lists", F.lit(True))
    both = tested.join(listed, "user_id", "full")
    counts = both.agg(
        F.count_if(F.col("in_test")).alias("t"),
        F.count_if(F.col("in_lists")).alias("l"),
        F.count_if(F.col("in_test") & F.col("in_lists")).alias("lt"),
    )
    t = F.nullif(F.col("t"), F.lit(0)).cast("double")
    return counts.select((F.col("l") / t).alias("coverage"), (F.col("lt") / t).alias("test_user_coverage"))


def genre_profile(entries: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per member: genre token count, per-genre counts (sorted by genre) and entropy in bits."""
    per_genre = (
        entries.where(F.col("rank") <= k)
        .join(movie_genres(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("genre_count"))
    )
    profile = per_genre.groupBy("user_id").agg(
        F.sum("genre_count").alias("total_genres"),
        F.array_sort(F.collect_list(F.struct("genre", "genre_count"))).alias("genre_distribution"),
    )
    counts = F.transform("genre_distribution", lambda g: g["genre_count"].cast("double"))
    return profile.withColumn("diversity_score", entropy_bits(counts, F.col("total_genres").cast("double")))


def mean_diversity(profile: DataFrame) -> DataFrame:
    """Unweighted mean entropy over members of a genre profile."""
    return profile.agg(F.avg("diversity_score").alias("diversity"), F.count(F.lit(1)).alias("users"))


def prediction_profile(predictions: DataFrame, width: float = 0.5) -> DataFrame:
    """Count, bias and MAE per true rating and predicted-value bin."""
    bin_start = F.floor(F.col("prediction") / F.lit(width)) * F.lit(width)
    return (
        predictions.withColumn("bin_start", bin_start.cast("double"))
        .groupBy("rating", "bin_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("prediction") - F.col("rating")).alias("bias"),
            F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
        )
    )


def baseline_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of predicting the training mean for every test rating."""
    train_mean = train.agg(F.avg("rating")).scalar()
    err = F.col("rating") - train_mean
    return test.agg(
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
        F.avg(F.abs(err)).alias("test_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    ).select(train.agg(F.avg("rating")).scalar().alias("train_mean"), "test_rmse", "test_mae", "test_rows")


def report(
    predictions: DataFrame, entries: DataFrame, test: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """RMSE, MAE, precision@k, coverage and mean list diversity in one row."""
    precision = precision_at_k(entries, test, k).select("precision_at_k").scalar()
    coverage = user_coverage(entries, test).select("coverage").scalar()
    diversity = mean_diversity(genre_profile(entries, movies, k)).select("diversity").scalar()
    return error_row(predictions).select(
        "rmse",
        "mae",
        precision.alias("precision_at_k"),
        coverage.alias("coverage"),
        diversity.alias("diversity"),
    )
