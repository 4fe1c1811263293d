"""Descriptive statistics over clean ratings and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.config import checkpoint_root
from reelrank.operators.catalog import movie_genres


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Number of clean ratings per distinct rating value."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def ranked_top(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with ``rank`` 1..n.

    Spark plans ``orderBy(...).limit(n)`` as a distributed top-k that keeps n
    rows per partition, so only n rows ever meet in one task for the ranking.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """``df`` with its 1-based position in a total ``order``, computed without one big task.

    The rows are sorted by a range-partitioned sort and checkpointed, so
    partitions and their order are stable; a row's rank is its position in
    its partition (from ``monotonically_increasing_id``) plus the sizes of the
    partitions before it (a running sum over one row per partition). ``order``
    must be total, with a unique column last.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    part = F.spark_partition_id().cast("bigint")
    tagged = ordered.select("*", part.alias("_part"), (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("_pos"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is bounded by the partition count.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return tagged.join(offsets, "_part").withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")


def most_active_users(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n members with the most clean ratings; ties by user_id ascending."""
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    return ranked_top(counts, n, [F.desc("num_ratings"), F.asc("user_id")]).select("rank", "user_id", "num_ratings")


def movie_rating_stats(clean: DataFrame) -> DataFrame:
    """Per rated movie: number of clean ratings, their mean and their sum."""
    return clean.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.sum("rating").alias("popularity_score"),
    )


def most_rated_movies(clean: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n catalogued movies with the most clean ratings; ties by movie_id ascending.

    Only catalogued movies compete: the inner join with the catalogue runs
    before the top-k, so an uncatalogued movie takes no place.
    """
    stats = movie_rating_stats(clean).join(movies.select("movie_id", "title", "genres"), "movie_id")
    return ranked_top(stats, n, [F.desc("num_ratings"), F.asc("movie_id")]).select(
        "rank", "movie_id", "num_ratings", "avg_rating", "title", "genres"
    )


def dataset_stats(clean: DataFrame) -> DataFrame:
    """One row: size, distinct members and movies, mean rating and sparsity."""
    summary = clean.agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("movie_id").alias("unique_movies"),
        F.avg("rating").alias("avg_rating"),
    )
    cells = F.col("unique_users").cast("double") * F.col("unique_movies").cast("double")
    return summary.withColumn("sparsity", F.lit(1.0) - F.try_divide(F.col("total_ratings").cast("double"), cells))


def item_popularity(clean: DataFrame) -> DataFrame:
    """Every rated movie's count, mean and popularity score (the exact sum of its ratings)."""
    return movie_rating_stats(clean)


def genre_popularity(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings of its movies, their mean and their sum.

    Ratings are summed per movie first, so the join with the genre tokens
    sees one row per rated movie instead of one per rating.
    """
    per_movie = movie_rating_stats(clean)
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("num_ratings").alias("num_ratings"),
            F.sum("popularity_score").alias("genre_score"),
        )
        .select(
            "genre",
            "num_ratings",
            (F.col("genre_score") / F.col("num_ratings")).alias("avg_rating"),
            "genre_score",
        )
    )


def age_band_genres(clean: DataFrame, movies: DataFrame, members: DataFrame) -> DataFrame:
    """Genre popularity per age-band code of the rating members (NULL without a profile or an age).

    Ratings are summed per member and genre first, so the join with the
    profiles sees one row per pair.
    """
    per_member = (
        clean.join(movie_genres(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    banded = per_member.join(members.select("user_id", "age"), "user_id", "left")
    return banded.groupBy("age", "genre").agg(
        F.sum("n").alias("num_ratings"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        F.sum("total").alias("genre_score"),
        F.count(F.lit(1)).alias("members"),
    )


def genre_preferences(clean: DataFrame, movies: DataFrame, n: int = 3) -> DataFrame:
    """Each member's n favourite genres by summed rating, best first, ties by name."""
    scores = (
        clean.join(movie_genres(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("rating").alias("score"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("genre"))
    top = scores.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n)
    return top.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "genre"))), lambda e: e["genre"]).alias(
            "preferred_genres"
        )
    )


def utc_month(epoch_seconds: Column) -> Column:
    """First day of the UTC calendar month of a time, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(epoch_seconds / 86_400).cast("int")), "month")


def retention_by_cohort(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Members active in each month after joining, per sign-up month.

    ``activity`` holds (user_id, month), repeats allowed. A cohort is everyone
    who joined in one month; activity before it and by people without a
    profile does not count.
    """
    joined = members.select("user_id", utc_month(F.unix_timestamp("joined_at")).alias("cohort_month"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        activity.where("month IS NOT NULL")
        .distinct()
        .join(joined, "user_id")
        .where("month >= cohort_month")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    retention = (F.col("active") / F.col("members")).alias("retention")
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "members", "active", retention)
