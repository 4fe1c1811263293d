"""Operators over rating lines: validation, deduplication, quality checks, splits and samples.

Raw lines carry ``user_id, movie_id, rating STRING, rated_epoch``. Clean
ratings carry one typed row per (user_id, movie_id): ``rating DOUBLE`` and
``rated_epoch`` in seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import (
    MILLISECOND_EPOCH_FLOOR,
    NOT_A_NUMBER,
    NULL_KEY,
    OUT_OF_RANGE,
    epoch_seconds,
    key_bucket,
    rating_number,
    reject_reason,
)

# Seeds of the pair hash: one for the train/test split and folds, another for samples,
# so a sample never falls inside a single split.
SPLIT_SEED = 42
SAMPLE_SEED = 41
FOLD_SEED = 43

CLEAN_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch"]


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``reason``: why cleaning rejects the line, NULL when it is valid."""
    return raw.withColumn("reason", reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating")))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Valid raw lines, typed: rating as DOUBLE and rated_epoch in seconds. Repeats are kept."""
    return with_reject_reason(raw).where(F.col("reason").isNull()).select(
        "user_id",
        "movie_id",
        rating_number(F.col("rating")).alias("rating"),
        epoch_seconds(F.col("rated_epoch")).alias("rated_epoch"),
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Keep one typed rating per (user_id, movie_id): the latest rated_epoch wins.

    A NULL rated_epoch is older than any value, and on equal times the higher
    rating wins. The reduction is a single ``max`` over a struct, so Spark
    combines map-side before the shuffle and never holds a pair's history.
    """
    best = F.max(
        F.struct(
            F.col("rated_epoch").isNotNull().alias("timed"),
            F.coalesce(F.col("rated_epoch"), F.lit(0)).alias("epoch"),
            F.col("rating").alias("value"),
            F.col("rated_epoch").alias("original_epoch"),
        )
    ).alias("best")
    return ratings.groupBy("user_id", "movie_id").agg(best).select(
        "user_id",
        "movie_id",
        F.col("best.value").alias("rating"),
        F.col("best.original_epoch").alias("rated_epoch"),
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One validated rating per (user_id, movie_id), keeping the latest valid line.

    Lines are validated before repeats are resolved, so an invalid line never
    displaces a valid one. Movies missing from the catalogue are kept.
    """
    return latest_per_pair(valid_ratings(raw))


def quarantine(raw: DataFrame) -> DataFrame:
    """Every rejected raw line, unchanged, with the first reason that applies."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull())


QUALITY_CHECKS = [
    "null_key",
    "not_a_number",
    "out_of_range",
    "repeated_row",
    "unknown_movie",
    "unknown_user",
    "null_time",
    "millisecond_time",
]


def quality_report(raw: DataFrame, movies: DataFrame, members: DataFrame) -> DataFrame:
    """Violation counts per check over raw rating lines; a line may count in several checks.

    Raw lines are shuffled once. Each line is first flagged against the
    catalogue's movie ids (a catalogue-sized, broadcast join), then lines are
    grouped by their full value (NULL equal to NULL), which counts repeats and
    feeds every line-level check in one aggregate. Unknown members are found
    from per-member line counts, combined map-side, joined with the member ids
    by a left outer join (an anti join would be pushed below the aggregation
    and shuffle every line again).
    """
    catalogued = movies.select(F.col("movie_id").alias("known_movie_id")).distinct()
    flagged = raw.join(catalogued, raw["movie_id"] == catalogued["known_movie_id"], "left").select(
        "user_id",
        "movie_id",
        "rating",
        "rated_epoch",
        (F.col("movie_id").isNotNull() & F.col("known_movie_id").isNull()).alias("unknown_movie"),
    )
    lines = flagged.groupBy("user_id", "movie_id", "rating", "rated_epoch", "unknown_movie").agg(
        F.count(F.lit(1)).alias("copies")
    )
    value = rating_number(F.col("rating"))

    def weighted(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("copies")).otherwise(0)), F.lit(0)).cast("bigint")

    per_line = lines.agg(
        weighted(F.col("user_id").isNull() | F.col("movie_id").isNull()).alias("null_key"),
        weighted(value.isNull()).alias("not_a_number"),
        weighted((value < 1) | (value > 5)).alias("out_of_range"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
        weighted(F.col("unknown_movie")).alias("unknown_movie"),
        weighted(F.col("rated_epoch").isNull()).alias("null_time"),
        weighted(F.col("rated_epoch") > MILLISECOND_EPOCH_FLOOR).alias("millisecond_time"),
    )
    per_member = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))
    profiled = members.select(F.col("user_id").alias("profiled_user_id")).distinct()
    unknown_user = (
        per_member.join(profiled, per_member["user_id"] == profiled["profiled_user_id"], "left")
        .where(F.col("profiled_user_id").isNull())
        .agg(F.lit("unknown_user").alias("check"), F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations"))
    )
    line_checks = [c for c in QUALITY_CHECKS if c != "unknown_user"]
    return per_line.unpivot([], line_checks, "check", "violations").unionByName(unknown_user)


def with_split(clean: DataFrame, train_below: int = 80, validation_below: int | None = None) -> DataFrame:
    """Label each clean row 'train', 'validation' or 'test' by its pair hash bucket.

    With ``validation_below`` unset the split is train/test at ``train_below``;
    otherwise buckets in ``[train_below, validation_below)`` are 'validation'.
    """
    bucket = key_bucket(SPLIT_SEED, F.col("user_id"), F.col("movie_id"))
    label = F.when(bucket < train_below, F.lit("train"))
    if validation_below is not None:
        label = label.when(bucket < validation_below, F.lit("validation"))
    return clean.withColumn("split", label.otherwise(F.lit("test")))


def sample_pairs(clean: DataFrame, percent: int = 10, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample: pairs whose hash bucket is below ``percent``."""
    return clean.where(key_bucket(seed, F.col("user_id"), F.col("movie_id")) < percent)


def with_fold(train: DataFrame, folds: int, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold`` in ``[0, folds)``, fixed by the pair alone."""
    return train.withColumn("fold", key_bucket(seed, F.col("user_id"), F.col("movie_id"), folds))


def normalize_per_user(clean: DataFrame, z_max: float = 3.0) -> DataFrame:
    """Per-user z-scores of clean ratings; rows beyond ``z_max`` deviations are dropped.

    The per-user mean and sample deviation are an aggregation joined back on
    user_id rather than a window, so a member with a huge history is summed
    map-side and AQE can split the skewed join partition.
    """
    stats = clean.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.stddev_samp("rating").alias("user_std")
    )
    z = F.when(F.col("user_std") > 0, (F.col("rating") - F.col("user_mean")) / F.col("user_std"))
    return (
        clean.join(stats, "user_id")
        .select("user_id", "movie_id", "rating", "user_mean", "user_std", z.alias("z"))
        .where(F.col("z").isNull() | (F.abs(F.col("z")) <= z_max))
    )


def new_members(members: DataFrame, clean: DataFrame, member_vectors: DataFrame) -> DataFrame:
    """Members (profiled or rating) with no factor vector.

    A left join, because Spark would push an anti join below the aggregation
    and send every rating through it instead of every member.
    """
    everyone = members.select("user_id").unionByName(clean.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
    known = member_vectors.select("user_id", F.lit(True).alias("known"))
    return everyone.join(known, "user_id", "left").where(F.col("known").isNull()).select("user_id")


def latest_picks(picks: DataFrame) -> DataFrame:
    """Each member's latest normalised genre pick; picks sharing the latest time are united.

    Picks are first reduced per (member, time), then the latest time wins, so
    no member's whole pick history is collected in one place.
    """
    per_time = picks.groupBy("user_id", "picked_at").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres")
    )
    latest = F.max_by(F.struct("picked_at", "genres"), F.col("picked_at"))
    return per_time.groupBy("user_id").agg(latest.alias("p")).select("user_id", "p.picked_at", "p.genres")


__all__ = [
    "latest_picks",
    "CLEAN_COLUMNS",
    "NOT_A_NUMBER",
    "NULL_KEY",
    "OUT_OF_RANGE",
    "clean_ratings",
    "latest_per_pair",
    "new_members",
    "normalize_per_user",
    "quality_report",
    "quarantine",
    "sample_pairs",
    "valid_ratings",
    "with_fold",
    "with_reject_reason",
    "with_split",
]
