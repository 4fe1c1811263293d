"""Lists for members the factor model cannot score.

Popularity lists are the same for every new member, so they are built once
as a bounded one-row aggregate and attached to each member as a scalar
subquery: no join fans the list out, and nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.catalog import genre_tokens
from reelrank.operators.catalog import movie_genres
from reelrank.operators.lists import by_score_then_movie, nest_entries, rerank
from reelrank.operators.stats import global_rank


def _popular_array(ranked: DataFrame, fields: list[str]) -> DataFrame:
    """A one-row, one-column DataFrame: the rows as an array, score descending, movie_id ascending."""
    extra = [f for f in fields if f not in ("movie_id", "score")]
    ordered = F.array_sort(F.collect_list(F.struct("movie_id", "score", *extra)), by_score_then_movie)
    return ranked.agg(F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias("recommendations"))


def _top(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.desc("score"), F.asc("movie_id")).limit(n)


def popular_list(popularity: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top 2n rated movies by popularity, then only catalogued ones, first n (one-row array)."""
    candidates = _top(popularity.select("movie_id", F.col("popularity_score").alias("score")), 2 * n)
    catalogued = candidates.join(movies.select("movie_id"), "movie_id", "left_semi")
    return _popular_array(_top(catalogued, n), ["movie_id", "score"])


def popular_detailed_list(popularity: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The 2n most popular catalogued movies with title and genres (one-row array)."""
    catalogued = popularity.select("movie_id", F.col("popularity_score").alias("score")).join(
        movies.select("movie_id", "title", "genres"), "movie_id"
    )
    return _popular_array(_top(catalogued, 2 * n), ["movie_id", "title", "genres", "score"])


def same_list_for_all(new_users: DataFrame, one_list: DataFrame) -> DataFrame:
    """Every new member with the same list."""
    return new_users.select("user_id", one_list.scalar().alias("recommendations"))


def unseen_popular(new_users: DataFrame, popularity: DataFrame, movies: DataFrame, clean: DataFrame, n: int = 10) -> DataFrame:
    """Each new member's n most popular catalogued movies they have not rated.

    A member who rated h catalogued movies can lose at most h of the popular
    list, so only its first n + h places are candidates for them. Places are
    generated per member and joined to the popularity ranking of catalogued
    movies, computed by a distributed global rank (Spark broadcasts it when
    its measured size allows); the members' own ratings are then removed by
    an anti join.
    Work is linear in the members' histories and no member is paired with
    the whole catalogue.
    """
    catalogued = popularity.select("movie_id", F.col("popularity_score").alias("score")).join(
        movies.select("movie_id"), "movie_id", "left_semi"
    )
    ranked = global_rank(catalogued, [F.desc("score"), F.asc("movie_id")], "place")
    history = (
        clean.select("user_id", "movie_id")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .join(new_users.select("user_id"), "user_id", "left_semi")
    )
    depth = new_users.join(history.groupBy("user_id").agg(F.count(F.lit(1)).alias("h")), "user_id", "left").select(
        "user_id", (F.lit(n) + F.coalesce(F.col("h"), F.lit(0))).alias("depth")
    )
    places = depth.select("user_id", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("place"))
    candidates = places.join(ranked, "place").join(history, ["user_id", "movie_id"], "left_anti")
    top = rerank(candidates, ["place"], n)
    lists = nest_entries(top.select("user_id", "rank", "movie_id", "score"))
    empty = F.array().cast("array<struct<movie_id:bigint,score:double>>")
    return new_users.join(lists, "user_id", "left").select("user_id", F.coalesce("recommendations", empty).alias("recommendations"))


def genre_blend(
    new_users: DataFrame,
    popularity: DataFrame,
    genre_scores: DataFrame,
    movies: DataFrame,
    preferences: DataFrame,
    n: int = 10,
    weight: float = 0.5,
) -> DataFrame:
    """New members' lists blending item popularity with genre popularity.

    For member u and catalogued rated movie m:
    ``score = (1 - weight) * pop(m) / max pop + weight * max_g genre(g) / max genre``
    where g ranges over m's genres that u declared (all of m's genres when u
    declared none; the genre term is 0 when none is shared).

    Exact without pairing members with the catalogue: for each genre g the n
    best movies under genre term g, plus the n best with no genre term, hold
    every member's top n, because a movie's member score is the larger of
    those per-genre scores over the member's shared genres.
    """
    pop = popularity.select("movie_id", "popularity_score").join(movies.select("movie_id"), "movie_id", "left_semi")
    pop_max = pop.agg(F.max("popularity_score")).scalar()
    genre_max = genre_scores.agg(F.max("genre_score")).scalar()
    item_term = F.lit(1.0 - weight) * F.col("popularity_score") / pop_max
    genre_term = F.lit(weight) * F.col("genre_score") / genre_max
    scored = pop.withColumn("item_term", item_term)
    by_genre = scored.join(movie_genres(movies), "movie_id").join(genre_scores.select("genre", "genre_score"), "genre").select(
        "movie_id", "genre", (F.col("item_term") + genre_term).alias("score")
    )
    per_genre_top = rerank(by_genre, [F.desc("score"), F.asc("movie_id")], n, by="genre").drop("rank")
    # A movie without genres has no genre term and competes on its popularity alone.
    by_item = scored.select("movie_id", F.col("item_term").alias("score"))
    every = by_genre.select("movie_id", "score").unionByName(by_item).groupBy("movie_id").agg(F.max("score").alias("score"))
    any_genre_top = _top(every, n)
    no_genre_top = _popular_array(_top(by_item, n), ["movie_id", "score"])

    members = new_users.join(preferences.select("user_id", "genres"), "user_id", "left")
    declared = members.where(F.size("genres") > 0)
    undeclared = members.where(F.col("genres").isNull() | (F.size("genres") == 0)).select("user_id")

    # Candidates per declared member: the per-genre lists of the genres they declared,
    # plus the shared list scored on popularity alone; a movie keeps its best score.
    by_declared_genre = declared.select("user_id", F.explode("genres").alias("genre")).join(per_genre_top, "genre")
    by_popularity = declared.select("user_id", F.explode(no_genre_top.scalar()).alias("entry")).select(
        "user_id", "entry.movie_id", "entry.score"
    )
    best = (
        by_declared_genre.select("user_id", "movie_id", "score")
        .unionByName(by_popularity)
        .groupBy("user_id", "movie_id")
        .agg(F.max("score").alias("score"))
    )
    declared_lists = nest_entries(rerank(best, [F.desc("score"), F.asc("movie_id")], n))
    undeclared_lists = same_list_for_all(undeclared, _popular_array(any_genre_top, ["movie_id", "score"]))
    return declared_lists.unionByName(undeclared_lists)


def age_band_lists(
    new_users: DataFrame,
    members: DataFrame,
    popularity: DataFrame,
    band_genres: DataFrame,
    movies: DataFrame,
    age_limits: DataFrame,
    n: int = 10,
) -> DataFrame:
    """New members' best movies for their age: ``user_id, rank, movie_id, score``.

    A movie scores the mean of its popularity, relative to the most popular
    catalogued movie, and of its genres' popularity in the age band
    (``band_genres``), relative to the band's favourite genre. Movies the band
    is too young for are left out. Lists are made once per band, of which
    there are as many as age codes, and then joined to the members.
    """
    banded = new_users.join(members.select("user_id", "age"), "user_id", "left")
    liked = band_genres.groupBy(F.col("age").alias("liked_age")).agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "genre_score"))).alias("genres"), F.max("genre_score").alias("best")
    )
    bands = banded.select("age").distinct().join(liked, F.col("age").eqNullSafe(F.col("liked_age")), "left")
    every_band = bands.agg(F.collect_list(F.struct("age", "genres", "best"))).scalar()

    rated = popularity.select("movie_id", "popularity_score").join(
        movies.select("movie_id", genre_tokens(F.col("genres")).alias("tokens")), "movie_id"
    )
    top_popularity = rated.agg(F.max("popularity_score")).scalar()
    candidates = (
        rated.join(age_limits.select("movie_id", "min_age"), "movie_id", "left")
        .withColumn("item", F.col("popularity_score") / top_popularity)
        .withColumn("band", F.explode(every_band))
        .where("coalesce(min_age, 0) = 0 OR band.age >= min_age")
    )
    share = F.aggregate(
        "tokens",
        F.lit(0.0),
        lambda total, genre: total + F.coalesce(F.try_element_at("band.genres", genre) / F.col("band.best"), F.lit(0.0)),
    )
    genre = F.coalesce(F.try_divide(share, F.size("tokens")), F.lit(0.0))
    scored = candidates.select(F.col("band.age").alias("band_age"), "movie_id", F.round((F.col("item") + genre) / 2, 6).alias("score"))
    best = rerank(scored, [F.desc("score"), F.asc("movie_id")], n, by="band_age")
    return banded.join(best, F.col("age").eqNullSafe(F.col("band_age"))).select("user_id", "rank", "movie_id", "score")
