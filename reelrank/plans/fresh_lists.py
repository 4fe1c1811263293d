"""Jobs that compute new lists from the stored factor model: similar movies and every member's next list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators import catalog, foldin, lists, scoring, stats
from reelrank.operators.ratings import new_members
from reelrank.plans.common import CLEAN_RATINGS_SQL, MOVIES_WITH_YEAR_SQL, Inputs, lake, log, output
from reelrank.plans.stored_model import NEW_USERS_SQL
from reelrank.plans.training import retrained_against_stored
from reelrank.sources.releases import Release

# When the stored model was built: 2026-11-15 UTC.
MODEL_EPOCH = 1_794_700_800


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each catalogued movie's ``k`` nearest others by the cosine of their stored features.

    Movies without a vector, or with one of zeros only, have no direction and
    take no part.
    """
    src = Inputs(spark, data_dir)
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    vectors = (
        src.table("movie_vectors")
        .join(src.movies.select("movie_id"), "movie_id", "left_semi")
        .select("movie_id", "features", length.alias("length"))
        .where("length > 0")
    )
    one = F.lit(1.0)  # no cosine is larger
    near = scoring.top_k_from_vectors(vectors.withColumnRenamed("movie_id", "user_id"), vectors, k, rule=scoring.cosines, span=one, reach=one)
    titles = src.movies.select(F.col("movie_id").alias("similar_id"), "title")
    return (
        near.select(F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_id"), F.col("score").alias("similarity"))
        .join(titles, "similar_id")
        .select("movie_id", "rank", "similar_id", "title", "similarity")
    )


def next_lists(
    src: Inputs, clean: DataFrame, members: DataFrame, vectors: DataFrame, run: str, k: int = 10, ref_year: int = 2026, rate: float = 0.1
) -> DataFrame:
    """Every member's ``k`` best unseen movies they may watch, recent ones favoured, nested by member with their source.

    Members with a vector are scored by the model, all others by popularity.
    Both go through the same top-k: popularity is a movie's only feature
    there, and a new member's is 1. All filters apply before the cut. A
    member's rated movies travel with the member, so that array is as long
    as the catalogue at most. ``run`` is the lake folder for steps in between.
    """
    store = lake(src.spark)
    # A movie without a known year counts as new: greatest skips NULLs.
    age = F.greatest(F.lit(ref_year) - F.col("release_year"), F.lit(0))
    movies = (
        catalog.movies_with_year(src.movies)
        .join(src.table("age_limits").select("movie_id", "min_age"), "movie_id", "left")
        .select("movie_id", F.exp(-F.lit(rate) * age).alias("decay"), F.coalesce("min_age", F.lit(0)).alias("min_age"))
    )
    seen = clean.join(src.movies, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))

    def best(who: DataFrame, what: DataFrame, source: str) -> DataFrame:
        known = who.join(src.members.select("user_id", "age"), "user_id", "left").join(seen, "user_id", "left")
        known = store.write(known.withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>"))), f"{run}/members/{source}")
        reach = F.sqrt(dot(F.col("features"), F.col("features"))) * F.col("decay")
        top = scoring.top_k_from_vectors(known, what.join(movies, "movie_id"), k, rule=scoring.unseen_and_allowed, reach=reach)
        return lists.nest_entries(top).withColumn("source", F.lit(source))

    popularity = stats.item_popularity(clean).select("movie_id", F.array("popularity_score").alias("features"))
    fresh = new_members(src.members, clean, members).withColumn("features", F.array(F.lit(1.0)))
    by_model = best(members.select("user_id", "features"), vectors.select("movie_id", "features"), "model")
    return by_model.unionByName(best(fresh, popularity, "popular"))


def flat_lists(nested: DataFrame) -> DataFrame:
    """Nested lists with their source as ranked entries."""
    return nested.select("user_id", "source", F.posexplode("recommendations").alias("pos", "e")).select(
        "user_id", (F.col("pos") + 1).alias("rank"), "e.movie_id", "e.score", "source"
    )


def _log_sources(nested: DataFrame) -> None:
    for row in nested.groupBy("source").count().collect():
        log.info("lists: %d members served by source %s", row["count"], row["source"])


def refresh_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's ten best unseen movies under the stored model, or by popularity; also written nested."""
    src, store = Inputs(spark, data_dir), lake(spark)
    run = output("refreshed_lists", data_dir)
    clean = store.write(src.clean(), f"{run}/clean_ratings")
    nested = store.write(next_lists(src, clean, *src.vectors(), run), f"{run}/nested")
    _log_sources(nested)
    return flat_lists(nested)


def release_model_and_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, keep the better model, and release its vectors and every member's list from it together.

    Readers go by the last committed release, so they never see lists of one
    model beside vectors of another.
    """
    contest = retrained_against_stored(spark, data_dir)
    name = output("promoted_model", data_dir)
    release = Release(lake(spark), name)
    members, movies = release.write(contest.members, "member_vectors"), release.write(contest.movies, "movie_vectors")
    lists_now = next_lists(Inputs(spark, data_dir), contest.clean, members, movies, output("released_lists", data_dir))
    nested = release.write(lists_now.withColumn("model", F.lit(contest.winner)), "member_lists")
    release.commit(contest.winner)
    _log_sources(nested)
    return flat_lists(nested).withColumn("model", F.lit(contest.winner))


def refit_changed_members(spark: SparkSession, data_dir: str, k: int = 10, trained_until: int = MODEL_EPOCH) -> DataFrame:
    """Ten unseen movies for members who are new or have rated since the model was built.

    Their vectors are fitted to all their current ratings with the movies'
    vectors as they are, and written for later list jobs.
    """
    src, store = Inputs(spark, data_dir), lake(spark)
    run = output("refitted_members", data_dir)
    members, movies = src.vectors()
    clean = store.write(src.clean(), f"{run}/clean_ratings")
    rated_since = clean.where(F.col("rated_epoch") >= trained_until).select("user_id").distinct()
    changed = new_members(src.members, clean, members).unionByName(rated_since).distinct()
    ratings = clean.join(changed, "user_id", "left_semi")
    fitted = store.write(foldin.fitted_members(ratings, movies), f"{run}/member_vectors")
    seen = ratings.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))
    return scoring.top_k_from_vectors(fitted.join(seen, "user_id"), movies.select("movie_id", "features"), k, rule=scoring.unseen)


# Expected-result SQL (DuckDB) stating each job's result over the input tables.
SIMILAR_MOVIES_SQL = """
WITH v AS (
  SELECT movie_id, title, list_transform(features, lambda x: CAST(x AS DOUBLE)) AS f
  FROM movie_vectors JOIN movie_catalog USING (movie_id)
  WHERE list_max(list_transform(features, lambda x: abs(x))) > 0),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, b.title,
         round(list_inner_product(a.f, b.f) / (sqrt(list_inner_product(a.f, a.f)) * sqrt(list_inner_product(b.f, b.f))), 6) AS similarity
  FROM v a JOIN v b ON a.movie_id <> b.movie_id)
SELECT * FROM (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
         similar_id, title, similarity
  FROM pairs) t WHERE rank <= 10
"""

REFRESH_MEMBER_LISTS_SQL = f"""
WITH clean AS MATERIALIZED ({CLEAN_RATINGS_SQL}),
base AS (
  SELECT u.user_id, m.movie_id, 'model' AS source,
         list_inner_product(list_transform(u.features, lambda x: CAST(x AS DOUBLE)), list_transform(m.features, lambda x: CAST(x AS DOUBLE))) AS base
  FROM member_vectors u, movie_vectors m
  UNION ALL
  SELECT n.user_id, p.movie_id, 'popular', p.base
  FROM ({NEW_USERS_SQL}) n, (SELECT movie_id, sum(rating) AS base FROM clean GROUP BY movie_id) p),
scored AS (
  SELECT b.user_id, b.movie_id, b.source, round(b.base * exp(-0.1 * greatest(2026 - y.release_year, 0)), 6) AS score
  FROM base b JOIN ({MOVIES_WITH_YEAR_SQL}) y ON y.movie_id = b.movie_id
  LEFT JOIN age_limits a ON a.movie_id = b.movie_id LEFT JOIN member_profiles p ON p.user_id = b.user_id
  WHERE (coalesce(a.min_age, 0) = 0 OR p.age >= a.min_age)
    AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = b.user_id AND c.movie_id = b.movie_id))
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, score, source
  FROM scored) t WHERE rank <= 10
"""
