"""Jobs that score, evaluate and extend the stored factor model and the served lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import source_tag
from reelrank.operators import coldstart, evaluate, lists, scoring, stats
from reelrank.operators.catalog import movie_genres
from reelrank.operators.ratings import new_members
from reelrank.operators.telemetry import SECONDS_PER_DAY
from reelrank.plans.common import (
    CLEAN_RATINGS_SQL,
    CURRENT_LISTS_SQL,
    GENRE_TOKENS_SQL,
    SPLIT_RATINGS_SQL,
    Inputs,
    lake,
)
from reelrank.plans.serving import current_preferences


def _vectors(src: Inputs) -> tuple[DataFrame, DataFrame]:
    return src.vectors()


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members (profiled or rating) the stored model has no vector for."""
    src = Inputs(spark, data_dir)
    return new_members(src.members, src.clean(), src.table("member_vectors"))


def predict_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings with the stored model's prediction; unscorable pairs dropped."""
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    test = src.part("test").select("user_id", "movie_id", "rating")
    return scoring.predict_pairs(test, members, movies).select("user_id", "movie_id", "rating", "prediction")


def rmse_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stored model on the test ratings, scored and total test rows."""
    src = Inputs(spark, data_dir)
    errors = evaluate.error_row(predict_from_stored_model(spark, data_dir))
    test_rows = src.part("test").agg(F.count(F.lit(1))).scalar()
    return errors.select("rmse", "scored_rows", test_rows.alias("test_rows"))


def mae_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the stored model on the test ratings it can score."""
    return evaluate.error_row(predict_from_stored_model(spark, data_dir)).select("mae", "scored_rows")


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model test errors per true rating and 0.5-wide prediction bin."""
    return evaluate.prediction_profile(predict_from_stored_model(spark, data_dir), 0.5)


def daily_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model RMSE per UTC day of rating, to watch for drift."""
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    test = src.part("test")
    scored = scoring.predict_pairs(test, members, movies)
    day = F.date_from_unix_date(F.floor(F.col("rated_epoch") / F.lit(SECONDS_PER_DAY)).cast("int"))
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy(day.alias("day")).agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def stored_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every member's k best movies under the stored model."""
    members, movies = _vectors(Inputs(spark, data_dir))
    return scoring.top_k_from_vectors(members, movies, k)


def recommend_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten per member with a vector; also written as a nested table, one row per member."""
    store = lake(spark)
    name = f"stored_model_lists/{source_tag(data_dir)}"
    flat = store.write(stored_top_k(spark, data_dir, 10), f"{name}/flat")
    store.write(lists.nest_entries(flat), f"{name}/nested")
    return flat


def recommend_for_requested_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh top ten from the stored model only for members requested through the API."""
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    requested = members.join(lists.requested_members(src.requests), "user_id", "left_semi")
    return scoring.top_k_from_vectors(requested, movies, 10)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision@10 of the current served lists against highly rated test movies."""
    src = Inputs(spark, data_dir)
    return evaluate.precision_at_k(src.current(), src.part("test"), 10)


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall@10 of the current served lists against highly rated test movies."""
    src = Inputs(spark, data_dir)
    return evaluate.recall_at_k(src.current(), src.part("test"), 10)


def user_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test members with a current served list, unbounded and bounded."""
    src = Inputs(spark, data_dir)
    return evaluate.user_coverage(src.current(), src.part("test"))


def list_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts and entropy of each member's current top ten."""
    src = Inputs(spark, data_dir)
    return evaluate.genre_profile(src.current(), src.movies, 10)


def mean_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean genre entropy of the current top-ten lists."""
    return evaluate.mean_diversity(list_genre_profile(spark, data_dir))


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the training mean for every test rating."""
    split = Inputs(spark, data_dir).split()
    return evaluate.baseline_mean(split.where(F.col("split") == "train"), split.where(F.col("split") == "test"))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's RMSE, MAE, precision@10, coverage and diversity, written as one row."""
    src = Inputs(spark, data_dir)
    store = lake(spark)
    name = f"stored_model_report/{source_tag(data_dir)}"
    members, movies = _vectors(src)
    # The test split and the lists feed several measures; writing them once cuts the lineage
    # so each measure scans a table instead of re-cleaning the raw ratings.
    test = store.write(src.part("test"), f"{name}/test")
    predictions = scoring.predict_pairs(test.select("user_id", "movie_id", "rating"), members, movies)
    top = store.write(scoring.top_k_from_vectors(members, movies, 10), f"{name}/lists")
    return store.write(evaluate.report(predictions, top, test, src.movies, 10), f"{name}/metrics")


def _cold_start_inputs(spark: SparkSession, data_dir: str):
    src = Inputs(spark, data_dir)
    clean = src.clean()
    fresh = new_members(src.members, clean, src.table("member_vectors"))
    return src, clean, fresh, stats.item_popularity(clean)


def cold_start_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new member gets the same popularity top ten of catalogued movies."""
    src, _, fresh, popularity = _cold_start_inputs(spark, data_dir)
    return coldstart.same_list_for_all(fresh, coldstart.popular_list(popularity, src.movies, 10))


def cold_start_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new member gets the twenty most popular catalogued movies with title and genres."""
    src, _, fresh, popularity = _cold_start_inputs(spark, data_dir)
    return coldstart.same_list_for_all(fresh, coldstart.popular_detailed_list(popularity, src.movies, 10))


def cold_start_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new member's ten most popular catalogued movies they have not rated."""
    src, clean, fresh, popularity = _cold_start_inputs(spark, data_dir)
    return coldstart.unseen_popular(fresh, popularity, src.movies, clean, 10)


def cold_start_genre_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members' top ten blending item popularity with the popularity of their declared genres."""
    src, clean, fresh, popularity = _cold_start_inputs(spark, data_dir)
    genre_scores = stats.genre_popularity(clean, src.movies)
    prefs = current_preferences(spark, data_dir)
    return coldstart.genre_blend(fresh, popularity, genre_scores, src.movies, prefs, 10, 0.5)


def age_aware_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members' ten best movies by overall popularity and by their age band's favourite genres."""
    src, clean, fresh, popularity = _cold_start_inputs(spark, data_dir)
    band_genres = stats.age_band_genres(clean, src.movies, src.members)
    return coldstart.age_band_lists(fresh, src.members, popularity, band_genres, src.movies, src.table("age_limits"), 10)


# Expected-result SQL (DuckDB) stating each job's result over the input tables.
_TEST_SQL = f"SELECT user_id, movie_id, rating, rated_epoch FROM ({SPLIT_RATINGS_SQL}) s WHERE split = 'test'"
_TRAIN_SQL = f"SELECT user_id, movie_id, rating, rated_epoch FROM ({SPLIT_RATINGS_SQL}) s WHERE split = 'train'"
# Dot product of a member's and a movie's stored features, in DOUBLE.
_DOT_SQL = "list_sum(list_transform(list_zip(u.features, m.features), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))"

NEW_USERS_SQL = f"""
SELECT DISTINCT user_id FROM (SELECT user_id FROM member_profiles UNION ALL SELECT user_id FROM ({CLEAN_RATINGS_SQL}) c) a
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM member_vectors)
"""

PREDICT_FROM_STORED_MODEL_SQL = f"""
SELECT t.user_id, t.movie_id, t.rating, {_DOT_SQL} AS prediction
FROM ({_TEST_SQL}) t JOIN member_vectors u ON u.user_id = t.user_id JOIN movie_vectors m ON m.movie_id = t.movie_id
"""

RMSE_STORED_MODEL_SQL = f"""
SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS scored_rows, (SELECT count(*) FROM ({_TEST_SQL}) t) AS test_rows
FROM ({PREDICT_FROM_STORED_MODEL_SQL}) p
"""

MAE_STORED_MODEL_SQL = f"SELECT avg(abs(rating - prediction)) AS mae, count(*) AS scored_rows FROM ({PREDICT_FROM_STORED_MODEL_SQL}) p"

PREDICTION_PROFILE_SQL = f"""
SELECT rating, floor(prediction / 0.5) * 0.5 AS bin_start, count(*) AS n, avg(prediction - rating) AS bias,
       avg(abs(prediction - rating)) AS mae
FROM ({PREDICT_FROM_STORED_MODEL_SQL}) p GROUP BY ALL
"""

DAILY_MODEL_RMSE_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(t.rated_epoch / 86400) AS INTEGER) AS day,
       sqrt(avg((t.rating - {_DOT_SQL}) ^ 2)) AS rmse, count(*) AS n
FROM ({_TEST_SQL}) t JOIN member_vectors u ON u.user_id = t.user_id JOIN movie_vectors m ON m.movie_id = t.movie_id
GROUP BY 1
"""

RECOMMEND_FROM_STORED_MODEL_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT u.user_id, m.movie_id, {_DOT_SQL} AS score,
         row_number() OVER (PARTITION BY u.user_id ORDER BY {_DOT_SQL} DESC, m.movie_id) AS rank
  FROM member_vectors u, movie_vectors m) t
WHERE rank <= 10
"""

RECOMMEND_FOR_REQUESTED_MEMBERS_SQL = f"""
SELECT * FROM ({RECOMMEND_FROM_STORED_MODEL_SQL}) r
WHERE user_id IN (SELECT user_id FROM api_requests WHERE endpoint = '/recommendations')
"""

PRECISION_AT_K_SQL = f"""
SELECT avg(hits / 10.0) AS precision_at_k, count(*) AS users FROM (
  SELECT c.user_id, count(*) FILTER (WHERE c.rank <= 10 AND r.user_id IS NOT NULL) AS hits
  FROM ({CURRENT_LISTS_SQL}) c
  LEFT JOIN (SELECT DISTINCT user_id, movie_id FROM ({_TEST_SQL}) t WHERE rating >= 4.0) r
    ON r.user_id = c.user_id AND r.movie_id = c.movie_id
  GROUP BY c.user_id) u
"""

RECALL_AT_K_SQL = f"""
SELECT avg(found / total) AS recall_at_k, count(*) AS users FROM (
  SELECT r.user_id, CAST(count(c.movie_id) AS DOUBLE) AS found, count(*) AS total
  FROM (SELECT DISTINCT user_id, movie_id FROM ({_TEST_SQL}) t WHERE rating >= 4.0) r
  LEFT JOIN (SELECT * FROM ({CURRENT_LISTS_SQL}) c WHERE rank <= 10) c ON c.user_id = r.user_id AND c.movie_id = r.movie_id
  GROUP BY r.user_id) u
"""

USER_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT user_id FROM ({_TEST_SQL}) t), l AS (SELECT DISTINCT user_id FROM ({CURRENT_LISTS_SQL}) c)
SELECT (SELECT count(*) FROM l) / nullif(CAST((SELECT count(*) FROM t) AS DOUBLE), 0) AS coverage,
       (SELECT count(*) FROM l JOIN t USING (user_id)) / nullif(CAST((SELECT count(*) FROM t) AS DOUBLE), 0) AS test_user_coverage
"""

LIST_GENRE_PROFILE_SQL = f"""
SELECT user_id, sum(genre_count) AS total_genres,
       list({{'genre': genre, 'genre_count': genre_count}} ORDER BY genre) AS genre_distribution,
       -sum((genre_count / t) * log2(genre_count / t)) AS diversity_score
FROM (SELECT user_id, genre, count(*) AS genre_count, CAST(sum(count(*)) OVER (PARTITION BY user_id) AS DOUBLE) AS t
      FROM ({CURRENT_LISTS_SQL}) c JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id)
      WHERE c.rank <= 10 GROUP BY user_id, genre) x
GROUP BY user_id
"""

MEAN_LIST_DIVERSITY_SQL = f"SELECT avg(diversity_score) AS diversity, count(*) AS users FROM ({LIST_GENRE_PROFILE_SQL}) p"

BASELINE_MEAN_RMSE_SQL = f"""
WITH m AS (SELECT avg(rating) AS train_mean FROM ({_TRAIN_SQL}) t)
SELECT (SELECT train_mean FROM m) AS train_mean,
       sqrt(avg((rating - (SELECT train_mean FROM m)) ^ 2)) AS test_rmse,
       avg(abs(rating - (SELECT train_mean FROM m))) AS test_mae, count(*) AS test_rows
FROM ({_TEST_SQL}) t
"""

_POPULARITY_SQL = f"SELECT movie_id, sum(rating) AS score FROM ({CLEAN_RATINGS_SQL}) c GROUP BY movie_id"

COLD_START_LISTS_SQL = f"""
SELECT n.user_id,
       (SELECT list({{'movie_id': movie_id, 'score': score}} ORDER BY score DESC, movie_id) FROM (
          SELECT * FROM (SELECT * FROM ({_POPULARITY_SQL}) p ORDER BY score DESC, movie_id LIMIT 20) top
          WHERE movie_id IN (SELECT movie_id FROM movie_catalog) ORDER BY score DESC, movie_id LIMIT 10) l) AS recommendations
FROM ({NEW_USERS_SQL}) n
"""

COLD_START_DETAILED_SQL = f"""
SELECT n.user_id,
       (SELECT list({{'movie_id': movie_id, 'title': title, 'genres': genres, 'score': score}} ORDER BY score DESC, movie_id) FROM (
          SELECT p.movie_id, m.title, m.genres, p.score FROM ({_POPULARITY_SQL}) p JOIN movie_catalog m ON m.movie_id = p.movie_id
          ORDER BY p.score DESC, p.movie_id LIMIT 20) l) AS recommendations
FROM ({NEW_USERS_SQL}) n
"""

COLD_START_UNSEEN_SQL = f"""
WITH pop AS (SELECT * FROM ({_POPULARITY_SQL}) p WHERE movie_id IN (SELECT movie_id FROM movie_catalog)),
ranked AS (
  SELECT n.user_id, p.movie_id, p.score, row_number() OVER (PARTITION BY n.user_id ORDER BY p.score DESC, p.movie_id) AS rank
  FROM ({NEW_USERS_SQL}) n, pop p
  WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_RATINGS_SQL}) c WHERE c.user_id = n.user_id AND c.movie_id = p.movie_id))
SELECT n.user_id, coalesce((SELECT list({{'movie_id': r.movie_id, 'score': r.score}} ORDER BY r.rank) FROM ranked r
                             WHERE r.user_id = n.user_id AND r.rank <= 10), []) AS recommendations
FROM ({NEW_USERS_SQL}) n
"""

AGE_AWARE_COLD_START_SQL = f"""
WITH genres AS MATERIALIZED ({GENRE_TOKENS_SQL}),
banded AS (SELECT n.user_id, p.age FROM ({NEW_USERS_SQL}) n LEFT JOIN member_profiles p ON p.user_id = n.user_id),
liked AS (
  SELECT p.age, g.genre, sum(c.rating) AS score
  FROM ({CLEAN_RATINGS_SQL}) c JOIN genres g ON g.movie_id = c.movie_id LEFT JOIN member_profiles p ON p.user_id = c.user_id
  GROUP BY p.age, g.genre),
shares AS (SELECT age, genre, score / max(score) OVER (PARTITION BY age) AS share FROM liked),
items AS (SELECT movie_id, score / max(score) OVER () AS item FROM ({_POPULARITY_SQL}) p WHERE movie_id IN (SELECT movie_id FROM movie_catalog)),
candidates AS (
  SELECT b.age, i.movie_id, i.item FROM (SELECT DISTINCT age FROM banded) b, items i LEFT JOIN age_limits a ON a.movie_id = i.movie_id
  WHERE coalesce(a.min_age, 0) = 0 OR b.age >= a.min_age),
scored AS (
  SELECT c.age, c.movie_id, round((any_value(c.item) + coalesce(sum(s.share) / nullif(count(g.genre), 0), 0)) / 2, 6) AS score
  FROM candidates c LEFT JOIN genres g ON g.movie_id = c.movie_id
  LEFT JOIN shares s ON s.genre = g.genre AND s.age IS NOT DISTINCT FROM c.age
  GROUP BY c.age, c.movie_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY age ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM scored)
SELECT b.user_id, r.rank, r.movie_id, r.score FROM banded b JOIN ranked r ON r.age IS NOT DISTINCT FROM b.age AND r.rank <= 10
"""

EVALUATION_REPORT_SQL = f"""
WITH lists AS ({RECOMMEND_FROM_STORED_MODEL_SQL}),
     errs AS (SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae
              FROM ({PREDICT_FROM_STORED_MODEL_SQL}) p),
     prec AS (SELECT avg(hits / 10.0) AS precision_at_k FROM (
                SELECT l.user_id, count(r.user_id) AS hits FROM lists l
                LEFT JOIN (SELECT DISTINCT user_id, movie_id FROM ({_TEST_SQL}) t WHERE rating >= 4.0) r
                  ON r.user_id = l.user_id AND r.movie_id = l.movie_id GROUP BY l.user_id) h),
     cov AS (SELECT (SELECT count(DISTINCT user_id) FROM lists) / nullif(CAST(count(DISTINCT user_id) AS DOUBLE), 0) AS coverage
             FROM ({_TEST_SQL}) t),
     div AS (SELECT avg(d) AS diversity FROM (
               SELECT user_id, -sum((c / t) * log2(c / t)) AS d FROM (
                 SELECT user_id, genre, count(*) AS c, CAST(sum(count(*)) OVER (PARTITION BY user_id) AS DOUBLE) AS t
                 FROM lists JOIN ({GENRE_TOKENS_SQL}) g USING (movie_id) GROUP BY user_id, genre) x GROUP BY user_id) y)
SELECT rmse, mae, precision_at_k, coverage, diversity FROM errs, prec, cov, div
"""


# Activity bands by number of clean ratings: (name, lowest count, highest count or None).
ACTIVITY_BANDS = [("1-19", 1, 19), ("20-99", 20, 99), ("100-499", 100, 499), ("500+", 500, None)]


def _band(count: F.Column) -> F.Column:
    band = None
    for name, low, high in ACTIVITY_BANDS:
        cond = count >= low if high is None else count.between(low, high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return band


def member_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the stored model and the served lists cover members by activity.

    Members with clean ratings are banded by their number of ratings; per
    band: members, members with a vector, members with a current list, and
    the stored model's RMSE and scored pairs on the band's test ratings.
    """
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    counts = src.clean().groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select("user_id", _band(F.col("n")).alias("band"))
    listed = src.current().select("user_id").distinct().withColumn("listed", F.lit(True))
    vectored = members.select("user_id").withColumn("has_vector", F.lit(True))
    per_member = counts.join(listed, "user_id", "left").join(vectored, "user_id", "left")
    reach = per_member.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("has_vector")).alias("with_vector"),
        F.count_if(F.col("listed")).alias("with_list"),
    )
    scored = scoring.predict_pairs(src.part("test").select("user_id", "movie_id", "rating"), members, movies)
    err = F.col("rating") - F.col("prediction")
    accuracy = scored.join(counts, "user_id").groupBy("band").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("scored_pairs")
    )
    return reach.join(accuracy, "band", "left").select(
        "band", "members", "with_vector", "with_list", "rmse", F.coalesce("scored_pairs", F.lit(0)).alias("scored_pairs")
    )


MEMBER_ACTIVITY_SEGMENTS_SQL = f"""
WITH counts AS (
  SELECT user_id, CASE WHEN n BETWEEN 1 AND 19 THEN '1-19' WHEN n BETWEEN 20 AND 99 THEN '20-99'
                       WHEN n BETWEEN 100 AND 499 THEN '100-499' ELSE '500+' END AS band
  FROM (SELECT user_id, count(*) AS n FROM ({CLEAN_RATINGS_SQL}) c GROUP BY user_id) x),
reach AS (
  SELECT band, count(*) AS members,
         count(*) FILTER (WHERE user_id IN (SELECT user_id FROM member_vectors)) AS with_vector,
         count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ({CURRENT_LISTS_SQL}) l)) AS with_list
  FROM counts GROUP BY band),
acc AS (
  SELECT band, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS scored_pairs
  FROM ({PREDICT_FROM_STORED_MODEL_SQL}) p JOIN counts USING (user_id) GROUP BY band)
SELECT r.band, members, with_vector, with_list, rmse, coalesce(scored_pairs, 0) AS scored_pairs
FROM reach r LEFT JOIN acc a ON a.band = r.band
"""


def served_vs_fresh_lists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How far each member's served top ten has drifted from a fresh top ten under the stored vectors.

    One row per member with both a current served list and a vector: how
    many of the fresh top-k movies the served top k holds, and the Jaccard
    similarity of the two sets.
    """
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    fresh = scoring.top_k_from_vectors(members, movies, k).select("user_id", "movie_id", F.lit(True).alias("in_fresh"))
    served = src.current().where(F.col("rank") <= k).select("user_id", "movie_id", F.lit(True).alias("in_served"))
    both_members = fresh.select("user_id").distinct().join(served.select("user_id").distinct(), "user_id")
    pairs = fresh.join(served, ["user_id", "movie_id"], "full").join(both_members, "user_id", "left_semi")
    counts = pairs.groupBy("user_id").agg(
        F.count_if(F.col("in_fresh") & F.col("in_served")).alias("shared"),
        F.count(F.lit(1)).alias("union_size"),
    )
    return counts.select(
        "user_id", F.col("shared").cast("int").alias("shared"), (F.col("shared") / F.col("union_size")).alias("jaccard")
    )


SERVED_VS_FRESH_LISTS_SQL = f"""
WITH fresh AS (SELECT user_id, movie_id FROM ({RECOMMEND_FROM_STORED_MODEL_SQL}) r),
served AS (SELECT user_id, movie_id FROM ({CURRENT_LISTS_SQL}) c WHERE rank <= 10),
both_members AS (SELECT DISTINCT user_id FROM fresh WHERE user_id IN (SELECT user_id FROM served)),
pairs AS (SELECT coalesce(f.user_id, s.user_id) AS user_id, f.movie_id IS NOT NULL AND s.movie_id IS NOT NULL AS shared
          FROM fresh f FULL JOIN served s ON f.user_id = s.user_id AND f.movie_id = s.movie_id)
SELECT user_id, CAST(count(*) FILTER (WHERE shared) AS INTEGER) AS shared, count(*) FILTER (WHERE shared) / count(*) AS jaccard
FROM pairs WHERE user_id IN (SELECT user_id FROM both_members) GROUP BY user_id
"""


def genre_drift_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's test error per UTC month of rating and genre, to spot drift by genre.

    Scored test pairs (as in the stored-model predictions) with a rating time
    count once for each genre of their catalogued movie.
    """
    src = Inputs(spark, data_dir)
    members, movies = _vectors(src)
    scored = scoring.predict_pairs(src.part("test"), members, movies).where(F.col("rated_epoch").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("rated_epoch") / F.lit(SECONDS_PER_DAY)).cast("int"))
    err = F.col("rating") - F.col("prediction")
    return (
        scored.withColumn("month", F.trunc(day, "month"))
        .join(movie_genres(src.movies), "movie_id")
        .groupBy("month", "genre")
        .agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias"), F.count(F.lit(1)).alias("n"))
    )


GENRE_DRIFT_ERROR_SQL = f"""
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(t.rated_epoch / 86400) AS INTEGER)) AS DATE) AS month, g.genre,
       sqrt(avg((t.rating - {_DOT_SQL}) ^ 2)) AS rmse, avg(t.rating - {_DOT_SQL}) AS bias, count(*) AS n
FROM ({_TEST_SQL}) t JOIN member_vectors u ON u.user_id = t.user_id JOIN movie_vectors m ON m.movie_id = t.movie_id
JOIN ({GENRE_TOKENS_SQL}) g ON g.movie_id = t.movie_id
WHERE t.rated_epoch IS NOT NULL
GROUP BY 1, 2
"""
