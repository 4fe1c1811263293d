"""Jobs over the served recommendation lists: re-ranking, filtering, lookups and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import lists
from reelrank.operators.ratings import latest_picks
from reelrank.functions.catalog import normalized_genre_list
from reelrank.plans.common import (
    CLEAN_RATINGS_SQL,
    CURRENT_LISTS_SQL,
    GENRE_TOKENS_SQL,
    LATEST_GENRE_PICKS_SQL,
    MOVIES_WITH_YEAR_SQL,
    Inputs,
    files_version,
    lake,
    output,
)
from reelrank.sources import releases
from reelrank.sources.releases import Release

# Versions of the two stored model runs compared by list_version_changes.
OLDER_VERSION = "mf-2026-10-25"
NEWER_VERSION = "mf-2026-11-15"
# Year that movie ages are measured from.
REF_YEAR = 2026


def current_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's newest list, re-ranked by score then movie id, one row per entry."""
    return Inputs(spark, data_dir).current()


def flatten_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored list entry of every version with its stored position."""
    return lists.flatten_lists(Inputs(spark, data_dir).served)


def served_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members served, entries served and mean list length over current lists."""
    return lists.served_list_stats(Inputs(spark, data_dir).served)


def served_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with at least one stored list."""
    return lists.served_users(Inputs(spark, data_dir).served)


def enrich_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current entries with catalogue title and genres; uncatalogued movies skipped."""
    src = Inputs(spark, data_dir)
    return lists.enrich(src.current(), src.movies)


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists without movies the member rated, first ten."""
    src = Inputs(spark, data_dir)
    return lists.exclude_seen(src.current(), src.clean(), 10)


def diversify_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists with entries beyond three per leading genre demoted, first ten."""
    src = Inputs(spark, data_dir)
    return lists.diversify(src.current(), src.movies, 3, 10)


def recency_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists re-ranked after an exponential discount by movie age."""
    src = Inputs(spark, data_dir)
    return lists.recency_decay(src.current(), src.movies, REF_YEAR, 0.1)


def filter_item_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists cut to movies at most ten years old, first ten."""
    src = Inputs(spark, data_dir)
    return lists.filter_item_age(src.current(), src.movies, REF_YEAR, 10, 10)


def filter_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists without movies the member is too young for."""
    src = Inputs(spark, data_dir)
    return lists.filter_restricted(src.current(), src.table("age_limits"), src.members)


def filter_genre(spark: SparkSession, data_dir: str, genres: list[str] | None = None) -> DataFrame:
    """Current lists cut to the chosen genres (Comedy and Drama by default), first ten."""
    src = Inputs(spark, data_dir)
    return lists.filter_genre(src.current(), src.movies, genres or ["Comedy", "Drama"], 10)


def paginate_lists(spark: SparkSession, data_dir: str, page: int = 2, size: int = 5) -> DataFrame:
    """One page of every member's current list."""
    return lists.paginate(Inputs(spark, data_dir).current(), page, size)


def current_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's latest declared genres, normalised."""
    picks = Inputs(spark, data_dir).table("genre_picks")
    return latest_picks(picks.select("user_id", "picked_at", normalized_genre_list(F.col("genres")).alias("genres")))


def personalize_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lists boosted by genres shared with the member's declared preferences."""
    src = Inputs(spark, data_dir)
    return lists.personalize(src.current(), current_preferences(spark, data_dir), src.movies, 0.1)


def user_list_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten current entries of every member requested through the API ([] when unknown)."""
    src = Inputs(spark, data_dir)
    return lists.lookup_lists(lists.requested_members(src.requests), src.served, 10)


def list_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten movies kept, added and dropped between the two stored list versions."""
    return lists.version_changes(Inputs(spark, data_dir).served, OLDER_VERSION, NEWER_VERSION, 10)


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten entries, members reached and share per release year, with a recency flag."""
    src = Inputs(spark, data_dir)
    return lists.release_year_mix(src.current(), src.movies, REF_YEAR, 5, 10)


def recommendation_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page each requested member sees: unseen, age-allowed, catalogued movies, first ten."""
    src = Inputs(spark, data_dir)
    requested = lists.requested_members(src.requests)
    entries = src.current().join(requested, "user_id", "left_semi")
    unseen = entries.join(src.clean().select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    allowed = lists.allowed_for_age(unseen, src.table("age_limits"), src.members)
    titled = allowed.join(src.movies.select("movie_id", "title"), "movie_id")
    return lists.rerank(titled, ["rank"], 10).select("user_id", "rank", "movie_id", "title", "score")


def serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat serving rows: current entries of catalogued movies with titles, ranks kept."""
    src = Inputs(spark, data_dir)
    return lists.enrich(src.current(), src.movies).select("user_id", "rank", "movie_id", "title", "score")


def file_ranges(rows: DataFrame) -> DataFrame:
    """The lowest and highest user_id in each file of a table."""
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file")
    return rows.groupBy(file).agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))


def write_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat serving table clustered by user_id, with an index of the ids each file holds, and return it.

    Rows are range-partitioned and sorted by user_id, so every file covers a
    narrow id range. Table and index replace the earlier ones together.
    """
    src = Inputs(spark, data_dir)
    version = files_version(src.served, src.movies)
    release = Release(lake(spark), output("serving", data_dir))
    rows = release.write(serving_rows(spark, data_dir), "rows", cluster_by=["user_id"])
    release.write(file_ranges(rows).coalesce(1), "ranges")
    release.commit(version)
    return rows


def lookup_serving_rows(rows: DataFrame, ranges: DataFrame, user_id: int) -> DataFrame:
    """One member's rows of a serving table, read only from the files whose id range can hold them."""
    files = [r.file for r in ranges.where(F.lit(user_id).between(F.col("low"), F.col("high"))).select("file").collect()]
    found = rows.sparkSession.read.schema(rows.schema).parquet(*files) if files else rows.where(F.lit(False))
    return found.where(F.col("user_id") == F.lit(user_id)).select("user_id", "rank", "movie_id", "title", "score")


def serving_lookup_by_user(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One member's serving rows (the monitoring account by default), from the serving table.

    The table is written first when there is none for the lists' and titles' files as they are now.
    """
    store, name, src = lake(spark), output("serving", data_dir), Inputs(spark, data_dir)
    release = releases.current(store, name)
    if release is None or release.label != files_version(src.served, src.movies):
        write_serving_table(spark, data_dir)
        release = releases.current(store, name)
    rows, ranges = (store.read(releases.table_name(name, release, t)) for t in ("rows", "ranges"))
    return lookup_serving_rows(rows, ranges, user_id)


# Expected-result SQL (DuckDB) stating each job's result over the input tables.
CURRENT_SERVED_LISTS_SQL = CURRENT_LISTS_SQL

FLATTEN_SERVED_LISTS_SQL = """
SELECT user_id, model_version, CAST(pos AS INTEGER) AS position, e.movie_id AS movie_id, e.score AS score
FROM (SELECT user_id, model_version, unnest(recommendations) AS e, generate_subscripts(recommendations, 1) AS pos FROM served_lists) x
"""

SERVED_LIST_STATS_SQL = """
SELECT count(*) AS total_users, coalesce(sum(len(recommendations)), 0) AS total_recommendations,
       sum(len(recommendations)) / nullif(count(*), 0) AS avg_recommendations_per_user
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY generated_at DESC, model_version DESC) AS rn FROM served_lists) s
WHERE rn = 1
"""

SERVED_USERS_SQL = "SELECT DISTINCT user_id FROM served_lists"

ENRICH_LISTS_SQL = f"""
SELECT c.user_id, c.rank, c.movie_id, m.title, m.genres, c.score
FROM ({CURRENT_LISTS_SQL}) c JOIN movie_catalog m ON m.movie_id = c.movie_id
"""

EXCLUDE_SEEN_SQL = f"""
SELECT user_id, rank, movie_id, score FROM (
  SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS INTEGER) AS rank, c.movie_id, c.score
  FROM ({CURRENT_LISTS_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_RATINGS_SQL}) r WHERE r.user_id = c.user_id AND r.movie_id = c.movie_id)
) t WHERE rank <= 10
"""

DIVERSIFY_LISTS_SQL = f"""
WITH first AS (SELECT movie_id, arg_min(genre, pos) AS first_genre FROM ({GENRE_TOKENS_SQL}) g GROUP BY movie_id),
tagged AS (
  SELECT c.*, f.first_genre,
         f.first_genre IS NOT NULL AND row_number() OVER (PARTITION BY c.user_id, f.first_genre ORDER BY c.rank) > 3 AS demoted
  FROM ({CURRENT_LISTS_SQL}) c LEFT JOIN first f ON f.movie_id = c.movie_id)
SELECT user_id, rank, movie_id, score, first_genre FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY demoted, rank) AS INTEGER) AS rank, movie_id, score, first_genre
  FROM tagged) t WHERE rank <= 10
"""

RECENCY_DECAY_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY adjusted_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, score, adjusted_score
FROM (SELECT c.user_id, c.movie_id, CAST(c.score AS DOUBLE) AS score,
             CASE WHEN y.release_year IS NULL THEN CAST(c.score AS DOUBLE)
                  ELSE c.score * exp(-0.1 * greatest(2026 - y.release_year, 0)) END AS adjusted_score
      FROM ({CURRENT_LISTS_SQL}) c LEFT JOIN ({MOVIES_WITH_YEAR_SQL}) y ON y.movie_id = c.movie_id) t
"""

FILTER_ITEM_AGE_SQL = f"""
SELECT * FROM (
  SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS INTEGER) AS rank, c.movie_id, c.score, y.release_year
  FROM ({CURRENT_LISTS_SQL}) c JOIN ({MOVIES_WITH_YEAR_SQL}) y ON y.movie_id = c.movie_id
  WHERE 2026 - y.release_year <= 10) t WHERE rank <= 10
"""

FILTER_RESTRICTED_SQL = f"""
SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS INTEGER) AS rank, c.movie_id, c.score
FROM ({CURRENT_LISTS_SQL}) c LEFT JOIN age_limits a ON a.movie_id = c.movie_id LEFT JOIN member_profiles p ON p.user_id = c.user_id
WHERE a.min_age IS NULL OR a.min_age = 0 OR (p.age IS NOT NULL AND p.age >= a.min_age)
"""

FILTER_GENRE_SQL = f"""
SELECT * FROM (
  SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS INTEGER) AS rank, c.movie_id, c.score
  FROM ({CURRENT_LISTS_SQL}) c
  WHERE c.movie_id IN (SELECT movie_id FROM ({GENRE_TOKENS_SQL}) g WHERE genre IN ('comedy', 'drama'))) t WHERE rank <= 10
"""

PAGINATE_LISTS_SQL = f"SELECT user_id, rank, movie_id, score FROM ({CURRENT_LISTS_SQL}) c WHERE rank BETWEEN 6 AND 10"

PERSONALIZE_LISTS_SQL = f"""
WITH prefs AS (SELECT user_id, unnest(genres) AS genre FROM ({LATEST_GENRE_PICKS_SQL}) p WHERE len(genres) > 0),
scored AS (
  SELECT c.user_id, c.movie_id, CAST(c.score AS DOUBLE) AS score,
         (SELECT count(*) FROM ({GENRE_TOKENS_SQL}) g JOIN prefs q ON q.genre = g.genre
          WHERE g.movie_id = c.movie_id AND q.user_id = c.user_id) AS overlap
  FROM ({CURRENT_LISTS_SQL}) c JOIN movie_catalog m ON m.movie_id = c.movie_id
  WHERE c.user_id IN (SELECT user_id FROM prefs))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY adjusted_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, score, adjusted_score
FROM (SELECT *, score * (1 + 0.1 * overlap) AS adjusted_score FROM scored) t
"""

USER_LIST_LOOKUP_SQL = f"""
SELECT r.user_id,
       coalesce((SELECT list({{'movie_id': c.movie_id, 'score': c.score}} ORDER BY c.rank) FROM ({CURRENT_LISTS_SQL}) c
                 WHERE c.user_id = r.user_id AND c.rank <= 10), []) AS recommendations
FROM (SELECT DISTINCT user_id FROM api_requests WHERE endpoint = '/recommendations' AND user_id IS NOT NULL) r
"""

LIST_VERSION_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT ON (user_id, model_version) * FROM served_lists
              WHERE model_version IN ('mf-2026-10-25', 'mf-2026-11-15')),
ranked AS (
  SELECT user_id, model_version, movie_id,
         row_number() OVER (PARTITION BY user_id, model_version ORDER BY score DESC NULLS LAST, movie_id) AS rank
  FROM (SELECT user_id, model_version, e.movie_id AS movie_id, max(e.score) AS score
        FROM (SELECT user_id, model_version, unnest(recommendations) AS e FROM rows) x
        WHERE e.movie_id IS NOT NULL GROUP BY ALL) d),
n AS (SELECT user_id, movie_id FROM ranked WHERE rank <= 10 AND model_version = 'mf-2026-11-15'),
o AS (SELECT user_id, movie_id FROM ranked WHERE rank <= 10 AND model_version = 'mf-2026-10-25'),
counts AS (
  SELECT coalesce(n.user_id, o.user_id) AS user_id,
         count(*) FILTER (WHERE o.movie_id IS NOT NULL AND n.movie_id IS NOT NULL) AS kept,
         count(*) FILTER (WHERE o.movie_id IS NULL) AS added,
         count(*) FILTER (WHERE n.movie_id IS NULL) AS dropped
  FROM n FULL JOIN o ON n.user_id = o.user_id AND n.movie_id = o.movie_id GROUP BY 1),
both_users AS (SELECT user_id FROM rows GROUP BY user_id HAVING count(DISTINCT model_version) = 2)
SELECT b.user_id, CAST(coalesce(kept, 0) AS INTEGER) AS kept, CAST(coalesce(added, 0) AS INTEGER) AS added,
       CAST(coalesce(dropped, 0) AS INTEGER) AS dropped,
       kept / nullif(CAST(kept + added + dropped AS DOUBLE), 0) AS jaccard
FROM both_users b LEFT JOIN counts c ON c.user_id = b.user_id
"""

BUSINESS_METRICS_SQL = f"""
SELECT release_year, count(*) AS entries, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER () AS share, 2026 - release_year < 5 AS is_recent
FROM ({CURRENT_LISTS_SQL}) c JOIN ({MOVIES_WITH_YEAR_SQL}) y ON y.movie_id = c.movie_id
WHERE c.rank <= 10 AND y.release_year IS NOT NULL
GROUP BY release_year
"""

RECOMMENDATION_PAGE_SQL = f"""
SELECT * FROM (
  SELECT c.user_id, CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rank) AS INTEGER) AS rank, c.movie_id, m.title, c.score
  FROM ({CURRENT_LISTS_SQL}) c
  JOIN movie_catalog m ON m.movie_id = c.movie_id
  LEFT JOIN age_limits a ON a.movie_id = c.movie_id
  LEFT JOIN member_profiles p ON p.user_id = c.user_id
  WHERE c.user_id IN (SELECT user_id FROM api_requests WHERE endpoint = '/recommendations')
    AND NOT EXISTS (SELECT 1 FROM ({CLEAN_RATINGS_SQL}) r WHERE r.user_id = c.user_id AND r.movie_id = c.movie_id)
    AND (a.min_age IS NULL OR a.min_age = 0 OR (p.age IS NOT NULL AND p.age >= a.min_age))) t
WHERE rank <= 10
"""

WRITE_SERVING_TABLE_SQL = f"""
SELECT c.user_id, c.rank, c.movie_id, m.title, c.score
FROM ({CURRENT_LISTS_SQL}) c JOIN movie_catalog m ON m.movie_id = c.movie_id
"""

SERVING_LOOKUP_BY_USER_SQL = f"SELECT * FROM ({WRITE_SERVING_TABLE_SQL}) s WHERE user_id = 1"


def list_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stale each member's current list is: clean ratings made after it was written.

    One row per member with a current list: when it was written, the member's
    latest rating time, how many clean ratings came after the list, and
    whether any did (the list no longer reflects the member's taste).
    """
    src = Inputs(spark, data_dir)
    newest = lists.current_list_rows(src.served).select("user_id", "generated_at")
    rated = src.clean().select("user_id", F.timestamp_seconds("rated_epoch").alias("rated_at"))
    per_member = (
        newest.join(rated, "user_id", "left")
        .groupBy("user_id", "generated_at")
        .agg(
            F.max("rated_at").alias("last_rated_at"),
            F.count_if(F.col("rated_at") > F.col("generated_at")).alias("ratings_since_list"),
        )
    )
    return per_member.withColumn("is_stale", F.col("ratings_since_list") > 0)


LIST_FRESHNESS_SQL = f"""
SELECT n.user_id, n.generated_at, max(to_timestamp(c.rated_epoch)) AS last_rated_at,
       count(*) FILTER (WHERE to_timestamp(c.rated_epoch) > n.generated_at) AS ratings_since_list,
       count(*) FILTER (WHERE to_timestamp(c.rated_epoch) > n.generated_at) > 0 AS is_stale
FROM (SELECT user_id, generated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY generated_at DESC, model_version DESC) AS rn
        FROM served_lists) s WHERE rn = 1) n
LEFT JOIN ({CLEAN_RATINGS_SQL}) c ON c.user_id = n.user_id
GROUP BY n.user_id, n.generated_at
"""


def watched_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, what members watched of their served top ten while the list was shown."""
    src = Inputs(spark, data_dir)
    return lists.watched_from_lists(src.served, src.table("viewing_history"), 10)


WATCHED_FROM_LISTS_SQL = """
WITH shown AS (
  SELECT user_id, model_version, generated_at,
         lead(generated_at) OVER (PARTITION BY user_id ORDER BY generated_at, model_version) AS until
  FROM served_lists),
entries AS (
  SELECT user_id, model_version, e.movie_id AS movie_id, max(e.score) AS score
  FROM (SELECT user_id, model_version, unnest(recommendations) AS e FROM served_lists) x
  WHERE e.movie_id IS NOT NULL GROUP BY ALL),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, model_version ORDER BY score DESC NULLS LAST, movie_id) AS rank FROM entries) r
  WHERE rank <= 10),
live AS (
  SELECT s.user_id, s.model_version, t.movie_id AS listed_id, coalesce(v.watched_s, 0) AS seconds
  FROM shown s JOIN (SELECT DISTINCT * FROM viewing_history) v
    ON v.user_id = s.user_id AND v.watched_at >= s.generated_at AND (s.until IS NULL OR v.watched_at < s.until)
  LEFT JOIN top t ON t.user_id = s.user_id AND t.model_version = s.model_version AND t.movie_id = v.movie_id),
per_list AS (
  SELECT l.user_id, l.model_version, count(DISTINCT listed_id) AS watched, coalesce(sum(seconds), 0) AS all_s,
         coalesce(sum(seconds) FILTER (WHERE listed_id IS NOT NULL), 0) AS listed_s
  FROM (SELECT DISTINCT user_id, model_version FROM top) l LEFT JOIN live ON live.user_id = l.user_id AND live.model_version = l.model_version
  GROUP BY l.user_id, l.model_version)
SELECT model_version, count(*) AS lists, avg(watched) / 10 AS precision_at_k, avg(CAST(watched > 0 AS INTEGER)) AS hit_share,
       sum(listed_s) / nullif(sum(all_s), 0) AS watch_time_share
FROM per_list GROUP BY model_version
"""
