"""Jobs that land, validate, clean, split and reshape the raw rating data."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.catalog import normalized_genre_list
from reelrank.operators import catalog, ratings
from reelrank.config import source_tag
from reelrank.plans.common import CLEAN_RATINGS_SQL, MOVIES_WITH_YEAR_SQL, Inputs, lake, log, output
from reelrank.sources import text
from reelrank.sources.tables import SCHEMAS, table_path

RAW_TABLES = ["user_ratings", "movie_catalog", "member_profiles"]
CATALOG_DATABASE = "reelrank"
# The raw '::'-delimited files and their columns.
RAW_FILES = {
    "ratings.dat": SCHEMAS["user_ratings"],
    "movies.dat": SCHEMAS["movie_catalog"],
    "users.dat": "user_id BIGINT, gender STRING, age INT, occupation INT, zipcode STRING",
}


def land_raw_tables(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Land the raw tables as typed lake tables and report how many rows each holds.

    Fails before writing anything when a required input is missing. Landing
    neither cleans nor deduplicates; each landed table replaces its earlier
    copy and is declared in the ``reelrank`` catalog database.
    """
    missing = [t for t in tables if not _readable(spark, table_path(data_dir, t))]
    if missing:
        raise FileNotFoundError(f"required input tables missing from {data_dir}: {', '.join(missing)}")
    store = lake(spark)
    counts = None
    for name in tables:
        landed = store.write(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)), output(f"landed/{name}", data_dir))
        store.register_as(output(f"landed/{name}", data_dir), name, CATALOG_DATABASE)
        count = landed.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
        for row in landed.limit(5).collect():
            log.info("preview %s: %s", name, row.asDict())
    result = store.write(counts, output("landed/_row_counts", data_dir))
    for row in result.collect():
        log.info("landed %s: %d rows", row.table_name, row.row_count)
    return result


def _readable(spark: SparkSession, path: str, form: str = "parquet") -> bool:
    try:
        spark.read.format(form).load(path).schema
        return True
    except AnalysisException:
        return False


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, write the result as the folder's clean ratings table (replacing it) and log its size."""
    clean = lake(spark).write(ratings.clean_ratings(Inputs(spark, data_dir).raw_ratings), output("clean_ratings", data_dir))
    summary = clean.agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("members"), F.count_distinct("movie_id").alias("movies")
    ).first()
    log.info("clean ratings: %d ratings, %d members, %d movies", summary.ratings, summary.members, summary.movies)
    return clean


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw line with its reason to the quarantine table."""
    return lake(spark).write(ratings.quarantine(Inputs(spark, data_dir).raw_ratings), output("quarantine/ratings", data_dir))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the eight format and quality checks over the raw ratings."""
    src = Inputs(spark, data_dir)
    return ratings.quality_report(src.raw_ratings, src.movies, src.members)


def movies_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with release years (replacing it) and return it."""
    return lake(spark).write(catalog.movies_with_year(Inputs(spark, data_dir).movies), output("movies_with_year", data_dir))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 80/20 training and test sets as separate tables; return both, labelled."""
    parts = lake(spark).write_parts(Inputs(spark, data_dir).split(), output("split", data_dir), "split", ["train", "test"])
    return parts["train"].withColumn("split", F.lit("train")).unionByName(parts["test"].withColumn("split", F.lit("test")))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of the clean ratings, fixed by the pair hash."""
    return ratings.sample_pairs(Inputs(spark, data_dir).clean(), 10)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member z-scores with anomalies beyond three deviations removed."""
    return ratings.normalize_per_user(Inputs(spark, data_dir).clean())


def export_ratings_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ratings as a managed '::'-delimited text table and verify the round trip.

    The lines are written once, as the folder of the catalog table
    ``reelrank.clean_ratings_text`` declared with a typed delimited schema;
    reading that table back must give exactly the clean rows. The written
    lines are returned.
    """
    clean = Inputs(spark, data_dir).clean()
    table, path = text.write_delimited_table(spark, text.rating_lines(clean), "clean_ratings_text", CATALOG_DATABASE)
    text.assert_same_rows(clean, spark.table(table))
    log.info("text round trip of %s verified", table)
    return spark.read.text(path).select(F.col("value").alias("line"))


def wide_ratings_from_files(spark: SparkSession, data_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Build the wide ratings table from the raw '::'-delimited files of a folder.

    Every clean rating comes with its movie's title and genres and its
    member's profile, NULL where either is missing. Fails before writing
    anything when a file is missing; malformed lines go to a quarantine table
    with the name of their file.
    """
    paths = {name: f"{data_dir.rstrip('/')}/{name}" for name in RAW_FILES}
    missing = [name for name, path in paths.items() if not _readable(spark, path, "text")]
    if missing:
        raise FileNotFoundError(f"required files missing from {data_dir}: {', '.join(missing)}")
    # Both tables come from one reading of the files, kept on disk to leave the memory to the joins.
    read = {
        name: text.read_delimited(spark, paths[name], schema, encoding=encoding).persist(StorageLevel.DISK_ONLY)
        for name, schema in RAW_FILES.items()
    }
    try:
        aside = [lines.where(F.col("line").isNotNull()).select(F.lit(name).alias("file"), "line") for name, lines in read.items()]
        lake(spark).write(reduce(DataFrame.unionByName, aside), output("quarantine/raw_lines", data_dir))
        lines, movies, members = (rows.where(F.col("line").isNull()).drop("line") for rows in read.values())
        wide = ratings.clean_ratings(lines).join(movies, "movie_id", "left").join(members, "user_id", "left")
        columns = [*ratings.CLEAN_COLUMNS, "title", "genres", "gender", "age", "occupation", "zipcode"]
        return lake(spark).write(wide.select(*columns), output("wide_ratings", data_dir))
    finally:
        for rows in read.values():
            rows.unpersist()


def latest_genre_picks(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the declared genre picks into the preferences table keyed by user_id.

    The stored table and the incoming picks are reduced together, so a newer
    pick replaces an older one and rerunning on the same input changes
    nothing. By default the table is kept per input folder.
    """
    picks = Inputs(spark, data_dir).table("genre_picks")
    store = lake(spark)
    table = table or f"preferences/{source_tag(data_dir)}"
    incoming = picks.select("user_id", "picked_at", normalized_genre_list(F.col("genres")).alias("genres"))
    if store.exists(table):
        return store.replace_from_self(ratings.latest_picks(store.read(table).unionByName(incoming)), table)
    return store.write(ratings.latest_picks(incoming), table)


# Expected-result SQL (DuckDB) stating each job's result over the input tables.
LANDED_ROW_COUNTS_SQL = """
SELECT 'user_ratings' AS table_name, count(*) AS row_count FROM user_ratings
UNION ALL SELECT 'movie_catalog', count(*) FROM movie_catalog
UNION ALL SELECT 'member_profiles', count(*) FROM member_profiles
"""

QUARANTINE_SQL = r"""
SELECT user_id, movie_id, rating, rated_epoch, reason FROM (
  SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key'
                 WHEN NOT coalesce(regexp_full_match(txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) THEN 'not_a_number'
                 WHEN TRY_CAST(txt AS DOUBLE) < 1 OR TRY_CAST(txt AS DOUBLE) > 5 THEN 'out_of_range' END AS reason
  FROM (SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM user_ratings) r
) t WHERE reason IS NOT NULL
"""

RATING_QUALITY_REPORT_SQL = r"""
WITH r AS (SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM user_ratings),
v AS (SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(txt AS DOUBLE) END AS value FROM r)
SELECT 'null_key' AS "check", count(*) FILTER (WHERE user_id IS NULL OR movie_id IS NULL) AS violations FROM v
UNION ALL SELECT 'not_a_number', count(*) FILTER (WHERE value IS NULL) FROM v
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE value < 1 OR value > 5) FROM v
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM user_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_ratings))
UNION ALL SELECT 'unknown_movie', count(*) FROM user_ratings u WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog)
UNION ALL SELECT 'unknown_user', count(*) FROM user_ratings u WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM member_profiles)
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE rated_epoch IS NULL) FROM user_ratings
UNION ALL SELECT 'millisecond_time', count(*) FILTER (WHERE rated_epoch > 100000000000) FROM user_ratings
"""

MOVIES_WITH_YEAR_TABLE_SQL = MOVIES_WITH_YEAR_SQL

SAMPLE_RATINGS_SQL = f"""
SELECT * FROM ({CLEAN_RATINGS_SQL}) c
WHERE CAST(concat('0x', substr(md5(concat_ws(':', '41', user_id, movie_id)), 1, 8)) AS BIGINT) % 100 < 10
"""

NORMALIZE_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT c.user_id, movie_id, rating, user_mean, user_std,
         CASE WHEN user_std > 0 THEN (rating - user_mean) / user_std END AS z
  FROM ({CLEAN_RATINGS_SQL}) c
  JOIN (SELECT user_id, avg(rating) AS user_mean, stddev_samp(rating) AS user_std FROM ({CLEAN_RATINGS_SQL}) c2 GROUP BY user_id) s
    ON s.user_id = c.user_id
) t WHERE z IS NULL OR abs(z) <= 3
"""

EXPORT_RATINGS_TEXT_SQL = f"""
SELECT concat_ws('::', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR),
                 CASE WHEN rating = floor(rating) THEN CAST(CAST(rating AS BIGINT) AS VARCHAR) ELSE CAST(rating AS VARCHAR) END,
                 coalesce(CAST(rated_epoch AS VARCHAR), '')) AS line
FROM ({CLEAN_RATINGS_SQL}) c
"""
