"""What every job needs: its input tables, the derived inputs they share, and a logger."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import source_tag
from reelrank.operators.lists import current_lists
from reelrank.operators.ratings import CLEAN_COLUMNS, clean_ratings, with_split
from reelrank.sources import releases
from reelrank.sources.lake import Lake
from reelrank.sources.tables import read_table

log = logging.getLogger("reelrank")

# Session setting: when "true", jobs read the clean ratings table that the clean_ratings job wrote for
# the same input folder instead of cleaning the raw lines again.
REUSE_CLEAN_KEY = "spark.reelrank.clean_ratings.reuse"
# Session setting: when "true", jobs that make or judge lists use the model promoted last for the same
# input folder instead of the stored one.
PROMOTED_MODEL_KEY = "spark.reelrank.model.promoted"


def output(name: str, data_dir: str) -> str:
    """Lake name of a job's output; every input folder has its own, so runs over two folders never mix."""
    return f"{name}/{source_tag(data_dir)}"


def content_version(table: DataFrame) -> str:
    """A short tag of a table's rows, whatever their order: their number and the sum of their hashes."""
    row_hash = F.xxhash64(*table.columns).cast("decimal(38,0)")
    n, total = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_hash), F.lit(0))).first()
    return f"{n}-{int(total) % 2**64:016x}"


def files_version(*tables: DataFrame) -> str:
    """A short tag of the tables' files by name, size and time of change; their columns are not read."""
    tag = hashlib.sha1()
    for table in tables:
        about = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = table.select(about.alias("file")).groupBy("file").agg(F.count(F.lit(1)))
        tag.update(repr(sorted(str(r.file) for r in files.collect())).encode("utf-8"))
    return tag.hexdigest()[:16]


class Inputs:
    """Input tables of one data folder and the lazily derived views jobs start from."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def raw_ratings(self) -> DataFrame:
        return self.table("user_ratings")

    @property
    def movies(self) -> DataFrame:
        return self.table("movie_catalog")

    @property
    def members(self) -> DataFrame:
        return self.table("member_profiles")

    @property
    def served(self) -> DataFrame:
        return self.table("served_lists")

    @property
    def requests(self) -> DataFrame:
        return self.table("api_requests")

    def vectors(self) -> tuple[DataFrame, DataFrame]:
        """Member and movie vectors of the model that lists are made from.

        That is the stored model, unless ``spark.reelrank.model.promoted`` is set
        and a model has been promoted for this folder.
        """
        if self.spark.conf.get(PROMOTED_MODEL_KEY, "false").lower() == "true":
            store, name = lake(self.spark), output("promoted_model", self.data_dir)
            if release := releases.current(store, name):
                return tuple(store.read(releases.table_name(name, release, t)) for t in ("member_vectors", "movie_vectors"))
        return self.table("member_vectors"), self.table("movie_vectors")

    def clean(self) -> DataFrame:
        """Clean ratings: one validated, latest rating per member and movie.

        Computed from the raw lines, unless ``spark.reelrank.clean_ratings.reuse``
        is set and the clean_ratings job has written this folder's table; a
        scheduled pipeline cleans once and every later job reads that table.
        """
        name = output("clean_ratings", self.data_dir)
        if self.spark.conf.get(REUSE_CLEAN_KEY, "false").lower() == "true" and lake(self.spark).exists(name):
            return lake(self.spark).read(name).select(*CLEAN_COLUMNS)
        return clean_ratings(self.raw_ratings)

    def split(self, train_below: int = 80, validation_below: int | None = None) -> DataFrame:
        return with_split(self.clean(), train_below, validation_below)

    def part(self, name: str, train_below: int = 80, validation_below: int | None = None) -> DataFrame:
        """One side of the split: 'train', 'validation' or 'test'."""
        return self.split(train_below, validation_below).where(F.col("split") == name).drop("split")

    def current(self) -> DataFrame:
        """Current served-list entries: ``user_id, rank, movie_id, score``."""
        return current_lists(self.served)


def lake(spark: SparkSession) -> Lake:
    return Lake(spark)


# Expected-result SQL (DuckDB dialect) for the derived inputs the jobs share. Each query's own
# expected-result SQL, beside its job, builds on these as common table expressions; tests run it
# over the input tables registered as views and compare it with the job's result.

# One validated, latest rating per (user_id, movie_id).
CLEAN_RATINGS_SQL = r"""
SELECT user_id, movie_id, rating, rated_epoch FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_epoch IS NOT NULL DESC, rated_epoch DESC, rating DESC) AS rn
  FROM (
    SELECT user_id, movie_id, TRY_CAST(txt AS DOUBLE) AS rating,
           CASE WHEN rated_epoch > 100000000000 THEN rated_epoch // 1000 ELSE rated_epoch END AS rated_epoch
    FROM (SELECT *, regexp_replace(rating, '^\s+|\s+$', '', 'g') AS txt FROM user_ratings) r
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND regexp_full_match(txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
      AND TRY_CAST(txt AS DOUBLE) BETWEEN 1 AND 5
  ) v
) t WHERE rn = 1
"""

# Clean ratings with their 80/20 split label.
SPLIT_RATINGS_SQL = rf"""
SELECT *, CASE WHEN CAST(concat('0x', substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8)) AS BIGINT) % 100 < 80
               THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_RATINGS_SQL}) c
"""

# Each member's newest list, deduplicated by movie and re-ranked by score, then movie id.
CURRENT_LISTS_SQL = r"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
       movie_id, score
FROM (
  SELECT user_id, e.movie_id AS movie_id, max(e.score) AS score
  FROM (SELECT user_id, unnest(recommendations) AS e
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY generated_at DESC, model_version DESC) AS rn
              FROM served_lists) s WHERE rn = 1) x
  WHERE e.movie_id IS NOT NULL
  GROUP BY ALL
) b
"""

# One row per catalogue movie and normalised genre token, with the token's first position.
GENRE_TOKENS_SQL = r"""
SELECT movie_id, genre, min(pos) AS pos FROM (
  SELECT movie_id, lower(regexp_replace(part, '^\s+|\s+$', '', 'g')) AS genre, pos
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS part, generate_subscripts(string_split(genres, '|'), 1) AS pos
        FROM movie_catalog WHERE genres IS NOT NULL) p
) t WHERE genre <> '' AND genre <> '(no genres listed)'
GROUP BY movie_id, genre
"""

# Catalogue rows with the first (dddd) group of the title as release year.
MOVIES_WITH_YEAR_SQL = r"""
SELECT movie_id, title, genres, TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year
FROM movie_catalog
"""

# Each member's latest declared genres, normalised (sorted set; ties on time are united).
LATEST_GENRE_PICKS_SQL = r"""
SELECT l.user_id, l.picked_at,
       coalesce((SELECT list_sort(list(DISTINCT n.g)) FROM (
                   SELECT lower(regexp_replace(unnest(coalesce(p.genres, []::VARCHAR[])), '^\s+|\s+$', '', 'g')) AS g
                   FROM genre_picks p WHERE p.user_id = l.user_id AND p.picked_at = l.picked_at) n WHERE n.g <> ''),
                []::VARCHAR[]) AS genres
FROM (SELECT user_id, max(picked_at) AS picked_at FROM genre_picks GROUP BY user_id) l
"""

# Distinct requests of the API log.
DISTINCT_REQUESTS_SQL = "SELECT DISTINCT ON (request_id) * FROM api_requests"
