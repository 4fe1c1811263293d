"""Typed scans of the input tables.

Each table is read with its declared schema, so a file with drifting types
fails at the scan instead of deep inside a job, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of every input table, by table name.
SCHEMAS: dict[str, str] = {
    "user_ratings": "user_id BIGINT, movie_id BIGINT, rating STRING, rated_epoch BIGINT",
    "movie_catalog": "movie_id BIGINT, title STRING, genres STRING",
    "member_profiles": (
        "user_id BIGINT, gender STRING, age INT, occupation INT, zipcode STRING, joined_at TIMESTAMP"
    ),
    "genre_picks": "user_id BIGINT, picked_at TIMESTAMP, genres ARRAY<STRING>",
    "member_vectors": "user_id BIGINT, model_version STRING, features ARRAY<FLOAT>",
    "movie_vectors": "movie_id BIGINT, model_version STRING, features ARRAY<FLOAT>",
    "served_lists": (
        "user_id BIGINT, model_version STRING, generated_at TIMESTAMP, "
        "recommendations ARRAY<STRUCT<movie_id: BIGINT, score: FLOAT>>"
    ),
    "age_limits": "movie_id BIGINT, min_age INT, source STRING",
    "api_requests": (
        "request_id BIGINT, ts TIMESTAMP, instance STRING, endpoint STRING, user_id BIGINT, "
        "status INT, latency_s DOUBLE, n_items INT"
    ),
    "viewing_history": "user_id BIGINT, movie_id BIGINT, watched_at TIMESTAMP, watched_s INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream, in file order, with its declared schema.

    The stream watches ``data_dir`` and picks up the table's file, or the part
    files of a table stored as a folder of that name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of part files rather than a single file."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception:
        return False
    return any(f.rstrip("/") != path.rstrip("/") and not f.endswith(f"/{path.rsplit('/', 1)[-1]}") for f in files)
