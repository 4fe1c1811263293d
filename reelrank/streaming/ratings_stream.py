"""The clean ratings table kept current from raw rating lines read as a stream.

Each micro-batch is validated like batch cleaning. Rejected lines go to a
quarantine table partitioned by batch id; valid lines are reduced to one per
(user_id, movie_id) and stored as a run of their own, so a batch writes as
much as it brings. Readers merge the runs. A new run takes in the runs before
it that are no larger, so runs stay few and a rating is rewritten only a few
times, however large the table grows.

A run counts once the log names it; until then readers see the runs before it,
so a crash at any point loses nothing. Replaced runs stay for storage
housekeeping to expire. The merge keeps the latest rated_epoch (then the higher
rating), a reduction that gives the same table whatever the batch boundaries.
Progress lives in the query's checkpoint.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelrank.config import source_tag
from reelrank.operators.ratings import CLEAN_COLUMNS, latest_per_pair, quarantine, valid_ratings
from reelrank.sources.lake import Lake
from reelrank.sources.tables import read_stream

CLEAN_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT"
LOG_SCHEMA = "first BIGINT, last BIGINT, n BIGINT, folder STRING"
# Bumped whenever the table layout or stream state changes, so old checkpoints are never resumed
# by incompatible code.
STATE_VERSION = 3


class Run(NamedTuple):
    """The reduced ratings of the batches ``first`` to ``last``."""

    first: int
    last: int
    n: int
    folder: str


def current_runs(spark: SparkSession, table_path: str) -> list[Run]:
    """The runs that make up the table, oldest first: those in the log that no longer run contains."""
    if not Lake(spark, table_path).exists("log"):
        return []
    runs = [Run(*r) for r in spark.read.schema(LOG_SCHEMA).parquet(f"{table_path}/log").collect()]
    out: list[Run] = []
    for run in sorted(runs, key=lambda r: (r.first, -r.last)):
        if not out or run.last > out[-1].last:
            out.append(run)
    return out


def _stored(spark: SparkSession, table_path: str, runs: list[Run]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(*(f"{table_path}/runs/{r.folder}" for r in runs))


def read_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean ratings as of the last committed batch."""
    runs = current_runs(spark, table_path)
    stored = _stored(spark, table_path, runs)
    return stored if len(runs) < 2 else latest_per_pair(stored).select(*CLEAN_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Add one batch of raw lines to the ratings table and quarantine its rejects; a batch that is in already changes nothing."""
    runs = current_runs(spark, table_path)
    if any(r.first <= batch_id <= r.last for r in runs):
        return
    batch = batch.persist()
    try:
        quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        incoming = latest_per_pair(valid_ratings(batch)).select(*CLEAN_COLUMNS).persist()
        n, taken = incoming.count(), []
        while runs and runs[-1].n <= n:
            taken.append(runs.pop())
            n += taken[-1].n
        rows = incoming if not taken else latest_per_pair(_stored(spark, table_path, taken).unionByName(incoming)).select(*CLEAN_COLUMNS)
        folder = f"{batch_id}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{table_path}/runs/{folder}")
        run = Run(min([batch_id, *(r.first for r in taken)]), max([batch_id, *(r.last for r in taken)]), n, folder)
        spark.createDataFrame([run], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/log")
        incoming.unpersist()
    finally:
        batch.unpersist()


def ratings_upsert_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the raw rating lines into the clean ratings table and return the table."""
    tag = source_tag(data_dir)
    base = Lake(spark).path(f"streams/v{STATE_VERSION}/ratings/{tag}")
    query = (
        read_stream(spark, data_dir, "user_ratings", max_files)
        .writeStream.foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, f"{base}/table", f"{base}/quarantine"))
        .option("checkpointLocation", f"{base}/_state")
        .queryName(f"ratings_upsert_{tag}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_ratings(spark, f"{base}/table")
