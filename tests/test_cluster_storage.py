"""On a cluster, jobs keep their tables below the warehouse folder, which all machines mount."""

from __future__ import annotations

import tempfile

from reelrank.config import LAKE_ROOT_KEY
from reelrank.plans import ingest


def test_a_mounted_warehouse_folder_serves_a_cluster(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, 10, "4", 900), (1, 10, "3", 800), (2, 10, "9", 900)]
    spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating STRING, rated_epoch BIGINT").write.parquet(f"{folder}/user_ratings.parquet")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    root = spark.conf.get(LAKE_ROOT_KEY)
    spark.conf.unset(LAKE_ROOT_KEY)
    try:
        clean = ingest.clean_ratings(spark, folder)
        assert [tuple(r) for r in clean.select("user_id", "movie_id", "rating").collect()] == [(1, 10, 4.0)]
        assert all(f.startswith("file:") and "/warehouse/reelrank/" in f for f in clean.inputFiles())
    finally:
        spark.conf.set(LAKE_ROOT_KEY, root)
