"""Side effects jobs promise: landing checks inputs first and replaces on rerun; merges are idempotent."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from reelrank.plans import common, ingest, profile, serving
from reelrank.sources.lake import Lake
from tests.compare import spark_rows


def test_landing_fails_before_writing_when_an_input_is_missing(spark, sf0001):
    partial = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("user_ratings", "movie_catalog"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{partial}/{name}.parquet")
    previous = spark.conf.get("spark.reelrank.lake.root")
    lake_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.reelrank.lake.root", lake_root)
    try:
        with pytest.raises(FileNotFoundError, match="member_profiles"):
            ingest.land_raw_tables(spark, partial)
        assert os.listdir(lake_root) == []
        first = {r.table_name: r.row_count for r in ingest.land_raw_tables(spark, sf0001).collect()}
        again = {r.table_name: r.row_count for r in ingest.land_raw_tables(spark, sf0001).collect()}
        assert first == again
        assert first["user_ratings"] == spark.read.parquet(f"{sf0001}/user_ratings.parquet").count()
        assert spark.table("reelrank.user_ratings").count() == first["user_ratings"]
    finally:
        spark.conf.set("spark.reelrank.lake.root", previous)


def test_genre_pick_merge_is_idempotent(spark, sf0001):
    once = spark_rows(ingest.latest_genre_picks(spark, sf0001))
    twice = spark_rows(ingest.latest_genre_picks(spark, sf0001))
    assert once == twice and len(once) > 0


def test_jobs_can_reuse_the_written_clean_table(spark, sf0001, odd):
    computed = spark_rows(profile.most_active_users(spark, sf0001))
    written = spark_rows(ingest.clean_ratings(spark, sf0001))
    spark.conf.set(common.REUSE_CLEAN_KEY, "true")
    try:
        assert spark_rows(profile.most_active_users(spark, sf0001)) == computed
        assert not any("user_ratings" in f for f in common.Inputs(spark, sf0001).clean().inputFiles())
        # Another folder has no table yet and is cleaned from its own lines.
        assert any("user_ratings" in f for f in common.Inputs(spark, odd).clean().inputFiles())
        # A rerun of the cleaning job reads the raw lines, not the table it replaces.
        assert spark_rows(ingest.clean_ratings(spark, sf0001)) == written
    finally:
        spark.conf.unset(common.REUSE_CLEAN_KEY)


def test_a_table_is_not_replaced_by_a_result_that_reads_it(spark):
    store = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table = store.write(spark.range(5).toDF("n"), "numbers")
    with pytest.raises(ValueError, match="reads it"):
        store.write(table.where("n > 2"), "numbers")
    assert store.read("numbers").count() == 5


def test_catalog_table_follows_a_moved_folder(spark):
    for rows in (3, 4):
        store = Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        store.write(spark.range(rows).toDF("n"), "numbers")
        assert spark.table(store.register_as("numbers", "moved_numbers", "reelrank")).count() == rows


def test_text_table_is_managed_and_replaced(spark, sf0001):
    for _ in range(2):
        lines = ingest.export_ratings_text(spark, sf0001).count()
        details = dict(r[:2] for r in spark.sql("DESCRIBE FORMATTED reelrank.clean_ratings_text").collect())
        assert details["Type"] == "MANAGED" and spark.table("reelrank.clean_ratings_text").count() == lines


def test_serving_lookup_sees_new_lists(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    movies, served = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("movie_catalog", "served_lists"))
    movies.write.parquet(f"{folder}/movie_catalog.parquet")
    member = served.where("size(recommendations) > 3").first()["user_id"]
    served.where(served.user_id != member).write.parquet(f"{folder}/served_lists.parquet")
    assert serving.serving_lookup_by_user(spark, folder, member).count() == 0
    served.where(served.user_id == member).write.mode("append").parquet(f"{folder}/served_lists.parquet")
    assert serving.serving_lookup_by_user(spark, folder, member).count() > 0
