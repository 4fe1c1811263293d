"""Releases become current as a whole, and lookups open only the files that can hold the member."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.plans import fresh_lists, serving
from reelrank.plans.common import PROMOTED_MODEL_KEY, Inputs, lake, output
from reelrank.sources import releases
from reelrank.sources.releases import Release


def test_readers_keep_the_last_committed_release(spark):
    store = lake(spark)
    assert releases.current(store, "test_release") is None
    for label in ("first", "second"):
        release = Release(store, "test_release")
        release.write(spark.range(len(label)), "numbers")
        release.commit(label)
    stopped = Release(store, "test_release")
    stopped.write(spark.range(99), "numbers")
    now = releases.current(store, "test_release")
    assert (now.number, now.label) == (2, "second")
    assert store.read(releases.table_name("test_release", now, "numbers")).count() == 6


def test_a_lookup_opens_only_the_files_that_can_hold_the_member(spark):
    rows = spark.range(1000).select(
        (F.col("id") * 2).alias("user_id"), F.lit(1).alias("rank"), F.lit(7).alias("movie_id"), F.lit("t").alias("title"), F.lit(0.5).alias("score")
    )
    written = lake(spark).write(rows, "test lookup+100%", cluster_by=["user_id"], cluster_partitions=8)
    ranges = serving.file_ranges(written).persist()
    assert ranges.count() == 8
    found = serving.lookup_serving_rows(written, ranges, 500)
    assert len(found.inputFiles()) == 1 and [r.user_id for r in found.collect()] == [500]
    assert serving.lookup_serving_rows(written, ranges, 5000).count() == 0


def test_a_lookup_reads_no_input_table_and_follows_changed_inputs(spark, tmp_path):
    served = "user_id BIGINT, model_version STRING, generated_at TIMESTAMP, recommendations ARRAY<STRUCT<movie_id: BIGINT, score: FLOAT>>"
    spark.createDataFrame([(10, "Title", "Drama")], "movie_id BIGINT, title STRING, genres STRING").write.parquet(f"{tmp_path}/movie_catalog.parquet")

    def serve(score: float) -> None:
        lists = spark.createDataFrame([(1, "v", None, [(10, score)])], served)
        lists.withColumn("generated_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{tmp_path}/served_lists.parquet")

    for score in (0.5, 0.25):
        serve(score)
        found = serving.serving_lookup_by_user(spark, str(tmp_path))
        assert [r.score for r in found.collect()] == [score]
        assert not any(str(tmp_path) in f for f in found.inputFiles())


def test_model_and_lists_are_released_together(spark, sf0001):
    rows = fresh_lists.release_model_and_lists(spark, sf0001)
    name, store = output("promoted_model", sf0001), lake(spark)
    release = releases.current(store, name)
    assert {r.model for r in rows.select("model").distinct().collect()} == {release.label}
    nested = store.read(releases.table_name(name, release, "member_lists"))
    assert nested.count() == rows.select("user_id").distinct().count()
    spark.conf.set(PROMOTED_MODEL_KEY, "true")
    try:
        members, movies = Inputs(spark, sf0001).vectors()
        assert all(release.id in f for t in (members, movies) for f in t.inputFiles())
        # With the promoted model, the refreshed lists are the released ones.
        again = sorted(map(tuple, fresh_lists.refresh_member_lists(spark, sf0001).collect()))
    finally:
        spark.conf.unset(PROMOTED_MODEL_KEY)
    assert again == sorted(map(tuple, rows.drop("model").collect()))
    if release.label == "stored":
        assert sorted(map(tuple, fresh_lists.refresh_member_lists(spark, sf0001).collect())) == again
