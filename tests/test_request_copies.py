"""Copies of requests are looked for in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators import telemetry


def test_copies_of_requests_are_looked_for_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(telemetry, "REQUESTS_PER_TASK", 100)
    log = spark.range(1000).union(spark.range(500)).select(F.col("id").alias("request_id"), F.lit(200).alias("status"))
    per_task = telemetry.distinct_requests(log).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 1000
    assert max(r["count"] for r in per_task) < 200
