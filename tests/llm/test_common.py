"""Joins with counted keys give what a plain join gives, with and without very common keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.llm.common import join_counted


def test_common_keys_join_like_any_other(spark):
    keys = [1] * 60 + [2] * 30 + [3] * 3 + [4] + [None] * 5
    rows = spark.createDataFrame(list(enumerate(keys)), "row bigint, key bigint")
    facts = rows.where("key < 4").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    for share in (1, 4, 4096):
        got = sorted(tuple(r) for r in join_counted(rows, facts, ["key"], share).select("row", "key", "n").collect())
        assert got == [(i, k, keys.count(k)) for i, k in enumerate(keys) if k and k < 4]
    assert join_counted(rows.where("false"), facts, ["key"]).isEmpty()
