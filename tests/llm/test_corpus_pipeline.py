"""Stages of the corpus pipeline on rows whose ids are missing or repeated, and on columns of any name."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm.common import stored


def prose(seed: int, n: int = 60) -> str:
    """Made-up text."""
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def table(spark, rows):
    return stored(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (2, d), (None, e)]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert rows_of(kept) == sorted([(1, a), (2, b), (None, c), (2, d), (None, e)], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, table(spark, rows).limit(0), "").count() == 0


def test_rows_with_benchmark_passages_go_whatever_their_id(spark, tmp_path):
    item = prose(9, 12)
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, leak = [prose(i) for i in range(3)], f"{prose(5)} {item}"
    rows = [(1, clean[0]), (1, leak), (None, leak), (None, clean[1]), (1, clean[2])]
    kept = corpus_pipeline.drop_benchmark_passages(spark, table(spark, rows), str(tmp_path))
    assert rows_of(kept) == sorted([(1, clean[0]), (None, clean[1]), (1, clean[2])], key=str)


def test_all_stages_take_columns_of_any_name(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    names = ["row", "doc", "file", "number", "spans", "text_hash", "component_id", "_row", "_file", "_spans", "_id", "_hash", "a.b"]
    item, toxic = prose(999, 12), "grimble snorfle"  # made-up insults
    clean = [prose(i) for i in range(20)]
    key = "AKIA" + "Q7" * 10  # a made-up credential
    rows = [(i, t) for i, t in enumerate(clean)] + [(100 + i, f"{prose(50 + i)} {toxic}") for i in range(20)]
    rows += [(200, clean[3]), (201, f"{prose(90)} {item}"), (202, f"{prose(91)} {key} end"), (203, None), (None, ""), (None, f"{prose(92)} {key}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text").cast("bigint"))
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 100)) for i, _ in rows if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    at = stored(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    columns = at.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stored(stage(spark, at, str(tmp_path)))
        assert at.columns == columns, name
        assert at.where(F.col("_row") != F.concat(F.lit("_row"), F.coalesce("doc_id", F.lit(-1)))).isEmpty()
    left = at.collect()
    # Toxic documents, the copy of document 3 and the benchmark passage are gone; of the two texts without words one stays.
    texts = {i: t for i, t in enumerate(clean)} | {202: f"{prose(91)} [secret] end", 203: None}
    assert {r["doc_id"]: r["text"] for r in left if r["doc_id"] is not None} == texts
    assert [r["text"] for r in left if r["doc_id"] is None] == [f"{prose(92)} [secret]"]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in left)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in packed if r["piece"] == 0) == sorted(str(r["doc_id"]) for r in left)
    for sequence in {r["sequence_id"] for r in packed}:
        end = 0
        for r in sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048
