"""Reproducible shuffled shards: a Feistel permutation of the global row numbers.

The rows are numbered in a fixed order. A Feistel network permutes the
numbers 0 to n - 1: it works on the next power of four and results of n or
more go through it again until they fall below n. The permuted number alone
gives a row's shard and its slot there, so any row's place can be computed
without the others. Shard sizes differ by at most one row.

Null texts count as empty. Rows that repeat in all columns are interchangeable;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus
from reelrank.operators.stats import global_rank

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Each number's place in a pseudo-random permutation of 0 to n - 1 fixed by ``seed``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, order: list[str], shards: int = 8, seed: int = 11) -> DataFrame:
    """``rows`` with shard and slot (gapless from 0 in each shard); ``order`` fixes the row numbers."""
    numbered = global_rank(rows, order, "row_number")
    n = rows.count()

    names = [c for c in numbered.columns if c != "row_number"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permuted(batch.column(len(names)).to_numpy() - 1, n, seed)
            placed = pa.array(at % shards, pa.int32()), pa.array(at // shards)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], names=[*names, "shard", "slot"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "row_number")
    return numbered.select(*names, "row_number").mapInArrow(place, f"{fields}, shard int, slot bigint")


def shuffled_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` dealt into eight shuffled shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
