"""Near-duplicate texts: SimHash fingerprints joined through a hierarchical index in Gray order.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles. To find all pairs that differ in at most k bits, the 64 bits are cut
into k + 1 parts: one part must agree, so the distinct fingerprints are sorted
k + 1 times, each time with another part leading, by their rank in the Gray
code. Neighbours in that order share long bit patterns. Consecutive
fingerprints form blocks (upper nodes) and leaves inside them; each node keeps
the bits all its members share, and two nodes are compared further only while
the differences between their shared bits stay within k.

Null and empty texts have no words and the fingerprint zero, which links like
any other. Rows are handled one by one, so repeated rows share a group; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import connected_components, read_corpus, star_edges, stored
from reelrank.operators.stats import global_rank

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LEAF = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text: a bit is set if over half of the shingles' hashes have it set."""
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return 0
    if len(tokens) < shingle:
        tokens, shingle = [b" ".join(tokens)], 1
    last = len(tokens) - shingle + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, last, HASHES_AT_ONCE):
        end = min(last, at + HASHES_AT_ONCE)
        parts = [tokens[at + i : end + i] for i in range(shingle)]
        hashes = [xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*parts))]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def _fingerprints(shingle: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return rows


def _gray_rank(value):
    """Position of a bit pattern in the Gray code: each bit xor all bits above it."""
    for step in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, step))
    return value


def _leaves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints in rows of LEAF (the last repeated to fill), with the bits all of a row have set and unset."""
    rows = np.concatenate([prints, np.full(-len(prints) % LEAF, prints[-1])]).reshape(-1, LEAF)
    return rows, np.bitwise_and.reduce(rows, axis=1), ~np.bitwise_or.reduce(rows, axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks of unsigned fingerprints in Gray order that differ in at most ``bits`` bits, thinned to stars."""
    (a, a_set, a_unset), (b, b_set, b_unset) = _leaves(left), _leaves(right)
    apart = np.bitwise_count((a_set[:, None] & b_unset) | (a_unset[:, None] & b_set))
    pairs = np.argwhere(apart <= bits)
    found = [(left[:0], left[:0])]
    for at in range(0, len(pairs), 256):
        i, j = pairs[at : at + 256].T
        near = np.nonzero(np.bitwise_count(a[i][:, :, None] ^ b[j][:, None, :]) <= bits)
        x, y = a[i[near[0]], near[1]], b[j[near[0]], near[2]]
        found.append(star_edges(x[x != y], y[x != y]))
    return star_edges(*map(np.concatenate, zip(*found)))


def _block_links(bits: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank")
        prints, block = group["print"].to_numpy().view(np.uint64), group["block"].to_numpy()
        x, y = near_pairs(prints[block == group["low"].iloc[0]], prints[block == group["high"].iloc[0]], bits)
        return pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    return links


def near_print_links(prints: DataFrame, bits: int = 2, block: int = 2048) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (``print`` BIGINT) differing in at most ``bits`` bits."""
    parts = bits + 1
    starts = [-(-64 * i // parts) for i in range(parts)]
    width = 64 // parts
    turned = prints.select(
        "print",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("turn"),
                        F.shiftleft("print", s).bitwiseOR(F.shiftrightunsigned("print", 64 - s) if s else F.lit(0)).alias("bits"),
                    )
                    for i, s in enumerate(starts)
                ]
            )
        ).alias("t"),
    ).select("print", "t.turn", _gray_rank(F.col("t.bits")).alias("gray"))
    ranked = stored(global_rank(turned, ["turn", "gray"]).withColumn("block", F.expr(f"rank div {block}")))
    lead = F.struct("turn", F.shiftrightunsigned("gray", 64 - width).alias("lead"))
    # Signed order splits the leading patterns in two halves but keeps equal ones together.
    order = F.struct("rank", lead.alias("lead"))
    nodes = ranked.groupBy("block").agg(
        F.min(order).getField("lead").alias("first"),
        F.max(order).getField("lead").alias("last"),
        F.bit_and("print").alias("set"),
        F.bitwise_not(F.bit_or("print")).alias("unset"),
    )
    low, high = nodes.alias("low"), nodes.alias("high")
    apart = F.bit_count(
        F.col("low.set").bitwiseAND(F.col("high.unset")).bitwiseOR(F.col("low.unset").bitwiseAND(F.col("high.set")))
    )
    across = low.join(high, (F.col("low.last") == F.col("high.first")) & (F.col("low.block") < F.col("high.block")) & (apart <= bits))
    pairs = across.select(F.col("low.block").alias("low"), F.col("high.block").alias("high")).union(nodes.select("block", "block"))
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return ranked.join(sides, "block").groupBy("low", "high").applyInPandas(_block_links(bits), "a bigint, b bigint")


def near_text_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, bits: int = 2, seed: int = 42
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable), kept."""
    columns = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    prints = stored(columns.mapInArrow(_fingerprints(shingle, seed), "doc_id bigint, print bigint"))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_print_links(distinct, bits))
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts among all ``documents``."""
    return near_text_groups(read_corpus(spark, data_dir, "documents"))
