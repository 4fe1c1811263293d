"""Near-duplicate embeddings: sorted random-projection passes, then exact link counts per group.

Each pass orders the vectors by the bits of their own set of random
projections, read as one long key, so vectors with a small angle between them
tend to stand close together; every vector is compared with the next few in
that order. The number of passes follows from the number of vectors and from how
crowded they lie in a sample, so that growing tables lose no more links.
Verified pairs of all passes are united into components. Within a
component every vector is then compared with every other in bounded blocks,
so the link counts do not depend on the window.

Vectors that are null, zero, or hold null or non-finite components (or whose
id is null) link with nothing. Equal vectors are compared once and counted as
often as they occur, repeated ids included; vectors of different lengths
never link. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import connected_components, read_corpus, star_edges, stored
from reelrank.operators.stats import global_rank

KEY_BITS = 63
#: Distinct vectors whose angles tell how crowded the table is.
SAMPLE = 2048


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision; scaled first so that no square overflows."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def passes_needed(sample: np.ndarray, n: int, threshold: float, window: int, recall: float) -> int:
    """Passes after which a pair at the threshold has been compared with a chance of ``recall``, on average over ``sample``.

    ``sample`` holds rows of length one out of ``n``. Two vectors at an angle
    of x agree in a bit with a chance of 1 - x / pi. A pair that agrees in so
    many leading bits that at most ``window`` vectors are expected to share
    them stands within the window.
    """
    cosines = (sample @ sample.T).clip(-1, 1)
    # Links of a vector do not count as its crowd: each of them connects it.
    agree = np.where(cosines >= threshold, 0, 1 - np.arccos(cosines) / math.pi)
    pair = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    crowd, found = agree.copy(), np.full(len(sample), 1.0 if n <= window else pair)
    for _ in range(KEY_BITS - 1):
        open_ = n * crowd.mean(axis=1) > window
        if not open_.any():
            break
        found[open_] *= pair
        crowd *= agree
    found = found.clip(min(1.0, window / n))
    return bisect_left(range(1 << 40), True, key=lambda passes: ((1 - found) ** passes).mean() <= 1 - recall)


def _projection_keys(passes: int, seed: int):
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                rows = unit_rows(part["v"])
                for at in range(passes):
                    planes = np.random.default_rng([seed, at, size]).standard_normal((size, KEY_BITS))
                    yield pd.DataFrame(
                        {"size": size, "pass": at, "key": (rows @ planes > 0) @ weights, "rep": part["rep"].to_numpy()}
                    )

    return keys


def _window_links(threshold: float, window: int, block: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        group = group.sort_values("rank")
        own = group["block"].iloc[0]
        for _, run in group.groupby(["size", "pass"]):
            rows, ids, ranks = unit_rows(run["v"]), run["rep"].to_numpy(), run["rank"].to_numpy()
            near = np.argwhere(np.triu(rows @ rows.T >= threshold, 1))
            gap = ranks[near[:, 1]] - ranks[near[:, 0]]
            near = near[(gap <= window) & (ranks[near[:, 0]] // block == own)]
            found.append(np.stack(star_edges(ids[near[:, 0]], ids[near[:, 1]]), axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return links


def _count_links(threshold: float):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        cells = group["cell"].to_numpy()
        left, right = group[cells == group["low"]], group[cells == group["high"]]
        near = unit_rows(left["v"]) @ unit_rows(right["v"]).T >= threshold if len(left) and len(right) else None
        if near is None:
            return pd.DataFrame({"rep": [], "links": []}).astype("int64")
        one_way = pd.DataFrame({"rep": left["rep"], "links": near @ right["copies"].to_numpy()})
        if group["low"].iloc[0] == group["high"].iloc[0]:
            return one_way.assign(links=one_way["links"] - left["copies"])
        return pd.concat([one_way, pd.DataFrame({"rep": right["rep"], "links": left["copies"].to_numpy() @ near})])

    return count


def near_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    passes: int = 12,
    window: int = 32,
    block: int = 1024,
    seed: int = 7,
    recall: float = 0.99,
) -> DataFrame:
    """One row per vector: vec_id, n_links (others with a cosine of at least ``threshold``), component_id, kept.

    There are at least ``passes`` passes, and as many as it takes to compare a
    pair at the threshold with an expected chance of ``recall``; crowded tables
    take more. ``block`` bounds the rows a task compares at once.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(~bad & F.exists("v", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    distinct = good.groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("rep", F.monotonically_increasing_id()))
    sample = pd.Series([r["v"] for r in distinct.select("v").orderBy(F.xxhash64("rep")).limit(SAMPLE).collect()], dtype=object)
    n = distinct.count()
    for _, part in sample.groupby(sample.map(len)):
        passes = max(passes, passes_needed(unit_rows(part), n * len(part) // len(sample), threshold, window, recall))
    keys = distinct.mapInPandas(_projection_keys(passes, seed), "size int, pass int, key bigint, rep bigint")
    ranked = global_rank(keys, ["size", "pass", "key", "rep"]).join(distinct.select("rep", "v"), "rep")
    own = F.expr(f"rank div {block}")
    blocks = F.when((F.col("rank") % block < window) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    links = (
        ranked.withColumn("block", F.explode(blocks))
        .groupBy("block")
        .applyInPandas(_window_links(threshold, window, block), "a bigint, b bigint")
    )
    components = connected_components(links)

    # Compare all members of a component, in pairs of cells of about `block` rows each.
    sizes = components.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("cells"))
    members = (
        distinct.join(components.withColumnRenamed("node", "rep"), "rep")
        .join(sizes, "component")
        .withColumn("cell", F.pmod(F.xxhash64("rep"), F.col("cells")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .withColumn("low", F.least("cell", "other"))
        .withColumn("high", F.greatest("cell", "other"))
    )
    counted = (
        members.groupBy("component", "low", "high")
        .applyInPandas(_count_links(threshold), "rep bigint, links bigint")
        .groupBy("rep")
        .agg(F.sum("links").alias("links"))
    )
    grouped = distinct.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep")
    )
    known = (
        grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
        .join(counted, "rep", "left")
        .select(
            "v",
            "component_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    linked = good.join(known, "v").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors among all rows of ``embeddings``."""
    return near_vector_groups(read_corpus(spark, data_dir, "embeddings"))
