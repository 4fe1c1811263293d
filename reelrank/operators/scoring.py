"""Scoring with stored factor vectors: pair predictions and top-k lists.

A predicted rating is the dot product of a member's and a movie's features,
computed in DOUBLE from FLOAT factors and summed left to right, so batch SQL
and the vectorised top-k path below produce identical scores.

Top-k over every (member, movie) pair never materialises the pairs, and no
vector passes through the driver. Spark brings chunks of members and blocks of
movies together, tasks score them with NumPy, and blocks whose scores cannot
reach a member's k-th best so far are skipped.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.config import checkpoint_root
from reelrank.functions.vectors import dot
from reelrank.operators.lists import rerank
from reelrank.operators.stats import global_rank

# Ship this module's scoring code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "user_id BIGINT, movie_id BIGINT, score DOUBLE"
# Movies in a block that a chunk of members is scored against.
BLOCK_ITEMS = 50_000
# Member x movie scores a task computes at most, about.
CELLS_PER_TASK = 1_000_000_000
# Members and movies scored at once: 32 MB of DOUBLE for each of a few arrays.
MEMBERS_AT_ONCE, ITEMS_AT_ONCE = 2000, 2000
# What rounding to six decimals can add to a score.
ROUNDING = 1e-6


def predict_pairs(pairs: DataFrame, member_vectors: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction``; pairs whose member or movie has no vector are dropped."""
    users = member_vectors.select("user_id", F.col("features").alias("user_features"))
    items = movie_vectors.select("movie_id", F.col("features").alias("movie_features"))
    return (
        pairs.join(users, "user_id")
        .join(items, "movie_id")
        .withColumn("prediction", dot(F.col("user_features"), F.col("movie_features")))
        .drop("user_features", "movie_features")
    )


def _matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0), dtype=np.float64)
    return np.stack([np.asarray(f, dtype=np.float64) for f in features])


def cosines(scores: np.ndarray, members: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """Rule for ``top_k_from_vectors``: cosines to 6 decimals, leaving out a movie's own.

    Both sides are movies and carry ``length``, the length of their features.
    """
    scores = np.round(scores / (members["length"].to_numpy()[:, None] * items["length"].to_numpy()), 6)
    scores[members["user_id"].to_numpy()[:, None] == items["movie_id"].to_numpy()] = -np.inf
    return scores


def unseen(scores: np.ndarray, members: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """Rule for ``top_k_from_vectors``: leaves out the movies in each member's ``seen`` array."""
    ids = items["movie_id"].to_numpy()
    for row, seen in enumerate(members["seen"]):
        at = np.searchsorted(ids, seen).clip(max=len(ids) - 1)
        scores[row, at[ids[at] == seen]] = -np.inf
    return scores


def unseen_and_allowed(scores: np.ndarray, members: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """Rule for ``top_k_from_vectors``: scores times the movie's ``decay`` to 6 decimals, for movies the member may get.

    Movies in the member's ``seen`` array and movies whose ``min_age`` (0: none)
    is above the member's ``age`` or meets an unknown one are left out.
    """
    scores = np.round(scores * items["decay"].to_numpy(), 6)
    ages, limits = members["age"].to_numpy(dtype=np.float64), items["min_age"].to_numpy()
    scores[(limits != 0) & ~(ages[:, None] >= limits)] = -np.inf
    return unseen(scores, members, items)


class Movies:
    """A block of movies in parts of falling ``reach``, for scoring many members with early ends."""

    def __init__(self, items: pd.DataFrame, part: int = ITEMS_AT_ONCE):
        items = items.sort_values("reach", ascending=False, kind="stable")
        self.parts = []
        for at in range(0, len(items), part):
            some = items.iloc[at : at + part].sort_values("movie_id", kind="stable").reset_index(drop=True)
            self.parts.append((some, _matrix(some["features"]), some["reach"].max()))

    def best(self, members: pd.DataFrame, k: int, rule=None) -> pd.DataFrame:
        """The ``k`` best movies of each row of ``members`` as user_id, movie_id, score, and ties of the last.

        No score of a part exceeds the member's ``span`` times the part's
        ``reach``, so a member is done with a part, and all that follow, once
        this bound is below the k-th best score so far or the given ``floor``.
        """
        users, spans = _matrix(members["features"]), members["span"].to_numpy(dtype=np.float64)
        top = np.full((len(members), k), -np.inf)
        least = members["floor"].to_numpy(dtype=np.float64).copy()
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        for items, matrix, reach in self.parts:
            at = np.flatnonzero(spans * reach * (1 + 1e-9) + ROUNDING >= least)
            if not len(at):
                break
            # Accumulated feature by feature in DOUBLE, the same arithmetic as the SQL dot product.
            scores = users[at, 0:1] * matrix[:, 0]
            for j in range(1, matrix.shape[1]):
                scores += users[at, j : j + 1] * matrix[:, j]
            if rule is not None:
                scores = rule(scores, members.iloc[at], items)
            both = np.concatenate([top[at], scores], axis=1)
            top[at] = np.partition(both, -k, axis=1)[:, -k:]
            least[at] = np.maximum(least[at], top[at].min(axis=1))
            row, column = np.nonzero((scores >= least[at, None]) & (scores > -np.inf))
            found.append((at[row], items["movie_id"].to_numpy(dtype=np.int64)[column], scores[row, column]))
        row, movie, score = map(np.concatenate, zip(*found))
        kept = score >= least[row]
        return pd.DataFrame({"user_id": members["user_id"].to_numpy(dtype=np.int64)[row[kept]], "movie_id": movie[kept], "score": score[kept]})


def _score_groups(members: DataFrame, movies: DataFrame, keys: list[str], k: int, rule) -> DataFrame:
    """The best movies of each group's members among the group's movies."""

    def score(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if some.empty or block.empty:
            return pd.DataFrame({"user_id": [], "movie_id": [], "score": []})
        index = Movies(block)
        rows = [index.best(some.iloc[at : at + MEMBERS_AT_ONCE], k, rule) for at in range(0, len(some), MEMBERS_AT_ONCE)]
        return pd.concat(rows)

    return members.groupBy(*keys).cogroup(movies.groupBy(*keys)).applyInPandas(score, PARTIAL_SCHEMA)


def top_k_from_vectors(
    member_vectors: DataFrame,
    movie_vectors: DataFrame,
    k: int = 10,
    block_items: int = BLOCK_ITEMS,
    rule=None,
    span: Column | None = None,
    reach: Column | None = None,
) -> DataFrame:
    """Each member's ``k`` best movies by dot product: ``user_id, rank, movie_id, score``.

    The movies are cut into blocks by the length of their vectors, longest
    first, and the members into chunks; Spark brings the two together. Every
    member meets the first block. Their k-th best score there decides which
    further blocks can still hold a better movie, and only those are scored.

    ``rule(scores, members, items)`` turns a task's dot products into the
    scores to rank by, from the further columns of both sides; minus infinity
    leaves a movie out of a member's list. No score may exceed the member's
    ``span`` times the movie's ``reach``, by default the lengths of their vectors.
    """
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    movies = (movie_vectors if rule else movie_vectors.select("movie_id", "features")).withColumn("reach", length if reach is None else reach)
    members = (member_vectors if rule else member_vectors.select("user_id", "features")).withColumn("span", length if span is None else span)
    # The same table may stand on both sides, so the movies' columns get names of their own to Spark.
    movies = movies.select(*(F.col(c).alias(c) for c in movies.columns))
    n_items = movies.count()
    blocks = -(-n_items // block_items)
    chunks = max(members.sparkSession.sparkContext.defaultParallelism, math.ceil(members.count() * n_items / CELLS_PER_TASK))
    chunk = F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int")
    members = members.withColumn("chunk", chunk)
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    if blocks > 1:
        movies = global_rank(movies, [F.desc("reach"), "movie_id"], "place")
        movies = movies.withColumn("block", F.expr(f"cast((place - 1) div {block_items} as int)")).drop("place")
    first = movies.where("block = 0").drop("block") if blocks > 1 else movies
    no_floor = F.lit(float("-inf"))
    best = _score_groups(members.withColumn("floor", no_floor), first.withColumn("chunk", every_chunk), ["chunk"], k, rule)
    if blocks > 1:
        checkpoint_root(members.sparkSession)
        best = rerank(best, [F.desc("score"), F.asc("movie_id")], k).drop("rank").checkpoint()
        # One number for each block.
        reaches = [r[1] for r in movies.groupBy("block").agg(F.max("reach")).orderBy("block").collect()]
        floors = best.groupBy("user_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
        members = members.join(floors, "user_id", "left").withColumn("floor", F.coalesce("floor", no_floor))
        open_ = F.filter(F.array(*map(F.lit, reaches[1:])), lambda r: F.col("span") * r * (1 + 1e-9) + ROUNDING >= F.col("floor"))
        needed = members.withColumn("blocks", F.size(open_)).where("blocks > 0")
        needed = needed.withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks")))).drop("blocks")
        met = movies.join(needed.select(F.col("chunk").alias("chunk"), F.col("block").alias("block")).distinct(), "block")
        best = best.unionByName(_score_groups(needed, met, ["chunk", "block"], k, rule))
    return rerank(best, [F.desc("score"), F.asc("movie_id")], k).select("user_id", "rank", "movie_id", "score")
