"""Member vectors fitted to fixed movie vectors, for members who are new or have rated since the last training.

A member's vector is the non-negative one with the least squared error on
their ratings plus a penalty that grows with their number, as in ALS. Only
sums over their ratings enter the fit, so a member with very many ratings is
added up in many tasks before the fit sees one small matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coordinate sweeps at most, and the change relative to the largest factor at which they end.
SWEEPS, TOLERANCE = 20_000, 1e-12


def non_negative_fit(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row, the non-negative f that minimises f·P·f - 2 f·t, by coordinate descent; P is positive definite."""
    out = np.zeros_like(targets)
    open_ = np.arange(len(targets))
    for _ in range(SWEEPS):
        p, t, f = products[open_], targets[open_], out[open_]
        before = f.copy()
        for j in range(f.shape[1]):
            slope = t[:, j] - np.einsum("ni,ni->n", p[:, j], f)
            f[:, j] = np.maximum(0, f[:, j] + slope / p[:, j, j])
        out[open_] = f
        open_ = open_[np.abs(f - before).max(axis=1) > TOLERANCE * np.maximum(1, f.max(axis=1))]
        if not len(open_):
            break
    return out


def fitted_members(ratings: DataFrame, movie_vectors: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """``user_id, features`` for every member of ``ratings`` (user_id, movie_id, rating) who rated a movie with a vector."""
    rated = ratings.join(movie_vectors.select("movie_id", "features"), "movie_id")
    # Partial sums per task: width * (width + 3) / 2 + 1 numbers for each member.
    width = movie_vectors.select(F.coalesce(F.max(F.size("features")), F.lit(0))).first()[0]
    factor = [F.col("features")[i].cast("double") for i in range(width)]
    sums = [F.sum(factor[i] * factor[j]).alias(f"p{i}_{j}") for i in range(width) for j in range(i, width)]
    sums += [F.sum(factor[i] * F.col("rating")).alias(f"t{i}") for i in range(width)]
    totals = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *sums)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            products = np.zeros((len(batch), width, width))
            for i in range(width):
                for j in range(i, width):
                    products[:, i, j] = products[:, j, i] = batch[f"p{i}_{j}"]
                products[:, i, i] += reg_param * batch["n"]
            targets = batch[[f"t{i}" for i in range(width)]].to_numpy(dtype=np.float64)
            yield pd.DataFrame({"user_id": batch["user_id"], "features": list(non_negative_fit(products, targets))})

    return totals.mapInPandas(fit, "user_id BIGINT, features ARRAY<DOUBLE>")
