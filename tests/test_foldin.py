"""Vectors fitted to fixed movie vectors are the exact non-negative solution, and predict held-out ratings."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import foldin
from reelrank.plans import fresh_lists
from reelrank.plans.common import CLEAN_RATINGS_SQL
from tests.compare import duck


def slopes_fit(f: np.ndarray, v: np.ndarray, r: np.ndarray, reg: float = 0.1) -> bool:
    """The optimality conditions: no slope where a factor is positive, none downwards where it is 0."""
    slope = v.T @ (v @ f - r) + reg * len(r) * f
    return bool((f >= 0).all() and np.abs(slope[f > 0]).max(initial=0) < 1e-6 and (slope[f == 0] > -1e-6).all())


def test_fitted_vectors_are_optimal_and_predict(spark):
    rng = np.random.default_rng(9)
    movies, truth = rng.random((80, 6)), rng.random((30, 6)) * (rng.random((30, 6)) < 0.6)
    rows = [(u, m, float(truth[u] @ movies[m])) for u in range(30) for m in rng.permutation(80)[: 3 if u == 0 else 50].tolist()]
    vectors = spark.createDataFrame([(m, movies[m].tolist()) for m in range(79)], "movie_id BIGINT, features ARRAY<DOUBLE>")
    ratings = spark.createDataFrame(rows + [(99, 79, 4.0)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    found = {r.user_id: np.array(r.features) for r in foldin.fitted_members(ratings, vectors, 1e-4).collect()}
    assert set(found) == set(range(30))  # member 99 only rated a movie without a vector
    for u, f in found.items():
        held = [(m, r) for who, m, r in rows if who == u and m < 79]
        assert slopes_fit(f, movies[[m for m, _ in held]], np.array([r for _, r in held]), 1e-4)
    every = truth[1:] @ movies.T
    error = np.sqrt(np.mean((np.stack([found[u] for u in range(1, 30)]) @ movies.T - every) ** 2))
    assert error < 0.2 * every.std()


def test_changed_members_get_their_best_unseen_movies(spark, sf0001):
    rows = fresh_lists.refit_changed_members(spark, sf0001).collect()
    db = duck(sf0001)
    clean: dict[int, dict[int, float]] = {}
    late = set()
    for user, movie, rating, epoch in db.sql(CLEAN_RATINGS_SQL).fetchall():
        clean.setdefault(user, {})[movie] = rating
        if epoch is not None and epoch >= fresh_lists.MODEL_EPOCH:
            late.add(user)
    vectors = dict(db.sql("SELECT movie_id, features FROM movie_vectors").fetchall())
    known = {u for (u,) in db.sql("SELECT user_id FROM member_vectors").fetchall()}
    wanted = {u for u, rated in clean.items() if (u not in known or u in late) and rated.keys() & vectors.keys() and vectors.keys() - rated.keys()}
    assert {r.user_id for r in rows} == wanted and wanted
    ids, v = list(vectors), np.array(list(vectors.values()), dtype=np.float64)
    for user in sorted(wanted)[:40]:
        held = [m for m in clean[user] if m in vectors]
        w, r = np.array([vectors[m] for m in held], dtype=np.float64), np.array([clean[user][m] for m in held])
        f = foldin.non_negative_fit((w.T @ w + 0.1 * len(r) * np.eye(w.shape[1]))[None], (w.T @ r)[None])[0]
        assert slopes_fit(f, w, r)
        scores = np.where([m in clean[user] for m in ids], -np.inf, v @ f)
        mine = sorted((r for r in rows if r.user_id == user), key=lambda r: r.rank)
        assert [r.score for r in mine] == pytest.approx(np.sort(scores[scores > -np.inf])[::-1][:10].tolist())
        assert not {r.movie_id for r in mine} & clean[user].keys()
