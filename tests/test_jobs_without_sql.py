"""Jobs whose result SQL cannot state: checked against exact or brute-force versions, or their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import stats, telemetry
from reelrank.operators.lists import rerank
from reelrank.operators.ratings import new_members
from reelrank.plans import requests, serving, stored_model, training
from reelrank.plans.common import Inputs
from reelrank.operators.catalog import movie_genres


def test_latency_quantiles_lie_within_the_stated_rank_error(spark, sf001):
    approx = {r.endpoint: r for r in requests.latency_quantiles_approx(spark, sf001).collect()}
    observed = telemetry.distinct_requests(Inputs(spark, sf001).requests).where(F.col("latency_s").isNotNull())
    for endpoint, row in approx.items():
        values = sorted(r.latency_s for r in observed.where(F.col("endpoint") == endpoint).select("latency_s").collect())
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an observed latency"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_daily_unique_users_within_five_percent(spark, sf001):
    approx = {r.day: r for r in requests.daily_unique_users_approx(spark, sf001).collect()}
    asked = Inputs(spark, sf001).requests.where((F.col("endpoint") == "/recommendations") & F.col("user_id").isNotNull())
    exact = asked.groupBy(telemetry.utc_day(F.col("ts")).alias("day")).agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("user_id").alias("users")
    )
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        assert approx[r.day].requests == r.requests
        assert abs(approx[r.day].users - r.users) <= 0.05 * r.users


def test_genre_blend_equals_brute_force(spark, sf001):
    src = Inputs(spark, sf001)
    got = {r.user_id: [(e.movie_id, round(e.score, 9)) for e in r.recommendations] for r in stored_model.cold_start_genre_blend(spark, sf001).collect()}
    clean = src.clean()
    fresh = new_members(src.members, clean, src.table("member_vectors"))
    pop = stats.item_popularity(clean).join(src.movies.select("movie_id"), "movie_id", "left_semi")
    genre_scores = stats.genre_popularity(clean, src.movies)
    pop_max = pop.agg(F.max("popularity_score")).first()[0]
    genre_max = genre_scores.agg(F.max("genre_score")).first()[0]
    prefs = serving.current_preferences(spark, sf001)
    # Brute force: every new member against every catalogued rated movie.
    members = fresh.join(prefs, "user_id", "left").select("user_id", F.coalesce("genres", F.array().cast("array<string>")).alias("prefs"))
    tokens = movie_genres(src.movies).join(genre_scores, "genre").groupBy("movie_id").agg(
        F.collect_list(F.struct("genre", "genre_score")).alias("g")
    )
    scored = members.crossJoin(pop.join(tokens, "movie_id", "left")).select(
        "user_id",
        "movie_id",
        (
            F.lit(0.5) * F.col("popularity_score") / F.lit(pop_max)
            + F.lit(0.5)
            * F.coalesce(
                F.array_max(
                    F.transform(
                        F.filter(F.coalesce("g", F.array()), lambda x: (F.size("prefs") == 0) | F.array_contains("prefs", x["genre"])),
                        lambda x: x["genre_score"] / F.lit(genre_max),
                    )
                ),
                F.lit(0.0),
            )
        ).alias("score"),
    )
    brute = rerank(scored, [F.desc("score"), F.asc("movie_id")], 10).collect()
    expected: dict = {}
    for r in sorted(brute, key=lambda r: (r.user_id, r.rank)):
        expected.setdefault(r.user_id, []).append((r.movie_id, round(r.score, 9)))
    assert got == expected


def test_holdout_and_cross_validation_laws(spark, sf0001):
    holdout = training.holdout_search(spark, sf0001).collect()
    assert len(holdout) == 4 and all(0 <= r.mae <= r.rmse for r in holdout)
    assert sum(r.best_rmse for r in holdout) == 1 and sum(r.best_mae for r in holdout) == 1
    assert min(holdout, key=lambda r: r.rmse).best_rmse
    cv = training.cross_validate_factor_model(spark, sf0001).collect()
    assert len(cv) == 4 and sum(r.is_best for r in cv) == 1
    assert min(cv, key=lambda r: (r.mean_rmse, r.rank, r.reg_param)).is_best


def test_pipelines_produce_sound_lists_and_reports(spark, sf0001):
    lists = training.train_and_recommend_cv(spark, sf0001).collect()
    train = Inputs(spark, sf0001).part("train")
    trained_users = {r.user_id for r in train.select("user_id").distinct().collect()}
    train_movies = {r.movie_id for r in train.select("movie_id").distinct().collect()}
    assert {r.user_id for r in lists} == trained_users
    for r in lists:
        movies = [e.movie_id for e in r.recommendations]
        scores = [e.score for e in r.recommendations]
        assert len(movies) == min(10, len(train_movies)) and len(set(movies)) == len(movies)
        assert set(movies) <= train_movies and scores == sorted(scores, reverse=True)
    report = training.train_and_evaluate_holdout(spark, sf0001).first()
    assert 0 <= report.mae <= report.rmse and 0 <= report.precision_at_k <= 1
    assert report.coverage >= 0 and report.diversity >= 0
    configs = training.compare_configs(spark, sf0001).collect()
    assert len(configs) == 4 and all(0 <= r.mae <= r.rmse and r.fit_seconds > 0 and r.diversity >= 0 for r in configs)


def test_implicit_feedback_comparison_is_sound(spark, sf0001):
    rows = training.implicit_feedback_model(spark, sf0001).collect()
    assert sorted((r.feedback, r.alpha or 0.0) for r in rows) == [("explicit", 0.0), ("implicit", 0.01), ("implicit", 0.1), ("implicit", 1.0)]
    for r in rows:
        assert 0 <= r.precision_at_k <= 1 and 0 <= r.recall_at_k <= 1 and 0 <= r.test_user_coverage <= 1


def test_fitted_and_reloaded_models(spark, sf0001):
    factors = training.fit_factor_model(spark, sf0001).collect()
    assert {r.side for r in factors} == {"user", "movie"} and all(len(r.features) == 10 and min(r.features) >= 0 for r in factors)
    pairs = training.save_and_reload_model(spark, sf0001).collect()
    assert pairs and all(r.prediction_before == r.prediction_after for r in pairs)
