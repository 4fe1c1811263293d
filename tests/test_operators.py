"""Operators on small hand-built tables, including odd rows: NULLs, repeats, ties and bad text."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators import catalog, coldstart, evaluate, lists, ratings, scoring, stats, telemetry

RAW = "user_id BIGINT, movie_id BIGINT, rating STRING, rated_epoch BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"
SERVED = "user_id BIGINT, model_version STRING, generated_at TIMESTAMP, recommendations ARRAY<STRUCT<movie_id: BIGINT, score: FLOAT>>"


def test_cleaning_keeps_latest_valid_rating(spark):
    # Rating lines made up for the test, with bad text, NULLs and repeats on purpose.
    raw = spark.createDataFrame(
        [
            (1, 1, "5", 100), (1, 1, "3", 200), (1, 1, "3", 200),  # later 3 wins; exact repeat counts once
            (1, 2, " 4", 110), (2, 1, "4 ", 120),
            (2, 3, "2", 130), (2, 3, "0", 140),  # the later invalid 0 does not displace 2
            (3, 2, "5", 150), (3, 3, "x", 160), (4, 1, "5.0", 170),
            (5, 1, "3.5", 1_700_000_000_999), (5, 1, "4", 1_700_000_000),  # millisecond time, equal after division
            (6, 1, "NaN", 1), (6, 2, "", 1), (6, 3, None, 1), (None, 1, "3", 1), (6, 4, "5.5", 1), (6, 5, "0.5", 1),
            (7, 1, "2", None), (7, 1, "1", None),  # no time: the higher rating wins
        ],
        RAW,
    )
    rows = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch) for r in ratings.clean_ratings(raw).collect()}
    assert rows == {
        (1, 1): (3.0, 200), (1, 2): (4.0, 110), (2, 1): (4.0, 120), (2, 3): (2.0, 130), (3, 2): (5.0, 150),
        (4, 1): (5.0, 170), (5, 1): (4.0, 1_700_000_000), (7, 1): (2.0, None),
    }
    reasons = {(r.user_id, r.movie_id): r.reason for r in ratings.quarantine(raw).collect()}
    assert reasons[(2, 3)] == "out_of_range" and reasons[(3, 3)] == "not_a_number"
    assert reasons[(6, 1)] == "not_a_number" and reasons[(6, 2)] == "not_a_number" and reasons[(6, 3)] == "not_a_number"
    assert reasons[(None, 1)] == "null_key" and reasons[(6, 4)] == "out_of_range" and reasons[(6, 5)] == "out_of_range"


def test_statistics_on_worked_example(spark):
    clean = spark.createDataFrame(
        [(1, 1, 3.0, 1), (1, 2, 4.0, 1), (2, 1, 4.0, 1), (2, 3, 2.0, 1), (3, 2, 5.0, 1), (4, 1, 5.0, 1)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    )
    s = stats.dataset_stats(clean).first()
    assert (s.total_ratings, s.unique_users, s.unique_movies) == (6, 4, 3)
    assert math.isclose(s.avg_rating, 3.833333, rel_tol=1e-6) and math.isclose(s.sparsity, 0.5)
    pop = {r.movie_id: r.popularity_score for r in stats.item_popularity(clean).collect()}
    assert pop == {1: 12.0, 2: 9.0, 3: 2.0}
    movies = spark.createDataFrame(
        [(1, "Alpha (1995)", "Action|Comedy"), (2, "Café: Two (1999)", "Comedy"), (3, "2001: Gamma (1968)", "Drama|Action"),
         (4, '"Delta" Untitled', "Drama"), (5, "Echo (1984) (2000)", "Horror")],
        MOVIES,
    )
    years = {r.movie_id: r.release_year for r in catalog.movies_with_year(movies).collect()}
    assert years == {1: 1995, 2: 1999, 3: 1968, 4: None, 5: 1984}
    genres = {r.genre: r.genre_score for r in stats.genre_popularity(clean, movies).collect()}
    assert genres == {"comedy": 21.0, "action": 14.0, "drama": 2.0}


def test_genre_tokens_normalise_case_space_and_repeats(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama|drama |  Action"), (2, "B", "(no genres listed)"), (3, "C", None), (4, "D", "A||B|")], MOVIES
    )
    got = sorted((r.movie_id, r.genre) for r in catalog.movie_genres(movies).collect())
    assert got == [(1, "action"), (1, "drama"), (4, "a"), (4, "b")]
    first = {r.movie_id: r.first_genre for r in catalog.first_genre(movies).collect()}
    assert first == {1: "drama", 2: None, 3: None, 4: "a"}


def test_current_lists_rerank_dedupe_and_pick_newest(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    served = spark.createDataFrame(
        [
            (1, "a", t0, [(9, 9.0)]),
            (1, "b", t1, [(3, 2.0), (5, 4.0), (3, 4.0), (None, 9.0), (4, 4.0)]),  # newest; 3 listed twice
            (2, "a", t1, [(1, 1.0)]), (2, "b", t1, []),  # equal time: greater version wins, and it is empty
        ],
        SERVED,
    )
    got = [(r.user_id, r.rank, r.movie_id, r.score) for r in lists.current_lists(served).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 3, 4.0), (1, 2, 4, 4.0), (1, 3, 5, 4.0)]
    st = lists.served_list_stats(served).first()
    assert (st.total_users, st.total_recommendations) == (2, 5)


def test_evaluation_on_worked_example(spark):
    entries = spark.createDataFrame(
        [(1, 1, 3, 4.5), (1, 2, 4, 4.25), (2, 1, 2, 4.0), (2, 2, 5, 3.75), (3, 1, 1, 5.0), (3, 2, 3, 2.0)],
        "user_id BIGINT, rank INT, movie_id BIGINT, score DOUBLE",
    )
    test = spark.createDataFrame(
        [(1, 3, 5.0, 4.5), (1, 5, 4.0, 3.0), (2, 2, 3.0, 4.0)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction DOUBLE"
    )
    err = evaluate.error_row(test).first()
    assert math.isclose(err.rmse, 0.866025, rel_tol=1e-6) and math.isclose(err.mae, 0.833333, rel_tol=1e-6)
    assert math.isclose(evaluate.precision_at_k(entries, test, 2).first().precision_at_k, 1 / 6)
    assert math.isclose(evaluate.recall_at_k(entries, test, 2).first().recall_at_k, 0.5)
    cov = evaluate.user_coverage(entries, test).first()
    assert (cov.coverage, cov.test_user_coverage) == (1.5, 1.0)
    movies = spark.createDataFrame([(2, "x", "Comedy"), (3, "y", "Drama|Action"), (4, "z", "Drama"), (5, "w", "Horror"), (1, "v", "Action|Comedy")], MOVIES)
    profile = {r.user_id: r.diversity_score for r in evaluate.genre_profile(entries, movies, 2).collect()}
    assert math.isclose(profile[1], 0.918296, rel_tol=1e-6)


def test_exclude_seen_and_personalize(spark):
    entries = spark.createDataFrame(
        [(1, 1, 3, 4.5), (1, 2, 4, 4.25), (2, 1, 2, 4.0), (2, 2, 5, 3.75)], "user_id BIGINT, rank INT, movie_id BIGINT, score FLOAT"
    )
    seen = spark.createDataFrame([(1, 3)], "user_id BIGINT, movie_id BIGINT")
    got = [(r.user_id, r.rank, r.movie_id) for r in lists.exclude_seen(entries, seen, 10).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 4), (2, 1, 2), (2, 2, 5)]
    movies = spark.createDataFrame([(2, "x", "Comedy"), (3, "y", "Drama|Action"), (4, "z", "Drama"), (5, "w", "Horror")], MOVIES)
    prefs = spark.createDataFrame([(1, ["action", "drama"]), (2, ["horror"])], "user_id BIGINT, genres ARRAY<STRING>")
    got = [(r.user_id, r.rank, r.movie_id, round(r.adjusted_score, 6)) for r in lists.personalize(entries, prefs, movies).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, 3, 5.4), (1, 2, 4, 4.675), (2, 1, 5, 4.125), (2, 2, 2, 4.0)]


def test_cold_start_lists(spark):
    clean = spark.createDataFrame(
        [(1, 1, 3.0, 1), (1, 2, 4.0, 1), (2, 1, 4.0, 1), (2, 3, 2.0, 1), (3, 2, 5.0, 1), (4, 1, 5.0, 1), (4, 9, 5.0, 1)],
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT",
    )
    movies = spark.createDataFrame([(1, "a", "X"), (2, "b", "Y"), (3, "c", "Z")], MOVIES)
    fresh = spark.createDataFrame([(4,), (8,)], "user_id BIGINT")
    pop = stats.item_popularity(clean)
    same = coldstart.same_list_for_all(fresh, coldstart.popular_list(pop, movies, 1)).collect()
    assert all([(e.movie_id, e.score) for e in r.recommendations] == [(1, 12.0)] for r in same)
    unseen = {r.user_id: [e.movie_id for e in r.recommendations] for r in coldstart.unseen_popular(fresh, pop, movies, clean, 2).collect()}
    assert unseen == {4: [2, 3], 8: [1, 2]}


@pytest.mark.parametrize("block_items", [7, 1_000_000])
def test_top_k_agrees_with_brute_force_in_any_blocks(spark, block_items):
    import random

    rnd = random.Random(7)
    members = spark.createDataFrame(
        [(u, "v", [rnd.choice([0.0, 0.125, 0.25, 0.5]) for _ in range(4)]) for u in range(1, 40)],
        "user_id BIGINT, model_version STRING, features ARRAY<FLOAT>",
    )
    # Few distinct feature values make equal scores common, so the tie order is exercised.
    movies = spark.createDataFrame(
        [(m, "v", [rnd.choice([0.0, 0.5, 1.0]) for _ in range(4)]) for m in range(1, 60)],
        "movie_id BIGINT, model_version STRING, features ARRAY<FLOAT>",
    )
    got = scoring.top_k_from_vectors(members, movies, 5, block_items=block_items)
    pairs = members.select("user_id", F.col("features").alias("uf")).join(
        movies.select("movie_id", F.col("features").alias("mf")), how="cross"
    )
    from reelrank.functions.vectors import dot

    brute = lists.rerank(pairs.select("user_id", "movie_id", dot(F.col("uf"), F.col("mf")).alias("score")), [F.desc("score"), F.asc("movie_id")], 5)
    key = ["user_id", "rank", "movie_id", "score"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, brute.select(*key).collect()))


def test_members_skip_movies_that_cannot_enter_their_list():
    rng = np.random.default_rng(8)
    members = pd.DataFrame({"user_id": range(50), "features": list(rng.random((50, 4))), "floor": -np.inf})
    movies = pd.DataFrame({"movie_id": range(1000), "features": list(rng.random((1000, 4)) * rng.random((1000, 1)) ** 2)})
    members["span"], movies["reach"] = (np.linalg.norm(np.stack(d["features"]), axis=1) for d in (members, movies))
    scored = []

    def rule(scores, some, items):
        scored.append(scores.size)
        return scores

    found = scoring.Movies(movies, part=50).best(members, 5, rule)
    every = np.stack(members["features"]) @ np.stack(movies["features"]).T
    best = found.sort_values(["user_id", "score"], ascending=[True, False]).groupby("user_id")["movie_id"].apply(list)
    assert [b[:5] for b in best] == np.argsort(-every, axis=1)[:, :5].tolist()
    assert sum(scored) < every.size / 2
    members["floor"] = 10.0
    assert scoring.Movies(movies).best(members, 5).empty


def test_request_measures_count_copies_once(spark):
    import datetime as dt

    # A request log made up for the test: one re-shipped copy, a server error and a timeout.
    t = dt.datetime(2026, 11, 1, 0, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [
            (1, t, "api-1", "/recommendations", 5, 200, 0.1, 10), (1, t, "api-1", "/recommendations", 5, 200, 0.1, 10),
            (2, t, "api-2", "/recommendations", 6, 500, 0.5, 0), (3, t, "api-2", "/health", None, 504, None, 0),
        ],
        "request_id BIGINT, ts TIMESTAMP, instance STRING, endpoint STRING, user_id BIGINT, status INT, latency_s DOUBLE, n_items INT",
    )
    req = telemetry.distinct_requests(log)
    counts = {r.endpoint: (r.requests, r.items, r.errors) for r in telemetry.request_counts(req).collect()}
    assert counts == {"/recommendations": (2, 10, 1), "/health": (1, 0, 1)}
    summary = telemetry.service_summary(req).first()
    assert math.isclose(summary.error_rate, 2 / 12) and math.isclose(summary.request_error_rate, 2 / 3)
    alerts = {(r.metric, r.value) for r in telemetry.threshold_alerts(telemetry.windowed_rates(req)).collect()}
    assert ("mean_latency_s", 0.3) in alerts and ("request_error_rate", 2 / 3) in alerts


def test_global_rank_matches_a_single_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000, 1, 9).select((F.col("id") % 37).alias("score"), F.col("id").alias("movie_id"))
    order = [F.desc("score"), F.asc("movie_id")]
    got = {r.movie_id: r.place for r in stats.global_rank(df, order, "place").collect()}
    expected = {r.movie_id: r.place for r in df.withColumn("place", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == expected
