"""Physical-plan checks: no row-at-a-time Python, no pairing of whole tables, lookups pushed into the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelrank.operators.ratings import valid_ratings
from reelrank.plans import ingest, profile, requests, serving, stored_model

BATCH_JOBS = [
    ingest.rating_quality_report, ingest.normalize_ratings, ingest.sample_ratings,
    profile.most_rated_movies, profile.genre_popularity, profile.genre_preferences_from_ratings, profile.dataset_stats,
    serving.current_served_lists, serving.exclude_seen, serving.diversify_lists, serving.recency_decay,
    serving.filter_restricted, serving.filter_genre, serving.personalize_lists, serving.user_list_lookup,
    serving.list_version_changes, serving.business_metrics, serving.recommendation_page, serving.list_freshness,
    stored_model.new_users, stored_model.predict_from_stored_model, stored_model.daily_model_rmse,
    stored_model.recommend_for_requested_members, stored_model.precision_at_k, stored_model.recall_at_k,
    stored_model.user_coverage, stored_model.list_genre_profile, stored_model.baseline_mean_rmse,
    stored_model.cold_start_lists, stored_model.cold_start_unseen, stored_model.cold_start_genre_blend,
    stored_model.member_activity_segments, stored_model.served_vs_fresh_lists, profile.monthly_genre_trends,
    stored_model.genre_drift_error, profile.age_band_genre_popularity,
    requests.request_counts, requests.latency_histogram, requests.windowed_rates, requests.threshold_alerts,
    requests.latency_quantiles_approx, requests.daily_unique_users_approx,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_rows_and_no_table_pairing(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_member_lookup_reads_only_matching_blocks(spark, sf001):
    plan = plan_text(serving.serving_lookup_by_user(spark, sf001))
    assert "EqualTo(user_id,1)" in plan


def test_moving_rates_hold_the_tumbling_windows(spark, sf0001):
    moving = requests.moving_request_rates(spark, sf0001).persist()
    tumbling = {r["window_start"]: r for r in requests.windowed_rates(spark, sf0001).collect()}
    same = {r["window_start"]: r for r in moving.where("unix_timestamp(window_start) % 300 = 0").collect()}
    assert same.keys() == tumbling.keys()
    for start, row in tumbling.items():
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(row[2:], same[start][2:]) if a is not None)
    total = moving.selectExpr("sum(requests)").first()[0]
    assert total == 20 * sum(r["requests"] for r in tumbling.values())
    moving.unpersist()


def test_retention_equals_a_count_by_hand(spark, odd):
    members, views = (pq.read_table(f"{odd}/{t}.parquet").to_pylist() for t in ("member_profiles", "viewing_history"))
    rated = valid_ratings(spark.read.parquet(f"{odd}/user_ratings.parquet")).where("rated_epoch IS NOT NULL").collect()
    month = lambda t: t.year * 12 + t.month - 1
    at = {(v["user_id"], month(v["watched_at"])) for v in views if v["watched_at"]}
    at |= {(r["user_id"], month(dt.datetime.fromtimestamp(r["rated_epoch"], dt.timezone.utc))) for r in rated}
    joined = [(m["user_id"], month(m["joined_at"])) for m in members]
    size = Counter(m for _, m in joined)
    months = {}
    for user, m in at:
        months.setdefault(user, []).append(m)
    active = Counter((cohort, m - cohort) for user, cohort in joined for m in months.get(user, ()) if m >= cohort)
    wanted = {(c, s): (size[c], n, n / size[c]) for (c, s), n in active.items()}
    found = {(month(r[0]), r[1]): tuple(r[2:]) for r in profile.retention_by_cohort(spark, odd).collect()}
    assert found == wanted
