"""Streams over a log split into several files equal the batch results, across stops and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.config import source_tag
from reelrank.operators import ratings, telemetry
from reelrank.plans.common import Inputs
from reelrank.streaming import ratings_stream, request_streams
from tests.compare import assert_same, spark_rows


def split_table(src_dir: str, name: str, parts: int) -> str:
    """Copy one table into a fresh folder as ``parts`` files in row order."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    os.makedirs(f"{out}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/{name}.parquet/part-{i:03d}.parquet")
    return out


@pytest.fixture(scope="module")
def request_dir(sf0001):
    return split_table(sf0001, "api_requests", 4)


def test_rates_and_alerts_follow_a_log_that_grows(spark, request_dir):
    # The last file arrives only after the registered calls have run; made by moving it aside in a copy.
    growing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{growing}/api_requests.parquet")
    files = sorted(os.listdir(f"{request_dir}/api_requests.parquet"))
    for part in (files[:1], files[1:3], files[3:]):
        for name in part:
            shutil.copy(f"{request_dir}/api_requests.parquet/{name}", f"{growing}/api_requests.parquet/{name}")
        rates = telemetry.windowed_rates(telemetry.distinct_requests(Inputs(spark, growing).requests))
        streamed = request_streams.request_rates_stream(spark, growing, max_files=1)
        assert_same(spark_rows(streamed), spark_rows(rates.select(*streamed.columns)))
        alerts = request_streams.alert_stream(spark, growing, max_files=1)
        assert_same(spark_rows(alerts), spark_rows(telemetry.threshold_alerts(rates).select(*alerts.columns)))
    closed = request_streams.request_rates_stream(spark, growing, with_open=False)
    assert 0 < closed.count() < rates.count()


def test_only_the_log_after_the_last_closed_window_is_read_again(spark, sf0001, monkeypatch):
    data, searched = split_table(sf0001, "api_requests", 2), []
    distinct_requests = telemetry.distinct_requests

    def distinct_and_keep(log):
        searched.append(log)
        return distinct_requests(log)

    monkeypatch.setattr(telemetry, "distinct_requests", distinct_and_keep)
    closed = request_streams.request_rates_stream(spark, data, with_open=False)
    assert searched == []
    last = closed.agg(F.max("window_end")).first()[0]
    request_streams.request_rates_stream(spark, data)
    assert [log.where(F.col("ts") < last).count() for log in searched] == [0]


def test_counts_and_alert_streams_match_batch(spark, request_dir):
    log = telemetry.distinct_requests(Inputs(spark, request_dir).requests)
    counts = request_streams.request_counts_stream(spark, request_dir, max_files=1)
    assert_same(spark_rows(counts), spark_rows(telemetry.request_counts(log).select(*counts.columns)))
    alerts = request_streams.alert_stream(spark, request_dir, max_files=2)
    expected = telemetry.threshold_alerts(telemetry.windowed_rates(log))
    assert_same(spark_rows(alerts), spark_rows(expected.select(*alerts.columns)))


def test_each_request_is_looked_up_once_among_the_remembered_ids(spark, sf0001, monkeypatch):
    log, progress = split_table(sf0001, "api_requests", 1), []
    wait = StreamingQuery.awaitTermination

    def wait_and_keep_progress(query, *args):
        ended = wait(query, *args)
        progress.extend(query.recentProgress)
        return ended

    monkeypatch.setattr(StreamingQuery, "awaitTermination", wait_and_keep_progress)
    request_streams.request_counts_stream(spark, log)
    operators = [o for p in progress for o in p.stateOperators if o.operatorName == "dedupeWithinWatermark"]
    lookups = sum(o.customMetrics["rocksdbGetCount"] for o in operators)
    assert 0 < lookups <= Inputs(spark, log).requests.count()


def test_ratings_upsert_stream_equals_batch_cleaning_and_replays_safely(spark, sf0001):
    data = split_table(sf0001, "user_ratings", 5)
    first = spark_rows(ratings_stream.ratings_upsert_stream(spark, data, max_files=2))
    expected = spark_rows(ratings.clean_ratings(Inputs(spark, data).raw_ratings))
    assert_same(first, expected)
    base = f"{spark.conf.get('spark.reelrank.lake.root')}/streams/v{ratings_stream.STATE_VERSION}/ratings/{source_tag(data)}"
    table = f"{base}/table"
    read = lambda: spark_rows(ratings_stream.read_ratings(spark, table))
    # A replay of a batch after the others changes nothing.
    batch = Inputs(spark, data).raw_ratings.limit(200)
    ratings_stream.merge_batch(spark, batch, 99, table, f"{base}/quarantine")
    ratings_stream.merge_batch(spark, batch, 99, table, f"{base}/quarantine")
    assert_same(read(), expected)


def test_a_merge_that_stops_before_its_commit_loses_nothing(spark, sf0001, monkeypatch):
    raw = spark.read.parquet(f"{sf0001}/user_ratings.parquet")
    first, second = raw.where("user_id % 3 > 0"), raw.where("user_id % 3 = 0 OR user_id % 7 = 0")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    read = lambda: spark_rows(ratings_stream.read_ratings(spark, table))
    ratings_stream.merge_batch(spark, first, 0, table, table + "-bad")
    before = read()
    write = type(raw.write).parquet

    def stopped(writer, path, *args, **options):
        if path.endswith("/log"):
            raise InterruptedError("stopped before the commit")
        return write(writer, path, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(raw.write), "parquet", stopped)
        ratings_stream.merge_batch(spark, second, 1, table, table + "-bad")
    assert_same(read(), before)
    ratings_stream.merge_batch(spark, second, 1, table, table + "-bad")
    assert_same(read(), spark_rows(ratings.clean_ratings(raw)))


def test_a_small_batch_writes_little_and_runs_stay_few(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/user_ratings.parquet").persist()
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    size = lambda: spark.read.parquet(f"{table}/runs/*").count()
    ratings_stream.merge_batch(spark, raw.where("movie_id % 10 != 3"), 0, table, table + "-bad")
    whole = size()
    for i in range(1, 9):
        ratings_stream.merge_batch(spark, raw.where(f"movie_id % 10 = 3 AND user_id % 8 = {i - 1}"), i, table, table + "-bad")
    # Eight batches with a tenth of the rows together, which are written four times at most.
    assert 0 < size() - whole < 0.4 * whole
    runs = ratings_stream.current_runs(spark, table)
    assert (runs[0].first, runs[0].last, runs[-1].last) == (0, 0, 8) and len(runs) <= 5
    known = raw.where("user_id IS NOT NULL AND movie_id IS NOT NULL")
    assert_same(spark_rows(ratings_stream.read_ratings(spark, table)), spark_rows(ratings.clean_ratings(known)))
