"""Rolling service levels come from daily summaries, of which only those of changed days are renewed."""

from __future__ import annotations

import glob
import os
from bisect import bisect_left, bisect_right
from math import ceil

import duckdb
import pytest
from pyspark.sql import functions as F

from reelrank.operators import telemetry
from reelrank.plans import requests
from reelrank.plans.common import lake, output
from reelrank.sources.tables import table_path

LEVELS_SQL = """
WITH r AS (SELECT DISTINCT request_id, CAST(floor(epoch(ts) / 86400) AS BIGINT) AS day, user_id, status, latency_s FROM api_requests WHERE endpoint = '/recommendations'),
d AS (SELECT DISTINCT day FROM r), w AS (SELECT unnest([1, 7, 28]) AS days)
SELECT CAST(DATE '1970-01-01' + CAST(d.day AS INTEGER) AS DATE), days, count(*), count(DISTINCT user_id) FILTER (WHERE status = 200),
       list_sort(list(latency_s) FILTER (WHERE latency_s IS NOT NULL))
FROM d, w JOIN r ON r.day BETWEEN d.day - days + 1 AND d.day GROUP BY d.day, days
"""


def check(found, folder: str) -> None:
    db = duckdb.connect()
    db.sql("SET TimeZone = 'UTC'")
    db.sql(f"CREATE VIEW api_requests AS SELECT * FROM read_parquet('{folder}/api_requests.parquet/*.parquet')")
    wanted = {(day, days): rest for day, days, *rest in db.sql(LEVELS_SQL).fetchall()}
    rows = {(r.day, r.days): r for r in found.collect()}
    assert rows.keys() == wanted.keys()
    for key, (n, members, latencies) in wanted.items():
        row = rows[key]
        assert row.requests == n and abs(row.members - members) <= 0.05 * members
        if not latencies:
            assert row.p95_latency_s is None
            continue
        rank, slack = ceil(0.95 * len(latencies)), 0.01 * len(latencies)
        low, high = bisect_left(latencies, row.p95_latency_s) + 1, bisect_right(latencies, row.p95_latency_s)
        assert low <= high and low - slack <= rank <= high + slack


def test_levels_are_within_their_bounds_and_only_changed_days_are_renewed(spark, sf0001, tmp_path):
    log = spark.read.parquet(table_path(sf0001, "api_requests"))
    late = (F.to_date("ts") == "2026-11-20") & (F.col("request_id") % 2 == 0)
    target = f"{tmp_path}/api_requests.parquet"
    log.where(~late).coalesce(1).write.parquet(target)
    check(requests.rolling_service_levels(spark, str(tmp_path)), str(tmp_path))
    table = lake(spark).path(output("daily_service_levels", str(tmp_path)))
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/day=*/*.parquet")}
    before = files()
    log.where(late).coalesce(1).write.mode("append").parquet(target)
    check(requests.rolling_service_levels(spark, str(tmp_path)), str(tmp_path))
    assert {f.split("day=")[1][:10] for f in before.items() ^ files().items() for f in [f[0]]} == {"2026-11-20"}


def test_moving_rates_from_panes_equal_those_from_requests(spark, sf0001):
    log = telemetry.distinct_requests(spark.read.parquet(table_path(sf0001, "api_requests")).where("ts < '2026-11-03'"))
    key = F.window("ts", telemetry.WINDOW, "15 seconds")
    direct = log.groupBy(key.alias("w")).agg(F.count(F.lit(1)).alias("n"), F.avg("latency_s").alias("mean"))
    wanted = {r.w.start: (r.n, r.mean or 0.0) for r in direct.collect()}
    found = {r.window_start: (r.requests, r.mean_latency_s) for r in telemetry.moving_rates(log).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[k][0] == n and found[k][1] == pytest.approx(mean) for k, (n, mean) in wanted.items())
