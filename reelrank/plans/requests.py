"""Batch jobs over the recommendation API's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import telemetry
from reelrank.plans.common import DISTINCT_REQUESTS_SQL, Inputs, lake, output


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.distinct_requests(Inputs(spark, data_dir).requests)


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests, items served and server errors per endpoint."""
    return telemetry.request_counts(_requests(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative response-time histogram per endpoint with the default buckets."""
    return telemetry.latency_histogram(_requests(spark, data_dir))


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, items served, mean latency and both error rates in one row."""
    return telemetry.service_summary(_requests(spark, data_dir))


def windowed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard series per five-minute window."""
    return telemetry.windowed_rates(_requests(spark, data_dir))


def moving_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's series over five-minute windows that start every 15 seconds."""
    return telemetry.moving_rates(_requests(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows whose latency or request error rate passes its threshold."""
    return telemetry.threshold_alerts(windowed_rates(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint."""
    return telemetry.latency_quantiles(_requests(spark, data_dir))


def daily_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests and approximate distinct members per day on the recommendations endpoint."""
    return telemetry.daily_unique_users(Inputs(spark, data_dir).requests)


def rolling_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and response times over the last 1, 7 and 28 days, for every day, from stored daily summaries.

    A day is summarised again only if its part of the log has changed since,
    which its number of rows and the sum of their ids' hashes tell.
    """
    log, store = Inputs(spark, data_dir).requests, lake(spark)
    name = output("daily_service_levels", data_dir)
    asked = log.where(F.col("endpoint") == "/recommendations")
    day = telemetry.utc_day(F.col("ts"))
    mark = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64("request_id").cast("decimal(38,0)"))).alias("mark")
    marks = asked.groupBy(day.alias("day")).agg(mark)
    known = store.exists(name)
    if known:
        marks = marks.join(store.read(name).select("day", "mark"), ["day", "mark"], "left_anti")
    # One small row per day.
    changed = spark.createDataFrame(marks.collect(), "day DATE, mark STRING")
    if not known or not changed.isEmpty():
        days = F.broadcast(changed.select("day"))
        summaries = telemetry.daily_summaries(asked.withColumn("day", day).join(days, "day", "left_semi").drop("day")).join(F.broadcast(changed), "day")
        store.write_partitions(summaries, name, ["day"])
    return telemetry.rolling_levels(store.read(name))


# Expected-result SQL (DuckDB) stating each exact job's result over the input tables.
REQUEST_COUNTS_SQL = f"""
SELECT endpoint, count(*) AS requests, coalesce(sum(n_items), 0) AS items, count(*) FILTER (WHERE status >= 500) AS errors
FROM ({DISTINCT_REQUESTS_SQL}) r GROUP BY endpoint
"""

LATENCY_HISTOGRAM_SQL = f"""
SELECT endpoint, le, count(*) FILTER (WHERE latency_s <= le) AS count, any_value(latency_sum) AS latency_sum
FROM (SELECT r.*, sum(latency_s) OVER (PARTITION BY endpoint) AS latency_sum FROM ({DISTINCT_REQUESTS_SQL}) r
      WHERE latency_s IS NOT NULL) o,
     (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'Infinity'::DOUBLE]) AS le) b
GROUP BY endpoint, le
"""

SERVICE_SUMMARY_SQL = f"""
SELECT count(*) AS requests, coalesce(sum(n_items), 0) AS items_served, coalesce(avg(latency_s), 0) AS mean_latency_s,
       coalesce(count(*) FILTER (WHERE status >= 500) / nullif(CAST(coalesce(sum(n_items), 0) + count(*) FILTER (WHERE status >= 500) AS DOUBLE), 0), 0) AS error_rate,
       coalesce(count(*) FILTER (WHERE status >= 500) / nullif(CAST(count(*) AS DOUBLE), 0), 0) AS request_error_rate
FROM ({DISTINCT_REQUESTS_SQL}) r
"""

WINDOWED_RATES_SQL = f"""
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end, count(*) AS requests,
       coalesce(sum(n_items), 0) / 300.0 AS items_per_s, coalesce(avg(latency_s), 0) AS mean_latency_s,
       coalesce(count(*) FILTER (WHERE status >= 500) / nullif(CAST(coalesce(sum(n_items), 0) + count(*) FILTER (WHERE status >= 500) AS DOUBLE), 0), 0) AS error_rate,
       coalesce(count(*) FILTER (WHERE status >= 500) / nullif(CAST(count(*) AS DOUBLE), 0), 0) AS request_error_rate
FROM (SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS w FROM ({DISTINCT_REQUESTS_SQL}) r) x
GROUP BY w
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT window_start, 'mean_latency_s' AS metric, mean_latency_s AS value, 0.25 AS threshold FROM ({WINDOWED_RATES_SQL}) a
WHERE mean_latency_s > 0.25
UNION ALL
SELECT window_start, 'request_error_rate', request_error_rate, 0.02 FROM ({WINDOWED_RATES_SQL}) b WHERE request_error_rate > 0.02
"""
