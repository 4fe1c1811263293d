"""Request-log measures for the recommendation API.

The log holds one row per request (``request_id, ts, endpoint, status,
latency_s, n_items``); re-shipped copies share a request_id. Every measure
is an exact aggregation over distinct requests except the two approximate
ones, which state their error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds (seconds) of the latency histogram: the standard default buckets of
# Prometheus client histograms, then +Infinity.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]
# Alert rules on windowed rates: (series, threshold); a window alerts when strictly above.
ALERT_RULES = [("mean_latency_s", 0.25), ("request_error_rate", 0.02)]
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
SECONDS_PER_DAY = 86400
# Rows of the log among which one task looks for copies.
REQUESTS_PER_TASK = 500_000


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; re-shipped copies are identical, so any copy stands for all.

    Nearly every id is its own, so a task's memory follows its rows. They are
    dealt by id first, about ``REQUESTS_PER_TASK`` to a task, however long the log is.
    """
    tasks = log.count() // REQUESTS_PER_TASK + 1
    return log.repartition(tasks, "request_id").dropDuplicates(["request_id"])


def is_error(status: Column) -> Column:
    return status >= 500


def request_counts(requests: DataFrame) -> DataFrame:
    """Requests, items served and server errors per endpoint."""
    return requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
    )


def latency_histogram(requests: DataFrame, bounds: list[float] = LATENCY_BUCKETS) -> DataFrame:
    """Cumulative latency buckets per endpoint: one conditional count per bound, then unpivoted."""
    observed = requests.where(F.col("latency_s").isNotNull())
    per_bound = [F.count_if(F.col("latency_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    wide = observed.groupBy("endpoint").agg(F.sum("latency_s").alias("latency_sum"), *per_bound)
    rows = F.explode(
        F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("count")) for i, b in enumerate(bounds)])
    )
    return wide.select("endpoint", "latency_sum", rows.alias("bucket")).select(
        "endpoint", "bucket.le", "bucket.count", "latency_sum"
    )


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double")), F.lit(0.0))


def _rate_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
        F.avg("latency_s").alias("mean_latency"),
    ]


def service_summary(requests: DataFrame) -> DataFrame:
    """Totals in one row: requests, items served, mean latency and both error rates."""
    totals = requests.agg(*_rate_aggregates())
    return totals.select(
        "requests",
        F.col("items").alias("items_served"),
        F.coalesce(F.col("mean_latency"), F.lit(0.0)).alias("mean_latency_s"),
        _ratio(F.col("errors"), F.col("items") + F.col("errors")).alias("error_rate"),
        _ratio(F.col("errors"), F.col("requests")).alias("request_error_rate"),
    )


def rate_columns() -> list[Column]:
    """The dashboard series of one window from its aggregates."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "requests",
        (F.col("items") / F.lit(float(WINDOW_SECONDS))).alias("items_per_s"),
        F.coalesce(F.col("mean_latency"), F.lit(0.0)).alias("mean_latency_s"),
        _ratio(F.col("errors"), F.col("items") + F.col("errors")).alias("error_rate"),
        _ratio(F.col("errors"), F.col("requests")).alias("request_error_rate"),
    ]


def windowed_rates(requests: DataFrame) -> DataFrame:
    """Items per second, mean latency and error rates per 5-minute window."""
    return requests.groupBy(F.window("ts", WINDOW)).agg(*_rate_aggregates()).select(*rate_columns())


def moving_rates(requests: DataFrame, slide: str = "15 seconds") -> DataFrame:
    """The same series over 5-minute windows that start every ``slide``, which must divide them.

    Requests are first added up per pane, the time from one start to the next,
    so that panes and not requests are copied into the overlapping windows.
    """
    panes = requests.groupBy(F.window("ts", slide).alias("pane")).agg(
        *_rate_aggregates(), F.sum("latency_s").alias("latency"), F.count("latency_s").alias("timed")
    )
    windows = panes.groupBy(F.window("pane.start", WINDOW, slide).alias("window")).agg(
        *(F.sum(c).alias(c) for c in ("requests", "items", "errors")),
        F.try_divide(F.sum("latency"), F.sum("timed").cast("double")).alias("mean_latency"),
    )
    return windows.select(*rate_columns())


def threshold_alerts(rates: DataFrame, rules: list[tuple[str, float]] = ALERT_RULES) -> DataFrame:
    """One row per window and breached rule; a single pass over the rates."""
    checks = F.explode(
        F.array(
            *[
                F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value"), F.lit(limit).cast("double").alias("threshold"))
                for metric, limit in rules
            ]
        )
    )
    return (
        rates.select("window_start", checks.alias("check"))
        .select("window_start", "check.metric", "check.value", "check.threshold")
        .where(F.col("value") > F.col("threshold"))
    )


def latency_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint.

    ``percentile_approx`` returns observed values whose rank is within
    ``n / accuracy`` of the exact rank: 0.01% of n at the default.
    """
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy)
    observed = requests.where(F.col("latency_s").isNotNull())
    return observed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "endpoint", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def daily_unique_users(log: DataFrame, endpoint: str = "/recommendations", rsd: float = 0.01) -> DataFrame:
    """Exact distinct requests and HyperLogLog++ distinct members per UTC day.

    Requests are deduplicated first (copies share their time, so their day),
    which makes the exact request count a plain count. Mixing an exact
    ``count_distinct`` with the sketch in one aggregation would make Spark
    keep one sketch per (day, request_id) group instead of one per day and
    partition. With ``rsd`` 0.01 the member estimate's relative standard
    error is 1%.
    """
    asked = distinct_requests(log.where((F.col("endpoint") == endpoint) & F.col("user_id").isNotNull()))
    return asked.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
    )


def daily_summaries(log: DataFrame, endpoint: str = "/recommendations") -> DataFrame:
    """One row per UTC day with requests: their number, and sketches of the members served and of the latencies.

    The sketches of several days can be merged. A member estimate has a relative
    standard error of 0.8%, a latency quantile a rank error below 0.5%.
    """
    day = utc_day(F.col("ts")).alias("day")
    return distinct_requests(log.where(F.col("endpoint") == endpoint)).groupBy(day).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg(F.when(F.col("status") == 200, F.col("user_id")), 14).alias("members"),
        F.count("latency_s").alias("timed"),
        F.kll_sketch_agg_double("latency_s", 1000).alias("latencies"),
    )


def rolling_levels(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Requests, members and the 95th percentile latency over the last ``spans`` days, for each day with a summary."""
    reached = F.explode(F.array(*(F.lit(n) for n in spans))).alias("days")
    each = summaries.select("*", reached)
    each = each.select(
        "requests", "members", "timed", "latencies", "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day")
    )
    levels = each.join(summaries.select("day"), "day", "left_semi").groupBy("day", "days").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"),
        F.sum("timed").alias("timed"),
        F.kll_merge_agg_double(F.when(F.col("timed") > 0, F.col("latencies"))).alias("latencies"),
    )
    p95 = F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(0.95)))
    return levels.select("day", "days", "requests", "members", p95.alias("p95_latency_s"))
