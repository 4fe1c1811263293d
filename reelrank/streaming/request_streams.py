"""The request-log measures kept up to date from the log read as a stream.

Copies of a request share its request_id and may arrive up to four days (in
event time) behind the newest request seen, so the stream carries a
four-day watermark: ``dropDuplicatesWithinWatermark`` remembers request ids
for that long, and a five-minute window stays open until the watermark
passes its end, so every late row still counts and each window is emitted
once, complete. All progress and state live in the query's checkpoint, and
the file sink commits each micro-batch exactly once, so a stopped query
resumes without losing or repeating rows.

A stream's table holds closed windows only. The registered calls return them
together with the windows still open, which are computed in batch from the log's
newest requests; the stream itself stays open, so later files continue it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.config import source_tag
from reelrank.operators import telemetry
from reelrank.sources.lake import Lake
from reelrank.sources.tables import read_stream, read_table

LATENESS = "4 days"
# Bumped whenever a stream's state or output layout changes, so old checkpoints are never resumed
# by incompatible code.
STATE_VERSION = 3
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the stored rows for the progress report takes another lookup at each write of a request id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamPaths:
    """Checkpoint and output folders of one named stream over one input folder."""

    def __init__(self, spark: SparkSession, name: str, data_dir: str):
        tag = source_tag(data_dir)
        lake = Lake(spark)
        # A stream's state lives beside its output table, so they are resumed, replaced and moved together.
        base = lake.path(f"streams/v{STATE_VERSION}/{name}/{tag}")
        self.checkpoint = f"{base}/_state"
        self.output_name = f"streams/v{STATE_VERSION}/{name}/{tag}/table"
        self.output = lake.path(self.output_name)


def closed_window_rates(events: DataFrame) -> DataFrame:
    """Five-minute rates of a request stream, each window emitted once after it closes."""
    return telemetry.windowed_rates(events.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"]))


def _run_available(query_builder) -> None:
    """Run a stream over all files there are, with its state in RocksDB: four days of request ids outgrow a heap."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        # A query keeps the settings it was started with, across restarts too.
        query: StreamingQuery = query_builder.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _append_stream(spark: SparkSession, data_dir: str, name: str, transform, with_open: bool, max_files: int | None) -> DataFrame:
    """Run the stream over the files it has not seen; return its table, and the open windows' rows if asked."""
    paths = StreamPaths(spark, name, data_dir)
    _run_available(
        transform(closed_window_rates(read_stream(spark, data_dir, "api_requests", max_files)))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(f"{name}_{source_tag(data_dir)}")
    )
    log = read_table(spark, data_dir, "api_requests")
    table = transform(telemetry.windowed_rates(log))  # Only for its columns; copies would count here.
    written = Lake(spark, paths.output).exists("")
    closed = spark.read.schema(table.schema).parquet(paths.output) if written else table.limit(0)
    if not with_open:
        return closed
    # Windows close in order, so all after the last one written are open (or gave no row when they closed).
    last = closed.agg(F.max("window_start")).first()[0] if written else None
    if last is not None:
        log = log.where(F.col("ts") >= F.lit(last) + F.expr(f"INTERVAL {telemetry.WINDOW}"))
    return closed.unionByName(transform(telemetry.windowed_rates(telemetry.distinct_requests(log))))


def request_rates_stream(spark: SparkSession, data_dir: str, with_open: bool = True, max_files: int | None = None) -> DataFrame:
    """Append each closed five-minute window's dashboard series to the rates table; return all windows so far."""
    return _append_stream(spark, data_dir, "request_rates", lambda rates: rates, with_open, max_files)


def alert_stream(spark: SparkSession, data_dir: str, with_open: bool = True, max_files: int | None = None) -> DataFrame:
    """Append threshold alerts of each closed window to the alerts table; return all alerts so far."""
    return _append_stream(spark, data_dir, "alerts", telemetry.threshold_alerts, with_open, max_files)


def request_counts_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep per-endpoint request, item and error counts current in a table.

    The counts and the remembered request ids live in the checkpoint's state
    store; each micro-batch rewrites the small per-endpoint table with the
    complete counts, which makes a replayed batch harmless.
    """
    paths = StreamPaths(spark, "request_counts", data_dir)
    lake = Lake(spark)

    def publish(counts: DataFrame, batch_id: int) -> None:
        lake.write(counts.coalesce(1), paths.output_name)

    deduped = read_stream(spark, data_dir, "api_requests", max_files).withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(
        ["request_id"]
    )
    writer = (
        telemetry.request_counts(deduped)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(f"request_counts_{source_tag(data_dir)}")
    )
    _run_available(writer)
    return lake.read(paths.output_name)
