"""Helpers the corpus operators share: stored intermediate tables, words, and connected components."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import reelrank
from reelrank.config import checkpoint_root
from reelrank.operators.stats import global_rank
from reelrank.sources.tables import table_path

# Bytes that separate words become spaces and A-Z become a-z. Words hold 0-9, a-z and every byte of a
# non-ASCII character, so the table works on UTF-8 without decoding it.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

BATCH_KEY, TEXTS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that tasks can import it there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(reelrank.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="reelrank-")) / "reelrank.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in root.rglob("*.py"):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks in batches of TEXTS_AT_ONCE rows, unless the application sets another number.

    Whole texts take some kilobytes each. Spark's default of 10,000 rows holds tens of megabytes of them several times
    over, in the JVM's native memory and in every Python worker.
    """
    if not spark.sparkContext.getConf().contains(BATCH_KEY):
        spark.conf.set(BATCH_KEY, TEXTS_AT_ONCE)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    ship_package(spark)
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def exact_ids(rows: DataFrame, name: str = "doc_id") -> DataFrame:
    """``rows`` with the ids turned from text back to numbers.

    pandas makes a whole column of numbers with a missing one floating-point,
    which rounds large ids, so ids pass through it as text.
    """
    return rows.withColumn(name, F.col(name).cast("bigint"))


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder below the shared checkpoint folder, and read from there.

    Cuts the lineage: a lost executor costs a read, not the work again, and
    values that depend on the run (such as generated ids) stay as written.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, facts: DataFrame, on: list[str], share: int = 4096) -> DataFrame:
    """``rows`` inner-joined with ``facts``, which has one row per key and in ``n`` the number of rows that hold the key.

    Keys that hold over one in ``share`` of all rows, of which there are fewer
    than ``share``, are broadcast, so that their rows stay where they are; only
    the others are shuffled.
    """
    often = F.col("n") * share > rows.count()
    hot = facts.where(often)
    rest = rows.join(F.broadcast(hot.select(*on)), on, "left_anti").join(facts.where(~often), on)
    return rows.join(F.broadcast(hot), on).unionByName(rest)


def whole_rows(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that columns added beside it cannot clash with theirs."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns])


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(row, doc) for every row of ``docs``, a table as read from Parquet files: a key of its own and the row as a struct.

    The key is made of the row's file and its place there, so it is the same
    each time the table is read, whatever the ids in it are.
    """
    place = docs.metadataColumn("_metadata")
    placed = docs.select(whole_rows(docs).alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("at"))
    files = global_rank(placed.select("file").distinct(), ["file"], "number")
    # One short row a file, of which Spark's own file listing keeps more on the driver.
    return placed.join(F.broadcast(files), "file").select((F.shiftleft("number", 40) + F.col("at")).alias("row"), "doc")


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links a[i]-b[i] by one link from each node to the smallest node it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_ = low != high
        left, right = left[open_], right[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root != (up := root[root])).any():
            root = up
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        a, b = star_edges(links["a"].to_numpy(), links["b"].to_numpy())
        yield pd.DataFrame({"a": b, "b": a})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b BIGINT); a component is named by its smallest node.

    Every round points each node at its smallest neighbour and merges nodes
    with what they point at, so the graph shrinks until no link is left.
    Links are first thinned to stars inside each task. Nothing is collected.
    """
    links = stored(links.select("a", "b").where("a != b").mapInPandas(_local_stars, "a bigint, b bigint").distinct())
    labels = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        parent = stored(both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("up")))
        if labels is None:
            labels = parent.select("node", F.col("up").alias("component"))
        else:
            step = parent.select(F.col("node").alias("component"), "up")
            labels = stored(
                labels.join(step, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
            )
        merged = (
            links.join(parent.select(F.col("node").alias("a"), F.col("up").alias("ua")), "a")
            .join(parent.select(F.col("node").alias("b"), F.col("up").alias("ub")), "b")
            .where("ua != ub")
            .select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b"))
        )
        links = stored(merged.distinct())
        if links.isEmpty():
            return labels
