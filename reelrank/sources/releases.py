"""Releases: sets of lake tables that become current together.

A release is written to a folder of its own, table by table. Committing it
appends one row to the release log beside it, a single small file that is
there or not, and only from then on do readers find the new tables. A run that
stops halfway leaves the previous release current, whole and unchanged. Older
releases stay for storage housekeeping to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.sources.lake import Lake

LOG = "number BIGINT, id STRING, label STRING"


class Release:
    """A release of ``name`` in the making."""

    def __init__(self, lake: Lake, name: str):
        self.lake, self.name, self.id = lake, name, uuid.uuid4().hex

    def write(self, df: DataFrame, table: str, **layout) -> DataFrame:
        return self.lake.write(df, f"{self.name}/{self.id}/{table}", **layout)

    def commit(self, label: str = "") -> None:
        """Make this release the current one; ``label`` says what it was made from or holds."""
        last = current(self.lake, self.name)
        row = [(last.number + 1 if last else 1, self.id, label)]
        log = self.lake.spark.createDataFrame(row, LOG).coalesce(1)
        log.write.mode("append").parquet(self.lake.path(f"{self.name}/log"))


def current(lake: Lake, name: str) -> Row | None:
    """Number, id and label of the last committed release of ``name``, if there is one."""
    if not lake.exists(f"{name}/log"):
        return None
    log = lake.spark.read.schema(LOG).parquet(lake.path(f"{name}/log"))
    return log.orderBy(F.desc("number"), F.desc("id")).first()


def table_name(name: str, release: Row, table: str) -> str:
    """Lake name of one table of a release."""
    return f"{name}/{release.id}/{table}"
