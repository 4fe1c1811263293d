"""Headerless '::'-delimited text, the format the catalog tables declare for ratings."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SEPARATOR = "::"
RATING_TEXT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT"


def rating_text(rating) -> F.Column:
    """A rating as people type it: '4' when whole, otherwise its shortest exact decimal ('3.5').

    Half stars come out with one decimal; a finer valid rating such as 3.25
    keeps its digits, so reading the text back always gives the same number.
    """
    whole = rating == F.floor(rating)
    return F.when(whole, rating.cast("bigint").cast("string")).otherwise(rating.cast("string"))


def rating_lines(clean: DataFrame) -> DataFrame:
    """One text line per clean rating: ids, rating and epoch joined by '::'; a NULL epoch is empty."""
    fields = [
        F.col("user_id").cast("string"),
        F.col("movie_id").cast("string"),
        rating_text(F.col("rating")),
        F.coalesce(F.col("rated_epoch").cast("string"), F.lit("")),
    ]
    return clean.select(F.concat_ws(SEPARATOR, *fields).alias("line"))


def read_delimited(
    spark: SparkSession, path: str, schema: str, sep: str = SEPARATOR, encoding: str = "UTF-8"
) -> DataFrame:
    """Headerless delimited text, columns by position: one row per line, typed, with ``line`` NULL.

    Lines are cut at every separator, with no quoting, so a title that starts
    with a double quote is read as is. Empty fields are NULL. Lines with
    another number of fields, or with text where a number belongs, are set
    aside: ``line`` holds their text, and their other columns mean nothing.
    """
    columns = StructType.fromDDL(schema).fields
    line = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    cut = spark.read.text(path).select(line.alias("line")).withColumn("fields", F.split("line", re.escape(sep), -1))
    texts = [F.nullif(F.get("fields", i), F.lit("")) for i in range(len(columns))]
    typed = [t if c.dataType == StringType() else t.try_cast(c.dataType) for t, c in zip(texts, columns)]
    bad = F.size("fields") != len(columns)
    for text, value in zip(texts, typed):
        bad |= text.isNotNull() & value.isNull()
    return cut.select(*[v.alias(c.name) for v, c in zip(typed, columns)], F.when(bad, F.col("line")).alias("line"))


def write_delimited_table(spark: SparkSession, lines: DataFrame, table: str, database: str) -> tuple[str, str]:
    """Write text lines as the managed table ``database.table``, typed delimited text; return its name and folder.

    A catalog that lives only as long as its session forgets its tables but
    leaves their folders; such a folder is declared again by its location.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{table}"
    create = f"CREATE TABLE IF NOT EXISTS {qualified} ({RATING_TEXT_SCHEMA}) USING csv OPTIONS (sep '{SEPARATOR}', quote '', header 'false')"
    try:
        spark.sql(create)
    except (AnalysisException, SparkRuntimeException) as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        folder = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first()["info_value"]
        spark.sql(f"{create} LOCATION '{folder}/{table}'")
    path = spark.sql(f"DESCRIBE FORMATTED {qualified}").where("col_name = 'Location'").first()["data_type"]
    lines.select("line").write.mode("overwrite").text(path)
    spark.sql(f"REFRESH TABLE {qualified}")
    return qualified, path


def assert_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Fail unless both DataFrames hold the same multiset of rows.

    One shuffle: rows of both sides are grouped by value (NULL equal to NULL)
    with +1 and -1 weights; any group whose weights do not cancel differs.
    """
    columns = expected.columns
    signed = expected.select(*columns, F.lit(1).alias("_side")).unionByName(actual.select(*columns, F.lit(-1).alias("_side")))
    differing = signed.groupBy(*columns).agg(F.sum("_side").alias("_balance")).where(F.col("_balance") != 0)
    if not differing.isEmpty():
        raise AssertionError("round trip changed the rows")
