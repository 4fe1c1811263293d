"""Column expressions for raw rating lines: parsing, validation, time units and key hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Characters a decimal number is written with, and the white space stripped around it.
DECIMAL_CHARS = "0123456789+-."
WHITE_SPACE = " \t\n\r\f\u000b"
# Epoch values above this are milliseconds, not seconds.
MILLISECOND_EPOCH_FLOOR = 100_000_000_000
# Valid star ratings, inclusive.
RATING_MIN = 1.0
RATING_MAX = 5.0

# Reasons a raw line is rejected, in the order they are tested.
NULL_KEY = "null_key"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"


def stripped(text: Column) -> Column:
    """``text`` without surrounding white space (tabs and newlines included)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def rating_number(raw: Column) -> Column:
    """The typed rating as a DOUBLE, or NULL when the text is not a decimal number.

    Equivalent to matching ``DECIMAL_PATTERN`` and casting, without a regex:
    among texts the DOUBLE cast accepts, the only ones that are not plain
    decimals ('NaN', 'Infinity', exponents, type suffixes, hex) contain a
    character other than digits, sign and dot.
    """
    text = stripped(raw)
    plain = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    return F.when(plain, text.try_cast("double"))


def reject_reason(user_id: Column, movie_id: Column, raw_rating: Column) -> Column:
    """Why a raw line fails validation (NULL when it is valid)."""
    value = rating_number(raw_rating)
    return (
        F.when(user_id.isNull() | movie_id.isNull(), F.lit(NULL_KEY))
        .when(value.isNull(), F.lit(NOT_A_NUMBER))
        .when((value < RATING_MIN) | (value > RATING_MAX), F.lit(OUT_OF_RANGE))
    )


def epoch_seconds(epoch: Column) -> Column:
    """Epoch seconds; millisecond values are divided by 1000 and truncated."""
    return F.when(epoch > MILLISECOND_EPOCH_FLOOR, F.floor(epoch / F.lit(1000))).otherwise(epoch).cast("bigint")


def key_bucket(seed: int, user_id: Column, movie_id: Column, buckets: int = 100) -> Column:
    """A bucket in ``[0, buckets)`` fixed by the (user, movie) pair alone.

    The first 8 hex digits of MD5('seed:user_id:movie_id') read as a number,
    modulo ``buckets``. Membership never depends on partitioning, cluster
    size or other rows, so samples, splits and folds are repeatable.
    """
    text = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
