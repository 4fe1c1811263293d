"""Column expressions over catalogue titles and genre strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.ratings import stripped

# A release year: an opening parenthesis, exactly four ASCII digits, a closing parenthesis.
YEAR_PATTERN = r"\(([0-9]{4})\)"
# Genre placeholder the catalogue uses for movies without genres.
NO_GENRES = "(no genres listed)"


def release_year(title: Column) -> Column:
    """The first ``(dddd)`` group anywhere in the title as an INT, else NULL."""
    return F.nullif(F.regexp_extract(title, YEAR_PATTERN, 1), F.lit("")).try_cast("int")


def normalized_genre(name: Column) -> Column:
    """A genre name trimmed of surrounding white space and lower-cased."""
    return F.lower(stripped(name))


def genre_tokens(genres: Column) -> Column:
    """Distinct normalised genre tokens of a pipe-separated genre string, left to right.

    Empty parts and the no-genres placeholder are dropped; NULL input gives NULL.
    """
    parts = F.transform(F.split(genres, r"\|"), normalized_genre)
    return F.array_distinct(F.filter(parts, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES))))


def normalized_genre_list(genres: Column) -> Column:
    """A declared genre list normalised to a sorted set; NULL becomes empty."""
    names = F.transform(F.coalesce(genres, F.array().cast("array<string>")), normalized_genre)
    return F.array_sort(F.array_distinct(F.filter(names, lambda g: g != F.lit(""))))
