"""License notices in texts, misspelt ones included.

Exact notices are places where a phrase's words stand one after another,
whatever stands between them. Misspelt ones are found by the pigeonhole
principle: a phrase with at most k errors, cut into k + 1 pieces, holds one
piece unchanged. Those pieces are searched exactly, and only the surroundings
of a hit go through the regex library's bounded-error matching.

Null and empty texts have no words and no labels. Rows are handled one by one,
so repeated rows repeat their result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import exact_ids, read_corpus, words


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, its label and the errors (inserted, lost or changed letters) allowed in it.

    ``key`` is the word that tells the notice from those of other licenses; it must stand unchanged.
    """

    label: str
    phrase: str
    errors: int
    key: str = ""


# The notices whose exact places are counted.
CORE_NOTICES = (
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("apache-2", "apache license version 2", 2, "2"),
    # One letter tells cc by nc from cc by nd, so no error is allowed.
    Notice("cc-by-nc", "cc by nc", 0),
)
# Further notices that only add labels.
MORE_NOTICES = (
    Notice("gpl", "gnu general public license", 2),
    Notice("mpl-2", "mozilla public license version 2", 2, "2"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
)
SCHEMA = (
    "doc_id string, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
    "labels string, score double, notices array<struct<label:string,first_word:bigint,n_words:int,errors:int>>"
)


def exact_places(joined: bytes, phrase: str) -> list[int]:
    """Index of the first word of every place where the phrase's words stand consecutively.

    ``joined`` holds the words with one space before and after each.
    """
    sought, places, at, word = f" {phrase} ".encode(), [], -1, 0
    while (found := joined.find(sought, at + 1)) >= 0:
        word += joined.count(b" ", max(at, 0), found)
        places.append(word)
        at = found
    return places


def fuzzy_places(joined: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(first word, number of words, errors) of every place within the notice's allowed errors, exact ones left out."""
    if not notice.errors:
        return []
    phrase, pieces = notice.phrase.encode(), notice.errors + 1
    pattern = regex.compile(rb"(?b)(?<= )(?:%b){1<=e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True), notice.errors))
    spans: dict[tuple[int, int], int] = {}
    for i in range(pieces):
        start, end = len(phrase) * i // pieces, len(phrase) * (i + 1) // pieces
        at = -1
        while (at := joined.find(phrase[start:end], at + 1)) >= 0:
            low, high = max(0, at - start - notice.errors - 1), at - start + len(phrase) + notice.errors + 1
            if joined[at - start : at - start + len(phrase)] != phrase and (m := pattern.search(joined, low, high)):
                if not notice.key or notice.key.encode() in m[0].split():
                    spans[m.span()] = sum(m.fuzzy_counts)
    places, at, word = [], 0, -1
    for (start, end), errors in sorted(spans.items()):
        word += joined.count(b" ", at, start)
        places.append((word, joined.count(b" ", start, end) + 1, errors))
        at = start
    return places


def find_notices(text: str | None, core: tuple[Notice, ...], more: tuple[Notice, ...]) -> tuple:
    """One text's result, in the order of SCHEMA after doc_id."""
    tokens = words(text)
    joined = b" " + b" ".join(tokens) + b" "
    base = sorted((at, n.label, n.phrase.count(" ") + 1, 0) for n in core for at in exact_places(joined, n.phrase))
    found = base + [(at, n.label, n.phrase.count(" ") + 1, 0) for n in more for at in exact_places(joined, n.phrase)]
    score = 1.0 if found else 0.0
    for notice in core + more:
        for at, n_words, errors in fuzzy_places(joined, notice):
            found.append((at, notice.label, n_words, errors))
            score = max(score, 1 - errors / len(notice.phrase))
    labels = [",".join(sorted({f[1] for f in some})) for some in (base, found)]
    spans = [{"label": label, "first_word": at, "n_words": n, "errors": e} for at, label, n, e in sorted(found)]
    return len(tokens), len(base), base[0][0] if base else None, base[-1][0] if base else None, *labels, score, spans


def license_notices(
    docs: DataFrame, core: tuple[Notice, ...] = CORE_NOTICES, more: tuple[Notice, ...] = MORE_NOTICES
) -> DataFrame:
    """One row per document: word and notice counts, labels, a score and every notice with its place and errors."""
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            found = [(i, *find_notices(t, core, more)) for i, t in zip(batch["doc_id"], batch["text"])]
            rows = pd.DataFrame(found, columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return exact_ids(docs.select(F.col("doc_id").cast("bigint").cast("string").alias("doc_id"), F.col("text").cast("string")).mapInPandas(scan, SCHEMA))


def document_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all ``documents``."""
    return license_notices(read_corpus(spark, data_dir, "documents"))
