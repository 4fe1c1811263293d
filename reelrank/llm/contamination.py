"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of about a million words: for each term of a
segment its posting list, the sorted positions at which it stands. Documents
of a segment are numbered on with a gap between them, so no phrase crosses
one. The index is stored, and each block of benchmark items is searched
against it: a phrase's posting lists, shifted by the words' offsets, are
intersected from the phrase's rarest term on, so most phrases end at the first
list. What remains are exact occurrences. Items whose three rarest terms of a
phrase stand close together without the phrase itself are reported as near.

Null texts have no words, and items without words are not searched. An item
without an id counts in the hits, so documents that hold it are contaminated,
but as it cannot be named it is left out of the item count and of the list the
checksum is made of. Texts under one repeated id count as one item. Rows are handled one
by one, so repeated documents repeat their result; empty tables are fine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus, stored, words

SEGMENT_WORDS = 1_000_000
#: Characters of benchmark text searched at once; their terms are what a task is sent.
ITEM_BLOCK_CHARS = 4_000_000
GAP = 64
INDEX = "segment bigint, term binary, n int, positions array<int>, doc_ids array<bigint>, starts array<int>, lengths array<int>"


def _segment(number: int, doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Posting lists of one segment, and one row without a term that lists its documents."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + GAP)[:-1]])
    positions = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    flat = np.empty(lengths.sum(), dtype=object)
    flat[:] = [w for t in texts for w in t]
    codes, terms = pd.factorize(flat)
    counts = np.bincount(codes, minlength=len(terms))
    offsets = np.concatenate([[0], np.cumsum(counts), [len(flat)]]).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.array(positions[np.argsort(codes, kind="stable")], pa.int32()))
    none = [None] * len(terms)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(terms) + 1, number), pa.int64()),
            pa.array([*terms, None], pa.binary()),
            pa.array([*counts, 0], pa.int32()),
            listed,
            pa.array([*none, doc_ids], pa.list_(pa.int64())),
            pa.array([*none, starts], pa.list_(pa.int32())),
            pa.array([*none, lengths], pa.list_(pa.int32())),
        ],
        names=[f.split()[0] for f in INDEX.split(", ")],
    )


def build_index(docs: DataFrame) -> DataFrame:
    """The stored positional index of all words of ``docs`` (doc_id, text)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(words(text.as_py()))
                size += len(texts[-1]) + GAP
                if size >= SEGMENT_WORDS:
                    yield _segment(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _segment(number, ids, texts)

    return stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(segments, INDEX))


def phrases(items: list[tuple[str | None, str]], width: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every run of ``width`` words of the items (a shorter item is one phrase), with the ids it comes from, if any."""
    out: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        tokens = words(text)
        for at in range(max(1, len(tokens) - width + 1) if tokens else 0):
            out.setdefault(tuple(tokens[at : at + width]), set()).update(() if item_id is None else (item_id,))
    return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark in blocks of bounded text, at least one block."""
    block, size, sent = [], 0, False
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= ITEM_BLOCK_CHARS:
            yield block
            block, size, sent = [], 0, True
    if block or not sent:
        yield block


def _after(sorted_positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_positions, wanted).clip(max=len(sorted_positions) - 1)


def _search(ordered: list[tuple[list[tuple[bytes, int]], int, set[str]]], slop: int):
    """Search phrases, each given as its (term, offset) pairs from the rarest term on, its width and its items.

    Phrases of width 0 miss words that the corpus does not hold; they can only be near.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        listed = group["term"].notna()
        doc = group[~listed].iloc[0]
        starts, lengths = np.asarray(doc["starts"]), np.asarray(doc["lengths"])
        lists = {bytes(t): np.asarray(p) for t, p in zip(group["term"][listed], group["positions"][listed])}
        hit = np.zeros(starts[-1] + lengths[-1] + 1, dtype=bool)
        exact: dict[int, set[str]] = {}
        near: dict[int, set[str]] = {}
        for terms, width, items in ordered:
            first, offset = terms[0]
            if first not in lists:
                continue
            at = lists[first] - offset if width else lists[first][:0]
            for term, offset in terms[1:]:
                if (other := lists.get(term)) is None or not len(at):
                    at = at[:0]
                    break
                at = at[other[_after(other, at + offset)] == at + offset]
            for start in at:
                hit[start : start + width] = True
            for i in np.unique(np.searchsorted(starts, at, side="right") - 1):
                exact.setdefault(int(i), set()).update(items)
            rare = list(dict.fromkeys(t for t, _ in terms))[:3]
            if len(rare) == 3 and all(t in lists for t in rare):
                at = lists[first]
                for term in rare[1:]:
                    other = lists[term]
                    after = _after(other, at)
                    gap = np.minimum(np.abs(other[after] - at), np.abs(other[np.maximum(after - 1, 0)] - at))
                    at = at[gap <= slop]
                for i in np.unique(np.searchsorted(starts, at, side="right") - 1):
                    near.setdefault(int(i), set()).update(items)
        return pd.DataFrame(
            {
                "segment": group["segment"].iloc[0],
                "doc": np.arange(len(starts)),
                "doc_id": list(doc["doc_ids"]),
                "n_words": lengths,
                "hits": [np.flatnonzero(hit[s : s + n]) if i in exact else [] for i, (s, n) in enumerate(zip(starts, lengths))],
                "items": [sorted(exact.get(i, ())) for i in range(len(starts))],
                "near_items": [sorted(near.get(i, set()) - exact.get(i, set())) for i in range(len(starts))],
            }
        )

    return search


def _together(name: str) -> Column:
    """The distinct values of an array column over the blocks of the benchmark, one row each."""
    return F.array_distinct(F.flatten(F.collect_list(name)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 20) -> DataFrame:
    """One row per document: word and hit counts, the benchmark items found, and items that are near."""
    index = build_index(docs)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset=["text"])
    columns = ["segment", "term", "positions", F.col("doc_ids").cast("array<string>").alias("doc_ids"), "starts", "lengths"]
    parts = []
    for block in _blocks(items):
        found = phrases(block, width)
        terms = index.sparkSession.createDataFrame([(t,) for t in sorted({t for p in found for t in p})], "term binary")
        lists = index.join(F.broadcast(terms), "term", "left_semi")
        often = {bytes(r["term"]): r["n"] for r in lists.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        ordered = [
            (sorted(held, key=lambda x: (often[x[0]], x)), len(p) if len(held) == len(p) else 0, ids)
            for p, ids in found.items()
            if (held := [(t, i) for i, t in enumerate(p) if t in often])
        ]
        rows = lists.select(*columns).union(index.where("term IS NULL").select(*columns))
        parts.append(
            rows.groupBy("segment").applyInPandas(
                _search(ordered, slop),
                "segment bigint, doc int, doc_id string, n_words bigint, hits array<int>, items array<string>, near_items array<string>",
            )
        )
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    return (
        merged.groupBy("segment", "doc", "doc_id", "n_words")
        .agg(
            F.size(_together("hits")).cast("bigint").alias("n_hit"),
            F.sort_array(_together("items")).alias("items"),
            F.sort_array(_together("near_items")).alias("near_items"),
        )
        .select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            "n_words",
            "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "items",
            F.array_except("near_items", "items").alias("near_items"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    return contaminated_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
