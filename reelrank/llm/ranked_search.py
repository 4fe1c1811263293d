"""Ranked lexical search: the best documents for each query, from posting lists with range-maximum tables.

The corpus is indexed in segments of about two million words. Each posting
list of a segment carries, for every document, the term's impact on the score,
and a sparse table that names the largest impact in any range of documents. A
query starts with all documents of a segment as one interval. The sum of its
terms' largest impacts bounds every score in an interval; the interval with
the largest bound is split at the document of the largest impact, whose score
is then computed exactly. The search ends when no bound can beat the k-th best
score. The segments' lists are merged per query.

Scores are integers, and equal scores go by ascending doc_id, rows without an
id last. Null texts and texts without a term are never found and count
nowhere. Every row of the queries is a query of its own, also where ids or
texts repeat; one without terms, or with terms that no document has, gives no
rows. Repeated documents are listed each. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import exact_ids, read_corpus, stored, words

SEGMENT_WORDS = 2_000_000
#: Queries searched together in a segment, about.
BLOCK_QUERIES = 1000
#: Intervals split at once, times the query's terms.
SPLITS_AT_ONCE = 4096
#: Distinct query terms sent to every executor at most; beyond that, Spark chooses how to join them.
TERMS_SENT = 200_000
INDEX = "segment bigint, term binary, docs array<int>, counts array<int>, doc_ids array<bigint>, lengths array<int>"


def _segment(number: int, doc_ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Posting lists of one segment in order of doc_id, and one row without a term that lists its documents."""
    order = sorted(range(len(texts)), key=lambda i: (doc_ids[i] is None, doc_ids[i] or 0))
    lengths = np.array([len(texts[i]) for i in order], dtype=np.int32)
    flat = np.empty(lengths.sum(), dtype=object)
    flat[:] = [w for i in order for w in texts[i]]
    codes, terms = pd.factorize(flat)
    pairs, counts = np.unique(codes * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(texts))
    offsets = pa.array(np.append(ends, ends[-1]), pa.int32())
    none = [None] * len(terms)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(terms) + 1, number), pa.int64()),
            pa.array([*terms, None], pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs % len(texts), pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
            pa.array([*none, [doc_ids[i] for i in order]], pa.list_(pa.int64())),
            pa.array([*none, lengths], pa.list_(pa.int32())),
        ],
        names=[f.split()[0] for f in INDEX.split(", ")],
    )


def build_index(docs: DataFrame) -> DataFrame:
    """The stored posting lists of all terms of ``docs`` (doc_id, text)."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if terms := words(text.as_py()):
                    ids.append(doc_id)
                    texts.append(terms)
                    size += len(terms)
                if size >= SEGMENT_WORDS:
                    yield _segment(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _segment(number, ids, texts)

    return stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(segments, INDEX))


class ImpactLists:
    """Posting lists over ``size`` documents with a sparse table of the places of range maxima."""

    def __init__(self, docs: list[np.ndarray], impacts: list[np.ndarray], size: int):
        self.size = size
        self.first = np.concatenate([[0], np.cumsum([len(d) for d in docs])])
        self.keys = np.concatenate([t * size + d.astype(np.int64) for t, d in enumerate(docs)])
        self.impacts = np.concatenate(impacts)
        self.level = np.frexp(np.arange(max(map(len, docs)) + 1))[1].clip(min=1) - 1
        # peaks[i, p] is the first place of the largest impact among the 2**i postings from p on.
        self.peaks = np.zeros((self.level[-1] + 1, len(self.keys)), dtype=np.int32)
        self.peaks[0] = np.arange(len(self.keys))
        for i in range(1, len(self.peaks)):
            near, far = self.peaks[i - 1, : -(1 << i - 1)], self.peaks[i - 1, 1 << i - 1 :]
            self.peaks[i, : len(near)] = np.where(self.impacts[far] > self.impacts[near], far, near)

    def _bounds(self, left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals (rows) given by each term's range of postings: the bound, and the document to split at."""
        level = self.level[right - left]
        near, far = self.peaks[level, np.minimum(left, len(self.keys) - 1)], self.peaks[level, np.maximum(right - (1 << level), 0)]
        at = np.where(self.impacts[far] > self.impacts[near], far, near)
        gain = np.where(right > left, self.impacts[at] * weights, 0)
        return gain.sum(axis=1), self.keys[at[np.arange(len(at)), gain.argmax(axis=1)]] % self.size

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the largest weighted sum of impacts above 0, equal sums by place, and their sums."""
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        start = np.zeros(1, dtype=np.int64)
        left, right = self.first[terms][None, :], self.first[terms + 1][None, :]
        bound, middle = self._bounds(left, right, weights)
        while True:
            full = len(docs) == k
            open_ = (bound > scores[-1]) | (bound == scores[-1]) & (start < docs[-1]) if full else bound > 0
            if not open_.any():
                return docs, scores
            bound, middle, start, left, right = bound[open_], middle[open_], start[open_], left[open_], right[open_]
            most = max(1, SPLITS_AT_ONCE // len(terms))
            chosen = np.argpartition(-bound, most)[:most] if len(bound) > most else np.arange(len(bound))
            doc, from_, to = middle[chosen], left[chosen], right[chosen]
            wanted = terms * self.size + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            exact = np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)] * weights, 0).sum(axis=1)
            docs, scores = np.concatenate([docs, doc]), np.concatenate([scores, exact])
            order = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[order], scores[order]
            new_left, new_right = np.concatenate([from_, at + held]), np.concatenate([at, to])
            new_bound, new_middle = self._bounds(new_left, new_right, weights)
            bound, middle = np.concatenate([np.delete(bound, chosen), new_bound]), np.concatenate([np.delete(middle, chosen), new_middle])
            start = np.concatenate([np.delete(start, chosen), start[chosen], doc + 1])
            left = np.concatenate([np.delete(left, chosen, axis=0), new_left])
            right = np.concatenate([np.delete(right, chosen, axis=0), new_right])


def _search(k: int, n_docs: int, n_terms: int):
    """Search one segment for one block of queries."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        listed = group["term"].notna()
        about = group[~listed].iloc[0]
        lists = group[listed]
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        if len(lists):
            size = 25 + 75 * np.asarray(about["lengths"], dtype=np.int64) * n_docs // n_terms
            docs = [np.asarray(d) for d in lists["docs"]]
            counts = [np.asarray(c, dtype=np.int64) for c in lists["counts"]]
            index = ImpactLists(docs, [10**9 * c // (1000 * c + 8 * size[d]) for d, c in zip(docs, counts)], len(size))
            query, weight = (np.concatenate([np.asarray(x) for x in lists[c]]) for c in ("queries", "weights"))
            term = np.repeat(np.arange(len(lists)), [len(q) for q in lists["queries"]])
            order = np.argsort(query, kind="stable")
            names, starts = np.unique(query[order], return_index=True)
            for name, part in zip(names, np.split(order, starts[1:])):
                best, scores = index.best(term[part], weight[part], k)
                found.append((np.full(len(best), name), best, scores))
        query, best, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({"query": query, "doc_id": np.asarray(about["doc_ids"], dtype=object)[best], "score": scores})

    return search


def best_documents(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for each row of ``queries`` (item_id, text)."""
    about = index.where("term IS NULL")
    sizes = about.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    n_docs, n_terms = (int(n or 0) for n in sizes)
    queries = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col("item_id").cast("string"), "text"))
    # The words of the index: runs of digits, letters (A-Z in lower case) and characters beyond ASCII.
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    terms = stored(
        queries.select("query", F.explode(found).alias("term"))
        .groupBy("query", F.col("term").cast("binary").alias("term"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    distinct = stored(terms.select("term").distinct())
    lists = stored(index.join(F.broadcast(distinct) if distinct.count() <= TERMS_SENT else distinct, "term"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum(F.size("docs")) + 1)))
    weights = lists.groupBy("term").agg(weight.alias("weight"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block")
    uses = F.collect_list(F.struct("query", (F.col("times") * F.col("weight")).alias("weight")))
    wanted = terms.join(weights, "term").groupBy(block, "term").agg(uses.alias("uses"))
    wanted = wanted.select("block", "term", F.col("uses.query").alias("queries"), F.col("uses.weight").alias("weights"))
    none = F.lit(None).cast("array<bigint>")
    columns = ["segment", "block", "term", "docs", "counts", "doc_ids", "lengths", "queries", "weights"]
    rows = lists.join(wanted, "term").select(*columns)
    every = about.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({"queries": none, "weights": none})
    hits = (
        rows.unionByName(every.select(*columns))
        .withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
        .groupBy("segment", "block")
        .applyInPandas(_search(k, n_docs, n_terms), "query bigint, doc_id string, score bigint")
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (
        exact_ids(hits)
        .withColumn("rank", place)
        .where(F.col("rank") <= k)
        .join(queries.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each item of ``benchmark``."""
    return best_documents(build_index(read_corpus(spark, data_dir, "documents")), read_corpus(spark, data_dir, "benchmark"))
