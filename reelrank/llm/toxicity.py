"""Toxicity by the nearest labelled examples.

A bounded sample of labelled documents teaches the terms: those that stand in
toxic examples far more often than in others. Every example becomes a TF-IDF
vector over these terms, with document frequencies counted over the whole
corpus, and a small constant component that all texts share. Equal vectors are
one example with a count for each label.

The examples lie in an inverted index whose posting lists are cut into blocks
that know their largest weight. A text's exact nearest examples by cosine are
found by visiting blocks in the order of their upper bounds until none can
beat the last one kept. Their labels vote, weighted by the square of the
cosine and smoothed by the sample's base rate, so the score is an estimated
probability; the ids of the nearest examples are its evidence.

Null and empty texts hold no term and score like all texts without one. Ties
at the last place all vote. Without any label of either kind every text scores
the base rate (0.5 without labels). Rows are handled one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import exact_ids, read_corpus, whole_rows, words
from reelrank.llm.language import in_fold

#: Labelled documents the terms and examples are learned from, at most.
MAX_EXAMPLES = 20_000
#: Chi-squared statistic a term must reach, and documents it must stand in.
LEAST_CHI2, LEAST_DOCS = 30.0, 5
#: The statistic grows with the number of examples, so a term must also reach this share of it, however many there are.
LEAST_SHARE = 0.0075
COMMON_WEIGHT = 1.0
BLOCK = 128


@dataclass
class ExampleIndex:
    """Distinct example vectors in an inverted index of blocks with their largest weights."""

    idf: dict[bytes, float]
    neighbours: int
    #: Per distinct example: examples it stands for, toxic ones among them, and a few of their ids.
    size: np.ndarray
    toxic: np.ndarray
    ids: list[list[int]]
    #: For each term: block -> (largest weight, places in the block, weights there).
    postings: dict[bytes, dict[int, tuple[float, np.ndarray, np.ndarray]]]
    seen: dict[tuple, tuple[float, list[int]]] = field(default_factory=dict)

    @property
    def base_rate(self) -> float:
        return float(self.toxic.sum() / self.size.sum()) if self.size.sum() else 0.5

    def nearest(self, vector: dict[bytes, float]) -> list[tuple[float, int]]:
        """(cosine, example) of the nearest examples, best first, until they stand for ``neighbours`` labels; ties included."""
        bounds: Counter = Counter()
        for term, weight in vector.items():
            for block, (most, _, _) in self.postings.get(term, {}).items():
                bounds[block] += weight * most
        best: list[tuple[float, int]] = []
        least = 0.0
        for block, bound in bounds.most_common():
            if bound < least - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in vector.items():
                if (part := self.postings.get(term, {}).get(block)) is not None:
                    cosines[part[1]] += weight * part[2]
            cosines = cosines.round(12)
            best += [(float(cosines[i]), block * BLOCK + int(i)) for i in np.flatnonzero(cosines >= max(least, 1e-12))]
            best.sort(key=lambda x: (-x[0], x[1]))
            enough = np.searchsorted(np.cumsum([self.size[e] for _, e in best]), self.neighbours)
            if enough < len(best):
                least = best[enough][0]
                best = [x for x in best if x[0] >= least]
        return best

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The estimated probability that a text is toxic, and the ids of the nearest examples."""
        counts = Counter(filter(self.idf.__contains__, words(text)))
        key = tuple(sorted(counts.items()))
        if key not in self.seen:
            near = self.nearest(weighted(counts, self.idf))
            votes = np.array([(c * c * self.size[e], c * c * self.toxic[e]) for c, e in near]).reshape(-1, 2).sum(axis=0)
            if len(self.seen) >= 100_000:
                self.seen.clear()
            self.seen[key] = (float((votes[1] + self.base_rate) / (votes[0] + 1)), [i for _, e in near for i in self.ids[e]][:3])
        return self.seen[key]


def weighted(counts: dict[bytes, int], idf: dict[bytes, float]) -> dict[bytes, float]:
    """The TF-IDF vector of length one; the empty term is the component all texts share."""
    vector = {term: (1 + np.log(n)) * idf[term] for term, n in sorted(counts.items())} | {b"": COMMON_WEIGHT}
    norm = np.sqrt(sum(w * w for w in vector.values()))
    return {term: w / norm for term, w in vector.items()}


def build_index(examples: list[tuple[int, int, dict[bytes, int]]], idf: dict[bytes, float], neighbours: int) -> ExampleIndex:
    """Index of (doc_id, toxic, term counts) examples."""
    groups: dict[tuple, list[tuple[int, int]]] = {}
    for doc_id, toxic, counts in sorted(examples, key=lambda e: e[0]):
        groups.setdefault(tuple(sorted(counts.items())), []).append((doc_id, toxic))
    # Sorted by their terms, similar vectors share blocks and the blocks' bounds are tight.
    keys = sorted(groups)
    postings: dict[bytes, dict[int, list]] = {}
    for at, key in enumerate(keys):
        for term, weight in weighted(dict(key), idf).items():
            postings.setdefault(term, {}).setdefault(at // BLOCK, []).append((at % BLOCK, weight))
    packed = {
        term: {b: (max(w for _, w in p), np.array([i for i, _ in p]), np.array([w for _, w in p])) for b, p in blocks.items()}
        for term, blocks in postings.items()
    }
    toxic = np.array([sum(t for _, t in groups[k]) for k in keys], dtype=float)
    return ExampleIndex(
        idf, neighbours, np.array([len(groups[k]) for k in keys], dtype=float), toxic, [[i for i, _ in groups[k][:3]] for k in keys], packed
    )


def _document_counts(docs: DataFrame, terms: frozenset[bytes] | None = None) -> DataFrame:
    """(term, docs, toxic): documents that hold each term, and toxic ones among them; summed in the tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        toxic: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = set(words(text)) if terms is None else terms.intersection(words(text))
                held.update(found)
                if label:
                    toxic.update(found)
        if held:
            yield pd.DataFrame({"term": list(held), "docs": list(held.values()), "toxic": [toxic[t] for t in held]})

    parts = docs.select("text", "toxic").mapInPandas(count, "term binary, docs bigint, toxic bigint")
    return parts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def learn_examples(docs: DataFrame, labels: DataFrame, neighbours: int = 25, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Fit the index on at most ``max_examples`` rows of ``labels`` (doc_id, toxic) and the corpus ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded, so it can be broadcast and the texts stay where they are.
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.join(F.broadcast(sample), "doc_id")
    totals = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, bad = float(totals[0]), float(totals[1])
    a, b = F.col("toxic"), F.col("docs") - F.col("toxic")
    c, d = bad - a, (n - bad) - b
    chi2 = F.lit(n) * (a * d - b * c) * (a * d - b * c) / (F.col("docs") * (n - F.col("docs")) * F.lit(bad * (n - bad)))
    terms = []
    if 0 < bad < n:
        strong = _document_counts(labelled).where(F.col("docs") >= LEAST_DOCS).where((F.col("docs") < n) & (a * d > b * c))
        ranked = strong.select("term", chi2.alias("chi2")).where(F.col("chi2") >= max(LEAST_CHI2, LEAST_SHARE * n))
        terms = [bytes(r["term"]) for r in ranked.orderBy(F.desc("chi2"), "term").collect()]
    chosen = frozenset(terms)
    held = {bytes(r["term"]): r["docs"] for r in _document_counts(docs.withColumn("toxic", F.lit(0)), chosen).collect()} if terms else {}
    total = docs.count()
    idf = {t: float(np.log((1 + total) / (1 + held.get(t, 0))) + 1) for t in terms}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            counts = [Counter(filter(chosen.__contains__, words(t))) for t in batch["text"]]
            parts = {"terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], **parts})

    rows = labelled.mapInPandas(vectors, "doc_id bigint, toxic int, terms array<binary>, counts array<int>").collect()
    return build_index([(r[0], int(r[1] > 0), dict(zip(map(bytes, r[2]), r[3]))) for r in rows], idf, neighbours)


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, score, predicted and evidence (ids of the nearest examples) of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the examples, of which there are MAX_EXAMPLES at most

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            found = [shared.value.score(t) for t in batch["text"]]
            rows = pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in found]})
            yield rows.assign(predicted=(rows["score"] >= 0.5).astype(int), evidence=[e for _, e in found])

    columns = docs.select(F.col("doc_id").cast("bigint").cast("string").alias("doc_id"), F.col("text").cast("string"))
    return exact_ids(columns.mapInPandas(score, "doc_id string, score double, predicted int, evidence array<bigint>"))


def without_toxic(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py())[0] < 0.5 for t in batch.column(0).field(at)], pa.bool_()))

    rows = docs.select(whole_rows(docs).alias("doc"))
    return rows.mapInArrow(keep, rows.schema).select("doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from four of five folds of ``labels`` and marked as held out in the fifth."""
    docs, labels = read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels")
    scores = toxicity_scores(docs, learn_examples(docs, labels.where(~in_fold("doc_id", 5, 0))))
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted", "evidence")
