"""Grouping of spelling variants: words one edit apart, found by walking a trie as a relation.

The words, and the words read backwards, form a trie that is stored as a table
of edges; chains without a branch are one edge with a longer label. Each word
starts at the node of its first half and moves one edge per step by a join of
all (word, position, node, edits) states with the edge table. A state may
replace or drop one letter where the trie branches, and from then on has to
match exactly. An edit in the first half of a word is one in the second half
of the word read backwards, so no search starts near the root, where every
branch is open. Of two words one edit apart, the longer one finds the shorter,
or the one with the smaller letter the other.

A word's form is the most frequent of its near words, if that is much more
frequent than the word itself; its root is where its forms end.

Null and empty texts hold no words. Rows are handled one by one, so repeated
rows add to the counts; a row without an id counts as one with an empty id. An
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus, stored

RUN = "A-Za-zÀ-ÿ"
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Distinct words a task counts before it passes them on.
WORDS_AT_ONCE = 500_000
#: Letters by which the trie is dealt out to the tasks that build it; no search starts above them.
STEM = 3
EDGES = "node bigint, first string, label string, child bigint, ends boolean, follow string"


def dropped_letter(doc_id: int | None, word: str, one_in: int) -> str:
    """``word`` without one letter, if a checksum of the document's id and the word chooses it."""
    check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    at = check % len(word)
    return word if check % one_in else word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, shortest: int = 7, one_in: int = 31) -> DataFrame:
    """Every word of ``docs`` (doc_id, text) with at least ``shortest`` letters, and how often it occurs.

    Before they are counted, one in ``one_in`` words loses a letter.
    """
    runs = re.compile(f"[{RUN}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in Counter(runs.findall((text.as_py() or "").translate(_LOWER))).items():
                    total[dropped_letter(doc_id, word, one_in)] += n
                if len(total) >= WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return found.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))


def _node(side: str, prefix: str) -> int:
    return (xxhash.xxh64_intdigest(side + prefix, 42) + 2**63) % 2**64 - 2**63


def _half(side: str, length):
    """Where a word of some length starts: the two sides' starts add up to its length."""
    return (length + (side == "b")) // 2


def radix_edges(side: str, words: Iterator[str]) -> Iterator[tuple]:
    """Edges of the trie of sorted ``words`` below their stems.

    An edge is (node, first letter, label, child, whether a word ends at the
    child, the letters with which edges go on from there). Nodes stand where the trie branches, where words end, and where words start their search.
    """
    last, path, ends = "", [], set()
    follow: dict[int, str] = {}

    def close(down_to: int) -> Iterator[tuple]:
        while path and path[-1] > down_to:
            child = path.pop()
            if path and path[-1] < down_to:
                path.append(down_to)
            if path:
                label = last[path[-1] : child]
                follow[path[-1]] = follow.get(path[-1], "") + label[0]
                yield _node(side, last[: path[-1]]), label[0], label, _node(side, last[:child]), child in ends, follow.get(child, "")
            follow.pop(child, None)
            ends.discard(child)

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        if shared < STEM:
            yield from close(0)
            path[:] = [STEM]
        else:
            yield from close(shared)
        for depth in (_half(side, len(word)), len(word)):
            if depth not in path:
                insort(path, depth)
        ends.add(len(word))
        last = word
    yield from close(0)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, names = None, [f.split()[0] for f in EDGES.split(", ")]

    def rows() -> Iterator[tuple[str, str]]:
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

    source = rows()
    current = next(source, None)

    def one_side(side: str) -> Iterator[str]:
        nonlocal current
        while current is not None and current[0] == side:
            yield current[1]
            current = next(source, None)

    out = []
    while current is not None:
        for edge in radix_edges(current[0], one_side(current[0])):
            out.append(edge)
            if len(out) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
                out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states moved along one edge; ``near`` is what the word became by its one edit, null before it."""
    text, at, label, size = F.col("text"), F.col("at"), F.col("label"), F.length("label")

    def part(start: Column, length: Column) -> Column:
        return text.substr(start + 1, length)

    def open_(at: Column) -> Column:
        """Whether the rest of the word can go on or end at the child."""
        letter = part(at, F.lit(1))
        return F.when(letter == "", F.col("ends")).otherwise(F.contains("follow", letter))

    fresh, letter, rest = F.col("near").isNull(), part(at, F.lit(1)), part(at + 1, F.length("text"))
    same = (F.col("first") == letter) & (part(at, size) == label) & (fresh | open_(at + size))
    rest_same = part(at + 1, size - 1) == label.substr(F.lit(2), size)
    replaced = fresh & (letter != "") & (F.col("first") > letter) & rest_same & open_(at + size)
    dropped = fresh & (F.col("first") != letter) & (part(at + 1, size) == label) & open_(at + size + 1)
    before = text.substr(F.lit(1), at)
    moves = F.array(
        F.when(same, F.struct((at + size).alias("at"), F.col("near").alias("near"))),
        F.when(replaced, F.struct((at + size).alias("at"), F.concat(before, "first", rest).alias("near"))),
        F.when(dropped, F.struct((at + size + 1).alias("at"), F.concat(before, rest).alias("near"))),
    )
    moved = states.drop("ends").join(edges, "node").where(same | replaced | dropped)
    moved = moved.select("side", "text", F.col("child").alias("node"), "ends", F.explode(F.array_compact(moves)).alias("move"))
    return moved.select("side", "text", "move.at", "node", "move.near", "ends")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of ``words`` that differ by one inserted, deleted or replaced letter, in both directions."""
    sides = words.select(F.explode(F.array(F.struct(F.lit("a").alias("side"), F.col("word").alias("text")), F.struct(F.lit("b").alias("side"), F.reverse("word").alias("text")))).alias("s")).select("s.*")
    sides = stored(sides)
    dealt = sides.repartition("side", F.substring("text", 1, STEM)).sortWithinPartitions("side", "text")
    edges = stored(dealt.mapInArrow(_edges, EDGES))
    start = F.floor((F.length("text") + F.when(F.col("side") == "b", 1).otherwise(0)) / 2).cast("int")
    states = sides.select(
        "side",
        "text",
        start.alias("at"),
        F.xxhash64(F.concat("side", F.col("text").substr(F.lit(1), start))).alias("node"),
        F.lit(None).cast("string").alias("near"),
        F.lit(False).alias("ends"),
    )
    found = []
    while True:
        states = stored(_step(states, edges))
        if states.isEmpty():
            break
        left = F.length("text") - F.col("at")
        shorter = F.when(left == 1, F.expr("substring(text, 1, length(text) - 1)"))
        near = F.when(F.col("near").isNull(), shorter).when(left == 0, F.col("near"))
        forward = F.col("side") == "a"
        pairs = states.where("ends").select(F.when(forward, F.col("text")).otherwise(F.reverse("text")).alias("word"), near.alias("near"), "side")
        pairs = pairs.where("near IS NOT NULL")
        found.append(pairs.select("word", F.when(forward, F.col("near")).otherwise(F.reverse("near")).alias("near")))
        states = states.where((left > 0))
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = reduce(DataFrame.unionByName, found).distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def variant_forms(counts: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``counts`` (word, n), whose words are distinct.

    A form occurs at least ``times`` as often as the word; equally frequent ones go by code point.
    """
    counts = stored(counts.select("word", "n"))
    pairs = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    about = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    much = -F.col("best.less") >= times * F.col("n")
    rows = stored(
        counts.join(about, "word", "left").select(
            "word",
            F.when(much, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(much, -F.col("best.less")).alias("form_n"),
        )
    )
    # A form is at least ``times`` as frequent as its word, so chains of forms are short and have no cycles.
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of all ``documents`` that have seven letters and occur twice at least."""
    return variant_forms(word_counts(read_corpus(spark, data_dir, "documents")).where("n >= 2"))
