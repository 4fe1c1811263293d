"""Removal of long passages that repeat anywhere in a corpus, by a family of sparse suffix arrays.

Every string of ``LENGTH`` bytes contains an anchor: the place in it whose
next 32 bytes have the smallest hash. Equal strings have equal anchors, so it
is enough to index the suffixes that start at anchors, about one in 85. The
strings that share an anchor form one stretch of text.

The indexed suffixes lie in sorted levels that count them by the hash of their
first 32 bytes. A new batch of documents becomes a level of its own, and while
two levels cover equally many batches they are merged, so there are only
logarithmically many. Merge-scanning the suffixes against the levels leaves
those that start like another one. Stretches that equal another as a whole are
repeats; where they differ a repeat begins or ends, and there every string of
the stretch is compared.

Texts are UTF-8 bytes; null counts as empty. Hashes have 64 bits. Rows that
repeat an id and text are copies of each other like any other two documents.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import exact_ids, join_counted, read_corpus, stored

LENGTH, ANCHOR = 200, 32
#: Bytes hashed at once; longer texts are cut with an overlap, which only cuts stretches in two.
BYTES_AT_ONCE = 1 << 20
#: Stretches compared at once, about.
BUCKET = 1 << 14
_POSITION = np.uint64((1 << 21) - 1)
_BYTE_HASH = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two adjacent strings from their hashes."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the 32 and of the 128 bytes from each place on."""
    out, size, short = _BYTE_HASH[data], 1, None
    while size < 128:
        out = _joined(out[:-size], out[size:])
        size *= 2
        short = out if size == ANCHOR else short
    return short, out


def _string_hashes(long: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH bytes from each place on, from two overlapping strings of 128."""
    shift = LENGTH - 128
    return _joined(long[:-shift], long[shift:])


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of concatenated texts: (text, first place, last place, anchor hash, hash of the whole).

    Places are where strings of LENGTH bytes start; ``ends`` are the texts' ends in ``data``.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    short, long = _hashes(data)
    least = (short & ~_POSITION) | np.arange(len(short), dtype=np.uint64)
    size, places = 1, LENGTH - ANCHOR + 1
    while size * 2 <= places:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (places - size)], least[places - size :])
    anchor = (least & _POSITION).astype(np.int64)
    at = np.arange(len(anchor))
    text = np.searchsorted(ends, at, side="right")
    inside = at + LENGTH <= ends[text]
    at, text, anchor = at[inside], text[inside], anchor[inside]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = at[np.append(first[1:], len(at)) - 1] if len(at) else at
    first, text, anchor = at[first], text[first], anchor[first]
    # A stretch has at most 368 bytes, so three strings of 128 cover it.
    end = last + LENGTH - 128
    whole = _joined(_joined(long[first], long[np.minimum(first + 128, end)]), long[end] + (last - first).astype(np.uint64))
    return text, first, last, short[anchor].view(np.int64), whole.view(np.int64)


def _text_batches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, ends, text numbers, offsets) of texts or overlapping parts of long ones, about BYTES_AT_ONCE at a time."""
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - LENGTH + 1), BYTES_AT_ONCE):
            part = text[offset : offset + BYTES_AT_ONCE + LENGTH - 1]
            if size + len(part) > BYTES_AT_ONCE and parts:
                yield _batch(parts)
                parts, size = [], 0
            if len(part) >= LENGTH:
                parts.append((part, number, offset))
                size += len(part)
    if parts:
        yield _batch(parts)


def _batch(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(p for p, _, _ in parts), dtype=np.uint8)
    return data, np.cumsum([len(p) for p, _, _ in parts]), np.array([n for _, n, _ in parts]), np.array([o for _, _, o in parts])


def _encoded(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in texts]


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = batch["row"].to_numpy()
        for data, ends, numbers, offsets in _text_batches(_encoded(batch["text"])):
            text, first, last, anchor, whole = stretches(data, ends)
            begin = np.concatenate([[0], ends[:-1]])[text] - offsets[text]
            yield pd.DataFrame(
                {"row": rows[numbers[text]], "first": first - begin, "last": last - begin, "anchor": anchor, "whole": whole}
            )


class SuffixLevels:
    """Levels of indexed suffixes (anchor, n): how many suffixes start with the anchor's bytes."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch, then merge levels that cover equally many batches."""
        level, covers = stored(self._merged(suffixes.select("anchor", F.lit(1).cast("bigint").alias("n")))), 1
        while self.levels and self.levels[-1][0] == covers:
            _, other = self.levels.pop()
            level, covers = stored(self._merged(other.union(level))), 2 * covers
        self.levels.append((covers, level))

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor").agg(F.sum("n").alias("n")).sortWithinPartitions("anchor")

    def repeated(self) -> DataFrame:
        """Anchors of more than one suffix, with their number ``n``."""
        rows = self.levels[0][1]
        for _, level in self.levels[1:]:
            rows = rows.union(level)
        return (stored(self._merged(rows)) if len(self.levels) > 1 else rows).where("n > 1")


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each stretch in ``edges``."""
    columns, out = ["row", "first", "bucket", "split", "piece"], []
    for batch in batches:
        for row, text, edges in zip(batch["row"], _encoded(batch["text"]), batch["edges"]):
            for e in edges:
                out.append((row, e["first"], e["bucket"], e["split"], text[e["first"] : e["last"] + LENGTH]))
                if len(out) == BUCKET:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def _shared_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings that occur twice in a bucket; of split anchors also every string, to be compared across buckets."""
    sizes = group["piece"].map(len).to_numpy()
    begins, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(group)), strings)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    data = np.frombuffer(b"".join(group["piece"]), dtype=np.uint8)
    hashes = _string_hashes(_hashes(data)[1])[begins[owner] + step]
    _, one, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    shared = count[which] > 1
    edge = np.flatnonzero(np.diff(owner, prepend=-1))
    starts, stops = shared.copy(), shared.copy()
    starts[1:] &= ~shared[:-1]
    stops[:-1] &= ~shared[1:]
    starts[edge] = shared[edge]
    stops[edge[1:] - 1] = shared[edge[1:] - 1]
    rows, places = group["row"].to_numpy()[owner], group["first"].to_numpy()[owner] + step
    runs = pd.DataFrame({"row": rows[starts], "first": places[starts], "last": places[stops], "string": pd.array([None] * int(starts.sum()), "Int64")})
    one = one[group["split"].to_numpy()[owner[one]]]
    lone = pd.DataFrame({"row": rows[one], "first": places[one], "last": places[one], "string": pd.array(hashes[one].view(np.int64), "Int64")})
    return pd.concat([runs, lone])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in filter(len, batches):
        out = []
        for text, spans in zip(_encoded(batch["text"]), batch["spans"]):
            gone = np.zeros(len(text) + 1, dtype=np.int32)
            if spans is not None and len(spans):
                np.add.at(gone, [s["first"] for s in spans], 1)
                np.add.at(gone, [s["last"] + LENGTH for s in spans], -1)
            removed = np.cumsum(gone)[:-1] > 0
            runs = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            kept = np.frombuffer(text, dtype=np.uint8)[~removed].tobytes()
            out.append((len(text), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(out, columns=columns)], axis=1)


def without_repeats(docs: DataFrame, batches: int = 4) -> DataFrame:
    """One row per document: byte counts, removed runs, and what is kept (bytes and their SHA-256).

    Every byte covered by a string of LENGTH bytes that also starts anywhere
    else is removed. ``batches`` is how many parts the corpus is indexed in.
    """
    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # Rows are known by id and text together; rows equal in both repeat each other's text anyway.
    row = F.xxhash64("doc_id", "text")
    suffixes = stored(columns.select(row.alias("row"), "text").mapInPandas(_suffixes, "row bigint, first int, last int, anchor bigint, whole bigint"))
    levels = SuffixLevels()
    for part in range(batches):
        levels.add(suffixes.where(F.pmod("row", F.lit(batches)) == part))
    known = stored(join_counted(suffixes, levels.repeated(), ["anchor"]).drop("n"))
    buckets = known.count() // BUCKET + 1

    place = F.struct("row", "first")
    alike = known.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    kinds = alike.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BUCKET).alias("parts"), F.count(F.lit(1)).alias("kinds"))
    known = join_counted(known, stored(alike.join(kinds, "anchor")), ["anchor", "whole"])
    repeated = known.where("n > 1").select("row", "first", "last")
    # One stretch of each kind meets the others of its anchor, in parts of bounded size if there are very many.
    part = F.pmod(F.xxhash64("row", "first"), F.col("parts"))
    edge = F.struct("first", "last", F.pmod(F.xxhash64("anchor", part), F.lit(buckets)).alias("bucket"), (F.col("parts") > 1).alias("split"))
    edges = known.where("kinds > 1").where((F.col("n") == 1) | (place == F.col("place")))
    texts = columns.withColumn("row", row)
    pieces = (
        texts.join(edges.groupBy("row").agg(F.collect_list(edge).alias("edges")), "row")
        .select("doc_id", "row", "text", "edges")
        .mapInPandas(_pieces, "row bigint, first int, bucket bigint, split boolean, piece binary")
    )
    runs = pieces.groupBy("bucket").applyInPandas(_shared_strings, "row bigint, first int, last int, string bigint")
    # Strings of split anchors stand once per bucket, so few rows share a string here.
    met = F.count(F.lit(1)).over(Window.partitionBy(F.coalesce("string", F.xxhash64("row", "first", "last"))))
    shared = runs.withColumn("met", met).where("string IS NULL OR met > 1").select("row", "first", "last")
    spans = repeated.union(shared).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    schema = "doc_id string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return exact_ids(texts.join(spans, "row", "left").select(F.col("doc_id").cast("string"), "text", "spans").mapInPandas(_cut, schema))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the passages of 200 bytes and more that occur twice."""
    return without_repeats(read_corpus(spark, data_dir, "documents")).drop("kept")
