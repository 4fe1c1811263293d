"""Best-fit packing of tokenized documents into training sequences.

Documents are tokenized and those longer than a sequence are cut. The pieces
are then packed longest first, each into the fullest sequence that still has
room. Pieces of equal length are interchangeable, and so are sequences with
equal gaps; there are at most as many of either as a sequence has tokens. So a
sweep handles one length at a time: its pieces, counted by Spark, take the
next larger gaps, as many as they need, and leave smaller gaps for the next
sweep. The sweeps yield runs that say where the pieces of each rank go, and
the pieces, range-sorted and ranked by Spark, look their places up there.

Null and empty texts become the end token alone. Every row is packed by
itself, repeated rows too; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus, stored
from reelrank.operators.stats import global_rank

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's special token, which is one token wherever a text holds it.
SPECIAL = {"<|endoftext|>": 50256}
#: The look-ahead in SPLIT exhausts the tokenizer's stack on about a million spaces in a row, so long runs are split here.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")


@lru_cache(2)
def encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The tokenizer of a rank file, loaded once per process; it gives the ids of the same vocabulary's JSON file."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pieces = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    whole = tiktoken.Encoding("bytes-whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space of a run belongs to what follows it.
            end = run.end() - (run.end() < len(text))
            ids += pieces.encode(text[at : run.start()], allowed_special="all") + whole.encode_ordinary(text[run.start() : end])
            at = end
        return ids + pieces.encode(text[at:], allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length and the CRC-32 of its ids.

    A document's ids are followed by ``end_token``. All pieces of a longer
    document but the first hold ``capacity`` tokens. ``ranks_file`` must be
    readable under that path on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_token], dtype="<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length, longest first.

    A run (first rank, length, first sequence, pieces per sequence, offset)
    places the pieces from its rank up to the next run's: the given number in
    each of consecutive sequences, the first of them at the offset.
    """
    runs, rank, sequences = [], 0, 0
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # size of gap -> (first sequence, number of sequences)

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_:
                open_[gap] = []
                insort(gaps, gap)
            open_[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = gap // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            runs.append((rank, length, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, int(rest > 0))
            leave(gap, first + full + int(rest > 0), n - full - int(rest > 0))
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences are filled without gaps from offset 0."""
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(best_fit_runs(counts, capacity), dtype=np.int64).reshape(-1, 5)
    ranked = global_rank(pieces, [F.desc("length"), *(c for c in pieces.columns if c != "length")])

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(len(names)).to_numpy() - 1
            first, length, sequence, each, offset = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1].T
            number = rank - first
            placed = pa.array(sequence + number // each), pa.array(offset + number % each * length)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "rank").mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return pack(token_pieces(read_corpus(spark, data_dir, "documents"), ranks))
