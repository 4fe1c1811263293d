"""SentencePiece encoding that knows where in the original text every piece comes from.

A text is first normalised: from left to right, the longest prefix that the
model's compiled character map holds is replaced, everything else is copied,
and each normalised character remembers the source character it came from. The
normalised text is then cut into pieces, and their ends are projected through
that alignment to byte offsets of the text as it was.

Null and empty texts have no pieces. Rows are handled one by one, so repeated
rows repeat their result; an empty table gives an empty result. Columns other
than the two that are read are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reelrank.llm.common import read_corpus

MODEL = "piece_bpe_32k.model"
#: Pieces sent back to Spark at once, but for a single longer text.
PIECES_AT_ONCE = 1 << 20
BYTE, USER_DEFINED = 6, 4
ENCODED = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


def _one_of(chars: set[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(chars))) + "]"


class Normalizer:
    """Longest-prefix replacement with source alignment.

    ``rules`` maps strings to their replacements; ``verbatim`` are strings that
    are copied as they stand. With ``squeeze``, spaces at both ends go and runs
    of spaces become one. With ``lead``, a text that is not empty gets a space
    in front.
    """

    def __init__(self, rules: dict[str, str], verbatim: list[str] = (), squeeze: bool = False, lead: bool = True):
        self.rules = rules | {s: s for s in verbatim}
        self.squeeze, self.lead = squeeze, lead
        self.longest: dict[str, int] = {}
        for key in self.rules:
            self.longest[key[0]] = max(self.longest.get(key[0], 0), len(key))
        single = {k for k in self.rules if len(k) == 1}
        longer = [k for k in self.rules if len(k) > 1]
        wanted = [_one_of(single)] if single else []
        if longer:
            wanted.append(_one_of({k[0] for k in longer}) + f"(?={_one_of({k[1] for k in longer})})")
        self.candidates = re.compile("|".join(wanted)) if wanted else None

    def prefix(self, text: str, at: int) -> tuple[str, int]:
        """What the longest known prefix of ``text[at:]`` becomes, and its length; a single character stays as it is."""
        for size in range(self.longest.get(text[at], 0), 0, -1):
            if (found := self.rules.get(text[at : at + size])) is not None and at + size <= len(text):
                return found, size
        return text[at], 1

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its characters and its end, the index of the source character."""
        if self.candidates is None:
            out, source = text, np.arange(len(text) + 1)
        else:
            parts, places, at = [], [], 0
            for match in self.candidates.finditer(text):
                if (start := match.start()) < at:
                    continue
                new, size = self.prefix(text, start)
                parts += text[at:start], new
                places += np.arange(at, start), np.full(len(new), start)
                at = start + size
            out = "".join([*parts, text[at:]])
            source = np.concatenate([*places, np.arange(at, len(text) + 1)])
        first = 0
        if self.squeeze:
            while first < len(text) and (found := self.prefix(text, first))[0] == " ":
                first += found[1]
            space = np.frombuffer(out.encode("utf-32-le"), dtype=np.uint32) == 32
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            end = np.flatnonzero(kept)[-1:]
            if len(end) and space[end[0]]:
                kept[end[0]] = False
                source = np.append(source[:-1], source[end[0]])
            out = "".join(np.array(list(out), dtype=object)[kept])
            source = np.append(source[:-1][kept], source[-1])
            if not out:
                return "", source[-1:]
        if self.lead and text:
            out, source = " " + out, np.concatenate([[first], source])
        return out, source


class PieceEncoder:
    """Encodes texts with one SentencePiece model; ``encode`` also gives each piece's bytes in the text."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark spaces in front of words are supported")
        rules = dict(SentencePieceNormalizer(normalizer_spec=spec).Decompile()) if spec.precompiled_charsmap else {}
        verbatim = [p.piece for p in proto.pieces if p.type == USER_DEFINED]
        self.normalize = Normalizer(rules, verbatim, spec.remove_extra_whitespaces, spec.add_dummy_prefix)
        self.decode = SentencePieceProcessor(model_proto=model).decode
        # The same pieces for text that is normalised already.
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = np.array([p.type for p in proto.pieces])
        self.chars = np.array([1 if p.type == BYTE else len(p.piece) for p in proto.pieces])
        # Bytes 0x80 to 0xBF go on with the character that the piece before began.
        goes_on = [p.type == BYTE and 0x80 <= int(p.piece[3:5], 16) < 0xC0 for p in proto.pieces]
        self.goes_on = np.array(goes_on) if (kinds == BYTE).any() else None

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and where each starts and ends in its UTF-8 bytes.

        Of the pieces that spell out one character's bytes, the last covers the character.
        """
        text = text or ""
        plain, source = self.normalize(text)
        if self.goes_on is not None:
            ids = self.pieces.encode(plain, out_type="numpy").astype(np.int32)
            chars = self.chars[ids]
            chars[:-1][self.goes_on[ids[1:]]] = 0
            ends = np.cumsum(chars)
            starts = ends - chars
        else:
            found = self.pieces.encode(plain, out_type="offset_mapping")
            ids = np.array(found["ids"], dtype=np.int32)
            starts, ends = np.array(found["offsets"], dtype=np.int64).reshape(-1, 2).T
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            sizes = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
            source = np.concatenate([[0], np.cumsum(sizes)])[source]
        return ids, source[starts].astype(np.int32), source[ends].astype(np.int32)


@lru_cache(2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per process."""
    with open(model_file, "rb") as file:
        return PieceEncoder(file.read())


def encoded_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, starts and ends (byte offsets in the text) of every document's pieces.

    ``model_file`` must be readable under that path on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            rows, first, size = [], 0, 0
            for at, text in enumerate(batch.column(1), 1):
                rows.append(pieces.encode(text.as_py()))
                size += len(rows[-1][0])
                if size >= PIECES_AT_ONCE or at == len(batch):
                    ends = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(ends, np.concatenate(c)) for c in zip(*rows)]
                    doc_ids = batch.column(0).slice(first, at - first)
                    yield pa.RecordBatch.from_arrays([doc_ids, *lists], names=["doc_id", "ids", "starts", "ends"])
                    rows, first, size = [], at, 0

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def _per_text(encoded: DataFrame, schema: str, row: Callable[[list[int]], tuple]) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(row(ids.as_py() or []) for ids in batch.column(1)))) or [[] for _ in schema.split(",")]
            arrays = [pa.array(c, pa.int64() if kind.endswith("bigint") else pa.string()) for c, kind in zip(columns, schema.split(","))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *(f.split()[0] for f in schema.split(","))])

    return encoded.select("doc_id", "ids").mapInArrow(rows, f"doc_id bigint, {schema}")


def decoded_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text for the ``ids`` of each row."""
    return _per_text(encoded, "text string", lambda ids: (encoder(model_file).decode(ids),))


def round_trip_digests(encoded: DataFrame, model_file: str) -> DataFrame:
    """Number of pieces, checksum of their ids and checksum of the decoded text, to compare two runs by."""

    def digests(ids: list[int]) -> tuple[int, str, str]:
        decoded = encoder(model_file).decode(ids)
        return len(ids), *(hashlib.sha256(x.encode("utf-8")).hexdigest() for x in (",".join(map(str, ids)), decoded))

    return _per_text(encoded, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def encoded_document_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return round_trip_digests(encoded_texts(read_corpus(spark, data_dir, "documents"), model_file), model_file)
