"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the
product of its letters' vectors, each rotated by its place, so different
trigrams are almost orthogonal. A text's vector is the sum over its trigrams
(everything but letters acts as one boundary symbol), a language's prototype
the sum over the texts labelled with it. A text gets the language whose
prototype has the largest cosine with its vector.

A text that is null or has no letter gets ``und`` and score 0. Ties go to the
first language in alphabetical order. Rows with no language teach nothing; if
no row teaches, every text gets ``und``. Rows are handled one by one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import exact_ids, read_corpus

UNKNOWN = "und"
SYMBOLS = 128
CHARS_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 256
#: Distinct trigrams counted and multiplied at once, which bounds memory for scripts with thousands of letters.
TRIGRAMS_AT_ONCE = 8192


@lru_cache(1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 if it is no letter, 1 to 26 for a to z, the rest by code point."""
    out = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for code in range(len(out)):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return out


@lru_cache(4)
def _letter_vectors(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, dimensions))


def profile_sums(texts: list[str | None], rows: np.ndarray, n_rows: int, dimensions: int, seed: int) -> np.ndarray:
    """Sums of the trigram vectors of ``texts``, text i added to row ``rows[i]``."""
    text = "\n\n".join(["", *(t or "" for t in texts), ""])
    symbols = _symbols()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)].astype(np.int32)
    ends = np.cumsum([len(t or "") + 2 for t in texts])
    middle = np.flatnonzero(symbols[1:-1]) + 1
    codes = (symbols[middle - 1] * SYMBOLS + symbols[middle]) * SYMBOLS + symbols[middle + 1]
    row = np.asarray(rows)[np.searchsorted(ends, middle - 1, side="right")]
    seen = np.zeros(SYMBOLS**3, dtype=bool)
    seen[codes] = True
    known = np.flatnonzero(seen)
    slot = np.zeros(SYMBOLS**3, dtype=np.int32)
    slot[known] = np.arange(len(known))
    slots = slot[codes]
    if len(known) > TRIGRAMS_AT_ONCE:
        order = np.argsort(slots)
        slots, row = slots[order], row[order]
    letters, out = _letter_vectors(dimensions, seed), np.zeros((n_rows, dimensions), dtype=np.float64)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    for at in range(0, len(known), TRIGRAMS_AT_ONCE):
        part = known[at : at + TRIGRAMS_AT_ONCE]
        held = slice(*np.searchsorted(slots, [at, at + len(part)])) if len(known) > len(part) else slice(None)
        counts = np.bincount(row[held] * len(part) + slots[held] - at, minlength=n_rows * len(part)).reshape(n_rows, -1)
        bound = first[part // SYMBOLS**2] * second[part // SYMBOLS % SYMBOLS] * letters[part % SYMBOLS]
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def _chunks(texts: pd.Series, most: int) -> Iterator[slice]:
    """Slices of a batch with at most ``most`` texts and, but for a single longer text, a bounded number of characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if i > start and (size > CHARS_AT_ONCE or i - start >= most):
            yield slice(start, i)
            start, size = i, len(text or "")
    if len(texts):
        yield slice(start, len(texts))


def learn_prototypes(labelled: DataFrame, dimensions: int = 1024, seed: int = 5) -> dict[str, np.ndarray]:
    """Prototype vector of each language in ``labelled`` (text, lang).

    Tasks send one sum for each language, so what reaches the driver depends
    on the number of languages and dimensions alone.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in _chunks(batch["text"], len(batch)):
                langs, rows = np.unique(batch["lang"].iloc[part].to_numpy(dtype=str), return_inverse=True)
                found = profile_sums(list(batch["text"].iloc[part]), rows, len(langs), dimensions, seed)
                for lang, vector in zip(langs, found):
                    total[str(lang)] = total.get(str(lang), 0) + vector
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    parts = parts.mapInPandas(sums, "lang string, vector array<double>")
    each = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = each.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda e: e["x"]).alias("v"))
    return {r["lang"]: np.array(r["v"]) for r in rows.orderBy("lang").collect() if any(r["v"])}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], dimensions: int = 1024, seed: int = 5) -> DataFrame:
    """doc_id, lang_pred and score (the winning cosine, 0 at least) of each document."""
    langs = np.array([*prototypes, UNKNOWN], dtype=object)
    unit = np.array([v / np.linalg.norm(v) for v in prototypes.values()]).reshape(-1, dimensions)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _chunks(batch["text"], TEXTS_AT_ONCE):
                texts = list(batch["text"].iloc[part])
                sums = profile_sums(texts, np.arange(len(texts)), len(texts), dimensions, seed)
                norms = np.linalg.norm(sums, axis=1)
                cosines = np.full((len(texts), len(langs)), -1.0)
                cosines[:, :-1] = sums @ unit.T / np.maximum(norms, 1e-12)[:, None]
                best = np.where(norms > 0, cosines.argmax(axis=1), len(langs) - 1)
                score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "lang_pred": langs[best], "score": score})

    columns = docs.select(F.col("doc_id").cast("bigint").cast("string").alias("doc_id"), F.col("text").cast("string"))
    return exact_ids(columns.mapInPandas(predict, "doc_id string, lang_pred string, score double"))


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold; folds come from the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from three of four folds and marked as held out in the fourth."""
    docs = read_corpus(spark, data_dir, "documents")
    found = identify_languages(docs, learn_prototypes(docs.where(~in_fold("doc_id", 4, 2))))
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
