"""Ranked search, piece encoding and spelling variants against brute force, over small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from reelrank.llm import piece_encoding, ranked_search, spelling_variants

# The last columns clash with names used inside.
DOCS = "doc_id bigint, text string, term string, n int, word string, ids string, segment string"
ODD = [None, "", " \n\t", "é", "alder " * 3000, "same text", "same text", "\U0001f600 ß ÷", "a▁b", "x" * 5000]
BIG = 2**60 + 1


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "x", "x", "x") for i, t in rows], DOCS).repartition(3)


def prose(rng, n):
    """Made-up text of few words, so that scores tie and terms repeat."""
    return " ".join(rng.choice([f"w{i}" for i in range(60)], n, p=np.arange(60, 0, -1) / 1830))


def best_by_brute_force(docs, queries, k):
    terms = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    often = Counter(t for _, c in held for t in c)
    out = []
    for name, text in queries:
        scored = []
        for doc_id, c in held:
            m = 25 + 75 * sum(c.values()) * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * often[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(name, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment_words", [200, 2_000_000])
def test_ranked_search_equals_brute_force(spark, monkeypatch, segment_words):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 5)
    rng = np.random.default_rng(4)
    docs = [(i, prose(rng, rng.integers(1, 40))) for i in range(150)] + [(i, "w7 w7 w50") for i in range(300, 330)]
    docs += [(None, prose(rng, 20)), (BIG, "w59 w58 Rare"), *enumerate(ODD, 900)]
    queries = [(f"q{i}", prose(rng, 12)) for i in range(12)] + [("q1", "w7 w50"), (None, "rare é same"), ("none", None), ("unknown", "zzz"), ("same", "SAME, text!")]
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id string, text string, rank int")
    found = ranked_search.best_documents(ranked_search.build_index(frame(spark, docs)), items, 4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == best_by_brute_force(docs, queries, 4)


def test_ranked_search_of_empty_tables(spark):
    items = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    docs = frame(spark, [(1, "w1")])
    assert ranked_search.best_documents(ranked_search.build_index(docs.limit(0)), items).count() == 0
    assert ranked_search.best_documents(ranked_search.build_index(docs), items.limit(0)).count() == 0


def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)


def test_encoded_texts_equal_the_library_and_decode_again(spark):
    path = model_file()
    library = SentencePieceProcessor(model_file=path)
    docs = [(BIG, "A first  text, with spaces. "), (None, "no id"), *enumerate(ODD)]
    encoded = piece_encoding.encoded_texts(frame(spark, docs), path)
    rows = {(r["doc_id"], tuple(r["ids"])): list(zip(r["starts"], r["ends"])) for r in encoded.collect()}
    for doc_id, text in docs:
        found = library.encode(text or "", out_type="offset_mapping", return_bytes=True)
        assert rows[doc_id, tuple(found["ids"])] == [tuple(o) for o in found["offsets"]]
    decoded = {r["doc_id"]: r["text"] for r in piece_encoding.decoded_texts(encoded, path).collect()}
    assert decoded == {i: library.decode(library.encode(t or "")) for i, t in docs}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = {r["doc_id"]: tuple(r)[1:] for r in piece_encoding.round_trip_digests(encoded, path).collect()}
    ids = {i: library.encode(t or "") for i, t in docs}
    assert digests == {i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}
    assert piece_encoding.encoded_texts(frame(spark, docs).limit(0), path).count() == 0


@pytest.mark.parametrize("squeeze", [False, True])
def test_longest_prefix_normalisation_equals_the_library(squeeze):
    proto = ModelProto()
    with open(model_file(), "rb") as file:
        proto.ParseFromString(file.read())
    compiled = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.CopyFrom(NormalizerSpec.FromString(compiled))
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    model = proto.SerializeToString()
    ours, library = piece_encoding.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    parts = ["a", "b", " ", "  ", "\n", "é", "é", "一", "\U000e0041", "▁", "ａ", "①", "​", "　", "the ", "\x01", "ﬁ", "가", "ﷺ", "\r\n", " "]
    rng = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        ids, starts, ends = ours.encode(text)
        wanted = library.encode(text, out_type="offset_mapping", return_bytes=True)
        assert (ids.tolist(), list(zip(starts.tolist(), ends.tolist()))) == (wanted["ids"], [tuple(o) for o in wanted["offsets"]]), repr(text)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= 10 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return [(a, form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()]


def test_variant_forms_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    counts: dict[str, int] = {}
    for _ in range(60):
        word = "".join(rng.choice(list("abcé"), rng.integers(7, 12)))
        counts[word] = int(rng.choice([2, 30, 400, 5000]))
        for _ in range(12):
            at, letter = rng.integers(0, len(word) + 1), str(rng.choice(list("abzÿ")))
            near = (word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :])[rng.integers(3)]
            if len(near) >= 7:
                counts.setdefault(near, int(rng.choice([2, 3, 30, 400])))
    long = "".join(rng.choice(list("abcdefgh"), 3000))
    counts |= {long: 90, long[:1000] + long[1001:]: 9, long[:2500] + "z" + long[2500:]: 5, "aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r["word"]: tuple(r) for r in spelling_variants.variant_forms(table).collect()}
    assert found == {row[0]: row for row in variants_by_brute_force(counts)}
    assert spelling_variants.variant_forms(table.limit(0)).count() == 0


def test_word_counts_drop_letters_by_checksum(spark):
    docs = [(BIG, "Forthcoming FORTHCOMING äußerst×lang kürzer short"), (None, "forthcoming, elsewhere"), *enumerate(ODD)]
    docs += [(i, "elsewhere forthcoming") for i in range(100, 200)]
    wanted: Counter[str] = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 31 == 0:
                word = word[: check % len(word)] + word[check % len(word) + 1 :]
            if len(word) >= 7:
                wanted[word] += 1
    found = dict(map(tuple, spelling_variants.word_counts(frame(spark, docs)).collect()))
    assert found == wanted and len(wanted) > 5
