"""Secrets in texts, found through a trigram index with DataFrame functions only.

Each rule is a regular expression. From it follows which trigrams a text must
hold to match, as alternatives of sets: ``api_?key`` needs all of api, pi_, i_k,
_ke, key or all of api, pik, ike, key. The index keeps a posting (trigram,
document) for the trigrams that rules ask for. Intersecting the postings gives
each rule's candidate documents, and only those are matched against the
expression. Rules without a mandatory trigram read every text.

Null texts count as empty. Rows that repeat id and text share one result and
each get it; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import read_corpus


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the group that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
MOST_STRINGS = 64
RUN = 256
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a match holds all of at least one set. Empty if nothing is mandatory.

    Letter runs are read from the expression up to the first construct that
    is neither a letter, an optional letter nor a group of plain alternatives.
    """
    runs: list[list[str]] = [[""]]  # consecutive literal stretches, each as its possible strings
    token = re.compile(r"\(+(?:\?i:|\?:)?([\w|]+(?:\?\w+)*)\)+|(\w)(\?)?(?![*+{])|(\\x[0-9a-f]{2}|\\.|\[[^]]*\]|.)(?:[*+?]|\{[^}]*\})?")
    for m in token.finditer(pattern):
        if m[1]:
            options = [s for part in m[1].split("|") for s in ({re.sub(r"(\w)\?", r"\1", part), re.sub(r"\w\?", "", part)})]
        elif m[2]:
            options = [m[2], ""] if m[3] else [m[2]]
        else:
            one_of = re.fullmatch(r"\[([^]^-]+)\]", m[0])
            options = list(one_of[1]) if one_of else [m[0]] if m[0] in "- _" else []
        if not options or len(runs[-1]) * len(options) > MOST_STRINGS:
            runs.append([""])
        if options:
            runs[-1] = [a + b for a, b in product(runs[-1], options)]
    choices = [[frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run] for run in runs]
    choices = [c for c in choices if all(c)]  # a stretch that may be short demands nothing
    return sorted(set(min(choices, key=len)), key=sorted) if choices else []


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """An array cut into arrays of RUN items. Steps that extend a result copy it, so long arrays are handled run by run."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int")), lambda i: F.slice(items, i * RUN + 1, RUN))


def running_totals(numbers: Column) -> Column:
    """For each number of an array (INT) the sum up to and including it."""

    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + x)))

    def joined(runs: Column) -> Column:
        sums = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, x: total + x))
        starts = F.slice(totals(sums, F.lit(0)), 1, F.size(runs))
        return F.flatten(F.zip_with(runs, starts, lambda run, start: F.slice(totals(run, start), 2, RUN)))

    return _let(numbers, lambda n: _let(_runs(n), joined))


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """The rule's matches in ``text`` as structs (start, order, kind, end) in code points.

    The texts between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    columns = {"gap": F.split(text, rule.pattern, -1), "size": F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))}
    if rule.group:
        columns["value"] = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(*[F.transform(c, F.length).alias(name) for name, c in columns.items()])

    def placed(parts: Column) -> Column:
        ends = running_totals(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))))
        found = F.zip_with(parts, ends, lambda p, end: F.struct(p.alias("part"), end.alias("end")))
        found = F.filter(found, lambda f: f["part"]["value" if rule.group else "size"] >= rule.least)
        return F.transform(
            found,
            lambda f: F.struct(
                (f["end"] - f["part"]["size"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), f["end"].alias("end")
            ),
        )

    return _let(parts, placed)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row per document: doc_id, text_hash and its secrets as sorted spans (start, order, kind, end)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    queries = {order: required_trigrams(rule.pattern) for order, rule in enumerate(rules)}
    branches = [(order, i, t, len(q)) for order, sets in queries.items() for i, q in enumerate(sets) for t in sorted(q)]
    asked = sorted({b[2] for b in branches})

    def held(lower: Column) -> Column:
        return F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in asked]))

    postings = docs.select("doc_id", "text_hash", F.explode(_let(F.lower("text"), held)).alias("trigram")).distinct()
    asks = docs.sparkSession.createDataFrame(branches, "rule int, branch int, trigram string, needed int")
    candidates = (
        postings.join(F.broadcast(asks), "trigram")
        .groupBy("doc_id", "text_hash", "rule", "branch", "needed")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = needed")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("rule").alias("rules"))
    )

    def matches(table: DataFrame, chosen: list[tuple[int, Rule]], wanted) -> DataFrame:
        none = F.array().cast(SPANS)
        found = [F.when(wanted(o) & F.col("text").rlike(r.pattern), _spans(r, o, F.col("text"))).otherwise(none) for o, r in chosen]
        return table.select("doc_id", "text_hash", F.concat(none, *found).alias("spans"))

    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("doc_id", "text_hash")]
    verified = matches(
        docs.alias("d").join(candidates.alias("c"), same[0] & same[1]).select("d.*", "c.rules"),
        [(o, r) for o, r in enumerate(rules) if queries[o]],
        lambda o: F.array_contains("rules", o),
    ).dropDuplicates(["doc_id", "text_hash"])
    scanned = matches(docs, [(o, r) for o, r in enumerate(rules) if not queries[o]], lambda o: F.lit(True))
    spans = F.sort_array(F.concat("d.spans", F.coalesce("c.spans", F.array().cast(SPANS))))
    return scanned.alias("d").join(verified.alias("c"), same[0] & same[1], "left").select("d.doc_id", "d.text_hash", spans.alias("spans"))


def find_secrets(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per document: a count per base rule, the digest of the base spans, and all spans as kind:start:end."""
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in base]
    own = F.filter("spans", lambda s: s["order"] < len(base))
    digest = F.sha2(_written(own).cast("binary"), 256).alias("base_sha256")
    return secret_spans(docs, base + more).select("doc_id", *counts, digest, _written(F.col("spans")).alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span (sorted by start) replaced by ``mark``; overlapping spans become one."""

    def state(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def cut(part: Column, run: Column, begin: Column) -> Column:
        """The same for the spans of one run and the part of the text they lie in, which starts at ``begin``."""

        def step(done: Column, span: Column) -> Column:
            before = F.substring(part, done["at"] - begin + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
            added = F.when(span["start"] >= done["at"], F.concat(before, F.lit(mark))).otherwise(F.lit(""))
            return state(F.greatest(done["at"], span["end"]), F.concat(done["out"], added))

        return F.aggregate(run, state(begin, F.lit("")), step)

    def add(done: Column, run: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(run, lambda s: s["end"])))
        found = _let(F.substring(text, done["at"] + 1, end - done["at"]), lambda part: cut(part, run, done["at"]))
        return _let(found, lambda f: state(f["at"], F.concat(done["out"], f["out"])))

    whole = F.aggregate(_runs(spans), state(F.lit(0), F.lit("")), add)
    return _let(whole, lambda w: F.concat(w["out"], F.substring(text, w["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return find_secrets(read_corpus(spark, data_dir, "documents"))
