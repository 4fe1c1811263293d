"""Rating validation without regular expressions agrees with the decimal-number pattern."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reelrank.functions.ratings import DECIMAL_PATTERN, rating_number

# Characters that matter to number parsing: digits, signs, dots, white space, and the letters a
# DOUBLE cast accepts in forms that are not plain decimals (NaN, Infinity, exponents, suffixes, hex).
ALPHABET = "0123456789+-. \t\nNaIfinityeEdDfFxXp_"
EDGE_CASES = [
    "3", "3.5", " 4", "4 ", "\t5.0\n", ".5", "5.", "+.5", "-1", "+3", "0", "0.5", "5.5", "6", "",
    " ", ".", "+", "-", "+-3", "--3", "3..5", "NaN", "Infinity", "-Infinity", "1e3", "1E0", "3d", "4f",
    "0x10", "0x1p2", "1_000", "٣", "３", "3 5",
]


def python_rating(text: str | None):
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(DECIMAL_PATTERN.strip("^$"), stripped):
        return None
    return float(stripped)


def test_translate_check_equals_pattern(spark):
    # Rating texts made up for the test: random strings over the alphabet above plus edge cases.
    rnd = random.Random(11)
    generated = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 6))) for _ in range(4000)]
    texts = EDGE_CASES + generated + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, rating STRING")
    got = {r.i: r.v for r in df.select("i", rating_number(F.col("rating")).alias("v")).collect()}
    for i, text in enumerate(texts):
        expected = python_rating(text)
        assert got[i] == expected, f"{text!r}: {got[i]} != {expected}"
