"""Cell parsing against a plain Python reading of the same texts."""

import math
import random
import re

from pyspark.sql import functions as F

from flowwatch.functions.cells import NUMBER_PATTERN, parse_accuracy, parse_count, parse_usual_accuracy, parse_usual_count

# Texts made up for the test: the odd cell forms of the exports and the edge cases of a double cast.
ODD = ["57", "57.0", " 57 ", "", " ", "n.d.", "NaN", "nan", "Infinity", "-Infinity", "inf", "-1", "1e999",
       "-1e999", "1d", "1f", "0x1p3", "1.", ".5", ".", "-", "+", "1e", "1e+5", "1E-5", "1.5.3", "--1",
       "\t5", "5\n", "85%", "85 %", "85.5%", "-1%", "0%", "%", "%%", "85%%", " 8 5 % ", "1_000", "١٢"]


def python_number(text):
    if text is None:
        return None
    cleaned = text.strip(" ")
    if not re.fullmatch(NUMBER_PATTERN, cleaned):
        return None
    value = float(cleaned)
    return value if math.isfinite(value) else None


def python_accuracy(text):
    if text is None:
        return None
    compact = re.sub(r"\s+", "", text)
    if compact.endswith("%"):
        compact = compact[:-1]
    value = python_number(compact)
    return value if value is not None and value >= 0 else None


def test_parsing_matches_python_reading(spark):
    rng = random.Random(5)
    alphabet = "0123456789.+-eE %dxNaIfn\t"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(4000)]
    texts = sorted(set(texts)) + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_count(F.col("t")).alias("c"), parse_accuracy(F.col("t")).alias("a")).collect()
    for row in got:
        assert row["c"] == python_number(row["t"]), repr(row["t"])
        assert row["a"] == python_accuracy(row["t"]), repr(row["t"])


def test_the_short_ways_read_the_same(spark):
    rng = random.Random(6)
    # Texts made up for the test; the long ones overflow a double.
    texts = ODD + ["%85", "8%5", "85%5%", "5.", "5.%", "\x015", "5\x01%", "007", "123456", "9" * 400, "9" * 400 + "%"]
    texts += ["".join(rng.choice("0123456789.% -+") for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in [*sorted(set(texts)), None]], "t string")
    short = df.select("t", *[F.transform(F.array("t"), parse)[0].alias(name) for name, parse in (
        ("c", parse_usual_count), ("a", parse_usual_accuracy))])
    for row in short.collect():
        assert row["c"] == python_number(row["t"]), repr(row["t"])
        assert row["a"] == python_accuracy(row["t"]), repr(row["t"])
