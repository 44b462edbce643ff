"""Periodic runs against a plain search over all starts and periods."""

import random

import numpy as np
import pytest

from flowwatch.llm import periodic_runs
from flowwatch.llm.word_hashes import mixed


def plain_runs(words):
    """Every stretch with a period that cannot be extended, by its smallest period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng):
    """Words from few letters, with stretches that repeat."""
    words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        piece = [rng.choice("ab") for _ in range(rng.randint(1, 12))]
        words += (piece * 8)[: rng.randint(0, 8 * len(piece))]
        words += [rng.choice("abc") for _ in range(rng.randint(0, 9))]
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(3_000)]
    hashed = [mixed(np.array([ord(w) for w in words], np.uint64)) for words in texts]
    for words, runs in zip(texts, periodic_runs.find_runs(hashed), strict=True):
        assert runs == plain_runs(words)


def test_rows(spark, odd_docs, no_docs):
    rows = periodic_runs.with_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {row.doc_id: row for row in rows}
    assert [tuple(run) for run in found[5].runs] == [(0, 30_000, 1)] and found[5].collapsed == "wordİ"
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (2, 3, 4))
    assert periodic_runs.with_runs(no_docs).count() == 0


@pytest.mark.parametrize("text,kept,longest", [
    ("x a b a b a b a b y", "x a b y", (1, 8, 2, 4000)),
    ("A a A a A a  A\ta", "A a", (0, 8, 2, 4000)),
    ("a a a a a", "a a a a a", None),
    ("a a a a a a b b b b b b", "a b", (0, 6, 1, 6000)),
    ("q " * 6 + "r s " * 12, "q r s", (6, 24, 2, 12000)),
])
def test_one_period_stays(spark, text, kept, longest):
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert periodic_runs.with_runs(docs).first().collapsed == kept
    row = periodic_runs.run_report(docs).first()
    assert longest is None and row.start is None or (row.start, row.length, row.period, row.exponent_milli) == longest
