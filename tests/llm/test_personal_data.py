"""Plain patterns against unanchored ones, the tagger by held-out accuracy."""

import random
import re

import numpy as np
import pytest

from flowwatch.llm import char_tagger, personal_data
from flowwatch.llm.personal_examples import KINDS, labelled_lines

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_spans_equal_those_of_the_patterns():
    rng = random.Random(5)
    # Made-up fragments of personal data in random order.
    parts = ["a", "x.y", "@", "@", ".", "-", "+", " ", " ", "(", "7", "42", "255", "300", "4111 1111 1111 1111", "5", "é", "b-c.de", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 16)))
        assert personal_data.plain_spans(text) == [
            (kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if counts(kind, m[0])]


@pytest.fixture(scope="module")
def tagger():
    return personal_data.trained_tagger()


def test_held_out_lines(tagger):
    lines = labelled_lines(1_500, char_tagger.LENGTH, seed=99)
    found = [personal_data.labelled_spans(labels) for labels in tagger.label([char_tagger.classes(text) for text, _ in lines])]
    right = sum(len(set(own) & set(truth)) for own, (_, truth) in zip(found, lines, strict=True))
    assert right > 0.9 * sum(len(truth) for _, truth in lines) and right > 0.9 * sum(map(len, found))


def test_other_ways_of_writing(tagger):
    """Made-up data that the patterns miss, and numbers that are none."""
    texts = ["Call us at (171) 555-2028 before noon.", "It runs on 10[.]20[.]30[.]40 since May.", "Paid with 4539.5787.6362.1486 again.",
             "On 2024-10-05 at 12:30 they sold 1,250.00 worth of 300 parts."]
    found = [[(kind, text[a:b]) for kind, a, b in spans] for text, (_, spans) in zip(
        texts, personal_data.all_spans(texts, tagger), strict=True)]
    assert found == [[("phone", "(171) 555-2028")], [("ip", "10[.]20[.]30[.]40")], [("card", "4539.5787.6362.1486")], []]


def test_long_stretches_are_decoded_as_a_whole(tagger):
    """Windows agree: a long list gets the labels that its lines get alone."""
    part = "Lena Berg, 0171 555-2028, lives here and works there; "
    alone = personal_data.all_spans([part], tagger)[0][1]
    together = personal_data.all_spans([part * 200], tagger)[0][1]
    assert len(alone) == 1 and len(together) == 200
    kind, start, end = alone[0]
    assert together[1:-1] == [(kind, start + i * len(part), end + i * len(part)) for i in range(1, 199)]


def test_best_path_equals_that_of_all_paths():
    rng = np.random.default_rng(2)
    tagger = char_tagger.CharTagger(3)
    tagger.weights[3] = rng.normal(size=(3, 3)).astype(np.float32)
    lengths = np.array([1, 5, 3, 6])
    scores = rng.normal(size=(15, 3)).astype(np.float32)
    labels = np.split(tagger.paths(scores, lengths), np.cumsum(lengths)[:-1])
    for own, n, found in zip(np.split(scores, np.cumsum(lengths)[:-1]), lengths, labels, strict=True):
        ways = np.stack(np.meshgrid(*[range(3)] * n, indexing="ij"), -1).reshape(-1, n)
        total = own[np.arange(n), ways].sum(axis=1) + tagger.weights[3][ways[:, :-1], ways[:, 1:]].sum(axis=1)
        assert found.tolist() == ways[total.argmax()].tolist()


def test_rows(spark, odd_docs, no_docs, tagger):
    rows = personal_data.with_spans(odd_docs, tagger).collect()
    assert len(rows) == odd_docs.count() and not any(row.spans for row in rows)
    assert personal_data.with_spans(no_docs, tagger).count() == 0
    assert {kind for kind in KINDS} == set(PATTERNS)
