"""Finding personal data: plain patterns, and a trained tagger for other ways of writing them.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual form. A character-level tagger (``char_tagger``) adds
what they miss, such as phone numbers without a country code, cards with other
separators and addresses with masked dots. It is trained on labelled lines
and never takes a span from the patterns.

Every kind of personal data here holds a digit or an at sign. So the tagger
reads each text around these characters, with some of what stands on either
side; a stretch of any length is covered by overlapping windows and decoded as
a whole. What it labels counts only if it has the numbers that its kind needs.

Null and empty texts have no spans. Equal rows get equal results. Each text is
read whole, in the task that reads it, and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.char_tagger import LENGTH, NOTHING, CharTagger, classes
from flowwatch.llm.personal_examples import KINDS, Span, labelled_lines
from flowwatch.llm.shared import read_table

#: Labelled lines, and steps of the training.
LINES, ROUNDS = 6_000, 1_000
#: Characters that the tagger sees on either side of a digit or an at sign.
CONTEXT = 24

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A pattern that fails at the first digit of a number also fails at all others.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def luhn_holds(digits: str) -> bool:
    """Whether the last digit of a card number is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _parts_fit(text: str) -> bool:
    parts = re.findall(r"[0-9]+", text)
    return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts)


def _card_fits(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn_holds(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left, found by their at signs."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at += 1


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then start: per kind from the left, without overlaps."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _parts_fit(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if _card_fits(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def arrays(lines: list[tuple[str, list[Span]]]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and labels of lines, one line in each column."""
    chars = np.full((LENGTH, len(lines)), NOTHING, np.int16)
    labels = np.zeros((LENGTH, len(lines)), np.int64)
    for column, (text, spans) in enumerate(lines):
        chars[: len(text), column] = classes(text)
        for kind, start, end in spans:
            labels[start:end, column] = 1 + KINDS.index(kind)
    return chars, labels


@cache
def trained_tagger(lines: int = LINES, rounds: int = ROUNDS) -> CharTagger:
    """The tagger, trained once in a process; the same every time."""
    tagger = CharTagger(1 + len(KINDS))
    tagger.fit(*arrays(labelled_lines(lines, LENGTH)), rounds)
    return tagger


_FITS = {
    "email": lambda text: re.fullmatch(r"[^@]*\w[^@]*@[^@]*\w\.\w[^@]*", text) is not None,
    "ip": _parts_fit,
    "card": _card_fits,
    "phone": lambda text: 9 <= len(_digits(text)) <= 15,
}


def _stretches(text: str) -> list[tuple[int, int]]:
    """Where the tagger reads: around every digit and at sign."""
    merged: list[list[int]] = []
    for hint in _HINT.finditer(text):
        start, end = max(0, hint.start() - CONTEXT), min(len(text), hint.end() + CONTEXT)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged]


def labelled_spans(labels: np.ndarray) -> list[Span]:
    """Runs of one label, as spans."""
    edges = np.flatnonzero(np.diff(labels)) + 1
    return [(KINDS[labels[a] - 1], a, b) for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(labels)], strict=True)
            if b > a and labels[a]]


def all_spans(texts: list[str | None], tagger: CharTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and with it what the tagger adds, both by kind and then start."""
    plain = [plain_spans(text) if text and _HINT.search(text) else [] for text in texts]
    places = [(i, start, end) for i, text in enumerate(texts) if text for start, end in _stretches(text)]
    added: list[list[Span]] = [[] for _ in texts]
    if places:
        stretches = [classes(texts[i][start:end]) for i, start, end in places]
        for (i, begin, _), labels in zip(places, tagger.label(stretches), strict=True):
            for kind, start, end in labelled_spans(labels) if labels.any() else ():
                part = texts[i][begin + start : begin + end]
                start += begin + len(part) - len(part.lstrip())
                part = part.strip()
                end = start + len(part)
                if _FITS[kind](part) and not any(start < b and a < end for _, a, b in plain[i]):
                    added[i].append((kind, start, end))
    return [(own, sorted(own + more, key=lambda span: (KINDS.index(span[0]), span[1]))) for own, more in zip(plain, added, strict=True)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS = "doc_id long, plain array<struct<kind: string, start: int, end: int>>, spans array<struct<kind: string, start: int, end: int>>"


def with_spans(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Personal data in each row of ``docs`` (``doc_id``, ``text``): found by the patterns, and all.

    Spans are in code points, their ends exclusive. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans(batch.column("text").to_pylist(), tagger)
            columns = [pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row[i]] for row in found], _SPANS)
                       for i in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "plain", "spans"])

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(run, SPANS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts and digest of the plain spans, and all spans as text."""
    found = with_spans(read_table(spark, data_dir, "documents"), trained_tagger())

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"CAST(size(filter(plain, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("plain").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
