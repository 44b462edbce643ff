"""Finding credentials in texts: keyword automaton, anchored patterns, checksums.

One Aho-Corasick automaton reads each text once and reports where a secret of
some kind could begin. Only there the pattern of that kind is tried, anchored
at the hit. Kinds that carry a checksum count only if it is right, which
tells real tokens from look-alikes.

Each text is scanned whole, in the task that reads it; nothing is shuffled.
Null and empty texts have no spans. Equal rows get equal results.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowwatch.llm.shared import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc_suffix_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the random part, in base 62."""
    body = token.partition("_")[2][:-6]
    rest = zlib.crc32(body.encode())
    digits = ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return token.endswith(digits)


@dataclass(frozen=True)
class Kind:
    """One kind of secret.

    keywords: lower-case strings, one of which begins every match.
    group, least: the match counts if this group has so many characters.
    holds: a last test of the matched text.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    group: int = 0
    least: int = 0
    holds: Callable[[str], bool] | None = None


def _hex_keywords() -> tuple[str, ...]:
    """Every run of four lower-case hexadecimal digits: any longer run begins with one."""
    return tuple(map("".join, itertools.product("0123456789abcdef", repeat=4)))


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE), group=2, least=12),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), least=18),
    Kind("hex", _hex_keywords(), re.compile(r"[0-9a-f]+"), least=16),
    # Access tokens of two code and package hosts: prefix, random part, checksum.
    Kind("code_host", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
         holds=crc_suffix_holds),
    Kind("package_host", ("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), holds=crc_suffix_holds),
)
BASE_KINDS = ("assign", "access", "hex")


@cache
def _automaton():
    """The automaton over all keywords; built once in each Python worker."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (k, len(word)))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    if len(low) != len(text):  # a few letters become two
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in a text, in code points, by start and then kind.

    Within a kind, matches are taken from the left and don't overlap; one
    that is too short or has a wrong checksum still uses up its characters.
    """
    if not text:
        return []
    spans, free = [], [0] * len(KINDS)
    for end, (k, length) in _automaton().iter(_lowered(text)):
        start = end - length + 1
        if start < free[k]:
            continue
        kind = KINDS[k]
        match = kind.pattern.match(text, start)
        if match is None:
            continue
        free[k] = match.end()
        if match.end(kind.group) - match.start(kind.group) >= kind.least and (
                kind.holds is None or kind.holds(match[0])):
            spans.append((start, k, match.end()))
    return [(KINDS[k].name, start, end) for start, k, end in sorted(spans)]


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(text.as_py()) for text in batch.column("text")]
        base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts,
             pa.array([hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string()),
             pa.array([_joined(spans) for spans in found], pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_texts(docs: DataFrame) -> DataFrame:
    """The secrets of each row: counts and digest of the base kinds, and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.
    """
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_scan, SCHEMA)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return scan_texts(read_table(spark, data_dir, "documents"))
