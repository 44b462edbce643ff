"""Token counts that follow edits: a tree of counts for each document.

A text is cut into leaves where white space follows a word. No token crosses
such a place, so the counts of the leaves add up. A tree over them holds the
sums. An edit changes only the leaves that it touches, with the one character
on either side that decides whether the cut still stands; these are encoded
again and the sums above them updated.

Null and empty texts have no leaves and 0 tokens. Repeated rows get equal
results. A text of any length is counted whole, leaf by leaf.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowwatch.llm.shared import read_table
from flowwatch.llm.tokens import default_vocabulary, encoding

#: Least characters in a leaf.
LEAF = 512

_CUT = re.compile(r"\S(?=[ \n])")

#: (start, end, replacement) in characters of the text before any of them; in order, not overlapping.
Edit = tuple[int, int, str]


@dataclass
class CountTree:
    """lengths: characters of each leaf. sums: the tree as a heap; node i has the children 2i and 2i + 1."""

    lengths: list[int]
    sums: list[int]

    @classmethod
    def of(cls, text: str | None, count: Callable[[str], int]) -> CountTree:
        lengths, at, text = [], 0, text or ""
        while at < len(text):
            cut = _CUT.search(text, at + LEAF - 1)
            end = cut.end() if cut else len(text)
            lengths.append(end - at)
            at = end
        width = 1 << max(0, len(lengths) - 1).bit_length()
        starts = accumulate(lengths, initial=0)
        sums = [0] * width + [count(text[a : a + n]) for a, n in zip(starts, lengths, strict=False)]
        sums += [0] * (2 * width - len(sums))
        for node in range(width - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(lengths, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def edited(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
        """Applies the edits; returns the new text and how many of its characters were encoded again."""
        if not edits:
            return text, 0
        ends = list(accumulate(self.lengths))
        groups: list[tuple[int, int, list[Edit]]] = []  # first leaf, last leaf, edits
        for edit in edits:
            first = min(bisect_left(ends, edit[0]), max(0, len(ends) - 1))
            last = min(bisect_right(ends, edit[1]), max(0, len(ends) - 1))
            if groups and first <= groups[-1][1]:
                groups[-1] = (groups[-1][0], last, [*groups[-1][2], edit])
            else:
                groups.append((first, last, [edit]))
        parts, done, encoded = [], 0, 0
        width = len(self.sums) // 2
        for first, last, inside in groups:
            start = ends[first - 1] if first else 0
            stop = ends[last] if ends else 0
            new, at = [], start
            for a, b, replacement in inside:
                new += [text[at:a], replacement]
                at = b
            region = "".join([*new, text[at:stop]])
            parts += [text[done:start], region]
            done, encoded = stop, encoded + len(region)
            if not self.lengths:
                self.lengths = [0]
            for leaf in range(first, last + 1):
                self.lengths[leaf] = len(region) if leaf == first else 0
                self.sums[width + leaf] = count(region) if leaf == first else 0
            low, high = (width + first) // 2, (width + last) // 2
            while low:
                for node in range(low, high + 1):
                    self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
                low, high = low // 2, high // 2
        return "".join([*parts, text[done:]]), encoded


_HINT = re.compile(r"[@\d]")
_PERSONAL = re.compile(r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+|(?<![\w.])\+?\d[\d ()./-]{7,}\d(?!\w)")


def personal_data(text: str) -> list[Edit]:
    """Edits that put placeholders for e-mail addresses and for phone, card and similar numbers."""
    if not _HINT.search(text):
        return []
    return [(m.start(), m.end(), "<email>" if "@" in m[0] else "<number>") for m in _PERSONAL.finditer(text)]


TREES = "doc_id long, n_tokens long, n_edits long, n_tokens_after long, n_chars_encoded_again long, leaf_chars array<int>, sums array<int>"


def counted(docs: DataFrame, vocabulary: str, edits: Callable[[str], list[Edit]]) -> DataFrame:
    """Counts the tokens of each text, applies the edits that ``edits`` finds in it, and counts anew.

    ``leaf_chars`` and ``sums`` are the tree after the edits; stored, they let
    a later edit of the same text start from there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary).encode_ordinary

        def count(text: str) -> int:
            return len(encode(text))

        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                tree = CountTree.of(text, count)
                before, changes = tree.total, edits(text)
                _, again = tree.edited(text, changes, count)
                rows.append((before, len(changes), tree.total, again, tree.lengths, tree.sums))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                [part.split()[0] for part in TREES.split(", ")])

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(run, TREES)


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every row of ``documents``, as it is and with personal data masked."""
    docs = read_table(spark, data_dir, "documents")
    return counted(docs, default_vocabulary(), personal_data).drop("leaf_chars", "sums")
