"""Finding benchmark passages in training documents with suffix arrays.

Each task cuts its documents into shards and sorts the word suffixes of a
shard once. Every window of every benchmark item is then found by binary
search: all suffixes that begin with it stand side by side, and each one is
a location in a document. Suffixes whose first two words follow each other
in no benchmark item can't match and are left out before sorting.

The documents never move between machines. The benchmark is sent to the
tasks in blocks of bounded size, one pass over the documents for each.

Null and empty texts have no words and match nothing. An item shorter than a
window is one window as a whole. Repeated documents are each reported;
repeated items count once for each distinct id, a null id as ``null``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.shared import read_table
from flowwatch.llm.word_hashes import ALPHANUMERIC, word_hashes

#: Consecutive words that give a passage away.
WINDOW = 10
#: Words of documents in one suffix array.
SHARD_WORDS = 400_000
#: Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 4_000_000

FOUND = "n_words long, hits array<struct<start: int, end: int>>, items array<string>, longest_match int"


@dataclass(frozen=True)
class Windows:
    """The distinct windows of some items, as rows of word numbers from 1, padded with 0.

    words: the hash of word k + 1 at k, ascending.
    pairs: the codes of all pairs of neighbouring words, ascending.
    alone: numbers of the words that are a whole item.
    owners: for each window, the items that hold it and where.
    """

    words: np.ndarray
    pairs: np.ndarray
    alone: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    owners: pd.DataFrame
    items: list[str]

    @classmethod
    def of(cls, texts: list[tuple[str, str]]) -> Windows:
        hashed = [(item, word_hashes(text, ALPHANUMERIC)) for item, text in texts]
        hashed = [(item, h) for item, h in hashed if len(h)]
        words = np.unique(np.concatenate([h for _, h in hashed] or [np.zeros(0, np.uint64)]))
        items = sorted({item for item, _ in hashed})
        rows, owners, pairs, alone = [np.zeros((0, WINDOW), np.int64)], [], [np.zeros(0, np.int64)], [0]
        for item, h in hashed:
            numbers = np.searchsorted(words, h) + 1
            pairs.append(numbers[:-1] * (len(words) + 1) + numbers[1:])
            if len(numbers) == 1:
                alone.append(int(numbers[0]))
            padded = np.pad(numbers, (0, max(0, WINDOW - len(numbers))))
            rows.append(sliding_window_view(padded, WINDOW))
            owners += [(items.index(item), at) for at in range(len(rows[-1]))]
        distinct, of = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        held = pd.DataFrame(owners, columns=["item", "at"], dtype=np.int64)
        return cls(words, np.unique(np.concatenate(pairs)), np.unique(alone), distinct,
                   (distinct > 0).sum(axis=1), held.assign(window=of.ravel()).drop_duplicates(), items)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that compare as the rows do."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * WINDOW}").ravel()


def _search(shard: list[np.ndarray], windows: Windows) -> tuple[pd.DataFrame, np.ndarray]:
    """Where the windows occur: (window, doc, start), and the place of each document in the shard."""
    # Documents are set apart by 0, which no window holds.
    starts = np.cumsum([0, *(len(h) + WINDOW for h in shard)])
    numbers = np.zeros(starts[-1] + WINDOW, np.int64)
    words = windows.words
    for start, h in zip(starts, shard, strict=False):
        at = np.minimum(np.searchsorted(words, h), len(words) - 1)
        numbers[start : start + len(h)] = np.where(words[at] == h, at + 1, 0)
    known = np.flatnonzero(numbers[:-1])
    paired = np.isin(numbers[known] * (len(words) + 1) + numbers[known + 1], windows.pairs)
    suffixes = known[paired | np.isin(numbers[known], windows.alone)]
    keys = _keys(sliding_window_view(numbers, WINDOW)[suffixes])
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    upper = np.where(windows.rows > 0, windows.rows, 0xFFFFFFFF)
    low, high = np.searchsorted(keys, _keys(windows.rows), "left"), np.searchsorted(keys, _keys(upper), "right")
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    at = suffixes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
    doc = np.searchsorted(starts, at, "right") - 1
    return pd.DataFrame({"window": window, "doc": doc, "start": at - starts[doc]}), starts


def _described(shard: list[np.ndarray], windows: Windows) -> dict[int, tuple[list[dict], list[str], int]]:
    """For each document with matches: its stretches of hit words, the items, the longest match."""
    if not len(windows.words):
        return {}
    found, _ = _search(shard, windows)
    if found.empty:
        return {}
    found["end"] = found.start + windows.lengths[found.window]
    placed = found.merge(windows.owners, on="window")
    # Windows one after another in both texts are one verbatim match.
    placed["shift"] = placed.start - placed["at"]
    placed = placed.sort_values(["doc", "item", "shift", "start"])
    new = (placed[["doc", "item", "shift"]].diff().ne(0).any(axis=1) | (placed.start.diff() != 1)).cumsum()
    matches = placed.groupby(new).agg(doc=("doc", "first"), start=("start", "first"), end=("end", "last"))
    longest = (matches.end - matches.start).groupby(matches.doc).max()
    items = placed.drop_duplicates(["doc", "item"]).groupby("doc").item.agg(list)
    spans = found.drop_duplicates(["doc", "start", "end"]).sort_values(["doc", "start"])
    reach = spans.groupby("doc").end.cummax().groupby(spans.doc).shift()
    spans = spans.assign(part=(reach.isna() | (spans.start > reach)).cumsum())
    merged = spans.groupby("part").agg(doc=("doc", "first"), start=("start", "min"), end=("end", "max"))
    hits: dict[int, list[dict]] = {}
    for doc, start, end in merged.itertuples(index=False):
        hits.setdefault(doc, []).append({"start": start, "end": end})
    return {doc: (hits[doc], [windows.items[i] for i in items[doc]], int(longest[doc])) for doc in hits}


def _matcher(texts: list[tuple[str, str]]):
    """A task function that adds what the items ``texts`` match to the columns found so far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows.of(texts)
        for batch in batches:
            first, shard, size = 0, [], 0
            for i, text in enumerate(batch.column("text")):
                shard.append(word_hashes(text.as_py(), ALPHANUMERIC))
                size += len(shard[-1])
                if size >= SHARD_WORDS or i == batch.num_rows - 1:
                    yield _with_matches(batch.slice(first, len(shard)), shard, windows)
                    first, shard, size = i + 1, [], 0
    return run


def _with_matches(batch: pa.RecordBatch, shard: list[np.ndarray], windows: Windows) -> pa.RecordBatch:
    new = _described(shard, windows)
    before = zip(*(batch.column(c).to_pylist() for c in ("hits", "items", "longest_match")), strict=True)
    hits, items, longest = [], [], []
    for i, (h, t, n) in enumerate(before):
        more = new.get(i, ([], [], 0))
        hits.append(h + more[0])
        items.append(t + more[1])
        longest.append(max(n, more[2]))
    kept = [c for c in batch.schema.names if c not in ("n_words", "hits", "items", "longest_match")]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in kept), pa.array([len(h) for h in shard], pa.int64()), pa.array(hits, span),
         pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int32())],
        [*kept, "n_words", "hits", "items", "longest_match"])


def matched(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` packed into the column ``doc``, with the benchmark passages found in each text.

    hits: stretches of words (end exclusive) inside occurrences of windows.
    items: ids of the items with such windows, as strings.
    longest_match: words of the longest passage shared with one item.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    items = items.where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    out = docs.select(F.struct("*").alias("doc"), "text").selectExpr(
        "doc", "text", "0L AS n_words", "CAST(array() AS array<struct<start: int, end: int>>) AS hits",
        "CAST(array() AS array<string>) AS items", "0 AS longest_match")
    schema = f"doc {docs.select(F.struct('*').alias('doc')).schema['doc'].dataType.simpleString()}, text string, {FOUND}"
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        out = out.mapInArrow(_matcher([tuple(row) for row in part.collect()]), schema)
    return out.drop("text")


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with the columns they came with."""
    return matched(docs, benchmark).where(F.size("hits") == 0).select("doc.*")


#: Words in the union of the stretches, which come from several passes and may overlap.
HIT_WORDS = """
aggregate(array_sort(hits), struct(0L AS words, 0 AS reach),
    (s, h) -> struct(s.words + greatest(0, h.end - greatest(h.start, s.reach)) AS words,
                     greatest(s.reach, h.end) AS reach),
    s -> s.words)
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = matched(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", F.expr(HIT_WORDS).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("ids"),
        "longest_match",
    ).selectExpr(
        "doc_id", "n_words", "n_hit", "CAST(size(ids) AS LONG) AS n_items", "sha2(array_join(ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated", "longest_match")
