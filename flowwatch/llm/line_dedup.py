"""Removing passages that come back across documents, found by their lines.

A text is cut into lines, and lines at the ends of sentences. At every line
starts the shortest window of whole lines with at least 20 words, and at
every line one ends. The windows depend on nothing around them, and those
inside a repeated passage cover all of its lines. So every run of whole lines
with 20 words or more that an earlier document has is found, and removed.
Shorter set phrases stay.

The hash of a window rolls over the hashes of its lines, so each line is hashed
once however many windows hold it, and white space between lines makes no
difference. Windows are equal if their 128-bit hashes are; among 10**11
windows, two different ones share a hash with a probability below 1e-15.

A near copy keeps the passages that it shares with the document it resembles,
so that the search for near-duplicates finds the two and drops it as a whole.
This holds only if both texts reach the similarity of that search, as they are
and in what is left of them, and if the other isn't such a copy itself.

Null texts stay null, empty texts empty. Of equal windows, the one with the
smallest document id is first, and within a document the one that starts
first. Rows that share an id don't count as later copies of each other; a
null id comes last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.ngram_join import LINK, shingles
from flowwatch.llm.shared import read_table, stored, stored_meanwhile
from flowwatch.llm.word_hashes import mixed

#: Words from which a passage is removed.
LEAST_WORDS = 20

#: Characters of texts that are cut into lines together.
GROUP_CHARS = 2_000_000

#: Which characters are white space; none lies beyond U+3000.
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])

#: Odd, and 3 modulo 4, so that lines in another order give another hash.
_BASES = 0xD1342543DE82EF97, 0x9E3779B97F4A7C1B

WINDOWS = "id long, text_key long, high long, low long, start int, end int, again boolean"


def lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end, words, two halves of the hash) of the lines of some texts; places count in the joined texts."""
    joined = "\n".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(np.diff(_SPACE[np.minimum(chars, len(_SPACE) - 1)], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    # A word begins a line if a newline or the end of a sentence comes before it.
    row = np.searchsorted(np.flatnonzero(chars == ord("\n")), starts)
    begins = np.diff(row, prepend=-1) != 0
    begins[1:] |= np.isin(chars[ends[:-1] - 1], [ord(c) for c in ".!?"])
    first = np.flatnonzero(begins)
    after = np.append(first, len(starts))[1:]
    start, end = starts[first], ends[after - 1]
    hashes = b"".join([xxhash.xxh3_128_digest(joined[i:j]) for i, j in zip(start.tolist(), end.tolist(), strict=True)])
    of = np.searchsorted(_offsets(texts), start, "right") - 1
    return of, start, end, after - first, np.frombuffer(hashes, np.uint64).reshape(-1, 2)


def _offsets(texts: list[str]) -> np.ndarray:
    """Where each text starts if they are joined with one character between them."""
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    return np.cumsum(sizes) - sizes


def _rolling(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run of lines, from ``first`` to ``last``: a polynomial of their hashes, by running sums."""
    up, down = (np.tile(np.array(base, np.uint64), (len(hashes) + 1, 1)) for base in (_BASES, [pow(b, -1, 1 << 64) for b in _BASES]))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    total = np.zeros_like(up)
    np.cumsum(hashes * up[:-1], axis=0, out=total[1:])
    return mixed((total[last + 1] - total[first]) * down[first])


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, two halves of the hash, start, end, again) of the windows of some texts.

    Again: the same text has an equal window that ends before this one starts.
    """
    of, start, end, words, hashes = lines(texts)
    sizes = np.bincount(of, minlength=len(texts))
    total, row = np.concatenate([[0], np.cumsum(words)]), np.arange(len(of))
    stop = np.cumsum(sizes)[of]
    last = np.searchsorted(total, total[:-1] + LEAST_WORDS) - 1
    first = np.searchsorted(total, total[1:] - LEAST_WORDS, "right") - 1
    ahead = last < stop
    back = first >= stop - sizes[of]
    back[back] = last[first[back]] != row[back]
    a, b = np.concatenate([row[ahead], first[back]]), np.concatenate([last[ahead], row[back]])
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    found, of = _rolling(hashes, a, b), of[a]
    start, end = start[a] - _offsets(texts)[of], end[b] - _offsets(texts)[of]
    _, earliest, place = np.unique(found[:, 0] ^ mixed(of.astype(np.uint64)), return_index=True, return_inverse=True)
    earliest = earliest[place]
    return of, found.view(np.int64), start, end, (found[earliest, 1] == found[:, 1]) & (end[earliest] <= start)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        group = _offsets(texts) // GROUP_CHARS
        for first, last in pairwise([*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(texts)]):
            of, hashes, starts, ends, again = windows(texts[first:last])
            of = pa.array(of + first, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(of), batch.column("text_key").take(of), pa.array(hashes[:, 0]), pa.array(hashes[:, 1]),
                 pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(again)],
                ["id", "text_key", "high", "low", "start", "end", "again"])


def without(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the spans; how many words went."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        # Only white space may stand between two spans that are one stretch.
        if merged and (start <= merged[-1][1] or text[merged[-1][1] : start].isspace()):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    if not merged:
        return text, 0
    parts, at = [], 0
    for start, end in merged:
        parts.append(text[at:start])
        at = end
    rest = text[at:] if text[: merged[0][0]].strip() else text[at:].lstrip()
    return "".join([*parts, rest]), sum(len(text[start:end].split()) for start, end in merged)


def _rest(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """What is left of the texts that have cuts; null for all others."""
    done = [without(text, [(c["start"], c["end"]) for c in spans]) if spans else (None, 0)
            for text, spans in zip(texts.to_pylist(), cuts.to_pylist(), strict=True)]
    return pa.StructArray.from_arrays([pa.array([text for text, _ in done], pa.string()),
                                       pa.array([removed for _, removed in done], pa.int64())], ["new_text", "words_removed"])


def _alike(one: np.ndarray, other: np.ndarray) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared > 0 and 100 * shared >= LINK * (len(one) + len(other) - shared)


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are near copies of their mate, both as they are and without what either shares with others."""
    last = other = rest = None
    for batch in batches:
        near = []
        columns = (batch.column(c).to_pylist() for c in ("mate", "text", "cuts", "mate_text", "mate_cuts"))
        for mate, text, cuts, mate_text, mate_cuts in zip(*columns, strict=True):
            if last != (mate, mate_text):
                last, other, rest = (mate, mate_text), None, None
            own = None
            alike = text == mate_text
            if not alike:
                other = shingles(mate_text) if other is None else other
                own = shingles(text)
                alike = _alike(own, other)
            foreign = [(c["start"], c["end"]) for c in cuts if c["first_id"] != mate]
            if alike and (foreign or mate_cuts):
                if rest is None:
                    rest = shingles(without(mate_text, [(c["start"], c["end"]) for c in mate_cuts or ()])[0])
                alike = _alike(shingles(without(text, foreign)[0]) if foreign or own is None else own, rest)
            near.append(alike)
        yield batch.select(["id", "text_key", "mate"]).filter(pa.array(near, pa.bool_()))


def _near_copies(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """(id, text_key, mate) of the near copies of their mate, the document that has most of their repeated windows first."""
    paired = repeats.where("mate IS NOT NULL")
    ids = stored(paired.select("id").union(paired.select("mate")).distinct().withColumnRenamed("id", "of"), "paired-ids")
    some = stored(texts.join(ids, F.col("id").eqNullSafe(F.col("of")), "left_semi"), "paired-texts")
    mates = some.join(paired.select(F.col("mate").alias("of")).distinct(), F.col("id") == F.col("of"), "left_semi")
    mates = mates.join(repeats, _same(mates, repeats), "left").select(
        mates["id"].alias("mate"), F.col("text").alias("mate_text"), F.col("cuts").alias("mate_cuts"))
    own = some.join(paired, _same(some, paired)).select(some["id"], some["text_key"], "mate", "text", "cuts")
    near = stored(own.join(mates, "mate").select("id", "text_key", "mate", "text", "cuts", "mate_text", "mate_cuts").mapInArrow(
        _copies, "id long, text_key long, mate long"), "near-copies").distinct()
    return near.join(near.select(F.col("id").alias("of")).distinct(), F.col("mate") == F.col("of"), "left_anti")


def _same(one: DataFrame, other: DataFrame) -> Column:
    return one["id"].eqNullSafe(other["id"]) & one["text_key"].eqNullSafe(other["text_key"])


def _repeats(found: DataFrame) -> DataFrame:
    """The windows of each document that are not the first of their kind, and the document that has most of them first."""
    # Plain numbers, so that equal windows are combined in hash tables before the shuffle.
    once = found.where("NOT again")
    firsts = once.groupBy("high", "low").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = once.join(firsts, ["high", "low"]).where("NOT id <=> first_id").select("id", "text_key", "start", "end", "first_id")
    within = found.where("again").select("id", "text_key", "start", "end", F.lit(None).cast("long").alias("first_id"))
    return later.union(within).groupBy("id", "text_key").agg(
        F.collect_list(F.struct("start", "end", "first_id")).alias("cuts"), F.mode("first_id", True).alias("mate"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` packed into ``doc``, with ``new_text`` and the number of ``words_removed``."""
    keys = F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key")
    texts = docs.select(*keys, "text")
    with stored_meanwhile(texts.mapInArrow(_window_rows, WINDOWS), "line-windows") as found:
        repeats = stored(_repeats(found), "repeats")
    near = _near_copies(texts, repeats).withColumnRenamed("mate", "whole")
    cuts = repeats.join(near, _same(repeats, near), "left").select(
        repeats["id"], repeats["text_key"],
        F.expr("CASE WHEN whole IS NULL THEN cuts ELSE filter(cuts, c -> NOT c.first_id <=> whole) END").alias("cuts"))
    rows = docs.select(F.struct("*").alias("doc"), *keys)
    rows = rows.join(cuts, _same(rows, cuts), "left").select("doc", "cuts")
    # Only texts that lose something go through Python.
    rest = F.arrow_udf(_rest, "new_text string, words_removed long")
    rows = rows.withColumn("rest", rest(F.when(F.size("cuts") > 0, F.col("doc.text")), "cuts"))
    return rows.select("doc", F.coalesce("rest.new_text", "doc.text").alias("new_text"), "rest.words_removed")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; all rows and columns stay."""
    done = deduplicated(docs)
    lengths = {"n_chars": F.char_length("new_text")} if "n_chars" in docs.columns else {}
    changed = {"text": F.col("new_text"), **{
        name: F.when(F.col("words_removed") > 0, value.cast(docs.schema[name].dataType)).otherwise(F.col(f"doc.{name}"))
        for name, value in lengths.items()}}
    return done.select(*(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents``, and the words removed."""
    done = deduplicated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc.doc_id", "words_removed", F.col("new_text").alias("text"))
