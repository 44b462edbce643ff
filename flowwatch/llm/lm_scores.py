"""Scoring documents with a language model of the corpus itself (stupid backoff).

The chance of a word is how often it follows the words before it, if that
n-gram occurs at least twice in the corpus; else 0.4 times its chance after one
word less, and last its share of all words. ``order`` is the length of the
longest n-grams, two words unless the caller wants more.

Counts live in tables partitioned by the hash of the n-gram. Documents are
gathered in blocks. A block sends each partition the n-grams that fall into
it, every distinct one once with its count, so a frequent n-gram costs one
entry for each block. The partition adds up the counts and joins the totals
to what the blocks asked for; each block then sums the scores of its documents.

Words are compared in lower case. A null text, or one without words, has 0
words and no score. Repeated rows are scored and counted each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.shared import read_table, stored
from flowwatch.llm.word_hashes import mixed, word_hashes

ORDER = 2
BACKOFF = 0.4
LEAST_COUNT = 2
#: Words of documents in one block.
BLOCK_WORDS = 2_000_000
#: Bytes of text for which there is one partition of the count tables.
PARTITION_BYTES = 16_000_000

BLOCKS = "block string, ids array<long>, lengths array<int>, vocabulary binary, words binary"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs: their number, then the lowest byte of all, the next, and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of words in a vocabulary of their block."""
    import uuid

    def block(ids: list, hashed: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, words, counts = np.unique(np.concatenate(hashed), return_inverse=True, return_counts=True)
        # Frequent words get small numbers.
        order = np.argsort(-counts)
        words = np.argsort(order)[words]
        row = {"block": uuid.uuid4().hex, "ids": ids, "lengths": [len(h) for h in hashed],
               "vocabulary": vocabulary[order].tobytes(), "words": _packed(words)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.string()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
            ("vocabulary", pa.binary()), ("words", pa.binary())]))

    ids, hashed, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("id"), batch.column("text"), strict=True):
            ids.append(doc.as_py())
            hashed.append(word_hashes(text.as_py()))
            size += len(hashed[-1])
            if size >= BLOCK_WORDS:
                yield block(ids, hashed)
                ids, hashed, size = [], [], 0
    if ids:
        yield block(ids, hashed)


def _ngrams(lengths: np.ndarray, vocabulary: bytes, words: bytes, order: int) -> list[np.ndarray]:
    """The hashes of a block's words, of each with the one before it, and so on; 0 if the document starts too late for it."""
    single = np.frombuffer(vocabulary, np.uint64)[_unpacked(words)]
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    grams = [single]
    while len(grams) < order:
        shorter, longer = grams[-1], np.zeros(len(single), np.uint64)
        longer[1:] = np.where(shorter[:-1] != 0, mixed(shorter[:-1] * np.uint64(3) + mixed(single[1:])), 0)
        longer[starts] = 0
        grams.append(longer)
    return grams


def _keys(grams: list[np.ndarray], partitions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of a block in ascending order, their counts and partitions, and their order by partition."""
    keys, counts = np.unique(np.concatenate([gram[gram != 0] for gram in grams]), return_counts=True)
    part = (keys % np.uint64(partitions)).astype(np.int64)
    return keys, counts, part, np.argsort(part, kind="stable")


def _asked(partitions: int, order: int):
    """For each partition, the distinct n-grams of a block in ascending order, as steps, and their counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                grams = _ngrams(np.asarray(row.lengths), row.vocabulary, row.words, order)
                if not len(grams[0]):
                    continue
                keys, counts, part, by_part = _keys(grams, partitions)
                found, first = np.unique(part[by_part], return_index=True)
                # Within a partition, the keys differ only in how often they hold the number of partitions.
                keys = keys[by_part] // np.uint64(partitions)
                yield pd.DataFrame({
                    "part": found, "block": row.block,
                    "keys": [_packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, first[1:])],
                    "counts": [_packed(c) for c in np.split(counts[by_part], first[1:])],
                })
    return run


def _totals(asked: pd.DataFrame) -> pd.DataFrame:
    """The counts of one partition's n-grams over all blocks, for each block in its order."""
    keys = [np.cumsum(_unpacked(k)) for k in asked["keys"]]
    table, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c) for c in asked["counts"]])
    totals = np.bincount(place, counts, len(table))[place]
    ends = np.cumsum([len(k) for k in keys])
    return pd.DataFrame({"block": asked["block"].tolist(), "part": asked["part"].tolist(),
                         "totals": [_packed(t) for t in np.split(totals, ends[:-1])]})


def _scorer(partitions: int, corpus: int, order: int):
    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        (row,) = blocks.itertuples(index=False)
        lengths = np.asarray(row.lengths)
        grams = _ngrams(lengths, row.vocabulary, row.words, order)
        scores = np.zeros(len(grams[0]))
        if len(scores):
            keys, _, _, by_part = _keys(grams, partitions)
            totals = np.empty(len(keys))
            totals[by_part] = np.concatenate([_unpacked(t) for t in answers.sort_values("part").totals])
            before = totals[np.searchsorted(keys, grams[0])]
            chance = before / corpus
            for gram in grams[1:]:
                together = np.where(gram != 0, totals[np.minimum(np.searchsorted(keys, gram), len(keys) - 1)], 0)
                before = np.concatenate([before[:1], before[:-1]])
                chance = np.where(together >= LEAST_COUNT, together / np.maximum(before, 1), BACKOFF * chance)
                before = together
            scores = np.log10(chance)
        ends = np.cumsum(lengths)
        sums = np.concatenate([[0], np.cumsum(scores)])
        total = sums[ends] - sums[ends - lengths]
        return pd.DataFrame({"id": pd.array([None if i is None or i != i else int(i) for i in row.ids], "Int64"),
                             "n_words": lengths, "score": np.where(lengths > 0, total / np.maximum(lengths, 1), np.nan)})
    return run


def scored(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(id, n_words, score) of every row of ``docs`` (``doc_id``, ``text``); score: mean log10 chance of a word."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(size // PARTITION_BYTES + 1)
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_blocks, BLOCKS), "blocks")
    corpus = blocks.agg(F.sum(F.expr("aggregate(lengths, 0L, (n, more) -> n + more)"))).first()[0] or 1
    asked = blocks.mapInPandas(_asked(partitions, order), "part long, block string, keys binary, counts binary")
    totals = asked.groupBy("part").applyInPandas(_totals, "block string, part long, totals binary")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        _scorer(partitions, int(corpus), order), "id long, n_words long, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus as a whole predicts each row of ``documents``."""
    found = scored(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.nanvl("score", F.lit(None)).alias("score"))
