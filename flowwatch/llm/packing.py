"""Packing documents into training sequences with a controlled mixture of sources.

Documents are encoded, cut into parts and dealt evenly over shards, so a
source of any size is spread over all of them. Each shard is packed by one
task with deficit round-robin: every sequence earns each source its share of
the tokens, and the source that is furthest behind is served next. What a
source is owed after one sequence counts in the next, and what it is owed
after one shard is carried into the following shards.

Null and empty texts are documents of one token, the end mark. A null source
is a source like any other, apart from an empty one. Repeated rows are packed each on their own.
Texts of any length are encoded whole and cut freely afterwards.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwatch.llm.shared import read_table, stored
from flowwatch.llm.tokens import default_vocabulary, token_ids

LENGTH = 1024
#: The id that ends every document.
END = 0
#: Least tokens that a source gets when served, unless it or the sequence runs out.
QUANTUM = 256
#: Tokens in one part of a long document.
PART = 16_384
#: Bytes of text packed by one task.
SHARD_BYTES = 6_000_000
#: Shards whose deficits are added up in one task; sums over earlier runs of them come on top.
RUN = 1_000

PARTS = "doc_id long, source string, start long, doc_tokens long, ids binary"
PIECES = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _encoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in ("doc_id", "source", "start", "doc_tokens", "ids")}
            for doc, source, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                ids = np.append(token_ids(text.as_py(), path), np.uint32(END))
                for start in range(0, len(ids), PART):
                    for name, value in zip(rows, (doc.as_py(), source.as_py(), start, len(ids),
                                                  ids[start : start + PART].tobytes()), strict=True):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    rows.values(), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                list(rows))
    return run


def deal(queues: dict[str, int], shares: dict[str, float], owed: dict[str, float],
         length: int = LENGTH, quantum: int = QUANTUM) -> Iterator[tuple[str, int, int, int]]:
    """(source, tokens, sequence, offset) in the order in which sources are served.

    queues: tokens that each source has; all are dealt out.
    shares: the target mixture; sources that have run out no longer take part.
    owed: tokens by which each source is behind its target at the start.
    """
    left = {source: n for source, n in queues.items() if n}
    # Earnings are the same for all sequences, so a source's place in the
    # queue is the time at which its balance was or will be zero.
    share = {source: max(shares.get(source, 0.0), 1e-9) for source in left}
    due = [(-owed.get(source, 0.0) / share[source], source) for source in sorted(left)]
    heapq.heapify(due)
    sequence, offset = 0, 0
    while due:
        at, source = heapq.heappop(due)
        take = min(left[source], quantum, length - offset)
        yield source, take, sequence, offset
        left[source] -= take
        if left[source]:
            heapq.heappush(due, (at + take / share[source], source))
        offset += take
        if offset == length:
            sequence, offset = sequence + 1, 0


def _pack(key: tuple, parts: pd.DataFrame, balance: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one shard."""
    parts = parts.sort_values(["doc_id", "start", "ids"], kind="stable")
    waiting: dict[str, list[list]] = defaultdict(list)
    for row in parts.itertuples(index=False):
        waiting[row.queue].append([row, 0])
    for queue in waiting.values():
        queue.reverse()
    queues = {source: sum(len(row.ids) // 4 for row, _ in queue) for source, queue in waiting.items()}
    targets, owed = (dict(zip(balance.queue, balance[c], strict=True)) for c in ("share", "owed"))
    out: list[list] = []
    for source, take, sequence, offset in deal(queues, targets, owed):
        while take:
            row, used = waiting[source][-1]
            n = min(take, len(row.ids) // 4 - used)
            last = out[-1] if out else None
            if last and last[0] is row and last[3] == sequence and last[4] + last[2] == offset:
                last[2] += n
            else:
                out.append([row, used, n, sequence, offset])
            take, offset = take - n, offset + n
            if used + n == len(row.ids) // 4:
                waiting[source].pop()
            else:
                waiting[source][-1][1] = used + n
    first = int(key[0]) << 32
    return pd.DataFrame(
        [(row.doc_id, row.queue[1:] if row.queue else None, row.start + used, n, row.doc_tokens, first + sequence, offset,
          row.ids[4 * used : 4 * (used + n)]) for row, used, n, sequence, offset in out],
        columns=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    ).astype({"doc_id": "Int64"})


def _queue() -> Column:
    """A name for each source that also tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def balances(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """(for_shard, source, share, owed): what all shards before this one have left each source behind its share.

    totals: ``shard``, ``source``, ``tokens``. Sums run within RUN shards; those of whole runs are added from a table
    with one row for each run and source.
    """
    totals = totals.withColumn("run", F.floor(F.col("shard") / RUN))
    none = F.lit(0.0)

    def earlier(*keys: str, order: str) -> Column:
        return F.coalesce(F.sum("tokens").over(
            Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)), none)

    runs = totals.groupBy(F.col("run").alias("of_run"), F.col("source").alias("of_source")).agg(F.sum("tokens").alias("tokens"))
    runs = runs.select("of_run", "of_source", earlier(order="of_run").alias("all_runs"), earlier("of_source", order="of_run").alias("own_runs"))
    within = totals.select("shard", "source", "run", earlier("run", order="shard").alias("all"),
                           earlier("run", "source", order="shard").alias("own"))
    return (
        within.join(runs, (F.col("run") == F.col("of_run")) & F.col("source").eqNullSafe(F.col("of_source")))
        .join(shares.select(F.col("source").alias("of"), "share"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("share", F.coalesce("share", none))
        .select(F.col("shard").alias("for_shard"), "source", "share",
                ((F.col("all") + F.col("all_runs")) * F.col("share") - F.col("own") - F.col("own_runs")).alias("owed"))
    )


def packed(docs: DataFrame, vocabulary: str, shares: DataFrame | None = None) -> DataFrame:
    """Packs ``docs`` (``doc_id``, ``source``, ``text``) into sequences of at most 1024 tokens.

    shares: the target mixture as rows of ``source`` and ``share``, adding up
    to 1; by default each source's part of all tokens. Returns the pieces of
    each sequence; together they are all documents, each with its end mark.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    parts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(source AS STRING) AS source", "text")
    parts = parts.mapInArrow(_encoder(vocabulary), PARTS).withColumn(
        "shard", F.floor(F.rand(seed=11) * shards).cast("long"))
    parts = stored(parts, "token-parts")
    totals = parts.groupBy("shard", "source").agg(F.sum(F.octet_length("ids") / 4).alias("tokens"))
    if shares is None:
        tokens = totals.agg(F.sum("tokens")).first()[0] or 1
        shares = totals.groupBy("source").agg((F.sum("tokens") / tokens).alias("share"))
    return parts.withColumn("queue", _queue()).drop("source").groupBy("shard").cogroup(
        balances(totals, shares).withColumn("queue", _queue()).drop("source").groupBy("for_shard")).applyInPandas(_pack, PIECES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` packed; one row for each piece, with a checksum of its ids."""
    pieces = packed(read_table(spark, data_dir, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
