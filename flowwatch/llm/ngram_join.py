"""Joining documents that share most of their n-grams (Jaccard similarity of word shingles).

Documents with equal shingle sets are one set. Sets that agree on all minima
of a band of hash functions are a family around one of them, its hub. Every
member is compared with the hub, and members that don't link to it with all
others of the family. So a large group of copies costs one comparison each,
and no pair within it is listed.

Comparisons cut the global order of the shingles, that of their hashes, into
fragments. The overlaps of many sets are counted in one fragment after the
other, each as a product of two matrices, and summed for each pair.

Two sets at the threshold miss each other in all bands with a probability
below 3e-10. All counts are exact.

A null text, or one without words, has no shingles and no links. A text of
fewer than five words is one shingle. Rows are not told apart by their ids:
repeated ids and null ids are fine, and null is the smallest id only if a
component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm.components import components
from flowwatch.llm.shared import read_table, stored
from flowwatch.llm.word_hashes import mixed, word_hashes

WORDS = 5
#: Two sets link if 100 * shared >= LINK * all.
LINK = 80
BANDS, ROWS = 42, 4
#: Sets on one side of a comparison.
BLOCK = 500
#: Shingles in one fragment of the global order.
FRAGMENT = 4_096

_ODD = mixed(np.arange(1, BANDS * ROWS + WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as ascending 64-bit hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        total += words[place : place + len(total)] * _ODD[place]
    return np.unique(mixed(total))


def bands(found: np.ndarray) -> np.ndarray:
    """A key for each band; equal keys mean equal minima of its hash functions."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 1_024):
        least = np.minimum(least, (found[at : at + 1_024, None] * _ODD[None, WORDS:]).min(axis=0))
    least = mixed(least.reshape(BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64))
    return mixed(least.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


SKETCHES = "id long, text_key long, n_shingles long, set long, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, keys = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(int(mixed(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
            keys.append(bands(found).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["id", "text_key", "n_shingles", "set", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each set; equal rows lie in one partition and count once."""
    seen: set[int] = set()
    for batch in batches:
        new = {key: at for at, key in enumerate(batch.column("set").to_pylist()) if key not in seen}
        seen.update(new)
        found = [shingles(batch.column("text")[at].as_py()).view(np.int64) for at in new.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(new, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["set", "shingles"])


def linked(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets on the left link to which on the right, as a matrix."""
    def laid_out(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (of_left, row), (of_right, column) = laid_out(left), laid_out(right)
    order = np.intersect1d(of_left, of_right)
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(order), FRAGMENT):
        fragment = order[at : at + FRAGMENT]
        sides = []
        for values, owner, n in ((of_left, row, len(left)), (of_right, column, len(right))):
            place = np.minimum(np.searchsorted(fragment, values), len(fragment) - 1)
            here = fragment[place] == values
            side = np.zeros((n, len(fragment)), np.float32)
            side[owner[here], place[here]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return 100 * shared >= LINK * (sizes - shared)


def _spanning(left: np.ndarray, right: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect what the links connect, one for each set: a set on the left, and the other.

    Both sides take the smallest number of their partners until none changes.
    """
    none = len(left)
    of_left = np.where(links.any(axis=1), np.arange(none), none)
    while True:
        of_right = np.where(links, of_left[:, None], none).min(axis=0)
        new = np.minimum(of_left, np.where(links, of_right, none).min(axis=1))
        if (new == of_left).all():
            break
        of_left = new
    on_left, on_right = of_left < none, of_right < none
    return (np.concatenate([left[of_left[on_left]], left[of_right[on_right]]]),
            np.concatenate([left[on_left], right[on_right]]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the two sides of each task; the rows of a task come one after another."""
    def edges(sides: tuple[dict, dict]) -> pa.RecordBatch:
        left, right = (np.array(list(side), np.int64) for side in sides)
        a = b = np.zeros(0, np.int64)
        if len(left) and len(right):
            links = linked(list(sides[0].values()), list(sides[1].values())) & (left[:, None] != right)
            a, b = _spanning(left, right, links)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    task, sides = None, ({}, {})
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j", "side", "set")), strict=True)
        for (*now, side, key), found in zip(keys, batch.column("shingles"), strict=True):
            if now != task:
                if task:
                    yield edges(sides)
                task, sides = now, ({}, {})
            sides[side][key] = found.values.to_numpy().view(np.uint64)
    yield edges(sides)


def _links(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links found by comparing the sides of each task (``hub``, ``i``, ``j``, ``side``, ``set``)."""
    rows = tasks.join(sets, "set").repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    return rows.mapInArrow(_compare, "a long, b long")


def joined(docs: DataFrame) -> DataFrame:
    """(id, text_key, n_shingles, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    component_id: the smallest id that links lead to.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = stored(texts.mapInArrow(_sketch, SKETCHES), "sketches")
    distinct = sketches.where("set IS NOT NULL").groupBy("set").agg(
        F.min(F.struct("id", "text_key")).alias("row"), F.first("bands").alias("bands"))
    keyed = distinct.select("set", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub != last")
    family = stored(keyed.join(hubs, "band").where("set != hub").select("hub", "set").distinct(), "families")

    needed = family.select("set").union(family.select("hub")).distinct().join(distinct.select("set", "row"), "set").select(
        "set", F.col("row.id").alias("of"), F.col("row.text_key").alias("key"))
    same = F.col("id").eqNullSafe(F.col("of")) & F.col("text_key").eqNullSafe(F.col("key"))
    sets = stored(texts.join(needed, same).select("set", "text").mapInArrow(_sets, "set long, shingles array<long>"), "sets")

    sizes = family.groupBy("hub").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("blocks"))
    members = family.join(sizes, "hub").withColumn("j", F.pmod("set", "blocks").cast("int"))
    right = members.select("hub", F.lit(0).alias("i"), "j", F.lit(1).alias("side"), "set")
    left = right.select("hub", "i", "j", F.lit(0).alias("side"), F.col("hub").alias("set")).distinct()
    to_hub = stored(_links(left.unionByName(right), sets), "hub-links")

    apart = members.join(
        to_hub.select(F.col("a").alias("hub"), F.col("b").alias("set")), ["hub", "set"], "left_anti")
    apart = stored(apart, "apart")
    apart_sizes = apart.groupBy("hub").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("left_blocks"))
    left = apart.join(apart_sizes, "hub").select(
        "hub", F.pmod("set", "left_blocks").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), F.lit(0).alias("side"), "set")
    right = members.join(apart_sizes, "hub").select(
        "hub", F.explode(F.sequence(F.lit(0), F.col("left_blocks") - 1)).alias("i"), "j", F.lit(1).alias("side"), "set")
    within = _links(left.unionByName(right), sets)

    roots = components(to_hub.union(within))
    placed = sketches.join(roots, F.col("set") == F.col("node"), "left").select(
        "id", "text_key", "n_shingles", F.coalesce("root", "set").alias("root"))
    placed = stored(placed, "placed")
    smallest = placed.where("root IS NOT NULL").groupBy(F.col("root").alias("of")).agg(F.min("id").alias("component_id"))
    return placed.join(smallest, F.col("root") == F.col("of"), "left").select(
        "id", "text_key", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component; rows with equal ids and texts count as one.

    Documents without words are linked with nothing and stay.
    """
    keep = joined(docs).where("id <=> component_id").select("id", "text_key").distinct()
    # Packed into one column, the documents may have columns of any name.
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("id")) & F.xxhash64("doc.text").eqNullSafe(F.col("text_key"))
    return rows.join(keep, same, "left_semi").select("doc.*")


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every row of ``documents`` under links between similar texts."""
    found = joined(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
