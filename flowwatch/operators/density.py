"""How isolated a row lies among its nearest neighbours (local outlier factor; Breunig and others, 2000).

A row's density is the inverse of its mean distance to its neighbours, where no
neighbour counts as nearer than its own neighbourhood is wide. The score
compares the neighbours' density with the row's: about 1 within a cloud,
much more outside.

The search is exact: every row against all training rows, in blocks. A task
holds one block of rows and reads the training rows in a stream, so its memory
doesn't grow. The work grows with the square of the panel's hours, which the
number of chosen sensors bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block, and of those how many are compared at once.
BLOCK, SLICE = 16_384, 1_024
#: Squared distances come in single precision first; what is so close to the limit is measured again.
SLACK = 1e-3


def standardized(rows: DataFrame, train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``point``: the features less their mean over ``train``, by their deviation there; NULL if one is missing."""
    numbers = {name: F.col(name).cast("double") for name in features}
    moments = train.agg(*[f(value) for value in numbers.values() for f in (F.avg, F.stddev_samp)]).first()
    parts = [(value - F.lit(moments[2 * i])) / F.lit(moments[2 * i + 1] or 1.0) for i, value in enumerate(numbers.values())]
    complete = F.lit(True)
    for value in numbers.values():
        complete = complete & value.isNotNull()
    return rows.withColumn("point", F.when(complete, F.array(*parts)))


class Neighbours:
    """The ``k`` nearest of all rows seen so far, for each row of a block."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int):
        self.ids, self.points, self.k = ids, points, k
        ones = np.ones((len(points), 1))
        # One product of matrices gives all squared distances.
        self.left = np.hstack([-2 * points, (points**2).sum(axis=1)[:, None], ones]).astype(np.float32)
        self.far = np.full((len(points), k), np.inf)
        self.who = np.full((len(points), k), -1, np.int64)

    def add(self, ids: np.ndarray, points: np.ndarray) -> None:
        right = np.hstack([points, np.ones((len(points), 1)), (points**2).sum(axis=1)[:, None]]).astype(np.float32).T
        for start in range(0, len(self.ids), SLICE):
            part = slice(start, start + SLICE)
            rough, worst = self.left[part] @ right, self.far[part, -1]
            if np.isinf(worst).any() and len(ids) > self.k + 1:
                near = np.argpartition(rough, self.k, axis=1)[:, : self.k + 1]
                row, other = np.repeat(np.arange(len(near)), self.k + 1), near.ravel()
            else:
                row, other = np.nonzero(rough <= (worst**2 + SLACK)[:, None].astype(np.float32))
            new = self.ids[part][row] != ids[other]
            row, other = row[new], other[new]
            touched, place = np.unique(row, return_inverse=True)
            if not len(touched):
                continue
            far = np.sqrt(((self.points[part][row] - points[other]) ** 2).sum(axis=1))
            rows = np.concatenate([np.repeat(np.arange(len(touched)), self.k), place])
            far = np.concatenate([self.far[part][touched].ravel(), far])
            who = np.concatenate([self.who[part][touched].ravel(), ids[other]])
            order = np.lexsort((who, far, rows))
            first = np.searchsorted(rows[order], np.arange(len(touched)))
            best = order[first[:, None] + np.arange(self.k)]
            self.far[start + touched], self.who[start + touched] = far[best], who[best]

    def found(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.who >= 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.who[row, place]), pa.array(self.far[row, place])], ["id", "other", "distance"])


def _searched(k: int):
    """The rows of a task come by block: first those of the block, then all training rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, near = None, [], None
        for batch in batches:
            number, known = batch.column("block").to_numpy(), batch.column("known").to_numpy(zero_copy_only=False)
            ids = batch.column("id").to_numpy()
            points = batch.column("point").flatten().to_numpy().reshape(len(ids), -1)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (known[1:] != known[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                if a == b:
                    continue
                if number[a] != block:
                    if near:
                        yield near.found()
                    block, parts, near = number[a], [], None
                if not known[a]:
                    parts.append((ids[a:b], points[a:b]))
                elif parts:
                    near = near or Neighbours(*(np.concatenate(part) for part in zip(*parts, strict=True)), k)
                    near.add(ids[a:b], points[a:b])
        if near:
            yield near.found()
    return run


def nearest_rows(rows: DataFrame, train: DataFrame, k: int) -> DataFrame:
    """(id, other, distance) of the ``k`` rows of ``train`` nearest to each of ``rows``, itself left out.

    Both have ``id``, a number of 0 or more, and ``point``.
    """
    blocks = rows.count() // BLOCK + 1
    own = rows.select("id", "point", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("known"))
    others = train.select("id", "point", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("known"))
    return own.union(others).repartition("block").sortWithinPartitions("block", "known").mapInArrow(
        _searched(k), "id long, other long, distance double")


def density_scores(rows: DataFrame, k: int = 20) -> DataFrame:
    """(id, score) of every row; ``rows`` has ``id``, ``point`` and ``is_training``, and neighbours are training rows."""
    near = nearest_rows(rows, rows.where("is_training"), k).checkpoint()
    width = near.groupBy(F.col("id").alias("of")).agg(F.max("distance").alias("width"))
    reach = near.join(width, F.col("other") == F.col("of")).groupBy("id").agg(
        (1 / (1e-10 + F.avg(F.greatest("width", "distance")))).alias("density")).checkpoint()
    around = near.join(reach.select(F.col("id").alias("of"), F.col("density").alias("theirs")), F.col("other") == F.col("of"))
    return around.groupBy("id").agg(F.avg("theirs").alias("theirs")).join(reach, "id").select(
        "id", (F.col("theirs") / F.col("density")).alias("score"))
