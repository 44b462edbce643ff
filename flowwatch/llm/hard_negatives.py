"""Mining hard negatives: rows of another label that score almost as high as a positive.

All rows lie in an inverted multi-index. The vectors are cut in half, and each
half has a codebook of its own; a cell holds the rows with the same nearest
code in both. No row of a cell can score higher with an anchor than

    first half . first code + |first half| * radius + the same for the second,

where the radius is the largest distance of a row's half from its code. For
each anchor, a heap visits the cells in falling order of this sum. It stops
when no window of scores that it is asked for can gain a row any more: the
window is full of better rows, or the sum lies below it. Results are
therefore exact, whatever the codebooks; these only decide how much is read.

The cells in order are cut into shards of equal size, so a cell with a large
share of the rows spans many of them. The number of shards grows with the
square root of the number of rows; so do the rows of a shard, which one task
holds, and the copies that are made of an anchor. An anchor first visits the
shard with its best cell, and afterwards only shards with a cell that can
still add to what it has.

Vectors are made of whole numbers: each component is scaled and rounded down.
Their products are exact up to 2**53. Rows without an id or a label, without
a vector, or with a component that is null or not finite take no part. A
shorter vector ends in zeros. Of several rows with one id, the one with the
smallest label and vector counts. Equal scores are ordered by id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.shared import stored

#: Each component is multiplied by this and rounded down.
SCALE = 256
#: Codes of each half.
CODES = 16
#: Rows from which the codebooks are learned; all rows are indexed.
SAMPLE = 20_000
#: Positives of an anchor, and negatives for each of them.
WANTED = 5
#: A negative scores at least so many hundredths of its positive.
LEAST_SHARE = 80
#: Rows of a shard for each unit of the square root of their number.
SHARD_ROWS = 16

WINDOWS = "array<struct<low: double, high: double>>"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that take part, one for each id."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    taking = rows.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND {finite}")
    vector = f"transform(embedding, x -> CAST(floor({SCALE} * CAST(x AS DOUBLE)) AS DOUBLE)) AS vector"
    return taking.selectExpr("CAST(vec_id AS LONG) AS id", "CAST(label AS LONG) AS label", vector).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix, the shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def learned_codes(halves: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The codes of one half by k-means; the first ones are spread over the rows."""
    codes = halves[np.linspace(0, len(halves) - 1, CODES).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(halves, codes).argmin(axis=1)
        for code in np.unique(nearest):
            codes[code] = halves[nearest == code].mean(axis=0)
    return codes


def _distances(halves: np.ndarray, codes: np.ndarray) -> np.ndarray:
    squares = (halves**2).sum(axis=1)[:, None] - 2 * halves @ codes.T + (codes**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Halves:
    """The two codebooks; vectors of ``size`` components are cut at ``cut``."""

    size: int
    codes: tuple[np.ndarray, np.ndarray]

    @property
    def cut(self) -> int:
        return self.size // 2

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.cut], vectors[..., self.cut :]

    def bounds(self, vectors: np.ndarray, half: int, codes: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """The highest score of one half with any half within the radius of each code.

        A little is added for what rounding may have taken away.
        """
        part = self.of(vectors)[half]
        length = np.linalg.norm(part, axis=-1)[..., None]
        known = self.codes[half][codes]
        return part @ known.T + length * radii + 1e-9 * (length * (np.linalg.norm(known, axis=1) + radii) + 1)


def _coded(halves: Halves):
    """The nearest code of each half, and how far it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = batch
            for name, part, codes in zip(("first", "second"), halves.of(_matrix(batch.column("vector"), halves.size)),
                                         halves.codes, strict=True):
                far = _distances(part, codes)
                nearest = far.argmin(axis=1)
                # Measured again without the rounding of the shorter form.
                exact = np.linalg.norm(part - codes[nearest], axis=1)
                out = out.append_column(name, pa.array(nearest, pa.int32())).append_column(f"{name}_far", pa.array(exact, pa.float64()))
            yield out
    return run


@dataclass
class Cell:
    first: int
    second: int
    n: int
    first_far: float
    second_far: float


class Index:
    """The stored rows with their codes, and what is known of each cell."""

    def __init__(self, vectors: DataFrame):
        vectors = stored(vectors, "vectors")
        size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        # A bounded sample, the same for the same rows.
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
        sample = _matrix(sample, size) if len(sample) else np.zeros((1, size))
        self.halves = Halves(size, (learned_codes(sample[:, : size // 2]), learned_codes(sample[:, size // 2 :])))
        self.rows = stored(vectors.mapInArrow(_coded(self.halves), (
            "id long, label long, vector array<double>, first int, first_far double, second int, second_far double")), "coded")
        # One row for each cell, CODES * CODES at most.
        cells = self.rows.groupBy("first", "second").agg(
            F.count("*").alias("n"), F.max("first_far").alias("first_far"), F.max("second_far").alias("second_far"))
        self.cells = [Cell(**row.asDict()) for row in cells.orderBy("first", "second").collect()]
        self.n = sum(cell.n for cell in self.cells)
        self.shards = math.ceil(math.sqrt(self.n) / SHARD_ROWS)

    def _shard_at(self, place: float) -> int:
        return min(int(place * self.shards / self.n), self.shards - 1)

    def parts(self) -> list[tuple[int, int]]:
        """(shard, number of a cell) wherever the shard may hold rows of the cell, in order."""
        found, before = [], 0
        for number, cell in enumerate(self.cells):
            found += [(shard, number) for shard in range(self._shard_at(before), self._shard_at(before + cell.n) + 1)]
            before += cell.n
        return sorted(found)

    def sharded(self) -> DataFrame:
        """The rows with their shard; those of a cell are spread over its shards by a hash of the id."""
        before, places = 0, []
        for cell in self.cells:
            places.append((cell.first, cell.second, float(before), float(cell.n)))
            before += cell.n
        table = self.rows.sparkSession.createDataFrame(places, "first int, second int, before double, n double")
        share = F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        shard = F.floor((F.col("before") + share * F.col("n")) * self.shards / float(max(self.n, 1)))
        return self.rows.join(F.broadcast(table), ["first", "second"]).select(
            F.least(shard, F.lit(self.shards - 1)).cast("int").alias("shard"), "id", "label", "vector", "first", "second")


def _routes(index: Index, best_only: bool):
    """Sends each anchor to the shards with a cell that can reach one of its windows, or only to the best one."""
    halves, cells, parts = index.halves, index.cells, index.parts()
    shards, starts = np.unique([shard for shard, _ in parts], return_index=True)
    order = [number for _, number in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), halves.size)
            highest = sum(halves.bounds(vectors, half, np.array([getattr(c, name) for c in cells]),
                                        np.array([getattr(c, f"{name}_far") for c in cells]))
                          for half, name in enumerate(("first", "second")))
            highest = np.maximum.reduceat(highest[:, order], starts, axis=1)
            if best_only:
                row, shard = np.arange(len(highest)), highest.argmax(axis=1)
            else:
                low = np.array([min(w["low"] for w in windows) for windows in batch.column("windows").to_pylist()])
                row, shard = np.nonzero(highest >= low[:, None])
            yield batch.take(pa.array(row)).append_column("shard", pa.array(shards[shard], pa.int32()))
    return run


def best_of(scores: np.ndarray, ids: np.ndarray, wanted: int) -> list[tuple[float, int]]:
    """(minus the score, id) of the highest scores; ``ids`` ascend, and of equal scores the first ones count."""
    keep = np.arange(len(scores))
    if len(scores) > wanted:
        least = np.partition(scores, -wanted)[-wanted]
        above = np.flatnonzero(scores > least)
        keep = np.concatenate([above, np.flatnonzero(scores == least)[: wanted - len(above)]])
    return list(zip((-scores[keep]).tolist(), ids[keep].tolist(), strict=True))


class Shard:
    """The rows of one shard by cell, held by one task."""

    def __init__(self, rows: pa.Table, halves: Halves):
        first, second, ids = (rows[name].to_numpy() for name in ("first", "second", "id"))
        order = np.lexsort((ids, second, first))
        self.halves, self.ids, self.labels = halves, ids[order], rows["label"].to_numpy()[order]
        self.vectors = _matrix(rows["vector"].combine_chunks(), halves.size)[order]
        pairs = np.stack([first, second], axis=1)[order]
        starts = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(ids)]
        self.cells = {tuple(pairs[a].tolist()): (a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)}
        #: For each half, the codes that occur here and the radius of their rows.
        self.known = []
        for half, part in enumerate(halves.of(self.vectors)):
            far = np.linalg.norm(part - halves.codes[half][pairs[:, half]], axis=1)
            codes = np.unique(pairs[:, half])
            self.known.append((codes, np.array([far[pairs[:, half] == code].max() for code in codes])))

    def search(self, anchor: int, label: int, vector: np.ndarray, same: bool,
               windows: list[tuple[float, float]]) -> list[list[tuple[float, int]]]:
        """For each window of scores, (minus the score, id) of its best rows with the same or another label."""
        sides = []
        for half, (codes, radii) in enumerate(self.known):
            highest = self.halves.bounds(vector, half, codes, radii)
            order = np.argsort(-highest)
            sides.append((highest[order].tolist(), codes[order].tolist()))
        (sums, firsts), (more, seconds) = sides
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        top = max(high for _, high in windows)
        need = min(low for low, _ in windows)
        # Each first code has its cells in falling order; the next code joins when the one before it has begun.
        heap = [(-sums[0] - more[0], 0, 0)]
        while heap and -heap[0][0] >= need:
            _, x, y = heapq.heappop(heap)
            if y + 1 < len(more):
                heapq.heappush(heap, (-sums[x] - more[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(sums):
                heapq.heappush(heap, (-sums[x + 1] - more[0], x + 1, 0))
            if (firsts[x], seconds[y]) not in self.cells:
                continue
            a, b = self.cells[firsts[x], seconds[y]]
            scores = self.vectors[a:b] @ vector
            fits = np.flatnonzero((scores >= need) & (scores <= top) & ((self.labels[a:b] == label) == same)
                                  & (self.ids[a:b] != anchor))
            if not len(fits):
                continue
            scores, ids = scores[fits], self.ids[a:b][fits]
            for number, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    found[number] = sorted(found[number] + best_of(scores[inside], ids[inside], WANTED))[:WANTED]
            need = min(-own[-1][0] if len(own) == WANTED else low for own, (low, _) in zip(found, windows, strict=True))
        return found


FOUND = "anchor long, number int, score long, other long"


def _searched(halves: Halves, same: bool):
    """The rows of a task come by shard: first those of the index, then the anchors that visit it."""
    def answers(shard: Shard, anchors: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        vectors = _matrix(anchors.column("vector"), halves.size)
        for anchor, label, windows, vector in zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "windows")),
                                                  vectors, strict=True):
            found = shard.search(anchor, label, vector, same, [(w["low"], w["high"]) for w in windows])
            rows += [(anchor, number, -int(score), other) for number, own in enumerate(found) for score, other in own]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["anchor", "number", "score", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, shard = None, [], None
        for batch in batches:
            number, visits = batch.column("shard").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (visits[1:] != visits[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start == end:
                    continue
                if number[start] != now:
                    now, parts, shard = number[start], [], None
                piece = batch.slice(start, end - start)
                if not visits[start]:
                    parts.append(piece)
                elif parts:
                    shard = shard or Shard(pa.Table.from_batches(parts), halves)
                    yield answers(shard, piece)
    return run


def _visited(index: Index, anchors: DataFrame, same: bool, best_only: bool = False) -> DataFrame:
    """The best rows for each window of ``anchors`` (``id``, ``label``, ``vector``, ``windows``) over the shards they visit."""
    schema = f"id long, label long, vector array<double>, windows {WINDOWS}, shard int"
    visits = anchors.select("id", "label", "vector", "windows").mapInArrow(_routes(index, best_only), schema)
    both = index.sharded().withColumns({"visits": F.lit(False), "windows": F.lit(None).cast(WINDOWS)}).unionByName(
        visits.withColumn("visits", F.lit(True)), allowMissingColumns=True)
    found = both.repartition("shard").sortWithinPartitions("shard", "visits").mapInArrow(_searched(index.halves, same), FOUND)
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WANTED)


def mined(rows: DataFrame, anchors: Column) -> DataFrame:
    """The hard negatives of the rows that fulfil ``anchors``, a condition on ``id`` and ``label``.

    rows: ``vec_id``, ``label`` (a whole number) and ``embedding``; other
    columns are left out. An anchor's positives are the rows of its label
    with the highest scores. For each, the highest scores among rows of other
    labels count that lie between LEAST_SHARE per cent of the positive's
    score and that score.
    """
    index = Index(whole_vectors(rows))
    if not index.n:
        return rows.sparkSession.createDataFrame([], MINED)
    chosen = index.rows.where(anchors)

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = window(F.lit("-infinity"), F.lit("infinity"))
    near = _visited(index, chosen.withColumn("windows", F.array(everything)), same=True, best_only=True)
    # What the best shard gives is a lower bound for the others to beat.
    least = near.groupBy(F.col("anchor").alias("id")).agg(F.when(F.count("*") == WANTED, F.min("score")).alias("least"))
    known = chosen.join(least, "id", "left").withColumn(
        "windows", F.array(window(F.coalesce(F.col("least").cast("double"), F.lit("-infinity").cast("double")), F.lit("infinity"))))
    positives = stored(_visited(index, known, same=True).select(
        "anchor", (F.col("rank") - 1).alias("number"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    low = F.ceil(LEAST_SHARE * F.col("positive_score") / 100)
    # At most WANTED windows for each anchor, in the order of its positives.
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("number", window(low, F.col("positive_score")).alias("window")))).alias("w")).select(
        "id", F.transform("w", lambda w: w["window"]).alias("windows"))
    negatives = _visited(index, chosen.join(windows, "id"), same=False)
    return positives.join(negatives, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
