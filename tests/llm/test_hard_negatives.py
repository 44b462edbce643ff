"""Hard negatives against all pairs of small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwatch.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, first string"


def plain(rows, is_anchor):
    taking = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v, _ in dict.fromkeys(rows)
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    size = max((len(v) for *_, v in taking), default=0)
    taking = [(i, label, np.pad(v, (0, size - len(v)))) for i, label, v in taking]
    found = set()
    for a, label, v in taking:
        if not is_anchor(a):
            continue
        scores = sorted((-int(v @ w), i, own == label) for i, own, w in taking if i != a)
        for high, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [s for s in scores if not s[2] and 80 * -high <= 100 * -s[0] <= 100 * -high][:5]
            found |= {(a, positive, rank, i, -high, -low) for rank, (low, i, _) in enumerate(fits, 1)}
    return found


def clustered(n, seed):
    """Made-up vectors around a few centres, some of them equal, with the labels of their neighbours mixed in."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(n):
        c = int(rng.integers(6))
        vector = centres[c] + (0 if i % 5 == 0 else 0.2) * rng.normal(size=12)
        rows.append((i, int(rng.integers(3)) if i % 4 else c % 3, tuple(map(float, vector)), "x"))
    return rows


@pytest.mark.parametrize("n,codes,shard_rows", [(400, 4, 2), (900, 8, 1), (60, 16, 16)])
def test_equals_all_pairs(spark, monkeypatch, n, codes, shard_rows):
    monkeypatch.setattr(hard_negatives, "CODES", codes)
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rows = clustered(n, n)
    found = hard_negatives.mined(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, (1.0, 0.5), None), (0, 1, (1.0, 0.5), None), (1, 1, (1.0, 0.4), "a"), (2, 2, (0.9, 0.5), "b"), (3, 2, (0.9,), "c"),
            (4, 2, (nan, 1.0), "d"), (5, 2, (inf, 1.0), "e"), (6, 2, (1.0, None), "f"), (7, 2, None, "g"), (8, None, (1.0, 0.5), "h"),
            (None, 2, (1.0, 0.5), "i"), (9, 2, (), "j"), (10, 3, (-1.0, -0.5), "k"), (11, 3, (0.0, 0.0), "l")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mined(df, F.lit(True)).collect()
    assert set(map(tuple, found)) == plain(rows, lambda i: True) and len(found) == len(set(found))
    assert hard_negatives.mined(df.where("false"), F.lit(True)).count() == 0


def test_certified_search_reads_few_cells(monkeypatch):
    """With separate clusters, cells far from the anchor are never multiplied."""
    import pyarrow as pa

    monkeypatch.setattr(hard_negatives, "CODES", 8)
    rng = np.random.default_rng(1)
    centres = np.repeat(np.eye(8) * 1_000, 2, axis=1)[:, :16]
    vectors = np.floor(centres[rng.integers(8, size=2_000)] + rng.normal(size=(2_000, 16)))
    halves = hard_negatives.Halves(16, tuple(hard_negatives.learned_codes(vectors[:, a : a + 8]) for a in (0, 8)))
    coded = next(hard_negatives._coded(halves)(iter([pa.RecordBatch.from_pydict(
        {"id": list(range(2_000)), "label": [0] * 2_000, "vector": list(vectors)})])))
    shard = hard_negatives.Shard(pa.Table.from_batches([coded]), halves)
    read = []
    shard.cells = type("Counted", (dict,), {"__getitem__": lambda self, key: read.append(key) or dict.__getitem__(self, key)})(shard.cells)
    (found,) = shard.search(0, 0, vectors[0], True, [(-np.inf, np.inf)])
    scores = vectors @ vectors[0]
    assert [-s for s, _ in found] == sorted(scores[1:], reverse=True)[:5] and len(read) < len(shard.cells) / 2
