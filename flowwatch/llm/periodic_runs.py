"""Finding and collapsing stretches of a text that repeat themselves word by word.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is long enough and that no neighbouring word extends. Runs
are found by seeds on diagonals:

- Periods are taken in classes that double: 1, 2-3, 4-7 and so on. Within a
  run, the stretches that lie one period apart overlap in a number of words
  that each class guarantees. Sequences of so many words are the seeds.
- A seed is longer than any period of its class, so inside a run it comes back
  exactly one period later, never sooner. It is therefore enough to pair each
  occurrence with the next one in the same document: one pair for each word at
  most, even if all words are equal.
- A pair is extended along its lag in both directions, word by word. A table
  of how far each lag has been covered suppresses the pairs inside.

A sequence that occurs once cannot be part of a longer one that occurs twice,
so each class looks only at what the one before it has left.

Words are compared by 64-bit hashes; two different words among the 20,000 of a
long text share one with a probability of 1e-11. A null text, an empty one and
one without words have no runs and collapse to an empty text. Equal rows get
equal results; a text of any length is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.word_hashes import mixed, word_hashes

#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of documents searched together.
GROUP_WORDS = 1_000_000

#: Words end at white space; letters keep their case. No UTF-8 text has byte 255.
_EXACT = bytes(0 if c in b" \t\n\x0b\x0c\r" else c or 255 for c in range(256))

Run = tuple[int, int, int]  # start, length, period


def _matches(words: np.ndarray, at: int, lag: int, step: int, limit: int) -> int:
    """How many words from ``at`` on equal the one ``lag`` later, going by ``step`` as far as ``limit`` words."""
    done, width = 0, 16
    while done < limit:
        width = min(2 * width, limit - done)
        first = at + step * done
        near = words[first : first + width] if step > 0 else words[first - width + 1 : first + 1][::-1]
        far = words[first + lag :][:width] if step > 0 else words[first + lag - width + 1 : first + lag + 1][::-1]
        wrong = np.flatnonzero(near != far)
        if len(wrong):
            return done + int(wrong[0])
        done += width
    return done


def _seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each class of periods, the places of its seeds and their distances to the next equal one.

    ends: for every word, where its document ends.
    """
    place = np.arange(len(words))
    period, size = 1, max(LEAST_WORDS, LEAST_PERIODS) - 1
    keys = mixed(ends.astype(np.uint64))
    place = place[place + size <= ends]
    for offset in range(size):
        keys[place] = mixed(keys[place] * np.uint64(3) + words[place + offset])
    while len(place):
        ordered = np.sort(keys[place])
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(again):
            return
        near = np.minimum(np.searchsorted(again, keys[place]), len(again) - 1)
        place = place[again[near] == keys[place]]
        order = place[np.argsort(keys[place], kind="stable")]
        lag = np.where(keys[order[1:]] == keys[order[:-1]], order[1:] - order[:-1], 0)
        fits = (lag >= period) & (lag < 2 * period)
        yield order[:-1][fits], lag[fits]
        # The next seeds are these with the words that follow, up to the overlap that the next class guarantees.
        period *= 2
        longer = max(LEAST_WORDS, LEAST_PERIODS * period) - period
        place = place[place + longer <= ends[place]]
        if longer == 2 * size:
            keys[place] = mixed(keys[place] * np.uint64(3) + keys[place + size])
        else:
            for offset in range(size, longer):
                keys[place] = mixed(keys[place] * np.uint64(3) + words[place + offset])
        size = longer


def find_runs(texts: list[np.ndarray]) -> list[list[Run]]:
    """The runs of each text, given as hashes of its words, by start and then period."""
    found: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(text) for text in texts], np.int64)
    if not sizes.sum():
        return found
    words = np.concatenate(texts)
    stops = np.cumsum(sizes)
    ends = np.repeat(stops, sizes)
    for places, lags in _seeds(words, ends):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A pair right after another one on the same diagonal is covered by its extension.
        first = np.ones(len(places), bool)
        first[1:] = (lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + 1)
        covered: dict[int, int] = {}
        for at, lag in zip(places[first].tolist(), lags[first].tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            text = int(np.searchsorted(stops, at, "right"))
            begin, end = int(stops[text] - sizes[text]), int(stops[text])
            right = _matches(words, at, lag, 1, end - lag - at)
            left = _matches(words, at - 1, lag, -1, at - begin)
            covered[lag] = at + right
            length = left + right + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found[text].append((at - left - begin, length, lag))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces; of every run, only its first period stays."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [word for word, drop in zip(words, np.cumsum(change).tolist(), strict=False) if not drop]
    return b" ".join(words)


RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(ids: list, texts: list[str], hashed: list[np.ndarray]) -> pa.RecordBatch:
        runs = find_runs(hashed)
        # Without arguments, bytes are split at the same six separators.
        short = [collapsed(text.encode("utf-8", "surrogatepass").split(), own) for text, own in zip(texts, runs, strict=True)]
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, _RUN_TYPE), pa.array(short, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])

    for batch in batches:
        ids, texts, hashed, size = [], [], [], 0
        for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py() or "")
            hashed.append(word_hashes(texts[-1], _EXACT))
            size += len(hashed[-1])
            if size >= GROUP_WORDS:
                yield done(ids, texts, hashed)
                ids, texts, hashed, size = [], [], [], 0
        yield done(ids, texts, hashed)


def with_runs(docs: DataFrame) -> DataFrame:
    """The runs of each row of ``docs`` (``doc_id``, ``text``), and its text with every run cut to one period.

    Other columns are left out. Every row is searched in the task that reads
    it; nothing is shuffled.
    """
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(_search, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each row, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the one that starts first counts, then the one with the smaller period.
    """
    # The runs are ordered, so only a run with more periods takes the place of an earlier one.
    longest = F.expr("""reduce(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>),
        (best, run) -> CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END)""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return with_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
