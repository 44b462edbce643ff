"""Extracting the main text of web pages with a linear-chain conditional random field.

A page is cut into its leaf blocks: stretches of text between elements that
begin a new line. Each block is described by the names of its ancestors, the
words in their class, id and role, and the shape of its text. The field
weighs these together with the change from one block to the next, and the
best labelling of the whole page is found by Viterbi's algorithm.

The model is trained on the caller's side from a bounded number of labelled
pages (``TRAINING_PAGES``) and sent to the tasks; it holds a few hundred
weights. Pages are handled one by one where they are read.

A null or empty html has no text. Broken markup is read as far as it goes: an
element that isn't closed ends with its parent. Repeated rows get equal results.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowwatch.llm.page_layouts import MARK, labelled_pages
from flowwatch.llm.shared import read_table

TRAINING_PAGES = 500

#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small"
                   " span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same name.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    ancestors: frozenset[str]
    linked: int


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> frozenset[str]:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    return frozenset([f"<{tag}>", *(f"named {word.lower()}" for word in re.findall("[A-Za-z]+", names))])


def leaf_blocks(page: str | None) -> list[Block]:
    """The texts of a page in order, each with what its ancestors are called."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    links = linked = 0

    def finish() -> None:
        nonlocal links, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, open_elements[-1][1], linked))
        parts.clear()
        links = linked = 0

    at = 0
    page = page or ""
    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            parts.append(page[at : markup.start()])
            linked += (markup.start() - at) * (links > 0)
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = 0 if markup[2] else 1
        elif tag:
            finish()
            names = [name for name, _ in open_elements]
            if markup[2]:
                if tag in names:
                    del open_elements[len(names) - 1 - names[::-1].index(tag) :]
            elif tag not in EMPTY:
                if tag in SIBLINGS and names[-1] == tag or names[-1] == "p":
                    open_elements.pop()
                open_elements.append((tag, open_elements[-1][1] | _element(tag, markup[4] or "")))
    parts.append(page[at:])
    finish()
    return blocks


def features(block: Block) -> list[str]:
    """What the field knows of a block."""
    text, words = block.text, block.text.count(" ") + 1
    out = ["any", f"words {min(words.bit_length(), 7)}", *block.ancestors]
    if 2 * block.linked > len(text):
        out.append("mostly links")
    if text[-1] in ".!?:\"”»":
        out.append("ends a sentence")
    if "©" in text:
        out.append("copyright mark")
    return out


@dataclass(frozen=True)
class Field:
    """Weights for the label "main text" against "surroundings".

    change[a, b] weighs label b after label a.
    """

    weights: dict[str, float]
    first: np.ndarray
    change: np.ndarray

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (stay0, to1), (to0, stay1) = self.change.tolist()
        score0, score1 = self.first.tolist()
        back = []
        for i, block in enumerate(blocks):
            if i:
                from0, from1 = score0 + to1, score1 + stay1
                back.append((score1 + to0 > score0 + stay0, from1 > from0))
                score0, score1 = max(score0 + stay0, score1 + to0), max(from0, from1)
            score1 += sum(self.weights.get(name, 0.0) for name in features(block))
        labels = [score1 > score0]
        for came_from in reversed(back):
            labels.append(came_from[labels[-1]])
        return labels[::-1]


def train(pages: list[str], steps: int = 150, decay: float = 1e-5) -> Field:
    """Fits the field to pages whose main words begin with ``MARK``, by maximum conditional likelihood.

    All pages are worked on at once, padded to the longest. The gradient is
    the difference between the labels and their marginal probabilities, which
    a forward and a backward pass give.
    """
    described = []
    for page in pages:
        blocks = leaf_blocks(page)
        truth = [MARK in block.text for block in blocks]
        described.append(([features(Block(b.text.replace(MARK, ""), b.ancestors, b.linked)) for b in blocks], truth))
    described = [(f, t) for f, t in described if f]
    names = sorted({name for page, _ in described for block in page for name in block})
    number = {name: i for i, name in enumerate(names)}
    n, longest = len(described), max(len(truth) for _, truth in described)
    y, used = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (_, truth) in enumerate(described):
        used[i, : len(truth)], y[i, : len(truth)] = True, truth
    x = np.zeros((used.sum(), len(names)))
    for row, block in zip(x, (block for page, _ in described for block in page), strict=True):
        row[[number[name] for name in block]] = 1
    step_used = (used[:, 1:] & used[:, :-1])[:, :, None, None]
    pair_truth = (np.eye(2)[y[:, :-1]][..., None] * np.eye(2)[y[:, 1:]][:, :, None, :] * step_used).sum((0, 1))
    size = len(names)
    theta, slope, square = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    for step in range(1, steps + 1):
        change = theta[size + 2 :].reshape(2, 2)
        local = np.zeros((n, longest, 2))
        local[used, 1] = x @ theta[:size]
        local[:, 0] += theta[size : size + 2]
        ahead, behind = local.copy(), np.zeros_like(local)
        for j in range(1, longest):
            on = np.logaddexp(ahead[:, j - 1, :1] + change[0], ahead[:, j - 1, 1:] + change[1]) + local[:, j]
            ahead[:, j] = np.where(used[:, j, None], on, ahead[:, j - 1])
            k = longest - j
            after = local[:, k] + behind[:, k]
            back = np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:])
            behind[:, k - 1] = np.where(used[:, k, None], back, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead + behind - total[:, None, None]) * used[..., None]
        pair = ahead[:, :-1, :, None] + change + (local + behind)[:, 1:, None, :] - total[:, None, None, None]
        pair = np.where(step_used, np.exp(np.minimum(pair, 0)), 0).sum((0, 1))
        gradient = np.concatenate([
            x.T @ (y - chance[..., 1])[used],
            np.eye(2)[y[:, 0]].sum(0) - chance[:, 0].sum(0), (pair_truth - pair).ravel()]) / n - decay * theta
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(dict(zip(names, theta[:size].tolist(), strict=True)), theta[size : size + 2], theta[size + 2 :].reshape(2, 2))


def main_text(page: str | None, field: Field) -> str:
    """The main text of one page: its blocks in order, joined by a space."""
    blocks = leaf_blocks(page)
    return " ".join(block.text for block, main in zip(blocks, field.labels(blocks), strict=True) if main)


def extracted(pages: DataFrame, field: Field) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), field) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("CAST(page_id AS LONG) AS page_id", "CAST(url AS STRING) AS url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extracted(read_table(spark, data_dir, "pages"), train(labelled_pages(TRAINING_PAGES)))
