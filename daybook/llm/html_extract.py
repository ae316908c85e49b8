"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks. What each block's ancestors are
called and what its text looks like speak for or against the article; how
labels follow each other speaks for whole stretches. The weights are learnt on
labelled pages, and the likeliest labelling of each page is found by Viterbi.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from math import exp, log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.html_blocks import Block, blocks
from daybook.llm.page_examples import labelled_pages

_TOP: frozenset[str] = frozenset()


@lru_cache(maxsize=50_000)
def _with(above: frozenset[str], names: tuple[str, ...]) -> frozenset[str]:
    return above.union(names)


def _gather(above: frozenset[str], names: list[str]) -> frozenset[str]:
    return _with(above, tuple(names))


def text_features(block: Block) -> tuple[str, ...]:
    """What the text itself shows: length, links, sentence end and signs of imprints."""
    n = len(block.text)
    linked = min(block.linked / n, 1)
    return (f"size{min(n.bit_length(), 9)}", f"links{round(linked * 3)}", f"in-{block.tag}",
            "sentence" if block.text[-1] in ".!?…:;\"”»" else "no-sentence",
            "imprint" if "©" in block.text else "plain")


class PageLabeller:
    """Label 1 is the article, 0 its surroundings."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.moves = [[0.0, 0.0], [0.0, 0.0]]  # from label to label
        self._around: dict[frozenset[str], float] = {}

    def _score(self, block: Block) -> float:
        """How much label 1 is preferred by this block alone."""
        around = self._around.get(block.gathered)
        if around is None:
            around = self._around[block.gathered] = sum(self.weights.get(f, 0.0) for f in block.gathered)
        return around + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def label(self, page: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.moves
        zero, one, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            if i:
                from0 = (0, zero + stay0) if zero + stay0 >= one + to0 else (1, one + to0)
                from1 = (0, zero + to1) if zero + to1 > one + stay1 else (1, one + stay1)
                back.append((from0[0], from1[0]))
                zero, one = from0[1], from1[1]
            one += self._score(block)
        labels = [int(one > zero)] if page else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def fit(self, pages: Iterable[tuple[list[Block], list[int]]], rounds: int = 8, rate: float = 0.3,
            decay: float = 1e-4) -> PageLabeller:
        """Raise the likelihood of the labelled pages by adaptive gradient steps."""
        pages = [([(*b.gathered, *text_features(b)) for b in page], labels) for page, labels in pages if page]
        squares: dict = defaultdict(lambda: 1e-2)

        def step(key: object, value: float, gradient: float) -> float:
            gradient -= decay * value
            squares[key] += gradient * gradient
            return value + rate * gradient / sqrt(squares[key])

        for _ in range(rounds):
            for features, labels in pages:
                scores = [sum(self.weights[f] for f in fs) for fs in features]
                ones, pairs = self._expected(scores)
                for fs, label, p in zip(features, labels, ones):
                    if abs(label - p) > 1e-4:
                        for f in fs:
                            self.weights[f] = step(f, self.weights[f], label - p)
                for a in (0, 1):
                    for b in (0, 1):
                        seen = sum(x == a and y == b for x, y in zip(labels, labels[1:]))
                        self.moves[a][b] = step((a, b), self.moves[a][b], seen - pairs[a][b])
        self.weights = dict(self.weights)
        return self

    def _expected(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """Chance of label 1 per block, and expected label pairs (forward-backward)."""
        move, n = self.moves, len(scores)
        after = [(0.0, 0.0)] * n
        for i in range(n - 2, -1, -1):
            after[i] = tuple(_sum(move[a][0] + after[i + 1][0], move[a][1] + scores[i + 1] + after[i + 1][1])
                             for a in (0, 1))
        before, ones, pairs = (0.0, scores[0]), [], [[0.0, 0.0], [0.0, 0.0]]
        total = _sum(before[0] + after[0][0], before[1] + after[0][1])
        for i in range(n):
            if i:
                step = (0.0, scores[i])
                for a in (0, 1):
                    for b in (0, 1):
                        pairs[a][b] += exp(before[a] + move[a][b] + step[b] + after[i][b] - total)
                before = tuple(_sum(before[0] + move[0][b], before[1] + move[1][b]) + step[b] for b in (0, 1))
            ones.append(exp(before[1] + after[i][1] - total))
        return ones, pairs


def _sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def page_blocks(page: str | None) -> list[Block]:
    """The page's leaf blocks, each with the names of its ancestors."""
    return blocks(page, _TOP, _gather)


def train_labeller(examples: Iterable[tuple[str, set[str]]]) -> PageLabeller:
    """Learn from pages that come with the texts of their articles' blocks."""
    read = [(page_blocks(page), texts) for page, texts in examples]
    return PageLabeller().fit((page, [int(b.text in texts) for b in page]) for page, texts in read)


def main_text(page: str | None, labeller: PageLabeller) -> str:
    """The article's blocks, joined by an empty line."""
    found = page_blocks(page)
    return "\n\n".join(b.text for b, label in zip(found, labeller.label(found)) if label)


def extract_text(pages: DataFrame, labeller: PageLabeller | None = None) -> DataFrame:
    """``pages`` (with a column html) without html, with text and n_chars instead.

    A null, empty or textless page gives an empty text. Pages may be malformed
    or end anywhere. Without a ``labeller`` one is trained on the made-up pages.
    """
    labeller = labeller or train_labeller(labelled_pages())

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, labeller) for page in column], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text", "n_chars")]
    return (pages.select(*kept, extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
