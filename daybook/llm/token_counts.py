"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves where a run of letters or digits ends or white space
follows a sign: no pre-token spans such a place, so the leaves' counts add up,
in scripts without blanks too. Only a single run longer than a leaf stays whole.
The counts form a segment tree. An edit touches a few leaves; if it spoils the
cut beside them, the neighbour joins in. Only that region is encoded again, and
the sums above it are updated.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tokens import cuts_safely, encoder, safe_cut, vocabulary

LEAF = 500
Edit = tuple[int, int, str]  # from, to (code points of the original text), replacement


def leaves(text: str, size: int = LEAF) -> list[int]:
    """Lengths of leaves of about ``size`` characters that can be encoded alone."""
    out, at = [], 0
    while at < len(text):
        cut = safe_cut(text, at + size)
        out.append(cut - at)
        at = cut
    return out


class CountTree:
    """Sums of leaf counts; node i has the children 2i and 2i + 1, the root is 1."""

    def __init__(self, sums: list[int]):
        self.sums = sums

    @classmethod
    def over(cls, counts: list[int]) -> CountTree:
        width = 1 << max(len(counts) - 1, 0).bit_length()
        sums = [0] * width + counts + [0] * (width - len(counts))
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def put(self, leaf: int, count: int) -> None:
        """Set one leaf's count and update the sums above it."""
        node = len(self.sums) // 2 + leaf
        change = count - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2


def usable_edits(edits: list[Edit], length: int) -> list[Edit]:
    """Edits in order, within the text; of overlapping ones the first stays."""
    out: list[Edit] = []
    for start, stop, text in sorted((min(max(a, 0), length), min(max(b, a, 0), length), t or "")
                                    for a, b, t in edits if a is not None and b is not None):
        if not out or start >= out[-1][1] and (start, stop) != out[-1][:2]:
            out.append((start, stop, text))
    return out


def edited(text: str, edits: list[Edit], offset: int = 0) -> str:
    """``text`` after edits whose positions count from ``offset`` before it."""
    out, at = [], 0
    for start, stop, new in edits:
        out += [text[at:start - offset], new]
        at = stop - offset
    return "".join([*out, text[at:]])


def _regions(text: str, ends: list[int], edits: list[Edit]) -> list[tuple[int, int, str]]:
    """(first leaf, last leaf, new text) of the stretches to encode again.

    A stretch grows while its new text spoils the cut beside it, and takes in
    stretches that it comes to touch.
    """
    top = len(ends) - 1
    waiting = [(min(bisect_right(ends, a), top), min(bisect_right(ends, max(a, b - 1)), top), [(a, b, t)])
               for a, b, t in reversed(edits)]
    done: list[tuple[int, int, list[Edit], str]] = []
    while waiting:
        first, last, own = waiting.pop()
        while done and done[-1][1] >= first - 1:
            first, own = min(first, done[-1][0]), done[-1][2] + own
            last = max(last, done.pop()[1])
        begin = ends[first - 1] if first else 0
        new = edited(text[begin:ends[last]], own, begin)
        before, after = text[begin - 1:begin] if first else "", text[ends[last]:ends[last] + 1]
        left = first > 0 and new != "" and not cuts_safely(before, new[0])
        right = last < top and not cuts_safely(new[-1:] or before or " ", after)
        if left or right:
            waiting.append((first - left, last + right, own))
        else:
            done.append((first, last, own, new))
    return [(first, last, new) for first, last, _, new in done]


def recount(text: str, sizes: list[int], tree: CountTree, edits: list[Edit],
            count: Callable[[str], int]) -> int:
    """Update ``tree`` for usable edits; returns how many characters were encoded again."""
    ends, encoded = list(accumulate(sizes)) or [0], 0
    for first, last, new in _regions(text, ends, edits):
        tree.put(first, count(new))
        for leaf in range(first + 1, last + 1):
            tree.put(leaf, 0)
        encoded += len(new)
    return encoded


def _counter(ranks: bytes) -> Callable[[str], int]:
    encode = encoder(ranks).encode_to_numpy
    return lambda text: len(encode(text, allowed_special="all"))


def count_trees(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with leaf_sizes and count_sums, the state that edits are counted from.

    The second number of ``count_sums`` is the text's token count. Null texts are empty.
    """
    ranks = vocabulary(ranks_file)

    @F.pandas_udf("leaf_sizes array<int>, count_sums array<int>")
    def trees(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(ranks)
        for batch in texts:
            rows = []
            for text in batch:
                text = text or ""
                sizes = leaves(text)
                cuts = [0, *accumulate(sizes)]
                rows.append((sizes, CountTree.over([count(text[a:b]) for a, b in zip(cuts, cuts[1:])]).sums))
            yield pd.DataFrame(rows, columns=["leaf_sizes", "count_sums"])

    return docs.withColumn("_tree", trees("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_tree.leaf_sizes", "_tree.count_sums")


def recount_edited(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per row: doc_id, n_edits, tokens_before, tokens_after and chars_encoded.

    ``docs`` comes from :func:`count_trees` with a column ``edits``, an array of
    (start, stop, text) in code points of the original text. Positions
    outside the text are moved to its ends; of overlapping edits the first
    counts; a null array has none. Repeated rows are counted each, and an empty
    table gives no rows.
    """
    ranks = vocabulary(ranks_file)

    @F.pandas_udf("n_edits long, tokens_before long, tokens_after long, chars_encoded long")
    def changed(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        count = _counter(ranks)
        for texts, sizes, sums, starts, stops, news in columns:
            rows = []
            for text, size, total, *edits in zip(texts, sizes, sums, starts, stops, news):
                text, tree = text or "", CountTree([int(x) for x in total])
                before = tree.total
                listed = [] if edits[0] is None else [
                    (None if pd.isna(a) else int(a), None if pd.isna(b) else int(b), t) for a, b, t in zip(*edits)]
                usable = usable_edits(listed, len(text))
                again = recount(text, [int(x) for x in size], tree, usable, count)
                rows.append((len(usable), before, tree.total, again))
            yield pd.DataFrame(rows, columns=["n_edits", "tokens_before", "tokens_after", "chars_encoded"])

    return docs.select("doc_id", changed("text", "leaf_sizes", "count_sums", "edits.start", "edits.stop",
                                         "edits.text").alias("r")).select("doc_id", "r.*")
