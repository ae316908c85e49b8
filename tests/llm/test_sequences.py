"""Target sizes of mixed sources, and packing of rows that share an identifier."""

from __future__ import annotations

import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tokenizers

from daybook.llm import mixing, packing
from daybook.llm.queries import rank_file


def _targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Fill all sources by weight and fix those above twice their size, one at a time."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, out = Fraction(3, 2) * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        above = [s for s in free if left * weight[s] / total > 2 * sizes[s]]
        if not above:
            return out | {s: left * weight[s] / total for s in free}
        worst = max(above, key=lambda s: Fraction(weight[s], max(sizes[s], 1)))
        out[worst] = Fraction(2 * sizes[worst])
        left -= out[worst]
        free.remove(worst)
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 900, "b": 80, "c": 700, "d": 5, "É": 60, None: 300},
    {"B": 10, "a": 4000, "Z": 1000, "é": 1}, {None: 7}, {"": 50, "x": 3}])
def test_targets_follow_the_weights(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    assert {r.source: r.source_size for r in found} == sizes
    assert {r.source: r.target for r in found} == pytest.approx({s: float(t) for s, t in _targets(sizes).items()})


def test_rows_that_share_an_identifier_are_all_packed(spark):
    texts = [(None, "one two three"), (None, None), (None, "four " * 300), (1, "five"), (1, "five"), (1, "six\n" * 200),
             (2, ""), (3, "seven " * 40_000)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts], "doc_id long, text string, ids string, start int")
    encode = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    want = Counter((i, at, token) for i, t in texts
                   for at, token in enumerate([*encode(t or "", add_special_tokens=False).ids, 1]))
    pieces = packing.pack_documents(docs.repartition(3), rank_file()).collect()
    assert Counter((r.doc_id, r.start + k, int(token)) for r in pieces
                   for k, token in enumerate(np.frombuffer(r.ids, "<u4"))) == want
    filled = Counter()
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
