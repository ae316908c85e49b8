"""Benchmark passages against a search of every window in every text. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from daybook.llm.benchmark_overlap import benchmark_overlap

DOCS = "doc_id long, text string, window long, size long, item string, n_hit long"
ITEMS = "item_id long, text string, lang string"


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        need = _words(passage)
        for at in range(max(len(need) - 9, 1) if need else 0):
            window = need[at:at + 10]
            for start in range(len(words) - len(window) + 1):
                if words[start:start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def _sample():
    rng = random.Random(7)
    vocabulary = ["alpha", "Beta", "gamma", "dé", "42", "ÀB", "x", "y", "中文", "end"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))

    items = [(i, prose(rng.randint(11, 40))) for i in range(12)]
    items += [(20, "alpha beta gamma"), (21, "ZETA"), (22, prose(7)), (23, None), (24, "..."), (None, prose(15)),
              (3, prose(12)), (25, "x " * 30), (26, items[0][1])]
    texts = [prose(rng.randint(0, 200)) for _ in range(40)]
    texts += [f"{prose(9)} {passage.upper().replace(' ', '  ')} {prose(5)}" for _, passage in items if passage]
    texts += [None, "", " . ", "zeta", "x " * 45, prose(30_000) + items[1][1], texts[41], texts[41]]
    texts += [" ".join(_words(items[2][1])[:9]), " ".join(_words(items[2][1])[1:11])]
    return texts, items


def test_hits_match_a_search_of_every_window(spark):
    texts, items = _sample()
    rows = [(i if i % 13 else None, t, 1, 2, "i", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[45]], DOCS).repartition(5)
    benchmark = spark.createDataFrame([(i, t, "en") for i, t in [*items, items[0]]], ITEMS)
    found = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, benchmark).collect())
    want = sorted((str(r[0]), *_expected(r[1], items)) for r in [*rows, rows[45]])
    assert found == want
    assert sum(1 for r in want if r[2]) > 20


def test_tables_without_rows_or_words(spark):
    docs = spark.createDataFrame([(1, "some words here", 1, 2, "i", 3)], DOCS)
    no_docs = docs.where("false")
    blank = spark.createDataFrame([(1, "?!", "en"), (2, None, "en")], ITEMS)
    for benchmark in (blank, blank.where("false")):
        assert [tuple(r) for r in benchmark_overlap(docs, benchmark).collect()] == [(1, 3, 0, [])]
    assert benchmark_overlap(no_docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
