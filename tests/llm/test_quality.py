"""Quality rules and the quality classifier on odd tables and against plain arithmetic.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from daybook.llm import quality_rules, queries

GOOD, JUNK = ["river", "stone", "house", "green", "light"], ["WIN", "$$$", "now!!", "click", "%%"]


def _bins(text: str | None) -> Counter:
    raw = (text or "").encode()
    raw = raw + b"\0" * (4 - len(raw)) if 0 < len(raw) < 4 else raw
    return Counter(int.from_bytes(raw[i:i + 4], "little") * 2654435761 % 2**32 // 2**17 for i in range(len(raw) - 3))


def _texts(rng) -> list[str | None]:
    mixed = [" ".join(f"{rng.choice(JUNK if rng.random() < i / 60 else GOOD)}{rng.randrange(1000)}" for _ in range(80))
             for i in range(60)]
    return [*mixed, None, "", "é", "abc", " \n", "one two " * 60, mixed[7]]


def test_verdicts_follow_the_likelihood_ratio(spark):
    rows = [(i if i % 13 else None, t) for i, t in enumerate(_texts(random.Random(1)))]
    rows += [rows[20], rows[20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    corpus = sum((_bins(t) for _, t in rows), Counter())
    trusted = sum((_bins(t) for i, t in rows if i is not None and i < 15), Counter())

    def share(counts, b):
        return (counts[b] + 1e-6 * counts.total()) / (counts.total() * (1 + 1e-6 * 2**15))

    want = []
    for doc_id, text in rows:
        bins, words = _bins(text), (text or "").split()
        mean = sum(n * math.log(share(trusted, b) / share(corpus, b)) for b, n in bins.items()) / max(bins.total(), 1)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 2 * len(again) > len(words)
        want.append((str(doc_id), len(words), round(mean, 6), failed, not failed and mean >= -0.3))
    found = quality_rules.rate_texts(docs, docs.where("doc_id < 15")).collect()
    assert sorted((str(r.doc_id), r.n_words, round(r.likeness, 6), r.base_failed, r.kept) for r in found) == sorted(want)
    assert 10 < sum(kept for *_, kept in want) < 50
    assert quality_rules.rate_texts(docs.limit(0), docs.limit(0)).isEmpty()


@pytest.mark.parametrize("n_labels", [80, 0])
def test_every_row_gets_a_score(spark, scratch, n_labels):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(GOOD if i % 2 else JUNK, k=120)), "x") for i in range(80)]
    rows += [(None, "river stone", "x"), (None, None, None), (200, "", "x"), (201, "river " * 100_000, "x"), rows[5], rows[5]]
    labels = [(i, i % 2) for i in range(n_labels)]
    labels += [(None, 1), (3, None), (999, 0), *labels[:4]]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = queries.quality_scores(spark, scratch).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out is not None for r in found)
    assert len({r.score for r in found if r.doc_id == 5}) == 1
    if n_labels:
        assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id is not None and r.doc_id < 80)


def test_no_documents_give_no_scores(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.quality_scores(spark, scratch).isEmpty()
    assert queries.quality_rules(spark, scratch).isEmpty()
