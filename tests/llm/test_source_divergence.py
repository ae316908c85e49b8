"""Source differences against plain arithmetic over all terms. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from daybook.llm.source_divergence import source_divergence
from daybook.llm.transducer import TERM_BYTES, build_transducer

SCHEMA = "doc_id long, text string, lang string, source string, term string, place long, n long"


def _expected(rows, least, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
                                    "".join(c.lower() if c.isascii() else c for c in text or ""))
    docs, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        docs[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= least), key=str.encode)
        share = {}
        groups = [s for at, s in counts if at == lang]
        for name, own in [*[(s, counts[lang, s]) for s in groups], (None, sum((counts[lang, s] for s in groups), Counter()))]:
            n = sum(own[t] for t in kept)
            share[name] = {t: 1 + 10**9 * (own[t] + 2) // (n + 2 * len(kept)) for t in kept}
        apart = lambda a, b, t: (share[a][t] - share[b][t]) ** 2 // (share[a][t] + share[b][t])
        for s in groups:
            pairs = [(-sum(apart(s, o, t) for t in kept), o.encode()) for o in groups if o != s]
            over = [(-apart(s, None, t), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return sorted(out)


def _rows():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdéß中") for _ in range(rng.randint(1, 4))) for _ in range(150)] + ["X2y", "don't", "A_B"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "é", None])) for _ in range(260)]
    return [*rows, *rows[:9], (None, "en", "blank"), ("only once", "fr", "s1"), ("", "fr", "s2"), ("word " * 5000, "en", "s1")]


def test_matches_plain_arithmetic(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, *r, "t", 1, 2) for i, r in enumerate(rows)], SCHEMA).repartition(4)
    want = _expected(rows, 10, 10)
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == want
    assert {r[2] for r in want} == {"pair", "term"}
    # Several small transducers give what one gives.
    assert sorted(tuple(r) for r in source_divergence(docs, most_bytes=150).collect()) == want
    assert source_divergence(docs.where("false")).count() == 0


def test_transducer_gives_each_term_its_place():
    rng = random.Random(4)
    terms = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 7))) for _ in range(800)})
    machine = build_transducer(terms)
    text = b" ".join([*terms, b"zz", b"abcabcabcabc"]) + b" \x00Abc. "
    starts, places = machine.places(np.frombuffer(text.translate(TERM_BYTES), np.uint8))
    words = [text[s:].translate(TERM_BYTES).split(b" ")[0] for s in starts]
    assert sorted(zip(places, words))[:5] == list(enumerate(terms))[:5]
    assert {w: p for w, p in zip(words, places)} == {t: i for i, t in enumerate(terms)}
    assert len(machine.final) < sum(map(len, terms)) / 4
    assert build_transducer([]).places(np.frombuffer(b"a ", np.uint8))[0].size == 0
