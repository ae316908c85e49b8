"""Corpus operators against brute force, round trips and held-out labels, odd rows included.

All texts, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from daybook.llm import (chat_format, exact_dedup, html_extract, mixing, packing, quality_classifier,
                         quality_rules, queries, repeated_spans, simhash, token_counts)
from daybook.llm.page_examples import labelled_pages
from daybook.llm.patricia import PatriciaTrie
from daybook.llm.queries import rank_file
from daybook.llm.tokens import encoder, vocabulary

SCHEMA = "doc_id long, text string, source string, length long, digest string, size long, place long"


def _texts(n: int = 60, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(n)]
    near = [t.replace(" ", "  ", 3) for t in base[:8]] + [t + " tail" for t in base[8:20]]
    passage = " ".join(rng.choice(words) for _ in range(60))
    shared = [f"{t[:150]} {passage} {t[150:]}" for t in base[20:30]]
    return [*base, *near, *shared, *base[:5], None, "", "", " \n ", "a" * 700, "ab" * 500]


def _docs(spark, texts):
    rows = [(i if i % 17 else None, t, ["x", "y", None, "é"][i % 4], 1, "d", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark, _texts()).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_match_normalised_texts(docs, empty):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    size = Counter(t for _, t in rows)
    low = {t: min((i for i, u in rows if u == t and i is not None), default=None) for t in size}
    want = sorted((str(i), str(low[t]), size[t]) for i, t in rows)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(size)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(v) for v in low.values())
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_trie_gives_the_same_groups_when_it_spills():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    trie = PatriciaTrie(limit=25_000)  # some forty nodes
    for i, text in enumerate(texts):
        trie.insert(text, (i,), 1, [i])
    found = {tags[0]: (owner[0], n) for owner, n, tags in ((o, n, sorted(t)) for o, n, t in trie.groups())}
    first = {t: texts.index(t) for t in set(texts)}
    assert found == {i: (i, texts.count(t)) for t, i in first.items()}


def test_trie_counts_what_short_texts_take():
    rng = random.Random(2)
    texts = [rng.randbytes(20) for _ in range(20_000)]
    tracemalloc.start()
    trie = PatriciaTrie()
    for i, text in enumerate(texts):
        trie.insert(text, (False, i, i), 1, [i])
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert taken / 2 < trie.held < taken * 2


def test_fingerprints_and_components_match_all_pairs(docs, empty):
    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, slow(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
           for g in set(group)}
    found = simhash.fingerprint_groups(docs).collect()
    assert (sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found)
            == sorted((str(i), f"{p:016x}", str(low[g])) for (i, p), g in zip(rows, group)))
    assert simhash.drop_near_copies(docs).count() == len(low)
    assert simhash.fingerprint_groups(empty).count() == 0


def test_near_copies_of_one_template_spread_over_tasks(spark):
    rng = random.Random(6)
    flips = [sum(1 << b for b in rng.sample(range(50), 5)) for _ in range(6000)]
    prints = sorted({0x1234_5678_9ABC_DEF0 ^ f for f in flips})
    table = spark.createDataFrame([(p,) for p in prints], "print long").repartition(4)
    tries = Counter()
    for prefix, left, n in simhash.reached_prefixes(table, 2).groupBy("prefix", "left").count().collect():
        tries[prefix] += n * sum(math.comb(65 - prefix.bit_length(), k) for k in range(left + 1))
    # All share their first ten bits, and would have twice as many values to try there.
    assert max(tries.values()) <= 4_000_000 < len(prints) * sum(math.comb(54, k) for k in range(3)) / 2
    linked = {(r.a, r.b) for r in simhash.near_links(table).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in linked)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in linked:
        group[max(root(a), root(b))] = min(root(a), root(b))
    every = np.array(prints, np.uint64)
    roots = np.array([root(p) for p in prints], np.uint64)
    for p, r in zip(every, roots):
        assert (roots[np.bitwise_count(every ^ p) <= 4] == r).all()


@pytest.mark.parametrize("hot", [10_000, 1])
def test_every_repeated_window_is_removed(docs, empty, monkeypatch, hot):
    monkeypatch.setattr(repeated_spans, "HOT", hot)
    length = 100
    raw = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + length] for _, t in raw for i in range(len(t) - length + 1))
    want = []
    for doc_id, text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((str(doc_id), len(text), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    found = repeated_spans.remove_repeats(docs, length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_segments_of_a_hot_anchor_meet_only_where_a_side_agrees():
    phrase, (a, b, c) = b"p" * 32, (bytes([x]) * 100 for x in b"abc")
    one, same_before, other = (set(repeated_spans._groups(5, True, x + phrase + y, 100, 200))
                               for x, y in ((a, b), (a, c), (c, a)))
    assert len(one) == 2 and len(one & same_before) == 1 and not one & other


def test_packing_returns_every_token_once_without_padding(docs, empty):
    with_json = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter(tuple(with_json.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), rank_file(), 256)
    texts, sequences = {}, {}
    for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] = r.offset + r.length
        texts.setdefault(r.doc_id, []).append((r.start, tuple(np.frombuffer(r.ids, "<u4"))))
    assert all(n.bit_count() == 1 and n <= 256 for n in sequences.values())
    whole = [tuple(int(i) for _, part in sorted(parts) for i in part) for parts in texts.values()]
    assert set(whole) <= set(want) and len(whole) == docs.where("doc_id is not null").select("doc_id").distinct().count()
    assert packing.pack_documents(empty, rank_file()).count() == 0


def test_mix_meets_its_targets(spark, empty):
    rows = [(i, "w " * (1 + i % 50), "abcd"[min(i % 10, 3)]) for i in range(4000)]
    shares = mixing.document_shares(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken, target, size = Counter(), {}, {}
    for r in shares.collect():
        source = rows[r.doc_id][2]
        taken[source] += r.copies * r.size
        target[source], size[source] = r.target, r.source_size
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    assert mixing.document_shares(empty).count() == mixing.mix_documents(empty).count() == 0


def test_mix_draws_one_offset_per_source(spark):
    sizes = spark.range(64).selectExpr("id AS _row", "'a' AS source", "id * id + 1 AS size")
    taken = Counter()
    for seed in range(5):
        copies = mixing.sampled_copies(sizes, seed, share=0.25).orderBy("_row").collect()
        offset = spark.range(1).select(F.pmod(F.xxhash64(F.lit("a"), F.lit(seed)), F.lit(1 << 20))).first()[0] / (1 << 20)
        assert [r.copies for r in copies] == [int((i + 1) / 4 + offset) - int(i / 4 + offset) for i in range(64)]
        taken[next(r._row for r in copies if r.copies)] += 1
    assert len(taken) > 1


def test_words_are_split_at_ascii_white_space_only():
    texts = [None, "", " \n", "a", " a\tb\x0b", "é x  y\x1cz", "1\u00a02\r\n3"]
    assert [mixing.words_in(t) for t in texts] == [0, 0, 0, 1, 2, 3, 2]


def test_mixed_rows_keep_their_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_text_counts_match_definitions():
    for text in filter(None, _texts()):
        text = text.replace("e", "\n", 5) + "\nb b b b b b\nb b b b b b #$"
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.text_counts(text) == (
            len(words), sum(map(len, words)), 2, len(lines) - len(set(lines)), len(again))


def test_rules_reject_text_unlike_the_trusted(spark, docs, empty):
    rng = random.Random(2)
    good = [(i, " ".join(rng.choice(["the", "house", "river", "stone", "green"]) + rng.choice("stm")
                         for _ in range(200))) for i in range(60)]
    bad = [(100 + i, " ".join("%#" + str(rng.random()) for _ in range(200))) for i in range(20)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.rate_texts(table, table.where("doc_id < 30")).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_rules.rate_texts(docs, empty).where("kept = base_failed").count() == 0


def test_every_text_labelled_good_is_trusted(spark, scratch):
    made_up = spark.range(20_500).selectExpr("id AS doc_id", "sha2(string(id), 256) AS text", "1 AS quality")
    made_up.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    made_up.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    rated = queries.quality_rules(spark, scratch)
    assert rated.count() == 20_500 and rated.where("likeness != 0").count() == 0


def test_classifier_separates_unseen_texts():
    rng = random.Random(4)

    def good():
        return " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) + rng.choice(["", "s"]) for _ in range(150))

    def bad():
        return " ".join(rng.choice(["WIN", "$$$", "now!!", "click"]) + rng.choice(["", "#"]) for _ in range(150))

    model = quality_classifier.fit_quality([good() for _ in range(40)], [bad() for _ in range(40)])
    scores = model.score([good(), good(), bad(), bad(), "", None])
    assert scores[:2].min() > 0.7 > scores[2:4].max() and scores[4] == scores[5]
    assert quality_classifier.fit_quality([], []).score(["x"])[0] == pytest.approx(0.5)


def test_classifier_learns_from_every_text():
    texts = [f"{i:04d}" * 300 for i in range(800)]
    model = quality_classifier.fit_quality(texts[:400], texts[400:])
    assert all(t[:4].encode() in held for held, part in ((model.good, texts[:400]), (model.bad, texts[400:]))
               for t in part)


def test_classifier_learns_from_late_passages(spark):
    rng = random.Random(5)
    words = [["click", "now!!", "WIN", "$$$"], ["river", "stone", "house", "green"]]
    made_up = [(i, "same " * 4200 + " ".join(rng.choices(words[i % 2], k=5000)), i % 2) for i in range(80)]
    table = spark.createDataFrame(made_up, "doc_id long, text string, quality int").repartition(4)
    held_out = F.col("doc_id") >= 60
    model = quality_classifier.train_quality(table.drop("quality"), table.drop("text"), held_out)
    scored = quality_classifier.score_quality(table.where(held_out), model)
    assert scored.where("quality = int(score >= 0.7)").count() == 20


def test_labeller_finds_articles_of_unseen_pages():
    labeller = html_extract.train_labeller(labelled_pages(300))
    right = sum(html_extract.main_text(page, labeller).split("\n\n") == [
        b.text for b in html_extract.page_blocks(page) if b.text in texts] for page, texts in labelled_pages(100, 77))
    assert right >= 90
    page = ('<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<script>"</p>"</script>'
            '<p>Four</article><div class="comments"><p>Nice text, thanks.</p></div><footer>&copy; X</footer>')
    assert html_extract.main_text(page, labeller) == "A & B\n\nOne two three\n\nFour"
    assert html_extract.main_text(None, labeller) == html_extract.main_text("<p", labeller) == ""


def _least_cost(roles) -> int:
    """Over all legal transcripts and all ways to lay the messages on their turns, in order."""
    best = math.inf
    for pairs in range(1, len(roles) + 2):
        for turns in (["user", "assistant"] * pairs, ["system", *["user", "assistant"] * pairs]):
            for places in itertools.combinations_with_replacement(range(len(turns)), len(roles)):
                used = len(set(places))
                relabels = sum(turns[p] != r for p, r in zip(places, roles))
                best = min(best, chat_format.RELABEL * relabels + chat_format.MERGE * (len(roles) - used)
                           + chat_format.INSERT * (len(turns) - used))
    return best


def test_repairs_cost_no_more_than_any_other():
    assert sum(e[1] for e in chat_format.repair(["user"])) == chat_format.INSERT  # the answer that is missing
    for n in range(1, 5):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            assert sum(e[1] for e in chat_format.repair(list(roles))) == _least_cost(roles), roles


@pytest.mark.parametrize("block_bits", [3, 16])
def test_chats_become_legal_at_least_cost(spark, block_bits):
    rng = random.Random(6)
    roles = ["system", "user", "assistant", None, "bot"]
    rows = [(c, t, rng.choice(roles), f"t{t}") for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(99, t, rng.choice(roles), "x") for t in range(400)] + [(None, None, "user", None)] * 3
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    chats: dict = {}
    for r in sorted(chat_format.format_chats(table, block_bits).collect(), key=lambda r: r.position):
        chats.setdefault(r.conv_id, []).append(r)
    assert sum(map(len, chats.values())) == len(rows)
    for conv_id, found in chats.items():
        turns = re.findall(r"<\|(\w+)\|>\n", "".join(r.piece for r in found).replace("<|end|>\n", ""))
        turns = turns[1:] if turns[0] == "system" else turns
        assert turns and turns == ["user", "assistant"] * (len(turns) // 2)
        given = [r[2] for r in sorted((r for r in rows if r[0] == conv_id), key=lambda r: r[1] or 0)]
        assert sum(r.cost for r in found) == sum(e[1] for e in chat_format.repair(given))
    assert chat_format.format_chats(table.limit(0)).isEmpty()


def test_edited_counts_equal_full_counts(spark):
    count = token_counts._counter(vocabulary(rank_file()))
    rng = random.Random(8)
    signs = ["a", "b", " ", " ", "'s", "\n", "1", ".", " th", "字", "。", "\t", "\u0301", "\x1c", "|", "<|endoftext|>", "'"]
    for _ in range(6000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 40)))
        sizes = token_counts.leaves(text, rng.randint(1, 8))
        cuts = np.cumsum([0, *sizes])
        tree = token_counts.CountTree.over([count(text[a:b]) for a, b in zip(cuts, cuts[1:])])
        assert tree.total == count(text)
        edits = token_counts.usable_edits([(a := rng.randint(0, len(text)), a + rng.randint(0, 6), rng.choice(
            ["", " ", "x", " y", "z ", "字", "|", "'", "\t"])) for _ in range(rng.randint(0, 4))], len(text))
        token_counts.recount(text, sizes, tree, edits, count)
        assert tree.total == count(token_counts.edited(text, edits))
    rows = spark.createDataFrame([(1, "one two three", [(0, 3, "1")]), (None, None, None), (None, None, None)],
                                 "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    found = token_counts.recount_edited(token_counts.count_trees(rows, rank_file()), rank_file()).collect()
    assert [(r.n_edits, r.tokens_before, r.tokens_after) for r in found] == [(1, 3, 3), (0, 0, 0), (0, 0, 0)]
    assert token_counts.recount_edited(token_counts.count_trees(rows.limit(0), rank_file()), rank_file()).isEmpty()
    assert encoder(vocabulary(rank_file())).n_vocab == 50257  # the ranks and the end-of-text mark


@pytest.mark.parametrize("sentence", ["天地玄黄，宇宙洪荒。", "one\ttwo\tthree\t", "a,b;c,"])
def test_an_edit_encodes_little_of_a_text_without_blanks(sentence):
    count = token_counts._counter(vocabulary(rank_file()))
    text = sentence * (100_000 // len(sentence))
    sizes = token_counts.leaves(text)
    cuts = np.cumsum([0, *sizes])
    tree = token_counts.CountTree.over([count(text[a:b]) for a, b in zip(cuts, cuts[1:])])
    edits = [(50_000, 50_003, "new")]
    assert token_counts.recount(text, sizes, tree, edits, count) < 3 * token_counts.LEAF
    assert tree.total == count(token_counts.edited(text, edits))
