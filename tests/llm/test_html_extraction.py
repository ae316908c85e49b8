"""Blocks of web pages, their labelling and the extracted text. All pages are made up for the test."""

from __future__ import annotations

from itertools import product

from daybook.llm.html_extract import PageLabeller, extract_text, page_blocks, train_labeller
from daybook.llm.page_examples import labelled_pages


def _texts(page):
    return [b.text for b in page_blocks(page)]


def test_what_stands_inside_a_sentence_does_not_split_it():
    assert _texts('<p>One <svg class="icon"/> two</p><p>three</p>') == ["One two", "three"]
    assert _texts('<p>One <svg><path d="M0"/><text>no</text></svg>two</p>') == ["One two"]
    assert _texts("<p>One<script>if (a < b) {}</script> two <input> three</p>") == ["One two three"]
    assert _texts("<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> then</p>") == ["If x=2 then"]
    assert _texts("<div>One<hr>two<p>three</div>") == ["One", "two", "three"]


def test_labels_are_the_best_of_all_labellings():
    labeller = train_labeller(labelled_pages(40))
    for page, _ in labelled_pages(25, seed=9):
        blocks = page_blocks(page)[:9]

        def worth(labels):
            moves = sum(labeller.moves[a][b] for a, b in zip(labels, labels[1:]))
            return moves + sum(labeller._score(b) for b, label in zip(blocks, labels) if label)

        best = max(map(worth, product((0, 1), repeat=len(blocks))))
        assert abs(worth(labeller.label(blocks)) - best) < 1e-9
    assert PageLabeller().label([]) == []


def test_pages_become_their_articles(spark):
    article = "".join(f"<p>The {w} sentence of the article has quite a few words in it &amp; ends here.</p>"
                      for w in ("first", "second", "third"))
    page = (f'<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav>'
            f'<article><svg class="icon"/>{article}</article><footer class="footer">© someone</footer></body></html>')
    rows = [(1, page, "u"), (1, page, "u"), (2, None, "u"), (3, "", None), (None, "<p", "u"), (4, page * 200, "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    found = extract_text(pages).collect()
    want = "\n\n".join(f"The {w} sentence of the article has quite a few words in it & ends here."
                       for w in ("first", "second", "third"))
    assert [r.text for r in found if r.page_id == 1] == [want, want]
    assert all((r.text, r.n_chars) == ("", 0) for r in found if r.page_id in (2, 3))
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert extract_text(pages.where("false")).count() == 0
