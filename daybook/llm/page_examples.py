"""Made-up labelled pages on which the text extractor learns common layouts.

Each page puts an article and the usual surroundings (menus, notices, adverts,
forms, reader comments and so on) into elements whose tags and names are drawn
from those that sites use. The words mean nothing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_ARTICLE = """article|main|article.post|div.content|div.post-content|div.entry-content|div.article-body|
div.story|section.body|div#main-content|div.text|div|section|main.page|div.article|div#article""".split("|")
# Surroundings by kind: the elements they come in.
_AROUND = {
    "links": """nav|ul.menu|div.navbar|div#navigation|div.breadcrumbs|ul.nav|div.pagination|div.tags|
div.related-posts|aside.related|div.share|div.social|div.toolbar|nav.toc|div.recommended""".split("|"),
    "words": """header|div#header|div.masthead|div.banner|footer|div.footer|div#footer|div.copyright|aside|
div.sidebar|div#sidebar|div.widget|aside.widget|div.author-bio|div.disclaimer""".split("|"),
    "sales": """div.ad|div.ads|div.advert|div.advertisement|div.sponsored|aside.promo|div.promotion|section.ad|
div#ad-top|div.sponsor""".split("|"),
    "notices": """div.cookie-notice|div.cookie-banner|div.consent|div.notice|div.alert|div.popup|div.modal|
section.notice|div.gdpr|div.warning|div.message|div.paywall""".split("|"),
    "forms": """form|form.search|form.newsletter|div.subscribe|div.newsletter|div.login|form.comment-form|
div.signup""".split("|"),
    "replies": """div.comments|section.comments|div#comments|ol.comment-list|div.comment|section#discussion|
div.replies|ul.comments|div.responses|div.reviews""".split("|"),
}


def _words(rng: random.Random, low: int, high: int) -> str:
    n = rng.randint(low, high)
    return " ".join("".join(rng.choice(["ta", "re", "on", "li", "es", "mo", "and", "ü", "ky"])
                            for _ in range(rng.randint(1, 4))) for _ in range(n))


def _sentence(rng: random.Random, low: int, high: int) -> str:
    return _words(rng, low, high).capitalize() + rng.choice([".", ".", ".", "!", "", "", " |", "***"])


def _element(spec: str, inner: str) -> str:
    spec = spec.strip()
    for mark, name in ((".", "class"), ("#", "id")):
        if mark in spec:
            tag, value = spec.split(mark)
            return f'<{tag} {name}="{value}">{inner}</{tag}>'
    return f"<{spec}>{inner}</{spec}>"


def _surrounding(rng: random.Random, kind: str) -> str:
    n = rng.randint(1, 5)
    if kind == "links":
        inner = "".join(f'<li><a href="/x">{_words(rng, 1, 4)}</a></li>' for _ in range(n + 1))
        inner = inner if rng.random() < 0.3 else f"<ul>{inner}</ul>"
    elif kind == "forms":
        inner = f"<label>{_words(rng, 1, 6)}</label><input><p>{_sentence(rng, 2, 15)}</p><button>Ok</button>"
    else:
        texts = [_sentence(rng, 1, 40) for _ in range(n if kind == "replies" else rng.randint(1, 2))]
        wrap = rng.choice(["p", "div", "p", "li"]) if kind == "replies" or rng.random() < 0.5 else ""
        inner = "".join(f"<{wrap}>{t}</{wrap}>" if wrap else t + " " for t in texts)
    return _element(rng.choice(_AROUND[kind]), inner)


def labelled_pages(n: int = 500, seed: int = 5) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages, each with the texts of its article's blocks."""
    rng = random.Random(seed)
    kinds = list(_AROUND)
    for _ in range(n):
        texts, body = set(), []
        for i in range(rng.randint(1, 9)):
            text = _sentence(rng, 1, 12) if rng.random() < 0.3 else _sentence(rng, 12, 90)
            tag = rng.choice(["h1", "h1", "h2"]) if i == 0 else rng.choice(
                ["p"] * 12 + ["h2", "h3", "blockquote", "li", "pre", "td", "figcaption"])
            texts.add(text)
            body.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}
                        .get(tag, f"<{tag}>{text}</{tag}>"))
            if rng.random() < 0.12:  # surroundings stand inside articles too
                body.append(_surrounding(rng, rng.choice(kinds)))
        article = _element(rng.choice(_ARTICLE), "".join(body))
        if rng.random() < 0.4:
            article = _element(rng.choice(["div.wrapper", "div#page", "main", "div.container", "div"]), article)
        before = "".join(_surrounding(rng, k) for k in rng.sample(["links", "words", "sales", "notices", "forms"],
                                                                  rng.randint(1, 4)))
        after = "".join(_surrounding(rng, k) for k in rng.sample(kinds, rng.randint(1, 5)))
        yield f"<html><body>{before}{article}{after}</body></html>", texts
