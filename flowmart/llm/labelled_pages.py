"""Made-up web pages with labelled text, on which the main-text model is trained.

``data-label="main"`` marks elements that hold the article, ``"other"`` all else.
The pages vary in structure, naming, order and length, so that the model learns
which surroundings and kinds of text go together.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ten ra su vel do nar pi eth os gri an el um te sha ver in".split()
#: What the parts of a page are called in class and id attributes.
NAMES = {
    "nav": ["nav", "menu", "navbar", "main-menu", "breadcrumb", "breadcrumbs", "navigation", "tabs", "pagination", "pager"],
    "header": ["header", "masthead", "top-bar", "site-header", "branding", "page-header", "topbar"],
    "footer": ["footer", "site-footer", "copyright", "bottom", "colophon", "legal", "page-footer"],
    "aside": ["sidebar", "side", "widget", "related", "recommended", "popular-posts", "trending", "tags", "more-stories", "author-bio"],
    "notice": ["cookie-notice", "notice", "consent", "banner", "alert", "gdpr", "popup", "modal", "message", "paywall"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot", "sponsor"],
    "form": ["newsletter", "subscribe", "search", "login", "signup", "contact-form"],
    "comments": ["comments", "comment-list", "comment", "discussion", "responses", "reader-comments", "replies", "disqus"],
    "share": ["share", "social", "share-buttons", "toolbar", "byline-links"],
    "main": ["content", "article", "post", "entry", "entry-content", "article-body", "story", "main-content", "post-body", "text"],
}
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section", "main": "article"}


def words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))


def paragraph(rng: random.Random, low: int = 1, high: int = 6) -> str:
    marked = lambda s: s.replace(" ", f" <{(t := rng.choice(['b', 'em', 'a']))}>", 1).replace(" ", f"</{t}> ", 1) if rng.random() < 0.15 and s.count(" ") > 3 else s
    return " ".join(marked(words(rng, 2, 25)).capitalize() + rng.choice([".", ".", ".", "?", ","]) for _ in range(rng.randint(low, high)))


def links(rng: random.Random, low: int, high: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{words(rng, 1, 4)}</a></li>' for i in range(rng.randint(low, high))) + "</ul>"


def part(rng: random.Random, kind: str) -> str:
    """One part of a page other than the article."""
    body = {
        "nav": lambda: links(rng, 2, 8),
        "header": lambda: f"<p>{words(rng, 1, 5)}</p>" + (links(rng, 2, 5) if rng.random() < 0.5 else ""),
        "footer": lambda: f"&copy; {words(rng, 1, 3)} &middot; {paragraph(rng, 1, 2)}" + (links(rng, 1, 4) if rng.random() < 0.4 else ""),
        "aside": lambda: f"<h3>{words(rng, 1, 3)}</h3>" + rng.choice([links(rng, 2, 6), f"<p>{paragraph(rng, 1, 3)}</p>"]),
        "notice": lambda: f"<p>{paragraph(rng, 1, 3)}</p><button>{words(rng, 1, 2)}</button>",
        "ad": lambda: paragraph(rng, 1, 2),
        "form": lambda: f"<label>{words(rng, 1, 3)}</label><input><p>{paragraph(rng, 1, 1)}</p><button>{words(rng, 1, 2)}</button>",
        "comments": lambda: f"<h3>{words(rng, 1, 2)}</h3>" + "".join(rng.choice(["<div class='comment'><b>{}</b><p>{}</p></div>", "<article><h4>{}</h4><p>{}</p></article>", "<li>{}<p>{}</p></li>"]).format(words(rng, 1, 2), paragraph(rng, 1, 5)) for _ in range(rng.randint(1, 5))),
        "share": lambda: links(rng, 2, 4),
    }[kind]()
    plain = kind not in TAGS or rng.random() < 0.5
    tag = "div" if plain else TAGS[kind]
    named = f' {rng.choice(["class", "class", "id"])}="{rng.choice(NAMES[kind])}"' if plain or kind == "comments" or rng.random() < 0.3 else ""
    return f'<{tag}{named} data-label="other">{body}</{tag}>'


def article(rng: random.Random) -> str:
    body = [f"<h1>{words(rng, 2, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 4, 8, 15])):
        body.append(rng.choices([
            lambda: f"<p>{paragraph(rng)}</p>", lambda: f"<h2>{words(rng, 1, 6)}</h2>",
            lambda: "<ul>" + "".join(f"<li>{words(rng, 2, 14)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>",
            lambda: f"<blockquote>{paragraph(rng, 1, 2)}</blockquote>", lambda: f"<p>{words(rng, 1, 2)}.</p>", lambda: f"{paragraph(rng)}<br>",
            lambda: part(rng, rng.choice(["ad", "share", "aside", "form"])), lambda: f"<table><tr><td>{words(rng, 1, 3)}</td><td>{words(rng, 1, 3)}</td></tr></table>",
        ], [12, 2, 1, 1, 2, 2, 3, 0.5])[0]())
    tag = rng.choice(["article", "article", "main", "div", "section"])
    named = f' class="{rng.choice(NAMES["main"])}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    return f'<{tag}{named} data-label="main">{"".join(body)}</{tag}>'


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        before = [part(rng, k) for k in ("notice", "header", "nav", "ad", "form", "aside") if rng.random() < 0.45]
        after = [part(rng, k) for k in ("share", "ad", "comments", "aside", "form", "footer", "notice") if rng.random() < 0.45]
        rng.shuffle(before)
        body = "".join([*before, article(rng), *after])
        pages.append(f"<html><head><title>{words(rng, 2, 6)}</title></head><body>{f'<div class=wrapper>{body}</div>' if rng.random() < 0.3 else body}</body></html>")
    return pages
