"""Made-up pages with known main text, from which the extractor learns what page parts look like."""

from __future__ import annotations

import random

PARTS = {
    "menu": (["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="navbar">', "<div>"], "links"),
    "header": (["<header>", '<div class="header">', '<div id="masthead">', "<div>"], "short"),
    "advert": (['<div class="ad">', '<div class="sponsored">', '<aside class="promo">', '<div id="banner">', '<section class="ads">'], "prose"),
    "notice": (['<div class="cookie-notice">', '<div id="consent">', '<div role="alert">', '<div class="popup">'], "prose"),
    "side": (["<aside>", '<div class="sidebar">', '<div class="related">', '<section class="widget">'], "links"),
    "form": (["<form>", '<form class="newsletter">', '<div class="subscribe">', '<form id="search">'], "short"),
    "comments": (['<div class="comments">', '<section id="comments">', '<div class="discussion">', '<ol class="replies">'], "remarks"),
    "share": (['<div class="share">', '<div class="social">', '<ul class="tags">'], "links"),
    "footer": (["<footer>", '<div class="footer">', '<div id="copyright">', "<footer>"], "short"),
}
CONTENT = ["<article>", "<article>", "<main>", '<div class="content">', '<div id="main">', '<div class="post">', '<div class="entry-content">',
           '<section class="story">', '<div itemprop="articleBody">', "<div>"]


def _words(dice: random.Random, low: int, high: int) -> str:
    words = ["".join(dice.choice("etaoinshrdlucm") for _ in range(dice.randint(1, 9))) for _ in range(dice.randint(low, high))]
    return " ".join(w + dice.choice(("", "", "", "", "", ",", ".")) for w in words).capitalize() + "."


def _closed(opening: str, inner: str, keep: int) -> str:
    tag = opening[1:-1].split()[0]
    return f'<{opening[1:-1]} keep={keep}>{inner}</{tag}>'


def _filler(dice: random.Random, kind: str) -> str:
    if kind == "links":
        return "<ul>" + "".join(f'<li><a href="/x">{_words(dice, 1, 4)}</a></li>' for _ in range(dice.randint(2, 9))) + "</ul>"
    if kind == "remarks":
        return "".join(f"<div><p>{_words(dice, 2, 60)}</p></div>" for _ in range(dice.randint(1, 8)))
    text = _words(dice, 2, 14) if kind == "short" else _words(dice, 3, 50)
    return dice.choice((text, f"<p>{text}</p>", f"<div>{text}</div>"))


def _part(dice: random.Random, name: str) -> str:
    openings, kind = PARTS[name]
    return _closed(dice.choice(openings), _filler(dice, kind), 0)


def _article(dice: random.Random) -> str:
    blocks = [f"<h{dice.choice('112')}>{_words(dice, 1, 14)}</h1>"] if dice.random() < 0.9 else []
    for _ in range(dice.choice((1, 2, 4, 8, 16, 30))):
        text = _words(dice, 1, dice.choice((3, 20, 80, 200)))
        form = dice.random()
        blocks.append(f"<p><b>{text}<br>" if form < 0.1 else f"<ul><li>{text}</li><li>{_words(dice, 1, 12)}</li></ul>" if form < 0.16
                      else f"<h2>{_words(dice, 1, 6)}</h2><p>{text}</p>" if form < 0.24 else f"<blockquote>{text}</blockquote>" if form < 0.28
                      else f'<p>{text} <a href="/y">{_words(dice, 1, 3)}</a></p>' if form < 0.36 else f"<div>{text}</div>" if form < 0.4
                      else f"<p>{text}</p>")
    for name in ("advert", "share", "form", "side", "comments"):
        if dice.random() < 0.12:
            blocks.insert(len(blocks) if name == "comments" else dice.randint(0, len(blocks)), _part(dice, name))
    return _closed(dice.choice(CONTENT), "".join(blocks), 1)


def _loose_article(dice: random.Random) -> str:
    """An article without a block around it: lines of text between which headings, lists and adverts may stand."""
    pieces = [f"<h1 keep=1>{_words(dice, 1, 14)}</h1>"] if dice.random() < 0.6 else []
    for at in range(dice.choice((1, 1, 2, 4))):
        if at:
            form = dice.random()
            pieces.append(f"<p keep=1>{_words(dice, 1, 80)}</p>" if form < 0.5 else f"<ul keep=1><li>{_words(dice, 1, 12)}</ul>" if form < 0.65
                          else f"<h2 keep=1>{_words(dice, 1, 6)}</h2>" if form < 0.8 else _part(dice, "advert"))
        tag = dice.choice(("", "", "span", "b", "font", "story-text"))
        lines = [_words(dice, 1, dice.choice((20, 80, 200))) for _ in range(dice.choice((1, 2, 5, 12)))]
        pieces.append(dice.choice(("<br>", "<br><br>")).join(f"<{tag} keep=1>{line}</{tag}>" if tag else line for line in lines))
    return "".join(pieces)


def _loose_filler(dice: random.Random) -> str:
    """A line of links or a short notice directly in the page, set off by rules."""
    links = " | ".join(f'<a keep=0 href="/x">{_words(dice, 1, 4)}</a>' for _ in range(dice.randint(2, 9)))
    return f"<hr>{dice.choice((links, f'<small keep=0>&copy; {_words(dice, 1, 8)}</small>'))}<hr>"


def page(dice: random.Random) -> str:
    """A page whose blocks carry the attribute ``keep``: 1 for the main text, 0 for the rest."""
    before = [_part(dice, n) for n in ("notice", "header", "menu", "advert", "side", "form") if dice.random() < 0.45]
    after = [_part(dice, n) for n in ("share", "advert", "comments", "side", "form", "notice", "footer") if dice.random() < 0.4]
    inner = "".join([*before, _article(dice), *after])
    for _ in range(dice.choice((0, 0, 1, 2))):
        inner = f'<div class="{dice.choice(("wrapper", "container", "page", "row"))}">{inner}</div>'
    return f"<html><head><title>{_words(dice, 1, 5)}</title></head><body>{inner}</body></html>"


def loose_page(dice: random.Random) -> str:
    """A page whose main text lies directly in the body. Text without a mark of its own has the body's."""
    share = dice.choice((0, 0.4, 0.4, 0.7))
    before, after = ["".join(_loose_filler(dice) if dice.random() < 0.3 else _part(dice, n) for n in names if dice.random() < share)
                     for names in (("notice", "header", "menu", "advert", "side"), ("share", "comments", "form", "footer"))]
    return f"<html><body keep=1>{before}{_loose_article(dice)}{after}</body></html>"
