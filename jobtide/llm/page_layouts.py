"""Invented, labelled page layouts on which the block labeller is trained.

A layout is a page whose blocks are known to be article or not. Sites mark the same part
in many ways, or not at all, so tags, class names, order and nesting are drawn at random;
words are made up, but for the few that navigation, notices and the like share.
"""

from __future__ import annotations

import random

ARTICLE, OTHER = 1, 0
BODIES = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"',
          'div class="entry"', 'section class="story"', 'div itemprop="articleBody"', "div", "section")
PARTS = {  # how a part is marked, and words it tends to hold
    "menu": (("nav", 'div class="menu"', 'ul id="navigation"', 'div class="breadcrumb"', 'div role="navigation"',
              'div class="toc"'), "home about contact products news login search blog shop"),
    "head": (("header", 'div class="header"', 'div id="masthead"', 'div class="top-bar"', 'div role="banner"'),
             "welcome to the official site daily magazine"),
    "foot": (("footer", 'div class="footer"', 'div id="bottom"', 'div class="copyright"', 'div role="contentinfo"'),
             "© copyright all rights reserved privacy terms imprint"),
    "side": (("aside", 'div class="sidebar"', 'div id="related"', 'div class="widget"', 'div class="recommended"',
              'section class="more"'), "related most read popular latest archive tags share follow"),
    "notice": (('div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div class="newsletter"',
                'div class="banner"', 'div role="dialog"', 'div class="notice"', 'div class="popup modal"'),
               "we use cookies accept subscribe newsletter your privacy settings browser"),
    "advert": (('div class="ad"', 'div class="advert"', "ins", 'div class="sponsored"', 'div id="ad-slot"',
                'aside class="promo"', 'div class="ads banner"', 'div class="advertisement"'),
               "sponsored buy now offer sale free discount"),
    "form": (("form", 'form class="search"', 'form id="login"', "fieldset"),
             "name email password submit send search required"),
    "comments": (('section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="replies"',
                  'div id="disqus_thread"', 'section class="discussion"', 'div class="user-comments"'),
                 "reply says comment posted ago likes report great thanks"),
}


def layout(rnd: random.Random) -> list[tuple[str, int]]:
    """A page as (HTML, label) pieces in page order; markup alone has label -1."""
    vocabulary = ["".join(rnd.choice("aeiou" if i % 2 else "bcdfglmnprst") for i in
                          range(rnd.randrange(2, 10))) for _ in range(60)]

    def text(low: int, high: int, hints: str = "") -> str:
        words = [rnd.choice(hints.split()) if hints and rnd.random() < 0.4 else rnd.choice(vocabulary)
                 for _ in range(rnd.randrange(low, high))]
        if rnd.random() < 0.06:  # tables and lists in running text, repeated words
            words = [w for w in words for _ in range(rnd.choice([1, 1, 5]))]
            return rnd.choice([" | ", " ", ", "]).join(words)
        return " ".join(words).capitalize() + rnd.choice([".", ".", "!", "", "?"])

    def part(kind: str) -> list[tuple[str, int]]:
        marks, hints = PARTS[kind]
        mark = rnd.choice(marks)
        if rnd.random() < 0.4:
            hints = ""
        out = [(f"<{mark}>", -1)]
        links = kind == "menu" or kind in ("side", "foot", "head") and rnd.random() < 0.5
        for _ in range(rnd.randrange(1, 9 if links or kind == "comments" else 4)):
            if links:
                out.append((f"<li><a href='/x'>{text(1, 6, hints)}</a></li>", OTHER))
            elif kind == "form":
                tag = rnd.choice(["label", "button", "p", "div"])
                out.append((f"<{tag}>{text(1, 8, hints)}</{tag}><input>", OTHER))
            else:
                tag = rnd.choice(["p", "p", "div", "h3", "li"] if rnd.random() < 0.7 else ["div"])
                out.append((f"<{tag}>{text(2, 45, hints)}</{tag}>", OTHER))
        return [*out, (f"</{mark.split()[0]}>", -1)]

    inside = []
    body = rnd.choice(BODIES)
    if rnd.random() < 0.8:
        inside.append((f"<h1>{text(2, 12)}</h1>", ARTICLE))
    for _ in range(rnd.choice([0, 1, 2, 4, 8, 16])):
        tag = rnd.choice(["p"] * 9 + ["h2", "li", "blockquote", "pre", "td", "div", "figcaption"])
        words = text(1, rnd.choice([4, 15, 90]))
        if rnd.random() < 0.15:
            words += f" <a href='/y'>{text(1, 4)}</a>"
        inside.append((f"<{tag}>{words}</{tag}>", ARTICLE))
        if rnd.random() < 0.06:
            inside += part(rnd.choice(["advert", "side", "notice", "form"]))
    if rnd.random() < 0.12:
        inside += part("comments")
    before = [k for k in ("head", "menu", "notice", "advert", "side", "form") if rnd.random() < 0.45]
    after = [k for k in ("comments", "side", "advert", "form", "menu", "notice", "foot")
             if rnd.random() < 0.45]
    rnd.shuffle(before)
    pieces = [("<html><body>", -1)]
    wrapped = rnd.random() < 0.3
    if wrapped:
        pieces.append((rnd.choice(['<div id="page">', '<div class="wrapper">', "<div>"]), -1))
    for kind in before:
        pieces += part(kind)
    pieces += [(f"<{body}>", -1), *inside, (f"</{body.split()[0]}>", -1)]
    for kind in after:
        pieces += part(kind)
    return pieces
