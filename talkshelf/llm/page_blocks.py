"""Blocks of web pages with their place in the markup, and made-up pages whose main text is known."""

from __future__ import annotations

import random
import re
import zlib
from functools import cache
from html import escape
from html.parser import HTMLParser

#: Numbers that tag names and words of class, id and role attributes are hashed to.
MARKS = 1 << 12
#: Elements nearest to a block, and to the page, that tell its place; deeper pages skip those between.
NEAREST = 8

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style template noscript title svg iframe object canvas textarea select datalist audio video".split())
CLOSED_BY_NEXT = set("li dt dd td th tr option".split())


@cache
def mark(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % MARKS


class Blocks(HTMLParser):
    """The blocks of a page: stretches of text between starts and ends of block elements.

    Character references are decoded, and white space inside a block becomes
    one space. ``marks`` has for each block the hashed names of the elements
    around it, ``linked`` the share of its characters inside links, and
    ``labels`` what the nearest ``data-main`` attribute says.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.marks: list[list[int]] = []
        self.linked: list[float] = []
        self.labels: list[bool] = []
        self._open: list[tuple[str, list[int], bool]] = []
        self._count: dict[str, int] = {}
        self._parts: list[str] = []
        self._links, self._link_chars, self._unseen = 0, 0, 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            around = self._open if len(self._open) <= 2 * NEAREST else self._open[:NEAREST] + self._open[-NEAREST:]
            own = [mark("in " + around[-1][0])] if around else [mark("in page")]
            self.texts.append(text)
            self.marks.append(own + [m for _, marks, _ in around for m in marks])
            self.linked.append(min(1.0, self._link_chars / len(text)))
            self.labels.append(bool(around) and around[-1][2])
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while True:
            name = self._open.pop()[0]
            self._count[name] -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self._unseen += 1
        elif tag == "a":
            self._links += 1
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in INLINE:
            self._end_block()
            if self._open and (self._open[-1][0] == "p" or self._open[-1][0] == tag in CLOSED_BY_NEXT):
                self._close(self._open[-1][0])
            if tag not in VOID:
                values = dict(attrs)
                names = " ".join(values.get(name) or "" for name in ("class", "id", "role"))
                words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", names[:400]).lower())
                main = values.get("data-main")
                label = main == "yes" if main else bool(self._open) and self._open[-1][2]
                self._open.append((tag, [mark(tag), *(mark("." + word) for word in dict.fromkeys(words[:8]))], label))
                self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self._unseen = max(0, self._unseen - 1)
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID:
            self._end_block()
            if self._count.get(tag):
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if self._links:
                self._link_chars += len(data)


#: Parts of pages that are not main text: elements, words of their class names, and short texts typical of them.
OTHER_PARTS = {
    "menu": ("nav nav ul div", "menu nav navbar navigation topnav breadcrumb breadcrumbs links toolbar", "Home;About us;Contact;News;Log in"),
    "header": ("header header div", "header masthead logo site-title branding top topbar tagline", "Skip to content;Welcome"),
    "footer": ("footer footer div", "footer copyright legal colophon bottom imprint", "All rights reserved;© 2020;Privacy policy;Terms of use"),
    "sidebar": ("aside aside div", "sidebar widget related recommended trending popular tags more-stories side", "Related;Most read;You may also like"),
    "notice": ("div section dialog", "cookie cookies consent gdpr notice alert popup modal overlay message", "We use cookies;Accept all;Please enable it;Got it"),
    "advert": ("div div aside section", "ad ads advert advertisement sponsored sponsor promo promotion banner adsense", "Advertisement;Sponsored;Buy now"),
    "form": ("form form div", "search login newsletter subscribe signup contact form register", "Search;Your e-mail;Subscribe;Send"),
    "comments": ("section div ol", "comments comment-list discussion replies responses disqus thread", "Reply;3 comments;Leave a comment"),
    "share": ("div ul", "share social follow sharing buttons", "Share;Tweet;Follow us"),
}
MAIN_PARTS = ("article article article main main div div section", "content article entry post story text body main-content post-body entry-content article-body")
PLAIN_NAMES = "row col container wrapper inner clearfix block box page site layout group grid left right"


def made_up_page(texts: list[str], draw: random.Random) -> str:
    """A page of random layout with ``texts`` in random places; ``data-main`` tells its main text."""
    some = lambda: escape(draw.choice(texts))
    short = lambda: escape(" ".join(draw.choice(texts).split()[: draw.randint(1, 4)]))

    def element(tag: str, names: list[str], inside: str, main: bool | None = None) -> str:
        names = [name for name in names if name] + draw.sample(PLAIN_NAMES.split(), draw.choice([0, 0, 0, 1, 2]))
        named = f' {draw.choice(["class", "class", "id"])}="{draw.choice([" ", "-"]).join(names)}"' if names else ""
        label = "" if main is None else f' data-main="{"yes" if main else "no"}"'
        return f"<{tag}{named}{label}>{inside}</{tag}>"

    def other(kind: str) -> str:
        tags, names, hints = OTHER_PARTS[kind]
        tag = draw.choice(tags.split())
        named = tag in ("div", "section", "ul", "ol") or draw.random() < 0.5
        hint = lambda: escape(draw.choice(hints.split(";"))) if draw.random() < 0.3 else short()
        links = "".join(f"<li><a href='#'>{hint()}</a></li>" for _ in range(draw.randint(1, 8)))
        paragraph = lambda: draw.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<p>{} <a href='#'>more</a></p>"]).format(some())
        if kind in ("menu", "share"):
            inside = links if tag in ("ul", "ol") else draw.choice([f"<ul>{links}</ul>", "".join(f"<a href='#'>{hint()}</a> " for _ in range(draw.randint(1, 6)))])
        elif kind == "comments":
            one = draw.choice(["article", "div", "li"])
            said = "".join(element(one, draw.choice([["comment"], ["reply"], []]), f"<b>{short()}</b>" + draw.choice(["", f"<h4>{short()}</h4>"]) + f"<p>{some()}</p>") for _ in range(draw.randint(1, 6)))
            inside = draw.choice(["", f"<h3>{hint()}</h3>"]) + said
        elif kind == "form":
            inside = draw.choice(["", f"<p>{some()}</p>", f"<h3>{hint()}</h3>"]) + f"<label>{hint()}</label><input name='q'><button>{hint()}</button>"
        else:
            inside = draw.choice(["", "", f"<h3>{hint()}</h3>", f"<h2>{short()}</h2>"]) + draw.choice([paragraph(), paragraph(), hint(), f"<ul>{links}</ul>", paragraph() + paragraph(), paragraph() + f"<ul>{links}</ul>"])
        return element(tag, [draw.choice(names.split())] if named else [], inside, False)

    def main_text() -> str:
        forms = ["<p>{}</p>"] * 12 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<p><b>{}<br>", "<div>{}</div>", "<p>{} <a href='#'>link</a></p>", "<table><tr><td>{}</td></tr></table>", "<h3>{}</h3>", "<figure><figcaption>{}</figcaption></figure>"]
        title = f"<h1>{draw.choice([some, short])()}</h1>"
        blocks = [draw.choice(["", element("header", draw.choice([[], ["entry-header"]]), title), title, title, title])]
        for _ in range(draw.choice([0, 1, 2, 5, 10, 20])):
            blocks.append(draw.choice(forms).format(draw.choice([some, some, some, short])()))
            if draw.random() < 0.05:
                blocks.append(other(draw.choice(["advert", "notice", "share", "form", "sidebar"])))
        inside = "".join(blocks)
        if draw.random() < 0.15:
            inside += other(draw.choice(["comments", "share", "footer", "comments"]))
        tags, names = MAIN_PARTS
        tag = draw.choice(tags.split())
        text = element(tag, [draw.choice(names.split())] if tag in ("div", "section") and draw.random() < 0.9 or draw.random() < 0.3 else [], inside, True)
        return text if draw.random() < 0.6 else element(draw.choice(["div", "main", "section"]), draw.choice([[], ["content"], ["main"]]), text)

    likely = {"menu": 0.8, "header": 0.4, "notice": 0.25, "advert": 0.5, "share": 0.15, "form": 0.25, "sidebar": 0.25}
    before = [other(kind) for kind, chance in likely.items() if draw.random() < chance]
    likely = {"comments": 0.35, "sidebar": 0.35, "advert": 0.25, "menu": 0.15, "form": 0.2, "notice": 0.2, "footer": 0.85}
    after = [other(kind) for kind, chance in likely.items() if draw.random() < chance]
    body = "".join([*before, main_text(), *after])
    return f"<html><head><title>{short()}</title></head><body>{body if draw.random() < 0.7 else element('div', [], body)}</body></html>"
