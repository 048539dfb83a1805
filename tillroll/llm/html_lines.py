"""The text lines of a web page, each with the part of the page it stands in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, replace

#: What a line is: left out with its menu, form or notice; text whose standing is open; body text of the article.
ASIDE, OPEN, BODY = 0, 1, 2

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<svg\b[^>]*/>"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
LABELS = ("class", "id", "role", "itemprop")

#: Elements that do not end a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track".split())
#: Elements that end where the next one of their kind, or any block, begins.
LOOSE = set("p li dt dd tr td th option".split())
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dt dd figcaption caption".split())
OUTSIDE = set("nav aside footer button dialog menu head".split())
#: Words in a class, id or role that name page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog discussion disqus footer form gdpr login menu modal nav navbar navigation "
    "newsletter notice overlay pagination popup promo promoted recommended related replies respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say what kind of block it is; with one that names furniture they make a label of it.
PLAIN = set("area bar block box button buttons container form inner item items link links list main outer post posts section slot thread unit wrapper".split())
#: Their ids come from their titles.
TITLED = set("h1 h2 h3 h4 h5 h6 section".split())


@dataclass
class _Open:
    tag: str
    aside: bool
    article: bool
    textual: bool
    #: Where the blocks around begin that are aside by their labels alone; None if one is aside for another reason.
    labelled: tuple[int, ...] | None = ()


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element is no main text whatever its labels say."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    return "hidden" in attributes.lower() and any(name.lower() == "hidden" for name, *_ in ATTRIBUTE.findall(attributes))


def _is_labelled(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role names the element as page furniture; a form is some as well.

    One word of a label is enough outside an article. Inside, the whole label
    must say so: an article may well have a part on related work or sharing data.
    """
    if tag in ("html", "body", "main"):
        return False
    if tag == "form":
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() not in LABELS or name.lower() == "id" and in_article and tag in TITLED:
            continue
        for label in "".join(values).split():
            parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
            named = parts and parts[0] not in ("has", "no", "with") and not FURNITURE.isdisjoint(parts)
            if named and (not in_article or FURNITURE.union(PLAIN).issuperset(parts)):
                return True
    return False


def text_lines(page: str | None) -> list[tuple[str, int]]:
    """(text, part) of every block of text in page order, white space reduced to single spaces.

    If the page has an article (else a main element), text outside it is ASIDE,
    and text in its paragraphs, headings, lists and tables is BODY. Labels never
    put the page's article aside, neither its own nor those of a block around it,
    and nor does a form around the whole page.
    """
    lines, wrappers = _read(page or "", frozenset())
    if not wrappers and lines and all(part == ASIDE for _, part in lines):
        forms = frozenset(token.start() for token in TOKEN.finditer(page or "") if not token[2] and (token[3] or "").lower() == "form")
        return _read(page or "", forms)[0] if forms else lines
    if wrappers:  # all articles stand in blocks that are labelled as furniture
        least = min(map(len, wrappers))
        nearest = [w for w in wrappers if len(w) == least]
        inner, _ = _read(page or "", frozenset(at for w in nearest for at in w))
        outside, inside = (sum(len(line) for line, part in found if part != ASIDE) for found in (lines, inner))
        if not outside or len(nearest) == 1 and inside > outside:
            return inner
    return lines


def _read(page: str, plain: frozenset[int]) -> tuple[list[tuple[str, int]], list[tuple[int, ...]]]:
    """The lines, and if no article was found, the labelled blocks around each; labels of blocks at ``plain`` do not count."""
    lines: list[tuple[str, int, bool]] = []
    text: list[str] = []
    stack = [_Open("", False, False, False)]
    found = {"article": False, "main": False}
    wrappers: list[tuple[int, ...]] = []
    code = 0  # in highlighted code, classes name the parts of a language

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            top = stack[-1]
            lines.append((line, ASIDE if top.aside else BODY if top.textual else OPEN, top.article))

    at = 0
    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        raw, closing, tag, attributes = token.groups()
        if tag is None:
            if raw:
                text.append(" " if raw.lower() in ("title", "textarea") else "")
            continue
        tag = tag.lower()
        if tag in EMPTY:
            text.append(" ")
            continue
        code = max(0, code + (-1 if closing else 1)) if tag in ("code", "pre") else code
        inside = stack[-1].article
        if tag in INLINE and (closing or code or not (_is_outside(tag, attributes, True) or _is_labelled(tag, attributes, inside))):
            if not closing or all(o.tag != tag for o in stack):
                if not closing and any(o.tag == tag for o in stack):
                    stack.append(replace(stack[-1], tag=tag))
                continue
        end_line()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag in LOOSE and (stack[-1].tag == tag or stack[-1].tag == "p"):
            stack.pop()
        above = stack[-1]
        outside = _is_outside(tag, attributes, above.article)
        own = tag == "article" and all(o.tag != "article" for o in stack)
        labelled = not own and not code and token.start() not in plain and _is_labelled(tag, attributes, above.article)
        around = None if outside or above.labelled is None else above.labelled + (token.start(),) * labelled
        aside = above.aside or outside or labelled
        article = above.article or tag in found
        if tag in found and not aside:
            found[tag] = True
        elif tag in found and around and not above.article:
            wrappers.append(around)
        stack.append(_Open(tag, aside, article, above.textual or tag in TEXTUAL, around))
    text.append(page[at:])
    end_line()
    if any(found.values()):
        return [(line, part if inside else ASIDE) for line, part, inside in lines], []
    return [(line, min(part, OPEN)) for line, part, _ in lines], wrappers
