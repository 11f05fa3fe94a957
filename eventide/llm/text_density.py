"""Main text of web pages by composite text density.

A page is parsed into its elements.  Every element gets its characters per tag,
adjusted for the share of text in links; menus score low, running text high.  An
element's density sum adds up its children, so it peaks at the element that holds
the article's paragraphs side by side.  The lowest density on the path from there
to the body is the threshold that neighbouring parts must reach to belong to the
article too.  Lists of links inside the article that are less dense than it are
menus and go.  Elements that name themselves as something else (navigation,
adverts, forms, reader comments) count for nothing.  A class or id may also name
something that the element merely has beside the article ("has-sidebar"), so one
that holds the article or most of the text stays, with a lower score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, declaration or tag.  A quote opens a value only after "="; a tag that never ends takes the rest of the page.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title noscript template iframe svg math".split())
#: Elements that never hold article text.
_OTHER = frozenset("nav footer aside form button select dialog menu object".split())
#: Elements that start a new block of text.
_BLOCK = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An element that ends when one of these starts beside it.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": _BLOCK}
#: Where the search for such an element ends.
_SCOPE = frozenset("ul ol dl table div section article main body td th".split())
#: Elements that are a menu if they hold little but links.
_LISTS = frozenset("ul ol dl div section".split())
#: Fewest links of a menu, and the least share of its text that they hold.
_MENU_LINKS, _MENU_SHARE = 3, 0.9
#: Words in a class, id or role that name something other than the article.
_NAMED = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar complementary footer contentinfo masthead cookie cookies consent gdpr notice notices notification alert popup"
    " modal dialog newsletter subscribe subscription signup login share sharing social related recommended comment comments disqus"
    " respond replies pagination pager toolbar search".split()
)
#: Those for readers' comments, which are often longer than the article.
_REPLIES = frozenset("comment comments disqus respond replies".split())
#: What an element's score is multiplied by if its name speaks against it.
_DOUBT = 0.5


def _name_words(tag: str, attributes: str, in_article: bool) -> set[str]:
    """The words in an element's class, id and role."""
    words = set()
    for kind, *values in _NAMES.findall(attributes):
        parts = {part.lower() for part in _PART.findall("".join(values))}
        if kind.lower() == "id" and (tag in _HEADINGS or (tag == "section" and in_article and not parts <= _REPLIES)):
            # A link target, made from the heading's own words.
            continue
        words |= parts
    return words


class _Page:
    """The elements of a page, as parallel lists, and its text in order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.noise = ["#root"], [-1], [False]
        self.doubted = [False]  # the element or one around it stays in spite of its name
        self._named: dict[int, set[str]] = {}
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._stack, self._block = [0], 0
        self._depths: defaultdict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
        at, end = 0, len(html)
        while at < end:
            found = _TOKEN.search(html, at)
            start = found.start() if found else end
            if start > at:
                self._text(html[at:start])
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                self._close(tag)
            elif tag in ("svg", "math") and found[3].endswith("/"):
                continue
            elif tag in _RAW:
                # Its content ends at its own end tag only.
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = closing.end() if closing else end
            else:
                self._open(tag, found[3])
        self.doubted *= len(self.tag)
        if self._named:
            self._judge_names()

    def _text(self, text: str) -> None:
        text = unescape(text)
        element = self._stack[-1]
        if not self.noise[element]:
            self.texts.append((element, self._block, text))

    def _open(self, tag: str, attributes: str) -> None:
        ended = max((self._depth(above) for above, closers in _CLOSED_BY.items() if tag in closers), default=0)
        if ended and ended >= max(map(self._depth, _SCOPE)):
            self._cut(ended)
        if tag in _BLOCK:
            self._block += 1
        elif tag == "br":
            self._text(" ")
        if tag in _VOID:
            return
        above = self._stack[-1]
        noise = self.noise[above] or tag in _OTHER or (tag == "header" and not self._inside_article())
        if not noise and attributes and tag not in ("html", "body", "article", "main"):
            words = _name_words(tag, attributes, self._inside_article())
            if words & _NAMED:
                self._named[len(self.tag)] = words
        self._depths[tag].append(len(self._stack))
        self._stack.append(len(self.tag))
        self.tag.append(tag)
        self.parent.append(above)
        self.noise.append(noise)

    def _judge_names(self) -> None:
        """Make noise of the elements with a telling name, except those that hold the article or most of the text.

        Much text alone does not save an element that is named as something else and nothing more.
        """
        size = len(self.tag)
        plain, links, article = [0] * size, [False] * size, [0] * size
        for i in range(1, size):
            above = self.parent[i]
            links[i] = self.tag[i] == "a" or links[above]
            article[i] = article[above] or (i if self.tag[i] in ("article", "main") else 0)
        for element, _, text in self.texts:
            plain[element] += 0 if links[element] else len("".join(text.split()))
        for i in range(size - 1, 0, -1):
            plain[self.parent[i]] += plain[i]
        # The outermost article or main element with the most text, and all around it.
        around, i = set(), max(set(article) - {0}, key=lambda i: (plain[i], -i), default=0)
        while i > 0:
            i = self.parent[i]
            around.add(i)
        for i in range(1, size):
            above = self.parent[i]
            self.noise[i] |= self.noise[above]
            self.doubted[i] = self.doubted[above]
            if i in self._named and not self.noise[i]:
                unclear = not (self._named[i] <= _NAMED or self._named[i] & _REPLIES)
                self.doubted[i] = i in around or (unclear and 2 * plain[i] > plain[article[i]])
                self.noise[i] = not self.doubted[i]
        self.texts = [part for part in self.texts if not self.noise[part[0]]]

    def _depth(self, tag: str) -> int:
        """Where in the stack the innermost open element of a tag is, 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _cut(self, depth: int) -> None:
        """End all elements from ``depth`` on."""
        while len(self._stack) > depth:
            depths = self._depths[self.tag[self._stack.pop()]]
            if depths and depths[-1] == len(self._stack):
                depths.pop()

    def _inside_article(self) -> bool:
        return self._depth("article") > 0 or self._depth("main") > 0

    def _close(self, tag: str) -> None:
        depth = self._depth(tag)
        if not depth:
            return
        if tag in _BLOCK:
            self._block += 1
            self._cut(depth)
            return
        # Blocks opened inside an inline element outlive it.
        while len(self._stack) > depth and self.tag[self._stack[-1]] not in _BLOCK:
            self._cut(len(self._stack) - 1)
        if len(self._stack) > depth:
            self._depths[tag].pop()


def _densities(page: _Page) -> tuple[list[float], list[float], list[int], list[bool]]:
    """Composite density, density sum and characters of every element, and whether it looks like a menu."""
    size = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    links = [False] * size
    for i in range(1, size):
        links[i] = page.tag[i] == "a" or links[page.parent[i]]
    for element, _, text in page.texts:
        count = len(text) - text.count(" ") if text.strip() else 0
        chars[element] += count
        link_chars[element] += count if links[element] else 0
    for i in range(size - 1, 0, -1):
        if not page.noise[i]:
            above = page.parent[i]
            chars[above] += chars[i]
            link_chars[above] += link_chars[i]
            tags[above] += tags[i] + 1
            link_tags[above] += link_tags[i] + (page.tag[i] == "a")
    density, sums = [0.0] * size, [0.0] * size
    linked = link_chars[0] / max(chars[0], 1)
    for i in range(size - 1, -1, -1):
        if chars[i]:
            plain = chars[i] - link_chars[i]
            base = log(chars[i] / max(plain, 1) * link_chars[i] + linked * chars[i] + e)
            ratio = chars[i] / max(link_chars[i], 1) * max(tags[i], 1) / max(link_tags[i], 1)
            density[i] = chars[i] / max(tags[i], 1) * log(max(ratio, 1.0) + 1e-9) / max(log(base + 1.0), 1e-9)
        if i and not page.noise[i]:
            sums[page.parent[i]] += density[i]
    menus = [
        page.tag[i] in _LISTS and link_tags[i] >= _MENU_LINKS and link_chars[i] >= _MENU_SHARE * chars[i] for i in range(size)
    ]
    return density, sums, chars, menus


def _article(page: _Page) -> tuple[int, list[bool]]:
    """The element that holds the main text, and which elements are menus, less dense than that."""
    density, sums, chars, menus = _densities(page)
    best = _densest(page, density, sums, chars)
    return best, [menu and density[i] < density[best] for i, menu in enumerate(menus)]


def _densest(page: _Page, density: list[float], sums: list[float], chars: list[int]) -> int:
    """The article or main element around the greatest density sum, else its element, widened to parts as dense."""
    scores = [s * _DOUBT if doubted else s for s, doubted in zip(sums, page.doubted, strict=True)]
    best = max(range(len(scores)), key=lambda i: (scores[i], -i)) if any(scores) else 0
    path = [best]
    while path[-1] > 0:
        path.append(page.parent[path[-1]])
    marked = [i for i in path if page.tag[i] in ("article", "main")]
    if marked:
        return marked[-1]
    threshold = min(density[i] for i in path if chars[i]) if chars[best] else 0.0
    # Widen to the parent while most of what that adds is as dense as the way to the body.
    on_path, dense = set(path), [0] * len(page.tag)
    for i in range(1, len(page.tag)):
        if density[i] >= threshold and i not in on_path and not page.noise[i]:
            dense[page.parent[i]] += chars[i]
    for above in path[1:]:
        if 2 * dense[above] < chars[above] - chars[best]:
            break
        best = above
    return best


def main_text(html: str | None) -> str:
    """The article of one page: its blocks, one to a line, white space inside a block as one space."""
    page = _Page(html or "")
    if not page.texts:
        return ""
    chosen, menus = _article(page)
    # An article that consists of links keeps them.
    return _lines(page, chosen, menus) or _lines(page, chosen, [False] * len(menus))


def _lines(page: _Page, chosen: int, left_out: list[bool]) -> str:
    """The text of an element without the parts left out, one block to a line."""
    inside = [False] * len(page.tag)
    for i in range(len(page.tag)):
        inside[i] = i == chosen or (i > 0 and inside[page.parent[i]] and not left_out[i])
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Few pages at a time, since their texts are held twice.
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = pa.array([main_text(x.as_py()) for x in part["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([part["id"], part["url"], texts], names=["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id``, ``url`` and ``text``.

    Character references are decoded; blocks keep their order and are joined by
    one line break.  Null, empty and text-free pages give an empty text, broken
    markup is read as far as it goes, and repeated rows give repeated results.
    Other columns are not read.
    """
    frame = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    return frame.mapInArrow(_extract, f"id {kinds['id']}, url {kinds['url']}, text string")
