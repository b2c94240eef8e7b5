"""Main text of web pages by removing what a site repeats.

Every element subtree outside the article is hashed by its shape, every block
inside it by its shape and text. A Spark count per host tells which hashes recur
in many of its stories: those are the site's template and go, together with
elements that HTML itself marks as navigation, forms, scripts and the like. Pages
with the same text are one story, so copies do not make an article a template.
"""

from __future__ import annotations

import re
import zlib
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged

#: A subtree is template when it is in this share of a host's stories, and in so many
#: at least. A box or menu may be in a small share of them; a subtree that holds half
#: of a story or more may also be the body of one that exists in many versions.
BOX_SHARE = 0.01
BODY_SHARE = 0.3
TEMPLATE_STORIES = 5
#: Stands for a whole story among the hashes of its subtrees, which are not negative.
_STORY = -1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"'>]++)))?""")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody thead".split()) | _INLINE
#: Elements that never hold the article. A form may be wrapped around a whole page.
_APART = set("nav footer aside button select option menu dialog svg canvas object audio video head".split()) | _RAW
_APART_WORD = (
    r"(?:ads?|advert[a-z]*+|sponsor[a-z]*+|promo[a-z]*+|banner|cookies?|consent|gdpr|notice|newsletter|subscribe|popup|modal|side-?bar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|site-?header|page-?header|comments?|disqus|respond|replies|related|share|sharing|social|"
    r"complementary|contentinfo|search|login|widgets?)(?![a-z])"
)
#: Those of them that say the same inside the article too. The others may be names of
#: its own sections there, unless most of such a section is links.
_NEVER_WORD = r"(?:^|[\s_-])(?:ads?|advert[a-z]*+|sponsor[a-z]*+|cookies?|consent|gdpr|newsletter|subscribe|popup|modal|comments?|disqus|respond|replies)(?![a-z])"
_NEVER_NAMES = re.compile(_NEVER_WORD)
#: Names in class, id or role that say the same. A name counts as a whole: sidebar
#: and sidebar-area are side bars, has-sidebar and comments-open describe a layout.
_APART_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|post|entry|primary|secondary|top|bottom)[-_]+)?" + _APART_WORD + r"(?:[-_\d]++(?:" + _APART_WORD + r"|"
    r"(?:area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|posts?|section|slot|title|wrap|wrapper)(?![a-z]))?)*+(?!\S)"
)
#: An open element of these ends where the next one starts.
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}


class Element:
    """A node with its tag, naming attributes and children (elements and strings).

    ``holds`` says that it is or contains the page's own content, whatever its names;
    ``shut``, ``in_article`` and ``in_main`` what is around it; ``size`` and ``linked``
    how many characters it and its links have; ``named`` and ``never`` whether its names
    set it apart from the article, outside of it or in any case.
    """

    __slots__ = ("tag", "names", "hidden", "holds", "children", "shut", "in_article", "in_main", "size", "linked", "named", "never")

    def __init__(self, tag: str, names: str = "", hidden: bool = False, outer: Element | None = None):
        self.tag, self.names, self.hidden, self.children = tag, names, hidden, []
        self.holds = tag in ("html", "body", "main")
        self.size = self.linked = 0
        self.named = bool(names) and bool(_APART_NAMES.search(names))
        self.never = self.named and not self.holds and tag != "article" and bool(_NEVER_NAMES.search(names))
        self.shut = outer is not None and (outer.shut or outer.hidden or outer.never or outer.tag in _APART)
        self.in_article = outer is not None and (outer.in_article or outer.tag == "article")
        self.in_main = outer is not None and (outer.in_main or is_main(outer))


def _names_and_hidden(attributes: str) -> tuple[str, bool]:
    """The values of class, id and role, and whether the element is not shown: by an
    attribute named hidden or by its style. Other attributes' values say nothing."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names += filter(None, values)
        elif name == "hidden" or name == "style" and _NOT_SHOWN.search("".join(values)):
            hidden = True
    return " ".join(names).lower(), hidden


class _Tree:
    """The open elements of a page, and where each tag was last opened. Every step
    takes the same time, however many elements are open."""

    def __init__(self):
        self.root = Element("html")
        self.stack = [self.root]
        self.opened: dict[str, list[int]] = {}
        self.blocks = [0]
        self.held: set[str] = set()
        self.forms: list[Element] = []

    def text(self, text: str) -> None:
        self.stack[-1].children.append(text)
        self.stack[-1].size += len(text)

    def open(self, element: Element, stays: bool) -> None:
        self.stack[-1].children.append(element)
        if element.tag == "article" or is_main(element):
            self._mark_content(element)
        if element.tag == "form":
            self.forms.append(element)
        if stays:
            self.opened.setdefault(element.tag, []).append(len(self.stack))
            if element.tag not in _INLINE:
                self.blocks.append(len(self.stack))
            self.stack.append(element)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.opened[element.tag].pop()
            if self.blocks[-1] == len(self.stack):
                self.blocks.pop()
            self.stack[-1].size += element.size
            self.stack[-1].linked += element.size if element.tag == "a" else element.linked

    def end(self, tag: str) -> None:
        """An end tag closes the last element of its name; one of inline text does not
        reach beyond its block."""
        places = self.opened.get(tag)
        if places and (tag not in _INLINE or places[-1] > self.blocks[-1]):
            self.close(places[-1])

    def _mark_content(self, element: Element) -> None:
        """Note that an article or main element, and what is around the page's first
        one, holds content. Later articles in a part named comments or related stay
        in it, and so does an article inside another one: it is a comment."""
        if element.shut:
            return
        kind = "main" if is_main(element) else "article"
        element.holds = kind == "main" or not element.in_article
        if kind not in self.held and not element.hidden:
            self.held.add(kind)
            for outer in self.stack:
                outer.holds = True


def parse(html: str) -> Element:
    """A forgiving tree: unknown end tags are ignored, open elements end with the page."""
    tree, at, size = _Tree(), 0, len(html)
    ends: dict[str, re.Pattern] = {}
    while at < size:
        start = html.find("<", at)
        match = _MARKUP.match(html, start) if start >= 0 else None
        if match is None:
            end = size if start < 0 else start + 1
            tree.text(html[at:end])
            at = end
            continue
        if start > at:
            tree.text(html[at:start])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            tree.end(tag)
            continue
        if tag in _CLOSES_ITSELF and tree.stack[-1].tag == tag:
            tree.close(len(tree.stack) - 1)
        attributes = match[3] or ""
        names = _names_and_hidden(attributes) if attributes else ("", False)
        raw = tag in _RAW
        tree.open(Element(tag, *names, tree.stack[-1]), not raw and tag not in _VOID and not attributes.endswith("/"))
        if raw:
            end = ends.setdefault(tag, re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I))
            close = end.search(html, at)
            at = close.end() if close else size
    tree.close(1)
    for form in tree.forms:
        form.holds |= 2 * form.size > tree.root.size
    return tree.root


def is_main(element: Element) -> bool:
    return element.tag == "main" or element.names == "main"


def _find(root: Element, wanted) -> list[Element]:
    """Topmost elements that ``wanted`` takes, in page order."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        if wanted(element):
            found.append(element)
        else:
            stack.extend(c for c in reversed(element.children) if isinstance(c, Element) and not apart(c))
    return found


def apart(element: Element) -> bool:
    """Whether markup itself sets the element apart from the article."""
    if element.hidden or element.tag in _APART:
        return True
    if element.holds:
        return False
    if element.tag == "form" or element.tag == "header" and not (element.in_article or element.in_main):
        return True
    return element.named and (not element.in_article or element.never or 2 * element.linked > element.size)


def article_roots(root: Element) -> list[Element]:
    """The page's article, else its main element, else its body. Of several articles
    it is the first that is at least half as long as the longest: teasers before it
    are shorter, and readers' comments or other stories follow it."""
    if found := _find(root, lambda e: e.tag == "article"):
        longest = max(e.size for e in found)
        return [next(e for e in found if 2 * e.size >= longest)]
    return _find(root, is_main) or _find(root, lambda e: e.tag == "body") or [root]


def _hash_all(element: Element, into: dict[int, int], sizes: dict[int, int] | None = None) -> int:
    """Hash every element below, children first, without recursion; ``sizes`` takes
    the characters in each."""
    stack = [(element, False)]
    while stack:
        node, ready = stack.pop()
        if not ready:
            stack.append((node, True))
            stack.extend((c, False) for c in node.children if isinstance(c, Element))
            continue
        parts = [node.tag, node.names]
        for child in node.children:
            parts.append(str(into[id(child)]) if isinstance(child, Element) else " ".join(child.split()))
        into[id(node)] = zlib.crc32("\0".join(parts).encode("utf-8", "surrogatepass")) | (len(parts) & 0x7FFF) << 32
        if sizes is not None:
            sizes[id(node)] = sum(len(c) if isinstance(c, str) else sizes[id(c)] for c in node.children)
    return into[id(element)]


def template_hashes(html: str) -> tuple[int, list[int]]:
    """A hash of the article's text, and those of the subtrees that could belong to
    the site's template: containers in the article's part of the page that are not
    plain prose. The latter are doubled, plus one if they hold less than half the text."""
    hashes: dict[int, int] = {}
    sizes: dict[int, int] = {}
    found = set()
    roots = article_roots(parse(html))
    whole = _text(roots)
    for root in roots:
        _hash_all(root, hashes, sizes)
        stack = [c for c in root.children if isinstance(c, Element)]
        while stack:
            element = stack.pop()
            if apart(element):
                continue
            if element.tag not in _PROSE and element.tag not in _VOID:
                found.add(hashes[id(element)] * 2 + (sizes[id(element)] * 2 < len(whole)))
            stack.extend(c for c in element.children if isinstance(c, Element))
    text = whole.encode("utf-8", "surrogatepass")
    return zlib.crc32(text) | (len(text) & 0x7FFFFFFF) << 32, sorted(found)


def _text(roots: list[Element], hashes: dict[int, int] | None = None, without: frozenset[int] = frozenset()) -> str:
    parts, stack = [], list(reversed(roots))
    tops = {id(r) for r in roots}
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            continue
        if id(node) not in tops and (apart(node) or without and hashes[id(node)] in without):
            continue
        if node.tag not in _INLINE:
            parts.append(" ")
            stack.append(" ")
        stack.extend(reversed(node.children))
    return " ".join(unescape("".join(parts)).split())


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Text of the article without subtrees in ``template``; white space becomes one
    space within and between blocks. A page that is all template keeps its text:
    it is a copy, not a frame."""
    roots = article_roots(parse(html))
    hashes: dict[int, int] = {}
    if template:
        for root in roots:
            _hash_all(root, hashes)
    return _text(roots, hashes, template) or (_text(roots) if template else "")


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: (page_id, url, text, n_chars).

    Character references are decoded. A null or empty page has an empty text.
    Pages without a host share one. Repeated rows are each extracted. An empty
    table gives an empty result.
    """
    import pyarrow as pa

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", host, F.coalesce("html", F.lit("")).alias("html"))

    def hashes(batches):
        for batch in batches:
            stories, found = zip(*map(template_hashes, batch.column(1).to_pylist())) if len(batch) else ((), ())
            columns = [batch.column(0), pa.array(stories, pa.int64()), pa.array([[_STORY, *f] for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "story", "hashes"])

    shapes = rows.select("host", "html").mapInArrow(hashes, "host string, story bigint, hashes array<bigint>")
    found = shapes.select("host", "story", F.explode("hashes").alias("hash"))
    found = found.groupBy("host", F.shiftright("hash", 1).alias("hash"), "story").agg(F.max(F.col("hash").bitwiseAND(1)).alias("box"))
    counted = found.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"), F.sum("box").alias("boxes"))
    counted = staged(counted.where((F.col("n") >= TEMPLATE_STORIES) | (F.col("hash") == _STORY)), "recurring")
    sizes = counted.where(F.col("hash") == _STORY).select("host", F.col("n").alias("stories"))
    often = F.col("n") >= BODY_SHARE * F.col("stories")
    box = (F.col("boxes") >= TEMPLATE_STORIES) & (F.col("boxes") >= BOX_SHARE * F.col("stories"))
    common = counted.where(F.col("hash") != _STORY).join(sizes, "host").where(often | box)
    templates = staged(common.groupBy("host").agg(F.collect_set("hash").alias("template")), "templates")

    def extract(batches):
        for batch in batches:
            template = batch.column(3).to_pylist()
            texts = [main_text(h, frozenset(t or ())) for h, t in zip(batch.column(2).to_pylist(), template)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
