"""The main text of web pages by scoring the page's tree.

Boilerplate elements are left out first.  Every paragraph then earns points for its length and its
commas and passes them to the elements around it, less with each step, discounted by how much of
the paragraph is links.  The element with the most points holds the article; its neighbours belong
to it too unless they are mostly links.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns

TEXT = T.StructType([T.StructField("text", T.StringType())])

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noframes".split())
#: Elements that never belong to an article's text.
LEFT_OUT = frozenset(
    "head nav footer aside button select option script style noscript template textarea title iframe object svg canvas video audio dialog menu".split()
)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Open elements that an opening tag ends, searched up to the nearest element in SCOPES.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPES = frozenset("ul ol dl table article section div main body html".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
BOILERPLATE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar side footer header masthead topbar cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login "
    "comment comments reply replies disqus respond social share sharing related recommended recommendations widget pagination pager "
    "copyright disclaimer toolbar contentinfo complementary search".split()
)
#: Words for readers' comments and for other articles, which pages often mark up as articles too.
OTHER_TEXTS = frozenset("comment comments reply replies disqus respond related recommended recommendations".split())
#: Words that only say where a menu or the like stands, as in "site-footer".
PLACES = frozenset("site page main primary secondary left right top bottom global".split())
#: Words for what holds a menu, an advert or the like, as in "ad-slot" or "share-buttons".
HOLDERS = frozenset(
    "area article articles bar block body box button buttons card container content cta form frame group holder icons inner item items label link "
    "links list module panel post posts section slot stories text title unit widgets wrap wrapper zone".split()
)
#: Elements that are left out if more of their text than this share is links.
MOSTLY_LINKS = 0.5
#: Elements that hold paragraphs rather than being one.
CONTAINERS = frozenset("html body main article section div td blockquote center".split())
#: Steps up the tree that a paragraph's points reach.
REACH = 5
#: Points that an element has for what it is.
OWN_POINTS = {"article": 25.0, "main": 15.0, "section": 3.0, "div": 3.0, "td": 2.0, "blockquote": 2.0, "ul": -3.0, "ol": -3.0, "dl": -3.0}
#: A neighbour of the best element with a larger share of links needs NEIGHBOUR_SHARE of its points.
FEW_LINKS = 0.25
NEIGHBOUR_SHARE = 0.2

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*')?|[\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
_MARK = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?![\w-])\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """One element of the tree; ``parts`` has its texts and elements in page order."""

    __slots__ = ("tag", "parent", "parts", "out", "marks", "doubtful", "in_article", "in_link", "block", "chars", "links", "commas", "points")

    def __init__(self, tag: str, parent: "Element | None", out: bool = False, marks: frozenset[str] = frozenset(), doubtful: bool = False):
        self.tag, self.parent, self.parts, self.marks, self.doubtful = tag, parent, [], marks, doubtful
        self.out = out or (parent is not None and parent.out)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.chars = self.links = self.commas = 0
        self.points = 0.0


def _is_left_out(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is never shown or never text of an article, whatever it is called."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in _MARK.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
    return False


def _marks(tag: str, attributes: str, in_article: bool) -> tuple[frozenset[str], bool]:
    """Boilerplate words that an element is named after, and whether that is doubtful.

    A name counts if it begins with such a word or only adds a place to it.  Later parts say what an
    element is about or holds, as in "category-advertising" or "content-sidebar-wrap".  Inside an
    article a section can be about anything, such as "related-work" or "share-price", so there a name
    with other words in it is doubtful, and the id of a heading is only a target for links.
    """
    if tag == "form":
        return frozenset({"form"}), False
    if not attributes or tag in ("html", "body", "article", "main"):
        return frozenset(), False
    sure, doubtful = set(), set()
    for name, value in _MARK.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or (name == "id" and not (in_article and tag in HEADINGS)):
            for token in value.strip("\"'").split():
                parts = [part.lower() for part in _NAME_PART.findall(token)]
                if len(parts) == 2 and parts[0] in PLACES:
                    parts = parts[1:]
                if in_article:  # an article's own heading is part of it
                    parts = [part for part in parts if part != "header"]
                whole = not in_article or all(part in BOILERPLATE or part in HOLDERS or part in PLACES for part in parts)
                (sure if whole else doubtful).update(parts[:1])
    if found := BOILERPLATE & sure:
        return found, False
    return BOILERPLATE & doubtful, True


class OpenElements:
    """The path from the root to the element being read, with the depths of each name on it."""

    def __init__(self, root: Element):
        self.path, self._depths = [root], {root.tag: [0]}

    def add(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self.path))
        self.path.append(element)

    def close(self, depth: int) -> None:
        """Close the element at ``depth`` and everything in it; the root stays."""
        while len(self.path) > max(1, depth):
            self._depths[self.path.pop().tag].pop()

    def _nearest(self, names: set[str] | frozenset[str]) -> int:
        return max((depths[-1] for name in names if (depths := self._depths.get(name))), default=-1)

    def find(self, names: set[str] | frozenset[str], until: frozenset[str]) -> int:
        """Depth of the nearest element with one of these names, or -1 if one of ``until`` is nearer."""
        depth = self._nearest(names)
        return depth if depth >= 0 and self._nearest(until) <= depth else -1


def _clear_marks(article: Element, after_another: bool) -> None:
    """What holds an article is no boilerplate, except comments and the like ``after_another`` article."""
    around, passed = article.parent, []
    # What is around an article or main element further out was cleared when that one began.
    while around is not None and around.tag != "main" and not around.tag == article.tag == "article":
        if around.marks:
            if after_another and article.tag == "article" and around.marks & OTHER_TEXTS:
                return
            passed.append(around)
        around = around.parent
    for element in passed:
        element.marks = frozenset()


def _clear_doubts(elements: list[Element]) -> None:
    """A form with most of the page's text is a wrapper; a doubtful name counts only for lists of links."""
    if not any(element.marks and (element.doubtful or element.tag == "form") for element in elements):
        return
    chars, links = {}, {}
    for element in reversed(elements):
        own = sum(len(part.strip()) for part in element.parts if isinstance(part, str))
        chars[element] = own + sum(chars[part] for part in element.parts if isinstance(part, Element))
        links[element] = own * element.in_link + sum(links[part] for part in element.parts if isinstance(part, Element))
    for element in elements:
        wrapper = element.tag == "form" and 2 * chars[element] > chars[elements[0]]
        if wrapper or (element.doubtful and links[element] <= MOSTLY_LINKS * chars[element]):
            element.marks = frozenset()


def _without_marked(elements: list[Element]) -> list[Element]:
    """The elements outside marked ones, with the length, links and commas of their own text."""
    _clear_doubts(elements)
    left = []
    for element in elements:
        element.out = bool(element.marks) or (element.parent is not None and element.parent.out)
        if element.out:
            continue
        left.append(element)
        element.parts = [part for part in element.parts if isinstance(part, str) or not part.marks]
        for text in element.parts:
            if isinstance(text, str):
                block, chars = element.block, len(text.strip())
                block.chars += chars
                block.links += chars * element.in_link
                block.commas += text.count(",")
    return left


def parse(page: str) -> list[Element]:
    """The page's elements, parents before children; boilerplate is dropped.

    Missing end tags are mended the way browsers do it: a block ends an open paragraph, a list
    item the one before it, and an end tag everything left open inside its element.
    """
    root = Element("html", None)
    elements, path = [root], OpenElements(root)
    at, articles = 0, 0
    while True:
        node = path.path[-1]
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at and not node.out:
            node.parts.append(html.unescape(page[at:end]))
        if tag is None:
            return _without_marked(elements)
        at = tag.end()
        name = (tag.group(2) or "").lower()
        if not name or name == "html":
            continue
        if tag.group(1):
            until = frozenset() if name in BLOCKS and name not in ("p", "li") else SCOPES if name in ("p", "li") else BLOCKS
            if (depth := path.find({name}, until)) > 0:
                path.close(depth)
            continue
        if name in RAW:
            close = re.compile(f"</{name}(?![^\\s/>])[^>]*(?:>|\\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name in VOID:
            if not node.out:
                node.parts.append(" ")
            continue
        if name == "body":
            path.close(1)
        elif name in BLOCKS and (depth := path.find({"p"}, SCOPES)) > 0:
            path.close(depth)
        if name in ENDS and (depth := path.find(ENDS[name], SCOPES)) > 0:
            path.close(depth)
        node = path.path[-1]
        out = node.out or _is_left_out(name, tag.group(3), node.in_article)
        child = Element(name, node, out, *((frozenset(), False) if out else _marks(name, tag.group(3), node.in_article)))
        if not child.out:
            node.parts.append(child)
            elements.append(child)
            if name in ("article", "main"):
                _clear_marks(child, articles > 0)
                articles += name == "article"
        path.add(child)


def _score(elements: list[Element]) -> None:
    """Let every paragraph pass its points up, then discount each element by its share of links."""
    for element in elements:
        if element.chars:
            points = (1 + element.commas + min(element.chars / 100, 3)) * (1 - element.links / element.chars)
            above = element if element.tag in CONTAINERS else element.parent
            for step in range(1, REACH + 1):
                if above is None:
                    break
                above.points += points / step
                above = above.parent
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.links += element.links
    for element in elements:
        if element.points:
            element.points = (element.points + OWN_POINTS.get(element.tag, 0.0)) * (1 - element.links / max(1, element.chars))


def _with_neighbours(best: Element) -> list[Element | str]:
    """The best element and what stands beside it, without menus and other lists of links.

    Loose text and the inline elements in it are judged together, so no sentence loses a word.
    """
    around = best.parent
    blocks = {part for part in around.parts if isinstance(part, Element) and (part is best or part.tag in BLOCKS)}
    chars, links = around.chars - sum(block.chars for block in blocks), around.links - sum(block.links for block in blocks)
    belong = {block for block in blocks if block is best or block.links <= FEW_LINKS * block.chars or block.points >= NEIGHBOUR_SHARE * best.points}
    return [part for part in around.parts if part in belong or (part not in blocks and links <= FEW_LINKS * chars)]


def _blocks(top: list[Element | str]) -> list[str]:
    """Texts of the blocks in page order, each with single spaces."""
    found, words = [], []
    stack: list = list(reversed(top))
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            words.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            if block := " ".join("".join(words).split()):
                found.append(block)
            words = []
        if part is not None:
            if part.tag in BLOCKS:
                stack.append(None)
            stack.extend(reversed(part.parts))
    if block := " ".join("".join(words).split()):
        found.append(block)
    return found


def main_text(page: str | None) -> str:
    """The article's blocks of text, joined by newlines; empty if the page has none."""
    elements = parse(page or "")
    _score(elements)
    best = max(elements, key=lambda element: element.points)
    if best.points <= 0:
        return "\n".join(_blocks(elements[:1])) if elements[0].chars > elements[0].links else ""
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    if around is not None:  # boilerplate is gone, so all of an article's element is the article
        best = around
        # Inline elements and further articles around nothing else do not part it from its neighbours.
        while best.parent is not None and best.parent.chars == best.chars and (best.parent.tag == "article" or best.parent.tag not in BLOCKS):
            best = best.parent
    else:  # a wrapper around nothing else has the neighbours
        while best.parent is not None and best.parent.chars == best.chars:
            best = best.parent
    if best.parent is None:
        return "\n".join(_blocks([best]))
    return "\n".join(_blocks(_with_neighbours(best)))


def extract_main_text(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """``doc`` and the main ``text`` per row.

    Null and empty pages give an empty text; text without markup is one block.  Character
    references are decoded, white space inside a block becomes one space, and nothing else is
    dropped or cut.
    """

    def compute(pages: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(p.as_py()) for p in pages], pa.string())]

    return add_columns(pages, compute, TEXT, keep, page)
