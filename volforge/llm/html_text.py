"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and commas, discounted by the share of its text that is links, and passes
them to the elements around it. The element with most points holds the article; neighbours that score well, or read
like part of it, are kept with it. Menus and the like are never kept. Forms, and elements whose class, id or role names
page furniture, are left out too, unless they hold most of the page's points: then they are wrappers around the article.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volforge.llm.tables import read

#: Elements that never hold the article's text.
DROPPED = frozenset("head nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu".split())

#: Elements that begin and end a block of text.
BLOCKS = DROPPED | frozenset(
    "html body main article section header div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "pre blockquote figure figcaption address details summary hr fieldset legend center".split()
)
EMPTY = frozenset("hr br img input meta link wbr area base col embed source track param".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUTER = frozenset("html body main article".split())

#: An open element that the start of certain others ends, unless one of the elements in the third place lies between.
ENDED_BY = {
    "p": (BLOCKS, frozenset("button td th table".split())),
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])),
    "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (frozenset("td th tr tbody tfoot".split()), frozenset(["table"])),
    "th": (frozenset("td th tr tbody tfoot".split()), frozenset(["table"])),
    "tr": (frozenset("tr tbody tfoot".split()), frozenset(["table"])),
}

#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|complementary|contentinfo|cookies?|consent|disclaimer|disqus|footer|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|related|repl(?:y|ies)|respond|"
    r"(?:site|page)-header|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])|^header$"
)

#: Furniture that can hold more text than the article before it.
DISCUSSION = re.compile(r"(?<![a-z])(comments?|comment-?list|disqus|repl(?:y|ies)|respond)(?![a-z])")

#: A comment, declaration or tag: slash, name and attributes. A tag without an end reaches to the page's end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden)(?=[\s=>/]|\Z)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

#: Elements whose content is not markup, with what ends them.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}


#: Length from which a block of text in a form is no label or hint.
PARAGRAPH_CHARS = 120


class PageTree:
    """Blocks of text of a page with the elements that hold them; end tags may be missing or out of place."""

    def __init__(self, html: str) -> None:
        self.parents, self.tags, self.dropped = [-1], [""], [False]
        self.furniture: dict[int, bool] = {}  # elements named as furniture, and whether as a discussion
        self.forms: set[int] = set()
        self.open = [0]
        self.links = 0
        self.text: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of its text in links
        at = 0
        while markup := MARKUP.search(html, at):
            self.add_text(html[at : markup.start()])
            at = markup.end()
            if not markup[2]:
                continue
            tag = markup[2].lower()
            if markup[1]:
                self.end_element(tag)
            elif tag in RAW:
                end = RAW[tag].search(html, at)
                at = end.start() if end else len(html)
            else:
                self.start_element(tag, markup[3])
        self.add_text(html[at:])
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(1.0, self.link_chars / len(text))))
        self.text, self.link_chars = [], 0

    def close_to(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:]
        self.links = 0

    def start_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links = 1
        if tag not in BLOCKS:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            was = self.tags[self.open[depth]]
            if was in ENDED_BY and tag in ENDED_BY[was][0]:
                self.close_to(depth)
            elif tag in DROPPED or was not in BLOCKS or any(was in stops for _, stops in ENDED_BY.values()) or was in OUTER or was in ("div", "section"):
                break
        self.end_block()
        if tag in EMPTY:
            return
        around = self.open[-1]
        drop = self.dropped[around] or (tag in DROPPED and tag != "form")
        if tag == "form" and not drop:
            self.forms.add(len(self.tags))
        if not drop and tag == "header":
            drop = not any(self.tags[i] in ("article", "main") for i in self.open)
        if attributes and not drop and tag not in OUTER:
            found = [(name.lower(), value.strip("\"'").lower().replace("_", "-")) for name, value in ATTRIBUTE.findall(attributes)]
            drop = any(name == "hidden" for name, _ in found)
            if not drop and any(FURNITURE.search(value) for _, value in found):
                self.furniture[len(self.tags)] = any(DISCUSSION.search(value) for _, value in found)
        self.parents.append(around)
        self.tags.append(tag)
        self.dropped.append(drop)
        self.open.append(len(self.tags) - 1)

    def end_element(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    self.close_to(depth)
                    break

    def add_text(self, data: str) -> None:
        if data and not self.dropped[self.open[-1]]:
            data = unescape(data)
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def earned(tree: PageTree, element: int, text: str, linked: float) -> float:
    """Points of a block of text; headings earn none."""
    return 0.0 if tree.tags[element] in HEADINGS else (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)


def drop_forms(tree: PageTree) -> None:
    """Leave out the blocks in forms, but not in a form around the page: one with most of the points and a paragraph of text."""
    if not tree.forms:
        return
    size = len(tree.tags)
    points, longest = [0.0] * size, [0] * size
    for element, text, linked in tree.blocks:
        points[element] += earned(tree, element, text, linked)
        longest[element] = max(longest[element], len(text) if linked < 0.5 else 0)
    for i in range(size - 1, 0, -1):
        points[tree.parents[i]] += points[i]
        longest[tree.parents[i]] = max(longest[tree.parents[i]], longest[i])
    left_out = [False] * size
    for i in range(1, size):  # parents come first
        small = i in tree.forms and (2 * points[i] <= points[0] or longest[i] < PARAGRAPH_CHARS)
        left_out[i] = small or left_out[tree.parents[i]]
    tree.blocks = [block for block in tree.blocks if not left_out[block[0]]]


def drop_furniture(tree: PageTree) -> None:
    """Leave out the blocks in furniture, but not in wrappers that hold most of the page's points.

    An element is no wrapper if the article stands elsewhere: text outside furniture that earns at least a tenth of the
    element's points, in an article element or, for a discussion, anywhere before it.
    If nothing else on the page earns points, only discussions are left out.
    """
    if not tree.furniture:
        return
    size = len(tree.tags)

    def inside(roots: set[int]) -> list[bool]:
        found = [False] * size
        for i in range(1, size):  # parents come first
            found[i] = i in roots or found[tree.parents[i]]
        return found

    in_furniture = inside(set(tree.furniture))
    in_article = inside({i for i, tag in enumerate(tree.tags) if tag in ("article", "main")})
    for discussions in (True, False):
        points = [0.0] * size
        before = [0.0] * (size + 1)
        article = 0.0
        for element, text, linked in tree.blocks:
            value = earned(tree, element, text, linked)
            points[element] += value
            if not in_furniture[element]:
                before[element + 1] += value
                article += value * in_article[element]
        for i in range(size - 1, 0, -1):
            points[tree.parents[i]] += points[i]
        for i in range(size):
            before[i + 1] += before[i]
        left_out = inside({
            i for i, discussion in tree.furniture.items()
            if discussion == discussions and (2 * points[i] <= points[0] or 10 * max(article, before[i] * discussion) >= points[i])
        })
        blocks = [block for block in tree.blocks if not left_out[block[0]]]
        if discussions or any(earned(tree, *block) for block in blocks):
            tree.blocks = blocks


def best_element(tree: PageTree) -> tuple[int, dict[int, float]]:
    """The element with most points, and the points of all."""
    points: dict[int, float] = {}
    for element, text, linked in tree.blocks:
        if tree.tags[element] in HEADINGS:
            continue
        value = earned(tree, element, text, linked)
        holder = tree.parents[element] if tree.tags[element] in ("p", "pre", "li", "td", "blockquote") else element
        share = 1.0
        while holder > 0 and share > 0.1:
            points[holder] = points.get(holder, 0.0) + value * share
            holder, share = tree.parents[holder], share / 2
    return max(points, key=lambda i: (points[i], -i), default=0), points


def main_text(html: str) -> str:
    """The article's blocks in page order, one to a line; empty if the page has no text of its own."""
    tree = PageTree(html)
    drop_forms(tree)
    drop_furniture(tree)
    best, points = best_element(tree)
    up = best
    while up > 0:  # an article element holds all of the article
        if tree.tags[up] in ("article", "main"):
            best = up
            break
        up = tree.parents[up]
    siblings = tree.parents[best]
    kept = {best}
    if tree.tags[best] not in ("article", "main", "body", "html"):
        for element, text, linked in tree.blocks:
            while element > 0 and tree.parents[element] != siblings:
                element = tree.parents[element]
            if element > 0 and (points.get(element, 0) >= 0.2 * points[best] or tree.tags[element] in HEADINGS or tree.tags[element] == "p" and linked < 0.25):
                kept.add(element)
    inside = [False] * len(tree.tags)
    for i in range(len(tree.tags)):  # parents come first
        inside[i] = i in kept or (i > 0 and inside[tree.parents[i]])
    return "\n".join(text for element, text, _ in tree.blocks if inside[element])


def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row with ``text``, the main text of its page, in place of the page itself. A null page has an empty text."""
    return pages.withColumn("text", F.arrow_udf(extracted, "string")(html)).drop(*({html} - {"text"}))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
