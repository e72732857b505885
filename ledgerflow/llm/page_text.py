"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of tags from the root.  Blocks of one path
look alike, so text length, punctuation and link text are summed per path: article paragraphs
are long and punctuated, menus are short and linked.  The ratio of a block's path is smoothed
with its neighbours in the same container, which keeps headings beside paragraphs, and blocks
above a share of the page's best ratio are main text.  The element that holds them is the article,
and its lists, tables and code belong to it as well.  Menus, footers and such, by tag, never
count.  Forms and parts named as adverts, comments and the like count far less than the rest, so a
whole page inside one still has its text.  Articles that hold little of the page are teasers.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import Texts, map_texts

#: Comments, elements without text, declarations, and tags.  As browsers read them, a quote matters only
#: right after an equals sign.  No part is ever read twice, so time grows with the page's length only.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text.
APART = frozenset("head nav footer aside button select menu dialog object canvas".split())
#: Words in class, id or role that speak against main text.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: An opening tag ends these open elements up to the nearest container.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}}
ENDS |= {"td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ENDS |= {tag: {"p"} for tag in "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}
CONTAINERS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table ul".split())

PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
SMOOTHING = (0.25, 0.5, 0.25)
#: Share of the page's best ratio from which a block counts as main text.
THRESHOLD = 0.08
#: Weights of the ratios in a form or a part named in APART_NAMES, in an article with under half of the
#: page's text, and in one with more.
DOUBTED, TEASER, ARTICLE = 0.001, 0.1, 4.0


#: Share of the chosen text that one element must hold to be the article.
MOST = 0.9
#: Share of links from which a block outside an article element is a menu.
LINKED = 0.8


class Element(NamedTuple):
    """An open element: its tag, path from the root, whether it is apart from the main text, its weight,
    number in page order, the outermost article around it (0: none), and whether it is in a link or in an article or main."""

    tag: str
    path: int
    apart: bool
    weight: float
    number: int
    article: int
    linked: bool
    central: bool


@dataclass
class Block:
    """Text without block-level tags inside, and where it stands: the paths of its container and of the
    one around that."""

    within: Element
    path: int
    beside: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


ROOT = Element("", 0, False, 1.0, 0, 0, False, False)


def blocks_of(page: str) -> tuple[list[Block], list[int], list[str]]:
    """The page's text blocks in order, without parts whose tag says that they are something else; and
    the parent and tag of each element."""
    stack, blocks = [ROOT], []
    parents, tags, paths, opened = [0], [""], {}, Counter()
    path_parents = [0]
    current: Block | None = None
    at = 0

    def text(piece: str) -> None:
        nonlocal current
        top = stack[-1]
        if not piece or top.apart or (current is None and piece.isspace()):
            return
        if current is None:
            current = Block(top, top.path, path_parents[top.path])
            blocks.append(current)
        current.pieces.append(piece)
        if top.linked:
            current.linked += len(piece.strip())

    def close(depth: int) -> None:
        opened.subtract(x.tag for x in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            current = None
        if tag == "br":
            text(" ")
        elif token[2]:
            if opened[tag] > 0:
                depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag)
                if tag not in INLINE or not any(x.tag in CONTAINERS for x in stack[depth:]):
                    close(depth)
        elif tag not in VOID and not token[4].endswith("/"):
            ends = ENDS.get(tag, ())
            for i in range(len(stack) - 1, 0, -1) if ends else ():
                if stack[i].tag in ends:
                    close(i)
                elif stack[i].tag in CONTAINERS:
                    break
            top, number = stack[-1], len(parents)
            names = " ".join("".join(x) for x in NAMES.findall(token[4])).lower()
            apart = top.apart or tag in APART or (tag == "header" and not top.central)
            named = not APART_NAMES.isdisjoint(re.split(r"[^a-z]+", names)) and tag not in ("html", "body", "article", "main")
            weight = top.weight * (DOUBTED if named or tag == "form" else 1.0)
            path = top.path if tag in INLINE else paths.setdefault((top.path, tag, names), len(paths) + 1)
            if path == len(path_parents):
                path_parents.append(top.path)
            article = top.article or (number if tag == "article" else 0)
            stack.append(Element(tag, path, apart, weight, number, article, top.linked or tag == "a", top.central or tag in ("article", "main")))
            parents.append(top.number)
            tags.append(tag)
            opened[tag] += 1
    text(page[at:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [b for b in blocks if b.text], parents, tags


def path_ratios(blocks: list[Block]) -> np.ndarray:
    """Per block, the fused ratio of its path: unlinked text per block times punctuation per block."""
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = sums[block.path]
        total[0] += 1
        total[1] += max(0, len(block.text) - block.linked)
        total[2] += len(PUNCTUATION.findall(block.text))
    return np.array([text / n * (1 + marks / n) for n, text, marks in (sums[b.path] for b in blocks)])


def article_weights(blocks: list[Block]) -> np.ndarray:
    """Per block, what the article around it says: most of the page's text, a teaser, or nothing."""
    held: dict[int, float] = defaultdict(float)
    sizes = [b.within.weight * max(0, len(b.text) - b.linked) for b in blocks]
    for block, size in zip(blocks, sizes, strict=True):
        held[block.within.article] += size
    whole = sum(sizes)
    return np.array([1.0 if a == 0 else ARTICLE if 2 * held[a] > whole else TEASER for a in (b.within.article for b in blocks)])


def whole_article(blocks: list[Block], chosen: np.ndarray, teasers: np.ndarray, parents: list[int], tags: list[str]) -> np.ndarray:
    """``chosen``, and what else stands in the innermost element that holds most of the chosen text.

    Doubted parts and teasers stay out, and so do menus if the element is no article."""
    held, last = np.zeros(len(parents)), list(range(len(parents)))
    for block, taken in zip(blocks, chosen, strict=True):
        held[block.within.number] += taken * len(block.text)
    for number in range(len(parents) - 1, 0, -1):
        held[parents[number]] += held[number]
        last[parents[number]] = max(last[parents[number]], last[number])
    part = int(np.flatnonzero(held >= MOST * held[0])[-1])
    weight = max(b.within.weight for b, taken in zip(blocks, chosen, strict=True) if taken)
    article = tags[part] == "article"
    more = [part <= b.within.number <= last[part] and b.within.weight >= weight and (article or b.linked <= LINKED * len(b.text)) for b in blocks]
    return chosen | (np.array(more) & ~teasers & (part > 0))


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty if it has none, as a page of links only."""
    blocks, parents, tags = blocks_of(page or "")
    if not blocks:
        return ""
    weights = np.array([b.within.weight for b in blocks])
    ratios = path_ratios(blocks) * weights
    beside = np.array([b.beside for b in blocks])
    smooth = np.zeros(len(blocks))
    for step, weight in zip((-1, 0, 1), SMOOTHING, strict=True):
        near = np.clip(np.arange(len(blocks)) + step, 0, len(blocks) - 1)
        # a doubted part gains nothing from what stands beside it
        same = (beside[near] == beside) & (weights[near] == weights)
        smooth += weight * ratios[np.where(same, near, np.arange(len(blocks)))]
    if smooth.max() == 0:
        return ""
    articles = article_weights(blocks)
    chosen = whole_article(blocks, smooth * articles > THRESHOLD * smooth.max(), articles == TEASER, parents, tags)
    return "\n".join(b.text for b, taken in zip(blocks, chosen, strict=True) if taken)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``main_text``; a null or empty page has an empty one."""

    def extract(_: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(page) for page in rows.column(html_column).to_pylist()], pa.string())]

    return map_texts(pages, html_column, StructType.fromDDL("main_text string"), extract)
