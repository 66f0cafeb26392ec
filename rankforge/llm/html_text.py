"""Main text of web pages by a graphical model over the tree of their elements.

Every block element is main text or not. Its tag, names and text speak for one or the other, and
potentials between parent and child let neighbours agree. Messages passed up and down the tree
give the exact probability of each block. The weights are trained on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns

EXAMPLES = Path(__file__).with_name("example_pages.html")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose content is no markup and no text of the page: it ends only at their end tag.
_RAW = frozenset("script style iframe title textarea".split())
# Elements with markup inside that is no text of the page; they end with their parent at the latest.
_HIDDEN = frozenset("noscript template svg annotation annotation-xml select optgroup option button object video audio canvas".split())
# Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var"
    " math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
# Open elements that a start tag ends, and the elements that limit the search for them.
_ENDS = {"option": {"option"}, "optgroup": {"option", "optgroup"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LIMITS = frozenset("ul ol dl table body article section main div".split())


@dataclass
class Block:
    """A block element: its parent's place, features, label if marked, and the text directly in it."""

    parent: int
    tag: str
    names: list[str]
    mark: bool | None
    size: int = 0
    linked: int = 0
    features: list[str] = field(default_factory=list)


def parse(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks in page order, parents first, and the lines of text with the place of their block."""
    blocks = [Block(-1, "page", [], None)]
    lines: list[tuple[int, str]] = []
    stack = [(0, "page")]  # open elements; an inline one has the place of the block around it
    # Names of open elements: all, those since the last one that limits a search, inline ones since the last block.
    names_open, in_scope, in_block = Counter(), [Counter()], [Counter()]
    line: list[str] = []
    links = hidden = at = 0

    def close_line() -> None:
        nonlocal line
        text = " ".join("".join(line).split())
        if text:
            lines.append((stack[-1][0], text))
            blocks[stack[-1][0]].size += len(text)
        line = []

    def open_element(place: int, name: str) -> None:
        nonlocal links, hidden
        stack.append((place, name))
        links += name == "a"
        hidden += name in _HIDDEN
        if name in _LIMITS or name in _HIDDEN:
            in_scope.append(Counter())
        if name not in _INLINE:
            in_block.append(Counter())
        for names in (names_open, in_scope[-1], in_block[-1]):
            names[name] += 1

    def close_elements(depth: int) -> None:
        nonlocal links, hidden
        for _, name in reversed(stack[depth:]):
            links -= name == "a"
            hidden -= name in _HIDDEN
            for names in (names_open, in_scope[-1], in_block[-1]):
                names[name] -= 1
            if name in _LIMITS or name in _HIDDEN:
                in_scope.pop()
            if name not in _INLINE:
                in_block.pop()
        del stack[depth:]

    while at < len(page):
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not hidden:
            text = html.unescape(text)
            line.append(text)
            if links:
                blocks[stack[-1][0]].linked += len(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in _RAW:
            if not closing and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _VOID:
            if not hidden:
                line.append(" ")
            continue
        inline = tag in _INLINE
        if closing:
            # An inline element ends in its own block. The search passes only elements that end with it.
            found_open = (in_block[-1] if inline else names_open)[tag] > 0
            depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == tag) if found_open else 0
            # the end of an element around the hidden ones ends a line, theirs and those inside do not
            inside = hidden and not (found_open and all(name not in _HIDDEN for _, name in stack[:depth]))
            if not inline and tag not in _HIDDEN and not inside:
                close_line()
            if found_open:
                close_elements(depth)
            continue
        if (hidden or tag in _HIDDEN) and found[3].endswith("/"):
            continue
        if not inline:
            if not hidden and tag not in _HIDDEN:
                close_line()
            ends = _ENDS.get(tag, set()) | (set() if tag in _HIDDEN else {"p"})
            while any(in_scope[-1][name] for name in ends):
                close_elements(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][1] in ends))
        if hidden or tag in _HIDDEN:
            open_element(stack[-1][0], tag)
            continue
        if inline:
            open_element(stack[-1][0], tag)
            continue
        names, mark = [], None
        for name, *values in _NAMES.findall(found[3]):
            value = "".join(values)
            if name.lower() == "data-main":
                mark = value == "yes"
            else:
                names += [part.lower() for part in _PARTS.findall(value)]
        if tag == "div" and not names and mark is None:  # says nothing: its parts belong to the block around it
            open_element(stack[-1][0], tag)
            continue
        blocks.append(Block(stack[-1][0], tag, names, mark))
        open_element(len(blocks) - 1, tag)
    close_line()
    for block in blocks:
        size = min(len(str(block.size)), 4) if block.size else 0
        linked = 2 * block.linked > block.size > 0
        block.features = [f"tag {block.tag}", f"size {size}", f"linked {linked}", *(f"name {n}" for n in set(block.names))]
    return blocks, lines


@dataclass
class PageModel:
    """Weights of block features for main text, and of the four (parent, child) states."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def beliefs(self, blocks: list[Block]) -> tuple[list[float], list[float]]:
        """Log-odds of main text for every block, and of its subtree alone."""
        (a, b), (c, d) = ([math.exp(x) for x in row] for row in self.pairs)
        weight = self.weights.get
        up = [sum(weight(f, 0.0) for f in block.features) for block in blocks]
        sent = [0.0] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            own = math.exp(max(-30.0, min(30.0, up[i])))
            sent[i] = math.log((c + d * own) / (a + b * own))
            up[blocks[i].parent] += sent[i]
        full = list(up)
        for i in range(1, len(blocks)):
            rest = math.exp(max(-30.0, min(30.0, full[blocks[i].parent] - sent[i])))
            full[i] += math.log((b + d * rest) / (a + c * rest))
        return full, up

    def extract(self, page: str | None) -> str:
        """The main text of ``page``; empty for null and for pages without any."""
        blocks, lines = parse(page or "")
        if not lines:
            return ""
        belief, _ = self.beliefs(blocks)
        return " ".join(text for place, text in lines if belief[place] > 0)


def _chance(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train(pages: Iterable[str], passes: int = 80) -> PageModel:
    """Fit the potentials to pages whose elements carry ``data-main`` marks, by exact gradients."""
    trees = []
    for page in pages:
        blocks, _ = parse(page)
        truth: list[int] = []
        for block in blocks:
            truth.append(int(block.mark if block.mark is not None else truth[block.parent] if truth else False))
        trees.append((blocks, truth))
    model = PageModel(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    squares: defaultdict[object, float] = defaultdict(lambda: 1e-6)
    for _ in range(passes):
        slope: defaultdict[object, float] = defaultdict(float)
        for blocks, truth in trees:
            full, up = model.beliefs(blocks)
            for i, block in enumerate(blocks):
                error = truth[i] - _chance(full[i])
                for name in block.features:
                    slope[name] += error
                if i:
                    # joint states of parent and child from the parent's belief and the child's subtree
                    above, below = _chance(full[block.parent]), math.exp(max(-30.0, min(30.0, up[i])))
                    slope[truth[block.parent], truth[i]] += 1
                    for state, share in ((0, 1 - above), (1, above)):
                        off, on = math.exp(model.pairs[state][0]), math.exp(model.pairs[state][1]) * below
                        slope[state, 0] -= share * off / (off + on)
                        slope[state, 1] -= share * on / (off + on)
        for key, value in slope.items():
            pair = isinstance(key, tuple)
            value -= 0.05 * (model.pairs[key[0]][key[1]] if pair else model.weights[key])
            squares[key] += value**2
            step = 0.3 * value / math.sqrt(squares[key])
            if pair:
                model.pairs[key[0]][key[1]] += step
            else:
                model.weights[key] += step
    return PageModel(dict(model.weights), model.pairs)


@lru_cache(maxsize=1)
def example_model() -> PageModel:
    """The model trained on the labelled pages that come with this module."""
    return train(EXAMPLES.read_text(encoding="utf-8").split("<page>")[1:])


def extract_main_text(pages: DataFrame, column: str = "html", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the column ``main_text``: the article of every whole page, without markup.

    White space is folded, blocks are joined by a space, and a column of that name is replaced.
    A null or empty page gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or example_model())

    def setup():
        extract = shared.value.extract
        return lambda found: [[extract(page) for page in found]]

    return add_columns(pages, [column], [T.StructField("main_text", T.StringType())], setup)
