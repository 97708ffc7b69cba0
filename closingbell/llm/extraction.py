"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks of text. Each block is
described by the tags, classes and ids it lies in and by its text; neighbouring
blocks tend to share a label. Viterbi decoding gives the best labelling of the
whole page, and the blocks labelled as content make up the text.

The field is trained on labelled pages. `labelled_pages` writes such pages from
common site layouts; `fit` takes any others in the same form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import exp, log
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.text import map_texts

#: A "<" that no letter, slash, "!" or "?" follows is text. Quotes enclose a value only right after "=".
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?=[A-Za-z/!?])([/!?]?)([A-Za-z][A-Za-z0-9:-]*)?"
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>",
    re.S,
)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = re.compile(r"[\x20\x09-\x0D]+")
HIDDEN = frozenset("script style noscript template title svg iframe object select textarea".split())
HIDDEN_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I | re.A) for name in HIDDEN}
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    """A leaf block: its pieces of text, how much of it is links, and the names it lies in."""

    names: list[str]
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    label: int = 0

    @property
    def text(self) -> str:
        return SPACES.sub(" ", unescape("".join(self.pieces))).strip(" ")


def read_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order. Inline tags do not end a block; line breaks count as spaces."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    current: Block | None = None
    links, at = 0, 0

    def add(text: str) -> None:
        nonlocal current
        if text and (current or not text.isspace()):
            if current is None:
                current = Block([name for _, names in stack for name in names])
                blocks.append(current)
            current.pieces.append(text)
            current.linked += len(text) if links else 0

    while match := TAG.search(html, at):
        add(html[at : match.start()])
        at = match.end()
        closing, name, rest = match[1], (match[2] or "").lower(), match[3]
        if not name or closing in ("!", "?"):
            continue
        if name in HIDDEN and not closing:
            end = HIDDEN_ENDS[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE or name in HIDDEN:
            continue
        if name in VOID:
            add(" ")
            if name == "hr":
                current = None
            continue
        current = None
        if name == "head":
            # Its end tag may be left out, and all it may hold is hidden or void: any text is the body's.
            continue
        if closing:
            if any(open_name == name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if stack and stack[-1][0] == "p" or stack and name == stack[-1][0] in ("li", "td", "th", "tr", "dt", "dd", "option"):
            stack.pop()
        named = " ".join(value for found in NAMED.findall(rest or "") for value in found)
        stack.append((name, [f"<{name}>", *{part.lower() for part in PARTS.findall(named)}]))
    add(html[at:])
    return [block for block in blocks if block.text]


def describe(blocks: list[Block]) -> list[list[str]]:
    """Features of each block: the names it lies in, its own tag, and traits of its text."""
    described = []
    for block in blocks:
        text = block.text
        tags = [name for name in block.names if name[0] == "<"]
        share = min(4, 5 * block.linked // max(sum(map(len, block.pieces)), 1))
        described.append(
            [
                "bias", *{f"in {name}" for name in block.names}, f"tag {tags[-1] if tags else ''}",
                f"words {min(text.count(' ') + 1, 255).bit_length()}", f"links {share}",
                f"stop {text[-1] in '.!?:;\"'}", f"mark {text[0] in '©|»«•'}",
            ]
        )
    return described


@dataclass
class ChainField:
    """Weights of features for content (against the rest), and of equal neighbouring labels."""

    weights: dict[str, float]
    same: list[float]

    def scores(self, described: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(name, 0.0) for name in names) for names in described]

    def decode(self, described: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        best, back = (0.0, 0.0), []
        for score in self.scores(described):
            came = tuple(
                max((0, 1), key=lambda before: best[before] + (self.same[label] if before == label else 0.0))
                for label in (0, 1)
            )
            best = tuple(
                best[came[label]] + (self.same[label] if came[label] == label else 0.0) + label * score for label in (0, 1)
            )
            back.append(came)
        labels, label = [], int(best[1] > best[0])
        for came in reversed(back):
            labels.append(label)
            label = came[label]
        return labels[::-1]


def add_logs(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + log(1 + exp(low - high))


def fit(pages: list[list[Block]], epochs: int = 8, rate: float = 0.2, decay: float = 1e-4) -> ChainField:
    """Maximise the likelihood of the labelled pages, by stochastic gradient with forward-backward sums."""
    model = ChainField({}, [0.0, 0.0])
    read = [(describe(blocks), [block.label for block in blocks]) for blocks in pages if blocks]
    random = Random(5)
    for epoch in range(epochs):
        random.shuffle(read)
        step = rate / (1 + epoch)
        for described, labels in read:
            scores = model.scores(described)
            size = len(scores)
            ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)]
            for i in range(1, size):
                n, y = ahead[-1]
                ahead.append((add_logs(n + model.same[0], y), add_logs(n, y + model.same[1]) + scores[i]))
                n, y = behind[-1]
                y += scores[size - i]
                behind.append((add_logs(n + model.same[0], y), add_logs(n, y + model.same[1])))
            behind.reverse()
            total = add_logs(*ahead[-1])
            for i, names in enumerate(described):
                error = labels[i] - exp(ahead[i][1] + behind[i][1] - total)
                for name in names:
                    weight = model.weights.get(name, 0.0)
                    model.weights[name] = weight + step * (error - decay * weight)
                for label in (0, 1) if i else ():
                    pair = ahead[i - 1][label] + model.same[label] + label * scores[i] + behind[i][label] - total
                    model.same[label] += step * ((labels[i - 1] == labels[i] == label) - exp(pair)) / size
    return model


#: Names that sites commonly give to the parts of a page.
CONTENT = (
    "<article>", "<main>", "<main><article>", '<div class="article-body">', '<div class="post-content">',
    '<div class="entry-content">', '<div id="content">', '<div class="story">', '<section class="article">',
    '<div role="main">', '<div class="text body">', "<div>",
)
BEFORE = (
    "<nav>", "<header>", '<div class="menu">', '<div id="navigation">', '<div class="breadcrumb">',
    '<div class="cookie-notice">', '<div class="banner">', '<div class="ad">', '<div id="header">', '<ul class="nav">',
    '<div class="alert consent">', '<div class="topbar">', '<div class="ads advert">',
)
INSIDE = (
    "<aside>", '<div class="ad">', '<div class="advertisement">', '<div class="share social">', '<div class="related">',
    '<form class="newsletter">', '<div class="promo sponsored">', '<div class="notice">', '<nav class="toc">',
)
AFTER = (
    "<footer>", "<aside>", '<div class="sidebar">', '<div class="comments">', '<section id="comments">', "<form>",
    '<div class="related-posts">', '<div id="footer">', '<div class="subscribe signup">', '<div class="widget">',
    '<div class="copyright legal">', '<ol class="comment-list">', '<div class="recommended">',
)


def labelled_pages(count: int = 600, seed: int = 11) -> list[list[Block]]:
    """Pages in common layouts with made-up words, whose content blocks carry label 1."""
    random = Random(seed)

    def sentence(low: int, high: int) -> str:
        size = random.randint(low, high)
        return " ".join("".join(random.choices("aeinorst", k=random.randint(2, 9))) for _ in range(size)) + random.choice("...!?")

    def closed(opening: str, inner: str) -> str:
        return opening + inner + "".join(f"</{name}>" for name in reversed(re.findall(r"<(\w+)", opening)))

    def other(kinds: tuple[str, ...]) -> str:
        style = random.random()
        if style < 0.4:
            inner = "<ul>" + "".join(f'<li><a href="/">{sentence(1, 3)[:-1]}</a></li>' for _ in range(random.randint(2, 7))) + "</ul>"
        elif style < 0.7:
            inner = "".join(f"<p>{sentence(3, 40)}</p>" for _ in range(random.randint(1, 4)))
        else:
            inner = sentence(2, 25)
        return closed(random.choice(kinds), inner)

    pages = []
    for _ in range(count):
        parts = [f"<h{random.randint(1, 2)} data-main>{sentence(3, 12)[:-1]}</h1>"]
        for _ in range(random.randint(1, 9)):
            kind = random.choice(("p", "p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td", "div"))
            parts.append(f"<{kind}>{sentence(2, 8)[:-1] if kind in ('h2', 'li', 'td') else sentence(1, 80)}</{kind}>")
            if random.random() < 0.12:
                parts.append("\0" + other(INSIDE) + "\0")
        around = [[other(kinds) for _ in range(random.randint(1, 3))] for kinds in (BEFORE, AFTER)]
        body = closed(random.choice(CONTENT), "".join(parts))
        # Control characters mark where the content starts and stops; they are removed from the blocks.
        page = "<body>" + "".join(around[0]) + "\1" + body.replace("\0", "\2") + "\1" + "".join(around[1]) + "</body>"
        pages.append(label_marked(page))
    return pages


def label_marked(page: str) -> list[Block]:
    """Blocks of a page in which \\1 brackets the content and \\2 brackets parts inside it that are not."""
    blocks, labelled, inside, other = read_blocks(re.sub(r"([\1\2])", r"<hr>\1<hr>", page)), [], False, False
    for block in blocks:
        if block.text == "\1":
            inside = not inside
        elif block.text == "\2":
            other = not other
        else:
            block.label = int(inside and not other)
            labelled.append(block)
    return labelled


def main_text(model: ChainField, html: str | None) -> str:
    """The content blocks of a page joined by empty lines; empty for a null or textless page."""
    blocks = read_blocks(html or "")
    labels = model.decode(describe(blocks))
    return "\n\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract_pages(pages: DataFrame, model: ChainField | None = None) -> DataFrame:
    """Per page row: page_id, url, text and n_chars. Repeated rows are each extracted."""
    model = model or fit(labelled_pages())

    def measure(html: str | None) -> tuple[str, int]:
        text = main_text(model, html)
        return text, len(text)

    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return map_texts(keyed, measure, "text string, n_chars long", key="page", text="html").select(
        "page.page_id", "page.url", "text", "n_chars"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
