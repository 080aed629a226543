"""Extract the main text of web pages.

A page is read into a tree of block elements. Gradient-boosted trees judge each
block by its tag, attribute words, depth, siblings and the text and links below it.
The tree is then decoded as a whole: a block can only be kept inside kept blocks, and
the choice with the highest total likelihood wins. The model is trained on generated
page layouts, whose parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read
from marketpulse.llm.words import slices

BLOCKS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure "
    "figcaption header footer nav aside form fieldset address details summary caption legend center menu hgroup dialog"
).split()
#: Elements whose content is never text of the page. Without an end tag, those that hold
#: plain characters run to the end of the page; of the others only the tag is left out.
RAW = "script style"
HIDDEN = "noscript template title svg iframe select button textarea"
#: Words in class and id attributes that tell page furniture and main text.
FURNITURE = set((
    "ad ads advert advertisement banner promo sponsor sponsored cookie consent notice notification popup modal overlay "
    "sidebar side menu nav navigation navbar breadcrumb breadcrumbs footer header masthead comment comments reply "
    "replies disqus share social related recommended newsletter subscribe signup login search widget toolbar pager "
    "pagination tags legal copyright").split())
MAIN = set("article content post entry story main body text page".split())
NODE = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(?P<raw>" + RAW.replace(" ", "|") + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    # The head ends at its end tag, at the body or at the first block, whichever comes first.
    r"|<head\b[^>]*>(?:<!--.*?(?:-->|$)|<(?P<code>script|style)\b[^>]*>.*?(?:</(?P=code)\s*>|$)"
    r"|<(?P<inner>title|noscript|template)\b[^>]*>.*?</(?P=inner)\s*>"
    r"|(?!</head\b|<(?:" + "|".join(BLOCKS) + r")\b).)*(?:</head\s*>)?"
    r"|<(?P<hidden>" + HIDDEN.replace(" ", "|") + r")\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?<!/)>.*?</(?P=hidden)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL = re.compile(r"data-keep=(\d)")
ROUNDS, DEPTH, RATE, PAGES = 60, 4, 0.3, 400


@dataclass
class Block:
    tag: str
    words: list[str]
    parent: int
    depth: int
    place: int
    label: int | None
    children: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 1


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Block elements in page order, each text with the block around it."""
    page = Page([Block("html", [], -1, 0, 0, None)])
    open_, run, links, at = [0], [], 0, 0

    def close_text() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            page.texts.append((open_[-1], text))

    def add(text: str) -> None:
        run.append(text)
        block = page.blocks[open_[-1]]
        size = len(text.strip())
        block.chars += size
        block.link_chars += size if links else 0

    for match in NODE.finditer(source):
        if match.start() > at:
            add(source[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "br":
            run.append(" ")
        elif tag == "hr":
            close_text()
        elif tag == "a":
            links = 0 if match["end"] else 1
        elif tag not in BLOCKS:
            page.blocks[open_[-1]].tags += bool(tag)
        elif match["end"]:
            same = next((i for i in range(len(open_) - 1, 0, -1) if page.blocks[open_[i]].tag == tag), 0)
            if same:
                close_text()
                del open_[same:]
        else:
            close_text()
            if page.blocks[open_[-1]].tag == "p" or (tag in ("li", "tr", "td", "dt", "dd") and page.blocks[open_[-1]].tag == tag):
                open_.pop()
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match["attributes"]))
            above = page.blocks[open_[-1]]
            label = LABEL.search(match["attributes"])
            page.blocks.append(Block(
                tag, re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()), open_[-1], above.depth + 1,
                above.children, int(label[1]) if label else above.label))
            above.children += 1
            open_.append(len(page.blocks) - 1)
    if at < len(source):
        add(source[at:])
    close_text()
    for block in reversed(page.blocks[1:]):
        above = page.blocks[block.parent]
        above.chars += block.chars
        above.link_chars += block.link_chars
        above.tags += block.tags
    return page


def block_features(page: Page) -> np.ndarray:
    total = max(1, page.blocks[0].chars)
    rows = []
    for b in page.blocks:
        above = page.blocks[max(0, b.parent)]
        rows.append([
            *(b.tag == t for t in ("nav", "header", "footer", "aside", "form", "article", "main", "p", "li", "div")),
            b.tag[0] == "h" and b.tag[1:].isdigit(), sum(w in FURNITURE for w in b.words), sum(w in MAIN for w in b.words),
            np.log1p(b.chars), b.chars / b.tags, b.link_chars / max(1, b.chars), b.chars / total, b.depth, b.children,
            b.place, above.children, b.place / max(1, above.children), above.link_chars / max(1, above.chars)])
    return np.array(rows, np.float32)


class BoostedTrees:
    """Logistic boosting of trees that test the same feature everywhere on a level."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.trees = []
        cuts = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1]))]
        sides = np.array([x[:, f] > c for f, c in cuts])
        score = np.zeros(len(y))
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            leaf, tests = np.zeros(len(y), int), []
            for _ in range(DEPTH):
                gains = []
                for side in sides:
                    to = 2 * leaf + side
                    gains.append((np.bincount(to, slope)**2 / (np.bincount(to, curve) + 1)).sum())
                best = int(np.argmax(gains))
                tests.append(cuts[best])
                leaf = 2 * leaf + sides[best]
            n = 2**DEPTH
            values = RATE * np.bincount(leaf, slope, n) / (np.bincount(leaf, curve, n) + 1)
            score += values[leaf]
            self.trees.append((tests, values))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Log odds that a block belongs to the main text."""
        score = np.zeros(len(x))
        for tests, values in self.trees:
            leaf = np.zeros(len(x), int)
            for f, cut in tests:
                leaf = 2 * leaf + (x[:, f] > cut)
            score += values[leaf]
        return score


def kept_blocks(page: Page, odds: np.ndarray) -> np.ndarray:
    """The most likely choice in which every kept block lies in kept blocks."""
    gain = np.where([b.chars > 0 for b in page.blocks], odds, 0.0)
    gain[0] = 0
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[page.blocks[i].parent] += gain[i]
    keep = gain > 0
    keep[0] = True
    for i, block in enumerate(page.blocks[1:], 1):
        keep[i] &= keep[block.parent]
    return keep


def generated_page(rng: random.Random) -> str:
    """A made-up page: main text among the usual furniture, with ``data-keep`` labels."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))) + "."

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def furniture() -> str:
        tag, name = rng.choice([
            ("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""),
            *(("div", n) for n in rng.sample(sorted(FURNITURE), 6)), ("section", rng.choice(["comments", "related"]))])
        body = rng.choice([lambda: links(rng.randint(2, 9)), lambda: words(3, 25), lambda: f"<p>{words(5, 60)}</p>",
                           lambda: "".join(f"<div><p>{words(5, 40)}</p></div>" for _ in range(rng.randint(1, 5)))])()
        return f'<{tag} class="{name}" data-keep=0>{body}</{tag}>'

    def part() -> str:
        kind = rng.random()
        if kind < 0.08:
            return furniture()
        if kind < 0.16:
            return "<ul>" + "".join(f"<li>{words(3, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        if kind < 0.24:
            return f"<{(t := rng.choice(['h2', 'h3', 'blockquote', 'pre']))}>{words(2, 12)}</{t}>"
        link = f"<a href=x>{words(1, 6)}</a> {words(1, 30)}" if kind < 0.5 else ""
        return f"<p>{words(1, 150)} {link}</p>"

    tag, name = rng.choice([("article", ""), ("main", ""), *(("div", n) for n in sorted(MAIN)), ("section", "post"), ("div", "")])
    article = f'<{tag} class="{name}"><h1>{words(2, 9)}</h1>' + "".join(part() for _ in range(rng.randint(1, 12))) + f"</{tag}>"
    around = [furniture() for _ in range(rng.randint(1, 7))]
    around.insert(rng.randint(0, len(around)), article)
    body = "".join(around)
    return f"<body data-keep=1>{f'<div class=wrapper>{body}</div>' if rng.random() < 0.4 else body}</body>"


def fit_blocks(pages: int = PAGES, seed: int = 0) -> BoostedTrees:
    rng = random.Random(seed)
    parsed = [parse(generated_page(rng)) for _ in range(pages)]
    x = np.concatenate([block_features(p)[1:] for p in parsed])
    return BoostedTrees(x, np.array([b.label for p in parsed for b in p.blocks[1:]], float))


def main_text(source: str, model: BoostedTrees) -> str:
    """The kept texts in page order, one line for each run of text in a block."""
    page = parse(source)
    keep = kept_blocks(page, model(block_features(page)))
    return "\n".join(text for block, text in page.texts if keep[block])


def extract_text(pages: DataFrame, model: BoostedTrees | None = None, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Per page ``page_id``, ``url``, ``text`` and ``n_chars``.

    A null page and one without main text give an empty text. Repeated rows are
    extracted one by one.
    """
    model = model or fit_blocks()
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            parsed = [parse(source or "") for source in batch.column(2).to_pylist()]
            odds = model(np.concatenate([block_features(p) for p in parsed]))
            ends = np.cumsum([len(p.blocks) for p in parsed])
            texts = []
            for page, end in zip(parsed, ends):
                keep = kept_blocks(page, odds[end - len(page.blocks):end])
                texts.append("\n".join(text for block, text in page.texts if keep[block]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                schema=schema)

    rows = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, sf_dir, "pages"))
