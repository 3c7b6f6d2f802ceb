"""The main text of web pages: a conditional random field over DOM blocks."""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citystreams.llm import sample_pages

#: Comments, declarations and tags, each read once from front to back. Quotes
#: count only where an attribute's value starts; one that is never closed ends
#: with its tag. Markup that the page breaks off reaches to the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                    r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.S | re.A)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never page text.
UNSEEN = {"script", "style", "title", "noscript", "template", "iframe", "svg", "textarea", "select", "button", "object"}
#: Elements that do not end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Containers whose markup tells the label of a training page's blocks.
CONTENT = ("<article", "<main", "content", "article", "post", "entry", "story", "body")
BOILERPLATE = ("<nav", "<footer", "<aside", "<form", "<header", "ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments",
               "cookie", "footer", "header", "menu", "nav", "newsletter", "notice", "promo", "related", "share", "sidebar", "social",
               "sponsored", "subscribe", "widget")
WEIGHTS = 1 << 14
#: Pages that the field is trained on, at most.
PAGES = 300
#: With fewer labelled pages than this, the library's own are added.
FEW = 20


@dataclass
class Block:
    text: str
    features: set[str]


def blocks_of(page: str) -> list[Block]:
    """Leaf blocks of text in page order, with the tags, classes and ids of
    their ancestors and some traits of the text as features."""
    found, parts, stack, around = [], [], [], Counter()
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            words = text.count(" ") + 1
            features = set(around)
            features |= {f"words{min(5, words.bit_length())}", "linked" if 2 * linked > len(text) else "unlinked", "sentence" if text[-1] in ".!?\"”" else "phrase"}
            found.append(Block(text, features))
        parts.clear()
        linked = 0

    def leave() -> str:
        tag, names = stack.pop()
        for name in names:
            around[name] -= 1
            if not around[name]:
                del around[name]
        return tag

    links = 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        text = html.unescape(page[at:tag.start() if tag else len(page)])
        parts.append(text)
        linked += len(text) * (links > 0)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in UNSEEN:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
        else:
            if name == "br":
                parts.append(" ")
                continue
            flush()
            links = 0
            if tag[1]:
                while f"<{name}" in around and leave() != f"<{name}":
                    pass
            elif name not in VOID:
                if stack and stack[-1][0] in ("<p", f"<{name}" if name in ("li", "td", "tr", "dt", "dd", "option") else "<p"):
                    leave()
                names = {w for m in NAMED.findall(tag[3]) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w}
                stack.append((f"<{name}", names | {f"<{name}"}))
                around.update(stack[-1][1])
    flush()
    return found


def marked_label(block: Block) -> int | None:
    """Whether the markup around a block says that it is content; None if the
    markup says nothing."""
    if block.features.intersection(BOILERPLATE) - ({"<header", "header"} if "<article" in block.features else set()):
        return 0
    return 1 if block.features.intersection(CONTENT[:2]) else None


def _buckets(features: set[str]) -> list[int]:
    return sorted(zlib.crc32(f.encode()) % WEIGHTS for f in features)


def _variants(blocks: list[Block], labels: list[int], times: int, seed: int) -> Iterator[tuple[list[set[str]], list[int]]]:
    """The page as it is and in other layouts: its containers get other usual
    names, some of its boilerplate moves into the article, and prose like the
    article's follows it in boilerplate, as readers' comments do."""
    yield [b.features for b in blocks], labels
    draw = random.Random(seed)
    for _ in range(times):
        content, share, out = draw.choice(CONTENT), draw.choice((0.3, 1.0)), []
        prose = draw.choices([b for b, label in zip(blocks, labels) if label], k=draw.randrange(4))
        own = labels + [0] * len(prose)
        for block, label in zip(blocks + prose, own):
            others = sorted(block.features.difference(CONTENT, BOILERPLATE))
            features = {f for f in others if draw.random() < share}  # names must tell enough alone and against the rest
            if label or draw.random() < 0.4:
                features.add(content)
            if not label:
                features.update(draw.sample(BOILERPLATE, 2))
            out.append(features)
        yield out, own


@dataclass
class Field:
    """Weights of the features for content over boilerplate, and of each pair of
    neighbouring labels."""
    weights: np.ndarray
    moves: list[list[float]]

    def emissions(self, blocks: list[list[int]]) -> list[float]:
        return [float(self.weights[b].sum()) for b in blocks]

    def decode(self, blocks: list[list[int]]) -> list[int]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        best, back = [0.0, 0.0], []
        for i, own in enumerate(self.emissions(blocks)):
            if i:
                steps = [[best[k] + self.moves[k][label] for k in (0, 1)] for label in (0, 1)]
                back.append([int(s[1] > s[0]) for s in steps])
                best = [max(s) for s in steps]
            best = [best[0], best[1] + own]
        labels = [int(best[1] > best[0])] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def fit(pages: list[tuple[list[list[int]], list[int]]], rounds: int = 15, rate: float = 0.5) -> Field:
    """Maximise the likelihood of the labels by adaptive gradient steps."""
    field = Field(np.zeros(WEIGHTS), [[0.0, 0.0], [0.0, 0.0]])
    squares, move_squares = np.full(WEIGHTS, 1e-6), [[1e-6, 1e-6], [1e-6, 1e-6]]
    order = random.Random(0)
    for _ in range(rounds):
        for blocks, labels in order.sample(pages, len(pages)):
            own, n = field.emissions(blocks), len(blocks)
            ahead, behind = [[0.0, own[0]]], [[0.0, 0.0]]
            for e in own[1:]:
                ahead.append([_log_add(*(ahead[-1][k] + field.moves[k][y] for k in (0, 1))) + e * y for y in (0, 1)])
            for e in own[:0:-1]:
                behind.append([_log_add(*(behind[-1][k] + field.moves[y][k] + e * k for k in (0, 1))) for y in (0, 1)])
            behind.reverse()
            total = _log_add(*ahead[-1])
            for i in range(n):
                slope = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                if abs(slope) > 1e-4:
                    squares[blocks[i]] += slope * slope
                    field.weights[blocks[i]] += rate * slope / np.sqrt(squares[blocks[i]])
            for a in (0, 1):
                for b in (0, 1):
                    slope = sum((labels[i - 1] == a and labels[i] == b) - math.exp(
                        ahead[i - 1][a] + field.moves[a][b] + own[i] * b + behind[i][b] - total) for i in range(1, n))
                    move_squares[a][b] += slope * slope
                    # Bounded, so that neighbours sway a block but do not overrule its own markup.
                    field.moves[a][b] = max(-1.0, min(1.0, field.moves[a][b] + rate * slope / math.sqrt(move_squares[a][b])))
    return field


def _labelled(page: str) -> tuple[list[Block], list[int]] | None:
    """A page's blocks and labels, if its markup tells any content."""
    blocks = blocks_of(page)
    labels = [marked_label(b) or 0 for b in blocks]
    return (blocks, labels) if any(labels) else None


def _examples(page: str, variants: int) -> list[tuple[list[list[int]], list[int]]]:
    found = _labelled(page)
    return [([_buckets(f) for f in features], own) for features, own in _variants(
        *found, variants, zlib.crc32(found[0][0].text.encode()))] if found else []


def train(pages: DataFrame, most: int = PAGES, variants: int = 8) -> Field:
    """Train on at most ``most`` pages whose own markup labels their blocks
    (an ``article`` or ``main`` element), picked by a hash of their html. Where
    there are hardly any, the labelled pages kept with the library are added."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [{"blocks": blocks, "labels": own} for page in batch.column("html") for blocks, own in _examples(page.as_py(), variants)]
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("blocks", pa.list_(pa.list_(pa.int32()))), ("labels", pa.list_(pa.int32()))]))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_labelled(page.as_py()) is not None for page in batch.column("html")], pa.bool_())).select(["pick"])

    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s/>]")).select("html", F.xxhash64("html").alias("pick"))

    def examples(picks: DataFrame) -> tuple[int, list]:
        chosen = [row.pick for row in picks.distinct().orderBy("pick").limit(most).collect()]
        sample = marked.where(F.col("pick").isin(chosen)).dropDuplicates(["pick"])
        return len(chosen), sample.select("html").mapInArrow(label, "blocks array<array<int>>, labels array<int>").collect()

    n, rows = examples(marked.select("pick"))
    if n == most and len(rows) < most * (variants + 1):
        # Some had the element but no content in it: look into all pages.
        n, rows = examples(marked.mapInArrow(pick, "pick long"))
    found = [(row.blocks, row.labels) for row in sorted(rows)]
    if len(found) < FEW * (variants + 1):
        found += [example for page in sample_pages.PAGES for example in _examples(page, 5 * variants)]
    return fit(found)


def main_texts(pages: DataFrame, field: Field) -> DataFrame:
    """The article of each page (page_id, url, html) without its surroundings.

    Character references are decoded, white space within a block becomes one
    space, and the blocks labelled as content are joined by one. Returns page_id,
    url and text; a null or empty page, or one without content, has an empty
    text. Repeated rows are treated alike; other columns are ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(field)  # WEIGHTS numbers
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                blocks = blocks_of(page.as_py() or "")
                labels = shared.value.decode([_buckets(b.features) for b in blocks])
                texts.append(" ".join(b.text for b, label in zip(blocks, labels) if label))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
