"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text between the borders of block
elements. Each block has features: the tags, class and id names of all its
ancestors, how much of it is link text, its length and its ending. A
conditional random field weighs them together with those of the neighbouring
blocks, and the Viterbi algorithm picks the best labelling of the whole page as
main text or not. The field is trained on labelled pages before the job starts.

Pages are extracted where they lie: there is no shuffle, and the model, a few
hundred weights, travels with the tasks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.page_examples import labelled_pages
from postlake.llm.tables import read_corpus

TRAINING_PAGES = 400
EPOCHS, RATE, DECAY = 6, 0.3, 1e-4

# Elements that don't part a block; all others do. A line break is white space.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't text of the page, if they are closed.
SKIPPED = frozenset("script style noscript template title textarea iframe svg math select button object".split())
# Their content is never markup, so without an end they reach to the end of the page.
RAW = frozenset("script style title textarea".split())
# These can be closed by their own tag.
FOREIGN = frozenset("svg math".split())
# An element that ends when one of its own kind starts beside it.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# Comments, tags and declarations. A quote opens a value only after an equals sign, and
# a tag without an end is text, so every character is looked at a few times at most.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>"
    r"|<(/?)([a-zA-Z][\w:-]*+)([^<>]*+)>"
    r"|<[!?][^<>]*+>",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=10_000)
def _own_features(tag: str, attributes: str) -> frozenset[str]:
    found = {f"tag {tag}"}
    for names in _NAMES.findall(attributes):
        found.update(f"name {w.lower()}" for w in _NAME_WORD.findall("".join(names)))
    if _HIDDEN.search(attributes):
        found.add("hidden")
    return frozenset(found)


def blocks(page: str) -> Iterator[tuple[str, frozenset[str], float]]:
    """Text, features of all ancestors, and share of link text of each leaf block."""
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    # How many elements of each kind are open, and skipped ones that have no end ahead.
    inside: Counter[str] = Counter()
    endless: set[str] = set()
    pieces: list[str] = []
    links = in_link = at = 0

    def block() -> Iterator[tuple[str, frozenset[str], float]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            yield text, stack[-1][1], links / max(1, sum(map(len, pieces)))

    def leave(depth: int) -> None:
        inside.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    while at < len(page):
        found = _MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        pieces.append(piece)
        links += len(piece) * in_link
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            if closing or tag in endless or (tag in FOREIGN and attributes.endswith("/")):
                continue
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif tag in RAW:
                break
            else:
                endless.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = int(not closing)
            elif tag == "br":
                pieces.append(" ")
            continue
        yield from block()
        pieces, links = [], 0
        if closing:
            if inside[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
        elif tag not in EMPTY:
            if stack[-1][0] == "p" or (tag in SELF_CLOSING and stack[-1][0] == tag):
                leave(len(stack) - 1)
            stack.append((tag, stack[-1][1] | _own_features(tag, attributes)))
            inside[tag] += 1
    yield from block()


def features(text: str, ancestors: frozenset[str], links: float) -> list[str]:
    own = [f"links {round(links * 4)}", f"length {min(12, len(text)).bit_length() if len(text) < 12 else min(10, len(text).bit_length())}"]
    own.append("sentence" if text[-1] in ".!?:\"'»”…" else "no sentence")
    if "©" in text:
        own.append("copyright")
    return [*ancestors, *own]


class ChainModel:
    """Two labels, 0 for other text and 1 for main text, with weights per feature and per pair of neighbours."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, page: list[list[str]]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in block), none) for block in page])

    def label(self, page: list[list[str]]) -> list[int]:
        """The most probable labels (Viterbi)."""
        if not page:
            return []
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        a, b = 0.0, 0.0
        back = []
        for i, (s0, s1) in enumerate(self.scores(page).tolist()):
            if i:
                from0, from1 = (a + stay0, b + to0), (a + to1, b + stay1)
                back.append((int(from0[1] > from0[0]), int(from1[1] > from1[0])))
                a, b = max(from0), max(from1)
            a, b = a + s0, b + s1
        labels = [int(b > a)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label per block, and expected number of each pair of neighbours."""
        n = len(scores)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.steps))
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp(*(self.steps + scores[i + 1] + behind[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = np.exp(ahead[:-1, :, None] + self.steps + (scores + behind)[1:, None, :] - total).sum(axis=0)
        return np.exp(ahead + behind - total), pairs

    def fit(self, pages: list[tuple[list[list[str]], list[int]]]) -> ChainModel:
        """Gradient ascent on the log-likelihood of the labels, with a step size per weight."""
        seen: dict[str, np.ndarray] = {}
        seen_steps = np.full((2, 2), 1e-6)
        for _ in range(EPOCHS):
            for page, labels in pages:
                if not page:
                    continue
                shares, pairs = self.expected(self.scores(page))
                gap = np.eye(2)[labels] - shares
                gradient: dict[str, np.ndarray] = {}
                for block, g in zip(page, gap):
                    for f in block:
                        gradient[f] = gradient[f] + g if f in gradient else g
                for f, g in gradient.items():
                    weight = self.weights.setdefault(f, np.zeros(2))
                    g = g - DECAY * weight
                    seen[f] = seen.get(f, 1e-6) + g * g
                    weight += RATE * g / np.sqrt(seen[f])
                held = np.zeros((2, 2))
                np.add.at(held, (labels[:-1], labels[1:]), 1)
                seen_steps += (held - pairs) ** 2
                self.steps += RATE * (held - pairs) / np.sqrt(seen_steps)
        return self


def train(pages: list[tuple[str, list[bool]]]) -> ChainModel:
    """A model from pages with one label per text block."""
    return ChainModel().fit([([features(*b) for b in blocks(page)], [int(x) for x in labels]) for page, labels in pages])


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train(labelled_pages(TRAINING_PAGES))


def extract(page: str | None, model: ChainModel) -> str:
    """Main text of a page: its blocks parted by an empty line; empty for null."""
    found = list(blocks(page or ""))
    labels = model.label([features(*b) for b in found])
    return "\n\n".join(text for (text, _, _), label in zip(found, labels) if label)


def main_text(page: str | Column, model: ChainModel | None = None) -> Column:
    """Main text of a column of pages; never null."""
    model = model or default_model()

    @F.pandas_udf("string")
    def run(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in pages:
            yield pd.Series([extract(p, model) for p in series], dtype=object)

    return run(page)


def run_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, one row each; an empty table gives none, and repeated pages the same text."""
    pages = read_corpus(spark, root, "pages")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
