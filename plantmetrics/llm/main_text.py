"""Main text of web pages by a recurrent block labeller.

A page is read as its sequence of text blocks. Each block is a vector of its place in
the markup and its hashed words; a bidirectional LSTM reads the whole sequence, so
every block is judged by what stands before and after it. The labeller is trained on
pages whose markup names its parts (articles, menus, footers and so on).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the labeller is trained on at most, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 100, 50_000

UNREAD = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "textarea", "select", "option"}
BREAKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track"}
#: Tags and words of class, id and role that name a page's parts.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "header"}
ASIDE_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies discussion disqus footer gdpr header login menu modal nav navbar navigation newsletter notice
    popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
MAIN_TAGS, MAIN_WORDS = {"article", "main"}, {"article", "entry", "main", "post", "story"}
PATH, WORDS = 16, 16
FEATURES = 2 + 3 + PATH + WORDS + 3


class PageBlocks(HTMLParser):
    """Collects a page's text blocks: text without white space at the ends, its vector, and the part it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag; part: 1 main text, 0 unnamed, below 0 the number of parts beside the text around it; and the article that
        # stands inside such a part, counted from 1, or 0.
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.enclosed = 0
        self.unread = ""
        self.pieces: list[str] = []
        self.linked, self.in_link = 0, False
        self.texts: list[str] = []
        self.vectors: list[np.ndarray] = []
        self.parts: list[int] = []
        self.articles: list[int] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_option()
        if self.unread:
            return
        if tag in UNREAD:
            self.unread = tag
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BREAKS:
            self.end_block()
            if self.open[-1][0] == "p" or self.open[-1][0] == tag in ("li", "tr", "td", "dt", "dd"):
                self.open.pop()  # these end where the next one begins
            if tag not in VOID:
                around, article = self.open[-1][1:]
                if tag in MAIN_TAGS and around < 0:
                    article = self.enclosed = self.enclosed + 1
                self.open.append((tag, self.part(tag, attrs), article))

    def part(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        named = {word for name, value in attrs if name in ("class", "id", "role") for word in re.split(r"[^a-z]+", (value or "").lower())}
        around = self.open[-1][1]
        if tag == "header" and around > 0 and not named & ASIDE_WORDS - {"header"}:
            return around  # an article's own heading
        if tag in ASIDE_TAGS or named & ASIDE_WORDS and tag not in ("body", "html") and tag not in MAIN_TAGS:
            return min(around, 0) - 1
        return 1 if tag in MAIN_TAGS or around >= 0 and named & MAIN_WORDS else around

    def end_option(self) -> None:
        """An option needs no end tag: it ends with the next tag of any kind."""
        self.unread = "" if self.unread == "option" else self.unread

    def handle_endtag(self, tag: str) -> None:
        self.end_option()
        if self.unread:
            self.unread = "" if tag == self.unread else self.unread
        elif tag == "a":
            self.in_link = False
        elif tag in BREAKS:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if at:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append(data)
            self.linked += len(data) if self.in_link else 0

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            text = " ".join(words)
            tag, part, article = self.open[-1]
            vector = np.zeros(FEATURES)
            vector[2], vector[3], vector[4] = tag[:1] == "h" and tag[1:].isdigit(), tag == "p", tag == "li"
            for name, *_ in self.open[1:]:
                vector[5 + crc32(name.encode()) % PATH] += 0.3
            hashed = np.bincount([crc32(word.encode("utf-8", "replace")) % WORDS for word in words], minlength=WORDS)
            vector[5 + PATH:5 + PATH + WORDS] = hashed / len(words)
            vector[-3:] = math.log(len(text)) / 5, min(1, self.linked / len(text)), text[-1] in ".!?:;\"'"
            self.texts.append(text)
            self.vectors.append(vector)
            self.parts.append(part)
            self.articles.append(article)
        self.pieces, self.linked = [], 0

    def settle_parts(self) -> None:
        """Decides on articles inside a part beside the text, such as a form around the whole page.

        One that holds most of the text is main text; text in further parts beside it doesn't count.
        """
        sizes = [len(text) if part > -2 else 0 for text, part in zip(self.texts, self.parts)]
        held = np.bincount(self.articles, sizes, self.enclosed + 1)
        for i, (part, article) in enumerate(zip(self.parts, self.articles)):
            self.parts[i] = -1 if part < 0 or article and 2 * held[article] <= held.sum() else part
            self.vectors[i][:2] = self.parts[i] > 0, self.parts[i] < 0

    @classmethod
    def of(cls, html: str) -> PageBlocks:
        page = cls()
        page.feed(html)
        page.close()
        page.end_block()
        if page.texts:
            page.settle_parts()
        return page


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _run_lstm(weights: np.ndarray, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over (step, page, feature); steps outside a page's mask keep the state."""
    size = weights.shape[1] // 4
    hidden = cell = np.zeros((inputs.shape[1], size))
    states, trace = [], []
    for x, on in zip(inputs, mask[:, :, None]):
        joined = np.concatenate([x, hidden, np.ones((len(x), 1))], axis=1)
        gates = joined @ weights
        keep, write, out = np.split(_sigmoid(gates[:, :3 * size]), 3, axis=1)
        new = np.tanh(gates[:, 3 * size:])
        next_cell = keep * cell + write * new
        trace.append((joined, keep, write, out, new, cell, np.tanh(next_cell), on))
        hidden, cell = np.where(on, out * np.tanh(next_cell), hidden), np.where(on, next_cell, cell)
        states.append(hidden)
    return np.stack(states), trace


def _lstm_gradient(weights: np.ndarray, trace: list, above: np.ndarray) -> np.ndarray:
    """Gradient of the weights from the gradient of the hidden states."""
    size, total = weights.shape[1] // 4, np.zeros_like(weights)
    hidden = cell = np.zeros_like(above[0])
    for (joined, keep, write, out, new, before, squashed, on), direct in zip(reversed(trace), above[::-1]):
        hidden = hidden + direct
        live = hidden * on
        inner = cell * on + live * out * (1 - squashed**2)
        gates = np.concatenate([inner * before * keep * (1 - keep), inner * new * write * (1 - write),
                                live * squashed * out * (1 - out), inner * write * (1 - new**2)], axis=1)
        total += joined.T @ gates
        hidden = hidden * ~on + (gates @ weights.T)[:, -1 - size:-1]
        cell = cell * ~on + inner * keep
    return total


@dataclass
class BlockLabeller:
    """Weights of both reading directions and of the output."""

    forward: np.ndarray
    backward: np.ndarray
    output: np.ndarray

    @classmethod
    def new(cls, size: int = 12, seed: int = 3) -> BlockLabeller:
        draw = np.random.default_rng(seed)
        return cls(*(draw.normal(0, 0.15, (FEATURES + size + 1, 4 * size)) for _ in range(2)), np.zeros(2 * size + 1))

    def run(self, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of main text by step and page. Padding stands at the end, where the backward reader only waits."""
        ahead, trace = _run_lstm(self.forward, inputs, mask)
        back, back_trace = _run_lstm(self.backward, inputs[::-1], mask[::-1])
        states = np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1))], axis=2)
        return _sigmoid(states @ self.output), (trace, back_trace, states)

    def main_blocks(self, pages: list[PageBlocks]) -> Iterator[np.ndarray]:
        """Whether each block of each page is main text."""
        for at in range(0, len(pages), 64):
            some = pages[at:at + 64]
            inputs, mask = padded(some)
            found = self.run(inputs, mask)[0] >= 0.5 if len(inputs) else np.zeros((0, len(some)), bool)
            yield from (found[:len(page.texts), i] for i, page in enumerate(some))


def padded(pages: list[PageBlocks]) -> tuple[np.ndarray, np.ndarray]:
    steps = max((len(page.texts) for page in pages), default=0)
    inputs, mask = np.zeros((steps, len(pages), FEATURES)), np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        if page.texts:
            inputs[:len(page.texts), i] = page.vectors
            mask[:len(page.texts), i] = True
    return inputs, mask


def train_labeller(pages: list[PageBlocks], steps: int = 80, rate: float = 0.03, seed: int = 5) -> BlockLabeller:
    """Trains on blocks whose part the markup names; without any, the labeller keeps every block.

    In each step some pages lose the names of their parts, so that blocks are also
    told apart by their words and neighbours. On others the parts of some blocks are
    swapped along with the answer, so that a named part outweighs how its text looks.
    """
    model, draw = BlockLabeller.new(), np.random.default_rng(seed)
    pages = [page for page in pages if any(page.parts)]
    if not pages:
        return model
    inputs, mask = padded(pages)
    part = inputs[:, :, 0] - inputs[:, :, 1]
    weights = [model.forward, model.backward, model.output]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        swapped = np.where((draw.random(part.shape) < 0.2) & (draw.random(part.shape[1]) < 0.5), -part, part)
        named = (draw.random(part.shape[1]) < 0.7) | (swapped != part).any(axis=0)
        seen = inputs.copy()
        seen[:, :, 0], seen[:, :, 1] = (swapped > 0) & named, (swapped < 0) & named
        found, (trace, back_trace, states) = model.run(seen, mask)
        error = (found - (swapped > 0)) * (mask & (swapped != 0)) / max(1, (mask & (swapped != 0)).sum())
        size = (len(model.output) - 1) // 2
        above = error[:, :, None] * model.output
        slopes = [_lstm_gradient(model.forward, trace, above[:, :, :size]),
                  _lstm_gradient(model.backward, back_trace, above[::-1, :, size:-1]), np.einsum("tp,tph->h", error, states)]
        for weight, slope, m, s in zip(weights, slopes, mean, spread):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_labeller(pages: DataFrame, most: int = SAMPLE) -> BlockLabeller:
    """Trains on an even sample of at most ``most`` pages of ``page_id`` and ``html``, each of bounded length."""
    sample = (pages.where(F.length("html") <= SAMPLE_CHARS).select("page_id", "html")
              .orderBy(F.xxhash64("page_id"), "html").limit(most).collect())
    return train_labeller([PageBlocks.of(row.html) for row in sample])


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """Main text of a page's whole html: its blocks in order, one per line. Null and pages without any give an empty text.

    Character references are decoded and white space within a block is one space.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = []
        for at in range(0, len(sources), 64):
            pages = [PageBlocks.of(html.as_py() or "") for html in sources[at:at + 64]]
            texts += ["\n".join(text for text, main in zip(page.texts, found) if main)
                      for page, found in zip(pages, labeller.main_blocks(pages))]
        return pa.array(texts, pa.string())

    return extract(html)
