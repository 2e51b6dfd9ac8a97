"""The main text of web pages, by a recurrent labeller of text blocks.

A page is read as its sequence of text blocks.  A bidirectional LSTM sees
each block's tag path and words as hashed vectors and labels every block
with the whole page in view, so a paragraph is judged by what surrounds it.
Pages carry no labels; the network learns from practice pages that put
texts of the corpus into layouts of many kinds, where it is known what is
article and what is not.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, page_blocks
from .rows import boxed, text_blocks, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SLOTS, LEAF_SLOTS, WORD_SLOTS, NUMBERS = 192, 32, 32, 4
INPUTS = PATH_SLOTS + LEAF_SLOTS + WORD_SLOTS + NUMBERS
HIDDEN = 16

# Steps of blocks that are labelled together.
BATCH_STEPS = 4096

# What sites call the parts of their pages that are not the article:
# (tags, names, words in a block).
ASIDE = [
    ("nav div ul header", "nav menu navbar navigation topnav breadcrumb breadcrumbs links", (1, 4)),
    ("header div", "header masthead site branding logo top banner", (1, 8)),
    ("footer div", "footer foot copyright bottom colophon legal", (2, 25)),
    ("aside div section", "sidebar side widget related recommended popular trending more rail", (2, 40)),
    ("div section aside", "notice cookie cookies consent gdpr alert privacy message warning modal popup overlay", (3, 40)),
    ("div aside section", "ad ads advert advertisement sponsored promo promotion banner sponsor", (2, 40)),
    ("form div", "form newsletter subscribe signup search login contact register", (1, 15)),
    ("section div ol ul", "comments comment reply replies discussion responses respond disqus", (2, 80)),
    ("div ul", "share social sharing follow tags meta byline pagination pager", (1, 8)),
]
ARTICLE = ("article main div section", "article content post entry story main text body page single prose", (1, 120))


@lru_cache(1 << 14)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed words of the whole path, and of its innermost elements."""
    out = np.zeros(PATH_SLOTS + LEAF_SLOTS, np.float32)
    for label in path:
        for word in label.split():
            out[crc32(word.encode()) % PATH_SLOTS] = 1
    for label in path[-1:]:
        out[PATH_SLOTS + crc32(label.split()[0].encode()) % LEAF_SLOTS] = 1
    return out


def block_vector(block: Block) -> np.ndarray:
    words = block.text.lower().encode().split()
    slots = np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_SLOTS
    counts = np.bincount(slots, minlength=WORD_SLOTS) / len(words)
    n = len(block.text)
    numbers = (np.log1p(n) / 8, min(1, block.linked / n), block.text[-1] in ".!?:;\"'", len(block.path) / 16)
    return np.concatenate((path_vector(block.path), counts, numbers)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Labeller:
    """A bidirectional LSTM with one output for each step."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[f"x{way}"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"h{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            # Gates start open for what is remembered.
            self.weights[f"b{way}"] = np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.1, (2 * HIDDEN, 1)).astype(np.float32)
        self.weights["bias"] = np.zeros(1, np.float32)

    def run(self, x: np.ndarray, there: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States of one direction; ``there`` marks steps that exist."""
        w, n, steps = self.weights, len(x), x.shape[1]
        drive = x @ w[f"x{way}"] + w[f"b{way}"]
        h = c = np.zeros((n, HIDDEN), np.float32)
        states = np.zeros((n, steps, HIDDEN), np.float32)
        for t in range(steps) if way == "f" else reversed(range(steps)):
            z = drive[:, t] + h @ w[f"h{way}"]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            keep = there[:, t, None]
            new = f * c + i * g
            top = np.tanh(new)
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, top, keep))
            c = np.where(keep, new, c)
            h = np.where(keep, o * top, h)
            states[:, t] = h
        return states

    def log_odds(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.run(x, there, way) for way in "fb"], 2)
        return (states @ self.weights["out"] + self.weights["bias"])[..., 0]

    def slopes(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, backwards through both directions."""
        w, traces = self.weights, {"f": [], "b": []}
        states = np.concatenate([self.run(x, there, way, traces[way]) for way in "fb"], 2)
        odds = (states @ w["out"] + w["bias"])[..., 0]
        error = (np.where(there, _sigmoid(odds) - y, 0) / there.sum()).astype(np.float32)[..., None]
        out = {"out": np.einsum("nth,nto->ho", states, error), "bias": error.sum((0, 1))}
        into = error @ w["out"].T
        for way, part in (("f", into[..., :HIDDEN]), ("b", into[..., HIDDEN:])):
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            dw = np.zeros_like(w[f"h{way}"])
            for t, h, c, i, f, o, g, top, keep in reversed(traces[way]):
                dh = dh + part[:, t]
                dhk, dck = dh * keep, dc * keep
                dnew = dck + dhk * o * (1 - top**2)
                dz = np.concatenate(
                    (dnew * g * i * (1 - i), dnew * c * f * (1 - f), dhk * top * o * (1 - o), dnew * i * (1 - g**2)), 1
                )
                dz_all[:, t] = dz
                dw += h.T @ dz
                dh = dz @ w[f"h{way}"].T + dh * ~keep
                dc = dnew * f + dc * ~keep
            out |= {f"h{way}": dw, f"b{way}": dz_all.sum((0, 1)), f"x{way}": np.einsum("nti,ntz->iz", x, dz_all)}
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 6, seed: int = 0) -> None:
        """Adam over batches of pages of like length."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = sorted(range(len(pages)), key=lambda i: len(pages[i][1]))
        batches = [order[i : i + 16] for i in range(0, len(order), 16)]
        step = 0
        for epoch in range(epochs):
            for b in rng.permutation(len(batches)):
                x, there = padded([pages[i][0] for i in batches[b]])
                y, _ = padded([pages[i][1][:, None] for i in batches[b]])
                step += 1
                for k, slope in self.slopes(x, there, y[..., 0]).items():
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.01 * (slope**2 - second[k])
                    rate = 0.02 * 0.6**epoch / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
                    self.weights[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and which of their steps exist."""
    steps = max(map(len, pages))
    x = np.zeros((len(pages), steps, pages[0].shape[1]), np.float32)
    there = np.zeros((len(pages), steps), bool)
    for i, page in enumerate(pages):
        x[i, : len(page)], there[i, : len(page)] = page, True
    return x, there


def practice_page(rng: random.Random, texts: list[list[str]]) -> tuple[str, list[bool]]:
    """A page of a made-up layout, and for each block if it is article."""
    labels: list[bool] = []

    def text(low: int, high: int) -> str:
        words: list[str] = []
        n = min(high, int(low * (high / low) ** rng.random()) + 1)
        while len(words) < n:
            words += rng.choice(texts)
        return " ".join(words[:n])

    def element(tag: str, inside: str, names: str = "") -> str:
        name = f' {rng.choice(["class", "class", "id"])}="{names}"' if names else ""
        end = "" if tag in ("p", "li") and rng.random() < 0.15 else f"</{tag}>"
        return f"<{tag}{name}>{inside}{end}"

    def block(tags: str, low: int, high: int, article: bool, link: float) -> str:
        labels.append(article)
        inside = text(low, high)
        if rng.random() < link:
            inside = f'<a href="/x">{inside}</a>'
        elif rng.random() < 0.2:
            inside = f"<b>{inside}</b>"
        return element(rng.choice(tags.split()), inside)

    def names_of(names: str) -> str:
        return rng.choice(["-", " ", "_"]).join(rng.sample(names.split(), rng.choice([1, 1, 2])))

    def aside(part: tuple | None = None) -> str:
        tags, names, (low, high) = part or rng.choice(ASIDE)
        tag = rng.choice(tags.split())
        plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        blocks = "li" if tag in ("ul", "ol") else rng.choice(["p div", "li", "h3 p", "p", "button label"][: 4 + (tag == "form")])
        named = "" if plain else names_of(names)
        if rng.random() < 0.25:
            # Text right inside the element.
            labels.append(False)
            return element(tag, text(low, high), named)
        many = rng.randrange(1, 7)
        inside = "".join(block(blocks, low, high, False, 0.7 if high < 10 else 0.15) for _ in range(many))
        return element(tag, element("ul", inside) if blocks == "li" and tag not in ("ul", "ol") else inside, named)

    def article() -> str:
        tags, names, (low, high) = ARTICLE
        out = [block("h1 h1 h2", 1, 14, True, 0.05)] if rng.random() < 0.9 else []
        for _ in range(rng.choice([0, 1, 2, 4, 8, 16, 30])):
            kind = rng.random()
            if kind < 0.86:
                out.append(block("p p p p p p div pre blockquote", low, high, True, 0.03))
            elif kind < 0.91:
                out.append(block("h2 h3", 1, 8, True, 0.03))
            elif kind < 0.95:
                out.append(element("ul", "".join(block("li", 1, 30, True, 0.1) for _ in range(rng.randrange(1, 6)))))
            else:
                out.append(aside())
        tag = rng.choice(tags.split())
        inside = element(tag, "".join(out), "" if tag in ("article", "main") and rng.random() < 0.6 else names_of(names))
        return element("div", inside, rng.choice(["", "container", "wrapper", "row", "layout"])) if rng.random() < 0.3 else inside

    before = [aside(ASIDE[i]) for i in (0, 1, 4, 5) if rng.random() < 0.5]
    body = "".join([*before, article(), *(aside() for _ in range(rng.randrange(4)))])
    return f"<html><head><title>t</title></head><body>{body}</body></html>", labels


def practised(texts: list[list[str]], pages: int = 1200, seed: int = 0) -> Labeller:
    """A labeller trained on practice pages made of ``texts``."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        source, labels = practice_page(rng, texts)
        vectors = [block_vector(b) for b in page_blocks(source)]
        if vectors and len(vectors) == len(labels):
            rows.append((np.stack(vectors), np.array(labels, np.float32)))
    labeller = Labeller(seed)
    labeller.fit(rows, seed=seed)
    return labeller


def main_texts(labeller: Labeller, sources: list[str]) -> list[str]:
    """The article of each page: its blocks in order, parted by blank lines."""
    pages = [page_blocks(s) for s in sources]
    out = [""] * len(pages)
    batch: list[int] = []
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for k, i in enumerate(order):
        batch.append(i)
        if k + 1 == len(order) or len(pages[order[k + 1]]) * (len(batch) + 1) > BATCH_STEPS:
            x, there = padded([np.stack([block_vector(b) for b in pages[j]]) for j in batch])
            for j, odds in zip(batch, labeller.log_odds(x, there), strict=True):
                out[j] = "\n\n".join(b.text for b, o in zip(pages[j], odds, strict=False) if o > 0)
            batch = []
    return out


def extract_main_text(
    pages: DataFrame, *, practice_texts: int = 300, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out by the labeller; scripts, styles and markup are no
    text.  Practice pages borrow their words from the ``practice_texts``
    pages with the lowest hashes of id and html, so the model is the same on
    every run.  A null or empty page has an empty text."""
    full = pages.where(F.length(html_col) > 0).select(
        F.xxhash64(id_col, html_col).alias("at"), F.col(html_col).alias("html")
    )
    # First the hashes alone, so that no task sends pages that are not used.
    lowest = F.broadcast(full.select("at").distinct().orderBy("at").limit(practice_texts))
    borrowed = full.join(lowest, "at").groupBy("at").agg(F.min("html")).orderBy("at").collect()
    texts = [b.text.split() for _, source in borrowed for b in page_blocks(source)]
    labeller = practised(texts or [["text"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sources in text_blocks(batches, "html"):
            texts = main_texts(labeller, [s.decode() for s in sources])
            yield pa.record_batch([block.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    boxes = pages.select(boxed(pages.drop(html_col)), F.col(html_col).alias("html"))
    found = boxes.mapInArrow(run, boxes.select("row", F.lit("").alias("text")).schema)
    names = [c for c in pages.columns if c != html_col]
    return unboxed(found, names, text=F.col("text"), n_chars=F.char_length("text").cast("long"))
