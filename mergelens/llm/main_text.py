"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A block is described by the elements around it and by its text; the chain knows that article blocks tend to follow
each other. The field is trained on labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.html_blocks import Block, leaf_blocks
from mergelens.llm.labelled_pages import labelled_page
from mergelens.llm.rows import add_columns, whole_text

#: Pages of the corpus that lend their text to the labelled pages.
SAMPLE = 200
#: Labelled pages, and how often training goes through them.
TRAINING_PAGES, EPOCHS = 1500, 6
FILLER = ["A short line", "This is a sentence of ordinary length, which ends with a full stop.",
          "Two sentences stand here. The second of them is a little longer than the first, as happens in articles."]


def features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [*block.around, *(f"near {name}" for name in block.nearest), "any",
            f"words {min(6, int(math.log2(words)))}", f"linked {round(3 * block.linked)}",
            "stop" if block.text[-1] in ".!?…\"”" else "no stop"]


class Field:
    """Weights of the features for article (positive) against the rest, and of the steps between labels."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, blocks: list[list[str]]) -> np.ndarray:
        weight = self.weights.get
        return np.array([sum(weight(name, 0.0) for name in names) for names in blocks])

    def train(self, pages: list[tuple[list[list[str]], list[bool]]], rng: random.Random) -> Field:
        """Raise the likelihood of the labels by stochastic gradient steps of falling size."""
        for epoch in range(EPOCHS):
            rng.shuffle(pages)
            rate = 0.2 / (1 + epoch)
            for blocks, labels in pages:
                wanted = np.array(labels, int)
                single, double = self.marginals(self.scores(blocks))
                for names, slope in zip(blocks, (rate * (wanted - single)).tolist(), strict=True):
                    if abs(slope) > 1e-4:
                        for name in names:
                            self.weights[name] = self.weights.get(name, 0.0) + slope
                seen = np.zeros((2, 2))
                np.add.at(seen, (wanted[:-1], wanted[1:]), 1)
                self.steps += rate * 0.1 * (seen - double)
        return self

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each block is article, and expected number of each step, by forward and backward sums."""
        size, steps = len(scores), np.exp(self.steps)
        own = np.stack([np.ones(size), np.exp(np.clip(scores, -30, 30))], axis=1)
        forward, backward = np.empty((size, 2)), np.ones((size, 2))
        forward[0] = own[0] / own[0].sum()
        for i in range(1, size):
            now = forward[i - 1] @ steps * own[i]
            forward[i] = now / now.sum()
        for i in range(size - 2, -1, -1):
            now = steps @ (own[i + 1] * backward[i + 1])
            backward[i] = now / now.sum()
        both = forward * backward
        pairs = forward[:-1, :, None] * steps * (own[1:] * backward[1:])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def decode(self, blocks: list[list[str]]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (stay, start), (end, go_on) = self.steps.tolist()
        other, article, came = 0.0, 0.0, []
        for i, score in enumerate(self.scores(blocks).tolist()):
            if i == 0:
                article = score
                continue
            from_article = (other + stay < article + end, other + start < article + go_on)
            came.append(from_article)
            other, article = max(other + stay, article + end), max(other + start, article + go_on) + score
        labels = [article > other] if blocks else []
        for from_article in reversed(came):
            labels.append(from_article[labels[-1]])
        return labels[::-1]


def train_field(pages: DataFrame, html_col: str = "html", seed: int = 7) -> Field:
    """A field trained on labelled pages that carry the text of at most ``SAMPLE`` different pages, those with the
    smallest hashes, so that the same pages always give the same field."""
    hashed = pages.select(whole_text(html_col).alias("html")).withColumn("hash", F.xxhash64("html"))
    chosen = [r[0] for r in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE).collect()]
    rows = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").select(
        "html").collect()
    texts = [block.text for row in rows for block in leaf_blocks(row[0])] or FILLER
    rng = random.Random(seed)
    made = []
    for _ in range(TRAINING_PAGES):
        html, labels = labelled_page(texts, rng)
        made.append(([features(b) for b in leaf_blocks(html)], labels))
    return Field().train(made, rng)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", field: Field | None = None,
                      keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the article text of each whole page: its blocks in order, joined by blanks.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows and keys stay as they are; an
    input column called ``text_col`` is replaced. ``keep`` names the input columns to return (default: all).
    """
    sent = pages.sparkSession.sparkContext.broadcast(field or train_field(pages, html_col))

    def article(html: str) -> str:
        blocks = leaf_blocks(html)
        labels = sent.value.decode([features(b) for b in blocks])
        return " ".join(b.text for b, wanted in zip(blocks, labels, strict=True) if wanted)

    return add_columns(pages, [whole_text(html_col)], [T.StructField(text_col, T.StringType())],
                       lambda: lambda pages: [pa.array(map(article, pages), pa.string())], keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page its URL, main text and length."""
    return extract_main_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))
