"""Main text of web pages: a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.blocks import Block, page_blocks
from flowmart.llm.inputs import table
from flowmart.llm.labelled_pages import labelled_pages

TRAINING_PAGES, STEPS, RATE, DECAY = 400, 150, 0.1, 1e-4


def features(block: Block) -> list[str]:
    """What the elements around a block are and are called, and what kind of text it holds."""
    text, inner = block.text, block.inner
    size = len(text)
    found = set(inner.around) if inner else set()
    if inner and inner.above:
        found.add(f"under {'named ' * inner.above.named}{inner.above.name}")
    found |= {f"leaf {inner.name}" if inner else "no leaf", f"size {min(size, 1000).bit_length()}", f"linked {4 * min(block.linked, size) // size}"}
    found |= {f"ends {'stop' if text[-1] in '.!?:;,' else 'open'}", f"commas {min(3, text.count(','))}"}
    return sorted(found | {"sign"} if text[0] in "©|»·" else found)


@dataclass(frozen=True)
class BlockTagger:
    """Weights of the features for "main text" and of the steps from one block's state to the next."""

    weights: dict[str, float]
    steps: np.ndarray

    def main(self, blocks: list[Block]) -> list[bool]:
        """The likeliest states of all blocks together, by Viterbi decoding."""
        (stay, start), (end, go_on) = self.steps.tolist()
        other = main = 0.0
        back = []
        for n, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in features(block))
            if n:
                back.append((end + main > stay + other, go_on + main > start + other))
                other, main = max(stay + other, end + main), max(start + other, go_on + main)
            main += own
        states = [main > other] if blocks else []
        for before in reversed(back):
            states.append(before[states[-1]])
        return states[::-1]


def label(block: Block) -> bool:
    return block.inner is not None and block.inner.label == "main"


def train(pages: list[str]) -> BlockTagger:
    """Fit by gradient ascent on the likelihood of the blocks' labels, all pages in step."""
    pages = [b for b in map(page_blocks, pages) if b]
    found = [[features(b) for b in blocks] for blocks in pages]
    names = {f: i for i, f in enumerate(sorted({f for page in found for block in page for f in block}))}
    longest = max(map(len, pages))
    truth, there = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(found):
        for t, block in enumerate(page):
            truth[i, t], there[i, t] = label(pages[i][t]), True
    given = np.zeros((int(there.sum()), len(names)), np.float32)
    for row, block in zip(given, (block for page in found for block in page)):
        row[[names[f] for f in block]] = 1
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    both = there[:, 1:]
    seen_steps = np.array([[np.sum(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    momentum = [np.zeros_like(weights), np.zeros_like(steps)]
    scale = [np.zeros_like(weights), np.zeros_like(steps)]
    for step in range(1, STEPS + 1):
        own = np.zeros((*there.shape, 2))
        own[there, 1] = given @ weights.astype(np.float32)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            on = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], on, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = own[:, t + 1] + behind[:, t + 1]
            back = np.logaddexp(later[:, :1] + steps[:, 0], later[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(there[:, t + 1, None], back, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        expected = np.exp(ahead + behind - total)[:, :, 1]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[..., None]) * both[:, :, None, None]
        slopes = [given.T @ (truth - expected)[there].astype(np.float32) / len(pages) - DECAY * weights, (seen_steps - pairs.sum(axis=(0, 1))) / len(pages) - DECAY * steps]
        for x, slope, m, s in zip((weights, steps), slopes, momentum, scale):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            x += RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return BlockTagger({f: float(weights[i]) for f, i in names.items()}, steps)


@functools.cache
def default_tagger() -> BlockTagger:
    """The model trained on the labelled pages of this package, once per process."""
    return train(labelled_pages(TRAINING_PAGES))


def main_text(html: str | None, tagger: BlockTagger) -> str:
    """The blocks of the article joined by spaces; empty if there is none."""
    blocks = page_blocks(html)
    return " ".join(b.text for b, main in zip(blocks, tagger.main(blocks)) if main)


def extract_main_text(pages: DataFrame, tagger: BlockTagger, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``text`` (replaced if it exists).

    Every row stays; a null or empty page and one without an article give an empty text.
    """

    @F.arrow_udf("string")
    def extracted(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), tagger) for page in batch), pa.string())

    return pages.withColumn(text, extracted(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, default_tagger())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
