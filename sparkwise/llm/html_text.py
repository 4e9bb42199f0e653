"""Main text of web pages by a linear-chain conditional random field.

A page becomes its leaf blocks: runs of text between block-level tags, each with the
tags and class names around it.  The field labels the blocks in page order as main
text or not, from features of the text and of its surroundings and from the label
before; Viterbi decoding picks the best sequence.  The weights are trained on pages
whose main text is known.

Character references are decoded, white space inside a block becomes one space, and
the chosen blocks are joined by one space.  Nothing else is dropped or cut.

Defined results: a null or empty page, or one without main text, gives an empty
text.  Repeated rows give equal texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parts of a formula that hold its text; each is a word of its own.
FORMULA_TOKENS = frozenset("mi mn mo ms mtext".split())
# Tags that leave a line of text unbroken.
INLINE = FORMULA_TOKENS | frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "annotation annotation-xml maction math merror mfrac mmultiscripts mover mpadded mphantom mprescripts "
    "mroot mrow mspace msqrt mstyle msub msubsup msup mtable mtd mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Annotations repeat a formula in another notation, which browsers do not show.
HIDDEN = frozenset(
    "annotation annotation-xml head iframe noscript object script style svg template textarea title".split()
)
# All other tags end an open head, whose own end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag of the first kind ends an open one of the second.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table ul".split()
)
WORD = re.compile(r"[a-z]+")
NEAREST = 4
HASH_SIZE = 1 << 14

TRAIN_PAGES = 2000
ROUNDS = 12


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, tuple(name for _, name in self.open if name), self.linked))
            self.parts = []
        self.linked = 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag == "body":
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self._end_head()
        if tag in FORMULA_TOKENS and self.parts:
            self.parts.append(" ")
        if tag in ENDS_PARAGRAPH:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == "p":
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        shown = "" if tag in INLINE else " ".join([tag, *("." + w for w in WORD.findall(names))])
        self.open.append((tag, shown))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of visible text of a page, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def _features(block: Block, place: int, count: int) -> list[str]:
    text = block.text
    words = text.split()
    found = [
        "always",
        f"words{min(len(words).bit_length(), 7)}",
        f"links{min(4, 4 * block.linked // max(1, len(text)))}",
        f"stops{min(3, sum(text.count(c) for c in '.!?'))}",
        f"end{text[-1] in '.!?:;'}",
        f"depth{min(len(block.path), 8)}",
        "first" if place == 0 else "last" if place == count - 1 else "inside",
    ]
    for up, level in enumerate(reversed(block.path)):
        for name in level.split():
            found.append(f"in {name}")
            if up < NEAREST:
                found.append(f"{up} {name}")
    return list(dict.fromkeys(found))


def feature_slots(blocks: list[Block]) -> list[np.ndarray]:
    """Hashed features of each block."""
    from zlib import crc32

    return [
        np.array([crc32(f.encode()) % HASH_SIZE for f in _features(b, k, len(blocks))])
        for k, b in enumerate(blocks)
    ]


class Field(NamedTuple):
    """Weights for main text against the rest, by feature slot and by pair of neighbouring labels."""

    slots: np.ndarray
    steps: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.slots[f].sum() for f in features])

    def labels(self, features: list[np.ndarray]) -> list[bool]:
        """The best label sequence (Viterbi)."""
        steps = self.steps.tolist()
        no, yes, back = 0.0, 0.0, []
        for k, score in enumerate(self.scores(features).tolist()):
            if k:
                to_no = (no + steps[0][0], yes + steps[1][0])
                to_yes = (no + steps[0][1], yes + steps[1][1])
                back.append((to_no[1] > to_no[0], to_yes[1] > to_yes[0]))
                no, yes = max(to_no), max(to_yes)
            yes += score
        label = yes > no
        labels = [label]
        for origin in reversed(back):
            label = origin[label]
            labels.append(label)
        return labels[::-1] if features else []


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text for each block, and expected counts of label pairs (forward-backward)."""
    n = len(scores)
    node = np.stack([np.zeros(n), scores], axis=1)
    forward, backward = node.copy(), np.zeros((n, 2))
    for k in range(1, n):
        forward[k] += np.logaddexp(forward[k - 1, 0] + steps[0], forward[k - 1, 1] + steps[1])
    for k in range(n - 2, -1, -1):
        onward = node[k + 1] + backward[k + 1]
        backward[k] = np.logaddexp(steps[:, 0] + onward[0], steps[:, 1] + onward[1])
    total = np.logaddexp(*forward[-1])
    pairs = np.zeros((2, 2))
    for k in range(1, n):
        pairs += np.exp(forward[k - 1][:, None] + steps + (node[k] + backward[k])[None] - total)
    return np.exp(forward[:, 1] + backward[:, 1] - total), pairs


def fit(pages: list[tuple[list[np.ndarray], np.ndarray]], rounds: int = ROUNDS, rate: float = 0.5) -> Field:
    """Maximise the likelihood of labelled pages by adaptive gradient steps, page after page."""
    slots, steps = np.zeros(HASH_SIZE), np.zeros((2, 2))
    slot_sums, step_sums = np.full(HASH_SIZE, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        for features, labels in pages:
            chance, pairs = _expected(Field(slots, steps).scores(features), steps)
            at = np.concatenate(features)
            pull = np.repeat(labels - chance, [len(f) for f in features])
            slope = np.bincount(at, pull, HASH_SIZE)
            used = np.unique(at)
            slope = slope[used] - 1e-3 * slots[used]
            slot_sums[used] += slope**2
            slots[used] += rate * slope / np.sqrt(slot_sums[used])
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            slope = seen - pairs - 1e-3 * steps
            step_sums += slope**2
            steps += rate * slope / np.sqrt(step_sums)
    return Field(slots, steps)


def train(labelled: DataFrame, pages: int = TRAIN_PAGES) -> Field:
    """Fit a field on at most ``pages`` labelled pages (html, main: the texts of its main blocks)."""
    order = F.xxhash64("html")
    examples = []
    for row in labelled.where("html is not null").orderBy(order).limit(pages).collect():
        blocks = leaf_blocks(row["html"])
        if blocks:
            main = {" ".join(text.split()) for text in row["main"]}
            examples.append((feature_slots(blocks), np.array([b.text in main for b in blocks], np.int64)))
    return fit(examples)


def main_text(html: str | None, field: Field) -> str:
    """The main text of one page."""
    blocks = leaf_blocks(html or "")
    return " ".join(b.text for b, main in zip(blocks, field.labels(feature_slots(blocks))) if main)


def extracted(pages: DataFrame, field: Field) -> DataFrame:
    """page_id, url, main text and its length in code points."""
    shared = pages.sparkSession.sparkContext.broadcast((field.slots, field.steps))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Field(*shared.value)
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            arrays = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    columns = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
