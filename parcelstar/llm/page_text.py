"""The main text of web pages, by a linear-chain conditional random field over their blocks.

Each block of text is described by its ancestors (tags and the words of their class, id and role), its
length, links and punctuation. The field learns from labelled pages which blocks belong to the article
and how labels follow each other; Viterbi decoding labels the blocks of a page together.

Odd input: a null, empty or text-less page gives an empty text. Broken markup is read as far as it
makes sense: unclosed elements end with their parents, an unclosed comment or script takes the rest.
Long pages are read whole. Repeated rows get equal results, other columns are ignored.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from .crf import Chain, Features, train, viterbi
from .page_blocks import Block, Place, blocks
from .page_layouts import MARK, labelled_pages
from .texts import map_texts

SLOTS = 1 << 14


def ancestor_features(place: Place) -> list[str]:
    """The enclosing elements' tags and name words, and the nearest element by itself."""
    names = sorted(place.names - {"<html>", "<body>"})
    return [*names, *(f"in {x}" for x in [place.nearest] if x), *(f"first {x}" for x in [place.third] if x)]


def text_features(block: Block) -> list[str]:
    text, words = block.text, block.text.count(" ") + 1
    return [f"words {min(words.bit_length(), 7)}", f"linked {min(int(4 * block.linked / len(text)), 4)}",
            f"stop {text[-1] in '.!?:;'}", f"sign {text[0] in '©|»«→•'}"]


def features(pages: list[list[Block]]) -> Features:
    """Features of all blocks of some pages."""
    known: dict[Place, list[int]] = {}
    items, slots, n = [], [], 0
    for block in (b for page in pages for b in page):
        if (own := known.get(block.place)) is None:
            own = known[block.place] = [
                crc32(x.encode("utf-8", "replace")) % SLOTS for x in ancestor_features(block.place)]
        own = own + [crc32(x.encode()) % SLOTS for x in text_features(block)]
        slots += own
        items += [n] * len(own)
        n += 1
    return Features(n, np.array(items, np.int64), np.array(slots, np.int64))


def learn(pages: list[str]) -> Chain:
    """Learn from pages in which the text of the article's blocks starts with a mark."""
    read = [blocks(page) for page in pages]
    truth = [[b.text.startswith(MARK) for b in page] for page in read]
    for block in (b for page in read for b in page):
        block.text = block.text.removeprefix(MARK) or " "
    width = max(map(len, read))
    sequences, labels = np.full((len(read), width), -1), np.zeros((len(read), width), np.int64)
    at = 0
    for i, row in enumerate(truth):
        sequences[i, :len(row)] = range(at, at + len(row))
        labels[i, :len(row)] = row
        at += len(row)
    return train(["other", "article"], features(read), sequences, labels, SLOTS, steps=60)


def main_texts(pages: list[str], model: Chain) -> list[str]:
    """The article of each page, blocks joined by an empty line."""
    read = [blocks(page) for page in pages]
    scores = model.emissions(features(read))
    texts, at = [], 0
    for page in read:
        labels = viterbi(scores[at:at + len(page)], model.transitions) if page else []
        texts.append("\n\n".join(b.text for b, label in zip(page, labels) if label))
        at += len(page)
    return texts


def extract(pages: DataFrame, carry: list[str], html_col: str = "html", n_training: int = 2000) -> DataFrame:
    """The columns ``carry`` of each page with the ``text`` of its article."""
    model = learn(labelled_pages(n_training))
    return map_texts(pages, carry, html_col, "text string", lambda: lambda texts: [main_texts(texts, model)])
