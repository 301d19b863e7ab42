"""Language identification word by word, for texts that switch between languages.

A linear-chain conditional random field labels the words of a text: affixes, character n-grams and
membership in small learned word lists speak for a language, learned transitions keep neighbours
together, and forward-backward gives each word's probabilities. A text's language is the one with the
largest mean probability over its words, which is also its score.

Training texts carry one label each. They are bounded: about ``per_language`` texts of each language, or
an equal share of ``max_training`` where there are many languages, but at least one. They are picked by a
hash of the id, and stretches of their words are spliced into sequences that switch language, so that
transitions can be learned.

Odd input: a null text, or one without a letter, is ``und`` with score 0, as is every text when there
is nothing to learn from. Texts with a null label are not learned from. Long texts are read whole, in
rows of ``WIDTH`` words. Repeated rows get equal results, other columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .crf import Chain, Features, forward_backward, in_rows, train
from .tables import stored
from .texts import map_texts

WIDTH = 64
SLOT_BITS = 15
UNKNOWN = "und"
NOTHING = -(1 << 40)
#: Words kept in memory with their scores, in each task.
KNOWN_WORDS = 500_000


def letters(token: str) -> str:
    return token.lower() if token.isalpha() else "".join(filter(str.isalpha, token.lower()))


def word_features(words: list[str], lexicons: dict[str, frozenset]) -> Features:
    """Features of words (none empty): n-grams of two and three characters with the word's edges,
    prefixes and suffixes of three, and the languages whose list has the word."""
    text = "".join(f"^{w}$" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    items, slots = [], []
    key = codes
    for n in (2, 3, 4):
        key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        at = np.flatnonzero(left[:len(key)] >= n)
        if n == 4:
            at = at[(left[at] == 4) | (left[at] == sizes[owner[at]])]
        mixed = key[at] * np.uint64(0xD6E8FEB86659FD93)
        items.append(owner[at])
        slots.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    # The last slots stand for the word lists.
    for i, name in enumerate(sorted(lexicons)):
        listed = [j for j, w in enumerate(words) if w in lexicons[name]]
        items.append(np.repeat(np.array(listed, np.int64), 3))
        slots.append(np.full(3 * len(listed), (1 << SLOT_BITS) + i))
    return Features(len(words), np.concatenate(items), np.concatenate(slots))


def word_lists(texts: list[tuple[str, list[str]]], size: int = 200) -> dict[str, frozenset]:
    """Per language, the most frequent words that are at least four times rarer in the others."""
    counts: dict[str, Counter] = {}
    for name, words in texts:
        counts.setdefault(name, Counter()).update(words)
    totals = {name: max(c.total(), 1) for name, c in counts.items()}
    lists = {}
    for name, own in sorted(counts.items()):
        own_words = (w for w, n in own.most_common(5 * size) if n > 2 and all(
            n / totals[name] >= 4 * c[w] / totals[other] for other, c in counts.items() if other != name))
        lists[name] = frozenset(w for w, _ in zip(own_words, range(size)))
    return lists


def spliced(texts: list[tuple[str, list[str]]], n_rows: int, seed: int = 2) -> list[list[tuple[str, str]]]:
    """Sequences of (word, language), each made of one to four stretches of different texts."""
    rng = np.random.default_rng(seed)
    by_name: dict[str, list[list[str]]] = {}
    for name, words in texts:
        by_name.setdefault(name, []).append(words)
    names, rows = sorted(by_name), []
    for _ in range(n_rows):
        row: list[tuple[str, str]] = []
        parts = int(rng.choice([1, 1, 2, 4]))
        for _ in range(parts):
            name = names[rng.integers(len(names))]
            words = by_name[name][rng.integers(len(by_name[name]))]
            start = int(rng.integers(max(1, len(words) - WIDTH // parts)))
            row += [(w, name) for w in words[start:start + WIDTH // parts]]
        rows.append(row)
    return rows


def learn_from(texts: list[tuple[str, str]], n_rows: int = 1200) -> tuple[Chain, dict[str, frozenset]] | None:
    """Learn from (language, text) pairs."""
    read = [(name, [w for w in map(letters, text.split()) if w]) for name, text in texts]
    read = [x for x in read if x[1]]
    if not read:
        return None
    lists, rows = word_lists(read), spliced(read, n_rows)
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for row in rows for w, _ in row))}
    names = sorted({name for name, _ in read})
    sequences, truth = np.full((len(rows), WIDTH), -1), np.zeros((len(rows), WIDTH), np.int64)
    for i, row in enumerate(rows):
        sequences[i, :len(row)] = [numbers[w] for w, _ in row]
        truth[i, :len(row)] = [names.index(name) for _, name in row]
    return train(names, word_features([*numbers], lists), sequences, truth, (1 << SLOT_BITS) + len(names)), lists


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
          per_language: int = 250, max_training: int = 5000):
    """A model of the languages in ``label_col``; None without a labelled text with a letter."""
    named = docs.select(F.col(label_col).alias("_label"), F.col(id_col).alias("_id"), F.col(text_col).alias("_body"))
    # Texts are picked by id first, so that only those picked leave the scan.
    labelled = stored(named.filter(F.col("_label").isNotNull() & F.col("_body").rlike(r"\p{L}")).select(
        "_label", "_id"), "labelled")
    sizes = labelled.groupBy("_label").count().withColumn("_share", F.lit(1.5 * per_language) / F.col("count"))
    quota = max(1, max_training // max(1, sizes.count()))
    draw = F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) / 1_000_003
    drawn = labelled.join(sizes, "_label").filter(draw < F.col("_share")).select("_label", "_id").distinct()

    def shared_out(rows, *order):
        rank = F.row_number().over(Window.partitionBy("_label").orderBy(draw, *order))
        return rows.withColumn("_rank", rank).filter(F.col("_rank") <= quota).drop("_rank")

    rows = named.filter(F.col("_label").isNotNull() & F.col("_body").rlike(r"\p{L}")).join(
        F.broadcast(shared_out(drawn, "_id")), ["_label", "_id"], "left_semi")
    rows = shared_out(rows, "_id", "_body").select("_label", "_body").collect()  # an id may have several texts
    return learn_from(sorted((r["_label"], r["_body"]) for r in rows))


def labeller(model: Chain, lists: dict[str, frozenset]):
    """A function from texts to the language and score of each. Tokens with digits only count where a
    text has no other word."""
    known: dict[str, int] = {}
    table = np.zeros((0, len(model.labels)), np.float32)

    def label(texts: list[str]) -> list:
        nonlocal known, table
        if len(known) > KNOWN_WORDS:
            known, table = {}, table[:0]
        tokens = [text.split() for text in texts]
        spelled = {t: letters(t) for t in set().union(*tokens).difference(known)}
        known.update(dict.fromkeys(spelled, NOTHING))
        new = [t for t, word in spelled.items() if word]
        if new:
            rows = range(len(table), len(table) + len(new))
            known.update((t, ~i if any(map(str.isdigit, t)) else i) for t, i in zip(new, rows))
            fresh = model.emissions(word_features([spelled[t] for t in new], lists))
            table = np.concatenate([table, fresh.astype(np.float32)])
        words = []
        for row in tokens:
            found = [*map(known.__getitem__, row)]
            words.append([n for n in found if n >= 0] or [~n for n in found if n != NOTHING])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        total = np.zeros((len(texts), len(model.labels)))
        if sizes.sum():
            at, owner = in_rows(sizes, WIDTH)
            items = np.full(len(owner) * WIDTH, -1)
            items[at] = np.concatenate([np.asarray(w, np.int64) for w in words])
            items = items.reshape(-1, WIDTH)
            marginals, _ = forward_backward(table[items], items >= 0, model.transitions, count_moves=False)
            marginals[items < 0] = 0
            np.add.at(total, owner, marginals.sum(1))
        share = total / np.maximum(sizes, 1)[:, None]
        best = share.argmax(1)
        return [[model.labels[b] if n else UNKNOWN for b, n in zip(best, sizes)],
                np.clip(share[np.arange(len(best)), best], 0, 1).astype(float)]

    return label


def identify(docs: DataFrame, model, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` of each document with ``lang_pred`` and ``score``."""
    def setup():
        if model is None:
            return lambda texts: [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        return labeller(*model)

    return map_texts(docs, carry, text_col, "lang_pred string, score double", setup)
