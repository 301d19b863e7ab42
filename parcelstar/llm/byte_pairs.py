"""Byte-level byte-pair encoding and decoding.

Text is cut into pieces (words with their leading blank, numbers, runs of other signs, white space and
English contractions) without regular expressions. Every character has a class, every class is a
function from the state before the character to the state after it, and such functions compose
associatively. So the states at all characters of a batch of texts come from one parallel prefix scan
over an array, and cuts lie where two neighbouring states say so. Pieces then go through pair merging
by rank, with results kept for pieces seen before. Offsets of pieces and tokens stay available, which
maps tokens back to the text.

Odd input: a null or empty text has no tokens. Very long words are merged with a heap, in time that
grows little faster than their length. Repeated rows get equal results, other columns are ignored.
"""

from __future__ import annotations

import sys
import unicodedata
from base64 import b64decode
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from .texts import map_texts

#: Characters of the Unicode property White_Space.
WHITE = [*range(9, 14), 32, 133, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Classes of characters. SHORT and LONG are apostrophes before endings that make a contraction.
LETTER, NUMBER, OTHER, BLANK, SPACE, SHORT, LONG = range(7)
FIRST = 7  # added to the class of a text's first character
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ["re", "ve", "ll"]
#: States after a character: as the first five classes, or START, or within a contraction with one or
#: two letters to come, or at its end.
START, ONE_LEFT, TWO_LEFT, ENDED = range(5, 9)
BLOCK = 64
NEVER = 1 << 30  # above the ids of any vocabulary
LONG_PIECE = 50
#: Token counts of pieces are kept in 2 to this power places, each for the last piece that hashed there.
COUNT_BITS = 21


def after(state: int, kind: int) -> int:
    """The state after a character of class ``kind``."""
    if kind >= FIRST:
        return after(START, kind - FIRST)
    if state in (ONE_LEFT, TWO_LEFT):
        return {ONE_LEFT: ENDED, TWO_LEFT: ONE_LEFT}[state]
    if kind in (SHORT, LONG):
        return OTHER if state in (OTHER, BLANK) else ONE_LEFT if kind == SHORT else TWO_LEFT
    return kind


def composed() -> tuple[np.ndarray, np.ndarray]:
    """All compositions of the class functions, the functions themselves first: a table of results per
    function and state, and a table of the function that stands for one followed by another."""
    functions = [tuple(after(s, k) for s in range(9)) for k in range(2 * FIRST)]
    numbers = {}
    for i, f in enumerate(functions):
        numbers.setdefault(f, i)
    table, done = {}, 0
    while done < len(functions):
        done = len(functions)
        for i, f in enumerate(functions[:done]):
            for j, g in enumerate(functions[:done]):
                if (i, j) not in table:
                    both = tuple(g[s] for s in f)
                    if both not in numbers:
                        numbers[both] = len(functions)
                        functions.append(both)
                    table[i, j] = numbers[both]
    n = len(functions)
    return np.array(functions, np.uint8), np.array([[table[i, j] for j in range(n)] for i in range(n)], np.int32)


def character_classes() -> np.ndarray:
    """The class of every code point, apostrophes counting as OTHER."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[WHITE] = SPACE
    table[32] = BLANK
    return table


class Splitter:
    """Cuts texts into pieces."""

    def __init__(self):
        self.results, self.join = composed()
        self.classes = character_classes()

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """States after each function of an array of function numbers, from START.

        Functions are composed within blocks, all blocks at once; the states between blocks come from
        the same scan over the blocks' compositions."""
        n, rows = len(functions), -(-len(functions) // BLOCK)
        blocks = np.zeros(rows * BLOCK, np.int32)
        blocks[:n] = functions
        blocks = np.ascontiguousarray(blocks.reshape(rows, BLOCK).T)
        for i in range(1, BLOCK):
            blocks[i] = self.join.take(blocks[i - 1] * len(self.results) + blocks[i])
        before = np.full(rows, START)
        if rows > 1:
            before[1:] = self.scan(blocks[-1])[:-1]
        return self.results.take(blocks * 9 + before).T.reshape(-1)[:n]

    def cuts(self, text: str, starts: np.ndarray) -> np.ndarray:
        """Offsets at which pieces begin, for texts laid end to end; ``starts`` has the offset of each
        text that isn't empty."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.zeros(len(codes) + 1, bool)
        first[starts] = first[-1] = True
        kinds = self.classes[codes]
        white = (kinds == BLANK) | (kinds == SPACE)
        for at in np.flatnonzero(codes == ord("'")):
            rest = text[at + 1:at + 3]
            if rest and rest[0] in SHORT_ENDINGS and not first[at + 1]:
                kinds[at] = SHORT
            elif rest in LONG_ENDINGS and not first[at + 1] and not first[at + 2]:
                kinds[at] = LONG
        kinds[starts] += FIRST
        states = self.scan(kinds)
        was = np.concatenate([[START], states[:-1]])
        joined = (was == states) & (states <= OTHER) | (was == BLANK) & (states <= OTHER)
        joined |= (was == ONE_LEFT) | (was == TWO_LEFT)
        # White space goes on, but its last character before another word stands apart.
        follows = np.concatenate([~white[1:], [True]]) & ~first[1:]
        joined |= white & ((was == BLANK) | (was == SPACE)) & ~follows
        return np.flatnonzero(~joined | first[:-1])


class Codec:
    """Encodes and decodes with the ranks of a vocabulary file: lines of a base64 token and its id.

    It is made once and sent along with tasks; its size is that of the vocabulary. What it learns about
    pieces stays within a task and goes when the task ends."""

    def __init__(self, ranks: bytes, keep: int = 500_000):
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ids = {b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.bytes = np.array([self.ids[bytes([i])] for i in range(256)])
        self.splitter, self.known, self.keep = Splitter(), {}, keep
        halves = {(self.ids[token[:i]] << 32) | self.ids[token[i:]]: rank for token, rank in self.ids.items()
                  for i in range(1, len(token)) if token[:i] in self.ids and token[i:] in self.ids}
        self.pairs = np.array(sorted(halves))
        self.merged = np.array([halves[pair] for pair in self.pairs.tolist()])

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of tokens merges to, NEVER for none."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece the neighbouring pair of lowest rank, the leftmost of equals, until
        none is left. Each round does one merge in every piece that has one. Returns the ids of each
        piece in order, with the pieces that they belong to, which come in any order."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        parts = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        last = np.concatenate([owner[1:] != owner[:-1], [True]])
        rank = np.where(last, NEVER, self.ranks(parts, np.concatenate([parts[1:], parts[:1]])))
        done = []
        while len(parts):
            starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            least = np.minimum.reduceat((rank << 32) | np.arange(len(parts)), starts)
            live = (least >> 32) < NEVER
            if not live.all():
                going = np.repeat(live, np.diff(starts, append=len(parts)))
                done.append((owner[~going], parts[~going]))
                parts, owner, last, rank = parts[going], owner[going], last[going], rank[going]
                continue
            at = least & 0xFFFFFFFF
            parts[at], last[at] = rank[at], last[at + 1]
            stay = np.ones(len(parts), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            parts, owner, last, rank = parts[stay], owner[stay], last[stay], rank[stay]
            rank[at] = NEVER
            more = at[~last[at]]
            rank[more] = self.ranks(parts[more], parts[more + 1])
            more = at[(at > 0) & ~last[at - 1]] - 1
            rank[more] = self.ranks(parts[more], parts[more + 1])
        owner, parts = (np.concatenate(x) for x in zip(*done))
        return owner, parts

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same for one very long piece, with a heap of pairs and linked parts."""
        n, ids = len(piece), self.ids
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ids[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ids]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            # Parts that were merged since then have another end, or none.
            if middle == -1 or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (rank := ids.get(piece[i:end[stop]])) is not None:
                    heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ids.get(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        return tuple(ids[piece[i:end[i]]] for i in range(n) if end[i] != -1)

    def learn(self, pieces: set[str]) -> None:
        """Merge pieces that are new and keep the results."""
        short, long = [], []
        for piece in pieces:
            (short if len(piece) <= LONG_PIECE else long).append(piece)
        if short:
            owner, parts = self.merge([piece.encode("utf-8", "surrogatepass") for piece in short])
            parts = parts[np.argsort(owner, kind="stable")].tolist()
            ends = np.cumsum(np.bincount(owner, minlength=len(short))).tolist()
            self.known.update((piece, tuple(parts[a:b])) for piece, a, b in zip(short, [0, *ends], ends))
        self.known.update((piece, self.merge_long(piece.encode("utf-8", "surrogatepass"))) for piece in long)

    def merged_pieces(self, texts: list[str]) -> tuple[list[tuple[int, ...]], np.ndarray, list[int], np.ndarray]:
        """The ids of all pieces, where pieces begin in the texts laid end to end, the first piece of each
        text (and the number of all), and where texts begin."""
        text = "".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        cuts = self.splitter.cuts(text, (ends - sizes)[sizes > 0]) if text else np.zeros(0, np.int64)
        at = cuts.tolist()
        pieces = [text[a:b] for a, b in zip(at, [*at[1:], len(text)])]
        if len(self.known) > self.keep:
            self.known = {}
        found = [*map(self.known.get, pieces)]
        if None in found:
            self.learn({piece for piece, ids in zip(pieces, found) if ids is None})
            found = [*map(self.known.__getitem__, pieces)]
        return found, cuts, np.searchsorted(cuts, np.concatenate([[0], ends])).tolist(), ends - sizes

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[np.ndarray]]:
        """Token ids of each text, and the offset (in characters) of each of its pieces."""
        found, cuts, bounds, starts = self.merged_pieces(texts)
        ids = [[*chain.from_iterable(found[a:b])] for a, b in zip(bounds, bounds[1:])]
        return ids, [cuts[a:b] - start for a, b, start in zip(bounds, bounds[1:], starts.tolist())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Counter:
    """Counts tokens without making a string of every piece.

    Pieces are told apart by 64-bit hashes, so that among a million different ones the chance that any
    two are confused is about one in 30 million."""

    def __init__(self, codec: Codec):
        self.codec = codec
        random = np.random.default_rng(1)
        self.values = random.integers(1, 1 << 63, sys.maxunicode + 1, dtype=np.uint64)
        self.factor = int(random.integers(1, 1 << 62)) * 2 + 1
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.keys = np.zeros(1 << COUNT_BITS, np.uint64)
        self.sizes = np.zeros(1 << COUNT_BITS, np.int64)

    def hashes(self, text: str, cuts: np.ndarray) -> np.ndarray:
        """A hash of each piece: the sum of its characters' values times powers of an odd factor, which
        count from the start of the text and are then divided by the power at the start of the piece."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if len(codes) > len(self.powers):
            def powers(of):
                steps = np.full(len(codes), of, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            self.powers, self.inverses = powers(self.factor), powers(pow(self.factor, -1, 1 << 64))
        return np.add.reduceat(self.values[codes] * self.powers[:len(codes)], cuts) * self.inverses[cuts]

    def new_sizes(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece, by merging."""
        raw = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        long = np.fromiter((len(piece) > LONG_PIECE for piece in pieces), bool, len(pieces))
        sizes = np.zeros(len(pieces), np.int64)
        if not long.all():
            owner, _ = self.codec.merge([piece for piece, is_long in zip(raw, long) if not is_long])
            sizes[~long] = np.bincount(owner)
        for i in np.flatnonzero(long):
            sizes[i] = len(self.codec.merge_long(raw[i]))
        return sizes

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        text = "".join(texts)
        if not text:
            return np.zeros(len(texts), np.int64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths)
        cuts = self.codec.splitter.cuts(text, (ends - lengths)[lengths > 0])
        keys = self.hashes(text, cuts)
        places = (keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
        sizes = self.sizes[places]
        new = np.flatnonzero((self.keys[places] != keys) | (sizes == 0))
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            stops = np.append(cuts, len(text))[first + 1]
            found = self.new_sizes([text[a:b] for a, b in zip(cuts[first].tolist(), stops.tolist())])
            sizes[new] = found[which]
            # Of several pieces with one place, the last stays, key and size alike.
            _, last = np.unique(places[first][::-1], return_index=True)
            kept = len(first) - 1 - last
            self.keys[places[first[kept]]], self.sizes[places[first[kept]]] = keys[first[kept]], found[kept]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(before[np.searchsorted(cuts, np.concatenate([[0], ends]))])


def read_codec(path: str) -> Codec:
    with open(path, "rb") as file:
        return Codec(file.read())


def encode(docs: DataFrame, codec: Codec, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with ``ids`` and ``piece_offsets`` of each text."""
    return map_texts(docs, carry, text_col, "ids array<int>, piece_offsets array<int>", lambda: lambda texts: [
        [np.array(x, np.int32) for x in column] for column in codec.encode(texts)])


def token_counts(docs: DataFrame, codec: Codec, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with ``n_tokens``."""
    def setup():
        count = Counter(codec)
        return lambda texts: [count(texts)]

    # The counter's arrays take some fifty times the space of the texts.
    return map_texts(docs, carry, text_col, "n_tokens long", setup, group_bytes=1 << 20)


def round_trip(docs: DataFrame, codec: Codec, carry: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``carry`` with the number of tokens, a digest of the ids in decimal, joined by
    commas, and a digest of the bytes that the ids decode to."""
    def setup():
        numerals = {i: str(i) for i in codec.tokens}

        def digests(texts):
            encoded, _ = codec.encode(texts)
            return [[*map(len, encoded)],
                    [sha256(",".join(map(numerals.__getitem__, ids)).encode()).hexdigest() for ids in encoded],
                    [sha256(codec.decode(ids)).hexdigest() for ids in encoded]]

        return digests

    return map_texts(docs, carry, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", setup)
