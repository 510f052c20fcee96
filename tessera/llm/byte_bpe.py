"""Byte-level BPE encoding and decoding by a published rank file.

Texts are first cut into pieces (contractions, words, numbers, symbols and white space).
The cut is made for many texts at once on arrays: every code point has a class, every
class maps automaton states to states, and since such maps compose associatively, blocks
of text are scanned side by side and joined afterwards. Pieces are then merged pair by
pair, each distinct piece once as long as a worker remembers it.
"""

from __future__ import annotations

import base64
import heapq
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import let

CHARS_AT_ONCE = 250_000
PART_BYTES = 1_000_000
CACHED_PIECES = 250_000
SHORT_PIECE = 64
SIDE_BY_SIDE = 4000
NO_PAIR = 2**30  # above every rank
BLOCK = 128

# Classes of code points. The letters of English contractions have classes of their own.
OTHER, LETTER, NUMBER, SPACE, BLANK, QUOTE, STMD, R, V, L, E, BREAK = range(12)
# States after a code point. Q is a quote that may open a contraction; QR, QV and QL have
# read half of one; DONE has read a whole one.
GAP, AFTER_BLANK, WORD, DIGITS, SYMBOLS, Q, QR, QV, QL, DONE = range(10)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each code point. Letters, numbers and white space are those of the tokenizer
    library, whose version of Unicode may be newer than Python's: a splitting pattern that
    only finds one class gives back its members."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        finder = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = finder.decode_bytes(finder.encode_ordinary(every)).decode()
        kinds[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    for chars, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def _next_state(state: int, kind: int) -> int:
    if kind in (BREAK, SPACE):
        return GAP
    if kind == QUOTE:
        return SYMBOLS if state in (AFTER_BLANK, SYMBOLS, Q) else Q
    if kind in (BLANK, NUMBER, OTHER):
        return {BLANK: AFTER_BLANK, NUMBER: DIGITS, OTHER: SYMBOLS}[kind]
    ends = {(Q, STMD), (QR, E), (QV, E), (QL, L)}
    halves = {(Q, R): QR, (Q, V): QV, (Q, L): QL}
    return DONE if (state, kind) in ends else halves.get((state, kind), WORD)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map number of each class; composition table of all maps that texts can give; the maps."""
    single = [tuple(_next_state(s, k) for s in range(10)) for k in range(12)]
    maps = list(dict.fromkeys(single))
    for one in maps:  # grows until closed under composition
        maps += dict.fromkeys(m for g in single if (m := tuple(g[s] for s in one)) not in maps)
    number = {m: i for i, m in enumerate(maps)}
    composed = np.array([[number[tuple(b[s] for s in a)] for b in maps] for a in maps], np.uint8)
    return np.array([number[m] for m in single], np.uint8), composed, np.array(maps, np.uint8)


def _states(steps: np.ndarray, start: int = GAP) -> np.ndarray:
    """State after each step, by scanning blocks in parallel and then chaining them."""
    _, composed, maps = _automaton()
    if len(steps) <= BLOCK:
        out = np.empty(len(steps), np.uint8)
        for i, step in enumerate(steps):
            start = out[i] = maps[step, start]
        return out
    rows = -(-len(steps) // BLOCK)
    scan = np.zeros(rows * BLOCK, np.uint8)
    scan[:len(steps)] = steps
    scan = np.ascontiguousarray(scan.reshape(rows, BLOCK).T)
    for i in range(1, BLOCK):
        scan[i] = composed[scan[i - 1], scan[i]]
    entry = np.concatenate([[start], _states(scan[-1], start)[:-1]]).astype(np.uint8)
    return maps[scan, entry].T.reshape(-1)[:len(steps)]


# By state before and after a code point: whether it goes on with the piece before it. Half a
# contraction does so only when the next code point completes it.
_GOES_ON = np.zeros((10, 10), bool)
for _before, _after in (
    *((state, WORD) for state in (WORD, QR, QV, QL)), (DIGITS, DIGITS), (SYMBOLS, SYMBOLS), (Q, SYMBOLS),
    *((state, DONE) for state in range(10)),
):
    _GOES_ON[_before, _after] = True
_WHITE = np.isin(np.arange(12), (SPACE, BLANK))
_TEXT = ~_WHITE & (np.arange(12) != BREAK)


def _moved(values: np.ndarray, by: int, edge: int | bool) -> np.ndarray:
    """Each value's neighbour before it (``by`` 1) or after it (-1)."""
    out = np.roll(values, by)
    out[0 if by > 0 else -1] = edge
    return out


def cut_pieces(texts: list[str], kinds: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The pieces of all texts in a row, as UTF-8, and how many belong to each text.

    ``kinds`` are the :func:`character_classes`."""
    data = "\n".join([*texts, ""])  # one break after each text
    kind = kinds[np.frombuffer(data.encode("utf-32-le"), np.uint32)]
    breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[breaks] = BREAK
    state = _states(_automaton()[0][kind])
    goes_on = _GOES_ON.ravel()[_moved(state, 1, GAP) * 10 + state]
    goes_on |= (state >= QR) & (state <= QL) & _moved(state == DONE, -1, False)
    goes_on |= _moved(kind == BLANK, 1, False)
    # White space is one piece, but its last character stands alone before other text,
    # or joins it when it is a blank.
    white = _WHITE[kind]
    starts = np.where(white, ~_moved(white, 1, False) | _moved(_TEXT[kind], -1, False), ~goes_on)
    starts[breaks] = True
    raw = data.encode()
    first = np.flatnonzero(starts)
    at_byte = first if len(raw) == len(data) else np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)[first]
    real = kind[first] != BREAK
    begins, ends = at_byte[real].tolist(), np.append(at_byte[1:], len(raw))[real].tolist()
    counts = np.diff(np.cumsum(real)[~real], prepend=0)
    return [raw[a:b] for a, b in zip(begins, ends)], counts


def in_slices(texts: list[str], size: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts of ``size`` characters together, or one longer text."""
    held, total = [], 0
    for text in texts:
        if held and total + len(text) > size:
            yield held
            held, total = [], 0
        held.append(text)
        total += len(text)
    if held:
        yield held


def in_parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[pa.Array]:
    """A batch of texts in consecutive parts of about ``size`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    for start, end in pairwise([0, *edges.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals.

    A heap holds the pairs, so that any length takes O(n log n)."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    alive = [True] * n

    def rank(i: int) -> int | None:
        return ranks.get(piece[i:ends[ends[i]]]) if ends[i] < n else None

    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        if not alive[i] or ends[i] >= n or ends[ends[i]] != end:
            continue  # one of the two has merged since
        gone = ends[i]
        alive[gone] = False
        ends[i] = end
        if end < n:
            before[end] = i
        for k in (before[i], i):
            if k >= 0 and (r := rank(k)) is not None:
                heapq.heappush(heap, (r, k, ends[ends[k]]))
    return [ranks[piece[i:ends[i]]] for i in range(n) if alive[i]]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks by token from a ``.tiktoken`` file, by default the 50k vocabulary in the folder
    that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _PairRanks:
    """Ranks of token pairs that merge. Pairs share places of a table; one that finds its place
    taken lies in the next, smaller table."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self.tables = []
        while len(pairs):
            held = np.full(1 << int(2 * len(pairs)).bit_length(), -1, np.int64)
            place = self._place(pairs, len(held), len(self.tables))
            held[place] = pairs
            made = np.zeros(len(held), np.int64)
            here = held[place] == pairs
            made[place[here]] = ranks[here]
            self.tables.append((held, made))
            pairs, ranks = pairs[~here], ranks[~here]

    @staticmethod
    def _place(pairs: np.ndarray, size: int, level: int) -> np.ndarray:
        mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return (mixed >> np.uint64(65 - size.bit_length())).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_PAIR where the two don't merge."""
        pairs = left << 32 | right
        out, rest = np.full(len(pairs), NO_PAIR, np.int64), np.arange(len(pairs))
        for level, (held, made) in enumerate(self.tables):
            place = self._place(pairs[rest], len(held), level)
            found = held[place]
            here = found == pairs[rest]
            out[rest[here]] = made[place[here]]
            rest = rest[~here & (found >= 0)]
        return out


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


class _Vocabulary:
    """Ranks and character classes as they are broadcast. What a worker derives from them stays
    for its next tasks: every piece it meets gets a number, under which its token ids lie in
    one flat array."""

    def __init__(self, ranks: dict[bytes, int], kinds: np.ndarray):
        self.ranks, self.kinds = ranks, kinds
        self.number: dict[bytes, int] = {}

    @cached_property
    def _pairs(self) -> _PairRanks:
        """Every two tokens that make a third, as one number, and the third's rank."""
        made = {
            a << 32 | b: rank for token, rank in self.ranks.items() for i in range(1, len(token))
            if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None
        }
        return _PairRanks(np.fromiter(made, np.int64, len(made)), np.fromiter(made.values(), np.int64, len(made)))

    def _start_anew(self) -> None:
        """Know the tokens only, each a piece of one id."""
        self.number = {token: i for i, token in enumerate(self.ranks)}
        self.ids = np.fromiter(self.ranks.values(), np.int64, len(self.ranks))
        self.ends = np.arange(len(self.ranks) + 1)

    def _learn(self, new: list[bytes]) -> None:
        merged: list[list[int]] = []
        short = bisect_right(new, SHORT_PIECE, key=len)
        for i in range(0, short, SIDE_BY_SIDE):
            merged += self.merge_side_by_side(new[i:min(short, i + SIDE_BY_SIDE)])
        merged += [merge_pairs(piece, self.ranks) for piece in new[short:]]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        lengths = np.fromiter(map(len, merged), np.int64, len(merged))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(merged), np.int64, int(lengths.sum())))

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The number of each piece; new ones are learned, in a fresh table when it is full."""
        if len(self.number) > len(self.ranks) + CACHED_PIECES or not self.number:
            self._start_anew()
        numbers = np.fromiter(map(self.number.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(numbers < 0)
        unknown = [pieces[i] for i in missing.tolist()]
        self._learn(sorted(set(unknown), key=len))
        numbers[missing] = np.fromiter(map(self.number.__getitem__, unknown), np.int64, len(unknown))
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many belong to each text."""
        pieces, counts = cut_pieces(texts, self.kinds)
        at = self._numbers(pieces)
        first = self.ends[at]
        lengths = self.ends[at + 1] - first
        total = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(first - total[:-1], lengths) + np.arange(total[-1])]
        return ids, np.diff(total[np.append(0, np.cumsum(counts))])

    def merge_side_by_side(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece. Each round merges one pair in every piece that has one:
        that of lowest rank, the leftmost of equals."""
        single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        ids[:, :width][filled] = single[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = np.full((len(pieces), width + 1), NO_PAIR, np.int64)
        both = np.flatnonzero(ids.ravel()[1:] >= 0)
        both = both[ids.ravel()[both] >= 0]
        ids, pairs = ids.ravel(), pairs.ravel()
        pairs[both] = self._pairs.of(ids[both], ids[both + 1])
        # Merged tokens leave a gap; each token knows its neighbours' places.
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        first = np.arange(len(pieces)) * (width + 1)
        while len(first):
            at = first + pairs.reshape(-1, width + 1)[first // (width + 1)].argmin(axis=1)
            merging = pairs[at] < NO_PAIR
            first, at = first[merging], at[merging]
            gone = after[at]
            ids[at], ids[gone], pairs[gone] = pairs[at], -1, NO_PAIR
            after[at] = after[gone]
            before[after[gone]] = at
            left = np.concatenate([at[ids[after[at]] >= 0], before[at[at > first]]])
            pairs[at] = NO_PAIR
            pairs[left] = self._pairs.of(ids[left], ids[after[left]])
        stays = ids >= 0
        flat, ends = ids[stays].tolist(), np.cumsum(stays.reshape(-1, width + 1).sum(axis=1)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def tokens(self, texts: pa.Array) -> pa.StructArray:
        """Token ids of each text, and the byte at which each token starts. Texts are encoded slice
        by slice, so that of a whole batch only finished tokens are in memory."""
        slices = in_slices([t or "" for t in texts.to_pylist()])
        return pa.concat_arrays([self._slice_tokens(part) for part in slices] or [self._slice_tokens([])])

    def _slice_tokens(self, texts: list[str]) -> pa.StructArray:
        ids, counts = self.encode(texts)
        ends = np.append(0, np.cumsum(self.size_of[ids]))
        text_starts = ends[np.append(0, np.cumsum(counts))[:-1]]
        return pa.StructArray.from_arrays(
            [_lists(ids, counts), _lists(ends[:-1] - np.repeat(text_starts, counts), counts)], ["ids", "starts"]
        )

    @cached_property
    def size_of(self) -> np.ndarray:
        sizes = np.zeros(max(self.ranks.values(), default=0) + 1, np.int64)
        for token, rank in self.ranks.items():
            sizes[rank] = len(token)
        return sizes


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``: struct<ids, starts>, the token ids of the text and the byte
    at which each token starts. A column of that name is replaced.

    A null text is encoded like an empty one, to no tokens. ``ranks`` is broadcast; its
    size is that of the vocabulary file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Vocabulary(ranks, character_classes()))

    @F.arrow_udf("struct<ids:array<int>,starts:array<int>>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        for batch in batches:
            for part in in_parts(batch):  # tokens take several times the room of their texts
                yield vocabulary.tokens(part)

    return docs.withColumn("tokens", tokens(text_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``tokens``, which must end where their
    starts say. Null tokens give null. An id outside ``ranks`` raises an error.

    Tokens are looked up in one literal array, as large as the vocabulary file, so decoding
    needs no Python worker beside the one that encodes.
    """
    token_of = {rank: token.hex() for token, rank in ranks.items()}
    listed = ",".join(token_of.get(i, "") for i in range(max(token_of, default=0) + 1))
    vocabulary = F.split(F.lit(listed), ",")
    ids, starts = F.col("tokens.ids"), F.col("tokens.starts")
    last = F.size(ids) - 1
    end = F.get(starts, last) + F.length(F.get(vocabulary, F.get(ids, last))) / 2
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(vocabulary, i)), ""))
    return encoded.withColumn("decoded", let(joined, lambda text: F.when(
        text.isNull() | (F.size(ids) == 0) | F.coalesce(F.octet_length(text) == end, F.lit(False)), text
    ).otherwise(F.raise_error(F.lit("token starts do not fit the token ids")).cast("binary"))))
