"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is first cut into pieces: words with the space before them, numbers, runs of other
signs, white space, and English contractions. No regular expression runs for this. Each
character gets a class, each class is a function from one state to the next, and as such
functions can be composed in any grouping, blocks of the text are scanned side by side.
Pieces are then encoded by merging byte pairs, lowest rank first, and remembered.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Character classes. A contraction's apostrophe has a class of its own, by its letters to come.
END, SPACE, BLANK, LETTER, NUMBER, SIGN, SHORT, LONG = range(8)
# States after a character: what a piece that is still open consists of.
CLOSED, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, TWO_TO_COME, ONE_TO_COME, CONTRACTED = range(8)
BLOCK = 256
# Texts are encoded together until they have this many characters.
BATCH_CHARS = 1 << 20
# A task forgets its pieces when it has seen this many different ones.
REMEMBERED = 200_000
ENCODED = "ids binary, pieces binary"


def _transitions() -> np.ndarray:
    """State after a character, by [class, state before]."""
    to = np.empty((8, 8), dtype=np.uint8)
    for kind, state in ((END, CLOSED), (SPACE, AFTER_SPACE), (BLANK, CLOSED), (LETTER, IN_LETTERS),
                        (NUMBER, IN_NUMBERS), (SIGN, IN_SIGNS), (SHORT, ONE_TO_COME), (LONG, TWO_TO_COME)):
        to[kind] = state
    to[LETTER, TWO_TO_COME], to[LETTER, ONE_TO_COME] = ONE_TO_COME, CONTRACTED
    # After a space or another sign, an apostrophe is only a sign.
    to[SHORT:, [AFTER_SPACE, IN_SIGNS]] = IN_SIGNS
    return to


_NEXT = _transitions().ravel()


def states(classes: np.ndarray) -> np.ndarray:
    """State after each character, starting closed."""
    n = len(classes)
    rows = np.full((-(-n // BLOCK), BLOCK), END, dtype=np.uint8)
    rows.ravel()[:n] = classes
    steps = np.ascontiguousarray(rows.T).astype(np.intp) * 8
    # Each block as one function: the state it ends in, for each state it may start in.
    blocks = np.broadcast_to(np.arange(8, dtype=np.uint8), (len(rows), 8))
    for step in steps:
        blocks = _NEXT[step[:, None] + blocks]
    start, starts = CLOSED, []
    for block in blocks.tolist():
        starts.append(start)
        start = block[start]
    state, out = np.array(starts, dtype=np.uint8), np.empty((BLOCK, len(rows)), dtype=np.uint8)
    for i, step in enumerate(steps):
        state = out[i] = _NEXT[step + state]
    return out.T.ravel()[:n]


def piece_starts(codes: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end, each followed by one character at ``ends``.

    The characters at ``ends`` count as starts too. ``kinds`` has the class of each codepoint.
    """
    classes = kinds[codes]
    classes[ends] = END
    at = np.flatnonzero(codes[:-2] == ord("'"))
    one, two = codes[at + 1], codes[at + 2]
    classes[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    classes[at[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == one)]] = LONG
    after = states(classes)
    before = np.concatenate(([CLOSED], after[:-1]))
    blank = (classes == SPACE) | (classes == BLANK)
    blank_before = np.concatenate(([False], blank[:-1]))
    word_next = np.concatenate((~blank[1:] & (classes[1:] != END), [False]))
    goes_on = ((before == AFTER_SPACE) | (before == TWO_TO_COME) | (before == ONE_TO_COME)
               | (before == after) & (before >= IN_LETTERS) & (before <= IN_SIGNS))
    return np.flatnonzero((classes == END) | np.where(blank, ~blank_before | word_next, ~goes_on))


class Vocabulary(NamedTuple):
    ranks: dict[bytes, int]
    tokens: list[bytes]
    kinds: np.ndarray


def character_classes() -> np.ndarray:
    """Class of each codepoint, from the tokenizer library so that both know the same Unicode version."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    kinds = np.full(0x110000, SIGN, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        text = bytes(found.encode_ordinary(every)).decode()
        kinds[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")] = kind
    kinds[ord(" ")] = SPACE
    return kinds


def load(spark: SparkSession, ranks: str) -> Broadcast:
    """The vocabulary file (a base64 token and its rank on each line), shared with all tasks.

    Its size is that of the file and doesn't depend on the data.
    """
    with open(ranks, "rb") as lines:
        return spark.sparkContext.broadcast((lines.read(), character_classes().tobytes()))


@lru_cache(maxsize=1)
def _vocabulary(lines: bytes, kinds: bytes) -> Vocabulary:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(ranks, tokens, np.frombuffer(kinds, dtype=np.uint8))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: adjacent parts with the lowest joint rank are merged, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    return _merged_short(piece, ranks) if len(piece) <= 64 else _merged_long(piece, ranks)


def _merged_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks at every pair for each merge, which is quickest for a word."""
    get, none = ranks.get, float("inf")
    edges = list(range(len(piece) + 1))
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        del edges[i + 1], pairs[i]
        if i:
            pairs[i - 1] = get(piece[edges[i - 1]:edges[i + 1]], none)
        if i < len(pairs):
            pairs[i] = get(piece[edges[i]:edges[i + 2]], none)
    return [ranks[piece[a:b]] for a, b in zip(edges, edges[1:])]


def _merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps pairs in a queue by rank, so that time grows little faster than the length."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, a, end = heapq.heappop(queue)
        b = after[a]
        if b < 0 or b >= n or after[b] != end:
            continue  # one of the two parts has been merged since
        after[a], after[b] = end, -1
        if end < n:
            before[end] = a
            if (rank := ranks.get(piece[a:after[end]])) is not None:
                heapq.heappush(queue, (rank, a, after[end]))
        if (left := before[a]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    out, a = [], 0
    while a < n:
        out.append(ranks[piece[a:after[a]]])
        a = after[a]
    return out


class Pieces(dict):
    """Packed ids of each piece seen so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = np.array(merged(piece.encode("utf-8", "replace"), self.ranks), dtype="<u4").tobytes()
        return ids


def encode_texts(texts: list[str], kinds: np.ndarray, known: Pieces) -> list[tuple[bytes, bytes]]:
    """(ids, pieces) of each text; see ``encoded``."""
    line = "\0".join((*texts, ""))
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(np.frombuffer(line.encode("utf-32-le", "replace"), dtype="<u4"), ends, kinds)
    last = np.searchsorted(starts, ends).tolist()
    starts, first, out = starts.tolist(), 0, []
    for end in last:
        parts = [known[line[a:b]] for a, b in zip(starts[first:end], starts[first + 1:end + 1])]
        counts = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        out.append((b"".join(parts), (np.cumsum(counts) - counts).astype("<u4").tobytes()))
        first = end + 1
    return out


def _encoded_parts(texts: pa.Array, kinds: np.ndarray, known: Pieces) -> Iterator[pa.Array]:
    """The encoded texts, in parts of about ``BATCH_CHARS`` characters."""
    waiting: list[str] = []
    chars = 0
    for i, value in enumerate(texts, 1):
        waiting.append(value.as_py() or "")
        chars += len(waiting[-1]) + 1
        if chars >= BATCH_CHARS or i == len(texts):
            ids, pieces = zip(*encode_texts(waiting, kinds, known))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(pieces, pa.binary())],
                                             ["ids", "pieces"])
            waiting, chars = [], 0


def encoded(text: Column, vocabulary: Broadcast) -> Column:
    """Struct (ids, pieces) of each whole text.

    ids: token ids as little-endian unsigned 32-bit integers. pieces, packed in the same way:
    for each piece of the text the place of its first id, so that a part of the text can be
    decoded by itself. Special tokens are ordinary text; a null text is encoded as an empty one.
    """

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Known pieces last for a task: an idle worker process holds no memory for them.
        ranks, _, kinds = _vocabulary(*vocabulary.value)
        known = Pieces(ranks)
        for texts in batches:
            yield from _encoded_parts(texts, kinds, known)

    return encode(text)


def decoded(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes that packed ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        token = _vocabulary(*vocabulary.value).tokens.__getitem__
        return pa.array([None if (x := value.as_py()) is None else
                         b"".join(map(token, np.frombuffer(x, dtype="<u4").tolist())) for value in values], pa.binary())

    return decode(ids)
