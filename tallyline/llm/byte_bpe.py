"""Byte-level BPE: texts to token ids and back, for rank files with one token a line.

Texts are split into pieces (words with the space before them, numbers, runs of marks or
white space, English endings such as ``'s``) without a regular expression. Every code
point has a symbol; every symbol is a transition function of a small automaton; and as
functions can be composed in any grouping, the state before each code point of a whole
batch is found by a blocked scan. Pieces are merged once and remembered.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buffers import flat, slices, unflat

_SLICE = 1 << 20
_REMEMBERED, _REMEMBERED_BYTES = 150_000, 64

# Symbols of code points. White space counts as SPACES if more of it, or the text's end, follows.
LETTER, NUMBER, OTHER, SPACES, LAST_BLANK, LAST_SPACE, ENDING_2, ENDING_3 = range(8)
# What the automaton is in: nothing, a run of one kind, a blank that joins the next run, an ending with letters to come.
_NONE, _LETTERS, _NUMBERS, _OTHERS, _BLANK, _SPACES, _ONE_MORE, _TWO_MORE = range(8)
# For each symbol: states in which it continues the piece, with the state after it, and the state when it begins one.
_RULES = {
    LETTER: ({_LETTERS: _LETTERS, _BLANK: _LETTERS, _ONE_MORE: _NONE, _TWO_MORE: _ONE_MORE}, _LETTERS),
    NUMBER: ({_NUMBERS: _NUMBERS, _BLANK: _NUMBERS}, _NUMBERS),
    OTHER: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _OTHERS),
    SPACES: ({_SPACES: _SPACES}, _SPACES),
    LAST_BLANK: ({}, _BLANK),
    LAST_SPACE: ({}, _NONE),
    ENDING_2: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _ONE_MORE),
    ENDING_3: ({_OTHERS: _OTHERS, _BLANK: _OTHERS}, _TWO_MORE),
}
_CONTINUES = np.array([[state in _RULES[symbol][0] for symbol in _RULES] for state in range(8)])


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions: their values by state, the table of compositions, each symbol's place.

    The second half of the symbols are those at the head of a text, which forget what was before.
    """
    step = [tuple(on.get(state, begin) for state in range(8)) for on, begin in _RULES.values()]
    step += [(f[_NONE],) * 8 for f in step]
    known = {f: k for k, f in enumerate(dict.fromkeys(step))}
    new = list(known)
    while new:
        f = new.pop()
        for both in {tuple(g[s] for s in f) for g in step} - known.keys():
            known[both] = len(known)
            new.append(both)
    values = np.array(list(known), dtype=np.uint8)
    table = np.array([[known[tuple(g[f])] for g in values] for f in values], dtype=np.uint16)
    return values, table, np.array([known[f] for f in step], dtype=np.uint16)


def _scan(steps: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place, in blocks that are scanned side by side."""
    n = len(steps)
    width = max(1, int(n**0.5) // 4)
    if width == 1:
        out = steps.copy()
        for k in range(1, n):
            out[k] = table[out[k - 1], out[k]]
        return out
    rows = -(-n // width)
    blocks = np.zeros(rows * width, dtype=np.uint16)
    blocks[:n] = steps
    blocks = np.ascontiguousarray(blocks.reshape(rows, width).T)
    for k in range(1, width):
        blocks[k] = table[blocks[k - 1], blocks[k]]
    before = _scan(blocks[-1], table)[:-1]
    blocks[:, 1:] = table[before, blocks[:, 1:]]
    return blocks.T.ravel()[:n]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACES or OTHER for every code point, by the Unicode version of the tokenizer library."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        of_kind = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(of_kind.encode_ordinary(everything)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def piece_starts(codes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Places in ``codes``, the code points of several texts that begin at ``heads``, where a piece begins."""
    symbols = _classes()[codes]
    head = np.zeros(len(codes) + 3, dtype=bool)
    head[heads] = True
    head[len(codes):] = True
    space = np.append(symbols == SPACES, True)
    last = np.flatnonzero(space[:-1] & ~(space[1:] | head[1:-2]))
    symbols[last] = np.where(codes[last] == 32, LAST_BLANK, LAST_SPACE)
    quote, ahead = np.flatnonzero(codes == ord("'")), np.append(codes, [0, 0])
    one = np.where(head[quote + 1], 0, ahead[quote + 1])
    two = np.where(head[quote + 1] | head[quote + 2], 0, ahead[quote + 2])
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = ENDING_2
    for a, b in ("re", "ve", "ll"):
        symbols[quote[(one == ord(a)) & (two == ord(b))]] = ENDING_3
    values, table, of_symbol = _functions()
    state = values[_scan(of_symbol[symbols + np.uint8(8) * head[:len(codes)]], table), _NONE]
    begins = head[:len(codes)]
    begins[1:] |= ~_CONTINUES[state[:-1], symbols[1:]]
    return np.flatnonzero(begins)


class Vocabulary(dict):
    """Token ids of each piece, as four bytes each; merges a piece that it does not know and remembers it."""

    def __init__(self, ranks: bytes) -> None:
        """``ranks`` is the content of a rank file: a base64 token and its id on each line."""
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        lengths[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self.lengths, self.ends = lengths, np.cumsum(lengths)
        self.data = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.__getitem__)), np.uint8)
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.update(self.ids)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.get(piece) or self.merged(piece)
        if len(piece) <= _REMEMBERED_BYTES:
            if len(self) > len(self.ids) + _REMEMBERED:  # pieces not seen since the last time are forgotten
                self.older = dict(self)
                self.clear()
                self.update(self.ids)
            self[piece] = ids
        return ids

    def merged(self, piece: bytes) -> bytes:
        """Merge neighbours, those of the lowest rank first and equal ones from left to right, until none can merge."""
        if len(piece) > _REMEMBERED_BYTES:
            return self._merged_long(piece)
        rank, none = self.ranks.get, len(self.lengths)
        parts = [piece[k:k + 1] for k in range(len(piece))]
        pairs = [rank(piece[k:k + 2], none) for k in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < none:
            k = pairs.index(low)
            parts[k] += parts.pop(k + 1)
            del pairs[k]
            if k:
                pairs[k - 1] = rank(parts[k - 1] + parts[k], none)
            if k < len(pairs):
                pairs[k] = rank(parts[k] + parts[k + 1], none)
        return b"".join([self.ids[part] for part in parts])

    def _merged_long(self, piece: bytes) -> bytes:
        """The same with a heap of pairs, whose time hardly grows faster than the piece."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins at each byte
        pairs = [(ranks[piece[a:a + 2]], a, a + 1, a + 2) for a in range(n - 1) if piece[a:a + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, a, b, c = heappop(pairs)
            if end[a] != b or end[b] != c:
                continue
            end[a], end[b], before[c] = c, 0, a
            for x, y, z in ((before[a], a, c), (a, c, end[c] if c < n else 0)):
                if x >= 0 and z and piece[x:z] in ranks:
                    heappush(pairs, (ranks[piece[x:z]], x, y, z))
        out, a = [], 0
        while a < n:
            out.append(self.ids[piece[a:end[a]]])
            a = end[a]
        return b"".join(out)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _encoded(data: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the tokens of all texts, where each begins in its text, and how many each text has."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    heads = np.searchsorted(at, edges[:-1][edges[:-1] < edges[1:]])
    starts = at[piece_starts(codes, heads)]
    raw = data.tobytes()
    pieces = [raw[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(raw)], strict=True)] if len(raw) else []
    ids = np.frombuffer(b"".join([vocabulary[piece] for piece in pieces]), dtype="<i4")
    lengths = vocabulary.lengths[ids]
    places = np.cumsum(lengths) - lengths
    counts = np.diff(np.searchsorted(places, edges))
    return ids, (places - np.repeat(edges[:-1], counts)).astype(np.int32), counts


def _decoded(ids: np.ndarray, offsets: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of runs of tokens, each token put at its offset, and the edges between the runs."""
    some, ends = counts > 0, np.cumsum(counts)
    first, last = (ends - counts)[some], ends[some] - 1
    lengths, size = vocabulary.lengths[ids], np.zeros(len(counts), dtype=np.int64)
    size[some] = offsets[last] + lengths[last] - offsets[first]
    edges = np.concatenate([[0], np.cumsum(size)])
    base = edges[:-1].copy()
    base[some] -= offsets[first]
    # From each token's place in the text to its bytes in the vocabulary.
    shift = vocabulary.ends[ids] - lengths - offsets - np.repeat(base, counts)
    return vocabulary.data[np.repeat(shift, lengths) + np.arange(edges[-1])], edges


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id``, the token ``ids`` of its text, and the byte at which each token begins (``offsets``).

    ``ranks`` is the content of a rank file, a few megabytes that are sent to the tasks. Every
    piece is encoded by itself and special tokens are ordinary text. A null or empty text has
    no tokens; bytes that are not UTF-8 become U+FFFD first. With ``decoded``, the bytes that the
    ids give are added, so that a corpus can be checked in the same pass.
    """
    fields = [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("decoded", pa.binary())]
    schema = pa.schema(fields if decoded else fields[:-1])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            data, edges = flat(batch["text"])
            for a, b in slices(edges, _SLICE):  # results leave in parts as small as these
                ids, offsets, counts = _encoded(data[edges[a]:edges[b]], edges[a:b + 1] - edges[a], vocabulary)
                columns = [batch["doc_id"].slice(a, b - a), _lists(ids, counts), _lists(offsets, counts)]
                if decoded:
                    columns.append(unflat(*_decoded(ids, offsets, counts, vocabulary), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.make_valid_utf8("text").cast("binary").alias("text"))
    return texts.mapInArrow(encoded, "doc_id bigint, ids array<int>, offsets array<int>" + ", decoded binary" * decoded)


def decode(ids: Column, offsets: Column, ranks: bytes) -> Column:
    """Bytes of a run of tokens, also one from within a text. Null or empty arrays give no bytes."""

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array, places: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
        return unflat(*_decoded(tokens.flatten().to_numpy(), places.flatten().to_numpy(), counts, _vocabulary(ranks)), pa.binary())

    return decoded(ids, offsets)
