"""Vectorised word scanning of Arrow text columns.

Texts are scanned as UTF-8 bytes, a few megabytes at a time.  A word is a run
of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Spans are hashed from prefix sums of a polynomial in 64-bit
arithmetic and then mixed, so a hash costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters; all other characters count as letters.
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``(value + 1) * BASE**i``, from which any span's hash follows."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


class Block:
    """Some consecutive documents: their bytes, where each begins and what separates words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE):
        self.data, self.offsets, self.separators = data, offsets, separators

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        space = self.separators[self.data]
        if not len(space):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, after = np.ones(len(space), bool), np.ones(len(space), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        before[self.offsets[:-1][self.offsets[:-1] < len(space)]] = True
        after[self.offsets[1:] - 1] = True
        return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._word_spans[0]

    @property
    def ends(self) -> np.ndarray:
        return self._word_spans[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Where each document's words begin among all words."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def word_doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.word_offsets))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """Hashes of the words with A-Z in lower case."""
        return span_hash(prefix_sums(LOWER[self.data]), self.starts, self.ends)

    def shingles(self, n: int, whole_if_shorter: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """``hashes, documents`` of all n-word windows; a document with fewer words
        gives its whole sequence as one, if asked for."""
        prefix, first, last = prefix_sums(self.word_hashes), self.word_offsets[:-1], self.word_offsets[1:]
        at = np.arange(len(self.starts))
        at = at[at + n <= last[self.word_doc]]
        short = np.flatnonzero((last > first) & (last - first < n)) if whole_if_shorter else np.zeros(0, np.int64)
        hashes = np.concatenate([span_hash(prefix, at, at + n), span_hash(prefix, first[short], last[short])])
        return hashes, np.concatenate([self.word_doc[at], short])


def blocks(texts: pa.Array, max_bytes: int = 1 << 20, separators: np.ndarray = SPACE) -> Iterator[tuple[int, int, Block]]:
    """``first, end, block`` for runs of rows of up to ``max_bytes``, or one longer
    row; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, end, Block(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first],
                                separators)
        first = end


def encode_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The bytes of ascending spans, none of which overlap, as an encoded Arrow array."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[ends > starts]] += 1
    edges[ends[ends > starts]] -= 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    inside = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(inside)).dictionary_encode()


def words_of(block: Block, lower: bool = False) -> pa.DictionaryArray:
    """The words of a block; with ``lower``, A-Z count as a-z."""
    return encode_spans(LOWER[block.data] if lower else block.data, block.starts, block.ends)


def codes_of(encoded: pa.DictionaryArray) -> np.ndarray:
    """A number for each value, equal for equal values only."""
    return encoded.indices.to_numpy().astype(np.int64)


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def lists(values: np.ndarray, docs: np.ndarray, n_docs: int) -> pa.ListArray:
    """Values as one list a document; ``docs`` is ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(n_docs + 1)).astype(np.int32)),
                                    pa.array(values))
