"""Benchmark decontamination by latent semantic retrieval.

The corpus is cut into passages, weighted by TF-IDF, and a randomised singular
value decomposition finds the directions in which passages differ most.  In that
space every stretch of a document is compared with the benchmark's passages of
like length.  Close ones are then checked word by word: they must share a long
common subsequence with the passage and with its answer, its last sentence.  So
changed, dropped and added words do not hide a leak.  Items of few words or
without letters have no telling direction; they are also looked up as they stand.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import NO_LETTER, SPACE, Block, blocks
from indicalake.session import number_rows

CELL_BITS = 15  # words are hashed to this many bits, which fixes the model's size
DIMENSIONS = 96
PASSAGE_WORDS = 64
LENGTHS = (8, 11, 16, 23, 32, 45, 64)  # of the stretches compared, in words
BLOCK_BYTES = 1 << 18
MARKS = 1 << 10  # word hashes are cut to this range to rule out pairs quickly
PAIRS_AT_ONCE = 1 << 14


def word_cells(block: Block) -> np.ndarray:
    return (block.word_hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def summed_over(texts: DataFrame, add_to: Callable[[np.ndarray, Block], None], shape: tuple[int, ...]) -> np.ndarray:
    """An array of fixed shape that every block of texts adds to, summed up on the executors."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for _, _, block in blocks(batch.column(0), BLOCK_BYTES, NO_LETTER):
                if len(block.starts):
                    add_to(total, block)
        parts = np.array_split(total, 8)
        yield pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array([zlib.compress(p.tobytes(), 1) for p in parts])],
                                         ["part", "sums"])

    def add(a: bytes, b: bytes) -> bytes:
        both = [np.frombuffer(zlib.decompress(x), np.float32) for x in (a, b)]
        return zlib.compress((both[0] + both[1]).tobytes(), 1)

    sums = dict(texts.mapInArrow(scan, "part long, sums binary").rdd.map(lambda r: (r[0], bytes(r[1])))
                .reduceByKey(add, 8).collect())
    if not sums:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(zlib.decompress(sums[i]), np.float32) for i in range(8)]).reshape(shape).astype(float)


def passages(block: Block) -> np.ndarray:
    """The passage that each word belongs to, numbered over the block."""
    place = np.arange(len(block.starts)) - block.word_offsets[block.word_doc]
    return np.cumsum((place % PASSAGE_WORDS == 0)) - 1


def fit_directions(texts: DataFrame) -> np.ndarray:
    """Word vectors: each cell's inverse document frequency times its part in the leading
    singular vectors of all TF-IDF passages.

    One pass over all texts counts the words.  A second multiplies the passages'
    matrix with a random one and back, from which a Nystroem step gives singular
    vectors and values.
    """
    cells = 1 << CELL_BITS

    def count(total: np.ndarray, block: Block) -> None:
        pairs = np.unique(passages(block) * cells + word_cells(block))
        total[:-1] += np.bincount(pairs % cells, minlength=cells)
        total[-1] += pairs[-1] // cells + 1

    counts = summed_over(texts, count, (cells + 1,))
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    rng = np.random.default_rng(0)
    random = rng.standard_normal((cells, DIMENSIONS))
    shared = texts.sparkSession.sparkContext.broadcast(((random * idf[:, None]).astype(np.float32), idf))

    def multiply(total: np.ndarray, block: Block) -> None:
        weighted, idf = shared.value
        cell, passage = word_cells(block), passages(block)
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        norm = np.sqrt(np.add.reduceat(idf[cell] ** 2, first))
        product = np.add.reduceat(weighted[cell], first) / (norm ** 2).astype(np.float32)[:, None]
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        met = cell[order][starts]
        total[met] += np.add.reduceat(product[passage[order]], starts) * idf[met][:, None]

    sketch = summed_over(texts, multiply, (cells, DIMENSIONS))
    basis, upper = np.linalg.qr(sketch)
    values, vectors = np.linalg.eigh(upper @ np.linalg.pinv(random.T @ sketch, hermitian=True, rcond=1e-8) @ upper.T)
    order = np.argsort(-values)
    telling = order[1:][values[order[1:]] > 1e-6 * values[order[0]]]  # the first only tells how common the words are
    order = telling if len(telling) else order[:1]  # the rest is rounding noise, which scaling would blow up
    scale = np.sqrt(np.maximum(values[order], 1e-9))  # all directions count alike
    return (idf[:, None] * (basis @ vectors[:, order]) / scale).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """The length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


class Benchmark:
    """Benchmark passages as vectors, by length, with the words to check."""

    def __init__(self, items: list[tuple], vectors: np.ndarray):
        self.ids, self.words, self.answers, embedded = [], [], [], []
        whole: dict[tuple, dict[int, list]] = {}
        for item, text in items:
            block = next(blocks(pa.array([text]), separators=NO_LETTER))[2]
            words, cells = block.word_hashes.tolist(), word_cells(block)
            last = re.split(r"(?<=[.!?\n])\s+", (text or "").strip())[-1]
            answer = next(blocks(pa.array([last]), separators=NO_LETTER))[2].word_hashes.tolist()
            if len(words) < LENGTHS[0]:
                exact = block if words else next(blocks(pa.array([text])))[2]
                if n := len(exact.starts):
                    sequence = int(exact.shingles(n)[0][0])
                    whole.setdefault((bool(words), n), {}).setdefault(sequence, []).append(item)
            n_parts = -(-len(words) // LENGTHS[-1])
            for part in np.array_split(np.arange(len(words)), n_parts) if words else []:
                self.ids.append(item)
                self.words.append([words[i] for i in part])
                self.answers.append(answer if part[-1] == len(words) - 1 else [])
                embedded.append(vectors[cells[part]].sum(axis=0))
        matrix = np.array(embedded, np.float32).reshape(len(embedded), vectors.shape[1])
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-9
        nearest = [int(np.argmin([abs(np.log(n / max(len(w), 1))) for n in LENGTHS])) for w in self.words]
        self.by_length = [(n, np.array([i for i, k in enumerate(nearest) if k == c], np.int64)) for c, n in enumerate(LENGTHS)]
        self.by_length = [(n, at, matrix[at].T.copy()) for n, at in self.by_length if len(at)]
        self.marks = np.zeros((len(self.words), MARKS), bool)
        for row, words in zip(self.marks, self.words):
            row[[w % MARKS for w in words]] = True
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.whole = [(*key, np.array(sorted(found), np.uint64), [found[h] for h in sorted(found)]) for key, found in whole.items()]

    def needed(self, sizes: np.ndarray, least: float) -> np.ndarray:
        """How many words of passages of these sizes a leak shares."""
        return np.maximum(least * sizes, np.minimum(sizes, LENGTHS[0]))

    def may_match(self, items: np.ndarray, low: np.ndarray, high: np.ndarray, marks: np.ndarray, least: float) -> np.ndarray:
        """Whether the words ``low`` to ``high`` hold enough words of the passage, in any order.
        It never rules out a match."""
        out = np.zeros(len(items), bool)
        for k in range(0, len(items), PAIRS_AT_ONCE):
            i, a, b = (x[k:k + PAIRS_AT_ONCE] for x in (items, low, high))
            at = a[:, None] + np.arange((b - a).max())
            held = self.marks[i[:, None], marks[np.minimum(at, len(marks) - 1)]] & (at < b[:, None])
            out[k:k + PAIRS_AT_ONCE] = held.sum(axis=1) >= self.needed(self.sizes[i], least)
        return out

    def look_up(self, block: Block) -> Iterator[tuple[int, object]]:
        """``document, item`` for short items and those without letters that stand in a text word for word."""
        spaced = Block(block.data, block.offsets, SPACE)
        for letters, n, sequences, items in self.whole:
            hashes, docs = (block if letters else spaced).shingles(n, whole_if_shorter=False)
            place = np.minimum(np.searchsorted(sequences, hashes), len(sequences) - 1)
            hit = np.flatnonzero(sequences[place] == hashes)
            for doc, i in set(zip(docs[hit].tolist(), place[hit].tolist())):
                yield from ((doc, item) for item in items[i])

    def matches(self, i: int, stretch: list[int], least: float) -> float:
        """The share of passage ``i`` found in order, or 0 if it or its answer falls short."""
        words, answer = self.words[i], self.answers[i]
        shared = common_subsequence(words, stretch)
        if shared < self.needed(len(words), least):
            return 0.0
        return shared / len(words) if common_subsequence(answer, stretch) >= 0.5 * len(answer) else 0.0

    def search(self, block: Block, vectors: np.ndarray, closeness: float, least: float) -> Iterator[tuple]:
        """``document, item, cosine, share`` of the leaks in a block."""
        sums = np.zeros((len(block.starts) + 1, vectors.shape[1]), np.float32)
        np.cumsum(vectors[word_cells(block)], axis=0, out=sums[1:])
        first, sizes, hashes = block.word_offsets[:-1], np.diff(block.word_offsets), block.word_hashes
        marks = (hashes % np.uint64(MARKS)).astype(np.int64)
        found: dict[tuple, tuple] = {key: (1.0, 1.0) for key in self.look_up(block)}
        for length, items, matrix in self.by_length:
            step = length // 4
            n = np.where(sizes > 0, -(-np.maximum(sizes - length, 0) // step) + 1, 0)
            doc = np.repeat(np.arange(len(sizes)), n)
            place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = first[doc] + np.minimum(place * step, np.maximum(sizes[doc] - length, 0))
            end = np.minimum(start + length, first[doc] + sizes[doc])
            stretch = sums[end] - sums[start]
            stretch /= np.linalg.norm(stretch, axis=1, keepdims=True) + 1e-9
            cosine = stretch @ matrix
            low, high = np.maximum(start - length // 2, first[doc]), np.minimum(end + length // 2, first[doc] + sizes[doc])
            near, of = np.nonzero(cosine >= closeness)
            possible = self.may_match(items[of], low[near], high[near], marks, least)
            for w, i in zip(near[possible].tolist(), of[possible].tolist()):
                key, close = (int(doc[w]), self.ids[items[i]]), float(cosine[w, i])
                if key not in found or found[key][1] < 1:
                    share = self.matches(int(items[i]), hashes[low[w]:high[w]].tolist(), least)
                    if share > found.get(key, (0, 0))[1]:
                        found[key] = close, share
        return ((*key, *value) for key, value in found.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", **options) -> DataFrame:
    """``row, id_col, item_col, cosine, share``: benchmark items found in documents.

    ``share`` is the part of the item's words found in order.  The benchmark is
    compared in blocks of about ``items_at_once`` items, each against all documents.
    Null and empty texts, on either side, leak nothing; repeated rows are reported
    one by one.  ``row`` tells the rows of ``docs`` apart.
    """
    texts = number_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).select("row", "doc.*")
    return leaks_in(texts, benchmark, item_col, **options).withColumnsRenamed({"id": id_col, "item": item_col})


def leaks_in(texts: DataFrame, benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
             closeness: float = 0.4, least: float = 0.6, items_at_once: int = 20_000) -> DataFrame:
    """``row, id, item, cosine, share``: ``find_leaks`` for a stored table ``row, id, text``."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL").distinct()
    context, vectors = texts.sparkSession.sparkContext, fit_directions(texts.select("text"))
    word_vectors, n_blocks = context.broadcast(vectors), max(1, -(-items.count() // items_at_once))
    types = {x: d.schema[x].dataType.simpleString() for x, d in (("id", texts), ("item", items))}
    found = None
    for k in range(n_blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        passages_of = context.broadcast(Benchmark([(r.item, r.text) for r in part], vectors))

        def search(batches: Iterator[pa.RecordBatch], passages_of=passages_of) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, block in blocks(batch.column(2), BLOCK_BYTES, NO_LETTER):
                    leaks = list(passages_of.value.search(block, word_vectors.value, closeness, least))
                    if leaks:
                        doc, item, cosine, share = zip(*leaks)
                        at = pa.array([first + d for d in doc])
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(at), batch.column(1).take(at), pa.array(item), pa.array(cosine), pa.array(share)],
                            ["row", "id", "item", "cosine", "share"])

        here = texts.mapInArrow(search, f"row long, id {types['id']}, item {types['item']}, cosine double, share double")
        found = here if found is None else found.union(here)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    rows = number_rows(docs)
    texts = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    leaks = leaks_in(texts, benchmark, **options).select("row").distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")
