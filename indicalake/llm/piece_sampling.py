"""Sampled SentencePiece segmentations that decode to the exact text.

All ways to cut a text into pieces form a lattice.  Forward filtering sums the
probability of reaching each position; backward sampling then draws pieces from
the end, each in proportion to the paths it completes.  No piece crosses the end
of a word, so the lattice of every distinct word is filtered once and the words
of many documents are sampled together.  Random numbers are hashed from a row's
key and the place in its text, so a row is always cut the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import mix, prefix_sums, span_hash
from indicalake.llm.token_counts import PRE_TOKEN

SPACE_MARK = "▁"
BYTE_LOG_PROB = -25.0


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceVocabulary:
    """A model's pieces as text with log-probabilities.

    The merge order of a BPE model stands for frequency: the piece of rank r gets a
    probability in proportion to ``(r + 10) ** -sharpness``.  Bytes spell what no
    piece covers, including the mark that stands for a space.
    """

    def __init__(self, path: str, sharpness: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(SPACE_MARK, " ")
                self.bytes_of.append(text.encode())
                if text and " " not in text.lstrip(" "):
                    self.ids[text] = i
        self.longest = max(map(len, self.ids), default=1)
        first = min(self.ids.values(), default=0)
        self.log_prob = -sharpness * np.log(np.maximum(np.arange(len(self.bytes_of)) - first, 0) + 10)
        self.ascii_ids = np.array(self.byte_ids[:128])
        self.log_prob[self.byte_ids] = BYTE_LOG_PROB
        # all beginnings of pieces by hash, with the piece's id where it is complete
        starts = sorted({text[:k] for text in self.ids for k in range(1, len(text) + 1)})
        ends = np.cumsum([len(x) for x in starts])
        hashes = span_hash(prefix_sums(code_points("".join(starts))), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.start_hashes, self.start_ids = hashes[order], np.array([self.ids.get(x, -1) for x in starts])[order]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()


@lru_cache(maxsize=2)
def load_lattices(path: str, sharpness: float) -> Lattices:
    return Lattices(PieceVocabulary(path, sharpness))


class Lattices:
    """Filtered lattices of words, kept as flat arrays of states and their incoming edges.

    A state is a position in a word.  Its edges lie next to each other with
    cumulative probabilities; the last one's is above 1.  State 0 is every word's
    beginning.
    """

    LIMIT = 3_000_000  # edges held before all are forgotten

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.clear(self.LIMIT)

    def clear(self, size: int) -> None:
        self.words: dict[str, int] = {}
        self.n_states, self.n_edges = 1, 0
        self.first_edge, self.piece, self.source = (np.zeros(size, np.int32) for _ in range(3))
        self.cumulative = np.zeros(size, np.float32)

    def edges(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, end, piece`` of every piece in the words; characters that no piece
        covers are spelled in bytes, marked by the negative code point unless one byte does."""
        v, prefix = self.vocabulary, prefix_sums(text)
        at, size, found = np.arange(len(text)), 1, []
        while len(at):
            hashes = span_hash(prefix, at, at + size)
            place = np.minimum(np.searchsorted(v.start_hashes, hashes), len(v.start_hashes) - 1)
            known = v.start_hashes[place] == hashes
            piece = np.where(known, v.start_ids[place], -1)
            if size == 1:
                bare = at[piece < 0]
                codes = text[bare].astype(np.int64)
                found.append((bare, bare + 1, np.where(codes < 128, v.ascii_ids[codes & 127], -codes - 1)))
            found.append((at[piece >= 0], at[piece >= 0] + size, piece[piece >= 0]))
            at = at[known & (at + size < word_end[at])]
            size += 1
        return tuple(np.concatenate(x) for x in zip(*found))

    def add(self, words: list[str]) -> None:
        """Forward filtering of new words, all words' first positions first."""
        text, sizes = code_points("".join(words)), np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        word_start, word_end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
        start, end, piece = self.edges(text, word_end)
        depth = end - word_start[end - 1]
        order = np.lexsort((end, depth))
        start, end, piece, depth = start[order], end[order], piece[order], depth[order]
        if max(self.n_edges + len(piece), self.n_states + len(text)) > len(self.piece):
            raise MemoryError("more edges than there is room for")

        weight = np.where(piece >= 0, self.vocabulary.log_prob[np.maximum(piece, 0)], BYTE_LOG_PROB)
        inner, total = start > word_start[end - 1], np.zeros(len(text) + 1)
        levels = np.flatnonzero(np.diff(depth, prepend=0, append=depth[-1] + 1))
        for a, b in zip(levels, levels[1:]):
            reached = weight[a:b] + np.where(inner[a:b], total[start[a:b]], 0)
            first = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            counts = np.diff(np.append(first, b - a))
            highest = np.maximum.reduceat(reached, first)
            share = np.exp(reached - np.repeat(highest, counts))
            mass = np.add.reduceat(share, first)
            total[end[a:b][first]] = highest + np.log(mass)
            share /= np.repeat(mass, counts)
            summed = np.cumsum(share)
            summed -= np.repeat(summed[first] - share[first], counts)
            summed[np.append(first[1:], b - a) - 1] = 2
            self.cumulative[self.n_edges + a:self.n_edges + b] = summed
            self.first_edge[self.n_states - 1 + end[a:b][first]] = self.n_edges + a + first
        here = slice(self.n_edges, self.n_edges + len(piece))
        self.piece[here], self.source[here] = piece, np.where(inner, self.n_states - 1 + start, 0)
        self.words.update(zip(words, (self.n_states - 1 + ends).tolist()))
        self.n_states, self.n_edges = self.n_states + len(text), self.n_edges + len(piece)

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Backward sampling of whole texts, all their words at once."""
        split = [PRE_TOKEN.findall(t) for t in texts]
        new = {w for words in split for w in words if w not in self.words}
        room = self.vocabulary.longest * sum(map(len, new))
        if self.n_edges + room > len(self.piece):
            new = {w for words in split for w in words}
            self.clear(max(self.LIMIT, self.vocabulary.longest * sum(map(len, new)) + 1))
        if new:
            self.add(list(new))
        sizes = np.array([len(words) for words in split])
        state = np.fromiter((self.words[w] for words in split for w in words), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(state)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seeds = mix(keys.astype(np.uint64))[doc] + mix(place.astype(np.uint64))

        word, drawn, step = np.arange(len(state)), [], 0
        while len(word):
            chance = (mix(seeds[word] + np.uint64(step)) >> np.uint64(11)) / float(1 << 53)
            edge = self.first_edge[state].astype(np.int64)
            beyond = np.flatnonzero(chance >= self.cumulative[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[chance[beyond] >= self.cumulative[edge[beyond]]]
            drawn.append((word, self.piece[edge]))
            state = self.source[edge]
            word, state, step = word[state > 0], state[state > 0], step + 1

        n_pieces = np.zeros(len(doc), np.int64)
        for words, _ in drawn:
            n_pieces[words] += 1
        ends = np.cumsum(n_pieces)
        ids = np.zeros(n_pieces.sum(), np.int32)
        for k, (words, pieces) in enumerate(drawn):  # drawn from the end of each word
            ids[ends[words] - 1 - k] = pieces
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return [self._spell(ids[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        if not len(ids) or ids.min() >= 0:
            return ids
        parts = [[i] if i >= 0 else [self.vocabulary.byte_ids[b] for b in chr(-i - 1).encode()] for i in ids.tolist()]
        return np.array([i for part in parts for i in part], np.int32)


def sample_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  sharpness: float = 2.0, seed: int = 0) -> DataFrame:
    """``id_col, n_pieces, pieces, lossless`` for every row of ``docs``.

    ``pieces`` is a sampled segmentation; a higher ``sharpness`` favours frequent and so
    fewer pieces.  ``lossless`` tells that they decode to the exact text.  Equal ids, texts and seeds give equal pieces.  A null text counts
    as empty and has no pieces; null ids share one key.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"), F.col(text_col).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = load_lattices(model_path, sharpness)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                texts = [t or "" for t in part.column(2).to_pylist()]
                found = lattices.sample(texts, part.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
                lossless = [lattices.vocabulary.decode(ids.tolist()) == t for ids, t in zip(found, texts)]
                sizes = np.array([len(ids) for ids in found], np.int64)
                pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                                  pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), pieces, pa.array(lossless)],
                                                 ["id", "n_pieces", "pieces", "lossless"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(sample, f"id {id_type}, n_pieces long, pieces array<int>, lossless boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``text``, what ``pieces_col`` spells; null pieces spell nothing."""
    @F.pandas_udf("string")
    def decode(pieces):
        vocabulary = load_lattices(model_path, 2.0).vocabulary
        return pieces.map(lambda ids: vocabulary.decode([] if ids is None else list(ids)))

    return encoded.withColumn("text", decode(F.col(pieces_col)))
