"""Runs of words that repeat with a fixed period, such as looping model output.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least ``copies`` periods and ``min_words`` words long, and as long as
it can be.  Each of its words stands in it ``copies`` times.  So every word
that is rarer than that in the text splits it, then every word that is too
rare in its segment splits that, until nothing changes.  Ordinary prose falls
apart in a few rounds; only what is left is compared with itself at each lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import Block, blocks, codes_of, words_of

RUN = np.dtype([("doc", np.int64), ("start", np.int64), ("length", np.int64), ("period", np.int64)])


def split_by_rare_words(words: np.ndarray, segments: np.ndarray, copies: int, min_words: int
                        ) -> Iterator[tuple[int, int]]:
    """``first, end`` of the stretches whose words all stand in them ``copies`` times.

    ``segments`` numbers the texts that ``words`` come from, in ascending order.
    """
    at = np.arange(len(words))
    while len(at):
        key = segments * (int(words.max()) + 1) + words[at]
        _, where, count = np.unique(key, return_inverse=True, return_counts=True)
        frequent = count[where] >= copies
        # a segment without rare words is settled, the others are looked at again
        first = np.flatnonzero(np.diff(segments, prepend=-1))
        end = np.append(first[1:], len(at))
        settled = np.logical_and.reduceat(frequent, first)
        for a, b in zip(first[settled], end[settled]):
            yield int(at[a]), int(at[b - 1]) + 1
        going_on = frequent & ~np.repeat(settled, end - first)
        at, segments = at[going_on], segments[going_on]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(segments) != 0)
        segments = np.cumsum(new) - 1
        long = np.bincount(segments)[segments] >= max(min_words, copies) if len(at) else new
        at, segments = at[long], segments[long]


def equal_stretch(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which every word equals the one ``lag`` further on."""
    start, end, step = at, at, 64
    while True:
        part = words[end:end + step]
        ahead = words[end + lag:end + lag + step]
        differ = np.flatnonzero(part[:len(ahead)] != ahead)
        if len(differ) or len(ahead) < step:
            end += int(differ[0]) if len(differ) else len(ahead)
            break
        end, step = end + step, step * 2
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
    return start, end


def lag_scan(words: np.ndarray, copies: int, min_words: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in ``words``.

    A run of period ``lag`` agrees with itself at that lag over ``copies - 1``
    periods, hence at that many consecutive multiples of ``lag``.  Only there
    the stretch is measured, which keeps the work at n log n comparisons.  What
    also has a shorter period was found at that one.
    """
    found: dict[int, np.ndarray] = {}
    for lag in range(1, len(words) // copies + 1):
        grid = words[::lag]
        same = grid[1:] == grid[:-1]
        hits = same[copies - 2:].copy()
        for back in range(copies - 2):
            hits &= same[back:len(hits) + back]
        if not hits.any():
            continue
        places, done = np.flatnonzero(hits) * lag, np.zeros(hits.sum(), bool)
        for runs in [runs for period, runs in found.items() if lag % period == 0]:
            last = np.searchsorted(runs[:, 0], places, side="right") - 1
            done |= (last >= 0) & (runs[last, 1] > places + lag)
        after, runs = -1, []
        for place in places[~done]:
            if place >= after:
                start, end = equal_stretch(words, lag, int(place))
                after = end + 1
                if end - start + lag >= max(min_words, copies * lag):
                    runs.append((start, end + lag))
        if runs:
            found[lag] = np.array(runs)
    return [(int(start), int(end - start), period) for period, runs in found.items() for start, end in runs]


def block_runs(block: Block, copies: int, min_words: int) -> np.ndarray:
    """The runs of all documents of a block, by document, start and period; starts are word numbers."""
    words, found = codes_of(words_of(block)), []
    for first, end in split_by_rare_words(words, block.word_doc, copies, min_words):
        doc = block.word_doc[first]
        base = first - block.word_offsets[doc]
        found += [(doc, base + s, n, p) for s, n, p in lag_scan(words[first:end], copies, min_words)]
    return np.sort(np.array(found, RUN), order=["doc", "start", "period"])


def collapsed_texts(block: Block, runs: np.ndarray) -> pa.Array:
    """Every document's words joined by single spaces, with one period left of each run."""
    n = len(block.starts)
    change = np.zeros(n + 1, np.int64)
    first = block.word_offsets[runs["doc"]] + runs["start"]
    np.add.at(change, first + runs["period"], 1)
    np.add.at(change, first + runs["length"], -1)
    kept = np.flatnonzero(np.cumsum(change)[:n] == 0)
    joined = kept[:-1][block.word_doc[kept[:-1]] == block.word_doc[kept[1:]]]
    data, edges = np.append(block.data, np.uint8(32)), np.zeros(len(block.data) + 2, np.int64)
    data[block.ends[joined]] = 32  # what followed the word was white space
    edges[block.starts[kept]] += 1
    np.subtract.at(edges, block.ends[kept], 1)
    used = np.cumsum(edges)[:len(data)] > 0
    used[block.ends[joined]] = True
    offsets = np.concatenate([[0], np.cumsum(used)])[block.offsets]
    return pa.LargeStringArray.from_buffers(len(block.offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[used]))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", copies: int = 4,
              min_words: int = 6) -> DataFrame:
    """``id_col, n_words, runs, collapsed``: one row per document.

    ``runs`` lists ``start, length, period`` in words, by start and period.
    ``collapsed`` is the text with every run cut to its first period and words
    joined by one space.  A null or empty text has no words, no runs and an
    empty ``collapsed``.  Repeated rows and ids each get their row; other
    columns are left out.  A document is one unit of work, however long.
    """
    if copies < 2:
        raise ValueError("a run needs two copies at least")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "n_words", "runs", "collapsed"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column(1)):
                found = block_runs(block, copies, min_words)
                runs = pa.StructArray.from_arrays([pa.array(found[c]) for c in RUN.names[1:]], RUN.names[1:])
                offsets = np.searchsorted(found["doc"], np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(block.word_offsets)),
                     pa.ListArray.from_arrays(pa.array(offsets), runs),
                     collapsed_texts(block, found).cast(pa.string())], names)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(
        scan, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
