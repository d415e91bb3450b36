"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is filed under the smallest hash of its short
grams.  Equal strings share it, so neighbouring strings with one smallest hash
form a run that only has to be compared with other runs of that hash.  Runs
that are equal as a whole are repeated throughout.  The rest, mostly where a
repeated passage ends, goes through a suffix sort.  Neighbours in that order that
agree over ``length`` bytes are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import Block, blocks, prefix_sums, span_hash
from indicalake.session import materialize, number_rows, recorded_copies, release

# Runs of one hash that are sorted together; more are dealt over several sorts.
RUNS_PER_SORT = 400
SUFFIXES_PER_SORT = 8192


def find_runs(block: Block, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """``documents, starts, lasts, grams, contexts``: runs of strings starting from
    ``starts`` to ``lasts`` under one smallest gram, with the hash of all they cover.

    A run ends where its gram's first occurrence leaves the string, so two strings of
    one run are never equal, not even in periodic text."""
    prefix = prefix_sums(block.data)
    if len(block.data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(block.data) - gram + 1)
    grams = span_hash(prefix, at, at + gram)
    smallest, width, wanted = grams, 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    doc_end = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(smallest)]
    inside = np.flatnonzero(np.arange(len(smallest)) + length <= doc_end)
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) != 1) | (smallest[inside[1:]] != smallest[inside[:-1]]) | (
        doc_end[inside[1:]] != doc_end[inside[:-1]]) | (grams[inside[:-1]] == smallest[inside[:-1]])
    first = np.flatnonzero(new)
    starts, lasts = inside[first], inside[np.append(first[1:], len(inside)) - 1]
    docs = np.searchsorted(block.offsets, starts, side="right") - 1
    return (docs, starts - block.offsets[docs], lasts - block.offsets[docs], smallest[starts].view(np.int64),
            span_hash(prefix, starts, lasts + length).view(np.int64))


def repeated(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Those of ``suffixes`` whose first ``length`` bytes another one shares, found by sorting them."""
    heads = np.lib.stride_tricks.sliding_window_view(data, length)[suffixes]
    order = np.argsort(heads.view(f"S{length}").ravel())
    equal = np.flatnonzero((heads[order[1:]] == heads[order[:-1]]).all(axis=1))
    return np.unique(suffixes[np.concatenate([order[equal], order[equal + 1]])])


def sort_runs(length: int):
    """Repeated strings among runs, given in the order of the sort they belong to."""
    def repeated_in(rows: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        base = np.cumsum([0] + [len(r["bytes"]) for r in rows])
        suffixes = np.concatenate([np.asarray(r["starts"], np.int64) + b for r, b in zip(rows, base)])
        found = repeated(data, suffixes, length)
        of = np.searchsorted(base, found, side="right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (np.diff(of) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(found)) - 1 if len(first) else first
        shift = np.array([r["first"] for r in rows]) - base[:-1]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r["row"] for r in rows])[of[first]]), pa.array(found[first] + shift[of[first]]),
             pa.array(found[last] + shift[of[first]] + length)], ["row", "start", "end"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key, n = [], None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if (r["gram"], r["part"]) != key and n >= SUFFIXES_PER_SORT:
                    yield repeated_in(rows)
                    rows, n = [], 0
                key = r["gram"], r["part"]
                rows.append(r)
                n += len(r["starts"])
        if rows:
            yield repeated_in(rows)
    return scan


def repeated_spans(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``row, start, end`` of strings of ``length`` bytes or more that also start elsewhere; they may overlap.

    ``texts`` has the columns ``row, id, text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column(1)):
                docs, *found = find_runs(block, length, gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(docs)), *map(pa.array, found)],
                    ["row", "first", "last", "gram", "context"])

    with recorded_copies() as made:
        every = materialize(texts.select("row", "text").mapInArrow(scan, "row long, first long, last long, gram long, context long"))
        met_again = every.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
        runs = materialize(every.join(met_again, "gram", "left_semi"))
        release(texts.sparkSession, [made.pop(0)])  # most runs are the only ones of their gram
    contexts = runs.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    shared = materialize(contexts.join(contexts.groupBy("gram").agg(F.count("*").alias("n_contexts")), "gram"))
    whole = (runs.join(shared.filter("n > 1").select("gram", "context"), ["gram", "context"])
             .select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, data = batch.column("row")[i].as_py(), (batch.column("text")[i].as_py() or "").encode()
                out = []
                for r in batch.column("runs")[i].as_py():
                    piece = data[r["first"]:r["last"] + length]
                    starts, parts = np.arange(r["last"] - r["first"] + 1), -(-r["n_contexts"] // RUNS_PER_SORT)
                    prefix = prefix_sums(np.frombuffer(piece, np.uint8)) if parts > 1 else None
                    part = span_hash(prefix, starts, starts + length) % np.uint64(parts) if parts > 1 else starts * 0
                    out += [{"gram": r["gram"], "part": int(p), "row": row, "first": r["first"], "bytes": piece,
                             "starts": starts[part == p].tolist()} for p in np.unique(part)]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                    {"gram": pa.int64(), "part": pa.int64(), "row": pa.int64(), "first": pa.int64(),
                     "bytes": pa.binary(), "starts": pa.list_(pa.int32())}))

    unsure = (shared.filter("n_contexts > 1").groupBy(F.col("one.row").alias("row"))
              .agg(F.collect_list(F.struct("gram", "n_contexts", "one.first", "one.last")).alias("runs")))
    partly = (texts.join(unsure, "row")  # with all columns, so that the caller's join can use the same shuffle
              .mapInArrow(cut, "gram long, part long, row long, first long, bytes binary, starts array<int>")
              .repartition("gram", "part").sortWithinPartitions("gram", "part")
              .mapInArrow(sort_runs(length), "row long, start long, end long"))
    return whole.union(partly)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                    gram: int = 50) -> DataFrame:
    """``row, id_col, n_bytes, spans, kept`` for every row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by a string of ``length`` bytes
    that also starts elsewhere, in the same text or another; ``kept`` holds the other
    bytes.  All copies go, the first included.  Null texts count as empty, and texts
    shorter than ``length`` stay whole.  ``row`` tells the rows apart.
    """
    texts = number_rows(docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))).select(
        "row", "doc.id", "doc.text").filter("row IS NOT NULL")
    spans = (repeated_spans(texts, length, gram)
             .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, merged = (batch.column(2)[i].as_py() or "").encode(), []
                for s in sorted((s["start"], s["end"]) for s in batch.column(3)[i].as_py() or ()):
                    if merged and s[0] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s[1])
                    else:
                        merged.append({"start": s[0], "end": s[1]})
                bounds = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([len(data)]),
                     pa.array([merged], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                     pa.array([kept], pa.binary())], ["row", "id", "n_bytes", "spans", "kept"])

    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans, "row", "left").select("row", "id", "text", "spans")
            .mapInArrow(remove, f"row long, id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
