"""Near-duplicate groups: a Jaccard join over word n-grams with vertical partitioning.

All n-grams stand in one global order, rare ones first.  Two similar sets must
share an n-gram among their first few, which gives the candidates.  The order is
cut into fragments; a candidate pair's overlap is counted in each fragment by
itself and summed.  The first fragment, the prefix, is counted first and rules
out nearly all pairs that are not similar.

Documents with equal sets form one class, and only classes are joined.  Groups
are the connected components of the links, so in a first round each shared
n-gram's classes are compared with the most copied one only; a second round
compares just those classes that are still apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.llm.components import connected_components
from indicalake.llm.text_scan import Block, blocks, lists, mix, prefix_sums
from indicalake.session import materialize, number_rows

TABLE_BITS = 22
SLICES = 16


def count_table(texts: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur, counted over all texts in ``2**TABLE_BITS`` hashed cells.

    Its size is fixed.  As n-grams share cells it only serves to order them, for
    which any table gives right results and a precise one fast joins.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                np.add.at(table, (block.shingles(n)[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.uint32(1))
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(table, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array(packed, pa.binary())], ["slice", "counts"])

    def add(a: bytes, b: bytes) -> bytes:
        total = np.frombuffer(zlib.decompress(a), np.uint32) + np.frombuffer(zlib.decompress(b), np.uint32)
        return zlib.compress(total.tobytes(), 1)

    parts = dict(texts.mapInArrow(count, "slice long, counts binary").rdd
                 .map(lambda r: (r[0], bytes(r[1]))).reduceByKey(add, SLICES).collect())
    return np.concatenate([np.frombuffer(zlib.decompress(parts[i]), np.uint32) for i in range(SLICES)]
                          if parts else [np.zeros(1 << TABLE_BITS, np.uint32)])


def levels(table: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale from 0 to 31."""
    return np.minimum(np.log2(table.astype(np.float64) + 1), 31).astype(np.uint8)


def fragment_ends(table: np.ndarray, fragments: int) -> list[int]:
    """Where to cut the order so that each fragment gets a like share of all n-grams."""
    level = levels(table)
    mass = np.bincount(level, weights=table, minlength=32).cumsum()
    if not mass[-1]:
        return []
    shares = np.arange(1, fragments) / fragments * mass[-1]
    at = np.searchsorted(mass, shares)
    before = np.concatenate([[0], mass])[at]
    inside = (shares - before) / np.maximum(mass[at] - before, 1)
    return [(int(a) << 58) + int(x * (1 << 58)) for a, x in zip(at, inside)]


def ranked_sets(block: Block, n: int, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ranks, documents``: each document's distinct n-grams as their places in the
    global order, ascending within the document.  Ranks stay below 2**63."""
    hashes, docs = block.shingles(n)
    cell = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    ranks = (level[cell].astype(np.uint64) << np.uint64(58)) | (mix(hashes) >> np.uint64(6))
    order = np.lexsort((ranks, docs))
    ranks, docs = ranks[order], docs[order]
    new = np.ones(len(ranks), bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (docs[1:] != docs[:-1])
    return ranks[new].astype(np.int64), docs[new]


def prefixes(texts: DataFrame, n: int, percent: int, level) -> DataFrame:
    """``row, id, size, digest, check, prefix``; two equal sets have equal size, digest and check."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column(2)):
                ranks, docs = ranked_sets(block, n, level.value)
                bounds = np.searchsorted(docs, np.arange(end - first + 1))
                size = np.diff(bounds)
                unsigned = ranks.astype(np.uint64)
                digest, check = (np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64)[bounds])
                                 for x in (mix(unsigned), mix(unsigned ^ np.uint64(0x5DEECE66D))))
                kept = size - -(-size * percent // 100) + 1
                inside = np.arange(len(ranks)) - bounds[docs] < kept[docs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first),
                     pa.array(size), pa.array(digest.view(np.int64)), pa.array(check.view(np.int64)),
                     lists(ranks[inside], docs[inside], end - first)],
                    ["row", "id", "size", "digest", "check", "prefix"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"row long, id {id_type}, size long, digest long, check long, prefix array<long>")


def fragments(texts: DataFrame, n: int, level, ends: list[int]) -> DataFrame:
    """``node, fragment, grams``: whole sets, cut at ``ends`` of the global order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, block in blocks(batch.column(1)):
                ranks, docs = ranked_sets(block, n, level.value)
                part = docs * (len(ends) + 1) + np.searchsorted(np.array(ends, np.int64), ranks, side="right")
                keys, starts = np.unique(part, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + keys // (len(ends) + 1))), pa.array(keys % (len(ends) + 1)),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(ranks)).astype(np.int32)), pa.array(ranks))],
                    ["node", "fragment", "grams"])

    return texts.select("row", "text").mapInArrow(scan, "node long, fragment long, grams array<long>")


def alike(shared: Column, percent: int) -> Column:
    return 100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)


def within_reach(percent: int) -> Column:
    """Pairs that sizes and ``own`` n-grams do not rule out.

    ``own`` counts a prefix's n-grams that no other prefix has.  The prefix that
    ends earlier cannot share them with the other set at all.
    """
    most = F.when(F.col("a_last") <= F.col("b_last"), F.col("a_size") - F.col("a_own")).otherwise(
        F.col("b_size") - F.col("b_own"))
    return ((100 * F.col("a_size") >= percent * F.col("b_size")) & (100 * F.col("b_size") >= percent * F.col("a_size"))
            & alike(most, percent))


def may_be_first(percent: int) -> Column:
    """Whether a shared n-gram can be the first that two similar sets share: what
    stands before it in either set is not shared, and that must not be too much."""
    least = F.ceil(percent * (F.col("a_size") + F.col("b_size")) / (100 + percent) - 1e-9)
    return (F.col("a_place") <= F.col("a_size") - least) & (F.col("b_place") <= F.col("b_size") - least)


def links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int, level, ends: list[int]) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are similar, by exact overlap."""
    side = lambda x: classes.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("prefix").alias(f"{x}_prefix"))
    # Up to the earlier end of both prefixes the overlap is known; beyond it, at most all the rest is shared.
    end = F.least(F.element_at("a_prefix", -1), F.element_at("b_prefix", -1))
    rest = F.least(*[F.col(f"{x}_size") - F.size(F.filter(f"{x}_prefix", lambda g: g <= end)) for x in "ab"])
    near = materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                       .filter(alike(F.size(F.array_intersect("a_prefix", "b_prefix")) + rest, percent))
                       .select("a", "b", "a_size", "b_size"))
    nodes = near.select(F.col("a").alias("row")).union(near.select("b")).distinct()
    cut = materialize(fragments(texts.join(nodes, "row", "left_semi"), n, level, ends))
    partial = (near.join(cut.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("a_grams")), "a")
               .join(cut.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("b_grams")), ["b", "fragment"])
               .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")))
    return (partial.groupBy("a", "b", "a_size", "b_size").agg(F.sum("shared").alias("shared"))
            .filter(alike(F.col("shared"), percent)).select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                      n_fragments: int = 8) -> DataFrame:
    """``row, id_col, n_shingles, component_id, first`` for every row of ``docs``.

    Two documents are linked if their sets of ``n``-word shingles (A-Z in lower
    case) have a Jaccard similarity of ``percent`` or more; a shorter text is one
    shingle.  ``component_id`` is the smallest id reachable over links and ``first``
    marks one row of each group, one with that id.  Null and empty texts have no
    shingles and are linked with nothing.  Repeated rows are copies of each other.
    """
    texts = number_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).select("row", "doc.*")
    return similar_texts(texts, n, percent, n_fragments).withColumnRenamed("id", id_col)


def similar_texts(texts: DataFrame, n: int = 5, percent: int = 80, n_fragments: int = 8) -> DataFrame:
    """``similar_documents`` for a stored table ``row, id, text``."""
    table = count_table(texts.select("text"), n)
    level, ends = texts.sparkSession.sparkContext.broadcast(levels(table)), fragment_ends(table, n_fragments)
    sets = materialize(prefixes(texts, n, percent, level).withColumn("alone", F.when(F.col("size") == 0, F.col("row")).otherwise(-1)))
    key = ["size", "digest", "check", "alone"]
    classes = materialize(sets.groupBy(*key).agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min(F.struct("id", "row")).alias("lowest"),
        F.min_by("prefix", "row").alias("prefix")))

    grams = classes.select("node", "copies", F.posexplode("prefix").alias("place", "gram"))
    hubs = (grams.groupBy("gram").agg(F.count("*").alias("n"), F.max(F.struct("copies", -F.col("node"))).alias("hub"))
            .filter("n > 1").select("gram", (-F.col("hub.col2")).alias("hub")))
    grams = materialize(grams.join(hubs, "gram").select("gram", "node", "place", "hub"))
    facts = materialize(grams.groupBy("node").agg(F.count("*").alias("n_shared")).join(classes, "node").select(
        "node", "size", F.element_at("prefix", -1).alias("last"), (F.size("prefix") - F.col("n_shared")).alias("own")))
    about = lambda x: facts.select(*[F.col(c).alias(x if c == "node" else f"{x}_{c}") for c in facts.columns])
    pairs = (grams.filter("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
             .join(about("a"), "a").join(about("b"), "b").filter(within_reach(percent)).select("a", "b"))
    found = materialize(links(pairs, classes, texts, n, percent, level, ends))

    joined = (grams.select("gram", "node", "place").join(facts, "node").join(connected_components(found), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = (joined.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("gram"))
    joined = materialize(joined.join(apart, "gram", "left_semi"))
    side = lambda x: joined.select("gram", *[F.col(c).alias(x if c == "node" else f"{x}_{c}")
                                             for c in joined.columns if c != "gram"])
    pairs = (side("a").join(side("b"), "gram").filter("a < b AND a_component != b_component")
             .filter(within_reach(percent) & may_be_first(percent)).select("a", "b").distinct())
    found = found.union(links(pairs, classes, texts, n, percent, level, ends))

    grouped = (classes.join(connected_components(found), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("first"))
    return (sets.join(grouped.join(lowest, "component").select(*key, "first"), key)
            .select("row", "id", F.col("size").alias("n_shingles"),
                    F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("first")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    rows = number_rows(docs)
    texts = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    first = similar_texts(texts, **options).filter("first").select("row")
    return rows.join(first, "row", "left_semi").select("doc.*")
