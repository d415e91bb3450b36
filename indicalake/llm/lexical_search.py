"""Rank documents for text queries by their common terms, with an index of bit slices.

Every document has a Bloom signature of its terms and of how often each
occurs.  Signatures of equal length are stored crosswise: slice ``i`` of a group
holds bit ``i`` of all its documents, so a few slices, joined by *and*, tell for
all of them at once which may hold a term.  They never miss one.  Summing the
terms' weights over the slices therefore bounds every document's score from
above.  The documents with the best bounds are scored from their texts.  Then
all others whose bound reaches the last place of that ranking are scored too,
which makes the result exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.llm.text_scan import blocks, codes_of, mix, words_of
from indicalake.session import materialize

# Everything in ASCII but letters and digits separates terms.
NO_TERM = np.ones(256, bool)
NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# A signature holds a key for each term, and more for terms that occur 2, 3, 5 and 9 times.
LEVELS = (1, 2, 3, 5, 9)
HASHES, BITS_A_KEY = 4, 16
GROUP_BITS = 1 << 25
NO_ID = 2 ** 63 - 1  # stands for a null id, which comes after all others

INDEX_SCHEMA = pa.schema([("width", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                          ("slices", pa.binary()), ("terms", pa.list_(pa.string())), ("n_docs", pa.list_(pa.int64()))])
INDEX = "width long, ids array<long>, lengths array<long>, slices binary, terms array<string>, n_docs array<long>"


def slice_numbers(keys: np.ndarray, width: int) -> list[np.ndarray]:
    """The slices that hold each key in signatures of ``width`` bits, a power of two."""
    step = mix(keys) | np.uint64(1)
    return [((keys + np.uint64(i) * step) & np.uint64(width - 1)).astype(np.int64) for i in range(HASHES)]


def level_keys(hashes: np.ndarray, level: int) -> np.ndarray:
    return mix(hashes + np.uint64(level))


class Group:
    """Documents whose signatures have the same width."""

    def __init__(self, width: int):
        self.width, self.ids, self.lengths, self.docs, self.keys, self.n = width, [], [], [], [], 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> None:
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.docs.append(docs + self.n)
        self.keys.append(keys)
        self.n += len(ids)

    def row(self) -> pa.RecordBatch:
        bits, docs = np.zeros((self.width, self.n), bool), np.concatenate(self.docs)
        for at in slice_numbers(np.concatenate(self.keys), self.width):
            bits[at, docs] = True
        return index_row(width=self.width, ids=np.concatenate(self.ids), lengths=np.concatenate(self.lengths),
                         slices=np.packbits(bits, axis=1).tobytes())


def index_row(**columns) -> pa.RecordBatch:
    """One row of the index; arrays become lists, columns not given are null."""
    row = []
    for field in INDEX_SCHEMA:
        value = columns.get(field.name)
        if value is not None and pa.types.is_list(field.type):
            values = (value if isinstance(value, pa.Array) else pa.array(value)).cast(field.type.value_type)
            row.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        else:
            row.append(pa.array([value], field.type))
    return pa.RecordBatch.from_arrays(row, schema=INDEX_SCHEMA)


def build_index(rows: DataFrame) -> DataFrame:
    """The index of ``id, text``: rows with the slices of a group of documents, and rows
    with the terms of some documents and how many hold each.

    Documents without terms are left out.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, Group] = {}
        for batch in batches:
            for first, end, block in blocks(batch.column(1), separators=NO_TERM):
                if not len(block.starts):
                    continue
                words = words_of(block, lower=True)
                codes, n_terms = codes_of(words), len(words.dictionary)
                hashes = np.empty(n_terms, np.uint64)
                hashes[codes] = block.word_hashes
                pairs, times = np.unique(block.word_doc * n_terms + codes, return_counts=True)
                docs, terms = pairs // n_terms, pairs % n_terms
                yield index_row(terms=words.dictionary, n_docs=np.bincount(terms, minlength=n_terms))

                frequent = [times >= least for least in LEVELS]
                key_docs = np.concatenate([docs[f] for f in frequent])
                keys = np.concatenate([level_keys(hashes[terms[f]], i) for i, f in enumerate(frequent)])
                n_keys = np.bincount(key_docs, minlength=end - first)
                size = np.ceil(np.log2(np.maximum(n_keys, 4) * BITS_A_KEY)).astype(np.int64)
                ids, lengths = batch.column(0).slice(first, end - first).to_numpy(), np.diff(block.word_offsets)
                for bits in np.unique(size[n_keys > 0]):
                    own = (size == bits) & (n_keys > 0)
                    group, of = groups.setdefault(1 << int(bits), Group(1 << int(bits))), own[key_docs]
                    group.add(ids[own], lengths[own], (np.cumsum(own) - 1)[key_docs[of]], keys[of])
                    if group.n * group.width >= GROUP_BITS:
                        yield groups.pop(group.width).row()
        for group in groups.values():
            yield group.row()

    return rows.mapInArrow(index, INDEX)


class Search:
    """A block of queries with the corpus figures that their scores depend on."""

    def __init__(self, texts: list[str | None]):
        self.queries = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
        self.terms = sorted(set().union(*self.queries))
        self.weights: dict[str, int] = {}

    def weigh(self, n_docs: int, n_words: int, holding: dict[str, int]) -> None:
        self.n_docs, self.n_words = n_docs, n_words
        self.weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                        for t in self.terms}

    def damping(self, length):
        """12 times 75 % plus a quarter of the document's length over the mean length."""
        return 12 * (100 - 25 + (25 * length * self.n_docs) // self.n_words)

    def score(self, text: str, queries: list[int]) -> list[int]:
        """The document's scores for some queries, from its text."""
        words = TERM.findall(text.translate(LOWER))
        times, damping = Counter(words), self.damping(len(words))
        return [sum(n * self.weights[t] * (10 ** 9 * times[t] // (1000 * times[t] + damping))
                    for t, n in self.queries[q].items() if t in times) for q in queries]

    def prepare(self) -> None:
        """Arrays for ``bounds``; queries without terms are left out."""
        place = {t: i for i, t in enumerate(self.terms)}
        self.used = np.array([q for q, terms in enumerate(self.queries) if terms], np.int64)
        self.term_at = np.array([place[t] for q in self.used for t in self.queries[q]], np.int64)
        self.factor = np.array([n * self.weights[t] for q in self.used for t, n in self.queries[q].items()], np.int64)
        self.first = np.concatenate([[0], np.cumsum([len(self.queries[q]) for q in self.used])[:-1]]).astype(np.int64)
        ((_, _, block),) = blocks(pa.array([" ".join(self.terms)]), separators=NO_TERM)
        self.keys = [level_keys(block.word_hashes, i) for i in range(len(LEVELS))]
        self.slices: dict[int, list[list[np.ndarray]]] = {}

    def bounds(self, width: int, slices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each used query and document the highest score that the slices allow."""
        if width not in self.slices:
            self.slices[width] = [slice_numbers(keys, width) for keys in self.keys]
        level, held, left = np.zeros((len(self.terms), slices.shape[1] * 8), np.int64), None, np.arange(len(self.terms))
        for numbers in self.slices[width]:
            hit = slices[numbers[0][left]]
            for more in numbers[1:]:
                hit &= slices[more[left]]
            hit = hit if held is None else hit & held
            some = hit.any(axis=1)
            left, held = left[some], hit[some]
            level[left] += np.unpackbits(held, axis=1)
        damping, n = self.damping(lengths.astype(np.int64)), len(lengths)
        highest = [0 * damping] + [10 ** 9 * (after - 1) // (1000 * (after - 1) + damping) for after in LEVELS[1:]]
        parts = np.stack(highest + [0 * damping + 10 ** 6])[level[:, :n], np.arange(n)]
        return np.add.reduceat(parts[self.term_at] * self.factor[:, None], self.first, axis=0)


def best(query: np.ndarray, bound: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` highest bounds, equal ones by document."""
    order = np.lexsort((doc, -bound, query))
    query, bound, doc = query[order], bound[order], doc[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], bound[kept], doc[kept]


def candidates(index: DataFrame, search: Search, k: int, last: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """``query, id, bound``: the ``k`` best bounds of every task, or, given the ``last``
    place of each query's ranking (score and id), all documents that may be ahead of it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search.prepare()
        found = (np.zeros(0, np.int64),) * 3
        floor = np.array([last[q][0] if last else 1 for q in search.used], np.int64)
        for batch in batches:
            for row in range(batch.num_rows if len(search.used) else 0):
                width = batch.column(0)[row].as_py()
                ids, lengths = (batch.column(c)[row].values.to_numpy() for c in (1, 2))
                slices = np.frombuffer(batch.column(3)[row].as_buffer(), np.uint8).reshape(width, -1)
                for at in range(0, len(ids), 512):
                    bounds = search.bounds(width, slices[:, at // 8:at // 8 + 64], lengths[at:at + 512])
                    if not last and bounds.shape[1] > k:
                        least = np.partition(bounds, -k, axis=1)[:, -k]
                        floor = np.maximum(floor, least)
                    query, doc = np.nonzero(bounds >= floor[:, None])
                    new = search.used[query], bounds[query, doc], ids[at + doc]
                    if last:
                        limit = np.array([last[q][1] for q in search.used], np.int64)[query]
                        ahead = (new[1] > floor[query]) | (new[2] <= limit)
                        yield pa.RecordBatch.from_arrays([pa.array(x[ahead]) for x in new], ["query", "bound", "id"])
                    else:
                        found = best(*(np.concatenate(x) for x in zip(found, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "bound", "id"])

    return (index.filter("width IS NOT NULL").select("width", "ids", "lengths", "slices")
            .mapInArrow(scan, "query long, bound long, id long"))


def ranked(rows: DataFrame, by: Column, k: int) -> DataFrame:
    """Each query's first ``k`` rows by ``by``, equal ones by id, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(by.desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def exact_scores(rows: DataFrame, pairs: DataFrame, search: Search) -> DataFrame:
    """``query, id, score`` above 0 for the given pairs of query and id."""
    wanted = materialize(pairs.groupBy("id").agg(F.collect_set("query").alias("queries")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, queries in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pydict({"query": queries, "id": [id_] * len(queries),
                                                  "score": search.score(text or "", queries)})

    return (rows.join(wanted, "id").select("id", "text", "queries")
            .mapInArrow(score, "query long, id long, score long").filter("score > 0"))


def document_counts(index: DataFrame, search: Search) -> dict[str, int]:
    """How many documents hold each of the search's terms."""
    terms = search.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.string())
        for batch in batches:
            found = pc.index_in(batch.column(0).flatten(), wanted)
            known = found.is_valid()
            yield pa.RecordBatch.from_arrays([found.filter(known), batch.column(1).flatten().filter(known)], ["term", "n"])

    found = (index.filter("terms IS NOT NULL").select("terms", "n_docs").mapInArrow(count, "term int, n long")
             .groupBy("term").agg(F.sum("n")).collect())
    return {terms[i]: n for i, n in found}


def query_blocks(queries: DataFrame, most: int = 400, most_chars: int = 1 << 20) -> Iterator[list]:
    """The rows of ``queries`` in lists of up to ``most`` with about ``most_chars`` characters."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        chars += len(row.text or "")
        if len(block) == most or chars >= most_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id_col, rank, id_col, score``: the ``k`` documents with the highest scores above 0 for every query.

    Document ids are whole numbers; equal scores go by ascending id, null last.
    Null and empty texts have no terms: such documents are never found, such
    queries find nothing.  Repeated documents are ranked each; repeated queries
    count once, and queries that share only their id are ranked apart.  Queries are
    answered in blocks of a few hundred, each against all documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    index = materialize(build_index(rows))
    n_docs, n_words = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    id_type, results = asked.schema["query_id"].dataType.simpleString(), []
    for block in query_blocks(asked) if n_docs else ():
        search = Search([row.text for row in block])
        search.weigh(n_docs, n_words, document_counts(index, search))
        first = exact_scores(rows, ranked(candidates(index, search, k), F.col("bound"), k), search)
        last = {q: (1, NO_ID) for q in range(len(block))}  # fewer than k found: everything above 0 may follow
        last |= {r.query: (r.score, r.id) for r in ranked(first, F.col("score"), k).filter(F.col("rank") == k).collect()}
        found = ranked(exact_scores(rows, candidates(index, search, k, last), search), F.col("score"), k)
        numbers = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(block)],
                                        f"query long, query_id {id_type}")
        results.append(materialize(found.join(numbers, "query").select(
            F.col("query_id").alias(query_id_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")))
    if not results:
        return spark.createDataFrame([], f"`{query_id_col}` {id_type}, rank int, `{id_col}` long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
