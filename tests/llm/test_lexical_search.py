"""Ranked search against scoring every document, on small made-up tables."""

import math
import random
import re
from collections import Counter

from indicalake.llm import lexical_search
from indicalake.llm.lexical_search import search_documents


def ranking(docs, query, k):
    """``doc_id, score`` of the best ``k`` by definition; ``docs`` are ids and texts."""
    terms = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    docs = [(i, terms(t)) for i, t in docs if terms(t)]
    words = sum(len(t) for _, t in docs)
    found = []
    for doc_id, own in docs:
        times, m = Counter(own), 100 - 25 + 25 * len(own) * len(docs) // words
        score = 0
        for t in terms(query):
            df = sum(t in o for _, o in docs)
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
            score += weight * (10 ** 9 * times[t] // (1000 * times[t] + 12 * m))
        found.append((-score, math.inf if doc_id is None else doc_id, doc_id))
    return [(i, -s) for s, _, i in sorted(found)[:k] if s]


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "naïve", "Straße", "x1"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, range(305, 0, -1), k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, "Copied text about w3 and w299, W3!") for i in range(50)]
    docs += [(None, "only here: unheard"), (7, "unheard w299 " * 30), (7, "unheard"), (2000, None), (2001, ""), (2002, "?! -")]
    docs += [(2003, text(40_000))]
    queries = [(i, text(rng.choice([1, 4, 25]))) for i in range(12)]
    queries += [(50, "w3 copied TEXT"), (51, "unheard unheard"), (52, None), (53, "..."), (54, "nowhere"), (50, "w3 copied TEXT")]
    table = spark.createDataFrame([(*d, 1, "b") for d in docs], "doc_id long, text string, id int, score string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    blocks = lexical_search.query_blocks
    monkeypatch.setattr(lexical_search, "query_blocks", lambda q: blocks(q, most=9))
    found = {}
    for r in search_documents(table.repartition(3), asked, k=10).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    for item_id, query in set(queries):
        assert found.get(item_id, []) == ranking(docs, query, 10), query


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    asked = one.withColumnRenamed("doc_id", "item_id")
    assert search_documents(none, asked).count() == 0
    assert search_documents(one, asked.limit(0)).count() == 0
    assert search_documents(one, asked).count() == 1
