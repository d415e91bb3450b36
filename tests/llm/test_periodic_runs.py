"""Periodic runs against a search of every start and period, on small made-up texts."""

import random

import numpy as np
import pytest

from indicalake.llm.periodic_runs import find_runs, lag_scan


def all_runs(words, copies=4, min_words=6):
    """``start, length, period`` of every maximal run, by definition."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, copies * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_lag_scan_equals_the_definition():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(6))]
        for _ in range(rng.randrange(4)):
            part = [rng.randrange(3) for _ in range(rng.randrange(1, 6))]
            words += part * rng.randrange(1, 7) + part[:rng.randrange(len(part) + 1)]
        words = words * rng.choice([1, 1, 4, 5])
        assert sorted(lag_scan(np.array(words, np.int64), 4, 6)) == all_runs(words)


def test_one_word_for_ever_is_one_run():
    assert lag_scan(np.zeros(60_000, np.int64), 4, 6) == [(0, 60_000, 1)]


@pytest.mark.parametrize("partitions", [1, 3])
def test_documents_equal_the_definition(spark, partitions):
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x y x y x y x y\x0bx y x",
             "palavra é só " * 4, "well " + "a b c " * 5 + "a b . " + "c d " * 4, "z" * 5000 + " " + "w v " * 3000]
    for _ in range(60):
        base = [rng.choice("ab cd e fg h".split()) for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice(["", "start of it "]) + rng.choice([" ", "\n"]).join(base * rng.randrange(1, 9)) + " end")
    texts += texts[-3:]
    rows = [(i // 2, t, "other", 1) for i, t in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id int, text string, id string, runs int").repartition(partitions)
    found = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect())
    wanted = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        runs = all_runs(words)
        wanted.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert found == sorted(wanted)


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
