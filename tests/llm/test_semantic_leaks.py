"""Planted benchmark items, word for word and reworded, against untouched texts."""

import random

from indicalake.llm import semantic_leaks
from indicalake.llm.semantic_leaks import common_subsequence, drop_leaks, find_leaks


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            before, row = row, [0]
            for j, y in enumerate(b):
                row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
        assert common_subsequence(a, b) == row[-1]


def test_planted_items_are_found(spark):
    rng = random.Random(2)
    common, word = ["the", "of", "and", "to"], lambda: "".join(rng.choices("abcdefgh", k=5))
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else word() for _ in range(n)) + "."
    items = [(i, text(rng.randrange(15, 60))) for i in range(12)] + [(90, None), (91, "")]
    docs, planted = [], set()
    for i in range(240):
        body = text(rng.randrange(60, 300))
        if i % 4 == 0:
            item, passage = items[i // 4 % 12]
            words = passage.split()
            if i % 8 == 0:  # reworded: a tenth of the words replaced
                words = [word() if k % 10 == 3 else w for k, w in enumerate(words)]
            body = f"{body} {' '.join(words).upper()}\n{text(40)}"
            planted.add((i, item))
        docs.append((i, body, "clash"))
    path = f"{spark.conf.get('spark.checkpoint.dir')}/leaks"
    spark.createDataFrame(docs + [(500, None, ""), (501, "", ""), (502, "one", "")],
                          "doc_id long, text string, item string").write.mode("overwrite").parquet(path)
    docs, benchmark = spark.read.parquet(path), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    assert drop_leaks(docs, benchmark).count() == docs.count() - len({d for d, _ in found})
    assert find_leaks(docs.limit(0), benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_much_reworded_short_and_letterless_items_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    words = lambda n: [word() for _ in range(n)]
    items = [words(rng.randrange(20, 60)) for _ in range(40)] + [words(n) for n in (1, 3, 3, 5, 5, 7)] + [["12", "+", "30", "=", "42"]]
    docs = []
    for i, item in enumerate(items):
        changed = {k for k in range(len(item)) if k % 10 in (2, 5, 8)} if i < 40 else ()  # three tenths of the words
        docs.append((i, " ".join(words(150) + [word() if k in changed else w for k, w in enumerate(item)] + words(150))))
    docs = spark.createDataFrame(docs + [(100 + i, " ".join(words(200))) for i in range(100)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert all(d == i for d, i in found) and {d for d, _ in found} >= set(range(40, 47))
    assert len(found) >= 0.9 * len(items)


def test_directions_are_fitted_on_all_texts(spark, monkeypatch):
    seen, summed_over = [], semantic_leaks.summed_over
    monkeypatch.setattr(semantic_leaks, "summed_over", lambda texts, *rest: seen.append(texts.count()) or summed_over(texts, *rest))
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat('made up text ', translate(id, '0123456789', 'abcdefghij')) AS text")
    find_leaks(docs, spark.createDataFrame([(1, "made up")], "item_id long, text string"))
    assert seen == [40_000, 40_000]


def test_directions_hold_no_rounding_noise(spark):
    leak = "which river carries the heaviest barges between the old mill and the harbour"
    docs = spark.createDataFrame([(i, leak) for i in range(12)], "doc_id long, text string")
    assert semantic_leaks.fit_directions(docs.select("text")).shape[1] == 1  # equal texts differ in nothing
    found = find_leaks(docs, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(12))
