"""Near-copy groups against all pairs compared one by one."""

import random
import re

from indicalake.llm.components import connected_components
from indicalake.llm.ngram_join import drop_near_copies, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeÉ", k=3))
    shared = " ".join(word() for _ in range(30))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            changed = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40)):
                changed[rng.randrange(len(base))] = word()
            rows.append(" ".join(changed) + (" " + shared if rng.random() < 0.4 else ""))
    rows += ["", None, None, " ", "one", "ONE ", "two words", "Two\twords", "a a a a a a", "a a a", rows[3], rows[3].upper()]
    return [(i * 7 % 1000, t, "clash") for i, t in enumerate(rows)] + [(7, rows[1], "clash"), (7, rows[1], "clash")]


def expected(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    def shingles(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets, group = [shingles(t) for _, t, _ in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((r[0], len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g))
                  for r, s, g in zip(rows, sets, group))


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(3)
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    docs.write.mode("overwrite").parquet(f"{path}/near-copies")
    docs = spark.read.parquet(f"{path}/near-copies")
    for n, percent in ((3, 90), (5, 80)):
        got = similar_documents(docs, n=n, percent=percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows, n, percent)
    assert drop_near_copies(docs).count() == sum(r.first for r in got)
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}
