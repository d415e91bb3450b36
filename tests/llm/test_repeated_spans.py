"""Repeated strings against a count of every window."""

import random
from collections import Counter

from indicalake.llm import repeated_spans
from indicalake.session import recorded_copies


def expected(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    uses = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if uses[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(d), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return sorted(out)


def test_equals_counting_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "RUNS_PER_SORT", 3)  # deals small groups over several sorts too
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcé ", k=n))
    passages = [text(n) for n in (35, 41, 60, 200)]
    texts = [text(rng.randrange(80)) + rng.choice(passages)[rng.randrange(5):] + text(rng.randrange(80)) for _ in range(60)]
    texts += [None, "", "short", "a" * 300, texts[0], texts[0], texts[1][3:] + texts[2], passages[3] * 3]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/repeated"
    spark.createDataFrame([(i % 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, first int").repartition(
        3).write.mode("overwrite").parquet(path)
    docs = spark.read.parquet(path)
    got = repeated_spans.remove_repeated(docs, length=40, gram=10).collect()
    assert sorted((r.n_bytes, len(r.spans), bytes(r.kept)) for r in got) == expected(texts, 40)
    assert repeated_spans.remove_repeated(docs.limit(0)).count() == 0


def test_strings_met_only_once_are_not_stored_on(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=500)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    with recorded_copies() as made:
        repeated_spans.remove_repeated(docs, length=40, gram=10)
    stored = [t for t in map(spark.read.parquet, made) if {"row", "gram"} <= set(t.columns)]
    assert len(stored) == 1 and stored[0].select("row").distinct().count() == 2
