"""Documents keep their row numbers when files are split differently at a later read."""

import uuid

import pytest

from indicalake.llm import credential_links, line_frequency, ngram_join, repeated_spans


def prose(seed: int) -> str:
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"w{seed}x{i}".translate(letters) for i in range(60))


@pytest.fixture
def docs(spark):
    """Twelve files; every second document has a copy, and a password made up for the test."""
    rows = [(i, prose(i - i % 4 if i % 2 == 0 else i) + (" password=hunter22" if i % 2 == 0 else "")) for i in range(96)]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/rows-{uuid.uuid4().hex}"
    (spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS source")
     .repartition(12).write.parquet(path))
    yield spark.read.parquet(path)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("step, expected", [
    (lambda d: ngram_join.drop_near_copies(d), lambda i: i % 4 != 2),
    (lambda d: line_frequency.clean_documents(d.selectExpr("doc_id", "IF(doc_id % 2 = 0, 'short', text) AS text", "source")),
     lambda i: i % 2 == 1),
    (lambda d: repeated_spans.remove_repeated(d).filter("size(spans) = 0 OR spans IS NULL"), lambda i: i % 2 == 1),
    (lambda d: credential_links.redact_credentials(d).filter("text NOT LIKE '%<secret>%'"), lambda i: i % 2 == 1),
])
def test_other_splits_at_a_later_read(spark, docs, step, expected):
    spark.conf.set("spark.sql.files.minPartitionNum", 2)
    found = step(docs)
    spark.conf.set("spark.sql.files.minPartitionNum", 12)
    assert sorted(r.doc_id for r in found.collect()) == [i for i in range(96) if expected(i)]
